"""Composed jobs: the four reports, conversion, incremental loads and multi-report runs."""
