"""Spark-native analytics for the clickstream of an online course.

Convert JSON Lines click exports to tab-separated click lines, read either
form, and report the most active learners, the videos with the most distinct
viewers, the most used browser engine and the most preferred language, in
batch or as Structured Streaming jobs. See :mod:`clicktrail.jobs` for
ready-to-run jobs and the subpackages for the DataFrame operators they use.
"""

__version__ = "0.1.0"
