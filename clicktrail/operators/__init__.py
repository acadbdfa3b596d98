"""DataFrame operators: row-level transforms, aggregates, ranking, approximations, input quality."""
