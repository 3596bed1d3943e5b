"""DataFrame -> DataFrame operators: cleaning, keys, dimensions, aggregates."""
