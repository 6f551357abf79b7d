"""DataFrame -> DataFrame operators: cleaning, quality checks and aggregations."""
