"""DataFrame transformations for cleaning, data quality metrics, aggregation and analysis."""
