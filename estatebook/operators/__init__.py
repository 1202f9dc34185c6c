"""DataFrame -> DataFrame operators: reports, aggregates, watchlists, BI tables,
validation checks and narratives."""
