"""Column expressions for data cleaning, the feature catalog and mergeable aggregates."""
