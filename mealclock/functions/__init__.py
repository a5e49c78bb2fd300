"""Column expressions: the per-order formulas and aggregates that all jobs share."""
