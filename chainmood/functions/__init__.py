"""Column expressions: the per-quote formulas and the aggregates that operators are built from."""
