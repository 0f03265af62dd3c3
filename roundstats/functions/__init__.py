"""Column expressions that implement value-level rules with built-in Spark functions."""
