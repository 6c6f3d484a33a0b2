"""Column expressions for parsing, deterministic random draws, lending rules and test statistics."""
