"""Column expressions and arithmetic on weight vectors."""
