"""Column expressions for positional text records."""
