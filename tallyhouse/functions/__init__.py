"""Column expressions that use only native Spark functions and never fail on malformed text."""
