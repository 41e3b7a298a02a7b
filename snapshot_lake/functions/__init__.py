"""Column expressions that use only Spark built-in functions and never fail on malformed input."""
