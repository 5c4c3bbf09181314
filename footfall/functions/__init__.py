"""Column expressions that use only Spark built-ins and never fail on malformed input."""
