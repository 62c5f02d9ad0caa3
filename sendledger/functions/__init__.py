"""Column expressions. All use only built-in Spark functions and return null for unparseable input."""
