"""Column-level helpers. Every function returns a Spark ``Column`` built from built-in expressions."""
