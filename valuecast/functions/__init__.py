"""Column expressions and aggregate metrics built from Spark functions."""
