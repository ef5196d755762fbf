"""DataFrame-to-DataFrame operators, each built from Spark built-in expressions."""
