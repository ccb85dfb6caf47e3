"""Column builders: pure Spark expressions over text and metadata columns."""
