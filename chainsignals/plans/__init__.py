"""End-to-end jobs of ``(spark, root)`` over a landing root of Parquet tables."""
