"""End-to-end jobs.  Each public function takes ``(spark, base)`` where ``base``
is the folder holding the raw Parquet tables, and returns a DataFrame."""
