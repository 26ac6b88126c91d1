"""Table storage: plain partitioned Parquet directories that any Spark session can read."""
