"""Reading and writing the stored tables and request logs as Parquet."""
