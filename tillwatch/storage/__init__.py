"""Storage layer: Parquet directories on any file system that Spark supports."""
