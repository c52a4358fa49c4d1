"""Apache Spark pipelines for tabular data, from raw ingestion to prediction monitoring."""
