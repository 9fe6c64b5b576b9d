"""Table schemas and readers, raw-feed ingest, the Parquet store and sinks."""
