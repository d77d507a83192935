"""Input schemas, typed ingestion and output writers."""
