"""Sources and sinks: declared feed schemas, ingestion with validation,
stored tables, the key-value serving store and the run log."""
