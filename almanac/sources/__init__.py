"""Sources and sinks: the raw JSON folder, the curated Parquet layer, JDBC and the HTTP API."""
