"""Sources and sinks: declared-schema table reads, Parquet layers, CSV lines,
message topics, JSON documents, catalog tables and the SQL warehouse."""
