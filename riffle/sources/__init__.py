"""Sources and sinks: Parquet tables, CSV play objects, staging files, JDBC."""
