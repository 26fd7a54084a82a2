"""Sources and sinks: Parquet, delimited text, JSON records, JDBC, versioned tables."""
