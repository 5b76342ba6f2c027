"""Sources and sinks: Parquet tables, CSV lines, JSON batches, Avro and JDBC."""
