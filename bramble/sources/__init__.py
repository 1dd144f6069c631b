"""Sources and sinks: Parquet tables by name, CSV exports, JDBC databases, stored JSON pages."""
