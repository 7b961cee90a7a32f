"""Reading and writing tables: Parquet with declared schemas, JDBC, report sinks."""
