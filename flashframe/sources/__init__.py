"""Sources and sinks: fact tables, file indexes, CSV and Parquet I/O."""
