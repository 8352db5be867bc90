"""Named queries: each function takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``<tables_dir>/<name>.parquet``).
Where a query's result can be stated in SQL, the module keeps that SQL as a
constant beside the query (DuckDB dialect, tables registered as views under
their names); tests compare the two.
"""
