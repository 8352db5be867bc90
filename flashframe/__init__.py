"""flashframe: Spark jobs for flash-memory read-sweep data.

The package turns read-sweep measurements (fail bit counts per read level and
offset) into error counts per page and address, loads and validates loader
files against strict schemas, and offers table operators with explicit rules
for NULLs, ties and row order.  Everything is expressed with Spark's
DataFrame API so Catalyst plans and distributes the work.

Layout:
  sources/    reading the fact tables and file indexes; sinks
  functions/  column expressions: cell parsing, numerics, ids, arrays
  operators/  reusable table operators (joins, ordering, windows, reshaping)
  sweep/      the read-sweep batch job and its variants
  quality/    column-set and value validation, validated loads
  streaming/  incremental (micro-batch) jobs
  plans/      named queries: each takes (spark, tables_dir) and returns a DataFrame
"""

__version__ = "0.1.0"
