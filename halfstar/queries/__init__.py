"""Query entry points. Each takes a SparkSession and a data directory, and returns a DataFrame.

Queries that also write tables accept an optional `output_dir`. Reusing the same directory resumes or refreshes
the job. If it is omitted, they write to a new folder under `spark.checkpoint.dir`.

Where a query can be expressed in plain SQL, a constant next to it holds a DuckDB reference implementation,
written for clarity rather than performance. The tests compare the two results.
"""
