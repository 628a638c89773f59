"""Built-in jobs over a directory of input tables. Each job takes `(spark, data_dir)` and returns a DataFrame.

A job that builds a table overwrites it in `warehouse_dir` and returns the main columns of the stored rows. If
`warehouse_dir` is omitted, the table is written to a scratch directory that exists for the application's lifetime.

The jobs come with reference SQL queries for their expected output, which the tests run on DuckDB; see `statements`.
"""
