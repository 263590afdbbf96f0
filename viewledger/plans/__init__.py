"""Named queries over a data directory, each a function `(spark, data_dir) -> DataFrame`.

Queries connect the input tables to the operators and jobs. Any additional parameters have
defaults. Queries that write take an `output` directory, which defaults to a new one under
`spark.checkpoint.dir`, and never modify their inputs.

Each `*_sql` module provides reference DuckDB SQL for the corresponding query module. The tests
compare the Spark results against it.
"""
