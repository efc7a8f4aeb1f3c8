"""Spark jobs. Each reads a data directory, runs operators and models, and returns a DataFrame.

Every job takes `(spark, data_dir)`. Jobs that write data also accept `output` and write to
`<output>/<job name>`, defaulting to a new directory under `spark.checkpoint.dir`. Each module has
a companion `<module>_sql` with DuckDB reference queries that the tests compare results against.
"""
