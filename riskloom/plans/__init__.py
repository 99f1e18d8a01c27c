"""Credit risk jobs.

Each job takes a SparkSession and a data directory and returns a DataFrame. Jobs that write output
also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules compute the same results in plain DuckDB SQL and serve as independent reference
implementations for the tests.
"""
