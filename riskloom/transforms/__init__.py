"""``pyspark.ml`` stages that operate on named columns: fit on one DataFrame, transform another."""
