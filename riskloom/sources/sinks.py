"""Output writers. Each writes one subdirectory of the job's output, replacing it on a rerun."""

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.sources.formats import parquet_options
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.workspace import replacing


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a DataFrame as Parquet and read it back to avoid recomputation."""
    path = f"{output_dir}/{name}.parquet"
    with replacing(df.sparkSession, path) as write_path:
        df.write.options(**parquet_options(df)).parquet(write_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_predictions(predictions: DataFrame, output_dir: str) -> DataFrame:
    """Write probabilities as CSV with header ``APPLICATION_NUMBER,TARGET`` and read them back."""
    path = f"{output_dir}/predictions.csv"
    output_df = predictions.select(KEY, LABEL)
    with replacing(output_df.sparkSession, path) as write_path:
        output_df.toDF(KEY.upper(), LABEL.upper()).write.csv(write_path, header=True)
    return output_df.sparkSession.read.csv(path, schema=output_df.schema, header=True)


def write_metrics(
    metrics: DataFrame, settings: Any, output_dir: str, name: str = "metrics"
) -> DataFrame:
    """Write metrics with the run's ``settings`` dataclass serialized to a JSON column."""
    output_df = metrics.withColumn("settings", F.lit(json.dumps(asdict(settings))))
    return write_table(output_df, output_dir, name).drop("settings")
