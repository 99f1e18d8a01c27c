"""Helpers for reading file streams and starting ``foreachBatch`` queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.columns import lowercase_columns

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet table as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(
        spark.read.parquet(f"{data_dir}/{name}.parquet").schema
    )
    reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a glob or a directory. Use a glob, as the table may be a single file.
    return lowercase_columns(reader.parquet(f"{data_dir}/{{{name}}}.parquet"))


def start_foreach_batch_query(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, triggered every ``interval`` or ``availableNow`` if unset."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = writer.trigger(**trigger)
    return writer.option("checkpointLocation", f"{output_dir}/offsets").start()
