"""Streaming ingestion of CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.sources.deliveries import DeliveryStore
from riskloom.sources.delivery_files import number_lines, raw_lines
from riskloom.streaming.runner import FILES_PER_BATCH, start_foreach_batch_query

# Reserve a range of line IDs per batch so that later deliveries get higher IDs.
_IDS_PER_BATCH = 2**40


def start_folder_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    interval: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Start a query that ingests each CSV file moved into ``input_dir`` exactly once."""
    store = DeliveryStore(spark, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.load_batch(batch_id, number_lines(batch_df, batch_id * _IDS_PER_BATCH))

    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return start_foreach_batch_query(
        raw_lines(spark, reader, input_dir), process_batch, output_dir, interval
    )


def start_line_ingest(
    lines: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that ingests a stream of already numbered CSV lines."""
    store = DeliveryStore(lines.sparkSession, output_dir)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.load_batch(batch_id, batch_df)

    return start_foreach_batch_query(lines, process_batch, output_dir, interval)
