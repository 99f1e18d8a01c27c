"""Score a stream of incoming applications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.table import build_named_features
from riskloom.models.scoring import with_probability
from riskloom.models.trees import Ensemble, get_used_features
from riskloom.operators.joins import build_key_range_filter
from riskloom.sources.batches import BATCH, BatchTable
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import SideTables
from riskloom.sources.workspace import checkpoint
from riskloom.streaming.runner import start_foreach_batch_query


def start_scoring_query(
    stream: DataFrame,
    side_tables: SideTables,
    ensemble: Ensemble,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends one prediction per incoming application.

    The model's features are precomputed once from the static side tables, sorted by key, and reused
    after a restart. Each micro-batch then looks up only the applicants it contains.
    """
    spark = stream.sparkSession
    lookup_table = BatchTable(spark, f"{output_dir}/side_features")
    if not lookup_table.batches():
        required_features = [
            feature
            for feature in get_used_features([ensemble])
            if feature not in stream.columns
        ]
        features_df = build_named_features(
            checkpoint(side_tables.applicants()), side_tables, required_features
        )
        lookup_table.write(0, features_df.sortWithinPartitions(KEY))
    lookup_df = lookup_table.batch(0)
    predictions = BatchTable(spark, f"{output_dir}/predictions")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        enriched_df = batch_df.join(
            lookup_df.filter(build_key_range_filter(batch_df, KEY)), KEY, "left"
        )
        predictions.write(
            batch_id, with_probability(enriched_df, ensemble, LABEL).select(KEY, LABEL)
        )

    return start_foreach_batch_query(stream, process_batch, output_dir, interval)


def read_predictions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the predictions from all committed batches."""
    return BatchTable(spark, f"{output_dir}/predictions").rows().drop(BATCH)
