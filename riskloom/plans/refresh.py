"""Jobs that incrementally refresh stored features and predictions.

The first run writes a snapshot as of ``cutoff``. Every run then upserts the applications whose
inputs have changed since their stored row was computed, so it is safe to rerun as data arrives.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.store import CHECKSUM, FeatureStore, find_stale_applications
from riskloom.features.table import ID_COLUMNS, get_fixed_feature_columns
from riskloom.functions.sql import literal
from riskloom.models.classifier import FINAL
from riskloom.models.scoring import with_probability
from riskloom.operators.cells import unpivot_features
from riskloom.plans.inputs import build_model_features, load_stored_model
from riskloom.sources.batches import BATCH, BatchTable
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import DataFolder, SideTables
from riskloom.sources.workspace import resolve_output_folder

CUTOFF = "2024-12-01 00:00:00"


def feature_table_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Upsert features for applications with changed inputs; return the current table unpivoted."""
    data = DataFolder(spark, data_dir)
    store = FeatureStore(spark, f"{resolve_output_folder(spark, output_dir)}/features")
    if not store.table.batches():
        store.refresh(data.applications, _as_of(data.sides, cutoff))
    store.refresh(data.applications, data.sides)
    features_df = store.read()
    unpivoted_df = unpivot_features(
        features_df,
        get_fixed_feature_columns(features_df.drop(BATCH)),
        [*ID_COLUMNS, BATCH],
    )
    return unpivoted_df.selectExpr(
        *ID_COLUMNS,
        "feature",
        "text_value",
        "number_value",
        f"{BATCH} > 0 AS refreshed",
    )


def prediction_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Rescore test applications with changed inputs; return all initial and current scores."""
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, FINAL)
    predictions_table = BatchTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/predictions"
    )

    def rescore(side_tables: SideTables) -> None:
        stale_df = find_stale_applications(data.test, side_tables, predictions_table)
        if not predictions_table.batches() or not stale_df.isEmpty():
            scored_df = with_probability(
                build_model_features(stale_df, side_tables, [ensemble]), ensemble, LABEL
            )
            predictions_table.write(
                predictions_table.next_batch(), scored_df.select(KEY, LABEL, CHECKSUM)
            )
            predictions_table.compact_if_due([KEY], upserts=True)

    if not predictions_table.batches():
        rescore(_as_of(data.sides, cutoff))
    rescore(data.sides)
    initial_df = predictions_table.batch(0).selectExpr(KEY, f"{LABEL} AS old_target")
    joined_df = predictions_table.current([KEY]).join(initial_df, KEY, "left")
    return joined_df.selectExpr(KEY, "old_target", LABEL, f"{BATCH} > 0 AS rescored")


def _as_of(side_tables: SideTables, cutoff: str) -> SideTables:
    """Filter out payment and history rows received at or after ``cutoff``."""
    predicate = f"received_at IS NULL OR received_at < {literal(cutoff)}"
    return SideTables(
        side_tables.profiles,
        side_tables.payments.filter(predicate),
        side_tables.history.filter(predicate),
    )
