"""Streaming jobs that process all available input, then stop and return the current result.

A rerun with the same ``output_dir`` processes only the files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.history import unpivot_history_stats
from riskloom.models.classifier import FINAL
from riskloom.plans.inputs import load_stored_model
from riskloom.sources.deliveries import DeliveryStore
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import glob_paths, resolve_output_folder
from riskloom.streaming.deliveries import start_folder_ingest, start_line_ingest
from riskloom.streaming.features import (
    read_current_features,
    start_history_features_query,
    start_payment_features_query,
)
from riskloom.streaming.overdue import read_current_period_totals, start_overdue_query
from riskloom.streaming.runner import FILES_PER_BATCH, read_table_stream
from riskloom.streaming.scoring import read_predictions, start_scoring_query


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest new CSV files or ``csv_lines`` rows and return validation result counts per file."""
    output_dir = resolve_output_folder(spark, output_dir)
    if glob_paths(spark, f"{data_dir}/csv_lines.parquet"):
        lines = read_table_stream(spark, data_dir, "csv_lines", files_per_batch)
        start_line_ingest(lines, output_dir).awaitTermination()
    else:
        start_folder_ingest(
            spark, data_dir, output_dir, None, files_per_batch
        ).awaitTermination()
    return DeliveryStore(spark, output_dir).report()


def stream_payment_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each applicant's 16 payment features from new payments."""
    output_dir = resolve_output_folder(spark, output_dir)
    payments = read_table_stream(spark, data_dir, "payments", files_per_batch)
    start_payment_features_query(payments, output_dir).awaitTermination()
    return read_current_features(spark, output_dir)


def stream_history_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update history statistics and return them by applicant, slice and measure."""
    output_dir = resolve_output_folder(spark, output_dir)
    history = read_table_stream(
        spark, data_dir, "applications_history", files_per_batch
    )
    start_history_features_query(history, output_dir).awaitTermination()
    return unpivot_history_stats(read_current_features(spark, output_dir), [KEY])


def stream_overdue_by_period(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Aggregate overdue instalments by 30-day due period, updating past periods with late data."""
    output_dir = resolve_output_folder(spark, output_dir)
    payments = read_table_stream(spark, data_dir, "payments", files_per_batch)
    start_overdue_query(payments, output_dir).awaitTermination()
    return read_current_period_totals(spark, output_dir)


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_path: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score incoming applications using the static side tables and the stored ensemble."""
    output_dir = resolve_output_folder(spark, output_dir)
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, FINAL, model_path)
    applications = read_table_stream(
        spark, data_dir, "test_applications", files_per_batch
    )
    start_scoring_query(
        applications, data.sides, ensemble, output_dir
    ).awaitTermination()
    return read_predictions(spark, output_dir)
