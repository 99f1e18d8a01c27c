"""Aggregate overdue instalments across the loan portfolio by due period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.features.payments import FLAGS, add_delinquency_columns
from riskloom.sources.batches import BATCH, BatchTable
from riskloom.streaming.runner import start_foreach_batch_query

PERIOD_DAYS = 30


def aggregate_overdue_by_period(
    payments: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Count rows and sum flags and overdue debt per due period, for batch or streaming payments."""
    period_expr = (
        f"{period_days} * floor(days_instalment / {period_days}) AS period_start"
    )
    return (
        add_delinquency_columns(payments)
        .filter("days_instalment IS NOT NULL")
        .groupBy(F.expr(period_expr))
        .agg(
            F.expr("count(*) AS n_rows"),
            *(F.sum(flag).alias(flag) for flag in FLAGS),
            F.expr("coalesce(sum(overdue_debt), 0D) AS overdue_debt"),
        )
    )


def start_overdue_query(
    stream: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that upserts the period totals updated by each micro-batch.

    There is no watermark, since a payment may arrive years late. The state is one row per period.
    """
    totals = BatchTable(stream.sparkSession, f"{output_dir}/periods")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in totals.batches():
            # A replayed batch must still execute so that the state store commits its version.
            batch_df.write.format("noop").mode("append").save()
        else:
            totals.write(batch_id, batch_df.repartition(1))

    return start_foreach_batch_query(
        aggregate_overdue_by_period(stream),
        process_batch,
        output_dir,
        interval,
        "update",
    )


def read_current_period_totals(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the period totals as of the last committed batch."""
    return (
        BatchTable(spark, f"{output_dir}/periods").current(["period_start"]).drop(BATCH)
    )
