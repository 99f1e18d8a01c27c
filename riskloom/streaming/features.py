"""Incrementally update per-applicant features from a stream of side table rows.

Spark's state store holds each applicant's mergeable aggregates and one bounded quantile sketch per
median, so a micro-batch updates only the applicants it contains, regardless of key distribution.
For small groups, the sketch retains every value and gives the exact median. For hot keys, it only
bounds the median, and the exact value is computed from stored value counts. Those counts are
backfilled from a key-sorted value log, whose history is read only when a key first becomes hot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.features import history, payments
from riskloom.functions.sql import (
    array,
    literal_array,
    quote_identifier,
    quote_identifiers,
)
from riskloom.operators.bounded import broadcast_if_small, measure_size_bytes
from riskloom.operators.columns import with_columns
from riskloom.operators.group_stats import Stat
from riskloom.operators.joins import build_key_range_filter
from riskloom.operators.medians import (
    BRACKET_QUANTILES,
    MIDDLE,
    SKETCH_ACCURACY,
    medians_from_brackets,
)
from riskloom.sources.batches import BATCH, BatchTable
from riskloom.sources.schemas import KEY
from riskloom.sources.workspace import checkpoint
from riskloom.streaming.runner import start_foreach_batch_query

# Up to this many values, the sketch's rank error is below 0.25, so its result is exact.
HOT_KEY_THRESHOLD = SKETCH_ACCURACY // 4


def start_payment_features_query(
    stream: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates each applicant's 16 payment features."""
    return _start_features_query(
        payments.with_deltas(stream), payments.STATS, output_dir, interval
    )


def start_history_features_query(
    stream: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates each applicant's row count and 195 history statistics."""
    return _start_features_query(
        history.prepare_history(stream), history.STATS, output_dir, interval
    )


def read_current_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the features as of the last committed batch, one row per applicant."""
    return BatchTable(spark, f"{output_dir}/features").current([KEY]).drop(BATCH)


def _start_features_query(
    stream: DataFrame, stats: Sequence[Stat], output_dir: str, interval: str | None
) -> StreamingQuery:
    median_stats = [stat for stat in stats if stat.function == "median"]
    quantiles = literal_array([*MIDDLE, *BRACKET_QUANTILES])
    sketch_exprs = (
        f"percentile_approx({s.input}, {quantiles}, {SKETCH_ACCURACY})"
        for s in median_stats
    )
    valid_df = stream.filter(f"{KEY} IS NOT NULL")
    aggregated_df = valid_df.groupBy(KEY).agg(
        *(F.expr(s.aggregate).alias(s.name) for s in stats if s not in median_stats),
        F.expr("count(*) AS _rows"),
        F.expr(f"{array(f'count({stat.input})' for stat in median_stats)} AS _sizes"),
        F.expr(f"{array(sketch_exprs)} AS _points"),
    )
    median_exprs = {
        s.name: f"_points[{i}][0] / 2 + _points[{i}][1] / 2"
        for i, s in enumerate(median_stats)
    }
    stat_columns = quote_identifiers(stat.name for stat in stats)
    # Pack the aggregates into a struct, or the union would pad input rows with a null for each one.
    packed_df = with_columns(aggregated_df, median_exprs).selectExpr(
        KEY,
        "_rows",
        f"struct({', '.join(stat_columns)}) AS _stats",
        *(
            f"IF(_rows > {HOT_KEY_THRESHOLD}, {column}, NULL) AS {column}"
            for column in ("_sizes", "_points")
        ),
    )
    values_df = valid_df.selectExpr(
        KEY, f"{array(stat.input for stat in median_stats)} AS _values"
    )
    value_log, value_counts, features = (
        BatchTable(stream.sparkSession, f"{output_dir}/{name}")
        for name in ("ledger", "value_counts", "features")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materializing the batch also advances the state store, which is required even on replay.
        checkpointed_df = checkpoint(batch_df)
        updates_df = checkpointed_df.filter("_rows IS NOT NULL").select(KEY, "_stats.*")
        new_values_df = checkpointed_df.filter("_rows IS NULL").select(KEY, "_values")
        value_log.write(batch_id, new_values_df.sortWithinPartitions(KEY))
        hot_keys_df = checkpointed_df.filter(f"_rows > {HOT_KEY_THRESHOLD}").drop(
            "_stats", "_values"
        )
        if (hot_keys_df := checkpoint(hot_keys_df.hint("rebalance"))).count():
            value_counts.write(
                batch_id, _get_new_value_counts(hot_keys_df, value_log, batch_id)
            )
            value_counts.compact_if_due([KEY, "slot", "value"], summed="count")
            exact_df = checkpoint(
                _compute_exact_medians(hot_keys_df, value_counts.rows())
            )
            joined_df = updates_df.join(
                broadcast_if_small(exact_df, measure_size_bytes(exact_df)), KEY, "left"
            )
            exact_median_exprs = {
                name: f"coalesce(try_element_at(_exact, {slot}), {quote_identifier(name)})"
                for slot, name in enumerate(median_exprs)
            }
            updates_df = with_columns(joined_df, exact_median_exprs).drop("_exact")
        features.write(batch_id, updates_df)
        features.compact_if_due([KEY], upserts=True)
        value_log.compact_if_due([KEY])

    combined_df = packed_df.unionByName(values_df, allowMissingColumns=True)
    return start_foreach_batch_query(
        combined_df, process_batch, output_dir, interval, "update"
    )


def _get_new_value_counts(
    hot_keys_df: DataFrame, value_log: BatchTable, batch_id: int
) -> DataFrame:
    """Count this batch's values for hot keys, backfilling earlier batches for newly hot keys."""
    new_values_df = value_log.batch(batch_id)
    was_hot_expr = f"_rows - count > {HOT_KEY_THRESHOLD} AS was_heavy"
    keys_df = checkpoint(
        hot_keys_df.join(new_values_df.groupBy(KEY).count(), KEY).selectExpr(
            KEY, was_hot_expr
        )
    )
    lookup_df = broadcast_if_small(keys_df, measure_size_bytes(keys_df))
    uncounted_df = new_values_df.join(lookup_df, KEY, "left_semi")
    if (newly_hot_df := lookup_df.filter("NOT was_heavy")).count():
        backfill_df = (
            value_log.rows()
            .filter(f"{BATCH} < {batch_id}")
            .filter(build_key_range_filter(newly_hot_df, KEY))
        )
        uncounted_df = uncounted_df.union(
            backfill_df.drop(BATCH).join(newly_hot_df, KEY, "left_semi")
        )
    exploded_df = uncounted_df.selectExpr(
        KEY, "posexplode(_values) AS (slot, value)"
    ).dropna()
    return exploded_df.groupBy(*exploded_df.columns).count()


def _compute_exact_medians(hot_keys_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Return one row per hot key, with an ``_exact`` map from slot to exact median."""
    quantiles_df = hot_keys_df.selectExpr(
        KEY, "_sizes", "posexplode(_points) AS (slot, _own)"
    )
    brackets_df = quantiles_df.selectExpr(
        KEY, "slot", "_sizes[slot] _n", "slice(_own, 3, 2) _bracket"
    )
    medians_df = medians_from_brackets(
        counts_df, checkpoint(brackets_df), [KEY, "slot"], quote_identifier("count")
    )
    return medians_df.groupBy(KEY).agg(
        F.expr("map_from_entries(collect_list((slot, median))) _exact")
    )
