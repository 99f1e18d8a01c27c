"""Area under the ROC curve (AUC), computed exactly or with a guaranteed error bound.

The AUC is the fraction of (positive, negative) pairs in which the positive scores higher, with ties
counted as 0.5. Pairs are never materialized. Each score range is summarized by its counts of
positives, negatives and concordant pairs (``wins``), which can be merged across adjacent ranges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import magnitude_bucket
from riskloom.functions.sql import double, quote_identifier, quote_identifiers
from riskloom.sources.workspace import checkpoint

# Scores are aggregated hierarchically: fine ranges, coarse ranges, then the total. These bit widths
# cap each window partition at about four million rows, regardless of the score distribution.
_FINE_BITS = 30
_COARSE_BITS = 10
_ESTIMATE_BITS = (10, 14)


def roc_auc(
    scored_df: DataFrame, label: str, score: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` per group, along with ``n_scored`` and ``n_positive``.

    Rows without a score are skipped. The AUC is null if either class is missing from the group.
    """
    score_counts_df = _class_counts(scored_df, label, score, group_by, "_score")
    fine_ranges_df = _merge_ranges(
        score_counts_df, group_by, magnitude_bucket("position", _FINE_BITS)
    )
    coarse_ranges_df = _merge_ranges(
        fine_ranges_df, group_by, f"shiftright(position, {_FINE_BITS - _COARSE_BITS})"
    )
    return auc_from_ranges(coarse_ranges_df, group_by)


def approx_roc_auc(
    scored_df: DataFrame,
    label: str,
    score: str,
    group_by: Sequence[str] = (),
    max_error: float = 0.001,
) -> DataFrame:
    """Approximate ``roc_auc`` within ``max_error`` using a histogram instead of sorting the scores.

    Only pairs with different scores in the same bin contribute error, 0.5 each. If the resulting
    bound exceeds ``max_error``, retry with narrower bins, then fall back to the exact AUC.
    """
    scored_df = checkpoint(
        scored_df.select(*quote_identifiers([*group_by, label, score]))
    )
    for bits in _ESTIMATE_BITS:
        mixed_scores_expr = "min(_score) < max(_score) AS mixed"
        bins_df = checkpoint(
            _class_counts(
                scored_df,
                label,
                score,
                group_by,
                magnitude_bucket("_score", bits),
                [mixed_scores_expr],
            )
        )
        error_bound_expr = "try_divide(sum(IF(mixed, wins, 0)), double(sum(positives)) * sum(negatives))"
        error_bounds_df = bins_df.groupBy(*group_by).agg(
            F.expr(f"{error_bound_expr} AS error")
        )
        if error_bounds_df.filter(F.col("error") > max_error).isEmpty():
            return auc_from_ranges(bins_df, group_by)
    return roc_auc(scored_df, label, score, group_by)


def auc_from_ranges(ranges_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the AUC from per-range ``position``, ``positives``, ``negatives`` and ``wins``."""
    return _total(ranges_df, group_by).selectExpr(
        *quote_identifiers(group_by),
        "coalesce(positives + negatives, 0) AS n_scored",
        "coalesce(positives, 0) AS n_positive",
        "try_divide(wins, double(positives) * negatives) AS auc",
    )


def _class_counts(
    scored_df: DataFrame,
    label: str,
    score: str,
    group_by: Sequence[str],
    position_expr: str,
    extra_aggregates: Sequence[str] = (),
) -> DataFrame:
    projected_df = scored_df.selectExpr(
        *quote_identifiers(group_by),
        f"{quote_identifier(label)} AS _label",
        f"nanvl({double(quote_identifier(score))}, NULL) AS _score",
    )
    counts_df = projected_df.groupBy(
        *group_by, F.expr(f"{position_expr} AS position")
    ).agg(
        F.expr("count(IF(_label = 1, _score, NULL)) AS positives"),
        F.expr("count(IF(_label = 0, _score, NULL)) AS negatives"),
        *map(F.expr, extra_aggregates),
    )
    return counts_df.selectExpr("*", "double(positives) * negatives / 2 AS wins")


def _merge_ranges(
    ranges_df: DataFrame, group_by: Sequence[str], parent_expr: str
) -> DataFrame:
    merged_df = _total(
        ranges_df.selectExpr("*", f"{parent_expr} AS _parent"), [*group_by, "_parent"]
    )
    return merged_df.withColumnRenamed("_parent", "position")


def _total(ranges_df: DataFrame, group_by: Sequence[str]) -> DataFrame:
    cumulative_window = (
        Window.partitionBy(*group_by)
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        ranges_df.withColumn("_so_far", F.sum("negatives").over(cumulative_window))
        .groupBy(*group_by)
        .agg(
            F.expr("sum(positives) AS positives"),
            F.expr("sum(negatives) AS negatives"),
            F.expr("sum(wins + double(positives) * (_so_far - negatives)) AS wins"),
        )
    )
