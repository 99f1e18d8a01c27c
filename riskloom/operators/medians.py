"""Distributed medians for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal_array
from riskloom.operators.bounded import broadcast_if_small, measure_size_bytes
from riskloom.operators.ranking import running_total
from riskloom.sources.workspace import checkpoint

# At this accuracy, the quantile sketch has a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000
# Quantiles that select the lower and upper middle values.
MIDDLE = (0.5, 0.5 + 1e-9)
BRACKET_QUANTILES = (0.5 - 4 / SKETCH_ACCURACY, 0.5 + 4 / SKETCH_ACCURACY)


def approx_medians(values_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate the ``median`` of ``value`` per group in one pass, within the sketch's rank error."""
    median_expr = f"percentile_approx(value, 0.5D, {SKETCH_ACCURACY}) AS median"
    return values_df.groupBy(*keys).agg(F.expr(median_expr))


def exact_medians(
    values_df: DataFrame, keys: Sequence[str], extra_aggregates: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``median`` of ``value`` per group, averaging the two middle values.

    Values must be finite. The first pass uses a quantile sketch to bracket each median and computes
    ``extra_aggregates``. The second collapses the values below and above the bracket into one count
    each before the shuffle. Only about 0.1% of the rows remain to be ranked, partitioned by range.
    """
    keys = list(keys)
    bracket_expr = f"percentile_approx(value, {literal_array(BRACKET_QUANTILES)}, {SKETCH_ACCURACY}) AS _bracket"
    aggregates = map(F.expr, [*extra_aggregates, "count(*) AS _n", bracket_expr])
    summary_df = checkpoint(values_df.groupBy(*keys).agg(*aggregates))
    medians_df = medians_from_brackets(
        values_df, summary_df.select(*keys, "_n", "_bracket"), keys
    )
    return (
        summary_df.drop("_n", "_bracket").join(medians_df, keys)
        if extra_aggregates
        else medians_df
    )


def medians_from_brackets(
    values_df: DataFrame, brackets_df: DataFrame, keys: list[str], weight: str = "1"
) -> DataFrame:
    """Compute each group's exact ``median`` from its materialized size ``_n`` and ``_bracket``."""
    collapsed_expr = (
        "CASE WHEN value < _bracket[0] THEN double('-inf')"
        " WHEN value > _bracket[1] THEN double('inf') ELSE value END AS value"
    )
    counts_df = (
        values_df.join(
            broadcast_if_small(brackets_df, measure_size_bytes(brackets_df)), keys
        )
        .groupBy(*keys, "_n", F.expr(collapsed_expr))
        .agg(F.expr(f"sum({weight}) AS _rows"))
    )
    median_expr = " + ".join(
        f"min(IF(_rank >= {middle_rank}, value, NULL)) / 2"
        for middle_rank in ("(_n + 1) DIV 2", "_n DIV 2 + 1")
    )
    checked_median_expr = f"IF(abs({median_expr}) < double('inf'), {median_expr}, raise_error('median outside bracket'))"
    ranked_df = running_total(counts_df, keys, ["value"], "_rows", "_rank")
    return ranked_df.groupBy(*keys).agg(F.expr(f"{checked_median_expr} AS median"))
