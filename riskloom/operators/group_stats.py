"""Skew-tolerant aggregation of many statistics per key in one shuffle, including exact medians.

An exact median needs all of a group's values, so rows are first counted per key to detect hot keys.
The remaining groups are guaranteed to be small and are sorted locally after the shuffle. Rows with
hot keys are never shuffled by key: they are staged once and pre-aggregated map-side, and their
medians are computed by ``operators.medians``. The input is scanned at most three times.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import SUMMARY_STATS, sorted_summary
from riskloom.functions.scalars import finite_or_null, stable_mean
from riskloom.functions.sql import (
    array,
    literal_array,
    quote_identifier,
    quote_identifiers,
)
from riskloom.operators.bounded import broadcast_if_small, measure_size_bytes
from riskloom.operators.cells import explode_finite_values
from riskloom.operators.columns import columns_except
from riskloom.operators.joins import find_hot_keys, filter_hot_keys
from riskloom.operators.medians import MIDDLE, SKETCH_ACCURACY, exact_medians
from riskloom.sources.workspace import checkpoint, staged

MAX_GROUP_ROWS = 100_000

_MIDDLE_PAIR = f"percentile_approx({{0}}, {literal_array(MIDDLE)}, {SKETCH_ACCURACY})"
_AGGREGATES = {
    "count": "count({0})",
    "min": "min({0})",
    "max": "max({0})",
    "mean": stable_mean("avg({0})", "min({0})", "max({0})"),
    "median": f"({_MIDDLE_PAIR}[0] / 2 + {_MIDDLE_PAIR}[1] / 2)",
    "var": "IF(min({0}) = max({0}) AND count({0}) > 1, 0D, "
    + finite_or_null("var_samp({0})")
    + ")",
}


class Stat(NamedTuple):
    """An output column: the count, min, max, mean, median or sample variance of a SQL expression.

    Aggregates the non-null values in rows matching ``where``. All functions except ``count``
    require finite doubles.
    """

    name: str
    function: str
    value: str = "1"
    where: str | None = None

    @property
    def input(self) -> str:
        """The value expression, evaluating to null for rows that do not match ``where``."""
        return _conditional_expr(self.where, self.value)

    @property
    def aggregate(self) -> str:
        """The statistic as a mergeable aggregate expression. Medians are approximate."""
        return _AGGREGATES[self.function].format(self.input)


class PackedColumns(NamedTuple):
    """Per-key values packed into a few columns, with the expression that unpacks each by name.

    Unpacking only after joins keeps rows compact and query plans small.
    """

    table: DataFrame
    columns: dict[str, str]

    def selections(self) -> list[str]:
        """Return the ``selectExpr`` expressions that unpack the columns."""
        return [
            f"{expr} AS {quote_identifier(name)}" for name, expr in self.columns.items()
        ]

    def unpack(self, keys: Sequence[str]) -> DataFrame:
        """Return a DataFrame with the keys and one column per packed value."""
        return self.table.selectExpr(*quote_identifiers(keys), *self.selections())


def group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Aggregate to one row per non-null key, with one column per statistic."""
    return packed_group_stats(df, keys, stats, max_group_rows=max_group_rows).unpack(
        keys
    )


def approx_group_stats(
    df: DataFrame, keys: Sequence[str], stats: Sequence[Stat]
) -> DataFrame:
    """Compute ``group_stats`` with medians approximated within a quantile sketch's rank error.

    Uses a single scan and aggregation, in which hot keys are pre-aggregated map-side.
    """
    aggregates = [
        f"{stat.aggregate} AS {quote_identifier(stat.name)}" for stat in stats
    ]
    return _aggregate(df.dropna(subset=list(keys)), keys, aggregates)


def packed_group_stats(
    df: DataFrame,
    keys: Sequence[str],
    stats: Sequence[Stat],
    prefix: str = "_",
    only: DataFrame | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> PackedColumns:
    """Compute ``group_stats`` as packed columns whose names start with ``prefix``.

    If ``only`` is given, the result is restricted to the keys it contains.
    """
    keys = list(keys)
    layout = _StatsLayout(stats, prefix)
    df = df.filter(
        " AND ".join(f"{key} IS NOT NULL" for key in quote_identifiers(keys))
    )

    def filter_requested_keys(input_df: DataFrame) -> DataFrame:
        return (
            input_df
            if only is None
            else input_df.join(only.select(*keys), keys, "left_semi")
        )

    if not layout.slices:
        stats_df = filter_requested_keys(
            _aggregate(df, keys, layout.mergeable_aggregates())
        )
    elif (hot_keys_df := find_hot_keys(df, keys, max_group_rows)) is None:
        stats_df = _aggregate_small_groups(filter_requested_keys(df), keys, layout)
    else:
        # Add a placeholder row for each hot key so that the result stays partitioned by key.
        small_groups_df = df.join(hot_keys_df, keys, "left_anti")
        padded_df = small_groups_df.unionByName(
            hot_keys_df.select(*keys), allowMissingColumns=True
        )
        stats_df = _aggregate_small_groups(
            filter_requested_keys(padded_df), keys, layout
        )
        if (
            requested_hot_keys_df := (
                hot_keys_df
                if only is None
                else filter_hot_keys(hot_keys_df, only, keys)
            )
        ) is not None:
            with staged(
                df.join(requested_hot_keys_df, keys, "left_semi")
            ) as hot_groups_df:
                stats_df = _replace_rows_by_key(
                    stats_df,
                    checkpoint(_aggregate_hot_groups(hot_groups_df, keys, layout)),
                    keys,
                )
    return PackedColumns(stats_df, {stat.name: layout.place_of(stat) for stat in stats})


class _MedianSpec(NamedTuple):
    """Median input expressions that share a filter, and the column that holds their summaries."""

    column: str
    where: str | None
    values: list[str]


class _StatsLayout:
    """Maps each statistic to a packed column: sorted summaries, counts or other aggregates."""

    def __init__(self, stats: Sequence[Stat], prefix: str):
        median_inputs = list(
            dict.fromkeys((s.where, s.value) for s in stats if s.function == "median")
        )
        self.slices = [
            _MedianSpec(
                f"{prefix}slice_{i}",
                where,
                [value for condition, value in median_inputs if condition == where],
            )
            for i, where in enumerate(
                dict.fromkeys(condition for condition, _ in median_inputs)
            )
        ]
        count_stats = [s for s in stats if s.function == "count"]
        other_stats = [
            s
            for s in stats
            if s.function != "count" and (s.where, s.value) not in median_inputs
        ]
        mergeable = {f"{prefix}counts": count_stats, f"{prefix}others": other_stats}
        self.mergeable = {
            column: column_stats
            for column, column_stats in mergeable.items()
            if column_stats
        }

    def mergeable_aggregates(self) -> list[str]:
        columns = self.mergeable.items()
        return [
            f"{array(stat.aggregate for stat in column_stats)} AS {name}"
            for name, column_stats in columns
        ]

    def place_of(self, stat: Stat) -> str:
        for column, column_stats in self.mergeable.items():
            if stat in column_stats:
                return f"get({column}, {column_stats.index(stat)})"
        column, _, values = next(
            spec for spec in self.slices if spec.where == stat.where
        )
        return f"get(get({column}, {values.index(stat.value)}), {SUMMARY_STATS.index(stat.function)})"


def _conditional_expr(condition: str | None, value: str) -> str:
    return value if condition is None else f"IF({condition}, {value}, NULL)"


def _aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[str]
) -> DataFrame:
    if not aggregates:
        return df.select(*keys).distinct()
    return df.groupBy(*keys).agg(*map(F.expr, aggregates))


def _aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], layout: _StatsLayout
) -> DataFrame:
    collect_exprs, summary_exprs = [], []
    for column, where, values in layout.slices:
        if len(values) == 1:
            element_expr = values[0]
            arrays_expr = f"array({column})"
        else:
            element_expr = (
                f"struct({', '.join(f'{v} AS v{n}' for n, v in enumerate(values))})"
            )
            fields_expr = array(f"{column}.v{n}" for n in range(len(values)))
            arrays_expr = f"transform({fields_expr}, _values -> array_compact(_values))"
        sorted_expr = f"transform({arrays_expr}, _values -> sort_array(_values))"
        summary_expr = (
            f"transform({sorted_expr}, _sorted -> {sorted_summary('_sorted')})"
        )
        collect_exprs.append(
            f"collect_list({_conditional_expr(where, element_expr)}) AS {column}"
        )
        summary_exprs.append(
            f"IF(size({column}) = 0, NULL, {summary_expr}) AS {column}"
        )
    # Repartition before aggregating, as raw rows are narrower than hundreds of partial aggregates.
    grouped_df = _aggregate(
        df.repartition(*keys), keys, [*layout.mergeable_aggregates(), *collect_exprs]
    )
    return grouped_df.selectExpr(
        *quote_identifiers(keys), *layout.mergeable, *summary_exprs
    )


def _replace_rows_by_key(
    target_df: DataFrame, updates_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Replace rows of ``target_df`` with the matching rows of the small ``updates_df``."""
    packed_df = updates_df.selectExpr(*quote_identifiers(keys), "struct(*) AS _better")
    joined_df = target_df.join(
        broadcast_if_small(packed_df, measure_size_bytes(packed_df)), keys, "left"
    )
    value_exprs = (
        f"IF(_better IS NULL, {c}, _better.{c}) AS {c}"
        for c in columns_except(target_df, *keys)
    )
    return joined_df.selectExpr(*quote_identifiers(keys), *value_exprs)


def _aggregate_hot_groups(
    df: DataFrame, keys: list[str], layout: _StatsLayout
) -> DataFrame:
    value_exprs, summary_exprs = [], []
    for column, where, values in layout.slices:
        slot_range_expr = (
            f"sequence({len(value_exprs)}, {len(value_exprs) + len(values) - 1})"
        )
        summary_exprs.append(
            f"transform({slot_range_expr}, _slot -> try_element_at(_by_slot, _slot)) AS {column}"
        )
        value_exprs += [_conditional_expr(where, value) for value in values]
    values_df = explode_finite_values(df, value_exprs, keys)
    extra_aggregates = [
        f"{_AGGREGATES[f].format('value')} AS {f}"
        for f in SUMMARY_STATS
        if f != "median"
    ]
    slot_stats_df = exact_medians(values_df, [*keys, "slot"], extra_aggregates)
    slot_map_expr = f"map_from_entries(collect_list(struct(slot, {array(SUMMARY_STATS)}))) AS _by_slot"
    key_stats_df = _aggregate(slot_stats_df, keys, [slot_map_expr]).selectExpr(
        *quote_identifiers(keys), *summary_exprs
    )
    return _aggregate(df, keys, layout.mergeable_aggregates()).join(
        key_stats_df, keys, "left"
    )
