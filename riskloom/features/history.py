"""Application history features: category level counts and aggregates by contract status."""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import array, literal_array, double, quote_identifiers
from riskloom.operators.columns import columns_except, require_columns, with_columns
from riskloom.operators.group_stats import (
    PackedColumns,
    Stat,
    approx_group_stats,
    group_stats,
    packed_group_stats,
)
from riskloom.operators.levels import Level, as_categories, find_levels, sort_levels
from riskloom.sources.schemas import HISTORY_AMOUNTS, HISTORY_DAYS, KEY, LOAN_KEY
from riskloom.transforms.kinds import FeatureTypeCaster

PREFIX = "ah_"
ROW_COUNT = "ah_prev_application_number_count"

# Categorical columns whose levels are counted, in feature order.
CATEGORIES = (
    "name_contract_type",
    "name_contract_status",
    "name_payment_type",
    "code_reject_reason",
    "name_type_suite",
    "name_client_type",
    "name_goods_category",
    "name_portfolio",
    "name_product_type",
    "name_yield_group",
    "nflag_insured_on_approval",
)

_GOODS_CREDIT_DIFF = "diff_amount_goods_amount_credit"
MEASURES = (*HISTORY_AMOUNTS, *HISTORY_DAYS, _GOODS_CREDIT_DIFF)
REQUIRED_COLUMNS = (KEY, *CATEGORIES, *HISTORY_AMOUNTS, *HISTORY_DAYS)

# Filter condition for each status group that is aggregated. None selects all rows.
STATUS_FILTERS = {
    "Canceled": "name_contract_status = 'Canceled'",
    "Approved": "name_contract_status = 'Approved'",
    "All": None,
}

# Maps each feature name suffix to its aggregate function.
STATISTICS = {
    "min": "min",
    "max": "max",
    "mean": "mean",
    "nanmedian": "median",
    "var": "var",
}

_ROW_COUNT_STAT = Stat(ROW_COUNT, "count")
_STATUS_STATS = tuple(
    Stat(f"{PREFIX}{status}_{measure}_{suffix}", agg_func, measure, condition)
    for status, condition in STATUS_FILTERS.items()
    for measure in MEASURES
    for suffix, agg_func in STATISTICS.items()
)
STATS = (_ROW_COUNT_STAT, *_STATUS_STATS)
FIXED_FEATURES = tuple(stat.name for stat in STATS)


def prepare_history(history: DataFrame) -> DataFrame:
    """Cast categories to non-null strings and measures to finite doubles; add goods minus credit."""
    require_columns(history, REQUIRED_COLUMNS, "applications_history")
    measures = {
        column: finite_or_null(double(column))
        for column in HISTORY_AMOUNTS + HISTORY_DAYS
    }
    measures[_GOODS_CREDIT_DIFF] = finite_or_null(
        f"{double('amount_goods_payment')} - amount_credit"
    )
    return with_columns(as_categories(history, CATEGORIES), measures)


def find_categorical_columns(history: DataFrame) -> Sequence[str]:
    """Return the columns that are strings or have fewer than ten distinct values.

    Key columns and ``received_at`` are excluded.
    """
    columns = columns_except(history, KEY, LOAN_KEY, "received_at")
    return FeatureTypeCaster(columns).fit(history).categorical


def collect_history_levels(history: DataFrame) -> list[Level]:
    """Collect the sorted levels of the ``CATEGORIES`` columns across the whole table."""
    return find_levels(prepare_history(history), CATEGORIES)


def count_column(level: Level) -> str:
    """Return the name of the count column for a category level."""
    return f"{PREFIX}{level.name}_count"


def parse_levels_from_features(features: Iterable[str]) -> list[Level]:
    """Parse category levels from count feature names, whether or not they occur in the data."""
    return sort_levels(
        (
            Level(
                column,
                feature.removeprefix(f"{PREFIX}{column}_").removesuffix("_count"),
            )
            for feature in features
            for column in CATEGORIES
            if feature.startswith(f"{PREFIX}{column}_") and feature.endswith("_count")
        ),
        CATEGORIES,
    )


def aggregate_history(
    history: DataFrame,
    levels: Sequence[Level] = (),
    applications: DataFrame | None = None,
    features: Collection[str] | None = None,
) -> PackedColumns:
    """Compute a count per given level, the row count and 195 statistics in one aggregation.

    If given, ``applications`` restricts the keys to aggregate and ``features`` the statistics.
    """
    counts = [
        Stat(count_column(level), "count", where=level.condition) for level in levels
    ]
    stats = [stat for stat in STATS if features is None or stat.name in features]
    return packed_group_stats(
        prepare_history(history), [KEY], [*counts, *stats], PREFIX, applications
    )


def level_counts(history: DataFrame, levels: Sequence[Level]) -> DataFrame:
    """Return one row per key with a count column for each level."""
    return aggregate_history(history, levels, features=()).unpack([KEY])


def compute_approx_medians(history: DataFrame) -> DataFrame:
    """Compute the row count and the 39 approximate (sketch-based) medians per key."""
    medians = [stat for stat in _STATUS_STATS if stat.function == "median"]
    return approx_group_stats(
        prepare_history(history), [KEY], [_ROW_COUNT_STAT, *medians]
    )


def aggregate_by_category(history: DataFrame, category_col: str) -> DataFrame:
    """Compute five statistics, with one row per applicant, non-null category value and measure."""
    stats = [
        Stat(f"{measure}_{agg_func}", agg_func, measure)
        for measure in MEASURES
        for agg_func in STATISTICS.values()
    ]
    keys = [KEY, category_col]
    wide_df = group_stats(
        prepare_history(history.dropna(subset=[category_col])), keys, stats
    )
    value_cols = [f"{agg_func}_value" for agg_func in STATISTICS.values()]
    return _unpivot_measures(wide_df, keys, stats, value_cols).select(
        *keys, "measure", *value_cols
    )


def unpivot_history_stats(wide_df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Unpivot the ``aggregate_history`` columns to one row per status group and measure."""
    value_cols = [f"{suffix}_value" for suffix in STATISTICS]
    long_df = _unpivot_measures(
        wide_df, [*id_cols, ROW_COUNT], _STATUS_STATS, value_cols
    )
    slice_expr = (
        f"{literal_array(STATUS_FILTERS)}[_place DIV {len(MEASURES)}] AS slice_name"
    )
    return long_df.selectExpr(*id_cols, slice_expr, "measure", ROW_COUNT, *value_cols)


def _unpivot_measures(
    wide_df: DataFrame,
    id_cols: Sequence[str],
    stats: Sequence[Stat],
    value_cols: Sequence[str],
) -> DataFrame:
    stride = len(value_cols)
    packed_df = wide_df.selectExpr(
        *id_cols, f"{array(quote_identifiers(stat.name for stat in stats))} AS _stats"
    )
    exploded_df = packed_df.selectExpr(
        "*", f"explode(sequence(0, {len(stats) // stride - 1})) AS _place"
    )
    return exploded_df.selectExpr(
        *id_cols,
        "_place",
        f"{literal_array(MEASURES)}[_place % {len(MEASURES)}] AS measure",
        *(
            f"_stats[_place * {stride} + {offset}] AS {name}"
            for offset, name in enumerate(value_cols)
        ),
    )
