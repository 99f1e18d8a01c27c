"""Delinquency features (payment delays and shortfalls), per payment and per applicant."""

from collections.abc import Collection

from pyspark.sql import DataFrame

from riskloom.functions.scalars import finite_or_null, safe_divide
from riskloom.functions.sql import double
from riskloom.operators.columns import require_columns, with_columns
from riskloom.operators.group_stats import PackedColumns, Stat, packed_group_stats
from riskloom.sources.schemas import KEY

PREFIX = "p_"

# Days-past-due thresholds. A payment is flagged for each threshold it exceeds.
DAYS_PAST_DUE = (30, 90, 181, 365)

_INPUT_COLUMNS = (
    "days_instalment",
    "days_entry_payment",
    "amt_instalment",
    "amt_payment",
)
_DELTA_EXPRS = {
    "diff_days": finite_or_null("days_entry_payment - days_instalment"),
    "diff_amt": finite_or_null("amt_instalment - amt_payment"),
}
_UNPAID_RATIO = safe_divide("diff_amt", "amt_instalment")
_DEBT_EXPRS = {
    "overdue_debt": "IF(diff_amt < 0, 0D, diff_amt)",
    # Any overpayment maps to -1, even when the instalment amount is zero.
    "ratio_overdue_debt": (
        f"IF(coalesce({_UNPAID_RATIO}, diff_amt) < 0, -1D, {finite_or_null(_UNPAID_RATIO)})"
    ),
}
_FLAG_CONDITIONS = {
    "flag_overdue_debt": "diff_days > 0 OR diff_amt > 0",
    **{f"flag_overdue_debt_{days}": f"diff_days > {days}" for days in DAYS_PAST_DUE},
}

FLAGS = tuple(_FLAG_CONDITIONS)
DERIVED_COLUMNS = (*_DELTA_EXPRS, *_DEBT_EXPRS, *FLAGS)
REQUIRED_COLUMNS = (KEY, *_INPUT_COLUMNS)


def _build_stats(measure: str, *agg_funcs: str) -> list[Stat]:
    expr = _DEBT_EXPRS.get(measure, measure)
    return [
        Stat(f"{PREFIX}{measure}_{agg_func}", agg_func, expr) for agg_func in agg_funcs
    ]


STATS = (
    *_build_stats("amt_payment", "min", "max", "mean", "median"),
    *_build_stats("diff_days", "min", "max", "count"),
    *(
        Stat(PREFIX + flag, "count", where=condition)
        for flag, condition in _FLAG_CONDITIONS.items()
    ),
    *_build_stats("ratio_overdue_debt", "mean", "min", "max"),
    *_build_stats("overdue_debt", "mean"),
)
FEATURES = tuple(stat.name for stat in STATS)


def add_delinquency_columns(payments: DataFrame) -> DataFrame:
    """Add each payment's delay, shortfall, overdue ratio and 0/1 flags. Supports streaming input.

    An instalment with no recorded payment has a null delay and shortfall, so it is not flagged.
    """
    flags = {
        flag: f"IF({condition}, 1, 0)" for flag, condition in _FLAG_CONDITIONS.items()
    }
    return with_columns(with_deltas(payments), {**_DEBT_EXPRS, **flags})


def payment_stats(
    payments: DataFrame,
    applications: DataFrame | None = None,
    features: Collection[str] | None = None,
) -> PackedColumns:
    """Compute the 16 ``p_`` features, with one row per applicant who has payments.

    If given, ``applications`` restricts the keys to aggregate and ``features`` the statistics.
    """
    stats = [stat for stat in STATS if features is None or stat.name in features]
    return packed_group_stats(with_deltas(payments), [KEY], stats, PREFIX, applications)


def with_deltas(payments: DataFrame) -> DataFrame:
    """Replace non-finite inputs with null and add the delay and shortfall used by ``STATS``."""
    require_columns(payments, REQUIRED_COLUMNS, "payments")
    cleaned_df = with_columns(
        payments, {column: finite_or_null(double(column)) for column in _INPUT_COLUMNS}
    )
    return with_columns(cleaned_df, _DELTA_EXPRS)
