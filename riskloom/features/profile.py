"""Client profile features: bureau requests, external ratings, affordability and expected loss."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.functions import rowwise
from riskloom.functions.scalars import finite_or_null, safe_divide, sentinel_to_null
from riskloom.functions.sql import double, quote_identifier, quote_identifiers
from riskloom.operators.columns import (
    columns_containing,
    columns_except,
    prefix_columns,
    require_columns,
    nullify_non_finite,
    with_columns,
)
from riskloom.operators.group_stats import PackedColumns
from riskloom.sources.schemas import BUREAU_COLUMN_PATTERN, KEY, RATINGS

PREFIX = "cp_"

# Sentinel for an unknown employment length, and the weights of the three external ratings.
DAYS_EMPLOYED_SENTINEL = 365243
RATING_WEIGHTS = (2, 1, 3)

# Maps the aliases used in ratio feature names to profile columns.
_RATIO_OPERANDS = {
    "credit": "amount_credit",
    "annuity": "amount_annuity",
    "salary": "total_salary",
    "age": "age",
    "experience": "days_on_last_job",
    "car": "own_car_age",
    "region_population": "region_population",
}


def deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles to one row per application.

    Rows with the same key are assumed to be identical and are combined before the shuffle.
    """
    return require_columns(profiles, [KEY], "client_profile").dropDuplicates([KEY])


def clean_profiles(profiles: DataFrame) -> DataFrame:
    """Deduplicate profiles and replace non-finite values and the employment sentinel with null."""
    experience_col = _RATIO_OPERANDS["experience"]
    return with_columns(
        nullify_non_finite(deduplicate_profiles(profiles)),
        {experience_col: sentinel_to_null(experience_col, DAYS_EMPLOYED_SENTINEL)},
    )


def profile_features(
    profiles: DataFrame, features: Collection[str] | None = None
) -> PackedColumns:
    """Build the ``cp_`` features: all profile columns plus 29 derived ones, or only ``features``."""
    require_columns(
        profiles, [KEY, *_RATIO_OPERANDS.values(), *RATINGS], "client_profile"
    )
    feature_exprs = {
        **_build_bureau_features(
            quote_identifiers(columns_containing(profiles, BUREAU_COLUMN_PATTERN))
        ),
        **_build_rating_features(),
        **_build_affordability_features(),
        **_build_expected_loss_features(),
    }
    derived_df = with_columns(clean_profiles(profiles), feature_exprs)
    finite_df = with_columns(
        derived_df, {name: finite_or_null(name) for name in feature_exprs}
    )
    prefixed_df = prefix_columns(finite_df, PREFIX, keep=[KEY])
    selected_cols = [
        c for c in columns_except(prefixed_df, KEY) if features is None or c in features
    ]
    return PackedColumns(
        prefixed_df, {column: quote_identifier(column) for column in selected_cols}
    )


def _build_bureau_features(request_cols: Sequence[str]) -> dict[str, str]:
    return {
        "bki_requests_count": rowwise.row_sum(request_cols),
        "bki_kurtosis": rowwise.row_kurtosis(request_cols),
    }


def _build_rating_features() -> dict[str, str]:
    return {
        "external_scoring_prod": rowwise.row_product(RATINGS),
        "external_scoring_weighted": rowwise.row_weighted_sum(RATINGS, RATING_WEIGHTS),
        "external_scoring_rating_min": rowwise.row_min(RATINGS),
        "external_scoring_rating_max": rowwise.row_max(RATINGS),
        "external_scoring_rating_mean": rowwise.row_mean(RATINGS),
        "external_scoring_rating_nanmedian": rowwise.row_median(RATINGS),
        "external_scoring_rating_var": rowwise.row_variance(RATINGS),
    }


def _build_affordability_features() -> dict[str, str]:
    return {
        **_build_ratio_features(["credit"], "annuity"),
        **_build_ratio_features(["annuity", "credit"], "salary"),
        "total_salary_net": f"({double('total_salary')} - amount_annuity)",
        **_build_ratio_features(["annuity", "credit", "salary"], "age"),
        **_build_ratio_features(["salary", "credit", "annuity", "age"], "experience"),
        # This is a product, not a ratio. The name is kept because saved models depend on it.
        "ratio_salary_to_region_population": rowwise.row_product(
            ["total_salary", "region_population"]
        ),
        **_build_ratio_features(["car"], "experience"),
        **_build_ratio_features(["car"], "age"),
    }


def _build_ratio_features(
    numerators: Sequence[str], denominator: str
) -> dict[str, str]:
    return {
        f"ratio_{numerator}_to_{denominator}": safe_divide(
            _RATIO_OPERANDS[numerator], _RATIO_OPERANDS[denominator]
        )
        for numerator in numerators
    }


def _build_expected_loss_features() -> dict[str, str]:
    return {
        f"expected_{horizon}_loss_{index}": rowwise.row_product(
            [rating_col, amount_col]
        )
        for horizon, amount_col in (
            ("total", "amount_credit"),
            ("monthly", "amount_annuity"),
        )
        for index, rating_col in enumerate(RATINGS, start=1)
    }
