"""Jobs that enrich tables using lookup joins."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.profile import deduplicate_profiles
from riskloom.functions.scalars import safe_divide
from riskloom.operators.columns import nullify_non_finite
from riskloom.operators.joins import lookup_join
from riskloom.sources.schemas import DATASET, KEY, LOAN_KEY
from riskloom.sources.tables import DataFolder

_TERM_KEYS = ("region_code", "name_contract_type")


def payments_with_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each payment to every history record for its loan."""
    payments_df, history_df = DataFolder(spark, data_dir).tables(
        "payments", "applications_history"
    )
    return lookup_join(payments_df, history_df, [KEY, LOAN_KEY])


def lending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lending terms to each application using a null-safe join on region and product."""
    return _with_terms(DataFolder(spark, data_dir)).drop("amount_credit")


def over_limit_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return applications whose credit amount exceeds the limit for their region and product."""
    return _with_terms(DataFolder(spark, data_dir), transform=_filter_over_limit)


def _with_terms(
    data: DataFolder, transform: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    profiles_df, terms_df = data.tables("client_profile", "region_terms")
    enriched_df = data.applications.join(deduplicate_profiles(profiles_df), KEY, "left")
    applications_df = enriched_df.select(DATASET, KEY, *_TERM_KEYS, "amount_credit")
    return lookup_join(
        applications_df, terms_df, _TERM_KEYS, match_nulls=True, transform=transform
    )


def _filter_over_limit(joined: DataFrame) -> DataFrame:
    return (
        nullify_non_finite(joined)
        .filter("amount_credit > credit_limit")
        .selectExpr(
            DATASET,
            KEY,
            "amount_credit",
            "credit_limit",
            "amount_credit - credit_limit AS excess",
            f"{safe_divide('amount_credit', 'credit_limit')} AS limit_ratio",
        )
    )
