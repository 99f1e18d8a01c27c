"""The wide feature table: applications joined with their profile, payment and history features."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from riskloom.features import history, payments
from riskloom.features.profile import profile_features
from riskloom.functions.sql import quote_identifiers
from riskloom.operators.columns import (
    columns_except,
    feature_columns,
    feature_name,
    require_columns,
    nullify_non_finite,
)
from riskloom.operators.group_stats import PackedColumns
from riskloom.operators.levels import Level
from riskloom.session import run_concurrently
from riskloom.sources.schemas import DATASET, KEY, LABEL
from riskloom.sources.tables import SideTables

ID_COLUMNS = (DATASET, KEY, LABEL)


def build_features(
    applications: DataFrame,
    side_tables: SideTables,
    levels: Sequence[Level] | None = None,
) -> DataFrame:
    """Build all features for each application, with nulls where a side table has no match.

    Pass ``levels`` to reproduce the count columns of a previous run. By default, levels are
    collected from the history table.
    """
    return _enrich(applications, side_tables, levels, None)


def build_named_features(
    applications: DataFrame, side_tables: SideTables, features: Collection[str]
) -> DataFrame:
    """Build only the given features, such as a model's inputs. Raise if any cannot be built."""
    enriched_df = _enrich(
        applications,
        side_tables,
        history.parse_levels_from_features(features),
        set(features),
    )
    feature_columns(enriched_df, features)
    return enriched_df


def get_all_feature_names(
    applications: DataFrame, side_tables: SideTables
) -> list[str]:
    """Return the names of the features ``build_features`` would produce, without computing them."""
    return [
        *get_feature_columns(applications),
        *profile_features(side_tables.profiles).columns,
        *payments.FEATURES,
        *(
            feature_name(history.count_column(lv))
            for lv in history.collect_history_levels(side_tables.history)
        ),
        *history.FIXED_FEATURES,
    ]


def join_features(applications: DataFrame, *feature_groups: PackedColumns) -> DataFrame:
    """Left-join and unpack feature groups, each of which has at most one row per application."""
    joined_df = applications
    for group in feature_groups:
        if group.columns:
            # Use a sort-merge join: each group scales with the data and is already partitioned by
            # the join key.
            joined_df = joined_df.join(group.table.hint("merge"), KEY, "left")
    feature_exprs = [expr for group in feature_groups for expr in group.selections()]
    return joined_df.selectExpr(
        *quote_identifiers(applications.columns), *feature_exprs
    )


def get_feature_columns(df: DataFrame) -> list[str]:
    """Return the feature columns of a feature table, in schema order."""
    return columns_except(df, *ID_COLUMNS)


def get_category_levels(df: DataFrame) -> list[Level]:
    """Return the category levels that have a count column in a feature table."""
    return history.parse_levels_from_features(map(feature_name, df.columns))


def get_fixed_feature_columns(df: DataFrame) -> list[str]:
    """Return all feature columns except the data-dependent level counts."""
    return columns_except(
        df, *ID_COLUMNS, *map(history.count_column, get_category_levels(df))
    )


def filter_train_rows(df: DataFrame) -> DataFrame:
    """Return the labelled training rows of a combined train/test table."""
    return df.filter(f"{DATASET} = 'train'").drop(DATASET)


def filter_unlabelled_rows(df: DataFrame) -> DataFrame:
    """Return the test rows to be scored from a combined train/test table."""
    return df.filter(f"{DATASET} = 'test'").drop(DATASET, LABEL)


def _enrich(
    applications: DataFrame,
    side_tables: SideTables,
    levels: Sequence[Level] | None,
    features: Collection[str] | None,
) -> DataFrame:
    require_columns(applications, [KEY], "the applications")

    def build_history_features() -> PackedColumns:
        resolved_levels = (
            history.collect_history_levels(side_tables.history)
            if levels is None
            else levels
        )
        return history.aggregate_history(
            side_tables.history, resolved_levels, applications, features
        )

    feature_groups = run_concurrently(
        applications.sparkSession,
        lambda: profile_features(side_tables.profiles, features),
        lambda: payments.payment_stats(side_tables.payments, applications, features),
        build_history_features,
    )
    return join_features(nullify_non_finite(applications), *feature_groups)
