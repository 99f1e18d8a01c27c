"""Jobs that randomly split or shuffle applications, seeded for reproducibility."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.profile import deduplicate_profiles
from riskloom.models.validation import FOLD_SEED
from riskloom.operators import splits
from riskloom.plans.inputs import SEED
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import checkpoint


def stratified_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the labelled applications 80/20, stratified by label to preserve the default rate."""
    return splits.stratified_split(_load_labels(spark, data_dir), KEY, LABEL, 0.8, seed)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Split the labelled applications 70/20/10 into train, validation and test sets."""
    return splits.holdout_split(_load_labels(spark, data_dir), KEY, seed)


def kfold_assign(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = FOLD_SEED
) -> DataFrame:
    """Assign the labelled applications to cross-validation folds of exact sizes."""
    return splits.assign_folds(_load_labels(spark, data_dir), KEY, folds, seed)


def permute_column(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Permute the second external rating across all profiles, leaving other columns unchanged."""
    rating_column = "external_scoring_rating_2"
    data = DataFolder(spark, data_dir)
    profiles_df = data.table("client_profile").select(
        KEY, "total_salary", rating_column
    )
    permuted_df = splits.with_permuted_columns(
        checkpoint(deduplicate_profiles(profiles_df)), KEY, [KEY, rating_column], seed
    )
    return permuted_df.selectExpr(
        *profiles_df.columns,
        f"donor.{KEY} AS donor_number",
        f"donor.{rating_column} AS shuffled_rating",
    )


def _load_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).train.select(KEY, LABEL)
