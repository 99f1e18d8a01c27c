"""Feature tables and models used as job inputs."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from riskloom.features.table import build_features, build_named_features
from riskloom.models.trees import Ensemble, load_model, get_used_features
from riskloom.sources.tables import DataFolder, SideTables
from riskloom.sources.workspace import stage

SEED = 44452


def build_labelled_features(data: DataFolder) -> DataFrame:
    """Build the feature table for labelled applications and materialise it for reuse."""
    return stage(build_features(data.train, data.sides))


def build_all_features(data: DataFolder) -> DataFrame:
    """Build the feature table for train and test applications and materialise it for reuse."""
    return stage(build_features(data.applications, data.sides))


def build_model_features(
    applications_df: DataFrame,
    side_tables: SideTables,
    ensembles: Iterable[Ensemble],
    extra_features: Sequence[str] = (),
) -> DataFrame:
    """Build only the features that the ensembles split on, plus ``extra_features``."""
    return build_named_features(
        applications_df, side_tables, [*get_used_features(ensembles), *extra_features]
    )


def load_stored_model(
    data: DataFolder, name: str, model_path: str | None = None
) -> Ensemble:
    """Load the named model from ``model_path``, defaulting to the ``model_trees`` table."""
    trees_df = (
        data.spark.read.parquet(model_path) if model_path else data.table("model_trees")
    )
    return load_model(trees_df, name)
