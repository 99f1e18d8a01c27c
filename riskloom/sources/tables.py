"""Load input tables from a data directory."""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import quote_identifiers
from riskloom.operators.columns import lowercase_columns, require_columns
from riskloom.session import run_concurrently
from riskloom.sources.csv_tables import read_csv
from riskloom.sources.schemas import DATASET, FILE_SCHEMAS, KEY, LABEL
from riskloom.sources.workspace import glob_paths

# Maps each of the five input tables to its CSV base name.
INPUT_TABLES = {
    "train_applications": "train",
    "test_applications": "test",
    "client_profile": "client_profile",
    "payments": "payments",
    "applications_history": "applications_history",
}


@dataclass(frozen=True)
class SideTables:
    """Supplementary applicant tables used to enrich applications."""

    profiles: DataFrame
    payments: DataFrame
    history: DataFrame

    def applicants(self) -> DataFrame:
        """Return the distinct non-null applicant keys across all side tables."""
        profiles, payments, history = (df.select(KEY) for df in vars(self).values())
        return profiles.union(payments).union(history).dropna().distinct()


class DataFolder:
    """A data directory with one ``NAME.parquet`` or ``NAME.csv`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def table(self, name: str) -> DataFrame:
        """Read a table and lowercase its column names. Parquet takes precedence over CSV."""
        parquet_path = f"{self.path}/{name}.parquet"
        if glob_paths(self.spark, parquet_path):
            return lowercase_columns(self.spark.read.parquet(parquet_path))
        csv_name = INPUT_TABLES.get(name, name)
        for csv_path in (f"{self.path}/{name}.csv", f"{self.path}/{csv_name}.csv"):
            if glob_paths(self.spark, csv_path):
                return read_csv(self.spark, csv_path, FILE_SCHEMAS.get(csv_name))
        raise FileNotFoundError(
            f"{self.path} holds neither {name}.parquet nor {csv_name}.csv"
        )

    def tables(self, *names: str) -> list[DataFrame]:
        """Read multiple tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name) for name in names)
        )

    @cached_property
    def train(self) -> DataFrame:
        """The labelled applications."""
        return require_columns(
            self.table("train_applications"), [KEY, LABEL], "train_applications"
        )

    @cached_property
    def test(self) -> DataFrame:
        """The applications to score."""
        return require_columns(
            self.table("test_applications"), [KEY], "test_applications"
        )

    @cached_property
    def applications(self) -> DataFrame:
        """The union of train and test applications, tagged by ``dataset``. Test labels are null."""
        feature_columns = [
            column for column in self.train.columns if column not in (KEY, LABEL)
        ]
        test_df = require_columns(self.test, feature_columns, "test_applications")
        return self.train.selectExpr(
            f"'train' AS {DATASET}", KEY, LABEL, *quote_identifiers(feature_columns)
        ).union(
            test_df.selectExpr(
                "'test'", KEY, "NULL", *quote_identifiers(feature_columns)
            )
        )

    @cached_property
    def sides(self) -> SideTables:
        """The client profile, payment and application history tables."""
        return SideTables(
            *self.tables("client_profile", "payments", "applications_history")
        )
