"""Incremental refresh of stored results, using checksums for change detection.

Each stored row has a checksum of all its inputs. A refresh recomputes the applications whose
checksum has changed, so it needs no ingestion timestamps, picks up late-arriving and corrected
rows, and is idempotent.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features import history
from riskloom.features.table import build_features, get_category_levels
from riskloom.functions.sql import quote_identifier, quote_identifiers
from riskloom.operators.columns import with_columns
from riskloom.operators.levels import sort_levels
from riskloom.sources.batches import BatchTable
from riskloom.sources.schemas import KEY
from riskloom.sources.tables import SideTables
from riskloom.sources.workspace import stage

CHECKSUM = "input_checksum"


def find_stale_applications(
    applications: DataFrame, side_tables: SideTables, target: BatchTable
) -> DataFrame:
    """Return the applications that are missing or outdated in ``target``, with their checksums."""
    inputs = (
        applications,
        side_tables.profiles,
        side_tables.payments,
        side_tables.history,
    )
    # Row hashes are strictly positive, so adding a row always changes the sum.
    hash_template = (
        "CAST(shiftrightunsigned(xxhash64({}), 1) AS DECIMAL(20)) + 1 AS term"
    )
    row_hashes = (
        df.selectExpr(KEY, hash_template.format(", ".join(_build_hash_inputs(df))))
        for df in inputs
    )
    checksums = (
        reduce(DataFrame.union, row_hashes)
        .groupBy(KEY)
        .agg(F.sum("term").alias(CHECKSUM))
    )
    stale_df = applications.join(checksums, KEY)
    if target.batches():
        stale_df = stale_df.join(target.current([KEY]), [KEY, CHECKSUM], "left_anti")
    return stage(stale_df.select(*quote_identifiers(applications.columns), CHECKSUM))


class FeatureStore:
    """Incremental feature store: an initial full load, then batches of changed applications."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = BatchTable(spark, path)

    def refresh(self, applications: DataFrame, side_tables: SideTables) -> None:
        """Upsert stale applications and add a count column for each new category level.

        Medians cannot be updated incrementally, so each stale application is recomputed from all
        its input rows. Other applications are left unchanged.
        """
        is_initial_load = not self.table.batches()
        existing_levels = (
            [] if is_initial_load else get_category_levels(self.table.rows())
        )
        levels = sort_levels(
            [*existing_levels, *history.collect_history_levels(side_tables.history)],
            history.CATEGORIES,
        )
        stale_df = find_stale_applications(applications, side_tables, self.table)
        if is_initial_load or levels != existing_levels or not stale_df.isEmpty():
            self.table.write(
                self.table.next_batch(), build_features(stale_df, side_tables, levels)
            )
            self.table.compact_if_due([KEY], upserts=True)

    def read(self) -> DataFrame:
        """Return the latest row for each application, with the ``batch`` that wrote it."""
        latest_df = self.table.current([KEY]).drop(CHECKSUM)
        initial_levels = set(
            get_category_levels(self.table.batch(self.table.batches()[0]))
        )
        # Rows written before a level first appeared get a count of 0 (null if they have no history).
        default_count = f"IF({history.ROW_COUNT} IS NULL, NULL, 0)"
        added_cols = (
            history.count_column(lv)
            for lv in get_category_levels(latest_df)
            if lv not in initial_levels
        )
        return with_columns(
            latest_df,
            {
                c: f"coalesce({quote_identifier(c)}, {default_count})"
                for c in added_cols
            },
        )


def _build_hash_inputs(df: DataFrame) -> list[str]:
    """Pair each column with a null indicator, because ``xxhash64`` skips nulls."""
    return [
        f"{column}, {column} IS NULL"
        for column in quote_identifiers(sorted(df.columns))
    ]
