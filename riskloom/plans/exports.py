"""Ingestion job for generic CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.operators.columns import require_columns
from riskloom.sources.csv_tables import read_csv
from riskloom.sources.sinks import write_table
from riskloom.sources.workspace import resolve_output_folder


def load_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
    name: str = "loaded",
) -> DataFrame:
    """Load a directory of one table's CSV exports, in any dialect, into the typed table ``name``.

    ``schema`` is a DDL string such as ``id bigint, rate double``; other column types are inferred.
    The job fails on an unreadable file, a missing column or a value that does not match its type.
    """
    fields = StructType.fromDDL(schema) if schema else []
    column_types = {
        field.name.lower(): field.dataType.simpleString() for field in fields
    }
    df = require_columns(
        read_csv(spark, data_dir, column_types), list(column_types), data_dir
    )
    return write_table(df, resolve_output_folder(spark, output_dir), name)
