"""File formats and write options. Encoding a wide table can cost more than computing it."""

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType, StringType

WIDE_TABLE_MIN_COLUMNS = 100


def parquet_options(df: DataFrame) -> dict[str, str]:
    """Return the Parquet write options for a DataFrame.

    Wide tables use dictionary encoding only for string columns. Hundreds of numeric dictionaries
    do not fit in the CPU cache, and measure columns usually fall back to plain encoding anyway.
    """
    if not _is_wide(df):
        return {}
    string_columns = (
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    )
    return {
        "parquet.size.statistics.enabled": "false",
        "parquet.enable.dictionary": "false",
        **{f"parquet.enable.dictionary#{column}": "true" for column in string_columns},
    }


def staging_format(df: DataFrame) -> tuple[str, dict[str, str]]:
    """Return the file format and write options for a staging table read only by the current job.

    ORC encodes batches column by column, which is several times faster for wide tables than
    Parquet's row-by-row writer. It is used only when all columns are numeric, string or boolean.
    """
    supported_types = (NumericType, StringType, BooleanType)
    if _is_wide(df) and all(
        isinstance(field.dataType, supported_types) for field in df.schema
    ):
        return "orc", {"compression": "lz4", "orc.dictionary.implementation": "hash"}
    return "parquet", parquet_options(df)


def _is_wide(df: DataFrame) -> bool:
    return len(df.columns) >= WIDE_TABLE_MIN_COLUMNS
