"""DuckDB reference queries for the audit jobs."""

from riskloom.plans.features_sql import FEATURE_VALUES, STORED_INPUTS
from riskloom.sources.schemas import FILE_SCHEMAS
from riskloom.sources.tables import INPUT_TABLES

_TIMESTAMPED_TABLES = ("payments", "applications_history")
_KINDS = {"bigint": "integer", "int": "integer", "double": "float"}
_COLUMNS = [
    (table, column, position, _KINDS.get(data_type, data_type))
    for table, file_kind in INPUT_TABLES.items()
    for position, (column, data_type) in enumerate(
        (
            FILE_SCHEMAS[file_kind]
            | ({"received_at": "timestamp"} if table in _TIMESTAMPED_TABLES else {})
        ).items(),
        start=1,
    )
]

TABLE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
        '{kind}' AS data_kind, count(*) AS n_rows,
        count({column}) FILTER ({f"NOT isnan({column})" if kind == "float" else "true"}) AS n_filled
    FROM {table}
    """ for table, column, position, kind in _COLUMNS)

COLUMN_CARDINALITY = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
        count(DISTINCT {column}) AS n_distinct, n_distinct < 10 AS few_values
    FROM {table} WHERE {f"isfinite({column})" if kind == "float" else "true"}
    """ for table, column, _, kind in _COLUMNS)

KEY_AUDIT = f"WITH {STORED_INPUTS}" + " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name,
        (SELECT count(*) FROM {table}) AS n_rows,
        (SELECT count(*) FROM {table} WHERE application_number IS NULL) AS null_key_rows,
        count(*) AS n_keys, count(*) FILTER (n > 1) AS repeated_keys,
        coalesce(max(n), 0) AS max_rows_per_key,
        (SELECT count(*) FROM {table} ANTI JOIN applications USING (application_number)
            WHERE application_number IS NOT NULL) AS orphan_rows,
        (SELECT count(*) FROM train_applications ANTI JOIN {table} USING (application_number))
            AS train_unmatched,
        (SELECT count(*) FROM test_applications ANTI JOIN {table} USING (application_number))
            AS test_unmatched
    FROM (
        SELECT count(*) AS n FROM {table}
        WHERE application_number IS NOT NULL GROUP BY application_number
    )
    """ for table in ("client_profile", "payments", "applications_history"))

TRAIN_TEST_FEATURE_PROFILE = f"""
WITH {STORED_INPUTS}, {FEATURE_VALUES},
seen AS (SELECT DISTINCT feature, text_value, true AS in_train FROM cells WHERE dataset = 'train')
SELECT feature, dataset, count(*) AS n_rows, count(text_value) + count(number_value) AS n_filled,
    min(number_value) AS min_value, max(number_value) AS max_value, avg(number_value) AS mean_value,
    CASE WHEN is_text THEN count(text_value) FILTER (in_train IS NULL) END AS unseen_rows
FROM cells LEFT JOIN seen USING (feature, text_value)
GROUP BY feature, dataset, is_text
"""
