"""DuckDB reference queries for the delivery jobs, reading from the ``csv_lines`` table."""

from riskloom.plans.features_sql import PROFILES, STORED_INPUTS, format_each
from riskloom.plans.scoring_sql import SCORES
from riskloom.sources.schemas import FILE_SCHEMAS

_FIELD = '("([^"]|"")*"|[^",]*)'
_INTEGER = " *[+-]?[0-9]+ *"
_NUMBER = " *([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|inf|-inf) *"


def _type_mismatch_sql(field: str, data_type: str) -> str:
    if data_type == "double":
        return f"NOT regexp_full_match({field}, '{_NUMBER}')"
    return f"""(NOT regexp_full_match({field}, '{_INTEGER}')
        OR ({field} IS NOT NULL AND try_cast(trim({field}) AS {data_type}) IS NULL))"""


def _value(position: int, data_type: str) -> str:
    if data_type == "string":
        return f"CASE WHEN verdict = 'loaded' THEN fields[{position}] END"
    cast_expr = f"try_cast(trim(fields[{position}]) AS {data_type})"
    return (
        f"CASE WHEN verdict = 'loaded' AND isfinite({cast_expr}) THEN {cast_expr} END"
    )


def _parsed_lines_sql(kind: str) -> str:
    columns = list(enumerate(FILE_SCHEMAS[kind].items(), 1))
    has_type_mismatch = " OR ".join(
        _type_mismatch_sql(f"fields[{i}]", data_type)
        for i, (_, data_type) in columns
        if data_type != "string"
    )
    return f"""
    {kind}_lines AS (
        SELECT line_id, file_name, verdict,
            {", ".join(f"{_value(i, data_type)} AS {name}" for i, (name, data_type) in columns)}
        FROM (
            SELECT *, CASE WHEN line_text = '' THEN 'blank'
                WHEN fields IS NULL OR len(fields) > len(names) THEN 'bad_shape'
                WHEN {has_type_mismatch} THEN 'bad_number'
                WHEN fields[1] IS NULL THEN 'bad_key'
                WHEN file_kind = 'train'
                    AND (try_cast(trim(fields[2]) AS INT) IN (0, 1)) IS NOT TRUE THEN 'bad_key'
                ELSE 'loaded' END AS verdict
            FROM split_lines WHERE file_kind = '{kind}'
        )
    )"""


def _loaded_rows_sql(kind: str, latest_only: bool) -> str:
    dedup_clause = (
        "QUALIFY line_id = max(line_id) OVER (PARTITION BY application_number)"
    )
    return f"SELECT * FROM {kind}_lines WHERE verdict = 'loaded' {dedup_clause if latest_only else ''}"


_LINES = f"""
headers AS (
    SELECT file_name, file_kind, string_split(lower(line_text), ',') AS names
    FROM csv_lines WHERE line_no = 1
),
split_lines AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(line_text, '{_FIELD}(,{_FIELD})*') THEN [
        CASE WHEN bare NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan') THEN bare END
        FOR bare IN [
            CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END
            FOR raw IN regexp_extract_all(line_text || ',', '{_FIELD},', 1)
        ]
    ] END AS fields
    FROM csv_lines JOIN headers USING (file_name, file_kind) WHERE line_no > 1
),
{",".join(map(_parsed_lines_sql, FILE_SCHEMAS))}
"""
_ALL_VERDICTS = " UNION ALL ".join(
    f"SELECT file_name, verdict FROM {kind}_lines" for kind in FILE_SCHEMAS
)

VERDICT_COUNTS = f"""
WITH {_LINES}
SELECT file_name, file_kind,
    {format_each("count(*) FILTER (verdict = '{0}') AS {0}", "blank bad_shape bad_number bad_key loaded")}
FROM headers LEFT JOIN ({_ALL_VERDICTS}) USING (file_name) GROUP BY ALL
"""

PARSED_PAYMENTS = f"WITH {_LINES} SELECT * EXCLUDE (file_name) FROM payments_lines"

DELIVERED_LABELS = f"""
WITH {_LINES} SELECT application_number, target FROM ({_loaded_rows_sql("train", latest_only=True)})
"""

MERGED_PROFILES = f"""
WITH {_LINES}, {STORED_INPUTS}, {PROFILES},
delivered AS ({_loaded_rows_sql("client_profile", latest_only=True)})
SELECT * EXCLUDE (line_id, file_name, verdict), line_id AS source_line_id FROM delivered
UNION ALL
SELECT *, NULL FROM finite_profiles ANTI JOIN delivered USING (application_number)
"""

INFERRED_SCHEMAS = f"""
WITH {_LINES},
named AS (
    SELECT DISTINCT file_kind, unnest(names) AS column_name,
        generate_subscripts(names, 1)::INT AS column_no
    FROM headers
),
taken AS (SELECT * FROM split_lines WHERE line_text != '' AND len(fields) <= len(names))
SELECT file_kind, column_name, column_no,
    CASE WHEN count(fields[column_no]) = 0 THEN 'double'
        WHEN NOT bool_or({_type_mismatch_sql("fields[column_no]", "bigint")}) THEN 'bigint'
        WHEN NOT bool_or({_type_mismatch_sql("fields[column_no]", "double")}) THEN 'double'
        ELSE 'string' END AS inferred_type,
    count(line_id) AS n_rows, count(fields[column_no]) AS n_filled
FROM named LEFT JOIN taken USING (file_kind) GROUP BY file_kind, column_name, column_no
"""

DELIVERY_PREDICTIONS = f"""
WITH RECURSIVE {_LINES},
applications AS (
    SELECT 'test' AS dataset, application_number, NULL::INT AS target, name_contract_type
    FROM ({_loaded_rows_sql("test", latest_only=True)})
),
profile_rows AS ({_loaded_rows_sql("client_profile", latest_only=True)}),
payment_rows AS ({_loaded_rows_sql("payments", latest_only=False)}),
history_rows AS ({_loaded_rows_sql("applications_history", latest_only=False)}),
{SCORES}
SELECT * FROM predictions
"""
