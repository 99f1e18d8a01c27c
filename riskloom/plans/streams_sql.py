"""DuckDB SQL queries that reproduce the final results of the streaming aggregations."""

from riskloom.plans.features_sql import (
    FLAGS,
    HISTORY,
    PAYMENTS,
    STORED_INPUTS,
    format_each,
    history_by_slice,
)

PAYMENT_STATS = f"WITH {STORED_INPUTS}, {PAYMENTS} SELECT * FROM payment_stats"

HISTORY_STATS = f"""
WITH {STORED_INPUTS}, {HISTORY}
{history_by_slice("SELECT application_number FROM history_sizes")}
"""

OVERDUE_BY_PERIOD = f"""
WITH {STORED_INPUTS}, {PAYMENTS}
SELECT (30 * floor(days_instalment / 30))::BIGINT AS period_start, count(*) AS n_rows,
    {format_each("sum({0})::BIGINT AS {0}", FLAGS)}, coalesce(sum(overdue_debt), 0) AS overdue_debt
FROM marked WHERE days_instalment IS NOT NULL GROUP BY period_start
"""
