"""DuckDB SQL equivalents of the incremental refresh jobs, whose results match a full recompute."""

from riskloom.plans.features_sql import FEATURE_TABLE
from riskloom.plans.scoring_sql import PREDICTIONS, SCORES

_RECEIVED_SINCE_CUTOFF = "received_at >= TIMESTAMP '2024-12-01'"
_HAS_NEW_ROWS = f"""coalesce(application_number IN (
    SELECT application_number FROM payments WHERE {_RECEIVED_SINCE_CUTOFF}
    UNION
    SELECT application_number FROM applications_history WHERE {_RECEIVED_SINCE_CUTOFF}
), false)"""
_FIRST_PREDICTIONS = f"""
WITH RECURSIVE
applications AS (SELECT 'test' AS dataset, NULL::INT AS target, * FROM test_applications),
profile_rows AS (SELECT * FROM client_profile),
payment_rows AS (SELECT * FROM payments WHERE ({_RECEIVED_SINCE_CUTOFF}) IS NOT TRUE),
history_rows AS (SELECT * FROM applications_history WHERE ({_RECEIVED_SINCE_CUTOFF}) IS NOT TRUE),
{SCORES}
SELECT application_number, target AS old_target FROM predictions
"""

REFRESHED_FEATURES = f"SELECT *, {_HAS_NEW_ROWS} AS refreshed FROM ({FEATURE_TABLE})"

REFRESHED_PREDICTIONS = f"""
SELECT application_number, old_target, target, {_HAS_NEW_ROWS} AS rescored
FROM ({_FIRST_PREDICTIONS}) JOIN ({PREDICTIONS}) USING (application_number)
"""
