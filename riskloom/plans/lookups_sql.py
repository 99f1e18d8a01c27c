"""DuckDB SQL equivalents of the lookup jobs."""

from riskloom.plans.features_sql import PROFILES, STORED_INPUTS

PAYMENTS_WITH_LOANS = """
SELECT p.* EXCLUDE (received_at), p.received_at AS received_at_x,
    h.* EXCLUDE (application_number, prev_application_number, received_at),
    h.received_at AS received_at_y
FROM payments p LEFT JOIN applications_history h
    ON p.application_number = h.application_number
    AND p.prev_application_number = h.prev_application_number
"""

_TERMS = f"""
{STORED_INPUTS}, {PROFILES},
terms AS (
    SELECT dataset, application_number, p.region_code, a.name_contract_type, credit_limit,
        base_rate, amount_credit
    FROM applications a
    LEFT JOIN profiles p USING (application_number)
    LEFT JOIN region_terms t ON t.region_code IS NOT DISTINCT FROM p.region_code
        AND t.name_contract_type IS NOT DISTINCT FROM a.name_contract_type
)
"""

LENDING_TERMS = f"WITH {_TERMS} SELECT * EXCLUDE (amount_credit) FROM terms"

OVER_LIMIT_APPLICATIONS = f"""
WITH {_TERMS}
SELECT dataset, application_number, amount_credit, credit_limit,
    amount_credit - credit_limit AS excess, amount_credit / nullif(credit_limit, 0) AS limit_ratio
FROM terms WHERE isfinite(credit_limit) AND amount_credit > credit_limit
"""
