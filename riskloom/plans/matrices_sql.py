"""DuckDB SQL equivalents of the feature table analysis jobs."""

from riskloom.plans.features_sql import FEATURE_VALUES, STORED_INPUTS

KINDS = f"""
{STORED_INPUTS}, {FEATURE_VALUES},
kinds AS (
    SELECT feature, row_number() OVER (ORDER BY section, place)::INT AS feature_no,
        CASE WHEN count(DISTINCT number_value) < 10 THEN 'categorical' ELSE 'numeric' END AS kind,
        count(text_value) + count(number_value) AS n_filled
    FROM cells WHERE dataset = 'train' GROUP BY feature, section, place
),
numeric_cells AS (
    SELECT * FROM cells JOIN kinds USING (feature) WHERE dataset = 'train' AND kind = 'numeric'
)
"""

_CORRELATIONS = f"""
{KINDS},
filled AS (
    SELECT application_number, feature_no, coalesce(number_value, -555555) AS value
    FROM numeric_cells
),
correlations AS (
    SELECT a.feature_no AS no_a, b.feature_no AS no_b,
        nullif(corr(a.value, b.value), 'NaN') AS correlation
    FROM filled a JOIN filled b USING (application_number)
    WHERE a.feature_no < b.feature_no GROUP BY ALL
)
"""

FEATURE_TYPES = f"WITH {KINDS} SELECT * FROM kinds"

EXPANDED_TEST_MATRIX = f"""
WITH {KINDS}
SELECT application_number, feature,
    CASE WHEN kind = 'categorical' AND number_value IS NULL THEN coalesce(text_value, 'Missing') END
        AS text_value,
    number_value,
    CASE WHEN kind = 'numeric' AND number_value >= 0 THEN sqrt(number_value) END AS sqrt_value,
    CASE WHEN kind = 'numeric' AND number_value > 0 THEN log2(number_value) END AS log2_value,
    CASE WHEN kind = 'numeric' THEN number_value * number_value END AS square_value
FROM cells JOIN kinds USING (feature) WHERE dataset = 'test'
"""

CORRELATION_MATRIX = f"""
WITH {_CORRELATIONS}
SELECT a.feature AS feature_a, b.feature AS feature_b, correlation
FROM correlations JOIN kinds a ON a.feature_no = no_a JOIN kinds b ON b.feature_no = no_b
"""

CORRELATED_FEATURES = f"""
WITH {_CORRELATIONS}
SELECT feature, max(abs(correlation)) AS max_abs_correlation,
    coalesce(max_abs_correlation > 0.9, false) AS dropped
FROM kinds LEFT JOIN correlations ON feature_no = no_b GROUP BY feature
"""
