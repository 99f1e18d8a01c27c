"""DuckDB reference queries for the evaluation jobs. AUC uses the mid-ranks of positive rows."""

from riskloom.plans.features_sql import PROFILES, RATINGS, STORED_INPUTS, format_each
from riskloom.plans.matrices_sql import KINDS
from riskloom.plans.scoring_sql import SCORES


def _auc_sql(scores_query: str, group_cols: str, extra_aggs: str = "") -> str:
    return f"""
    SELECT {group_cols}, count(score) AS n_scored, count(score) FILTER (target = 1) AS n_defaults,
        {extra_aggs}
        (sum(mid_rank) FILTER (target = 1 AND score IS NOT NULL)
            - n_defaults * (n_defaults + 1) / 2)
            / nullif(n_defaults * (n_scored - n_defaults), 0) AS auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {group_cols} ORDER BY score NULLS LAST)
            + (count(*) OVER (PARTITION BY {group_cols}, score) - 1) / 2 AS mid_rank
        FROM ({scores_query})
    ) GROUP BY {group_cols}
    """


_RATING_SCORES = f"""
SELECT target, unnest([{format_each("'{0}'", RATINGS)}]) AS score_name,
    unnest([{format_each("{0}", RATINGS)}]) AS score
FROM train_applications LEFT JOIN profiles USING (application_number)
"""
_ROUNDED_FEATURES = """
SELECT target, feature,
    CASE WHEN abs(number_value) < 1e-9 THEN 0 ELSE printf('%.8e', number_value)::DOUBLE END AS score
FROM numeric_cells
"""
_BACK_TEST = """
SELECT model_name, fold, target, probability AS score
FROM (FROM fold_scores UNION ALL FROM mean_scores)
JOIN train_applications USING (application_number)
"""
_BY_REGION = """
SELECT region_code, target, probability AS score
FROM mean_scores
JOIN train_applications USING (application_number)
LEFT JOIN profiles USING (application_number)
WHERE model_name = 'final'
"""
_STAGED_SCORES = """
SELECT model_name, fold, tree_no, target, margin AS score
FROM margins JOIN train_applications USING (application_number)
"""

EXTERNAL_SCORE_AUC = (
    f"WITH {STORED_INPUTS}, {PROFILES} {_auc_sql(_RATING_SCORES, 'score_name')}"
)

SINGLE_FEATURE_AUC = f"WITH {KINDS} {_auc_sql(_ROUNDED_FEATURES, 'feature')}"

MODEL_AUC = f"WITH RECURSIVE {STORED_INPUTS}, {SCORES} {_auc_sql(_BACK_TEST, 'model_name, fold')}"

MODEL_AUC_BY_REGION = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES}
{_auc_sql(_BY_REGION, "region_code", "avg(score) AS mean_probability,")}
"""

SCORE_CALIBRATION = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES},
bands AS (
    SELECT band::INTEGER AS band, (band - 1) / 10 AS lower_bound, band / 10 AS upper_bound
    FROM range(1, 11) AS numbers(band)
)
SELECT band, lower_bound, upper_bound, count(score) AS n_scored,
    count(*) FILTER (target = 1) AS n_defaults, avg(score) AS mean_probability,
    avg(target) AS default_rate, default_rate - mean_probability AS calibration_gap
FROM bands LEFT JOIN ({_BY_REGION}) ON score >= lower_bound AND (score < upper_bound OR band = 10)
GROUP BY band, lower_bound, upper_bound
"""

EARLY_STOPPING_CURVE = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES},
records AS (
    SELECT *, row_number() OVER trees AS step,
        step = 1 OR auc > max(auc) OVER (trees ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS is_record
    FROM ({_auc_sql(_STAGED_SCORES, "model_name, fold, tree_no")})
    WINDOW trees AS (PARTITION BY model_name, fold ORDER BY tree_no)
),
bests AS (
    SELECT *,
        max(step) FILTER (is_record) OVER (PARTITION BY model_name, fold ORDER BY step) AS best
    FROM records
),
stops AS (
    SELECT *, coalesce(
        min(step) FILTER (step - best >= CASE model_name WHEN 'final' THEN 50 ELSE 10 END)
            OVER whole,
        max(step) OVER whole
    ) AS stop
    FROM bests WINDOW whole AS (PARTITION BY model_name, fold)
)
SELECT model_name, fold, tree_no, auc, step <= stop AS reached,
    step = max(best) FILTER (step = stop) OVER (PARTITION BY model_name, fold) AS is_best
FROM stops
"""
