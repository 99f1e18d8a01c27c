"""DuckDB SQL equivalents of the scoring jobs. Trees are traversed with a recursive CTE."""

from riskloom.plans.features_sql import FEATURE_VALUES, STORED_INPUTS

SCORES = f"""
{FEATURE_VALUES},
tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, max_depth := 2)
    FROM model_trees
),
walk AS (
    SELECT application_number, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id,
        0 AS node_no
    FROM applications
    UNION ALL
    SELECT application_number, tree_id,
        CASE WHEN coalesce(
            CASE WHEN section IS NULL AND has_history THEN 0 ELSE number_value END <= threshold,
            list_contains(left_levels, text_value),
            missing_left
        ) THEN left_node ELSE right_node END
    FROM walk
    JOIN (SELECT * FROM tree_nodes WHERE feature IS NOT NULL) USING (tree_id, node_no)
    LEFT JOIN cells USING (application_number, feature)
    LEFT JOIN (SELECT application_number, true AS has_history FROM history_sizes)
        USING (application_number)
),
margins AS MATERIALIZED (
    SELECT application_number, model_name, fold, tree_no,
        sum(leaf_value) OVER (
            PARTITION BY application_number, model_name, fold ORDER BY tree_no
        ) AS margin
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN model_trees USING (tree_id)
    WHERE feature IS NULL
),
fold_scores AS (
    SELECT application_number, model_name, fold,
        1 / (1 + exp(-arg_max(margin, tree_no))) AS probability
    FROM margins GROUP BY ALL
),
mean_scores AS (
    SELECT application_number, model_name, 0 AS fold, avg(probability ORDER BY fold) AS probability
    FROM fold_scores GROUP BY application_number, model_name
),
predictions AS (
    SELECT application_number, probability AS target
    FROM mean_scores JOIN applications USING (application_number)
    WHERE model_name = 'final' AND dataset = 'test'
)
"""

PREDICTIONS = f"WITH RECURSIVE {STORED_INPUTS}, {SCORES} SELECT * FROM predictions"

PREDICTED_LABELS = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES}
SELECT application_number, model_name, probability, (probability > 0.5)::INT AS label
FROM mean_scores SEMI JOIN test_applications USING (application_number)
"""

FOLD_SCORE_SPREAD = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES}
SELECT application_number, avg(probability) AS mean_probability,
    min(probability) AS min_probability, max(probability) AS max_probability,
    arg_max(probability, fold) AS last_fold_probability
FROM fold_scores SEMI JOIN test_applications USING (application_number)
WHERE model_name = 'final' GROUP BY ALL
"""

PORTFOLIO_EXPECTED_LOSS = f"""
WITH RECURSIVE {STORED_INPUTS}, {SCORES}
SELECT name_contract_type, region_code, count(*) AS n_applications,
    sum(target) AS expected_defaults, sum(amount_credit) AS total_credit,
    sum(target * amount_credit) AS expected_total_loss,
    sum(target * amount_annuity) AS expected_monthly_loss
FROM predictions
JOIN test_applications USING (application_number)
LEFT JOIN profiles USING (application_number)
GROUP BY ALL
"""
