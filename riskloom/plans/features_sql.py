"""DuckDB SQL equivalents of the feature jobs, and the CTEs shared with other queries."""


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinities with null, keeping the column name."""
    return f"CASE WHEN isfinite({column}) THEN {column} END AS {column}"


def format_each(template: str, names: str) -> str:
    """Format ``template`` with each whitespace-separated name and join the results with commas."""
    return ", ".join(template.format(name) for name in names.split())


def _mean_sql(expr: str) -> str:
    return f"if(abs(avg({expr})) <= 1e-15 * max(abs({expr})), 0, avg({expr}))"


RATINGS = (
    "external_scoring_rating_1 external_scoring_rating_2 external_scoring_rating_3"
)
REQUESTS = " ".join(f"amt_req_credit_bureau_{period}" for period in range(1, 7))
PROFILE_TEXTS = "region_code education_level family_status occupation"
PROFILE_INTEGERS = "children flag_phone flag_consent"
PROFILE_DOUBLES = f"""family_size guarantor_salary total_salary amount_credit amount_annuity age
    days_on_last_job region_population own_car_age {RATINGS} {REQUESTS}"""
PAYMENT_DOUBLES = "days_instalment days_entry_payment amt_instalment amt_payment"
AMOUNTS = """amount_annuity amount_credit amount_goods_payment amount_payment amt_application
    cnt_payment"""
DAYS = """days_decision days_first_drawing days_first_due days_last_due days_last_due_1st_version
    days_termination"""
CATEGORIES = """name_contract_type name_contract_status name_payment_type code_reject_reason
    name_type_suite name_client_type name_goods_category name_portfolio name_product_type
    name_yield_group nflag_insured_on_approval"""
FLAGS = """flag_overdue_debt flag_overdue_debt_30 flag_overdue_debt_90 flag_overdue_debt_181
    flag_overdue_debt_365"""
_MEASURES = f"{AMOUNTS} {DAYS} diff_amount_goods_amount_credit"

_DERIVED = {
    "bki_requests_count": "coalesce(list_sum(requests), 0)",
    "bki_kurtosis": """CASE WHEN list_count(requests) < 4 THEN NULL
        WHEN list_min(requests) = list_max(requests) THEN 0 ELSE list_kurtosis(requests) END""",
    "external_scoring_prod": "ratings[1] * ratings[2] * ratings[3]",
    "external_scoring_weighted": "2 * ratings[1] + ratings[2] + 3 * ratings[3]",
    "external_scoring_rating_min": "list_min(ratings)",
    "external_scoring_rating_max": "list_max(ratings)",
    "external_scoring_rating_mean": "list_avg(ratings)",
    "external_scoring_rating_nanmedian": "list_median(ratings)",
    "external_scoring_rating_var": "list_var_pop(ratings)",
    "ratio_credit_to_annuity": "amount_credit / nullif(amount_annuity, 0)",
    "ratio_annuity_to_salary": "amount_annuity / nullif(total_salary, 0)",
    "ratio_credit_to_salary": "amount_credit / nullif(total_salary, 0)",
    "total_salary_net": "total_salary - amount_annuity",
    "ratio_annuity_to_age": "amount_annuity / nullif(age, 0)",
    "ratio_credit_to_age": "amount_credit / nullif(age, 0)",
    "ratio_salary_to_age": "total_salary / nullif(age, 0)",
    "ratio_salary_to_experience": "total_salary / nullif(days_on_last_job, 0)",
    "ratio_credit_to_experience": "amount_credit / nullif(days_on_last_job, 0)",
    "ratio_annuity_to_experience": "amount_annuity / nullif(days_on_last_job, 0)",
    "ratio_age_to_experience": "age / nullif(days_on_last_job, 0)",
    "ratio_salary_to_region_population": "total_salary * region_population",
    "ratio_car_to_experience": "own_car_age / nullif(days_on_last_job, 0)",
    "ratio_car_to_age": "own_car_age / nullif(age, 0)",
    **{f"expected_total_loss_{n}": f"ratings[{n}] * amount_credit" for n in (1, 2, 3)},
    **{
        f"expected_monthly_loss_{n}": f"ratings[{n}] * amount_annuity"
        for n in (1, 2, 3)
    },
}
_PAYMENT_STATS = {
    "amt_payment_min": "min(amt_payment)",
    "amt_payment_max": "max(amt_payment)",
    "amt_payment_mean": "avg(amt_payment)",
    "amt_payment_median": "median(amt_payment)",
    "diff_days_min": "min(diff_days)",
    "diff_days_max": "max(diff_days)",
    "diff_days_count": "count(diff_days)",
    **{flag: f"sum({flag})::BIGINT" for flag in FLAGS.split()},
    "ratio_overdue_debt_mean": _mean_sql("ratio_overdue_debt"),
    "ratio_overdue_debt_min": "min(ratio_overdue_debt)",
    "ratio_overdue_debt_max": "max(ratio_overdue_debt)",
    "overdue_debt_mean": "avg(overdue_debt)",
}
_TEXT_FEATURES = " ".join(
    ["name_contract_type", *(f"cp_{c}" for c in PROFILE_TEXTS.split())]
)
_NUMBER_FEATURES = " ".join(
    [
        *(
            f"cp_{c}"
            for c in [*PROFILE_INTEGERS.split(), *PROFILE_DOUBLES.split(), *_DERIVED]
        ),
        *(f"p_{name}" for name in _PAYMENT_STATS),
    ]
)

STORED_INPUTS = """
applications AS (
    SELECT 'train' AS dataset, application_number, target, name_contract_type
    FROM train_applications
    UNION ALL
    SELECT 'test', application_number, NULL, name_contract_type FROM test_applications
),
profile_rows AS (SELECT * FROM client_profile),
payment_rows AS (SELECT * FROM payments),
history_rows AS (SELECT * FROM applications_history)
"""

PROFILES = f"""
finite_profiles AS (
    SELECT DISTINCT * REPLACE ({format_each(finite_or_null("{0}"), PROFILE_DOUBLES)}) FROM profile_rows
),
profiles AS (
    SELECT * REPLACE (nullif(days_on_last_job, 365243) AS days_on_last_job) FROM finite_profiles
),
profile_features AS (
    SELECT application_number,
        {format_each("{0} AS cp_{0}", f"{PROFILE_TEXTS} {PROFILE_INTEGERS} {PROFILE_DOUBLES}")},
        {", ".join(f"{expr} AS cp_{name}" for name, expr in _DERIVED.items())}
    FROM (
        SELECT *, [{format_each("{0}", REQUESTS)}] AS requests, [{format_each("{0}", RATINGS)}] AS ratings
        FROM profiles
    )
)
"""

PAYMENTS = f"""
deltas AS (
    SELECT *, days_entry_payment - days_instalment AS diff_days,
        amt_instalment - amt_payment AS diff_amt
    FROM (SELECT * REPLACE ({format_each(finite_or_null("{0}"), PAYMENT_DOUBLES)}) FROM payment_rows)
),
marked AS (
    SELECT *, CASE WHEN diff_amt < 0 THEN 0 ELSE diff_amt END AS overdue_debt,
        CASE WHEN amt_instalment = 0 THEN CASE WHEN diff_amt < 0 THEN -1 END
            WHEN diff_amt / amt_instalment < 0 THEN -1
            ELSE diff_amt / amt_instalment END AS ratio_overdue_debt,
        CASE WHEN diff_days > 0 OR diff_amt > 0 THEN 1 ELSE 0 END AS flag_overdue_debt,
        {format_each("coalesce(diff_days > {0}, false)::INT AS flag_overdue_debt_{0}", "30 90 181 365")}
    FROM deltas
),
payment_stats AS (
    SELECT application_number,
        {", ".join(f"{expr} AS p_{name}" for name, expr in _PAYMENT_STATS.items())}
    FROM marked WHERE application_number IS NOT NULL GROUP BY application_number
)
"""

HISTORY = f"""
history AS (
    SELECT *, amount_goods_payment - amount_credit AS diff_amount_goods_amount_credit,
        [{format_each("coalesce({0}::VARCHAR, 'MISSING')", CATEGORIES)}] AS own_levels
    FROM (
        SELECT * REPLACE (
            {format_each(finite_or_null("{0}"), f"{AMOUNTS} {DAYS}")},
            CASE WHEN nflag_insured_on_approval = 0 THEN 0
                WHEN isfinite(nflag_insured_on_approval) THEN nflag_insured_on_approval
            END AS nflag_insured_on_approval
        ) FROM history_rows
    )
),
history_sizes AS (
    SELECT application_number, count(*) AS ah_prev_application_number_count
    FROM history WHERE application_number IS NOT NULL GROUP BY ALL
),
measured AS (
    SELECT application_number, name_contract_status, name_portfolio,
        unnest([{format_each("'{0}'", _MEASURES)}]) AS measure, unnest([{format_each("{0}", _MEASURES)}]) AS value
    FROM history WHERE application_number IS NOT NULL
),
slice_stats AS (
    SELECT application_number, slice_name, measure, min(value) AS min_value,
        max(value) AS max_value, {_mean_sql("value")} AS mean_value, median(value) AS nanmedian_value,
        var_samp(value) AS var_value
    FROM (
        SELECT *, 'All' AS slice_name FROM measured
        UNION ALL
        SELECT *, name_contract_status FROM measured
        WHERE name_contract_status IN ('Canceled', 'Approved')
    ) GROUP BY ALL
),
row_levels AS (
    SELECT application_number, unnest([{format_each("'{0}'", CATEGORIES)}]) AS category,
        generate_subscripts(own_levels, 1) AS category_no, unnest(own_levels) AS level
    FROM history
),
levels AS (
    SELECT list(
        struct_pack(category_no, level, feature := concat_ws('_', 'ah', category, level, 'count'))
        ORDER BY category_no, level = 'MISSING', level
    ) AS ordered
    FROM (SELECT DISTINCT category, category_no, level FROM row_levels)
),
level_counts AS (
    SELECT application_number, feature, place, coalesce(n_rows, 0) AS n_rows
    FROM (
        SELECT application_number, unnest(ordered, recursive := true),
            generate_subscripts(ordered, 1) AS place
        FROM (SELECT application_number, (SELECT ordered FROM levels) AS ordered FROM history_sizes)
    )
    LEFT JOIN (
        SELECT application_number, category_no, level, count(*) AS n_rows
        FROM row_levels GROUP BY ALL
    ) USING (application_number, category_no, level)
)
"""


def history_by_slice(query: str) -> str:
    """Return SQL for 39 history statistics rows per row of ``query``, which needs the join key."""
    return f"""
    SELECT grid.*, ah_prev_application_number_count,
        min_value, max_value, mean_value, nanmedian_value, var_value
    FROM (
        SELECT *, unnest([{format_each("'{0}'", _MEASURES)}]) AS measure
        FROM (SELECT *, unnest(['Canceled', 'Approved', 'All']) AS slice_name FROM ({query}))
    ) grid
    LEFT JOIN history_sizes USING (application_number)
    LEFT JOIN slice_stats USING (application_number, slice_name, measure)
    """


FEATURE_VALUES = f"""
{PROFILES}, {PAYMENTS}, {HISTORY},
enriched AS (
    SELECT * FROM applications
    LEFT JOIN profile_features USING (application_number)
    LEFT JOIN payment_stats USING (application_number)
    LEFT JOIN history_sizes USING (application_number)
),
bare_cells AS (
    SELECT application_number, 1 AS section,
        unnest(range({len(_TEXT_FEATURES.split())})) AS place,
        unnest([{format_each("'{0}'", _TEXT_FEATURES)}]) AS feature,
        unnest([{format_each("{0}", _TEXT_FEATURES)}]) AS text_value, NULL::DOUBLE AS number_value
    FROM enriched
    UNION ALL
    SELECT application_number, 2, unnest(range({len(_NUMBER_FEATURES.split())})),
        unnest([{format_each("'{0}'", _NUMBER_FEATURES)}]), NULL,
        unnest([{format_each("{0}::DOUBLE", _NUMBER_FEATURES)}])
    FROM enriched
    UNION ALL
    SELECT application_number, 3, grid.place, feature, NULL, n_rows
    FROM (
        SELECT application_number, unnest(ordered, recursive := true),
            generate_subscripts(ordered, 1) AS place
        FROM (SELECT application_number, (SELECT ordered FROM levels) AS ordered FROM applications)
    ) grid LEFT JOIN level_counts USING (application_number, feature)
    UNION ALL
    SELECT application_number, 4, 0, 'ah_prev_application_number_count', NULL,
        ah_prev_application_number_count
    FROM enriched
    UNION ALL
    SELECT application_number, 5,
        1000 * list_position(['Canceled', 'Approved', 'All'], slice_name)
            + 10 * list_position([{format_each("'{0}'", _MEASURES)}], measure) + unnest(range(5)),
        concat_ws(
            '_', 'ah', slice_name, measure, unnest(['min', 'max', 'mean', 'nanmedian', 'var'])
        ),
        NULL, unnest([min_value, max_value, mean_value, nanmedian_value, var_value])
    FROM ({history_by_slice("SELECT application_number FROM applications")})
),
cells AS MATERIALIZED (
    SELECT dataset, target, bare_cells.*, section = 1 AS is_text, section = 3 AS is_level_count
    FROM bare_cells JOIN applications USING (application_number)
)
"""

FEATURE_TABLE = f"""
WITH {STORED_INPUTS}, {FEATURE_VALUES}
SELECT dataset, application_number, target, feature, text_value, number_value
FROM cells WHERE NOT is_level_count
"""

CLIENT_PROFILE_FEATURES = f"""
WITH {STORED_INPUTS}, {PROFILES}
SELECT * FROM (SELECT dataset, application_number FROM applications)
LEFT JOIN profile_features USING (application_number)
"""

PAYMENT_FEATURES = f"""
WITH {STORED_INPUTS}, {PAYMENTS}
SELECT * FROM (SELECT dataset, application_number FROM applications)
LEFT JOIN payment_stats USING (application_number)
"""

HISTORY_FEATURES = f"""
WITH {STORED_INPUTS}, {HISTORY}
{history_by_slice("SELECT dataset, application_number FROM applications")}
"""

INSTALMENT_DELINQUENCY = f"""
WITH {STORED_INPUTS}, {PAYMENTS}
SELECT application_number, prev_application_number, num_instalment, diff_days, diff_amt,
    overdue_debt, ratio_overdue_debt, {format_each("{0}", FLAGS)}
FROM marked
"""

# Assumes every measure in the history has at least ten distinct values.
HISTORY_CATEGORIES = f"""
WITH {STORED_INPUTS}, {HISTORY}
SELECT application_number, prev_application_number,
    coalesce(COLUMNS('{"|".join(CATEGORIES.split())}')::VARCHAR, 'MISSING')
FROM history
"""

_TEXT_CATEGORIES = CATEGORIES.removesuffix("nflag_insured_on_approval")
_HISTORY_NUMBERS = f"nflag_insured_on_approval {AMOUNTS} {DAYS}"

HISTORY_LEVEL_FREQUENCIES = f"""
WITH texts AS (
    SELECT column_name, coalesce(level, 'MISSING') AS text_value, NULL::DOUBLE AS number_value
    FROM applications_history
    UNPIVOT INCLUDE NULLS (level FOR column_name IN ({format_each("{0}", _TEXT_CATEGORIES)}))
),
numbers AS (
    SELECT column_name, if(isfinite(level), NULL, 'MISSING') AS text_value,
        if(isfinite(level), level + 0, NULL) AS number_value
    FROM applications_history
    UNPIVOT INCLUDE NULLS (level FOR column_name IN ({format_each("{0}", _HISTORY_NUMBERS)}))
),
counted AS (
    SELECT column_name, text_value, number_value, count(*) AS n_rows
    FROM (FROM texts UNION ALL FROM numbers) GROUP BY column_name, text_value, number_value
    QUALIFY count(number_value) OVER (PARTITION BY column_name) < 10
)
SELECT column_name, (row_number() OVER levels)::INTEGER AS level_no,
    text_value, number_value, n_rows
FROM counted WINDOW levels AS (
    PARTITION BY column_name
    ORDER BY text_value IS NOT DISTINCT FROM 'MISSING', text_value, number_value
)
"""

HISTORY_LEVEL_COUNTS = f"""
WITH {STORED_INPUTS}, {HISTORY}
SELECT application_number, feature, n_rows FROM level_counts
"""

HISTORY_ONE_HOT = f"""
WITH {STORED_INPUTS}, {HISTORY}
SELECT application_number, prev_application_number,
    [(own_levels[entry.category_no] = entry.level)::INT FOR entry IN ordered] AS indicators
FROM (SELECT *, (SELECT ordered FROM levels) AS ordered FROM history)
"""

HISTORY_STATS_BY_PORTFOLIO = f"""
WITH {STORED_INPUTS}, {HISTORY}
SELECT application_number, name_portfolio, measure, min(value) AS min_value,
    max(value) AS max_value, {_mean_sql("value")} AS mean_value, median(value) AS median_value,
    var_samp(value) AS var_value
FROM measured WHERE name_portfolio IS NOT NULL GROUP BY ALL
"""
