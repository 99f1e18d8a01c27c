"""DuckDB SQL equivalents of the preprocessing jobs."""

from riskloom.plans.features_sql import (
    AMOUNTS,
    HISTORY,
    PROFILE_TEXTS,
    PROFILES,
    RATINGS,
    STORED_INPUTS,
    format_each,
)

_TRAIN_PROFILES = f"""
{STORED_INPUTS}, {PROFILES},
fitted AS (SELECT * FROM profiles SEMI JOIN train_applications USING (application_number))
"""
_EXPANSION_TEMPLATE = """CASE WHEN {0} >= 0 THEN sqrt({0}) END AS {0}_sqrt,
    CASE WHEN {0} > 0 THEN log2({0}) END AS {0}_log2, {0} * {0} AS {0}_square"""
_MODE_IMPUTE_TEMPLATE = """coalesce(p.{0}, (
    SELECT {0} FROM fitted WHERE {0} IS NOT NULL GROUP BY {0} ORDER BY count(*) DESC, {0} LIMIT 1
)) AS {0}"""
_STANDARDISE_TEMPLATE = """(p.{0} - (SELECT avg({0}) FROM fitted)) / (
    SELECT CASE WHEN min({0}) = max({0}) THEN 1 ELSE stddev_pop({0}) END FROM fitted
) AS {0}"""
_MEAN_IMPUTED_COLUMNS = f"""guarantor_salary total_salary amount_annuity days_on_last_job own_car_age
    {RATINGS}"""
_SCALED_COLUMNS = """flag_consent guarantor_salary total_salary amount_credit amount_annuity age
    days_on_last_job region_population"""

FEATURE_UNION = f"""
WITH {STORED_INPUTS}, {PROFILES}
SELECT application_number,
    {format_each("coalesce({0}, 'Missing') AS {0}", "education_level family_status occupation")},
    age, own_car_age, total_salary, amount_credit, {format_each(_EXPANSION_TEMPLATE, "total_salary amount_credit")}
FROM profiles
"""

LABEL_CODES = f"""
WITH {STORED_INPUTS}, {PROFILES}
SELECT application_number,
    {format_each("(dense_rank() OVER (ORDER BY coalesce({0}, 'nan')) - 1)::INT AS {0}", PROFILE_TEXTS)}
FROM profiles
"""

MEAN_IMPUTED_PROFILES = f"""
WITH {_TRAIN_PROFILES}
SELECT application_number,
    {format_each("coalesce(p.{0}, (SELECT avg({0}) FROM fitted)) AS {0}", _MEAN_IMPUTED_COLUMNS)}
FROM profiles p
"""

MODE_IMPUTED_PROFILES = f"""
WITH {_TRAIN_PROFILES}
SELECT application_number, {format_each(_MODE_IMPUTE_TEMPLATE, f"{PROFILE_TEXTS} children flag_phone family_size")}
FROM profiles p
"""

STANDARDISED_PROFILES = f"""
WITH {_TRAIN_PROFILES}
SELECT application_number, {format_each(_STANDARDISE_TEMPLATE, _SCALED_COLUMNS)} FROM profiles p
"""

MEDIAN_IMPUTED_HISTORY = f"""
WITH {STORED_INPUTS}, {HISTORY},
fitted AS (SELECT * FROM history SEMI JOIN train_applications USING (application_number))
SELECT application_number, prev_application_number,
    {format_each("coalesce(h.{0}, (SELECT median({0}) FROM fitted)) AS {0}", AMOUNTS)}
FROM history h
"""
