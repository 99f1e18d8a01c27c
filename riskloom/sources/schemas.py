"""Column names and schemas of the five credit input tables."""

KEY = "application_number"
LOAN_KEY = "prev_application_number"
LABEL = "target"
DATASET = "dataset"

RATINGS = tuple(f"external_scoring_rating_{number}" for number in (1, 2, 3))
BUREAU_COLUMN_PATTERN = "amt_req_credit_bureau"

# Numeric application history columns to aggregate, in schema order.
HISTORY_AMOUNTS = (
    "amount_annuity",
    "amount_credit",
    "amount_goods_payment",
    "amount_payment",
    "amt_application",
    "cnt_payment",
)
HISTORY_DAYS = (
    "days_decision",
    "days_first_drawing",
    "days_first_due",
    "days_last_due",
    "days_last_due_1st_version",
    "days_termination",
)

# Schema of each delivered file type, with columns in header order.
FILE_SCHEMAS: dict[str, dict[str, str]] = {
    "train": {KEY: "bigint", LABEL: "int", "name_contract_type": "string"},
    "test": {KEY: "bigint", "name_contract_type": "string"},
    "client_profile": {
        KEY: "bigint",
        "region_code": "string",
        "education_level": "string",
        "family_status": "string",
        "occupation": "string",
        "children": "int",
        "flag_phone": "int",
        "flag_consent": "int",
        "family_size": "double",
        "guarantor_salary": "double",
        "total_salary": "double",
        "amount_credit": "double",
        "amount_annuity": "double",
        "age": "double",
        "days_on_last_job": "double",
        "region_population": "double",
        "own_car_age": "double",
        **dict.fromkeys(RATINGS, "double"),
        **{f"{BUREAU_COLUMN_PATTERN}_{period}": "double" for period in range(1, 7)},
    },
    "payments": {
        KEY: "bigint",
        LOAN_KEY: "bigint",
        "num_instalment": "int",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "applications_history": {
        KEY: "bigint",
        LOAN_KEY: "bigint",
        "name_contract_status": "string",
        "name_contract_type": "string",
        "name_payment_type": "string",
        "code_reject_reason": "string",
        "name_type_suite": "string",
        "name_client_type": "string",
        "name_goods_category": "string",
        "name_portfolio": "string",
        "name_product_type": "string",
        "name_yield_group": "string",
        "nflag_insured_on_approval": "double",
        **dict.fromkeys(HISTORY_AMOUNTS + HISTORY_DAYS, "double"),
    },
}
