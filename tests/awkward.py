"""Edge-case rows for every table. All data, including the malformed CSV lines, is synthetic."""

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.models.trees import Node
from riskloom.sources.schemas import FILE_SCHEMAS, KEY, LOAN_KEY, RATINGS
from tests.support import INF, NAN

BIG_KEY = 2**53 + 1
EARLY = datetime(2020, 1, 1)
CUTOFF = datetime(2024, 12, 1)
SPECIAL_CHARS_TEXT = 'it\'s `50%25`.^${x} \\ "q"\n\U0001f600'


def _make_payment_row(
    key, due_day, payment_day, amount_due, amount_paid, received_at=EARLY
):
    columns = ("days_instalment", "days_entry_payment", "amt_instalment", "amt_payment")
    values = dict(zip(columns, (due_day, payment_day, amount_due, amount_paid)))
    return {
        KEY: key,
        LOAN_KEY: 11,
        "num_instalment": 1,
        **values,
        "received_at": received_at,
    }


def _make_report_row(key, status, credit_amount, received_at=EARLY, **extra_fields):
    fields = {
        "name_contract_status": status,
        "amount_credit": credit_amount,
        "received_at": received_at,
    }
    return {
        KEY: key,
        LOAN_KEY: 11,
        "amount_goods_payment": 0.1,
        **fields,
        **extra_fields,
    }


def _lines(lines_by_file):
    rows = [
        {
            "file_kind": file_kind,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": line,
        }
        for (file_kind, file_name), lines in lines_by_file.items()
        for line_no, line in enumerate(
            [",".join(FILE_SCHEMAS[file_kind]).title(), *lines], 1
        )
    ]
    return [{"line_id": 9_500_000_000 + index, **row} for index, row in enumerate(rows)]


def _make_stump(feature, left_value, **split_params):
    split = Node(
        feature, missing_left=False, left_node=2, right_node=1, cover=10, **split_params
    )
    return [
        split,
        Node(leaf_value=-0.03125, cover=3),
        Node(leaf_value=left_value, cover=7),
    ]


def _make_tree_rows(*trees):
    return [
        {
            "tree_id": -index,
            "model_name": "final",
            "fold": 2,
            "tree_no": 1000 + index,
            "nodes": [node._asdict() for node in nodes],
        }
        for index, nodes in enumerate(trees, 1)
    ]


_CONSTANT_REQUESTS = {f"amt_req_credit_bureau_{period}": 0.1 for period in range(1, 7)}
_MALFORMED_PROFILE = {
    KEY: 1,
    "region_code": "",
    "occupation": SPECIAL_CHARS_TEXT,
    "family_size": NAN,
    "total_salary": -0.0,
    "amount_credit": INF,
    "amount_annuity": -5.0,
    "age": 0.0,
    "days_on_last_job": 365243.0,
    **dict(zip(RATINGS, (NAN, -INF, 0.5))),
}

EDGE_CASE_ROWS = {
    "train_applications": [
        {KEY: 1, "target": 1, "name_contract_type": ""},
        {KEY: -2, "target": 0},
        {KEY: BIG_KEY, "target": 0, "name_contract_type": "nan"},
    ],
    "test_applications": [
        {KEY: 3, "name_contract_type": SPECIAL_CHARS_TEXT},
        {KEY: BIG_KEY - 1},
    ],
    "client_profile": [
        _MALFORMED_PROFILE,
        _MALFORMED_PROFILE,
        {KEY: -2},
        {KEY: 3, "amount_credit": 9e6, "occupation": "￮", **_CONSTANT_REQUESTS},
        {KEY: BIG_KEY, "occupation": "\U0001f600", **dict.fromkeys(RATINGS, 0.1)},
        {
            KEY: 4,
            "occupation": "nan",
            "education_level": "Missing",
            "total_salary": -1.0,
        },
    ],
    "payments": [
        _make_payment_row(1, -100.0, -70.0, 100.0, 60.0),
        _make_payment_row(1, -100.0, -70.0, 100.0, 60.0),
        _make_payment_row(1, -400.0, -34.0, 100.0, 110.0, CUTOFF),
        _make_payment_row(3, -200.0, -19.0, 0.0, 50.0, None),
        _make_payment_row(3, -0.5, NAN, 0.0, -50.0, CUTOFF),
        _make_payment_row(3, 30.0, INF, -10.0, -20.0),
        _make_payment_row(3, 0.0, 1.0, -10.0, 20.0),
        _make_payment_row(-2, NAN, None, 80.0, -INF),
        _make_payment_row(None, -5.0, 5.0, 1.0, 1.0, CUTOFF),
        _make_payment_row(99, -5.0, 5.0, 1.0, 1.0),
        {},
    ],
    "applications_history": [
        *[
            _make_report_row(
                1, "Approved", 0.1, nflag_insured_on_approval=-0.0, name_portfolio=""
            )
        ]
        * 3,
        _make_report_row(
            1, "APPROVED", NAN, name_portfolio="MISSING", nflag_insured_on_approval=INF
        ),
        _make_report_row(
            3, "Canceled", 50.0, CUTOFF, name_goods_category=SPECIAL_CHARS_TEXT
        ),
        _make_report_row(3, "All", -INF, None, name_client_type="ı"),
        _make_report_row(
            BIG_KEY, None, 70.0, name_client_type="i", days_decision=365243.0
        ),
        _make_report_row(None, "Only without a key", 1.0, CUTOFF),
        {},
    ],
    "region_terms": [
        {"credit_limit": NAN, "base_rate": INF},
        {"name_contract_type": SPECIAL_CHARS_TEXT, "credit_limit": 0.0},
        {"name_contract_type": SPECIAL_CHARS_TEXT, "credit_limit": 0.0},
        {"name_contract_type": SPECIAL_CHARS_TEXT, "credit_limit": -INF},
    ],
    "csv_lines": _lines(
        {
            ("client_profile", "late drop+1/client_profile.csv"): [
                '1,R01," spaced ",,"a ""b"", c",1',
                "1,R02,,,,2",
                "1,R03,,,,2.0",
                "7,R01,,," + '"' + 'long "" remark, ' * 2000 + '"',
            ],
            ("applications_history", "late drop+1/only_header.csv"): [],
            ("payments", "late drop+1/payments.csv"): [
                f'{BIG_KEY}," +7 ",-0,1e999,-inf,.5,5.',
                '7,"NA","",N/A,nan',
                "7,1,2147483648",
                "7,9223372036854775808",
                "7,1,1,0x10",
                "7,1,1,١",
                "7,1,1,Infinity",
                "7,1,1,1\t",
                '7,1"1',
                '7,"1"1',
                '7, "1"',
                "7,,,,,,,",
                ",,,,,,",
                "x,,,,,,",
                " ",
                '""',
                '"',
                "",
            ],
            ("test", "late drop+1/test.csv"): [
                "7,Lease",
                "7,Credit line",
                "8",
                "8.0,Lease",
            ],
            ("train", "late drop+1/train.csv"): [
                "5,2",
                "5",
                "5,1.0",
                "5,+1",
                "5,-0,",
                "null,1",
            ],
        }
    ),
    "model_trees": _make_tree_rows(
        [Node(leaf_value=0.0078125, cover=10)],
        _make_stump("ah_name_portfolio_Never seen_count", 0.015625, threshold=0.5),
        _make_stump(
            f"ah_name_goods_category_{SPECIAL_CHARS_TEXT}_count", 0.25, threshold=0.0
        ),
        _make_stump("ah_name_contract_status_APPROVED_count", 0.0625, threshold=0.5),
        _make_stump("ah_nflag_insured_on_approval_0.0_count", 0.5, threshold=2.0),
        _make_stump("cp_occupation", 0.125, left_levels=(SPECIAL_CHARS_TEXT, "")),
    ),
}


def write_edge_case_tables(source_dir: str, target_dir: Path) -> None:
    for name, rows in EDGE_CASE_ROWS.items():
        source_table = pq.read_table(f"{source_dir}/{name}.parquet")
        edge_case_table = pa.Table.from_pylist(rows, source_table.schema)
        pq.write_table(
            pa.concat_tables([source_table, edge_case_table]),
            target_dir / f"{name}.parquet",
        )
