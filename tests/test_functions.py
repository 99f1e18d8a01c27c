import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskloom.functions import rowwise, scalars
from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators import columns
from tests.awkward import SPECIAL_CHARS_TEXT
from tests.support import INF, NAN, table


def evaluate_expressions(spark, rows, *expressions):
    schema = ", ".join(f"{name} double" for name in "abcdef"[: len(rows[0])])
    return [
        tuple(row)
        for row in table(spark, rows, schema).selectExpr(*expressions).collect()
    ]


def test_rowwise_statistics(spark):
    score_columns = ["a", "b", "c"]
    rows = [
        (1, 2, 4),
        (1, None, 4),
        (None, None, 4),
        (None, None, None),
        (0.1, 0.1, 0.1),
    ]
    results = evaluate_expressions(
        spark,
        rows,
        rowwise.row_product(score_columns),
        rowwise.row_weighted_sum(score_columns, (2, 1, 3)),
        rowwise.row_min(score_columns),
        rowwise.row_max(score_columns),
        rowwise.row_mean(score_columns),
        rowwise.row_median(score_columns),
        rowwise.row_variance(score_columns),
    )
    assert results[0] == pytest.approx((8, 16, 1, 4, 7 / 3, 2, 14 / 9))
    assert results[1] == (None, None, 1, 4, 2.5, 2.5, 2.25)
    assert results[2] == (None, None, 4, 4, 4, 4, 0)
    assert results[3] == (None,) * 7
    assert results[4][-1] == 0


def test_rowwise_sum_and_kurtosis(spark):
    rows = [
        (0, 0, 0, 0, 1, 3),
        (2, 2, 2, 2, 2, 2),
        (1, 2, 3, 4, None, None),
        (1, 2, 3, None, None, None),
        (None,) * 6,
    ]
    sums, kurtoses = zip(
        *evaluate_expressions(
            spark, rows, rowwise.row_sum("abcdef"), rowwise.row_kurtosis("abcdef")
        )
    )
    assert sums == (4, 12, 10, 6, 0)
    assert kurtoses == pytest.approx((3.657025, 0, -1.2, None, None))


def test_rowwise_statistics_with_no_columns(spark):
    assert evaluate_expressions(
        spark, [(1,)], rowwise.row_sum([]), rowwise.row_kurtosis([])
    ) == [(0, None)]


def test_undefined_arithmetic_is_null(spark):
    expressions = [f("a") for f in (scalars.square_root, scalars.log2, scalars.square)]
    rows = [(4,), (0,), (-1,), (2.0**600,)]
    results = evaluate_expressions(
        spark, rows, *expressions, scalars.safe_divide("8", "a")
    )
    assert results[:3] == [(2, 2, 16, 2), (0, None, 0, None), (None, None, 1, -8)]
    assert results[3][2] is None
    assert (
        evaluate_expressions(
            spark, [(NAN,), (INF,), (-INF,)], scalars.finite_or_null("a")
        )
        == [(None,)] * 3
    )


def test_magnitude_buckets_preserve_value_order(spark):
    values = [
        -INF,
        -1e300,
        -1.0000001,
        -1.0,
        -5e-324,
        0.0,
        5e-324,
        0.3,
        0.1 + 0.2,
        1e300,
        INF,
    ]
    buckets = evaluate_expressions(
        spark, [(value,) for value in values], scalars.magnitude_bucket("a", 30)
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) == len(values) - 1


def test_sql_literals_and_identifiers_round_trip(spark):
    values = [
        SPECIAL_CHARS_TEXT,
        "",
        "a b",
        "--",
        None,
        True,
        -3,
        2**63 - 1,
        -1e-7,
        5e-324,
        -INF,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values
    assert spark.range(1).selectExpr(f"id AS {quote_identifier('a`.b')}").columns == [
        "a`.b"
    ]


@given(st.text(), st.text())
def test_escaped_names_round_trip_and_are_unique_ignoring_case(name, other_name):
    assert columns.feature_name(columns.column_name(name)) == name
    for candidate in {other_name, name.swapcase(), name.upper()} - {name}:
        assert (
            columns.column_name(candidate).lower() != columns.column_name(name).lower()
        )


def test_column_selection_and_renaming(spark):
    df = columns.lowercase_columns(
        table(spark, [(1, "x", INF)], "ID int, Req_Kind string, REQ_SUM double")
    )
    assert columns.columns_containing(df, "req_") == ["req_kind", "req_sum"]
    assert columns.string_columns(df) == ["req_kind"]
    assert columns.numeric_columns(df) == ["id", "req_sum"]
    assert columns.prefix_columns(df, "p_", ["id"]).columns == [
        "id",
        "p_req_kind",
        "p_req_sum",
    ]
    assert tuple(columns.nullify_non_finite(df).first()) == (1, "x", None)
    with pytest.raises(
        ValueError, match="loans lacks the required columns: age, salary"
    ):
        columns.require_columns(df, ["id", "age", "salary"], "loans")
