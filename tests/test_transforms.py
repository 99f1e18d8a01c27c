import numpy as np
import pytest
from riskloom.operators.levels import find_levels
from riskloom.transforms.correlation import CorrelationFilter
from riskloom.transforms.impute import Imputer
from riskloom.transforms.kinds import FeatureTypeCaster
from riskloom.transforms.scale import StandardScaler
from tests.awkward import SPECIAL_CHARS_TEXT
from tests.support import INF, NAN, collect_by_key, table


@pytest.fixture(scope="module")
def mixed(spark):
    strings = ["b", "a", None, "B", SPECIAL_CHARS_TEXT, "nan", ""]
    rows = [
        (n, strings[n % 7], n % 9 if n else None, n % 10, n * n / 7, None)
        for n in range(30)
    ]
    schema = "id int, text string, nine int, ten int, curve double, empty double"
    return table(spark, rows, schema, partitions=3).checkpoint()


def make_matrix_df(spark, matrix):
    columns = [f"x{n}" for n in range(matrix.shape[1])]
    schema = ", ".join(f"{column} double" for column in columns)
    return table(spark, matrix.tolist(), schema, partitions=3), columns


@pytest.mark.parametrize(
    ("strategy", "value"),
    [
        ("mean", 5),
        ("median", 3),
        ("approx_median", 2),
        ("most_frequent", 1),
        ("constant", -1),
    ],
)
def test_imputer_fills_only_null_and_non_finite_values(spark, strategy, value):
    values = [11, 11, 1, 1, 2, 4, None, NAN, INF]
    df = table(
        spark,
        [(n, v, None) for n, v in enumerate(values)],
        "id int, x double, y double",
    )
    imputed = collect_by_key(Imputer(["x", "y"], strategy, -1.0).fit(df).transform(df))
    assert [imputed[n][0] for n in range(9)] == values[:6] + [value] * 3
    assert imputed[0][1] == (-1 if strategy == "constant" else None)


def test_most_frequent_imputer_preserves_type_and_precision(spark):
    rows = [("\U0001f600", 2**53 + 1), ("￮", 2**53 + 1), (None, 2**53)]
    df = table(spark, rows, "text string, big long")
    model = Imputer(["text", "big"], "most_frequent").fit(df)
    assert model.values == {"text": "￮", "big": 2**53 + 1}


def test_scaler_uses_population_stddev(spark):
    rows = [
        (1, 1, 0.1, None),
        (2, 2, 0.1, None),
        (3, 3, 0.1, None),
        (4, None, None, None),
    ]
    df = table(spark, rows, "id int, x int, constant double, empty double")
    scaled = collect_by_key(StandardScaler(df.columns[1:]).fit(df).transform(df))
    assert scaled[1] == (pytest.approx(-1.224745), 0, None)
    assert scaled[4] == (None, None, None)


def test_exceeding_max_levels_raises_instead_of_truncating(mixed):
    with pytest.raises(ValueError, match="more than 3 levels"):
        find_levels(mixed, ["text"], max_levels=3)


def test_nine_distinct_values_are_categorical_and_ten_are_numeric(mixed):
    model = FeatureTypeCaster(mixed.columns[1:]).fit(mixed)
    assert (model.categorical, model.numeric) == (
        ["text", "nine", "empty"],
        ["ten", "curve"],
    )
    cast_rows = collect_by_key(model.transform(mixed))
    assert cast_rows[0] == ("b", "Missing", 0.0, 0.0, "Missing")
    assert cast_rows[2][:2] == ("Missing", "2.0")


def test_correlation_filter_compares_against_already_dropped_columns(spark):
    covariance = np.array([[1, 0.95, 0.85], [0.95, 1, 0.95], [0.85, 0.95, 1]])
    matrix = np.random.default_rng(4).multivariate_normal(np.zeros(3), covariance, 2000)
    df, columns = make_matrix_df(
        spark, np.column_stack([matrix * [1, -1, 1], np.ones(2000)])
    )
    model = CorrelationFilter(columns).fit(df)
    assert model.transform(df).columns == ["x0", "x3"]
    assert model.strongest == pytest.approx({"x1": 0.95, "x2": 0.95}, abs=0.01)
