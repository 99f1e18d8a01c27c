"""Tests for loading CSV files exported by other tools. The malformed files are synthetic."""

import pytest

from riskloom.plans.exports import load_csv_exports
from riskloom.sources.csv_tables import NULL_VALUES, read_csv
from riskloom.sources.schemas import FILE_SCHEMAS, KEY
from riskloom.sources.tables import DataFolder
from tests.support import INF, NAN, assert_same_rows, collect_by_key


def test_read_csv_lowercases_column_names_and_infers_schema(spark, tmp_path):
    path = tmp_path / "loans.csv"
    path.write_text(
        'ID,Rate,Note,Unused\n1,12,"a, ""b""",\n2,NA,N/A,null\n3,1.5e1,7,\n'
    )
    df = read_csv(spark, str(path))
    assert (
        df.schema.simpleString()
        == "struct<id:bigint,rate:double,note:string,unused:double>"
    )
    assert collect_by_key(df) == {
        1: (12, 'a, "b"', None),
        2: (None, None, None),
        3: (15, "7", None),
    }
    with pytest.raises(Exception, match="rate is not a bigint: 1.5e1"):
        read_csv(spark, str(path), {"rate": "bigint"}).collect()
    with pytest.raises(
        FileNotFoundError, match="neither train_applications.parquet nor train.csv"
    ):
        DataFolder(spark, str(tmp_path)).table("train_applications")


@pytest.mark.parametrize("schema", [None, "ID bigint, rate double, note string"])
def test_loads_files_with_mixed_csv_formatting(spark, tmp_path, schema):
    null_rows = "".join(
        f'{null},"{null}",{n}\r\n' for n, null in enumerate(NULL_VALUES, 10)
    )
    (tmp_path / "a [1] 5%.csv").write_text(
        'id,rate,note\n1,-inf," two,\nlines "\n2,+Infinity, NA\n'
    )
    (tmp_path / "b.CSV").write_text(
        f"RATE,Note,Id\r\n0.1,none,9007199254740993.0\r\n{null_rows}"
    )
    loaded_df = load_csv_exports(spark, str(tmp_path), schema=schema)
    assert loaded_df.dtypes == [
        ("id", "bigint"),
        ("rate", "double"),
        ("note", "string"),
    ]
    assert collect_by_key(loaded_df) == {
        1: (-INF, " two,\nlines "),
        2: (INF, " NA"),
        9007199254740993: (0.1, "none"),
        **{n: (None, None) for n, _ in enumerate(NULL_VALUES, 10)},
    }


@pytest.mark.parametrize(
    ("text", "schema", "complaint"),
    [
        ("id\n2\n", None, "b.csv.*rate"),
        ("id,rate\n2,1\n", "id int, term int", "term"),
        ("id,rate\n2.5,1\n", "id bigint", "id is not a bigint: 2.5"),
        ("id,rate\n2,1,extra\n", "id int, rate double", "b.csv"),
    ],
)
def test_invalid_file_raises_descriptive_error(
    spark, tmp_path, text, schema, complaint
):
    (tmp_path / "a.csv").write_text("id,rate\n1,0.5\n")
    (tmp_path / "b.csv").write_text(text)
    with pytest.raises(Exception, match=complaint):
        load_csv_exports(spark, str(tmp_path), schema=schema)


@pytest.mark.parametrize("name", ["client_profile", "payments"])
def test_pandas_and_spark_exports_match_source_table(spark, data_dir, tmp_path, name):
    columns = list(FILE_SCHEMAS[name])
    # pandas casts ID columns containing nulls to float, which loses precision for the largest IDs.
    source_df = (
        DataFolder(spark, data_dir)
        .table(name)
        .where(f"coalesce({KEY}, 0) < 1e15")
        .select(columns)
    )
    (tmp_path / "pandas").mkdir()
    source_df.toArrow().to_pandas().to_csv(
        tmp_path / "pandas" / f"{name}.csv", index=False
    )
    no_trim_options = {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    source_df.write.csv(
        f"{tmp_path}/spark/{name}.csv", header=True, escape='"', **no_trim_options
    )
    expected = source_df.replace(list(NULL_VALUES), None).replace(NAN, None).toArrow()
    for tool in ("pandas", "spark"):
        assert_same_rows(DataFolder(spark, f"{tmp_path}/{tool}").table(name), expected)
