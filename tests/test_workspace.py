from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from riskloom.operators import splits
from riskloom.sources.sinks import write_table
from riskloom.sources.workspace import (
    checkpoint,
    resolve_output_folder,
    get_shared_folder,
    stage,
    staged,
)
from tests.support import collect_by_key, get_physical_plan


def test_checkpoints_and_outputs_use_configured_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3
    assert Path(resolve_output_folder(spark, None)).parent == Path(checkpoint_dir)
    assert resolve_output_folder(spark, "/runs/7") == "/runs/7"


def test_splitting_staged_table_reads_only_key_and_label(spark, monkeypatch):
    original_bucket_sizes = splits._bucket_sizes
    plans = []

    def spy_bucket_sizes(draws_df, n_buckets):
        plans.append(get_physical_plan(draws_df))
        return original_bucket_sizes(draws_df, n_buckets)

    monkeypatch.setattr(splits, "_bucket_sizes", spy_bucket_sizes)
    wide_df = stage(
        spark.range(50).selectExpr(
            "id", "id % 2 AS label", "-id AS a", "string(id) AS b"
        )
    )
    splits.stratified_split(wide_df, "id", "label", 0.8, seed=1)
    assert "ReadSchema: struct<id:bigint,label:bigint>" in plans[0]


@pytest.mark.parametrize("n_rows", [0, 50])
def test_wide_table_is_staged_as_orc_without_data_loss(spark, n_rows):
    double_expr = (
        "array(NULL, double('nan'), double('-inf'), 1e-320D, 0.1D)[id % 5] AS `^A%20b`"
    )
    string_expr = "array(NULL, '', 'Größe ')[id % 3] AS text"
    wide_df = spark.range(n_rows).selectExpr(
        "id", double_expr, string_expr, *(f"id / 7 x{n}" for n in range(100))
    )
    staged_df = stage(wide_df)
    assert all(name.endswith(".orc") for name in staged_df.inputFiles())
    assert staged_df.dtypes == wide_df.dtypes
    assert repr(sorted(staged_df.collect())) == repr(wide_df.collect())


def test_wide_output_dictionary_encodes_only_string_columns(spark, tmp_path):
    numeric_exprs = (f"id % 3 / 7 AS x{n}" for n in range(100))
    wide_df = spark.range(500, numPartitions=1).selectExpr(
        "id", "string(id % 2) AS `^Text`", *numeric_exprs
    )
    output_df = write_table(wide_df, str(tmp_path), "wide")
    (row_group,) = pq.read_metadata(Path.from_uri(output_df.inputFiles()[0])).to_dict()[
        "row_groups"
    ]
    dict_encoded_columns = [
        c["path_in_schema"]
        for c in row_group["columns"]
        if "DICTIONARY" in str(c["encodings"])
    ]
    assert dict_encoded_columns == ["^Text"]
    assert collect_by_key(output_df) == collect_by_key(wide_df)


def test_staged_table_is_deleted_on_context_exit(spark):
    with staged(spark.range(3)) as staged_df:
        folder = Path.from_uri(staged_df.inputFiles()[0]).parent
        assert staged_df.count() == 3 and folder.parent == Path(
            get_shared_folder(spark)
        )
    assert not folder.exists()


def test_rerun_replaces_output_and_archives_previous_versions(spark, tmp_path):
    for n_rows in (1, 2, 3):
        assert write_table(spark.range(n_rows), str(tmp_path), "rows").count() == n_rows
    archived_folders = sorted((tmp_path / "_replaced" / "rows.parquet").iterdir())
    assert [spark.read.parquet(str(folder)).count() for folder in archived_folders] == [
        1,
        2,
    ]
    assert {entry.name for entry in tmp_path.iterdir()} == {"rows.parquet", "_replaced"}


def test_failed_rerun_preserves_existing_output(spark, tmp_path):
    output_df = write_table(spark.range(3), str(tmp_path), "rows")
    with pytest.raises(Exception, match="stopped on purpose"):
        failing_df = spark.range(9).filter(
            "assert_true(id < 5, 'stopped on purpose') IS NULL"
        )
        write_table(failing_df, str(tmp_path), "rows")
    assert set(collect_by_key(output_df)) == {0, 1, 2}


def test_write_table_can_overwrite_its_own_input(spark, tmp_path):
    output_df = write_table(spark.range(3), str(tmp_path), "rows")
    assert set(
        collect_by_key(write_table(output_df.filter("id > 0"), str(tmp_path), "rows"))
    ) == {1, 2}


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="set spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
