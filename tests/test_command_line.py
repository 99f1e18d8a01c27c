import pytest

from riskloom.__main__ import main


def test_cli_runs_job_and_writes_result(spark, data_dir, tmp_path):
    main(
        [
            "sampling.kfold_assign",
            data_dir,
            "folds=3",
            "--result",
            str(tmp_path / "folds"),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "folds")).select("fold").distinct().count()
        == 3
    )
