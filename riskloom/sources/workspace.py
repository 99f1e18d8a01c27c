"""Manage the shared checkpoint directory, staging tables and replacement of outputs on reruns."""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.formats import staging_format

BACKUP_DIR = "_replaced"

_INIT_LOCK = threading.Lock()
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|(metadata|stages)$")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    with _INIT_LOCK:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskloom-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a unique path under the shared directory."""
    return output_dir or f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame like ``checkpoint``, in a columnar format to allow column pruning.

    Each call writes to a new directory, which is deleted when the application exits.
    """
    return _write_staging_table(frame)[0]


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage a DataFrame for the duration of a ``with`` block, then delete the staging directory."""
    staged_df, file_system, path = _write_staging_table(frame)
    try:
        yield staged_df
    finally:
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the full paths matching a glob pattern on any Hadoop-compatible file system."""
    return [status.getPath().toString() for status in _glob_statuses(spark, pattern)]


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield an unused write path for output whose final destination is ``path``.

    Existing output stays in place until the new write completes and is then backed up, so a
    failed rerun loses no data.
    """
    if not _has_existing_output(spark, path):
        yield path
        return
    pending_dir = f"{path.rpartition('/')[0]}/_pending-{uuid.uuid4().hex}"
    file_system, pending_path = _hadoop_path(spark, pending_dir)
    try:
        yield pending_dir
    except Exception:
        file_system.delete(pending_path, True)
        raise
    back_up_output(spark, path)
    _move(spark, pending_dir, path)


def back_up_output(spark: SparkSession, path: str) -> None:
    """Move any existing output at ``path`` into the sibling ``_replaced`` directory."""
    if _has_existing_output(spark, path):
        parent_dir, _, name = path.rpartition("/")
        _move(
            spark,
            path,
            f"{parent_dir}/{BACKUP_DIR}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}",
        )


def _has_existing_output(spark: SparkSession, location: str) -> bool:
    """Return whether Spark output exists at ``location``. Raise if it contains anything else."""
    file_system, path = _hadoop_path(spark, location)
    if not file_system.exists(path):
        return False
    names = (entry.getPath().getName() for entry in file_system.listStatus(path))
    if file_system.getFileStatus(path).isFile() or not all(
        map(_SPARK_OUTPUT_PATTERN.match, names)
    ):
        raise FileExistsError(
            f"{location} exists and is not the output of an earlier run"
        )
    return True


def _move(spark: SparkSession, source: str, target: str) -> None:
    file_system, path = _hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if not file_system.rename(_hadoop_path(spark, source)[1], path):
        raise OSError(f"{source} could not be moved to {target}")


def _write_staging_table(frame: DataFrame) -> tuple:
    spark = frame.sparkSession
    staging_dir = f"{get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    file_format, options = staging_format(frame)
    frame.write.save(staging_dir, file_format, **options)
    file_system, path = _hadoop_path(spark, staging_dir)
    file_system.deleteOnExit(path)
    return spark.read.load(staging_dir, file_format, frame.schema), file_system, path


def _glob_statuses(spark: SparkSession, pattern: str) -> list:
    file_system, path = _hadoop_path(spark, pattern)
    return list(file_system.globStatus(path) or [])


def _hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
