"""The ``warc`` data source: one row per WARC record, read and written on the executors.

Large files are split and small files are combined into partitions of similar size. Filters on
header columns are evaluated as soon as a record's headers are parsed. The content block is decoded
only if the record matches and a block column is selected. Paths can be on any file system that
PyArrow can access from the executors.
"""

import gzip
import operator
import re
import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.ragged import slice_by_size
from riskloom.llm.warc.records import Record, compress_record, read_records, split_http
from riskloom.llm.warc.splits import Split, open_split, split_file

# Columns that each map to a single WARC header.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
}
COLUMN_TYPES = dict.fromkeys(HEADER_COLUMNS, "string") | {
    "content_length": "long",
    "file": "string",
    "other_headers": "map<string, string>",
    "http_head": "binary",
    "payload": "binary",
}
PARTITION_BYTES = 128 * 2**20
MIN_SPLIT_BYTES = 8 * 2**20

_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[._]")
_BLOCK_COLUMNS = {"http_head", "payload"}
_PUSHDOWN_COLUMNS = {(name,) for name in (*HEADER_COLUMNS, "content_length", "file")}
_BATCH_BYTES = 4 * 2**20
_HEADER_BYTES = 1024
_MAX_CONCURRENT_MOVES = 32
_COMPARISONS: dict[type, Callable[[Any, Any], bool]] = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.In: lambda value, choices: value in choices,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
}


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(COLUMN_TYPES),
    where: Column | str = "true",
) -> DataFrame:
    """Read WARC records from a file or a directory, skipping entries that start with . or _.

    Missing headers are null. Headers without a dedicated column go into ``other_headers`` with
    lowercase keys. An HTTP message is split into ``http_head`` and ``payload``; any other block
    goes entirely into ``payload``. Omit both from ``columns`` to skip block decoding, and pass
    filters as ``where`` for predicate pushdown. An empty directory returns no rows, and a corrupt
    archive raises an error that includes its path.
    """
    register(spark)
    schema = ", ".join(f"{name} {COLUMN_TYPES[name]}" for name in columns)
    n_cores = spark.sparkContext.defaultParallelism
    records_df = spark.read.load(path, "warc", schema, min_partitions=n_cores).where(
        where
    )
    # Spark 4.1 caches one reader per loaded DataFrame, so the last pushed filters would leak into
    # every other query on it. The generator blocks pushdown of any later predicates.
    return records_df.select(F.inline(F.array(F.struct("*"))))


def write_warc(df: DataFrame, path: str, max_file_bytes: int = PARTITION_BYTES) -> None:
    """Append rows with any subset of the ``read_warc`` columns to a directory as ``.warc.gz``.

    Null headers are omitted and a null payload is written as empty. Files stay hidden until all
    tasks succeed, so output from failed or duplicate task attempts is never read.
    """
    register(df.sparkSession)
    df.write.format("warc").option("max_file_bytes", max_file_bytes).mode(
        "append"
    ).save(path)


def register(spark: SparkSession) -> None:
    """Register ``format("warc")`` and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark resolves Python sources via the calling thread's active session; a new thread has none.
    spark._jvm.org.apache.spark.sql.classic.SparkSession.setActiveSession(
        spark._jsparkSession
    )


class WarcDataSource(ds.DataSource):
    """Spark data source for WARC files.

    Options: ``path``, ``min_partitions`` (read), ``max_file_bytes`` and ``level`` (write).
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
        )

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(
            self.options["path"], schema, int(self.options.get("min_partitions", 1))
        )

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "archives are only ever added to; write to a new folder instead"
            )
        max_file_bytes = int(self.options.get("max_file_bytes", PARTITION_BYTES))
        return WarcWriter(
            self.options["path"], max_file_bytes, int(self.options.get("level", 3))
        )


class WarcReader(ds.DataSourceReader):
    def __init__(self, path: str, schema: StructType, min_partitions: int = 1):
        self.path = path
        self.schema = schema
        self.min_partitions = min_partitions
        self.filters: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        self.filters = [predicate for predicate in filters if _can_push_down(predicate)]
        return [predicate for predicate in filters if not _can_push_down(predicate)]

    def partitions(self) -> list[ds.InputPartition]:
        files = _list_archives(self.path)
        target_bytes = min(
            PARTITION_BYTES, sum(file.size for file in files) // self.min_partitions
        )
        max_bytes = max(target_bytes, MIN_SPLIT_BYTES)
        splits = [
            split
            for file in files
            for split in split_file(file.path, file.size, max_bytes)
        ]
        groups = slice_by_size(
            [split.end - split.start for split in splits], target_bytes
        )
        return [ds.InputPartition(splits[group]) for group in groups] or [
            ds.InputPartition([])
        ]

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows, n_bytes = [], 0
        for row in chain.from_iterable(map(self._read_split, partition.value)):
            rows.append(row)
            n_bytes += _HEADER_BYTES + len(row.get("payload", b""))
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _read_split(self, split: Split) -> Iterator[dict[str, Any]]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self.schema.names)
        with _resolve_filesystem(self.path)[0].open_input_file(split.path) as file:
            try:
                for record in read_records(*open_split(file, split)):
                    row = _extract_header_columns(record) | {"file": split.path}
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield (
                            row | _extract_block_columns(record) if needs_block else row
                        )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"{split.path} is damaged: {error}") from error


@dataclass
class WarcCommitMessage(ds.WriterCommitMessage):
    names: list[str]


class WarcWriter(ds.DataSourceArrowWriter):
    def __init__(self, path: str, max_file_bytes: int, level: int):
        self.path = path
        self.max_file_bytes = max_file_bytes
        self.level = level

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WarcCommitMessage:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)
        chunks = (
            batch[i : i + 64] for batch in iterator for i in range(0, len(batch), 64)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        file_names = []
        for first_member in members:
            file_names.append(f"part-{uuid.uuid4().hex}.warc.gz")
            tmp_path = f"{output_dir}/.{file_names[-1]}"
            with filesystem.open_output_stream(
                tmp_path, compression=None, buffer_size=2**18
            ) as f:
                size = f.write(first_member)
                while size < self.max_file_bytes and (member := next(members, None)):
                    size += f.write(member)
        return WarcCommitMessage(file_names)

    def commit(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        filesystem.create_dir(output_dir)

        def commit_file(name: str) -> None:
            filesystem.move(f"{output_dir}/.{name}", f"{output_dir}/{name}")

        with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
            list(pool.map(commit_file, _get_written_files(messages)))

    def abort(self, messages: list[WarcCommitMessage | None]) -> None:
        filesystem, output_dir = _resolve_filesystem(self.path)
        for name in _get_written_files(messages):
            filesystem.delete_file(f"{output_dir}/.{name}")

    def _member(self, row: dict[str, Any]) -> bytes:
        pairs = [(header, row.get(name)) for name, header in HEADER_COLUMNS.items()]
        headers = {
            k: v for k, v in pairs + (row.get("other_headers") or []) if v is not None
        }
        block = (row.get("http_head") or b"") + (row.get("payload") or b"")
        return compress_record(headers, block, self.level)


def _get_written_files(messages: list[WarcCommitMessage | None]) -> list[str]:
    return [name for message in messages if message for name in message.names]


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)
    )


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve_filesystem(path)
    if (root_info := filesystem.get_file_info(root)).is_file:
        return [root_info]
    entries = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
    visible_files = (
        f
        for f in entries
        if f.is_file and not _HIDDEN_PATH_PATTERN.search(f.path.removeprefix(root))
    )
    return sorted(visible_files, key=lambda file: (-file.size, file.path))


def _extract_header_columns(record: Record) -> dict[str, Any]:
    headers = dict(record.headers)
    row = {
        name: headers.pop(header.lower(), None)
        for name, header in HEADER_COLUMNS.items()
    }
    return row | {
        "content_length": int(headers.pop("content-length")),
        "other_headers": headers,
    }


def _extract_block_columns(record: Record) -> dict[str, bytes | None]:
    is_http = (
        record.headers.get("content-type", "").lower().startswith("application/http")
    )
    head, payload = (
        split_http(record.read_block()) if is_http else (None, record.read_block())
    )
    return {"http_head": head, "payload": payload}


def _can_push_down(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _can_push_down(predicate.child)
    if isinstance(predicate, ds.In) and None in predicate.value:
        return False
    is_supported = isinstance(predicate, (*_COMPARISONS, ds.IsNull, ds.IsNotNull))
    return is_supported and predicate.attribute in _PUSHDOWN_COLUMNS


def _evaluate_filter(predicate: ds.Filter, row: dict[str, Any]) -> bool | None:
    """Evaluate a filter using SQL three-valued logic: comparing a null returns ``None``."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, ds.IsNull | ds.IsNotNull):
        return (value is None) == isinstance(predicate, ds.IsNull)
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )
