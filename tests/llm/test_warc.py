"""Test WARC round trips, third-party files and predicate pushdown. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.sql import datasource as ds
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.llm import jobs, skew
from riskloom.llm.warc import source
from riskloom.llm.warc.pages import archive_pages, list_pages
from riskloom.llm.warc.records import compress_record
from riskloom.llm.warc.source import WarcReader, read_warc, write_warc
from tests.llm.support import generate_prose
from tests.support import collect_by_key, get_data_dir, table

EMBEDDED_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
)
PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (9, "http://a.example/9", "é" * 500),
    (4, None, "é" * 500),
    (None, "http://a.example/none", "é" * 500),
    (2, "http://b.example/2", "x" * 999),
    (3, "http://b.example/3", "x" * 999),
    (5, "http://b.example/\r\nWARC-Type: forged", None),
    (6, "http://c.example/ü", EMBEDDED_WARC_HEADER),
    (7, "http://c.example/7", generate_prose(0, 1000) * 900),
    (8, "http://c.example/8", "y" * 1000),
    (8, "http://c.example/8", "y" * 1000),
]
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: folded\r\n  line\r\ncontent-length: 4\r\n\r\n"
    b"info\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\n"
    b"Content-Length: 23\r\n\r\nHTTP/1.0 200 OK\r\n\r\nbody\r\n\r\n",
]


def make_expected_record(page_id, html, refers_to=None) -> tuple:
    payload = (html or "").encode()
    record_type = "revisit" if refers_to else "response"
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        record_type,
        refers_to,
    )


def read_records_locally(path, schema: str, *filters) -> list[tuple]:
    reader = WarcReader(str(path), StructType.fromDDL(schema))
    assert reader.pushFilters(list(filters)) == []
    batches = (
        batch for partition in reader.partitions() for batch in reader.read(partition)
    )
    return [tuple(row.values()) for batch in batches for row in batch.to_pylist()]


def read_payloads_by_partition(path, n_partitions: int) -> list[list[bytes]]:
    reader = WarcReader(str(path), StructType.fromDDL("payload binary"), n_partitions)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(source, "MIN_SPLIT_BYTES", 1)
        partition_batches = map(reader.read, reader.partitions())
    return [
        [row["payload"] for batch in batches for row in batch.to_pylist()]
        for batches in partition_batches
    ]


def generate_random_payloads(count: int, seed: int) -> list[bytes]:
    rng = random.Random(seed)
    return [rng.randbytes(rng.randrange(3000)) for _ in range(count)]


def make_gzip_members(payloads: list[bytes], level: int = 6) -> list[bytes]:
    return [
        compress_record({"WARC-Type": "resource"}, payload, level)
        for payload in payloads
    ]


@pytest.fixture(scope="module")
def pages(spark):
    df = table(spark, PAGES, "page_id long, url string, html string", 3)
    return df.withColumns(
        {name: F.lit("mine") for name in ("id", "payload", "size", "original")}
    )


@pytest.fixture(scope="module")
def archive(pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    archive_pages(pages, archive_dir.as_uri())
    return archive_dir


def test_round_trip(spark, archive):
    expected = [
        make_expected_record(page_id, html, 9 if page_id in (1, 4, None) else None)
        for page_id, _, html in PAGES
    ]
    assert Counter(
        row[:5] for row in list_pages(spark, str(archive)).collect()
    ) == Counter(expected)


def test_shuffle_and_broadcast_joins_write_same_archive(
    spark, pages, archive, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    archive_pages(pages, str(tmp_path))
    schema = "record_id string, record_type string, refers_to string, payload binary"
    assert Counter(read_records_locally(tmp_path, schema)) == Counter(
        read_records_locally(archive, schema)
    )


def test_revisits_reference_a_stored_response(spark, archive):
    rows = read_records_locally(
        archive,
        "record_type string, record_id string, refers_to string, payload binary",
    )
    response_payloads = {
        record_id: payload
        for record_type, record_id, _, payload in rows
        if record_type == "response"
    }
    revisits = [
        (response_payloads[refers_to], payload)
        for record_type, _, refers_to, payload in rows
        if record_type == "revisit"
    ]
    assert revisits == [(("é" * 500).encode(), b"")] * 3


def test_archives_are_standard_gzip(spark, archive, tmp_path):
    for n, file in enumerate(archive.iterdir()):
        (tmp_path / f"{n}.warc").write_bytes(gzip.decompress(file.read_bytes()))
    schema = "target_uri string, http_head binary, payload binary"
    assert Counter(read_records_locally(tmp_path, schema)) == Counter(
        read_records_locally(archive, schema)
    )


@pytest.mark.parametrize(
    "content",
    [
        b"".join(THIRD_PARTY_RECORDS),
        gzip.compress(b"".join(THIRD_PARTY_RECORDS)),
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS)),
    ],
    ids=["plain", "one member", "a member per record"],
)
def test_reads_third_party_files_and_detects_truncation(spark, tmp_path, content):
    (file := tmp_path / "other.warc").write_bytes(content)
    schema = "record_type string, other_headers map<string, string>, payload binary"
    expected = [
        ("warcinfo", [("x-note", "folded line")], b"info"),
        ("response", [], b"body"),
    ]
    assert read_records_locally(file, schema) == expected
    assert (
        read_records_locally(file, schema, ds.EqualTo(("record_type",), "response"))
        == expected[1:]
    )
    file.write_bytes(content[:-14])
    with pytest.raises(ValueError, match="other.warc is damaged"):
        read_records_locally(file, "record_type string")


def test_filtered_or_pruned_payloads_are_not_decompressed(spark, tmp_path):
    # The end of the first record is corrupted on purpose.
    corrupt_record = compress_record(
        {"WARC-Type": "resource"}, generate_prose(0, 5000).encode(), 6
    )[:-99] + bytes(99)
    (tmp_path / "a.warc.gz").write_bytes(
        corrupt_record + compress_record({"WARC-Type": "metadata"}, b"ok", 6)
    )
    is_resource = ds.EqualTo(("record_type",), "resource")
    assert read_records_locally(tmp_path, "payload binary", ds.Not(is_resource)) == [
        (b"ok",)
    ]
    assert read_records_locally(tmp_path, "record_type string") == [
        ("resource",),
        ("metadata",),
    ]
    with pytest.raises(ValueError, match="damaged"):
        read_records_locally(tmp_path, "payload binary", is_resource)


def test_predicate_pushdown_matches_sql_semantics(spark, archive):
    columns = ["record_type", "target_uri", "content_length"]
    unfiltered_df = read_warc(spark, str(archive), columns)
    reference_df = table(spark, unfiltered_df.collect(), unfiltered_df.schema)
    for condition in (
        "target_uri NOT LIKE 'http://a%' AND content_length > 1000",
        "record_type IN ('revisit', 'request') AND target_uri IS NULL",
        "target_uri LIKE '%.example%' AND target_uri != 'http://a.example/1'"
        " AND length(record_type) = 7",
    ):
        actual = read_warc(spark, str(archive), columns, condition).collect()
        assert actual and Counter(actual) == Counter(
            reference_df.filter(condition).collect()
        )


def test_filters_on_same_dataframe_are_independent(spark, archive):
    records = read_warc(spark, str(archive), ["record_type"])
    revisits, responses = (
        records.filter(F.col("record_type") == record_type)
        for record_type in ("revisit", "response")
    )
    assert [len(df.collect()) for df in (revisits, records)] == [3, 11]
    assert Counter(revisits.union(responses).collect()) == {
        ("revisit",): 3,
        ("response",): 8,
    }


def test_files_are_rolled_and_packed_into_partitions(spark, tmp_path):
    df = spark.range(40, numPartitions=1).selectExpr("binary(string(id)) AS payload")
    write_warc(df, str(tmp_path), max_file_bytes=1)
    (tmp_path / ".part-of-a-lost-task.warc.gz").write_bytes(b"unfinished")
    reader = WarcReader(
        str(tmp_path), StructType.fromDDL("payload binary"), min_partitions=4
    )
    sizes = [len(partition.value) for partition in reader.partitions()]
    assert sum(sizes) == 40 and len(sizes) in (4, 5)


@pytest.mark.parametrize("n_partitions", [2, 7, 90])
@pytest.mark.parametrize(
    ("lay_out", "is_splittable"),
    [
        (b"".join, True),
        (
            lambda members: b"".join(
                gzip.compress(gzip.decompress(m), 0) for m in members
            ),
            True,
        ),
        (lambda members: gzip.compress(gzip.decompress(b"".join(members))), False),
        (lambda members: gzip.decompress(b"".join(members)), False),
    ],
    ids=["own", "a member per record", "one member", "plain"],
)
def test_file_splits_yield_each_record_exactly_once(
    spark, tmp_path, lay_out, is_splittable, n_partitions
):
    # Two payloads are nested archives, stored without further compression.
    small_archive, large_archive = (
        b"".join(make_gzip_members(generate_random_payloads(count, 0)))
        for count in (5, 200)
    )
    payloads = [
        *generate_random_payloads(90, 1),
        large_archive,
        *generate_random_payloads(90, 2),
        small_archive,
    ]
    (tmp_path / "a.warc.gz").write_bytes(lay_out(make_gzip_members(payloads, level=0)))
    partitions = read_payloads_by_partition(tmp_path, n_partitions)
    assert sum(partitions, []) == payloads
    assert (sum(map(bool, partitions)) > 1) == is_splittable


def test_detects_corruption_near_split_boundary(spark, tmp_path):
    content = bytearray(b"".join(make_gzip_members(generate_random_payloads(200, 0))))
    # One byte is corrupted on purpose.
    content[len(content) // 2 + 5000] ^= 0xFF
    (tmp_path / "a.warc.gz").write_bytes(content)
    with pytest.raises(ValueError, match="a.warc.gz is damaged"):
        read_payloads_by_partition(tmp_path, 2)


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    payloads = generate_random_payloads(12_000, 0)
    (tmp_path / "a.warc.gz").write_bytes(b"".join(make_gzip_members(payloads, level=0)))
    records = read_warc(spark, str(tmp_path), ["payload"])
    digests, partition_ids = zip(
        *records.select(F.sha1("payload"), F.spark_partition_id()).collect()
    )
    assert Counter(digests) == Counter(
        hashlib.sha1(payload).hexdigest() for payload in payloads
    )
    assert len(set(partition_ids)) == min(3, spark.sparkContext.defaultParallelism)


def test_data_source_resolves_from_another_thread(spark, archive):
    with ThreadPoolExecutor(1) as pool:
        records = pool.submit(read_warc, spark, str(archive), ["record_type"]).result()
    assert records.count() == len(PAGES)


def test_empty_dataframe_writes_empty_archive(spark, pages, tmp_path):
    archive_pages(pages.limit(0), str(tmp_path / "none"))
    assert list_pages(spark, str(tmp_path / "none")).collect() == []


def test_writing_to_existing_archive_raises(pages, archive):
    with pytest.raises(FileExistsError):
        archive_pages(pages, str(archive))


def test_archive_job_matches_source_pages(spark):
    source_rows = pq.read_table(f"{get_data_dir('sf0.001')}/pages.parquet").to_pylist()
    expected = {
        row["page_id"]: (*make_expected_record(0, row["html"])[1:], row["url"])
        for row in source_rows
    }
    assert (
        collect_by_key(jobs.build_page_archive(spark, get_data_dir("sf0.001")))
        == expected
    )
