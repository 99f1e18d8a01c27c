"""Archive web pages as WARC, deduplicating large payloads, and list archive contents."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.skew import join_skewed_lookup
from riskloom.llm.texts import column, text_or_empty
from riskloom.llm.warc.source import read_warc, write_warc
from riskloom.operators.bounded import measure_size_bytes
from riskloom.sources.workspace import checkpoint, glob_paths

# Standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per row to a directory with no existing archives. Ids must be integers.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is stored as a response, and the others as revisits that refer to it. Null HTML becomes an
    empty payload, and a null URL or id is omitted from the headers. Duplicate rows produce
    duplicate records, and a null id ranks below all others. Other columns are ignored.
    """
    if glob_paths(pages.sparkSession, f"{path}/[^._]*"):
        raise FileExistsError(f"{path} is not empty")
    payloads_df = pages.select(
        column(id_col).cast("long").alias("id"),
        column(url_col).alias("url"),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    # Use SHA-256 as the deduplication key, since SHA-1 is vulnerable to collision attacks.
    hashed_df = payloads_df.withColumns(
        {"size": F.length("payload"), "content": F.unhex(F.sha2("payload", 256))}
    )
    groups = hashed_df.filter(F.col("size") >= min_revisit_bytes).groupBy("content")
    counts_df = groups.agg(F.max("id").alias("original"), F.count("*").alias("n"))
    duplicates_df = checkpoint(counts_df.filter("n > 1").drop("n"))
    joined_df = join_skewed_lookup(
        hashed_df, duplicates_df, ["content"], "id", measure_size_bytes(duplicates_df)
    )
    write_warc(_build_warc_records(joined_df, captured_at or datetime.now(UTC)), path)


def list_pages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per record with its page id, payload size and digest, record type and URL.

    For responses, the size and SHA-1 are computed from the stored payload, so reading verifies it.
    For revisits, they come from the headers, along with the id of the referenced page.
    """
    columns = ["record_type", "target_uri", "payload_digest", "other_headers"]
    responses_df = read_warc(
        spark, path, [*columns, "payload"], "record_type = 'response'"
    )
    revisits_df = read_warc(spark, path, columns, "record_type = 'revisit'")

    def get_long_header(header: str) -> Column:
        return F.col("other_headers")[header].cast("long")

    def select_metadata(df: DataFrame, size: Column, digest: Column) -> DataFrame:
        return df.select(
            get_long_header("page-id").alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            get_long_header("refers-to-page-id").alias("refers_to"),
            F.col("target_uri").alias("url"),
        )

    revisit_metadata_df = select_metadata(
        revisits_df,
        get_long_header("payload-length"),
        F.substring_index("payload_digest", ":", -1),
    )
    return select_metadata(responses_df, F.length("payload"), F.sha1("payload")).union(
        revisit_metadata_df
    )


def _build_warc_records(pages: DataFrame, captured_at: datetime) -> DataFrame:
    is_revisit = F.expr("original IS NOT NULL AND NOT original <=> id")
    headers = {
        "Page-ID": F.col("id"),
        "Payload-Length": F.col("size"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
    }
    names = F.lit(list(headers))
    values = F.array(*(v.cast("string") for v in headers.values()))
    return pages.select(
        F.when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("id").alias("record_id"),
        F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
        F.col("url").alias("target_uri"),
        F.concat(F.lit("sha1:"), F.sha1("payload")).alias("payload_digest"),
        F.when(is_revisit, _record_id("original")).alias("refers_to"),
        F.lit("application/http; msgtype=response").alias("content_type"),
        F.map_from_arrays(names, values).alias("other_headers"),
        F.format_string(_HTTP_HEAD, "size").cast("binary").alias("http_head"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
    )


def _record_id(id_col: str) -> Column:
    """Build a deterministic, name-based UUID from the page id and payload hash.

    This lets a revisit reference its response record without looking it up.
    """
    digest = F.md5(F.concat_ws(":", F.col(id_col).cast("string"), F.hex("content")))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
