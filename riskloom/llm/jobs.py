"""Corpus processing jobs for a data folder's ``documents``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm import (
    bpe,
    fingerprints,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    url_filter,
)
from riskloom.llm.texts import text_or_empty
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.url_filter import ALLOW, BLOCK, pattern_rule, site_rule
from riskloom.llm.vocabulary import resolve_vocabulary_path
from riskloom.llm.warc.pages import archive_pages, list_pages
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
DEFAULT_PACKING_SETTINGS = packing.PackingSettings(end_id=2)

CRAWL_RULES = (
    site_rule(ALLOW, "org", "/"),
    site_rule(BLOCK, "example.org", "/es/"),
    site_rule(BLOCK, "example.org", "/en/1"),
    site_rule(ALLOW, "com", "/fr/"),
    site_rule(BLOCK, "com", "/de/"),
    *(pattern_rule(BLOCK, pattern) for pattern in url_filter.BLOCKLIST_PATTERNS),
)

# Hold out a quarter of the documents from training so the model can be evaluated on them.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 4 = 2"


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page URL by the longest matching site rule, falling back to patterns."""
    classified = url_filter.classify_urls(
        DataFolder(spark, data_dir).table("pages"), CRAWL_RULES
    )

    def get_matched_rule(kind: str) -> Column:
        return F.when(F.col("rule_kind") == kind, F.col("rule"))

    site = get_matched_rule(url_filter.SITE)
    pattern = get_matched_rule(url_filter.PATTERN)
    return classified.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near and exact duplicates."""
    docs = _load_documents(spark, data_dir)
    clusters = simhash.cluster_near_duplicates(
        docs, shingle_words=shingle_words, radius=radius
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def assess_document_quality(
    spark: SparkSession,
    data_dir: str,
    rules: quality.QualityRules = quality.QualityRules(),
) -> DataFrame:
    """Return each document's quality metrics, removed line counts and quality filter result."""
    assessed = quality.assess_quality(_load_documents(spark, data_dir), rules=rules)
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    cleaning_cols = (
        "n_navigation_lines",
        "n_punctuation_lines",
        "n_boilerplate_lines",
        "lost_share",
    )
    return assessed.select(
        "doc_id", *metric_cols, "base_failed", "kept", *cleaning_cols
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning SHA-256 digests to verify both outputs."""
    path = resolve_vocabulary_path(BYTE_TOKENIZER, tokenizer_dir)
    return bpe.round_trip(_load_documents(spark, data_dir), path).selectExpr(
        "doc_id",
        f"length(token_ids) div {bpe.ID_TYPE.itemsize} AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def pack_corpus(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    settings: packing.PackingSettings = DEFAULT_PACKING_SETTINGS,
) -> DataFrame:
    """Pack all documents into training sequences, with a checksum of each piece's token ids."""
    return pack_for_training(
        _load_documents(spark, data_dir), tokenizer_dir, settings
    ).drop("token_ids")


def score_document_toxicity(
    spark: SparkSession,
    data_dir: str,
    settings: toxicity.ToxicitySettings = toxicity.ToxicitySettings(),
) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    model = train_toxicity_model(DataFolder(spark, data_dir), settings)
    return toxicity.score_toxicity(_load_documents(spark, data_dir), model).select(
        "doc_id",
        F.expr(HOLDOUT_CONDITION).alias("held_out"),
        "score",
        (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
    )


def fingerprint_documents(
    spark: SparkSession,
    data_dir: str,
    chunking: fingerprints.ChunkingSettings = fingerprints.ChunkingSettings(),
) -> DataFrame:
    """Fingerprint every document using content-defined chunking."""
    chunks = fingerprints.fingerprint("text", chunking)
    return _load_documents(spark, data_dir).select(
        "doc_id", chunks.alias("fingerprint")
    )


def build_page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC files under ``pages.warc``, then read back the page listing."""
    path = f"{resolve_output_folder(spark, output_dir)}/pages.warc"
    archive_pages(DataFolder(spark, data_dir).table("pages"), path)
    return list_pages(spark, path)


def count_document_tokens(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    limit: int = 2048,
) -> DataFrame:
    """Count the bytes and tokens in every document and flag those over ``limit`` tokens."""
    path = resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    n_bytes = F.octet_length(text_or_empty("text")).cast("long")
    counts = count_tokens(
        _load_documents(spark, data_dir).withColumn("n_bytes", n_bytes), path
    )
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the high-confidence kinds."""
    high_confidence_kinds = [
        recogniser.kind for recogniser in pii.HIGH_CONFIDENCE_RECOGNISERS
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.detect_pii(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(format_spans(filter_spans(*high_confidence_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def train_toxicity_model(
    folder: DataFolder,
    settings: toxicity.ToxicitySettings = toxicity.ToxicitySettings(),
) -> toxicity.ToxicityModel:
    """Fit the toxicity model on a folder's labels, excluding the holdout set."""
    docs, labels = folder.tables("documents", "labels")
    return toxicity.fit_toxicity(
        docs, labels.filter(f"NOT ({HOLDOUT_CONDITION})"), settings=settings
    )


def pack_for_training(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    settings: packing.PackingSettings = DEFAULT_PACKING_SETTINGS,
) -> DataFrame:
    """Pack documents into sequences and return each piece's placement, token ids and CRC-32."""
    pieces = packing.pack_documents(
        docs, resolve_vocabulary_path(WORD_TOKENIZER, tokenizer_dir), settings
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    placement_cols = ("sequence_id", "offset", "window", "step_id", "replica")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        *placement_cols,
        "token_ids",
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).table("documents").select("doc_id", "text")
