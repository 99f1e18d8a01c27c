"""Cluster near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, so any
number of exact duplicates costs one row. The search is exact: by the pigeonhole principle,
fingerprints within the radius agree on one of ``radius + 1`` disjoint bit sets and share a bucket.
Oversized buckets are split the same way on their remaining bits until all are within the limit.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bit_planes import unpack_bits, find_pairs_within_radius
from riskloom.llm.components import connected_components, union_components
from riskloom.llm.skew import join_skewed_lookup, with_group_aggregate
from riskloom.llm.texts import column, map_slices, text_or_empty
from riskloom.operators.bounded import broadcast_if_small, measure_size_bytes
from riskloom.sources.workspace import checkpoint

SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_BUCKET_KEYS = ("mask", "key")


def simhash(text_col: str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text column as a signed long.

    Text is split on ASCII whitespace and only A-Z is lowercased. A bit is set if it is set in the
    XXH64 of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is one shingle. Null or blank text has the fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        values = [
            _compute_fingerprint(t, shingle_words)
            for t in texts.cast(pa.binary()).to_pylist()
        ]
        return pa.array(values, pa.int64())

    return map_slices(compute_fingerprints, text_or_empty(text_col), "long")


def cluster_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
    max_bucket_size: int = 4096,
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits, and
    ``component_id`` is the smallest id in the connected component. Texts without words form one
    component. Rows with a null id are clustered normally; a component with only null ids has a null
    ``component_id``. ``max_bucket_size`` limits how many fingerprints a task compares with each
    other and does not affect the result.
    """
    fingerprint = simhash(text_col, shingle_words).alias("fingerprint")
    fingerprints_df = checkpoint(docs.select(column(id_col).alias("id"), fingerprint))
    distinct_df = checkpoint(
        fingerprints_df.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    edges_df = build_spanning_edges(
        distinct_df.select("fingerprint"), radius, max_bucket_size
    )
    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    with_root_df = distinct_df.join(roots_df, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components_df = with_group_aggregate(
        with_root_df, "root", "fingerprint", F.min("first_id").alias("component_id")
    )
    clustered_df = join_skewed_lookup(
        fingerprints_df,
        components_df.select("fingerprint", "component_id"),
        ["fingerprint"],
        "id",
    )
    return clustered_df.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Keep only the row with the smallest id in each component, preserving all columns.

    Null ids sort last. Rows with the same id but different text are separate documents; among rows
    with the same id and text, an arbitrary one is kept. The keys to drop are broadcast if small
    enough; otherwise the documents are shuffled once, evenly, by id.
    """
    doc_id = column(id_col)
    text_hash = F.xxhash64(column(text_col))
    doc_key = F.struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash.alias("text")
    )
    keyed_df = docs.select(doc_key.alias("identity"), column(text_col).alias("text"))
    clustered_df = cluster_near_duplicates(
        keyed_df, "identity", "text", shingle_words, radius
    )
    key_counts_df = clustered_df.groupBy(
        "identity", F.expr("identity = component_id").alias("stays")
    ).count()
    duplicate_keys_df = checkpoint(
        key_counts_df.filter("NOT stays OR count > 1").drop("count")
    )
    lookup_df = broadcast_if_small(
        duplicate_keys_df, measure_size_bytes(duplicate_keys_df)
    )
    unique_df = docs.join(lookup_df, doc_key == lookup_df["identity"], "left_anti")
    if not duplicate_keys_df.filter("stays").count():
        return unique_df
    exact_duplicates_df = docs.join(
        lookup_df, (doc_key == lookup_df["identity"]) & lookup_df["stays"], "left_semi"
    )
    return unique_df.union(exact_duplicates_df.dropDuplicates([id_col, text_col]))


def build_spanning_edges(
    fingerprints_df: DataFrame, radius: int = 2, max_bucket_size: int = 4096
) -> DataFrame:
    """Return edges between distinct fingerprints that transitively connect pairs within ``radius``.

    Each bucket emits a spanning forest of its matching pairs, so at most one edge per member.
    """
    if not 0 <= radius < 16:
        raise ValueError("the radius must lie between 0 and 15")
    # A bucket larger than 2**radius always has the radius + 1 unmasked bits needed to split it.
    buckets_df = _assign_bounded_buckets(
        fingerprints_df, radius, max(max_bucket_size, 2**radius)
    )
    sorted_df = buckets_df.repartition(*_BUCKET_KEYS).sortWithinPartitions(
        *_BUCKET_KEYS, "fingerprint"
    )
    return sorted_df.mapInArrow(
        partial(_build_bucket_edges, radius=radius), "node long, other long"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    majority_bits = np.packbits(2 * bit_counts > len(hashes), bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little", signed=True)


def _assign_bounded_buckets(
    fingerprints_df: DataFrame, radius: int, max_bucket_size: int
) -> DataFrame:
    """Return ``(mask, key, fingerprint)`` rows so pairs within ``radius`` share a bounded bucket."""
    pending_df = fingerprints_df.toDF("fingerprint").withColumn(
        "mask", F.lit(0).cast("long")
    )
    masks, completed_dfs = [0], []
    while True:
        map_entries_sql = ", ".join(
            f"{mask}L, {_refine_mask(mask, radius)}" for mask in masks
        )
        exploded_df = pending_df.selectExpr(
            "fingerprint", f"explode(map({map_entries_sql})[mask]) AS mask"
        )
        keyed_df = exploded_df.selectExpr(
            "mask", "fingerprint & mask AS key", "fingerprint"
        )
        oversized_df = checkpoint(
            keyed_df.groupBy(*_BUCKET_KEYS)
            .count()
            .filter(F.col("count") > max_bucket_size)
        )
        # Safe to collect: one row per mask, and the mask count depends on the radius, not the data.
        oversized_counts = dict(oversized_df.groupBy("mask").count().collect())
        if not oversized_counts:
            return reduce(DataFrame.unionByName, completed_dfs, keyed_df)
        with_count_df = checkpoint(
            join_skewed_lookup(
                keyed_df,
                oversized_df,
                _BUCKET_KEYS,
                "fingerprint",
                64 * sum(oversized_counts.values()),
            )
        )
        completed_dfs.append(with_count_df.filter("count IS NULL").drop("count"))
        pending_df, masks = with_count_df.filter("count IS NOT NULL"), list(
            oversized_counts
        )


def _unmasked_bits(mask: int) -> list[int]:
    return [bit for bit in range(64) if not mask >> bit & 1]


def _refine_mask(mask: int, radius: int) -> str:
    """Return a SQL array of ``radius + 1`` masks, each adding a disjoint set of unmasked bits."""
    free_bits = _unmasked_bits(mask)
    n_parts = radius + 1
    masks = (
        mask | sum(1 << bit for bit in free_bits[part::n_parts])
        for part in range(n_parts)
    )
    return f"array({', '.join(f'{(refined_mask + 2**63) % 2**64 - 2**63}L' for refined_mask in masks)})"


def _build_bucket_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for masks, keys, fingerprints in _rebatch_by_bucket(batches):
        for mask in np.unique(masks).tolist():
            bucket_keys = keys[masks == mask]
            members = fingerprints[masks == mask]
            bucket_ends = np.searchsorted(bucket_keys, bucket_keys, "right")
            roots = np.arange(len(bucket_keys))
            for left, right in find_pairs_within_radius(
                members.view(np.uint64), bucket_ends, _unmasked_bits(mask), radius
            ):
                union_components(roots, left, right)
            non_root_indices = np.flatnonzero(roots != np.arange(len(bucket_keys)))
            yield pa.record_batch(
                {
                    "node": members[non_root_indices],
                    "other": members[roots[non_root_indices]],
                }
            )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the columns of sorted batches, rebatched so that no bucket spans two batches."""
    carryover = np.empty((3, 0), np.int64)
    for batch in batches:
        columns = np.hstack(
            [carryover, [values.to_numpy() for values in batch.columns]]
        )
        in_last_bucket = (columns[:2] == columns[:2, -1:]).all(axis=0)
        carryover = columns[:, in_last_bucket]
        yield columns[:, ~in_last_bucket]
    yield carryover
