"""Test near-duplicate clustering against a brute-force, all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from riskloom.llm import jobs, simhash
from riskloom.llm.bit_planes import find_pairs_within_radius
from riskloom.llm.components import connected_components
from riskloom.llm.skew import join_skewed_lookup
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_prose,
    read_document_texts,
)
from tests.support import collect_by_key, get_data_dir, table


def plain_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def compute_reference_components(fingerprints, radius: int) -> list[int]:
    """Return the smallest index in each fingerprint's connected component."""
    values = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= radius
    previous_labels = None
    labels = np.arange(len(values))
    while not np.array_equal(previous_labels, labels):
        previous_labels = labels
        labels = np.where(adjacency, labels, len(values)).min(axis=1)
    return labels.tolist()


def generate_clustered_fingerprints(
    n: int, n_clusters: int, max_flips: int
) -> list[int]:
    rng = random.Random(n)
    centres = [rng.getrandbits(64) for _ in range(n_clusters)]
    bit_flips = (rng.sample(range(64), rng.randint(2, max_flips)) for _ in range(n))
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a tie of two",
        generate_prose(0, 80_000),
        "same " * 70_000,
    ]
    result_df = documents(spark, texts).withColumn("value", simhash.simhash("text"))
    assert [v % 2**64 for v in collect_column_by_id(result_df, "value")] == list(
        map(plain_simhash, texts)
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8])
def test_bit_sliced_hamming_search_matches_brute_force(radius):
    fingerprints = np.array(
        generate_clustered_fingerprints(700, 3, 5) + [0, 0, 2**64 - 1], np.uint64
    )
    buckets = np.searchsorted(
        [1, 2, 64, 130, 131], np.arange(len(fingerprints)), "right"
    )
    bucket_ends = np.searchsorted(buckets, buckets, "right")
    batches = find_pairs_within_radius(fingerprints, bucket_ends, range(63), radius)
    actual = [
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    ]
    within_radius = (
        np.bitwise_count((fingerprints[:, None] ^ fingerprints) << 1) <= radius
    )
    expected = np.argwhere(np.triu(within_radius & (buckets[:, None] == buckets), 1))
    assert sorted(actual) == list(map(tuple, expected.tolist()))


@pytest.mark.parametrize(("radius", "max_bucket"), [(2, 4096), (2, 40), (3, 300)])
def test_oversized_buckets_preserve_connectivity(spark, radius, max_bucket):
    fingerprints = np.sort(
        np.array(generate_clustered_fingerprints(1500, 2, 6), np.uint64).view(np.int64)
    )
    df = table(spark, zip(fingerprints.tolist()), "fingerprint long", 3)
    roots = collect_by_key(
        connected_components(simhash.build_spanning_edges(df, radius, max_bucket))
    )
    root_indices = compute_reference_components(fingerprints.view(np.uint64), radius)
    assert roots == {
        fingerprints[i]: (fingerprints[root],)
        for i, root in enumerate(root_indices)
        if root != i
    }


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(0).sample(range(100), 100)
    star = [(999, leaf) for leaf in range(500, 600)]
    edges = [*zip(chain, chain[1:]), *star, (7, 7), (None, 3), (2000, 2000)]
    expected = {node: (0,) for node in range(1, 100)} | {
        node: (500,) for node in [*range(501, 600), 999]
    }
    assert (
        collect_by_key(connected_components(table(spark, edges, "a long, b long", 3)))
        == expected
    )


def test_skewed_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(3000).selectExpr("id", "if(id < 2990, 0, id) AS key")
    lookup_df = table(session, [(0, "hot"), (2995, "rare")], "key long, value string")
    joined_df = join_skewed_lookup(skewed_df, lookup_df, ["key"], "id").selectExpr(
        "value", "spark_partition_id() AS task"
    )
    actual = joined_df.toPandas()
    assert actual.value.value_counts(dropna=False).tolist() == [2990, 9, 1]
    assert actual.task.value_counts().max() < 1500


def test_job_matches_reference_on_stored_documents(spark):
    fingerprints = list(map(plain_simhash, read_document_texts("sf0.01")))
    expected = enumerate(
        zip(
            (f"{value:016x}" for value in fingerprints),
            compute_reference_components(fingerprints, 2),
        )
    )
    assert collect_by_key(jobs.near_duplicates(spark, get_data_dir("sf0.01"))) == dict(
        expected
    )


def test_deduplication_keeps_one_document_per_cluster(spark):
    original = generate_prose(0, 4000)
    near_duplicates = [
        original.upper(),
        original + " more",
        original.replace(" ", "\n"),
    ]
    texts = [
        generate_prose(1, 50),
        original,
        *near_duplicates,
        *[original] * 100,
        None,
        "",
        " ",
        generate_prose(2, 50),
    ]
    deduplicated_df = simhash.drop_near_duplicates(documents(spark, texts))
    assert collect_column_by_id(deduplicated_df, "text") == [
        generate_prose(1, 50),
        original,
        None,
        generate_prose(2, 50),
    ]


def test_handles_edge_case_and_empty_inputs(awkward_docs):
    cluster_rows = simhash.cluster_near_duplicates(awkward_docs).collect()
    pairs = sorted((row.doc_id or 0, row.component_id or 0) for row in cluster_rows)
    assert pairs == [(0, 0), (0, 1), (1, 1), (1, 1), (2, 2), (2, 2), (5, 5)]
    deduplicated_df = simhash.drop_near_duplicates(awkward_docs)
    assert deduplicated_df.columns == awkward_docs.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        1,
        2,
        2,
        5,
    ]
    assert simhash.drop_near_duplicates(awkward_docs.limit(0)).collect() == []
