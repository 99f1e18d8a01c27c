"""Exact-size random splits and random permutations.

Rows are ordered by a seeded hash of their unique key, so a split only needs to find the few
boundary rows in that order. Each row is then assigned by comparing it with the boundaries. The
table itself is neither sorted nor shuffled, and the result is independent of its physical layout.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import (
    literal_array,
    literal,
    quote_identifier,
    quote_identifiers,
)
from riskloom.operators.bounded import collect_at_most
from riskloom.operators.columns import with_columns
from riskloom.operators.ranking import (
    bucket_bits,
    hash_bucket_expr,
    random_hash_expr,
    random_rank,
)

SPLIT = "split_name"
FOLD = "fold"

_MAX_STRATA = 100

# Maps the row count of each stratum to that stratum's split sizes, in split order.
_SplitSizesFn = Callable[[Mapping[Any, int]], Mapping[Any, Sequence[int]]]


def stratified_split(
    df: DataFrame,
    key: str,
    label: str,
    share: float,
    seed: int,
    split_names: tuple[str, str] = ("train", "holdout"),
) -> DataFrame:
    """Add ``split_name``, stratified by label. The first split has ``floor(share * N)`` rows."""

    def get_split_sizes(class_counts: Mapping[Any, int]) -> dict[Any, list[int]]:
        first_sizes = apportion(
            floor_share(sum(class_counts.values()), share), class_counts
        )
        return {
            stratum: [first_sizes[stratum], count - first_sizes[stratum]]
            for stratum, count in class_counts.items()
        }

    hash_expr = random_hash_expr(key, seed, f"stratified {share}")
    index_expr = _split_index_expr(
        df, key, hash_expr, quote_identifier(label), get_split_sizes
    )
    return with_columns(df, {SPLIT: f"{literal_array(split_names)}[{index_expr}]"})


def holdout_split(
    df: DataFrame,
    key: str,
    seed: int,
    train_share: float = 0.7,
    test_share: float = 0.1,
) -> DataFrame:
    """Add ``split_name``. Train and test sizes are rounded down; validation gets the remainder."""
    if train_share + test_share > 1:
        raise ValueError("the train and test shares add up to more than 1")

    def get_split_sizes(total: int) -> list[int]:
        n_train = floor_share(total, train_share)
        n_test = floor_share(total, test_share)
        return [n_train, total - n_train - n_test, n_test]

    index_expr = _unstratified_split_expr(
        df, key, random_hash_expr(key, seed, "holdout"), get_split_sizes
    )
    return with_columns(df, {SPLIT: f"array('train', 'valid', 'test')[{index_expr}]"})


def assign_folds(df: DataFrame, key: str, folds: int, seed: int) -> DataFrame:
    """Add a 1-based ``fold`` column. The first ``N mod folds`` folds each get one extra row."""
    if folds < 2:
        raise ValueError("there must be at least two folds")

    def get_fold_sizes(total: int) -> list[int]:
        return [total // folds + (fold < total % folds) for fold in range(folds)]

    index_expr = _unstratified_split_expr(
        df, key, random_hash_expr(key, seed, "folds"), get_fold_sizes
    )
    return with_columns(df, {FOLD: f"{index_expr} + 1"})


def with_permuted_columns(
    df: DataFrame, key: str, columns: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct holding ``columns`` from a uniform random permutation of the rows.

    The input is scanned several times, so materialize it first if it is expensive to compute.
    """
    values_df = df.selectExpr(
        quote_identifier(key),
        f"struct({', '.join(quote_identifiers(columns))}) AS donor",
    )
    permuted_df = random_rank(values_df, key, seed, "donors", "_seat").drop(key)
    return (
        random_rank(df, key, seed, "receivers", "_seat")
        .join(permuted_df, "_seat")
        .drop("_seat")
    )


def floor_share(total: int, share: float) -> int:
    """Return ``floor(share * total)``, using the exact decimal share to avoid float rounding."""
    if not 0 <= share <= 1:
        raise ValueError(f"a share lies between 0 and 1, but this one is {share}")
    return math.floor(Fraction(str(share)) * total)


def apportion(n_samples: int, group_sizes: Mapping[Any, int]) -> dict[Any, int]:
    """Allocate ``n_samples`` in proportion to ``group_sizes`` by the largest remainder method."""
    total = sum(group_sizes.values())
    allocations = {
        group: n_samples * size // total for group, size in group_sizes.items()
    }
    by_remainder = sorted(
        group_sizes,
        key=lambda group: (-(n_samples * group_sizes[group] % total), str(group)),
    )
    for group in by_remainder[: n_samples - sum(allocations.values())]:
        allocations[group] += 1
    return allocations


def _unstratified_split_expr(
    df: DataFrame, key: str, hash_expr: str, sizes_fn: Callable[[int], Sequence[int]]
) -> str:
    def get_sizes_by_stratum(
        stratum_counts: Mapping[Any, int],
    ) -> dict[Any, Sequence[int]]:
        return {stratum: sizes_fn(total) for stratum, total in stratum_counts.items()}

    return _split_index_expr(df, key, hash_expr, "0", get_sizes_by_stratum)


def _split_index_expr(
    df: DataFrame, key: str, hash_expr: str, stratum_expr: str, sizes_fn: _SplitSizesFn
) -> str:
    """Build an expression for a row's 0-based split index: the number of boundaries before it."""
    bits = bucket_bits(df.count())
    hashed_df = df.selectExpr(
        f"{stratum_expr} AS _stratum",
        f"{hash_bucket_expr(hash_expr, bits)} AS _bucket",
        f"{hash_expr} AS _draw",
        f"{quote_identifier(key)} AS _key",
    )
    histograms = _bucket_sizes(hashed_df, 2**bits)
    stratum_counts = {
        stratum: sum(bucket_sizes.values())
        for stratum, bucket_sizes in histograms.items()
    }
    boundaries = [
        (stratum, *_locate_rank(histograms[stratum], rank))
        for stratum, split_sizes in sizes_fn(stratum_counts).items()
        for rank in accumulate(split_sizes[:-1])
    ]
    boundary_rows = _find_boundary_rows(hashed_df, boundaries)

    def after_boundary_expr(boundary: tuple[Any, int, int]) -> str:
        same_stratum = f"{stratum_expr} <=> {literal(boundary[0])}"
        if boundary not in boundary_rows:
            return same_stratum
        boundary_hash, boundary_key = map(literal, boundary_rows[boundary])
        sorts_after = f"{hash_expr} > {boundary_hash} OR ({hash_expr} = {boundary_hash} AND {quote_identifier(key)} > {boundary_key})"
        return f"{same_stratum} AND ({sorts_after})"

    return (
        "("
        + " + ".join(
            [
                "0",
                *(
                    f"IF({after_boundary_expr(boundary)}, 1, 0)"
                    for boundary in boundaries
                ),
            ]
        )
        + ")"
    )


def _bucket_sizes(draws: DataFrame, n_buckets: int) -> dict[Any, dict[int, int]]:
    counts_df = draws.groupBy("_stratum", "_bucket").count()
    rows = collect_at_most(counts_df, _MAX_STRATA * n_buckets)
    histograms: dict[Any, dict[int, int]] = defaultdict(dict)
    for stratum, bucket, size in rows or []:
        histograms[stratum][bucket] = size
    if rows is None or len(histograms) > _MAX_STRATA:
        raise ValueError(f"a split can be stratified by at most {_MAX_STRATA} classes")
    return histograms


def _locate_rank(bucket_sizes: Mapping[int, int], rank: int) -> tuple[int, int]:
    """Return a rank's bucket and its position in that bucket. Position 0 precedes all rows."""
    for bucket in sorted(bucket_sizes):
        if rank <= bucket_sizes[bucket]:
            return bucket, rank
        rank -= bucket_sizes[bucket]
    raise ValueError("the parts hold more rows than the table")


def _find_boundary_rows(
    draws: DataFrame, boundaries: Sequence[tuple[Any, int, int]]
) -> dict[tuple, tuple]:
    """Return the hash and key at each boundary. Only buckets containing a boundary are sorted."""
    if not boundaries:
        return {}
    _, buckets, positions = zip(*boundaries)
    bucket_window = Window.partitionBy("_stratum", "_bucket").orderBy("_draw", "_key")
    candidates_df = (
        draws.filter(F.col("_bucket").isin(*set(buckets)))
        .withColumn("_place", F.row_number().over(bucket_window))
        .filter(F.col("_place").isin(*set(positions)))
        .select("_stratum", "_bucket", "_place", "_draw", "_key")
    )
    return {row[:3]: row[3:] for row in candidates_df.collect()}
