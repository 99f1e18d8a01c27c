"""Exact AUCs for hundreds of scores per row, such as a model's margin after each boosting round.

Shuffling one record per row and score would dominate the runtime. Instead, each task pre-aggregates
a batch's scores map-side and emits packed counts per series, class and score range.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import literal_array, quote_identifiers
from riskloom.operators.auc import auc_from_ranges
from riskloom.sources.workspace import checkpoint

# Maps a record batch to one (series ID, scores, 0/1 labels) tuple per series.
SeriesScorer = Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray, np.ndarray]]]

MAX_RANGE_ROWS = 1_000_000
MAX_CUTS = 4_000_000
MAX_TASK_SCORES = 4_000_000
_POINTS_PER_BATCH = 16
_MAX_BATCH_BYTES = 2**20
_SCORE_COUNTS_DTYPE = np.dtype(
    [("score", "f8"), ("positives", "u4"), ("negatives", "u4")]
)


def series_auc(
    frame: DataFrame,
    scorer: SeriesScorer,
    n_series: int,
    n_rows: int,
    max_range_rows: int = MAX_RANGE_ROWS,
) -> DataFrame:
    """Compute the exact ``auc`` per ``series`` for input representing about ``n_rows`` rows."""
    n_ranges = max(math.ceil(n_rows / max_range_rows), 1)
    series_per_pass = max(MAX_CUTS // n_ranges, 1)
    parallelism = frame.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        math.ceil(min(n_series, series_per_pass) * n_rows / MAX_TASK_SCORES),
        parallelism,
    )
    compute_auc = partial(_range_partitioned_auc, frame, n_ranges, n_tasks)
    if n_series <= series_per_pass:
        return compute_auc(scorer)

    def score_series_subset(start: int, batch: pa.RecordBatch) -> Iterator[tuple]:
        return (
            scored
            for scored in scorer(batch)
            if start <= scored[0] < start + series_per_pass
        )

    # Too many range bounds for one pass: use several passes rather than exceed the range size limit.
    pass_scorers = (
        partial(score_series_subset, start)
        for start in range(0, n_series, series_per_pass)
    )
    return reduce(
        DataFrame.union,
        (checkpoint(compute_auc(pass_scorer)) for pass_scorer in pass_scorers),
    )


def column_auc(
    frame: DataFrame, label: str, columns: Sequence[str], digits: int = 9
) -> DataFrame:
    """Compute the AUC of each column of a materialized table, ignoring null and non-finite values.

    ``series`` is the index into ``columns``. Values are rounded to ``digits`` significant digits,
    and magnitudes below ``10 ** -digits`` are treated as 0, so that floating-point noise in
    computed features does not break ties.
    """

    def score_columns(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        *values, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for series, scores in enumerate(values):
            is_finite = np.isfinite(scores)
            yield series, _round_significant(
                scores[is_finite].astype(float), digits
            ), labels[is_finite]

    projected_df = frame.selectExpr(*quote_identifiers([*columns, label]))
    return series_auc(projected_df, score_columns, len(columns), projected_df.count())


def _range_partitioned_auc(
    frame: DataFrame, n_ranges: int, n_tasks: int, scorer: SeriesScorer
) -> DataFrame:
    cuts = _estimate_range_bounds(frame, scorer, n_ranges) if n_ranges > 1 else {}
    emit_counts = partial(_emit_score_counts, scorer, cuts)
    ranges_df = (
        frame.mapInArrow(emit_counts, "series bigint, position bigint, tally binary")
        .repartition(n_tasks, "series", "position")
        .groupBy("series", "position")
        .applyInArrow(
            _summarize_range,
            "series bigint, position bigint, positives bigint, negatives bigint, wins double",
        )
    )
    return auc_from_ranges(ranges_df, ["series"])


def _emit_score_counts(
    scorer: SeriesScorer, cuts: dict[int, np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield score counts incrementally so that a task never buffers all series at once."""
    records, n_bytes = [], 0
    for series, scores, labels in chain.from_iterable(map(scorer, batches)):
        for score_counts in _count_by_score(scores, labels):
            n_bytes += score_counts.nbytes
            records += (
                {"series": series, "position": position, "tally": chunk.tobytes()}
                for position, chunk in _split_by_bounds(
                    score_counts, cuts.get(series, ())
                )
            )
        if n_bytes >= _MAX_BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(records)
            records, n_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records)


def _round_significant(values: np.ndarray, digits: int) -> np.ndarray:
    zero_threshold = 10.0**-digits
    shift = digits - 1 - np.floor(np.log10(np.abs(values).clip(min=zero_threshold)))
    multiplier = 10 ** shift.clip(min=0)
    divisor = 10 ** (-shift).clip(min=0)
    return np.where(
        np.abs(values) < zero_threshold,
        0.0,
        np.rint(values * multiplier / divisor) / multiplier * divisor,
    )


def _estimate_range_bounds(
    frame: DataFrame, scorer: SeriesScorer, n_ranges: int
) -> dict[int, np.ndarray]:
    """Estimate equal-frequency range bounds per series. They affect load balance, not results."""

    def sample_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for series, scores, _ in scorer(batch):
                sample = scores[:: len(scores) // _POINTS_PER_BATCH + 1]
                yield pa.record_batch(
                    {"series": np.full(len(sample), series), "score": sample}
                )

    quantiles = literal_array(i / n_ranges for i in range(1, n_ranges))
    bounds_df = (
        frame.mapInArrow(sample_scores, "series bigint, score double")
        .groupBy("series")
        .agg(F.expr(f"percentile_approx(score, {quantiles}, {10 * n_ranges})"))
    )
    return {series: np.unique(cuts) for series, cuts in bounds_df.collect()}


def _count_by_score(scores: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
    """Count rows per score for each class. Splitting by class first avoids reordering labels."""
    is_positive = labels == 1
    is_negative = labels == 0
    class_masks = {
        "positives": is_positive,
        "negatives": is_negative,
        None: ~(is_positive | is_negative),
    }
    for field, mask in class_masks.items():
        unique_scores, counts = np.unique(scores[mask], return_counts=True)
        score_counts = np.zeros(len(unique_scores), _SCORE_COUNTS_DTYPE)
        score_counts["score"] = unique_scores
        if field:
            score_counts[field] = counts
        yield score_counts


def _split_by_bounds(
    tally: np.ndarray, cuts: Iterable[float]
) -> Iterator[tuple[int, np.ndarray]]:
    chunks = np.split(tally, np.searchsorted(tally["score"], cuts))
    return ((position, chunk) for position, chunk in enumerate(chunks) if len(chunk))


def _summarize_range(key: tuple[pa.Scalar, ...], pieces: pa.Table) -> pa.Table:
    score_counts = np.frombuffer(
        b"".join(pieces["tally"].to_pylist()), _SCORE_COUNTS_DTYPE
    )
    positives, negatives = (
        score_counts.compress(score_counts[name] > 0)
        for name in ("positives", "negatives")
    )
    positives = positives.take(positives["score"].argsort())
    negatives_below = _count_rows_below(
        positives["score"], negatives["score"], negatives["negatives"]
    )
    return pa.table(
        {
            "series": [key[0].as_py()],
            "position": [key[1].as_py()],
            "positives": [int(positives["positives"].sum())],
            "negatives": [int(negatives["negatives"].sum())],
            "wins": [float(positives["positives"] @ negatives_below)],
        }
    )


def _count_rows_below(
    thresholds: np.ndarray, scores: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Count the rows below each threshold, with ties counted as 0.5.

    Only entries with a count above 1 need their counts reordered along with the scores.
    """
    repeated_indices = np.flatnonzero(counts > 1)
    repeated_indices = repeated_indices[scores[repeated_indices].argsort()]
    cumulative_duplicates = np.r_[0.0, (counts[repeated_indices] - 1).cumsum()]
    sorted_scores = np.sort(scores)
    repeated_scores = scores[repeated_indices]
    n_below, n_at_or_below = (
        sorted_scores.searchsorted(thresholds, side)
        + cumulative_duplicates[repeated_scores.searchsorted(thresholds, side)]
        for side in ("left", "right")
    )
    return (n_below + n_at_or_below) / 2
