"""Hierarchical packing of documents into training sequences of several lengths.

Documents are hash-partitioned into shards of a few megabytes, which mixes sources and spreads
duplicates across shards. This is the only shuffle. Each shard is tokenised and packed separately:

1. Each document is assigned to the smallest tier (window size) that fits it. A document longer than
   the largest window is split into full windows, and its remainder is assigned the same way.
2. Tiers are packed from largest to smallest using first-fit decreasing.
3. Space left in a window is filled with whole documents from smaller tiers, then with a prefix of
   the shortest remaining document. As a result, only the last window of a shard can be partially
   filled.
4. Windows of the same tier and similar attention cost form a step, balanced across the replicas.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import batched, count, groupby, pairwise
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.bpe import encode_texts
from riskloom.llm.pre_tokens import BATCH_BYTES
from riskloom.llm.ragged import Ragged, slice_by_size
from riskloom.llm.texts import as_binary, column, text_or_empty
from riskloom.llm.vocabulary import broadcast_vocabulary

# Per-row overhead added to the text size, so that shards of empty texts are bounded too.
_ROW_BYTES = 64
_PLACEMENT_COLUMNS = (
    "start",
    "length",
    "sequence_id",
    "offset",
    "window",
    "step_id",
    "replica",
)


@dataclass(frozen=True)
class PackingSettings:
    """``tiers`` are the window sizes. The largest is also each replica's token budget per step."""

    end_id: int
    tiers: tuple[int, ...] = (1024, 2048, 4096)
    replicas: int = 8
    shard_bytes: int = BATCH_BYTES

    def __post_init__(self) -> None:
        if not self.tiers or any(
            low >= high for low, high in pairwise((0, *self.tiers))
        ):
            raise ValueError("tiers must be positive and ascending")
        if self.replicas < 1 or self.shard_bytes < 1:
            raise ValueError("replicas and shard_bytes must be positive")


class Piece(NamedTuple):
    """A contiguous span of one document's tokens."""

    length: int
    document: int
    start: int


@dataclass
class Window:
    """A fixed-capacity training sequence that pieces are packed into."""

    size: int
    filled: int = 0
    pieces: list[Piece] = field(default_factory=list)

    @property
    def gap(self) -> int:
        return self.size - self.filled

    @property
    def attention_cost(self) -> int:
        """Sum of squared piece lengths, since tokens attend only within their own piece."""
        return sum(piece.length**2 for piece in self.pieces)

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.filled += piece.length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    settings: PackingSettings,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pack documents and return one row per piece. Every token belongs to exactly one piece.

    Each row has the document's id and token count (``doc_tokens``), and the piece's ``start`` in
    the document, ``length`` and binary ``token_ids``. The piece is placed at ``offset`` in
    ``sequence_id``, a sequence of ``window`` tokens assigned to ``replica`` in ``step_id``. The last
    step of a tier in a shard may be incomplete.

    ``end_id`` is appended to every document, so null or empty text produces only that token. Rows
    with null or duplicate ids are packed normally, and other columns are dropped. The result is
    independent of row order and partitioning, so task retries are deterministic.
    """
    rows = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    n_bytes = (
        rows.select(F.sum(F.octet_length("text").cast("long") + _ROW_BYTES)).first()[0]
        or 1
    )
    n_shards = -(-n_bytes // settings.shard_bytes)
    hashed = rows.withColumn("draw", F.xxhash64("id", "text"))
    sharded = hashed.withColumn("shard", F.pmod("draw", F.lit(n_shards))).repartition(
        "shard"
    )
    ordered = sharded.sortWithinPartitions("shard", "draw", "id").drop("draw")

    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    long_fields = ", ".join(
        f"`{name}` long" for name in ("doc_tokens", *_PLACEMENT_COLUMNS)
    )
    schema = f"id {rows.schema['id'].dataType.simpleString()}, {long_fields}, token_ids binary"
    pieces = ordered.mapInArrow(partial(_pack_shards, vocabulary, settings), schema)
    return pieces.withColumnRenamed("id", id_col)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids``, plus ``piece_lengths`` for attention masks."""
    keys = ["sequence_id", "window", "step_id", "replica"]
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    )
    # collect_list is bounded: each group holds at most one window of tokens.
    sequences = pieces.groupBy(keys).agg(sorted_pieces.alias("pieces"))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    lengths = F.col("pieces.length").alias("piece_lengths")
    return sequences.select(*keys, lengths, token_ids.alias("token_ids"))


def fill_windows(lengths: Sequence[int], tiers: Sequence[int]) -> list[Window]:
    """Pack documents of the given lengths, largest tier first. All windows but the last are full."""
    tier_queues: list[list[Piece]] = [[] for _ in tiers]

    def enqueue(piece: Piece) -> None:
        insort(tier_queues[bisect_left(tiers, piece.length)], piece)

    for document, length in enumerate(lengths):
        for start in range(0, length, tiers[-1]):
            enqueue(Piece(min(tiers[-1], length - start), document, start))

    windows = []
    for tier in reversed(range(len(tiers))):
        while tier_queues[tier]:
            windows.append(window := Window(tiers[tier]))
            for queue in tier_queues[tier::-1]:
                while n_candidates := bisect_right(
                    queue, window.gap, key=attrgetter("length")
                ):
                    window.add(queue.pop(n_candidates - 1))
            if (gap := window.gap) and (queue := next(filter(None, tier_queues), None)):
                length, document, start = queue.pop(0)
                window.add(Piece(gap, document, start))
                enqueue(Piece(length - gap, document, start + gap))
    return windows


def balance_steps(
    windows: Sequence[Window], settings: PackingSettings
) -> Iterator[list[tuple[int, Window]]]:
    """Yield steps of ``(replica, window)`` pairs, balancing attention cost to avoid stragglers."""
    snake_order = [*range(settings.replicas), *reversed(range(settings.replicas))]
    for size in settings.tiers:
        tier_windows = (window for window in windows if window.size == size)
        by_cost = sorted(tier_windows, key=attrgetter("attention_cost"), reverse=True)
        for step in batched(by_cost, settings.replicas * (settings.tiers[-1] // size)):
            yield [(snake_order[i % len(snake_order)], w) for i, w in enumerate(step)]


def _pack_shards(
    vocabulary: Broadcast, settings: PackingSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in groupby(
        _split_batches_by_shard(batches), itemgetter(0)
    ):
        sequence_ids = count(shard << 32)
        step_ids = count(shard << 32)
        for table in _buffer_shard_tables(
            map(itemgetter(1), shard_batches), 2 * settings.shard_bytes
        ):
            ids = encode_texts(table["text"].combine_chunks(), vocabulary.value)
            ids_with_eos = np.insert(ids.values, ids.offsets[1:], settings.end_id)
            tokens = Ragged.from_lengths(ids_with_eos, ids.lengths + 1)
            steps = balance_steps(
                fill_windows(tokens.lengths.tolist(), settings.tiers), settings
            )
            doc_indices, *values = np.array(
                list(_iter_placements(steps, sequence_ids, step_ids))
            ).T
            placement = dict(zip(_PLACEMENT_COLUMNS, values, strict=True))
            piece_tokens = tokens.cut(
                tokens.offsets[doc_indices] + placement["start"], placement["length"]
            )
            doc_ids = {"id": table["id"].combine_chunks().take(doc_indices)}
            doc_lengths = {"doc_tokens": tokens.lengths[doc_indices]}
            yield pa.record_batch(
                doc_ids
                | doc_lengths
                | placement
                | {"token_ids": as_binary(piece_tokens)}
            )


def _iter_placements(
    steps: Iterator[list[tuple[int, Window]]],
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple[int, ...]]:
    """Yield each piece's document index, followed by its ``_PLACEMENT_COLUMNS`` values."""
    for step, step_id in zip(steps, step_ids):
        for (replica, window), sequence_id in zip(step, sequence_ids):
            offset = 0
            for length, document, start in window.pieces:
                yield document, start, length, sequence_id, offset, window.size, step_id, replica
                offset += length


def _split_batches_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards, starts = np.unique(batch["shard"].to_numpy(), return_index=True)
        for shard, (start, end) in zip(
            shards.tolist(), pairwise([*starts.tolist(), len(batch)])
        ):
            yield shard, batch[start:end]


def _buffer_shard_tables(
    shard_batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield a shard as one table, or several if large or duplicate rows exceed ``max_bytes``."""
    buffer: list[pa.RecordBatch] = []
    for batch in shard_batches:
        rows = pa.Table.from_batches([*buffer, batch])
        sizes = pc.binary_length(rows["text"]).to_numpy().astype(np.int64) + _ROW_BYTES
        *full_slices, last_slice = slice_by_size(sizes, max_bytes)
        yield from (rows[row_slice] for row_slice in full_slices)
        buffer = rows[last_slice].to_batches()
    yield pa.Table.from_batches(buffer)
