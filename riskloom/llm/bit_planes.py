"""Bit-sliced Hamming distance search over 64-bit fingerprints, comparing 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: word ``b`` holds bit ``b`` of every
fingerprint, one per lane. A single XOR then compares one bit of a probe against the whole block.
Mismatches accumulate in bit-sliced counters, and a block is pruned once all its lanes exceed the
radius.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.llm.ragged import slice_by_size, concat_ranges

LANES = 64
_LOW_LANE_MASKS = np.array([2**n - 1 for n in range(LANES + 1)], np.uint64)
_COMPARISON_BATCH_SIZE = 2**15


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Each lane of ``planes[b, k]`` holds bit ``b`` of fingerprint ``64 * k + lane``.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def unpack_bits(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    byte_view = words.astype("<u8", copy=False).view(np.uint8)
    return np.unpackbits(byte_view, bitorder="little").reshape(-1, 64)


def find_pairs_within_radius(
    fingerprints: np.ndarray,
    ends: np.ndarray,
    bit_positions: Sequence[int],
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``i < j < ends[i]`` with Hamming distance at most ``radius``.

    Only the bits at ``bit_positions`` are compared.
    """
    planes = to_bit_planes(fingerprints)
    probes = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_blocks = (probes + 1) // LANES
    n_blocks = (ends[probes] - 1) // LANES - first_blocks + 1
    for batch in slice_by_size(n_blocks, _COMPARISON_BATCH_SIZE):
        probe_idx = np.repeat(probes[batch], n_blocks[batch])
        block_idx = concat_ranges(first_blocks[batch], n_blocks[batch])
        skip_masks = _LOW_LANE_MASKS[
            np.clip(probe_idx + 1 - block_idx * LANES, 0, LANES)
        ]
        lane_masks = (
            _LOW_LANE_MASKS[np.clip(ends[probe_idx] - block_idx * LANES, 0, LANES)]
            & ~skip_masks
        )
        match_idx, lane_masks = _match_lanes_within_radius(
            planes,
            block_idx,
            fingerprints[probe_idx],
            lane_masks,
            bit_positions,
            radius,
        )
        row, lane = np.nonzero(unpack_bits(lane_masks))
        yield probe_idx[match_idx[row]], block_idx[match_idx[row]] * LANES + lane


def _match_lanes_within_radius(
    planes: np.ndarray,
    block_idx: np.ndarray,
    probes: np.ndarray,
    lane_masks: np.ndarray,
    bit_positions: Sequence[int],
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of the probe-block comparisons that have a match."""
    counter_width = max(radius.bit_length(), 1)
    # Bias the counters so that a lane overflows exactly when its distance exceeds the radius.
    bias = 2**counter_width - 1 - radius
    counter = [
        np.full_like(lane_masks, _LOW_LANE_MASKS[LANES * (bias >> k & 1)])
        for k in range(counter_width)
    ]
    match_idx = np.arange(len(lane_masks))
    for offset in range(0, len(bit_positions), 2):
        mismatches = [
            planes[b][block_idx] ^ -(probes >> b & 1)
            for b in bit_positions[offset : offset + 2]
        ]
        counter[0], carry = _carry_save_add(counter[0], *mismatches)
        for k in range(1, counter_width):
            counter[k], carry = _carry_save_add(counter[k], carry)
        lane_masks = lane_masks & ~carry
        if len(active_idx := np.flatnonzero(lane_masks)) < len(lane_masks):
            state = (match_idx, block_idx, probes, lane_masks, *counter)
            match_idx, block_idx, probes, lane_masks, *counter = (
                arr[active_idx] for arr in state
            )
        if not len(active_idx):
            break
    return match_idx, lane_masks


def _carry_save_add(
    a: np.ndarray, b: np.ndarray, c: np.ndarray | int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Add up to three bits in each lane and return the sum and carry bits."""
    partial_sum = a ^ b
    return partial_sum ^ c, (a & b) | (partial_sum & c)
