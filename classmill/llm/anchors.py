"""Split texts into spans so that identical windows are always assigned to the same bucket.

A window's anchor is its minimizer: the n-gram with the smallest hash, leftmost on ties. Its bucket is that hash. Both
depend only on the window's bytes. Adjacent windows usually share an anchor, so they are grouped into one span.
"""

from typing import NamedTuple

import numpy as np

from classmill.llm.buffers import (
    GOLDEN_GAMMA,
    MIX_MULTIPLIERS,
    sliding_uint64,
    find_runs,
)

# Compute anchors in batches so that the working set fits in the CPU cache and positions fit in 16 bits.
WINDOWS_PER_BATCH = 1 << 15
MAX_WINDOW = (1 << 15) - 1
NO_ANCHOR = 0xFFFF


class Stretches(NamedTuple):
    """Spans of consecutive windows that share a bucket. ``periodic`` spans contain their anchor more than once."""

    bucket: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    periodic: np.ndarray

    def pick(self, selector: np.ndarray) -> "Stretches":
        return Stretches(*(column[selector] for column in self))


def anchor_length(window_size: int) -> int:
    """Return the largest power of two within half a window: long enough to be rare, short enough to be shared."""
    return 1 << max(window_size.bit_length() - 2, 0)


def hash_ngrams(data: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every n-gram of ``ngram_size`` bytes."""
    covered = min(ngram_size, 8)
    hashes = (sliding_uint64(data) << np.uint64(64 - 8 * covered))[
        : len(data) - covered + 1
    ] * GOLDEN_GAMMA
    while covered < ngram_size:
        step = min(covered, ngram_size - covered)
        hashes ^= hashes >> 29
        hashes = (
            hashes[:-step] * MIX_MULTIPLIERS[0] + hashes[step:] * MIX_MULTIPLIERS[1]
        )
        covered += step
    return hashes


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the byte positions where a window can start without crossing a text boundary."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - window_size + 1, 0)
    return np.repeat(
        np.tile([True, False], len(lengths)),
        np.column_stack([n_windows, lengths - n_windows]).ravel(),
    )


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    keys = (hashes >> 48).astype(np.uint32) << 16 | np.arange(
        len(hashes), dtype=np.uint32
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys.astype(np.uint16)


def find_anchor_spans(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Stretches:
    """Return the anchor spans of the texts at ``offsets``, in order. Each window belongs to exactly one span."""
    ngram_size = anchor_length(window_size)
    is_window_start = window_start_mask(offsets, window_size)
    spans = [Stretches(*np.empty((3, 0), np.int64), np.empty(0, bool))]
    for base in range(0, len(data) - window_size + 1, WINDOWS_PER_BATCH):
        hashes = hash_ngrams(
            data[base : base + WINDOWS_PER_BATCH + window_size - 1], ngram_size
        )
        anchors = _leftmost_minima(hashes, window_size - ngram_size + 1)
        anchors[~is_window_start[base : base + len(anchors)]] = NO_ANCHOR
        starts, lengths = find_runs(anchors)
        has_anchor = anchors[starts] != NO_ANCHOR
        starts = starts[has_anchor]
        lengths = lengths[has_anchor]
        buckets = hashes[anchors[starts]].view(np.int64)
        text_ids = np.searchsorted(offsets, base + starts, "right")
        bounds = np.union1d(find_runs(buckets)[0], find_runs(text_ids)[0])
        periodic = np.diff(bounds, append=len(starts)) > 1
        spans.append(
            Stretches(
                buckets[bounds],
                base + starts[bounds],
                np.add.reduceat(lengths, bounds),
                periodic,
            )
        )
    return Stretches(*map(np.concatenate, zip(*spans, strict=True)))
