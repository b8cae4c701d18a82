"""Suffix array construction by bucket-pointer refinement, run in memory within a single task.

Based on Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction" (2007).
"""

import numpy as np

from classmill.llm.buffers import sliding_uint64, run_start_mask

NGRAM_BYTES = 8
# Unsorted buckets are refined in this many batches. Each batch sorts on the pointers refined by earlier ones.
TURNS = 8


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Suffixes are first bucketed by their leading 8-gram, and each has a pointer to its bucket's start index. A bucket
    whose suffixes share an ``offset``-byte prefix is sorted by the pointers ``offset`` bytes ahead. Its sub-buckets
    get new pointers immediately and are refined in the same way.
    """
    suffix_array = np.arange(len(data))
    pointers = np.append(np.zeros(len(data), np.int64), -1 - np.arange(depth))

    def refine_buckets(indices: np.ndarray, keys: np.ndarray) -> np.ndarray:
        sort_order = np.argsort(keys)
        suffix_array[indices] = suffixes = suffix_array[indices][sort_order]
        is_bucket_start = run_start_mask(keys[sort_order])
        pointers[suffixes] = np.maximum.accumulate(indices * is_bucket_start)
        return indices[~(is_bucket_start & np.roll(is_bucket_start, -1))]

    tied_indices = refine_buckets(suffix_array.copy(), sliding_uint64(data, ">"))
    if not len(tied_indices):
        return suffix_array
    boundaries = pointers[
        suffix_array[tied_indices[np.arange(1, TURNS) * len(tied_indices) // TURNS]]
    ]
    for indices in np.split(tied_indices, np.searchsorted(tied_indices, boundaries)):
        offset = NGRAM_BYTES
        while len(indices) and offset < depth:
            suffixes = suffix_array[indices]
            indices = refine_buckets(
                indices, (pointers[suffixes] << 32) + pointers[suffixes + offset]
            )
            offset += NGRAM_BYTES
    return suffix_array


def find_repeat_positions(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted start positions of the marked ``length``-byte windows that duplicate an earlier marked one."""
    suffix_array = build_suffix_array(data, length)
    windows = suffix_array[is_window_start[suffix_array]]
    ngrams = sliding_uint64(data, ">") >> np.uint64(8 * max(NGRAM_BYTES - length, 0))
    match_indices = np.arange(1, len(windows))
    for offset in [
        *range(0, length - NGRAM_BYTES, NGRAM_BYTES),
        max(length - NGRAM_BYTES, 0),
    ]:
        matches_previous = (
            ngrams[windows[match_indices] + offset]
            == ngrams[windows[match_indices - 1] + offset]
        )
        match_indices = match_indices[matches_previous]
    is_run_start = np.ones(len(windows), bool)
    is_run_start[match_indices] = False
    is_repeat = is_window_start.copy()
    is_repeat[np.minimum.reduceat(windows, np.flatnonzero(is_run_start))] = False
    return np.flatnonzero(is_repeat)
