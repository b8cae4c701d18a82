"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

Building a global suffix array would shuffle many times the corpus size. Instead, suffixes are partitioned into
q-gram buckets that co-locate identical windows (:mod:`classmill.llm.anchors`), and each task refines its buckets:

1. Documents are hash-partitioned into blocks of a few megabytes. This is the only shuffle of the full texts.
2. Each block emits its bucket sizes. Buckets with only one anchor in the corpus are pruned.
3. The spans of the remaining buckets are shuffled by bucket and their suffixes are sorted by bucket-pointer
   refinement (:mod:`classmill.llm.suffix_array`). Adjacent suffixes are then compared byte by byte.
4. Duplicate windows are cogrouped with their source blocks and removed from the texts.

Hashes are used only for partitioning, never to test equality. Spans are deduplicated before they are shuffled or
sorted. A skewed bucket that is still too large for one task is first sorted and deduplicated within each block, and
its remaining windows are then partitioned individually.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from classmill.arrays import split_into_lists
from classmill.llm.anchors import (
    MAX_WINDOW,
    Stretches,
    find_anchor_spans,
    hash_ngrams,
    window_start_mask,
)
from classmill.llm.buffers import (
    to_string_array,
    flatten_strings,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
    find_runs,
)
from classmill.llm.rows import (
    required_group_count,
    hash_group,
    limit_arrow_batch_size,
    text_bytes,
)
from classmill.llm.suffix_array import find_repeat_positions
from classmill.operators.partitioning import get_shuffle_partitions

WINDOW_BYTES = 100
BLOCK_BYTES = 4 << 20
MIN_BLOCK_BYTES = 256 << 10
# Whole buckets are sorted in chunks of up to about this size, which fits in the CPU cache.
SORT_BYTES = 256 << 10

BUCKET_SIZE_SCHEMA = "lane int, block int, bucket array<long>, n_stretches array<int>"
CANDIDATE_BUCKET_SCHEMA = "block int, bucket array<long>, crowded array<boolean>"
SPAN_SCHEMA = "bucket long, doc_id long, block int, start long, end long, bytes binary"
REPEAT_SCHEMA = "block int, start long, end long"
CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    whole_characters: bool = False,
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` UTF-8 bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings never cross documents, may overlap, and
    are matched against the original input. The result has one row per input row: ``doc_id``, ``n_bytes``, the maximal
    removed ``spans`` as half-open byte ranges, and the ``kept`` bytes. A span may split a multi-byte character. With
    ``whole_characters``, a character is removed only if all its bytes are duplicates, so the output is valid UTF-8.

    Null text is treated as empty. Rows with the same id are separate documents ordered by their bytes, so a duplicate
    row has its text removed. Null ids sort last, in a deterministic order. Other columns are ignored, and empty input
    gives an empty result. ``block_bytes`` controls how much data a task holds in memory at once.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"The window must have 1 to {MAX_WINDOW} bytes")
    texts = limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0]
    n_partitions = get_shuffle_partitions(docs)
    n_blocks = max(
        required_group_count(n_bytes, block_bytes),
        min(n_partitions, required_group_count(n_bytes, MIN_BLOCK_BYTES)),
    )
    skew_threshold = required_group_count(n_bytes, 2 * window * n_blocks)
    block_id = hash_group(
        n_blocks, "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))
    )

    def repartition_and_group(key_col: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(min(n_blocks, n_partitions), key_col).groupBy(
            key_col
        )

    def group_texts_by_block() -> GroupedData:
        # Fresh attribute ids and matching partitioning let both cogroups reuse the same shuffle of the texts.
        return repartition_and_group(
            "block", texts.withColumn("block", block_id).toDF("doc_id", "text", "block")
        )

    def find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for repeats in _find_repeats(batches, window, block_bytes):
            yield from repeats.to_batches()

    sizes = group_texts_by_block().applyInArrow(
        lambda rows: _Block(rows).bucket_sizes(window, n_blocks), BUCKET_SIZE_SCHEMA
    )
    candidate_buckets = repartition_and_group("lane", sizes).applyInArrow(
        lambda rows: _find_candidate_buckets(rows, skew_threshold),
        CANDIDATE_BUCKET_SCHEMA,
    )
    spans = (
        group_texts_by_block()
        .cogroup(repartition_and_group("block", candidate_buckets))
        .applyInArrow(
            lambda rows, candidates: _Block(rows).open_stretches(candidates, window),
            SPAN_SCHEMA,
        )
    )
    grouped_spans = repartition_and_group(
        "lane", spans.withColumn("lane", hash_group(n_blocks, "bucket"))
    )
    repeats = grouped_spans.applyInArrow(find_repeats, REPEAT_SCHEMA)
    cogrouped = group_texts_by_block().cogroup(repartition_and_group("block", repeats))
    return cogrouped.applyInArrow(
        lambda rows, ranges: _remove_block_repeats(rows, ranges, whole_characters),
        CLEANED_SCHEMA,
    )


def _first_occurrence_mask(strings: pa.Array) -> np.ndarray:
    """Return a boolean mask marking the first occurrence of each string."""
    return run_start_mask(
        np.maximum.accumulate(strings.dictionary_encode().indices.to_numpy())
    )


def _flatten_column(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()


def _collect_lists_by_key(
    key_col: str, keys: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Collect values into lists with one row per key, which is far cheaper to shuffle than one row per value."""
    order = np.argsort(keys)
    starts, lengths = find_runs(keys[order])
    lists = {
        column: split_into_lists(values[order], lengths)
        for column, values in columns.items()
    }
    return pa.table({key_col: pa.array(keys[order[starts]], pa.int32()), **lists})


class _Block:
    """The texts of one block, sorted deterministically and concatenated into a single buffer."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0]
        self.doc_ids = rows["doc_id"]
        self.data, self.offsets = flatten_strings(rows["text"])

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def bytes_at(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        views = pa.LargeListViewArray.from_arrays(starts, lengths, self.data)
        return to_string_array(views.flatten().to_numpy(), lengths_to_offsets(lengths))

    def stretches(self, window: int) -> tuple[Stretches, Stretches]:
        """Split the block's anchor spans into first occurrences and duplicates."""
        spans = find_anchor_spans(self.data, self.offsets, window)
        _, bucket_idx, bucket_counts = np.unique(
            spans.bucket, return_inverse=True, return_counts=True
        )
        candidates = np.flatnonzero(bucket_counts[bucket_idx] > 1)
        is_first = np.ones(len(bucket_idx), bool)
        is_first[candidates] = _first_occurrence_mask(
            self.bytes_at(
                spans.start[candidates], spans.n_windows[candidates] + window - 1
            )
        )
        return spans.pick(is_first), spans.pick(~is_first)

    def bucket_sizes(self, window: int, n_groups: int) -> pa.Table:
        """Count the block's distinct spans per bucket. Periodic spans count twice because they may match themselves."""
        spans, _ = self.stretches(window)
        buckets, sizes = np.unique(
            np.append(spans.bucket, spans.bucket[spans.periodic]), return_counts=True
        )
        grouped = _collect_lists_by_key(
            "lane",
            (buckets >> 8) % n_groups,
            bucket=buckets,
            n_stretches=sizes.astype(np.int32),
        )
        return grouped.add_column(1, "block", pa.repeat(self.number, len(grouped)))

    def as_rows(
        self,
        buckets: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        with_bytes: bool = True,
    ) -> pa.Table:
        return pa.table(
            {
                "bucket": buckets,
                "doc_id": self.doc_ids.take(self.document_at(starts)),
                "block": pa.repeat(self.number, len(starts)),
                "start": starts,
                "end": ends,
                "bytes": (
                    self.bytes_at(starts, ends - starts)
                    if with_bytes
                    else pa.nulls(len(starts), pa.binary())
                ),
            }
        )

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent byte ranges within each document and return them sorted."""
        order = np.argsort(starts)
        starts = starts[order]
        ends = np.maximum.accumulate(ends[order])
        is_range_start = run_start_mask(self.document_at(starts)) | (
            starts > np.roll(ends, 1)
        )
        return starts[is_range_start], ends[np.roll(is_range_start, -1)]

    def narrowed_to_characters(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Shrink byte ranges to UTF-8 character boundaries, dropping any that become empty."""
        is_continuation = np.append(self.data >> 6 == 0b10, False)
        # A UTF-8 character has at most three continuation bytes.
        for _ in range(3):
            starts = starts + is_continuation[starts]
            ends = ends - is_continuation[ends]
        return starts[starts < ends], ends[starts < ends]

    def single_windows(
        self, spans: pa.Table, repeats: pa.Table, window: int
    ) -> pa.Table:
        """Expand ``spans`` into windows, exclude those in ``repeats``, and bucket each by its own hash."""
        starts, (data, offsets) = _expand_window_starts(
            *_get_byte_ranges(spans), window
        ), flatten_strings(spans["bytes"])
        buckets = hash_ngrams(data, window)[
            _expand_window_starts(offsets[:-1], offsets[1:], window)
        ].view(np.int64)
        is_first = ~np.isin(
            starts, _expand_window_starts(*_get_byte_ranges(repeats), window)
        )
        return self.as_rows(
            buckets[is_first], starts[is_first], starts[is_first] + window
        )

    def open_stretches(self, candidates: pa.Table, window: int) -> pa.Table:
        """Return the spans in the candidate buckets. For skewed buckets, return only the block's distinct windows.

        Known duplicates within the block are included with null bytes, in arbitrary buckets to spread the load.
        """
        spans, duplicates = self.stretches(window)
        buckets = _flatten_column(candidates, "bucket")
        is_skewed = _flatten_column(candidates, "crowded")
        regular_spans, skewed_spans = (
            self.as_rows(
                subset.bucket,
                subset.start,
                subset.start + subset.n_windows + window - 1,
            )
            for subset in (
                spans.pick(np.isin(spans.bucket, buckets[mask]))
                for mask in (~is_skewed, is_skewed)
            )
        )
        repeats = _find_repeated_windows(skewed_spans, window)
        starts = np.append(repeats["start"], duplicates.start)
        starts, ends = self.merged(
            starts,
            np.append(
                repeats["end"], duplicates.start + duplicates.n_windows + window - 1
            ),
        )
        local_repeats = self.as_rows(
            starts + self.number.as_py(), starts, ends, with_bytes=False
        )
        return pa.concat_tables(
            [
                regular_spans,
                self.single_windows(skewed_spans, repeats, window),
                local_repeats,
            ]
        )


def _get_byte_ranges(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return rows["start"].to_numpy(), rows["end"].to_numpy()


def _expand_window_starts(
    starts: np.ndarray, ends: np.ndarray, window: int
) -> np.ndarray:
    return concat_ranges(starts, ends - starts - window + 1)


def _find_candidate_buckets(sizes: pa.Table, skew_threshold: int) -> pa.Table:
    """Return each block's buckets that have more than one span across the corpus, flagging the skewed ones."""
    buckets = _flatten_column(sizes, "bucket")
    blocks = np.repeat(
        sizes["block"].to_numpy(), pc.list_value_length(sizes["bucket"]).to_numpy()
    )
    bucket_idx = np.unique(buckets, return_inverse=True)[1]
    totals = np.bincount(bucket_idx, _flatten_column(sizes, "n_stretches"))[bucket_idx]
    is_candidate = totals > 1
    return _collect_lists_by_key(
        "block",
        blocks[is_candidate],
        bucket=buckets[is_candidate],
        crowded=totals[is_candidate] > skew_threshold,
    )


def _deduplicate_spans(spans: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the first occurrence of each span in corpus order, and the byte ranges of the duplicates."""
    spans = spans.sort_by(
        [("doc_id", "ascending"), ("block", "ascending"), ("start", "ascending")]
    )
    texts = spans["bytes"].combine_chunks()
    is_first = pc.and_(texts.is_valid(), _first_occurrence_mask(texts.fill_null(b"")))
    return spans.filter(is_first), spans.select(["block", "start", "end"]).filter(
        pc.invert(is_first)
    )


def _find_repeats(
    batches: Iterator[pa.RecordBatch], window: int, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield the repeated byte ranges in one group of spans, deduplicating incrementally to limit memory use."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(pa.table(batch))
        n_bytes += batch.nbytes
        if n_bytes > 4 * block_bytes:
            distinct, duplicates = _deduplicate_spans(pa.concat_tables(buffered))
            buffered, n_bytes = [distinct], 0
            yield duplicates
    distinct, duplicates = _deduplicate_spans(pa.concat_tables(buffered))
    yield duplicates
    chunk_ids = (distinct["bucket"].to_numpy() >> 8) % (
        1 + distinct["bytes"].nbytes // SORT_BYTES
    )
    order = np.argsort(chunk_ids, kind="stable")
    for row_idx in np.split(order, find_runs(chunk_ids[order])[0][1:]):
        yield _find_repeated_windows(distinct.take(row_idx), window)


def _find_repeated_windows(spans: pa.Table, window: int) -> pa.Table:
    """Return the byte ranges of windows that also occur earlier in ``spans``, which must be in corpus order."""
    data, offsets = flatten_strings(spans["bytes"])
    positions = find_repeat_positions(data, window_start_mask(offsets, window), window)
    row_idx = np.searchsorted(offsets, positions, "right") - 1
    run_starts, n_windows = find_runs(positions + row_idx - np.arange(len(positions)))
    row_idx = row_idx[run_starts]
    starts = (
        spans["start"].to_numpy()[row_idx] + positions[run_starts] - offsets[row_idx]
    )
    return pa.table(
        {
            "block": spans["block"].take(row_idx),
            "start": starts,
            "end": starts + n_windows + window - 1,
        }
    )


def _remove_block_repeats(
    rows: pa.Table, repeats: pa.Table, whole_characters: bool
) -> pa.Table:
    """Merge a block's repeated byte ranges and remove them from its texts."""
    block = _Block(rows)
    starts, ends = block.merged(*_get_byte_ranges(repeats))
    if whole_characters:
        starts, ends = block.narrowed_to_characters(starts, ends)
    doc_idx = block.document_at(starts)
    sizes = np.diff(block.offsets)
    doc_offsets = block.offsets[doc_idx]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    n_removed = np.bincount(doc_idx, ends - starts, len(sizes)).astype(np.int64)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "spans": split_into_lists(
                spans, np.bincount(doc_idx, minlength=len(sizes))
            ),
            "kept": to_string_array(
                block.data[keep_mask], lengths_to_offsets(sizes - n_removed)
            ),
        }
    )
