"""Partition a corpus into shards of nearly equal byte size using histogram sort.

Rows are ordered by a 64-bit key. Spark computes exact cumulative byte counts at a set of probe keys, the probes are
refined around every splitter that is not yet within tolerance, and the rows are then shuffled once (Solomonik and Kale,
"Highly scalable parallel sorting", 2010). Histogram passes read only a materialized table of keys and sizes. Each
shard consists of several key ranges with known row counts, so no task has to sort or number an entire shard.
"""

from bisect import bisect_right
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.sql import array_literal
from classmill.llm.rows import (
    required_group_count,
    text_bytes,
    text_or_empty,
    unique_column_name,
)
from classmill.operators.partitioning import get_shuffle_partitions
from classmill.sources.tables import create_local_df
from classmill.storage import materialize

TOLERANCE = 0.005
# Ranges within a shard only balance task load, so their splitters may deviate by this fraction of a range's size.
RANGE_TOLERANCE = 0.1
RANGE_BYTES = 128 << 20
# The first pass uses 2 ** FIRST_PROBE_BITS probes; later passes use 2 ** PROBE_BITS per unconverged splitter.
FIRST_PROBE_BITS = 12
PROBE_BITS = 7
COPY_BITS = 24
KEY_UPPER_BOUND = 1 << 63


class Splitter(NamedTuple):
    """A boundary key with the exact cumulative byte and row counts of all smaller keys."""

    key: int
    n_bytes: int
    n_rows: int


class _KeyRange(NamedTuple):
    """A histogram bin covering the keys between two adjacent probes."""

    low: Splitter
    high: Splitter


def document_size() -> Column:
    """Return the text length in UTF-8 bytes, plus one byte for the separator."""
    return F.octet_length(text_bytes()).cast("long") + 1


def content_key(seed: int = 0) -> Column:
    """Build a pseudo-random sort key that keeps identical texts adjacent but lets them span shards for balance."""
    text_hash = F.xxhash64(F.lit(seed), text_or_empty())
    id_hash = F.xxhash64("doc_id")
    return F.shiftleft(text_hash, COPY_BITS).bitwiseOR(
        F.shiftrightunsigned(id_hash, 64 - COPY_BITS)
    )


def _refine_key_ranges(
    sizes: DataFrame, key_ranges: set[_KeyRange], shift: int, next_shift: int
) -> list[_KeyRange]:
    """Split ranges of ``2 ** shift`` keys into non-empty subranges of ``2 ** next_shift`` keys, sorted by key."""
    if shift < 64:
        parents_df = create_local_df(
            sizes.sparkSession,
            [[key_range.low.key >> shift] for key_range in key_ranges],
            "parent long",
        )
        sizes = sizes.join(
            F.broadcast(parents_df),
            F.shiftright("key", shift) == F.col("parent"),
            "left_semi",
        )
    histogram = (
        sizes.groupBy(F.shiftright("key", next_shift))
        .agg(F.sum("size"), F.count("*"))
        .collect()
    )
    parents = sorted(key_ranges, reverse=True)
    subranges = []
    for key_prefix, n_bytes, n_rows in sorted(histogram):
        key = key_prefix << next_shift
        previous = (
            parents.pop().low
            if parents and parents[-1].low.key <= key
            else subranges[-1].high
        )
        high = Splitter(
            key + (1 << next_shift),
            previous.n_bytes + n_bytes,
            previous.n_rows + n_rows,
        )
        subranges.append(_KeyRange(previous._replace(key=key), high))
    return subranges


def find_splitters(sizes: DataFrame, n_shards: int, tolerance: float) -> list[Splitter]:
    """Return the lower bounds of size-balanced key ranges, the same number per shard, from ``key`` and ``size`` rows."""
    start = Splitter(-KEY_UPPER_BOUND, 0, 0)
    shift = 64 - FIRST_PROBE_BITS
    key_ranges = _refine_key_ranges(sizes, {_KeyRange(start, start)}, 64, shift)
    total_bytes = key_ranges[-1].high.n_bytes if key_ranges else 0
    ranges_per_shard = max(
        required_group_count(get_shuffle_partitions(sizes), n_shards),
        required_group_count(total_bytes, n_shards * RANGE_BYTES),
    )
    splitters = [start] * (n_shards * ranges_per_shard)
    unconverged = range(1, len(splitters)) if total_bytes else []
    while unconverged:
        byte_offsets = [key_range.low.n_bytes for key_range in key_ranges]
        to_refine = {}
        for idx in unconverged:
            target = total_bytes * idx / len(splitters)
            max_error = (
                RANGE_TOLERANCE * total_bytes / len(splitters)
                if idx % ranges_per_shard
                else tolerance * total_bytes / n_shards
            )
            key_range = key_ranges[bisect_right(byte_offsets, target) - 1]
            splitters[idx] = (
                key_range.low
                if target - key_range.low.n_bytes <= key_range.high.n_bytes - target
                else key_range.high
            )
            if (
                shift
                and key_range.high.n_rows - key_range.low.n_rows > 1
                and abs(splitters[idx].n_bytes - target) > max_error
            ):
                to_refine[idx] = key_range
        if unconverged := list(to_refine):
            next_shift = max(shift - PROBE_BITS, 0)
            key_ranges, shift = (
                _refine_key_ranges(sizes, set(to_refine.values()), shift, next_shift),
                next_shift,
            )
    shard_bounds = [
        *splitters[::ranges_per_shard],
        Splitter(KEY_UPPER_BOUND, total_bytes, 0),
    ]
    return sorted(
        min(
            max(s, shard_bounds[i // ranges_per_shard]),
            shard_bounds[i // ranges_per_shard + 1],
        )
        for i, s in enumerate(splitters)
    )


def _find_range_index(key_col: str, splitters: list[Splitter]) -> Column:
    """Return the index of the last splitter at or below the key, using binary search."""
    keys = [splitter.key for splitter in splitters if splitter.key < KEY_UPPER_BOUND]
    key_array = F.expr(array_literal(keys, "long"))
    steps = [1 << bit for bit in reversed(range(len(keys).bit_length()))]

    def advance(idx: Column, step: Column) -> Column:
        return F.when(
            F.get(key_array, idx + step) <= F.col(key_col), idx + step
        ).otherwise(idx)

    return F.aggregate(F.lit(steps), F.lit(0), advance)


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each row's ``size``, ``shard`` and ``slot`` (its consecutive position within the shard).

    Shards and slots are zero-based and ordered by ``key``, which can be any deterministic integer expression and
    defaults to :func:`content_key`. Null keys sort first, and ties are broken by id and text. Each shard boundary is
    within ``tolerance`` (a fraction of the shard's byte size) of its target, or as close as possible without
    splitting rows that share a key.

    Null text has size 1. Duplicate rows and rows with a null id each get their own slot. Existing columns are
    preserved unless they share a name with one of the three outputs. Empty input gives an empty result, and some
    shards are empty if there are too few rows.
    """
    if n_shards < 1 or not 0 <= tolerance < 0.5:
        raise ValueError(
            "There must be a shard, and the tolerance must be at least 0 and below half a shard"
        )
    key_col = unique_column_name(docs, "key")
    partition_col = unique_column_name(docs, "part")
    key = F.coalesce(
        (content_key() if key is None else key).cast("long"), F.lit(-KEY_UPPER_BOUND)
    )
    sizes = materialize(docs.select(key.alias("key"), document_size().alias("size")))
    splitters = find_splitters(sizes, n_shards, tolerance)
    ranges_per_shard = len(splitters) // n_shards
    slot_offsets = [
        s.n_rows - splitters[i - i % ranges_per_shard].n_rows
        for i, s in enumerate(splitters)
    ]
    index_in_range = (
        F.row_number().over(
            Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "text")
        )
        - 1
    )
    return (
        docs.withColumn(key_col, key)
        .withColumn(partition_col, _find_range_index(key_col, splitters))
        .repartitionById(len(splitters), partition_col)
        .withColumn("size", document_size())
        .withColumn(
            "shard", F.floor(F.col(partition_col) / ranges_per_shard).cast("int")
        )
        .withColumn(
            "slot",
            F.get(F.expr(array_literal(slot_offsets, "long")), partition_col)
            + index_in_range,
        )
        .drop(key_col, partition_col)
    )


def write_shards(sharded_df: DataFrame, folder: str) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new folder and return row and byte counts per shard.

    Each shard is written to the Parquet partition ``shard=<n>``. Reading its files by name yields rows in slot order.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
    written_df = sharded_df.sparkSession.read.schema("size long, shard int").parquet(
        folder
    )
    return written_df.groupBy("shard").agg(
        F.count("*").alias("n_rows"), F.sum("size").alias("n_bytes")
    )
