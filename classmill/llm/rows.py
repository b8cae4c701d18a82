"""Helpers for building document keys and joining small results back to documents without shuffling their text."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators import partitioning
from classmill.storage import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4 << 20
# The Bloom filter has at most 2 ** SIEVE_BITS 64-bit words. Its false positive rate is about 1% at ten million keys.
SIEVE_BITS = 21


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text`` as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def document_key() -> Column:
    """Build a non-null composite key from the document id and text hash. It sorts by id, with nulls last."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("no_id"),
        doc_id.alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text"),
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def hash_group(n_groups: int | Column, *keys: Column | str) -> Column:
    """Hash the keys to a group id in ``[0, n_groups)``. The result is deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(n_groups)).cast("int")


def required_group_count(amount: float | None, group_size: int) -> int:
    """Return the number of groups of ``group_size`` needed to hold ``amount``, with a minimum of one."""
    return max(1, math.ceil((amount or 0) / group_size))


def broadcast_if_small(table: DataFrame, n_bytes: int) -> DataFrame:
    """Hint a broadcast join for a small table, or else a sort-merge join, in which Spark splits skewed partitions."""
    return (
        F.broadcast(table)
        if n_bytes <= partitioning.BROADCAST_BYTES
        else table.hint("merge")
    )


def materialize_join_side(table: DataFrame) -> DataFrame:
    """Materialize a join side, estimate its size, and mark it for broadcast if it is small enough."""
    table = materialize(table)
    return broadcast_if_small(
        table, table.agg(*partitioning.lookup_size_aggregates("1")).first().n_bytes
    )


def bloom_prefilter(
    rows: DataFrame, table: DataFrame, hash_expr: str, keep_condition: str = "false"
) -> DataFrame:
    """Drop most rows whose 64-bit hash ``hash_expr`` is not in ``table``, ahead of a shuffle join.

    Matching rows and rows that satisfy ``keep_condition`` are always kept. The Bloom filter is stored as a
    DataFrame of bounded size, so it can be broadcast regardless of the size of ``table``.
    """
    word_col = unique_column_name(rows, "word")
    bits_col = unique_column_name(rows, "set_bits")
    word_index = F.expr(f"shiftrightunsigned({hash_expr}, {64 - SIEVE_BITS})")
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_df = table.groupBy(word_index.alias(word_col)).agg(
        F.expr(f"bit_or({mask_expr})").alias(bits_col)
    )
    joined_df = rows.withColumn(word_col, word_index).join(
        F.broadcast(bloom_df), word_col, "left"
    )
    return joined_df.filter(
        f"(({mask_expr}) & ~{bits_col}) = 0 OR {keep_condition}"
    ).drop(word_col, bits_col)


def with_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join the documents with a narrow table of numeric labels on ``doc_id``."""
    if labels.count() * partitioning.BYTES_PER_ENTRY <= partitioning.BROADCAST_BYTES:
        return docs.join(F.broadcast(labels), "doc_id")
    return bloom_prefilter(docs, labels, "xxhash64(bigint(doc_id))").join(
        labels.hint("merge"), "doc_id"
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes to handle long texts, unless a limit is already set."""
    conf = rows.sparkSession.conf
    if conf.get(ARROW_BATCH_SETTING, None) is None:
        conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return rows
