"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

Fingerprints within Hamming distance d match in all but at most d of their blocks. Candidates are bucketed on every
combination of that many blocks and then verified by distance, following Manku, Jain and Das Sarma, "Detecting
near-duplicates for web crawling" (2007). The implementation scales without losing recall:

* Identical fingerprints are deduplicated first, so any number of exact duplicates collapses to one row.
* Larger corpora use more blocks, which keeps random collisions per fingerprint low.
* Skewed buckets are split into tiles, and each pair of tiles is verified independently.
* Each task emits only a spanning forest of its verified pairs.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.buffers import find_runs
from classmill.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
    contract_to_stars,
)
from classmill.llm.rows import (
    broadcast_if_small,
    document_key,
    required_group_count,
    hash_group,
    limit_arrow_batch_size,
    materialize_join_side,
    text_bytes,
    unique_column_name,
)
from classmill.operators.partitioning import (
    BYTES_PER_ENTRY,
    Lookup,
    repartition_if_small,
)
from classmill.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
SHINGLES_PER_BATCH = 1 << 15
# Add blocks until the expected bucket size for random fingerprints meets the target, or a key has MAX_KEY_BLOCKS.
TARGET_BUCKET_SIZE = 64
MAX_KEY_BLOCKS = 4
TILE_ROWS = 1024
ROWS_PER_GROUP = 16_384


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words has fingerprint zero.
    """
    normalized = b" ".join(text.lower().split())
    if not normalized:
        return 0
    boundaries = np.concatenate(
        [
            [-1],
            np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" ")),
            [len(normalized)],
        ]
    )
    width = min(shingle_words, len(boundaries) - 1)
    starts = boundaries[:-width] + 1
    ends = boundaries[width:]
    bit_counts = np.zeros(64, np.int64)
    for batch_start in range(0, len(starts), SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + SHINGLES_PER_BATCH)
        shingles = [
            normalized[start:end]
            for start, end in zip(
                starts[batch].tolist(), ends[batch].tolist(), strict=True
            )
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8", len(shingles)
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(starts)).tobytes(), "big", signed=True
    )


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Apply :func:`compute_fingerprint` to the ``text`` column."""

    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return fingerprints(text_bytes())


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one."""
    n_key_blocks = 1
    while (
        n_key_blocks < MAX_KEY_BLOCKS
        and n_fingerprints
        > TARGET_BUCKET_SIZE << 64 * n_key_blocks // (n_key_blocks + max_distance)
    ):
        n_key_blocks += 1
    n_blocks = n_key_blocks + max_distance
    blocks = [
        (1 << 64 * (i + 1) // n_blocks) - (1 << 64 * i // n_blocks)
        for i in range(n_blocks)
    ]
    return [
        int.from_bytes(sum(key_blocks).to_bytes(8), signed=True)
        for key_blocks in combinations(blocks, n_key_blocks)
    ]


def _verify_candidate_pairs(table: pa.Table, max_distance: int) -> pa.Table:
    """Return a spanning forest of each cell's near-duplicate pairs. Two-tile cells compare only across tiles."""
    table = table.sort_by([("cell", "ascending"), ("side", "ascending")])
    fingerprints = table["fingerprint"].to_numpy()
    side = table["side"].to_numpy()
    starts, lengths = find_runs(table["cell"].to_numpy())
    cell_end = np.repeat(starts + lengths, lengths)
    upper_tile_start = cell_end - np.repeat(np.add.reduceat(side > 0, starts), lengths)
    left = np.flatnonzero(side <= 0)
    right = np.where(side[left] < 0, upper_tile_start[left], left + 1)
    ends = cell_end[left]
    left = fingerprints[left]
    edges = [np.empty((2, 0), np.int64)]
    n_new_edges = 0
    while (in_bounds := right < ends).any():
        left = left[in_bounds]
        right = right[in_bounds]
        ends = ends[in_bounds]
        is_match = (
            np.bitwise_count((left ^ fingerprints[right]).view(np.uint64))
            <= max_distance
        )
        edges.append(np.stack([left[is_match], fingerprints[right[is_match]]]))
        n_new_edges += edges[-1].shape[1]
        if n_new_edges > EDGES_PER_TASK:
            edges = [np.stack(contract_to_stars(*np.hstack(edges)))]
            n_new_edges = 0
        right += 1
    return pa.table(list(contract_to_stars(*np.hstack(edges))), ["node", "root"])


def find_near_duplicate_edges(
    distinct_df: DataFrame, max_distance: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges over a materialized ``fingerprint`` column with the same connectivity as all near-duplicate pairs."""
    n_fingerprints = distinct_df.count()
    masks = block_masks(n_fingerprints, max_distance)
    bucketed = distinct_df.select(
        "fingerprint", F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    ).selectExpr("fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket")
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("n_tiles")
    )
    skewed_buckets = materialize(tile_counts.filter("n_tiles > 1"))
    n_skewed, extra_tiles = skewed_buckets.selectExpr(
        "count(*)", "coalesce(sum(n_tiles * (n_tiles - 1)), 0)"
    ).first()
    n_groups = required_group_count(
        n_fingerprints * len(masks) + extra_tiles * tile_rows, ROWS_PER_GROUP
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1)).cast("int")
    return (
        bucketed.join(
            broadcast_if_small(skewed_buckets, n_skewed * BYTES_PER_ENTRY),
            "bucket",
            "left",
        )
        .withColumn("tile", hash_group(n_tiles, "fingerprint"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .selectExpr(
            "fingerprint",
            "xxhash64(bucket, least(tile, other), greatest(tile, other)) AS cell",
            "tinyint(sign(tile - other)) AS side",
        )
        .withColumn("group", hash_group(n_groups, "cell"))
        .groupBy("group")
        .applyInArrow(
            lambda table: _verify_candidate_pairs(table, max_distance), EDGE_SCHEMA
        )
    )


def _fingerprint_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``document`` key and ``fingerprint``, and each fingerprint's ``first`` key, count and ``root``."""
    if shingle_words < 1 or not 0 <= max_distance < 32:
        raise ValueError(
            "A shingle needs a word, and the distance must be 0 to 31 bits"
        )
    texts = repartition_if_small(limit_arrow_batch_size(docs).select("doc_id", "text"))
    doc_fingerprints = materialize(
        texts.select(
            document_key().alias("document"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    distinct_df = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct_df.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    return doc_fingerprints, materialize(components)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``fingerprint``, ``component_id`` (the smallest ID in its component) and ``component_size``.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits. Null and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows and rows with a null ID each produce an output
    row; ``component_id`` is null only if every ID in the group is null. Other columns are ignored, and empty input
    produces empty output.
    """
    doc_fingerprints, components = _fingerprint_groups(
        docs, shingle_words, max_distance
    )
    groups = components.groupBy("root").agg(
        F.min("first.doc_id").alias("component_id"), F.sum("n").alias("component_size")
    )
    labelled_fingerprints = Lookup.measure(groups, ["root"], "component_size").join(
        components.select("fingerprint", "root", "n")
    )
    labelled_docs = Lookup.measure(
        labelled_fingerprints.drop("root"), ["fingerprint"], "n"
    ).join(doc_fingerprints)
    return labelled_docs.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ID in each of the :func:`near_duplicate_groups`, preserving all columns.

    Rows with the same ID and text are deduplicated. A null-ID row is kept only if every ID in its group is null.
    """
    doc_fingerprints, components = _fingerprint_groups(
        docs, shingle_words, max_distance
    )
    key_col = unique_column_name(docs, "document")
    keep_col = unique_column_name(docs, "stays")
    representatives = (
        components.groupBy("root")
        .agg(F.min("first").alias("document"))
        .selectExpr("document", "true AS leads")
    )
    duplicates = materialize(
        doc_fingerprints.groupBy("document")
        .count()
        .join(representatives, "document", "left")
        .filter("leads IS NULL OR count > 1")
    )
    keep_flags = materialize_join_side(
        duplicates.selectExpr("document", "leads IS NOT NULL").toDF(key_col, keep_col)
    )
    flagged_docs = docs.withColumn(key_col, document_key()).join(
        keep_flags, key_col, "left"
    )
    deduplicated = flagged_docs.filter(F.col(keep_col).isNull())
    if not duplicates.filter("leads").isEmpty():
        deduplicated = deduplicated.union(
            flagged_docs.filter(F.col(keep_col)).dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col, keep_col)
