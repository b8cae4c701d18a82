import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from classmill.llm import queries
from classmill.llm.components import EDGE_SCHEMA, connected_components
from classmill.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from classmill.operators import partitioning
from classmill.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

ORIGINAL = generate_text(0, 400)
ROWS = [
    *((i, f"{ORIGINAL} {generate_text(i, i % 9)}") for i in range(10, 60)),
    *((i, generate_text(i, i - 59)) for i in range(60, 80)),
    (5, ORIGINAL.upper().replace(" ", "\x0b\r ")),
    (6, "É a"),
    (7, "é a"),
    *make_edge_case_rows(),
]


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(fingerprints):
    """Return each fingerprint's connected component as a set of indices, linking pairs within Hamming distance 4."""
    components = [{i} for i in range(len(fingerprints))]
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if ((left ^ right) % 2**64).bit_count() <= 4 and components[
                i
            ] is not components[j]:
                merged = components[i] | components[j]
                for member in merged:
                    components[member] = merged
    return components


def reference_near_duplicates(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return [
        (
            doc_id,
            fingerprint,
            min({rows[i][0] for i in group} - {None}, default=None),
            len(group),
        )
        for (doc_id, _), fingerprint, group in zip(
            rows,
            fingerprints,
            reference_connected_components(fingerprints),
            strict=True,
        )
    ]


@given(st.integers(0, 10**13), st.sets(st.integers(0, 63), max_size=4))
def test_similar_fingerprints_share_block_at_any_corpus_size(
    n_fingerprints, differing_bits
):
    assert any(
        not mask & sum(1 << bit for bit in differing_bits)
        for mask in block_masks(n_fingerprints, 4)
    )


def test_tiled_buckets_and_small_tasks_preserve_connected_components(spark):
    rng, fingerprints = random.Random(1), set()
    for _ in range(3):
        current = center = rng.getrandbits(64)
        for _ in range(150):
            current ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([4] * 20 + [5]))
            )
            fingerprints |= {current, center ^ rng.getrandbits(22)}
    fingerprints = [fp - 2**63 for fp in fingerprints]
    edges_df = find_near_duplicate_edges(
        create_local_df(spark, [[fp] for fp in fingerprints], "fingerprint long"),
        tile_rows=32,
    )
    roots = dict(connected_components(edges_df, links_per_task=150).collect())
    expected = {
        fp: min(fingerprints[i] for i in group)
        for fp, group in zip(
            fingerprints, reference_connected_components(fingerprints), strict=True
        )
    }
    assert roots == {fp: root for fp, root in expected.items() if fp != root}


def test_hub_with_largest_id_connects_all_neighbors(spark):
    edges_df = create_local_df(
        spark, [(1000, i) for i in range(300)] + [(2001, 2000)] * 2, EDGE_SCHEMA
    )
    assert dict(connected_components(edges_df, 100).collect()) == {
        2001: 2000,
        1000: 0,
    } | dict.fromkeys(range(1, 300), 0)


@pytest.mark.parametrize("broadcast_bytes", [partitioning.BROADCAST_BYTES, 0])
def test_groups_match_brute_force_with_broadcast_and_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    actual = near_duplicate_groups(documents(spark, ROWS)).collect()
    assert sort_rows(
        (i, fp % 2**64, root, n) for i, fp, root, n in actual
    ) == sort_rows(reference_near_duplicates(ROWS))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_near_duplicates(docs_df)
    groups = {
        frozenset(group)
        for group in reference_connected_components(
            [reference_fingerprint(text) for _, text in ROWS]
        )
    }
    expected = (
        min((ROWS[i] for i in group), key=lambda row: (row[0] is None, row[0]))
        for group in groups
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == sort_rows(expected)
    assert deduplicated_df.columns == docs_df.columns and preserves_other_columns(
        deduplicated_df
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, folder, table):
    expected = reference_near_duplicates(
        list(table("documents")[["doc_id", "text"]].itertuples(index=False))
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, folder)) == sort_rows(
        (i, f"{fp:016x}", root, n) for i, fp, root, n in expected
    )
