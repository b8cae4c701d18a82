from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm import queries
from classmill.llm.anchors import find_anchor_spans
from classmill.llm.buffers import lengths_to_offsets, concat_ranges
from classmill.llm.repeats import remove_repeats
from classmill.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    documents,
    get_final_plan,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

repetitive_bytes = st.lists(
    st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 20]), max_size=40
).map(b"".join)


def reference_repeat_removal(rows, window):
    seen, results = set(), []
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(
        encoded, key=lambda row: (row[0] is None, row[0], row[1])
    ):
        repeat_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                repeat_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        removed = [
            list(run)
            for is_repeat, run in groupby(range(len(data)), repeat_mask.__getitem__)
            if is_repeat
        ]
        retained = bytes(
            byte
            for byte, is_repeat in zip(data, repeat_mask, strict=True)
            if not is_repeat
        )
        results.append(
            (doc_id, len(data), [(run[0], run[-1] + 1) for run in removed], retained)
        )
    return sort_rows(results)


def run_repeat_removal(spark, rows, window, **options):
    result_rows = remove_repeats(documents(spark, rows), window, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result_rows
    )


@given(repetitive_bytes, st.sampled_from([1, 9, 30, 1000]))
@settings(deadline=None)
def test_suffix_array_is_sorted_up_to_depth(data, depth):
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8), depth).tolist()
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )


@given(st.lists(repetitive_bytes, max_size=5), st.sampled_from([1, 2, 7, 24, 100]))
@settings(deadline=None)
def test_each_window_is_assigned_once_and_equal_windows_share_bucket(texts, window):
    data = b"".join(texts)
    offsets = lengths_to_offsets([len(text) for text in texts])
    spans = find_anchor_spans(np.frombuffer(data, np.uint8), offsets, window)
    starts = concat_ranges(spans.start, spans.n_windows).tolist()
    assert starts == [
        s
        for low, high in zip(offsets, offsets[1:], strict=False)
        for s in range(low, high - window + 1)
    ]
    bucket_by_window = {}
    for start, bucket in zip(
        starts, np.repeat(spans.bucket, spans.n_windows), strict=True
    ):
        assert (
            bucket_by_window.setdefault(data[start : start + window], bucket) == bucket
        )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(100, 4 << 20), (100, 3000), (5, 20_000)]
)
def test_repeat_removal_matches_brute_force_with_skewed_buckets(
    spark, window, block_bytes
):
    passage = generate_text(0, 60)
    rows = [
        (
            i,
            f"{generate_text(i, 25)} {passage[i % 7 : 150 + 3 * i]} {generate_text(100 + i, 25)}",
        )
        for i in range(1, 50)
    ]
    rows += [(i, passage) for i in range(50, 150)]
    rows += [
        (-5, "é" * 49),
        (-4, "é" * 51),
        (200, "x" * 100),
        (201, "y" * 101),
        (202, "la " * 30_000),
    ]
    rows += [
        (300, generate_text(7, 40)[:99]),
        (301, generate_text(7, 40)[99:]),
        (302, generate_text(7, 40)),
        (303, generate_text(8, 30) * 3),
    ]
    rows += make_edge_case_rows()
    assert run_repeat_removal(
        spark, rows, window, block_bytes=block_bytes
    ) == reference_repeat_removal(rows, window)


def test_handles_empty_table_and_null_or_empty_text(spark):
    assert run_repeat_removal(spark, [], 100) == []
    assert run_repeat_removal(spark, [(1, None), (2, "")], 100) == [
        (1, 0, [], b""),
        (2, 0, [], b""),
    ]


def test_query_matches_brute_force_and_shuffles_text_once(spark, folder, table):
    result_df = queries.repeated_passages(spark, folder)
    plan = get_final_plan(result_df)
    assert (
        plan.count("FileScan"),
        plan.count("- Exchange "),
        plan.count("ReusedExchange"),
    ) == (1, 5, 2)
    expected = reference_repeat_removal(
        table("documents")[["doc_id", "text"]].itertuples(index=False), 100
    )
    digests = (
        (i, n, n - len(retained), len(spans), sha256(retained).hexdigest())
        for i, n, spans, retained in expected
    )
    assert sort_rows(map(tuple, result_df.collect())) == sort_rows(digests)
