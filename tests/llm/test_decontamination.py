import re

import pytest

from classmill.llm import queries
from classmill.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from classmill.llm.queries_sql import BENCHMARK_OVERLAP_SQL
from classmill.operators import partitioning
from classmill.sources.tables import create_local_df
from tests.llm.support import (
    documents,
    get_final_plan,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

# A synthetic benchmark, and documents that overlap with it in several ways.
BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 14)
BENCHMARK = [(2, QUESTION), (2, QUESTION), (10, f"also {QUESTION}"), (3, "Élan Vital")]
BENCHMARK += [(4, "?"), (5, None), (None, "zz")]
ROWS = [
    (1, QUESTION.upper().replace(" ", ",\n")),
    (2, f"{generate_text(2, 251)} {QUESTION} {generate_text(3, 300)} {QUESTION}"),
    (3, " ".join(QUESTION.split()[:9])),
    (4, "élan vital"),
    (5, "(an Élan_VITAL!) stays"),
    (5, "(an Élan_VITAL!) stays"),
    (None, "zz top"),
    *make_edge_case_rows(),
]


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(doc_id, text):
    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in BENCHMARK:
        n = min(len(tokenize(item_text)), 10)
        ngrams = {
            tokenize(item_text)[i : i + n]
            for i in range(len(tokenize(item_text)) - n + 1)
        } - {()}
        for start in (i for i in range(len(tokens)) if tokens[i : i + n] in ngrams):
            hit_positions.update(range(start, start + n))
            item_ids.add(item_id)
    return doc_id, len(tokens), sorted(hit_positions), sorted(item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [partitioning.BROADCAST_BYTES, 0])
def test_broadcast_and_shuffle_joins_match_reference(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    docs = documents(spark, ROWS)
    benchmark = create_local_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    actual = collect_sorted_rows(
        find_contamination(docs, benchmark), "doc_id", "n_words", "hit_words", "items"
    )
    assert actual == sort_rows(reference_contamination(*row) for row in set(ROWS))
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        row for row in ROWS if not reference_contamination(*row)[2]
    )
    assert clean_df.columns == docs.columns and preserves_other_columns(clean_df)


def test_cut_spans_removes_only_contaminated_words(spark):
    clean_df = cut_contaminated_spans(
        documents(spark, ROWS), create_local_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    )
    changed_rows = [
        (1, ""),
        (2, f"{generate_text(2, 251)} {generate_text(3, 300)} "),
        (5, "(an stays"),
        (5, "(an stays"),
        (None, "top"),
    ]
    assert collect_sorted_rows(clean_df, "doc_id", "text") == sort_rows(
        [*changed_rows, *ROWS[2:4], *make_edge_case_rows()]
    )


def test_handles_empty_tables(spark):
    assert drop_contaminated(
        documents(spark, ROWS), create_local_df(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(ROWS)
    assert find_contamination(
        documents(spark, []), create_local_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_query_matches_reference_sql_and_uses_no_python_udfs(spark, folder, duck):
    result = queries.benchmark_overlap(spark, folder)
    plan = get_final_plan(result)
    assert "BroadcastHashJoin" in plan and not re.search("Python|Arrow|Pandas", plan)
    assert sort_rows(map(tuple, result.collect())) == sort_rows(
        duck.sql(BENCHMARK_OVERLAP_SQL).fetchall()
    )
