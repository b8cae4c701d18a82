import pytest

import corpus_pipeline
from classmill.llm import queries
from tests.llm.support import documents, preserves_other_columns, make_edge_case_rows


def test_output_shards_reflect_all_stages(result):
    shards = result(corpus_pipeline.run, "shard", "slot")
    output_ids = set(shards.doc_id)
    scores = result(queries.toxicity_scores, "doc_id")
    overlap = result(queries.benchmark_overlap, "doc_id")
    for rejected_ids in (
        scores.doc_id[scores.predicted == 1],
        overlap.doc_id[overlap.contaminated],
    ):
        assert len(rejected_ids) and output_ids.isdisjoint(rejected_ids)
    assert shards.text.nunique() == len(output_ids) > len(scores) / 2
    n_words = shards.text.str.split().str.len()
    assert dict(n_words.groupby(shards.lang).sum() / n_words.sum()) == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.04
    )
    assert list(shards.slot) == list(shards.groupby("shard").cumcount()) and set(
        shards.shard
    ) == set(range(8))


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []])
def test_all_stages_handle_edge_cases_and_empty_input(spark, folder, rows):
    docs = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        output_df = stage(spark, docs, folder)
        assert output_df.columns == docs.columns + (
            ["size", "shard", "slot"] if name == "sharding" else []
        )
        assert preserves_other_columns(output_df) if rows else output_df.isEmpty()
