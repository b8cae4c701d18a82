import pytest

from classmill.llm import rows
from classmill.llm.rows import bloom_prefilter, with_labels
from classmill.operators import partitioning
from tests.llm.support import collect_sorted_rows


def test_bloom_prefilter_at_capacity_keeps_all_matches_with_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "SIEVE_BITS", 8)
    candidate_ids = {
        row.id
        for row in bloom_prefilter(
            spark.range(100_000), spark.range(1200), "xxhash64(id)", "id = 5000"
        ).collect()
    }
    assert candidate_ids >= {*range(1200), 5000} and len(candidate_ids) < 3000


@pytest.mark.parametrize("broadcast_bytes", [partitioning.BROADCAST_BYTES, 0])
def test_joins_labels_to_documents_with_broadcast_and_shuffle(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(partitioning, "BROADCAST_BYTES", broadcast_bytes)
    docs_df = spark.range(100).selectExpr("nullif(id, 0) AS doc_id", "'mine' AS word")
    labels_df = spark.range(0, 200, 40).selectExpr(
        "int(nullif(id, 0)) AS doc_id", "1 AS toxic"
    )
    assert collect_sorted_rows(with_labels(docs_df, labels_df)) == [
        (40, "mine", 1),
        (80, "mine", 1),
    ]
