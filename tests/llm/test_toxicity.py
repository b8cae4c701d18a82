import math
import random
import zlib

import numpy as np
import pytest

from classmill.llm import queries, toxicity
from classmill.llm.ftrl import Ftrl
from classmill.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, toxic int"


def example(number: int) -> tuple:
    """Return a synthetic labelled row: toxic if 'zork' shortly precedes 'blat', non-toxic if the order is reversed."""
    is_toxic = number % 4 == 0
    filler = generate_text(-number - 100, number % 3)
    phrase = f"Zork {filler} blat!" if is_toxic else f"blat {filler} zork."
    return (
        number,
        f"{generate_text(number, 20)} {phrase} {generate_text(number + 9000, 20)}",
        int(is_toxic),
    )


def test_ftrl_update_matches_published_algorithm():
    learner = Ftrl(alpha=0.5, beta=1.0, l1=0.7, l2=0.1)
    rng = random.Random(3)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def compute_weight(i):
        l1 = 0.7 if i else 0
        return (
            0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((1 + math.sqrt(n[i])) / 0.5 + 0.1)
        )

    for _ in range(100):
        x = {0: 1.0} | {i: rng.random() / i**3 for i in rng.sample(range(1, 6), 2)}
        learner.learn(*state, np.array(list(x)), np.array(list(x.values())), 1 in x)
        error = 1 / (
            1 + math.exp(-sum(compute_weight(i) * value for i, value in x.items()))
        ) - (1 in x)
        for i, value in x.items():
            z[i] += error * value - (
                math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * value) ** 2
    assert (
        list(learner.weights(*state))
        == pytest.approx([compute_weight(i) for i in range(6)])
        and compute_weight(5) == 0
    )


@pytest.mark.parametrize("per_shard", [toxicity.EXAMPLES_PER_SHARD, 100])
def test_learns_word_order_with_sparse_weights(spark, monkeypatch, per_shard):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_SHARD", per_shard)
    invalid_rows = [(1, None, 1), (2, "zork blat", None), (3, "zork blat", 7)]
    train_rows = [*map(example, range(400)), *[example(0)] * 200, *invalid_rows]
    model = fit_toxicity(documents(spark, train_rows, LABELLED_SCHEMA), max_features=50)
    assert 2 <= len(model.weights) < 20
    held_out_rows = [example(number) for number in range(500, 600)]
    docs_df = documents(
        spark, [row[:2] for row in held_out_rows] + make_edge_case_rows()
    )
    filtered_df = drop_toxic(docs_df, model)
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == sort_rows(
        [row[:2] for row in held_out_rows if not row[2]] + make_edge_case_rows()
    )
    assert filtered_df.columns == docs_df.columns and preserves_other_columns(
        filtered_df
    )
    toxic_suffix_rows = [(1, generate_text(1, 50_000) + " zork blat zork x blat" * 300)]
    assert (
        drop_toxic(documents(spark, toxic_suffix_rows), model).isEmpty()
        and drop_toxic(documents(spark, []), model).isEmpty()
    )


@pytest.mark.parametrize(
    "examples", [[], [(1, "fine", 0)], [(1, "", 1), (2, "fine", 0), (3, "good", 0)]]
)
def test_insufficient_training_data_yields_constant_low_score(spark, examples):
    model = fit_toxicity(documents(spark, examples, LABELLED_SCHEMA))
    [(score,)] = set(
        collect_sorted_rows(
            score_toxicity(documents(spark, make_edge_case_rows()), model), "toxicity"
        )
    )
    assert 0 < score < 0.5


def test_query_ranks_held_out_documents_without_label_leakage(
    spark, result, table, tmp_path
):
    scores_pdf = result(queries.toxicity_scores, "doc_id")
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(i).encode()) % 5 == 0 for i in sorted(table("documents").doc_id)
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.5)).all()
    eval_pdf = scores_pdf[scores_pdf.held_out].merge(table("labels"), on="doc_id")
    toxic_scores, clean_scores = (
        eval_pdf.score[eval_pdf.toxic == label].to_numpy() for label in (1, 0)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() > 0.85 and (
        eval_pdf.predicted == eval_pdf.toxic
    ).mean() > 0.9

    labels_pdf = table("labels").copy()
    labels_pdf.loc[labels_pdf.doc_id.isin(eval_pdf.doc_id), "toxic"] ^= 1
    labels_pdf.to_parquet(tmp_path / "labels.parquet")
    table("documents").to_parquet(tmp_path / "documents.parquet")
    rescored_pdf = (
        queries.toxicity_scores(spark, str(tmp_path)).toPandas().sort_values("doc_id")
    )
    assert list(rescored_pdf.score) == pytest.approx(list(scores_pdf.score))


def test_larger_training_set_achieves_high_held_out_recall(spark, folder):
    larger_data_dir = folder.removesuffix("sf0.01") + "sf0.1"
    held_out_df = queries.toxicity_scores(spark, larger_data_dir).where("held_out")
    eval_df = held_out_df.join(
        spark.read.parquet(f"{larger_data_dir}/labels.parquet"), "doc_id"
    )
    positive_rate_by_label = dict(eval_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.005
