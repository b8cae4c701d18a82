from collections import Counter

import numpy as np
import pytest

from classmill.llm import queries
from classmill.llm.mixing import (
    fit_domain_classifier,
    fit_mixture,
    resample_documents,
    mixing_rates,
)
from tests.llm.support import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, topic string"
# Synthetic domains that share a word, and short documents that mix them, to produce soft domain assignments.
EXAMPLES = [
    (1, "code code both", "code"),
    (2, "news news both", "news"),
    (3, "law law both", "law"),
    (4, "x", None),
]
ROWS = [
    (
        i,
        "code " * (i % 2)
        + "news " * (i % 5)
        + "law " * (i % 7 == 0)
        + "both " * (i % 3),
    )
    for i in range(900)
]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit_domain_classifier(documents(spark, EXAMPLES, LABELLED_SCHEMA), "topic")


def domain_tokens(rates, multipliers):
    return (rates.n_tokens * multipliers).to_numpy() @ np.stack(rates.posteriors)


def test_expected_tokens_match_targets_with_soft_assignments(spark, classifier):
    docs = documents(spark, ROWS)
    mixture = fit_mixture(
        docs,
        classifier,
        {"code": 3, "law": 1, "news": 6, "unknown": 5},
        total_tokens=3000,
    )
    rates = (
        mixing_rates(docs, mixture)
        .select("n_tokens", "posteriors", "rate", "n_copies")
        .toPandas()
    )
    assert (
        np.stack(rates.posteriors).max(axis=1).mean() < 0.9
        and len(mixture.residuals) > 2
    )
    assert (
        rates.rate.between(0, 4).all() and (abs(rates.n_copies - rates.rate) < 1).all()
    )
    assert domain_tokens(rates, rates.rate) == pytest.approx(
        [900, 300, 1800], rel=0.002
    )
    assert domain_tokens(rates, rates.rate) == pytest.approx(mixture.expected)
    assert domain_tokens(rates, rates.n_copies) == pytest.approx(
        [900, 300, 1800], rel=0.1
    )


def test_clips_rates_for_infeasible_targets_and_preserves_unlisted_domain_share(
    spark, classifier
):
    rows = [
        (i, f"{word} " * 400)
        for i, word in enumerate(["code"] + ["news"] * 8 + ["law"])
    ]
    mixture = fit_mixture(
        documents(spark, rows), classifier, {"code": 1, "news": 0}, max_rate=3
    )
    assert mixture.targets == pytest.approx([3600, 400, 0])
    assert mixture.expected == pytest.approx([1200, 400, 0], abs=1e-6)
    assert collect_sorted_rows(
        resample_documents(documents(spark, rows), mixture), "doc_id"
    ) == [(0,), (0,), (0,), (9,)]


def test_resampled_edge_case_rows_match_n_copies_regardless_of_partitioning(
    spark, classifier
):
    docs = documents(spark, ROWS[:50] + make_edge_case_rows())
    mixture = fit_mixture(docs, classifier, {}, total_tokens=60_000)
    expected = Counter()
    for doc_id, text, n_copies in collect_sorted_rows(
        mixing_rates(docs, mixture), "doc_id", "text", "n_copies"
    ):
        expected[doc_id, text] += n_copies
    mixed_df = resample_documents(docs.repartition(5), mixture)
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "text")) == expected and set(
        expected
    ) == {*ROWS[:50], *make_edge_case_rows()}
    assert mixed_df.columns == docs.columns and preserves_other_columns(mixed_df)


def test_resampling_is_noop_without_documents_tokens_or_domains(spark, classifier):
    empty_classifier = fit_domain_classifier(
        documents(spark, [], LABELLED_SCHEMA), "topic"
    )
    for rows, model in [
        ([], classifier),
        ([(1, None), (2, "")], classifier),
        (make_edge_case_rows(), empty_classifier),
    ]:
        docs = documents(spark, rows)
        assert collect_sorted_rows(
            resample_documents(docs, fit_mixture(docs, model, {"code": 1})),
            "doc_id",
            "text",
        ) == sort_rows(rows)


def test_query_rebalances_true_languages_to_target_weights(result, table):
    rates = result(queries.language_mixing_rates, "doc_id").merge(
        table("documents"), on="doc_id", how="outer"
    )
    token_shares = (rates.n_tokens * rates.rate).groupby(
        rates.lang
    ).sum() / rates.n_tokens.sum()
    assert dict(token_shares) == pytest.approx(queries.LANGUAGE_WEIGHTS, abs=0.01)
    assert (rates.domain == rates.lang).mean() > 0.97
