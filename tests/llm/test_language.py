import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from classmill.llm import queries
from classmill.llm.language import fit_language_model, identify_languages
from classmill.llm.naive_bayes import SMOOTHING
from tests.llm.support import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with different alphabets.
LETTERS = {"aa": "abcdefghijklmnop", "bb": "mnopqrstuvwxyzäö", "cc": "文字語言"}
EXAMPLES = [
    (i, generate_text(i, 30, alphabet), lang)
    for lang, alphabet in LETTERS.items()
    for i in range(10)
]


def count_ngrams(text):
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[i : i + n]
        for word in padded_words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    return Counter(ngram for ngram in ngrams if ngram != " ")


def test_log_likelihoods_match_reference_naive_bayes(spark):
    examples = [(1, "Ab, abc 12 ba", "x")] * 2 + [
        (2, "cÄb ccc", "y"),
        (3, None, "z"),
        (4, "a", None),
    ]
    model = fit_language_model(documents(spark, examples, LABELLED_SCHEMA))
    counts = [
        count_ngrams(" ".join(text for _, text, label in examples if label == lang))
        for lang in "xy"
    ]
    vocabulary = set().union(*counts)
    texts = ["ab cc", "", "Cäb-qq " * 30_000]
    log_likelihoods, n_features = model.evidence(pa.array(texts, pa.binary()))
    assert model.classes == ["x", "y"] and list(n_features) == [
        count_ngrams(text).total() for text in texts
    ]
    for text, actual in zip(texts, log_likelihoods, strict=True):
        known_ngrams = [
            (ngram, n) for ngram, n in count_ngrams(text).items() if ngram in vocabulary
        ]
        for lang_counts, log_likelihood in zip(counts, actual, strict=True):
            total = lang_counts.total() + SMOOTHING * len(vocabulary)
            assert log_likelihood == pytest.approx(
                sum(
                    n * math.log((lang_counts[ngram] + SMOOTHING) / total)
                    for ngram, n in known_ngrams
                )
            )


def test_prediction_uses_full_text_and_handles_edge_cases(spark):
    model = fit_language_model(documents(spark, EXAMPLES, LABELLED_SCHEMA))
    rows = [
        (1, f"{generate_text(1, 20_000)} {generate_text(2, 60_000, LETTERS['bb'])}"),
        (2, "12 34"),
        *make_edge_case_rows(),
    ]
    result = identify_languages(documents(spark, rows), model)
    predictions = {
        (row.doc_id, row.text): (row.lang_pred, row.lang_score)
        for row in result.collect()
    }
    assert [predictions[row][0] for row in rows] == [
        "bb",
        *["und"] * 5,
        "cc",
        *["aa"] * 5,
        "und",
    ]
    assert all(
        score == 0 if lang == "und" else 0.5 < score <= 1
        for lang, score in predictions.values()
    )
    assert result.count() == len(rows) and preserves_other_columns(result)
    assert identify_languages(documents(spark, []), model).collect() == []


def test_language_is_undetermined_without_training_examples(spark):
    result = identify_languages(
        documents(spark, [(1, "text")]),
        fit_language_model(documents(spark, [], LABELLED_SCHEMA)),
    )
    assert collect_sorted_rows(result, "lang_pred", "lang_score") == [("und", 0.0)]


def test_query_is_accurate_on_held_out_documents(result, table):
    predictions = result(queries.predicted_languages, "doc_id").merge(
        table("documents"), on="doc_id", how="outer"
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(i).encode()) % 3 == 1 for i in predictions.doc_id
    ]
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
