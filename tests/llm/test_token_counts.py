import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from classmill.llm import queries
from classmill.llm.token_counts import UnigramVocabulary, ViterbiCounter, count_tokens
from tests.llm.support import (
    documents,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    collect_sorted_rows,
)


def unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256 * byte_fallback)]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def vocabulary():
    return UnigramVocabulary.from_sentencepiece(
        Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )


@pytest.fixture(scope="module")
def tokenized_length(vocabulary):
    model = unigram_model(vocabulary.scores, True)
    normalizer = SentencePieceProcessor(model_proto=vocabulary.normalizer)
    return lambda text: len(
        model.tokenize(normalizer.normalize(text or "").replace("▁", " "))
    )


@given(
    st.dictionaries(
        st.text("abé ", min_size=1, max_size=4),
        st.sampled_from([-1.0, -2.0, -3.0, -4.0]),
        min_size=1,
    ),
    st.lists(st.text("aabbé z🙂", max_size=30), max_size=4),
    st.booleans(),
)
@settings(deadline=None, max_examples=500)
def test_counts_match_unigram_tokenizer_with_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    counter = ViterbiCounter(UnigramVocabulary(scores, byte_fallback))
    model = unigram_model(scores, byte_fallback)
    assert list(counter.count(pa.array(texts, pa.binary()))) == [
        len(model.tokenize(text)) for text in texts
    ]


def test_breaks_score_ties_by_longest_last_piece():
    char_scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0}
    assert (
        ViterbiCounter(
            UnigramVocabulary(char_scores | {"abc": -3.0, "cd": -2.0})
        ).count_segment("abcd")
        == 3
    )
    assert (
        ViterbiCounter(
            UnigramVocabulary(char_scores | {"abc": -3.0, "cd": -2.5})
        ).count_segment("abcd")
        == 2
    )


def test_counts_match_sentencepiece_with_float32_safe_scores(
    vocabulary, table, tmp_path
):
    # The model file scores whitespace at -1e9, too extreme for float32 sums. The appended bytes set the model type to unigram.
    patched_proto = (
        vocabulary.normalizer.replace(
            struct.pack("<f", -1e9), struct.pack("<f", -32_000)
        )
        + b"\x12\x02\x18\x01"
    )
    (tmp_path / "unigram.model").write_bytes(patched_proto)
    counter = ViterbiCounter(
        UnigramVocabulary.from_sentencepiece(tmp_path / "unigram.model")
    )
    texts = list(table("documents").text)
    encoder = SentencePieceProcessor(model_proto=patched_proto)
    assert list(counter.count(pa.array(texts, pa.binary()))) == [
        len(encoder.encode(text)) for text in texts
    ]


def test_handles_edge_case_rows_and_empty_table(spark, vocabulary, tokenized_length):
    rows = [
        (1, "<s>  two   spaces▁and a mark</s>"),
        (2, "a" * 50_000),
        *make_edge_case_rows(),
    ]
    counts_df = count_tokens(documents(spark, rows), vocabulary)
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == sort_rows(
        (i, tokenized_length(text)) for i, text in rows
    )
    assert (
        preserves_other_columns(counts_df)
        and count_tokens(documents(spark, []), vocabulary).collect() == []
    )


def test_query_matches_unigram_tokenizer(result, table, tokenized_length):
    texts = table("documents").sort_values("doc_id").text
    assert list(result(queries.unigram_token_counts, "doc_id").n_tokens) == list(
        map(tokenized_length, texts)
    )
