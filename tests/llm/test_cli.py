"""End-to-end CLI tests with Parquet input and output. All texts and chat turns are synthetic test data."""

import json
import os
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from classmill.llm.cli import main
from classmill.llm.queries import TOKENIZER_FILE
from tests.llm.support import generate_text

ALPHABETS = {"early": "abcdefgh", "late": "stuvwxyz"}


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"table-{next(counter)}")


@pytest.fixture
def stored(new_path):
    """Provide a function that writes columns to Parquet and returns the path. Texts get sequential ids from 0."""

    def write_table(**columns) -> str:
        path = new_path()
        ids = {"doc_id": range(len(columns["text"]))} if "text" in columns else {}
        pq.write_table(pa.table(ids | columns), path)
        return path

    return write_table


@pytest.fixture
def run(spark, new_path, capsys):
    """Provide a function that runs a command and returns its output directory and printed metrics."""

    def run_command(*args: str, options: str = ""):
        output = new_path()
        main([*args, output, *options.split()])
        return output, json.loads(capsys.readouterr().out)

    return run_command


def read_column(path: str, column: str, sort_col: str = "doc_id") -> list:
    return pq.read_table(path).sort_by(sort_col)[column].to_pylist()


def test_saved_toxicity_model_filters_unseen_documents(run, stored):
    texts = [generate_text(i, 20) + " zork blat" * (i % 2) for i in range(110)]
    model_path, metrics = run(
        "train-toxicity", stored(text=texts[:100], toxic=[0, 1] * 50)
    )
    filtered_path, _ = run("drop-toxic", model_path, stored(text=texts[100:]))
    assert (
        metrics["n_weights"] > 0 and read_column(filtered_path, "text") == texts[100::2]
    )


def test_saved_language_model_preserves_ngram_length(run, stored):
    # The two words have identical character unigrams and bigrams.
    docs_path = stored(text=["abaca", "acaba", "42"], lang=["first", "second", None])
    for max_ngram, expected in {
        2: ["first", "first", "und"],
        3: ["first", "second", "und"],
    }.items():
        model_path, _ = run(
            "train-languages", docs_path, options=f"--longest-gram {max_ngram}"
        )
        tagged_path, metrics = run("tag-languages", model_path, docs_path)
        assert read_column(tagged_path, "lang_pred") == expected and metrics == {
            "n_rows": 3,
            "n_undetermined": 1,
        }


def test_commands_can_be_chained(run, stored):
    benchmark_text = generate_text(0, 10)
    texts = [generate_text(i, 40) for i in range(1, 5)]
    deduped_path, _ = run(
        "drop-near-duplicates",
        stored(text=[*texts, texts[0].upper(), f"{benchmark_text} rest"]),
    )
    clean_path, _ = run(
        "decontaminate",
        stored(item_id=[1], text=[benchmark_text]),
        deduped_path,
        options="--cut-spans",
    )
    tokens_path, metrics = run(
        "tokens", f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}", clean_path
    )
    shards_path, report = run("shard", tokens_path, options="--shards 2")
    assert read_column(shards_path, "text") == [*texts, "rest"] and [
        entry["shard"] for entry in report
    ] == [0, 1]
    assert sum(read_column(shards_path, "n_tokens")) == metrics["n_tokens"] > 160


def test_cut_repeats_preserves_multibyte_characters(run, stored):
    # The characters before the passage share their last UTF-8 byte, and those after it share their first three.
    docs_path = stored(
        text=[
            "é a shared passage 🙂",
            "ũ a shared passage 🙃",
            "é a shared passage 🙂",
            None,
        ]
    )
    deduped_path, metrics = run("cut-repeats", docs_path, options="--window 12")
    assert (
        read_column(deduped_path, "text") == ["é a shared passage 🙂", "ũ🙃", "", ""]
        and metrics["n_shortened"] == 2
    )
    assert read_column(deduped_path, "spans")[1] == [{"start": 2, "end": 20}]


def test_mix_reports_token_totals_and_rejects_unknown_domain(run, stored, capsys):
    sources = [*ALPHABETS] * 10
    docs_path = stored(
        text=[generate_text(0, 100, ALPHABETS[source]) for source in sources],
        source=sources,
    )
    mixed_path, metrics = run(
        "mix",
        docs_path,
        docs_path,
        options="--weights early=3 late=1 --total-tokens 4000",
    )
    assert metrics["tokens"]["early"] == {"target": 3000, "expected": 3000}
    assert sorted(read_column(mixed_path, "source")) == ["early"] * 30 + ["late"] * 10
    with pytest.raises(SystemExit):
        run("mix", docs_path, docs_path, options="--weights erly=1")
    assert "No example has the source erly" in capsys.readouterr().err


def test_format_chats_and_neighbors_commands(run, stored):
    turns_path = stored(
        conv_id=[1, 1, 2],
        turn=[0, 1, 0],
        role=["user", "assistant", "assistant"],
        text=["hi", "yes", "no"],
    )
    formatted_path, metrics = run("format-chats", turns_path)
    assert read_column(formatted_path, "text", "conv_id") == [
        "<s>[INST]hi[/INST][ANSWER]yes</s>",
        "<s>[ANSWER]no</s>",
    ]
    assert metrics["n_out_of_order"] == 1
    vectors_path = stored(vec_id=[1, 2, 3], embedding=[[1.0], [2.0], [4.0]])
    neighbors_path, _ = run("neighbors", vectors_path, vectors_path, options="--k 1")
    assert read_column(neighbors_path, "vec_id", "query_id") == [2, 1, 2]


def test_rejects_non_empty_output_directory_without_modifying_it(
    spark, stored, tmp_path, capsys
):
    docs_path = stored(text=["some text"])
    with pytest.raises(SystemExit):
        main(["cut-repeats", docs_path, str(tmp_path)])
    assert "is not empty" in capsys.readouterr().err and read_column(
        docs_path, "text"
    ) == ["some text"]
