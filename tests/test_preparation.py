"""Tests for feature selection, cleaning, train/test splitting, label indexing and encoding."""

import math
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.ml.functions import vector_to_array

from classmill.functions.names import clean_name, deduplicate_names
from classmill.functions.sql import literal
from classmill.operators import encoding, medians, partitioning, profile, vocabulary
from classmill.operators.encoding import Encoder
from classmill.operators.examples import build_table_examples
from classmill.operators.labels import index_labels, numeric_labels
from classmill.operators.prepare import Roles, Task, prepare_table
from classmill.operators.split import Split, split_at_random, split_by_key
from classmill.sources.tables import create_local_df
from tests.brute_force import rank_by_frequency, lower_median, trains
from tests.support import get_executed_plan, collect_sorted_rows

TRAIN_ONLY_SPLIT = Split(ratio=1.0)


@pytest.fixture(scope="module")
def dirty(spark):
    rows = [
        (1, 10.5, Decimal("3.10"), "air", True, date(2024, 1, 1), None, [1], "yes"),
        (2, None, Decimal("4.00"), "", False, None, None, [2], "no"),
        (3, math.nan, None, None, True, date(2024, 1, 3), None, None, ""),
        (4, 1.0, Decimal("0.50"), "sea", None, date(2024, 1, 4), 7.0, [], None),
        (
            5,
            20.5,
            Decimal("8.00"),
            "Unknown",
            None,
            date(2024, 1, 5),
            math.inf,
            [5],
            "no",
        ),
    ]
    base_schema = "id int, ` unit price` double, `in/out.net` decimal(5, 2), `ship-mode` string, flag boolean"
    return create_local_df(
        spark,
        rows,
        f"{base_schema}, day date, blank float, tags array<int>, `the outcome` string",
    )


def test_prepare_table_cleans_names_and_imputes_missing_values(dirty):
    prepared = prepare_table(dirty.drop("tags"), Task(["id"], "the outcome"))
    assert prepared.roles == Roles(
        ("unit_price", "in_out.net", "blank"), ("ship_mode", "flag", "day")
    )
    assert prepared.target == "the_outcome"
    assert collect_sorted_rows(prepared.rows) == [
        (1, "yes", 10.5, 3.1, "air", "true", "2024-01-01", 0.0),
        (2, "no", 10.5, 4.0, "", "false", "Unknown", 0.0),
        (3, "", 10.5, 4.0, "Unknown", "true", "2024-01-03", 0.0),
        (5, "no", 20.5, 8.0, "Unknown", "Unknown", "2024-01-05", 0.0),
    ]


@pytest.mark.parametrize(
    "features", [[], ["nowhere"], ["flag", "flag"], ["the outcome"], ["tags"]]
)
def test_prepare_table_rejects_invalid_features(dirty, features):
    with pytest.raises(ValueError):
        prepare_table(dirty, Task(["id"], "the outcome", features))


def test_features_default_to_first_eight_eligible_columns():
    assert Task(["b"], "d").chosen_features(list("abcdefghijkl")) == list("acefghij")


@given(st.lists(st.text("aA_ -/2\t", max_size=4), max_size=12))
def test_deduplicate_names_returns_clean_unique_names(names):
    unique_names = deduplicate_names(names)
    assert len({name.lower() for name in unique_names}) == len(names)
    assert all(
        new.startswith(clean_name(old))
        for old, new in zip(names, unique_names, strict=True)
    )
    assert deduplicate_names(unique_names) == unique_names


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\n",
        "${spark.app.name}",
        "",
        "𠮷\n",
        -0.5,
        5e-324,
        math.inf,
        2**40,
        True,
        None,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_exact_medians_handle_edge_case_distributions(spark, monkeypatch):
    monkeypatch.setattr(medians, "BUCKETS_PER_PASS", 16)
    rng = np.random.default_rng(1)
    columns = {
        "bunched": 1e9 + rng.random(1000) * 1e-3,
        "both signs": rng.normal(size=1000),
        "mostly zero": rng.choice([-1.0, -0.0, 0.0, 2.0, np.nan], 1000),
        "few zeros": rng.choice([0.0, 1.0, 2.0, 3.0, np.nan, np.inf], 1000),
        "extreme": rng.choice([-1.7e308, -5e-324, 1e-323, 1.5e-323, 1.7e308], 1000),
        "empty": np.full(1000, np.nan),
    }
    actual = medians.exact_medians(
        spark.createDataFrame(pd.DataFrame(columns)), list(columns)
    )
    for name, values in columns.items():
        n_finite = np.isfinite(values).sum()
        assert actual[name] == medians.Median(
            n_finite, 1000 - n_finite, lower_median(values)
        )


def test_empty_table_returns_default_statistics(dirty):
    empty_df = dirty.where("id < 0")
    expected = {"blank": medians.Median(0, 0, 0.0)}
    assert (
        medians.exact_medians(empty_df, ["blank"])
        == medians.approximate_medians(empty_df, ["blank"])
        == expected
    )
    assert collect_sorted_rows(profile.category_domain(empty_df, ["flag"])) == [
        ("flag", 1, "Unknown")
    ]
    assert collect_sorted_rows(profile.category_cardinality(empty_df, ["flag"])) == [
        ("flag", 0, 0)
    ]


def test_medians_are_computed_per_group(spark, many_partitions):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {
            "g": rng.zipf(2, 500),
            "a": rng.normal(size=500),
            "b": rng.choice([1, 2, np.nan], 500),
        }
    )
    expected = [
        (int(g), len(group), [lower_median(group.a), lower_median(group.b)])
        for g, group in pdf.groupby("g")
    ]
    assert collect_sorted_rows(
        medians.group_medians(spark.createDataFrame(pdf), "g", ["a", "b"])
    ) == collect_sorted_rows(expected)


def test_split_assignment_depends_only_on_key(spark):
    keys = pd.DataFrame({"file": ["a", "é:b"] * 150, "line": range(-150, 150)})
    split_df = split_by_key(
        spark.createDataFrame(keys).repartition(5), ["file", "line"], Split(0.55, 7)
    )
    assert [
        row.side == "train" for row in split_df.orderBy("line").collect()
    ] == trains(keys, 0.55, 7).tolist()


def test_random_split_assigns_duplicate_rows_independently(spark, tmp_path):
    split_df = split_at_random(
        spark.range(2000).selectExpr("'same' AS text"), f"{tmp_path}/sides"
    )
    n_train, n_test = (
        split_df.where(f"side = '{side}'").count() for side in ("train", "test")
    )
    assert n_train + n_test == 2000 and abs(n_train - 1400) < 90


def test_numeric_labels_return_null_for_invalid_classes(spark):
    expected = {
        2.0: (2, 2),
        2.5: (None, 2),
        -1.0: (None, -1),
        -0.5: (None, 0),
        2.0**31 - 1: (2**31 - 1, 2**31 - 1),
    }
    expected |= {
        2.0**31: (None, None),
        -(2.0**31) - 0.5: (None, -(2**31)),
        math.inf: (None, None),
    }
    grades = create_local_df(
        spark, [(grade,) for grade in (*expected, math.nan, None)], "grade double"
    )
    assert {
        grade: tuple(classes)
        for grade, *classes in numeric_labels(grades, "grade").collect()
    } == expected


def test_labels_are_indexed_by_frequency_then_code_point(spark):
    labels = ["b", "b", "\uff5e", "𠮷", "", "B", "e\u0301", "\u00e9"]
    indexed_df, vocabulary_df = index_labels(
        create_local_df(spark, [(label,) for label in [*labels, None]], "t string"), "t"
    )
    assert [label for _, label in sorted(vocabulary_df.collect())] == rank_by_frequency(
        labels
    )
    assert collect_sorted_rows(indexed_df) == collect_sorted_rows(
        [(label, rank_by_frequency(labels).index(label)) for label in labels]
    )


@pytest.mark.parametrize("lookup", ["listed", "broadcast", "shuffled"])
def test_reloaded_encoder_encodes_new_records(spark, tmp_path, monkeypatch, lookup):
    if lookup != "listed":
        monkeypatch.setattr(vocabulary, "MAX_LISTED", 2)
        monkeypatch.setattr(encoding, "MAX_DENSE_WIDTH", 2)
    if lookup == "shuffled":
        monkeypatch.setattr(partitioning, "BROADCAST_BYTES", 0)
    schema = "id int, point double, label string, `a.b` boolean"
    train_rows = [
        (1, 10.5, "air", True, "x"),
        (2, None, None, True, "y"),
        (3, 20.5, "Unknown", True, "x"),
        (4, 30.0, "it's", False, "y"),
    ]
    examples = build_table_examples(
        create_local_df(spark, train_rows, f"{schema}, t string"),
        Task(["id"], "t"),
        TRAIN_ONLY_SPLIT,
    )
    examples.encoder.save(spark, str(tmp_path))
    encoder = Encoder.load(spark, str(tmp_path))
    records = create_local_df(
        spark,
        [(1, 12.0, "it's", True), (2, math.inf, "AIR", False), (3, None, None, None)],
        schema,
    )
    encoded_df = encoder.encode(records, "id")
    expected = [
        (1, (12, 0, 0, 1, 1, 0)),
        (2, (20.5, 0, 0, 0, 0, 1)),
        (3, (20.5, 1, 0, 0, 0, 0)),
    ]
    assert (
        collect_sorted_rows(encoded_df.selectExpr("id", encoder.inputs())) == expected
    )
    assert (
        collect_sorted_rows(
            encoder.vectors(encoded_df).select("id", vector_to_array("vector"))
        )
        == expected
    )
    feature_names = [
        "point",
        "label=Unknown",
        "label=air",
        "label=it's",
        "a.b=true",
        "a.b=false",
    ]
    assert sorted(encoder.slots(spark).collect()) == list(enumerate(feature_names))
    assert ("SortMergeJoin" in get_executed_plan(encoded_df)) == (lookup == "shuffled")
    with pytest.raises(ValueError, match="lacks the columns"):
        encoder.encode(records.drop("label"))
