import zlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from classmill.llm import queries
from classmill.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    documents,
    get_final_plan,
    preserves_other_columns,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)


def assert_contiguous_slots(sharded_pdf):
    for _, slots in sharded_pdf.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.mark.parametrize("n_shards", [1, 3, 8])
def test_shards_are_balanced_with_many_duplicates(spark, n_shards):
    rows = [
        (i, generate_text(i if i % 3 else 0, 20 if i % 3 == 0 else i % 40))
        for i in range(6000)
    ]
    sharded_pdf = (
        assign_shards(documents(spark, rows), n_shards)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    assert_contiguous_slots(sharded_pdf)
    assert sorted(sharded_pdf.doc_id) == list(range(6000))
    total_size = sharded_pdf["size"].sum()
    assert list(sharded_pdf.groupby("shard")["size"].sum()) == pytest.approx(
        [total_size / n_shards] * n_shards, 0.01
    )
    assert sharded_pdf.groupby("task")["size"].sum().max() < total_size / 6


def test_shard_files_are_sorted_by_custom_key(spark, tmp_path):
    ids = [-(2**63), *range(-300, 300), 2**63 - 1]
    sharded_df = assign_shards(
        documents(spark, [(i, "ab") for i in ids]), 2, F.col("doc_id"), tolerance=0
    )
    assert collect_sorted_rows(write_shards(sharded_df, str(tmp_path / "shards"))) == [
        (0, 301, 903),
        (1, 301, 903),
    ]
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [
        i for file in files for i in pq.read_table(file)["doc_id"].to_pylist()
    ] == ids


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), [(1, "same")] * 50, [(1, None)]]
)
def test_assigns_slot_to_every_edge_case_row(spark, rows):
    sharded_df = assign_shards(
        documents(spark, rows).withColumn("slot", F.lit("old")), 8
    )
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "size") == sort_rows(
        (i, t, len((t or "").encode()) + 1) for i, t in rows
    )
    sharded_pdf = sharded_df.select("shard", "slot").toPandas()
    assert_contiguous_slots(sharded_pdf)
    assert sharded_pdf.shard.between(0, 7).all() and preserves_other_columns(sharded_df)


def test_empty_table_has_no_shards(spark):
    assert assign_shards(documents(spark, []), 8).collect() == []


def test_query_shuffles_once_and_preserves_rows(spark, folder, table):
    result_df = queries.balanced_shards(spark, folder)
    assert get_final_plan(result_df).count("Exchange") == 1
    sharded_pdf = result_df.toPandas().sort_values("doc_id")
    docs_pdf = table("documents").sort_values("doc_id")
    assert_contiguous_slots(sharded_pdf)
    assert list(sharded_pdf.text_crc32) == [
        zlib.crc32(text.encode()) for text in docs_pdf.text
    ]
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert (
        len(shard_sizes) == 8
        and (shard_sizes - shard_sizes.mean()).abs().max() <= sharded_pdf["size"].max()
    )
