"""Tests that shuffling is a deterministic permutation for any row count and partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.support import data_folder, make_df, collect_sorted_rows
from yardmart.llm import queries
from yardmart.llm.inputs import read_documents
from yardmart.llm.sharding import assign_shards, permute, unpermute, write_shards
from yardmart.runtime import session_settings


@pytest.mark.parametrize("count", [1, 2, 17, 1024, 1025])
def test_row_number_permutation_is_invertible(spark, count):
    permuted_df = spark.range(count).withColumn(
        "position", permute(col("id"), count, seed=3)
    )
    rows = collect_sorted_rows(
        permuted_df.withColumn("back", unpermute(col("position"), count, seed=3))
    )
    row_numbers, positions, restored = map(list, zip(*rows))
    assert sorted(positions) == row_numbers == restored
    if count > 1000:
        assert abs(np.corrcoef(row_numbers, positions)[0, 1]) < 0.1


def test_trillions_of_rows_do_not_overflow(spark):
    count = 10**13 + 7
    tail_df = spark.range(count - 50, count).withColumn(
        "position", permute(col("id"), count)
    )
    for row_number, position, restored in tail_df.select(
        "*", unpermute(col("position"), count)
    ).collect():
        assert 0 <= position < count and restored == row_number


def test_edge_case_rows_get_same_contiguous_slots_after_repartitioning(spark):
    rows = [(i // 3, f"text {i % 2}", -1, "a") for i in range(100)]
    rows += [
        (None, None, None, None),
        (None, "", 1, "b"),
        (5, "long " * 50_000, 2, None),
    ]
    df = make_df("doc_id long, text string, shard int, row string", rows)
    assigned = collect_sorted_rows(
        assign_shards(df, 7), "slot", "shard", "doc_id", "text", "row"
    )
    assert [row[:2] for row in assigned] == [
        divmod(position, 7) for position in range(len(rows))
    ]
    assert Counter(row[2:] for row in assigned) == Counter(
        (*row[:2], row[3]) for row in rows
    )

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        repartitioned_df = assign_shards(df.repartition(5, "text"), 7)
    assert (
        collect_sorted_rows(repartitioned_df, "slot", "shard", "doc_id", "text", "row")
        == assigned
    )
    reseeded_df = assign_shards(df, 7, seed=1)
    assert (
        collect_sorted_rows(reseeded_df, "slot", "shard", "doc_id", "text", "row")
        != assigned
    )
    assert collect_sorted_rows(assign_shards(df.limit(0), 7)) == []


def test_shard_files_are_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(50).toDF("doc_id"), 2), str(tmp_path / "shards")
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(25))


def test_shuffled_shards_query_returns_metadata_for_every_document(spark):
    sf_dir = data_folder("sf0.001")
    rows = collect_sorted_rows(
        read_documents(spark, sf_dir).selectExpr("doc_id", "binary(text)")
    )
    assert collect_sorted_rows(
        queries.shuffled_shards(spark, sf_dir).drop("shard", "slot")
    ) == [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None) for doc_id, text in rows
    ]
