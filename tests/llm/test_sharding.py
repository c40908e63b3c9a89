"""Test that shards are complete, balanced k-d tree partitions of the metadata space, regardless of input skew or partitioning."""

import random
import zlib
from collections import Counter
from datetime import date
from itertools import accumulate

import pytest
from pyspark.sql.functions import lit, pmod, spark_partition_id

from halfstar.llm import queries
from halfstar.llm.sharding import MAX_IMBALANCE, document_size, shard_documents
from tests.helpers import load, rows
from tests.llm.corpus import DOCUMENTS_SCHEMA


def assert_contiguous_slots(sharded):
    for _, slots in sharded.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_sample_documents_are_written_intact_to_balanced_shards(
    spark, sample, tmp_path
):
    sharded = queries.balanced_shards(
        spark, sample, str(tmp_path / "shards")
    ).toPandas()
    texts = load(sample, "documents").set_index("doc_id").text.str.encode("utf-8")
    expected = [
        [doc_id, len(text) + 1, zlib.crc32(text)]
        for doc_id, text in sorted(texts.items())
    ]
    assert (
        sorted(sharded[["doc_id", "size", "text_crc32"]].to_numpy().tolist())
        == expected
    )
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        f"shard={n}" for n in range(16)
    }
    shard_sizes = sharded.groupby("shard")["size"].sum()
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= max(
        sharded["size"].max(), MAX_IMBALANCE * shard_sizes.mean()
    )
    assert_contiguous_slots(sharded)


def test_splits_widest_dimension_at_weighted_median(table):
    points = [(0, 0, 1), (1, 9, 3), (2, 1, 2), (3, 5, 1), (10, 4, 3), (4, 6, 2)]
    records = [
        (n, str(n) * (100 * weight - 1), x, y)
        for n, (x, y, weight) in enumerate(points)
    ]
    sharding = shard_documents(
        table(f"{DOCUMENTS_SCHEMA}, x int, y int", records),
        ["x", "y"],
        target_bytes=300,
    )
    assert [[split.axis for split in level] for level in sharding.levels] == [
        [0],
        [1, 0],
    ]
    assert rows(sharding.docs.select("doc_id", "shard")) == [
        (0, 0),
        (1, 1),
        (2, 0),
        (3, 2),
        (4, 3),
        (5, 2),
    ]


def reference_tree_sharding(points, shards, shard_bytes, byte_offset=0):
    """Return (id, shard) for each (id, size, x, y) point. Both coordinates must have the same range."""
    if len(shards) == 1:
        return [(point[0], shards[0]) for point in points]
    axis = max(
        (2, 3),
        key=lambda dim: max(point[dim] for point in points)
        - min(point[dim] for point in points),
    )
    points, mid = sorted(points, key=lambda point: point[axis]), len(shards) // 2
    offsets = list(accumulate((point[1] for point in points), initial=byte_offset))
    split_index = min(
        range(len(offsets)), key=lambda i: abs(offsets[i] - shards[mid] * shard_bytes)
    )
    left = reference_tree_sharding(
        points[:split_index], shards[:mid], shard_bytes, byte_offset
    )
    return left + reference_tree_sharding(
        points[split_index:], shards[mid:], shard_bytes, offsets[split_index]
    )


def test_tree_matches_sort_based_reference(table):
    rng = random.Random(0)
    sizes = [rng.randrange(5, 300) for _ in range(600)]
    xs, ys = ([value**2 for value in rng.sample(range(600), 600)] for _ in range(2))
    points = list(zip(range(600), sizes, xs, ys, strict=True))
    docs = table(
        f"{DOCUMENTS_SCHEMA}, x int, y int",
        [(n, str(n).ljust(size - 1), x, y) for n, size, x, y in points],
    )
    sharded = shard_documents(docs, ["x", "y"], n_shards=7, max_imbalance=0).docs
    assert rows(sharded.select("doc_id", "shard")) == sorted(
        reference_tree_sharding(points, range(7), sum(sizes) / 7)
    )


def test_duplicate_rows_are_distributed_across_shards_and_tasks(spark):
    docs = spark.range(48_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "string(100000 + doc_id) AS text"
    )
    sharded = shard_documents(
        docs, ["doc_id"], n_shards=16, file_bytes=7_000, max_imbalance=0.02
    ).docs
    sharded = sharded.withColumn("task", spark_partition_id()).toPandas()
    assert (len(sharded), (sharded.doc_id == 0).sum()) == (48_000, 16_000)
    assert sharded.groupby("shard").size().tolist() == pytest.approx(
        [3_000] * 16, rel=0.02
    )
    assert sharded.groupby("task").size().max() < 1_150
    assert_contiguous_slots(sharded)


def test_splits_only_skewed_group_regardless_of_input_partitioning(spark):
    text_expr = "IF(id % 3 = 0, 'copied', string(100000 + id div 6)) AS text"
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id",
        text_expr,
        "IF(hash(text) % 4 = 0, NULL, left(text, 4)) AS source",
    )
    options = {"n_shards": 5, "file_bytes": 4_000, "max_imbalance": 0.05}
    first, second = (
        shard_documents(
            input_df, ["source", document_size()], **options
        ).docs.toPandas()
        for input_df in (docs, docs.repartition(3))
    )
    assert (
        first.set_index("doc_id")
        .sort_index()
        .equals(second.set_index("doc_id").sort_index())
    )
    assert first.groupby("shard").size().tolist() == pytest.approx(
        [1_800] * 5, rel=0.05
    )
    shards_per_text = first.groupby("text").shard.nunique()
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["copied"]
    assert_contiguous_slots(first)


def test_edge_case_documents_and_coordinates(docs, tmp_path):
    edge_case_values = lit([float("nan"), float("inf"), -1.7e308, 1.7e308, None, 0.0])[
        pmod("doc_id", lit(6)).cast("int")
    ]
    dimensions = [
        edge_case_values,
        lit(date(2020, 1, 1)),
        lit(None).cast("int"),
        "text",
    ]
    sharded = shard_documents(
        docs.withColumn("slot", lit("old")), dimensions, n_shards=4
    ).write(str(tmp_path / "out"))
    assert Counter(rows(sharded.drop("shard", "slot"))) == Counter(rows(docs))
    assert_contiguous_slots(sharded.select("shard", "slot").toPandas())


@pytest.mark.parametrize("records", [[], [(1, "same")] * 3])
def test_fewer_documents_than_shards(table, tmp_path, records):
    sharded = shard_documents(
        table(DOCUMENTS_SCHEMA, records), ["doc_id"], n_shards=4
    ).write(str(tmp_path / "out"))
    assert rows(sharded.select("doc_id", "text", "slot")) == [
        (*row, 0) for row in records
    ]
    assert sharded.select("shard").distinct().count() == len(records)
