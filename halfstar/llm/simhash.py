"""Near-duplicate document detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated first, so any number of exact copies counts as a single point. Distinct fingerprints are
assigned to buckets such that any two within the maximum Hamming distance share a bucket (Manku, Jain and Das Sarma,
2007). Buckets are split into shards of bounded size, and each shard is indexed as a BK-tree.

Every fingerprint first probes its own shard's tree locally. A bucket with several shards is skewed by near duplicates,
and this pass already connects nearly all of them. Only the remainder probe the bucket's other trees, which preserves
connectivity. Those trees are broadcast if they fit the session's broadcast threshold, and shuffled otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    nvl,
    struct,
    xxhash64,
)

from halfstar.llm.arrays import (
    pad_with_spaces,
    chunk_slices,
    list_sizes,
    parent_indices,
    concat_ranges,
    to_bytes,
    translate,
)
from halfstar.llm.bk_trees import BITS, BKForest, build_trees
from halfstar.llm.documents import document_key
from halfstar.llm.tasks import Columns, with_text_columns, map_batches
from halfstar.operators.components import connected_components
from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.operators.ranking import add_row_number
from halfstar.operators.sizing import shuffle_partitions, repartition_to_cores
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TREE_SIZE = 2048
HASH_SEED = 42

# Sentinel shard number for a bucket that fits in a single tree.
_WHOLE_BUCKET = -1
_USUAL_BUCKET_SIZE = 256
_BUCKETS_PER_FINGERPRINT = 128
_VALUES_PER_FOREST = 1 << 18
_VISITS_PER_SEARCH = 1 << 21

_LOWERED = bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     "))
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash `fingerprint`: the bitwise strict majority of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace and ASCII-lowercased. A text shorter than a shingle yields one shingle.
    A null text, or one without words, gets a fingerprint of zero.
    """
    return with_text_columns(
        docs,
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "fingerprint bigint",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Fingerprints within Hamming distance `max_distance` share an edge, and each group is a connected component. Texts
    without words are matched like any others. Duplicate rows are preserved. A group whose ids are all null gets a
    null `component_id`. Other columns are ignored, and empty input gives empty output. Texts are never truncated;
    processing one takes about twelve times its size in memory.
    """
    fingerprints, groups = _group_documents(docs, shingle_words, max_distance)
    component_ids = groups.groupBy("component").agg(
        F.min("first.doc_id").alias("component_id")
    )
    labeled = lookup_join(groups, component_ids, "component").select(
        "fingerprint", "component_id"
    )
    return lookup_join(
        fingerprints.select("key.doc_id", "fingerprint"), labeled, "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `near_duplicate_groups` group: the one with the smallest id, even if it is duplicated.

    Only keys with rows to drop are joined back, so no text is shuffled as long as they fit the broadcast threshold.
    """
    fingerprints, groups = _group_documents(docs, shingle_words, max_distance)
    first_keys = (
        groups.groupBy("component")
        .agg(F.min("first").alias("key"))
        .select("key", lit(True).alias("is_first"))
    )
    key_counts = fingerprints.groupBy("key").count().join(first_keys, "key", "left")
    duplicate_keys, metrics = materialize_with_metrics(
        key_counts.filter("is_first IS NULL OR count > 1").drop("count"),
        n_repeated=F.count("is_first"),
    )
    release(fingerprints)

    keyed_rows = docs.select(document_key().alias("key"), struct("*").alias("row"))
    deduplicated = lookup_join(keyed_rows, duplicate_keys, "key", "anti")
    if metrics["n_repeated"]:
        deduplicated = deduplicated.union(
            lookup_join(
                keyed_rows, duplicate_keys.filter("is_first"), "key", "semi"
            ).dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def fingerprint_components(
    fingerprints: DataFrame,
    count: int,
    max_distance: int = MAX_DISTANCE,
    tree_size: int = TREE_SIZE,
) -> DataFrame:
    """Return `fingerprint` and `component` for each of the `count` distinct fingerprints that has a near neighbor.

    `count` and `tree_size` only affect performance. Every near pair is found regardless of their values.
    """
    shards = _shard_buckets(fingerprints, bucket_masks(count, max_distance), tree_size)
    trees, metrics = materialize_with_metrics(
        map_batches(
            shards,
            _build_bk_trees,
            f"{shards.schema.toNullable().toDDL()}, parents array<int>",
        ),
        n_crowded=count_if(col("shard") != _WHOLE_BUCKET),
    )
    edges = _search(
        trees.filter(f"shard = {_WHOLE_BUCKET}").withColumn("probes", col("nodes")),
        max_distance,
    )
    skewed_trees = trees.filter(f"shard != {_WHOLE_BUCKET}")
    to_release = [trees]
    if metrics["n_crowded"]:
        # These trees are small on disk but expensive to search, so the task count must not be based on their size.
        n_tasks = min(metrics["n_crowded"], shuffle_partitions(trees.sparkSession))
        local_queries = skewed_trees.repartition(n_tasks, "bucket", "shard").withColumn(
            "probes", col("nodes")
        )
        partial_components = connected_components(
            union_by_name(edges, _search(local_queries, max_distance))
        )
        remaining_probes = _outsiders(trees, partial_components, tree_size)
        shard_probes = remaining_probes.selectExpr(
            "bucket", "explode(sequence(first_shard, last_shard)) AS shard", "probes"
        )
        cross_shard_queries = lookup_join(
            shard_probes.repartition(n_tasks, "bucket", "shard"),
            skewed_trees,
            ["bucket", "shard"],
        )
        edges = union_by_name(
            partial_components.toDF("a", "b"),
            _search(cross_shard_queries, max_distance),
        )
        to_release += [partial_components, remaining_probes]
    components = connected_components(edges)
    release(*to_release)
    return components.withColumnRenamed("node", "fingerprint")


def bucket_masks(count: int, max_distance: int) -> list[int]:
    """Return bit masks such that any two values within `max_distance` are equal under at least one mask.

    The bits are split into blocks, and each mask omits a different combination of `max_distance` blocks. More blocks
    mean more masks but smaller buckets, so just enough are used to keep buckets small for `count` random values.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"The bit distance must be from 0 to {BITS - 1}")
    for n_blocks in range(max_distance + 1, BITS + 1):
        bucket_size = count / 2 ** (BITS * (n_blocks - max_distance) / n_blocks)
        if (
            bucket_size <= _USUAL_BUCKET_SIZE
            or math.comb(n_blocks + 1, max_distance) > _BUCKETS_PER_FINGERPRINT
        ):
            break
    blocks = [
        sum(1 << bit for bit in range(first_bit, BITS, n_blocks))
        for first_bit in range(n_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, n_blocks - max_distance)]


def _group_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `key` and `fingerprint`, and each distinct fingerprint's `first` key and `component`."""
    texts = repartition_to_cores(docs.select(document_key().alias("key"), "text"))
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    first_keys = fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    distinct, metrics = materialize_with_metrics(first_keys, n=F.count("*"))
    groups = distinct.join(
        fingerprint_components(distinct, metrics["n"], max_distance),
        "fingerprint",
        "left",
    )
    return fingerprints, groups.withColumn(
        "component", coalesce("component", "fingerprint")
    )


def _shard_buckets(
    fingerprints: DataFrame, masks: list[int], shard_size: int
) -> DataFrame:
    """Return `bucket`, `shard` and up to `shard_size` fingerprints as `nodes`, dropping singleton buckets."""
    signed_masks = np.array(masks, np.uint64).view(np.int64).tolist()
    buckets = array(
        *(
            xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask))
            for mask in signed_masks
        )
    )
    members = fingerprints.select("fingerprint", explode(buckets).alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count()
    skewed_buckets, metrics = materialize_with_metrics(
        bucket_sizes.filter(f"count > {shard_size}").select("bucket"), n=F.count("*")
    )
    assignments = lookup_join(members, skewed_buckets, "bucket", "anti").withColumn(
        "shard", lit(_WHOLE_BUCKET)
    )
    if metrics["n"]:
        # Adjacent sorted fingerprints share leading bits, so the larger a bucket, the closer each shard's members are.
        numbered = add_row_number(
            lookup_join(members, skewed_buckets, "bucket", "semi"),
            ["bucket", "fingerprint"],
        )
        assignments = union_by_name(
            assignments,
            numbered.selectExpr(
                "fingerprint", "bucket", f"place div {shard_size} AS shard"
            ),
        )
    shards = assignments.groupBy("bucket", "shard").agg(
        collect_set("fingerprint").alias("nodes")
    )
    return shards.filter(f"shard != {_WHOLE_BUCKET} OR size(nodes) > 1")


def _search(queries: DataFrame, radius: int) -> DataFrame:
    """Return edges (`a`, `b`) connecting each row's `probes` to their neighbors in its tree (`nodes`, `parents`)."""
    return map_batches(
        queries.select("probes", "nodes", "parents"),
        partial(_find_edges, radius=radius),
        "a bigint, b bigint",
    )


def _outsiders(trees: DataFrame, components: DataFrame, block_size: int) -> DataFrame:
    """Return blocks of `probes`: the members of each skewed bucket that are outside its largest component so far.

    Pairs within the largest component are already connected, so only these need to probe the bucket's other trees.
    """
    members = trees.filter(f"shard != {_WHOLE_BUCKET}").select(
        "bucket", "shard", explode("nodes").alias("node")
    )
    members = materialize(
        members.join(components, "node", "left").withColumn(
            "component", nvl("component", "node")
        )
    )
    bucket_stats = materialize(
        members.groupBy("bucket", "component")
        .agg(
            F.count("*").alias("n"),
            F.min("shard").alias("low"),
            F.max("shard").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            expr("max_by(component, struct(n, component)) AS largest"),
            expr(f"ceil((sum(n) - max(n)) / {block_size}) AS n_blocks"),
            expr("min(low) AS first_shard"),
            expr("max(high) AS last_shard"),
        )
    )
    probe_blocks = materialize(
        lookup_join(members, bucket_stats, "bucket")
        .filter("component != largest")
        .groupBy(
            "bucket",
            "first_shard",
            "last_shard",
            expr("pmod(xxhash64(node), n_blocks) AS block"),
        )
        .agg(collect_list("node").alias("probes"))
    )
    release(members, bucket_stats)
    return probe_blocks


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    hashes, n_shingles = _shingle_hashes(texts, shingle_words)
    histogram_offsets = parent_indices(n_shingles) * 256
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}


def _shingle_hashes(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles, and the shingle count of each text."""
    data, offsets = to_bytes(pad_with_spaces(texts))
    data = translate(data, _LOWERED)
    in_word = data != ord(" ")
    ends_word = np.roll(in_word, 1) & ~in_word
    word_offsets = np.searchsorted(np.flatnonzero(ends_word), offsets)
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)

    # Keep exactly one space after each word so that every shingle is a contiguous slice.
    normalized = data[in_word | ends_word]
    word_starts = np.concatenate([[0], np.flatnonzero(normalized == ord(" ")) + 1])
    first_words = concat_ranges(word_offsets[:-1], n_shingles)
    ends = (
        word_starts[
            first_words + np.repeat(np.minimum(n_words, shingle_words), n_shingles)
        ]
        - 1
    )
    shingles = map(
        normalized.tobytes().__getitem__,
        map(slice, memoryview(word_starts[first_words]), memoryview(ends)),
    )
    return (
        np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
            "<u8",
            len(first_words),
        ),
        n_shingles,
    )


def _build_bk_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for chunk in chunk_slices(list_sizes(batch["nodes"]), _VALUES_PER_FOREST):
            shards = {name: batch[name][chunk] for name in batch.column_names}
            nodes = shards["nodes"]
            offsets = shards["nodes"].offsets.to_numpy()
            parents = build_trees(nodes.flatten().to_numpy(), list_sizes(nodes))
            yield shards | {
                "parents": pa.ListArray.from_arrays(offsets - offsets[0], parents)
            }


def _find_edges(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Yield edges with the same connectivity as all near pairs, using at most one edge per probe or node."""
    for batch in batches:
        for chunk in chunk_slices(
            list_sizes(batch["nodes"]) + list_sizes(batch["probes"]), _VALUES_PER_FOREST
        ):
            probes, nodes, parents = (
                batch[name][chunk].flatten().to_numpy()
                for name in ("probes", "nodes", "parents")
            )
            sizes = list_sizes(batch["nodes"][chunk])
            trees = parent_indices(list_sizes(batch["probes"][chunk]))
            forest = BKForest(nodes, parents, sizes)
            distinct, vertex_ids = np.unique(
                np.concatenate([probes, nodes]), return_inverse=True
            )
            probe_ids, node_ids = np.split(vertex_ids, [len(probes)])
            roots = np.arange(len(distinct))
            for probe_chunk in chunk_slices(sizes[trees], _VISITS_PER_SEARCH):
                for matched_probes, matched_nodes in forest.search(
                    probes[probe_chunk], trees[probe_chunk], radius
                ):
                    roots = _union_components(
                        roots,
                        probe_ids[probe_chunk][matched_probes],
                        node_ids[matched_nodes],
                    )
            has_edge = distinct != distinct[roots]
            yield {"a": distinct[has_edge], "b": distinct[roots][has_edge]}


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the given pairs with union-find and return each element's root, the smallest index in its set."""
    while (differs := roots[left] != roots[right]).any():
        left = roots[left[differs]]
        right = roots[right[differs]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
