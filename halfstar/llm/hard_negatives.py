"""Positive-aware hard negative mining for contrastive training (Moreira et al., 2024).

A row with a different label that scores far below an anchor's positive gives no training signal, and one that scores
nearly as high is often mislabelled. Negatives are therefore selected from a score window relative to each positive.
Both positives and negatives are retrieved by exact search over a single inverted multi-index of all rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from halfstar.llm.multi_index import CellIndex, Codebooks
from halfstar.llm.tasks import Columns, cache_per_worker
from halfstar.llm.vectors import MAX_SCORE, to_dense_matrix
from halfstar.llm.waves import (
    BLOCK_COMPONENTS,
    SHARD_COMPONENTS,
    ShardedIndex,
    StoredVectors,
    search_in_waves,
)
from halfstar.operators.joins import join_evenly
from halfstar.storage.scratch import release

NEGATIVE_SCORE_RANGE = (Fraction(30, 100), Fraction(90, 100))
SAMPLE_COMPONENTS = 1 << 21

_ROWS_PER_CELL = 128
_SAMPLES_PER_CENTROID = 32
_SHARD_SCHEMA = (
    "cells array<bigint>, vec_ids array<bigint>, labels array<string>, vectors binary"
)


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[Fraction, Fraction] = NEGATIVE_SCORE_RANGE,
    sample_components: int = SAMPLE_COMPONENTS,
    shard_components: int = SHARD_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return training triplets: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    Both inputs need `vec_id`, `label` and a `vector` from `quantize`. Rows are ranked by descending inner product
    with the anchor, with ties broken by the smaller id. An anchor's positives are the top `n_positives` rows with the
    same label. Each positive gets the top `n_negatives` rows with a different label whose score falls within `window`,
    given as inclusive fractions of the positive's score. If fewer rows qualify, all are returned. A positive with a
    score below zero has an empty window and produces no rows.

    Rows with a null id, label or vector are dropped, and extra columns are ignored. The result is empty if either
    input is empty. Missing components are treated as zero. Rows with the anchor's own id are excluded; otherwise,
    neither anchors nor candidates are deduplicated. Raises if a positive's score overflows 64 bits.

    The codebooks are fitted on a sample of at most `sample_components` components, but every row is indexed.
    `shard_components` and `block_components` limit per-task memory. None of the three limits affects the result.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= window[0] < window[1] <= 1:
        raise ValueError(
            "Ask for at least one positive and negative, in a window of shares from 0 to 1"
        )
    index, codebooks = _build_index(vectors, sample_components, shard_components)

    def search(requests: StoredVectors, k: int, same_label: bool) -> DataFrame:
        keyed_requests = requests._replace(
            rows=requests.rows.withColumn("request", col("row_no"))
        )
        search_fn = partial(
            _search_tile, codebooks=codebooks, k=k, same_label=same_label
        )
        hits = search_in_waves(
            index,
            keyed_requests,
            search_fn,
            k,
            block_components,
            together=["anchor_no"],
        ).hits
        return join_evenly(hits, keyed_requests.rows, "request")

    anchor_vectors = _select_labelled_vectors(anchors).withColumnRenamed(
        "vec_id", "anchor_id"
    )
    score_bounds = {"floor": lit(0).cast("bigint"), "ceiling": lit(MAX_SCORE)}
    positive_requests = StoredVectors.of(
        anchor_vectors.withColumns(
            {"anchor_no": monotonically_increasing_id()} | score_bounds
        )
    )
    positives = search(positive_requests, n_positives, same_label=True).select(
        *anchor_vectors.columns,
        "anchor_no",
        col("vec_id").alias("positive_id"),
        col("score").alias("positive_score"),
        (-_floor_fraction(-col("score"), window[0])).alias("floor"),
        _floor_fraction(col("score"), window[1]).alias("ceiling"),
    )
    negatives = search(
        StoredVectors.of(positives.filter("floor <= ceiling")),
        n_negatives,
        same_label=False,
    )
    release(index.rows, positive_requests.rows)
    return negatives.selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _select_labelled_vectors(rows: DataFrame) -> DataFrame:
    return rows.select(
        col("vec_id").cast("bigint"), col("label").cast("string"), "vector"
    )


def _floor_fraction(score: Column, fraction: Fraction) -> Column:
    scaled = score.cast("decimal(19, 0)") * fraction.numerator
    return (
        (scaled - pmod(scaled, lit(fraction.denominator))) / fraction.denominator
    ).cast("bigint")


def _build_index(
    vectors: DataFrame, sample_components: int, shard_components: int
) -> tuple[ShardedIndex, Callable[[], Codebooks]]:
    """Build an index range-partitioned by cell. A skewed cell is split across as many shards as needed."""
    stored = StoredVectors.of(_select_labelled_vectors(vectors))
    codebooks = cache_per_worker(
        vectors.sparkSession, Codebooks, *_fit_codebooks(stored, sample_components)
    )

    def assign_cells(vector_batch: pa.Array) -> pa.Array:
        return pa.array(
            codebooks().cells(to_dense_matrix(vector_batch, codebooks().width))
        )

    with_cells = stored.rows.withColumn(
        "cell", arrow_udf(assign_cells, "bigint")("vector")
    )
    build_shard_fn = partial(_build_shard, width=stored.width)
    index = ShardedIndex.build(
        with_cells,
        stored.count_parts(shard_components),
        "cell",
        build_shard_fn,
        _SHARD_SCHEMA,
    )
    release(stored.rows)
    return index, codebooks


def _fit_codebooks(stored: StoredVectors, sample_components: int) -> Codebooks:
    """Fit codebooks on the rows with the smallest hashes. Their size scales with sqrt(rows) to keep cells small."""
    n_centroids = max(1, math.ceil(math.sqrt(stored.count / _ROWS_PER_CELL)))
    n_sampled = max(
        1, min(n_centroids * _SAMPLES_PER_CENTROID, sample_components // stored.width)
    )
    uniform_hash = shiftrightunsigned(xxhash64("row_no"), 1) / 2.0**63
    prefiltered = stored.rows.filter(uniform_hash * stored.count <= 2 * n_sampled + 100)
    sample = (
        prefiltered.orderBy(uniform_hash)
        .select("vector")
        .limit(n_sampled)
        .toArrow()["vector"]
        .combine_chunks()
    )
    return Codebooks.fit(
        (
            to_dense_matrix(sample, stored.width)
            if len(sample)
            else np.zeros((1, stored.width))
        ),
        n_centroids,
    )


def _build_shard(rows: pa.RecordBatch, width: int) -> Columns:
    rows = rows.sort_by("cell")
    list_columns = {
        f"{name}s": pa.ListArray.from_arrays([0, len(rows)], rows[name])
        for name in ("cell", "vec_id", "label")
    }
    return list_columns | {
        "vectors": [to_dense_matrix(rows["vector"], width).tobytes()],
        "longest": [rows["length"].to_numpy().max()],
    }


def _search_tile(
    shard: pa.StructScalar,
    block: pa.RecordBatch,
    codebooks: Callable[[], Codebooks],
    k: int,
    same_label: bool,
) -> Iterator[Columns]:
    """Search one shard for a block of requests, traversing the cells once per anchor for all its score windows."""
    vectors = np.frombuffer(shard["vectors"].as_py()).reshape(-1, codebooks().width)
    index = CellIndex(
        codebooks(),
        shard["cells"].values.to_numpy(),
        shard["vec_ids"].values.to_numpy(),
        vectors,
    )
    labels, block = pc.dictionary_encode(shard["labels"].values), block.sort_by(
        "anchor_no"
    )
    label_codes = labels.indices.to_numpy()
    anchor_label_codes = pc.index_in(block["label"], labels.dictionary).to_pylist()
    queries = to_dense_matrix(block["vector"], codebooks().width)
    requests, anchor_nos, anchor_ids, floors, ceilings = (
        block[name].to_numpy()
        for name in ("request", "anchor_no", "anchor_id", "floor", "ceiling")
    )

    def is_eligible(rows: np.ndarray, query_idx: int) -> np.ndarray:
        label_matches = label_codes[rows] == anchor_label_codes[query_idx]
        return (label_matches == same_label) & (
            index.vec_ids[rows] != anchor_ids[query_idx]
        )

    hits = []
    for start, end in pairwise(
        np.flatnonzero(np.diff(anchor_nos, prepend=-1, append=-1))
    ):
        anchor_slice = slice(start, end)
        window_idx, *hit_columns = index.search(
            queries[start],
            floors[anchor_slice],
            ceilings[anchor_slice],
            k,
            partial(is_eligible, query_idx=start),
        )
        hits.append(np.stack([requests[anchor_slice][window_idx], *hit_columns]))
    yield dict(
        zip(("request", "vec_id", "score"), np.concatenate(hits, axis=1), strict=True)
    )
