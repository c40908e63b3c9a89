"""Exact Jaccard similarity self-join over document shingle sets, using relations between sets to avoid redundant
work (Wang, Qin, Lin, Zhang and Chang, 2017). Two sets are linked if their similarity meets the threshold.

1. Deduplicate the sets, index each by its prefix (its rarest shingles), and drop posting lists with a single entry.
2. Cluster sets into families: a set joins a more central, highly similar pivot that shares much of its prefix.
3. Probe the posting lists by family, skipping blocks by position, and prune the candidates with a bitmap filter.
4. Verify each candidate against a family's pivot, and derive the members' results from that comparison.

Members linked to their pivot are transitively connected and are never compared with each other, so the cost of a
group of near-duplicates is roughly linear in its size rather than quadratic. Families and shingle frequencies only
affect performance: no filter produces false negatives. Full shingle sets are materialized only for documents that
reach verification.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby, repeat
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    least,
    length,
    lit,
    log,
    max_by,
    monotonically_increasing_id,
    nvl,
    posexplode,
    sequence,
    struct,
)

from halfstar.llm import shingle_sets as kernels
from halfstar.llm.arrays import text_chunk_slices
from halfstar.llm.documents import document_key, whole_text
from halfstar.llm.shingle_sets import DeltaEncodedSets, meets_jaccard_threshold
from halfstar.llm.tasks import (
    Columns,
    with_text_columns,
    shuffle_cleanup,
    map_batches,
    cache_per_worker,
)
from halfstar.operators.components import connected_components
from halfstar.operators.joins import (
    join_evenly,
    lookup_join,
    selective_lookup_join,
    union_by_name,
)
from halfstar.operators.sizing import shuffle_partitions, repartition_to_cores
from halfstar.operators.skew import filter_duplicate_keys
from halfstar.storage.scratch import materialize, materialize_with_metrics, release

_COUNTERS_PER_BLOCK = 1 << 13
# Fixed memory overhead of each set in a pack (a partition of a family), measured in shingles.
_SET_OVERHEAD = 64
# A set may join a pivot that leads this fraction of its posting lists and is within this multiple of the link distance.
_MIN_VOTES, _FAMILY_SLACK = 0.25, 2
_SIZE_BAND, _ANY_SIZE = 1.2, -1
_PIVOT, _MEMBER, _VISITOR = range(3)
_EDGES_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    Three settings limit per-task memory and do not affect the result: `pack_shingles` limits the shingles compared at
    once, `list_entries` limits the posting list entries probed at once, and `sketch_bits` sizes the sketch of
    `2 ** sketch_bits` counters used to estimate shingle frequencies across all documents.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    count_links: bool = False
    pack_shingles: int = 1 << 21
    list_entries: int = 1 << 13
    sketch_bits: int = 21

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not isinstance(self.threshold, Fraction)
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "A shingle needs a word, and the threshold must be a fraction above 0 and at most 1"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest id in its connected component.

        With `count_links`, also return `n_links`, the number of other rows it links to directly. Counting must
        evaluate every pair in a family, so its runtime is quadratic in the size of a group of distinct near-duplicates.

        Text is tokenized on ASCII whitespace, and only A to Z are lowercased. A text shorter than one shingle forms a
        single shingle. A null or blank text has no shingles and no links. The threshold is inclusive. Duplicate rows
        are all returned and link to each other. `component_id` is null if every id in the component is null. Extra
        columns are ignored, and empty input gives empty output. Texts are never truncated, and processing one takes
        about fifteen times its size in memory. Shingles are compared by 64-bit hashes.
        """
        texts = docs.select(document_key().alias("key"), "text")
        with shuffle_cleanup(docs.sparkSession):
            profiles = self._profiles(repartition_to_cores(texts))
            sets = _deduplicate_sets(profiles)
            postings = self._shared_postings(sets)
            members = self._form_families(sets, postings)
            families = self._describe_families(members, sets)
            candidates = self._candidates(postings, members, families)
            release(postings)
            links = self._links(texts, sets, members, families, candidates)
            release(members, families, candidates)
            group_labels = _label_groups(sets, links)
            release(sets, links)
        labelled_docs = lookup_join(
            profiles.select("key.doc_id", "size", "digest"), group_labels, "digest"
        )
        link_count_exprs = (
            ["coalesce(n_links, 0) AS n_links"] if self.count_links else []
        )
        return labelled_docs.selectExpr(
            "doc_id",
            "size AS n_shingles",
            "nvl(first_id, doc_id) AS component_id",
            *link_count_exprs,
        )

    def _profiles(self, texts: DataFrame) -> DataFrame:
        """Return each row's `key` and set profile. Scans the texts twice: to count shingles, then to rank them."""
        sketch_schema = "slab int, counts binary"
        partial_counts = map_batches(
            texts.select(whole_text().alias("text")),
            self._count_shingles,
            sketch_schema,
        )
        total_counts = map_batches(
            partial_counts.repartition("slab"), self._sum_slabs, sketch_schema
        ).toArrow()
        counts = np.zeros(1 << self.sketch_bits).reshape(-1, self._slab_cells)
        for block_id, encoded_counts in zip(
            *total_counts.to_pydict().values(), strict=True
        ):
            counts[block_id] = self._read_slab(encoded_counts)
        ranks = cache_per_worker(
            texts.sparkSession, np.ravel, kernels.frequency_ranks(counts)
        )

        def compute_profiles(text_batch: pa.Array) -> Columns:
            return kernels.compute_set_profiles(
                text_batch, self.shingle_words, self.threshold, ranks()
            )

        return materialize(
            with_text_columns(texts, compute_profiles, kernels.PROFILE_SCHEMA).drop(
                "text"
            )
        )

    @property
    def _slab_cells(self) -> int:
        return min(_COUNTERS_PER_BLOCK, 1 << self.sketch_bits)

    def _count_shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(1 << self.sketch_bits, np.uint32)
        for batch in batches:
            for chunk_slice in text_chunk_slices(batch["text"]):
                shingles = np.concatenate(
                    kernels.shingle_sets(batch["text"][chunk_slice], self.shingle_words)
                )
                np.add.at(
                    counts,
                    kernels.sketch_indices(shingles, self.sketch_bits),
                    np.uint32(1),
                )
        yield _encode_counter_blocks(enumerate(counts.reshape(-1, self._slab_cells)))

    def _sum_slabs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = defaultdict(partial(np.zeros, self._slab_cells, np.uint64))
        for batch in batches:
            for block_id, encoded_counts in zip(
                batch["slab"].to_pylist(), batch["counts"], strict=True
            ):
                sums[block_id] += self._read_slab(encoded_counts.as_py())
        yield _encode_counter_blocks(sums.items())

    def _read_slab(self, encoded_counts: bytes) -> np.ndarray:
        return np.frombuffer(
            encoded_counts, f"u{len(encoded_counts) // self._slab_cells}"
        )

    def _shared_postings(self, sets: DataFrame) -> DataFrame:
        """Return one posting per set and prefix shingle, keeping only shingles that occur in multiple prefixes.

        `reach` is the positional filter bound: the maximum size of a set that can match from the shingle's position.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        postings = sets.select(
            "set_id",
            "size",
            "centrality",
            posexplode("prefix").alias("position", "shingle"),
        )
        reach = expr(
            f"least((size - position) * {denominator + numerator} div {numerator} - size, {kernels.MAX_SET_SIZE})"
        )
        return materialize(
            filter_duplicate_keys(postings, ["shingle"])
            .withColumn("reach", reach)
            .drop("position")
        )

    def _form_families(self, sets: DataFrame, postings: DataFrame) -> DataFrame:
        """Assign each set a `pivot` (itself by default), with the Hamming distance between their bitmaps as `bits`.

        The leader of each posting list is its most central set. That set may be an outlier, such as a longer text
        quoting the others, so each size band also gets a leader. A pivot need not be a member of its own family.
        """
        band = explode(array(lit(_ANY_SIZE), log(_SIZE_BAND, "size").cast("int")))
        banded_postings = postings.withColumn("band", band)
        list_keys = ["shingle", "band"]
        leaders = materialize(
            banded_postings.groupBy(*list_keys)
            .agg(
                max_by("set_id", "centrality").alias("pivot"),
                count("*").alias("n_voters"),
            )
            .filter("n_voters > 1")
            .drop("n_voters")
        )
        pivot_candidates = materialize(
            lookup_join(banded_postings, leaders, list_keys, "inner")
            .filter("pivot != set_id")
            .groupBy("set_id", "size", "band", "pivot")
            .agg(count("*").alias("n_votes"), F.max("reach").alias("reach"))
            .filter(
                f"reach >= size AND n_votes >= size * {float(1 - self.threshold) * _MIN_VOTES}"
            )
            .groupBy("set_id", "pivot")
            .agg((F.min("band") == _ANY_SIZE).alias("leads_all"))
        )
        pivots = sets.selectExpr(
            "set_id AS pivot", "size AS pivot_size", "bitmap AS pivot_bitmap"
        )
        set_pivot_pairs = lookup_join(
            lookup_join(pivot_candidates, pivots, "pivot"),
            sets.drop("prefix"),
            "set_id",
            keys_as_in=pivot_candidates,
        )
        distance = col("bits")
        total_size = col("size") + col("pivot_size")
        is_fallback = ~(
            col("leads_all")
            & meets_jaccard_threshold(distance, total_size, self.threshold)
        )
        best_pivots = materialize(
            set_pivot_pairs.withColumn(
                "bits", _bitmap_distance("bitmap", "pivot_bitmap")
            )
            .filter(
                meets_jaccard_threshold(
                    distance, total_size * _FAMILY_SLACK, self.threshold
                )
            )
            .groupBy("set_id")
            .agg(F.min(struct(is_fallback, "bits", "pivot")).alias("best"))
            .select("set_id", "best.bits", "best.pivot")
        )
        members = materialize(
            join_evenly(sets, best_pivots, "set_id").selectExpr(
                "set_id",
                "size",
                "copies",
                "length(bitmap) AS n_bytes",
                "nvl(pivot, set_id) AS pivot",
                "bits",
            )
        )
        release(leaders, pivot_candidates, best_pivots)
        return members

    def _describe_families(self, members: DataFrame, sets: DataFrame) -> DataFrame:
        """Return each `pivot` with its `bitmap`, family size statistics and `radius` (maximum member distance)."""
        family_stats = members.groupBy("pivot").agg(
            expr("count(*) AS n_members"),
            expr(
                f"least(count(*), ceil(sum(size + {_SET_OVERHEAD}) / {self.pack_shingles})) AS n_packs"
            ),
            expr("max(size) AS largest"),
            expr("min(n_bytes) AS n_bytes"),
            expr("coalesce(max(bits), 0) AS radius"),
        )
        return materialize(
            join_evenly(
                family_stats, sets.selectExpr("set_id AS pivot", "bitmap"), "pivot"
            )
        )

    def _candidates(
        self, postings: DataFrame, members: DataFrame, families: DataFrame
    ) -> DataFrame:
        """Return the pairs of families that may contain a link.

        The larger family is the `host` (build side) and the other is the `guest` (probe side). `n_packs` is the
        guest's pack count.
        """
        entries = materialize(
            lookup_join(postings, members.select("set_id", "pivot"), "set_id")
            .groupBy("shingle", "pivot", "size")
            .agg(F.max("reach").alias("reach"))
        )
        partition_counts = materialize(
            entries.groupBy("shingle")
            .agg(
                expr(
                    f"ceil(count_if(reach >= size) / {self.list_entries}) AS n_indexed"
                ),
                expr(f"ceil(count(*) / {self.list_entries}) AS n_probes"),
                expr("min(pivot) < max(pivot) AS is_mixed"),
            )
            .filter("is_mixed AND n_indexed > 0")
        )
        posting_lists = _split_posting_lists(
            lookup_join(entries, partition_counts, "shingle", "inner")
        )
        pairs = materialize(
            map_batches(posting_lists, self._probe, "a bigint, b bigint").distinct()
        )

        enriched_pairs = pairs
        for side in ("a", "b"):
            side_families = families.toDF(
                *(
                    side if name == "pivot" else f"{side}_{name}"
                    for name in families.columns
                )
            )
            enriched_pairs = lookup_join(
                enriched_pairs, side_families, side, keys_as_in=pairs
            )
        distance = _bitmap_distance(
            "a_bitmap", "b_bitmap", "a_n_bytes", "b_n_bytes"
        ) - expr("a_radius + b_radius")
        candidates = materialize(
            enriched_pairs.filter(
                meets_jaccard_threshold(
                    distance, expr("a_largest + b_largest"), self.threshold
                )
            ).selectExpr(
                "IF(a_n_members >= b_n_members, a, b) AS host",
                "IF(a_n_members >= b_n_members, b, a) AS guest",
                "IF(a_n_members >= b_n_members, b_n_packs, a_n_packs) AS n_packs",
            )
        )
        release(entries, partition_counts, pairs)
        return candidates

    def _probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for left, right in kernels.probe_posting_lists(
                batch["indexed"], batch["probes"], self.threshold
            ):
                yield {
                    "a": np.minimum(left, right)[left != right],
                    "b": np.maximum(left, right)[left != right],
                }

    def _links(
        self,
        texts: DataFrame,
        sets: DataFrame,
        members: DataFrame,
        families: DataFrame,
        candidates: DataFrame,
    ) -> DataFrame:
        """Verify each family against itself and its candidates, returning the edges from `_compare`.

        A host's members are hash-partitioned into packs and its probe sets (visitors) into slices. Each
        (pack, slice) combination is compared as one tile.
        """
        self_pairs = families.filter("n_members > 1").selectExpr(
            "pivot AS host", "pivot AS guest", "n_packs"
        )
        family_pairs, metrics = materialize_with_metrics(
            union_by_name(candidates, self_pairs), n_large=count_if(col("n_packs") > 1)
        )
        paired_pivots = family_pairs.selectExpr("explode(array(host, guest)) AS pivot")
        pack_counts = materialize(
            join_evenly(
                families.select("pivot", "n_packs"), paired_pivots, "pivot", "semi"
            )
        )
        pack_id = expr("pmod(xxhash64(set_id), n_packs) AS home")
        packed_members = materialize(
            lookup_join(members, pack_counts, "pivot", "inner").select(
                "set_id", "size", "copies", "pivot", pack_id
            )
        )
        shingles = self._whole_sets(
            texts,
            sets,
            packed_members.selectExpr("explode(array(set_id, pivot)) AS set_id"),
        )

        # A single-pack family does not need to probe itself, since members of the same pack are already compared.
        probe_pairs = family_pairs.filter("host != guest OR n_packs > 1")
        if metrics["n_large"] and not self.count_links:
            probe_sets = self._unconnected_visitors(
                probe_pairs, packed_members, shingles
            )
        else:
            probe_sets = materialize(
                lookup_join(
                    packed_members,
                    probe_pairs.selectExpr("host", "guest AS pivot"),
                    "pivot",
                    "inner",
                )
            )
        loads = union_by_name(
            family_pairs.select("host"),
            probe_sets.selectExpr("host", f"size + {_SET_OVERHEAD} AS load"),
        )
        n_slices = expr(
            f"greatest(least(count(load), ceil(sum(load) / {self.pack_shingles})), 1) AS n_slices"
        )
        tile_counts = materialize(
            join_evenly(
                loads.groupBy("host").agg(n_slices),
                pack_counts.toDF("host", "n_packs"),
                "host",
            )
        )

        assignments = materialize(
            _assign_tiles(tile_counts, packed_members, probe_sets, self.count_links)
        )
        tile_keys = ["host", "pack", "slice"]
        tile_rows = lookup_join(assignments, shingles, "set_id").repartition(
            shuffle_partitions(texts.sparkSession), *tile_keys
        )
        sorted_rows = tile_rows.sortWithinPartitions(*tile_keys, "role").select(
            *_TileAssignment._fields
        )
        links = materialize(
            map_batches(
                sorted_rows, self._compare_tiles, "a bigint, b bigint, n_links bigint"
            )
        )
        release(
            family_pairs,
            pack_counts,
            packed_members,
            shingles,
            probe_sets,
            tile_counts,
            assignments,
        )
        return links

    def _whole_sets(
        self, texts: DataFrame, sets: DataFrame, set_ids: DataFrame
    ) -> DataFrame:
        """Recompute the full `shingles` of each requested `set_id` from its first document."""

        def encode_shingles(text_batch: pa.Array) -> Columns:
            return {
                "shingles": [
                    shingle_set.tobytes()
                    for shingle_set in kernels.shingle_sets(
                        text_batch, self.shingle_words
                    )
                ]
            }

        keys = materialize(
            join_evenly(sets.select("set_id", "key"), set_ids, "set_id", "semi")
        )
        first_docs = (
            selective_lookup_join(texts, keys, "key")
            .select("set_id", "text")
            .dropDuplicates(["set_id"])
        )
        full_sets = materialize(
            with_text_columns(first_docs, encode_shingles, "shingles binary").drop(
                "text"
            )
        )
        release(keys)
        return full_sets

    def _unconnected_visitors(
        self, probe_pairs: DataFrame, packed_members: DataFrame, shingles: DataFrame
    ) -> DataFrame:
        """Return, per `host`, the guest family members not already known to be connected to its pivot.

        If a multi-pack guest's pivot equals or links to the host's pivot, all members linked to their own pivot are
        already connected. Only the remaining members of each family need to probe the other family.
        """

        def are_linked(left: pa.Array, right: pa.Array) -> pa.Array:
            pairs = (
                (_decode_shingle_set(a.as_py()), _decode_shingle_set(b.as_py()))
                for a, b in zip(left, right, strict=True)
            )
            return pa.array(
                [
                    meets_jaccard_threshold(
                        len(np.setxor1d(a, b, True)), len(a) + len(b), self.threshold
                    )
                    for a, b in pairs
                ]
            )

        def with_link_flag(pairs: DataFrame, *id_cols: str) -> DataFrame:
            joined = pairs
            for id_col in id_cols:
                joined = lookup_join(
                    joined,
                    shingles.toDF(id_col, f"{id_col}_shingles"),
                    id_col,
                    keys_as_in=pairs,
                )
            is_linked = arrow_udf(are_linked, "boolean")(
                *(f"{id_col}_shingles" for id_col in id_cols)
            )
            return materialize(
                joined.select(*pairs.columns, is_linked.alias("is_linked"))
            )

        multi_pack_pairs = with_link_flag(
            probe_pairs.filter("n_packs > 1"), "host", "guest"
        )
        reversed_pairs = multi_pack_pairs.filter(
            "is_linked AND host != guest"
        ).selectExpr("guest AS host", "host AS guest", "is_linked")
        all_pairs = union_by_name(
            probe_pairs.filter("n_packs = 1"), multi_pack_pairs, reversed_pairs
        ).withColumnRenamed("guest", "pivot")
        partial_probes = all_pairs.filter("is_linked").select("host", "pivot")
        full_probes = all_pairs.filter("is_linked IS NOT TRUE").select("host", "pivot")
        flagged_members = with_link_flag(
            lookup_join(packed_members, partial_probes, "pivot", "semi"),
            "set_id",
            "pivot",
        )
        unlinked_members = lookup_join(
            flagged_members.filter("NOT is_linked").drop("is_linked"),
            partial_probes,
            "pivot",
            "inner",
        )
        probe_sets = materialize(
            union_by_name(
                lookup_join(packed_members, full_probes, "pivot", "inner"),
                unlinked_members,
            )
        )
        release(multi_pack_pairs, flagged_members)
        return probe_sets

    def _compare_tiles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in text_chunk_slices(batch["shingles"])
        )
        assignments = chain.from_iterable(
            map(_TileAssignment, *chunk.to_pydict().values()) for chunk in chunks
        )
        edges = chain.from_iterable(
            self._compare(tile)
            for _, tile in groupby(assignments, lambda assignment: assignment[:3])
        )
        for edge_batch in batched(edges, _EDGES_PER_BATCH):
            yield dict(zip(("a", "b", "n_links"), np.array(edge_batch).T, strict=True))

    def _compare(
        self, tile: Iterator[_TileAssignment]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield enough `(a, b, n_links)` edges to preserve a tile's connectivity. `n_links` counts rows linked to `a`.

        The tile must be sorted by role: the pivot, then the pack's members, then the probe sets, which are streamed.
        """
        pivot = next(tile)
        role_groups = groupby(tile, attrgetter("role"))
        role, assignments = next(role_groups, (None, ()))
        if role != _MEMBER:
            return
        ids, copies, member_shingles = zip(
            *map(attrgetter("set_id", "copies", "shingles"), assignments), strict=True
        )
        pack, copies = DeltaEncodedSets(
            _decode_shingle_set(pivot.shingles),
            list(map(_decode_shingle_set, member_shingles)),
            self.threshold,
        ), np.array(copies)
        # For each member, `representatives` holds the id of a set it is known to be connected to.
        representatives = np.where(pack.links_pivot, pivot.set_id, ids)
        n_links = np.zeros(len(ids), np.int64)

        def merge_components(
            set_id: int, n_copies: int, linked: np.ndarray
        ) -> Iterator[tuple[int, int, int]]:
            if len(linked):
                root, *other_roots = set(representatives[linked].tolist())
                yield set_id, root, copies[linked].sum()
                yield from zip(repeat(set_id), other_roots, repeat(0))
                representatives[
                    np.isin(representatives, other_roots) if other_roots else linked
                ] = root
                n_links[linked] += n_copies

        if pivot.slice == 0:
            for member_idx in np.flatnonzero(~pack.links_pivot | self.count_links):
                linked = pack.linked_members(
                    pack.changes[member_idx], pack.sizes[member_idx]
                )
                yield from merge_components(
                    ids[member_idx],
                    copies[member_idx],
                    linked[linked < member_idx] if self.count_links else linked,
                )
        for assignment in next(role_groups, (None, ()))[1]:
            probe_set = _decode_shingle_set(assignment.shingles)
            yield from merge_components(
                assignment.set_id,
                assignment.copies,
                pack.linked_members(pack.changes_of(probe_set), len(probe_set)),
            )
        yield from zip(ids, representatives, n_links, strict=True)


class _TileAssignment(NamedTuple):
    """A set assigned to the tile identified by (`host`, `pack`, `slice`)."""

    host: int
    pack: int
    slice: int
    role: int
    set_id: int
    copies: int
    shingles: bytes


def _decode_shingle_set(shingles: bytes) -> np.ndarray:
    return np.frombuffer(shingles, np.uint64)


def _encode_counter_blocks(blocks: Iterable[tuple[int, np.ndarray]]) -> Columns:
    """Serialize each counter block using the smallest dtype that fits, skipping all-zero blocks."""
    encoded = {
        block_id: counts.astype(np.min_scalar_type(counts.max())).tobytes()
        for block_id, counts in blocks
        if counts.any()
    }
    return {"slab": list(encoded), "counts": list(encoded.values())}


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with a `set_id`, its first document's `key` and its number of `copies`."""
    profile_aggs = (
        first(name).alias(name) for name in ("size", "prefix", "bitmap", "centrality")
    )
    return materialize(
        profiles.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("key").alias("key"), count("*").alias("copies"), *profile_aggs)
        .withColumn("set_id", monotonically_increasing_id())
    )


def _bitmap_distance(left: str, right: str, *byte_limits: str) -> Column:
    n_bytes = least(length(left), length(right), *byte_limits)
    return arrow_udf(kernels.differing_bits, "bigint").asNondeterministic()(
        left, right, n_bytes
    )


def _split_posting_lists(entries: DataFrame) -> DataFrame:
    """Split posting lists into bounded `indexed` and `probes` partitions, with one row per pair of partitions.

    The smaller set of a matching pair must have `reach >= size`, so only those entries are indexed.
    """

    def partition_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.selectExpr(
            "shingle",
            f"struct(size, reach, pivot) AS {side}",
            f"pmod(xxhash64(pivot, size), n_{side}) AS {side}_part",
            f"explode(sequence(0, n_{other_side} - 1)) AS {other_side}_part",
        )

    return (
        union_by_name(
            partition_and_replicate(
                entries.filter("reach >= size"), "indexed", "probes"
            ),
            partition_and_replicate(entries, "probes", "indexed"),
        )
        .groupBy("shingle", "indexed_part", "probes_part")
        .agg(
            collect_list("indexed").alias("indexed"),
            collect_list("probes").alias("probes"),
        )
        .select("indexed", "probes")
    )


def _assign_tiles(
    tile_counts: DataFrame,
    packed_members: DataFrame,
    probe_sets: DataFrame,
    each_pair_once: bool,
) -> DataFrame:
    """Assign each set to its tiles, with its role in each."""
    exploded_ids = {
        axis: explode(sequence(lit(0), col(f"n_{axis}s") - 1))
        for axis in ("pack", "slice")
    }
    pivots = tile_counts.withColumn("set_id", col("host")).withColumn(
        "pack", exploded_ids["pack"]
    )
    members = lookup_join(
        packed_members.withColumnsRenamed({"pivot": "host", "home": "pack"}),
        tile_counts,
        "host",
        "inner",
    )
    probes = (
        lookup_join(probe_sets, tile_counts, "host")
        .withColumns(
            {
                "slice": expr("pmod(hash(set_id), n_slices)"),
                "pack": exploded_ids["pack"],
            }
        )
        .filter(f"pivot != host OR pack {'<' if each_pair_once else '!='} home")
    )
    dfs_by_role = {_PIVOT: pivots, _MEMBER: members}
    dfs_by_role = {
        role: df.withColumn("slice", exploded_ids["slice"])
        for role, df in dfs_by_role.items()
    } | {_VISITOR: probes}
    return union_by_name(
        *(df.withColumn("role", lit(role)) for role, df in dfs_by_role.items())
    ).select(*_TileAssignment._fields[:-1])


def _label_groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """Map each set's `digest` to its component's smallest document id (`first_id`) and, if counted, its `n_links`."""
    components = connected_components(links.select("a", "b"))
    degrees = links.groupBy(col("a").alias("set_id")).agg(
        F.sum("n_links").alias("n_links")
    )
    set_components = materialize(
        sets.select("set_id", "digest", "copies", "key.doc_id")
        .transform(join_evenly, components.toDF("set_id", "component"), "set_id")
        .filter("component IS NOT NULL OR copies > 1")
        .transform(join_evenly, degrees, "set_id")
        .withColumns(
            {
                "component": nvl("component", "set_id"),
                "n_links": expr("nvl(n_links, 0) + copies - 1"),
            }
        )
    )
    min_doc_ids = set_components.groupBy("component").agg(
        F.min("doc_id").alias("first_id")
    )
    group_labels = materialize(
        lookup_join(set_components, min_doc_ids, "component").select(
            "digest", "first_id", "n_links"
        )
    )
    release(components, set_components)
    return group_labels
