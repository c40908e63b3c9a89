"""Merge-on-read Parquet tables with one row per key, supporting upserts without a full rewrite."""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct
from pyspark.sql.types import StructType

from halfstar.operators.joins import lookup_join, union_by_name
from halfstar.session import create_local_df
from halfstar.storage import files
from halfstar.storage.publish import OutputFolder, TableSpec

MAX_LAYERS = 8


@dataclass(frozen=True)
class KeyedTable:
    """A table that writes each upsert as a layer of changed rows and returns the latest row per key on read.

    Once there are `MAX_LAYERS` layers, the next upsert compacts the small, recent ones. Each upsert is
    committed atomically together with its micro-batch ID. Layers may be `partitioned_by` an integer
    column that is immutable for a given key.

    Compacted layers are retained for `grace_seconds` so that in-flight reads can finish. Their data is then
    deleted, but only if this instance wrote it; layers from earlier runs are never deleted.
    """

    folder: OutputFolder
    keys: Sequence[str]
    schema: str
    partitioned_by: str | None = None
    grace_seconds: float = 3_600
    _last_in_use: dict[str, float] = field(default_factory=dict, init=False, repr=False)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.folder.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, e.g. when it is replayed after a restart."""
        version = self.folder.latest()
        return version is not None and version.notes["last_batch"] >= batch_id

    def read(
        self,
        matching: DataFrame | None = None,
        partitions: Collection[int] | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally pruned to `partitions` and semi-joined with `matching`.

        All columns of `matching` are used as join keys, and each must be immutable for a given table key.
        """
        layers = [self._read_layer(name, partitions) for name, _ in self._state()[0]]
        if matching is not None:
            layers = [
                lookup_join(layer, matching, matching.columns, "semi", null_safe=True)
                for layer in layers
            ]
        return (
            self._merge(layers)
            if layers
            else create_local_df(self.folder.spark, [], self.schema)
        )

    def upsert(self, changes_df: DataFrame, batch_id: int = -1) -> None:
        """Insert or update rows. `changes_df` must contain at most one row per key."""
        layers, last_batch_id = self._state()
        to_compact = []
        if len(layers) >= MAX_LAYERS:
            while layers and (
                len(to_compact) < 2
                or layers[-1][1] <= 2 * sum(n_rows for _, n_rows in to_compact)
            ):
                to_compact.insert(0, layers.pop())
        df = self._merge(
            [
                *(self._read_layer(name) for name, _ in to_compact),
                changes_df.select(self._columns()),
            ]
        )
        metadata = {"layers_below": layers, "last_batch": max(batch_id, last_batch_id)}
        version = self.folder.publish(
            {"rows": TableSpec(df, self.partitioned_by)}, metadata
        )
        self._expire_own_layers(version.name, {name for name, _ in layers + to_compact})

    def _expire_own_layers(self, new_layer: str, previous_layers: set[str]) -> None:
        now = time.monotonic()
        self._last_in_use.update(
            dict.fromkeys(previous_layers & self._last_in_use.keys() | {new_layer}, now)
        )
        for name in [
            name
            for name, last_used in self._last_in_use.items()
            if now - last_used > self.grace_seconds
        ]:
            file_system, hadoop_path = files.resolve_hadoop_path(
                self.folder.spark, self._rows_path(name)
            )
            file_system.delete(hadoop_path, True)
            del self._last_in_use[name]

    def _state(self) -> tuple[list[tuple[str, int]], int]:
        """Return the name and row count of each active layer, oldest first, and the last committed batch ID."""
        version = self.folder.latest()
        if version is None:
            return [], -1
        layers = [
            *version.notes["layers_below"],
            (version.name, version.row_counts["rows"]),
        ]
        return [(name, n_rows) for name, n_rows in layers if n_rows], version.notes[
            "last_batch"
        ]

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _rows_path(self, name: str) -> str:
        return f"{self.folder.path}/{name}/rows"

    def _read_layer(
        self, name: str, partitions: Collection[int] | None = None
    ) -> DataFrame:
        spark = self.folder.spark
        root = self._rows_path(name)
        paths = [root]
        if partitions is not None:
            partition_dirs = {f"{self.partitioned_by}={value}" for value in partitions}
            paths = [
                f"{root}/{child}"
                for child in sorted(
                    partition_dirs.intersection(files.list_names(spark, root))
                )
            ]
        return (
            spark.read.schema(self.schema)
            .option("basePath", root)
            .parquet(*paths)
            .select(self._columns())
        )

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        base_df, *deltas = layers
        if not deltas:
            return base_df
        latest_df = deltas[0]
        if len(deltas) > 1:
            tagged_df = union_by_name(
                *(
                    layer.withColumn("_age", lit(-index))
                    for index, layer in enumerate(deltas)
                )
            )
            latest_df = tagged_df.groupBy(*self.keys).agg(
                min_by(struct(*base_df.columns), "_age").alias("row")
            )
            latest_df = latest_df.select("row.*")
        unchanged_df = lookup_join(
            base_df, latest_df.select(*self.keys), self.keys, "anti", null_safe=True
        )
        return unchanged_df.unionByName(latest_df)


class SummedTable(KeyedTable):
    """A keyed table that sums non-key columns across layers, so an update never has to look up stored values."""

    def _merge(self, layers: list[DataFrame]) -> DataFrame:
        sums = (
            F.sum(name).alias(name) for name in self._columns() if name not in self.keys
        )
        return (
            layers[0]
            if len(layers) == 1
            else union_by_name(*layers).groupBy(*self.keys).agg(*sums)
        )
