"""Versioned output directories with atomic commits, so readers never see partial results.

Each write goes to a new numbered subdirectory and is committed only once its manifest exists:

    report/v000002/_manifest.json
    report/v000002/top_movies/part-*.parquet

A rerun supersedes the result by adding a version, and an interrupted run leaves a directory that readers ignore.
Nothing is overwritten. Concurrent writers to the same directory are not supported.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from halfstar.session import run_concurrently
from halfstar.storage import files
from halfstar.storage.parquet import write_with_metrics
from halfstar.storage.scratch import new_scratch_path

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
_VERSION_PATTERN = re.compile(r"v([0-9]{6,})")


@dataclass(frozen=True)
class TableSpec:
    """A table to publish, with an optional partition column and `measures` to record in the version's `notes`."""

    rows: DataFrame
    partition_by: str | None = None
    measures: Mapping[str, Column] = field(default_factory=dict)


@dataclass(frozen=True)
class Version:
    """A snapshot of a set of Parquet tables, with their schemas, row counts and writer metadata (`notes`)."""

    spark: SparkSession
    path: str
    schemas: dict[str, str]
    row_counts: dict[str, int]
    notes: dict[str, Any]

    @property
    def name(self) -> str:
        """The name of the version's subdirectory."""
        return self.path.rpartition("/")[2]

    def table(self, name: str) -> DataFrame:
        """Read a table from this version."""
        return self.spark.read.schema(self.schemas[name]).parquet(f"{self.path}/{name}")

    def add(self, tables: Mapping[str, DataFrame | TableSpec]) -> None:
        """Write tables concurrently to an uncommitted version."""
        tables = {
            name: table if isinstance(table, TableSpec) else TableSpec(table)
            for name, table in tables.items()
        }
        writes = (
            partial(_write_with_row_count, table, f"{self.path}/{name}")
            for name, table in tables.items()
        )
        for (name, table), metrics in zip(
            tables.items(), run_concurrently(self.spark, *writes), strict=True
        ):
            self.schemas[name] = table.rows.schema.toNullable().toDDL()
            self.row_counts[name] = metrics.pop("_rows")
            self.notes.update(metrics)


class OutputFolder:
    """A directory of numbered versions. The latest committed version is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._last_seen = 0

    @classmethod
    def given_or_new(
        cls, spark: SparkSession, path: str | None, prefix: str
    ) -> OutputFolder:
        """The folder at `path`, or without one a new folder under `spark.checkpoint.dir`."""
        if not path:
            path = new_scratch_path(spark, prefix)
            log.warning(
                "No output folder was given, so the job's tables go to %s", path
            )
        return cls(spark, path)

    def __truediv__(self, name: str) -> OutputFolder:
        return OutputFolder(self.spark, f"{self.path}/{name}")

    def publish(
        self,
        tables: Mapping[str, DataFrame | TableSpec],
        metadata: Mapping[str, Any] | None = None,
        before_commit: Callable[[Version], None] | None = None,
    ) -> Version:
        """Write the tables and commit them as the new current version.

        `before_commit` is called with the written version before it becomes visible to readers. It may add
        tables and files, or raise to abort the commit.
        """
        version = Version(
            self.spark,
            self._version_path(self._last_number() + 1),
            {},
            {},
            dict(metadata or {}),
        )
        version.add(tables)
        if before_commit:
            before_commit(version)
        manifest = {
            "schemas": version.schemas,
            "row_counts": version.row_counts,
            "notes": version.notes,
        }
        files.write_json(self.spark, f"{version.path}/{MANIFEST}", manifest)
        return version

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return filter(
            None, map(self._read_version, sorted(self._numbers(), reverse=True))
        )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        return self._read_version(self._last_number()) or next(self.versions(), None)

    def current(self) -> Version:
        """Return the latest committed version, or raise `FileNotFoundError` if there is none."""
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"Nothing has been published in {self.path}")
        return version

    def version(self, name: str) -> Version:
        """Return the committed version with the given `Version.name`, or raise `FileNotFoundError`."""
        version = self._read_version(int(name.removeprefix("v")))
        if version is None:
            raise FileNotFoundError(f"{name} has not been published in {self.path}")
        return version

    def _read_version(self, number: int) -> Version | None:
        path = self._version_path(number)
        if not files.exists(self.spark, f"{path}/{MANIFEST}"):
            return None
        return Version(
            self.spark, path, **files.read_json(self.spark, f"{path}/{MANIFEST}")
        )

    def _last_number(self) -> int:
        """Return the highest version number, whether committed or not.

        Lists the directory once and then probes for newer versions, since a long-running stream creates very many.
        """
        self._last_seen = self._last_seen or max(self._numbers(), default=0)
        while files.exists(self.spark, self._version_path(self._last_seen + 1)):
            self._last_seen += 1
        return self._last_seen

    def _numbers(self) -> list[int]:
        matches = map(
            _VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.path)
        )
        return [int(match[1]) for match in matches if match]

    def _version_path(self, number: int) -> str:
        return f"{self.path}/v{number:06d}"


def _write_with_row_count(table: TableSpec, path: str) -> dict[str, Any]:
    # Coalesce small local DataFrames into a single file to preserve row order.
    df = table.rows.coalesce(1) if table.rows.isLocal() else table.rows
    if table.partition_by:
        df = df.hint("rebalance", table.partition_by)
    return write_with_metrics(
        df, path, {"_rows": count("*"), **table.measures}, table.partition_by
    )
