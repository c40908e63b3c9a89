"""Ingestion of text lines and zip archives into typed tables, with invalid input quarantined."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.ranking import add_row_number
from halfstar.operators.sizing import repartition_to_cores
from halfstar.sources.archives import EXPORT_MEMBERS, Members, explode_blocks, unpack
from halfstar.sources.lines import (
    MOVIE_FIELDS,
    RATING_FIELDS,
    deduplicate_movies,
    parse_movie_lines,
    parse_rating_lines,
)
from halfstar.storage.publish import OutputFolder, TableSpec, Version
from halfstar.storage.scratch import (
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

log = logging.getLogger(__name__)

# The key includes the load number because a later load may reprocess the same archive.
_ARCHIVE_LOAD_KEYS = ["archive_id", "load_no"]
_ARCHIVE_SCHEMA = "archive_id: bigint, modified_at: timestamp, length: bigint, problem: string, load_no: int"


@dataclass(frozen=True)
class Export:
    """All loads published to a folder, newest first.

    Each load contains the archives that were new, modified or repaired at the time, and lists their superseded
    versions in its `replaced` table.
    """

    loads: list[Version]

    def ratings(self) -> DataFrame:
        """Return the accepted rating lines as typed rows, with their `archive_id` and `load_no`."""
        return (
            self._current("rating_lines")
            .filter("problem IS NULL")
            .select(*_ARCHIVE_LOAD_KEYS, *RATING_FIELDS)
        )

    def catalog(self) -> DataFrame:
        """Return one row per movie, keeping the first occurrence by archive ID and line number."""
        return deduplicate_movies(
            self._current("movie_lines"), ["archive_id", "line_no"]
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected lines and unreadable archives, with their source and `problem`."""
        lines_df = union_by_name(
            self._current("rating_lines"), self._current("movie_lines")
        )
        unreadable_df = (
            self.archives()
            .dropna(subset="problem")
            .select("archive_id", "file_name", "problem")
        )
        return union_by_name(rejected_rows(lines_df).drop("load_no"), unreadable_df)

    def archives(self) -> DataFrame:
        """Return the latest record for each archive, with `problem` set if it was unreadable."""
        return self._current("archives")

    def load_names(self) -> list[str]:
        """Return the load names, which downstream outputs record to check later whether they are stale."""
        return [load.name for load in self.loads]

    def without_replaced(self, df: DataFrame) -> DataFrame:
        """Keep only the rows from the latest load of each archive."""
        replacing_loads = [load for load in self.loads if load.row_counts["replaced"]]
        return (
            lookup_join(
                df,
                _read_versions(replacing_loads, "replaced"),
                _ARCHIVE_LOAD_KEYS,
                "anti",
            )
            if replacing_loads
            else df
        )

    def _current(self, table_name: str) -> DataFrame:
        return self.without_replaced(_read_versions(self.loads, table_name))


def load_rating_lines(lines_df: DataFrame, folder: OutputFolder) -> Version:
    """Publish the `accepted` lines as typed rows, and the `rejected` lines with their raw text and rejection reason.

    `lines_df` has `file_name` and `raw_line` columns, and comes from a table or from `read_text_lines`.
    """
    parsed_df = parse_rating_lines(lines_df)
    version = folder.publish(
        {"accepted": accepted_rows(parsed_df), "rejected": rejected_rows(parsed_df)}
    )
    log.info(
        "Loaded %(accepted)d rating lines and rejected %(rejected)d", version.row_counts
    )
    return version


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid parsed rating lines, without their raw text."""
    return parsed_df.filter(col("problem").isNull()).drop(
        "file_name", "raw_line", "problem"
    )


def rejected_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed rating lines, with their source, raw text and rejection reason."""
    return parsed_df.filter(col("problem").isNotNull()).drop(*RATING_FIELDS)


def extract_lines(
    archives: DataFrame, folder: OutputFolder, members: Members = EXPORT_MEMBERS
) -> DataFrame:
    """Return the numbered lines of the archive members. Unreadable archives are published and logged."""
    blocks_df, unreadable_df = unpack(repartition_to_cores(archives), members)
    version = folder.publish({"unreadable_archives": unreadable_df})
    _warn_if_unreadable(
        version.row_counts["unreadable_archives"], f"{version.path}/unreadable_archives"
    )
    return explode_blocks(blocks_df)


@scratch_scope()
def load_archives(
    archives: DataFrame, folder: OutputFolder, members: Members = EXPORT_MEMBERS
) -> Export:
    """Atomically load the archives that are not yet in the folder.

    `archives` is a table with `archive_id`, `file_name` and `zip_bytes`, or comes from `read_zip_files`.
    Each load records its archives, so reruns are idempotent. Unreadable archives are always retried, and a file
    whose length or modification time has changed keeps its ID and replaces its earlier rows. Loads that used
    different member names are ignored, so a run with mistyped names can simply be repeated.
    """
    previous_export = Export(
        [load for load in folder.versions() if load.notes["members"] == list(members)]
    )
    pending_df, metrics = materialize_with_metrics(
        _list_pending_archives(archives, previous_export),
        n=F.count("*"),
        n_retries=count_if("is_retry"),
    )
    if previous_export.loads and not metrics["n"]:
        return previous_export
    if "archive_id" in archives.columns:
        to_load_df = lookup_join(archives, pending_df, "archive_id", "semi")
    else:
        to_load_df = lookup_join(
            archives, pending_df.select("file_name", "archive_id"), "file_name", "inner"
        )
    blocks_df, unreadable_df = unpack(repartition_to_cores(to_load_df), members)
    if (
        previous_export.loads
        and metrics["n"] == metrics["n_retries"] == unreadable_df.count()
    ):
        return previous_export

    load_columns = {"load_no": lit(len(previous_export.loads))}
    rating_blocks_df, movie_blocks_df = (
        blocks_df.filter(col("member_name") == member) for member in members
    )
    movie_lines_df = parse_movie_lines(explode_blocks(movie_blocks_df))
    tables = {
        "archives": join_evenly(
            pending_df.drop("load_no", "is_retry"),
            unreadable_df.drop("file_name"),
            "archive_id",
        ),
        "rating_lines": _parse_compactly(
            explode_blocks(repartition_to_cores(rating_blocks_df))
        ),
        "movie_lines": movie_lines_df.withColumn(
            "problem", when(isnull("movie_id"), "bad_id")
        ).drop(*MOVIE_FIELDS),
    }
    table_specs = {
        name: TableSpec(
            df.withColumns(load_columns),
            measures={f"rejected_{name}": F.count("problem")},
        )
        for name, df in tables.items()
    }
    load = folder.publish(
        table_specs | {"replaced": pending_df.select(_ARCHIVE_LOAD_KEYS).dropna()},
        {"members": list(members)},
    )
    _warn_if_unreadable(load.notes["rejected_archives"], f"{load.path}/archives")
    if load.row_counts["rating_lines"] == load.notes["rejected_rating_lines"]:
        log.warning(
            "None of the new archives has ratings in a member named %s", members.ratings
        )
    return Export([load, *previous_export.loads])


def ingest(
    archives: DataFrame, folder: OutputFolder, members: Members = EXPORT_MEMBERS
) -> DataFrame:
    """Load new archives under `loads`, and return all ratings with title and genres, as stored under `joined`.

    Each run adds a version with only the new ratings, plus the earlier ratings of movies whose catalog entry changed.
    Those movies are recorded in `relisted`, which invalidates their rows in earlier versions.
    """
    export = load_archives(archives, folder / "loads", members)
    versions = [
        version
        for version in (folder / "joined").versions()
        if version.notes["members"] == list(members)
    ]
    if (n_joined := versions[0].notes["n_loads"] if versions else 0) < len(
        export.loads
    ):
        versions.insert(0, _join_new_loads(export, n_joined, folder / "joined"))

    ratings_df = export.without_replaced(_read_versions(versions, "ratings"))
    if versions_with_changes := [
        version for version in versions if version.row_counts["relisted"]
    ]:
        changes_df = (
            _read_versions(versions_with_changes, "relisted")
            .groupBy("movie_id")
            .agg(F.max("as_of").alias("relisted_as_of"))
        )
        ratings_df = lookup_join(ratings_df, changes_df, "movie_id").filter(
            "as_of >= coalesce(relisted_as_of, 0)"
        )
    return ratings_df.select("archive_id", *RATING_FIELDS, "title", "genres")


@scratch_scope()
def _join_new_loads(export: Export, n_joined: int, folder: OutputFolder) -> Version:
    catalog_df = materialize(export.catalog())
    n_loads = len(export.loads)
    ratings_df = Export(export.loads[: n_loads - n_joined]).ratings()
    relisted_df = catalog_df.select("movie_id").limit(0)
    if n_joined:
        previous_export = Export(export.loads[-n_joined:])
        entry_counts_df = (
            union_by_name(catalog_df, previous_export.catalog())
            .groupBy(*catalog_df.columns)
            .count()
        )
        changed_movies_df = (
            entry_counts_df.filter("count = 1").select("movie_id").distinct()
        )
        relisted_df, metrics = materialize_with_metrics(
            changed_movies_df, n=F.count("*")
        )
        if metrics["n"]:
            ratings_df = union_by_name(
                ratings_df,
                lookup_join(
                    export.without_replaced(previous_export.ratings()),
                    relisted_df,
                    "movie_id",
                    "semi",
                ),
            )
    tables = {
        "ratings": lookup_join(ratings_df, catalog_df, "movie_id"),
        "relisted": relisted_df,
    }
    return folder.publish(
        {name: df.withColumn("as_of", lit(n_loads)) for name, df in tables.items()},
        {"members": export.loads[0].notes["members"], "n_loads": n_loads},
    )


def _read_versions(versions: list[Version], table_name: str) -> DataFrame:
    reader = versions[0].spark.read.schema(versions[0].schemas[table_name])
    return reader.parquet(*(f"{version.path}/{table_name}" for version in versions))


def _parse_compactly(lines_df: DataFrame) -> DataFrame:
    """Parse once for both accepted and rejected rows, keeping the raw text only for the rejected ones."""
    return parse_rating_lines(lines_df).withColumn(
        "raw_line", when(col("problem").isNotNull(), col("raw_line"))
    )


def _list_pending_archives(archives: DataFrame, previous_export: Export) -> DataFrame:
    """Return metadata for the archives to load. Known ones have their last `load_no`, and `is_retry` if unchanged.

    Archives from a table are keyed by ID, and standalone files by path. New files are assigned the next IDs in
    order of modification time.
    """
    join_key = "archive_id" if "archive_id" in archives.columns else "file_name"
    fingerprint_columns = ["modified_at", "length"] if join_key == "file_name" else []
    listing_df = archives.select(
        *dict.fromkeys([join_key, "file_name"]), *fingerprint_columns
    )
    if previous_export.loads:
        known_df = previous_export.archives().select(
            join_key, struct("*").alias("known")
        )
        listing_df = join_evenly(listing_df, known_df, join_key)
    else:
        listing_df = listing_df.withColumn(
            "known", lit(None).cast(f"struct<{_ARCHIVE_SCHEMA}>")
        )
    is_unchanged = " AND ".join(
        [
            "known IS NOT NULL",
            *(f"{name} <=> known.{name}" for name in fingerprint_columns),
        ]
    )
    listing_df = listing_df.selectExpr(
        "*", "known.load_no", f"{is_unchanged} AS is_retry"
    )
    pending_df = listing_df.filter("NOT is_retry OR known.problem IS NOT NULL")
    if join_key == "file_name":
        max_id = (
            previous_export.archives().agg(F.max("archive_id")).first()[0]
            if previous_export.loads
            else None
        )
        pending_df = add_row_number(
            pending_df, [isnotnull("known"), "modified_at", "file_name"], "archive_id"
        )
        pending_df = pending_df.withColumn(
            "archive_id",
            coalesce("known.archive_id", col("archive_id") + (max_id or 0)),
        )
    return pending_df.drop("known")


def _warn_if_unreadable(count: int, path: str) -> None:
    if count:
        log.warning("%d archives could not be read; see %s", count, path)
