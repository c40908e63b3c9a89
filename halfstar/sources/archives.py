"""Read zip archives as text lines.

An archive is a row with either inline `zip_bytes` or just the `file_name` of a stored file. Stored files are never
loaded whole. One task reads the central directory, then the members are distributed across tasks that each fetch
only their byte range and decompress it as a stream. Files can therefore be any size while a task holds only a few MB.

Python only decompresses the members and splits them into line-aligned blocks. The blocks can then be repartitioned
across the cluster, and are split and parsed in the JVM, so one huge member doesn't become a straggler.
"""

from __future__ import annotations

import io
import lzma
import math
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import IO, Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, expr, posexplode, split, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.operators.joins import join_evenly, lookup_join, union_by_name
from halfstar.operators.ranking import add_row_number
from halfstar.session import register_pickle_by_value
from halfstar.sources.ranges import can_read_ranges, open_ranged
from halfstar.storage.files import qualify_path
from halfstar.storage.scratch import materialize, materialize_with_metrics

register_pickle_by_value(__name__)

# Spark reads Parquet in batches of 4,096 rows, so that many blocks must fit comfortably in memory.
BLOCK_BYTES = 1 << 14
# Members of at least this uncompressed size get a dedicated task. Smaller ones share tasks of about this size.
TASK_BYTES = 32 << 20

_ORIGIN = "archive_id bigint, file_name string, member_name string"
BLOCK_SCHEMA = f"{_ORIGIN}, first_line_no bigint, text string, problem string"
MEMBER_SCHEMA = f"{_ORIGIN}, method string, stored_bytes bigint, n_bytes bigint, bytes_before bigint, crc32 bigint, problem string"

_BATCH_BYTES = 1 << 22
_BYTES_PER_ROW = 256
_DIRECTORY_REQUEST_BYTES = 1 << 16
# Opening a member costs about as much as decompressing this many bytes.
_BYTES_PER_OPENING = 1 << 16
# A central directory that reports a larger size is treated as corrupt.
_MAX_ARCHIVE_BYTES = 1 << 48

# Supported compression methods, keyed by zip method ID.
_METHODS = {0: "stored", 8: "deflated", 12: "bzip2", 14: "lzma"}

# Exceptions that zipfile raises on corrupt, encrypted or unsupported input.
_UNREADABLE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    KeyError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_Row = dict[str, Any]


class Members(NamedTuple):
    """Full paths of the two members in an export archive."""

    ratings: str = "export/ratings.dat"
    movies: str = "export/movies.dat"


EXPORT_MEMBERS = Members()


class UnpackResult(NamedTuple):
    """Line `blocks` from the valid archives, and the `unreadable` archives with their error in `problem`."""

    blocks: DataFrame
    unreadable: DataFrame


def read_zip_files(spark: SparkSession, folder: str, whole: bool = False) -> DataFrame:
    """List the `*.zip` files under a folder as `file_name` (full path), `modified_at` and `length`, without opening them.

    Tasks read them later through Arrow filesystems. If Arrow can't access the storage, or `whole` is set, the rows also
    include `zip_bytes` from Spark's binaryFile reader, which has a 2 GB file limit. Empty files have a null `modified_at`.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.zip", recursiveFileLookup=True)
        .load(folder)
    )
    files = binary_files.selectExpr(
        "path AS file_name",
        "modificationTime AS modified_at",
        "length",
        "content AS zip_bytes",
    )
    if not whole and can_read_ranges(qualify_path(spark, folder)):
        files = files.drop("zip_bytes")
    # Spark's reader skips empty files, so recover them from its file listing.
    empty_files = join_evenly(
        _listed_files(binary_files), files.select("file_name"), "file_name", "anti"
    )
    return union_by_name(
        files, materialize(empty_files.selectExpr("file_name", "0L AS length"))
    )


def list_members(archives: DataFrame) -> DataFrame:
    """Return one row per member from each archive's central directory, without decompressing or verifying any data.

    `n_bytes` is the uncompressed size, and `bytes_before` is the total uncompressed size of the preceding members.
    An archive with an unreadable directory gets a single row with the error in `problem` instead.
    """
    return _map_partitions(
        _select_source_columns(archives), _read_directories, MEMBER_SCHEMA
    )


def unpack(
    archives: DataFrame, members: Sequence[str] = EXPORT_MEMBERS
) -> UnpackResult:
    """Decompress the given members of each archive once, and materialize them as blocks of lines.

    A null or corrupt archive produces no blocks, even if the corruption is only detected at the end of another
    member. The other members are therefore also read, only to verify their checksums.
    """
    options = {"wanted": tuple(members), "block_bytes": BLOCK_BYTES}
    if "zip_bytes" in archives.columns:
        blocks = _map_partitions(
            _select_source_columns(archives),
            partial(_inflate_archives, **options),
            BLOCK_SCHEMA,
        )
    else:
        partitioned, listing_errors = partition_members(list_members(archives))
        blocks = union_by_name(
            _map_partitions(
                partitioned, partial(_inflate_members, **options), BLOCK_SCHEMA
            ),
            listing_errors,
        )
    blocks = materialize(blocks)
    errors = (
        blocks.dropna(subset="problem")
        .groupBy("archive_id", "file_name")
        .agg(F.min("problem").alias("problem"))
    )
    unreadable = materialize(errors)
    return UnpackResult(
        lookup_join(
            blocks.drop("problem"),
            unreadable.select("archive_id"),
            "archive_id",
            "anti",
        ),
        unreadable,
    )


def partition_members(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repartition the output of `list_members` into one partition per task, and return its error rows separately.

    Each large member gets a dedicated task. Adjacent small members are colocated so that a central directory is read
    once per task, while an archive with many small members is still spread across many tasks.
    """
    is_large = col("n_bytes") >= TASK_BYTES
    listing, metrics = materialize_with_metrics(
        members,
        n_large=count_if(is_large),
        n_small=count_if(~is_large),
        small_bytes=F.sum(when(~is_large, col("n_bytes") + _BYTES_PER_OPENING)),
    )
    n_cores = members.sparkSession.sparkContext.defaultParallelism
    n_shared_tasks = max(
        1,
        min(n_cores, metrics["n_small"]),
        math.ceil((metrics["small_bytes"] or 0) / TASK_BYTES),
    )
    shared_task = expr(
        f"pmod(hash(archive_id) + bytes_before div {TASK_BYTES}, {n_shared_tasks})"
    )
    assigned = listing.where(~is_large).withColumn("task", shared_task)
    if metrics["n_large"]:
        # Schedule the largest members first, since they take the longest.
        large_members = add_row_number(
            listing.where(is_large),
            [desc("n_bytes"), "archive_id", "member_name"],
            "task",
        )
        large_task_id = col("task") - 1
        small_task_id = col("task") + metrics["n_large"]
        assigned = union_by_name(
            large_members.withColumn("task", large_task_id),
            assigned.withColumn("task", small_task_id),
        )
    assigned = assigned.repartitionById(
        metrics["n_large"] + n_shared_tasks, col("task").cast("int")
    )
    sorted_members = assigned.sortWithinPartitions("archive_id", "bytes_before")
    listing_errors = listing.dropna(subset="problem").select(
        "archive_id", "file_name", "problem"
    )
    return (
        sorted_members.select("archive_id", "file_name", "member_name"),
        listing_errors,
    )


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks to one row per line: `archive_id`, `file_name`, `member_name`, 1-based `line_no` and `raw_line`."""
    source_cols = ["archive_id", "file_name", "member_name"]
    lines = blocks.select(
        *source_cols,
        "first_line_no",
        posexplode(split("text", "\n")).alias("at", "raw_line"),
    )
    return lines.select(
        *source_cols, (col("first_line_no") + col("at")).alias("line_no"), "raw_line"
    )


def _listed_files(df: DataFrame) -> DataFrame:
    """Return the input files of `df` as a `file_name` column, without creating a Python object per file."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_expr = (
        "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^:]+):///', '$1:/')"
    )
    return DataFrame(uris.toDF(), spark).selectExpr(f"{path_expr} AS file_name")


def _select_source_columns(archives: DataFrame) -> DataFrame:
    return archives.select(
        "archive_id", "file_name", *{"zip_bytes"}.intersection(archives.columns)
    )


def _map_partitions(
    rows: DataFrame, work: Callable[[Iterator[_Row]], Iterator[_Row]], schema: str
) -> DataFrame:
    """Stream each partition's rows through `work`, and emit the output in size-bounded Arrow batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in work(
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            buffer.append(row)
            buffered_bytes += _BYTES_PER_ROW + len(row.get("text", ""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return rows.mapInArrow(process_batches, schema)


def _read_directories(archives: Iterator[_Row]) -> Iterator[_Row]:
    for archive in archives:
        yield from _read_archive(archive, _describe_members, _DIRECTORY_REQUEST_BYTES)


def _inflate_archives(archives: Iterator[_Row], **options: Any) -> Iterator[_Row]:
    for archive in archives:
        yield from _read_archive(
            archive,
            lambda zip_file: _inflate_archive(
                zip_file, dict.fromkeys(zip_file.namelist()), **options
            ),
        )


def _inflate_members(members: Iterator[_Row], **options: Any) -> Iterator[_Row]:
    for (archive_id, file_name), rows in groupby(
        members, itemgetter("archive_id", "file_name")
    ):
        inflate = partial(
            _inflate_archive, names=map(itemgetter("member_name"), rows), **options
        )
        yield from _read_archive(
            {"archive_id": archive_id, "file_name": file_name}, inflate
        )


def _read_archive(
    archive: _Row,
    read_fn: Callable[[zipfile.ZipFile], Iterable[_Row]],
    request_bytes: int = _BATCH_BYTES,
) -> Iterator[_Row]:
    """Yield the rows from `read_fn` tagged with their source archive, ending with an error row if reading fails."""
    source_fields = {
        "archive_id": archive["archive_id"],
        "file_name": archive["file_name"],
    }
    try:
        with _open_bytes(archive, request_bytes) as file:
            if not file.seek(0, io.SEEK_END):
                yield source_fields | {"problem": "no content"}
                return
            with zipfile.ZipFile(file) as zip_file:
                yield from (source_fields | row for row in read_fn(zip_file))
    except _UNREADABLE as error:
        yield source_fields | {"problem": f"not a readable zip: {error}"}


def _open_bytes(archive: _Row, request_bytes: int) -> IO[bytes]:
    if "zip_bytes" in archive:
        return io.BytesIO(archive["zip_bytes"])
    return open_ranged(archive["file_name"], request_bytes)


def _describe_members(archive: zipfile.ZipFile) -> list[_Row]:
    member_rows, bytes_before = [], 0
    for entry in sorted(
        map(archive.getinfo, set(archive.namelist())),
        key=lambda entry: entry.header_offset,
    ):
        if (
            max(entry.compress_size, bytes_before + entry.file_size)
            > _MAX_ARCHIVE_BYTES
        ):
            raise zipfile.BadZipFile(f"Impossible size of {entry.filename!r}")
        member_rows.append(
            {
                "member_name": entry.filename,
                "method": _METHODS.get(entry.compress_type, "unknown"),
                "stored_bytes": entry.compress_size,
                "n_bytes": entry.file_size,
                "bytes_before": bytes_before,
                "crc32": entry.CRC,
            }
        )
        bytes_before += entry.file_size
    return member_rows


def _inflate_archive(
    archive: zipfile.ZipFile,
    names: Iterable[str],
    wanted: Sequence[str],
    block_bytes: int,
) -> Iterator[_Row]:
    """Read each member in `names` to EOF to verify its checksum, yielding blocks only for those in `wanted`."""
    for name in names:
        with archive.open(name) as stream:
            for line_no, text in (
                _read_blocks(stream, block_bytes) if name in wanted else ()
            ):
                yield {"member_name": name, "first_line_no": line_no, "text": text}
            while stream.read(_BATCH_BYTES):
                continue


def _read_blocks(stream: IO[bytes], block_bytes: int) -> Iterator[tuple[int, str]]:
    """Yield `(first_line_no, text)` for each block of complete, LF-separated lines."""
    line_no = 1
    while block := stream.read(block_bytes) + stream.readline():
        text = (
            block.replace(b"\r\n", b"\n")
            .removesuffix(b"\n")
            .decode("utf-8", errors="replace")
        )
        yield line_no, text
        line_no += text.count("\n") + 1
