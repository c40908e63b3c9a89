"""Tests for reading individual zip members by byte range. All lines and corrupt archives are synthetic."""

import io
import random
import tracemalloc
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import collect_list, expr, regexp_extract, spark_partition_id

from halfstar.plans import ingest
from halfstar.queries import ingestion
from halfstar.session import settings
from halfstar.sources import archives, ranges
from halfstar.sources.tables import read_table
from tests.helpers import assert_same_rows, load, losing_shuffles, rows, zip_bytes

RATINGS, MOVIES = archives.EXPORT_MEMBERS


@pytest.fixture
def as_files(spark, tmp_path):
    """Return a function that writes archives keyed by ID as zip files and lists them in a DataFrame with those IDs."""

    def write_and_list(contents_by_id, **options):
        for archive_id, content in contents_by_id.items():
            (tmp_path / f"{archive_id}.zip").write_bytes(content or b"")
        archive_id = regexp_extract("file_name", r"(\d+)\.zip$", 1).cast("bigint")
        return archives.read_zip_files(spark, str(tmp_path), **options).withColumn(
            "archive_id", archive_id
        )

    return write_and_list


def unpack_archives(zips):
    blocks, unreadable = archives.unpack(zips)
    return archives.explode_blocks(blocks).drop("file_name"), rows(
        unreadable.select("archive_id")
    )


@pytest.mark.parametrize("whole", [False, True])
def test_zip_files_and_binary_column_yield_same_lines(spark, data, as_files, whole):
    table = load(data, "export_archives")
    zips = as_files(
        dict(zip(table.archive_id, table.zip_bytes, strict=True)), whole=whole
    )
    assert ("zip_bytes" in zips.columns) == whole
    (lines, unreadable), expected = unpack_archives(zips), unpack_archives(
        read_table(spark, data, "export_archives")
    )
    assert_same_rows(lines, expected[0])
    assert unreadable == expected[1]


def test_member_list_matches_zip_central_directories(spark, data):
    expected, corrupt = [], []
    for archive_id, file_name, content in load(data, "export_archives").itertuples(
        index=False
    ):
        if not zipfile.is_zipfile(io.BytesIO(content)):
            corrupt.append((archive_id, None, False))
            continue
        for info in zipfile.ZipFile(io.BytesIO(content)).infolist():
            metadata = (
                "deflated" if info.compress_type else "stored",
                info.compress_size,
                info.file_size,
                info.CRC,
            )
            expected.append(
                (
                    archive_id,
                    file_name,
                    info.filename,
                    *metadata,
                    None,
                    info.filename in (RATINGS, MOVIES),
                )
            )
    members = ingestion.archive_members(spark, data)
    assert rows(members.filter("problem IS NULL")) == sorted(expected)
    assert rows(
        members.dropna(subset="problem").select(
            "archive_id", "member_name", "is_wanted"
        )
    ) == sorted(corrupt)


def test_large_members_get_own_partition_and_small_members_are_balanced(
    as_files, monkeypatch
):
    monkeypatch.setattr(archives, "TASK_BYTES", 200_000)
    large = {RATINGS: "r" * 900_000, MOVIES: "m" * 200_000, "notes": "n"}
    zips = as_files(
        {
            1: zip_bytes(large),
            2: zip_bytes({f"part{n:02}": "p" * 20_000 for n in range(60)}),
            3: b"junk",
        }
    )
    partitioned, unreadable = archives.partition_members(archives.list_members(zips))
    partitions = dict(
        partitioned.groupBy(spark_partition_id())
        .agg(collect_list("member_name"))
        .collect()
    )
    assert (partitions.pop(0), partitions.pop(1)) == ([RATINGS], [MOVIES])
    small_member_groups = sorted(
        sorted(set(names) - {"notes"})
        for names in partitions.values()
        if names != ["notes"]
    )
    assert small_member_groups == [
        [f"part{tens}{ones}" for ones in range(10)] for tens in range(6)
    ]
    assert rows(unreadable.select("archive_id")) == [(3,)]


def test_corruption_found_by_one_task_rejects_the_whole_archive(
    spark, as_files, monkeypatch
):
    monkeypatch.setattr(archives, "TASK_BYTES", 1)
    valid = zip_bytes(
        {RATINGS: "1::2::3::4\n", MOVIES: "2::Two::War", "notes": "remarks"},
        zipfile.ZIP_STORED,
    )
    corrupted_twice = valid.replace(b"remarks", b"remarkz").replace(b"Two", b"Too")
    zips = as_files(
        dict(
            enumerate(
                [
                    valid,
                    valid.replace(b"remarks", b"remarkz"),
                    corrupted_twice,
                    valid[:-5],
                    b"",
                ]
            )
        )
    )
    with losing_shuffles(spark):
        lines, unreadable = unpack_archives(zips)
    assert rows(lines) == [(0, MOVIES, 1, "2::Two::War"), (0, RATINGS, 1, "1::2::3::4")]
    assert unreadable == [(1,), (2,), (3,), (4,)]


def test_randomly_corrupted_archives_are_read_correctly_or_rejected(table, as_files):
    rng = random.Random(3)
    text = "\n".join(f"{n}::2::3::4" for n in range(5))
    contents = {}
    for archive_id in range(400):
        compression = rng.choice(
            [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2]
        )
        content = bytearray(zip_bytes({RATINGS: text}, compression))
        content[rng.randrange(len(content))] = rng.choice([0, 255, rng.randrange(256)])
        contents[archive_id] = bytes(content)
    lines, unreadable = unpack_archives(as_files(contents))
    assert 100 < len(unreadable) < 400
    expected_lines = [(RATINGS, *line) for line in enumerate(text.split("\n"), 1)]
    assert rows(lines.drop("archive_id").distinct()) == expected_lines
    assert rows(lines.groupBy("archive_id").count().select("count").distinct()) == [
        (5,)
    ]
    zip_table = table(
        "export_archives",
        [(archive_id, "a.zip", content) for archive_id, content in contents.items()],
    )
    assert unreadable == unpack_archives(zip_table)[1]


def test_loads_zip64_file_larger_than_4_gb(spark, tmp_path, folder):
    (tmp_path / "zips").mkdir()
    with open(tmp_path / "zips" / "huge.zip", "wb") as file:
        # Write the members after a sparse region, which uses no disk space but forces ZIP64 offsets.
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(RATINGS, "1::5::4::9")
            archive.writestr(MOVIES, "5::Five (2005)::War")
    zips = archives.read_zip_files(spark, str(tmp_path / "zips"))
    assert rows(ingest.ingest(zips, folder)) == [
        (1, 1, 5, 4.0, 9, "Five (2005)", "War")
    ]


@pytest.fixture(scope="module")
def large_file(tmp_path_factory):
    """Return the path to a 64 MB archive that consists almost entirely of one member."""
    path = tmp_path_factory.mktemp("large") / "large.zip"
    path.write_bytes(
        zip_bytes(
            {RATINGS: f"1::5::4::{'9':>118}\n" * (1 << 19), MOVIES: "5::Five"},
            zipfile.ZIP_STORED,
        )
    )
    return path


def test_loads_archive_larger_than_binary_file_max_length(spark, large_file, folder):
    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": 1 << 20}):
        loaded = ingest.ingest(
            archives.read_zip_files(spark, str(large_file.parent)), folder
        )
        assert rows(loaded.groupBy("ts", "title").count()) == [(9, "Five", 1 << 19)]


def test_task_reads_only_its_byte_range_with_bounded_memory(large_file, monkeypatch):
    read_sizes = []
    original_readinto = ranges._RangedFile.readinto

    def readinto_spy(file, buffer):
        read_sizes.append(original_readinto(file, buffer))
        return read_sizes[-1]

    def count_decompressed_bytes(member_name):
        read_sizes.clear()
        member = {
            "archive_id": 1,
            "file_name": f"file:{large_file}",
            "member_name": member_name,
        }
        blocks = archives._inflate_members(
            iter([member]), wanted=[member_name], block_bytes=archives.BLOCK_BYTES
        )
        return sum(len(block["text"]) + 1 for block in blocks)

    monkeypatch.setattr(ranges._RangedFile, "readinto", readinto_spy)
    assert count_decompressed_bytes(MOVIES) == 8 and sum(read_sizes) < 1_000
    tracemalloc.start()
    try:
        assert count_decompressed_bytes(RATINGS) == 64 << 20
        assert tracemalloc.get_traced_memory()[1] < 10 << 20
    finally:
        tracemalloc.stop()


def test_storage_error_fails_job_instead_of_marking_archive_unreadable(table, tmp_path):
    missing_zip = table(
        "archive_id bigint, file_name string",
        [(1, Path(tmp_path, "gone.zip").as_uri())],
    )
    with pytest.raises(Exception, match="Could not open"):
        archives.unpack(missing_zip)


def test_falls_back_to_spark_for_scheme_unsupported_by_arrow(as_files, monkeypatch):
    monkeypatch.delitem(ranges.ARROW_SCHEMES, "file")
    zips = as_files({1: zip_bytes({RATINGS: "1::2::3::4"}), 2: b""})
    lines, unreadable = unpack_archives(zips)
    assert (rows(lines), unreadable) == ([(1, RATINGS, 1, "1::2::3::4")], [(2,)])


def test_falls_back_to_spark_for_viewfs_mount(spark, tmp_path):
    (tmp_path / "a.zip").write_bytes(zip_bytes({RATINGS: "1::2::3::4"}))
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.exports.link./zips", tmp_path.as_uri()
    )
    zips = archives.read_zip_files(spark, "viewfs://exports/zips").withColumn(
        "archive_id", expr("1L")
    )
    lines, unreadable = unpack_archives(zips)
    assert (rows(lines), unreadable) == ([(1, RATINGS, 1, "1::2::3::4")], [])


def test_directory_without_archives_loads_no_rows(as_files, folder):
    assert ingest.ingest(as_files({}).drop("archive_id"), folder).count() == 0
