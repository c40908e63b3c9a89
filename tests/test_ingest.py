"""Tests for text and zip archive ingestion. The malformed lines and corrupt archives are synthetic."""

import io
import os
import re
import zipfile
from collections import Counter
from pathlib import Path

import pytest

from halfstar.plans import ingest
from halfstar.queries import ingestion
from halfstar.sources import archives
from halfstar.sources.lines import (
    parse_movie_lines,
    parse_rating_lines,
    read_text_lines,
)
from halfstar.sources.tables import read_table
from tests.helpers import load, rows, stop_before_commit, zip_bytes

RATINGS, MOVIES = archives.EXPORT_MEMBERS
VALID_LINE_PATTERN = re.compile(
    r" *([0-9]{1,18}) *:: *([0-9]{1,18}) *:: *([0-9]+(?:\.[0-9]+)?) *:: *([0-9]{0,18}) *"
)


def read_reference_lines(data_dir):
    records = []
    for archive_id, _, content in sorted(
        load(data_dir, "export_archives").itertuples(index=False)
    ):
        if content is not None and zipfile.is_zipfile(io.BytesIO(content)):
            archive = zipfile.ZipFile(io.BytesIO(content))
            for member in {RATINGS, MOVIES} & set(archive.namelist()):
                *lines, tail = re.split(r"\r?\n", archive.read(member).decode())
                records += [
                    (archive_id, member, *line)
                    for line in enumerate(lines + [tail] * bool(tail), 1)
                ]
    return sorted(records)


def test_archive_lines_match_reference_reader(spark, data):
    assert rows(ingestion.archive_lines(spark, data)) == read_reference_lines(data)


def test_ingestion_matches_reference_parser(spark, data, folder):
    lines = read_reference_lines(data)
    movies_by_id = {}
    expected = Counter()
    for _, member, _, line in lines:
        movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
        if member == MOVIES and re.fullmatch(" *[0-9]{1,18} *", movie_id):
            movies_by_id.setdefault(int(movie_id), (title, genres))
    for archive_id, member, _, line in lines:
        if member == RATINGS and (fields := VALID_LINE_PATTERN.fullmatch(line)):
            rating = (
                int(fields[1]),
                int(fields[2]),
                float(fields[3]),
                int(fields[4]) if fields[4] else None,
            )
            expected[
                archive_id, *rating, *movies_by_id.get(rating[1], (None, None))
            ] += 1

    assert (
        Counter(rows(ingestion.ingest_archives(spark, data, folder.path))) == expected
    )
    counts = (folder / "loads").current().row_counts
    assert counts["rating_lines"] + counts["movie_lines"] == len(lines)


def test_quarantine_records_source_of_every_rejected_input(spark, odd):
    def is_valid(member, line):
        return (
            VALID_LINE_PATTERN.fullmatch(line)
            if member == RATINGS
            else re.match(r" *[0-9]{1,18} *(::|\Z)", line)
        )

    rejected = [
        record
        for record in read_reference_lines(odd)
        if not is_valid(record[1], record[3])
    ]
    quarantine = (
        ingestion.archive_quarantine(spark, odd)
        .dropna(subset="problem")
        .drop("file_name", "problem")
    )
    assert Counter(rows(quarantine)) == Counter(
        rejected + [(corrupt_id, None, None, None) for corrupt_id in (11, 12, 14)]
    )


@pytest.mark.parametrize("block_bytes", [1, 3, 1 << 20])
def test_handles_line_endings_across_block_boundaries(table, monkeypatch, block_bytes):
    monkeypatch.setattr(archives, "BLOCK_BYTES", block_bytes)
    cases = {
        "": [],
        "\n": [""],
        "é🎬\r\n\r\nb\rc\n\n": ["é🎬", "", "b\rc", ""],
        "a\r\r\n b\r": ["a\r", " b\r"],
    }
    zips = table(
        "export_archives",
        [
            (index, "a.zip", zip_bytes({RATINGS: text}))
            for index, text in enumerate(cases)
        ],
    )
    actual = archives.explode_blocks(archives.unpack(zips).blocks).select(
        "archive_id", "line_no", "raw_line"
    )
    assert rows(actual) == [
        (index, *line)
        for index, lines in enumerate(cases.values())
        for line in enumerate(lines, 1)
    ]


def test_corrupt_archive_is_reported_and_yields_no_lines(table, folder):
    valid_zip = zip_bytes(
        {RATINGS: "1::2::3::4\n", "export/NOTES.txt": "remarks"}, zipfile.ZIP_STORED
    )
    contents = [
        valid_zip,
        valid_zip.replace(b"remarks", b"remarkz"),
        valid_zip[:-5],
        b"",
        None,
    ]
    zips = table(
        "export_archives",
        [(index, "a.zip", content) for index, content in enumerate(contents)],
    )
    assert rows(ingest.extract_lines(zips, folder).select("archive_id")) == [(0,)]
    assert [row[0] for row in rows(folder.current().table("unreadable_archives"))] == [
        1,
        2,
        3,
        4,
    ]


def test_ingestion_is_idempotent_across_failures_and_reruns(spark, odd, folder):
    zips = read_table(spark, odd, "export_archives")
    ingest.ingest(zips.filter("archive_id < 13"), folder)
    for step in ("loads", "joined"):
        with stop_before_commit(step):
            ingest.ingest(zips, folder)
    expected = rows(ingestion.ingest_archives(spark, odd))
    assert rows(ingest.ingest(zips, folder)) == expected
    published_version = (folder / "joined").current().name
    assert rows(ingest.ingest(zips, folder)) == expected
    assert (folder / "joined").current().name == published_version


def test_load_with_wrong_member_names_warns_and_can_be_retried(table, folder, caplog):
    zips = table(
        "export_archives", [(1, "a.zip", zip_bytes({"data/stars.dat": "1::2::3::4"}))]
    )
    assert ingest.load_archives(zips, folder).ratings().count() == 0
    assert f"named {RATINGS}" in caplog.text
    assert (
        ingest.load_archives(zips, folder, archives.Members("data/stars.dat"))
        .ratings()
        .count()
        == 1
    )


@pytest.fixture
def save(tmp_path):
    """Return a function that writes a zip file from members or raw bytes and sets its modification time."""

    def write_zip(name, mtime, content):
        (tmp_path / name).write_bytes(
            content if isinstance(content, bytes) else zip_bytes(content)
        )
        os.utime(tmp_path / name, (mtime, mtime))

    return write_zip


@pytest.fixture
def run(spark, tmp_path, folder):
    """Return a function that ingests the saved zip files and collects the result."""
    return lambda: rows(
        ingest.ingest(archives.read_zip_files(spark, str(tmp_path)), folder)
    )


def test_archive_ids_follow_arrival_order(save, run):
    save("z.zip", 100, {RATINGS: "1::5::4::9"})
    save("y y.zip", 200, {RATINGS: "2::5::3::"})
    assert run() == [(1, 1, 5, 4.0, 9, None, None), (2, 2, 5, 3.0, None, None, None)]
    save("a.zip", 300, {RATINGS: "3::5::1::7", MOVIES: "5::Five (2005)::War"})
    assert [(row[0], row[1], row[-1]) for row in run()] == [
        (1, 1, "War"),
        (2, 2, "War"),
        (3, 3, "War"),
    ]


def test_repaired_or_modified_file_is_counted_exactly_once(
    spark, tmp_path, folder, save, run
):
    def get_quarantined_files_and_load_count():
        export = ingest.load_archives(
            archives.read_zip_files(spark, str(tmp_path)), folder / "loads"
        )
        return sorted(
            Path(row.file_name).name for row in export.quarantine().collect()
        ), len(export.loads)

    valid_zip = zip_bytes({RATINGS: "2::5::3::\n3::5::3::\nheader"})
    save("a.zip", 100, {RATINGS: "1::5::4::9"})
    save("b.zip", 200, valid_zip[:40])
    save("é 100%+.zip", 300, b"")
    assert [row[1] for row in run()] == [1]
    assert get_quarantined_files_and_load_count() == (["b.zip", "é 100%+.zip"], 1)

    save("b.zip", 400, valid_zip)
    save("a.zip", 500, {RATINGS: "4::5::4::9"})
    assert [row[1] for row in run()] == [4, 2, 3]
    assert get_quarantined_files_and_load_count() == (["b.zip", "é 100%+.zip"], 2)


def test_unreadable_archive_row_is_retried(table, folder):
    for content, n_ratings in ((None, 0), (zip_bytes({RATINGS: "1::2::3::4"}), 1)):
        export = ingest.load_archives(
            table("export_archives", [(1, "a.zip", content)]), folder
        )
        assert (export.ratings().count(), export.quarantine().count()) == (
            n_ratings,
            1 - n_ratings,
        )


def test_new_archive_rejoins_only_movies_with_changed_metadata(folder, save, run):
    def get_joined_file_mtimes():
        return {
            path: path.stat().st_mtime_ns
            for path in Path(folder.path).glob("joined/*/ratings/*.parquet")
        }

    save(
        "a.zip",
        100,
        {RATINGS: "1::5::4::\n1::6::4::\n1::7::4::\n2::5::4::", MOVIES: "5::Five::War"},
    )
    run()
    mtimes_before = get_joined_file_mtimes()
    save(
        "b.zip", 200, {RATINGS: "3::5::1::", MOVIES: "5::Too late::Noir\n6::Six::Drama"}
    )
    assert [row[-1] for row in run()] == ["War", "Drama", None, "War", "War"]
    assert rows(
        (folder / "joined").current().table("ratings").select("user_id", "movie_id")
    ) == [(1, 6), (3, 5)]
    assert mtimes_before.items() < get_joined_file_mtimes().items()

    save("b.zip", 300, {MOVIES: "7::Seven::Crime"})
    assert [row[-1] for row in run()] == ["War", None, "Crime", "War"]


def test_reports_first_validation_error_per_line(table):
    cases = {
        " ": "blank",
        "x::2": "field_count",
        "x::2::y::z": "bad_id",
        "1::2::y::z": "bad_rating",
    }
    cases |= {"1::2::3::4\n": "bad_ts", " 1 ::02::3.50:: ": None}
    parsed = parse_rating_lines(table("raw_line string", zip(cases)))
    assert dict(parsed.select("raw_line", "problem").collect()) == cases
    assert rows(parsed.dropna(subset="user_id").drop("raw_line")) == [
        (1, 2, 3.5, None, None)
    ]


def test_movie_lines_split_on_first_two_delimiters(table):
    cases = {
        "1::a::b::c": (1, "a", "b::c"),
        "1::a": (1, "a", ""),
        "1:::a::b": (1, ":a", "b"),
        None: (None, "", ""),
    }
    parsed = parse_movie_lines(table("raw_line string", zip(cases)))
    assert {row[0]: tuple(row[1:]) for row in parsed.collect()} == cases


def test_text_file_load_quarantines_malformed_lines(spark, tmp_path, folder):
    (tmp_path / "ratings.dat").write_bytes(b"1::2::3.5::4\r\nuser::movie\n")
    loaded = ingest.load_rating_lines(
        read_text_lines(spark, str(tmp_path / "ratings.dat")), folder
    )
    assert rows(loaded.table("accepted")) == [(1, 2, 3.5, 4)]
    assert rows(loaded.table("rejected")) == [
        ("ratings.dat", "user::movie", "field_count")
    ]
