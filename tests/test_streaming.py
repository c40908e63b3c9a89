"""Streaming results must be unaffected by batching, late data, duplicate delivery, failures and replays."""

import shutil
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from halfstar.queries import feeds
from halfstar.sources.lines import stream_text_lines
from halfstar.sources.tables import read_table, stream_table
from halfstar.storage.keyed import KeyedTable
from halfstar.streaming.ingest import LineIngestion
from halfstar.streaming.ratings import LiveMovieEffects
from halfstar.streaming.requests import RequestOutcomes
from halfstar.streaming.runner import STATE_SETTINGS
from tests.helpers import (
    assert_same_rows,
    get_reference_sql,
    rows,
    run_sql,
    stop_before_commit,
    write_rows,
)
from tests.odd_tables import DAY, build_odd_tables

# Query -> (streaming source tables, last table written by each micro-batch, or None if halfstar does not manage it).
STREAMS = {
    feeds.stream_ingest_lines: (["rating_lines"], None),
    feeds.stream_score_requests: (["prediction_requests"], None),
    feeds.stream_current_ratings: (["rating_feed"], "ratings"),
    feeds.stream_movie_effects: (["rating_feed"], "ratings"),
    feeds.stream_genre_activity: (["rating_feed"], "days"),
    feeds.stream_daily_rmse: (["rating_feed"], "days"),
    feeds.stream_top_movies: (["rating_feed"], "charts"),
    feeds.stream_request_outcomes: (["prediction_requests", "rating_feed"], "outcomes"),
}


def write_input_batch(data_dir, names, batch_index):
    """Write one of three interleaved batches of each table, so that every batch has late and duplicate rows."""
    for name in names:
        write_rows(
            data_dir / f"{name}.parquet" / f"{batch_index}.parquet",
            name,
            build_odd_tables()[name][batch_index::3],
        )


def delete_last_checkpoint_commit(folder):
    """Simulate a failure after a batch is written to the sink but before it is committed to the checkpoint."""
    for commits_dir in Path(folder.path).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_stream_matches_reference_sql_after_failure_and_replay(
    spark, odd, tmp_path, folder, query
):
    source_tables, last_written_table = STREAMS[query]
    data_dir = tmp_path / "data"
    shutil.copytree(
        odd, data_dir, ignore=lambda *_: [f"{name}.parquet" for name in source_tables]
    )

    write_input_batch(data_dir, source_tables, 0)
    query(spark, str(data_dir), folder.path)
    delete_last_checkpoint_commit(folder)
    write_input_batch(data_dir, source_tables, 1)
    if last_written_table:
        with stop_before_commit(last_written_table):
            query(spark, str(data_dir), folder.path)
    write_input_batch(data_dir, source_tables, 2)
    assert_same_rows(
        query(spark, str(data_dir), folder.path), run_sql(get_reference_sql(query), odd)
    )


def test_effects_can_be_read_while_the_stream_runs(spark, tmp_path, folder):
    write_input_batch(tmp_path, ["rating_feed"], 0)
    job = LiveMovieEffects(folder)
    (query,) = job.start(
        stream_table(spark, str(tmp_path), "rating_feed"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert [
            state.operatorName for state in query.recentProgress[0].stateOperators
        ] == ["stateStoreSave"]
        assert_same_rows(job.read(), run_sql(feeds.STREAM_MOVIE_EFFECTS_SQL, tmp_path))
    finally:
        query.stop()
    assert all(spark.conf.get(key, None) is None for key in STATE_SETTINGS)


def test_every_streamed_line_is_accepted_or_quarantined(spark, odd, folder):
    job = LineIngestion(folder, read_table(spark, odd, "movie_lines"))
    accepted = job.catch_up(stream_table(spark, odd, "rating_lines"))
    expected_rejected = read_table(spark, odd, "rating_lines").join(
        accepted, "line_id", "anti"
    )
    assert rows(job.rejected().dropna(subset="problem").drop("problem")) == rows(
        expected_rejected
    )


def test_plain_text_files_can_be_streamed(spark, table, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    job = LineIngestion(folder, table("movie_lines", [(1, "2::Two (2002)::War")]))
    for name, text in {"a.dat": "1::2::3::4\nheader\n", "b.dat": "5::6::1::\n"}.items():
        (tmp_path / "inbox" / name).write_text(text)
        loaded = job.catch_up(stream_text_lines(spark, str(tmp_path / "inbox")))
    assert rows(loaded.drop("line_id")) == [
        (1, 2, 3.0, 4, "Two (2002)", "War"),
        (5, 6, 1.0, None, None, None),
    ]
    assert rows(job.rejected().drop("line_id")) == [("a.dat", "header", "field_count")]


def test_stream_fails_when_table_is_ahead_of_checkpoint(spark, odd, folder):
    job = LiveMovieEffects(folder)
    job.ledger.table.upsert(job.ledger.table.read(), batch_id=5)
    with pytest.raises(Exception, match="checkpoint lost"):
        job.catch_up(stream_table(spark, odd, "rating_feed"))


def test_outcomes_join_across_midnight_regardless_of_arrival_order(
    spark, tmp_path, folder
):
    def make_request(request_id, user_id):
        return "prediction_requests", (request_id, user_id, 1, DAY - 10)

    def make_event(event_id, user_id, ts):
        return "rating_feed", (event_id, user_id, 1, 4.0, ts, None)

    batches = [
        [make_request(1, user_id=1), make_event(1, user_id=2, ts=DAY + 5)],
        [make_event(2, user_id=1, ts=DAY + 50)],
        [make_request(2, user_id=2)],
        [make_event(3, user_id=1, ts=DAY + 20)],
    ]
    for batch_index, batch in enumerate(batches):
        for name, row in batch:
            write_rows(
                tmp_path / f"{name}.parquet" / f"{batch_index}.parquet", name, [row]
            )
        outcomes = feeds.stream_request_outcomes(spark, str(tmp_path), folder.path)
    assert rows(outcomes) == [(1, 3, 4.0, 30), (2, 1, 4.0, 15)]


@contextmanager
def stored_rows_read():
    """Record the total row count of the input files for each KeyedTable layer read."""
    row_counts = []
    original_read_layer = KeyedTable._read_layer

    def read_layer_spy(*args):
        layer = original_read_layer(*args)
        row_counts.append(
            sum(pq.read_metadata(file).num_rows for file in layer.inputFiles())
        )
        return layer

    with mock.patch.object(KeyedTable, "_read_layer", read_layer_spy):
        yield row_counts


def run_streaming_job(spark, data_dir, job, *names):
    for query in job.start(
        *(stream_table(spark, str(data_dir), name) for name in names)
    ):
        query.awaitTermination()


def test_rating_update_batch_does_not_read_stored_tables(spark, tmp_path, folder):
    job = LiveMovieEffects(folder, penalty=0)
    feed_dir = tmp_path / "rating_feed.parquet"
    write_rows(
        feed_dir / "0.parquet",
        "rating_feed",
        [(n, n, n % 2, 3.0, 2**62, None) for n in range(200)],
    )
    run_streaming_job(spark, tmp_path, job, "rating_feed")
    write_rows(
        feed_dir / "1.parquet",
        "rating_feed",
        [(-1, 0, 0, None, 2**62 + 1, None), (999, 1, 1, 5.0, None, None)],
    )
    with stored_rows_read() as row_counts:
        run_streaming_job(spark, tmp_path, job, "rating_feed")
    assert row_counts == []
    assert rows(job.read()) == [(0, 99, 0.0), (1, 100, 0.0)]


def test_batch_with_late_event_reads_only_affected_days(spark, tmp_path, folder):
    job = RequestOutcomes(folder)
    names = ("prediction_requests", "rating_feed")
    requests_dir, feed_dir = (tmp_path / f"{name}.parquet" for name in names)
    write_rows(
        requests_dir / "0.parquet",
        names[0],
        [(n, n, 1, n // 10 * DAY) for n in range(300)],
    )
    write_rows(
        feed_dir / "0.parquet",
        names[1],
        [(n, n, 2, 3.0, n // 10 * DAY, None) for n in range(300)],
    )
    run_streaming_job(spark, tmp_path, job, *names)
    write_rows(
        feed_dir / "1.parquet",
        names[1],
        [(300, 10, 1, 4.0, DAY + 7, None), (301, 290, 1, 2.0, 29 * DAY, None)],
    )
    with stored_rows_read() as row_counts:
        run_streaming_job(spark, tmp_path, job, *names)
    assert sum(row_counts) == 40
    assert rows(job.read().dropna()) == [(10, 300, 4.0, 7), (290, 301, 2.0, 0)]
