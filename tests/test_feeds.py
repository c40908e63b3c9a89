"""Tests that incremental batch results are unaffected by partial loads, replays and interruptions."""

import pytest
from pyspark.sql.functions import unix_seconds

from halfstar.plans.daily_effects import DailyEffects
from halfstar.plans.ledger import RatingLedger
from halfstar.queries import feeds
from halfstar.sources.tables import read_tables
from tests.helpers import assert_same_rows, rows, run_sql, stop_before_commit
from tests.odd_tables import DAY, FEED_START


def test_ledger_merge_is_idempotent_and_order_independent(spark, odd, folder):
    history, feed = read_tables(spark, odd, "ratings", "rating_feed")
    ledger = RatingLedger(folder)
    ledger.start_from(history)
    ledger.apply(feed.filter("event_id >= 150"))
    rows_before_failure = rows(ledger.ratings())
    with stop_before_commit("output"):
        ledger.apply(feed)
    assert rows(ledger.ratings()) == rows_before_failure

    ledger.apply(feed.filter("event_id < 200"))
    ledger.start_from(history)
    ledger.apply(feed)
    assert folder.current().row_counts == {"rows": 0}
    assert_same_rows(ledger.ratings(), run_sql(feeds.MERGE_RATING_FEED_SQL, odd))


def filter_by_arrival_day(feed, start_day, end_day):
    offset_seconds = unix_seconds("received_at") - FEED_START
    return feed.filter(
        (offset_seconds >= start_day * DAY) & (offset_seconds < end_day * DAY)
    )


def test_daily_load_is_incremental_and_idempotent(spark, odd, folder):
    history, feed = read_tables(spark, odd, "ratings", "rating_feed")
    DailyEffects(folder).start_from(history)
    assert rows(DailyEffects(folder).read()) == []
    DailyEffects(folder).load(filter_by_arrival_day(feed, -1, 3))
    for step in ("totals", "days"):
        with stop_before_commit(step):
            DailyEffects(folder).load(filter_by_arrival_day(feed, 2, 7))
    for events in (filter_by_arrival_day(feed, 2, 7), feed, feed):
        DailyEffects(folder).load(events)
    assert_same_rows(
        DailyEffects(folder).read(), run_sql(feeds.REFRESH_EFFECTS_DAILY_SQL, odd)
    )


@pytest.mark.parametrize("resumed_from", [-1, 2.5])
def test_partial_day_is_completed_by_full_replay_or_remaining_events(
    spark, odd, folder, resumed_from
):
    history, feed = read_tables(spark, odd, "ratings", "rating_feed")
    assert (
        filter_by_arrival_day(feed, 2, 2.5).dropna().count()
        * filter_by_arrival_day(feed, 2.5, 3).dropna().count()
        > 0
    )
    daily_effects = DailyEffects(folder)
    daily_effects.start_from(history)
    daily_effects.load(filter_by_arrival_day(feed, -1, 2.5))
    daily_effects.load(filter_by_arrival_day(feed, resumed_from, 999))
    assert_same_rows(
        daily_effects.read(), run_sql(feeds.REFRESH_EFFECTS_DAILY_SQL, odd)
    )


def test_rejects_late_events_for_closed_day(spark, odd, folder):
    (feed,) = read_tables(spark, odd, "rating_feed")
    DailyEffects(folder).load(filter_by_arrival_day(feed, 2.5, 4))
    with pytest.raises(ValueError, match="2024-01-03 can't be loaded after 2024-01-04"):
        DailyEffects(folder).load(filter_by_arrival_day(feed, 2, 2.5).dropna().limit(1))


def test_rejects_backfill_of_skipped_day(spark, odd, folder):
    (feed,) = read_tables(spark, odd, "rating_feed")
    DailyEffects(folder).load(filter_by_arrival_day(feed, 2, 3))
    with pytest.raises(ValueError, match="2024-01-02 can't be loaded after 2024-01-03"):
        DailyEffects(folder).load(filter_by_arrival_day(feed, 1, 2))
