"""Tests comparing the duplicate-key filter with key counts computed in Python."""

from collections import Counter

import pytest

from halfstar.operators.skew import find_hot_keys, filter_duplicate_keys
from halfstar.session import settings
from halfstar.storage.scratch import materialize
from tests.helpers import NO_BROADCAST, rows

KEY_VALUE_SCHEMA = "key bigint, value bigint"


@pytest.mark.parametrize("hot_key", [-1, None])
@pytest.mark.parametrize("changed", [{}, NO_BROADCAST])
def test_handles_unique_duplicate_null_and_hot_keys(spark, table, hot_key, changed):
    records = [(hot_key if n % 3 == 0 else n * 2 // 3, n) for n in range(900)]
    records += [(1_000, 0), (1_000, 0), (1_001, 1), (1_001, 2), (None, 0)]
    key_counts = Counter(key for key, _ in records)
    df = materialize(table(KEY_VALUE_SCHEMA, records))
    with settings(spark, changed):
        assert (find_hot_keys(df, ["key"]) is not None) == bool(changed)
        actual = rows(filter_duplicate_keys(df, ["key"]))
    assert Counter(actual) == Counter(
        record for record in records if key_counts[record[0]] > 1
    )
    assert len(actual) < len(records)


def test_handles_empty_input(table):
    assert rows(filter_duplicate_keys(table(KEY_VALUE_SCHEMA, []), ["key"])) == []
