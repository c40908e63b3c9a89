"""A blocked Bloom filter (Putze, Sanders and Singler, 2007) as a table of 64-bit words, in plain Spark SQL.

A key's hash selects one word and a few bits within it, so the filter is built with an aggregation and probed with a
broadcast join. It uses at most a few bytes per key, regardless of key length or the table's other columns.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from halfstar.operators.sizing import broadcast_limit
from halfstar.storage.footprint import quoted

# Each filter row holds a null bitmap, the word index and the word.
_BYTES_PER_WORD = 24
# Below this range most rows would pass as false positives; above it the gain is negligible.
_MIN_BITS_PER_KEY, _MAX_BITS_PER_KEY = 2, 16
_MAX_MARKS = 4


def bloom_prefilter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows of `probe_df` whose `keys` occur in `build_df`, plus false positives (about 1% if space allows).

    The filter never exceeds the session's broadcast limit. All rows are returned if that makes it too small to be
    useful, or if the key types differ and would therefore hash differently.
    """
    n_keys = max(build_df.count(), 1)
    n_words = min(
        broadcast_limit(probe_df.sparkSession) // _BYTES_PER_WORD,
        math.ceil(n_keys * _MAX_BITS_PER_KEY / 64),
    )
    bits_per_key = 64 * n_words / n_keys
    if (
        bits_per_key < _MIN_BITS_PER_KEY
        or probe_df.select(*keys).dtypes != build_df.select(*keys).dtypes
    ):
        return probe_df
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    n_hashes = min(_MAX_MARKS, round(bits_per_key * math.log(2)))
    word_index = f"shiftrightunsigned({key_hash}, {6 * _MAX_MARKS}) % {n_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {6 * i}) & 63))"
        for i in range(n_hashes)
    )
    bloom_filter = build_df.groupBy(expr(f"{word_index} AS _word_no")).agg(
        expr(f"bit_or({bitmask}) AS _word")
    )
    return probe_df.join(
        broadcast(bloom_filter),
        expr(f"{word_index} = _word_no AND (({bitmask}) & ~_word) = 0"),
        "semi",
    )
