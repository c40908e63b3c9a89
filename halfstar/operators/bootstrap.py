"""Bootstrap replicates of column totals, computed in one pass without duplicating rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from halfstar.operators.sizing import shuffle_partitions
from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

ROWS_PER_SHARD = 4_096


def bootstrap_totals(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    n_rows: int,
    replicates: int = 1_000,
    seed: int = 1,
) -> DataFrame:
    """Return one row per `replicate`, with the totals of `columns` over a resample of the `n_rows` input rows.

    Rows are hash-partitioned into shards by their unique `key`, and each shard is resampled with replacement
    independently. Holding the shard sizes fixed loses one degree of freedom per shard, which is less than 0.1%
    of the variance. Sampling is deterministic for a given input and seed.
    """

    def resample_shard(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_table = table.sort_by(key)
        values = np.stack(
            [sorted_table[name].to_numpy() for name in columns], dtype=float
        )
        rng = np.random.default_rng([seed, shard_key[0].as_py()])
        size = len(sorted_table)
        samples = (rng.integers(size, size=size) for _ in range(replicates))
        totals = np.stack(
            [values.take(indices, axis=1).sum(axis=1) for indices in samples], axis=1
        )
        return pa.table([np.arange(replicates), *totals], names=["replicate", *columns])

    n_shards = max(1, math.ceil(n_rows / ROWS_PER_SHARD))
    return (
        df.select(pmod(xxhash64(key), lit(n_shards)).alias("shard"), key, *columns)
        .repartition(min(n_shards, shuffle_partitions(df.sparkSession)), "shard")
        .groupBy("shard")
        .applyInArrow(
            resample_shard,
            ", ".join(["replicate bigint", *(f"{name} double" for name in columns)]),
        )
        .groupBy("replicate")
        .agg(*(F.sum(name).alias(name) for name in columns))
    )
