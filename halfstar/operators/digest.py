"""Content hashing to detect whether a table has changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64


def content_digest(rows: DataFrame) -> str:
    """Return a short checksum of the rows, including duplicates, that is independent of row order and file layout.

    Requires one scan and shuffles one partial sum per task.
    """
    # xxhash64 skips nulls, so without the null flags a value could move to an adjacent column undetected.
    row_hash = xxhash64(*rows.columns, *map(isnull, rows.columns))
    row_count, hash_sum = rows.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{row_count}-{int(hash_sum or 0) % 2**64:016x}"
