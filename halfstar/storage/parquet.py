"""Write a Parquet table and collect metrics on its rows in the same pass."""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Mapping
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from halfstar.storage.files import qualify_path
from halfstar.storage.footprint import Footprint, footprint_metrics

OBSERVATION_WAIT_SECONDS = 30

_REMEMBERED_TABLES = 4096
_footprint_cache: OrderedDict[str, Footprint] = OrderedDict()


def write_with_metrics(
    rows: DataFrame,
    path: str,
    measures: Mapping[str, Column],
    partition_by: str | None = None,
) -> dict[str, Any]:
    """Write `rows` to a new path, cache the table's footprint, and return the values of the named aggregates."""
    aggregates = [
        metric.alias(name)
        for name, metric in {**measures, **footprint_metrics(rows.schema)}.items()
    ]
    observation = Observation()
    result_queue = SimpleQueue()
    rows.observe(observation, *aggregates).write.parquet(path, partitionBy=partition_by)
    # Observed metrics arrive as a listener event, which may be dropped under heavy load, so wait with a timeout.
    Thread(target=lambda: result_queue.put(observation.get), daemon=True).start()
    try:
        metrics = result_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except Empty:
        metrics = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(path)
            .agg(*aggregates)
            .first()
            .asDict()
        )
    _footprint_cache[qualify_path(rows.sparkSession, path)] = Footprint.from_figures(
        rows.schema, metrics
    )
    if len(_footprint_cache) > _REMEMBERED_TABLES:
        _footprint_cache.popitem(last=False)
    return {name: metrics[name] for name in measures}


def get_cached_footprint(path: str) -> Footprint | None:
    """Return the footprint for a fully qualified path, if this application recently wrote that (immutable) table."""
    return _footprint_cache.get(path)
