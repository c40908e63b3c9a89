"""Run Structured Streaming jobs that resume after a restart with no lost or duplicated data.

Source events can arrive arbitrarily late and none may be dropped, so no watermarks are used. State is retained
indefinitely, either in stored tables or in RocksDB, which spills to disk and is checkpointed to the job's folder.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from halfstar.operators.sizing import shuffle_partitions
from halfstar.session import is_local, get_unset_defaults, settings
from halfstar.storage.keyed import KeyedTable
from halfstar.storage.publish import OutputFolder
from halfstar.storage.scratch import materialize, scratch_scope

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for a resumable streaming job that stores its tables and checkpoints in one folder."""

    def __init__(self, folder: OutputFolder) -> None:
        self.spark, self.folder = folder.spark, folder

    @abstractmethod
    def writers(self, *streams: DataFrame) -> list[DataStreamWriter]:
        """Return the job's stream writers, configured but not yet started."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch. Safe to call while the job is running."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with trigger interval `every` (e.g. "1 minute"), or with `availableNow` if it is unset."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writers = [writer.trigger(**trigger) for writer in self.writers(*streams)]
        with _start_lock, settings(self.spark, _state_conf_overrides(self.spark)):
            return [writer.start() for writer in writers]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _in_batches(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        target: KeyedTable,
        mode: str = "append",
    ) -> DataStreamWriter:
        """Build a `foreachBatch` writer that passes each micro-batch and its ID to `handler`.

        The handler's last write must go to `target`, because a replayed batch is skipped if it is already
        committed there. Each batch is materialized first, so that its stateful operators run exactly once and
        joins have size statistics for it.
        """

        @scratch_scope()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if target.has_batch(batch_id + 1):
                raise RuntimeError(
                    f"{target.folder.path} is ahead of the stream; was its checkpoint lost?"
                )
            materialized_df = materialize(batch_df, self.spark)
            if not target.has_batch(batch_id):
                handler(materialized_df, batch_id)

        return (
            self._checkpointed(stream, "batches")
            .outputMode(mode)
            .foreachBatch(process_batch)
        )

    def _appended(self, stream: DataFrame, name: str) -> DataStreamWriter:
        """Build a writer that appends to the Parquet table `name`. The file sink's log makes this exactly-once."""
        return (
            self._checkpointed(stream, name)
            .format("parquet")
            .option("path", f"{self.folder.path}/{name}")
        )

    def _read_appended(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder.path}/{name}")

    def _checkpointed(self, stream: DataFrame, name: str) -> DataStreamWriter:
        return stream.writeStream.option(
            "checkpointLocation", f"{self.folder.path}/_checkpoints/{name}"
        )


def _state_conf_overrides(spark: SparkSession) -> dict[str, str]:
    """Return the config overrides to apply temporarily while a query starts and copies the session config."""
    overrides = get_unset_defaults(spark, STATE_SETTINGS)
    if is_local(spark):
        # In local mode, having more state store partitions than cores only adds overhead.
        n_state_partitions = min(
            shuffle_partitions(spark), spark.sparkContext.defaultParallelism
        )
        overrides["spark.sql.shuffle.partitions"] = str(n_state_partitions)
    return overrides
