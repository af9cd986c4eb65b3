"""Shared streaming utilities: checkpointing, triggers and exactly-once batch processing.

After a restart, Spark replays the unfinished batch with the same batch id. Stored tables skip batch
names that they have already committed, so each batch is applied once per table. No job sets a watermark,
because late data must never be dropped.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellarmart.operators.spans import near_ids
from cellarmart.operators.versions import deduplicate_submissions
from cellarmart.sources.store import Store, StoredTable
from cellarmart.workspace import materialize, passing_results

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_START_LOCK = threading.Lock()

BatchHandler = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class StreamRunner:
    """Starts streaming queries that write to ``store``.

    With an ``interval`` such as ``"1 minute"``, a query runs until it is stopped. Without one, it processes
    all available data and terminates; the next run resumes from the checkpoint.
    """

    store: Store
    interval: str | None = None

    def on_rows(
        self, name: str, stream: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with each batch of new rows and the batch's name."""
        return self._start(name, stream, "append", handler)

    def on_updates(
        self, name: str, aggregate: DataFrame, handler: BatchHandler
    ) -> StreamingQuery:
        """Call ``handler`` with the rows of a streaming aggregate that each batch updated."""
        # Reading the updates commits the streaming state, so materialize them even for a replayed batch.
        with _START_LOCK, _use_rocksdb_state_store(self.store.spark):
            return self._start(
                name,
                aggregate,
                "update",
                lambda df, batch_name: handler(materialize(df), batch_name),
            )

    def _start(
        self, name: str, stream: DataFrame, output_mode: str, handler: BatchHandler
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with passing_results(self.store.spark):
                handler(batch_df, f"{name}-{batch_id}")

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
        )
        return writer.start(
            checkpointLocation=f"{self.store.folder}/checkpoints/{name}"
        )


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured."""
    if spark.conf.get(_STATE_PROVIDER, None):
        yield
        return
    spark.conf.set(_STATE_PROVIDER, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_PROVIDER)


def deduplicate_and_log_batch(
    log: StoredTable,
    submissions: DataFrame,
    batch_name: str,
    build_pruning_filter: Callable[[DataFrame], Column] = partial(
        near_ids, column="arrivalid"
    ),
) -> DataFrame:
    """Deduplicate a batch against ``log``, then append and return the new submissions.

    A duplicate can arrive at any time, so a state store would have to keep every id indefinitely. The log is plain
    Parquet instead. Only rows matched by ``build_pruning_filter`` are searched, so it should filter on the log's sort key.
    """
    if not log.has(batch_name):
        deduplicated = deduplicate_submissions(submissions)
        if log.exists():
            deduplicated = materialize(deduplicated)
            deduplicated = deduplicated.join(
                log.read(only=build_pruning_filter(deduplicated)),
                "arrivalid",
                "left_anti",
            )
        log.append(deduplicated, batch_name)
    return log.read_batch(batch_name)
