"""Run streaming jobs over landing folders with exactly-once semantics.

Spark's checkpoint tracks the files in each micro-batch. The store commits a batch's output together
with its id, so a batch that Spark replays after a crash is detected and skipped.

Jobs keep their state in stored tables rather than Spark's state store. Rows can arrive arbitrarily
late, so state could never be evicted, whereas a table can be pruned by timestamp, compacted and
queried. Each batch is also reduced map-side before the shuffle, which streaming `dropDuplicates`
would not do for heavily duplicated input.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopstrata.schema import COMMITTED_AT, MESSAGE_DDL, TIME, Table
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.scratch import scratch_scope
from shopstrata.sinks.store import Part, Store

log = logging.getLogger(__name__)

# Stages the writes for one micro-batch.
BatchHandler = Callable[[Store, DataFrame], Sequence[Part]]


@dataclass(frozen=True)
class LandingZone:
    """Streaming source for Parquet files under `<folder>/<name>`, read with the declared schemas."""

    spark: SparkSession
    folder: str
    max_batch_bytes: int = 64 * 1024**3

    def versions(self, table: Table) -> DataFrame:
        return self._read(table.name, f"{table.ddl}, {COMMITTED_AT} {TIME}")

    def incoming_orders(self) -> DataFrame:
        return self._read("incoming_orders", MESSAGE_DDL)

    def _read(self, name: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.max_batch_bytes
        )
        return reader.parquet(f"{self.folder}/{name}", recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamJob:
    """A streaming job: a landing zone reader and a handler that stages each micro-batch's writes."""

    name: str
    read: Callable[[LandingZone], DataFrame]
    step: BatchHandler

    def apply(self, store: Store, batch: DataFrame, batch_id: int) -> None:
        """Process and commit one micro-batch, skipping it if it is already committed."""
        progress_key = f"stream/{self.name}"
        if batch_id <= store.progress(progress_key, -1):
            return
        with scratch_scope():
            parts = self.step(store, batch)
        report_rows = [
            {
                "job": self.name,
                "batch_id": batch_id,
                "table_name": part.table,
                "rows_written": part.rows,
            }
            for part in parts
        ]
        store.commit(
            parts, progress={progress_key: batch_id}, reports={"stream": report_rows}
        )
        log.info(
            "%s committed batch %d: %s",
            self.name,
            batch_id,
            {part.table: part.rows for part in parts},
        )
        compact_when_due(store, *(part.table for part in parts))

    def start(
        self, store: Store, landing: LandingZone, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every `interval_seconds`. If None, process the available files and stop."""
        writer = self.read(landing).writeStream.foreachBatch(
            lambda batch, batch_id: self.apply(store, batch, batch_id)
        )
        if interval_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{interval_seconds} seconds")
        return writer.start(checkpointLocation=f"{store.root}/_streams/{self.name}")


def run(
    jobs: Iterable[StreamJob],
    store: Store,
    landing: LandingZone,
    interval_seconds: int | None = None,
) -> None:
    """Run jobs concurrently until they terminate. If one fails, stop the others and raise its error."""
    active_queries: list[StreamingQuery] = []
    try:
        active_queries.extend(
            job.start(store, landing, interval_seconds) for job in jobs
        )
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def batch_report(store: Store, this_run: bool = False) -> DataFrame:
    """Return the number of rows written per job, micro-batch and table."""
    return store.reports(
        "stream",
        "job string, batch_id bigint, table_name string, rows_written bigint",
        this_run,
    )
