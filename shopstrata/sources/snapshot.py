"""Sources that hold only the current state of each table."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.schema import UPDATED_AT, Table
from shopstrata.sinks.store import Store
from shopstrata.sources.base import Source, filter_from_cursor


@dataclass(frozen=True)
class SnapshotSource(Source):
    """A database dump stored as `<folder>/<name>.parquet`, with one row per key."""

    spark: SparkSession
    folder: str

    def extract(
        self, table: Table, cursor: str = UPDATED_AT, since: datetime | None = None
    ) -> DataFrame:
        return filter_from_cursor(
            self.spark.read.parquet(f"{self.folder}/{table.name}.parquet"),
            cursor,
            since,
        )


@dataclass(frozen=True)
class StoreSource(Source):
    """A source over the store tables maintained by the seed job and the order batches."""

    store: Store

    def extract(
        self, table: Table, cursor: str = UPDATED_AT, since: datetime | None = None
    ) -> DataFrame:
        return filter_from_cursor(self.store.read(table.name), cursor, since)
