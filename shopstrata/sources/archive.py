"""A version archive: one Parquet table per source table, holding every committed version of every row.

Keys are not unique, and a version (key and `updated_at`) may have exact duplicates. `committed_at`
records when a version became visible, which allows point-in-time reads of the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shopstrata.functions.sql import timestamp_ntz_literal
from shopstrata.operators.versions import get_latest_records
from shopstrata.schema import (
    COMMITTED_AT,
    MESSAGE_DDL,
    STATUS_UPDATE_DDL,
    TIME,
    UPDATED_AT,
    Table,
)
from shopstrata.sources.base import Source, filter_from_cursor

# A point in time in an archive. None means "after the last commit".
OptionalTimestamp = datetime | None

# Default as-of timestamps for replays.
MID_JANUARY = datetime(2019, 1, 15)
START_OF_FEBRUARY = datetime(2019, 2, 1)
MID_FEBRUARY = datetime(2019, 2, 15)


@dataclass(frozen=True)
class Archive(Source):
    """A source over the `<folder>/<name>.parquet` tables, limited to versions committed at or before `as_of`."""

    spark: SparkSession
    folder: str
    as_of: OptionalTimestamp = None
    _reflected: dict[str, DataFrame] = field(
        default_factory=dict, compare=False, repr=False
    )

    def at(self, as_of: OptionalTimestamp) -> Archive:
        return replace(self, as_of=as_of)

    def history(self, table: Table, after: OptionalTimestamp = None) -> DataFrame:
        """Read all versions and duplicates with the declared schema; if given, only those committed after `after`."""
        df = self._visible(
            self._read(table.name, f"{table.ddl}, {COMMITTED_AT} {TIME}")
        )
        return (
            df
            if after is None
            else df.filter(f"{COMMITTED_AT} > {timestamp_ntz_literal(after)}")
        )

    def current(self, table: Table) -> DataFrame:
        """Return one row per key: the latest by `updated_at`."""
        return get_latest_records(self.history(table).drop(COMMITTED_AT), table.key)

    def reflect(self, table: Table) -> DataFrame:
        """Read all versions with the schema inferred from the files, including undeclared columns."""
        if table.name not in self._reflected:
            self._reflected[table.name] = self.spark.read.parquet(self._url(table.name))
        return self._visible(self._reflected[table.name])

    def extract(
        self, table: Table, cursor: str = UPDATED_AT, since: datetime | None = None
    ) -> DataFrame:
        """Extract the current rows from `since` onward, as a database would return them."""
        versions_df = self.reflect(table).drop(COMMITTED_AT)
        if cursor == UPDATED_AT:
            # An older version cannot supersede a row in the range, so the filter can be pushed down to the scan.
            return get_latest_records(
                filter_from_cursor(versions_df, cursor, since), table.key
            )
        return filter_from_cursor(
            get_latest_records(versions_df, table.key), cursor, since
        )

    def keys(self, table: Table) -> DataFrame:
        """Return the distinct keys that have a visible version, without resolving the latest version of each."""
        return self.reflect(table).select(*table.key).distinct()

    def incoming_orders(self) -> DataFrame:
        """Read order insert messages, each containing an order with its items, payments and review."""
        return self._read("incoming_orders", MESSAGE_DDL)

    def status_updates(self) -> DataFrame:
        """Read requests to update an order's status and delivery time."""
        return self._read("status_updates", STATUS_UPDATE_DDL)

    def _url(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._url(name))

    def _visible(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.as_of is None
            else df.filter(f"{COMMITTED_AT} <= {timestamp_ntz_literal(self.as_of)}")
        )
