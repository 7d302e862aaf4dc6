"""The connector interface used by the bronze loader."""

from __future__ import annotations

from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

from shopstrata.functions.sql import timestamp_ntz_literal
from shopstrata.schema import UPDATED_AT, Table


class Source(Protocol):
    def extract(
        self, table: Table, cursor: str = UPDATED_AT, since: datetime | None = None
    ) -> DataFrame:
        """Return the table's current rows from `since` onward, one per key, in the source's own schema.

        Rows with a null cursor are included, so that a load can count the rows it cannot load incrementally.
        """

    def keys(self, table: Table) -> DataFrame:
        """Return the key of every row currently in the table."""
        return self.extract(table, table.cursor).select(*table.key)


def filter_from_cursor(df: DataFrame, cursor: str, since: datetime | None) -> DataFrame:
    """Apply the cursor range of `Source.extract` as a predicate that Spark pushes down to the scan."""
    return (
        df
        if since is None
        else df.filter(
            f"`{cursor}` >= {timestamp_ntz_literal(since)} OR `{cursor}` IS NULL"
        )
    )
