"""Test sources that exclude selected rows or columns from an archive."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame

from shopstrata.schema import UPDATED_AT, Table
from shopstrata.sources.base import Source


@dataclass(frozen=True)
class FilteredSource(Source):
    """Source wrapper that excludes rows matching the per-table SQL predicates in `rows` and drops `columns`."""

    whole: Source
    rows: Mapping[Table, str] = field(default_factory=dict)
    columns: Sequence[str] = ()

    def extract(
        self, table: Table, cursor: str = UPDATED_AT, since: datetime | None = None
    ) -> DataFrame:
        df = self.whole.extract(table, cursor, since)
        return df.filter(f"NOT ({self.rows.get(table, 'false')})").drop(*self.columns)
