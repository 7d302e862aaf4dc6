"""Track changes to a model's inputs since its last build.

Silver tables are updated through patches, and each model commit records the input parts it has read.
Parts missing from that list are the changes, and excluding them reconstructs the previous inputs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shopstrata.operators.frames import union_all
from shopstrata.operators.joins import semi_join
from shopstrata.schema import Table
from shopstrata.sinks.store import Part, Store

# Maximum share of changed input rows for an incremental refresh. Above it, the model is fully rebuilt.
REFRESH_SHARE_SETTING = "spark.shopstrata.refreshShare"
DEFAULT_REFRESH_SHARE = 0.05


@dataclass(frozen=True)
class ChangeSet:
    """The `patches` in the current warehouse (`now`) that `model` has not yet processed."""

    model: str
    now: Store
    patches: Sequence[Part]

    @property
    def before(self) -> Store:
        return self.now.without(self.patches)

    def affect(self, table: Table) -> bool:
        return bool(self._patches_of(table))

    def written(self, table: Table) -> DataFrame:
        """Return the rows that the patches wrote to a table."""
        return (
            self.now.scan(self._patches_of(table))
            if self.affect(table)
            else self.ever_written(table).filter("false")
        )

    def ever_written(self, table: Table) -> DataFrame:
        """Return all stored rows of a table, including superseded versions, without a join."""
        return self.now.scan(self.now.parts(table.name))

    def altered_keys(self, table: Table, *columns: str) -> DataFrame:
        """Return the keys that are new or changed in any of `columns`. Timestamp-only updates are ignored."""
        key = list(table.key)
        written = self.written(table)
        if not self.affect(table):
            return written.select(key)
        versions = union_all(
            store.read_matching(table.name, written, key)
            for store in (self.before, self.now)
        )
        return versions.groupBy(*key, *columns).count().filter("count = 1").select(key)

    def referring_to(self, table: Table, keys: DataFrame) -> DataFrame:
        """Return the current and superseded rows of a table that reference any of `keys`."""
        return semi_join(self.ever_written(table), keys, keys.columns)

    def _patches_of(self, table: Table) -> list[Part]:
        return [part for part in self.patches if part.table == table.name and part.rows]


def get_input_progress(
    warehouse: Store, model: str, inputs: Sequence[str]
) -> dict[str, list[str]]:
    """Return the progress to commit with a model, recording its input parts for `get_incremental_changes`."""
    return {_progress_key(model): [part.folder for part in _parts(warehouse, inputs)]}


def get_incremental_changes(
    warehouse: Store, model: str, inputs: Sequence[str]
) -> ChangeSet | None:
    """Return the changes since the model's last build, or None if it needs a full rebuild.

    A full rebuild is needed on the first run, after an input is compacted or replaced, or if too many rows changed.
    """
    processed_folders = set(warehouse.progress(_progress_key(model), []))
    parts = _parts(warehouse, inputs)
    new_parts = [part for part in parts if part.folder not in processed_folders]
    if not processed_folders <= {part.folder for part in parts} or not all(
        part.key for part in new_parts
    ):
        return None
    max_share = float(
        warehouse.spark.conf.get(REFRESH_SHARE_SETTING, str(DEFAULT_REFRESH_SHARE))
    )
    if sum(part.rows for part in new_parts) > max_share * sum(
        part.rows for part in parts
    ):
        return None
    return ChangeSet(model, warehouse, new_parts)


def _progress_key(model: str) -> str:
    return f"model_inputs/{model}"


def _parts(warehouse: Store, tables: Sequence[str]) -> list[Part]:
    return [part for table in tables for part in warehouse.parts(table)]
