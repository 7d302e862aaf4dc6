"""Streaming ingestion into stored tables: raw append, deduplicated append, or upsert by key."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstrata.bronze.loader import LOAD_ID, with_lineage
from shopstrata.schema import UPDATED_AT, Table
from shopstrata.sinks.merge import stage_newest, stage_unseen
from shopstrata.sinks.store import Part, Store
from shopstrata.streaming.runner import StreamJob


def bronze_ingest(table: Table) -> StreamJob:
    """Append every row to bronze, including duplicates and late-arriving rows. Each micro-batch is one load."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Part]:
        load_id = (store.peak(table.name, LOAD_ID) or 0) + 1
        return [
            store.stage(
                table.name, with_lineage(batch_df, load_id), track=[UPDATED_AT, LOAD_ID]
            )
        ]

    return StreamJob(
        f"bronze_{table.name}", lambda landing: landing.versions(table), process_batch
    )


def distinct_versions(table: Table) -> StreamJob:
    """Append each version on first arrival and drop duplicates, no matter how late they are redelivered."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Part]:
        return [stage_unseen(store, table.name, batch_df, table.key)]

    return StreamJob(
        f"distinct_{table.name}",
        lambda landing: landing.versions(table).select(table.columns),
        process_batch,
    )


def silver_upsert(table: Table) -> StreamJob:
    """Upsert by key. A newer version replaces the entire row; older versions and duplicates are ignored."""

    def process_batch(store: Store, batch_df: DataFrame) -> list[Part]:
        return [stage_newest(store, table.name, batch_df, table.key)]

    return StreamJob(
        f"silver_{table.name}",
        lambda landing: landing.versions(table).select(table.columns),
        process_batch,
    )
