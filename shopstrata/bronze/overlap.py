"""Deduplication of source rows against bronze.

A load's range overlaps bronze from its lower bound up to the watermark, and a table that has not
changed since its bulk load overlaps entirely on every run. Only the key and cursor columns are
therefore compared in that range. Full rows are fetched for missing versions and above the watermark.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, lit, struct

from shopstrata.functions.sql import timestamp_ntz_literal, quote_identifiers
from shopstrata.operators.joins import broadcast_if_small
from shopstrata.schema import Table
from shopstrata.sinks.store import Store


@dataclass(frozen=True)
class OverlapResult:
    """The source rows missing from bronze, and the count of those already loaded."""

    rows: DataFrame
    known: int = 0


def find_new_rows(
    store: Store,
    table: Table,
    extract: Callable[[datetime | None], DataFrame],
    cursor: str,
    since: datetime | None,
) -> OverlapResult:
    """Find the source rows at or after `since` that are not in bronze, matching on key and cursor value.

    `extract` reads the source from a given lower bound.
    """
    watermark = store.newest(table.name, cursor)
    if watermark is None:
        return OverlapResult(extract(since))

    after_watermark = watermark + timedelta(microseconds=1)
    overlap_df = extract(since).filter(
        f"`{cursor}` < {timestamp_ntz_literal(after_watermark)}"
    )
    bronze_df = (
        store.read(table.name)
        if since is None
        else store.scan_from(table.name, cursor, since)
    )
    # Use a struct as the join key so that null key columns compare equal.
    version_key = struct(*quote_identifiers(*table.key, cursor))
    existing_versions = bronze_df.select(
        version_key.alias("_version"), lit(True).alias("_known")
    ).distinct()

    observation = Observation()
    joined_df = overlap_df.select(version_key.alias("_version")).join(
        existing_versions, "_version", "left"
    )
    joined_df = joined_df.observe(
        observation, count("*").alias("all"), count("_known").alias("known")
    )
    missing_versions = broadcast_if_small(
        joined_df.filter("_known IS NULL").select("_version")
    )

    new_rows = extract(after_watermark)
    if observation.get["known"] < observation.get["all"]:
        new_rows = new_rows.unionByName(
            overlap_df.join(
                missing_versions, version_key == col("_version"), "left_semi"
            )
        )
    return OverlapResult(new_rows, observation.get["known"])
