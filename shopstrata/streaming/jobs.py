"""Registry of streaming jobs by name. Use a separate store for each name."""

from __future__ import annotations

from shopstrata.schema import ORDER_TABLES
from shopstrata.streaming.fanout import ORDER_FANOUT
from shopstrata.streaming.ingest import bronze_ingest, distinct_versions, silver_upsert
from shopstrata.streaming.matching import PAYMENT_MATCHING, REVIEWS_AWAIT_ORDERS
from shopstrata.streaming.monitors import QUALITY_COUNTERS, STATUS_ALERTS

# Jobs that run once per table, by default for the four mutable tables.
PER_TABLE_STREAMS = {
    "bronze": bronze_ingest,
    "distinct": distinct_versions,
    "silver": silver_upsert,
}
DEFAULT_TABLES = ORDER_TABLES

SINGLE_STREAMS = {
    job.name: job
    for job in (
        ORDER_FANOUT,
        STATUS_ALERTS,
        QUALITY_COUNTERS,
        PAYMENT_MATCHING,
        REVIEWS_AWAIT_ORDERS,
    )
}
