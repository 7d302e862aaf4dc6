"""History tables built from row versions: validity intervals, change detection and point-in-time lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, struct

from shopstrata.functions.identity import changed_columns, content_hash, row_id
from shopstrata.operators.frames import alias_columns
from shopstrata.operators.joins import as_of_join, semi_join
from shopstrata.operators.ordered import (
    OrderedGroups,
    lead_columns,
    group_sum,
    row_number,
    lag_columns,
    scan_distinct,
)
from shopstrata.schema import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PRODUCTS,
    REVIEWS,
    SELLERS,
    UPDATED_AT,
    Table,
)
from shopstrata.sinks.maintenance import compact_when_due
from shopstrata.sinks.merge import stage_unseen
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import (
    MID_JANUARY,
    START_OF_FEBRUARY,
    Archive,
    OptionalTimestamp,
)

ADDRESS_COLUMNS = ("customer_zip_code_prefix", "customer_city", "customer_state")
ADDRESS_VERSIONS = "customer_address_versions"
ADDRESS_HISTORY = "customer_address_history"


def build_validity_intervals(
    history: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Number each key's versions. Each is valid from its update timestamp until the next version's (exclusive)."""
    versions = history.select(*key, UPDATED_AT, *columns)
    numbered = scan_distinct(
        versions,
        key,
        [UPDATED_AT],
        version_no=row_number(),
        next=lead_columns(UPDATED_AT),
    )
    return numbered.selectExpr(
        *key,
        "version_no",
        *columns,
        f"{UPDATED_AT} AS valid_from",
        f"next.{UPDATED_AT} AS valid_to",
        "next IS NULL AS is_current",
    )


def collapse_to_periods(
    history: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive versions with identical values in `columns` into one row per period.

    `next` holds those columns for the following period, and is null for the last period.
    """
    versions = history.select(*key, UPDATED_AT, *columns)
    groups = OrderedGroups(versions, key)
    with_previous = groups.scan_distinct(
        versions,
        [UPDATED_AT],
        before=lag_columns(*columns),
        place=row_number(),
        total=group_sum(lit(1)),
    )
    period_starts = with_previous.filter(
        ~col("before").eqNullSafe(struct(*columns))
    ).drop("before")
    periods = groups.scan(
        period_starts,
        [UPDATED_AT],
        period_no=row_number(),
        next=lead_columns(UPDATED_AT, "place", *columns),
    )
    return periods.selectExpr(
        *key,
        "period_no",
        *columns,
        f"{UPDATED_AT} AS valid_from",
        f"next.{UPDATED_AT} AS valid_to",
        "coalesce(next.place, total + 1) - place AS versions",
        "next",
    )


def merge_addresses(store: Store, customers: DataFrame) -> None:
    """Merge customer versions, including late-arriving ones, into the stored address history.

    A late version can split an existing period, so versions are stored alongside the history and
    periods are recomputed only for customers with a new version. Adding versions never reduces
    the number of periods, so no deletes are needed.
    """
    staged = stage_unseen(
        store,
        ADDRESS_VERSIONS,
        customers.select(*CUSTOMERS.version_key, *ADDRESS_COLUMNS),
        CUSTOMERS.key,
    )
    versions = store.read(ADDRESS_VERSIONS, staged)
    with scratch_scope():
        if store.has(ADDRESS_VERSIONS):
            versions = materialize(
                semi_join(versions, store.scan([staged]), "customer_id")
            )
        periods = collapse_to_periods(versions, CUSTOMERS.key, ADDRESS_COLUMNS).drop(
            "next"
        )
        store.commit(
            [
                staged,
                store.stage_upsert(
                    ADDRESS_HISTORY, periods, ["customer_id", "period_no"]
                ),
            ]
        )
    compact_when_due(store, ADDRESS_VERSIONS, ADDRESS_HISTORY)


def diff_snapshots(old: DataFrame, new: DataFrame, table: Table) -> DataFrame:
    """Return keys 'inserted', 'updated' or 'restamped' (timestamp only) between snapshots, with both rows as structs."""
    key = list(table.key)
    before = old.select(*key, struct(table.columns).alias("old"))
    after = new.select(*key, struct(table.columns).alias("new"))
    changed = after.join(before, key, "left").filter(
        f"NOT old.{UPDATED_AT} <=> new.{UPDATED_AT}"
    )
    return changed.withColumn(
        "differing", expr(changed_columns("old", "new", table.content))
    ).selectExpr(
        *key,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN differing = '' THEN 'restamped' ELSE 'updated' END AS change",
        "if(old IS NULL, NULL, nullif(differing, '')) AS changed_columns",
        "old",
        "new",
    )


def fingerprint_versions(history: DataFrame, table: Table) -> DataFrame:
    """Return each version's stable row ID, its content hash, and whether that differs from the previous version's.

    Content is hashed first to avoid shuffling long text columns.
    """
    hashed = history.select(
        *table.version_key, content_hash(table.content).alias("fingerprint")
    )
    return scan_distinct(
        hashed, table.key, [UPDATED_AT], before=lag_columns("fingerprint")
    ).select(
        *table.version_key,
        row_id(table.key).alias("row_id"),
        "fingerprint",
        expr("NOT before.fingerprint <=> fingerprint AS changed"),
    )


def enrich_items_point_in_time(
    item_history: DataFrame, product_history: DataFrame, seller_history: DataFrame
) -> DataFrame:
    """Enrich current items with product category and seller state, both current and as of the item's first version."""
    latest_values = max_by(struct("product_id", "seller_id", "price"), UPDATED_AT)
    latest_items = item_history.groupBy(*ITEMS.key).agg(
        *alias_columns(current=latest_values, sold_at=F.min(UPDATED_AT))
    )
    items = latest_items.select(*ITEMS.key, "current.*", "sold_at")
    join_as_of_sale = partial(as_of_join, at="sold_at", fact_key=ITEMS.key)
    items = join_as_of_sale(
        items,
        product_history,
        key="product_id",
        value="product_category_name",
        label="category",
    )
    return join_as_of_sale(
        items,
        seller_history,
        key="seller_id",
        value="seller_state",
        label="seller_state",
    )


def order_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's status history, with a validity interval per version."""
    return build_validity_intervals(
        Archive(spark, folder).history(ORDERS), ORDERS.key, ["order_status"]
    )


def customer_address_history(
    spark: SparkSession,
    folder: str,
    root: str | None = None,
    first_load: OptionalTimestamp = START_OF_FEBRUARY,
) -> DataFrame:
    """Build the SCD Type 2 customer dimension from an initial load, merge in later versions, and return it."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    merge_addresses(store, archive.at(first_load).history(CUSTOMERS))
    merge_addresses(store, archive.history(CUSTOMERS, after=first_load))
    return store.read(ADDRESS_HISTORY)


def order_snapshot_changes(
    spark: SparkSession,
    folder: str,
    old: OptionalTimestamp = MID_JANUARY,
    new: OptionalTimestamp = START_OF_FEBRUARY,
) -> DataFrame:
    """Rebuild the orders table as of two timestamps and return the changes between the snapshots."""
    archive = Archive(spark, folder)
    changes = diff_snapshots(
        archive.at(old).current(ORDERS), archive.at(new).current(ORDERS), ORDERS
    )
    return changes.selectExpr(
        "order_id",
        "change",
        "old.order_status AS old_status",
        "new.order_status AS new_status",
        "changed_columns",
    )


def row_ids_and_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return a stable row ID and content hash per review version, to distinguish edits from timestamp-only updates."""
    return fingerprint_versions(Archive(spark, folder).history(REVIEWS), REVIEWS)


def item_facts_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order item with the product category and seller state as of its first version."""
    archive = Archive(spark, folder)
    return enrich_items_point_in_time(
        archive.history(ITEMS), archive.history(PRODUCTS), archive.history(SELLERS)
    )
