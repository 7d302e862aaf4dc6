"""Daily and per-transaction counts of the four known anomalies."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    expr,
    lit,
    struct,
    to_json,
    when,
)

from shopstrata.functions.anomalies import (
    has_outlier_price,
    is_backdated,
    is_missing_score,
)
from shopstrata.functions.clock import day_of
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.operators.versions import is_after_bulk_load, get_earliest_records
from shopstrata.quality.orders import with_previous_status
from shopstrata.schema import (
    ITEMS,
    ORDER_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    UPDATED_AT,
    Table,
)
from shopstrata.sinks.scratch import materialize, scratch_scope
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import Archive

SUMMARY = "quality_summary"
FAILURES = "quality_failures"

# Expected rate of each anomaly, as a fraction of checked rows.
TARGET_RATES = {
    "backdated": Decimal("0.05"),
    "missing_score": Decimal("0.02"),
    "outlier_price": Decimal("0.01"),
    "bad_status": Decimal("0.01"),
}

_IS_NEW_ORDER = "previous_updated_at IS NULL"
_LEAVES_SHIPPED = "previous_status = 'shipped' AND order_status != 'shipped'"
_IS_BAD_STATUS = "previous_status = 'shipped' AND order_status = 'created'"


def run_anomaly_checks(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Return one row per rule and checked version. `failure` identifies a failing version and is otherwise null.

    Checks cover new orders, items and reviews, and status transitions from 'shipped'. The bulk load is excluded.
    """

    def apply_rule(
        table: Table, versions: DataFrame, rule: Column | str, is_failure: Column
    ) -> DataFrame:
        failure = struct(
            *alias_columns(table_name=table.name, row_key=to_json(struct(*table.key))),
            UPDATED_AT,
        )
        return versions.filter(is_after_bulk_load(histories[table])).select(
            *alias_columns(
                stamp_day=day_of(UPDATED_AT),
                rule=rule,
                failure=when(is_failure, failure),
            )
        )

    is_new = expr(_IS_NEW_ORDER)
    orders = with_previous_status(histories[ORDERS], "order_purchase_timestamp").filter(
        is_new | expr(_LEAVES_SHIPPED)
    )
    return union_all(
        [
            apply_rule(
                ORDERS,
                orders,
                when(is_new, "backdated").otherwise("bad_status"),
                when(is_new, is_backdated()).otherwise(expr(_IS_BAD_STATUS)),
            ),
            apply_rule(
                REVIEWS,
                get_earliest_records(histories[REVIEWS], REVIEWS.key),
                "missing_score",
                is_missing_score(),
            ),
            apply_rule(
                ITEMS,
                get_earliest_records(histories[ITEMS], ITEMS.key),
                "outlier_price",
                has_outlier_price(),
            ),
        ]
    )


def publish_summary(store: Store, check_results: DataFrame) -> None:
    """Atomically replace the daily summary and failures tables."""
    target_rate = create_map(
        *[lit(value) for pair in TARGET_RATES.items() for value in pair]
    )[col("rule")]
    with scratch_scope():
        grouped = materialize(
            check_results.groupBy("stamp_day", "rule", "failure").count()
        )
        counts = grouped.groupBy("stamp_day", "rule").agg(
            *alias_columns(checked=F.sum("count"), failed=count("failure"))
        )
        rates = alias_columns(
            rate=expr("failed / checked"),
            target_rate=target_rate.cast("double"),
            above_target=col("failed") > col("checked") * target_rate,
        )
        failures = grouped.filter("failure IS NOT NULL").select("rule", "failure.*")
        store.replace_tables({SUMMARY: counts.select("*", *rates), FAILURES: failures})


def summarize_transactions(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Count new rows, status changes and anomalies per transaction, identified by its `updated_at`."""

    def select_flags(versions: DataFrame, **flags: Column) -> DataFrame:
        return versions.select(UPDATED_AT, *alias_columns(**flags))

    def select_insert_flags(table: Table, **flags: Column | bool) -> DataFrame:
        return select_flags(get_earliest_records(histories[table], table.key), **flags)

    events = union_all(
        [
            select_flags(
                with_previous_status(histories[ORDERS], "order_purchase_timestamp"),
                new_orders=expr(_IS_NEW_ORDER),
                status_changes=expr("previous_status != order_status"),
                bad_status=expr(_IS_BAD_STATUS),
                backdated=expr(_IS_NEW_ORDER) & is_backdated(),
            ),
            select_insert_flags(
                ITEMS, new_items=True, outlier_price=has_outlier_price()
            ),
            select_insert_flags(PAYMENTS, new_payments=True),
            select_insert_flags(
                REVIEWS, new_reviews=True, missing_score=is_missing_score()
            ),
            *(select_flags(histories[table]) for table in (ITEMS, PAYMENTS, REVIEWS)),
        ]
    )
    insert_cols = ("new_orders", "new_items", "new_payments", "new_reviews")
    flag_cols = (
        *insert_cols,
        "status_changes",
        "bad_status",
        "backdated",
        "missing_score",
        "outlier_price",
    )
    return events.groupBy(UPDATED_AT).agg(
        *[expr(f"count_if({name}) AS {name}") for name in flag_cols]
    )


def quality_summary(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Write and return the daily rates of the four known anomalies, with their target rates."""
    archive = Archive(spark, folder)
    store = Store(spark, root)
    publish_summary(
        store,
        run_anomaly_checks(
            {table: archive.history(table) for table in (ORDERS, ITEMS, REVIEWS)}
        ),
    )
    return store.read(SUMMARY)


def batch_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-transaction counts of new rows, status changes and anomalies, derived from the history."""
    archive = Archive(spark, folder)
    return summarize_transactions(
        {table: archive.history(table) for table in ORDER_TABLES}
    )
