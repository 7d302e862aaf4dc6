"""Validation rules for order messages and status updates, and unnesting of messages into table rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline

from shopstrata.functions.rules import violates_any_rule, declared_rules
from shopstrata.functions.sql import Sql, any_of
from shopstrata.operators.ingest import conform_to_schema
from shopstrata.schema import ITEMS, ORDERS, PAYMENTS, REVIEWS, Table

UPDATED_COLUMNS = ("order_status", "order_delivered_customer_date")

ORDER_RULES = declared_rules(ORDERS.fields)
UPDATE_RULES = declared_rules(
    field for field in ORDERS.fields if field.name in UPDATED_COLUMNS
)
ORDER_IS_INVALID = any_of(ORDER_RULES.values())
UPDATE_IS_INVALID = any_of(UPDATE_RULES.values())


def _has_invalid_child(array_column: str, table: Table) -> Sql:
    child_fields = [field for field in table.fields if field.name != "order_id"]
    return (
        f"exists({array_column}, child -> {violates_any_rule(child_fields, 'child')})"
    )


_REVIEW_FIELDS = [
    field for field in REVIEWS.fields if field.name in ("review_id", "review_score")
]

# One predicate per row type in a message, true if any row violates a not-null, length or range constraint.
# A null array is treated as empty, a null element as a row of nulls, and a null review as absent.
MESSAGE_ERROR_RULES = {
    "bad_order": ORDER_IS_INVALID,
    "bad_item": _has_invalid_child("item_rows", ITEMS),
    "bad_payment": _has_invalid_child("payment_rows", PAYMENTS),
    "bad_review": f"review_row IS NOT NULL AND {violates_any_rule(_REVIEW_FIELDS, 'review_row')}",
}


def unnest_messages(messages: DataFrame, *extra_columns: str) -> dict[Table, DataFrame]:
    """Unnest messages into rows for the four order tables, timestamped with the transaction start (`batch_ts`)."""

    def select_child_rows(df: DataFrame, child_columns: Column | str) -> DataFrame:
        return df.select("order_id", "batch_ts", *extra_columns, child_columns)

    rows_by_table = {
        ORDERS: messages,
        ITEMS: select_child_rows(messages, inline("item_rows")),
        PAYMENTS: select_child_rows(messages, inline("payment_rows")),
        REVIEWS: select_child_rows(
            messages.filter("review_row IS NOT NULL"), "review_row.*"
        ),
    }
    return {
        table: conform_to_schema(df, table, col("batch_ts"), *extra_columns)
        for table, df in rows_by_table.items()
    }
