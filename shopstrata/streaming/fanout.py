"""Fan out a stream of order messages into four tables that always reflect the same set of messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from shopstrata.functions.money import item_amount, amount_or_zero
from shopstrata.functions.sql import concat_matching_labels
from shopstrata.operators.frames import alias_columns, union_all
from shopstrata.schema import ITEMS, PAYMENTS, REVIEWS
from shopstrata.sinks.merge import stage_unseen
from shopstrata.sinks.store import Part, Store
from shopstrata.streaming.runner import LandingZone, StreamJob
from shopstrata.transactions.messages import MESSAGE_ERROR_RULES, unnest_messages

MESSAGES = "messages"
REJECTED = "rejected_messages"


def _route_messages(store: Store, batch: DataFrame) -> list[Part]:
    """Log each new message with its validation errors, then route it in full to the four tables or to `REJECTED`."""
    validated_df = batch.withColumn(
        "reasons", expr(concat_matching_labels(MESSAGE_ERROR_RULES))
    )
    log_part = stage_unseen(
        store, MESSAGES, validated_df, ["message_id"], stamp="batch_ts"
    )
    messages_df = store.scan([log_part])
    tables = {
        table.name: df
        for table, df in unnest_messages(
            messages_df.filter("reasons = ''"), "message_id"
        ).items()
    }
    return [
        log_part,
        *store.stage_all({**tables, REJECTED: messages_df.filter("reasons != ''")}),
    ]


ORDER_FANOUT = StreamJob("order_fanout", LandingZone.incoming_orders, _route_messages)


def get_message_receipts(store: Store) -> DataFrame:
    """Return each message's acceptance status, child table row counts and total item amount."""
    combined_df = union_all(
        [
            store.read(MESSAGES).selectExpr(
                "message_id", "order_id", "reasons = '' AS accepted"
            ),
            store.read(ITEMS.name).select("message_id", item_amount().alias("amount")),
            store.read(PAYMENTS.name).select("message_id", "payment_value"),
            store.read(REVIEWS.name).select("message_id", "review_id"),
        ]
    )
    return combined_df.groupBy("message_id").agg(
        *alias_columns(
            order_id=F.max("order_id"),
            accepted=F.max("accepted"),
            item_count=count("amount"),
            payment_count=count("payment_value"),
            review_count=count("review_id"),
            items_total=amount_or_zero(F.sum("amount")),
        )
    )
