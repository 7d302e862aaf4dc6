"""Example data for the data quality checks."""

from __future__ import annotations
from tests.examples import MICROSECOND, order_times
from tests.rows import day, make_item, order, make_payment, make_review, row


def _items_with_prices(product_id: str, *prices: str) -> list[dict]:
    return [
        make_item(product_id, i, price, product_id=product_id)
        for i, price in enumerate(prices, start=1)
    ]


def _status_history(order_id: str, *statuses: str) -> list[dict]:
    return [
        order(order_id, day(day_number), status)
        for day_number, status in enumerate(statuses, start=2)
    ]


_ANOMALOUS_DAY = dict(
    shop_orders=[
        *[order("regresses", status="shipped"), order("arrives", status="shipped")],
        *[order("regresses", day(9), "created"), order("arrives", day(9), "delivered")],
        *[order(f"new{i}", day(9), **order_times(purchase=day(7))) for i in range(19)],
        *[order("backdated", day(9), **order_times(purchase=day(7) - MICROSECOND))] * 2,
    ],
    order_items=[
        make_item("old", price="9000.00"),
        *[
            make_item("a", 1, "4999.99", updated_at=day(9)),
            make_item("a", 2, "5000.00", updated_at=day(9)),
        ],
    ],
    order_payments=[
        make_payment("a", updated_at=day(9)),
        make_payment("a", updated_at=day(10)),
    ],
    reviews=[
        make_review("old", "a"),
        make_review("old", "a", None, updated_at=day(9)),
        make_review("new", "a", updated_at=day(9)),
    ],
)
