"""Example inputs and expected rows for the table and incremental cursor profiling queries."""

from __future__ import annotations

import math
from datetime import date
from decimal import Decimal

from tests.examples import (
    HOUR,
    MICROSECOND,
    Example,
    customer,
    point,
    product,
    order_times,
)
from tests.rows import day, make_item, order, make_payment, make_review

_LATE_COMMITS = dict(
    shop_orders=[
        *[order("a", day(5)), order("a", day(5)), order("b", day(5))],
        order("visible at the same moment", day(4), committed_at=day(5)),
        *[order(name, day(5) - HOUR, committed_at=day(6)) for name in "cd"],
        order("e", day(5) - HOUR - MICROSECOND, committed_at=day(6)),
    ]
)

EXAMPLES = [
    Example(
        "null_profile",
        dict(
            products=[
                *[product("a", "old"), product("a", None, updated_at=day(2))],
                *[
                    product("b", "", product_weight_g=0),
                    product("c", " "),
                    product("d", "x"),
                    product("d", "x"),
                ],
            ]
        ),
        [
            ("products", "product_category_name", 4, 1, 0.25, 1),
            ("products", "product_weight_g", 4, 3, 0.75, None),
            (
                "product_category_name_translation",
                "product_category_name",
                0,
                0,
                None,
                0,
            ),
        ],
        where="column_name IN ('product_category_name', 'product_weight_g')",
    ),
    Example(
        "duplicate_key_profile",
        dict(
            geolocation=[
                point(no, prefix, 0, 0) for no, prefix in enumerate([9, 9, 10, 10, 11])
            ],
            order_items=[make_item("a"), make_item("a", updated_at=day(2))],
        ),
        [
            ("geolocation", "geolocation_zip_code_prefix", 5, 3, 2, 2, "10"),
            ("order_items", "order_id", 1, 1, 0, 1, "a"),
            ("order_items", "product_id", 0, 0, 0, 0, None),
        ],
        where="table_name IN ('geolocation', 'order_items')",
    ),
    Example(
        "money_distribution_profile",
        dict(
            order_items=[
                make_item("a", no, price, "2.00")
                for no, price in enumerate(["-10", "0", "10", "40"])
            ]
        ),
        [
            (
                "price",
                4,
                Decimal("-10.00"),
                Decimal("40.00"),
                10.0,
                math.sqrt(350),
                -2.5,
                5.0,
                17.5,
                39.1,
            ),
            (
                "freight_value",
                4,
                Decimal("2.00"),
                Decimal("2.00"),
                2.0,
                0.0,
                2.0,
                2.0,
                2.0,
                2.0,
            ),
            ("payment_value", 0, *[None] * 8),
        ],
    ),
    Example(
        "value_shares",
        dict(
            customers=[customer("a", state="SP"), customer("b", state="sp")],
            shop_orders=[
                *(order(name, status="delivered") for name in "abc"),
                order("d"),
            ],
            reviews=[make_review("r", "a", None), make_review("r", "d", 5)],
        ),
        [
            *[("customer_state", "SP", 1, 0.5), ("customer_state", "sp", 1, 0.5)],
            *[
                ("order_status", "delivered", 3, 0.75),
                ("order_status", "created", 1, 0.25),
            ],
            *[("review_score", "missing", 1, 0.5), ("review_score", "5", 1, 0.5)],
            *[("reviewed", "yes", 1, 1 / 3), ("reviewed", "no", 2, 2 / 3)],
        ],
    ),
    Example(
        "share_drift",
        dict(
            order_payments=[
                make_payment("a", no, payment_type="boleto" if no else "cash")
                for no in range(10)
            ]
        ),
        [
            ("payment_type", "boleto", 9, 0.9, 0.19, 0.71, 7.1**2 / 1.9),
            ("payment_type", "voucher", 0, 0.0, 0.056, 0.056, 0.56),
            ("payment_type", "cash", 1, 0.1, 0.0, 0.1, None),
            ("order_status", "delivered", 0, None, 97 / 99.9, None, None),
        ],
        where="class_value IN ('boleto', 'voucher', 'cash', 'delivered')",
    ),
    Example(
        "children_per_order",
        dict(
            shop_orders=[order("a"), order("a", day(2)), order("b")],
            order_items=[
                make_item("a", 1),
                make_item("a", 1, updated_at=day(2)),
                make_item("a", 7),
                make_item("absent"),
            ],
        ),
        [
            ("order_items", 0, 1, 0.5),
            ("order_items", 2, 1, 0.5),
            ("order_payments", 0, 2, 1.0),
            ("reviews", 0, 2, 1.0),
        ],
    ),
    Example(
        "update_pattern_profile",
        dict(
            products=[
                *[
                    product("a", None),
                    product("a", None, updated_at=day(2)),
                    product("a", None, updated_at=day(2)),
                ],
                product("a", "", updated_at=day(3), product_weight_g=5),
            ]
        ),
        [
            ("products", "", 1),
            ("products", "product_category_name,product_weight_g", 1),
        ],
    ),
    Example(
        "cursor_gap_audit",
        dict(
            shop_orders=[
                *[order("a", day(3), "invoiced"), order("a", day(15))],
                order("tied", day(15), committed_at=day(16)),
                order(
                    "late", day(15) - MICROSECOND, committed_at=day(15) + MICROSECOND
                ),
            ]
        ),
        [
            ("a", day(3), "invoiced", day(3), "overwritten", False),
            (
                "late",
                day(15) - MICROSECOND,
                "created",
                day(15) + MICROSECOND,
                "late_commit",
                True,
            ),
        ],
    ),
    Example(
        "cursor_health_profile",
        _LATE_COMMITS,
        [
            ("shop_orders", 6, 4, 2, day(5) - HOUR, 3, 3_600_000_001),
            ("reviews", 0, 0, 0, None, 0, 0),
        ],
        where="table_name IN ('shop_orders', 'reviews')",
    ),
    Example(
        "lookback_coverage",
        _LATE_COMMITS,
        [("shop_orders", 0, 6, 3), ("shop_orders", 60, 6, 1)],
        where="lookback_minutes IN (0, 60)",
    ),
    Example(
        "order_arrival_lateness",
        dict(
            shop_orders=[
                order("bulk", **order_times(purchase=day(50))),
                *[
                    order("a", day(9), **order_times(purchase=day(7))),
                    order("b", day(9), **order_times(purchase=day(9.5))),
                ],
                *[
                    order("c", day(10), **order_times(purchase=day(9.5))),
                    order("d", day(10), **order_times(purchase=day(7.5))),
                ],
            ]
        ),
        [
            (date(2019, 1, 9), 2, 0, 0, 18.0, 48.0),
            (date(2019, 1, 10), 2, 1, 1, 36.0, 60.0),
        ],
    ),
    Example(
        "order_snapshot_changes",
        dict(
            shop_orders=[
                *[
                    order("quiet"),
                    order("undone"),
                    order("undone", day(20), "shipped"),
                    order("undone", day(21)),
                ],
                *[
                    order("sent", day(15)),
                    order("sent", day(16), "shipped", **order_times(carrier=day(16))),
                ],
                *[
                    order("just in", day(32)),
                    order("too late", day(20), committed_at=day(32) + MICROSECOND),
                ],
            ]
        ),
        [
            ("undone", "restamped", "created", "created", None),
            (
                "sent",
                "updated",
                "created",
                "shipped",
                "order_status,order_delivered_carrier_date",
            ),
            ("just in", "inserted", None, "created", None),
        ],
    ),
]
