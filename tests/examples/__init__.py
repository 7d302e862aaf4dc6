"""Small archives with hand-computed expected results, covering both sides of each rule's boundary."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from shopstrata.schema import CUSTOMERS, GEOLOCATION, PRODUCTS, SELLERS
from tests.rows import row

MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_ORDER_TIMES = {
    "purchase": "order_purchase_timestamp",
    "approval": "order_approved_at",
    "carrier": "order_delivered_carrier_date",
    "delivery": "order_delivered_customer_date",
    "estimate": "order_estimated_delivery_date",
}


@dataclass(frozen=True)
class Example:
    """A test case for a job: its input tables and the rows expected after filtering its output by `where`."""

    job: str
    tables: Mapping[str, Sequence[dict]]
    expected: Sequence[tuple]
    where: str = "true"


def order_times(**timestamps) -> dict:
    return {_ORDER_TIMES[name]: ts for name, ts in timestamps.items()}


def customer(
    customer_id: str,
    customer_unique_id: str = "XX",
    state: str = "SP",
    zip_prefix: int = 1,
) -> dict:
    address = {"customer_state": state, "customer_zip_code_prefix": zip_prefix}
    return row(
        CUSTOMERS,
        customer_id=customer_id,
        customer_unique_id=customer_unique_id,
        **address,
    )


def seller(seller_id: str, zip_prefix: int = 1) -> dict:
    return row(
        SELLERS,
        seller_id=seller_id,
        seller_state="SP",
        seller_zip_code_prefix=zip_prefix,
    )


def product(product_id: str, category: str | None, **overrides) -> dict:
    return row(
        PRODUCTS, product_id=product_id, product_category_name=category, **overrides
    )


def point(geolocation_id: int, zip_prefix: int, lat: float, lng: float) -> dict:
    location = {
        "geolocation_zip_code_prefix": zip_prefix,
        "geolocation_lat": lat,
        "geolocation_lng": lng,
    }
    return row(GEOLOCATION, geolocation_id=geolocation_id, **location)
