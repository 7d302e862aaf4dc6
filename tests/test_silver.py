"""Tests for incremental silver and gold tables, timestamps and row fingerprints."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest

from shopstrata.gold.revenue import DAILY_REVENUE, refresh_daily_revenue
from shopstrata.schema import CUSTOMERS, ITEMS, ORDERS, REVIEWS
from shopstrata.silver.history import (
    ADDRESS_HISTORY,
    fingerprint_versions,
    merge_addresses,
    row_ids_and_fingerprints,
)
from shopstrata.silver.state import merge_load
from tests.compare import query
from tests.rows import day, create_dataframe, make_item, order, make_review, row, values


def test_merge_load_ignores_stale_versions_and_is_idempotent(spark, store):
    late_df = create_dataframe(spark, ORDERS, [order("a", day(2))])
    assert merge_load(
        store,
        ORDERS,
        create_dataframe(spark, ORDERS, [order("a", day(3), "shipped")]),
        1,
    )
    assert merge_load(store, ORDERS, late_df, 2)
    assert not merge_load(store, ORDERS, late_df, 2)
    assert values(
        store.read(ORDERS.name), "order_status", "last_load", "ignored_offers"
    ) == [("shipped", 1, 1)]


def test_late_address_change_splits_existing_period(spark, store):
    def create_customer_versions(city: str, *days: int):
        return create_dataframe(
            spark,
            CUSTOMERS,
            [row(CUSTOMERS, customer_city=city, updated_at=day(n)) for n in days],
        )

    for versions_df in (
        create_customer_versions("home", 1, 2, 4),
        create_customer_versions("away", 3),
        create_customer_versions("away", 3),
    ):
        merge_addresses(store, versions_df)
    assert values(
        store.read(ADDRESS_HISTORY),
        "period_no",
        "customer_city",
        "valid_to",
        "versions",
    ) == [
        (1, "home", day(3), 2),
        (2, "away", day(4), 1),
        (3, "home", None, 1),
    ]


def test_revenue_refresh_restates_past_days_and_is_idempotent(spark, store):
    def refresh(orders: list[dict], items: list[dict]) -> list:
        refresh_daily_revenue(
            store,
            create_dataframe(spark, ORDERS, orders),
            create_dataframe(spark, ITEMS, items),
        )
        return values(store.read(DAILY_REVENUE))

    assert refresh(
        [order("a")], [make_item("a"), make_item("waits", price="7.00")]
    ) == [(date(2019, 1, 1), "created", 1, 10)]
    orders = [
        order("a", day(5), "shipped"),
        order("waits", day(5), order_purchase_timestamp=datetime(2017, 6, 1)),
    ]
    for _ in range(2):
        report = refresh(orders, [make_item("a", price="12.00", updated_at=day(5))])
        assert report == [
            (date(2017, 6, 1), "created", 1, 7),
            (date(2019, 1, 1), "shipped", 1, 12),
        ]


def test_fingerprints_avoid_concatenation_collisions(spark):
    comments = [
        (None, "a"),
        ("a", None),
        ("a", ""),
        ("", "a"),
        ("-", "a"),
        ("1:a", None),
        ("A", None),
        ("a ", None),
    ]
    reviews = [
        make_review(
            "x" * i,
            "x" * (9 - i),
            review_comment_title=title,
            review_comment_message=message,
        )
        for i, (title, message) in enumerate(comments)
    ]
    hashes = values(
        fingerprint_versions(create_dataframe(spark, REVIEWS, reviews), REVIEWS),
        "row_id",
        "fingerprint",
    )
    assert [len(set(column)) for column in zip(*hashes, strict=True)] == [
        len(comments)
    ] * 2


@pytest.mark.parametrize("archive", ["sample", "awkward", "empty"])
def test_row_ids_identify_keys_and_fingerprints_identify_content(archives, archive):
    session, folder = archives[archive]
    actual = values(row_ids_and_fingerprints(session, folder))
    versions_sql = f"SELECT DISTINCT review_id, order_id, updated_at, ({', '.join(REVIEWS.content)}) FROM reviews"
    expected = sorted(query(folder, versions_sql), key=lambda version: version[:3])
    assert [record[:3] for record in actual] == [record[:3] for record in expected]

    keys = [record[:2] for record in expected]
    contents = [record[3] for record in expected]
    for inputs, hashes in (
        (keys, [record[3] for record in actual]),
        (contents, [record[4] for record in actual]),
    ):
        assert (
            len(set(inputs))
            == len(set(hashes))
            == len(set(zip(inputs, hashes, strict=True)))
        )
    assert all(re.fullmatch("[0-9a-f]{32}", record[3]) for record in actual)
    states = list(zip(keys, contents, strict=True))
    assert [record[5] for record in actual] == [
        current != previous for current, previous in zip(states, [None, *states])
    ]
