"""Test that an incremental model refresh matches a full rebuild and writes only the affected rows."""

from __future__ import annotations

import pytest

from shopstrata.bronze.loader import Bronze
from shopstrata.concurrency import concurrently
from shopstrata.plans.changes import REFRESH_SHARE_SETTING
from shopstrata.schema import CUSTOMERS, GEOLOCATION, PRODUCTS, TRANSLATIONS
from shopstrata.sinks.store import CommitConflict, Store
from shopstrata.sources.archive import Archive
from tests.compare import assert_same_rows
from tests.rows import (
    BULK_LOAD_TIMESTAMP,
    day,
    make_item,
    order,
    make_payment,
    make_review,
    row,
    values,
    write_archive,
)
from tests.sessions import with_settings


def make_product(
    product_id: str, category: str | None, updated_at=BULK_LOAD_TIMESTAMP, **overrides
) -> dict:
    return row(
        PRODUCTS,
        product_id=product_id,
        product_category_name=category,
        updated_at=updated_at,
        **overrides,
    )


def make_translation(
    category: str, english_name: str, updated_at=BULK_LOAD_TIMESTAMP
) -> dict:
    return row(
        TRANSLATIONS,
        product_category_name=category,
        product_category_name_english=english_name,
        updated_at=updated_at,
    )


def make_customer(
    customer_id: str, state: str, updated_at=BULK_LOAD_TIMESTAMP, **overrides
) -> dict:
    return row(
        CUSTOMERS,
        customer_id=customer_id,
        customer_state=state,
        updated_at=updated_at,
        **overrides,
    )


def make_geolocation(
    geolocation_id: int, zip_prefix: int, lat: float, updated_at=BULK_LOAD_TIMESTAMP
) -> dict:
    location_fields = {
        "geolocation_zip_code_prefix": zip_prefix,
        "geolocation_lat": lat,
    }
    return row(
        GEOLOCATION,
        geolocation_id=geolocation_id,
        updated_at=updated_at,
        **location_fields,
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write an archive with three days of updates.

    Day 2 does not affect model output, day 3 changes only dimensions, and day 4 also changes
    orders and their child tables.
    """
    return write_archive(
        tmp_path_factory.mktemp("changing"),
        customers=[
            make_customer("ana", "SP"),
            make_customer("ana", "SP", day(2), customer_city="santos"),
            make_customer("ana", "RJ", day(3)),
            make_customer("late", "BA", day(3)),
        ],
        products=[
            *[
                make_product("ball", "esporte"),
                make_product("doll", "brinquedos"),
                make_product("pen", "papelaria"),
            ],
            make_product("ball", "esporte", day(2), product_weight_g=400),
            *[
                make_product("ball", "brinquedos", day(3)),
                make_product("late", "papelaria", day(3)),
            ],
            make_product("doll", None, day(4)),
        ],
        product_category_name_translation=[
            make_translation("brinquedos", "toys"),
            make_translation("brinquedos", "toys", day(2)),
            make_translation("brinquedos", "playthings", day(3)),
            make_translation("papelaria", "stationery", day(4)),
        ],
        shop_orders=[
            *[
                order("a", customer_id="ana"),
                order("b", customer_id="late"),
                order("c"),
                order("quiet"),
            ],
            order(
                "a",
                day(4),
                "shipped",
                customer_id="ana",
                order_purchase_timestamp=day(-40),
            ),
            order("late", day(4)),
        ],
        order_items=[
            *[
                make_item("a", 1, product_id="ball"),
                make_item("a", 2, "7.50", product_id="doll"),
            ],
            *[
                make_item("b", product_id="late"),
                make_item("c", product_id="pen"),
                make_item("late", product_id="doll"),
            ],
            make_item("a", 1, "12.25", "3.00", product_id="pen", updated_at=day(4)),
        ],
        order_payments=[
            make_payment("a"),
            make_payment("c", value="4.00", updated_at=day(4)),
        ],
        reviews=[
            make_review("r", "b", 2),
            make_review("r", "b", None, updated_at=day(4)),
        ],
        geolocation=[
            *[
                make_geolocation(1, 100, 1.0),
                make_geolocation(2, 100, 3.0),
                make_geolocation(3, 200, 5.0),
                make_geolocation(4, 300, 7.0),
            ],
            make_geolocation(4, 300, 7.0, day(2)),
            *[
                make_geolocation(3, 400, 5.0, day(3)),
                make_geolocation(2, 400, 3.0, day(3)),
            ],
            *[
                make_geolocation(1, 100, 2.0, day(4)),
                make_geolocation(5, 200, 95.0, day(4)),
            ],
        ],
    )


@pytest.fixture
def archive(spark, folder) -> Archive:
    return Archive(with_settings(spark, {REFRESH_SHARE_SETTING: "1"}), folder)


def assert_equals_rebuild(warehouse: Store, *models) -> None:
    def assert_model_matches(model) -> None:
        stored_df = warehouse.read(model.name)
        rebuilt_df = model.build(*map(warehouse.read, model.inputs))
        assert stored_df.dtypes == rebuilt_df.dtypes
        assert_same_rows(stored_df.collect(), rebuilt_df.collect())

    concurrently(warehouse.spark, assert_model_matches, models)


def is_patched(warehouse: Store, model) -> bool:
    return bool(warehouse.parts(model.name)[-1].key)


def test_previous_snapshot_can_be_read_but_not_committed(spark, folder, store):
    for as_of in (BULK_LOAD_TIMESTAMP, day(2)):
        load_result = Bronze(store).load(Archive(spark, folder, as_of), [GEOLOCATION])
    previous_snapshot = store.without([load_result.tables[0].part])
    assert [
        snapshot.read(GEOLOCATION.name).count()
        for snapshot in (previous_snapshot, store)
    ] == [4, 5]
    with pytest.raises(CommitConflict):
        previous_snapshot.commit()
