"""Central schema definitions for the shop's tables: columns, types, primary keys, foreign keys and constraints.

Parquet enforces none of these constraints, so the loaders and checks read them from here.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

UPDATED_AT = "updated_at"
COMMITTED_AT = "committed_at"

TEXT = "string"
TIME = "timestamp_ntz"
MONEY = "decimal(10,2)"


@dataclass(frozen=True)
class Field:
    """A column definition. `parent` names the referenced table; nulls pass every constraint except `required`."""

    name: str
    type: str = TEXT
    required: bool = False
    exact_length: int | None = None
    max_length: int | None = None
    lowest: int | None = None
    highest: int | None = None
    parent: str | None = None
    generated: bool = False


@dataclass(frozen=True)
class Table:
    """A source table definition. In addition to `fields`, the table has `updated_at`, set on every write.

    A table without `fields` has no declared schema. Bronze can still load it by its `cursor`, with
    whatever columns the source has.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...] = ()
    cursor: str = UPDATED_AT

    @property
    def field_names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def columns(self) -> list[str]:
        return [*self.field_names, UPDATED_AT]

    @property
    def content(self) -> list[str]:
        """The non-key columns, excluding `updated_at`."""
        return [name for name in self.field_names if name not in self.key]

    @property
    def version_key(self) -> list[str]:
        """The columns that identify one version of a row."""
        return [*self.key, UPDATED_AT]

    @property
    def csv_fields(self) -> list[Field]:
        """The fields of a CSV record, in order. Exports omit generated columns."""
        return [field for field in self.fields if not field.generated]

    @property
    def references(self) -> list[Field]:
        return [field for field in self.fields if field.parent]

    @property
    def parents(self) -> list[str]:
        """The names of the tables referenced by this table's foreign keys."""
        return [field.parent for field in self.references]

    @property
    def ddl(self) -> str:
        return f"{fields_to_ddl(self.fields)}, {UPDATED_AT} {TIME}"


def fields_to_ddl(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


CUSTOMERS = Table(
    "customers",
    key=("customer_id",),
    fields=(
        Field("customer_id", required=True),
        Field("customer_unique_id", required=True),
        Field("customer_zip_code_prefix", "int", required=True),
        Field("customer_city", required=True),
        Field("customer_state", required=True, exact_length=2),
    ),
)

SELLERS = Table(
    "sellers",
    key=("seller_id",),
    fields=(
        Field("seller_id", required=True),
        Field("seller_zip_code_prefix", "int", required=True),
        Field("seller_city", required=True),
        Field("seller_state", required=True, exact_length=2),
    ),
)

# "lenght" is how the source database spells these two columns.
PRODUCTS = Table(
    "products",
    key=("product_id",),
    fields=(
        Field("product_id", required=True),
        Field("product_category_name"),
        Field("product_name_lenght", "int"),
        Field("product_description_lenght", "int"),
        Field("product_photos_qty", "int"),
        Field("product_weight_g", "int"),
        Field("product_length_cm", "int"),
        Field("product_height_cm", "int"),
        Field("product_width_cm", "int"),
    ),
)

GEOLOCATION = Table(
    "geolocation",
    key=("geolocation_id",),
    fields=(
        Field("geolocation_id", "bigint", required=True, generated=True),
        Field("geolocation_zip_code_prefix", "int", required=True),
        Field("geolocation_lat", "double", required=True),
        Field("geolocation_lng", "double", required=True),
        Field("geolocation_city", required=True),
        Field("geolocation_state", required=True, exact_length=2),
    ),
)

TRANSLATIONS = Table(
    "product_category_name_translation",
    key=("product_category_name",),
    fields=(
        Field("product_category_name", required=True),
        Field("product_category_name_english", required=True),
    ),
)

ORDERS = Table(
    "shop_orders",
    key=("order_id",),
    fields=(
        Field("order_id", required=True),
        Field("customer_id", required=True, parent=CUSTOMERS.name),
        Field("order_status", required=True, max_length=20),
        Field("order_purchase_timestamp", TIME, required=True),
        Field("order_approved_at", TIME),
        Field("order_delivered_carrier_date", TIME),
        Field("order_delivered_customer_date", TIME),
        Field("order_estimated_delivery_date", TIME),
    ),
)

ITEMS = Table(
    "order_items",
    key=("order_id", "order_item_id"),
    fields=(
        Field("order_id", required=True, parent=ORDERS.name),
        Field("order_item_id", "int", required=True),
        Field("product_id", parent=PRODUCTS.name),
        Field("seller_id", parent=SELLERS.name),
        Field("shipping_limit_date", TIME, required=True),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
)

PAYMENTS = Table(
    "order_payments",
    key=("order_id", "payment_sequential"),
    fields=(
        Field("order_id", required=True, parent=ORDERS.name),
        Field("payment_sequential", "int", required=True),
        Field("payment_type", required=True, max_length=20),
        Field("payment_installments", "int", required=True),
        Field("payment_value", MONEY, required=True),
    ),
)

REVIEWS = Table(
    "reviews",
    key=("review_id", "order_id"),
    fields=(
        Field("review_id", required=True),
        Field("order_id", required=True, parent=ORDERS.name),
        Field("review_score", "smallint", lowest=1, highest=5),
        Field("review_comment_title"),
        Field("review_comment_message"),
        Field("review_creation_date", TIME),
        Field("review_answer_timestamp", TIME),
    ),
)

ALL_TABLES = (
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    GEOLOCATION,
    TRANSLATIONS,
    ORDERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
)
ORDER_TABLES = (ORDERS, ITEMS, PAYMENTS, REVIEWS)
TABLES = {table.name: table for table in ALL_TABLES}

# The shop's backend sends one message per new order, with its child rows nested inside.
MESSAGE_DDL = f"""
    message_id bigint, batch_id bigint, batch_ts {TIME}, {fields_to_ddl(ORDERS.fields)},
    item_rows array<struct<{fields_to_ddl(ITEMS.fields[1:])}>>,
    payment_rows array<struct<{fields_to_ddl(PAYMENTS.fields[1:])}>>,
    review_row struct<
        review_id string, review_score smallint, review_creation_date {TIME}, review_answer_timestamp {TIME}>
"""

STATUS_UPDATE_DDL = f"""
    update_id bigint, batch_id bigint, batch_ts {TIME},
    order_id string, order_status string, order_delivered_customer_date {TIME}
"""
