"""Test data builders. Specify only the columns under test; other required columns get valid defaults."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopstrata.operators.frames import literal_table
from shopstrata.schema import (
    ALL_TABLES,
    COMMITTED_AT,
    ITEMS,
    MONEY,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TEXT,
    TIME,
    UPDATED_AT,
    Field,
    Table,
)

BULK_LOAD_TIMESTAMP = datetime(2019, 1, 1, 3)

_ARROW_TYPES = {
    TEXT: pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    MONEY: pa.decimal128(10, 2),
    TIME: pa.timestamp("us"),
}
_DEFAULT_VALUES = {
    TEXT: "XX",
    "int": 1,
    "bigint": 1,
    "double": 0.0,
    MONEY: Decimal("10.00"),
    TIME: BULK_LOAD_TIMESTAMP,
}


def day(day_of_year: float) -> datetime:
    """Return the timestamp for a 1-based day of 2019. Whole numbers map to midnight."""
    return datetime(2018, 12, 31) + timedelta(days=day_of_year)


def _get_required_defaults(fields: Iterable[Field]) -> dict:
    return {
        field.name: _DEFAULT_VALUES[field.type] for field in fields if field.required
    }


def row(table: Table, **values) -> dict:
    """Build a row version. `updated_at` defaults to the bulk load timestamp and `committed_at` to `updated_at`."""
    updated_at = values.get(UPDATED_AT, BULK_LOAD_TIMESTAMP)
    return {
        **_get_required_defaults(table.fields),
        UPDATED_AT: updated_at,
        COMMITTED_AT: updated_at,
        **values,
    }


def order(
    order_id: str,
    stamp: datetime = BULK_LOAD_TIMESTAMP,
    status: str = "created",
    **values,
) -> dict:
    return row(
        ORDERS, order_id=order_id, updated_at=stamp, order_status=status, **values
    )


def make_item(
    order_id: str,
    item_id: int = 1,
    price: str = "10.00",
    freight: str = "0.00",
    **values,
) -> dict:
    amounts = {"price": Decimal(price), "freight_value": Decimal(freight)}
    return row(ITEMS, order_id=order_id, order_item_id=item_id, **amounts, **values)


def make_payment(
    order_id: str, sequence_no: int = 1, value: str = "10.00", **values
) -> dict:
    return row(
        PAYMENTS,
        order_id=order_id,
        payment_sequential=sequence_no,
        payment_value=Decimal(value),
        **values,
    )


def make_review(review_id: str, order_id: str, score: int | None = 5, **values) -> dict:
    return row(
        REVIEWS, review_id=review_id, order_id=order_id, review_score=score, **values
    )


def message(message_id: int, batch_id: int, order_id: str | None, **values) -> dict:
    metadata = {
        "message_id": message_id,
        "batch_id": batch_id,
        "batch_ts": day(60 + batch_id),
    }
    return {
        **_get_required_defaults(ORDERS.fields),
        **metadata,
        "order_id": order_id,
        **values,
    }


def update(
    update_id: int, batch_id: int, order_id: str | None, status: str | None, **values
) -> dict:
    metadata = {
        "update_id": update_id,
        "batch_id": batch_id,
        "batch_ts": day(60 + batch_id),
    }
    return {**metadata, "order_id": order_id, "order_status": status, **values}


def create_dataframe(
    spark: SparkSession, table: Table, rows: Iterable[Mapping]
) -> DataFrame:
    return literal_table(spark, rows, f"{table.ddl}, {COMMITTED_AT} {TIME}")


def values(df: DataFrame, *columns: str) -> list:
    """Collect the rows as sorted tuples, or as sorted scalars for a single column."""
    records = df.selectExpr(*columns or ["*"]).collect()
    return sorted(
        (record[0] if len(record) == 1 else tuple(record) for record in records),
        key=_nulls_first_key,
    )


def _nulls_first_key(value):
    return (
        tuple(map(_nulls_first_key, value))
        if isinstance(value, tuple)
        else (value is not None, value)
    )


def _to_arrow_fields(
    fields: Iterable[Field] = (), **types: str
) -> list[tuple[str, pa.DataType]]:
    column_types = {field.name: field.type for field in fields} | types
    return [(name, _ARROW_TYPES[data_type]) for name, data_type in column_types.items()]


SCHEMAS = {
    **{
        table.name: pa.schema(
            _to_arrow_fields(table.fields, updated_at=TIME, committed_at=TIME)
        )
        for table in ALL_TABLES
    },
    "csv_records": pa.schema(
        _to_arrow_fields(record_id="bigint", export_no="int", table_name=TEXT)
        + _to_arrow_fields(file_no="bigint", record_no="bigint", raw_text=TEXT)
    ),
    "incoming_orders": pa.schema(
        [
            *_to_arrow_fields(message_id="bigint", batch_id="bigint", batch_ts=TIME),
            *_to_arrow_fields(ORDERS.fields),
            ("item_rows", pa.list_(pa.struct(_to_arrow_fields(ITEMS.fields[1:])))),
            (
                "payment_rows",
                pa.list_(pa.struct(_to_arrow_fields(PAYMENTS.fields[1:]))),
            ),
            (
                "review_row",
                pa.struct(
                    _to_arrow_fields(REVIEWS.fields[index] for index in (0, 2, 5, 6))
                ),
            ),
        ]
    ),
    "events": pa.schema(
        _to_arrow_fields(event_id="bigint", ts=TIME, event_type=TEXT, value="double")
    ),
    "status_updates": pa.schema(
        _to_arrow_fields(update_id="bigint", batch_id="bigint", batch_ts=TIME)
        + _to_arrow_fields(
            order_id=TEXT, order_status=TEXT, order_delivered_customer_date=TIME
        )
    ),
}


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table_name]), path)


def write_archive(archive_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every archive table as Parquet and return the directory. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            archive_dir / f"{table_name}.parquet",
            table_name,
            tables.get(table_name, ()),
        )
    return str(archive_dir)
