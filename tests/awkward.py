"""Generate a small archive of edge cases that still satisfies the archive's invariants.

All values are synthetic, including the malformed CSV text. They are drawn from short lists so that ties,
boundary values and collisions are common. One hot key accounts for about a third of each table.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from random import Random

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
from tests.rows import BULK_LOAD_TIMESTAMP, day, write_archive

MICROSECOND = timedelta(microseconds=1)

TEXTS = ["", " ", "a", "A", "a ", "\u00e9", "e\u0301", "\uff5e", "\U0001f600"]
TEXTS += ['say "hi", ok', "two\nlines\r\n", "end\\", "NULL"]
STATUSES = [
    "created",
    "processing",
    "invoiced",
    *["shipped"] * 2,
    *["delivered"] * 3,
    "canceled",
]
STATES = ["AA", "AA", "aa", "\U0001f600b", "unknown"]
AMOUNTS = [
    "0.00",
    "-3.35",
    "5.00",
    "10.00",
    "10.00",
    "10.01",
    "10.02",
    "20.00",
    "20.01",
    "62.50",
    "4999.99",
    "5000.00",
]
STAMPS = [
    BULK_LOAD_TIMESTAMP,
    *(
        day(number) + offset
        for number in (15, 32, 46)
        for offset in (-timedelta(hours=1), -MICROSECOND, timedelta(), MICROSECOND)
    ),
    *(
        day(number + hour / 24)
        for number in (3, 14, 20, 31, 40, 59)
        for hour in (0, 1, 23.5)
    ),
]
COMMIT_DELAYS = [
    timedelta(),
    timedelta(),
    MICROSECOND,
    timedelta(minutes=30),
    timedelta(hours=2),
    timedelta(days=20),
]
TIMES = [
    datetime(2017, 10, 15, 0, 30),
    datetime(2017, 10, 15, 1),
    datetime(2018, 2, 17, 23),
    datetime(2018, 2, 18),
    datetime(2018, 10, 1),
    datetime(2019, 2, 16, 23, 59, 59, 999999),
    *(
        day(number) + offset
        for number in (13, 16, 23, 30, 44)
        for offset in (timedelta(), -MICROSECOND)
    ),
]


def _ids(prefix: str, number: int) -> list[str]:
    return (
        [f"{prefix}{index}" for index in range(number)]
        + [f"{prefix}0"] * (number // 2)
        + TEXTS[:9]
    )


CHOICES = {
    "customer_id": _ids("c", 30),
    "customer_unique_id": _ids("u", 60),
    "seller_id": _ids("s", 6),
    "product_id": _ids("p", 12),
    "order_id": _ids("o", 50),
    "review_id": _ids("r", 40),
    "product_category_name": ["toys", "toys", "Toys", "books", "unknown", ""],
    "order_status": [*STATUSES, "unavailable", "Delivered", "", "s" * 20, "s" * 21],
    "payment_type": ["credit_card", "credit_card", "boleto", "Voucher", "t" * 21],
    "review_score": [1, 2, 3, 4, 5, 5, 0, 6],
    "geolocation_id": [*range(-2, 200), *[7] * 60, 2**40],
    **dict.fromkeys(["customer_state", "seller_state", "geolocation_state"], STATES),
    TEXT: TEXTS,
    TIME: TIMES,
    MONEY: [*map(Decimal, AMOUNTS), Decimal("99999999.99")],
    "int": [1, 1, 1, 1, 2, 2, 3, 10, 0, -1, 2**31 - 1],
    "double": [
        -23.5,
        -23.25,
        -22.0,
        0.0,
        -0.0,
        46.125,
        90.0,
        -180.0,
        180.5,
        float("nan"),
        float("inf"),
    ],
}

MALFORMED_FIELDS = [
    *[
        "",
        '""',
        "NULL",
        " 1",
        "+01",
        "1.0",
        "1.",
        ".5",
        '"1,5"',
        "1e3",
        "\u0663",
        "40000",
        "2147483648",
        "NaN",
    ],
    *[
        "7.125",
        "-7.125",
        "99999999.995",
        "9" * 400,
        "2019-02-30 00:00:00",
        "2019-01-01",
        "2019-01-01 24:00:00",
    ],
    *['a"b', '"open', '"a"b', "a,b", '"1\n"', "bare\nbreak", "cr\r"],
]


class EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def value(self, field: Field, null_rate: float = 0.0):
        if self.chance(null_rate if field.required else 0.2):
            return None
        return self.random.choice(CHOICES.get(field.name) or CHOICES[field.type])

    def row(self, fields, null_rate: float = 0.0) -> dict:
        return {field.name: self.value(field, null_rate) for field in fields}

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.random.choices(rows, k=len(rows) // 10)
            + [rows[0]] * (len(rows) // 3)
        )
        self.random.shuffle(rows)
        return rows

    def history(self, table: Table, size: int) -> list[dict]:
        versions, rows_by_key = {}, {}
        for _ in range(size):
            row = self.row(table.fields)
            key = tuple(row[name] for name in table.key)
            row = rows_by_key.setdefault(key, row) if self.chance(0.5) else row
            ts = BULK_LOAD_TIMESTAMP if self.chance(0.2) else self.random.choice(STAMPS)
            versions[key, ts] = {
                **row,
                UPDATED_AT: ts,
                COMMITTED_AT: ts + self.random.choice(COMMIT_DELAYS),
            }
        return self.with_copies(list(versions.values()))

    def sent(self, id_column: str, number: int) -> dict:
        batch_id = self.random.randrange(70)
        order_id = (
            f"n{self.random.randrange(150)}"
            if self.chance(0.7)
            else self.value(ORDERS.fields[0], 0.1)
        )
        return {
            id_column: number,
            "batch_id": batch_id,
            "batch_ts": day(58 + batch_id * 7 % 5),
            "order_id": order_id,
        }

    def children(self, table: Table) -> list | None:
        size = self.random.randrange(3)
        rows = [
            None if self.chance(0.03) else self.row(table.fields[1:], 0.02)
            for _ in range(size)
        ]
        return None if self.chance(0.1) else rows

    def message(self, number: int) -> dict:
        return {
            **self.row(ORDERS.fields, 0.02),
            **self.sent("message_id", number),
            "item_rows": self.children(ITEMS),
            "payment_rows": self.children(PAYMENTS),
            "review_row": self.row(REVIEWS.fields, 0.1) if self.chance(0.5) else None,
        }

    def update(self, number: int) -> dict:
        return {**self.row(ORDERS.fields, 0.05), **self.sent("update_id", number)}

    def csv_field(self, value) -> str:
        text = (
            ""
            if value is None
            else (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str(value)
            )
        )
        needs_quotes = value == "" or any(character in text for character in ',"\r\n')
        return (
            '"{}"'.format(text.replace('"', '""'))
            if needs_quotes or (text and self.chance(0.2))
            else text
        )

    def damaged(self, fields: list[str]) -> str:
        fields = [
            self.random.choice(MALFORMED_FIELDS) if self.chance(0.05) else field
            for field in fields
        ]
        return ",".join(fields[: -1 if self.chance(0.03) else None])

    def header(self, table: Table) -> str | None:
        names = [field.name for field in table.csv_fields]
        header = ",".join(names)
        variants = [
            header,
            header.upper(),
            ",".join(names[::-1]),
            ",".join(names[:-1]),
            header + ",",
            '"' + header,
            "",
        ]
        variants.append(",".join(f'"{name}"' for name in names))
        return (
            None
            if self.chance(0.1)
            else "\ufeff" * self.random.choice([0, 0, 1, 2])
            + self.random.choice(variants)
        )

    def sound_export(self) -> dict[Table, list[dict]]:
        export: dict[Table, list[dict]] = {}
        for table in ALL_TABLES:
            rows_by_key = {}
            for _ in range(25):
                row = self.row(table.fields)
                for field in table.fields:
                    if field.parent:
                        parent = next(
                            candidate
                            for candidate in export
                            if candidate.name == field.parent
                        )
                        row[field.name] = self.random.choice(export[parent])[field.name]
                    elif field.exact_length or field.max_length:
                        row[field.name] = "AA"
                    elif field.lowest or field.type == "double":
                        row[field.name] = 3
                rows_by_key[tuple(row[name] for name in table.key)] = row
            export[table] = list(rows_by_key.values())
        return export

    def csv_records(self) -> list[dict]:
        valid_export = self.sound_export()
        record_ids = count(-5, 3)
        records = []

        def add_file(
            export_no: int,
            table_name: str,
            file_no: int,
            header: str | None,
            lines: list[str],
        ) -> None:
            file_key = {
                "export_no": export_no,
                "table_name": table_name,
                "file_no": file_no,
            }
            for record_no, text in enumerate([header, *lines]):
                if text is not None:
                    records.append(
                        {
                            **file_key,
                            "record_id": next(record_ids),
                            "record_no": record_no,
                            "raw_text": text,
                        }
                    )

        for export_no in (1, 2, 3):
            for table, rows in valid_export.items():
                if export_no > 1:
                    rows = (
                        rows[2:]
                        + rows[-2:]
                        + [self.row(table.fields) for _ in range(20)]
                    )
                csv_rows = [
                    [self.csv_field(row[field.name]) for field in table.csv_fields]
                    for row in rows
                ]
                lines = [
                    ",".join(csv_row) if export_no == 1 else self.damaged(csv_row)
                    for csv_row in csv_rows
                ]
                add_file(export_no, table.name, 1, self.header(table), lines[::2])
                add_file(
                    export_no,
                    table.name,
                    2,
                    self.header(table),
                    lines[1::2] + [""] * (export_no > 1),
                )
            add_file(export_no, "no_such_table", 1, "a,b", ["1,2"])
        self.random.shuffle(records)
        return records


def write_edge_case_archive(folder: Path, seed: int = 0) -> str:
    generator = EdgeCaseGenerator(seed)
    sizes = {
        "sellers": 25,
        "products": 40,
        "product_category_name_translation": 4,
        "customers": 110,
    }
    return write_archive(
        folder,
        **{
            table.name: generator.history(table, sizes.get(table.name, 220))
            for table in ALL_TABLES
        },
        csv_records=generator.csv_records(),
        events=[
            {
                "event_id": i % 6,
                "ts": ts,
                "event_type": "aA"[i % 2],
                "value": [None, float("nan"), 1.5][i % 9 // 3],
            }
            for i in range(40)
            for ts in (
                None,
                datetime(2024, 1, 15),
                datetime(2024, 1, 15, microsecond=1),
            )
        ],
        incoming_orders=generator.with_copies(
            [generator.message(number) for number in range(90)]
        ),
        status_updates=generator.with_copies(
            [generator.update(number) for number in range(90)]
        ),
    )
