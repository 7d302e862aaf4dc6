"""A small, valid CSV export for tests. All values are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

from shopstrata.schema import ORDERS, TABLES, TRANSLATIONS, Table

VALID_RECORDS = {
    "customers": ["c1,u1,01037,north town,SP", 'c2,u2,22000,"bay, lower",RJ'],
    "sellers": ["s1,13000,hill town,SP"],
    "products": ["p1,brinquedos,10,200,1,500,10,10,10", "p2,,,,,,,,"],
    "geolocation": ["01037,-23.5,-46.6,north town,SP"] * 2,
    "product_category_name_translation": ["brinquedos,toys"],
    "shop_orders": [
        "o1,c1,shipped,2018-03-01 10:00:00,2018-03-01 11:00:00,2018-03-03 09:00:00,,2018-03-20 00:00:00"
    ],
    "order_items": [
        "o1,1,p1,s1,2018-03-05 10:00:00,19.90,5.10",
        "o1,2,,,2018-03-05 10:00:00,7.125,0",
    ],
    "order_payments": ["o1,1,boleto,1,32.13"],
    "reviews": ['r1,o1,5,"","good,\n""really"" \\",2018-03-10 00:00:00,'],
}


def header(table: Table) -> str:
    return ",".join(field.name for field in table.csv_fields)


def write_export(folder: Path, **extra_records: Sequence[str]) -> str:
    """Write one CSV per table with the valid records followed by any extra records, and return the folder path."""
    folder.mkdir()
    for name, records in VALID_RECORDS.items():
        lines = [header(TABLES[name]), *records, *extra_records.get(name, ())]
        path = folder / ("orders.csv" if name == ORDERS.name else f"{name}.csv")
        encoding = "utf-8-sig" if name == TRANSLATIONS.name else "utf-8"
        path.write_text(
            "".join(f"{line}\n" for line in lines), encoding=encoding, newline=""
        )
    return str(folder)
