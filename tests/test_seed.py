"""Tests for loading CSV exports. The invalid records are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest
from shopstrata.schema import GEOLOCATION, TABLES, UPDATED_AT
from shopstrata.seed.append import geolocation_surrogate_keys
from shopstrata.seed.load import full_refresh, refresh_report
from shopstrata.seed.violations import check_foreign_keys
from shopstrata.sources.csv_export import read_export
from shopstrata.statements import expand_ctes
from tests.compare import query
from tests.exports import VALID_RECORDS, write_export
from tests.rows import day, values

VALID_COUNTS = {name: len(records) for name, records in VALID_RECORDS.items()}

INVALID_RECORDS = {
    "customers": ["c1,u9,1,second holder,SP", "c3,u3,1,long state,SPX"],
    "shop_orders": ["o2,c3,created,2018-03-01 10:00:00,,,,"],
    "order_items": [
        "o2,1,p1,s1,2018-03-05 10:00:00,1,1",
        "o1,3,p1,s1,2018-02-30 10:00:00,1,1",
    ],
    "order_payments": ["o1,01,voucher,1,1", "o1,2,voucher,,1"],
    "reviews": ["r2,o1,6,,,,", "r3,o1"],
}


def test_full_refresh_replaces_tables_atomically(store, tmp_path):
    report = full_refresh(store, write_export(tmp_path / "sound"), stamp=day(1))
    assert {
        entry.table_name: entry.stored_rows for entry in report if entry.verified
    } == VALID_COUNTS
    assert all(
        store.read(name).columns == table.columns for name, table in TABLES.items()
    )
    assert values(store.read("customers"), "customer_zip_code_prefix") == [1037, 22000]
    comments = values(
        store.read("reviews"), "review_comment_title", "review_comment_message"
    )
    assert comments == [("", 'good,\n"really" \\')]
    assert len(set(values(store.read("geolocation"), "geolocation_id"))) == 2

    report = full_refresh(
        store,
        write_export(tmp_path / "damaged", **INVALID_RECORDS),
        export_no=2,
        stamp=day(2),
    )
    invalid_counts = {
        entry.table_name: entry.faulty_records
        for entry in report
        if entry.faulty_records
    }
    assert invalid_counts == {
        "customers": 3,
        "shop_orders": 1,
        "order_items": 1,
        "order_payments": 3,
        "reviews": 2,
    }
    assert {
        entry.table_name: entry.stored_rows for entry in report if not entry.committed
    } == VALID_COUNTS
    assert {store.newest(name, UPDATED_AT) for name in TABLES} == {day(1)}

    report = full_refresh(store, str(tmp_path / "sound"), export_no=3, stamp=day(3))
    assert {entry.table_name: entry.stored_rows for entry in report} == VALID_COUNTS
    assert Counter(values(refresh_report(store), "committed")) == {True: 18, False: 9}


def test_full_refresh_rejects_export_with_missing_file(store, tmp_path):
    with pytest.raises(FileNotFoundError, match="customers"):
        full_refresh(store, str(tmp_path))


def test_foreign_key_check_persists_violations_and_counts(spark, store, tmp_path):
    export_path = write_export(
        tmp_path / "export", order_payments=["nowhere,1,boleto,1,1"] * 2
    )
    assert (
        values(
            check_foreign_keys(read_export(spark, export_path)).publish(store),
            "missing_key",
        )
        == ["nowhere"] * 2
    )
    counts = values(
        store.read("foreign_key_violations_counts"),
        "table_name",
        "column_name",
        "checked",
        "failed",
    )
    assert len(counts) == 6 and ("order_payments", "order_id", 3, 2) in counts


@pytest.mark.parametrize("archive", ["awkward", "empty"])
def test_surrogate_keys_are_unique_ordered_by_export_and_stable(
    archives, tmp_path, archive
):
    session, folder = archives[archive]
    rows = values(geolocation_surrogate_keys(session, folder, str(tmp_path)))
    assert values(geolocation_surrogate_keys(session, folder, str(tmp_path))) == rows

    expected_sql = f"""WITH $csv_cells SELECT record_id, export_no, vals[1]::INT FROM judged
        WHERE table_name = '{GEOLOCATION.name}' AND export_no < 3 AND coalesce(fault, 'bad_length') = 'bad_length'"""
    assert [row[:3] for row in rows] == sorted(query(folder, expand_ctes(expected_sql)))
    ((max_existing_id,),) = query(
        folder, "SELECT greatest(max(geolocation_id), 0) FROM geolocation"
    )
    by_id = sorted(
        [
            (max_existing_id, 0),
            *((new_id, export_no) for _, export_no, _, new_id in rows),
        ]
    )
    assert len(dict(by_id)) == len(by_id)
    assert [export_no for _, export_no in by_id] == sorted(
        export_no for _, export_no in by_id
    )


def test_read_export_matches_files_by_table_name_and_rejects_ambiguous_matches(
    spark, tmp_path
):
    folder = tmp_path / "export"
    write_export(folder)
    for path in list(folder.iterdir()):
        path.rename(
            folder / f"market_{path.stem.replace('reviews', 'order_reviews')}_2019.csv"
        )
    records_df = read_export(spark, str(folder)).filter("record_no > 0")
    assert Counter(values(records_df, "table_name")) == VALID_COUNTS

    (folder / "sellers_old.csv").touch()
    with pytest.raises(FileNotFoundError, match="sellers_old.csv"):
        read_export(spark, str(folder))
