"""Tests for physical plan properties that cannot be verified from results on small tables."""

from __future__ import annotations

import re

import pytest

from shopstrata.jobs import JOBS
from shopstrata.schema import ORDERS, REVIEWS
from shopstrata.seed.records import validate_records
from shopstrata.seed.violations import check_primary_keys
from shopstrata.sources.archive import START_OF_FEBRUARY, Archive
from shopstrata.sources.csv_export import read_record_table
from tests.compare import executed_plan
from tests.sessions import with_settings

# The JVM does not JIT-compile methods whose bytecode exceeds this size.
HUGE_METHOD_BYTES = 8000


@pytest.fixture
def folder(data_folder) -> str:
    return str(data_folder / "sf0.001")


@pytest.fixture
def verbose_spark(spark):
    return with_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"})


def test_cursor_filter_is_pushed_down_to_scan(verbose_spark, folder):
    orders_df = Archive(verbose_spark, folder).extract(ORDERS, since=START_OF_FEBRUARY)
    assert re.search(
        r"PushedFilters: \[.*GreaterThanOrEqual\(updated_at,2019-02-01",
        executed_plan(orders_df),
    )


def test_current_rows_use_partial_window_group_limit_and_column_pruning(
    verbose_spark, folder
):
    plan = executed_plan(
        Archive(verbose_spark, folder).current(REVIEWS).select("review_score")
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert "review_comment_message" not in plan


def test_deduplication_and_version_numbering_share_one_shuffle_and_sort(spark, folder):
    plan = executed_plan(JOBS["order_validity_intervals"](spark, folder)).split(
        "Initial Plan"
    )[0]
    assert (plan.count("Exchange "), plan.count("Sort ["), plan.count("Aggregate")) == (
        1,
        1,
        0,
    )


def test_reference_key_lists_read_only_parent_key_column(verbose_spark, folder):
    assert "ReadSchema: struct<customer_id:string>" in executed_plan(
        JOBS["reference_key_lists"](verbose_spark, folder)
    )


def test_shipped_order_sample_avoids_global_sort(spark, folder):
    plan = executed_plan(JOBS["shipped_order_sample"](spark, folder))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_validate_records_uses_one_codegen_stage_within_jit_limit(
    spark, folder, capsys
):
    session = with_settings(
        spark,
        {"spark.sql.codegen.wholeStage": "true", "spark.sql.adaptive.enabled": "false"},
    )
    validate_records(read_record_table(session, folder)).explain("codegen")
    (max_method_bytes,) = re.findall(
        r"maxMethodCodeSize:(\d+)", capsys.readouterr().out
    )
    assert int(max_method_bytes) <= HUGE_METHOD_BYTES


def get_shuffled_columns(df) -> list[str]:
    """Return the schema string (column names and types) of each shuffle in the physical plan."""
    stack = [df._jdf.queryExecution().executedPlan().initialPlan()]
    schemas = []
    while stack:
        node = stack.pop()
        stack += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            schemas.append(node.schema().catalogString())
    return schemas


def test_null_profile_shuffles_boolean_flags_instead_of_comment_text(spark, folder):
    shuffled_columns = " ".join(
        get_shuffled_columns(JOBS["null_profile"](spark, folder))
    )
    assert (
        "review_comment_message:boolean" in shuffled_columns
        and "review_comment_message:string" not in shuffled_columns
    )


def test_primary_key_check_does_not_shuffle_non_key_strings(spark, folder):
    shuffled_columns = " ".join(
        get_shuffled_columns(
            check_primary_keys(read_record_table(spark, folder)).tested
        )
    )
    assert set(re.findall(r"([^<,]*):(?:array<)?string", shuffled_columns)) == {
        "table_name",
        "key_1",
        "key_2",
    }
