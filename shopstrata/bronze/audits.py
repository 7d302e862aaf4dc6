"""Audits of cursor-based loading against the version history: gaps, timestamp ties, late commits and late orders."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, count_if, expr

from shopstrata.bronze.replay import SCHEDULE
from shopstrata.functions.anomalies import is_backdated
from shopstrata.functions.clock import day_of, hours_between, micros_between
from shopstrata.functions.sql import any_of, array_of_structs, timestamp_ntz_literal
from shopstrata.operators.frames import (
    distinct_per_table,
    literal_table,
    alias_columns,
    union_all,
)
from shopstrata.operators.joins import lookup_join
from shopstrata.operators.ordered import OrderedGroups, running_max
from shopstrata.operators.quantiles import build_histogram, compute_quantiles
from shopstrata.operators.skew import compute_task_count
from shopstrata.operators.versions import is_after_bulk_load, get_earliest_records
from shopstrata.schema import ALL_TABLES, COMMITTED_AT, ORDERS, UPDATED_AT, Table
from shopstrata.sinks.scratch import materialize
from shopstrata.sources.archive import Archive, OptionalTimestamp


def find_missed_versions(
    history: DataFrame, table: Table, moments: Sequence[OptionalTimestamp]
) -> DataFrame:
    """Return the versions that loads at the given times would miss, with `reason` and `is_current`.

    This is derived without running any loads. The watermark after a load is the maximum `updated_at`
    committed by then, and a load appends each key's latest visible version if it is at or above the
    previous watermark.
    """
    visibility_predicates = [
        "true" if as_of is None else f"{COMMITTED_AT} <= {timestamp_ntz_literal(as_of)}"
        for as_of in moments
    ]
    latest_visible_aggs = [
        expr(f"max(if({is_visible}, {UPDATED_AT}, NULL)) AS _held_{i}")
        for i, is_visible in enumerate(visibility_predicates)
    ]
    watermarks = [None, *history.agg(*latest_visible_aggs).first()]
    latest_predicates = [f"{UPDATED_AT} = _held_{i}" for i in range(len(moments))]
    is_captured = any_of(
        (
            is_latest
            if watermark is None
            else f"{is_latest} AND {UPDATED_AT} >= {timestamp_ntz_literal(watermark)}"
        )
        for is_latest, watermark in zip(latest_predicates, watermarks, strict=False)
    )
    latest_per_key = history.groupBy(*table.key).agg(
        F.max(UPDATED_AT).alias("_newest"), *latest_visible_aggs
    )
    missed_df = lookup_join(history, latest_per_key, table.key).filter(
        f"NOT {is_captured}"
    )
    return missed_df.selectExpr(
        *history.columns,
        f"if({any_of(latest_predicates)}, 'late_commit', 'overwritten') AS reason",
        f"{UPDATED_AT} = _newest AS is_current",
    ).distinct()


def compute_commit_lags(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Count versions per table, `updated_at` and commit time, with their lag behind the latest committed `updated_at`.

    A version is out of order if and only if the running maximum of `updated_at`, in commit order, exceeds its own.
    """
    versions_by_table = {
        table.name: history.select(*table.version_key, COMMITTED_AT)
        for table, history in histories.items()
    }
    versions = distinct_per_table(versions_by_table, keep=[COMMITTED_AT, UPDATED_AT])
    commits = materialize(
        versions.groupBy(versions.columns).agg(count("*").alias("versions"))
    )
    running_max_df = OrderedGroups(
        commits, ["table_name"], slices=compute_task_count(commits)
    ).scan(commits, [COMMITTED_AT, UPDATED_AT], newest=running_max(UPDATED_AT))
    return running_max_df.select(
        *commits.columns, micros_between(UPDATED_AT, "newest").alias("behind_micros")
    )


def count_versions_at_risk(
    lags: DataFrame, lookback_minutes: Sequence[int]
) -> DataFrame:
    """Count the versions that a load could miss with worst-case timing, per table and lookback.

    `lags` is the output of `compute_commit_lags`.
    """
    risk_by_lookback = array_of_structs(
        {
            "lookback_minutes": f"{minutes:d}",
            "at_risk": f"sum(if(behind_micros > {minutes * 60_000_000}, versions, 0))",
        }
        for minutes in lookback_minutes
    )
    table_stats = lags.groupBy("table_name").agg(
        *alias_columns(versions=F.sum("versions"), options=expr(risk_by_lookback))
    )
    return table_stats.selectExpr("*", "inline(options)").selectExpr(
        "table_name", "lookback_minutes", "versions", "at_risk AS versions_at_risk"
    )


def compute_safe_lookback(archive: Archive, tables: Sequence[Table]) -> timedelta:
    """Return a lookback that covers every archived commit on any load schedule: the max minus the min commit delay."""
    commit_delay = micros_between(UPDATED_AT, COMMITTED_AT)
    timestamps_df = union_all(
        archive.history(table).select(UPDATED_AT, COMMITTED_AT) for table in tables
    )
    return timedelta(
        microseconds=timestamps_df.agg(
            F.max(commit_delay) - F.min(commit_delay)
        ).first()[0]
        or 0
    )


def audit_cursor_health(histories: Mapping[Table, DataFrame]) -> DataFrame:
    """Profile timestamp ties and the lag of out-of-order commits for each table."""
    lags = compute_commit_lags(histories)
    timestamp_stats = lags.groupBy("table_name", UPDATED_AT).agg(
        expr("sum(versions) AS tied"),
        expr("sum(if(behind_micros > 0, versions, 0)) AS overtaken"),
        expr("max(behind_micros) AS behind"),
    )
    table_names_df = literal_table(
        lags.sparkSession,
        [{"table_name": table.name} for table in histories],
        "table_name string",
    )
    grouped_by_table = union_all([timestamp_stats, table_names_df]).groupBy(
        "table_name"
    )
    return grouped_by_table.agg(
        *alias_columns(
            versions=F.sum("tied"),
            distinct_stamps=count("tied"),
            largest_tie=F.max("tied"),
            largest_tie_stamp=expr(
                f"min_by({UPDATED_AT}, (-tied, {UPDATED_AT})) FILTER (WHERE tied > 0)"
            ),
            overtaken_versions=F.sum("overtaken"),
            lookback_micros=F.max("behind"),
        )
    ).fillna(0)


def audit_late_arrivals(order_history: DataFrame) -> DataFrame:
    """Summarise the delay between an order's purchase and its first write, per arrival day.

    `behind_orders` counts the orders that would arrive below a watermark on the purchase time.
    """
    arrivals = materialize(
        get_earliest_records(order_history, ORDERS.key)
        .filter(is_after_bulk_load(order_history))
        .select(
            day_of(UPDATED_AT).alias("arrival_day"),
            UPDATED_AT,
            "order_purchase_timestamp",
        )
    )
    # One row per calendar day, so both the window and the broadcast are small at any data size.
    prior_days_window = Window.orderBy("arrival_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_watermarks = (
        arrivals.groupBy("arrival_day")
        .agg(F.max("order_purchase_timestamp").alias("newest"))
        .select(
            "arrival_day", F.max("newest").over(prior_days_window).alias("frontier")
        )
    )
    delay_histogram = build_histogram(
        arrivals.join(broadcast(daily_watermarks), "arrival_day"),
        ["arrival_day"],
        hours_between("order_purchase_timestamp", UPDATED_AT),
        late=count_if(is_backdated()),
        behind=expr("count_if(order_purchase_timestamp < frontier)"),
    )
    return compute_quantiles(
        delay_histogram,
        ["arrival_day"],
        {"median_hours": 0.5},
        order_count=F.sum("weight"),
        late_orders=F.sum("late"),
        behind_orders=F.sum("behind"),
        max_hours=F.max("value"),
    ).select(
        "arrival_day",
        "order_count",
        "late_orders",
        "behind_orders",
        "median_hours",
        "max_hours",
    )


def cursor_gap_audit(
    spark: SparkSession, folder: str, moments: Sequence[OptionalTimestamp] = SCHEDULE
) -> DataFrame:
    """Find the order versions that incremental loads miss because they commit late or are overwritten first."""
    history = (
        Archive(spark, folder)
        .history(ORDERS)
        .select("order_id", UPDATED_AT, "order_status", COMMITTED_AT)
    )
    return find_missed_versions(history, ORDERS, moments)


def cursor_health_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Report each table's cursor value ties and the lookback needed to capture its late commits."""
    archive = Archive(spark, folder)
    return audit_cursor_health({table: archive.history(table) for table in ALL_TABLES})


def lookback_coverage(
    spark: SparkSession,
    folder: str,
    lookback_minutes: Sequence[int] = (0, 1, 10, 60, 360, 1440),
) -> DataFrame:
    """Count the versions per table that commit too late for each candidate lookback, to help choose one."""
    archive = Archive(spark, folder)
    return count_versions_at_risk(
        compute_commit_lags({table: archive.history(table) for table in ALL_TABLES}),
        lookback_minutes,
    )


def order_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Report the delay between an order's purchase and its arrival in the database, per day."""
    return audit_late_arrivals(Archive(spark, folder).history(ORDERS))
