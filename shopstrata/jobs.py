"""Registry of jobs that run on an archive folder, keyed by name. Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from shopstrata.bronze import audits, backfill, reconcile, replay
from shopstrata.gold import customers, logistics, revenue, sales, statuses
from shopstrata.learning import delivery, prices, scores, zones
from shopstrata.plans import elt, publishing
from shopstrata.profiling import columns, shares, sketches, updates
from shopstrata.quality import (
    declared,
    gate,
    items,
    payments,
    relations,
    reviews,
    summary,
    timing,
)
from shopstrata.quality import orders as order_checks
from shopstrata.seed import append, inspection, load, verify, violations
from shopstrata.silver import history, locations, orders, products, state
from shopstrata.transactions import batches, candidates, upsert

JOBS = {
    job.__name__: job
    for job in (
        # CSV exports
        load.seed_with_quarantine,
        append.geolocation_surrogate_keys,
        verify.verify_row_counts,
        inspection.csv_header_check,
        inspection.csv_conversion_profile,
        inspection.export_diff,
        violations.not_null_violations,
        violations.primary_key_violations,
        violations.foreign_key_violations,
        violations.range_and_length_violations,
        # Order batches
        batches.order_batch_commit,
        upsert.order_batch_upsert,
        upsert.order_status_update,
        candidates.reference_key_lists,
        candidates.shipped_order_sample,
        # Bronze
        replay.bronze_incremental_load,
        replay.bronze_restart_after_stop,
        replay.incremental_lookback_load,
        replay.nullable_cursor_load,
        backfill.geolocation_backfill,
        reconcile.source_bronze_reconciliation,
        audits.cursor_gap_audit,
        audits.cursor_health_profile,
        audits.lookback_coverage,
        audits.order_arrival_lateness,
        # Silver
        state.silver_latest_state,
        state.silver_incremental_merge,
        history.order_validity_intervals,
        history.order_snapshot_changes,
        history.customer_address_history,
        history.item_facts_as_of,
        history.row_ids_and_fingerprints,
        orders.order_assembly,
        orders.payment_reconciliation,
        orders.silver_orders_utc,
        products.silver_products_translated,
        locations.zip_prefix_locations,
        # Quality
        declared.declared_rule_audit,
        gate.order_quality_gate,
        summary.quality_summary,
        summary.batch_statistics,
        order_checks.backdated_orders,
        order_checks.status_regressions,
        order_checks.status_time_mismatches,
        order_checks.impossible_chronology,
        order_checks.future_event_times,
        timing.order_step_durations,
        items.outlier_prices,
        items.category_price_outliers,
        items.item_terms_check,
        payments.installment_terms_check,
        reviews.missing_review_scores,
        reviews.reviews_without_delivery,
        relations.pending_references,
        relations.child_sequence_gaps,
        relations.untranslated_categories,
        # Profiling
        columns.null_profile,
        columns.duplicate_key_profile,
        columns.money_distribution_profile,
        shares.value_shares,
        shares.share_drift,
        shares.children_per_order,
        updates.update_pattern_profile,
        sketches.approx_distinct_keys,
        sketches.approx_heavy_keys,
        sketches.approx_price_quantiles,
        # Gold
        revenue.daily_revenue_incremental,
        sales.seller_scorecard,
        logistics.delivery_performance,
        logistics.shipping_distances,
        customers.customer_repeat_cohorts,
        customers.linked_customer_groups,
        statuses.daily_status_backlog,
        statuses.status_transition_profile,
        # ML models
        prices.price_clipped_fit,
        zones.delivery_zone_clusters,
        delivery.delivery_time_model,
        scores.review_score_model,
        # End-to-end pipelines
        elt.elt_end_to_end,
        elt.monthly_revenue_incremental,
        elt.order_assembly_incremental,
        elt.warehouse_models_with_tests,
        publishing.warehouse_publish,
    )
}
