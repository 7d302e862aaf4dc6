"""Tests for approximate jobs: validate sketches against exact counts and models against holdout data."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from shopstrata.learning import delivery, scores
from shopstrata.learning.zones import delivery_zone_clusters
from shopstrata.profiling.sketches import (
    DISTINCT_MEASURES,
    approx_distinct_keys,
    approx_price_quantiles,
    estimate_running_distinct,
    update_sketches,
)
from shopstrata.schema import GEOLOCATION
from shopstrata.sinks.store import Store
from shopstrata.sources.archive import START_OF_FEBRUARY, Archive
from shopstrata.statements import expand_ctes
from tests.compare import assert_same_rows, query
from tests.overlap import started_cases
from tests.rows import make_item, order, make_review, row, values, write_archive


def check_distinct_counts(spark, folder: str) -> None:
    estimates = {
        (measure, day): counts
        for measure, day, *counts in values(approx_distinct_keys(spark, folder))
    }
    for measure, (table, column) in DISTINCT_MEASURES.items():
        cumulative_keys = set()
        daily_keys_sql = f"SELECT updated_at::DATE, list({column}) FROM {table.name} GROUP BY 1 ORDER BY 1"
        for day, keys in query(folder, daily_keys_sql):
            daily_keys = set(keys) - {None}
            cumulative_keys |= daily_keys
            assert estimates.pop((measure, day)) == pytest.approx(
                [len(daily_keys), len(cumulative_keys)], rel=0.05, abs=2
            )
    assert not estimates


def check_price_ranks(spark, folder: str) -> None:
    prices_sql = "WITH $categorised_items SELECT category, list(price) FROM categorised_items GROUP BY 1"
    prices = dict(query(folder, expand_ctes(prices_sql)))
    quantiles = values(approx_price_quantiles(spark, folder))
    assert [r[:2] for r in quantiles] == [
        (name, pct) for name in sorted(prices) for pct in (25, 50, 75, 90, 99)
    ]
    assert quantiles == sorted(quantiles, key=lambda r: (r[0], r[3]))
    for category, pct, item_count, price in quantiles:
        assert item_count == len(prices[category])
        assert (
            100 * sum(item_price < price for item_price in prices[category])
            <= (pct + 0.5) * item_count
        )
        assert (
            100 * sum(item_price <= price for item_price in prices[category])
            >= (pct - 0.5) * item_count
        )


def check_zones(spark, folder: str) -> None:
    assignments = values(delivery_zone_clusters(spark, folder))
    medians_sql = expand_ctes(
        "WITH $median_points SELECT * EXCLUDE (valid_points) FROM median_points"
    )
    assert_same_rows([r[:3] for r in assignments], query(folder, medians_sql))
    centroids = defaultdict(set)
    for *_, zone_no, centroid_lat, centroid_lng in assignments:
        centroids[zone_no].add((centroid_lat, centroid_lng))
    assert set(centroids) <= set(range(12)) and all(
        len(zone_centroids) == 1 for zone_centroids in centroids.values()
    )

    distances = [math.dist(r[1:3], r[4:]) for r in assignments]
    for r, assigned_distance in zip(assignments, distances, strict=True):
        assert all(
            assigned_distance <= math.dist(r[1:3], centroid) + 1e-9
            for (centroid,) in centroids.values()
        )
    total_sum_squares = (
        np.var([r[1:3] for r in assignments], axis=0).sum() * len(assignments)
        if assignments
        else 0
    )
    assert sum(distance**2 for distance in distances) <= 0.2 * total_sum_squares + 1e-9


def check_delivery_times(spark, folder: str) -> None:
    orders_sql = """WITH $current_rows
        SELECT order_id, order_purchase_timestamp < '2018-10-01',
               (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6 AS days,
               if(order_status = 'delivered' AND days BETWEEN 0 AND 120, days, NULL)
        FROM current_orders"""
    labelled = query(folder, expand_ctes(orders_sql))
    predictions = values(delivery.delivery_time_model(spark, folder))
    assert_same_rows(
        [r[:2] for r in predictions],
        [(key, days) for key, is_train, _, days in labelled if not is_train],
    )
    assert all(0 <= predicted < math.inf for *_, predicted in predictions)

    train_labels = [
        days for _, is_train, _, days in labelled if is_train and days is not None
    ]
    holdout = np.array([r[1:] for r in predictions if r[1] is not None])
    if min(len(train_labels), len(holdout)) >= 500:
        actual, predicted = holdout.T
        assert (
            np.abs(predicted - actual).mean()
            <= 0.85 * np.abs(np.median(train_labels) - actual).mean()
        )


def check_review_scores(spark, folder: str) -> None:
    reviews = query(
        folder,
        expand_ctes(
            "WITH $current_rows SELECT review_id, order_id, review_score FROM current_reviews"
        ),
    )
    expected_rows = {
        r for r in reviews if r[0].endswith(("0", "1", "2", "3")) or r[2] is None
    }
    predictions = values(scores.review_score_model(spark, folder))
    assert_same_rows([r[:3] for r in predictions], expected_rows)
    assert all(1 <= predicted <= 5 for *_, predicted in predictions)

    train_labels = [
        r[2] for r in reviews if r not in expected_rows and r[2] in range(1, 6)
    ]
    holdout = np.array([r[2:] for r in predictions if r[2] in range(1, 6)])
    if len(train_labels) >= 1000 and len(holdout) >= 300:
        actual, predicted = holdout.T
        assert np.linalg.norm(predicted - actual) <= 0.92 * np.linalg.norm(
            np.mean(train_labels) - actual
        )


CHECKS = [
    check_distinct_counts,
    check_price_ranks,
    check_zones,
    check_delivery_times,
    check_review_scores,
]


@pytest.fixture(scope="module")
def uniform_folder(tmp_path_factory) -> str:
    """Write an archive with enough rows to fit a model, but with constant features."""
    times = {
        "order_purchase_timestamp": datetime(2018, 1, 1),
        "order_delivered_customer_date": datetime(2018, 1, 9),
    }
    return write_archive(
        tmp_path_factory.mktemp("uniform"),
        geolocation=[
            row(GEOLOCATION, geolocation_id=i, geolocation_zip_code_prefix=i)
            for i in range(20)
        ],
        shop_orders=[
            order("later"),
            *(order(f"o{i}", status="delivered", **times) for i in range(80)),
        ],
        order_items=[make_item(f"o{i}") for i in range(80)],
        reviews=[make_review(f"r{i}", f"o{i}") for i in range(80)],
    )


@pytest.fixture(scope="module")
def outcomes(request, archives, compiled_spark, data_folder, uniform_folder):
    extra_folders = {
        "sf0.01": data_folder / "sf0.01",
        "sf0.1": data_folder / "sf0.1",
        "uniform": uniform_folder,
    }
    all_archives = archives | {
        name: (compiled_spark, str(folder)) for name, folder in extra_folders.items()
    }

    def run_check(check, archive: str) -> None:
        check(*all_archives[archive])

    with started_cases(request, test_estimates_keep_their_bounds, run_check) as futures:
        yield futures


@pytest.mark.parametrize("archive", ["sf0.01", "sf0.1", "awkward", "uniform", "empty"])
@pytest.mark.parametrize("check", CHECKS)
def test_estimates_keep_their_bounds(request, outcomes, check, archive):
    outcomes[request.node.nodeid].result()


def test_incremental_sketch_updates_do_not_double_count(spark, store, awkward_folder):
    archive = Archive(spark, awkward_folder)
    for as_of in (START_OF_FEBRUARY, None, None):
        sketches = update_sketches(store, archive.at(as_of))
    assert values(estimate_running_distinct(sketches)) == values(
        approx_distinct_keys(spark, awkward_folder)
    )


def test_delivery_model_persists_model_and_baseline_errors(
    spark, data_folder, tmp_path
):
    predictions = delivery.delivery_time_model(
        spark, str(data_folder / "sf0.01"), str(tmp_path)
    )
    metrics = Store(spark, str(tmp_path)).read(f"{delivery.PREDICTIONS}_errors").first()
    assert [metrics.model_error] == pytest.approx(
        values(predictions, "avg(abs(predicted_days - actual_days))")
    )
    assert metrics.model_error < metrics.baseline_error


def test_delivery_model_fits_on_five_training_orders(spark, tmp_path):
    def make_on_time_order(order_id: str, purchased_at: datetime, days: int) -> dict:
        due_date = purchased_at + timedelta(days=days)
        times = {
            "order_estimated_delivery_date": due_date,
            "order_delivered_customer_date": due_date,
        }
        return order(
            order_id, status="delivered", order_purchase_timestamp=purchased_at, **times
        )

    train = [
        make_on_time_order(f"o{days}", datetime(2018, 1, 1), days)
        for days in (2, 5, 10, 20, 40)
    ]
    holdout = [
        make_on_time_order(f"p{days}", datetime(2018, 12, 3), days) for days in (3, 30)
    ]
    predictions = delivery.delivery_time_model(
        spark, write_archive(tmp_path, shop_orders=[*train, *holdout])
    )
    assert values(predictions, "predicted_days") == pytest.approx([3, 30], rel=0.1)


def test_rare_term_in_large_vocabulary_affects_predicted_score(spark, tmp_path):
    def make_text_review(review_id: str, score: int | None, text: str) -> dict:
        return make_review(review_id, "o", score, review_comment_message=text)

    common = [make_text_review(f"{i}x", 5, f"word{i % 2000}") for i in range(8000)]
    rare = [make_text_review(f"rare{i}x", 1, "shattered") for i in range(3)]
    unlabelled = [
        make_text_review("a", None, "shattered"),
        make_text_review("b", None, "unheard"),
    ]
    predictions = scores.review_score_model(
        spark, write_archive(tmp_path, reviews=[*common, *rare, *unlabelled])
    )
    (_, rare_term_score), (_, unseen_term_score) = values(
        predictions, "review_id", "predicted_score"
    )
    assert rare_term_score < unseen_term_score - 0.1
