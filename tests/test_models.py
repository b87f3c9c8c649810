"""Test models against holdout data, brute-force solutions and injected errors."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from marginbook.models import (
    anomalies,
    duplicates,
    forecast,
    markup,
    outcomes,
    segments,
)
from marginbook.operators.lines import order_lines
from marginbook.operators.summary import get_reported_orders
from marginbook.queries import predictions
from marginbook.queries import sql_parts as sql
from marginbook.queries.catalog import get_all_queries
from marginbook.queries.defaults import WINDOW
from marginbook.runtime.scratch import scratch_scope
from marginbook.runtime.session import HOT_KEY_ROWS, SMALL_INPUT_BYTES, configured
from marginbook.schemas import ORDER_ITEMS, ORDERS
from marginbook.sources.dataset import Dataset
from tests.builders import make_df, item, record, rows, sorted_rows
from tests.comparison import connect_duckdb

MODEL_JOBS = {
    name: job.run
    for name, job in get_all_queries().items()
    if job.run.__module__ == predictions.__name__
}

ORDERS_WITH_LINES = f"(FROM {sql.build_winners_subquery(since=None)} SEMI JOIN order_items ON order_id = id)"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, sample_data):
    return str(sample_data / request.param)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("run", MODEL_JOBS.values(), ids=MODEL_JOBS)
def test_models_handle_empty_and_edge_case_tables(spark, empty_dir, awkward_dir, run):
    assert run(spark, empty_dir).count() == 0
    numeric_pdf = to_pandas(run(spark, awkward_dir).drop("actual_days")).select_dtypes(
        "number"
    )
    assert np.isfinite(numeric_pdf.to_numpy(float)).all()


def test_cancellation_risk_meets_auc_and_calibration_thresholds(spark, data_dir):
    result = to_pandas(predictions.cancellation_risk(spark, data_dir))
    holdout_orders = connect_duckdb(data_dir).sql(
        f"SELECT id FROM {ORDERS_WITH_LINES} WHERE date >= '2025-06-01'"
    )
    assert sorted(result.order_id) == sorted(holdout_orders.df().id)

    num_cancelled = result.is_cancelled.sum()
    num_not_cancelled = (~result.is_cancelled).sum()
    roc_auc = (
        result.risk.rank()[result.is_cancelled].mean() - (num_cancelled + 1) / 2
    ) / num_not_cancelled
    assert roc_auc >= 0.67
    assert abs(result.risk.mean() - result.is_cancelled.mean()) <= 0.05


def test_delivery_estimates_outperform_mean_baseline(spark, data_dir):
    result = to_pandas(predictions.delivery_time_estimate(spark, data_dir))
    [(training_mean,)] = (
        connect_duckdb(data_dir)
        .sql(f"""SELECT avg(epoch(delivered_at - date)) / 86400 FROM {ORDERS_WITH_LINES}
            WHERE date < '2025-05-01' AND delivered_at >= date""")
        .fetchall()
    )
    assert (result.predicted_days >= 0).all()
    mean_abs_error = (result.actual_days - result.predicted_days).abs().mean()
    assert mean_abs_error <= 0.6 * (result.actual_days - training_mean).abs().mean()


@pytest.mark.parametrize("past_status", ["paid", "cancelled", None])
def test_outcome_models_handle_constant_or_empty_training_data(spark, past_status):
    training = [
        record(n, f"k{n}", "2025-01-01", status=past_status, delivered_at="2025-01-04")
        for n in (1, 2)
    ]
    holdout = [
        record(3, "new", channel="unseen", seller_id=None),
        record(4, "cancelled", status="cancelled"),
    ]
    records_df = make_df(spark, ORDERS, (training if past_status else []) + holdout)
    orders_df = get_reported_orders(
        records_df, make_df(spark, ORDER_ITEMS, map(item, range(5))), None
    )

    expected_risk = {"paid": 0, "cancelled": 1, None: 0.5}[past_status]
    risks_df = outcomes.cancellation_risk(orders_df, date(2025, 2, 1))
    assert sorted_rows(risks_df) == [
        (3, False, expected_risk),
        (4, True, expected_risk),
    ]
    estimates = rows(
        outcomes.delivery_time_estimate(orders_df, date(2025, 2, 1)), "predicted_days"
    )
    assert estimates == [(pytest.approx(3 if past_status else 0),)] * 2


def test_forecast_outperforms_channel_mean_baseline(spark, data_dir):
    result = to_pandas(predictions.channel_order_forecast(spark, data_dir))
    deduplicated_pdf = (
        connect_duckdb(data_dir)
        .sql(f"FROM {sql.build_winners_subquery(since=None)}")
        .df()
    )
    daily_mean = (
        deduplicated_pdf[deduplicated_pdf.date < "2025-06-01"].channel.value_counts()
        / 151
    )
    assert len(result) == 30 * len(daily_mean)
    assert (
        result.actual_orders.sum()
        == (deduplicated_pdf.date.dt.strftime("%Y-%m") == "2025-06").sum()
    )
    total_abs_error = (result.actual_orders - result.forecast_orders).abs().sum()
    assert (
        total_abs_error
        <= 0.85 * (result.actual_orders - result.channel.map(daily_mean)).abs().sum()
    )


def test_forecast_learns_weekly_seasonality_and_is_robust_to_spikes(spark):
    days = [datetime(2025, 3, 3) + timedelta(days=n) for n in range(91)]
    daily_volume = {day: 20 if day.weekday() >= 5 else 60 for day in days} | {
        datetime(2025, 5, 28): 300
    }
    orders_df = make_df(
        spark,
        ORDERS,
        [record(0, "", day) for day in days for _ in range(daily_volume[day])],
    )
    forecast_df = forecast.channel_order_forecast(
        orders_df, date(2025, 6, 2), date(2025, 6, 8)
    )
    predicted = [
        order_count
        for _, order_count in sorted_rows(
            forecast_df, "forecast_day", "forecast_orders"
        )
    ]
    assert predicted == pytest.approx([60] * 5 + [20] * 2, rel=0.15)


def test_orders_older_than_one_year_affect_forecast(spark):
    def forecast_next_day(days_ago):
        orders_df = make_df(
            spark,
            ORDERS,
            [record(0, "", datetime(2025, 6, 1) - timedelta(days=n)) for n in days_ago],
        )
        return (
            forecast.channel_order_forecast(
                orders_df, date(2025, 6, 2), date(2025, 6, 2)
            )
            .first()
            .forecast_orders
        )

    assert forecast_next_day(range(800)) == pytest.approx(1)
    assert forecast_next_day([*range(800), *range(400, 800)]) < 0.9


def test_delivery_estimates_distinguish_large_order_sizes(spark):
    days_by_size = {15: 5, 200: 20, 14_000: 60}
    order_dates = [datetime(2025, 5, 1)] * 100 + [datetime(2025, 6, 1)]
    df = spark.createDataFrame(
        [
            (0, day, "web", 1, size, day + timedelta(days_by_size[size]))
            for size in days_by_size
            for day in order_dates
        ],
        "order_id long, date timestamp_ntz, channel string, seller_id long,"
        " items_count long, delivered_at timestamp_ntz",
    )
    estimates = sorted_rows(
        outcomes.delivery_time_estimate(df, date(2025, 6, 1)),
        "actual_days",
        "predicted_days",
    )
    assert [predicted for _, predicted in estimates] == pytest.approx(
        list(days_by_size.values()), abs=1
    )


def test_segments_are_compact_and_stable(spark, data_dir):
    result = to_pandas(predictions.order_segments(spark, data_dir))
    revenue = result.revenue.astype(float)
    margin = result.margin.astype(float)
    features = np.column_stack(
        [np.log(result.items_count), np.log(revenue), (margin / revenue).clip(-1, 1)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[result.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.98
    assert ((features - centroids[result.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_identical_orders_share_one_segment(spark):
    records_df = make_df(spark, ORDERS, [record(n, f"k{n}") for n in range(9)])
    orders_df = get_reported_orders(
        records_df, make_df(spark, ORDER_ITEMS, map(item, range(9))), None
    )
    assert rows(segments.order_segments(orders_df), "segment") == [(0,)] * 9


@pytest.mark.parametrize("dense_sellers", [1000, 0], ids=["direct", "iterative"])
def test_markup_index_matches_full_least_squares_solution(
    spark, awkward_dir, dense_sellers
):
    dataset = Dataset(spark, awkward_dir)
    lines_df = order_lines(dataset.records, dataset.items, dataset.sellers, WINDOW)
    result = to_pandas(
        markup.seller_markup_index(lines_df, dense_sellers=dense_sellers)
    ).set_index("seller")

    valid_pdf = to_pandas(lines_df.where("revenue > 0 AND cost > 0"))
    sellers = pd.get_dummies(valid_pdf.seller, dtype=float)
    skus = pd.get_dummies(valid_pdf.sku, dtype=float)
    design_matrix = np.hstack([sellers, skus])
    ridge_penalty = np.sqrt(10) * np.eye(sellers.shape[1], design_matrix.shape[1])
    target = np.concatenate(
        [
            np.log((valid_pdf.revenue / valid_pdf.cost).astype(float)),
            np.zeros(len(ridge_penalty)),
        ]
    )
    seller_effects = np.linalg.lstsq(np.vstack([design_matrix, ridge_penalty]), target)[
        0
    ][: sellers.shape[1]]
    assert result.items_count.to_dict() == valid_pdf.seller.value_counts().to_dict()
    assert list(result.markup_index[sellers.columns]) == pytest.approx(
        np.exp(seller_effects), rel=1e-9
    )


def make_order_dfs(spark, records, items):
    return make_df(spark, ORDERS, records), make_df(spark, ORDER_ITEMS, items)


def generate_normal_orders(count):
    """Generate synthetic orders for three sellers, two hours apart, each with two to four normally priced lines."""
    rng = random.Random(0)
    records, items = [], []
    for n in range(count):
        ordered_at = datetime(2025, 4, 1) + timedelta(hours=2 * n)
        closed_at = ordered_at + timedelta(days=rng.uniform(5, 15))
        seller_id = rng.randrange(3)
        records.append(
            record(
                n,
                f"k{n}",
                ordered_at,
                seller_id=seller_id,
                updated_at=closed_at,
                delivered_at=closed_at,
            )
        )
        for product in rng.sample(range(1, 60), rng.randint(2, 4)):
            qty = rng.randint(1, 4)
            price = rng.randint(13, 15)
            items.append(
                item(n, f"P-{product}", qty, product * qty * price, product * qty * 10)
            )
    return records, items


def test_injected_errors_have_highest_anomaly_scores(spark):
    records, items = generate_normal_orders(300)
    items += [item(1, "P-1", 1, 140, 10), item(2, "P-1", 1, Decimal("1.4"), 1)]
    items.append(item(3, "P-1", 900, 12600, 9000))
    records[4]["delivered_at"] = datetime(2025, 1, 1)
    scores_df = anomalies.order_anomaly_scores(
        *make_order_dfs(spark, records, items), WINDOW
    )
    flagged = sorted_rows(scores_df.where("is_anomaly"), "order_id", "main_signal")
    assert flagged == [
        (1, "overpriced"),
        (2, "underpriced"),
        (3, "large_quantity"),
        (4, "delivery_time"),
    ]
    assert scores_df.count() == 300


def test_detects_duplicates_with_different_external_ids(spark):
    records, items = generate_normal_orders(1000)
    for original in records[:200]:
        duplicate_id = original["id"] + 1000
        external_id = (
            original["external_id"]
            if original["id"] < 100
            else f"hidden {duplicate_id}"
        )
        ordered_at = original["date"] + timedelta(hours=1)
        records.append(
            {
                **original,
                "id": duplicate_id,
                "external_id": external_id,
                "date": ordered_at,
            }
        )
        items += [
            {**line, "order_id": duplicate_id}
            for line in items
            if line["order_id"] == original["id"]
        ]
    items += [
        item(duplicate_id, "forgotten line") for duplicate_id in range(1000, 1200, 5)
    ]

    pairs_df = duplicates.probable_duplicate_orders(
        *make_order_dfs(spark, records, items)
    )
    detected = set(rows(pairs_df, "original_id", "id"))
    expected = {(n, n + 1000) for n in range(100, 200)}
    assert len(detected & expected) >= 0.95 * len(expected)
    assert len(detected & expected) >= 0.9 * len(detected)


@pytest.mark.parametrize(
    "difference", ["a cent dearer", "no seller", "another order between"]
)
def test_detects_near_duplicates_when_only_exact_duplicates_are_labeled(
    spark, difference
):
    records, items = generate_normal_orders(1000)
    for original in records[:200]:
        order_id, ordered_at = original["id"], original["date"] + timedelta(minutes=1)
        duplicate = {**original, "id": order_id + 1000, "date": ordered_at}
        lines = [
            {**line, "order_id": order_id + 1000}
            for line in items
            if line["order_id"] == order_id
        ]
        if order_id >= 100:
            duplicate["external_id"] = f"hidden {order_id}"
            if difference == "a cent dearer":
                lines = [
                    {**line, "revenue": line["revenue"] + Decimal("0.01")}
                    for line in lines
                ]
            elif difference == "no seller":
                duplicate["seller_id"] = None
            else:
                earlier_time = ordered_at - timedelta(seconds=30)
                records.append(
                    {
                        **duplicate,
                        "id": -order_id,
                        "external_id": f"other {order_id}",
                        "date": earlier_time,
                    }
                )
                items += [{**line, "order_id": -order_id} for line in lines]
                items += [item(-order_id, f"further {n}") for n in range(3)]
        records.append(duplicate)
        items += lines

    pairs_df = duplicates.probable_duplicate_orders(
        *make_order_dfs(spark, records, items)
    ).where("id > 0 AND original_id > 0")
    detected = set(rows(pairs_df, "original_id", "id"))
    expected = {(n, n + 1000) for n in range(100, 200)}
    assert len(detected & expected) >= 0.95 * len(expected)
    assert len(detected & expected) >= 0.9 * len(detected)


def test_detects_duplicate_burst_without_flagging_popular_product(spark):
    rng = random.Random(1)
    popular_records = [
        record(n, f"k{n}", datetime(2025, 4, 1) + rng.random() * timedelta(90))
        for n in range(600)
    ]
    burst_records = [record(n, f"k{n}") for n in range(600, 900)]
    items = [item(n, "popular") for n in range(600)] + [
        item(n, "copied") for n in range(600, 900)
    ]
    pairs_df = duplicates.probable_duplicate_orders(
        *make_order_dfs(spark, popular_records + burst_records, items)
    )
    detected_ids = {record_id for (record_id,) in rows(pairs_df, "id")}
    assert detected_ids >= set(range(601, 900))
    assert len(detected_ids & set(range(600))) <= 0.05 * 600


def test_large_input_path_finds_same_duplicates_with_bounded_staging_size(
    spark, tmp_path, monkeypatch
):
    records, items = generate_normal_orders(5000)
    records += [record(n, f"k{n}") for n in range(5000, 5300)]
    items += [item(n, "copied") for n in range(5000, 5300)]
    tables = make_order_dfs(spark, records, items)
    expected = sorted_rows(duplicates.probable_duplicate_orders(*tables))
    assert {(pair[0], pair[2]) for pair in expected} >= {
        (n + 1, n) for n in range(5000, 5299)
    }

    monkeypatch.setattr(
        "marginbook.runtime.scratch._shared_root", lambda spark: str(tmp_path)
    )
    with configured(spark, {SMALL_INPUT_BYTES: 0, HOT_KEY_ROWS: 150}), scratch_scope():
        assert sorted_rows(duplicates.probable_duplicate_orders(*tables)) == expected
        staged_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert 0 < staged_bytes < 80 * len(records)
