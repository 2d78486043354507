"""Test that models beat simple baselines on held-out orders, are deterministic, and have no data leakage."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyhouse.detail.cleaning import clean_orders
from tallyhouse.detail.rfm import rfm_customers
from tallyhouse.models import clusters, forecast, repurchase, risk
from tallyhouse.queries import inputs, predictions, statements
from tallyhouse.queries.predictions import FORECAST_FROM, SCORE_FROM
from tallyhouse.storage import checkpoint_to_shared_folder
from tests.support import collect_by_key, run_sql, sheet

FEATURE_COLUMNS = ["recency_z", "frequency_z", "monetary_z"]


@pytest.fixture(scope="module")
def orders(spark, medium_dir):
    return checkpoint_to_shared_folder(inputs.clean_orders(spark, medium_dir))


def area_under_roc(labels, scores):
    n_pos = labels.sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * (len(labels) - n_pos)
    )


def with_modified_future_orders(orders, cutoff_date, **overrides):
    """Repartition the orders and override the given columns for rows on or after ``cutoff_date``."""
    is_future = F.col("order_ts") >= F.lit(cutoff_date.isoformat()).cast(
        "timestamp_ntz"
    )
    return orders.repartition(5).withColumns(
        {
            name: F.when(is_future, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


@pytest.mark.parametrize(
    ("model", "group", "outcome", "population"),
    [
        (
            risk.late_shipment_risk,
            "carrier",
            "late",
            "ship_lag IS NOT NULL AND ship_promise_days IS NOT NULL",
        ),
        (
            risk.refund_risk,
            "channel",
            "status IS NOT DISTINCT FROM '已退款'",
            "order_ts IS NOT NULL",
        ),
    ],
)
def test_risk_scores_beat_group_rates_without_label_leakage(
    orders, medium_dir, model, group, outcome, population
):
    sql = f"""-- uses: timed_orders
        SELECT row_no, {group}, {outcome} AS outcome, order_ts < '{SCORE_FROM}' AS past
        FROM timed_orders WHERE {population}"""
    labelled = pd.DataFrame(
        run_sql(medium_dir, statements.with_dependencies(sql))
    ).sort_values("row_no")
    train = labelled[labelled.past]
    holdout = labelled[~labelled.past]
    scored = model(orders, SCORE_FROM).orderBy("row_no").toPandas()
    assert scored.iloc[:, :3].values.tolist() == holdout.iloc[:, :3].values.tolist()
    group_rates = (
        holdout[group]
        .map(train.groupby(group).outcome.mean())
        .fillna(train.outcome.mean())
    )
    assert area_under_roc(scored.iloc[:, 2], scored.iloc[:, 3]) > area_under_roc(
        holdout.outcome, group_rates
    )

    modified_df = with_modified_future_orders(
        orders, SCORE_FROM, status="已退款", ship_ts=F.expr("ship_ts + INTERVAL 9 DAYS")
    )
    assert (
        model(modified_df, SCORE_FROM)
        .orderBy("row_no")
        .toPandas()
        .iloc[:, 3]
        .equals(scored.iloc[:, 3])
    )


def test_repurchase_scores_beat_order_counts_without_data_leakage(orders, medium_dir):
    sql = f"""-- uses: valid_orders
        SELECT user_id, count(*) FILTER (order_ts < '{SCORE_FROM}') AS past_orders,
               bool_or(order_ts::DATE BETWEEN '{SCORE_FROM}' AND '2025-03-31') AS ordered_again
        FROM valid_orders WHERE user_id <> '未知' GROUP BY user_id HAVING past_orders > 0"""
    expected = pd.DataFrame(
        run_sql(medium_dir, statements.with_dependencies(sql))
    ).sort_values("user_id")
    scored = (
        repurchase.repurchase_propensity(orders, SCORE_FROM)
        .orderBy("user_id")
        .toPandas()
    )
    assert scored.iloc[:, :3].values.tolist() == expected.values.tolist()
    labels = scored.ordered_again
    assert area_under_roc(labels, scored.repurchase_probability) > area_under_roc(
        labels, scored.past_orders
    )

    rescored_df = repurchase.repurchase_propensity(
        with_modified_future_orders(orders, SCORE_FROM, is_valid=False), SCORE_FROM
    )
    assert (
        rescored_df.orderBy("user_id")
        .toPandas()
        .repurchase_probability.equals(scored.repurchase_probability)
    )


def test_clusters_have_lower_inertia_than_segments_and_are_deterministic(orders):
    customers_df = rfm_customers(orders)
    clustered = clusters.rfm_clusters(customers_df).orderBy("user_id").toPandas()
    log_rfm = np.log1p(
        customers_df.orderBy("user_id")
        .toPandas()[["recency_days", "frequency", "monetary"]]
        .clip(lower=0)
    )
    features = clustered[FEATURE_COLUMNS].to_numpy()
    assert features == pytest.approx(
        ((log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)).to_numpy()
    )

    def compute_inertia(group_col):
        return (
            (
                (
                    clustered[FEATURE_COLUMNS]
                    - clustered.groupby(group_col)[FEATURE_COLUMNS].transform("mean")
                )
                ** 2
            )
            .to_numpy()
            .sum()
        )

    centroids = clustered.groupby("cluster")[FEATURE_COLUMNS].mean()
    nearest_centroid = np.linalg.norm(
        features[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (nearest_centroid == clustered.cluster).mean() >= 0.95
    assert compute_inertia("cluster") < compute_inertia("segment")
    assert collect_by_key(
        clusters.rfm_clusters(customers_df.repartition(3)), "user_id", "cluster"
    ) == dict(zip(clustered.user_id, clustered.cluster))


def test_forecast_error_is_within_tolerance_of_baseline_without_data_leakage(orders):
    daily = (
        forecast.daily_orders_forecast(orders, FORECAST_FROM)
        .orderBy("channel", "forecast_day")
        .toPandas()
    )
    errors = (
        daily[["forecast_orders", "baseline_orders"]]
        .sub(daily.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_orders <= 1.15 * errors.baseline_orders
    rerun_df = forecast.daily_orders_forecast(
        with_modified_future_orders(orders, FORECAST_FROM, channel="new"), FORECAST_FROM
    )
    assert (
        rerun_df.orderBy("channel", "forecast_day")
        .toPandas()
        .forecast_orders.equals(daily.forecast_orders)
    )


def test_forecast_learns_weekly_seasonality_and_ignores_promotion_spike(spark):
    history = [
        date(2025, 3, 2) - timedelta(days=offset) for offset in range(12 * 7 + 2)
    ]
    volume = {
        day: 300 if day == date(2025, 2, 19) else 30 if day.weekday() >= 5 else 10
        for day in history
    }
    clean_df = clean_orders(
        sheet(
            spark,
            *[
                {"order_ts": str(day)}
                for day, count in volume.items()
                for _ in range(count)
            ],
        )
    )
    forecast_by_day = collect_by_key(
        forecast.daily_orders_forecast(clean_df, date(2025, 3, 1)), "forecast_day"
    )
    assert len(forecast_by_day) == 28
    for day, row in forecast_by_day.items():
        assert row.forecast_orders == pytest.approx(
            30 if day.weekday() >= 5 else 10, rel=0.05
        )
        assert (row.actual_orders, row.baseline_orders) == (
            volume.get(day, 0),
            (4 * 110 + 290) / 28,
        )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize(
    ("query", "highest"),
    [
        (predictions.late_shipment_risk, 1),
        (predictions.refund_risk, 1),
        (predictions.repurchase_propensity, 1),
        (predictions.rfm_clusters, 3),
        (predictions.daily_orders_forecast, 10),
    ],
)
def test_predictions_stay_in_range_on_edge_case_data(
    spark, request, tables, query, highest
):
    values = [
        row[-1] for row in query(spark, request.getfixturevalue(tables)).collect()
    ]
    assert bool(values) == (tables == "awkward_dir")
    assert all(0 <= value <= highest for value in values)


@pytest.mark.parametrize(
    "past", [[], [{}, {}]], ids=["no history", "no refund in history"]
)
def test_refund_risk_falls_back_to_smoothed_prior_without_positive_labels(spark, past):
    (scored,) = risk.refund_risk(
        clean_orders(sheet(spark, *past, {"order_ts": "2025-02-01"})), SCORE_FROM
    ).collect()
    assert scored.refund_probability == 1 / (len(past) + 2)


def test_identical_customers_form_one_cluster_at_origin(spark):
    customers_df = rfm_customers(
        clean_orders(
            sheet(spark, *[{"user_id": f"U{n}", "unit_price": "0.7"} for n in range(7)])
        )
    )
    assert clusters.rfm_clusters(customers_df).select(
        *FEATURE_COLUMNS, "cluster"
    ).distinct().collect() == [(0, 0, 0, 0)]


def test_clustering_handles_spend_overflow(spark):
    overflow_order = {"user_id": "typo", "unit_price": "1e308", "quantity": "10"}
    customers_df = rfm_customers(
        clean_orders(sheet(spark, overflow_order, {"user_id": "A"}, {"user_id": "B"}))
    )
    assert collect_by_key(
        clusters.rfm_clusters(customers_df), "user_id", "cluster"
    ) == {"A": 0, "B": 0, "typo": 1}


def test_spend_outlier_does_not_collapse_clusters(spark):
    similar_orders = [
        {"user_id": f"U{n}", "unit_price": f"{100 + n / 100:.2f}"} for n in range(150)
    ]
    customers_df = rfm_customers(
        clean_orders(
            sheet(spark, *similar_orders, {"user_id": "bulk", "unit_price": "1e9"})
        )
    )
    assert set(
        collect_by_key(
            clusters.rfm_clusters(customers_df), "user_id", "cluster"
        ).values()
    ) == {0, 1, 2, 3}


def test_forecast_beats_flat_baseline_on_large_dataset(spark, large_dir):
    daily = predictions.daily_orders_forecast(spark, large_dir).toPandas()
    errors = (
        daily[["forecast_orders", "baseline_orders"]]
        .sub(daily.actual_orders, axis=0)
        .abs()
        .sum()
    )
    assert (
        daily.actual_orders.sum() >= 5_000
        and errors.forecast_orders < errors.baseline_orders
    )
