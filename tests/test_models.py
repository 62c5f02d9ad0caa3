"""Test the models against naive baselines on held-out data, against known results, and with insufficient data."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from sendledger.models import (
    clusters,
    forecast,
    holdouts,
    incrementality,
    order_response,
    renewal,
)
from sendledger.operators.crm import MONTHLY_KEY
from sendledger.operators.sales import current_lines
from sendledger.plans import models
from sendledger.plans.engagement import CRM_MONTHLY_SQL
from sendledger.plans.revenue import CURRENT_LINES_SQL, SALES_MONTHLY_SQL
from sendledger.plans.sql_terms import current_country
from sendledger.stages import Stages
from tests.support import assert_same_rows, make_df, collect_rows, run_sql, table

MODELS = [
    models.predict_click_rate,
    models.infer_campaign_country,
    models.predict_renewal,
    models.forecast_code_revenue,
    models.order_response_model,
    models.cluster_campaigns,
    models.incremental_revenue_model,
]


def collect_column_arrays(df, *columns):
    return np.array(collect_rows(df, *columns), dtype=float).T


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_messy_tables(spark, messy_tables, model):
    rows = collect_rows(model(spark, messy_tables))
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_handle_empty_tables(spark, empty_tables, model):
    assert collect_rows(model(spark, empty_tables)) == []


def test_click_rate_model_beats_mean_baseline(spark, medium_tables):
    rates_sql = f"""
        SELECT {", ".join(MONTHLY_KEY)}, unique_click / delivered AS rate FROM ({CRM_MONTHLY_SQL})
        WHERE delivered > 0 AND unique_click BETWEEN 0 AND delivered
    """
    result = models.predict_click_rate(spark, medium_tables)
    assert_same_rows(
        result.drop("predicted_rate"),
        run_sql(medium_tables, f"{rates_sql} AND month >= '2025-07-01'")[1],
    )

    [(train_mean,)] = run_sql(
        medium_tables, f"SELECT avg(rate) FROM ({rates_sql} AND month < '2025-07-01')"
    )[1]
    actual, predicted = collect_column_arrays(result, "actual_rate", "predicted_rate")
    assert 0 <= predicted.min() and predicted.max() <= 1
    assert np.abs(actual - predicted).mean() <= 0.8 * np.abs(actual - train_mean).mean()


def test_country_model_beats_majority_class_baseline(spark, medium_tables):
    expected_sql = f"""
        SELECT campaign, min(nullif({current_country("campaign", "delivery_label")}, 'NOT SET')) AS country
        FROM ({CRM_MONTHLY_SQL}) WHERE campaign IS NOT NULL AND month IS NOT NULL
        GROUP BY campaign HAVING country IS NULL OR min(month) >= '2025-07-01'
    """
    rows = collect_rows(models.infer_campaign_country(spark, medium_tables))
    assert_same_rows([row[:2] for row in rows], run_sql(medium_tables, expected_sql)[1])

    assert all(
        predicted is not None and 0 <= confidence <= 1
        for _, _, predicted, confidence in rows
    )
    held_out = [
        (label, predicted) for _, label, predicted, _ in rows if label is not None
    ]
    majority_count = max(Counter(label for label, _ in held_out).values())
    assert sum(
        label == predicted for label, predicted in held_out
    ) > majority_count + 0.3 * len(held_out)


def test_renewal_model_ranks_renewed_subscriptions_higher(spark, medium_tables):
    expected_sql = f"""
        WITH lines AS (FROM ({CURRENT_LINES_SQL}) WHERE quantity > 0),
        starts AS (
            SELECT purchase_order AS id, min(sale_date) AS start FROM lines
            WHERE purchase_order = reference AND purchase_order <> '' GROUP BY ALL
        )
        SELECT id, start, if(start > '2025-09-22', NULL, EXISTS (
            FROM lines WHERE reference = id AND purchase_order <> id AND sale_date - start BETWEEN 1 AND 100
        ))
        FROM starts WHERE start >= '2025-01-01'
    """
    result = models.predict_renewal(spark, medium_tables)
    assert_same_rows(
        result.drop("probability"), run_sql(medium_tables, expected_sql)[1]
    )

    renewed, probability = collect_column_arrays(
        result.dropna(subset=["renewed"]), "renewed", "probability"
    )
    roc_auc = (probability[renewed == 1][:, None] > probability[renewed == 0]).mean()
    assert roc_auc >= 0.65


def test_renewal_label_edge_cases(spark):
    lines = [
        ("in time", "in time", "2025.01.01", "1"),
        ("in time", "in time", "2025.03.01", "1"),
        ("R1", "in time", "2025.04.11", "1"),
        ("missed", "missed", "2025.01.01", "1"),
        ("R2", "missed", "2025.01.01", "1"),
        ("R3", "missed", "2025.04.12", "1"),
        ("R4", "missed", "2025.02.01", "-1"),
        (None, "missed", "2025.02.01", "1"),
        ("last known", "last known", "2025.09.22", "1"),
        ("open", "open", "2025.09.23", "1"),
        ("R5", "open", "2025.10.01", "1"),
        ("", "", "2025.01.01", "1"),
    ]
    rows = [
        dict(zip(("purchase_order", "reference", "sale_date", "quantity"), line))
        for line in lines
    ]
    start_date = date(2025, 1, 1)
    result = renewal.predict_renewal(
        current_lines(table(spark, "invoice_lines", rows)),
        start_date,
        date(2025, 12, 31),
    )
    expected = [
        ("in time", start_date, True, 0.5),
        ("missed", start_date, False, 0.5),
        ("last known", date(2025, 9, 22), False, 0.5),
        ("open", date(2025, 9, 23), None, 0.5),
    ]
    assert_same_rows(result, expected)


def test_forecast_beats_previous_month_baseline_without_target_leakage(
    spark, medium_tables
):
    result = models.forecast_code_revenue(spark, medium_tables)
    active_codes_sql = f"""
        SELECT tracking_code, coalesce(sum(revenue) FILTER (month = '2025-11-01'), 0),
            coalesce(sum(revenue) FILTER (month = '2025-12-01'), 0)
        FROM ({SALES_MONTHLY_SQL}) WHERE tracking_code IS NOT NULL
        GROUP BY ALL HAVING bool_or(month BETWEEN '2025-09-01' AND '2025-11-01')
    """
    assert_same_rows(
        result.drop("predicted_revenue"), run_sql(medium_tables, active_codes_sql)[1]
    )

    values = collect_column_arrays(
        result, "previous_revenue", "actual_revenue", "predicted_revenue"
    )
    previous, actual, predicted = np.log1p(values.clip(min=0))
    assert values[2].min() >= 0
    assert np.linalg.norm(actual - predicted) <= 0.92 * np.linalg.norm(
        actual - previous
    )

    target_month = date(2025, 12, 1)
    sales_df = Stages.read(spark, medium_tables).sales_monthly()
    history_only_result = forecast.forecast_code_revenue(
        sales_df.where(F.col("month") < target_month), target_month
    )
    assert_same_rows(
        history_only_result.drop("actual_revenue"), result.drop("actual_revenue")
    )


def test_clusters_are_compact(spark, medium_tables):
    result = models.cluster_campaigns(spark, medium_tables)
    features_sql = f"""
        SELECT campaign, ln(sum(delivered)), coalesce(sum(unique_opened), 0) / sum(delivered) AS opens,
            coalesce(sum(unique_click), 0) / sum(delivered) AS clicks
        FROM ({CRM_MONTHLY_SQL}) WHERE campaign IS NOT NULL
        GROUP BY campaign HAVING sum(delivered) > 0 AND opens BETWEEN 0 AND 1 AND clicks BETWEEN 0 AND 1
    """
    assert_same_rows(result.drop("cluster_id"), run_sql(medium_tables, features_sql)[1])

    *features, labels = collect_column_arrays(
        result, "log_delivered", "open_rate", "click_rate", "cluster_id"
    )
    points = np.array(
        [(feature - feature.mean()) / feature.std() for feature in features]
    ).T
    assert set(labels) == {0, 1, 2, 3, 4}
    squared_distances = np.array(
        [
            ((points - points[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (squared_distances.argmin(axis=0) == labels).mean() >= 0.97
    assert (
        np.choose(labels.astype(int), squared_distances).sum()
        <= 0.45 * (points**2).sum()
    )


def test_campaigns_with_identical_features_share_a_cluster(spark):
    rows = [
        ("a", 10, 5, 1),
        ("b", 10, 5, 1),
        ("too many opens", 10, 11, 1),
        ("silent", 0, 0, 0),
        (None, 10, 5, 1),
    ]
    crm_df = make_df(
        spark,
        "campaign string, delivered int, unique_opened int, unique_click int",
        rows,
    )
    assert_same_rows(
        clusters.cluster_campaigns(crm_df).select("campaign", "cluster_id"),
        [("a", 0), ("b", 0)],
    )


def test_order_response_matches_closed_form_ridge_regression(spark):
    rng = np.random.default_rng(13)
    rows = [
        ("IT", None, 1, 1, 1, 1),
        ("IT", "x", -1, 1, 1, 1),
        ("IT", "x", 1, None, 1, 1),
    ]
    expected = []
    for country, size in (("IT", 200), ("UK", 3), ("NOT SET", 1)):
        counts = rng.integers(0, 500, (size, 4))
        rows += [(country, "x", *map(int, row)) for row in counts]
        features = np.c_[np.ones(size), np.log1p(counts[:, :3])]
        target = np.log1p(counts[:, 3])
        coefs = np.linalg.solve(
            features.T @ features + np.diag([0, 1, 1, 1]), features.T @ target
        )
        expected.append(
            (
                country,
                size,
                *map(float, coefs),
                math.sqrt(np.mean((features @ coefs - target) ** 2)),
            )
        )
    schema = "country string, tracking_code string, delivered int, unique_opened int, unique_click int, orders int"
    assert_same_rows(
        order_response.fit_order_response_model(make_df(spark, schema, rows)), expected
    )


def test_incremental_model_recovers_simulated_effects(spark):
    rng = np.random.default_rng(17)
    months = [date(2022 + index // 12, index % 12 + 1, 1) for index in range(48)]
    seasonality = np.sin(np.arange(48) * math.pi / 6)
    true_params = {
        "IT": (0.5, {"EMAIL": 0.04, "SMS": 0.1}),
        "UK": (0.0, {"EMAIL": 0.02, "SMS": 0.0}),
    }
    messages = [("AU", months[0], "EMAIL", 10.0)]
    revenue = [("AU", months[0], 100.0)]
    true_lift = {}
    messages += [("SE", months[0], "EMAIL", 5.0), (None, months[0], "EMAIL", 7.0)]
    for country, (carry_over, effects) in true_params.items():
        monthly_revenue = (
            5000 + 40 * np.arange(48) + 1500 * seasonality + rng.normal(0, 5, 48)
        )
        for message_type, effect in effects.items():
            # Send volume is also seasonal, so seasonality would confound a simple correlation with revenue.
            delivered = rng.uniform(10_000, 40_000, 48) + 8000 * seasonality
            lift = effect * np.convolve(delivered, carry_over ** np.arange(13))[:48]
            monthly_revenue += lift
            true_lift[country, message_type] = lift.sum()
            messages += [
                (country, month, message_type, float(count))
                for month, count in zip(months, delivered)
            ]
        revenue += [
            (country, month, float(amount))
            for month, amount in zip(months, monthly_revenue)
        ]

    result = incrementality.estimate_incremental_revenue(
        make_df(
            spark, "country string, month date, type string, delivered double", messages
        ),
        make_df(spark, "country string, month date, revenue double", revenue),
    )
    estimates = {(row.country, row.type): row for row in result.collect()}
    skip_reasons = {"AU": "too_few_months", "SE": "no_revenue", None: "no_country"}
    for country, reason in skip_reasons.items():
        for message_type, status in (("EMAIL", reason), ("SMS", "no_messages")):
            row = estimates.pop((country, message_type))
            assert (row.status, row.incremental_revenue, row.standard_error) == (
                status,
                None,
                None,
            )
    assert estimates.keys() == true_lift.keys()
    for (country, message_type), row in estimates.items():
        carry_over, effects = true_params[country]
        assert row.carry_over == carry_over
        assert row.revenue_per_thousand == pytest.approx(
            1000 * effects[message_type] / (1 - carry_over), rel=0.02, abs=0.3
        )
        assert row.incremental_revenue == pytest.approx(
            true_lift[country, message_type], rel=0.02, abs=400
        )
        assert row.carried_over_revenue == pytest.approx(
            carry_over * row.incremental_revenue, rel=0.05, abs=1
        )


@pytest.mark.parametrize("effect", [0.0, 0.02], ids=["placebo", "weak effect"])
def test_incremental_model_is_unbiased_and_intervals_cover_true_effect(spark, effect):
    rng = np.random.default_rng(19)
    months = [date(2023 + index // 12, index % 12 + 1, 1) for index in range(36)]
    messages, revenue = [], []
    for country in map(str, range(100)):
        monthly_revenue = rng.normal(10_000, 1500, 36)
        for message_type in ("EMAIL", "SMS"):
            delivered = rng.uniform(10_000, 40_000, 36)
            monthly_revenue += (
                effect * np.convolve(delivered, 0.4 ** np.arange(13))[:36]
            )
            messages += [
                (country, month, message_type, float(count))
                for month, count in zip(months, delivered)
            ]
        revenue += [
            (country, month, float(amount))
            for month, amount in zip(months, monthly_revenue)
        ]
    result = incrementality.estimate_incremental_revenue(
        make_df(
            spark, "country string, month date, type string, delivered double", messages
        ),
        make_df(spark, "country string, month date, revenue double", revenue),
    ).toPandas()
    true_effect = 1000 * effect / (1 - 0.4)
    assert ((result.low <= true_effect) & (true_effect <= result.high)).mean() >= 0.9
    assert result.revenue_per_thousand.mean() == pytest.approx(
        true_effect, abs=3 * result.revenue_per_thousand.sem()
    )
    assert effect or result.groupby("country").has_effect.any().mean() <= 0.1


def test_incremental_model_estimates_every_country_with_sales(spark, medium_tables):
    result = models.incremental_revenue_model(spark, medium_tables).toPandas()
    countries = {
        code
        for (code,) in run_sql(
            medium_tables, "SELECT DISTINCT country FROM send_holdouts"
        )[1]
        if code
    }
    assert len(countries) == 9 and countries <= set(
        result.country[result.status == "estimated"]
    )
    assert (
        0
        < result.delivered[result.status == "no_country"].sum()
        < 0.1 * result.delivered.sum()
    )


def test_holdout_analysis_recovers_simulated_lift_when_holdout_rate_and_spend_vary_by_month(
    spark,
):
    rng = np.random.default_rng(23)
    assignments = []
    spend = np.zeros((2000, 8))
    treated_count = 0
    for month, (holdout_rate, baseline_spend) in enumerate(
        [(0.15, 50), (0.4, 10), (0.2, 30), (0.3, 20)]
    ):
        held_out = rng.random(2000) < holdout_rate
        spend[:, month] += rng.exponential(baseline_spend, 2000)
        spend[~held_out, month : month + 2] += [12, 8]
        treated_count += (~held_out).sum()
        assignments += [
            (customer, "IT", "SMS", date(2025, month + 1, 1), bool(is_control))
            for customer, is_control in enumerate(held_out)
        ]
    revenue = [
        (customer, date(2025, month + 1, 1), float(amount))
        for (customer, month), amount in np.ndenumerate(spend)
    ]
    [estimate] = holdouts.compute_holdout_lift(
        make_df(
            spark,
            "customer_id bigint, country string, type string, send_month date, held_out boolean",
            assignments * 2,
        ),
        make_df(spark, "customer_id bigint, month date, revenue double", revenue),
    ).collect()
    assert (estimate.months, estimate.reached) == (4, treated_count)
    assert (
        abs(estimate.same_month_revenue - 12 * treated_count)
        < 3 * estimate.same_month_error
        < 4 * treated_count
    )
    assert (
        abs(estimate.incremental_revenue - 20 * treated_count)
        < 3 * estimate.incremental_error
        < 7 * treated_count
    )
