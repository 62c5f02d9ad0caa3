"""Queries that fit models. Predictive models train on earlier data and score part of the rate year."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.models import (
    click_rate,
    clusters,
    country,
    forecast,
    holdouts,
    incrementality,
    order_response,
    renewal,
)
from sendledger.operators.sales import current_lines
from sendledger.plans import sql_terms as sql
from sendledger.plans.facts import same_month_facts
from sendledger.plans.revenue import VALUED_SALES_SQL
from sendledger.sources.inputs import Inputs
from sendledger.stages import Stages


def predict_click_rate(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the actual and predicted click rate for each CRM row from July 1 of the rate year onward."""
    return click_rate.predict_click_rate(
        Stages.read(spark, location).crm_monthly, date(config.rate_year, 7, 1)
    )


def infer_campaign_country(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the country of recent campaigns and of campaigns that match no naming rule."""
    crm = Stages.read(spark, location).crm_monthly
    return country.infer_campaign_country(
        crm, date(config.rate_year, 7, 1), config.countries
    )


def predict_renewal(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict the probability of a repeat purchase within 100 days for subscriptions from the rate year onward."""
    lines = current_lines(Inputs(spark, location)["invoice_lines"])
    return renewal.predict_renewal(
        lines, date(config.rate_year, 1, 1), date(config.rate_year, 12, 31)
    )


def forecast_code_revenue(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return forecast and actual revenue per active tracking code for the last month of the rate year."""
    monthly_sales = Stages.read(spark, location, config).coded_sales_monthly()
    return forecast.forecast_code_revenue(monthly_sales, date(config.rate_year, 12, 1))


def order_response_model(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Fit a per-country model of each tracking code's monthly orders against deliveries, opens and clicks."""
    return order_response.fit_order_response_model(
        same_month_facts(spark, location, config)
    )


def cluster_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Cluster campaigns into five performance profiles by reach, open rate and click rate."""
    return clusters.cluster_campaigns(Stages.read(spark, location).crm_monthly)


def incremental_revenue_model(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate incremental email and SMS revenue over the baseline per country, including carryover effects."""
    stages = Stages.read(spark, location, config)
    countries = stages.inputs["org_countries"]
    return incrementality.estimate_incremental_revenue(
        incrementality.aggregate_monthly_messages(
            stages.crm_monthly, stages.inputs["legacy_campaigns"], countries, config
        ),
        incrementality.aggregate_monthly_country_revenue(
            stages.sales, stages.yearly_rates, countries
        ),
    )


def holdout_lift(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure email and SMS revenue lift per country against randomized holdout groups."""
    stages = Stages.read(spark, location, config)
    customer_revenue = holdouts.compute_customer_revenue(
        stages.valued_sales, stages.inputs["order_customers"]
    )
    return holdouts.compute_holdout_lift(
        stages.inputs["send_holdouts"], customer_revenue
    )


_HORIZONS = ("same_month", "incremental")

HOLDOUT_LIFT_SQL = f"""
WITH buyers AS (
    SELECT *, count(*) OVER (PARTITION BY purchase_order) AS sharers
    FROM (SELECT DISTINCT * FROM order_customers WHERE purchase_order <> '' AND customer_id IS NOT NULL)
),
spending AS (
    SELECT customer_id, month, revenue / sharers AS spent FROM ({VALUED_SALES_SQL}) JOIN buyers USING (purchase_order)
),
lots AS (
    SELECT customer_id, country, type, {sql.month("send_month")} AS sent, min(held_out) AS withheld
    FROM send_holdouts WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL HAVING count(DISTINCT held_out) = 1
),
outcomes AS (
    SELECT lots.*, coalesce(sum(spent) FILTER (month = sent), 0) AS same_month, coalesce(sum(spent), 0) AS incremental
    FROM lots LEFT JOIN spending
        ON lots.customer_id = spending.customer_id AND datediff('month', sent, month) BETWEEN 0 AND 3
    GROUP BY ALL
),
draws AS (
    SELECT country, type, sent, count(*) FILTER (NOT withheld) AS treated, count(*) FILTER (withheld) AS controls,
        {sql.select_list("[avg(@) FILTER (NOT withheld) - avg(@) FILTER (withheld), var_samp(@)]", _HORIZONS)}
    FROM outcomes GROUP BY ALL HAVING treated > 0 AND controls > 0
)
SELECT country, type, count(*) AS months, sum(treated)::BIGINT AS reached, sum(controls)::BIGINT AS held_out,
    sum(treated * same_month[1]) AS same_month_revenue, sum(treated * incremental[1]) AS incremental_revenue,
    sqrt(sum(treated ^ 2 * same_month[2] * (1 / treated + 1 / controls))) AS same_month_error,
    sqrt(sum(treated ^ 2 * incremental[2] * (1 / treated + 1 / controls))) AS incremental_error
FROM draws GROUP BY ALL
"""
