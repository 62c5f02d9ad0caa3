"""Dashboard queries. These recompute the report; the underlying operators also accept a published one."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import dashboards
from sendledger.plans import sql_terms as sql
from sendledger.plans.engagement import CRM_MONTHLY_SQL
from sendledger.plans.publishing import CAMPAIGN_REPORT_SQL
from sendledger.sources.schemas import MEASURES
from sendledger.stages import Stages

_FILLED_REPORT = f"SELECT * REPLACE ({sql.select_list('coalesce(@, 0)', MEASURES)}) FROM ({CAMPAIGN_REPORT_SQL})"


def summarize_report(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate the report by brand, country, month and campaign."""
    return dashboards.summarize_report(Stages.read(spark, location, config).report())


SUMMARIZE_REPORT_SQL = f"""
SELECT brand, country, date, campaign, count(*) AS report_rows, {sql.select_list("sum(@)", MEASURES)}
FROM ({CAMPAIGN_REPORT_SQL})
GROUP BY ALL
"""


def funnel_rates(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute funnel rates and average order value by storefront, message type and month."""
    return dashboards.compute_funnel_rates(
        Stages.read(spark, location, config).report(dashboards.RATE_MEASURES)
    )


FUNNEL_RATES_SQL = f"""
SELECT date, ecommerce, type, delivered,
    {sql.safe_divide("unique_opened", "delivered")} AS open_rate,
    {sql.safe_divide("unique_click", "delivered")} AS click_rate,
    {sql.safe_divide("unique_click", "unique_opened")} AS click_to_open_rate,
    {sql.safe_divide("orders", "visits")} AS conversion_rate,
    {sql.safe_divide("unsubscribe", "delivered")} AS unsubscribe_rate,
    {sql.safe_divide("revenue", "delivered")} AS revenue_per_delivered,
    {sql.safe_divide("revenue", "orders")} AS average_order_value
FROM (SELECT date, ecommerce, type, {sql.select_list("sum(@)", MEASURES)} FROM ({_FILLED_REPORT}) GROUP BY ALL)
"""


def channel_country_cube(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a cube over year, country and message type, including all subtotals and the grand total."""
    return dashboards.build_channel_country_cube(
        Stages.read(spark, location, config).report(dashboards.CUBE_MEASURES)
    )


CHANNEL_COUNTRY_CUBE_SQL = f"""
WITH report AS MATERIALIZED (SELECT *, year(date)::INTEGER AS year FROM ({_FILLED_REPORT}))
SELECT grouping(year) = 1 AS all_years, grouping(country) = 1 AS all_countries, grouping(type) = 1 AS all_types,
    year, country, type, count(DISTINCT campaign) AS campaigns,
    {sql.select_list("sum(@)", ("delivered", "unique_click", "orders", "revenue"))},
    {sql.safe_divide("sum(revenue)", "SELECT sum(revenue) FROM report")} AS revenue_share
FROM report
GROUP BY CUBE (year, country, type)
HAVING count(*) > 0
"""


def storefront_monthly_trend(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly revenue per storefront with month-over-month, year-over-year and year-to-date metrics."""
    return dashboards.compute_storefront_monthly_trend(
        Stages.read(spark, location, config).report(["revenue"])
    )


STOREFRONT_MONTHLY_TREND_SQL = f"""
WITH sums AS MATERIALIZED (
    SELECT ecommerce, {sql.month("date")} AS month, sum(revenue) AS revenue
    FROM ({CAMPAIGN_REPORT_SQL}) WHERE ecommerce IS NOT NULL AND date IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT ecommerce, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month
    FROM sums GROUP BY ecommerce
),
months AS (
    SELECT ecommerce, month, coalesce(revenue, 0) AS revenue FROM calendar LEFT JOIN sums USING (ecommerce, month)
)
SELECT *, lag(revenue, 1) OVER by_month AS previous_month, lag(revenue, 12) OVER by_month AS previous_year,
    {sql.safe_divide("revenue", "previous_month")} AS month_index,
    {sql.safe_divide("revenue", "previous_year")} AS year_index,
    sum(revenue) OVER (PARTITION BY ecommerce, year(month) ORDER BY month) AS year_to_date
FROM months
WINDOW by_month AS (PARTITION BY ecommerce ORDER BY month)
"""


def top_campaigns(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top ten campaigns by revenue for each country and month."""
    return dashboards.get_top_campaigns(
        Stages.read(spark, location, config).report(["revenue_local", "orders"])
    )


TOP_CAMPAIGNS_SQL = f"""
WITH campaigns AS (
    SELECT date, country, campaign, sum(revenue_local) AS revenue_local, sum(orders) AS orders
    FROM ({_FILLED_REPORT}) WHERE date IS NOT NULL AND country IS NOT NULL AND campaign IS NOT NULL GROUP BY ALL
)
SELECT date, country,
    (row_number() OVER (PARTITION BY date, country ORDER BY revenue_local DESC, campaign))::INTEGER AS position,
    campaign, revenue_local, orders,
    {sql.safe_divide("revenue_local", "sum(revenue_local) OVER (PARTITION BY date, country)")} AS revenue_share
FROM campaigns
QUALIFY position <= 10
"""


def revenue_concentration(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank each country's campaigns by revenue, with cumulative shares and ABC (Pareto) tiers."""
    return dashboards.compute_revenue_concentration(
        Stages.read(spark, location, config).report(["revenue_local"])
    )


REVENUE_CONCENTRATION_SQL = f"""
WITH campaigns AS (
    SELECT country, campaign, sum(revenue_local) AS revenue_local
    FROM ({CAMPAIGN_REPORT_SQL}) WHERE country IS NOT NULL AND campaign IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER by_size AS position, sum(revenue_local) OVER by_size AS running,
        sum(revenue_local) OVER (PARTITION BY country) AS whole
    FROM campaigns WHERE revenue_local > 0
    WINDOW by_size AS (PARTITION BY country ORDER BY revenue_local DESC, campaign)
)
SELECT country, campaign, revenue_local, position, {sql.safe_divide("running", "whole")} AS cumulative_share,
    CASE
        WHEN (running - revenue_local) * 100 < whole * 80 THEN 'A'
        WHEN (running - revenue_local) * 100 < whole * 95 THEN 'B'
        ELSE 'C'
    END AS tier
FROM ranked
"""


def execution_type_comparison(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare delivery and click rates of recurring and one-shot campaigns by month and message type."""
    return dashboards.execution_type_comparison(
        Stages.read(spark, location).crm_monthly, config.channels
    )


EXECUTION_TYPE_COMPARISON_SQL = f"""
SELECT month, execution_type, {sql.current_type("channel")} AS type, count(DISTINCT campaign) AS campaigns,
    {sql.select_list("coalesce(sum(@), 0)", ("sent", "delivered"))},
    {sql.safe_divide("coalesce(sum(delivered), 0)", "sum(sent)")} AS delivery_rate,
    {sql.safe_divide("coalesce(sum(unique_click), 0)", "sum(delivered)")} AS click_rate,
    median({sql.safe_divide("unique_click", "delivered")}) FILTER (delivered > 0) AS median_click_rate
FROM ({CRM_MONTHLY_SQL})
GROUP BY ALL
"""
