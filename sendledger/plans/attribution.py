"""Attribution model queries that credit each sale exactly once."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import attribution, markov
from sendledger.plans import sql_terms as sql
from sendledger.plans.engagement import (
    CODED_UPLOADS_SQL,
    CRM_MONTHLY_SQL,
    TRACKED_ORDERS_SQL,
)
from sendledger.plans.revenue import VALUED_SALES_SQL
from sendledger.sources.inputs import Inputs
from sendledger.sources.scratch import materialize
from sendledger.stages import Stages

_SALES_AND_CODES = f"""
sales AS MATERIALIZED (SELECT *, row_number() OVER () AS sale FROM ({VALUED_SALES_SQL})),
codes AS (
    SELECT DISTINCT sale, sale_date AS sale_day, tracking_code
    FROM (SELECT sale, sale_date, unnest([purchase_order, reference]) AS order_id FROM sales)
    JOIN ({TRACKED_ORDERS_SQL}) USING (order_id)
)"""

_SENDS = f"""
SELECT DISTINCT campaign, tracking_code, {sql.send_day("send_date")} AS send_day
FROM ({CODED_UPLOADS_SQL}) WHERE campaign IS NOT NULL
"""


def even_split_attribution(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute revenue by month and tracking code, splitting each sale evenly across its codes."""
    stages = Stages.read(spark, location, config)
    return attribution.even_split_attribution(
        stages.valued_sales, materialize(stages.tracked_orders)
    )


EVEN_SPLIT_ATTRIBUTION_SQL = f"""
WITH {_SALES_AND_CODES},
shares AS (SELECT *, 1 / count(*) OVER (PARTITION BY sale) AS share FROM sales LEFT JOIN codes USING (sale))
SELECT month, tracking_code, count(*) AS touched_sales, sum(share) AS credited_sales,
    coalesce(sum(share * revenue), 0) AS revenue
FROM shares
GROUP BY ALL
"""


def last_send_attribution(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute each sale to the latest send of any of its tracking codes on or before the sale date."""
    return Stages.read(spark, location, config).last_sends


LAST_SEND_ATTRIBUTION_SQL = f"""
WITH {_SALES_AND_CODES},
latest AS (
    SELECT * FROM codes JOIN ({_SENDS}) USING (tracking_code)
    WHERE send_day <= sale_day
    QUALIFY row_number() OVER (PARTITION BY sale ORDER BY send_day DESC, campaign, tracking_code) = 1
)
SELECT {sql.SALE_COLUMNS}, revenue, campaign, tracking_code, send_day, (sale_date - send_day)::INTEGER AS lag_days
FROM sales LEFT JOIN latest USING (sale)
"""


def time_decay_attribution(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute revenue by month and campaign, weighting sends with a 7-day half-life over a 90-day lookback."""
    return attribution.time_decay_attribution(
        *Stages.read(spark, location, config).attribution_inputs
    )


TIME_DECAY_ATTRIBUTION_SQL = f"""
WITH {_SALES_AND_CODES},
touches AS (
    SELECT sale, campaign, pow(0.5, (sale_day - send_day) / 7) AS weight
    FROM codes JOIN ({_SENDS}) USING (tracking_code)
    WHERE sale_day - send_day BETWEEN 0 AND 90
),
shares AS (
    SELECT *, coalesce(weight / sum(weight) OVER (PARTITION BY sale), 1) AS share
    FROM sales LEFT JOIN touches USING (sale)
)
SELECT month, campaign, count(DISTINCT sale) AS touched_sales, sum(share) AS credited_sales,
    coalesce(sum(share * revenue), 0) AS revenue
FROM shares
GROUP BY ALL
"""


def attribution_lag(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the lag between send and sale by send month and transaction type."""
    return attribution.attribution_lag(Stages.read(spark, location, config).last_sends)


ATTRIBUTION_LAG_SQL = f"""
SELECT {sql.month("send_day")} AS send_month, {sql.TRANSACTION_TYPE} AS transaction_type, count(*) AS sale_count,
    coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(revenue) FILTER (months = 0), 0) AS same_month_revenue,
    coalesce(sum(revenue) FILTER (months = 1), 0) AS next_month_revenue,
    coalesce(sum(revenue) FILTER (months > 1), 0) AS later_revenue,
    list(lag_days ORDER BY lag_days)[(count(*) + 1) // 2] AS median_lag_days,
    list(lag_days ORDER BY lag_days)[(count(*) * 9 + 9) // 10] AS p90_lag_days
FROM (SELECT *, date_diff('month', {sql.month("send_day")}, {sql.month("sale_date")}) AS months
    FROM ({LAST_SEND_ATTRIBUTION_SQL}))
WHERE send_day IS NOT NULL
GROUP BY ALL
"""


def allocate_cookieless_revenue(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Allocate cookieless revenue across each campaign's email tracking codes in proportion to clicks."""
    stages = Stages.read(spark, location, config)
    cookieless_revenue = stages.inputs["cookieless_revenue"]
    return attribution.allocate_cookieless_revenue(
        cookieless_revenue, stages.crm_monthly, config.channels
    )


ALLOCATE_COOKIELESS_REVENUE_SQL = f"""
WITH pools AS (
    SELECT report_month AS month, {sql.upper("campaign")} AS campaign, coalesce(sum(revenue), 0) AS pool
    FROM cookieless_revenue GROUP BY ALL
),
weights AS (
    SELECT month, {sql.upper("campaign")} AS campaign, tracking_code, sum(unique_click) AS weight
    FROM ({CRM_MONTHLY_SQL}) WHERE {sql.current_type("channel")} = 'EMAIL' AND tracking_code IS NOT NULL
    GROUP BY ALL HAVING weight > 0
)
SELECT month, campaign, tracking_code,
    coalesce({sql.safe_divide("weight", "sum(weight) OVER (PARTITION BY month, campaign)")}, 1) AS share,
    share * pool AS revenue
FROM pools LEFT JOIN weights USING (month, campaign)
"""


def markov_medium_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Attribute web orders to marketing media using each medium's Markov removal effect on conversion paths."""
    return markov.markov_medium_attribution(Inputs(spark, location)["web_traffic"])
