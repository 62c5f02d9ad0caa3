"""Queries on CRM sends and web traffic."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.operators import crm, web
from sendledger.plans import sql_terms as sql
from sendledger.sources.inputs import Inputs
from sendledger.sources.schemas import CRM_COUNTERS
from sendledger.stages import Stages

CODED_UPLOADS_SQL = f"""
SELECT campaign, execution_type, parent_label, channel, brand, send_date, uploaded_at,
    {sql.link_code("url")} AS tracking_code, {sql.select_list("@", CRM_COUNTERS)}
FROM crm_uploads
"""

CODED_TRAFFIC_SQL = f"""
SELECT * REPLACE ({sql.web_code("tracking_code")} AS tracking_code) FROM web_traffic
"""


def keep_latest_upload(spark: SparkSession, location: str) -> DataFrame:
    """The rows of each send's newest upload."""
    return crm.keep_latest_upload(Stages.read(spark, location).uploads)


KEEP_LATEST_UPLOAD_SQL = f"""
SELECT * FROM ({CODED_UPLOADS_SQL})
QUALIFY uploaded_at IS NOT DISTINCT FROM max(uploaded_at) OVER (PARTITION BY campaign, tracking_code, send_date)
"""


def crm_monthly(spark: SparkSession, location: str) -> DataFrame:
    """The funnel counters of the newest uploads per campaign, label, code and month."""
    return Stages.read(spark, location).crm_monthly


CRM_MONTHLY_SQL = f"""
SELECT campaign, execution_type, {sql.strip_tags("parent_label")} AS delivery_label,
    {sql.send_month("send_date")} AS month, tracking_code, channel, brand,
    {sql.select_list(f"sum({sql.parse_decimal('@')})", CRM_COUNTERS)}
FROM ({KEEP_LATEST_UPLOAD_SQL})
GROUP BY ALL
"""


def web_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate visits and unsubscribes by tracking code and month."""
    return Stages.read(spark, location).web_monthly


WEB_MONTHLY_SQL = f"""
SELECT tracking_code, {sql.month("visit_date")} AS month, {sql.select_list("sum(@)::BIGINT", ("visits", "unsubscribe"))}
FROM ({CODED_TRAFFIC_SQL})
GROUP BY ALL
"""


def order_tracking_map(spark: SparkSession, location: str) -> DataFrame:
    """Return distinct (order ID, tracking code) pairs across all web traffic."""
    return Stages.read(spark, location).order_map


ORDER_TRACKING_MAP_SQL = (
    f"SELECT DISTINCT order_id, tracking_code FROM ({CODED_TRAFFIC_SQL})"
)

TRACKED_ORDERS_SQL = f"SELECT * FROM ({ORDER_TRACKING_MAP_SQL}) WHERE order_id <> '' AND tracking_code IS NOT NULL"


def engagement_report(spark: SparkSession, location: str) -> DataFrame:
    """Report deliveries, opens, clicks and resulting web visits by campaign and month."""
    stages = Stages.read(spark, location)
    return crm.build_engagement_report(stages.crm_monthly, stages.web_monthly)


ENGAGEMENT_REPORT_SQL = f"""
WITH crm AS (SELECT * REPLACE ({sql.upper("campaign")} AS campaign) FROM ({CRM_MONTHLY_SQL})),
funnel AS (
    SELECT month, campaign, {sql.select_list("sum(@)", CRM_COUNTERS)}, count(DISTINCT tracking_code) AS codes
    FROM crm GROUP BY ALL
),
traffic AS (
    SELECT month, campaign, {sql.select_list("sum(@)::BIGINT", ("visits", "unsubscribe"))}
    FROM (SELECT DISTINCT month, campaign, tracking_code FROM crm) JOIN ({WEB_MONTHLY_SQL}) USING (month, tracking_code)
    GROUP BY ALL
)
SELECT funnel.*, visits, unsubscribe
FROM funnel LEFT JOIN traffic ON funnel.month = traffic.month AND funnel.campaign IS NOT DISTINCT FROM traffic.campaign
"""


def upload_history(spark: SparkSession, location: str) -> DataFrame:
    """Build an SCD Type 2 history of each send's counters to show how figures were restated."""
    return crm.upload_history(Stages.read(spark, location).uploads)


UPLOAD_HISTORY_SQL = f"""
WITH versions AS (
    SELECT campaign, tracking_code, send_date, uploaded_at, count(*) AS row_count,
        {sql.select_list(f"coalesce(sum({sql.parse_decimal('@')}), 0)", ("delivered", "unique_click"))}
    FROM ({CODED_UPLOADS_SQL}) GROUP BY ALL
)
SELECT campaign, tracking_code, send_date, (row_number() OVER by_time)::INTEGER AS version,
    uploaded_at AS valid_from, lead(uploaded_at) OVER by_time AS valid_to,
    lead(row_count) OVER by_time IS NULL AS is_current, row_count, delivered, unique_click,
    delivered - lag(delivered, 1, 0) OVER by_time AS delivered_change,
    unique_click - lag(unique_click, 1, 0) OVER by_time AS unique_click_change
FROM versions
WINDOW by_time AS (PARTITION BY campaign, tracking_code, send_date ORDER BY uploaded_at NULLS FIRST)
"""


def rolling_code_traffic(spark: SparkSession, location: str) -> DataFrame:
    """Compute daily visits per tracking code with rolling 7-day and 28-day totals and a spike flag."""
    return web.rolling_code_traffic(Inputs(spark, location)["web_traffic"])


ROLLING_CODE_TRAFFIC_SQL = f"""
WITH days AS (
    SELECT tracking_code, visit_date, coalesce(sum(visits), 0)::BIGINT AS visits
    FROM ({CODED_TRAFFIC_SQL}) GROUP BY ALL
)
SELECT today.tracking_code, today.visit_date, today.visits,
    (sum(past.visits) FILTER (today.visit_date - past.visit_date < 7))::BIGINT AS visits_7d,
    (sum(past.visits) FILTER (today.visit_date - past.visit_date < 28))::BIGINT AS visits_28d,
    today.visits >= 100 AND 2 * today.visits > visits_28d AND today.visit_date - min(past.visit_date) >= 27 AS is_spike
FROM days today JOIN days past ON past.tracking_code = today.tracking_code AND past.visit_date <= today.visit_date
GROUP BY today.tracking_code, today.visit_date, today.visits
"""
