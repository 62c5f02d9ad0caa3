"""Batch jobs exposed as queries. Each writes to ``output`` (a scratch directory by default) and returns its result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.jobs import report as report_jobs
from sendledger.jobs import single_count, uploads, validation
from sendledger.operators import report
from sendledger.plans import sql_terms as sql
from sendledger.plans.attribution import LAST_SEND_ATTRIBUTION_SQL
from sendledger.plans.engagement import (
    CRM_MONTHLY_SQL,
    ENGAGEMENT_REPORT_SQL,
    KEEP_LATEST_UPLOAD_SQL,
)
from sendledger.plans.facts import (
    FIND_SOURCE_CONFLICTS_SQL,
    RESOLVE_SOURCE_CONFLICTS_SQL,
)
from sendledger.plans.revenue import ATTRIBUTE_SALES_SQL, FX_RATES_SQL
from sendledger.sources.inputs import Inputs
from sendledger.sources.schemas import CRM_COUNTERS, FUNNEL_MEASURES, LEGACY_MEASURES
from sendledger.sources.scratch import scratch_path

_STOREFRONT = sql.upper("brand || '-' || country")


def cookieless_report_rows(spark: SparkSession, location: str) -> DataFrame:
    """Map revenue that cookies could not track to the report schema."""
    return report.cookieless_report_rows(Inputs(spark, location)["cookieless_revenue"])


COOKIELESS_REPORT_ROWS_SQL = f"""
SELECT {_STOREFRONT} AS ecommerce, report_month AS date, campaign, brand,
    {sql.select_list("''", ("delivery_label", "tracking_code"))}, country, 'EMAIL' AS type,
    {sql.select_list(sql.ZERO, FUNNEL_MEASURES)}, revenue::DOUBLE AS revenue, revenue_local,
    {sql.select_list(sql.ZERO, ("orders", "unsubscribe", "visits"))}
FROM cookieless_revenue
"""


def campaign_report(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Publish the monthly campaign report from the raw inputs, and return the published table."""
    return report_jobs.publish_report(
        spark, location, output or scratch_path(spark, "report"), config
    )


CAMPAIGN_REPORT_SQL = f"""
SELECT {_STOREFRONT} AS ecommerce, * EXCLUDE (source) FROM ({RESOLVE_SOURCE_CONFLICTS_SQL})
UNION ALL {COOKIELESS_REPORT_ROWS_SQL}
"""


def refresh_report(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
    as_of: date = date(2025, 9, 30),
) -> DataFrame:
    """Publish the report as of an earlier date, refresh it with the full input, and return the changes."""
    output = output or scratch_path(spark, "report")
    report_jobs.publish_report(spark, location, output, config, as_of)
    return report_jobs.refresh_report(spark, location, output, config)


# The inner CTEs shadow the input tables of the same name, so the nested report query reads the filtered rows.
REFRESH_REPORT_SQL = f"""
WITH early_uploads AS (FROM crm_uploads WHERE (uploaded_at::DATE > '2025-09-30') IS NOT TRUE),
early_traffic AS (FROM web_traffic WHERE (visit_date > '2025-09-30') IS NOT TRUE),
early_lines AS (FROM invoice_lines WHERE ({sql.CURRENT_DAY} > '2025-09-30') IS NOT TRUE),
early_legacy AS (FROM legacy_campaigns WHERE (report_month > '2025-09-30') IS NOT TRUE),
early_cookieless AS (FROM cookieless_revenue WHERE (report_month > '2025-09-30') IS NOT TRUE),
versions AS (
    SELECT true AS is_early, * FROM (
        WITH crm_uploads AS (FROM early_uploads), web_traffic AS (FROM early_traffic),
            invoice_lines AS (FROM early_lines), legacy_campaigns AS (FROM early_legacy),
            cookieless_revenue AS (FROM early_cookieless)
        FROM ({CAMPAIGN_REPORT_SQL})
    )
    UNION ALL SELECT false, * FROM ({CAMPAIGN_REPORT_SQL})
),
figures AS (
    SELECT date, campaign,
        count(*) FILTER (is_early) AS rows_before, count(*) FILTER (NOT is_early) AS rows_after,
        coalesce(sum(delivered) FILTER (is_early), 0) AS delivered_before,
        coalesce(sum(delivered) FILTER (NOT is_early), 0) AS delivered_after,
        coalesce(sum(orders) FILTER (is_early), 0) AS orders_before,
        coalesce(sum(orders) FILTER (NOT is_early), 0) AS orders_after,
        coalesce(sum(revenue_local) FILTER (is_early), 0) AS revenue_local_before,
        coalesce(sum(revenue_local) FILTER (NOT is_early), 0) AS revenue_local_after
    FROM versions GROUP BY ALL
)
SELECT date, campaign, if(rows_before = 0, 'added', if(rows_after = 0, 'removed', 'restated')) AS change_kind,
    * EXCLUDE (date, campaign)
FROM figures
WHERE rows_before <> rows_after OR delivered_before <> delivered_after
    OR orders_before <> orders_after OR revenue_local_before <> revenue_local_after
"""


def export_report_files(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Export the report as CSV partitioned by storefront, and return control totals from the written files."""
    return report_jobs.export_report(
        spark, location, output or scratch_path(spark, "export"), config
    )


EXPORT_REPORT_FILES_SQL = f"""
SELECT ecommerce, count(*) AS row_count, min(date) AS first_date, max(date) AS last_date,
    count(*) - count(delivery_label) AS null_labels, count(*) FILTER (delivery_label = '') AS empty_labels,
    count(DISTINCT campaign) AS campaigns, {sql.select_list("sum(@)", ("delivered", "revenue_local", "revenue"))}
FROM ({CAMPAIGN_REPORT_SQL})
GROUP BY ALL
"""


def report_invoice_lineage(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Publish a drill-through table that links each report month and campaign to its source invoices."""
    return report_jobs.publish_lineage(
        spark, location, output or scratch_path(spark, "lineage"), config
    )


REPORT_INVOICE_LINEAGE_SQL = f"""
WITH crm AS MATERIALIZED ({CRM_MONTHLY_SQL}),
conflicts AS MATERIALIZED ({FIND_SOURCE_CONFLICTS_SQL}),
matches AS MATERIALIZED (
    SELECT *, {sql.month("sale_date")} AS sold_in, {sql.TRANSACTION_TYPE} AS kind, row_number() OVER () AS match_id
    FROM ({ATTRIBUTE_SALES_SQL})
),
rated AS MATERIALIZED (
    SELECT matches.*, avg(rate) OVER (PARTITION BY tracking_code, sold_in) AS overall_rate,
        avg(rate) OVER (PARTITION BY tracking_code, sold_in, kind) AS kind_rate,
        row_number() OVER (PARTITION BY match_id) = 1 AS is_first_rate
    FROM matches LEFT JOIN ({FX_RATES_SQL}) USING (org)
),
routed AS (
    SELECT month AS date, campaign, 'same_month' AS route, overall_rate AS mean_rate, rated.*
    FROM crm JOIN rated USING (tracking_code) WHERE month >= {sql.CUTOVER} AND month = sold_in
    UNION ALL
    SELECT if(kind = 'Sub Subsequent', sold_in, month), campaign, 'deferred', kind_rate, rated.*
    FROM crm JOIN rated USING (tracking_code) WHERE month >= {sql.CUTOVER} AND month < sold_in
    UNION ALL
    SELECT sold_in, campaign, 'recurring', overall_rate, rated.*
    FROM rated ANTI JOIN crm USING (tracking_code)
    JOIN legacy_campaigns legacy ON replace(legacy.tracking_code, '|', '_') = rated.tracking_code
    WHERE sold_in >= {sql.CUTOVER}
)
SELECT date, campaign, route, tracking_code, org, invoice, count(*) FILTER (is_first_rate) AS credits,
    coalesce(sum(net), 0) AS revenue_local, coalesce(sum(net::DOUBLE / coalesce(nullif(mean_rate, 0), 1)), 0) AS revenue
FROM (SELECT * REPLACE ({sql.upper("campaign")} AS campaign) FROM routed) credit
WHERE NOT EXISTS (FROM conflicts) OR EXISTS (FROM conflicts WHERE date = credit.date AND campaign = credit.campaign)
    OR campaign IS NOT NULL AND NOT EXISTS (FROM conflicts WHERE campaign IS NULL)
GROUP BY ALL
"""


def single_count_report(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Publish a campaign table that reconciles with sales, using monthly FX rates and one campaign per sale."""
    output = output or scratch_path(spark, "single_count_report")
    return single_count.publish_single_count_report(spark, location, output, config)


SINGLE_COUNT_REPORT_SQL = f"""
WITH dated AS (
    SELECT *, if({sql.TRANSACTION_TYPE} = 'Sub Subsequent', sale_date, coalesce(send_day, sale_date)) AS credited_on
    FROM ({LAST_SEND_ATTRIBUTION_SQL})
),
sales AS (
    SELECT {sql.month("credited_on")} AS month, {sql.upper("campaign")} AS campaign,
        sum(revenue) AS revenue, count(DISTINCT invoice) AS orders
    FROM dated GROUP BY ALL
)
SELECT coalesce(sales.month, sends.month) AS month, coalesce(sales.campaign, sends.campaign) AS campaign,
    {sql.select_list("coalesce(@, 0)", ("delivered", "unique_opened", "unique_click", "visits", "revenue", "orders"))}
FROM sales FULL JOIN ({ENGAGEMENT_REPORT_SQL}) sends
    ON sales.month = sends.month AND sales.campaign IS NOT DISTINCT FROM sends.campaign
"""


def merge_crm_uploads(
    spark: SparkSession, location: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the uploads batch by batch into a table of each send's newest upload, and return that table."""
    output = output or scratch_path(spark, "uploads")
    for batch in uploads.split_into_batches(
        Inputs(spark, location)["crm_uploads"], batches
    ):
        uploads.merge_uploads(batch, output)
    return uploads.read_stored_uploads(spark, output)


MERGE_CRM_UPLOADS_SQL = KEEP_LATEST_UPLOAD_SQL


def validate_inputs(
    spark: SparkSession, location: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine rows with unparseable numbers, dates or URLs, and return the counts per column."""
    return validation.validate_inputs(
        spark, location, output or scratch_path(spark, "rejects"), strict
    )


_READ_VALUES = [
    *(("crm_uploads", column, sql.parse_decimal(column)) for column in CRM_COUNTERS),
    ("crm_uploads", "send_date", sql.send_month("send_date")),
    ("crm_uploads", "url", sql.link_code("url")),
    *(
        ("legacy_campaigns", column, sql.parse_decimal(column))
        for column in LEGACY_MEASURES
    ),
    *(
        ("invoice_lines", column, sql.parse_decimal(column))
        for column in ("net", "quantity")
    ),
    ("invoice_lines", "org", sql.parse_integer("org")),
    ("invoice_lines", "sale_date", sql.CURRENT_DAY),
    *(
        ("legacy_invoice_lines", column, sql.parse_decimal(column))
        for column in ("net", "quantity")
    ),
    ("legacy_invoice_lines", "sale_date", sql.LEGACY_DAY),
    ("fx_yearly", "rate", sql.parse_decimal("rate")),
    ("fx_yearly", "rate_year", sql.parse_integer("rate_year")),
    ("org_countries", "org", sql.parse_integer("org")),
]

VALIDATE_INPUTS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count({column}) AS null_rows, count({column}) - count({parse_expr}) AS unreadable_rows
    FROM {table}
    """ for table, column, parse_expr in _READ_VALUES)
