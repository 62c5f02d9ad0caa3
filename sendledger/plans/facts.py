"""Queries that build the report's fact tables and resolve conflicts between their sources."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import conflicts, facts
from sendledger.plans import sql_terms as sql
from sendledger.plans.engagement import CRM_MONTHLY_SQL, WEB_MONTHLY_SQL
from sendledger.plans.revenue import (
    FX_RATES_SQL,
    SALES_MONTHLY_BY_TYPE_SQL,
    SALES_MONTHLY_SQL,
)
from sendledger.sources.schemas import BUSINESS_MEASURES, FUNNEL_MEASURES
from sendledger.sources.scratch import materialize
from sendledger.stages import Stages

_CURRENT_DIMENSIONS = f"""{sql.upper("crm.campaign")} AS campaign, brand,
    {sql.upper("crm.delivery_label")} AS delivery_label, crm.tracking_code,
    {sql.current_country("crm.campaign", "crm.delivery_label")} AS country, {sql.current_type("channel")} AS type"""

_LEGACY_NAMES = f"""{sql.upper("legacy.campaign")} AS campaign, brand,
    {sql.upper("legacy.delivery_label")} AS delivery_label"""

_LEGACY_MARKET = f"""{sql.legacy_country("legacy.campaign", "legacy.country")} AS country,
    {sql.legacy_type("channel")} AS type"""

_SALES_MEASURES = (
    "sales.revenue, sales.revenue_local, sales.orders::DECIMAL(38, 9) AS orders"
)

_TRAFFIC = ("unsubscribe", "visits")


def same_month_facts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each current CRM row to sales and web traffic on tracking code and send month."""
    stages = Stages.read(spark, location, config)
    sales = stages.coded_sales_monthly(since_cutover=True)
    return facts.build_same_month_facts(
        stages.crm_monthly, sales, stages.web_monthly, config
    )


SAME_MONTH_FACTS_SQL = f"""
SELECT 'BQ' AS source, crm.month AS date, {_CURRENT_DIMENSIONS},
    {sql.select_list("round(@)::DECIMAL(38, 9)", FUNNEL_MEASURES)}, {_SALES_MEASURES},
    {sql.select_list("@::DECIMAL(38, 9)", _TRAFFIC)}
FROM ({CRM_MONTHLY_SQL}) crm
LEFT JOIN ({SALES_MONTHLY_SQL}) sales USING (tracking_code, month)
LEFT JOIN ({WEB_MONTHLY_SQL}) web USING (tracking_code, month)
WHERE crm.month >= {sql.CUTOVER}
"""


def legacy_facts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return pre-cutover legacy CRM facts, plus later ones whose delivery label is absent from the current CRM."""
    stages = Stages.read(spark, location, config)
    return facts.build_legacy_facts(
        stages.inputs["legacy_campaigns"],
        stages.crm_labels,
        stages.yearly_rates,
        config,
    )


LEGACY_FACTS_SQL = f"""
SELECT 'OLD' AS source, report_month AS date, {_LEGACY_NAMES}, tracking_code, {_LEGACY_MARKET},
    {sql.select_list(f"sum({sql.parse_decimal('@')})", FUNNEL_MEASURES)},
    {sql.convert_currency(sql.parse_decimal("legacy.revenue"))} AS revenue, sum({sql.parse_decimal("legacy.revenue")}) AS revenue_local,
    {sql.select_list(f"sum({sql.parse_decimal('@')})", ("orders", *_TRAFFIC))}
FROM legacy_campaigns legacy LEFT JOIN ({FX_RATES_SQL}) USING (country_code)
WHERE CASE
    WHEN report_month < {sql.CUTOVER} THEN legacy.campaign IS NOT NULL
    WHEN report_month >= {sql.CUTOVER}
    THEN {sql.upper("legacy.delivery_label")} NOT IN (SELECT {sql.upper("delivery_label")} FROM ({CRM_MONTHLY_SQL}))
END
GROUP BY ALL
"""


def recurring_facts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute post-cutover sales to campaigns that exist only in the legacy CRM."""
    stages = Stages.read(spark, location, config)
    sales = stages.coded_sales_monthly(since_cutover=True)
    # Only the CRM tracking codes are needed, and the raw uploads contain the same codes as the monthly table.
    return facts.build_recurring_facts(
        sales, stages.uploads, stages.inputs["legacy_campaigns"], config
    )


RECURRING_FACTS_SQL = f"""
SELECT 'OLD' AS source, month AS date, {_LEGACY_NAMES}, sales.tracking_code, {_LEGACY_MARKET},
    {sql.select_list("NULL::DECIMAL(38, 9)", FUNNEL_MEASURES)}, {_SALES_MEASURES}, {sql.select_list("NULL::DECIMAL(38, 9)", _TRAFFIC)}
FROM ({SALES_MONTHLY_SQL}) sales
ANTI JOIN ({CRM_MONTHLY_SQL}) crm USING (tracking_code)
JOIN legacy_campaigns legacy ON replace(legacy.tracking_code, '|', '_') = sales.tracking_code
WHERE month >= {sql.CUTOVER}
"""


def deferred_facts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return sales made after the send month, dating renewals by sale month and all others by send month."""
    stages = Stages.read(spark, location, config)
    sales = stages.coded_sales_monthly(by_type=True, since_cutover=True)
    return facts.build_deferred_facts(stages.crm_monthly, sales, config)


DEFERRED_FACTS_SQL = f"""
SELECT 'BQ' AS source, if(transaction_type = 'Sub Subsequent', sales.month, crm.month) AS date, {_CURRENT_DIMENSIONS},
    {sql.select_list(sql.ZERO, FUNNEL_MEASURES)}, {_SALES_MEASURES}, {sql.select_list(sql.ZERO, _TRAFFIC)}
FROM ({CRM_MONTHLY_SQL}) crm JOIN ({SALES_MONTHLY_BY_TYPE_SQL}) sales USING (tracking_code)
WHERE {sql.CUTOVER} <= crm.month AND crm.month < sales.month
"""


def campaign_facts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union the same-month, legacy, recurring and deferred facts, before conflict resolution."""
    return Stages.read(spark, location, config).facts()


CAMPAIGN_FACTS_SQL = " UNION ALL ".join(
    (SAME_MONTH_FACTS_SQL, LEGACY_FACTS_SQL, RECURRING_FACTS_SQL, DEFERRED_FACTS_SQL)
)


def find_source_conflicts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the (month, campaign) pairs that both CRMs report with the same delivered count."""
    return conflicts.find_source_conflicts(
        Stages.read(spark, location, config).facts(["delivered"])
    )


_CONFLICTS = """
SELECT DISTINCT date, campaign FROM (
    SELECT date, campaign, delivered FROM facts WHERE source = 'BQ'
    INTERSECT SELECT date, campaign, delivered FROM facts WHERE source = 'OLD'
)
"""

FIND_SOURCE_CONFLICTS_SQL = (
    f"WITH facts AS MATERIALIZED ({CAMPAIGN_FACTS_SQL}) {_CONFLICTS}"
)


def resolve_source_conflicts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve CRM conflicts by keeping only the legacy funnel measures and both sources' business measures."""
    facts_df = Stages.read(spark, location, config).stored_facts()
    return conflicts.resolve_source_conflicts(
        facts_df, materialize(conflicts.find_source_conflicts(facts_df))
    )


RESOLVE_SOURCE_CONFLICTS_SQL = f"""
WITH facts AS MATERIALIZED ({CAMPAIGN_FACTS_SQL}),
conflicts AS MATERIALIZED ({_CONFLICTS}),
flagged AS (SELECT * FROM facts SEMI JOIN conflicts USING (date, campaign))
SELECT * REPLACE ({sql.select_list(sql.ZERO, FUNNEL_MEASURES)}) FROM flagged
UNION ALL
SELECT * REPLACE ({sql.select_list("0", BUSINESS_MEASURES)}) FROM flagged WHERE source = 'OLD'
UNION ALL
SELECT * FROM facts ANTI JOIN conflicts USING (date, campaign)
WHERE (campaign IS NOT NULL OR NOT EXISTS (FROM conflicts)) AND NOT EXISTS (FROM conflicts WHERE campaign IS NULL)
"""


def prefer_source(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep one source per month and campaign to avoid double counting, giving the legacy CRM priority."""
    return conflicts.filter_by_source_priority(
        Stages.read(spark, location, config).stored_facts()
    )


PREFER_SOURCE_SQL = f"""
SELECT * FROM ({CAMPAIGN_FACTS_SQL})
QUALIFY source = 'OLD' OR NOT bool_or(source = 'OLD') OVER (PARTITION BY date, campaign)
"""
