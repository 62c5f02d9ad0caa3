"""Queries that audit revenue, tracking codes and the migration between systems."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import audits, codes, sales
from sendledger.plans import sql_terms as sql
from sendledger.plans.engagement import (
    CODED_TRAFFIC_SQL,
    CODED_UPLOADS_SQL,
    CRM_MONTHLY_SQL,
    TRACKED_ORDERS_SQL,
    WEB_MONTHLY_SQL,
)
from sendledger.plans.facts import RECURRING_FACTS_SQL
from sendledger.plans.revenue import (
    ATTRIBUTE_SALES_SQL,
    CURRENT_LINES_SQL,
    FX_RATES_SQL,
    LEGACY_LINES_SQL,
    SALES_MONTHLY_SQL,
    SPLICED_LINES_SQL,
    VALUED_SALES_SQL,
)
from sendledger.sources.inputs import Inputs
from sendledger.stages import Stages

_BRIDGE = (
    "invoiced",
    "excluded",
    "segment_extra",
    "unmatched",
    "match_extra",
    "attributed",
)


def revenue_reconciliation(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Reconcile invoiced with attributed revenue, breaking out excluded, unmatched and double-counted amounts."""
    stages = Stages.read(spark, location, config)
    return audits.revenue_reconciliation(
        stages.lines, stages.inputs["customer_segments"], stages.order_map
    )


REVENUE_RECONCILIATION_SQL = f"""
WITH sales AS (SELECT {sql.SALE_COLUMNS}, net, count(tracking_code) AS codes FROM ({ATTRIBUTE_SALES_SQL}) GROUP BY ALL),
entries AS (
    SELECT sale_date, org, net AS invoiced, if(quantity > 0, 0, net) AS excluded,
        if(quantity > 0, -net, 0) AS segment_extra
    FROM ({SPLICED_LINES_SQL})
    UNION ALL BY NAME
    SELECT sale_date, org, net AS segment_extra, if(codes = 0, net, 0) AS unmatched,
        net * greatest(codes - 1, 0) AS match_extra, net * codes AS attributed
    FROM sales
)
SELECT {sql.month("sale_date")} AS month, org,
    {sql.select_list("coalesce(sum(@), 0)", _BRIDGE)}
FROM entries
GROUP BY ALL
"""


def revenue_routing_audit(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count how often each code's monthly revenue appears in the facts to detect lost or double-counted revenue."""
    stages = Stages.read(spark, location, config)
    sales_monthly = stages.sales_monthly(since_cutover=True)
    legacy_campaigns = stages.inputs["legacy_campaigns"]
    return audits.revenue_routing_audit(
        sales_monthly, stages.crm_monthly, legacy_campaigns, config.cutover
    )


REVENUE_ROUTING_AUDIT_SQL = f"""
WITH crm AS MATERIALIZED (FROM ({CRM_MONTHLY_SQL}) WHERE month >= {sql.CUTOVER}),
recurring AS MATERIALIZED ({RECURRING_FACTS_SQL}),
counted AS (
    SELECT month, tracking_code, coalesce(revenue_local, 0) AS revenue_local,
        (SELECT count(*) FROM crm WHERE tracking_code = sales.tracking_code AND month = sales.month)
            AS same_month_credits,
        (SELECT count(*) FROM crm WHERE tracking_code = sales.tracking_code AND month < sales.month)
            AS deferred_credits,
        (SELECT count(*) FROM recurring WHERE tracking_code = sales.tracking_code AND date = sales.month)
            AS recurring_credits
    FROM ({SALES_MONTHLY_SQL}) sales WHERE month >= {sql.CUTOVER}
)
SELECT * EXCLUDE (credits), revenue_local * credits AS reported_local,
    CASE credits WHEN 0 THEN 'lost' WHEN 1 THEN 'once' ELSE 'repeated' END AS status
FROM (SELECT *, same_month_credits + deferred_credits + recurring_credits AS credits FROM counted)
"""


def legacy_exclusion_audit(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize which legacy CRM rows are included in or excluded from the facts, with the exclusion reason."""
    stages = Stages.read(spark, location, config)
    return audits.legacy_exclusion_audit(
        stages.inputs["legacy_campaigns"], stages.crm_labels, config.cutover
    )


LEGACY_EXCLUSION_AUDIT_SQL = f"""
WITH labels AS MATERIALIZED (SELECT {sql.upper("delivery_label")} FROM ({CRM_MONTHLY_SQL})),
judged AS (
    SELECT *, CASE
        WHEN report_month IS NULL THEN 'undated'
        WHEN report_month < {sql.CUTOVER} THEN if(campaign IS NULL, 'unnamed', 'kept')
        ELSE CASE {sql.upper("delivery_label")} IN (FROM labels)
            WHEN false THEN 'kept'
            WHEN true THEN 'label_in_crm'
            ELSE if(delivery_label IS NULL, 'unlabelled', 'crm_has_null_label')
        END
    END AS outcome
    FROM legacy_campaigns
)
SELECT {sql.month("report_month")} AS month, country_code, outcome, count(*) AS legacy_rows,
    coalesce(sum({sql.parse_decimal("delivered")}), 0) AS delivered, coalesce(sum({sql.parse_decimal("revenue")}), 0) AS revenue_local
FROM judged
GROUP BY ALL
"""


def exchange_rate_audit(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare sales at yearly and monthly exchange rates, exposing missing or conflicting rates and join fan-out."""
    stages = Stages.read(spark, location, config)
    return audits.exchange_rate_audit(
        stages.sales, stages.yearly_rates, stages.monthly_rates
    )


EXCHANGE_RATE_AUDIT_SQL = f"""
WITH yearly AS MATERIALIZED ({FX_RATES_SQL}),
sales AS (
    SELECT *, (SELECT count(*) FROM yearly WHERE org = valued.org) AS yearly_rate_rows,
        (SELECT avg(rate) FROM yearly WHERE org = valued.org) AS yearly_rate
    FROM ({VALUED_SALES_SQL}) valued
)
SELECT month, org, sum(net) AS revenue_local, yearly_rate_rows, yearly_rate,
    coalesce(quotes, 0) AS monthly_quotes, rate AS monthly_rate,
    sum(net::DOUBLE / coalesce(nullif(yearly_rate, 0), 1)) AS revenue_at_yearly_rate,
    sum(revenue) AS revenue_at_monthly_rate
FROM sales
GROUP BY ALL
"""


def tracking_code_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Report which systems contain each tracking code and how many visits have no matching send in the same month."""
    stages = Stages.read(spark, location)
    legacy_campaigns = stages.inputs["legacy_campaigns"]
    return codes.tracking_code_coverage(
        stages.uploads, legacy_campaigns, stages.web_monthly, stages.tracked_orders
    )


TRACKING_CODE_COVERAGE_SQL = f"""
WITH crm AS MATERIALIZED (SELECT DISTINCT tracking_code AS code, month FROM ({CRM_MONTHLY_SQL})),
legacy AS (SELECT replace(tracking_code, '|', '_') AS code FROM legacy_campaigns),
web AS MATERIALIZED (SELECT tracking_code AS code, month, visits FROM ({WEB_MONTHLY_SQL})),
orphans AS (FROM web ANTI JOIN crm USING (code, month)),
orders AS (SELECT tracking_code AS code FROM ({TRACKED_ORDERS_SQL}))
SELECT tracking_code,
    EXISTS (FROM crm WHERE code = tracking_code) AS in_crm,
    EXISTS (FROM legacy WHERE code = tracking_code) AS in_legacy,
    EXISTS (FROM web WHERE code = tracking_code) AS in_web,
    coalesce((SELECT sum(visits) FROM web WHERE code = tracking_code), 0)::BIGINT AS visits,
    coalesce((SELECT sum(visits) FROM orphans WHERE code = tracking_code), 0)::BIGINT AS orphan_visits,
    (SELECT count(*) FROM orders WHERE code = tracking_code) AS web_orders
FROM (SELECT code AS tracking_code FROM crm UNION SELECT code FROM legacy UNION SELECT code FROM web)
WHERE tracking_code IS NOT NULL
"""


def suggest_code_matches(spark: SparkSession, location: str) -> DataFrame:
    """Fuzzy-match unmatched web codes to CRM codes, allowing for case, trailing separators and a single typo."""
    stages = Stages.read(spark, location)
    # Suggestions do not use the order counts, so skip building the order map.
    legacy_campaigns = stages.inputs["legacy_campaigns"]
    empty_orders = stages.tracked_orders.limit(0)
    coverage = codes.tracking_code_coverage(
        stages.uploads, legacy_campaigns, stages.web_monthly, empty_orders
    )
    return codes.suggest_code_matches(coverage)


# DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs; characters are then compared directly.
SUGGEST_CODE_MATCHES_SQL = f"""
WITH folded AS MATERIALIZED (
    SELECT tracking_code AS code, visits, in_crm OR in_legacy AS known,
        rtrim({sql.upper("tracking_code")}, ' _') AS text
    FROM ({TRACKING_CODE_COVERAGE_SQL})
),
strays AS (SELECT code AS web_code, visits, text AS typed FROM folded WHERE NOT known AND code <> ''),
near AS MATERIALIZED (
    SELECT web_code, typed, code, text FROM strays JOIN (FROM folded WHERE known)
        ON abs(length(typed) - length(text)) <= 1 AND levenshtein(typed, text) <= 4
),
matches AS (
    SELECT web_code, code, (typed <> text)::INTEGER AS distance FROM near
    WHERE list_bool_or([
        left(typed, same) = left(text, same) AND (
            substr(typed, same + 2) IN (substr(text, same + 1), substr(text, same + 2))
            OR substr(typed, same + 1) = substr(text, same + 2)
        )
        FOR same IN range(length(typed) + 1)
    ])
)
SELECT web_code, visits, first(code ORDER BY distance, code) AS suggested_code, min(distance) AS distance,
    count(code) AS candidates
FROM strays LEFT JOIN matches USING (web_code)
GROUP BY ALL
"""


def code_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Find pairs of tracking codes that share web orders and are therefore credited with the same revenue."""
    return codes.compute_code_overlap(Stages.read(spark, location).tracked_orders)


CODE_OVERLAP_SQL = f"""
WITH claims AS (
    SELECT *, count(*) OVER (PARTITION BY tracking_code) AS orders FROM ({TRACKED_ORDERS_SQL}) WHERE tracking_code <> ''
)
SELECT a.tracking_code AS code_a, b.tracking_code AS code_b, count(*) AS shared_orders,
    a.orders AS orders_a, b.orders AS orders_b, count(*) / (a.orders + b.orders - count(*)) AS jaccard
FROM claims a JOIN claims b ON a.order_id = b.order_id AND a.tracking_code < b.tracking_code
GROUP BY code_a, code_b, orders_a, orders_b
"""


def campaign_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group both CRMs' campaigns into connected components by shared codes to link renamed or migrated versions."""
    stages = Stages.read(spark, location)
    return codes.group_connected_campaigns(
        stages.uploads, stages.inputs["legacy_campaigns"]
    )


CAMPAIGN_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT {sql.upper("campaign")} AS name, nullif({sql.web_code("tracking_code")}, '') AS code, is_current
    FROM (
        SELECT campaign, tracking_code, true AS is_current FROM ({CODED_UPLOADS_SQL})
        UNION ALL SELECT campaign, tracking_code, false FROM legacy_campaigns
    )
    WHERE campaign IS NOT NULL
),
reached AS (
    SELECT name AS campaign, name FROM links
    UNION
    SELECT campaign, other.name FROM reached JOIN links own USING (name) JOIN links other USING (code)
)
SELECT campaign, min(name) AS group_name, count(DISTINCT name) AS group_campaigns, count(DISTINCT code) AS group_codes,
    count(DISTINCT is_current) = 2 AS in_both_systems
FROM reached JOIN links USING (name)
GROUP BY ALL
"""


def uninvoiced_web_orders(spark: SparkSession, location: str) -> DataFrame:
    """Find web analytics orders with no matching invoice line in either sales system."""
    inputs = Inputs(spark, location)
    return audits.uninvoiced_web_orders(
        inputs["web_traffic"], inputs["invoice_lines"], inputs["legacy_invoice_lines"]
    )


UNINVOICED_WEB_ORDERS_SQL = f"""
WITH cited AS (
    SELECT unnest([purchase_order, reference]) AS order_id FROM invoice_lines
    UNION SELECT unnest([purchase_order, reference]) FROM legacy_invoice_lines
)
SELECT order_id, min(visit_date) AS first_seen, max(visit_date) AS last_seen, count(*) AS web_rows,
    count(DISTINCT tracking_code) AS codes,
    first(tracking_code ORDER BY visit_date DESC NULLS LAST, tracking_code) FILTER (tracking_code IS NOT NULL)
        AS last_code
FROM ({CODED_TRAFFIC_SQL}) ANTI JOIN cited USING (order_id)
WHERE order_id <> ''
GROUP BY ALL
"""


def ledger_migration_check(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile the current and legacy sales systems by invoice over the period when they ran in parallel."""
    inputs = Inputs(spark, location)
    current_lines = sales.current_lines(inputs["invoice_lines"])
    legacy_lines = sales.parse_legacy_lines(inputs["legacy_invoice_lines"])
    return audits.ledger_migration_check(current_lines, legacy_lines)


LEDGER_MIGRATION_CHECK_SQL = f"""
WITH lines AS MATERIALIZED (
    SELECT *, true AS is_current FROM ({CURRENT_LINES_SQL})
    UNION ALL BY NAME SELECT *, false AS is_current FROM ({LEGACY_LINES_SQL})
)
SELECT org, invoice, count(*) FILTER (is_current) AS current_lines, count(*) FILTER (NOT is_current) AS legacy_lines,
    coalesce(sum(net) FILTER (is_current), 0) AS current_net,
    coalesce(sum(net) FILTER (NOT is_current), 0) AS legacy_net,
    CASE
        WHEN legacy_lines = 0 THEN 'current_only'
        WHEN current_lines = 0 THEN 'legacy_only'
        ELSE if(current_net = legacy_net, 'equal', 'different')
    END AS status
FROM lines
WHERE invoice IS NOT NULL
    AND sale_date >= (SELECT min(sale_date) FROM lines WHERE is_current)
    AND sale_date <= (SELECT max(sale_date) FROM lines WHERE NOT is_current)
GROUP BY org, invoice
"""


def crm_migration_check(spark: SparkSession, location: str) -> DataFrame:
    """Compare both CRMs by campaign and month to find near-duplicates that the conflict check misses."""
    stages = Stages.read(spark, location)
    return audits.crm_migration_check(
        stages.crm_monthly, stages.inputs["legacy_campaigns"]
    )


CRM_MIGRATION_CHECK_SQL = f"""
WITH sides AS (
    SELECT is_current, month, {sql.upper("campaign")} AS campaign, coalesce(sum(delivered), 0) AS delivered,
        list_distinct(list({sql.upper("delivery_label")})) AS labels
    FROM (
        SELECT true AS is_current, month, campaign, delivery_label, delivered FROM ({CRM_MONTHLY_SQL})
        UNION ALL
        SELECT false, {sql.month("report_month")}, campaign, delivery_label, {sql.parse_decimal("delivered")}
        FROM legacy_campaigns
    )
    GROUP BY ALL
)
SELECT month, campaign, crm.delivered AS current_delivered, legacy.delivered AS legacy_delivered,
    len(list_intersect(crm.labels, legacy.labels)) AS shared_labels,
    CASE
        WHEN crm.delivered = legacy.delivered THEN 'equal'
        WHEN abs(crm.delivered - legacy.delivered) * 100 <= greatest(abs(crm.delivered), abs(legacy.delivered))
            THEN 'near'
        ELSE 'different'
    END AS status
FROM (FROM sides WHERE is_current) crm JOIN (FROM sides WHERE NOT is_current) legacy USING (month, campaign)
"""
