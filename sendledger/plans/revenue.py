"""Queries that transform invoice lines into revenue in the base currency."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.functions.dates import truncate_to_month
from sendledger.operators import currency, revenue, sales, subscriptions
from sendledger.plans import sql_terms as sql
from sendledger.plans.engagement import ORDER_TRACKING_MAP_SQL, TRACKED_ORDERS_SQL
from sendledger.sources.scratch import materialize
from sendledger.stages import Stages

_AMOUNTS = sql.select_list(sql.parse_decimal("@"), ("net", "quantity"))

CURRENT_LINES_SQL = (
    f"SELECT * REPLACE ({sql.CURRENT_DAY} AS sale_date, {_AMOUNTS}) FROM invoice_lines"
)

LEGACY_LINES_SQL = f"SELECT * REPLACE ({sql.LEGACY_DAY} AS sale_date, {_AMOUNTS}) FROM legacy_invoice_lines"

SPLICED_LINES_SQL = f"""
SELECT * FROM ({CURRENT_LINES_SQL}) WHERE sale_date >= {sql.CUTOVER}
UNION ALL BY NAME
SELECT * FROM ({LEGACY_LINES_SQL}) WHERE sale_date < {sql.CUTOVER}
"""

MONTHLY_RATES_SQL = f"""
SELECT org, month, avg(rate) AS rate, count(*) AS quotes
FROM (SELECT DISTINCT org, {sql.month("rate_month")} AS month, {sql.parse_decimal("rate")} AS rate FROM fx_monthly)
WHERE rate > 0
GROUP BY ALL
"""


def fx_rates(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rate year's FX rates and the countries of the organizations present in current sales."""
    return Stages.read(spark, location, config).yearly_rates


FX_RATES_SQL = f"""
SELECT DISTINCT fx.org, country_code, {sql.parse_decimal("rate")} AS rate, 2025 AS rate_year
FROM fx_yearly fx LEFT JOIN org_countries places ON {sql.parse_integer("fx.org")} = {sql.parse_integer("places.org")}
WHERE {sql.parse_integer("fx.rate_year")} = 2025 AND {sql.parse_decimal("fx.rate")} <> 1
    AND fx.org IN (SELECT org FROM invoice_lines)
"""


def unify_sales(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Union legacy and current invoice lines at the cutover date and aggregate them by invoice and day."""
    return Stages.read(spark, location, config).sales


UNIFY_SALES_SQL = f"""
SELECT {sql.SALE_COLUMNS}, sum(net) AS net
FROM ({SPLICED_LINES_SQL}) LEFT JOIN (SELECT DISTINCT * FROM customer_segments) USING (segment_id)
WHERE quantity > 0
GROUP BY ALL
"""

VALUED_SALES_SQL = f"""
SELECT sales.*, rate, quotes, net::DOUBLE / coalesce(rate, 1) AS revenue
FROM (SELECT *, {sql.month("sale_date")} AS month FROM ({UNIFY_SALES_SQL})) sales
LEFT JOIN ({MONTHLY_RATES_SQL}) USING (org, month)
"""


def attribute_sales(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join each sale to every tracking code whose web order ID matches its purchase order or reference."""
    return Stages.read(spark, location, config).attributed_sales.select(
        *sales.SALE_KEY, "order_id", "tracking_code", "net"
    )


ATTRIBUTE_SALES_SQL = f"""
WITH sales AS MATERIALIZED (SELECT *, row_number() OVER () AS sale FROM ({UNIFY_SALES_SQL})),
pairs AS ({ORDER_TRACKING_MAP_SQL}),
matches AS (
    SELECT sale, pairs.* FROM sales JOIN pairs ON order_id = purchase_order
    UNION SELECT sale, pairs.* FROM sales JOIN pairs ON order_id = reference
)
SELECT {sql.SALE_COLUMNS}, order_id, tracking_code, net FROM sales LEFT JOIN matches USING (sale)
"""


def classify_transactions(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Classify each sale as a first subscription purchase, a repeat purchase or a standalone order."""
    return sales.classify_transactions(Stages.read(spark, location, config).sales)


CLASSIFY_TRANSACTIONS_SQL = (
    f"SELECT *, {sql.TRANSACTION_TYPE} AS transaction_type FROM ({UNIFY_SALES_SQL})"
)


def convert_revenue(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum sales by month and transaction type, converting at each group's mean yearly FX rate as the report does."""
    stages = Stages.read(spark, location, config)
    keys = [truncate_to_month("sale_date").alias("month"), "transaction_type"]
    return currency.convert_revenue(
        sales.classify_transactions(stages.sales),
        stages.yearly_rates,
        "org",
        keys,
        "net",
    )


CONVERT_REVENUE_SQL = f"""
SELECT {sql.month("sale_date")} AS month, transaction_type,
    sum(net) AS revenue_local, avg(rate) AS mean_rate, {sql.convert_currency("net")} AS revenue
FROM ({CLASSIFY_TRANSACTIONS_SQL}) LEFT JOIN ({FX_RATES_SQL}) USING (org)
GROUP BY ALL
"""


def convert_revenue_monthly(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sum sales by month and organization, converting at that month's FX rate."""
    stages = Stages.read(spark, location, config)
    return currency.convert_revenue_monthly(stages.sales, stages.monthly_rates)


CONVERT_REVENUE_MONTHLY_SQL = f"""
SELECT month, org, count(*) AS sale_count, sum(net) AS revenue_local, max(rate) AS rate, sum(revenue) AS revenue
FROM ({VALUED_SALES_SQL})
GROUP BY ALL
"""


def sales_monthly(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Converted revenue and distinct invoices per month and code. Unmatched sales fall under the null code."""
    return Stages.read(spark, location, config).sales_monthly()


SALES_MONTHLY_SQL = f"""
SELECT {sql.month("sale_date")} AS month, tracking_code,
    {sql.convert_currency("net")} AS revenue, sum(net) AS revenue_local, count(DISTINCT invoice) AS orders
FROM ({ATTRIBUTE_SALES_SQL}) LEFT JOIN ({FX_RATES_SQL}) USING (org)
GROUP BY ALL
"""


def sales_monthly_by_type(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate converted revenue and distinct invoices by month, tracking code and transaction type."""
    return Stages.read(spark, location, config).sales_monthly(by_type=True)


SALES_MONTHLY_BY_TYPE_SQL = f"""
SELECT {sql.month("sale_date")} AS month, tracking_code, {sql.TRANSACTION_TYPE} AS transaction_type,
    {sql.convert_currency("net")} AS revenue, sum(net) AS revenue_local, count(DISTINCT invoice) AS orders
FROM ({ATTRIBUTE_SALES_SQL}) LEFT JOIN ({FX_RATES_SQL}) USING (org)
GROUP BY ALL
"""


def first_and_repeat_revenue(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return lifetime revenue per tracking code, split into first purchases, renewals and standalone orders."""
    return revenue.first_and_repeat_revenue(
        Stages.read(spark, location, config).coded_sales_monthly(by_type=True)
    )


FIRST_AND_REPEAT_REVENUE_SQL = f"""
SELECT tracking_code, min(month) AS first_month, max(month) AS last_month,
    coalesce(sum(revenue) FILTER (transaction_type = 'Sub first'), 0) AS first_revenue,
    coalesce(sum(revenue) FILTER (transaction_type = 'Sub Subsequent'), 0) AS repeat_revenue,
    coalesce(sum(revenue) FILTER (transaction_type = 'Stand alone'), 0) AS standalone_revenue,
    coalesce(sum(orders) FILTER (transaction_type = 'Sub first'), 0)::BIGINT AS first_orders,
    coalesce(sum(orders) FILTER (transaction_type = 'Sub Subsequent'), 0)::BIGINT AS repeat_orders,
    coalesce(sum(orders) FILTER (transaction_type = 'Stand alone'), 0)::BIGINT AS standalone_orders,
    {sql.safe_divide("repeat_revenue", "first_revenue + repeat_revenue + standalone_revenue")} AS repeat_share
FROM ({SALES_MONTHLY_BY_TYPE_SQL})
WHERE tracking_code IS NOT NULL
GROUP BY tracking_code
"""


def segment_revenue(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return revenue per customer segment and month, with the amount attributable to tracked web orders."""
    stages = Stages.read(spark, location, config)
    segments = stages.inputs["customer_segments"]
    return revenue.segment_revenue(
        stages.current_lines, segments, stages.tracked_orders, stages.monthly_rates
    )


SEGMENT_REVENUE_SQL = f"""
WITH tracked AS (SELECT order_id FROM ({TRACKED_ORDERS_SQL})),
lines AS (
    SELECT *, net::DOUBLE / coalesce(rate, 1) AS worth,
        purchase_order IN (FROM tracked) OR reference IN (FROM tracked) AS is_tracked
    FROM (SELECT *, {sql.month("sale_date")} AS month FROM ({CURRENT_LINES_SQL}))
    LEFT JOIN ({MONTHLY_RATES_SQL}) USING (org, month)
    WHERE sale_date >= {sql.CUTOVER} AND quantity > 0
)
SELECT month, segment_id,
    (SELECT min(description) FROM customer_segments WHERE segment_id = lines.segment_id) AS description,
    count(*) AS line_count, count(DISTINCT invoice) AS orders,
    coalesce(sum(worth), 0) AS revenue, coalesce(sum(worth) FILTER (is_tracked), 0) AS tracked_revenue
FROM lines
GROUP BY month, segment_id
"""


def revenue_net_of_returns(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute sales per tracking code and organization, net of the returns that the report filters out."""
    stages = Stages.read(spark, location, config)
    return revenue.revenue_net_of_returns(
        stages.lines, materialize(stages.tracked_orders)
    )


REVENUE_NET_OF_RETURNS_SQL = f"""
WITH lines AS MATERIALIZED (SELECT *, row_number() OVER () AS line FROM ({SPLICED_LINES_SQL}) WHERE quantity <> 0),
codes AS (
    SELECT DISTINCT line, tracking_code
    FROM (SELECT line, unnest([purchase_order, reference]) AS order_id FROM lines)
    JOIN ({TRACKED_ORDERS_SQL}) USING (order_id)
)
SELECT tracking_code, org,
    coalesce(sum(net) FILTER (quantity > 0), 0) AS gross_local,
    coalesce(sum(abs(net)) FILTER (quantity < 0), 0) AS returned_local,
    gross_local - returned_local AS net_local,
    count(DISTINCT invoice) FILTER (quantity < 0) AS credit_notes,
    {sql.safe_divide("returned_local", "gross_local")} AS return_rate
FROM lines LEFT JOIN codes USING (line)
GROUP BY tracking_code, org
"""


def subscription_cohorts(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly retention and revenue for subscription cohorts, grouped by start month."""
    return subscriptions.subscription_cohorts(
        Stages.read(spark, location, config).valued_sales
    )


SUBSCRIPTION_COHORTS_SQL = f"""
WITH sales AS ({VALUED_SALES_SQL}),
subscriptions AS (
    SELECT purchase_order AS id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS cohort_size
    FROM sales WHERE purchase_order = reference AND purchase_order <> '' GROUP BY purchase_order
),
ages AS (
    SELECT cohort_month, date_diff('month', cohort_month, month)::INTEGER AS months_since, cohort_size,
        count(DISTINCT id) AS active, coalesce(sum(revenue), 0) AS revenue
    FROM subscriptions JOIN sales ON reference = id AND month >= cohort_month
    GROUP BY ALL
)
SELECT cohort_month, months_since, cohort_size, active, active / cohort_size AS retention, revenue,
    sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since) AS cumulative_revenue
FROM ages
"""


def renewal_chain_roots(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve each purchase order to its root order, recovering tracking codes that a single-hop join misses."""
    stages = Stages.read(spark, location, config)
    return subscriptions.renewal_chain_roots(
        stages.lines.filter(sales.is_sold()), stages.order_map
    )


RENEWAL_CHAIN_ROOTS_SQL = f"""
WITH RECURSIVE parents AS MATERIALIZED (
    SELECT purchase_order AS id, min(reference) FILTER (length(reference) > 1 AND reference <> purchase_order) AS parent
    FROM ({UNIFY_SALES_SQL}) WHERE length(purchase_order) > 1 GROUP BY ALL
),
walks AS (
    SELECT id AS start, id AS here, [id] AS path FROM parents
    UNION ALL
    SELECT start, parent, list_append(path, parent) FROM walks JOIN parents ON id = here
    WHERE NOT list_contains(path, parent)
),
roots AS (
    SELECT start AS id, here AS root_order, (len(path) - 1)::INTEGER AS depth FROM walks
    WHERE here NOT IN (SELECT id FROM parents WHERE parent IS NOT NULL)
)
SELECT id AS purchase_order, root_order, depth, root_order IS NULL AS endless,
    (SELECT min(tracking_code) FROM ({ORDER_TRACKING_MAP_SQL}) WHERE order_id = root_order) AS tracking_code
FROM parents LEFT JOIN roots USING (id)
"""
