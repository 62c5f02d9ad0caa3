"""Summaries of the report for dashboards and monthly analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendledger.config import CURRENT_SOURCE, DEFAULT_CONFIG, ChannelRules
from sendledger.functions.dates import truncate_to_month, calendar_months_between
from sendledger.functions.numbers import (
    minus,
    ratio,
    sum_or_zero,
    times,
    decimal_sum_or_zero,
)
from sendledger.operators.cleaning import normalize_channel
from sendledger.operators.joins import null_safe_join
from sendledger.operators.ordering import partitioned_prefix_scan
from sendledger.sources.schemas import MEASURES
from sendledger.sources.scratch import materialize

REPORT_GRAIN = ("brand", "country", "date", "campaign")

# Maps each rate to its (numerator, denominator) columns.
_FUNNEL_RATES = {
    "open_rate": ("unique_opened", "delivered"),
    "click_rate": ("unique_click", "delivered"),
    "click_to_open_rate": ("unique_click", "unique_opened"),
    "conversion_rate": ("orders", "visits"),
    "unsubscribe_rate": ("unsubscribe", "delivered"),
    "revenue_per_delivered": ("revenue", "delivered"),
    "average_order_value": ("revenue", "orders"),
}
RATE_MEASURES = frozenset(
    name for operands in _FUNNEL_RATES.values() for name in operands
)
CUBE_MEASURES = ("delivered", "unique_click", "orders", "revenue")


def summarize_report(
    report: DataFrame, group_keys: Sequence[str] = REPORT_GRAIN
) -> DataFrame:
    """Count rows and sum measures per group. Local revenue is included only when grouping by country or storefront."""
    is_single_currency = "country" in group_keys or "ecommerce" in group_keys
    sums = [
        F.sum(name).alias(name)
        for name in MEASURES
        if is_single_currency or name != "revenue_local"
    ]
    return report.groupBy(*group_keys).agg(F.count("*").alias("report_rows"), *sums)


def compute_funnel_rates(
    report: DataFrame, group_keys: Sequence[str] = ("date", "ecommerce", "type")
) -> DataFrame:
    """Compute open, click, conversion and unsubscribe rates and average order value, each as a ratio of sums."""
    rates = [
        ratio(sum_or_zero(numerator), sum_or_zero(denominator)).alias(name)
        for name, (numerator, denominator) in _FUNNEL_RATES.items()
    ]
    return report.groupBy(*group_keys).agg(
        decimal_sum_or_zero("delivered").alias("delivered"), *rates
    )


def build_channel_country_cube(report: DataFrame) -> DataFrame:
    """Build a cube over year, country and message type. Grouping flags distinguish subtotals from null values."""
    grouping_flags = {
        "year": "all_years",
        "country": "all_countries",
        "type": "all_types",
    }
    sums = [sum_or_zero(name).alias(name) for name in CUBE_MEASURES]
    # Pre-aggregate by campaign, since the cube expands each input row into eight.
    campaign_totals = (
        report.withColumn("year", F.year("date"))
        .groupBy(*grouping_flags, "campaign")
        .agg(*sums)
    )
    cube = materialize(
        campaign_totals.cube(*grouping_flags).agg(
            *(
                (F.grouping(name) == 1).alias(flag)
                for name, flag in grouping_flags.items()
            ),
            F.count_distinct("campaign").alias("campaigns"),
            *sums,
        )
    )
    grand_total = (
        cube.filter("all_years AND all_countries AND all_types")
        .select("revenue")
        .scalar()
    )
    revenue_share = ratio(F.col("revenue"), grand_total).alias("revenue_share")
    return cube.select(
        *grouping_flags.values(),
        *grouping_flags,
        "campaigns",
        *CUBE_MEASURES,
        revenue_share,
    )


def compute_storefront_monthly_trend(report: DataFrame) -> DataFrame:
    """Compare each storefront's monthly revenue month over month and year over year, filling gaps with zero."""
    month_window = Window.partitionBy("ecommerce").orderBy("month")
    months_to_next = F.coalesce(
        calendar_months_between("month", F.lead("month").over(month_window)), F.lit(1)
    )
    gap_filled_revenue = (
        report.dropna(subset=["ecommerce", "date"])
        .groupBy("ecommerce", truncate_to_month("date").alias("month"))
        .agg(sum_or_zero("revenue").alias("revenue"))
        .withColumn("span", months_to_next)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            "ecommerce",
            F.add_months("month", F.col("offset")).alias("month"),
            F.when(F.col("offset") == 0, F.col("revenue"))
            .otherwise(0.0)
            .alias("revenue"),
        )
    )
    revenue = F.col("revenue")
    previous_month, previous_year = (
        F.lag(revenue, months).over(month_window) for months in (1, 12)
    )
    return gap_filled_revenue.withColumns(
        {
            "previous_month": previous_month,
            "previous_year": previous_year,
            "month_index": ratio(revenue, previous_month),
            "year_index": ratio(revenue, previous_year),
            "year_to_date": F.sum(revenue).over(
                Window.partitionBy("ecommerce", F.year("month")).orderBy("month")
            ),
        }
    )


def get_top_campaigns(report: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top campaigns by local revenue per date and country, with their share of that market's revenue."""
    market_keys = ["date", "country"]
    campaign_totals = materialize(
        report.dropna(subset=[*market_keys, "campaign"])
        .groupBy(*market_keys, "campaign")
        .agg(
            *(
                decimal_sum_or_zero(name).alias(name)
                for name in ("revenue_local", "orders")
            )
        )
    )
    # Spark also applies the row-number limit before the shuffle, so no task has to process an entire market.
    position = F.row_number().over(
        Window.partitionBy(*market_keys).orderBy(F.desc("revenue_local"), "campaign")
    )
    top_campaigns = campaign_totals.withColumn("position", position).filter(
        F.col("position") <= top_n
    )
    market_totals = campaign_totals.groupBy(*market_keys).agg(
        F.sum("revenue_local").alias("market_revenue")
    )
    revenue_share = ratio(F.col("revenue_local"), F.col("market_revenue")).alias(
        "revenue_share"
    )
    return top_campaigns.join(market_totals, market_keys).select(
        *market_keys, "position", "campaign", "revenue_local", "orders", revenue_share
    )


def compute_revenue_concentration(
    report: DataFrame, tier_a_percent: int = 80, tier_b_percent: int = 95
) -> DataFrame:
    """Rank each country's campaigns with positive revenue in descending order, with cumulative shares and ABC tiers."""
    campaign_revenue = (
        report.dropna(subset=["country", "campaign"])
        .groupBy("country", "campaign")
        .agg(decimal_sum_or_zero("revenue_local").alias("revenue_local"))
        .filter(F.col("revenue_local") > 0)
    )
    ranked_campaigns = partitioned_prefix_scan(
        campaign_revenue,
        ["country"],
        [F.desc("revenue_local"), "campaign"],
        totals=["revenue_local"],
    )
    running_total = F.col("running_revenue_local")
    country_total = F.col("total_revenue_local")
    scaled_preceding_total = times(minus(running_total, F.col("revenue_local")), 100)
    tier = F.when(
        scaled_preceding_total < times(country_total, tier_a_percent), "A"
    ).when(scaled_preceding_total < times(country_total, tier_b_percent), "B")
    return ranked_campaigns.select(
        *campaign_revenue.columns,
        "position",
        ratio(running_total, country_total).alias("cumulative_share"),
        tier.otherwise("C").alias("tier"),
    )


def execution_type_comparison(
    crm: DataFrame, rules: ChannelRules = DEFAULT_CONFIG.channels
) -> DataFrame:
    """Compute delivery and click rates from ``crm_monthly`` per month, execution type and message type."""
    keys = ["month", "execution_type", "type"]
    normalized_crm = materialize(
        normalize_channel(crm, CURRENT_SOURCE, rules).select(
            *keys, "campaign", "sent", "delivered", "unique_click"
        )
    )
    totals = normalized_crm.groupBy(*keys).agg(
        F.count_distinct("campaign").alias("campaigns"),
        decimal_sum_or_zero("sent").alias("sent"),
        decimal_sum_or_zero("delivered").alias("delivered"),
        ratio(decimal_sum_or_zero("delivered"), decimal_sum_or_zero("sent")).alias(
            "delivery_rate"
        ),
        ratio(
            decimal_sum_or_zero("unique_click"), decimal_sum_or_zero("delivered")
        ).alias("click_rate"),
    )
    click_rates = normalized_crm.filter(F.col("delivered") > 0).withColumn(
        "median_click_rate", ratio(F.col("unique_click"), F.col("delivered"))
    )
    return null_safe_join(
        totals, _exact_median(click_rates, keys, "median_click_rate"), keys, "left"
    )


def _exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Compute a column's exact median per key. Spark's ``median`` would hold all of a group's values in one task."""
    value_counts = (
        df.dropna(subset=[column])
        .groupBy(*keys, column)
        .agg(F.count("*").alias("rows"))
    )
    cumulative_counts = partitioned_prefix_scan(
        value_counts, keys, [column], totals=["rows"]
    )
    running_count = F.col("running_rows").cast("bigint")
    midpoint = F.col("total_rows") / 2
    middle_values = cumulative_counts.filter(
        (running_count - F.col("rows") <= midpoint) & (running_count >= midpoint)
    )
    return middle_values.groupBy(*keys).agg(F.avg(column).alias(column))
