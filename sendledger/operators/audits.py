"""Audits for dropped or double-counted revenue and for mismatches between the legacy and current systems."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import (
    AMOUNT_TYPE,
    minus,
    coalesce_zero,
    read_number,
    sum_or_zero,
    times,
    decimal_sum_or_zero,
)
from sendledger.functions.tracking import normalize_separators
from sendledger.operators.cleaning import normalize_tracking_codes
from sendledger.operators.currency import convert_revenue_monthly, to_base_currency
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.operators.order_matching import explode_order_ids, with_web_orders
from sendledger.operators.sales import is_sold, with_segment_multiplicity


def revenue_reconciliation(
    lines: DataFrame, segments: DataFrame, order_map: DataFrame
) -> DataFrame:
    """Reconcile invoiced to attributed amounts per month and organization, in local currency.

    ``attributed = invoiced - excluded + segment_extra - unmatched + match_extra``: non-sale lines
    are excluded, segments with multiple descriptions duplicate their lines, and a sale is counted
    once per matching order map row that has a tracking code (possibly zero times).
    """
    tracked_orders = order_map.filter(F.col("tracking_code").isNotNull())
    # A line's contribution depends only on two low-cardinality counts, so pre-aggregate by those counts.
    net_by_multiplicity = (
        with_web_orders(with_segment_multiplicity(lines, segments), tracked_orders)
        .groupBy(
            truncate_to_month("sale_date").alias("month"),
            "org",
            F.when(is_sold(), F.col("copies")).otherwise(0).alias("copies"),
            (F.col("main_codes") + F.col("side_codes")).alias("matches"),
        )
        .agg(F.sum("net").alias("net"))
    )
    copies = F.col("copies")
    matches = F.col("matches")
    multipliers = {
        "invoiced": F.lit(1),
        "excluded": F.when(copies == 0, 1),
        "segment_extra": F.when(copies > 1, copies - 1),
        "unmatched": F.when(matches == 0, copies),
        "match_extra": F.when(matches > 1, copies * (matches - 1)),
        "attributed": copies * matches,
    }
    return net_by_multiplicity.groupBy("month", "org").agg(
        *(
            decimal_sum_or_zero(times(F.col("net"), multiplier)).alias(name)
            for name, multiplier in multipliers.items()
        )
    )


def revenue_routing_audit(
    sales: DataFrame, crm: DataFrame, legacy: DataFrame, cutover: date
) -> DataFrame:
    """Count the fact rows that each ``sales_monthly`` row feeds from the cutover onward, without building the facts."""
    code = F.col("tracking_code")
    month = F.col("month")
    # Aggregate to one row per code and month (null month for legacy rows) so window functions can compute the counts.
    timeline = (
        union_by_name(
            sales.filter(month >= cutover).select(
                code, month, coalesce_zero("revenue_local").alias("revenue_local")
            ),
            crm.filter(code.isNotNull()).select(
                code, month, F.lit(1).alias("crm_rows")
            ),
            legacy.filter(code.isNotNull()).select(
                normalize_separators(code).alias("tracking_code"),
                F.lit(1).alias("legacy_rows"),
            ),
        )
        .groupBy(code, month)
        .agg(
            F.sum("revenue_local").cast(AMOUNT_TYPE).alias("revenue_local"),
            *(F.count(name).alias(name) for name in ("crm_rows", "legacy_rows")),
        )
    )
    code_window = Window.partitionBy(code)
    prior_months_window = code_window.orderBy(month).rowsBetween(
        Window.unboundedPreceding, -1
    )
    is_missing_from_crm = F.sum("crm_rows").over(code_window) == 0
    credits_by_route = {
        "same_month_credits": F.col("crm_rows"),
        "deferred_credits": coalesce_zero(
            F.sum(F.when(month >= cutover, F.col("crm_rows"))).over(prior_months_window)
        ),
        "recurring_credits": F.when(
            is_missing_from_crm, F.sum("legacy_rows").over(code_window)
        ).otherwise(0),
    }
    total_credits = sum(map(F.col, credits_by_route))
    return (
        timeline.withColumns(credits_by_route)
        .filter(F.col("revenue_local").isNotNull())
        .select(
            month,
            code,
            "revenue_local",
            *credits_by_route,
            times(F.col("revenue_local"), total_credits).alias("reported_local"),
            F.when(total_credits == 0, "lost")
            .when(total_credits == 1, "once")
            .otherwise("repeated")
            .alias("status"),
        )
    )


def legacy_exclusion_audit(
    legacy: DataFrame, crm: DataFrame, cutover: date
) -> DataFrame:
    """Aggregate legacy rows per month, country code and ``outcome`` (``kept`` in the facts, or the exclusion reason).

    ``label_in_crm`` is the intended exclusion. ``undated``, ``unnamed``, ``unlabelled`` and
    ``crm_has_null_label`` are caused solely by nulls; the last drops otherwise valid rows from the cutover onward.
    """
    month = F.col("report_month")
    label = F.col("label")
    crm_labels = crm.select(
        F.upper("delivery_label").alias("label"), F.lit(True).alias("in_crm")
    ).distinct()
    crm_has_null = crm.agg(F.bool_or(F.col("delivery_label").isNull())).scalar()
    outcome = (
        F.when(month.isNull(), "undated")
        .when((month < cutover) & F.col("campaign").isNull(), "unnamed")
        .when((month < cutover) | crm_has_null.isNull(), "kept")
        .when(label.isNull(), "unlabelled")
        .when(F.col("in_crm"), "label_in_crm")
        .when(crm_has_null, "crm_has_null_label")
        .otherwise("kept")
    )
    return (
        null_safe_join(
            legacy.withColumn("label", F.upper("delivery_label")),
            crm_labels,
            ["label"],
            "left",
        )
        .withColumn("outcome", outcome)
        .groupBy(truncate_to_month(month).alias("month"), "country_code", "outcome")
        .agg(
            F.count("*").alias("legacy_rows"),
            decimal_sum_or_zero(read_number(F.col("delivered"))).alias("delivered"),
            decimal_sum_or_zero(read_number(F.col("revenue"))).alias("revenue_local"),
        )
    )


def exchange_rate_audit(
    sales: DataFrame, yearly_rates: DataFrame, monthly_rates: DataFrame
) -> DataFrame:
    """Compare each organization's monthly sales at yearly and monthly exchange rates, with rate quality metrics.

    The report counts a sale ``yearly_rate_rows`` times, and at least once. ``monthly_quotes`` is 0
    if the monthly rate is missing and greater than 1 if there are conflicting rates.
    """
    yearly_rate_stats = yearly_rates.groupBy("org").agg(
        F.count("*").alias("yearly_rate_rows"),
        F.avg(F.col("rate").cast("double")).alias("yearly_rate"),
    )
    revenue_at_yearly_rate = to_base_currency(
        F.col("revenue_local"), F.col("yearly_rate")
    )
    return (
        convert_revenue_monthly(sales, monthly_rates)
        .join(monthly_rates.drop("rate"), ["month", "org"], "left")
        .join(yearly_rate_stats, "org", "left")
        .select(
            "month",
            "org",
            "revenue_local",
            coalesce_zero("yearly_rate_rows").alias("yearly_rate_rows"),
            "yearly_rate",
            coalesce_zero("quotes").alias("monthly_quotes"),
            F.col("rate").alias("monthly_rate"),
            revenue_at_yearly_rate.alias("revenue_at_yearly_rate"),
            F.col("revenue").alias("revenue_at_monthly_rate"),
        )
    )


def uninvoiced_web_orders(web_traffic: DataFrame, *ledgers: DataFrame) -> DataFrame:
    """Return web orders not referenced by any ledger line, with their first and last seen dates and latest code."""
    invoiced_orders = explode_order_ids(
        union_by_name(
            *(lines.select("purchase_order", "reference") for lines in ledgers)
        )
    )
    web_orders = normalize_tracking_codes(web_traffic.filter(F.col("order_id") != ""))
    order_code_stats = (
        null_safe_join(
            web_orders,
            invoiced_orders.select("order_id").distinct(),
            ["order_id"],
            "left_anti",
        )
        .groupBy("order_id", "tracking_code")
        .agg(
            F.min("visit_date").alias("first_seen"),
            F.max("visit_date").alias("last_seen"),
            F.count("*").alias("web_rows"),
        )
    )
    code = F.col("tracking_code")
    recency_sort_key = F.struct(F.isnull("last_seen"), -F.unix_date("last_seen"), code)
    return order_code_stats.groupBy("order_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("web_rows").alias("web_rows"),
        F.count(code).alias("codes"),
        F.min_by(code, F.when(code.isNotNull(), recency_sort_key)).alias("last_code"),
    )


def ledger_migration_check(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Compare current and legacy sales lines per invoice over the period when both systems ran in parallel."""
    overlap_start = current.agg(F.min("sale_date")).scalar()
    overlap_end = legacy.agg(F.max("sale_date")).scalar()
    sources = _source_conditions()
    status = (
        F.when(F.col("legacy_lines") == 0, "current_only")
        .when(F.col("current_lines") == 0, "legacy_only")
        .when(F.col("current_net") == F.col("legacy_net"), "equal")
        .otherwise("different")
    )
    return (
        _union_with_source_flag(current, legacy)
        .filter(
            F.col("invoice").isNotNull()
            & F.col("sale_date").between(overlap_start, overlap_end)
        )
        .groupBy("org", "invoice")
        .agg(
            *(
                F.count_if(condition).alias(f"{source}_lines")
                for source, condition in sources.items()
            ),
            *(
                decimal_sum_or_zero(F.when(condition, F.col("net"))).alias(
                    f"{source}_net"
                )
                for source, condition in sources.items()
            ),
        )
        .withColumn("status", status)
    )


def crm_migration_check(
    crm: DataFrame, legacy: DataFrame, tolerance_percent: int = 1
) -> DataFrame:
    """Compare delivered counts and labels for the campaign months present in both CRMs."""
    sources = _source_conditions()
    parsed_legacy = legacy.withColumns(
        {
            "month": truncate_to_month("report_month"),
            "delivered": read_number(F.col("delivered")),
        }
    )
    columns = ("month", "campaign", "delivery_label", "delivered")
    label_totals = (
        _union_with_source_flag(crm.select(*columns), parsed_legacy.select(*columns))
        .dropna(subset=["month", "campaign"])
        .groupBy(
            "month",
            F.upper("campaign").alias("campaign"),
            F.upper("delivery_label").alias("label"),
        )
        .agg(
            *(
                F.bool_or(condition).alias(f"in_{source}")
                for source, condition in sources.items()
            ),
            *(
                sum_or_zero(F.when(condition, F.col("delivered"))).alias(source)
                for source, condition in sources.items()
            ),
        )
    )
    current_count = F.col("current_delivered")
    legacy_count = F.col("legacy_delivered")
    within_tolerance = times(F.abs(minus(current_count, legacy_count)), 100) <= times(
        F.greatest(F.abs(current_count), F.abs(legacy_count)), tolerance_percent
    )
    return (
        label_totals.groupBy("month", "campaign")
        .agg(
            *(
                decimal_sum_or_zero(source).alias(f"{source}_delivered")
                for source in sources
            ),
            F.count_if(
                F.col("in_current") & F.col("in_legacy") & F.col("label").isNotNull()
            ).alias("shared_labels"),
            (F.bool_or("in_current") & F.bool_or("in_legacy")).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
        .withColumn(
            "status",
            F.when(current_count == legacy_count, "equal")
            .when(within_tolerance, "near")
            .otherwise("different"),
        )
    )


def _union_with_source_flag(current: DataFrame, legacy: DataFrame) -> DataFrame:
    return union_by_name(
        current.withColumn("is_current", F.lit(True)),
        legacy.withColumn("is_current", F.lit(False)),
    )


def _source_conditions() -> dict[str, Column]:
    return {"current": F.col("is_current"), "legacy": ~F.col("is_current")}
