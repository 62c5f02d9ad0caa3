"""Build facts from sends and sales through four attribution routes: same-month, legacy, recurring and deferred.

The routes are neither mutually exclusive nor exhaustive: every CRM row that shares a tracking code is
credited with that code's full sales, and a sale whose code matches no route is left unattributed.
``audits.revenue_routing_audit`` reports how often each case occurs. Throughout this module, ``crm``,
``sales`` and ``web`` are the monthly tables.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sendledger.config import (
    CURRENT_SOURCE,
    DEFAULT_CONFIG,
    LEGACY_SOURCE,
    REPEAT_PURCHASE,
    ReportConfig,
)
from sendledger.functions.numbers import read_number, total
from sendledger.functions.tracking import normalize_separators
from sendledger.operators.cleaning import add_country_and_type
from sendledger.operators.currency import convert_revenue
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.operators.revenue import split_rollups
from sendledger.sources.schemas import (
    DIMENSIONS,
    FACT_SCHEMA,
    FUNNEL_MEASURES,
    LEGACY_MEASURES,
)

# Optional column that is passed through from the monthly sales to the facts built from them.
SALES_GROUP = "sales_group"

_NON_SALES_MEASURES = (*FUNNEL_MEASURES, "unsubscribe", "visits")


def build_same_month_facts(
    crm: DataFrame,
    sales: DataFrame,
    web: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Join each CRM row from the cutover onward to its tracking code's sales and traffic in the send month."""
    join_keys = ["tracking_code", "month"]
    # Both inputs are unique per code and month. Joining them first leaves only one join exposed to hot-key skew.
    sales_and_traffic = sales.join(web, join_keys, "full")
    rounded_counts = {name: F.round(name) for name in FUNNEL_MEASURES}
    return _to_fact_schema(
        _get_current_sends(crm, config).join(sales_and_traffic, join_keys, "left"),
        CURRENT_SOURCE,
        F.col("month"),
        rounded_counts,
    )


def build_legacy_facts(
    legacy: DataFrame,
    crm: DataFrame,
    rates: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Build facts from pre-cutover legacy rows with a campaign, and later rows whose label is not in the current CRM."""
    pre_cutover = legacy.filter(
        (F.col("report_month") < config.cutover) & F.col("campaign").isNotNull()
    )
    unmigrated = _filter_labels_not_in_crm(
        legacy.filter(F.col("report_month") >= config.cutover), crm
    )
    enriched = _add_dimensions(
        pre_cutover.unionByName(unmigrated), LEGACY_SOURCE, config
    )
    parsed = enriched.withColumns(
        {name: read_number(F.col(name)) for name in LEGACY_MEASURES}
    )
    counter_sums = [
        total(name).alias(name) for name in LEGACY_MEASURES if name != "revenue"
    ]
    aggregated = convert_revenue(
        parsed,
        rates,
        "country_code",
        ["report_month", *DIMENSIONS],
        "revenue",
        *counter_sums
    )
    return _to_fact_schema(aggregated, LEGACY_SOURCE, F.col("report_month"), {})


def build_recurring_facts(
    sales: DataFrame,
    crm: DataFrame,
    legacy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Attribute sales from the cutover onward to every legacy row with their code, unless the current CRM has that code."""
    post_cutover_sales = sales.filter(
        (F.col("month") >= config.cutover) & F.col("tracking_code").isNotNull()
    )
    unmatched_sales = post_cutover_sales.join(
        crm.select("tracking_code").distinct(), "tracking_code", "left_anti"
    )
    normalized_legacy = legacy.withColumn(
        "tracking_code", normalize_separators(F.col("tracking_code"))
    )
    attributed_sales = null_safe_join(
        _add_dimensions(normalized_legacy, LEGACY_SOURCE, config).select(*DIMENSIONS),
        unmatched_sales,
        ["tracking_code"],
    )
    return _to_fact_schema(
        attributed_sales,
        LEGACY_SOURCE,
        F.col("month"),
        dict.fromkeys(_NON_SALES_MEASURES, F.lit(None)),
    )


def build_deferred_facts(
    crm: DataFrame, sales_by_type: DataFrame, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Attribute sales to every CRM row with the same tracking code in an earlier month, from the cutover onward.

    Repeat purchases are dated to the sale month. Other sales are backdated to the send month.
    """
    later_sales = sales_by_type.filter(
        F.col("month") > config.cutover
    ).withColumnRenamed("month", "sale_month")
    attributed_sales = (
        _get_current_sends(crm, config)
        .join(later_sales, "tracking_code")
        .filter(F.col("sale_month") > F.col("month"))
    )
    date = F.when(
        F.col("transaction_type") == REPEAT_PURCHASE, F.col("sale_month")
    ).otherwise(F.col("month"))
    return _to_fact_schema(
        attributed_sales,
        CURRENT_SOURCE,
        date,
        dict.fromkeys(_NON_SALES_MEASURES, F.lit(0)),
    )


def campaign_facts(
    crm: DataFrame,
    rollups: DataFrame,
    web: DataFrame,
    legacy: DataFrame,
    rates: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Union the facts of all four routes. ``crm`` and ``rollups`` are read several times and should be materialized."""
    return union_by_name(
        build_tracking_code_facts(crm, rollups, web, legacy, config),
        build_legacy_facts(legacy, crm, rates, config),
    )


def build_tracking_code_facts(
    crm: DataFrame,
    rollups: DataFrame,
    web: DataFrame,
    legacy: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Union the same-month, recurring and deferred facts. A code's facts depend only on that code's monthly rows."""
    sales, sales_by_type = split_rollups(rollups)
    return union_by_name(
        build_same_month_facts(crm, sales, web, config),
        build_recurring_facts(sales, crm, legacy, config),
        build_deferred_facts(crm, sales_by_type, config),
    )


def _get_current_sends(crm: DataFrame, config: ReportConfig) -> DataFrame:
    return _add_dimensions(
        crm.filter(F.col("month") >= config.cutover), CURRENT_SOURCE, config
    )


def _add_dimensions(df: DataFrame, source: str, config: ReportConfig) -> DataFrame:
    """Add country and type using the source's rules, which are applied before campaign and label are upper-cased."""
    upper_cased = {name: F.upper(name) for name in ("campaign", "delivery_label")}
    return add_country_and_type(df, source, config).withColumns(upper_cased)


def _filter_labels_not_in_crm(legacy: DataFrame, crm: DataFrame) -> DataFrame:
    """Keep legacy rows whose label is definitely not in the CRM. A null label on either side could match any label.

    This reproduces SQL ``NOT IN``, which Spark can only execute by broadcasting all labels, regardless of size.
    """
    label = F.upper("delivery_label")
    crm_has_null = crm.agg(F.bool_or(F.col("delivery_label").isNull())).scalar()
    crm_is_empty = crm_has_null.isNull()
    candidates = legacy.filter(
        crm_is_empty | (~crm_has_null & label.isNotNull())
    ).withColumn("_label", label)
    crm_labels = crm.select(label.alias("_label")).distinct()
    return null_safe_join(candidates, crm_labels, ["_label"], "left_anti").drop(
        "_label"
    )


def _to_fact_schema(
    df: DataFrame, source: str, date: Column, overrides: dict[str, Column]
) -> DataFrame:
    """Conform rows to the fact schema, setting ``source`` and ``date`` and applying the measure overrides."""
    schema = StructType(
        [*FACT_SCHEMA, *(field for field in df.schema if field.name == SALES_GROUP)]
    )
    return df.withColumns({"source": F.lit(source), "date": date, **overrides}).to(
        schema
    )
