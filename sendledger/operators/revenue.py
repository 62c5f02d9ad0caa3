"""Revenue aggregations by month and tracking code, customer segment or transaction type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.config import FIRST_PURCHASE, REPEAT_PURCHASE, STAND_ALONE
from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import minus, ratio, sum_or_zero, decimal_sum_or_zero
from sendledger.operators.currency import (
    build_conversion_aggregates,
    add_revenue_at_monthly_rate,
    join_yearly_rates,
)
from sendledger.operators.joins import union_by_name
from sendledger.operators.order_matching import (
    ORDER_PAIR,
    side_order_exclusive_codes,
    with_web_orders,
)
from sendledger.operators.partitioning import cluster_by
from sendledger.operators.sales import classify_transactions, is_sold
from sendledger.operators.wide_orders import (
    distinct_invoices,
    split_wide_orders,
    expand_wide_orders,
)
from sendledger.sources.scratch import materialize


def sales_monthly(
    attributed: DataFrame,
    rates: DataFrame,
    by_type: bool = False,
    wide_orders: DataFrame | None = None,
) -> DataFrame:
    """Aggregate converted revenue and distinct invoices per month and code, and optionally per transaction type.

    If the sales were matched against the narrow part of a ``SplitOrderMap``, pass its wide part as ``wide_orders``.
    """
    extra_keys = ["transaction_type"] if by_type else []
    return _sum_per_code(
        with_month_and_transaction_type(attributed), rates, extra_keys, wide_orders
    )


def sales_rollups(
    attributed: DataFrame, rates: DataFrame, wide_orders: DataFrame | None = None
) -> DataFrame:
    """Compute both grains of ``sales_monthly`` in one pass, excluding null codes; ``split_rollups`` separates them.

    Distinct invoice counts and mean rates are not additive, so neither grain can be derived from the other.
    Without wide orders, matches are partitioned by code and month so that both grains share one shuffle.
    """
    matches = with_month_and_transaction_type(attributed)
    if wide_orders is None:
        matches = cluster_by(matches, "tracking_code", "month")
    rollups = _sum_per_code(
        expand_rollup_grains(matches), rates, ["transaction_type"], wide_orders
    )
    return rollups.filter(F.col("tracking_code").isNotNull())


def with_month_and_transaction_type(sales: DataFrame) -> DataFrame:
    """Add ``month`` and ``transaction_type`` columns unless both already exist.

    Adding them before matching avoids carrying the purchase order and reference through the join.
    """
    if {"month", "transaction_type"} <= set(sales.columns):
        return sales
    return classify_transactions(sales).withColumn(
        "month", truncate_to_month("sale_date")
    )


def expand_rollup_grains(sales: DataFrame) -> DataFrame:
    """Emit each classified sale twice: with its own ``transaction_type``, and with null for the all-types rollup."""
    return sales.withColumn(
        "transaction_type", F.explode(F.array("transaction_type", F.lit(None)))
    )


def split_rollups(rollups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``sales_rollups`` into overall rows and rows per transaction type."""
    is_overall = F.col("transaction_type").isNull()
    return rollups.filter(is_overall).drop("transaction_type"), rollups.filter(
        ~is_overall
    )


def first_and_repeat_revenue(sales_by_type: DataFrame) -> DataFrame:
    """Split each code's lifetime revenue and orders into first purchases, renewals and stand-alone orders."""
    types_by_prefix = {
        "first": FIRST_PURCHASE,
        "repeat": REPEAT_PURCHASE,
        "standalone": STAND_ALONE,
    }
    aggregates = [
        sum_or_zero(
            F.when(F.col("transaction_type") == transaction_type, F.col(measure))
        ).alias(f"{prefix}_{measure}")
        for measure in ("revenue", "orders")
        for prefix, transaction_type in types_by_prefix.items()
    ]
    lifetime_revenue = (
        F.col("first_revenue") + F.col("repeat_revenue") + F.col("standalone_revenue")
    )
    return (
        sales_by_type.filter(F.col("tracking_code").isNotNull())
        .groupBy("tracking_code")
        .agg(
            F.min("month").alias("first_month"),
            F.max("month").alias("last_month"),
            *aggregates,
        )
        .withColumn("repeat_share", ratio(F.col("repeat_revenue"), lifetime_revenue))
    )


def segment_revenue(
    lines: DataFrame, segments: DataFrame, order_map: DataFrame, rates: DataFrame
) -> DataFrame:
    """Aggregate total and tracked-order revenue of sold lines per month and segment, at monthly rates."""
    matched_lines = with_web_orders(
        add_revenue_at_monthly_rate(lines.filter(is_sold()), rates), order_map
    )
    descriptions = segments.groupBy("segment_id").agg(
        F.min("description").alias("description")
    )
    measures = {
        "line_count": F.count("*"),
        "orders": F.count_distinct("invoice"),
        "revenue": sum_or_zero("revenue"),
        "tracked_revenue": sum_or_zero(
            F.when(F.col("main_codes") > 0, F.col("revenue"))
        ),
    }
    return (
        matched_lines.groupBy("month", "segment_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(descriptions, "segment_id", "left")
        .select("month", "segment_id", "description", *measures)
    )


def revenue_net_of_returns(lines: DataFrame, order_map: DataFrame) -> DataFrame:
    """Compute sales net of returns per code and organization. A line counts once, in full, for each of its codes.

    ``order_map`` is read several times and should be materialized.
    """
    is_return = F.col("quantity") < 0
    gross = F.col("gross_local")
    returned = F.col("returned_local")
    order_totals = materialize(
        with_web_orders(lines.filter(F.col("quantity") != 0), order_map)
        .groupBy(
            "org", *ORDER_PAIR, F.when(is_return, F.col("invoice")).alias("invoice")
        )
        .agg(
            F.sum(F.when(is_sold(), F.col("net"))).alias("gross_local"),
            F.sum(F.when(is_return, F.abs("net"))).alias("returned_local"),
        )
    )
    narrow_orders, wide_orders = split_wide_orders(order_map)
    amount_cols = ["gross_local", "returned_local"]
    # Pre-aggregate so that amounts join to the side order's exclusive codes once per order pair, not per credit note.
    pair_totals = order_totals.groupBy("org", *ORDER_PAIR).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    side_credit_notes = order_totals.select(
        "org", "invoice", F.col("side_order").alias("order_id")
    ).dropna(subset=["invoice"])
    matches = union_by_name(
        order_totals.withColumnRenamed("main_order", "order_id").join(
            narrow_orders, "order_id", "left"
        ),
        pair_totals.join(
            side_order_exclusive_codes(order_totals, order_map), ORDER_PAIR
        ),
        side_credit_notes.join(narrow_orders, "order_id"),
    )
    return (
        expand_wide_orders(matches, wide_orders, ["org"], amount_cols)
        .groupBy("tracking_code", "org")
        .agg(
            decimal_sum_or_zero(gross).alias("gross_local"),
            decimal_sum_or_zero(returned).alias("returned_local"),
            minus(decimal_sum_or_zero(gross), decimal_sum_or_zero(returned)).alias(
                "net_local"
            ),
            distinct_invoices().alias("credit_notes"),
        )
        .withColumn("return_rate", ratio(returned, gross))
    )


def _sum_per_code(
    matches: DataFrame,
    rates: DataFrame,
    extra_keys: list[str],
    wide_orders: DataFrame | None,
) -> DataFrame:
    with_rates = join_yearly_rates(matches, rates, "org")
    return (
        expand_wide_orders(
            with_rates, wide_orders, ["month", *extra_keys], ["net", "rate", "rated"]
        )
        .groupBy("month", "tracking_code", *extra_keys)
        .agg(*build_conversion_aggregates("net"), distinct_invoices().alias("orders"))
        .select(
            "month", "tracking_code", *extra_keys, "revenue", "revenue_local", "orders"
        )
    )
