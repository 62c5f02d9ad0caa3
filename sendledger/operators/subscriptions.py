"""Subscription analytics. A subscription is a self-referencing order plus the later sales that reference it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.dates import calendar_months_between
from sendledger.functions.dimensions import MIN_ORDER_ID_LENGTH
from sendledger.functions.numbers import coalesce_zero, sum_or_zero
from sendledger.operators.graphs import find_roots
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.sources.scratch import materialize


def subscription_cohorts(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue per cohort month and age. ``sales`` must have ``month`` and ``revenue``."""
    cohort_month = F.min(F.when(F.col("starts"), F.col("month"))).over(
        Window.partitionBy("reference")
    )
    active_months = (
        sales.filter(F.col("reference") != "")
        .groupBy("reference", "month")
        .agg(
            F.bool_or(F.col("reference") == F.col("purchase_order")).alias("starts"),
            sum_or_zero("revenue").alias("revenue"),
        )
        .withColumn("cohort_month", cohort_month)
        .filter(F.col("month") >= F.col("cohort_month"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    # Every subscription is active in its first month, so that month's count is the cohort size.
    cohort_size = F.first("active").over(cohort_window)
    return (
        active_months.groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("months_since"),
        )
        .agg(F.count("*").alias("active"), F.sum("revenue").alias("revenue"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active",
            (F.col("active") / cohort_size).alias("retention"),
            "revenue",
            F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
        )
    )


def renewal_chain_roots(sales: DataFrame, order_map: DataFrame) -> DataFrame:
    """Follow each purchase order's references back to the root order, and add the root's tracking code.

    An order with several references follows the smallest. A chain with a cycle is flagged as ``endless``.
    """
    order = F.col("purchase_order")
    reference = F.col("reference")
    orders = materialize(
        sales.filter(_is_order_id(order))
        .groupBy(order.alias("node"))
        .agg(
            F.min(
                F.when(_is_order_id(reference) & (reference != order), reference)
            ).alias("parent")
        )
    )
    root_orders = orders.filter(F.col("parent").isNull()).select(
        "node", F.col("node").alias("root")
    )
    orders_with_roots = union_by_name(
        find_roots(orders.filter(F.col("parent").isNotNull())), root_orders
    )
    root_codes = (
        order_map.filter(_is_order_id(F.col("order_id")))
        .groupBy(F.col("order_id").alias("root"))
        .agg(F.min("tracking_code").alias("tracking_code"))
    )
    has_cycle = F.col("root").isNull()
    return null_safe_join(orders_with_roots, root_codes, ["root"], "left").select(
        F.col("node").alias("purchase_order"),
        F.col("root").alias("root_order"),
        F.when(~has_cycle, coalesce_zero("depth")).cast("int").alias("depth"),
        has_cycle.alias("endless"),
        "tracking_code",
    )


def _is_order_id(value: Column) -> Column:
    return F.length(value) >= MIN_ORDER_ID_LENGTH
