"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.operators.cleaning import normalize_tracking_codes
from sendledger.operators.joins import union_by_name
from sendledger.sources.scratch import materialize

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def invoice_sketches(
    attributed: DataFrame,
    wide_orders: DataFrame | None = None,
    precision_bits: int = 14,
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the invoices for each code and month.

    By default a sketch takes at most 16 KB and has a standard error of 0.8%. If the sales were
    matched against the narrow part of a ``SplitOrderMap``, pass its wide part as ``wide_orders``.
    """
    # Hash invoice numbers first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("invoice"), precision_bits).alias("sketch")
    invoices = attributed.filter(F.col("invoice").isNotNull()).withColumn(
        "month", truncate_to_month("sale_date")
    )
    has_code = F.col("tracking_code").isNotNull()
    if wide_orders is None:
        return invoices.filter(has_code).groupBy("tracking_code", "month").agg(sketch)

    order_id_without_code = F.when(~has_code, F.col("order_id")).alias("order_id")
    partial_sketches = materialize(
        invoices.groupBy("tracking_code", order_id_without_code, "month").agg(sketch)
    )
    return (
        union_by_name(
            partial_sketches,
            partial_sketches.drop("tracking_code").join(wide_orders, "order_id"),
        )
        .filter(has_code)
        .groupBy("tracking_code", "month")
        .agg(F.hll_union_agg("sketch").alias("sketch"))
    )


def rollup_invoice_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct invoices per code and month, per code, per month and overall, using only the sketches."""
    grains = {"code": ["tracking_code"], "month": ["month"], "total": []}
    rolled_up = sketches.select(
        F.lit("code_month").alias("grain"),
        "tracking_code",
        "month",
        F.hll_sketch_estimate("sketch").alias("orders"),
    )
    for grain, keys in grains.items():
        grain_estimates = sketches.groupBy(F.lit(grain).alias("grain"), *keys).agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("orders")
        )
        rolled_up = union_by_name(rolled_up, grain_estimates)
    return rolled_up


def approx_invoice_quantiles(sales: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of invoice value per organization and month, in local currency."""
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        sales.dropna(subset=["invoice", "net"])
        .groupBy("org", truncate_to_month("sale_date").alias("month"), "invoice")
        .agg(F.sum("net").cast("double").alias("value"))
        .groupBy("org", "month")
        .agg(
            F.count("*").alias("invoices"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES))
        )
    )


def approx_heavy_codes(
    web_traffic: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return every code with at least ``min_share`` of its month's web rows, and none below ``min_share - tolerance``."""
    # A frequent-items sketch with k counters has an error below 3.5 / k of all rows, which here is half the tolerance.
    num_counters = math.ceil(7 / tolerance)
    max_codes = math.ceil(1 / (min_share - tolerance))
    top_codes = F.call_function(
        "approx_top_k", F.col("tracking_code"), F.lit(max_codes), F.lit(num_counters)
    )
    return (
        normalize_tracking_codes(
            web_traffic.dropna(subset=["visit_date", "tracking_code"])
        )
        .groupBy(truncate_to_month("visit_date").alias("month"))
        .agg(top_codes.alias("frequent"), F.count("*").alias("month_rows"))
        .select(
            "month",
            F.inline("frequent").alias("tracking_code", "estimated_rows"),
            "month_rows",
        )
        .filter(
            F.col("estimated_rows") >= F.col("month_rows") * (min_share - tolerance / 2)
        )
    )
