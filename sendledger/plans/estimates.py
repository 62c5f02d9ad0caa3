"""Approximate queries based on sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession

from sendledger.config import DEFAULT_CONFIG, ReportConfig
from sendledger.operators import sketches
from sendledger.operators.order_matching import match_sales
from sendledger.operators.sales import is_sold
from sendledger.sources.inputs import Inputs
from sendledger.sources.scratch import scratch_path
from sendledger.stages import Stages


def approx_orders_rollup(
    spark: SparkSession,
    location: str,
    config: ReportConfig = DEFAULT_CONFIG,
    output: str | None = None,
) -> DataFrame:
    """Write distinct-invoice sketches per tracking code and month, then roll them up without double counting."""
    stages = Stages.read(spark, location, config)
    path = f"{output or scratch_path(spark, 'job')}/invoice_sketches"
    narrow_map, wide_map = stages.split_order_map
    # Sketches ignore duplicates, so invoice lines do not need to be aggregated into sales first.
    invoice_sketches = sketches.invoice_sketches(
        match_sales(stages.lines.filter(is_sold()), narrow_map), wide_map
    )
    invoice_sketches.write.mode("overwrite").parquet(path)
    return sketches.rollup_invoice_sketches(
        spark.read.schema(invoice_sketches.schema).parquet(path)
    )


def approx_invoice_quantiles(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the median and upper percentiles of invoice value by organization and month."""
    return sketches.approx_invoice_quantiles(Stages.read(spark, location, config).sales)


def approx_heavy_codes(spark: SparkSession, location: str) -> DataFrame:
    """Find heavy-hitter tracking codes (at least 0.5% of a month's web rows) without counting every code."""
    return sketches.approx_heavy_codes(Inputs(spark, location)["web_traffic"])
