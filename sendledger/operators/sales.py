"""Union invoice lines from the current and legacy systems at the cutover date and aggregate them into sales.

A sale is the amount charged on one invoice for one purchase order and reference on one day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import (
    dotted_date_pushdown_filter,
    read_dotted_day,
    read_iso_day,
)
from sendledger.functions.dimensions import transaction_type
from sendledger.functions.numbers import read_number, total
from sendledger.operators.joins import union_by_name

SALE_KEY = ("org", "purchase_order", "invoice", "reference", "sale_date")


def current_lines(invoice_lines: DataFrame, since: date | None = None) -> DataFrame:
    """Parse the date, net and quantity of current invoice lines, optionally keeping those on or after ``since``."""
    if since is None:
        return _parse_line_columns(invoice_lines, read_dotted_day(F.col("sale_date")))
    candidates = invoice_lines.filter(
        dotted_date_pushdown_filter(F.col("sale_date"), since)
    )
    return current_lines(candidates).filter(F.col("sale_date") >= since)


def parse_legacy_lines(
    legacy_invoice_lines: DataFrame, before: date | None = None
) -> DataFrame:
    """Parse the date, net and quantity of legacy invoice lines, optionally keeping those earlier than ``before``."""
    if before is None:
        return _parse_line_columns(
            legacy_invoice_lines, read_iso_day(F.col("sale_date"))
        )
    # ISO date strings sort chronologically, and a filter on the raw string is pushed down to the Parquet scan.
    candidates = legacy_invoice_lines.filter(F.col("sale_date") < before.isoformat())
    return parse_legacy_lines(candidates).filter(F.col("sale_date") < before)


def union_lines_at_cutover(
    invoice_lines: DataFrame, legacy_invoice_lines: DataFrame, cutover: date
) -> DataFrame:
    """Union current lines on or after the cutover with legacy lines before it, including returns."""
    return union_by_name(
        current_lines(invoice_lines, cutover),
        parse_legacy_lines(legacy_invoice_lines, cutover),
    )


def is_sold() -> Column:
    """Return a predicate for lines with a positive quantity, which excludes returns and lines without a quantity."""
    return F.col("quantity") > 0


def with_segment_multiplicity(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Add ``copies``, the number of times a line counts: once per distinct segment description, and at least once."""
    descriptions = segments.repartition("segment_id").distinct()
    description_counts = descriptions.groupBy("segment_id").agg(
        F.count("*").cast("int").alias("copies")
    )
    return lines.join(description_counts, "segment_id", "left").fillna({"copies": 1})


def sum_sales(lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Aggregate sold lines into one row per sale with its exact ``net``. Returns are dropped, not netted."""
    weighted_lines = with_segment_multiplicity(lines.filter(is_sold()), segments)
    return weighted_lines.groupBy(*SALE_KEY).agg(
        total(F.col("net") * F.col("copies")).alias("net")
    )


def unify_sales(
    invoice_lines: DataFrame,
    legacy_invoice_lines: DataFrame,
    segments: DataFrame,
    cutover: date,
) -> DataFrame:
    """Build sales from legacy lines before the cutover and current lines on or after it."""
    return sum_sales(
        union_lines_at_cutover(invoice_lines, legacy_invoice_lines, cutover), segments
    )


def classify_transactions(sales: DataFrame) -> DataFrame:
    """Add ``transaction_type``: first purchase of a subscription, repeat purchase or stand-alone order."""
    return sales.withColumn(
        "transaction_type",
        transaction_type(F.col("purchase_order"), F.col("reference")),
    )


def _parse_line_columns(lines: DataFrame, sale_date: Column) -> DataFrame:
    return lines.withColumns(
        {
            "sale_date": sale_date,
            "net": read_number(F.col("net")),
            "quantity": read_number(F.col("quantity")),
        }
    )
