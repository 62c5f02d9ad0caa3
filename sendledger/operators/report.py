"""Build the monthly campaign report from facts and compare report versions."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.config import EMAIL
from sendledger.functions.dimensions import build_storefront_key
from sendledger.functions.numbers import sum_or_zero, total, decimal_sum_or_zero
from sendledger.operators.conflicts import (
    CAMPAIGN_MONTH_KEY,
    find_source_conflicts,
    resolve_source_conflicts,
)
from sendledger.operators.joins import union_by_name
from sendledger.sources.schemas import MEASURES, REPORT_SCHEMA
from sendledger.sources.scratch import materialize

_COMPARED_SUMS = ("delivered", "orders", "revenue_local")


def campaign_report(
    facts: DataFrame, cookieless: DataFrame, conflicts: DataFrame | None = None
) -> DataFrame:
    """Resolve source conflicts, replace the source with a storefront key and append cookieless revenue.

    Nothing is aggregated, so duplicate rows are possible. ``facts`` is read several times and should be materialized.
    To report on a subset of dates, pass their facts along with the materialized ``conflicts`` for all dates.
    """
    if conflicts is None:
        conflicts = materialize(find_source_conflicts(facts))
    resolved = resolve_source_conflicts(facts, conflicts)
    return append_cookieless(_with_storefront(resolved.drop("source")), cookieless)


def append_cookieless(report: DataFrame, cookieless: DataFrame) -> DataFrame:
    """Append the revenue that cookies could not track to the report."""
    return report.unionByName(
        cookieless_report_rows(cookieless).select(*report.columns)
    )


def cookieless_report_rows(cookieless: DataFrame) -> DataFrame:
    """Convert untracked revenue to email rows with an empty label and code and zero counts. No month is filtered out."""
    zero_counts = {
        name: F.lit(0) for name in MEASURES if name not in ("revenue", "revenue_local")
    }
    default_dimensions = {
        "delivery_label": F.lit(""),
        "tracking_code": F.lit(""),
        "type": F.lit(EMAIL),
    }
    report_rows = cookieless.withColumns(
        {"date": F.col("report_month"), **default_dimensions, **zero_counts}
    )
    return _with_storefront(report_rows).to(REPORT_SCHEMA)


def compare_reports(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare the row counts and main totals of two report versions per date and campaign.

    ``rows_differ`` flags a change in any column, using a checksum over entire rows.
    """
    versions = before.withColumn("_sign", F.lit(-1)).unionByName(
        after.withColumn("_sign", F.lit(1))
    )
    side_filters = {"before": F.col("_sign") < 0, "after": F.col("_sign") > 0}
    return versions.groupBy(*CAMPAIGN_MONTH_KEY).agg(
        *(
            F.count_if(condition).alias(f"rows_{side}")
            for side, condition in side_filters.items()
        ),
        *(
            decimal_sum_or_zero(F.when(condition, F.col(name))).alias(f"{name}_{side}")
            for name in _COMPARED_SUMS
            for side, condition in side_filters.items()
        ),
        (F.sum(_row_checksum() * F.col("_sign")) != 0).alias("rows_differ"),
    )


def chain_comparisons(first: DataFrame, last: DataFrame) -> DataFrame:
    """Combine the "before" metrics of ``first`` with the "after" metrics of ``last`` per date and campaign."""
    metric_cols = {
        side: [f"{name}_{side}" for name in ("rows", *_COMPARED_SUMS)]
        for side in ("before", "after")
    }
    combined = union_by_name(
        first.select(*CAMPAIGN_MONTH_KEY, *metric_cols["before"]),
        last.select(*CAMPAIGN_MONTH_KEY, *metric_cols["after"]),
    )
    return combined.groupBy(*CAMPAIGN_MONTH_KEY).agg(
        *(sum_or_zero(name).alias(name) for name in chain(*metric_cols.values()))
    )


def report_changes(comparison: DataFrame) -> DataFrame:
    """Return the groups from ``compare_reports`` whose metrics changed, marked as added, removed or restated."""
    metrics = ("rows", *_COMPARED_SUMS)
    sides = ("before", "after")
    before, after = (
        F.struct(*(F.col(f"{name}_{side}").alias(name) for name in metrics))
        for side in sides
    )
    change_kind = (
        F.when(F.col("rows_before") == 0, "added")
        .when(F.col("rows_after") == 0, "removed")
        .otherwise("restated")
    )
    return comparison.filter(before != after).select(
        *CAMPAIGN_MONTH_KEY,
        change_kind.alias("change_kind"),
        *(f"{name}_{side}" for name in metrics for side in sides),
    )


def control_totals(report: DataFrame) -> DataFrame:
    """Compute control totals per storefront, which downstream consumers can use to reconcile an export."""
    return report.groupBy("ecommerce").agg(
        F.count("*").alias("row_count"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("delivery_label").isNull()).alias("null_labels"),
        F.count_if(F.col("delivery_label") == "").alias("empty_labels"),
        F.count_distinct("campaign").alias("campaigns"),
        total("delivered").alias("delivered"),
        total("revenue_local").alias("revenue_local"),
        F.sum("revenue").alias("revenue"),
    )


def _with_storefront(df: DataFrame) -> DataFrame:
    return df.select(
        build_storefront_key(F.col("brand"), F.col("country")).alias("ecommerce"), "*"
    )


def _row_checksum() -> Column:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.xxhash64(*REPORT_SCHEMA.names, *map(F.isnull, REPORT_SCHEMA.names)).cast(
        "decimal(19,0)"
    )
