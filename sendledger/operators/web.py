"""Web analytics transformations: traffic per tracking code and the order-to-code mapping."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import sum_or_zero
from sendledger.operators.cleaning import normalize_tracking_codes

_WAVE_MEASURES = ("web_rows", "visits", "unsubscribe")


def web_monthly(web_traffic: DataFrame) -> DataFrame:
    """Aggregate visits and unsubscribes by normalized tracking code and month."""
    return (
        normalize_tracking_codes(web_traffic)
        .groupBy("tracking_code", truncate_to_month("visit_date").alias("month"))
        .agg(F.sum("visits").alias("visits"), F.sum("unsubscribe").alias("unsubscribe"))
    )


def order_tracking_map(web_traffic: DataFrame) -> DataFrame:
    """Return distinct (order ID, normalized tracking code) pairs across all dates, including null and empty values."""
    return (
        normalize_tracking_codes(web_traffic)
        .select("order_id", "tracking_code")
        .distinct()
    )


def tracked_orders(order_map: DataFrame) -> DataFrame:
    """Filter the order map to rows with a non-empty order ID and a non-null tracking code."""
    return order_map.filter(
        (F.col("order_id") != "") & F.col("tracking_code").isNotNull()
    )


def web_daily(web_traffic: DataFrame) -> DataFrame:
    """Aggregate row counts, visits and unsubscribes by tracking code and day, dropping rows where either is null."""
    return (
        normalize_tracking_codes(
            web_traffic.dropna(subset=["tracking_code", "visit_date"])
        )
        .groupBy("tracking_code", "visit_date")
        .agg(
            F.count("*").alias("web_rows"),
            *(sum_or_zero(name).alias(name) for name in ("visits", "unsubscribe")),
        )
    )


def rolling_code_traffic(
    web_traffic: DataFrame, min_spike_visits: int = 100
) -> DataFrame:
    """Compute daily visits per tracking code with rolling 7-day and 28-day totals.

    A day is flagged as a spike if its visits reach ``min_spike_visits`` and exceed the total of the
    previous 27 days, and the code was first seen at least 27 days earlier.
    """
    code_window = Window.partitionBy("tracking_code").orderBy("day_number")

    def sum_trailing_visits(days: int) -> Column:
        return F.sum("visits").over(code_window.rangeBetween(1 - days, 0))

    visits = F.col("visits")
    is_spike = (
        (visits >= min_spike_visits)
        & (visits > F.col("visits_28d") - visits)
        & (F.col("age") >= 27)
    )
    return (
        web_daily(web_traffic)
        .withColumn("day_number", F.unix_date("visit_date"))
        .withColumns(
            {
                "visits_7d": sum_trailing_visits(7),
                "visits_28d": sum_trailing_visits(28),
                "age": F.col("day_number") - F.min("day_number").over(code_window),
            }
        )
        .select(
            "tracking_code",
            "visit_date",
            "visits",
            "visits_7d",
            "visits_28d",
            is_spike.alias("is_spike"),
        )
    )


def one_day_waves(web_traffic: DataFrame) -> DataFrame:
    """Convert each tracking code's daily traffic into single-day intervals (waves) for ``merge_waves``."""
    visit_date = F.col("visit_date")
    return web_daily(web_traffic).select(
        "tracking_code",
        visit_date.alias("first_day"),
        visit_date.alias("last_day"),
        *_WAVE_MEASURES,
    )


def merge_waves(waves: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Sessionize traffic per tracking code by merging intervals that overlap or are at most ``max_gap_days`` apart."""
    code_window = Window.partitionBy("tracking_code").orderBy("first_day", "last_day")
    max_previous_end = F.max("last_day").over(
        code_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        waves.withColumn(
            "after_gap", F.datediff("first_day", max_previous_end) > max_gap_days
        )
        .withColumn("wave", F.count_if("after_gap").over(code_window))
        .groupBy("tracking_code", "wave")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *(F.sum(name).alias(name) for name in _WAVE_MEASURES),
        )
        .drop("wave")
    )
