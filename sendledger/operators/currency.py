"""Conversion to base currency. A rate is the number of local units per base unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import (
    AMOUNT_TYPE,
    ratio,
    read_integer,
    read_number,
    total,
)


def get_yearly_fx_rates(
    sellers: DataFrame, fx_yearly: DataFrame, org_countries: DataFrame, rate_year: int
) -> DataFrame:
    """Return the year's FX rates and country codes for every ``org`` in ``sellers``, excluding rates equal to 1.

    An organization with multiple rates or countries produces multiple rows.
    """
    rates = (
        fx_yearly.filter(read_integer(F.col("rate_year")) == rate_year)
        .select("org", read_number(F.col("rate")).cast(AMOUNT_TYPE).alias("rate"))
        .filter(F.col("rate") != 1)
    )
    # Organization IDs are zero-padded in the country table, so compare them as integers.
    org_number = read_integer(F.col("org"))
    countries = org_countries.select(org_number.alias("org_number"), "country_code")
    return (
        rates.join(sellers.select("org").distinct(), "org", "left_semi")
        .join(countries, org_number == F.col("org_number"), "left")
        .select("org", "country_code", "rate", F.lit(rate_year).alias("rate_year"))
        .distinct()
    )


def join_yearly_rates(df: DataFrame, rates: DataFrame, join_key: str) -> DataFrame:
    """Left join rates from ``get_yearly_fx_rates``, adding ``rate`` and ``rated`` (1 per match, null if unmatched)."""
    return df.join(
        rates.select(join_key, "rate", F.lit(1).alias("rated")), join_key, "left"
    )


def build_conversion_aggregates(amount_col: str) -> list[Column]:
    """Build the ``revenue_local``, ``mean_rate`` and ``revenue`` aggregates for the output of ``join_yearly_rates``.

    The group total is divided by the group's mean rate, even if some of its rows have no rate.
    """
    mean_rate = ratio(F.sum("rate"), F.sum("rated"))
    return [
        total(amount_col).alias("revenue_local"),
        mean_rate.alias("mean_rate"),
        to_base_currency(total(amount_col), mean_rate).alias("revenue"),
    ]


def convert_revenue(
    df: DataFrame,
    rates: DataFrame,
    join_key: str,
    group_keys: Sequence[Column | str],
    amount_col: str,
    *extra_aggregates: Column
) -> DataFrame:
    """Sum an amount per group, convert it at the group's mean yearly rate and compute any extra aggregates."""
    return (
        join_yearly_rates(df, rates, join_key)
        .groupBy(*group_keys)
        .agg(*build_conversion_aggregates(amount_col), *extra_aggregates)
    )


def monthly_rates(fx_monthly: DataFrame) -> DataFrame:
    """Return the mean (``rate``) and count (``quotes``) of the distinct positive rates per organization and month."""
    quote_count = F.count_distinct("rate")
    return (
        fx_monthly.select(
            "org",
            truncate_to_month("rate_month").alias("month"),
            read_number(F.col("rate")).alias("rate"),
        )
        .filter(F.col("rate") > 0)
        .groupBy("org", "month")
        .agg(
            ratio(F.sum_distinct("rate"), quote_count).alias("rate"),
            quote_count.alias("quotes"),
        )
    )


def add_revenue_at_monthly_rate(
    df: DataFrame, rates: DataFrame, amount_col: str = "net"
) -> DataFrame:
    """Add the ``month`` of ``sale_date``, and ``revenue``: the amount converted at the ``org``'s rate for that month."""
    return (
        df.withColumn("month", truncate_to_month("sale_date"))
        .join(rates, ["org", "month"], "left")
        .select(
            *df.columns,
            "month",
            to_base_currency(F.col(amount_col), F.col("rate")).alias("revenue")
        )
    )


def convert_revenue_monthly(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate sales per month and organization and convert them using rates from ``monthly_rates``."""
    return (
        sales.groupBy(truncate_to_month("sale_date").alias("month"), "org")
        .agg(F.count("*").alias("sale_count"), total("net").alias("revenue_local"))
        .join(rates.select("month", "org", "rate"), ["month", "org"], "left")
        .withColumn("revenue", to_base_currency(F.col("revenue_local"), F.col("rate")))
    )


def to_base_currency(amount: Column, rate: Column) -> Column:
    """Divide the amount by the rate, falling back to the unconverted amount if there is no usable rate."""
    return F.coalesce(ratio(amount, rate), amount.cast("double"))
