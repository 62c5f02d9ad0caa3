"""Incremental revenue from email and SMS sends, above baseline sales.

Tracking codes cannot measure incrementality: a customer who would have bought anyway may still click.
This module instead fits a media-mix model to *all* monthly invoiced revenue of a country, tracked or not::

    revenue = intercept + trend + yearly seasonality + sum over types of (effect * message adstock)

A month's adstock is its delivered messages plus a geometrically decaying share of those from the
previous 12 months. Sends are not randomized, so the effects are causal only if trend and seasonality
capture all confounders of sends and sales. Where randomized holdout groups exist, ``holdouts``
measures the effect without that assumption.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.config import (
    CURRENT_SOURCE,
    DEFAULT_CONFIG,
    EMAIL,
    LEGACY_SOURCE,
    SMS,
    ReportConfig,
)
from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import ratio, read_integer, read_number, sum_or_zero
from sendledger.models.regression import fit_ridge_by_group
from sendledger.operators.cleaning import add_country_and_type
from sendledger.operators.currency import to_base_currency
from sendledger.operators.joins import union_by_name
from sendledger.sources.scratch import materialize

_MESSAGE_TYPES = {"email": EMAIL, "sms": SMS}
_BASELINE_FEATURES = ("trend", "season_sin", "season_cos")
_CARRY_OVER_RATES = [tenths / 10 for tenths in range(10)]
_CARRY_OVER_MONTHS = 12
# The intercept, the baseline features, the message effects and the carry-over rate.
_NUM_PARAMETERS = 1 + len(_BASELINE_FEATURES) + len(_MESSAGE_TYPES) + 1
# Minimal regularization to keep the system non-singular when a message type was never used.
_REG_PARAM = 1e-6


def aggregate_monthly_messages(
    crm_df: DataFrame,
    legacy_df: DataFrame,
    org_countries_df: DataFrame,
    config: ReportConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sum ``delivered`` per country, month and type, using the legacy CRM before the cutover and the current one after.

    The country is the legacy country code or the campaign name's two-letter prefix, provided an
    organization sells there. Otherwise it falls back to the report's naming rules, and then to null.
    """
    history_df = legacy_df.filter(F.col("report_month") < config.cutover).withColumns(
        {
            "month": truncate_to_month("report_month"),
            "delivered": read_number(F.col("delivered")),
        }
    )
    country_prefix = F.upper(
        F.regexp_extract("campaign", r"^\s*([A-Za-z]{2})(?!\p{L})", 1)
    )
    current_df = crm_df.filter(F.col("month") >= config.cutover).withColumn(
        "country_code", country_prefix
    )
    group_keys = ["country_code", "country", "month", "type"]
    send_dfs = (
        add_country_and_type(df, source, config)
        .filter(F.col("delivered") > 0)
        .select(*group_keys, "delivered")
        for df, source in ((history_df, LEGACY_SOURCE), (current_df, CURRENT_SOURCE))
    )
    markets_df = org_countries_df.select(
        "country_code", F.col("country_code").alias("market")
    ).distinct()
    rule_country = F.when(
        ~F.col("country").isin(
            config.countries.default, config.countries.legacy_default
        ),
        F.col("country"),
    )
    return (
        union_by_name(*send_dfs)
        .groupBy(*group_keys)
        .agg(F.sum("delivered").alias("delivered"))
        .join(markets_df, "country_code", "left")
        .groupBy(F.coalesce("market", rule_country).alias("country"), "month", "type")
        .agg(F.sum("delivered").cast("double").alias("delivered"))
    )


def aggregate_monthly_country_revenue(
    sales_df: DataFrame, rates_df: DataFrame, org_countries_df: DataFrame
) -> DataFrame:
    """Sum all ``revenue`` per country and month, counting each sale once.

    Yearly exchange rates are used so that currency fluctuations do not affect the series.
    """
    org_number = read_integer(F.col("org"))
    mapped_orgs_df = org_countries_df.filter(F.col("country_code").isNotNull())
    country_lookup_df = mapped_orgs_df.groupBy(org_number.alias("org_number")).agg(
        F.min("country_code").alias("country")
    )
    return (
        sales_df.groupBy("org", truncate_to_month("sale_date").alias("month"))
        .agg(F.sum("net").alias("net"))
        .join(rates_df.groupBy("org").agg(F.avg("rate").alias("rate")), "org", "left")
        .join(country_lookup_df, org_number == F.col("org_number"))
        .groupBy("country", "month")
        .agg(
            sum_or_zero(to_base_currency(F.col("net"), F.col("rate"))).alias("revenue")
        )
    )


def estimate_incremental_revenue(
    messages_df: DataFrame, revenue_df: DataFrame
) -> DataFrame:
    """Estimate incremental revenue per message type for each country that has messages or revenue.

    ``status`` is either ``estimated`` or the reason the effects are null: ``no_messages``, ``no_country``
    (messages that could not be mapped to a country), ``no_revenue`` or ``too_few_months``.

    ``revenue_per_thousand`` is the cumulative revenue per thousand messages, with a 95% interval from ``low``
    to ``high``; ``has_effect`` is true if the whole interval is above 0. ``incremental_revenue`` is the effect
    within the observed ``months``, of which ``carried_over_revenue`` came after the send month.
    ``baseline_revenue`` is ``total_revenue`` minus the effects of both message types.

    No model selection is performed, since it would find spurious effects in noise. Negative estimates are kept,
    and the fits for all carry-over rates are averaged by posterior probability, so that the interval reflects
    model uncertainty (Buckland, Burnham and Augustin, 1997). ``carry_over`` is the most probable rate.
    """
    series_df = materialize(_build_monthly_series(messages_df, revenue_df))
    fits_df = fit_ridge_by_group(
        _compute_adstock(series_df),
        ["country", "rate"],
        [*_BASELINE_FEATURES, *_MESSAGE_TYPES],
        "revenue",
        _REG_PARAM,
    )
    observed_df = series_df.filter(F.col("revenue").isNotNull())
    sent_totals_df = observed_df.groupBy("country").agg(
        *(F.sum(name).alias(f"{name}_sent") for name in _MESSAGE_TYPES)
    )
    weighted_fits_df = _add_posterior_probability(
        fits_df.filter(F.col("observations") > _NUM_PARAMETERS).join(
            sent_totals_df, "country"
        )
    )

    def posterior_mean(value: Column) -> Column:
        return F.sum(F.col("probability") * value)

    rate = F.col("rate")
    residual_variance = F.col("squared_error") / (
        F.col("observations") - _NUM_PARAMETERS
    )
    adstock_per_thousand = 1000 * (1 - F.pow(rate, _CARRY_OVER_MONTHS + 1)) / (1 - rate)

    def average_estimates(name: str) -> Column:
        effect = F.col(f"{name}_coef") * adstock_per_thousand
        variance = (
            posterior_mean(
                F.col(f"{name}_spread") * residual_variance * adstock_per_thousand**2
                + effect**2
            )
            - posterior_mean(effect) ** 2
        )
        total_adstock = F.col(f"{name}_mean") * F.col("observations")
        return F.struct(
            posterior_mean(effect).alias("effect"),
            F.sqrt(F.greatest(variance, F.lit(0.0))).alias("error"),
            posterior_mean(F.col(f"{name}_coef") * total_adstock).alias("caused"),
            posterior_mean(
                F.col(f"{name}_coef") * (total_adstock - F.col(f"{name}_sent"))
            ).alias("carried_over"),
        ).alias(name)

    estimates_df = weighted_fits_df.groupBy("country").agg(
        *map(average_estimates, _MESSAGE_TYPES),
        F.max_by(rate, F.struct("probability", -rate)).alias("carry_over"),
        posterior_mean(1 - ratio(F.col("squared_error"), F.col("variation"))).alias(
            "r_squared"
        ),
    )
    totals_df = series_df.groupBy("country").agg(
        F.count("revenue").alias("months"),
        F.sum("revenue").alias("total_revenue"),
        *(F.sum(name).alias(f"{name}_delivered") for name in _MESSAGE_TYPES),
    )
    return totals_df.join(estimates_df, "country", "left").select(
        "country",
        F.inline(F.array(*map(_build_effect_struct, _MESSAGE_TYPES))),
        "carry_over",
        "months",
        "total_revenue",
        (
            F.col("total_revenue")
            - sum(F.col(name)["caused"] for name in _MESSAGE_TYPES)
        ).alias("baseline_revenue"),
        "r_squared",
    )


def _add_posterior_probability(fits_df: DataFrame) -> DataFrame:
    """Weight each country's carry-over rates by their likelihood and a prior pooled across all countries."""
    country_window = Window.partitionBy("country")
    rate_window = Window.partitionBy("rate")
    log_likelihood = (
        (_NUM_PARAMETERS - F.col("observations"))
        / 2
        * F.log(F.col("squared_error") + _REG_PARAM)
    )

    def normalize(weight: Column) -> Column:
        return weight / F.sum(weight).over(country_window)

    return (
        fits_df.withColumn(
            "own", F.exp(log_likelihood - F.max(log_likelihood).over(country_window))
        )
        .withColumn("own", normalize(F.col("own")))
        .withColumn(
            "pooled", F.sum("own").over(rate_window) + 1 / len(_CARRY_OVER_RATES)
        )
        .withColumn("probability", normalize(F.col("own") * F.col("pooled")))
    )


def _build_effect_struct(name: str) -> Column:
    months = F.col("months")
    delivered = F.col(f"{name}_delivered")
    status = (
        F.when(delivered == 0, "no_messages")
        .when(F.col("country").isNull(), "no_country")
        .when(months == 0, "no_revenue")
        .when(months <= _NUM_PARAMETERS, "too_few_months")
        .otherwise("estimated")
    )
    estimate = F.when(status == "estimated", F.col(name))
    # Approximate the 97.5% quantile of Student's t with the first terms of its expansion around the normal quantile.
    degrees_of_freedom = F.greatest(months - _NUM_PARAMETERS, F.lit(1))
    margin = estimate["error"] * (
        1.96 + 2.37 / degrees_of_freedom + 2.82 / degrees_of_freedom**2
    )
    return F.struct(
        F.lit(_MESSAGE_TYPES[name]).alias("type"),
        status.alias("status"),
        delivered.alias("delivered"),
        estimate["effect"].alias("revenue_per_thousand"),
        estimate["error"].alias("standard_error"),
        (estimate["effect"] - margin).alias("low"),
        (estimate["effect"] + margin).alias("high"),
        (estimate["effect"] > margin).alias("has_effect"),
        estimate["caused"].alias("incremental_revenue"),
        estimate["carried_over"].alias("carried_over_revenue"),
    )


def _build_monthly_series(messages_df: DataFrame, revenue_df: DataFrame) -> DataFrame:
    """Return one row per country and month. Revenue is null outside the date range of the country's ledger data."""
    country_window = Window.partitionBy("country").orderBy("month")
    in_ledger_range = (F.count("revenue").over(country_window) > 0) & (
        F.count("revenue").over(
            country_window.rowsBetween(0, Window.unboundedFollowing)
        )
        > 0
    )
    delivered_by_type = [
        sum_or_zero(F.when(F.col("type") == message_type, F.col("delivered"))).alias(
            name
        )
        for name, message_type in _MESSAGE_TYPES.items()
    ]
    return (
        union_by_name(messages_df, revenue_df)
        .groupBy("country", "month")
        .agg(F.sum("revenue").alias("revenue"), *delivered_by_type)
        .withColumn(
            "revenue", F.when(in_ledger_range, F.coalesce("revenue", F.lit(0.0)))
        )
    )


def _compute_adstock(series_df: DataFrame) -> DataFrame:
    """Build the adstock, trend and seasonality features for each candidate carry-over ``rate``."""
    trend = F.col("trend")
    lookback_window = (
        Window.partitionBy("country")
        .orderBy(trend)
        .rangeBetween(-_CARRY_OVER_MONTHS, 0)
    )

    def adstock(name: str) -> Column:
        def add_decayed(acc: Column, month: Column) -> Column:
            return acc + month[name] * F.pow(F.col("rate"), trend - month["trend"])

        return F.aggregate("recent", F.lit(0.0), add_decayed)

    season_angle = F.month("month") * (2 * math.pi / 12)
    return (
        series_df.withColumn("trend", F.year("month") * 12 + F.month("month"))
        .withColumn(
            "recent",
            F.collect_list(F.struct(trend, *_MESSAGE_TYPES)).over(lookback_window),
        )
        .filter(F.col("revenue").isNotNull())
        .withColumn("rate", F.explode(F.lit(_CARRY_OVER_RATES)))
        .withColumns(
            {"season_sin": F.sin(season_angle), "season_cos": F.cos(season_angle)}
        )
        .withColumns({name: adstock(name) for name in _MESSAGE_TYPES})
    )
