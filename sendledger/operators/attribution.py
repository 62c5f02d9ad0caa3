"""Attribution models whose attributed revenue sums to total sales.

Throughout this module, ``sales`` has ``month`` and ``revenue`` (in base currency), ``orders`` holds the
tracked (order, code) pairs of the order map, and ``sends`` comes from ``crm.get_distinct_send_days``.
A sale's tracking codes are those of the one or two web orders it matches. ``orders`` is read several
times and should be materialized.

An order can have many codes and a code many sends, and either can account for a large share of sales.
To limit join fan-out, sales are aggregated per order or code before being joined to codes or sends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sendledger.config import (
    CURRENT_SOURCE,
    DEFAULT_CONFIG,
    EMAIL,
    REPEAT_PURCHASE,
    ChannelRules,
)
from sendledger.functions.dates import truncate_to_month, calendar_months_between
from sendledger.functions.numbers import (
    coalesce_zero,
    ratio,
    sum_or_zero,
    decimal_sum_or_zero,
)
from sendledger.operators.cleaning import normalize_channel
from sendledger.operators.joins import (
    null_safe_join,
    union_by_name,
    add_group_aggregates,
)
from sendledger.operators.order_matching import (
    ORDER_PAIR,
    explode_order_ids,
    side_order_exclusive_codes,
    with_web_orders,
)
from sendledger.operators.sales import SALE_KEY, classify_transactions
from sendledger.operators.wide_orders import split_wide_orders
from sendledger.sources.scratch import materialize

_BASKET_KEY = [*ORDER_PAIR, "sale_date"]
_CODE_DAY_KEY = ["tracking_code", "sale_date"]
_CREDIT_MEASURES = ("touched_sales", "credited_sales", "revenue")


def even_split_attribution(sales: DataFrame, orders: DataFrame) -> DataFrame:
    """Split each sale evenly across its codes and sum the credit per month and code. Untracked sales get a null code."""
    baskets = materialize(_aggregate_baskets(sales, orders, "month", "main_codes"))
    side_codes = materialize(side_order_exclusive_codes(baskets, orders))

    side_code_counts = side_codes.groupBy(*ORDER_PAIR).agg(
        F.count("*").alias("extra_codes")
    )
    code_count = F.greatest(
        F.col("main_codes") + coalesce_zero("extra_codes"), F.lit(1)
    )
    shares = null_safe_join(baskets, side_code_counts, ORDER_PAIR, "left").withColumns(
        {
            "credited_sales": F.col("touched_sales") / code_count,
            "revenue": F.col("revenue") / code_count,
        }
    )
    order_credits = _sum_credits(
        shares.withColumnRenamed("main_order", "order_id"), "month", "order_id"
    )
    untracked = baskets.filter(F.col("main_order").isNull()).withColumn(
        "credited_sales", F.col("touched_sales")
    )
    credits = union_by_name(
        order_credits.join(orders, "order_id"),
        shares.join(side_codes, ORDER_PAIR),
        untracked,
    )
    return _sum_credits(credits, "month", "tracking_code")


def attribute_last_send(
    sales: DataFrame, orders: DataFrame, sends: DataFrame
) -> DataFrame:
    """Attribute each sale to the latest send of its codes on or before the sale date (last-touch attribution).

    There is no lookback limit, and the send columns are null if no send matches. Ties are broken by the
    smallest campaign, then code. ``sales`` is read twice.
    """
    orders, sends = _collapse_skewed_orders(orders, sends)
    order_day_key = ["order_id", "sale_date"]
    order_codes = materialize(
        explode_order_ids(sales)
        .select(*order_day_key)
        .distinct()
        .join(orders, "order_id")
    )
    latest_sends = _find_latest_sends(
        order_codes.select(*_CODE_DAY_KEY).distinct(), sends
    )
    order_sends = (
        null_safe_join(order_codes, latest_sends, _CODE_DAY_KEY)
        .groupBy(*order_day_key)
        .agg(F.min("send").alias("send"))
    )

    attributed = sales
    for order_col in ("purchase_order", "reference"):
        send_lookup = order_sends.withColumnsRenamed(
            {"order_id": order_col, "send": f"{order_col}_send"}
        )
        attributed = null_safe_join(
            attributed, send_lookup, [order_col, "sale_date"], "left"
        )
    send = F.least("purchase_order_send", "reference_send")
    return attributed.select(
        *SALE_KEY,
        "revenue",
        send["campaign"].alias("campaign"),
        send["tracking_code"].alias("tracking_code"),
        F.date_sub("sale_date", send["lag_days"]).alias("send_day"),
        send["lag_days"].alias("lag_days"),
    )


def single_count_report(last_sends: DataFrame, engagement: DataFrame) -> DataFrame:
    """Aggregate engagement and revenue per month and upper-cased campaign, counting each sale once under its last send.

    Renewals and sales without a send are reported in the sale month, all other sales in the send month.
    """
    use_send_month = F.col("send_day").isNotNull() & (
        F.col("transaction_type") != REPEAT_PURCHASE
    )
    sales = classify_transactions(last_sends).select(
        truncate_to_month(
            F.when(use_send_month, F.col("send_day")).otherwise(F.col("sale_date"))
        ).alias("month"),
        F.upper("campaign").alias("campaign"),
        "revenue",
        "invoice",
    )
    return (
        union_by_name(sales, engagement)
        .groupBy("month", "campaign")
        .agg(
            *(
                decimal_sum_or_zero(name).alias(name)
                for name in ("delivered", "unique_opened", "unique_click")
            ),
            *(sum_or_zero(name).alias(name) for name in ("visits", "revenue")),
            F.count_distinct("invoice").alias("orders"),
        )
    )


def attribution_lag(last_sends: DataFrame) -> DataFrame:
    """Summarize the lag between send and sale per send month and transaction type."""
    keys = ["send_month", "transaction_type"]
    lag_months = calendar_months_between("send_day", "sale_date")
    revenue_buckets = {
        "revenue": F.lit(True),
        "same_month_revenue": lag_months == 0,
        "next_month_revenue": lag_months == 1,
        "later_revenue": lag_months > 1,
    }
    # Lags are whole days, so a histogram gives exact percentiles and its size is bounded by the date range.
    histogram = (
        classify_transactions(last_sends.filter(F.col("send_day").isNotNull()))
        .withColumn("send_month", truncate_to_month("send_day"))
        .groupBy(*keys, "lag_days")
        .agg(
            F.count("*").alias("sale_count"),
            *(
                sum_or_zero(F.when(condition, F.col("revenue"))).alias(name)
                for name, condition in revenue_buckets.items()
            ),
        )
    )
    window = Window.partitionBy(*keys)
    cumulative = histogram.withColumns(
        {
            "so_far": F.sum("sale_count").over(window.orderBy("lag_days")),
            "in_all": F.sum("sale_count").over(window),
        }
    )
    return cumulative.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("sale_count", *revenue_buckets)),
        *(
            F.min(
                F.when(
                    F.col("so_far") * 100 >= F.col("in_all") * percentile,
                    F.col("lag_days"),
                )
            ).alias(name)
            for name, percentile in (("median_lag_days", 50), ("p90_lag_days", 90))
        ),
    )


def time_decay_attribution(
    sales: DataFrame,
    orders: DataFrame,
    sends: DataFrame,
    lookback_days: int = 90,
    half_life_days: float = 7,
) -> DataFrame:
    """Split each sale across the recent sends of its codes and sum the credit per month and campaign.

    A send's weight halves every ``half_life_days``. Sales with no send in the lookback window get a null campaign.
    """
    baskets = materialize(_aggregate_baskets(sales, orders, "sale_date"))
    side_codes = baskets.join(side_order_exclusive_codes(baskets, orders), ORDER_PAIR)
    orders, sends = _collapse_skewed_orders(orders, sends)
    main_codes = baskets.join(
        orders.withColumnRenamed("order_id", "main_order"), "main_order"
    )
    basket_codes = materialize(
        union_by_name(main_codes, side_codes).select(*_BASKET_KEY, "tracking_code")
    )
    touches = materialize(
        _compute_touch_weights(basket_codes, sends, lookback_days, half_life_days)
    )
    code_weights = touches.groupBy(*_CODE_DAY_KEY).agg(
        F.sum("weight").alias("weight"), F.count("*").alias("campaigns")
    )
    # Codes with no send in the lookback window get no credit, so the inner join drops them early.
    touched_codes = materialize(
        null_safe_join(basket_codes, code_weights, _CODE_DAY_KEY)
    )
    totals = materialize(_add_total_weight(baskets, touched_codes))
    # Baskets with a single touched code already have it in widest_code, so they skip the join.
    shares = union_by_name(
        totals.filter(F.col("codes") == 1).withColumn(
            "tracking_code", F.col("widest_code")
        ),
        materialize(
            null_safe_join(
                touched_codes.drop("weight", "campaigns"),
                totals.filter(F.col("codes") > 1),
                _BASKET_KEY,
            )
        ),
    )

    unattributed = totals.filter(F.col("total_weight").isNull()).withColumn(
        "credited_sales", F.col("touched_sales")
    )
    credits = union_by_name(
        _compute_decayed_credits(shares, touches),
        _count_touches_from_other_codes(shares, touches),
        unattributed,
    )
    return _sum_credits(
        credits.withColumn("month", truncate_to_month("sale_date")), "month", "campaign"
    )


def allocate_cookieless_revenue(
    cookieless: DataFrame, crm: DataFrame, rules: ChannelRules = DEFAULT_CONFIG.channels
) -> DataFrame:
    """Allocate each campaign's monthly untracked revenue to its email tracking codes in proportion to clicks."""
    keys = ["month", "campaign"]
    campaign = F.upper("campaign").alias("campaign")
    revenue_pools = cookieless.groupBy(
        F.col("report_month").alias("month"), campaign
    ).agg(sum_or_zero("revenue").alias("pool"))
    clicks = (
        normalize_channel(crm, CURRENT_SOURCE, rules)
        .filter(F.col("type") == EMAIL)
        .dropna(subset=[*keys, "tracking_code"])
        .groupBy("month", campaign, "tracking_code")
        .agg(F.sum("unique_click").alias("clicks"))
        .filter(F.col("clicks") > 0)
    )
    total_exprs = F.sum("pool").alias("total_pool"), F.sum("clicks").alias(
        "total_clicks"
    )
    combined = add_group_aggregates(
        materialize(union_by_name(revenue_pools, clicks)), keys, *total_exprs
    )
    # Keep the pool row (null tracking code) only if there is no code to allocate the revenue to.
    is_recipient = F.col("total_pool").isNotNull() & (
        F.col("clicks").isNotNull() | F.col("total_clicks").isNull()
    )
    share = F.coalesce(ratio(F.col("clicks"), F.col("total_clicks")), F.lit(1.0))
    return combined.filter(is_recipient).select(
        *keys,
        "tracking_code",
        share.alias("share"),
        (share * F.col("total_pool")).alias("revenue"),
    )


def _aggregate_baskets(sales: DataFrame, orders: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate sales into baskets: groups that match the same web orders and so are attributed identically."""
    return (
        with_web_orders(sales, orders)
        .groupBy(*ORDER_PAIR, *keys)
        .agg(
            F.count("*").alias("touched_sales"), sum_or_zero("revenue").alias("revenue")
        )
    )


def _sum_credits(credits: DataFrame, *keys: str) -> DataFrame:
    return credits.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _CREDIT_MEASURES)
    )


def _collapse_skewed_orders(
    orders: DataFrame, sends: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace the codes of each order that has very many with one surrogate code that inherits all their sends.

    Sends keep their campaign and original code in ``sender``. Real codes never contain a pipe, so the
    surrogate cannot collide with one.
    """
    narrow_orders, wide_orders = split_wide_orders(orders)
    sends = sends.withColumn("sender", F.struct("campaign", "tracking_code"))
    if wide_orders is None:
        return orders, sends
    surrogate_code = F.concat(F.lit("|"), "order_id")
    surrogate_sends = (
        sends.join(wide_orders, "tracking_code")
        .withColumn("tracking_code", surrogate_code)
        .drop("order_id")
    )
    return narrow_orders.withColumn(
        "tracking_code", F.coalesce("tracking_code", surrogate_code)
    ), union_by_name(sends, surrogate_sends)


def _find_latest_sends(code_days: DataFrame, sends: DataFrame) -> DataFrame:
    """Return each code's latest ``send`` as of each sale date, as a struct that sorts the preferred send first.

    Sale dates and send dates are unioned into one timeline per code, with at most one row per day.
    """
    timeline = (
        union_by_name(
            code_days.withColumn("asked", F.lit(True)),
            sends.withColumnRenamed("send_day", "sale_date"),
        )
        .groupBy(*_CODE_DAY_KEY)
        .agg(F.bool_or("asked").alias("asked"), F.min("sender").alias("sender"))
    )
    send_event = F.when(
        F.col("sender").isNotNull(),
        F.struct(F.col("sale_date").alias("day"), "sender.*"),
    )
    latest_event = F.last(send_event, ignorenulls=True).over(
        Window.partitionBy("tracking_code").orderBy("sale_date")
    )
    send = F.struct(
        F.datediff("sale_date", "latest.day").alias("lag_days"),
        "latest.campaign",
        "latest.tracking_code",
    )
    return (
        timeline.withColumn("latest", latest_event)
        .filter(F.col("asked") & F.col("latest").isNotNull())
        .select(*_CODE_DAY_KEY, send.alias("send"))
    )


def _compute_touch_weights(
    code_days: DataFrame, sends: DataFrame, lookback_days: int, half_life_days: float
) -> DataFrame:
    """Sum the ``weight`` of each campaign's recent sends per code and sale date. ``code_days`` may contain duplicates."""

    def date_bin(date_col: str) -> Column:
        return F.floor(F.unix_date(date_col) / (lookback_days + 1))

    # Binned range join: a send can only match sales in its own or the next bin. The bin width bounds each date set.
    binned_sale_dates = code_days.groupBy(
        "tracking_code", date_bin("sale_date").alias("period")
    ).agg(F.collect_set("sale_date").alias("sale_dates"))
    binned_sends = sends.withColumn(
        "period", F.explode(F.array(date_bin("send_day"), date_bin("send_day") + 1))
    )
    lag_days = F.datediff("sale_date", "send_day")
    return (
        null_safe_join(
            binned_sends.dropna(subset=["tracking_code"]),
            binned_sale_dates,
            ["tracking_code", "period"],
        )
        .withColumn("sale_date", F.explode("sale_dates"))
        .filter(lag_days.between(0, lookback_days))
        .groupBy(*_CODE_DAY_KEY, "campaign")
        .agg(F.sum(F.pow(0.5, lag_days / half_life_days)).alias("weight"))
    )


def _add_total_weight(baskets: DataFrame, touched_codes: DataFrame) -> DataFrame:
    """Add each basket's ``total_weight``, number of touched ``codes`` and ``widest_code`` (the one with most campaigns)."""
    return (
        union_by_name(baskets, touched_codes)
        .groupBy(*_BASKET_KEY)
        .agg(
            F.sum("touched_sales").alias("touched_sales"),
            F.sum("revenue").alias("revenue"),
            F.sum("weight").alias("total_weight"),
            F.count("weight").alias("codes"),
            F.max_by("tracking_code", "campaigns").alias("widest_code"),
        )
    )


def _compute_decayed_credits(shares: DataFrame, touches: DataFrame) -> DataFrame:
    """Compute weighted credit for all codes, counting ``touched_sales`` only for the campaigns of ``widest_code``."""
    is_widest = F.col("tracking_code") == F.col("widest_code")
    per_unit_weight = shares.groupBy(*_CODE_DAY_KEY).agg(
        sum_or_zero(F.when(is_widest, F.col("touched_sales"))).alias("touched_sales"),
        F.sum(F.col("touched_sales") / F.col("total_weight")).alias("credited_sales"),
        F.sum(F.col("revenue") / F.col("total_weight")).alias("revenue"),
    )
    weighted_measures = {
        name: F.col(name) * F.col("weight") for name in ("credited_sales", "revenue")
    }
    return null_safe_join(touches, per_unit_weight, _CODE_DAY_KEY).withColumns(
        weighted_measures
    )


def _count_touches_from_other_codes(shares: DataFrame, touches: DataFrame) -> DataFrame:
    """Return ``touched_sales`` for campaigns not covered by ``widest_code``, counting each sale once per campaign."""
    widest_code_touches = touches.withColumnRenamed("tracking_code", "widest_code")
    return (
        shares.filter(F.col("tracking_code") != F.col("widest_code"))
        .join(touches, _CODE_DAY_KEY)
        .join(
            widest_code_touches, ["widest_code", "sale_date", "campaign"], "left_anti"
        )
        .select(*_BASKET_KEY, "campaign", "touched_sales")
        .distinct()
    )
