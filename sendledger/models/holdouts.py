"""Incremental revenue from messages, measured against randomized holdout groups.

Likely buyers are targeted more often, so comparing recipients with all other customers would overstate
the effect. Among the customers targeted in one country, type and month, however, treatment is random.
Each such stratum is a separate experiment, and the effects are summed rather than pooled because holdout
probabilities differ. Assignment is re-randomized each time, so other messages affect both groups equally.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.functions.dates import truncate_to_month
from sendledger.functions.numbers import coalesce_zero, sum_or_zero
from sendledger.operators.joins import null_safe_join, add_group_aggregates

_HOLDOUT_KEY = ["country", "type", "send_month"]


def compute_customer_revenue(
    sales_df: DataFrame, order_customers_df: DataFrame
) -> DataFrame:
    """Sum the ``revenue`` of valued sales per customer and month. Orders with several buyers are split evenly."""
    buyers_df = order_customers_df.filter(
        (F.col("purchase_order") != "") & F.col("customer_id").isNotNull()
    ).distinct()
    buyers_with_counts_df = add_group_aggregates(
        buyers_df, ["purchase_order"], F.count("*").alias("buyers")
    )
    orders_df = sales_df.groupBy("purchase_order", "month").agg(
        sum_or_zero("revenue").alias("revenue")
    )
    return (
        null_safe_join(buyers_with_counts_df, orders_df, ["purchase_order"])
        .groupBy("customer_id", "month")
        .agg(F.sum(F.col("revenue") / F.col("buyers")).alias("revenue"))
    )


def compute_holdout_lift(
    holdouts_df: DataFrame, revenue_df: DataFrame, carry_over_months: int = 3
) -> DataFrame:
    """Estimate the revenue lift of treated over held-out customers per country and message type.

    ``revenue_df`` is the output of ``compute_customer_revenue``. ``same_month_revenue`` is the effect in the
    send month, and ``incremental_revenue`` also includes the next ``carry_over_months``, as far as sales data
    is available. Each has a standard error. Rows with nulls, customers in both groups of an experiment, and
    experiments missing either group are excluded. The effect covers registered customers only, not a send's
    whole audience.
    """
    assignments_df = (
        holdouts_df.dropna()
        .withColumn("send_month", truncate_to_month("send_month"))
        .groupBy("customer_id", *_HOLDOUT_KEY)
        .agg(
            F.bool_and("held_out").alias("held_out"),
            F.bool_and(~F.col("held_out")).alias("reached"),
        )
        .filter(F.col("held_out") | F.col("reached"))
    )
    spend_df = (
        revenue_df.withColumn(
            "lag", F.explode(F.sequence(F.lit(0), F.lit(carry_over_months)))
        )
        .groupBy(
            "customer_id", F.add_months("month", -F.col("lag")).alias("send_month")
        )
        .agg(
            F.sum(F.when(F.col("lag") == 0, F.col("revenue"))).alias("same_month"),
            F.sum("revenue").alias("incremental"),
        )
    )
    num_treated = F.count_if("reached")
    num_held_out = F.count_if("held_out")
    horizons = ("same_month", "incremental")

    def estimate_lift(horizon: str) -> Column:
        spend = coalesce_zero(horizon)
        mean_diff = F.avg(F.when(F.col("reached"), spend)) - F.avg(
            F.when(F.col("held_out"), spend)
        )
        # Randomization variance of the difference in means under the null hypothesis of no effect.
        variance = F.try_divide(
            F.var_samp(spend) * F.count("*"), num_treated * num_held_out
        )
        return F.struct(
            (num_treated * mean_diff).alias("lift"),
            (num_treated * num_treated * variance).alias("variance"),
        ).alias(horizon)

    return (
        assignments_df.join(spend_df, ["customer_id", "send_month"], "left")
        .groupBy(*_HOLDOUT_KEY)
        .agg(
            num_treated.alias("reached"),
            num_held_out.alias("held_out"),
            *map(estimate_lift, horizons),
        )
        .filter((F.col("reached") > 0) & (F.col("held_out") > 0))
        .groupBy("country", "type")
        .agg(
            F.count("*").alias("months"),
            *(F.sum(group).alias(group) for group in ("reached", "held_out")),
            *(
                F.sum(f"{horizon}.lift").alias(f"{horizon}_revenue")
                for horizon in horizons
            ),
            *(
                F.sqrt(F.sum(f"{horizon}.variance")).alias(f"{horizon}_error")
                for horizon in horizons
            ),
        )
    )
