"""Trace the report's revenue back to invoices.

Each fact is credited with the full revenue of one *sales group*: the sales of its tracking code in one
month, for either one transaction type or all types. Facts are built as usual but retain their sales group
key, which joins them to that group's invoices. Both sides are pre-aggregated so that the join does not
fan out beyond the rows of the result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sendledger.config import LEGACY_SOURCE
from sendledger.functions.numbers import (
    AMOUNT_TYPE,
    coalesce_zero,
    ratio,
    sum_or_zero,
    times,
    decimal_sum_or_zero,
)
from sendledger.operators.conflicts import (
    CAMPAIGN_MONTH_KEY,
    find_source_conflicts,
    filter_conflicting_facts,
)
from sendledger.operators.currency import to_base_currency
from sendledger.operators.facts import SALES_GROUP
from sendledger.operators.joins import null_safe_join
from sendledger.operators.order_matching import match_sales
from sendledger.operators.partitioning import cluster_by
from sendledger.operators.revenue import (
    expand_rollup_grains,
    with_month_and_transaction_type,
)
from sendledger.sources.scratch import materialize

_GROUP_KEY = ["tracking_code", "month", "transaction_type"]
_INVOICE_KEY = ["tracking_code", "org", "invoice"]
_RESULT_KEY = [*CAMPAIGN_MONTH_KEY, "route", *_INVOICE_KEY]


def with_sales_group_key(rollups: DataFrame) -> DataFrame:
    """Add the sales group key to the output of ``sales_rollups``, so that facts built from it retain the key."""
    return rollups.withColumn(SALES_GROUP, F.struct("month", "transaction_type"))


def invoice_lineage(
    facts: DataFrame, sales: DataFrame, order_map: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute each invoice's revenue contribution per report date, campaign, route, tracking code and organization.

    ``credits`` counts the (fact, sale match) pairs for the invoice. The amounts reconcile with the report,
    excluding legacy results and cookieless revenue, which have no invoices. ``facts`` must be a materialized
    table of all facts, built from ``with_sales_group_key``; the only measure it needs is ``delivered``.
    """
    route = (
        F.when(F.col("source") == LEGACY_SOURCE, "recurring")
        .when(F.col("transaction_type").isNull(), "same_month")
        .otherwise("deferred")
    )
    fact_counts = materialize(
        filter_conflicting_facts(facts, materialize(find_source_conflicts(facts)))
        .filter(F.col(SALES_GROUP).isNotNull())
        .select("*", f"{SALES_GROUP}.*")
        .groupBy(*CAMPAIGN_MONTH_KEY, route.alias("route"), *_GROUP_KEY)
        .agg(F.count("*").alias("facts"))
    )
    attributed_orders = order_map.join(
        fact_counts.select("tracking_code").distinct(), "tracking_code", "left_semi"
    )
    invoices = materialize(
        _invoice_contributions(
            match_sales(with_month_and_transaction_type(sales), attributed_orders),
            rates,
        )
    )
    invoices_with_rates = invoices.filter(F.col("rated").isNotNull())
    mean_rates = invoices_with_rates.groupBy(*_GROUP_KEY).agg(
        ratio(F.sum("rate"), F.sum("rated")).alias("mean_rate")
    )
    fact_counts_with_rates = null_safe_join(fact_counts, mean_rates, _GROUP_KEY, "left")

    def compute_credits(contributions: DataFrame) -> DataFrame:
        amount = times(F.col("net"), F.col("facts"))
        return null_safe_join(contributions, fact_counts_with_rates, _GROUP_KEY).select(
            *_RESULT_KEY,
            (F.col("facts") * F.col("matches")).alias("credits"),
            coalesce_zero(amount).cast(AMOUNT_TYPE).alias("revenue_local"),
            coalesce_zero(to_base_currency(amount, F.col("mean_rate"))).alias(
                "revenue"
            ),
        )

    # Each route uses one grain, so only invoices spanning several months or transaction types can produce duplicate keys.
    split_invoice_totals = (
        compute_credits(invoices.filter("is_split"))
        .groupBy(*_RESULT_KEY)
        .agg(
            F.sum("credits").alias("credits"),
            decimal_sum_or_zero("revenue_local").alias("revenue_local"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    return compute_credits(invoices.filter(~F.col("is_split"))).unionByName(
        split_invoice_totals
    )


def _invoice_contributions(matches: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each invoice's contribution to its sales groups.

    As in the report, a sale counts once for each FX rate of its organization. ``is_split`` is true if,
    for one tracking code, the invoice belongs to more than one group at either of the two grains.
    """
    rates_by_org = rates.groupBy("org").agg(
        F.count("*").alias("quotes"), F.sum("rate").alias("rate")
    )
    return (
        expand_rollup_grains(cluster_by(matches, *_INVOICE_KEY))
        .groupBy(*_GROUP_KEY, "org", "invoice")
        .agg(F.count("*").alias("matches"), decimal_sum_or_zero("net").alias("net"))
        .withColumn(
            "is_split", F.count("*").over(Window.partitionBy(*_INVOICE_KEY)) > 2
        )
        .join(rates_by_org, "org", "left")
        .withColumns(
            {
                "net": times(F.col("net"), F.coalesce("quotes", F.lit(1))),
                "rate": times(F.col("rate"), F.col("matches")),
                "rated": F.col("quotes") * F.col("matches"),
            }
        )
    )
