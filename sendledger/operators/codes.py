"""Data quality checks for tracking codes: coverage across systems, typos and overlap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.functions.numbers import coalesce_zero, sum_or_zero
from sendledger.functions.tracking import normalized_code, normalize_separators
from sendledger.operators.cleaning import align_to_month
from sendledger.operators.graphs import connected_components
from sendledger.operators.joins import (
    null_safe_join,
    union_by_name,
    add_group_aggregates,
)
from sendledger.operators.similarity import find_pairs_within_one_edit
from sendledger.sources.scratch import materialize

# Approximate number of codes per side of each square tile in the per-order self-join.
_CODES_PER_TILE = 256


def tracking_code_coverage(
    uploads: DataFrame, legacy: DataFrame, web: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each code's source systems, web order count and orphan visits (those with no send in the same month).

    All versions of a send have the same code and month, so ``uploads`` does not need to be deduplicated.
    """
    system = F.col("system")
    occurrences = union_by_name(
        align_to_month(uploads).select(
            "tracking_code", "month", F.lit("crm").alias("system")
        ),
        legacy.select(
            normalize_separators(F.col("tracking_code")).alias("tracking_code"),
            F.lit("legacy").alias("system"),
        ),
        web.select("tracking_code", "month", "visits", F.lit("web").alias("system")),
        orders.select("tracking_code", F.lit("orders").alias("system")),
    )
    system_flags = {"in_crm": "crm", "in_legacy": "legacy", "in_web": "web"}
    monthly_coverage = occurrences.groupBy("tracking_code", "month").agg(
        *(F.bool_or(system == name).alias(flag) for flag, name in system_flags.items()),
        F.sum("visits").alias("visits"),
        F.count_if(system == "orders").alias("web_orders"),
    )
    is_orphan = F.col("month").isNull() | ~F.col("in_crm")
    return (
        monthly_coverage.groupBy("tracking_code")
        .agg(
            *(F.bool_or(flag).alias(flag) for flag in system_flags),
            sum_or_zero("visits").alias("visits"),
            sum_or_zero(F.when(is_orphan, F.col("visits"))).alias("orphan_visits"),
            F.sum("web_orders").alias("web_orders"),
        )
        .filter(F.col("tracking_code").isNotNull())
    )


def suggest_code_matches(coverage: DataFrame) -> DataFrame:
    """Suggest the closest known code within edit distance 1 for each web code missing from both CRMs.

    Matching ignores case and trailing spaces or underscores. Ties are broken by the smallest code.
    """
    code = F.col("tracking_code")
    codes = materialize(
        coverage.select(
            code,
            "visits",
            (F.col("in_crm") | F.col("in_legacy")).alias("known"),
            F.rtrim(F.upper(code), F.lit(" _")).alias("text"),
        )
    )
    unmatched_codes = codes.filter(~F.col("known") & (code != ""))
    known_codes = (
        codes.filter("known")
        .groupBy("text")
        .agg(F.count("*").alias("spellings"), F.min(code).alias("code"))
    )
    best_matches = (
        find_pairs_within_one_edit(
            unmatched_codes.select("text").distinct(), known_codes.select("text")
        )
        .join(known_codes.withColumnRenamed("text", "right_text"), "right_text")
        .groupBy(F.col("left_text").alias("text"))
        .agg(
            F.min(F.struct("distance", "code")).alias("best"),
            F.sum("spellings").alias("candidates"),
        )
    )
    return null_safe_join(unmatched_codes, best_matches, ["text"], "left").select(
        code.alias("web_code"),
        "visits",
        F.col("best.code").alias("suggested_code"),
        "best.distance",
        coalesce_zero("candidates").alias("candidates"),
    )


def compute_code_overlap(
    orders: DataFrame, codes_per_tile: int = _CODES_PER_TILE
) -> DataFrame:
    """Return the pairs of codes that share web orders, with their Jaccard similarity.

    Every pair of an order's codes appears in the result, so there are no candidate pairs to prune. To handle
    skew, the self-join for an order with many codes is split into tiles that run in different tasks.
    """
    order_codes = materialize(orders.filter(F.col("tracking_code") != ""))
    multi_code_orders = add_group_aggregates(
        order_codes, ["order_id"], F.count("*").alias("codes")
    ).filter(F.col("codes") > 1)
    num_bands = F.ceil(F.col("codes") / codes_per_tile)
    banded_codes = multi_code_orders.select(
        "order_id",
        "tracking_code",
        F.pmod(F.xxhash64("tracking_code"), num_bands).alias("own_band"),
        F.explode(F.sequence(F.lit(0), num_bands - 1)).alias("any_band"),
    )
    # Tiles have small inputs but large outputs; an explicit partition count stops AQE from coalescing them.
    num_partitions = int(orders.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ["order_id", "band_a", "band_b"]
    side_a = banded_codes.toDF("order_id", "code_a", "band_a", "band_b").repartition(
        num_partitions, *tile_key
    )
    side_b = banded_codes.toDF("order_id", "code_b", "band_b", "band_a")
    overlaps = (
        side_a.join(side_b, tile_key)
        .filter(F.col("code_a") < F.col("code_b"))
        .groupBy("code_a", "code_b")
        .agg(F.count("*").alias("shared_orders"))
    )
    order_counts = order_codes.groupBy("tracking_code").count()
    for side in "ab":
        overlaps = null_safe_join(
            overlaps,
            order_counts.toDF(f"code_{side}", f"orders_{side}"),
            [f"code_{side}"],
        )
    union_size = F.col("orders_a") + F.col("orders_b") - F.col("shared_orders")
    return overlaps.withColumn("jaccard", F.col("shared_orders") / union_size)


def group_connected_campaigns(uploads: DataFrame, legacy: DataFrame) -> DataFrame:
    """Group the upper-cased campaigns of both CRMs into connected components linked by shared tracking codes."""

    def select_campaign_codes(df: DataFrame, is_current: bool) -> DataFrame:
        code = F.nullif(normalized_code(F.col("tracking_code")), F.lit(""))
        return df.filter(F.col("campaign").isNotNull()).select(
            F.upper("campaign").alias("campaign"),
            code.alias("code"),
            F.lit(is_current).alias("is_current"),
        )

    campaign_codes = materialize(
        union_by_name(
            select_campaign_codes(uploads, True), select_campaign_codes(legacy, False)
        )
        .groupBy("campaign", "code")
        .agg(
            F.bool_or("is_current").alias("in_crm"),
            F.bool_or(~F.col("is_current")).alias("in_legacy"),
        )
    )
    # Link every campaign that uses a code to the smallest such campaign, which connects them with one edge each.
    code_owners = (
        campaign_codes.dropna(subset=["code"])
        .groupBy("code")
        .agg(F.min("campaign").alias("owner"))
    )
    edges = materialize(null_safe_join(campaign_codes, code_owners, ["code"], "left"))
    components = connected_components(
        edges.select(F.col("campaign").alias("node"), F.col("owner").alias("other"))
    )

    system_flag_exprs = [
        F.bool_or(flag).alias(flag) for flag in ("in_crm", "in_legacy")
    ]
    campaigns = materialize(
        edges.groupBy("campaign")
        .agg(
            F.count_if(F.col("owner") == F.col("campaign")).alias("owned_codes"),
            *system_flag_exprs,
        )
        .join(components.withColumnRenamed("node", "campaign"), "campaign", "left")
        .withColumn("group_name", F.coalesce("root", "campaign"))
    )
    group_aggregates = {
        "group_campaigns": F.count("*"),
        "group_codes": F.sum("owned_codes"),
        "in_both_systems": F.bool_or("in_crm") & F.bool_or("in_legacy"),
    }
    grouped = add_group_aggregates(
        campaigns,
        ["group_name"],
        *(expr.alias(name) for name, expr in group_aggregates.items()),
    )
    return grouped.select("campaign", "group_name", *group_aggregates)
