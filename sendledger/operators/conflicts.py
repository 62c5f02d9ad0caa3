"""Detect and resolve campaign months reported by both CRMs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendledger.config import CURRENT_SOURCE, LEGACY_SOURCE
from sendledger.operators.joins import null_safe_join, union_by_name
from sendledger.operators.sieve import BloomFilter
from sendledger.sources.schemas import BUSINESS_MEASURES, FUNNEL_MEASURES

CAMPAIGN_MONTH_KEY = ("date", "campaign")


def find_source_conflicts(facts: DataFrame) -> DataFrame:
    """Return the dates and campaigns where a current and a legacy row have the same ``delivered`` (null-safe)."""
    source = F.col("source")
    return (
        facts.groupBy(*CAMPAIGN_MONTH_KEY, "delivered")
        .agg(
            (
                F.bool_or(source == CURRENT_SOURCE) & F.bool_or(source == LEGACY_SOURCE)
            ).alias("in_both")
        )
        .filter("in_both")
        .select(*CAMPAIGN_MONTH_KEY)
        .distinct()
    )


def filter_conflicting_facts(facts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Return the facts to report, flagging those that match a conflict's date and campaign as ``in_conflict``.

    Unflagged rows are kept only if they cannot match any conflict, and a null campaign could match any
    campaign: a fact with a null campaign is dropped if any conflict exists, and a conflict with a null
    campaign drops all unflagged rows. Only facts that pass the Bloom filter are shuffled. Both inputs
    are read several times.
    """
    has_campaign = F.col("campaign").isNotNull()
    all_conflicts_have_campaign = conflicts.agg(F.bool_and(has_campaign)).scalar()
    no_conflicts = all_conflicts_have_campaign.isNull()
    conflict_flags = (
        conflicts.filter(has_campaign)
        .withColumn("in_conflict", F.lit(True))
        .hint("shuffle_hash")
    )
    key_hash = F.xxhash64(F.col("date").cast("date"), "campaign").alias("_group")
    bloom_filter = BloomFilter(conflict_flags.select(key_hash), "_group")
    hashed_facts = facts.select("*", key_hash)
    return (
        union_by_name(
            null_safe_join(
                bloom_filter.hits(hashed_facts),
                conflict_flags,
                CAMPAIGN_MONTH_KEY,
                "left",
            ),
            bloom_filter.misses(hashed_facts),
        )
        .drop("_group")
        .withColumn("in_conflict", F.col("in_conflict").isNotNull())
        .filter(
            F.col("in_conflict")
            | no_conflicts
            | (all_conflicts_have_campaign & has_campaign)
        )
    )


def resolve_source_conflicts(facts: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Filter facts and resolve conflicts, keeping both sources' business measures but only legacy funnel measures.

    Each conflicting row produces a row of business measures. A legacy row also produces a row of funnel measures.
    """
    parts = (
        F.when(~F.col("in_conflict"), F.lit(["whole"]))
        .when(F.col("source") == LEGACY_SOURCE, F.lit(["business", "funnel"]))
        .otherwise(F.lit(["business"]))
    )
    masked_measures = {
        name: F.when(F.col("_part") == part, 0).otherwise(F.col(name))
        for part, excluded_measures in (
            ("business", FUNNEL_MEASURES),
            ("funnel", BUSINESS_MEASURES),
        )
        for name in excluded_measures
        if name in facts.columns
    }
    exploded_facts = filter_conflicting_facts(facts, conflicts).withColumn(
        "_part", F.explode(parts)
    )
    return exploded_facts.withColumns(masked_measures).select(*facts.columns)


def filter_by_source_priority(
    facts: DataFrame, priority: Sequence[str] = (LEGACY_SOURCE, CURRENT_SOURCE)
) -> DataFrame:
    """Keep the rows of the highest-priority source present for each date and campaign.

    Sources missing from ``priority`` rank last. Rows of the first source are always kept, so they are not shuffled.
    ``facts`` is read several times.
    """
    priority_index = F.array_position(F.lit(list(priority)), F.col("source"))
    ranked_facts = facts.withColumn(
        "_rank", F.when(priority_index > 0, priority_index).otherwise(len(priority) + 1)
    )
    # Hash join against one narrow row per group to avoid sorting the wide fact rows, which would spill.
    best_ranks = (
        ranked_facts.groupBy(*CAMPAIGN_MONTH_KEY)
        .agg(F.min("_rank").alias("_best"))
        .hint("shuffle_hash")
    )
    is_top_priority = F.col("_rank") == 1
    fallback_facts = null_safe_join(
        ranked_facts.filter(~is_top_priority), best_ranks, CAMPAIGN_MONTH_KEY, "left"
    ).filter(F.col("_rank") == F.col("_best"))
    return union_by_name(ranked_facts.filter(is_top_priority), fallback_facts).select(
        *facts.columns
    )
