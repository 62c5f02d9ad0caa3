"""Skew-resistant aggregation, filtering and sampling that avoid shuffling document text."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.operators.sieve import BloomFilter
from sendledger.sources.scratch import materialize

# Salts are tracked in a 64-bit bitmask, one bit per salt.
_NUM_SALTS = 64


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` ID and materialize the result so that task retries cannot change the IDs."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def document_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, since IDs may be null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def document_sort_key() -> Column:
    """Return a unique sort key that orders by ``doc_id``, nulls last. Requires ``identity`` and ``row`` columns."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "identity", "row")


class SaltedAggregator:
    """Joins group aggregates back to their rows, using salting to handle heavily skewed keys.

    Rows are salted by a hash of the ``spread`` column. Aggregates are partially computed before the
    shuffle and record which salts occur in each group. They are replicated only to those salts, so a
    hot key is joined across many tasks, which adaptive query execution can split further, while small
    groups avoid needless replication. Keys must not be null.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread: str):
        self._rows = df.withColumn("_salt", F.pmod(F.hash(spread), F.lit(_NUM_SALTS)))
        self._keys = list(keys)

    def totals(self, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per group. The result may be filtered or extended before calling ``attach``."""
        salt_bitmask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
        return self._rows.groupBy(*self._keys).agg(*aggregates, salt_bitmask)

    def attach(self, totals_df: DataFrame) -> DataFrame:
        """Inner join the input rows to their group's aggregates in ``totals_df``."""
        all_salts = F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
        salted_totals_df = (
            totals_df.withColumn("_salt", all_salts)
            .filter(F.getbit("_salts", "_salt") == 1)
            .drop("_salts")
        )
        return self._rows.join(salted_totals_df, [*self._keys, "_salt"]).drop("_salt")


def filter_by_verdicts(docs_df: DataFrame, verdicts_df: DataFrame) -> DataFrame:
    """Drop documents whose ``identity`` has a verdict with ``kept`` set to false.

    Rows that share an identity (same ID and text) are deduplicated to at most one, the first when ordered
    by the remaining columns. Only rows whose ID has a rejecting verdict are shuffled; the rest pass through.
    """
    flagged_keys_df = materialize(
        verdicts_df.groupBy("identity")
        .agg(F.bool_or("kept").alias("one_stays"), F.bool_and("kept").alias("all_stay"))
        .filter(~F.col("all_stay"))
        .select("identity.doc_id", "identity", "one_stays")
    )
    bloom_filter = BloomFilter(flagged_keys_df, "doc_id")
    tiebreaker = F.to_json(F.col("document").dropFields("text"))
    deduplicated_df = (
        bloom_filter.hits(docs_df)
        .select(document_key().alias("identity"), F.struct("*").alias("document"))
        .groupBy("identity")
        .agg(F.min_by("document", tiebreaker).alias("document"))
        .join(flagged_keys_df.filter(~F.col("one_stays")), "identity", "left_anti")
    )
    return bloom_filter.misses(docs_df).union(deduplicated_df.select("document.*"))


def bounded_sample(
    df: DataFrame, text_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Materialize a deterministic, hash-based sample of distinct, untruncated texts within the row and byte limits."""
    text_hash = F.xxhash64(text_col).alias("lot")
    text_bytes = F.octet_length(text_col).alias("size")
    eligible_df = df.filter(text_bytes <= max_bytes)
    candidates = (
        eligible_df.select(text_hash, text_bytes)
        .distinct()
        .orderBy("lot")
        .limit(max_rows)
        .collect()
    )
    sampled_hashes = [
        row.lot
        for row, total in zip(candidates, accumulate(row.size for row in candidates))
        if total <= max_bytes
    ]
    sampled_df = eligible_df.filter(
        text_hash <= sampled_hashes[-1] if sampled_hashes else F.lit(False)
    )
    return materialize(
        sampled_df.groupBy(text_hash)
        .agg(F.max(F.struct("*")).alias("chosen"))
        .select("chosen.*")
    )
