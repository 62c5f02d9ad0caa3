"""Exact deduplication by progressive refinement.

Texts are grouped by length, then by prefix hash within each length. Only those that still collide are
read again to compute a digest of their full content. Each stage shuffles a few numbers per document,
never the text itself.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sendledger.llm.rows import (
    SaltedAggregator,
    filter_by_verdicts,
    document_sort_key,
    document_key,
    materialize_with_row_ids,
)
from sendledger.llm.text import sanitize_text, without_white_space
from sendledger.operators.sieve import BloomFilter
from sendledger.sources.scratch import materialize

PREFIX_CHARS = 128

Normalizer = Callable[[Column], Column]


def find_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = without_white_space,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each document with its duplicate ``group_size``, the group's ``keep_id`` and a ``kept`` flag.

    Texts are compared after ``normalize``; by default null, empty and blank texts form one group.
    The longest original text is kept, with ties broken by smallest id, nulls last. Exactly one of any
    identical rows is kept. ``carry`` lists extra expressions to pass through to the output, avoiding a join.
    """
    passthrough = F.struct("doc_id", *carry).alias("carried")
    fingerprints_df = _build_fingerprints(docs, normalize, passthrough)
    candidate_filter = _build_candidate_filter(fingerprints_df)
    unique_df = candidate_filter.misses(fingerprints_df).withColumns(
        {
            "keep_id": F.col("doc_id"),
            "group_size": F.lit(1).cast("bigint"),
            "kept": F.lit(True),
        }
    )
    columns = ["carried.*", "keep_id", "group_size", "kept"]
    return unique_df.select(*columns).union(
        _by_content(candidate_filter.hits(docs), normalize, passthrough).select(
            *columns
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, normalize: Normalizer = without_white_space
) -> DataFrame:
    """Return the documents that ``find_exact_duplicates`` marks as kept, preserving all columns."""
    candidate_filter = _build_candidate_filter(_build_fingerprints(docs, normalize))
    return filter_by_verdicts(docs, _by_content(candidate_filter.hits(docs), normalize))


def _build_fingerprints(
    docs: DataFrame, normalize: Normalizer, *extra: Column
) -> DataFrame:
    normalized_text = normalize(sanitize_text())
    length = F.octet_length(normalized_text)
    prefix_hash = F.xxhash64(F.substring(normalized_text, 1, PREFIX_CHARS))
    return materialize_with_row_ids(
        docs.select(
            "doc_id", length.alias("length"), prefix_hash.alias("prefix"), *extra
        )
    )


def _build_candidate_filter(fingerprints_df: DataFrame) -> BloomFilter:
    """Build a Bloom filter of the documents that share both length and prefix hash with another.

    False positives are harmless: they end up in singleton groups.
    """
    candidates_df = fingerprints_df.select("row", "doc_id", "length", "prefix")
    for group_keys in (["length"], ["length", "prefix"]):
        aggregator = SaltedAggregator(candidates_df, group_keys, spread="row")
        candidates_df = aggregator.attach(
            aggregator.totals(F.count("*").alias("size"))
            .filter(F.col("size") > 1)
            .drop("size")
        )
    return BloomFilter(materialize(candidates_df.select("doc_id")), "doc_id")


def _by_content(docs: DataFrame, normalize: Normalizer, *extra: Column) -> DataFrame:
    digest = F.unhex(F.sha2(normalize(sanitize_text()), 256))
    n_chars = F.length(sanitize_text())
    digests_df = materialize_with_row_ids(
        docs.select(
            "doc_id",
            document_key().alias("identity"),
            n_chars.alias("n_chars"),
            digest.alias("digest"),
            *extra
        )
    )
    aggregator = SaltedAggregator(digests_df, ["digest"], spread="row")
    canonical_doc = F.min_by(
        F.struct("doc_id", "row"), F.struct(-F.col("n_chars"), document_sort_key())
    )
    return aggregator.attach(
        aggregator.totals(
            canonical_doc.alias("keeper"), F.count("*").alias("group_size")
        )
    ).withColumns(
        {"keep_id": F.col("keeper.doc_id"), "kept": F.col("keeper.row") == F.col("row")}
    )
