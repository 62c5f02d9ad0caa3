"""Tests for source mixing: targets against an iterative redistribution reference, and per-document copy counts."""

import random
from collections import Counter
from dataclasses import replace
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from sendledger.llm import queries
from sendledger.llm.mixing import (
    MixConfig,
    count_copies,
    mix_documents,
    weights_by_source,
)
from sendledger.llm.queries import STANDARD_MIX
from tests.llm.corpus import make_documents, edge_case_rows, read_rows, split_words
from tests.support import assert_same_rows, collect_rows


def standard_targets(rows):
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        scale = (1.5 * sizes.total() - sum(capped_targets.values())) / sum(
            uncapped_weights.values()
        )
        newly_capped = {
            source: 2.0 * sizes[source]
            for source, weight in uncapped_weights.items()
            if scale * weight > 2 * sizes[source]
        }
        if not newly_capped:
            return [
                (source, sizes[source], capped_targets.get(source, scale * weight))
                for source, weight in weights.items()
            ]
        capped_targets |= newly_capped


def test_targets_match_reference_for_many_skewed_sources(spark, configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(1)
    sources = [None, "", "Z", "é", "￮", "😀", *(f"s{i}" for i in range(200))]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1) - 1), None, rng.choice(sources))
        for doc_id in range(1500)
    ]
    copies_df = count_copies(make_documents(spark, rows), STANDARD_MIX)
    assert_same_rows(
        copies_df.select("source", "source_size", "target").distinct(),
        standard_targets(rows),
    )
    assert copies_df.filter(
        "copies NOT BETWEEN floor(rate) AND ceil(rate) OR copies > 2"
    ).isEmpty()


def test_sample_data_mix_is_within_tolerance_of_targets(spark, medium_tables):
    mix_df = (
        queries.source_mix(spark, medium_tables)
        .groupBy("source", "source_size", "target")
        .sum("taken")
    )
    rows = [
        (row["doc_id"], row["text"], None, row["source"])
        for row in read_rows(medium_tables)
    ]
    assert_same_rows(mix_df.drop("sum(taken)"), standard_targets(rows))
    assert all(
        sampled_size == pytest.approx(target, rel=0.05)
        for *_, target, sampled_size in collect_rows(mix_df)
    )


def test_fractional_rates_use_stochastic_rounding(spark):
    source = F.lit(["a", "b", "unwanted"])[(F.col("id") % 3).cast("int")]
    docs_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.lit("w").alias("text"), source.alias("source")
    )
    config = MixConfig(weights_by_source({"a": 9, "b": 1}), max_rate=5, seeds=1)
    actual = {
        row[:2]: row[2]
        for row in collect_rows(
            count_copies(docs_df, config).groupBy("source", "copies").count()
        )
    }
    expected = {
        ("a", 2): 3000,
        ("a", 3): 7000,
        ("b", 0): 7000,
        ("b", 1): 3000,
        ("unwanted", 0): 10_000,
    }
    assert actual == pytest.approx(expected, abs=200)


def test_mix_matches_copy_counts_regardless_of_partitioning(odd_docs):
    copy_counts = collect_rows(
        count_copies(odd_docs, STANDARD_MIX), "doc_id", "source", "copies"
    )
    assert len(copy_counts) == len(edge_case_rows())
    mixed_df = mix_documents(odd_docs.repartition(3), STANDARD_MIX)
    assert mixed_df.columns == odd_docs.columns
    assert_same_rows(
        mixed_df.select("doc_id", "source"),
        [row[:2] for row in copy_counts for _ in range(row[2])],
    )


def test_handles_budget_above_all_caps_and_empty_input(spark, no_docs):
    rows = [(0, "a b", None, "x"), (1, "c", None, "y"), (2, None, None, "z")]
    capped_df = count_copies(
        make_documents(spark, rows), replace(STANDARD_MIX, budget=9)
    )
    assert_same_rows(
        capped_df.select("doc_id", "target", "copies"),
        [(0, 4.0, 2), (1, 2.0, 2), (2, 0.0, 0)],
    )
    assert count_copies(no_docs, STANDARD_MIX).isEmpty()
