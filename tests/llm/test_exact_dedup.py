"""Test exact deduplication against its reference SQL, along with the row-level helpers."""

from pyspark.sql import functions as F

from sendledger.llm import exact_dedup, queries
from sendledger.llm.exact_dedup import (
    PREFIX_CHARS,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from sendledger.llm.rows import SaltedAggregator, bounded_sample
from sendledger.operators import sieve
from tests.llm.corpus import (
    make_documents,
    edge_case_rows,
    read_rows,
    run_sql,
    with_clashing_columns,
    write_documents,
)
from tests.support import assert_same_rows, collect_rows

SHARED_PREFIX = "x" * PREFIX_CHARS


def test_duplicate_groups_match_reference_sql(spark, tmp_path, small_tables):
    texts = [
        "a b",
        "ab",
        " ab",
        "a b",
        "AB",
        f"{SHARED_PREFIX}1",
        f"{SHARED_PREFIX}2",
        f"{SHARED_PREFIX} 2",
    ]
    dataset_rows = [
        (100 + row["doc_id"], row["text"], None, None)
        for row in read_rows(small_tables)
    ]
    synthetic_rows = [(20 + i, text, None, None) for i, text in enumerate(texts)]
    location = write_documents(
        tmp_path,
        [*edge_case_rows(), *dataset_rows, *synthetic_rows, (None, "a\tb", None, None)],
    )
    columns, expected = run_sql(location, queries.EXACT_COPIES_SQL)
    result = queries.exact_copies(spark, location)
    assert result.columns == columns
    assert_same_rows(result, expected)


def test_only_length_and_prefix_collisions_are_fully_hashed(spark, monkeypatch):
    hashed_ids = []
    original_by_content = exact_dedup._by_content

    def spy_by_content(docs, *args):
        hashed_ids.extend(collect_rows(docs, "doc_id"))
        return original_by_content(docs, *args)

    monkeypatch.setattr(exact_dedup, "_by_content", spy_by_content)
    texts = [
        "own length",
        f"a{SHARED_PREFIX}",
        f"{SHARED_PREFIX}1",
        f"{SHARED_PREFIX}2",
        "twin",
        "tw in",
    ]
    assert (
        find_exact_duplicates(make_documents(spark, texts)).filter("kept").count() == 5
    )
    assert sorted(hashed_ids) == [(2,), (3,), (4,), (5,)]


def test_dedup_keeps_one_full_row_per_text_when_bloom_filter_is_saturated(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_SLOTS", 1)
    pairs = [(100 + i, f"text {i // 2}", "xx", "a") for i in range(400)]
    docs = with_clashing_columns(
        make_documents(
            spark, [*edge_case_rows(), *pairs, (9, "t", "xx", "b"), (9, "t", "xx", "a")]
        )
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [
        *{row for row in edge_case_rows() if row[1]},
        *pairs[::2],
        (9, "t", "xx", "a"),
    ]
    assert_same_rows(deduplicated.select("doc_id", "text", "lang", "source"), expected)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert find_exact_duplicates(odd_docs).count() == len(edge_case_rows())
    assert find_exact_duplicates(no_docs).isEmpty()


def test_salting_distributes_hot_key_without_adaptive_execution(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    aggregator = SaltedAggregator(
        spark.range(20_000).withColumn("key", (F.col("id") < 10).cast("int")),
        ["key"],
        spread="id",
    )
    result = aggregator.attach(aggregator.totals(F.count("*").alias("size")))
    assert_same_rows(result.groupBy("size").count(), [(10, 10), (19_990, 19_990)])
    assert (
        max(
            row["count"]
            for row in result.groupBy(F.spark_partition_id()).count().collect()
        )
        < 5000
    )


def test_bounded_sample_is_deterministic_and_respects_row_and_byte_limits(spark):
    texts = spark.range(300).select(
        F.lpad((F.col("id") % 150).cast("string"), 10, "x").alias("text")
    )
    by_rows, by_bytes = (
        set(collect_rows(bounded_sample(texts, "text", *limits)))
        for limits in ((40, 9999), (40, 255))
    )
    assert (len(by_rows), len(by_bytes)) == (40, 25) and by_bytes < by_rows
