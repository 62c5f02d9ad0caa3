"""Test that query plans scale when one hot key holds a third of the rows and no table is small enough to broadcast."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from sendledger.functions.dates import dotted_date_pushdown_filter
from sendledger.operators import conflicts, crm, facts, order_matching
from sendledger.plans.catalog import QUERIES
from sendledger.sources.schemas import FUNNEL_MEASURES
from sendledger.stages import Stages
from tests.support import assert_same_rows, make_df, get_physical_plan

ROW_COUNT = 30_000
JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)


@pytest.fixture
def cluster_in_miniature(configure):
    """Lower Spark's size thresholds so that the small test data is planned like production-scale tables."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def generate_df(spark, **columns):
    return spark.range(ROW_COUNT, numPartitions=8).select(
        *(F.lit(value).alias(name) for name, value in columns.items())
    )


def unique_key():
    return F.md5(F.col("id").cast("string"))


def skewed_key():
    """Return a key column where a third of the rows share the first row's key and the rest are unique."""
    return F.md5(F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).cast("string"))


def make_sales_with_reference(spark, reference):
    return generate_df(
        spark,
        org="100",
        purchase_order=unique_key(),
        invoice=unique_key(),
        reference=reference,
        sale_date=JULY,
    )


def order_map(spark):
    return generate_df(
        spark, order_id=unique_key(), tracking_code=unique_key()
    ).distinct()


def make_sends(spark):
    constants = dict.fromkeys(
        ("campaign", "brand", "channel", "country"), "x"
    ) | dict.fromkeys(FUNNEL_MEASURES, 1)
    return generate_df(
        spark,
        tracking_code=skewed_key(),
        delivery_label=unique_key(),
        month=month(JULY),
        **constants,
    )


def make_monthly_totals(spark, month_start, *measures):
    df = generate_df(spark, tracking_code=unique_key(), month=month(month_start))
    return df.groupBy("tracking_code", "month").agg(
        *(F.count("*").alias(name) for name in measures)
    )


def make_monthly_sales(spark, month_start):
    return make_monthly_totals(
        spark, month_start, "revenue", "revenue_local", "orders"
    ).withColumn("transaction_type", F.lit("x"))


def month(month_start):
    """Return the same month for every row, as an expression that Spark cannot constant-fold."""
    return F.when(F.col("id") >= 0, month_start)


def make_facts(spark):
    return generate_df(
        spark,
        source="BQ",
        date=month(JULY),
        campaign=skewed_key(),
        delivery_label=unique_key(),
        delivered=1,
    )


SKEWED_JOINS = {
    "newest upload": lambda spark: crm.keep_latest_upload(
        generate_df(
            spark,
            campaign=skewed_key(),
            tracking_code=skewed_key(),
            send_date="x",
            uploaded_at=month(JULY),
            label=unique_key(),
        )
    ),
    "matched sales": lambda spark: order_matching.match_sales(
        make_sales_with_reference(spark, skewed_key()), order_map(spark)
    ),
    "attributed sales": lambda spark: order_matching.attribute_sales(
        make_sales_with_reference(spark, skewed_key()), order_map(spark)
    ),
    "web orders of sales": lambda spark: order_matching.with_web_orders(
        make_sales_with_reference(spark, skewed_key()), order_map(spark)
    ),
    "same-month facts": lambda spark: facts.build_same_month_facts(
        make_sends(spark),
        make_monthly_sales(spark, JULY),
        make_monthly_totals(spark, JULY, "visits", "unsubscribe"),
    ),
    "deferred facts": lambda spark: facts.build_deferred_facts(
        make_sends(spark), make_monthly_sales(spark, AUGUST)
    ),
    "recurring facts": lambda spark: facts.build_recurring_facts(
        make_monthly_sales(spark, JULY),
        generate_df(spark, tracking_code=F.col("id").cast("string")),
        make_sends(spark),
    ),
    "conflict flags": lambda spark: conflicts.resolve_source_conflicts(
        make_facts(spark), make_facts(spark).select("date", "campaign").distinct()
    ),
    "preferred source": lambda spark: conflicts.filter_by_source_priority(
        make_facts(spark)
    ),
}


@pytest.mark.usefixtures("cluster_in_miniature")
@pytest.mark.parametrize("name", SKEWED_JOINS)
def test_skew_join_splits_hot_key_across_tasks(spark, name):
    result = SKEWED_JOINS[name](spark)
    assert result.toArrow().num_rows >= ROW_COUNT
    assert "skew=true" in get_physical_plan(result)
    assert "Window" not in get_physical_plan(result)


@pytest.mark.usefixtures("cluster_in_miniature")
def test_empty_references_are_distributed_across_partitions_without_aqe(
    spark, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    orders_df = order_map(spark).union(
        spark.range(1).select(F.lit(""), F.lit("direct"))
    )
    matched_df = order_matching.match_sales(
        make_sales_with_reference(spark, ""), orders_df
    )
    partition_sizes = [
        row["count"]
        for row in matched_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2 * ROW_COUNT
    assert max(partition_sizes) < 0.1 * sum(partition_sizes)


def test_cutover_filter_is_pushed_down_to_parquet_scans(spark, configure, small_tables):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[.*?\]",
            get_physical_plan(Stages.read(spark, small_tables).sales),
        )
    )
    assert "GreaterThanOrEqual(sale_date,2024-07-01)" in pushed_filters
    assert "LessThan(sale_date,2024-07-01)" in pushed_filters


def test_facts_prune_unused_tables_and_columns(
    spark, configure, small_tables, written_plans
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result = Stages.read(spark, small_tables).facts(["delivered"])
    plans = " ".join([*written_plans, get_physical_plan(result)])
    read_schemas = " ".join(re.findall(r"ReadSchema: struct<.*>", plans))
    assert "delivered:" in read_schemas
    assert not re.search("opened:|visits:|net:", read_schemas)
    assert "legacy_invoice_lines" not in plans


def test_cutover_pushdown_filter_is_exact_for_all_date_separators(spark):
    days = [date(2023, 12, 1) + timedelta(days=offset) for offset in range(430)]
    rows = [
        (day, f"{day:%Y{first_sep}%m{second_sep}%d}")
        for day in days
        for first_sep in ".-"
        for second_sep in ".-"
    ]
    for cutover in (JULY, date(2024, 9, 17), date(2024, 12, 31)):
        filtered_df = make_df(spark, "day date, text string", rows).filter(
            dotted_date_pushdown_filter(F.col("text"), cutover)
        )
        assert_same_rows(filtered_df, [row for row in rows if row[0] >= cutover])


@pytest.mark.parametrize(
    ("query", "table", "scans", "writes"),
    [
        ("attribute_sales", "web_traffic", 1, 1),
        ("revenue_routing_audit", "legacy_invoice_lines", 0, 2),
        ("campaign_facts", "web_traffic", 2, 4),
    ],
)
def test_no_redundant_scans_or_writes(
    spark, configure, small_tables, written_plans, query, table, scans, writes
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    result = QUERIES[query](spark, small_tables)
    assert (
        " ".join([*written_plans, get_physical_plan(result)]).count(f"/{table}.parquet")
        == scans
    )
    assert len(written_plans) == writes
