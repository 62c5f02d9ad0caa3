"""Shuffle volume and partition count tests for the monthly sales rollups."""

from datetime import date
from decimal import Decimal

from sendledger.operators import partitioning, revenue
from sendledger.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    measure_shuffle_writes,
)

JULY = date(2024, 7, 1)
MATCH_DDL = "org string, purchase_order string, invoice string, reference string, sale_date date, net decimal(38,9)"


def test_both_rollup_grains_share_one_shuffle_of_matched_sales(spark):
    rows = [
        ("1", "W1", f"I{n // 2}", "W1" if n % 2 else "", JULY, Decimal(4), "a")
        for n in range(1000)
    ]
    matches_df = make_df(spark, f"{MATCH_DDL}, tracking_code string", rows)
    rates_df = materialize(
        make_df(spark, "org string, rate decimal(38,9)", [("1", Decimal(2))])
    )
    rollups_df = revenue.sales_rollups(matches_df, rates_df)
    actual = []
    shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            collect_rows(rollups_df, "transaction_type", "revenue", "orders")
        ),
    )
    assert_same_rows(
        actual,
        [(None, 2000.0, 500), ("Sub first", 1000.0, 500), ("Stand alone", 1000.0, 500)],
    )
    assert shuffle_records == len(rows)


def test_cluster_by_scales_partition_count_with_input_size(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "100% odd name"
    spark.range(5000, numPartitions=1).write.parquet(str(input_dir))
    [parquet_file] = input_dir.glob("*.parquet")
    monkeypatch.setattr(
        partitioning, "INPUT_BYTES_PER_TASK", parquet_file.stat().st_size // 20 + 1
    )
    assert (
        partitioning.cluster_by(
            spark.read.parquet(str(input_dir)), "id"
        ).rdd.getNumPartitions()
        == 20
    )
