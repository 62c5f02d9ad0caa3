"""Test that high-cardinality orders yield exact totals without materializing every sale/tracking code pair."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from sendledger.operators import revenue, sketches
from sendledger.operators.joins import union_by_name
from sendledger.operators.order_matching import attribute_sales
from sendledger.operators.wide_orders import split_wide_orders
from sendledger.plans.publishing import CAMPAIGN_REPORT_SQL, campaign_report
from sendledger.plans.revenue import (
    REVENUE_NET_OF_RETURNS_SQL,
    SALES_MONTHLY_BY_TYPE_SQL,
    SALES_MONTHLY_SQL,
    revenue_net_of_returns,
)
from sendledger.stages import Stages
from tests.support import assert_same_rows, run_sql, make_stages


@pytest.fixture(scope="module")
def messy(spark, messy_tables):
    """Split the messy tables' orders with a low threshold so many invoices reference several wide and narrow orders."""
    stages = Stages.read(spark, messy_tables)
    narrow_orders, wide_orders = split_wide_orders(
        stages.order_map.dropna(subset=["order_id"]), max_codes=2
    )
    assert wide_orders is not None
    return stages, attribute_sales(stages.sales, narrow_orders), wide_orders


@pytest.mark.parametrize("by_type", [False, True])
def test_monthly_sales_with_split_orders_match_sql(messy_tables, messy, by_type):
    stages, attributed_df, wide_orders = messy
    _, expected = run_sql(
        messy_tables, SALES_MONTHLY_BY_TYPE_SQL if by_type else SALES_MONTHLY_SQL
    )
    assert_same_rows(
        revenue.sales_monthly(attributed_df, stages.yearly_rates, by_type, wide_orders),
        expected,
    )


def test_sketch_rollups_match_with_and_without_split(messy):
    stages, attributed_df, wide_orders = messy
    split_df = sketches.invoice_sketches(attributed_df, wide_orders)
    unsplit_df = sketches.invoice_sketches(stages.attributed_sales)
    assert_same_rows(
        sketches.rollup_invoice_sketches(split_df),
        sketches.rollup_invoice_sketches(unsplit_df),
    )


def test_monthly_sales_avoid_join_explosion_on_wide_order(spark):
    num_rows = 100_000
    id_col = F.col("id").cast("string")
    stages = make_stages(spark)
    line_defaults = {
        "org": "100",
        "reference": "",
        "segment_id": "S",
        "sale_date": "2024.07.09",
        "net": "2",
        "quantity": "1",
    }
    stages.inputs["invoice_lines"] = spark.range(num_rows).withColumns(
        {
            "purchase_order": id_col,
            "invoice": id_col,
            **{name: F.lit(value) for name, value in line_defaults.items()},
        }
    )
    stages.inputs["web_traffic"] = spark.range(num_rows).withColumns(
        {"order_id": F.lit(""), "tracking_code": id_col}
    )
    totals_df = stages.sales_monthly().groupBy("month", "revenue", "orders").count()
    assert_same_rows(
        totals_df, [(date(2024, 7, 1), 2.0 * num_rows, num_rows, num_rows)]
    )


@pytest.mark.parametrize(
    "shift",
    [0, 40_000, 100_000],
    ids=["equal codes", "overlapping codes", "disjoint codes"],
)
def test_totals_for_invoices_referencing_two_wide_orders(spark, shift):
    num_rows = 100_000
    id_col = F.col("id").cast("string")
    line_defaults = {
        "org": "100",
        "purchase_order": "-",
        "reference": "0",
        "segment_id": "S",
        "sale_date": "2024.07.09",
    }
    lines_df = spark.range(num_rows).withColumns(
        {
            "invoice": id_col,
            **{name: F.lit(value) for name, value in line_defaults.items()},
        }
    )
    stages = make_stages(spark)
    stages.inputs["invoice_lines"] = lines_df.selectExpr(
        "*", "stack(2, '2', '1', '-1', '-1') AS (net, quantity)"
    )
    stages.inputs["web_traffic"] = union_by_name(
        spark.range(num_rows).withColumn("order_id", F.lit("-")),
        spark.range(shift, shift + num_rows).withColumn("order_id", F.lit("0")),
    ).withColumn("tracking_code", id_col)

    expected = [
        (4.0 * num_rows, num_rows, num_rows - shift),
        (2.0 * num_rows, num_rows, 2 * shift),
    ]
    assert_same_rows(
        stages.sales_monthly().groupBy("revenue", "orders").count(),
        [row for row in expected if row[2]],
    )
    net_revenue_df = revenue.revenue_net_of_returns(stages.lines, stages.tracked_orders)
    assert_same_rows(
        net_revenue_df.groupBy("net_local", "credit_notes").count(),
        [(num_rows, num_rows, num_rows + shift)],
    )
