"""Shuffle volume tests for the joins between sales and web orders."""

from pyspark.sql import functions as F

from sendledger.operators.order_matching import with_web_orders
from sendledger.sources.scratch import materialize
from tests.support import make_df, collect_rows, measure_shuffle_writes


def test_salting_does_not_shuffle_sale_key_columns(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    constants = {
        "org": "1",
        "purchase_order": "W1",
        "reference": "",
        "sale_date": "2024-07-01",
    }
    invoice = F.sha2(F.col("id").cast("string"), 512).alias("invoice")
    sales_df = materialize(
        spark.range(5000).select(
            invoice, *(F.lit(value).alias(name) for name, value in constants.items())
        )
    )
    matched_df = with_web_orders(
        sales_df, make_df(spark, "order_id string, tracking_code string", [("W1", "a")])
    )
    actual = []
    _, shuffle_bytes = measure_shuffle_writes(
        spark,
        lambda: actual.extend(collect_rows(matched_df, "main_order", "side_order")),
    )
    assert actual == [("W1", None)] * 5000
    assert shuffle_bytes < 5000 * 64
