"""Tests for the shuffle volume of time-decay attribution."""

from datetime import date, timedelta

from sendledger.operators.attribution import time_decay_attribution
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    measure_shuffle_writes,
)

JULY = date(2024, 7, 1)
SALE = "org string, purchase_order string, invoice string, reference string, sale_date date, revenue double"


def test_tracking_codes_without_recent_sends_are_shuffled_once(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_days, num_codes, actual = 30, 60, []
    sales_df = make_df(
        spark,
        SALE,
        [
            ("1", "W1", f"I{day}", "", JULY + timedelta(day), 2.0)
            for day in range(num_days)
        ],
    )
    orders_df = make_df(
        spark,
        "order_id string, tracking_code string",
        [("W1", f"c{code}") for code in range(num_codes)],
    )
    sends_df = make_df(
        spark,
        "campaign string, tracking_code string, send_day date",
        [("summer", "c0", JULY)],
    )
    shuffle_records, _ = measure_shuffle_writes(
        spark,
        lambda: actual.extend(
            collect_rows(time_decay_attribution(sales_df, orders_df, sends_df))
        ),
    )
    assert_same_rows(actual, [(JULY, "summer", 30, 30.0, 60.0)])
    assert shuffle_records < 2 * num_days * num_codes
