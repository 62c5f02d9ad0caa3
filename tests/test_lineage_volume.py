"""Shuffle volume tests for invoice lineage."""

from datetime import date
from decimal import Decimal

from sendledger.operators.lineage import invoice_lineage
from tests.support import (
    assert_same_rows,
    make_df,
    collect_rows,
    measure_shuffle_writes,
)

JULY, AUGUST = date(2024, 7, 1), date(2024, 8, 1)
FACT_DDL = (
    "source string, date date, campaign string, tracking_code string, delivered int, "
    "sales_group struct<month: date, transaction_type: string>"
)
SALE = "org string, purchase_order string, invoice string, reference string, sale_date date, net decimal(38,9)"


def test_only_invoices_in_multiple_sales_groups_are_shuffled_for_aggregation(spark):
    campaigns = [f"c{n}" for n in range(40)]
    invoices = [f"I{n}" for n in range(100)]
    groups = [
        {"month": AUGUST, "transaction_type": txn_type}
        for txn_type in ("Stand alone", "Sub first")
    ]
    invoice_refs = [*((invoice, "") for invoice in invoices), (None, ""), (None, "W1")]
    lineage_df = invoice_lineage(
        make_df(
            spark,
            FACT_DDL,
            [
                ("BQ", JULY, campaign, "a", 0, group)
                for campaign in campaigns
                for group in groups
            ],
        ),
        make_df(
            spark,
            SALE,
            [
                ("1", "W1", invoice, reference, AUGUST, Decimal(4))
                for invoice, reference in invoice_refs
            ],
        ),
        make_df(spark, "order_id string, tracking_code string", [("W1", "a")]),
        make_df(spark, "org string, rate decimal(38,9)", [("1", Decimal(2))]),
    )
    actual = []
    expected_credits = {**dict.fromkeys(invoices, 1), None: 2}
    columns = ("campaign", "invoice", "credits", "revenue")
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: actual.extend(collect_rows(lineage_df, *columns))
    )
    assert_same_rows(
        actual,
        [
            (name, invoice, n, 2.0 * n)
            for name in campaigns
            for invoice, n in expected_credits.items()
        ],
    )
    assert shuffle_records < len(actual) / 4
