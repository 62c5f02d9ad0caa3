"""Tests for the shuffle volume of the monthly CRM aggregation."""

from datetime import datetime

from sendledger.operators import crm
from tests.support import (
    assert_same_rows,
    make_link,
    collect_rows,
    measure_shuffle_writes,
    table,
)


def test_latest_upload_selection_and_aggregation_share_one_shuffle(spark):
    campaigns = [None, *(f"c{i}" for i in range(50))]
    actual = []
    rows = [
        {
            "campaign": campaign,
            "url": make_link("x"),
            "send_date": send_date,
            "uploaded_at": uploaded_at,
            "delivered": delivered,
        }
        for campaign in campaigns
        for send_date in ("2024-07-01", "02/07/2024")
        for uploaded_at, delivered in (
            (None, "1"),
            (datetime(2024, 7, 9), "10"),
            (datetime(2024, 7, 9), "5"),
        )
    ]
    monthly_df = crm.crm_monthly(
        crm.add_upload_tracking_codes(table(spark, "crm_uploads", rows))
    )
    shuffle_records, _ = measure_shuffle_writes(
        spark, lambda: actual.extend(collect_rows(monthly_df, "campaign", "delivered"))
    )
    assert_same_rows(actual, [(campaign, 30) for campaign in campaigns])
    assert shuffle_records == len(rows)
