"""One minimal test per report business rule. Several rules are counterintuitive and should only change deliberately."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from sendledger.config import ReportConfig
from sendledger.operators import cleaning, conflicts, crm, dashboards, facts, report
from sendledger.sources.schemas import REPORT_SCHEMA
from tests import worked_example
from tests.support import (
    assert_same_rows,
    make_df,
    make_link,
    collect_rows,
    make_stages,
)

JUNE, JULY, AUGUST, SEPTEMBER = (date(2024, month, 1) for month in (6, 7, 8, 9))
CODE = "crm_email_x"
FACT_DDL = "source string, date date, campaign string, delivered int, revenue double"


def make_upload(**overrides):
    return {
        "campaign": "c",
        "parent_label": "label",
        "send_date": "2024-07-05",
        "url": make_link("x"),
        **overrides,
    }


def make_visit(**overrides):
    return {
        "visit_date": JULY,
        "tracking_code": "crm|email|x",
        "order_id": "O1",
        "visits": 1,
        **overrides,
    }


def make_invoice_line(**overrides):
    defaults = {
        "org": "100",
        "purchase_order": "O1",
        "reference": "",
        "invoice": "I1",
        "sale_date": "2024-07-09",
    }
    return {**defaults, "net": "10", "quantity": "1", **overrides}


def make_legacy_row(**overrides):
    return {
        "report_month": JUNE,
        "campaign": "c",
        "delivery_label": "old",
        "tracking_code": "crm|email|x",
        **overrides,
    }


def make_rate(rate, org="200", year="2025"):
    return {"org": org, "rate_year": year, "rate": rate}


def test_latest_upload_keeps_ties_and_treats_null_timestamps_as_oldest(spark):
    newest = make_upload(uploaded_at=datetime(2024, 7, 8), delivered="10")
    older = [
        make_upload(
            uploaded_at=datetime(2024, 7, 6), parent_label="other", delivered="1"
        ),
        make_upload(delivered="2"),
    ]
    other_date_format = make_upload(send_date="05/07/2024", delivered="300")
    stages = make_stages(spark, crm_uploads=[newest, newest, *older, other_date_format])
    assert collect_rows(stages.crm_monthly, "delivery_label", "month", "delivered") == [
        ("label", JULY, 320)
    ]
    latest_df = crm.keep_latest_upload(stages.uploads)
    assert_same_rows(crm.keep_latest_upload(latest_df), latest_df)


def test_align_to_month_accepts_date_columns(spark):
    df = make_df(spark, "day date", [(date(2024, 7, 31),)])
    assert collect_rows(cleaning.align_to_month(df, "day"), "month") == [(JULY,)]


def test_crm_code_with_trailing_separator_does_not_match_web_traffic(spark):
    stages = make_stages(
        spark,
        crm_uploads=[make_upload(url=make_link("x|"))],
        web_traffic=[make_visit(tracking_code="crm|email|x|")],
    )
    assert collect_rows(
        crm.build_engagement_report(stages.crm_monthly, stages.web_monthly),
        "codes",
        "visits",
    ) == [(1, None)]


def test_returns_are_dropped_and_segment_with_two_descriptions_doubles_net(spark):
    segments = [
        {"segment_id": "S", "description": description}
        for description in ("a", "a", "b")
    ]
    lines = [
        make_invoice_line(segment_id="S"),
        make_invoice_line(net="-10", quantity="-1"),
    ]
    assert collect_rows(
        make_stages(spark, invoice_lines=lines, customer_segments=segments).sales, "net"
    ) == [(20,)]


def test_sales_switch_from_legacy_to_current_ledger_at_cutover(spark):
    days = ["2024-07-31", "2024-08-01"]
    stages = make_stages(
        spark,
        ReportConfig(cutover=AUGUST),
        invoice_lines=[
            make_invoice_line(sale_date=day.replace("-", "."), net="1") for day in days
        ],
        legacy_invoice_lines=[
            make_invoice_line(sale_date=f"{day} 10:00:00", net="2") for day in days
        ],
    )
    assert_same_rows(
        stages.sales.select("sale_date", "net"), [(date(2024, 7, 31), 2), (AUGUST, 1)]
    )


def test_sale_matching_two_orders_with_same_code_doubles_revenue_but_not_order_count(
    spark,
):
    stages = make_stages(
        spark,
        invoice_lines=[make_invoice_line(reference="O2")],
        web_traffic=[make_visit(), make_visit(order_id="O2")],
    )
    assert collect_rows(stages.sales_monthly(), "revenue_local", "orders") == [(20, 1)]


def test_empty_order_id_matches_empty_references_and_null_never_matches(spark):
    lines = [
        make_invoice_line(purchase_order=None),
        make_invoice_line(purchase_order=None, reference=None),
    ]
    stages = make_stages(
        spark,
        invoice_lines=lines,
        web_traffic=[make_visit(order_id=""), make_visit(order_id=None)],
    )
    assert_same_rows(
        stages.attributed_sales.select("reference", "tracking_code"),
        [("", CODE), (None, None)],
    )


@pytest.mark.parametrize(
    ("lines", "rates", "revenue", "local"),
    [
        (
            [make_invoice_line(net="100"), make_invoice_line(org="200", net="80")],
            [make_rate("0.8")],
            225.0,
            180,
        ),
        (
            [make_invoice_line(org="200", net="100")],
            [make_rate("0.8"), make_rate("1.2"), make_rate("1.20")],
            200.0,
            200,
        ),
        ([make_invoice_line(org="200")], [make_rate("0")], 10.0, 10),
        (
            [make_invoice_line(org="200")],
            [make_rate("2", year="2024"), make_rate("2", org="0200")],
            10.0,
            10,
        ),
    ],
    ids=["mixed currencies", "two rates", "zero rate", "other year or spelling"],
)
def test_sales_group_is_converted_at_its_mean_fx_rate(
    spark, lines, rates, revenue, local
):
    monthly_df = make_stages(
        spark, invoice_lines=lines, fx_yearly=rates
    ).sales_monthly()
    assert_same_rows(monthly_df.select("revenue", "revenue_local"), [(revenue, local)])


def test_order_counts_are_not_additive_across_transaction_types(spark):
    stages = make_stages(
        spark,
        invoice_lines=[make_invoice_line(), make_invoice_line(reference="O1")],
        web_traffic=[make_visit()],
    )
    assert collect_rows(stages.sales_monthly(by_type=True), "orders") == [(1,), (1,)]
    assert collect_rows(stages.sales_monthly(), "orders") == [(1,)]


def test_labels_sharing_a_code_each_get_full_revenue_and_rounded_counts(spark):
    uploads = [
        make_upload(parent_label="a", delivered="2.5"),
        make_upload(parent_label="b", delivered="-2.5"),
    ]
    stages = make_stages(
        spark,
        crm_uploads=uploads,
        invoice_lines=[make_invoice_line()],
        web_traffic=[make_visit()],
    )
    result = facts.build_same_month_facts(
        stages.crm_monthly, stages.sales_monthly(), stages.web_monthly
    )
    assert_same_rows(
        result.select("delivery_label", "delivered", "revenue"),
        [("A", 3, 10.0), ("B", -3, 10.0)],
    )


@pytest.mark.parametrize(
    ("crm_labels", "kept"),
    [([], ["MOVED", "OLD", None]), (["[tag] moved"], ["OLD"]), (["other", None], [])],
    ids=["empty CRM", "label in use", "null label in the CRM"],
)
def test_post_cutover_legacy_rows_exclude_crm_labels_with_not_in_semantics(
    spark, crm_labels, kept
):
    post_cutover_rows = [
        make_legacy_row(report_month=JULY, campaign=None, delivery_label=label)
        for label in ("Moved", "old", None)
    ]
    stages = make_stages(
        spark,
        crm_uploads=[make_upload(parent_label=label) for label in crm_labels],
        legacy_campaigns=[*post_cutover_rows, make_legacy_row(campaign=None)],
    )
    result = facts.build_legacy_facts(
        stages.inputs["legacy_campaigns"], stages.crm_monthly, stages.yearly_rates
    )
    assert_same_rows(result.select("delivery_label"), [(label,) for label in kept])


@pytest.mark.parametrize(
    ("uploads", "credits"), [([], 3), ([make_upload(send_date="2024-05-01")], 0)]
)
def test_recurring_sales_fan_out_per_legacy_row_unless_code_exists_in_crm(
    spark, uploads, credits
):
    stages = make_stages(
        spark,
        crm_uploads=uploads,
        invoice_lines=[make_invoice_line()],
        web_traffic=[make_visit()],
    )
    legacy_df = make_stages(spark, legacy_campaigns=[make_legacy_row()] * 3).inputs[
        "legacy_campaigns"
    ]
    result = facts.build_recurring_facts(
        stages.sales_monthly(), stages.crm_monthly, legacy_df
    )
    assert (
        collect_rows(result, "date", "tracking_code", "revenue", "visits")
        == [(JULY, CODE, 10.0, None)] * credits
    )


@pytest.mark.parametrize(
    ("cited", "dates"), [("", [JULY, AUGUST]), ("O0", [SEPTEMBER, SEPTEMBER])]
)
def test_deferred_sale_is_attributed_to_every_earlier_send(spark, cited, dates):
    stages = make_stages(
        spark,
        crm_uploads=[
            make_upload(send_date=f"2024-0{month}-05") for month in (6, 7, 8, 9)
        ],
        invoice_lines=[make_invoice_line(sale_date="2024.09.20", reference=cited)],
        web_traffic=[make_visit()],
    )
    result = facts.build_deferred_facts(
        stages.crm_monthly, stages.sales_monthly(by_type=True)
    )
    assert_same_rows(result.select("date", "revenue"), [(day, 10.0) for day in dates])


def test_conflict_requires_equal_delivered_counts_from_both_sources(spark):
    cases = {"near": (50, 51), "equal": (50, 50), "nulls": (None, None)}
    rows = [
        (source, JULY, name, count, 0.0)
        for name, counts in cases.items()
        for source, count in zip(("BQ", "OLD"), counts)
    ]
    conflicts_df = conflicts.find_source_conflicts(
        make_df(spark, FACT_DDL, rows + [("BQ", JULY, "alone", 5, 0.0)] * 2)
    )
    assert_same_rows(conflicts_df, [(JULY, "equal"), (JULY, "nulls")])


def find_and_resolve_conflicts(spark, rows):
    facts_df = make_df(spark, FACT_DDL, rows)
    return conflicts.resolve_source_conflicts(
        facts_df, conflicts.find_source_conflicts(facts_df)
    )


def test_conflict_resolution_keeps_legacy_funnel_measures_and_revenue_from_both_sources(
    spark,
):
    result = find_and_resolve_conflicts(
        spark, [("BQ", JULY, "c", 50, 30.0), ("OLD", JULY, "c", 50, 28.0)]
    )
    assert_same_rows(
        result.drop("date", "campaign"),
        [("BQ", 0, 30.0), ("OLD", 0, 28.0), ("OLD", 50, 0.0)],
    )


@pytest.mark.parametrize(
    ("conflict_on", "kept"),
    [([], ["other", None]), (["c"], ["other"]), (["c", None], [])],
)
def test_null_campaigns_cause_non_conflicting_rows_to_be_dropped(
    spark, conflict_on, kept
):
    non_conflicting = [("BQ", AUGUST, campaign, 1, 1.0) for campaign in ("other", None)]
    conflicting = [
        (source, JULY, campaign, 5, 1.0)
        for campaign in conflict_on
        for source in ("BQ", "OLD")
    ]
    result = find_and_resolve_conflicts(spark, non_conflicting + conflicting)
    assert_same_rows(
        result.filter(result.date == AUGUST).select("campaign"),
        [(name,) for name in kept],
    )


@pytest.mark.parametrize(
    ("priority", "winner"), [(("OLD", "BQ"), "OLD"), (("BQ",), "BQ")]
)
def test_source_priority(spark, priority, winner):
    facts_df = make_df(
        spark,
        FACT_DDL,
        [
            ("BQ", JULY, None, 1, 1.0),
            ("OLD", JULY, None, 2, 1.0),
            ("OLD", JUNE, None, 3, 1.0),
        ],
    )
    assert_same_rows(
        conflicts.filter_by_source_priority(facts_df, priority).select(
            "date", "source"
        ),
        [(JULY, winner), (JUNE, "OLD")],
    )


def test_cookieless_rows_pass_through_to_report(spark):
    row = {
        "report_month": JUNE,
        "campaign": "x",
        "brand": "maße",
        "country": "de",
        "revenue": Decimal("1.5"),
    }
    result = report.cookieless_report_rows(
        make_stages(spark, cookieless_revenue=[row]).inputs["cookieless_revenue"]
    )
    assert collect_rows(
        result, "ecommerce", "date", "campaign", "revenue", "orders"
    ) == [("MASSE-DE", JUNE, "x", 1.5, 0)]


def test_local_revenue_is_not_summed_across_countries(spark):
    report_df = make_df(
        spark, REPORT_SCHEMA.simpleString(), worked_example.EXPECTED_REPORT
    )
    summary_df = dashboards.summarize_report(report_df, ["type"])
    assert "revenue_local" not in summary_df.columns
    assert_same_rows(
        summary_df.select("type", "report_rows", "revenue"),
        [("EMAIL", 6, 229.0), ("SMS", 3, 58.0)],
    )
