"""Hand-computed test cases for dashboards, attribution models and audits, covering both sides of every threshold."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sendledger.operators import dashboards
from sendledger.plans.catalog import QUERIES
from sendledger.sources.schemas import REPORT_SCHEMA
from tests.support import assert_same_rows, make_df, make_link, write_inputs

JUNE, JULY, AUGUST, SEPTEMBER, OCTOBER = (
    date(2024, month, 1) for month in range(6, 11)
)


@pytest.fixture
def query(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](spark, write_inputs(tmp_path, tables))


def report(spark, columns, *rows):
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return make_df(
        spark,
        REPORT_SCHEMA.simpleString(),
        [tuple(map(row.get, REPORT_SCHEMA.names)) for row in records],
    )


def make_invoice_line(order_id, net, day=JULY, **overrides):
    defaults = {
        "org": "100",
        "purchase_order": order_id,
        "reference": "",
        "invoice": order_id,
        "quantity": "1",
    }
    return {**defaults, "sale_date": day.isoformat(), "net": str(net), **overrides}


def make_send(campaign, code_suffix, day=JULY, **overrides):
    return {
        "campaign": campaign,
        "url": make_link(code_suffix),
        "send_date": day.isoformat(),
        "parent_label": "x",
        **overrides,
    }


def make_visit(order_id, code_suffix, day=JULY, **overrides):
    return {
        "order_id": order_id,
        "tracking_code": code_suffix and f"crm|email|{code_suffix}",
        "visit_date": day,
        **overrides,
    }


def make_tracking_code(code_suffix):
    return f"crm_email_{code_suffix}"


def test_funnel_rates_are_ratios_of_sums(spark):
    report_df = report(
        spark,
        "type delivered unique_opened unique_click orders visits unsubscribe revenue",
        ("EMAIL", 100, 50, 10, 1, 20, 2, 30.0),
        ("EMAIL", 300, None, 10, 4, 30, 2, 70.0),
        (None, 0, 0, 5, 2, 1, 0, 8.0),
    )
    expected = [
        ("EMAIL", 400, 0.125, 0.05, 0.4, 0.1, 0.01, 0.25, 20.0),
        (None, 0, None, None, None, 2.0, None, None, 4.0),
    ]
    assert_same_rows(
        dashboards.compute_funnel_rates(report_df).drop("date", "ecommerce"), expected
    )


def test_cube_distinguishes_subtotals_from_null_values(spark):
    report_df = report(
        spark,
        "date country type campaign revenue",
        (JULY, "IT", "SMS", "a", 30.0),
        (JULY, None, "SMS", "a", 10.0),
    )
    cube_df = dashboards.build_channel_country_cube(report_df)
    by_country_df = cube_df.filter("all_years AND all_types").select(
        "all_countries", "country", "campaigns", "revenue_share"
    )
    assert_same_rows(
        by_country_df,
        [(False, "IT", 1, 0.75), (False, None, 1, 0.25), (True, None, 1, 1.0)],
    )
    assert cube_df.count() == 12


def test_monthly_trend_fills_missing_months_and_resets_ytd_revenue(spark):
    report_df = report(
        spark,
        "ecommerce date revenue",
        ("A", JULY, 10.0),
        ("A", AUGUST, 20.0),
        ("A", date(2025, 7, 9), 5.0),
    )
    trend_df = dashboards.compute_storefront_monthly_trend(report_df)
    expected = [
        ("A", JULY, 10.0, None, None, None, None, 10.0),
        ("A", AUGUST, 20.0, 10.0, None, 2.0, None, 30.0),
        ("A", SEPTEMBER, 0.0, 20.0, None, 0.0, None, 30.0),
        ("A", date(2025, 7, 1), 5.0, 0.0, 10.0, None, 0.5, 5.0),
    ]
    assert_same_rows(trend_df.filter(F.month("month").between(7, 9)), expected)
    assert trend_df.count() == 13


def test_top_campaigns_breaks_ties_by_name_ascending(spark):
    amounts = {
        **{f"c{rank}": 20 - rank for rank in range(1, 10)},
        "a": 5,
        "Z": 5,
        "last": 4,
        "least": 1,
        None: 99,
    }
    report_df = report(
        spark,
        "date country campaign revenue_local",
        *((JULY, "IT", *item) for item in amounts.items()),
    )
    expected = [
        *((rank, f"c{rank}", (20 - rank) / 150) for rank in range(1, 10)),
        (10, "Z", 5 / 150),
    ]
    assert_same_rows(
        dashboards.get_top_campaigns(report_df).select(
            "position", "campaign", "revenue_share"
        ),
        expected,
    )


def test_revenue_tiers_change_at_exactly_80_and_95_percent(spark):
    epsilon = Decimal("1e-9")
    amounts_by_country = {
        "at": (80, 15, 5, 0),
        "below": (80 - epsilon, 15, 5 + epsilon, -3),
    }
    rows = [
        (country, name, amount)
        for country, amounts in amounts_by_country.items()
        for name, amount in zip("wxyz", amounts)
    ]
    tiers_df = dashboards.compute_revenue_concentration(
        report(spark, "country campaign revenue_local", *rows)
    )
    expected = [
        ("at", 1, "A"),
        ("at", 2, "B"),
        ("at", 3, "C"),
        ("below", 1, "A"),
        ("below", 2, "A"),
        ("below", 3, "B"),
    ]
    assert_same_rows(tiers_df.select("country", "position", "tier"), expected)


def test_median_click_rate_with_even_sample_size(query):
    metrics = [
        ("100", "1"),
        ("100", "2"),
        ("100", "4"),
        ("100", "13"),
        ("0", "5"),
        ("100", None),
    ]
    uploads = [
        make_send(
            f"c{index // 2}",
            index,
            channel="Email",
            sent="100",
            delivered=delivered,
            unique_click=clicks,
        )
        for index, (delivered, clicks) in enumerate(metrics)
    ]
    expected = [(JULY, None, "EMAIL", 3, 600, 500, 5 / 6, 0.05, 0.03)]
    assert_same_rows(query("execution_type_comparison", crm_uploads=uploads), expected)


def test_brand_aliases_are_not_chained_and_do_not_duplicate_rows(query):
    aliases = [
        {"spelling": alias, "brand": brand}
        for alias, brand in [
            (" acme", "Zenith"),
            ("ACME", "Apex"),
            ("apex", "X"),
            ("n", None),
        ]
    ]
    result = query(
        "normalize_brand",
        crm_uploads=[{"brand": name} for name in ("Acme ", "n", None)],
        brand_aliases=aliases,
    )
    expected = [("Acme ", "Apex", True), ("n", "n", False), (None, None, False)]
    assert_same_rows(result.select("raw_brand", "brand", "has_alias"), expected)


def test_upload_history_orders_null_timestamps_first(query):
    noon = datetime(2024, 7, 2, 12)
    uploads = [
        make_send("c", "a", uploaded_at=timestamp, delivered=count)
        for timestamp, count in [(noon, "4"), (noon, "4"), (None, "10")]
    ]
    columns = (
        "version",
        "valid_from",
        "valid_to",
        "is_current",
        "row_count",
        "delivered",
        "delivered_change",
    )
    expected = [(1, None, noon, False, 1, 10, 10), (2, noon, None, True, 2, 8, -2)]
    assert_same_rows(
        query("upload_history", crm_uploads=uploads).select(*columns), expected
    )


def test_spike_requires_100_visits_27_days_of_history_and_exceeding_trailing_total(
    query,
):
    cases = {
        "spike": (27, 99, 100, 100, 199, True),
        "young": (26, 1, 100, 100, 101, False),
        "small": (27, 1, 99, 99, 100, False),
        "level": (27, 100, 100, 100, 200, False),
        "forgotten": (28, 500, 100, 100, 100, True),
        "in week": (6, 1, 2, 3, 3, False),
        "past week": (7, 1, 2, 2, 3, False),
    }
    traffic = [
        make_visit(None, name, JULY - timedelta(days=days_ago), visits=count)
        for name, (days_ago, count, *_) in cases.items()
    ]
    traffic += [
        make_visit(None, name, JULY, visits=case[2]) for name, case in cases.items()
    ]
    result = query("rolling_code_traffic", web_traffic=traffic).filter(
        F.col("visit_date") == JULY
    )
    assert_same_rows(
        result,
        [(make_tracking_code(name), JULY, *case[2:]) for name, case in cases.items()],
    )


SUBSCRIPTIONS = [
    make_invoice_line("W1", 10, reference="W1"),
    make_invoice_line("R1", 30, SEPTEMBER, reference="W1"),
    make_invoice_line("R2", 99, OCTOBER, reference="R1"),
    make_invoice_line("W2", 20, reference="W2"),
    make_invoice_line("W3", 60),
]


def test_first_and_repeat_revenue(query):
    result = query(
        "first_and_repeat_revenue",
        invoice_lines=SUBSCRIPTIONS,
        web_traffic=[make_visit("W1", "a"), make_visit("W3", "a")],
    )
    assert_same_rows(
        result,
        [(make_tracking_code("a"), JULY, SEPTEMBER, 10.0, 30.0, 60.0, 1, 1, 1, 0.3)],
    )


def test_cohorts_resolve_only_direct_references(query):
    expected = [(JULY, 0, 2, 2, 1.0, 30.0, 30.0), (JULY, 2, 2, 1, 0.5, 30.0, 60.0)]
    assert_same_rows(
        query("subscription_cohorts", invoice_lines=SUBSCRIPTIONS), expected
    )


TWO_ORDERS = [
    make_visit("W1", "a"),
    make_visit("W1", "b"),
    make_visit("W2", "b"),
    make_visit("W2", "c"),
    make_visit("W3", None),
]
TWO_DESCRIPTIONS = [
    {"segment_id": "S", "description": name} for name in ("home", "Shop")
]


def test_segment_revenue_counts_each_line_once(query):
    lines = [
        make_invoice_line("W1", 10, reference="W2", segment_id="S"),
        make_invoice_line("W3", 30, segment_id="S"),
        make_invoice_line("W1", 5, quantity="-1"),
    ]
    rates = [{"org": "100", "rate_month": JULY, "rate": "2"}]
    tables = {
        "invoice_lines": lines,
        "web_traffic": TWO_ORDERS,
        "customer_segments": TWO_DESCRIPTIONS,
        "fx_monthly": rates,
    }
    assert_same_rows(
        query("segment_revenue", **tables), [(JULY, "S", "Shop", 2, 2, 20.0, 5.0)]
    )


def test_return_counts_once_per_distinct_code_across_both_orders(query):
    lines = [
        make_invoice_line("W1", 40),
        make_invoice_line("W1", -10, reference="W2", quantity="-1"),
        make_invoice_line("W3", 7),
        make_invoice_line("W1", 99, quantity="0"),
    ]
    expected = [
        (make_tracking_code("a"), "100", 40, 10, 30, 1, 0.25),
        (make_tracking_code("b"), "100", 40, 10, 30, 1, 0.25),
        (make_tracking_code("c"), "100", 0, 10, -10, 1, None),
        (None, "100", 7, 0, 7, 0, 0.0),
    ]
    assert_same_rows(
        query("revenue_net_of_returns", invoice_lines=lines, web_traffic=TWO_ORDERS),
        expected,
    )


def test_even_split_divides_revenue_across_distinct_codes(query):
    result = query(
        "even_split_attribution",
        invoice_lines=[
            make_invoice_line("W1", 30, reference="W2"),
            make_invoice_line("W3", 7),
        ],
        web_traffic=TWO_ORDERS,
    )
    assert_same_rows(
        result,
        [
            *((JULY, make_tracking_code(suffix), 1, 1 / 3, 10.0) for suffix in "abc"),
            (JULY, None, 1, 1.0, 7.0),
        ],
    )


def test_reconciles_invoiced_and_attributed_revenue(query):
    lines = [
        make_invoice_line("W1", 10, reference="W2", segment_id="S"),
        make_invoice_line("W3", 7),
        make_invoice_line("W1", -2, quantity="-1"),
    ]
    result = query(
        "revenue_reconciliation",
        invoice_lines=lines,
        web_traffic=TWO_ORDERS,
        customer_segments=TWO_DESCRIPTIONS,
    )
    assert_same_rows(result, [(JULY, "100", 15, -2, 10, 7, 60, 80)])


def test_time_decay_uses_7_day_half_life_and_90_day_lookback(query):
    sends = {
        "today": ("a", 0),
        "last week": ("a", 7),
        "tomorrow": ("a", -1),
        "day 90": ("b", 90),
        "day 91": ("c", 91),
    }
    result = query(
        "time_decay_attribution",
        crm_uploads=[
            make_send(name, suffix, OCTOBER - timedelta(days=days_ago))
            for name, (suffix, days_ago) in sends.items()
        ],
        web_traffic=[make_visit(f"W{suffix}", suffix) for suffix in "abc"],
        invoice_lines=[
            make_invoice_line(f"W{suffix}", 30, OCTOBER) for suffix in "abc"
        ],
    )
    expected = [
        ("today", 1, 2 / 3, 20.0),
        ("last week", 1, 1 / 3, 10.0),
        ("day 90", 1, 1.0, 30.0),
        (None, 1, 1.0, 30.0),
    ]
    assert_same_rows(result.drop("month"), expected)


def test_attribution_lag_p50_and_p90_use_nearest_rank(query):
    lines = [
        make_invoice_line("W1", 1, JULY + timedelta(days=lag))
        for lag in (-1, 0, 1, 2, 3, 4, 30, 31, 61, 62, 200)
    ]
    result = query(
        "attribution_lag",
        invoice_lines=lines,
        web_traffic=[make_visit("W1", "a")],
        crm_uploads=[make_send("c", "a")],
    )
    assert_same_rows(result, [(JULY, "Stand alone", 10, 10.0, 6.0, 2.0, 2.0, 4, 62)])


def test_cookieless_revenue_is_allocated_by_email_click_share(query):
    sends = [
        ("a", "Email", "3"),
        ("b", "Email", "1"),
        ("c", "Email", "0"),
        ("d", "SMS", "9"),
    ]
    result = query(
        "allocate_cookieless_revenue",
        crm_uploads=[
            make_send("Sale", suffix, channel=channel, unique_click=clicks)
            for suffix, channel, clicks in sends
        ],
        cookieless_revenue=[
            {"report_month": JULY, "campaign": name, "revenue": 20}
            for name in ("sale", "SALE", "other")
        ],
    )
    expected = [
        ("SALE", make_tracking_code("a"), 0.75, 30.0),
        ("SALE", make_tracking_code("b"), 0.25, 10.0),
        ("OTHER", None, 1.0, 20.0),
    ]
    assert_same_rows(result.drop("month"), expected)


def test_routing_audit_counts_same_month_deferred_and_recurring_credits(query):
    result = query(
        "revenue_routing_audit",
        crm_uploads=[
            *(make_send("c", "a", month) for month in (JUNE, JULY, AUGUST, SEPTEMBER)),
            make_send("c", "b", JUNE),
        ],
        legacy_campaigns=[{"tracking_code": f"crm|email|{suffix}"} for suffix in "bc"],
        web_traffic=[make_visit(f"W{suffix}", suffix) for suffix in "abc"],
        invoice_lines=[
            make_invoice_line(f"W{suffix}", 10, AUGUST) for suffix in "abcd"
        ],
    )
    expected = [
        (make_tracking_code("a"), 10, 1, 1, 0, 20, "repeated"),
        (make_tracking_code("b"), 10, 0, 0, 0, 0, "lost"),
        (make_tracking_code("c"), 10, 0, 0, 1, 10, "once"),
        (None, 10, 0, 0, 0, 0, "lost"),
    ]
    assert_same_rows(result.drop("month"), expected)


def test_visits_outside_send_months_are_orphaned(query):
    result = query(
        "tracking_code_coverage",
        crm_uploads=[make_send("c", "a")],
        legacy_campaigns=[{"tracking_code": "crm|email|a|"}],
        web_traffic=[
            make_visit("W1", "a", visits=1),
            make_visit("W1", "a|", AUGUST, visits=2),
            make_visit("", "a", None, visits=4),
        ],
    )
    assert_same_rows(
        result,
        [
            (make_tracking_code("a"), True, False, True, 7, 6, 1),
            (make_tracking_code("a_"), False, True, False, 0, 0, 0),
        ],
    )


def test_uninvoiced_orders_exclude_orders_referenced_by_any_invoice_line(query):
    uninvoiced_visits = [
        make_visit("W9", "c"),
        make_visit("W9", "b"),
        make_visit("W9", "a", None),
        make_visit("W9", None, AUGUST),
    ]
    result = query(
        "uninvoiced_web_orders",
        web_traffic=[
            make_visit("W1", "a"),
            make_visit("W2", "a"),
            make_visit("", "a"),
            *uninvoiced_visits,
        ],
        invoice_lines=[{"purchase_order": "W1"}],
        legacy_invoice_lines=[{"reference": "W2"}],
    )
    assert_same_rows(result, [("W9", JULY, AUGUST, 4, 3, make_tracking_code("b"))])


def test_ledger_migration_check_includes_both_bounds_of_overlap_period(query):
    one_day = timedelta(days=1)
    result = query(
        "ledger_migration_check",
        invoice_lines=[
            make_invoice_line("same", 2, JUNE),
            make_invoice_line("same", 3),
            make_invoice_line("off", 1),
            make_invoice_line("new", 1, AUGUST),
            make_invoice_line("x", 1, AUGUST + one_day),
        ],
        legacy_invoice_lines=[
            make_invoice_line("same", 5),
            make_invoice_line("off", 2, AUGUST),
            make_invoice_line("old", 1, JUNE),
            make_invoice_line("y", 1, JUNE - one_day),
        ],
    )
    expected = [
        ("same", 2, 1, 5, 5, "equal"),
        ("off", 1, 1, 1, 2, "different"),
        ("new", 1, 0, 1, 0, "current_only"),
        ("old", 0, 1, 0, 1, "legacy_only"),
    ]
    assert_same_rows(result.drop("org"), expected)


def test_crm_migration_tolerance_is_one_percent_of_larger_delivered_count(query):
    cases = {
        "A": ("100", "equal"),
        "B": ("99", "near"),
        "C": ("98.999999999", "different"),
        "D": ("101.01", "near"),
    }
    result = query(
        "crm_migration_check",
        crm_uploads=[
            make_send(name.lower(), "a", delivered="100")
            for name in [*cases, "only current"]
        ],
        legacy_campaigns=[
            {
                "report_month": date(2024, 7, 15),
                "campaign": name,
                "delivery_label": "X",
                "delivered": delivered,
            }
            for name, (delivered, _) in cases.items()
        ],
    )
    expected = [(name, 1, status) for name, (_, status) in cases.items()]
    assert_same_rows(result.select("campaign", "shared_labels", "status"), expected)


def test_legacy_exclusion_audit_reports_reason_per_row(query):
    cases = {
        "undated": (None, "c", "y"),
        "unnamed": (JUNE, None, "y"),
        "kept": (JUNE, "c", "x"),
        "unlabelled": (JULY, "c", None),
        "label_in_crm": (JULY, "c", "X"),
        "crm_has_null_label": (JULY, "c", "y"),
    }
    legacy_rows = [
        {
            "country_code": reason,
            **dict(zip(("report_month", "campaign", "delivery_label"), row)),
        }
        for reason, row in cases.items()
    ]
    uploads = [make_send("c", "a"), make_send("c", "b", parent_label=None)]
    result = query(
        "legacy_exclusion_audit", legacy_campaigns=legacy_rows, crm_uploads=uploads
    )
    assert_same_rows(
        result.select("country_code", "outcome"), [(reason, reason) for reason in cases]
    )


def test_exchange_rate_audit_reports_duplicate_conflicting_and_missing_rates(query):
    result = query(
        "exchange_rate_audit",
        invoice_lines=[
            make_invoice_line("W1", 60),
            make_invoice_line("W2", 60, AUGUST),
        ],
        fx_yearly=[
            {"org": "100", "rate_year": "2025", "rate": rate} for rate in ("2", "4")
        ],
        fx_monthly=[
            {"org": "100", "rate_month": JULY, "rate": rate}
            for rate in ("4", "4.0", "6", "0")
        ],
    )
    assert_same_rows(
        result,
        [
            (JULY, "100", 60, 2, 3.0, 2, 5.0, 20.0, 12.0),
            (AUGUST, "100", 60, 2, 3.0, 0, None, 20.0, 60.0),
        ],
    )
