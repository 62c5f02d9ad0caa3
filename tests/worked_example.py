"""A small synthetic dataset with a hand-computed expected report, covering every path that produces report rows."""

from datetime import date, datetime

from sendledger.sources.schemas import INPUT_SCHEMAS
from tests.support import make_link


def _rows(table_name, *rows):
    return [
        dict(zip(INPUT_SCHEMAS[table_name].names, row, strict=True)) for row in rows
    ]


def _make_upload(
    campaign, label, channel, send_date, uploaded_at, code_suffix, metrics
):
    return (
        campaign,
        "oneshot",
        label,
        channel,
        "acme",
        send_date,
        uploaded_at,
        make_link(code_suffix),
        *metrics.split(),
    )


def _make_legacy_row(month, campaign, label, code_suffix, country_and_channel, metrics):
    return (
        month,
        campaign,
        "acme",
        label,
        f"crm|email|{code_suffix}",
        *country_and_channel.split(","),
        *metrics.split(),
    )


MAY, JULY, AUGUST, SEPTEMBER = (date(2024, month, 1) for month in (5, 7, 8, 9))

INPUTS = {
    "fx_yearly": _rows(
        "fx_yearly",
        ("100", "2025", "1"),
        ("200", "2025", "0.8"),
        ("200", "2024", "0.5"),
    ),
    "org_countries": _rows("org_countries", ("0100", "IT"), ("0200", "UK")),
    "customer_segments": _rows("customer_segments", ("C1", "Retail", "L3")),
    "crm_uploads": _rows(
        "crm_uploads",
        _make_upload(
            "GB_summer",
            "[v1] Summer",
            "Email",
            "05/07/2024",
            datetime(2024, 7, 6),
            "sum|a",
            "100 80 30 20 8 4",
        ),
        _make_upload(
            "GB_summer",
            "[v1] Summer",
            "Email",
            "05/07/2024",
            datetime(2024, 7, 8),
            "sum|a",
            "100 90 40 30 10 5",
        ),
        _make_upload(
            "IT_promo",
            "Promo",
            "SMS",
            "2024-08-10",
            datetime(2024, 8, 11),
            "promo",
            "60 50 20 10 6 3",
        ),
    ),
    "web_traffic": _rows(
        "web_traffic",
        (date(2024, 7, 6), "crm|email|sum|a|", "O1", 7, 1),
        (date(2024, 8, 2), "crm|email|sum|a", "O2", 3, 0),
        (date(2024, 8, 11), "crm|email|promo", "O3", 4, 0),
        (date(2024, 5, 3), "crm|email|club", "O4", 2, 0),
    ),
    "invoice_lines": _rows(
        "invoice_lines",
        ("200", "O1", "O1", "I1", "C1", "2024.07.07", "80", "1"),
        ("200", "R1", "O1", "I2", "C1", "2024.08.07", "40", "1"),
        ("200", "O2", "", "I3", "C1", "2024.08.03", "16", "1"),
        ("100", "O3", "", "I4", "C1", "2024.08.12", "30", "1"),
        ("100", "R4", "O4", "I5", "C1", "2024.09.03", "25", "1"),
        ("100", "O3", "", "I6", "C1", "2024.08.20", "-30", "-1"),
        ("100", "O9", "", "I7", "C1", "2024.08.21", "99", "1"),
    ),
    "legacy_invoice_lines": _rows(
        "legacy_invoice_lines",
        ("100", "O4", "O4", "I0", "2024-05-04 10:00:00", "21", "1"),
    ),
    "legacy_campaigns": _rows(
        "legacy_campaigns",
        _make_legacy_row(
            MAY, "club", "Club", "club", "Germany,DE,EMAIL", "70 35 25 9 6 24 1 0 2"
        ),
        _make_legacy_row(
            AUGUST,
            "it_promo",
            "Promo old",
            "promo",
            "Italy,IT,MOBILE",
            "50 22 11 7 4 28 1 0 5",
        ),
        _make_legacy_row(
            JULY,
            "GB_summer",
            "summer",
            "sum|a",
            "United Kingdom,UK,EMAIL",
            "90 40 30 10 5 80 1 1 7",
        ),
    ),
    "cookieless_revenue": _rows(
        "cookieless_revenue", (JULY, "untracked", "acme", "UK", 10, 8)
    ),
}

_SUMMER = ("GB_SUMMER", "acme", "SUMMER", "crm_email_sum_a", "UK", "EMAIL")
_OLD_PROMO = ("IT_PROMO", "acme", "PROMO OLD", "crm|email|promo", "IT", "SMS")
_PROMO = ("IT_PROMO", "acme", "PROMO", "crm_email_promo", "IT", "SMS")
_CLUB_HISTORY = ("CLUB", "acme", "CLUB", "crm|email|club", "Not Set", "EMAIL")
_CLUB_RENEWAL = ("CLUB", "acme", "CLUB", "crm_email_club", "Not Set", "EMAIL")

# Excluded: I0 (before the cutover), I6 (a return), I7 (no tracking code), legacy "summer" (label is in the current CRM).
EXPECTED_REPORT = [
    # The latest upload joined to same-month invoice I1 (80 in local currency at an exchange rate of 0.8).
    ("ACME-UK", JULY, *_SUMMER, 90, 40, 30, 10, 5, 100.0, 80, 1, 1, 7),
    # Stand-alone sale I3 occurred in August but is attributed to the send month.
    ("ACME-UK", JULY, *_SUMMER, 0, 0, 0, 0, 0, 20.0, 16, 1, 0, 0),
    # Renewal I2 is reported in its sale month.
    ("ACME-UK", AUGUST, *_SUMMER, 0, 0, 0, 0, 0, 50.0, 40, 1, 0, 0),
    # Legacy history. The country mapping rules do not match the correct spelling of "Germany".
    ("ACME-NOT SET", MAY, *_CLUB_HISTORY, 70, 35, 25, 9, 6, 24.0, 24, 1, 0, 2),
    # The tracking code for I5 exists only in the legacy CRM.
    (
        "ACME-NOT SET",
        SEPTEMBER,
        *_CLUB_RENEWAL,
        None,
        None,
        None,
        None,
        None,
        25.0,
        25,
        1,
        None,
        None,
    ),
    # Both CRMs report 50 delivered: legacy funnel metrics take precedence, and revenue from both is kept.
    ("ACME-IT", AUGUST, *_PROMO, 0, 0, 0, 0, 0, 30.0, 30, 1, 0, 4),
    ("ACME-IT", AUGUST, *_OLD_PROMO, 0, 0, 0, 0, 0, 28.0, 28, 1, 0, 5),
    ("ACME-IT", AUGUST, *_OLD_PROMO, 50, 22, 11, 7, 4, 0.0, 0, 0, 0, 0),
    # Campaign names are not uppercased for cookieless revenue.
    (
        "ACME-UK",
        JULY,
        "untracked",
        "acme",
        "",
        "",
        "UK",
        "EMAIL",
        0,
        0,
        0,
        0,
        0,
        10.0,
        8,
        0,
        0,
        0,
    ),
]
