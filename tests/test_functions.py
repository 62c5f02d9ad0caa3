"""Unit tests for the column functions. The malformed input strings are synthetic."""

from datetime import date
from decimal import Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from sendledger.config import ChannelRules, CountryRules
from sendledger.functions import dates, dimensions, numbers, tracking
from tests.support import make_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against a mapping of inputs to expected outputs."""

    def assert_outputs(function, cases, schema="text string"):
        df = make_df(
            spark,
            schema,
            [case if isinstance(case, tuple) else (case,) for case in cases],
        )
        results = collect_rows(df, function(*map(F.col, df.columns)))
        assert dict(zip(cases, (value for (value,) in results))) == cases

    return assert_outputs


def test_number_parsing(check):
    valid = {
        "12": 12,
        " +12.5 ": Decimal("12.5"),
        "-0.000000001": Decimal("-1e-9"),
        "9" * 15: 10**15 - 1,
    }
    invalid = [
        None,
        "",
        "n/a",
        "12,50",
        "1e3",
        ".5",
        "5.",
        "7\n",
        "\t7",
        "٣",
        "1" * 16,
        "0.0000000001",
        "- 1",
    ]
    check(numbers.read_number, valid | dict.fromkeys(invalid))


def test_integer_parsing(check):
    check(
        numbers.read_integer,
        {"0200": 200, " -3 ": -3, "+4": 4, "12.0": None, "HQ": None},
    )


def test_arithmetic_preserves_nine_decimal_places(check):
    large = Decimal("-123456789012345678.123456789")
    small = Decimal("0.000000002")
    schema = "a decimal(38,9), b decimal(38,9)"
    with localcontext(prec=50):
        check(numbers.plus, {(large, small): large + small}, schema)
        check(numbers.minus, {(large, small): large - small}, schema)
        products = {
            (large, 10**10 + 1): large * (10**10 + 1),
            (small, 3): small * 3,
            (None, 3): None,
        }
        check(numbers.times, products, "a decimal(38,9), b bigint")


def test_ratio_is_null_for_zero_or_null_denominator(check):
    check(numbers.ratio, {(1, 4): 0.25, (1, 0): None, (1, None): None}, "a int, b int")


def test_send_month_parsing_does_not_validate_day(check):
    valid = [
        "05/07/2024",
        "99/7/2024",
        "/07/2024",
        "5/07/2024/x",
        "2024-07-05 09:30:00",
        "2024-07-",
        "2024-07-99",
    ]
    invalid = [
        None,
        "",
        "07/2024",
        "05/07/2024 10:00",
        "1/13/2024",
        "1/0/2024",
        "1/1/0000",
        "2024-7-05",
        "2024-07-01/x",
    ]
    check(
        dates.read_send_month,
        dict.fromkeys(valid, date(2024, 7, 1))
        | dict.fromkeys([*invalid, "1/7/2024\n"]),
    )


def test_send_day_parsing_requires_valid_calendar_date(check):
    leap_day = dict.fromkeys(
        ["29/2/2024", "29/02/2024", "2024-02-29T10:00"], date(2024, 2, 29)
    )
    check(
        dates.read_send_day,
        leap_day
        | dict.fromkeys(["29/2/2025", "99/07/2024", "5/07/2024/x", "2024-07-", None]),
    )


def test_sale_date_parsing(check):
    day = date(2024, 7, 5)
    invalid = dict.fromkeys(
        ["2024-02-30", "0000-01-01", "2024-7-05", "05.07.2024", " 2024-07-05", "", None]
    )
    check(
        dates.read_dotted_day,
        {"2024.07.05": day, "2024-07.05": day, "2024.07.05 10:00": None} | invalid,
    )
    check(
        dates.read_iso_day,
        {"2024-07-05": day, "2024-07-05 25:61": day, "2024.07.05": None} | invalid,
    )


def test_tracking_code_normalization_strips_only_trailing_separators(check):
    cases = {"a|b|c|": "a_b_c", "|a__B_|_": "_a__B", "a| ": "a_ ", "|_": "", None: None}
    check(tracking.normalized_code, cases)
    check(lambda code: tracking.normalized_code(tracking.normalized_code(code)), cases)


def test_tracking_code_is_extracted_from_url_by_position(check):
    cases = {
        "?utm_source=a&utm_medium=b&utm_campaign=c&x=1#top": "a_b_c&x=1#top",
        "?utm_source=a&utm_medium=b&utm_campaign=c|": "a_b_c_",
        "é😀utm_source=ü&x=1&utm_medium=&utm_campaign=": "ü&x=1__",
        "?utm_source=a": None,
        "?utm_medium=b&utm_source=a&utm_medium=b&utm_campaign=c": None,
        "?utm_source=a&xutm_medium=b&utm_medium=b&utm_campaign=c": None,
        "?UTM_SOURCE=a&utm_medium=b&utm_campaign=c": None,
        None: None,
    }
    check(tracking.code_from_url, cases)


def test_extract_url_parameter(check):
    cases = {
        "x?utm_term=a|b+c&utm_term=d": "a|b+c",
        "x?y=1&utm_term=#z": "",
        "x?xutm_term=a": None,
        "x?y?utm_term=a": None,
        "x#?utm_term=a": None,
        "x&utm_term=a": None,
        None: None,
    }
    check(lambda url: tracking.extract_url_parameter(url, "utm_term"), cases)


def test_tags_are_removed_from_labels(check):
    unclosed_brackets = "[" * 300_000
    cases = {
        "[a] Hi [b]  there": "Hi there",
        "[a[b]] c": "] c",
        "[a\n[b]\t\nc]": "[a\nc]",
        "[a\rb] c": " c",
        "[$1 \\": "[$1 \\",
        "[a][b] ": "",
        unclosed_brackets: unclosed_brackets,
        None: None,
    }
    check(dimensions.without_tags, cases)


def test_current_country(check):
    cases = {
        ("CN_x", "zz UK"): "FR",
        ("DEAL", None): "DE",
        (" US_x", "zz"): "US",
        ("it_x", "zz"): "NOT SET",
        (None, "zz GB"): "UK",
        (None, None): "NOT SET",
    }
    check(
        lambda *cols: dimensions.current_country(*cols, CountryRules()),
        cases,
        "campaign string, label string",
    )


def test_legacy_country(check):
    cases = {
        ("x", "Germnay"): "DE",
        ("x", "Germany"): "Not Set",
        ("DE_x", "Italy"): "IT",
        ("DE_x", None): "DE",
    }
    check(
        lambda *cols: dimensions.legacy_country(*cols, CountryRules()),
        cases,
        "campaign string, name string",
    )


def test_country_rules_can_be_overridden(check):
    rules = CountryRules(markers=(("ES", "ES"),), default="?")
    check(
        lambda campaign: dimensions.current_country(campaign, F.lit(""), rules),
        {"ES_x": "ES", "GB_x": "?"},
    )


def test_message_types(check):
    rules = ChannelRules()
    check(
        lambda name: dimensions.current_message_type(name, rules),
        {"Email": "EMAIL", "email": "email", None: None},
    )
    check(
        lambda name: dimensions.legacy_message_type(name, rules),
        {"MOBILE": "SMS", "mobile": "EMAIL", None: "EMAIL"},
    )


def test_transaction_type(check):
    cases = {
        ("O1", "O1"): "Sub first",
        ("", ""): "Sub first",
        ("O1", "😀"): "Stand alone",
        (None, ""): "Stand alone",
        ("R1", "O1"): "Sub Subsequent",
        ("O1", None): "Sub Subsequent",
        (None, None): "Sub Subsequent",
    }
    check(dimensions.transaction_type, cases, "purchase_order string, reference string")
