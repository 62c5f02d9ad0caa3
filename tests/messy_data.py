"""Synthetic, deliberately dirty inputs. Value pools are kept small so that edge-case keys match in every join."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from sendledger.sources.schemas import CRM_COUNTERS, LEGACY_MEASURES
from tests.support import make_link

_CAMPAIGNS = [
    "GB_sale",
    "gb_SALE",
    " US_fall",
    "DE_grüße",
    "DE_GRÜSSE",
    "CN_été",
    "news",
    "",
    'a,"b"\nc',
    "IT_🎁",
]
_LABELS = [
    "[a] Hi",
    "Hi",
    "hi",
    "[x][y]\tSale FR",
    "[open\n] US",
    "[a[b]] GB",
    "",
    "[only]",
    " padded ",
    "a\r\nb\\",
]
_BRANDS = ["acme", "Acme ", "ACME", "vlm", "maße", "a/b=c%", "", None]
_CODE_SUFFIXES = ["a|1", "a_1", "a|2", "b", "b|", "c&x=1#top", "é", "😀x", ""]
_EDGE_CASE_LINKS = [
    None,
    "",
    "x?utm_medium=m&utm_source=s&utm_campaign=c",
    "x?utm_source=s&xutm_medium=m&utm_medium=m&utm_campaign=c",
    "x#?utm_source=&utm_medium=&utm_campaign=",
    "x?utm_term=t&utm_content=&utm_term=u?utm_source=s",
]
_CODES = [
    *(
        f"crm|email|{suffix}"
        for suffix in [
            *_CODE_SUFFIXES,
            "a|1||",
            "old",
            "old|",
            "older",
            "A|1",
            "a|1 ",
            "a|3",
            "x",
            "e",
        ]
    ),
    *("crm|SMS|b", "ads|cpc|z", "ads||z", "direct", "|", "", " ", None),
]
_ORDERS = [*(f"W{i}" for i in range(40)), "", "-", "😀", None]
_ORGS = ["100", "200", "0200", "300", "400", " 200", "HQ", None]
_AMOUNTS = [None, Decimal("-1.5"), Decimal("20.123456789")]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "n/a",
    "12,50",
    "1e3",
    ".5",
    "5.",
    "7\n",
    "٣",
    "1" * 16,
    " +2.5 ",
    "-2.5",
    "0",
    "0.000000001",
]
_EDGE_CASE_DAYS = [
    None,
    "",
    "2025-02-30",
    "0000-01-01",
    "2025-1-05",
    "31.12.2024",
    "2024-07-01",
    "2024-06-30",
    "2024-08-01x",
]
_EDGE_CASE_SEND_DATES = [
    *_EDGE_CASE_DAYS,
    "99/07/2024",
    "07/2024",
    "05/07/2024 10:00",
    "1/13/2024",
    "1/8/2024/x",
    "2024-09-",
]


def generate_inputs(seed, size=300):
    """Generate all input tables. Even seeds add null labels and campaigns, which eliminate parts of the report."""
    rng = random.Random(seed)
    choice = rng.choice
    nulls = [None] if seed % 2 == 0 else []

    def maybe_edge_case(edge_cases, default):
        return choice(edge_cases) if rng.random() < 0.2 else default

    def random_date():
        return choice(
            [date(2024, 5, 20), date(2024, 8, 1), date(2025, 9, 1)]
        ) + timedelta(days=rng.randrange(110))

    def random_month():
        return maybe_edge_case([None, random_date()], random_date().replace(day=1))

    def random_count():
        return maybe_edge_case(
            _EDGE_CASE_NUMBERS, choice(["1", "2", "10", "50", "50.0", "100", "101"])
        )

    def random_amount():
        return maybe_edge_case(
            _EDGE_CASE_NUMBERS, f"{rng.uniform(-5, 90):.{choice([2, 9])}f}"
        )

    def generate_rows(num_rows, row_factory):
        rows = [row_factory() for _ in range(num_rows)]
        return rng.sample(rows + rows[: num_rows // 10], num_rows + num_rows // 10)

    send_dates = [
        random_date().strftime(choice(["%d/%m/%Y", "%Y-%m-%d", "%Y-%m-%d 09:30:00"]))
        for _ in range(25)
    ]
    sends = [
        {
            "campaign": choice([*_CAMPAIGNS, None]),
            "url": maybe_edge_case(_EDGE_CASE_LINKS, make_link(choice(_CODE_SUFFIXES))),
            "send_date": maybe_edge_case(_EDGE_CASE_SEND_DATES, choice(send_dates)),
        }
        for _ in range(size // 3)
    ]

    def make_upload():
        return {
            **choice(sends),
            "execution_type": choice(["oneshot", "recurring", None]),
            "parent_label": choice(_LABELS + nulls),
            "channel": choice(["Email", "Email", "EMAIL", "email", "SMS", None]),
            "brand": choice(_BRANDS),
            "uploaded_at": choice(
                [
                    None,
                    datetime(2024, 8, 1),
                    datetime(2025, 9, 30, 23, 59),
                    datetime(2025, 10, 1),
                ]
            ),
            **{name: random_count() for name in CRM_COUNTERS},
        }

    def make_visit():
        return {
            "visit_date": maybe_edge_case([None], random_date()),
            "tracking_code": choice(_CODES),
            "order_id": choice(
                [
                    None,
                    None,
                    choice(_ORDERS[8:]),
                    choice([f"U{rng.randrange(9)}", choice(_ORDERS[8:])]),
                ]
            ),
            "visits": choice([None, 0, 1, 5, 100, 400]),
            "unsubscribe": choice([None, 0, 1]),
        }

    def make_invoice_line(date_format):
        order = choice([*_ORDERS, f"R{rng.randrange(30)}"])
        return {
            "org": choice(_ORGS),
            "purchase_order": order,
            "reference": choice([order, order, "", "", choice(_ORDERS)]),
            "invoice": maybe_edge_case([None, ""], f"F{rng.randrange(20)}"),
            "sale_date": maybe_edge_case(
                _EDGE_CASE_DAYS, random_date().strftime(date_format)
            ),
            "net": random_amount(),
            "quantity": maybe_edge_case(
                _EDGE_CASE_NUMBERS, choice(["1", "1", "2", "-1"])
            ),
        }

    def make_legacy_campaign():
        return {
            "report_month": random_month(),
            "campaign": choice([*_CAMPAIGNS, "DEAL", "retired", *nulls]),
            "brand": choice(_BRANDS),
            "delivery_label": choice(["HI", "Old", "older", "", None]),
            "tracking_code": maybe_edge_case(
                [None, "", "crm|email|old|"],
                f"crm|email|{choice(['a|1', 'b', 'old', 'older'])}",
            ),
            "country": choice(["Italy", "Germnay", "Germany", "United Kingdom", None]),
            "country_code": choice(["IT", "UK", "US", "??", None]),
            "channel": choice(["EMAIL", "MOBILE", "mobile", None]),
            **{
                name: random_amount() if name == "revenue" else random_count()
                for name in LEGACY_MEASURES
            },
        }

    def make_cookieless_revenue():
        amounts = {name: choice(_AMOUNTS) for name in ("revenue", "revenue_local")}
        dimensions = {
            "campaign": choice([*_CAMPAIGNS, None]),
            "brand": choice(_BRANDS),
            "country": choice(["UK", "it", None]),
        }
        return {"report_month": random_month(), **dimensions, **amounts}

    def random_fx_rate():
        return maybe_edge_case(
            [None, "n/a", "0", "-0.5", "1.000"], choice(["0.8", "0.80", "1.25", "11.3"])
        )

    def make_yearly_fx_rate():
        return {
            "org": choice([*_ORGS, "999"]),
            "rate_year": maybe_edge_case(["2025.0", "2024"], " 2025"),
            "rate": random_fx_rate(),
        }

    def make_brand_alias():
        return {
            "spelling": choice([*_BRANDS, " MASSE"]),
            "brand": choice(["acme", "Vlm", None]),
        }

    def make_holdout_assignment():
        dimensions = {
            "country": choice(["IT", "UK", None]),
            "type": choice(["EMAIL", "SMS"]),
            "send_month": random_month(),
        }
        return {
            "customer_id": choice([None, *range(25)]),
            **dimensions,
            "held_out": choice([True, False, False, None]),
        }

    return {
        "crm_uploads": [
            *generate_rows(size, make_upload),
            {"campaign": "bare", "parent_label": "", "send_date": "2025-12-01"},
        ],
        "web_traffic": generate_rows(size, make_visit),
        "invoice_lines": generate_rows(
            size,
            lambda: {
                **make_invoice_line("%Y.%m.%d"),
                "segment_id": choice(["A", "B", "C", "Z", "", None]),
            },
        ),
        "legacy_invoice_lines": generate_rows(
            size // 2, lambda: make_invoice_line("%Y-%m-%d 10:00:00")
        ),
        "legacy_campaigns": generate_rows(size // 2, make_legacy_campaign),
        "cookieless_revenue": generate_rows(size // 5, make_cookieless_revenue),
        "fx_yearly": generate_rows(12, make_yearly_fx_rate),
        "fx_monthly": generate_rows(
            80,
            lambda: {
                "org": choice(_ORGS),
                "rate_month": random_month(),
                "rate": random_fx_rate(),
            },
        ),
        "org_countries": generate_rows(
            10,
            lambda: {
                "org": choice(_ORGS),
                "country_code": choice(["IT", "UK", "US", None]),
            },
        ),
        "customer_segments": generate_rows(
            10,
            lambda: {
                "segment_id": choice(["A", "B", "C", "", None]),
                "description": choice(["Home", "Club", None]),
                "level3": choice(["B2C", None]),
            },
        ),
        "brand_aliases": generate_rows(10, make_brand_alias),
        "send_holdouts": generate_rows(size, make_holdout_assignment),
        "order_customers": generate_rows(
            60,
            lambda: {
                "purchase_order": choice(_ORDERS),
                "customer_id": choice([None, *range(20)]),
            },
        ),
    }
