"""Schemas for the input tables and the report. All columns are nullable."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

FUNNEL_MEASURES = ("delivered", "opened", "unique_opened", "clicked", "unique_click")
BUSINESS_MEASURES = ("revenue", "revenue_local", "orders", "unsubscribe", "visits")
MEASURES = (*FUNNEL_MEASURES, *BUSINESS_MEASURES)
DIMENSIONS = ("campaign", "brand", "delivery_label", "tracking_code", "country", "type")

CRM_COUNTERS = ("sent", *FUNNEL_MEASURES)
LEGACY_MEASURES = (*FUNNEL_MEASURES, "revenue", "orders", "unsubscribe", "visits")

_AMOUNT_TYPE = DecimalType(38, 9)


def _build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema with the columns in the given order. Types default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


INPUT_SCHEMAS = {
    "crm_uploads": _build_schema(
        *(
            "campaign",
            "execution_type",
            "parent_label",
            "channel",
            "brand",
            "send_date",
            "uploaded_at",
            "url",
        ),
        *CRM_COUNTERS,
        uploaded_at=TimestampNTZType(),
    ),
    "web_traffic": _build_schema(
        *("visit_date", "tracking_code", "order_id", "visits", "unsubscribe"),
        visit_date=DateType(),
        visits=LongType(),
        unsubscribe=LongType(),
    ),
    "invoice_lines": _build_schema(
        "org",
        "purchase_order",
        "reference",
        "invoice",
        "segment_id",
        "sale_date",
        "net",
        "quantity",
    ),
    "legacy_invoice_lines": _build_schema(
        "org", "purchase_order", "reference", "invoice", "sale_date", "net", "quantity"
    ),
    "legacy_campaigns": _build_schema(
        *(
            "report_month",
            "campaign",
            "brand",
            "delivery_label",
            "tracking_code",
            "country",
            "country_code",
            "channel",
        ),
        *LEGACY_MEASURES,
        report_month=DateType(),
    ),
    "cookieless_revenue": _build_schema(
        *("report_month", "campaign", "brand", "country", "revenue", "revenue_local"),
        report_month=DateType(),
        revenue=_AMOUNT_TYPE,
        revenue_local=_AMOUNT_TYPE,
    ),
    "fx_yearly": _build_schema("org", "rate_year", "rate"),
    "fx_monthly": _build_schema("org", "rate_month", "rate", rate_month=DateType()),
    "org_countries": _build_schema("org", "country_code"),
    "customer_segments": _build_schema("segment_id", "description", "level3"),
    "brand_aliases": _build_schema("spelling", "brand"),
    "send_holdouts": _build_schema(
        *("customer_id", "country", "type", "send_month", "held_out"),
        customer_id=LongType(),
        send_month=DateType(),
        held_out=BooleanType(),
    ),
    "order_customers": _build_schema(
        "purchase_order", "customer_id", customer_id=LongType()
    ),
}

_NON_REPORT_INPUTS = ("fx_monthly", "brand_aliases", "send_holdouts", "order_customers")
REPORT_INPUTS = tuple(name for name in INPUT_SCHEMAS if name not in _NON_REPORT_INPUTS)

_FACT_TYPES = {
    "date": DateType(),
    **dict.fromkeys(MEASURES, _AMOUNT_TYPE),
    "revenue": DoubleType(),
}

FACT_SCHEMA = _build_schema("source", "date", *DIMENSIONS, *MEASURES, **_FACT_TYPES)
REPORT_SCHEMA = _build_schema(
    "ecommerce", "date", *DIMENSIONS, *MEASURES, **_FACT_TYPES
)

# CRM uploads with the URL replaced by its tracking code, plus the send month as the partition column.
STORED_UPLOADS_SCHEMA = _build_schema(
    *(
        "tracking_code" if name == "url" else name
        for name in INPUT_SCHEMAS["crm_uploads"].names
    ),
    "month",
    uploaded_at=TimestampNTZType(),
    month=DateType(),
)
