"""Queries that return raw values alongside their normalized forms, one row per input row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sendledger.config import (
    CURRENT_SOURCE,
    DEFAULT_CONFIG,
    LEGACY_SOURCE,
    ReportConfig,
)
from sendledger.functions.tracking import UTM_PARAMETERS
from sendledger.operators import cleaning
from sendledger.operators.joins import union_by_name
from sendledger.plans import sql_terms as sql
from sendledger.sources.inputs import Inputs


def normalize_tracking_codes(spark: SparkSession, location: str) -> DataFrame:
    """Normalize the separators in each web row's tracking code, keeping the raw value alongside."""
    web_traffic = Inputs(spark, location)["web_traffic"].withColumnRenamed(
        "tracking_code", "raw_code"
    )
    return cleaning.normalize_tracking_codes(
        web_traffic.select("visit_date", "order_id", "raw_code"), "raw_code"
    )


NORMALIZE_TRACKING_CODES_SQL = f"""
SELECT visit_date, order_id, tracking_code AS raw_code, {sql.web_code("tracking_code")} AS tracking_code
FROM web_traffic
"""


def derive_tracking_codes(spark: SparkSession, location: str) -> DataFrame:
    """Derive a tracking code from each CRM row's URL."""
    return cleaning.derive_tracking_codes(
        Inputs(spark, location)["crm_uploads"].select("campaign", "url")
    )


DERIVE_TRACKING_CODES_SQL = f"""
SELECT campaign, url, {sql.link_code("url")} AS tracking_code FROM crm_uploads
"""


def extract_utm_params(spark: SparkSession, location: str) -> DataFrame:
    """Extract the five UTM parameters from each CRM row's URL into columns."""
    return cleaning.extract_utm_params(
        Inputs(spark, location)["crm_uploads"].select("campaign", "url")
    )


EXTRACT_UTM_PARAMS_SQL = f"""
WITH links AS (SELECT campaign, url, string_split(url, '#')[1] AS address FROM crm_uploads),
pieces AS (
    SELECT *, if(contains(address, '?'), string_split(address[instr(address, '?') + 1:], '&'), []) AS pieces FROM links
)
SELECT campaign, url,
    {sql.select_list("[piece[length('@') + 2:] FOR piece IN pieces IF starts_with(piece, '@=')][1]", UTM_PARAMETERS)}
FROM pieces
"""


def clean_delivery_labels(spark: SparkSession, location: str) -> DataFrame:
    """Strip tags from each CRM row's label, keeping the raw value alongside."""
    return cleaning.clean_delivery_labels(
        Inputs(spark, location)["crm_uploads"].select("campaign", "parent_label")
    )


CLEAN_DELIVERY_LABELS_SQL = f"""
SELECT campaign, parent_label, {sql.strip_tags("parent_label")} AS delivery_label FROM crm_uploads
"""


def align_to_month(spark: SparkSession, location: str) -> DataFrame:
    """Derive the month from each CRM row's send date."""
    return cleaning.align_to_month(
        Inputs(spark, location)["crm_uploads"].select("campaign", "send_date")
    )


ALIGN_TO_MONTH_SQL = f"""
SELECT campaign, send_date, {sql.send_month("send_date")} AS month FROM crm_uploads
"""


def resolve_country(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resolve the country for each row of both CRMs, keeping the label or country name used as rule input."""
    inputs = Inputs(spark, location)
    dfs_by_source = {
        CURRENT_SOURCE: cleaning.clean_delivery_labels(
            inputs["crm_uploads"]
        ).withColumnRenamed("delivery_label", "evidence"),
        LEGACY_SOURCE: inputs["legacy_campaigns"].withColumnRenamed(
            "country", "evidence"
        ),
    }
    return union_by_name(
        *(
            cleaning.resolve_country(
                _select_with_source(df, source, "evidence"),
                source,
                "evidence",
                config.countries,
            )
            for source, df in dfs_by_source.items()
        )
    )


RESOLVE_COUNTRY_SQL = f"""
SELECT 'BQ' AS source, campaign, delivery_label AS evidence,
    {sql.current_country("campaign", "delivery_label")} AS country
FROM ({CLEAN_DELIVERY_LABELS_SQL})
UNION ALL
SELECT 'OLD', campaign, country, {sql.legacy_country("campaign", "country")} FROM legacy_campaigns
"""


def normalize_channel(
    spark: SparkSession, location: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Map the channel to a message type for each row of both CRMs."""
    inputs = Inputs(spark, location)
    return union_by_name(
        *(
            cleaning.normalize_channel(
                _select_with_source(inputs[table], source, "channel"),
                source,
                config.channels,
            )
            for source, table in (
                (CURRENT_SOURCE, "crm_uploads"),
                (LEGACY_SOURCE, "legacy_campaigns"),
            )
        )
    )


NORMALIZE_CHANNEL_SQL = f"""
SELECT 'BQ' AS source, campaign, channel, {sql.current_type("channel")} AS type FROM crm_uploads
UNION ALL
SELECT 'OLD', campaign, channel, {sql.legacy_type("channel")} FROM legacy_campaigns
"""


def normalize_brand(spark: SparkSession, location: str) -> DataFrame:
    """Map raw brands in the three campaign sources to their canonical names using the alias table."""
    inputs = Inputs(spark, location)
    brand_dfs = (
        inputs[table].select(
            F.lit(table).alias("table_name"),
            "campaign",
            F.col("brand").alias("raw_brand"),
            "brand",
        )
        for table in ("crm_uploads", "legacy_campaigns", "cookieless_revenue")
    )
    return cleaning.normalize_brand(union_by_name(*brand_dfs), inputs["brand_aliases"])


NORMALIZE_BRAND_SQL = f"""
WITH spellings AS (
    SELECT 'crm_uploads' AS table_name, campaign, brand AS raw_brand FROM crm_uploads
    UNION ALL SELECT 'legacy_campaigns', campaign, brand FROM legacy_campaigns
    UNION ALL SELECT 'cookieless_revenue', campaign, brand FROM cookieless_revenue
),
looked_up AS (
    SELECT *, (
        SELECT min(brand) FROM brand_aliases
        WHERE {sql.upper("trim(spelling, ' ')")} = {sql.upper("trim(raw_brand, ' ')")}
    ) AS standard
    FROM spellings
)
SELECT table_name, campaign, raw_brand, coalesce(standard, raw_brand) AS brand, standard IS NOT NULL AS has_alias
FROM looked_up
"""


def _select_with_source(df: DataFrame, source: str, column: str) -> DataFrame:
    return df.select(F.lit(source).alias("source"), "campaign", column)
