"""Row-level standardization of tracking codes, labels, dates, countries, channels and brands."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sendledger.config import (
    CURRENT_SOURCE,
    DEFAULT_CONFIG,
    ChannelRules,
    CountryRules,
    ReportConfig,
)
from sendledger.functions import dimensions, tracking
from sendledger.functions.dates import truncate_to_month, read_send_month


def normalize_tracking_codes(df: DataFrame, column: str = "tracking_code") -> DataFrame:
    """Set ``tracking_code`` from ``column``, replacing pipes with underscores and stripping trailing separators."""
    return df.withColumn("tracking_code", tracking.normalized_code(F.col(column)))


def derive_tracking_codes(df: DataFrame, column: str = "url") -> DataFrame:
    """Add ``tracking_code`` built from a URL's UTM parameters, or null if they are missing or out of order."""
    return df.withColumn("tracking_code", tracking.code_from_url(F.col(column)))


def extract_utm_params(df: DataFrame, column: str = "url") -> DataFrame:
    """Add one column per UTM parameter, regardless of their order in the URL."""
    return df.withColumns(
        {
            name: tracking.extract_url_parameter(F.col(column), name)
            for name in tracking.UTM_PARAMETERS
        }
    )


def clean_delivery_labels(df: DataFrame, column: str = "parent_label") -> DataFrame:
    """Add ``delivery_label`` by stripping bracketed tags from ``column``."""
    return df.withColumn("delivery_label", dimensions.without_tags(F.col(column)))


def align_to_month(df: DataFrame, column: str = "send_date") -> DataFrame:
    """Add ``month`` by truncating a date, timestamp or send date string to the first day of its month."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    return df.withColumn(
        "month",
        read_send_month(F.col(column)) if is_string else truncate_to_month(column),
    )


def resolve_country(
    df: DataFrame,
    source: str,
    hint_column: str,
    rules: CountryRules = DEFAULT_CONFIG.countries,
) -> DataFrame:
    """Set ``country`` from ``campaign`` and ``hint_column`` (the label for current rows, the country name for legacy rows)."""
    resolver = (
        dimensions.current_country
        if source == CURRENT_SOURCE
        else dimensions.legacy_country
    )
    return df.withColumn(
        "country", resolver(F.col("campaign"), F.col(hint_column), rules)
    )


def normalize_channel(
    df: DataFrame, source: str, rules: ChannelRules = DEFAULT_CONFIG.channels
) -> DataFrame:
    """Add ``type`` by mapping a current or legacy ``channel`` to the report's message type."""
    resolver = (
        dimensions.current_message_type
        if source == CURRENT_SOURCE
        else dimensions.legacy_message_type
    )
    return df.withColumn("type", resolver(F.col("channel"), rules))


def add_country_and_type(
    df: DataFrame, source: str, config: ReportConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Set ``country`` and ``type`` on monthly rows from the current CRM or raw rows from the legacy CRM."""
    hint_column = "delivery_label" if source == CURRENT_SOURCE else "country"
    return normalize_channel(
        resolve_country(df, source, hint_column, config.countries),
        source,
        config.channels,
    )


def normalize_brand(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``brand`` with its canonical name and add ``has_alias``.

    Matching ignores case and surrounding spaces. An alias that maps to several brands resolves to the
    smallest, so duplicates in the manually maintained alias table cannot fan out the join.
    """
    brand_lookup = (
        aliases.dropna(subset=["spelling", "brand"])
        .groupBy(F.upper(F.trim("spelling")).alias("_spelling"))
        .agg(F.min("brand").alias("_standard"))
    )
    return (
        df.join(brand_lookup, F.upper(F.trim("brand")) == F.col("_spelling"), "left")
        .withColumns(
            {
                "brand": F.coalesce("_standard", "brand"),
                "has_alias": F.col("_standard").isNotNull(),
            }
        )
        .drop("_spelling", "_standard")
    )
