"""Report dimension columns: label, country, message type, storefront and transaction type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendledger.config import (
    FIRST_PURCHASE,
    REPEAT_PURCHASE,
    STAND_ALONE,
    ChannelRules,
    CountryRules,
)

# Order IDs shorter than this are placeholders such as "", "-" or "0".
MIN_ORDER_ID_LENGTH = 2

# Matches a tag and its trailing whitespace, or an unclosed bracket and the rest of its line. The
# latter is captured and reinserted, so that a run of opening brackets is scanned only once.
_TAG_PATTERN = r"\[[^\]\n]*+\][ \t\n\f\r]*|(\[[^\]\n]*+)"


def without_tags(label: Column) -> Column:
    """Strip ``[technical tags]`` from a label."""
    return F.regexp_replace(label, _TAG_PATTERN, "$1")


def current_country(campaign: Column, label: Column, rules: CountryRules) -> Column:
    """Derive the country from the campaign name prefix, falling back to the label suffix."""
    campaign_cases = [
        (campaign.startswith(marker), country) for marker, country in rules.markers
    ]
    label_cases = [
        (label.endswith(marker), country) for marker, country in rules.markers
    ]
    return _first_matching_case(campaign_cases + label_cases, F.lit(rules.default))


def legacy_country(
    campaign: Column, country_name: Column, rules: CountryRules
) -> Column:
    """Derive the country from the legacy country name, falling back to the campaign name prefix."""
    name_cases = [
        (country_name == name, country) for name, country in rules.legacy_names
    ]
    campaign_cases = [
        (campaign.startswith(marker), country)
        for marker, country in rules.legacy_markers
    ]
    return _first_matching_case(
        name_cases + campaign_cases, F.lit(rules.legacy_default)
    )


def current_message_type(channel: Column, rules: ChannelRules) -> Column:
    """Map a current CRM channel to its message type."""
    return _first_matching_case(
        [(channel == name, message_type) for name, message_type in rules.names], channel
    )


def legacy_message_type(channel: Column, rules: ChannelRules) -> Column:
    """Map a legacy CRM channel to its message type."""
    return _first_matching_case(
        [(channel == name, message_type) for name, message_type in rules.legacy_names],
        F.lit(rules.legacy_default),
    )


def build_storefront_key(brand: Column, country: Column) -> Column:
    """Return the ``BRAND-COUNTRY`` key, or null if either part is null."""
    return F.upper(F.concat(brand, F.lit("-"), country))


def transaction_type(purchase_order: Column, reference: Column) -> Column:
    """Classify a sale by its order reference.

    A self-reference marks the first purchase of a subscription, a placeholder marks a standalone
    purchase, and anything else is a renewal.
    """
    return (
        F.when(reference == purchase_order, FIRST_PURCHASE)
        .when(F.length(reference) < MIN_ORDER_ID_LENGTH, STAND_ALONE)
        .otherwise(REPEAT_PURCHASE)
    )


def _first_matching_case(cases: list[tuple[Column, str]], default: Column) -> Column:
    return F.coalesce(
        *(F.when(condition, value) for condition, value in cases), default
    )
