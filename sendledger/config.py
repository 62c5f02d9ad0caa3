"""Report configuration: cutover date, exchange rate year, and country and channel mapping rules."""

from dataclasses import dataclass
from datetime import date

# Source system tags that distinguish current CRM facts from legacy ones.
CURRENT_SOURCE = "BQ"
LEGACY_SOURCE = "OLD"

# Transaction types.
FIRST_PURCHASE = "Sub first"
STAND_ALONE = "Stand alone"
REPEAT_PURCHASE = "Sub Subsequent"

# Standardized message types.
EMAIL = "EMAIL"
SMS = "SMS"

Rules = tuple[tuple[str, str], ...]


@dataclass(frozen=True)
class CountryRules:
    """Rules mapping text to country codes. They are evaluated in order and the first match wins."""

    # Matched as a prefix of the current campaign name, falling back to a suffix of its label.
    markers: Rules = (
        ("GB", "UK"),
        ("CN", "FR"),
        (" US", "US"),
        ("UK", "UK"),
        ("IT", "IT"),
        ("DE", "DE"),
        ("FR", "FR"),
        ("US", "US"),
        ("AU", "AU"),
    )
    default: str = "NOT SET"
    # Country names as spelled in the legacy CRM, including its misspelling of Germany.
    legacy_names: Rules = (
        ("Australia", "AU"),
        ("France", "FR"),
        ("Italy", "IT"),
        ("Germnay", "DE"),
        ("United Kingdom", "UK"),
        ("United States", "US"),
    )
    # Legacy campaign name prefixes, used as a fallback when the country name is not recognized.
    legacy_markers: Rules = (("DE", "DE"),)
    legacy_default: str = "Not Set"


@dataclass(frozen=True)
class ChannelRules:
    """Rules mapping channel names to message types. Unmapped current channels keep their name."""

    names: Rules = (("Email", EMAIL),)
    legacy_names: Rules = (("MOBILE", SMS),)
    legacy_default: str = EMAIL


@dataclass(frozen=True)
class ReportConfig:
    """Business settings for the report.

    ``cutover`` is the first day on the current systems; ``rate_year`` selects the yearly exchange rates.
    """

    cutover: date = date(2024, 7, 1)
    rate_year: int = 2025
    countries: CountryRules = CountryRules()
    channels: ChannelRules = ChannelRules()


DEFAULT_CONFIG = ReportConfig()
