"""Expressions for tracking codes, the join key between CRM sends and the web traffic they generate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UTM_PARAMETERS = ("utm_source", "utm_medium", "utm_campaign", "utm_content", "utm_term")

# Prefixes of the URL parameters whose values make up the tracking code.
_SOURCE = "utm_source="
_MEDIUM = "utm_medium="
_CAMPAIGN = "utm_campaign="


def normalize_separators(code: Column) -> Column:
    """Replace every pipe in a tracking code with an underscore."""
    return F.replace(code, F.lit("|"), F.lit("_"))


def normalized_code(code: Column) -> Column:
    """Replace pipes with underscores and strip trailing separators."""
    return F.rtrim(normalize_separators(code), F.lit("_"))


def code_from_url(url: Column) -> Column:
    """Extract the ``source_medium_campaign`` tracking code from a URL by position.

    The first occurrences of the three parameters must appear in that order, the last two directly after
    an ``&``; otherwise the result is null. The campaign value extends to the end of the URL, so it
    includes any later parameters. Use ``extract_url_parameter`` for lenient parsing.
    """
    source_pos, medium_pos, campaign_pos = (
        F.instr(url, prefix) for prefix in (_SOURCE, _MEDIUM, _CAMPAIGN)
    )
    is_ordered = (
        (source_pos > 0) & (source_pos < medium_pos) & (medium_pos < campaign_pos)
    )
    is_delimited = (F.substring(url, medium_pos - 1, 1) == "&") & (
        F.substring(url, campaign_pos - 1, 1) == "&"
    )

    def extract_value(start: Column, next_param_pos: Column) -> Column:
        return F.substring(url, start, next_param_pos - start - 1)

    code = F.concat_ws(
        "_",
        extract_value(source_pos + len(_SOURCE), medium_pos),
        extract_value(medium_pos + len(_MEDIUM), campaign_pos),
        F.substr(url, campaign_pos + len(_CAMPAIGN)),
    )
    return F.when(is_ordered & is_delimited, normalize_separators(code))


def extract_url_parameter(url: Column, name: str) -> Column:
    """Return the raw value of the first query parameter called ``name``, or null if it is missing.

    Campaign URLs contain pipes and spaces, which Spark's ``parse_url`` rejects.
    """
    query_string = F.concat(F.lit("&"), F.regexp_extract(url, r"\A[^#?]*\?([^#]*)", 1))
    return F.when(
        query_string.contains(f"&{name}="),
        F.regexp_extract(query_string, rf"&\Q{name}\E=([^&]*)", 1),
    )


def extract_medium(code: Column) -> Column:
    """Return the lowercased second segment of a normalized code, or an empty string if there is none."""
    return F.lower(F.split_part(code, F.lit("_"), F.lit(2)))
