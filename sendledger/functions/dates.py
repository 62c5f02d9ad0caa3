"""Date parsing for the source systems' formats, and month arithmetic."""

from datetime import date
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_ISO_MONTH_PATTERN = rf"\A({_YEAR_PATTERN}-[0-9]{{2}})-"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}"
_DOTTED_DATE_PATTERN = rf"\A{_YEAR_PATTERN}[.-][0-9]{{2}}[.-][0-9]{{2}}\z"
_SLASHED_MONTH_PATTERN = rf"(?s)\A[^/]*/([0-9]{{1,2}})/({_YEAR_PATTERN})(?:/.*)?\z"
_SLASHED_DATE_PATTERN = rf"\A([0-9]{{1,2}})/([0-9]{{1,2}})/({_YEAR_PATTERN})\z"


def read_iso_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, ignoring any trailing time component."""
    return F.when(
        text.rlike(_ISO_DATE_PATTERN),
        F.substring(text, 1, len("yyyy-MM-dd")).try_cast("date"),
    )


def read_dotted_day(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy.MM.dd`` format. Hyphens are also accepted as separators."""
    return F.when(
        text.rlike(_DOTTED_DATE_PATTERN),
        F.replace(text, F.lit("."), F.lit("-")).try_cast("date"),
    )


def dotted_date_pushdown_filter(text: Column, day: date) -> Column:
    """Build a pushdown predicate for raw date strings on or after ``day``.

    It matches every string that ``read_dotted_day`` parses as ``day`` or later, and none that it parses as earlier.
    It uses one string range per separator combination, so Parquet scans can skip row groups.
    """
    month_bounds = [(f"{day.year:04}{sep}", day.month + 1) for sep in "-."]
    day_bounds = [
        (f"{day.year:04}{year_sep}{day.month:02}{month_sep}", day.day)
        for year_sep, month_sep in product("-.", repeat=2)
    ]
    ranges = (
        text.between(f"{prefix}{lower_bound:02}", f"{prefix}99")
        for prefix, lower_bound in month_bounds + day_bounds
    )
    return reduce(or_, ranges, text >= f"{day.year + 1:04}")


def read_send_month(text: Column) -> Column:
    """Parse a day/month/year or ISO string to the first day of its month. The day is not validated."""
    slashed_month = _parse_date_with_pattern(text, _SLASHED_MONTH_PATTERN, "$2-$1")
    return F.when(text.contains("/"), slashed_month).otherwise(
        F.regexp_extract(text, _ISO_MONTH_PATTERN, 1).try_cast("date")
    )


def read_send_day(text: Column) -> Column:
    """Parse a valid date in day/month/year or ISO format."""
    return F.when(
        text.contains("/"),
        _parse_date_with_pattern(text, _SLASHED_DATE_PATTERN, "$3-$2-$1"),
    ).otherwise(read_iso_day(text))


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _parse_date_with_pattern(
    text: Column, pattern: str, iso_replacement: str
) -> Column:
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, iso_replacement).try_cast("date"),
    )
