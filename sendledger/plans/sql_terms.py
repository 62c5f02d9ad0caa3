"""DuckDB expressions shared by the ``_SQL`` statements."""

SALE_COLUMNS = "org, purchase_order, invoice, reference, sale_date"
CUTOVER = "DATE '2024-07-01'"
ZERO = "0::DECIMAL(38, 9)"

TRANSACTION_TYPE = """if(reference = purchase_order, 'Sub first',
    if(length(reference) <= 1, 'Stand alone', 'Sub Subsequent'))"""


def parse_decimal(text: str) -> str:
    """Parse a string as a decimal, or return null if it is invalid."""
    is_valid = rf"regexp_full_match({text}, ' *[+-]?\d{{1,15}}(\.\d{{1,9}})? *')"
    return f"if({is_valid}, TRY_CAST(trim({text}, ' ') AS DECIMAL(38, 9)), NULL)"


def parse_integer(text: str) -> str:
    """Parse a string as an integer value, or return null if it is invalid."""
    return f"if(contains({text}, '.'), NULL, {parse_decimal(text)})"


def day(text: str) -> str:
    """Parse a strict ``yyyy-MM-dd`` string as a date, or return null if it is invalid."""
    is_valid = (
        rf"regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} NOT LIKE '0000%'"
    )
    return f"if({is_valid}, TRY_CAST({text} AS DATE), NULL)"


def month(date: str) -> str:
    """Truncate a date to the first day of its month."""
    return f"date_trunc('month', {date})::DATE"


def send_month(text: str) -> str:
    """Parse the month from an ISO or ``d/M/yyyy`` send date."""
    iso_prefix = (
        f"split_part({text}, '/', 3) || '-' || {_zero_padded_part(text, 2)} || '-'"
    )
    return day(f"(if(contains({text}, '/'), {iso_prefix}, {text}[:8]) || '01')")


def send_day(text: str) -> str:
    """Parse an ISO or ``d/M/yyyy`` send date."""
    iso_date = f"split_part({text}, '/', 3) || '-' || {_zero_padded_part(text, 2)} || '-' || {_zero_padded_part(text, 1)}"
    return day(
        f"(CASE len(string_split({text}, '/')) WHEN 1 THEN {text}[:10] WHEN 3 THEN {iso_date} END)"
    )


def web_code(text: str) -> str:
    """Normalize a tracking code by replacing pipes with underscores and stripping trailing underscores."""
    return f"regexp_replace(replace({text}, '|', '_'), '_+$', '')"


def link_code(url: str) -> str:
    """Extract the tracking code from a URL's UTM parameters."""
    pattern = "'(?s)^(.*?)utm_source=(.*?)&utm_medium=(.*?)&utm_campaign=(.*)$'"
    prefix, source, medium, campaign = (
        f"regexp_extract({url}, {pattern}, {group})" for group in (1, 2, 3, 4)
    )
    return f"""if(regexp_matches({url}, {pattern})
        AND NOT contains({prefix} || ' ' || {source}, 'utm_medium=')
        AND NOT contains({prefix} || ' ' || {source} || ' ' || {medium}, 'utm_campaign='),
        replace({source} || '_' || {medium} || '_' || {campaign}, '|', '_'), NULL)"""


def strip_tags(label: str) -> str:
    """Remove bracketed tags from a label."""
    return rf"regexp_replace({label}, '\[[^\]\n]*\][ \t\n\f\r]*', '', 'g')"


def upper(text: str) -> str:
    """Convert to uppercase. DuckDB's case mapping is one-to-one, so the sharp s is expanded to ``SS`` first."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def current_country(campaign: str, label: str) -> str:
    """Derive a current CRM row's country from its campaign prefix or label suffix."""
    country_pattern = "(GB|CN| US|UK|IT|DE|FR|US|AU)"
    raw_country = f"""coalesce(nullif(regexp_extract({campaign}, '^{country_pattern}'), ''),
        nullif(regexp_extract({label}, '{country_pattern}$'), ''), 'NOT SET')"""
    return f"replace(replace(trim({raw_country}), 'GB', 'UK'), 'CN', 'FR')"


def legacy_country(campaign: str, country_name: str) -> str:
    """Map a legacy CRM row's country name to a country code, falling back to the campaign prefix."""
    country_codes = """MAP {'Australia': 'AU', 'France': 'FR', 'Italy': 'IT', 'Germnay': 'DE',
        'United Kingdom': 'UK', 'United States': 'US'}"""
    return f"coalesce(({country_codes})[{country_name}], if({campaign} LIKE 'DE%', 'DE', 'Not Set'))"


def current_type(channel: str) -> str:
    """Map a current CRM channel to its message type."""
    return f"if({channel} = 'Email', 'EMAIL', {channel})"


def legacy_type(channel: str) -> str:
    """Map a legacy CRM channel to its message type."""
    return f"if({channel} = 'MOBILE', 'SMS', 'EMAIL')"


def convert_currency(amount: str) -> str:
    """Divide a group's total amount by its mean ``rate``, treating a null or zero mean as 1."""
    return f"sum({amount})::DOUBLE / coalesce(nullif(avg(rate), 0), 1)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide as doubles, returning null when the denominator is 0."""
    return f"({numerator})::DOUBLE / nullif(({denominator})::DOUBLE, 0)"


def select_list(template: str, columns: tuple[str, ...]) -> str:
    """Build a select list with one expression per column, replacing each ``@`` in the template with its name."""
    return ", ".join(
        f"{template.replace('@', column)} AS {column}" for column in columns
    )


def _zero_padded_part(text: str, index: int) -> str:
    return rf"regexp_replace(split_part({text}, '/', {index}), '^(\d)$', '0\1')"


CURRENT_DAY = day("replace(sale_date, '.', '-')")
LEGACY_DAY = day("sale_date[:10]")
