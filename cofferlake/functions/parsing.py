"""Strict casts and CSV parsing.

On its own, ``try_cast`` trims, accepts exponents and partial dates, and rounds. These casts return
null unless a feed value is well-formed, so malformed data is quarantined rather than coerced.
"""

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?"
_OFFSET_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

# Matches one RFC 4180 field and its comma. Possessive quantifiers avoid a stack overflow on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def is_full_match(text: str, pattern: str) -> str:
    """Check whether the entire text matches. Avoids ``$``, which would allow a trailing line feed."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def strict_integer(text: str, data_type: str = "INT") -> str:
    """Parse digits with an optional minus sign, returning null if malformed or out of range."""
    return (
        f"IF({is_full_match(text, '-?[0-9]+')}, try_cast({text} AS {data_type}), NULL)"
    )


def strict_decimal(text: str, scale: int) -> str:
    """Parse a plain decimal, returning null unless it fits ``DECIMAL(18, scale)`` without rounding."""
    pattern = rf"-?[0-9]+(\.[0-9]{{1,{scale}}}0*)?"
    return f"IF({is_full_match(text, pattern)}, try_cast({text} AS DECIMAL(18, {scale})), NULL)"


def strict_date(text: str) -> str:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return f"IF({is_full_match(text, _DATE_PATTERN)}, try_cast({text} AS DATE), NULL)"


def strict_timestamp(text: str, assume_utc: bool = False) -> str:
    """Parse an ISO 8601 timestamp. Values without an offset are null unless ``assume_utc`` is set."""
    naive_branch = (
        f"WHEN {is_full_match(text, f'{_DATE_PATTERN}T{_TIME_PATTERN}')} THEN {text} || 'Z'"
        if assume_utc
        else ""
    )
    with_offset = f"CASE WHEN {is_full_match(text, f'{_DATE_PATTERN}T{_TIME_PATTERN}{_OFFSET_PATTERN}')} THEN {text} {naive_branch} END"
    return f"try_cast(regexp_replace({with_offset}, '(T..:..)(?=[Z+-])', '$1:00') AS TIMESTAMP)"


def split_csv_fields(line: str) -> str:
    """Split a CSV record into any number of fields. ``from_csv`` can't distinguish empty fields from missing ones."""
    unquoted = """replace(substring(f, 2, length(f) - 2), '""', '"')"""
    raw_fields = f"regexp_extract_all({line} || ',', r'{_CSV_FIELD_PATTERN}', 1)"
    parsed_fields = f"""transform({raw_fields}, f -> IF(f LIKE '"%"', {unquoted}, f))"""
    return f"""IF(contains({line}, '"'), {parsed_fields}, split({line}, ','))"""


def first_csv_field(line: str) -> str:
    """Return the first field of a CSV record, parsing the full line only if that field is quoted."""
    return f"""IF(startswith({line}, '"'), {split_csv_fields(line)}[0], substring_index({line}, ',', 1))"""


def quote_csv_field(field: str) -> str:
    """Quote and escape a CSV field only if it contains a comma or a double quote."""
    needs_quotes = f"""contains({field}, ',') OR contains({field}, '"')"""
    return f"""IF({needs_quotes}, '"' || replace({field}, '"', '""') || '"', {field})"""
