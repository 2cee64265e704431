"""Strict JSON parsing.

VARIANT preserves a value's JSON type and numeric precision. Text must be read as STRING instead,
because Spark decodes variant strings using the JVM's default charset, which may not be UTF-8.
"""

from cofferlake.functions.expressions import quoted
from cofferlake.functions.money import RATE

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# Characters that have a two-character JSON escape sequence.
_SHORT_ESCAPES = {
    '"': '"',
    "\\": "\\",
    "\b": "b",
    "\f": "f",
    "\n": "n",
    "\r": "r",
    "\t": "t",
}


def parse_json(text: str, schema: str) -> str:
    """Apply ``from_json`` with strict options. Fields that don't match their declared type are null."""
    return f"from_json({text}, '{schema}', {_STRICT_JSON_OPTIONS})"


def object_keys(text: str) -> str:
    """Return the keys if the text is exactly one JSON object, otherwise null.

    The text is wrapped in an array because the parser ignores trailing content after a
    top-level value.
    """
    objects = parse_json(f"'[' || {text} || ']'", "ARRAY<MAP<STRING, STRING>>")
    return f"transform(array({objects}), o -> IF(size(o) = 1, map_keys(o[0]), NULL))[0]"


def is_json_string(value: str) -> str:
    return f"(startswith(to_json({value}), '\"') IS TRUE)"


def is_json_number(value: str) -> str:
    return f"(contains('-0123456789', left(to_json({value}), 1)) IS TRUE)"


def parse_json_rate(value: str) -> str:
    """Cast a JSON number to the rate type, returning null unless it fits without rounding."""
    json_text = f"to_json({value})"
    rate = f"try_cast({json_text} AS {RATE})"
    is_exact = f"{rate} = try_cast({json_text} AS DECIMAL(38, 28))"
    is_underflow = f"{rate} = 0 AND try_cast({json_text} AS DOUBLE) != 0"
    return f"IF({is_exact} AND NOT ({is_underflow}), {rate}, NULL)"


def escape_json(text: str, ascii_only: bool) -> str:
    """Escape text for use in a JSON string, optionally escaping all non-ASCII characters."""
    escape_pattern = r"""r'["\\]|[^ -~]'""" if ascii_only else r"""r'["\\\x00-\x1f]'"""
    short_escape_branches = " ".join(
        f"WHEN c = chr({ord(character)}) THEN " + quoted("\\" + letter)
        for character, letter in _SHORT_ESCAPES.items()
    )
    code_units = "translate(hex(encode(c, 'UTF-16BE')), 'ABCDEF', 'abcdef')"
    unicode_escape_branch = rf"WHEN c RLIKE {escape_pattern} THEN regexp_replace({code_units}, '(....)', r'\\u$1')"
    escaped = f"array_join(transform(split({text}, ''), c -> CASE {short_escape_branches} {unicode_escape_branch} ELSE c END), '')"
    return f"IF({text} RLIKE {escape_pattern}, {escaped}, {text})"
