"""Test row-level SQL expressions against expected values and plain Python reference implementations."""

import csv
import io
import json
import math
import random
import re
import unicodedata
from datetime import time
from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
import pytest

from cofferlake.functions import clock, json_values, money, names, parsing
from cofferlake.functions.expressions import quoted
from cofferlake.functions.tokens import TokenKey
from cofferlake.privacy.tokenise import tokenise
from tests.bank import expected_token
from tests.results import Rows


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates a SQL expression over columns ``x`` and ``y`` for each input row."""

    def run(expression, xs, ys=None):
        input_df = spark.createDataFrame(pa.table({"x": list(xs), "y": list(ys or xs)}))
        return [
            row["result"]
            for row in Rows.of(input_df.selectExpr(f"{expression} AS result"))
        ]

    return run


@pytest.fixture
def check(evaluate):
    def run(expression, cases):
        assert dict(zip(cases, evaluate(expression, cases), strict=True)) == cases

    return run


# The keys and identifiers are synthetic test data.
@pytest.mark.parametrize("secret", ["short", "k" * 64, "schlüssel" * 20])
def test_tokens_are_hmac_sha256(spark, secret):
    values = ["Ada", "ada", " Ada", "Łódź 😀", "", None]
    tokens = tokenise(
        spark.createDataFrame(pa.table({"name": values})), ["name"], TokenKey(secret)
    )
    assert [row.name for row in tokens.collect()] == [
        None if v is None else expected_token(v, secret) for v in values
    ]


@pytest.mark.parametrize("secret", [None, "", " \t"])
def test_rejects_missing_or_blank_token_key(secret):
    with pytest.raises(ValueError, match="key is required"):
        TokenKey(secret)


def test_query_plans_do_not_leak_token_key(spark, capsys):
    secret = "made-up-key-material"
    tokenise(
        spark.range(1).selectExpr("string(id) AS name"), ["name"], TokenKey(secret)
    ).explain(extended=True)
    output = (capsys.readouterr().out + repr(TokenKey(secret))).lower()
    assert "sha2" in output and secret not in output
    for mask in (0x00, 0x36, 0x5C):
        assert bytes(byte ^ mask for byte in secret.encode()).hex() not in output


def test_divide_by_rate_rounds_once_half_away_from_zero(evaluate):
    rng = random.Random(1)
    cases = [
        ("1", "20000.00000001"),
        ("1.23", "1.6"),
        ("-1.23", "1.6"),
        ("-0.0002", "4"),
        ("0", "3"),
    ]
    cases += [
        ("99999999999999.9999", "1.6"),
        ("3999999.9999", "9999999999.99999999"),
        ("-4000000.0002", "4"),
    ]
    amounts = [Decimal(a) for a, _ in cases] + [
        Decimal(rng.randrange(-(10**n), 10**n)).scaleb(-4) for n in range(1, 15)
    ] * 9
    rates = [Decimal(r) for _, r in cases]
    rates += [
        Decimal(rng.randrange(10**5, 10 ** rng.randint(6, 17))).scaleb(-8)
        for _ in amounts[len(cases) :]
    ]

    def reference_divide(amount, rate):
        units = math.floor(
            abs(Fraction(amount) / Fraction(rate)) * 10_000 + Fraction(1, 2)
        )
        return Decimal(units).scaleb(-4).copy_sign(amount)

    quotient = money.divide_by_rate(
        f"CAST(x AS {money.MONEY})", f"CAST(y AS {money.RATE})"
    )
    assert evaluate(quotient, amounts, rates) == list(
        map(reference_divide, amounts, rates)
    )


def test_strict_number_parsing_returns_null_for_invalid_input(check):
    invalid = dict.fromkeys(
        [
            "1e3",
            " 7.25",
            "7.25\n",
            "3.14159",
            "+1",
            "1.",
            ".5",
            "12,50",
            "١",
            "1" * 15,
            "",
        ]
    )
    check(
        parsing.strict_decimal("x", 4),
        {"-7.25": Decimal("-7.25"), "1.500000": Decimal("1.5"), "007": 7, **invalid},
    )
    check(
        parsing.strict_integer("x"),
        {"-3": -3, "2147483648": None, "1.0": None, "1 ": None},
    )


def test_strict_date_and_timestamp_parsing_returns_null_for_invalid_input(check):
    invalid = dict.fromkeys(
        ["2026-8-4", "2026-02-30", "2026-08-04T00", "0000-01-01", "2026/08/04"]
    )
    check(parsing.strict_date("x"), {"2024-02-29": "2024-02-29", **invalid})
    aware = {
        "2026-08-04T10:00:00Z": "2026-08-04 10:00:00",
        "2026-08-04T10:00+02:00": "2026-08-04 08:00:00",
    }
    check(
        parsing.strict_timestamp("x"),
        {**aware, "2026-08-04T10:00:00": None, "2026-08-04T25:00:00Z": None},
    )
    naive = {"2026-08-04T10:00:00": "2026-08-04 10:00:00", "2026-08-04": None}
    check(parsing.strict_timestamp("x", assume_utc=True), {**aware, **naive})


def test_csv_records_round_trip(evaluate):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a,"é ', k=rng.randrange(5))) for _ in range(4)]
        for _ in range(200)
    ]
    records.append(["D", 'a very long, "quoted" field ' * 2000])
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert evaluate(parsing.split_csv_fields("x"), lines) == records
    assert evaluate(parsing.first_csv_field("x"), lines) == [
        record[0] for record in records
    ]
    assert (
        evaluate(
            f"array_join(transform(x, f -> {parsing.quote_csv_field('f')}), ',')",
            records,
        )
        == lines
    )


def test_object_keys_requires_single_valid_json_object(check):
    invalid = dict.fromkeys(
        [
            '{"a": 1} x',
            '{"a": 1},{"b": 2}',
            '[{"a": 1}]',
            "{'a': 1}",
            '{"a":',
            "null",
            "7",
            "",
            None,
        ]
    )
    check(
        json_values.object_keys("x"),
        {'{"a": null, "b": {"c": 1}} ': ["a", "b"], "{}": [], **invalid},
    )


def test_parse_json_rate_requires_number_that_fits_without_rounding(check):
    valid = {
        "1234567890.12345678": Decimal("1234567890.12345678"),
        "1.100000000": Decimal("1.1"),
        "2e2": 200,
        "0": 0,
    }
    invalid = dict.fromkeys(
        ['"1.5"', "null", "true", "[1]", "1.000000001", "12345678901", "1e-40"]
    )
    check(json_values.parse_json_rate("parse_json(x)"), {**valid, **invalid})


@pytest.mark.parametrize("ascii_only", [True, False])
def test_json_escaping(check, ascii_only):
    texts = [
        "plain",
        'say "hi"',
        "back\\slash",
        "tab\there\n",
        "\x01\x1f\x7f",
        "Zoë Łukasz",
        "😀",
    ]
    check(
        json_values.escape_json("x", ascii_only),
        {t: json.dumps(t, ensure_ascii=ascii_only)[1:-1] for t in texts},
    )


def test_name_normalisation(check):
    cases = {
        "Łódź": "ŁODZ",
        "\t Café  \n Straße ": "CAFE STRAẞE",
        "Øre & Søn #1": "ØRE & SØN #1",
        " ": "",
        None: None,
    }
    check(names.normalise_name("x"), cases)
    check(names.normalise_name(names.normalise_name("x")), cases)
    check(
        names.normalise_for_matching("x"),
        {"\N{CYRILLIC SMALL LETTER ER}\N{CYRILLIC SMALL LETTER IE}ter": "PETER"},
    )


def test_letter_normalisation_matches_unicodedata(check):
    def reference_normalise(text):
        base_chars = (
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c)[0] != "M"
        )
        uppercased = "".join(
            "ẞ" if c == "ß" else c.upper() if len(c.upper()) == 1 else c
            for c in base_chars
        )
        return re.sub(r"[ \t\n\f\r]+", " ", uppercased).strip(" ")

    letters = "".join(
        c for c in map(chr, range(0x11000)) if unicodedata.category(c)[0] == "L"
    )
    chunks = [letters[start : start + 500] for start in range(0, len(letters), 500)]
    check(
        names.normalise_name("x"),
        {chunk: reference_normalise(chunk) for chunk in chunks},
    )


def test_datetime_functions_ignore_session_time_zone(check):
    check(
        clock.utc_date("timestamp(x)"),
        {"2026-08-01 00:00:00Z": "2026-08-01", "1969-12-31 23:59:59.5Z": "1969-12-31"},
    )
    berlin_timestamp = clock.timestamp_in_zone("date(x)", time(16), "Europe/Berlin")
    check(
        berlin_timestamp,
        {"2026-03-28": "2026-03-28 15:00:00", "2026-03-29": "2026-03-29 14:00:00"},
    )
    check(
        clock.next_weekday("date(x)"),
        {
            "2026-08-06": "2026-08-07",
            "2026-08-07": "2026-08-10",
            "2026-08-08": "2026-08-10",
        },
    )
    check(
        f"array_size({clock.date_range('date(x)', 'make_date(2026, 8, 2)')})",
        {"2026-08-01": 2, "2026-08-03": None},
    )


def test_quoted_text_round_trips_as_sql_literal(evaluate):
    text = "it's a \\ ' OR 1 = 1 --"
    assert evaluate(quoted(text), [0]) == [text]
