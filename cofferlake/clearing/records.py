"""The detail and trailer records of judged deliveries, typed strictly and gated one by one.

A card reference can stray into any field of any record of its file. Before a record is stored, each
field that shows one is tokenised whole, so a careless file neither leaks nor holds up the others.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cofferlake.clearing.deliveries import HEADER_FIELDS, LAYOUTS
from cofferlake.functions.expressions import (
    pushdown_barrier,
    to_columns,
    comma_separated,
    quoted,
    string_array,
)
from cofferlake.functions.parsing import (
    split_csv_fields,
    quote_csv_field,
    first_csv_field,
    strict_date,
    strict_decimal,
    strict_integer,
)
from cofferlake.functions.tokens import TokenKey, tokenise_value
from cofferlake.operators import gate
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.search import find_substrings
from cofferlake.operators.staging import cached, materialise_lookup_table
from cofferlake.sources.contracts import SETTLEMENT_TOTALS, SETTLEMENTS, TEXT, Contract

# A shorter reference would turn up inside amounts and codes by chance, so it counts only as a whole field.
MIN_EMBEDDED_REFERENCE_LENGTH = 4

_DETAIL_FIELDS = [name for name in LAYOUTS[1] if name in SETTLEMENTS.columns]
_DELIVERY_COLUMNS = (
    "delivery_id",
    "batch_id",
    "ingest_date",
    "outcome",
    *HEADER_FIELDS,
)
_LINE_KEY = ["delivery_id", "line_no"]

# Where in its record each field stands. A file's column line decides that for its details.
_DETAIL_POSITIONS = {
    name: f"positions[{index}]" for index, name in enumerate(_DETAIL_FIELDS)
}
_TRAILER_POSITIONS = {
    "network": "1",
    "settlement_currency": "2",
    "record_count": "3",
    "amount_total": "4",
}


def _parse_records(
    lines: DataFrame, deliveries: DataFrame, record_type: str, *layout: str
) -> DataFrame:
    """The records of one type with their ``fields``. The layout gives ``secrets``, one flag per expected field."""
    of_type = lines.filter(
        f"{first_csv_field('line_text')} = {quoted(record_type)}"
    ).selectExpr(*_LINE_KEY, "file_name AS source_file", "line_text")
    joined = lookup_join(
        of_type,
        materialise_lookup_table(deliveries.selectExpr(*_DELIVERY_COLUMNS, *layout)),
        "delivery_id",
        "inner",
    )
    split = joined.selectExpr(
        "* EXCEPT (line_text)",
        f"{pushdown_barrier(split_csv_fields('line_text'))} AS fields",
    )
    return split.selectExpr("*", "size(fields) = size(secrets) AS fits")


def _build_field_exprs(places: Mapping[str, str]) -> dict[str, str]:
    return {name: f"nullif(get(fields, {place}), '')" for name, place in places.items()}


def _cast_and_validate(
    records: DataFrame,
    contract: Contract,
    texts: Mapping[str, str],
    casts: Mapping[str, str],
) -> DataFrame:
    typed = records.selectExpr(
        "*",
        *(
            f"IF(fits, {value}, NULL) AS {name}"
            for name, value in (texts | casts).items()
        ),
    )
    return gate.apply_rules(
        typed,
        gate.rejection_rule("NOT fits", gate.WRONG_FIELD_COUNT),
        *gate.build_parse_rules({name: texts[name] for name in casts}),
        gate.rejection_rule("outcome = 'breaking_drift'", gate.BREAKING_DRIFT),
        *gate.build_not_null_rules(contract.key, gate.NULL_KEY),
        *gate.build_not_null_rules(contract.required),
    )


def parse_cleartext_details(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ``D`` records, named by each file's own column line. Pass them to ``tokenised``.

    If a file has no card reference field, any field may be that one renamed.
    """
    is_secret = (
        "name = 'card_reference' OR NOT array_contains(columns, 'card_reference')"
    )
    records = _parse_records(
        lines,
        deliveries,
        "D",
        f"transform({string_array(_DETAIL_FIELDS)}, name -> int(array_position(columns, name)) - 1) AS positions",
        f"transform(columns, name -> {is_secret}) AS secrets",
    )
    texts = _build_field_exprs(_DETAIL_POSITIONS)
    casts = {
        "transaction_date": strict_date(texts["transaction_date"]),
        "clearing_date": strict_date(texts["clearing_date"]),
        "settlement_amount": strict_decimal(texts["settlement_amount"], 4),
    }
    return _cast_and_validate(records, SETTLEMENTS, texts, casts)


def parse_cleartext_trailers(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The ``T`` records: the sender's count and total per network and currency."""
    records = _parse_records(
        lines,
        deliveries,
        "T",
        f"array_repeat(false, {len(_TRAILER_POSITIONS) + 1}) AS secrets",
    )
    texts = _build_field_exprs(_TRAILER_POSITIONS)
    casts = {
        "record_count": strict_integer(texts["record_count"], "BIGINT"),
        "amount_total": strict_decimal(texts["amount_total"], 4),
    }
    return _cast_and_validate(records, SETTLEMENT_TOTALS, texts, casts)


def find_embedded_references(lines: DataFrame, details: DataFrame) -> DataFrame:
    """Per line, the places of the fields that show a card reference of their file, as ``strays``.

    The references are those of all cleartext ``details`` with the right field count, refused or not.
    """
    place = _DETAIL_POSITIONS["card_reference"]
    references = details.filter("card_reference IS NOT NULL").selectExpr(
        "delivery_id", "card_reference AS needle", f"{place} AS own_place"
    )
    with cached(references.distinct()) as references:
        files = materialise_lookup_table(
            references.select("delivery_id", "own_place").distinct()
        )
        texts = (
            lookup_join(lines, files, "delivery_id", "inner")
            .selectExpr(
                *_LINE_KEY,
                "own_place",
                f"{pushdown_barrier(split_csv_fields('line_text'))} AS fields",
            )
            .selectExpr(
                *_LINE_KEY,
                "IF(fields[0] = 'D', own_place, 0) AS own_place",
                "posexplode(fields) AS (place, text)",
            )
            .filter("place != own_place")
            .drop("own_place")
        )
        is_short = f"length({{}}) < {MIN_EMBEDDED_REFERENCE_LENGTH}".format
        short = references.filter(is_short("needle")).selectExpr(
            "delivery_id", "needle AS text"
        )
        long = references.filter(f"NOT {is_short('needle')}").select(
            "delivery_id", "needle"
        )
        hits = [
            lookup_join(
                texts.filter(is_short("text")),
                short,
                ["delivery_id", "text"],
                "left_semi",
            ),
            find_substrings(
                texts, long, MIN_EMBEDDED_REFERENCE_LENGTH, within=["delivery_id"]
            ),
        ]
        return materialise_lookup_table(
            union_by_name(hits)
            .groupBy(*_LINE_KEY)
            .agg(*to_columns(strays="collect_set(place)"))
        )


def tokenise_records(
    records: DataFrame, contract: Contract, key: TokenKey, strays: DataFrame
) -> DataFrame:
    """Details or trailers fit to be stored, with ``raw_payload``, given the file's ``stray_references``.

    With a wrong field count nobody knows where the reference is, so every field but the first is tokenised.
    """
    places = _DETAIL_POSITIONS if contract is SETTLEMENTS else _TRAILER_POSITIONS

    def masked(value: str, place: str, otherwise: str | None = None) -> str:
        is_secret = (
            f"NOT fits OR get(secrets, {place}) OR array_contains(strays, {place})"
        )
        return f"IF({value} != '' AND {place} > 0 AND ({is_secret}), {tokenise_value(value)}, {otherwise or value})"

    texts = [name for name in places if contract.columns[name] == TEXT]
    place_of = comma_separated(
        f"{quoted(name)}, {place}" for name, place in places.items()
    )
    offending_value = masked("refusal.offending_value", "offending_place")
    marked = lookup_join(records, strays, _LINE_KEY).selectExpr(
        "*", f"map({place_of})[refusal.column_name] AS offending_place"
    )
    return key.attach(marked).selectExpr(
        *_DELIVERY_COLUMNS,
        "line_no",
        "source_file",
        *(
            f"{masked(name, place)} AS {name}" if name in texts else name
            for name, place in places.items()
        ),
        f"IF(refusal IS NULL, NULL, struct(refusal.reason, refusal.column_name, {offending_value} AS offending_value))"
        " AS refusal",
        f"array_join(transform(fields, (f, i) -> {masked('f', 'i', quote_csv_field('f'))}), ',') AS raw_payload",
    )


def deduplicate_valid_records(records: DataFrame, contract: Contract) -> DataFrame:
    """Per delivery and key, the valid record with the lowest line number."""
    return gate.get_first_valid_records(
        records, ["delivery_id", *contract.key], ["line_no"]
    )


def flag_duplicate_records(records: DataFrame, contract: Contract) -> DataFrame:
    """All records, with a refusal on every one that ``landed`` leaves out."""
    return gate.reject_duplicates(
        records, ["delivery_id", *contract.key], ["line_no"], contract.key[0]
    )


def extract_card_references(cleartext: DataFrame) -> DataFrame:
    """The distinct card references of each delivery's landing details, as sightings for the vault."""
    valid = deduplicate_valid_records(cleartext, SETTLEMENTS)
    labels = (
        f"{quoted(SETTLEMENTS.entity)} AS entity",
        "'card_reference' AS column_name",
    )
    return valid.selectExpr(
        "delivery_id", "batch_id", "ingest_date", *labels, "card_reference AS value"
    ).distinct()
