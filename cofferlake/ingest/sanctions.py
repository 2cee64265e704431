"""Ingest sanctions list snapshots. Each version is a full snapshot, identified by its checksum."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import (
    to_columns,
    first_matching_label,
    quoted,
    string_array,
)
from cofferlake.functions.json_values import is_json_string, object_keys, parse_json
from cofferlake.functions.parsing import strict_timestamp
from cofferlake.ingest.feeds import land_records, log_drift
from cofferlake.ingest.responses import to_drift_findings, explode_drift_findings
from cofferlake.operators import gate
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import repartition_across_cores, union_by_name
from cofferlake.operators.staging import materialise_lookup_table, materialise, measure
from cofferlake.sources.contracts import SANCTIONS_ENTITIES, TEXT, TEXT_ARRAY
from cofferlake.sources.lake import SNAPSHOT_SIGHTINGS, Lake, batch_due_expr
from cofferlake.sources.storage import to_ddl

# Expected top-level keys of each entity's JSON line.
ENTITY_KEYS = (
    "id",
    "schema",
    "caption",
    "datasets",
    "referents",
    "first_seen",
    "last_change",
    "properties",
)

# Output columns and their source JSON keys: required strings, timestamps and arrays, then optional arrays.
_STRING_FIELDS = {"entity_id": "id", "entity_schema": "schema", "caption": "caption"}
_TIMESTAMP_FIELDS = ("first_seen", "last_change")
_ARRAY_FIELDS = ("datasets", "referents")
_PROPERTY_FIELDS = {
    "names": "name",
    "aliases": "alias",
    "birth_dates": "birthDate",
    "topics": "topics",
    "nationalities": "nationality",
    "countries": "country",
}
_LINE_SCHEMA = to_ddl(
    {
        **dict.fromkeys([*_STRING_FIELDS.values(), *_TIMESTAMP_FIELDS], TEXT),
        **dict.fromkeys(_ARRAY_FIELDS, TEXT_ARRAY),
        "properties": f"STRUCT<{to_ddl(dict.fromkeys(_PROPERTY_FIELDS.values(), TEXT_ARRAY))}>",
    }
)

# Batch ID for a snapshot delivered as a file.
FILE_BATCH_ID_EXPR = f"concat_ws('-', 'sanctions', replace(string({utc_date('received_at')}), '-', ''), string(delivery_id))"

_SNAPSHOT_COLUMNS = ("payload_id", "kind", "batch_id", "source_file")
_IS_NOT_BLANK = r"raw_payload RLIKE r'\S'"


class Snapshots(NamedTuple):
    """Sanctions snapshots delivered as payloads or files. Each snapshot is a separate batch.

    ``headers`` has one row per snapshot, with ``received_at``, ``index_body``, ``checksum`` and
    ``is_readable``. ``lines`` has the ``line_no`` and ``raw_payload`` of each non-blank line.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def of_payloads(cls, payloads: DataFrame) -> "Snapshots":
        """Build snapshots from payload bodies, repartitioning the lines so no task parses a whole snapshot."""
        snapshots = payloads.filter("kind = 'sanctions'").selectExpr(
            "* EXCEPT (batch_id)",
            "concat(batch_id, '-', payload_id) AS batch_id",
            "request_key AS source_file",
        )
        integrity_exprs = (
            "sha2(body, 256) AS checksum",
            "body IS NOT NULL AS is_readable",
        )
        exploded = snapshots.selectExpr(
            *_SNAPSHOT_COLUMNS,
            r"posexplode(split(body, '\n')) AS (position, raw_payload)",
        )
        lines = exploded.filter(_IS_NOT_BLANK).selectExpr(
            "* EXCEPT (position)", "position + 1 AS line_no"
        )
        headers = snapshots.selectExpr(
            *_SNAPSHOT_COLUMNS, "received_at", "index_body", *integrity_exprs
        )
        return cls(headers, repartition_across_cores(lines, "payload_id", "line_no"))

    @classmethod
    def of_files(cls, files: DataFrame, lines: DataFrame) -> "Snapshots":
        """Build snapshots from files read in splits by ``text_files``. ``files`` must also have ``index_body``."""
        snapshot_exprs = (
            "delivery_id AS payload_id",
            "'sanctions' AS kind",
            f"{FILE_BATCH_ID_EXPR} AS batch_id",
            "file_name AS source_file",
        )
        corruption_flags = lines.groupBy("delivery_id").agg(
            *to_columns(is_garbled="bool_or(is_garbled)")
        )
        headers = files.join(corruption_flags, "delivery_id", "left").selectExpr(
            *snapshot_exprs,
            "received_at",
            "index_body",
            "checksum",
            "is_garbled IS NOT TRUE AS is_readable",
        )
        return cls(
            headers,
            lines.selectExpr(
                *snapshot_exprs, "line_no", "line_text AS raw_payload"
            ).filter(_IS_NOT_BLANK),
        )


def _detect_key_drift(lines: DataFrame) -> DataFrame:
    expected_keys = string_array(ENTITY_KEYS)
    id_columns = ("payload_id", "kind", "batch_id")
    removed = to_drift_findings(
        f"array_except({expected_keys}, keys)", "removed_column"
    )
    added = to_drift_findings(f"array_except(keys, {expected_keys})", "additive")
    keys = lines.selectExpr(*id_columns, f"{object_keys('raw_payload')} AS keys")
    return explode_drift_findings(
        keys.selectExpr(*id_columns, f"concat({removed}, {added}) AS findings")
    ).distinct()


def detect_schema_drift(payloads: DataFrame) -> DataFrame:
    """Return one row per snapshot and top-level key that is missing or unexpected in any of its entities."""
    return _detect_key_drift(Snapshots.of_payloads(payloads).lines)


def _summarise_snapshots(snapshots: Snapshots) -> DataFrame:
    """Return one metadata row per snapshot. ``outcome`` is null unless it is malformed or has breaking drift."""
    published_at = strict_timestamp("index.last_export", assume_utc=True)
    failure_conditions = {
        "malformed": f"NOT is_readable OR index.version IS NULL OR index.resources IS NULL OR {published_at} IS NULL",
        "breaking_drift": "is_breaking",
    }
    index_expr = parse_json(
        "index_body", "version STRING, last_export STRING, resources STRING"
    )
    breaking_drift = (
        _detect_key_drift(snapshots.lines)
        .filter("is_breaking")
        .select("payload_id", "is_breaking")
        .distinct()
    )
    return (
        snapshots.headers.join(breaking_drift, "payload_id", "left")
        .selectExpr(
            "*", f"IF({object_keys('index_body')} IS NULL, NULL, {index_expr}) AS index"
        )
        .selectExpr(
            "payload_id",
            "kind",
            "batch_id",
            "received_at",
            f"{utc_date('received_at')} AS ingest_date",
            "checksum",
            "index.version AS publisher_version",
            f"{published_at} AS published_at",
            f"{first_matching_label(failure_conditions)} AS outcome",
        )
    )


def assign_snapshot_outcomes(snapshots: DataFrame) -> DataFrame:
    """Assign outcomes in arrival order, landing each checksum and publisher version at most once.

    A snapshot lands if it is the earliest for both its checksum and its version; others that share either
    are rejected. In the rare case that one is preceded only by rejected snapshots, it needs another iteration.
    """
    order_by = "ORDER BY outcome <=> 'landed' DESC, outcome IS NOT NULL, received_at, payload_id"
    is_first = " AND ".join(
        f"row_number() OVER (PARTITION BY {key} {order_by}) = 1"
        for key in ("checksum", "publisher_version")
    )
    outcome_conditions = {
        "landed": "lands",
        "duplicate": "max(lands) OVER (PARTITION BY checksum)",
        "conflict": "max(lands) OVER (PARTITION BY publisher_version)",
    }
    resolved = []
    while True:
        classified, metrics = measure(
            snapshots.selectExpr(
                "*", f"coalesce(outcome = 'landed', true) AND {is_first} AS lands"
            ).selectExpr(
                "* EXCEPT (outcome, lands)",
                f"coalesce(outcome, {first_matching_label(outcome_conditions)}) AS outcome",
            ),
            undecided="count_if(outcome IS NULL)",
        )
        resolved.append(classified.filter("outcome IS NOT NULL"))
        if not metrics["undecided"]:
            return union_by_name(resolved)
        snapshots = classified.filter("outcome IS NULL")


def parse_entities(lines: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Parse and validate the entities in the given snapshots, returning one row per non-blank line."""
    header_columns = (
        "payload_id",
        "ingest_date",
        "publisher_version",
        "published_at",
        "outcome",
    )
    parsed = (
        lookup_join(
            lines,
            materialise_lookup_table(snapshots.selectExpr(*header_columns)),
            "payload_id",
            "inner",
        )
        .selectExpr(
            "*",
            f"{parse_json('raw_payload', _LINE_SCHEMA)} AS sent",
            f"{parse_json('raw_payload', to_ddl(dict.fromkeys(_STRING_FIELDS.values(), 'VARIANT')))} AS types",
        )
        .selectExpr(
            "*",
            *(
                f"IF({is_json_string(f'types.{key}')}, sent.{key}, NULL) AS {column}"
                for column, key in _STRING_FIELDS.items()
            ),
            *(
                f"{strict_timestamp(f'sent.{key}', assume_utc=True)} AS {key}"
                for key in _TIMESTAMP_FIELDS
            ),
            *(f"sent.{key}" for key in _ARRAY_FIELDS),
            *(
                f"sent.properties.{key} AS {column}"
                for column, key in _PROPERTY_FIELDS.items()
            ),
        )
    )
    return gate.apply_rules(
        parsed,
        gate.rejection_rule(
            f"{object_keys('raw_payload')} IS NULL", gate.NOT_AN_OBJECT
        ),
        *gate.build_parse_rules(
            {
                column: f"sent.{_STRING_FIELDS.get(column, column)}"
                for column in (*_STRING_FIELDS, *_TIMESTAMP_FIELDS)
            }
        ),
        gate.rejection_rule("outcome = 'breaking_drift'", gate.BREAKING_DRIFT),
        *gate.build_not_null_rules(SANCTIONS_ENTITIES.key, gate.NULL_KEY),
        *gate.build_not_null_rules(
            [*_STRING_FIELDS, *_ARRAY_FIELDS, *_TIMESTAMP_FIELDS]
        ),
    ).drop("sent", "types")


def get_accepted_snapshots(payloads: DataFrame) -> DataFrame:
    """Return the snapshots that would land in an empty lake."""
    return assign_snapshot_outcomes(
        _summarise_snapshots(Snapshots.of_payloads(payloads))
    ).filter("outcome = 'landed'")


def get_accepted_entities(payloads: DataFrame) -> DataFrame:
    """Return the valid, deduplicated entities of each accepted snapshot without writing to the lake."""
    records = parse_entities(
        Snapshots.of_payloads(payloads).lines, get_accepted_snapshots(payloads)
    )
    return gate.get_first_valid_records(
        records, ["payload_id", "entity_id"], ["line_no"]
    ).selectExpr(*SANCTIONS_ENTITIES.log_columns)


def sightings(lake: Lake) -> DataFrame:
    """Return every previously processed snapshot with its outcome."""
    return lake.control(SNAPSHOT_SIGHTINGS, SANCTIONS_ENTITIES.source)


def land_snapshots(
    payloads: DataFrame, lake: Lake, last_day: date | None = None
) -> None:
    """Land snapshots from payloads that have not been processed yet."""
    validate_and_land_snapshots(
        Snapshots.of_payloads(
            payloads.join(sightings(lake), "payload_id", "left_anti")
        ),
        lake,
        last_day,
    )


def validate_and_land_snapshots(
    snapshots: Snapshots, lake: Lake, last_day: date | None = None
) -> None:
    """Validate new snapshots against those already in the lake, and land the ones that pass."""
    contract = SANCTIONS_ENTITIES
    existing = sightings(lake).filter("outcome = 'landed'")
    incoming = _summarise_snapshots(snapshots).filter(batch_due_expr(last_day))
    classified = assign_snapshot_outcomes(union_by_name([incoming, existing])).filter(
        "batch_id IS NOT NULL"
    )
    if classified.isEmpty():
        return
    attempts = classified.filter("outcome != 'duplicate'").selectExpr(
        "*",
        f"{quoted(contract.entity)} AS entity",
        "nullif(outcome, 'landed') AS failure_reason",
        "IF(outcome = 'landed', published_at, NULL) AS watermark_to",
    )
    batches = materialise(lake.pending(contract.source, attempts))
    records = materialise(
        parse_entities(
            snapshots.lines, batches.filter("outcome IN ('landed', 'breaking_drift')")
        )
    )
    validated = gate.reject_duplicates(
        records, ["payload_id", "entity_id"], ["line_no"], "entity_id"
    )
    drift = _detect_key_drift(
        snapshots.lines.join(classified, "payload_id", "left_semi")
    )
    land_records(
        lake,
        batches,
        {contract.entity: validated},
        lambda: log_drift(lake, contract, drift),
    )
    lake.record(SNAPSHOT_SIGHTINGS, contract.source, classified)
