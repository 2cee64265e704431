"""File-level checks for deliveries: structure, layout, duplicate detection and ingestion outcome."""

from datetime import date

from pyspark.sql import DataFrame

from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import (
    any_null,
    date_literal,
    to_columns,
    first_matching_label,
    comma_separated,
    quoted,
    string_array,
)
from cofferlake.functions.parsing import (
    split_csv_fields,
    first_csv_field,
    strict_date,
    strict_integer,
    strict_timestamp,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.staging import broadcast_if_small, materialise, measure

# The detail fields of each contract version, in file order. Version 2 dropped the merchant's name.
_LAYOUT_V1 = (
    "record_type",
    "transaction_reference",
    "transaction_date",
    "clearing_date",
    "network",
    "card_reference",
    "masked_pan",
    "merchant_category_code",
    "merchant_name",
    "presentment",
    "settlement_currency",
    "settlement_amount",
)
LAYOUTS = {
    1: _LAYOUT_V1,
    2: tuple(field for field in _LAYOUT_V1 if field != "merchant_name"),
}
LAYOUT_EFFECTIVE_DATES = {2: date(2026, 9, 3)}

# The sender's key for a file version. Sequences within a date are additive; revisions supersede earlier ones.
FILE_VERSION_FIELDS = ("settlement_date", "file_sequence", "revision")

_HEADER_EXPRS = {
    "processor_id": "nullif(get(header, 1), '')",
    "settlement_date": strict_date("get(header, 2)"),
    "file_sequence": strict_integer("get(header, 3)"),
    "revision": strict_integer("get(header, 4)"),
    "file_created_at": strict_timestamp("get(header, 5)"),
}
HEADER_FIELDS = tuple(_HEADER_EXPRS)

_STRUCTURAL_ERROR_CONDITIONS = {
    "encoding": "is_garbled",
    "no_header": "NOT get(header, 0) <=> 'H'",
    "no_column_line": "records < 3 OR NOT get(columns, 0) <=> 'record_type'",
    "no_end": "size(ending) != 2 OR get(ending, 0) != 'Z'",
    "unknown_record": "details + trailers != records - 3",
    "count": "get(ending, 1) != string(details)",
    "bad_header": any_null(_HEADER_EXPRS),
}


def _aggregate_lines(lines_df: DataFrame) -> DataFrame:
    """Summarise each delivery's lines using functions that support partial aggregation.

    Identical content has the same ``fingerprint`` regardless of how it is split into rows or numbered.
    Lines read as bytes flag encoding errors in ``is_garbled``; in decoded lines, U+FFFD marks invalid bytes.
    """
    has_encoding_error = (
        "is_garbled"
        if "is_garbled" in lines_df.columns
        else r"contains(line_text, '\uFFFD')"
    )
    record_line_no = "IF(line_text = '', NULL, line_no)"
    row_hash = (
        r"aggregate(split(line_text, '\n'), 0L, (bits, line) -> bits ^ xxhash64(line))"
    )
    return (
        lines_df.selectExpr("*", f"{first_csv_field('line_text')} AS record_type")
        .groupBy("delivery_id")
        .agg(
            *to_columns(
                "min(received_at) AS arrived_at",
                "min(file_name) AS file_name",
                f"bool_or({has_encoding_error}) AS is_garbled",
                f"count({record_line_no}) AS records",
                "count_if(record_type = 'D') AS details",
                "count_if(record_type = 'T') AS trailers",
                f"min_by(line_text, {record_line_no}) AS first_record",
                f"max_by(line_text, {record_line_no}) AS last_record",
                f"concat(sum(octet_length(line_text) + 1), ':', bit_xor({row_hash})) AS fingerprint",
            )
        )
    )


def summarise_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return each delivery's arrival time, first structural error (``fault``), header fields and ``columns``."""
    column_lines_df = (
        lines_df.filter("line_text != ''")
        .selectExpr(
            "delivery_id",
            "line_text",
            "row_number() OVER (PARTITION BY delivery_id ORDER BY line_no) AS rank",
        )
        .filter("rank = 2")
        .selectExpr("delivery_id", f"{split_csv_fields('line_text')} AS columns")
    )
    return (
        _aggregate_lines(lines_df)
        .join(column_lines_df.hint("shuffle_hash"), "delivery_id", "left")
        .selectExpr(
            "*",
            f"{split_csv_fields('first_record')} AS header",
            f"{split_csv_fields('last_record')} AS ending",
        )
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in _HEADER_EXPRS.items()))
        .selectExpr(
            "*", f"{first_matching_label(_STRUCTURAL_ERROR_CONDITIONS)} AS fault"
        )
        .selectExpr(
            "delivery_id",
            "file_name",
            "arrived_at",
            f"{utc_date('arrived_at')} AS ingest_date",
            "fingerprint",
            "fault",
            *(
                f"IF(fault IS NULL, {name}, NULL) AS {name}"
                for name in (*_HEADER_EXPRS, "columns")
            ),
        )
    )


def validate_layouts(deliveries_df: DataFrame, version: int | None = None) -> DataFrame:
    """Validate each layout against a contract version, defaulting to the one in effect on arrival."""
    if version is not None and version not in LAYOUTS:
        raise ValueError(f"there is no clearing contract version {version}")
    version_exprs = (
        f"IF(ingest_date >= {date_literal(day)}, {number}, 1)"
        for number, day in LAYOUT_EFFECTIVE_DATES.items()
    )
    layout_branches = " ".join(
        f"WHEN {number} THEN {string_array(fields)}"
        for number, fields in LAYOUTS.items()
    )
    return (
        deliveries_df.selectExpr(
            "*",
            f"{version or f'greatest(1, {comma_separated(version_exprs)})'} AS contract_version",
        )
        .selectExpr("*", f"CASE contract_version {layout_branches} END AS agreed")
        .selectExpr(
            "*",
            "filter(columns, name -> array_contains(agreed, name)) != agreed AS is_breaking",
            "filter(columns, name -> NOT array_contains(agreed, name)) AS added",
        )
    )


def detect_layout_drift(deliveries_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per added or removed field of a delivery, plus one if contract fields are repeated or reordered."""
    is_reordered = "filter(columns, name -> array_contains(agreed, name)) != array_intersect(agreed, columns)"
    columns_by_drift_kind = {
        "additive": "array_distinct(added)",
        "column_removed": "array_except(agreed, columns)",
        "reordered": f"IF({is_reordered}, array('*'), array())",
    }
    drift_exprs = (
        f"transform({names}, name -> struct(name AS column_name, {quoted(kind)} AS kind))"
        for kind, names in columns_by_drift_kind.items()
    )
    return deliveries_df.selectExpr(
        "delivery_id",
        "contract_version",
        f"inline(concat({comma_separated(drift_exprs)}))",
        *extra_columns,
    ).selectExpr("*", "kind != 'additive' AS is_breaking")


def compute_checksums(lines_df: DataFrame) -> DataFrame:
    """Compute the SHA-256 of each delivery's lines, with a line feed appended to each line.

    SHA-256 is sequential, so each delivery is streamed through a single task in constant memory,
    limited by hashing speed. Only jobs that must store the checksum compute it for every file.
    """

    def hash_partition(batches):
        import hashlib

        import numpy as np
        import pyarrow as pa

        def build_checksum_batch(delivery_ids, hashers):
            checksums = [hasher.hexdigest() for hasher in hashers]
            return pa.record_batch(
                {
                    "delivery_id": pa.array(delivery_ids, pa.int64()),
                    "checksum": pa.array(checksums, pa.string()),
                }
            )

        delivery_ids, hashers = [], []
        for batch in batches:
            id_column = batch.column(0).to_numpy()
            content_column = batch.column(1).cast(pa.large_binary())
            offsets = np.frombuffer(content_column.buffers()[1], np.int64)[
                content_column.offset :
            ]
            unique_ids, starts = np.unique(id_column, return_index=True)
            for delivery_id, start, end in zip(
                unique_ids.tolist(), starts, [*starts[1:], len(id_column)], strict=False
            ):
                if delivery_ids[-1:] != [delivery_id]:
                    delivery_ids.append(delivery_id)
                    hashers.append(hashlib.sha256())
                hashers[-1].update(
                    memoryview(content_column.buffers()[2])[
                        offsets[start] : offsets[end]
                    ]
                )
            yield build_checksum_batch(delivery_ids[:-1], hashers[:-1])
            delivery_ids, hashers = delivery_ids[-1:], hashers[-1:]
        yield build_checksum_batch(delivery_ids, hashers)

    return (
        lines_df.selectExpr(
            "delivery_id", "line_no", r"binary(line_text || '\n') AS content"
        )
        .repartition("delivery_id")
        .sortWithinPartitions("delivery_id", "line_no")
        .drop("line_no")
        .mapInArrow(hash_partition, "delivery_id BIGINT, checksum STRING")
    )


def assign_outcomes(
    deliveries_df: DataFrame, history_df: DataFrame | None = None
) -> DataFrame:
    """Assign each delivery's ``outcome`` in arrival order, accounting for earlier attempts in ``history_df``.

    Duplicates are detected by content, never by file name. A delivery is not a duplicate of itself,
    so a parked delivery can be retried. The window functions process one row per file, not per line.
    """
    if history_df is None:
        enriched_df = deliveries_df.selectExpr(
            "*", "delivery_id AS first_holder", "false AS is_declared"
        )
    else:
        originals_df = history_df.filter("outcome != 'duplicate'").selectExpr(
            "checksum", "delivery_id AS first_holder"
        )
        landed_versions_df = history_df.filter("outcome = 'landed'").selectExpr(
            *FILE_VERSION_FIELDS, "true AS is_declared"
        )
        enriched_df = deliveries_df.join(
            originals_df.distinct(), "checksum", "left"
        ).join(landed_versions_df, list(FILE_VERSION_FIELDS), "left")
    preceding_frame = "ORDER BY arrived_at, delivery_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    is_duplicate = f"(first_holder != delivery_id) IS TRUE OR count(*) OVER (PARTITION BY checksum {preceding_frame}) > 0"
    is_eligible = "NOT is_copy AND fault IS NULL AND NOT is_breaking"
    outcome_conditions = {
        "duplicate": "is_copy",
        "malformed": "fault IS NOT NULL",
        "conflict": f"is_declared OR bool_or({is_eligible}) OVER (PARTITION BY {comma_separated(FILE_VERSION_FIELDS)} {preceding_frame})",
        "breaking_drift": "is_breaking",
        "landed": "true",
    }
    return enriched_df.selectExpr("*", f"{is_duplicate} AS is_copy").selectExpr(
        *deliveries_df.columns, f"{first_matching_label(outcome_conditions)} AS outcome"
    )


def with_batch_id(deliveries_df: DataFrame) -> DataFrame:
    """Add a unique ``batch_id`` for each delivery ``attempt``. The IDs sort by arrival date."""
    date_key = "replace(string(ingest_date), '-', '')"
    return deliveries_df.selectExpr(
        "*",
        f"concat_ws('-', 'clearing', {date_key}, string(delivery_id), string(attempt)) AS batch_id",
    )


def classify_deliveries(lines_df: DataFrame) -> DataFrame:
    """Return each delivery with the outcome it would have if ingested into an empty lake.

    Duplicates are detected by checksum, as they are during landing. Checksums are computed only for
    deliveries that share a fingerprint, since no others can be duplicates.
    """
    deliveries_df = with_batch_id(
        validate_layouts(summarise_deliveries(lines_df)).selectExpr("*", "1 AS attempt")
    )
    deliveries_df, metrics = measure(deliveries_df, deliveries="count(*)")
    candidates_df = deliveries_df.selectExpr(
        "delivery_id", "count(*) OVER (PARTITION BY fingerprint) AS files"
    ).filter("files > 1")
    candidate_lines_df = lookup_join(
        lines_df,
        broadcast_if_small(candidates_df, metrics["deliveries"]),
        "delivery_id",
        "left_semi",
    )
    checksummed_df = deliveries_df.join(
        compute_checksums(candidate_lines_df), "delivery_id", "left"
    ).selectExpr("* EXCEPT (checksum)", "coalesce(checksum, fingerprint) AS checksum")
    return materialise(assign_outcomes(checksummed_df))
