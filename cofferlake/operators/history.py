"""Derive current state and SCD Type 2 history from a change log.

Each log record is a snapshot of one source row, with ``updated_at``, ``batch_id`` and ``is_deleted``.
Extracts overlap, so records may be duplicated or arrive out of order.
Steps that use lag or lead run inside ``Timelines.apply`` and share its single shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cofferlake.functions.clock import MIN_TIMESTAMP, MAX_TIMESTAMP
from cofferlake.functions.expressions import comma_separated
from cofferlake.operators.ordered import SLICE, Timelines, with_lag_lead
from cofferlake.operators.rows import first_row_per_key, union_by_name
from cofferlake.operators.sifting import sifted, sifted_out
from cofferlake.operators.staging import measure

VALIDITY = ("valid_from", "valid_to", "is_current")
_METADATA_COLUMNS = (
    "created_at",
    "updated_at",
    "is_deleted",
    "batch_id",
    "ingest_date",
    "contract_version",
    SLICE,
)


def deduplicate_log(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key and ``updated_at``, keeping the record from the earliest batch."""
    return first_row_per_key(log, [*key, "updated_at"], "batch_id")


def get_latest_records(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, including deletes."""
    return first_row_per_key(log, key, "updated_at DESC, batch_id")


def current_rows(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest record for each key, excluding keys whose latest record is a delete."""
    return get_latest_records(log, key).filter("NOT is_deleted")


def current_rows_in_place(log: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the same result as ``current_rows``, optimised for callers that read many columns.

    A key-only scan finds duplicate keys. Their rows are shuffled, while nearly all other rows avoid the shuffle.
    """
    key_hash = f"xxhash64({comma_separated(key)}) AS _key_hash"
    duplicate_keys_df, metrics = measure(
        log.groupBy(*key).count().filter("count > 1").selectExpr(key_hash),
        keys="count(*)",
    )
    hashed_df = log.selectExpr("*", key_hash)
    duplicates_df, unique_df = (
        filter_fn(hashed_df, duplicate_keys_df, "_key_hash", metrics["keys"])
        for filter_fn in (sifted, sifted_out)
    )
    return union_by_name(
        [
            unique_df.drop("_key_hash").filter("NOT is_deleted"),
            current_rows(duplicates_df.drop("_key_hash"), key),
        ]
    )


def with_validity_intervals(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add a half-open validity interval to each record, including deletes, ending at the key's next record.

    A key's first non-deleted record is backdated to ``MIN_TIMESTAMP``, because facts often
    predate the first extract.
    """
    windowed_df = with_lag_lead(
        df,
        key,
        ["updated_at"],
        after={"_next_at": "updated_at"},
        first_where={"_is_first": "NOT is_deleted"},
    )
    return windowed_df.selectExpr(
        "* EXCEPT (_next_at, _is_first)",
        f"IF(_is_first, {MIN_TIMESTAMP}, updated_at) AS valid_from",
        f"coalesce(_next_at, {MAX_TIMESTAMP}) AS valid_to",
        "_next_at IS NULL AS is_current",
    )


def drop_measure_only_changes(
    df: DataFrame, key: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Drop the measure columns and any records in which only the measures changed.

    Records with no visible change are kept: the source updated the row for a
    reason that the extracted columns don't show.
    """
    excluded_columns = {*key, *measures, *_METADATA_COLUMNS}
    state_expr = f"struct({comma_separated(['is_deleted', *(c for c in df.columns if c not in excluded_columns)])})"
    measures_expr = f"struct({comma_separated(measures)})"
    return (
        with_lag_lead(
            df,
            key,
            ["updated_at"],
            before={"_state": state_expr, "_measured": measures_expr},
        )
        .filter(
            f"is_deleted OR NOT ({state_expr} <=> _state) OR {measures_expr} <=> _measured"
        )
        .drop("_state", "_measured", *measures)
    )


def build_timelines(log: DataFrame, key: Sequence[str]) -> Timelines:
    """Build the ``Timelines`` for a log's keys, ordered by ``updated_at``."""
    return Timelines.of(log, key, "updated_at")


def _build_versions(
    log: DataFrame, key: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    deduplicated_df = deduplicate_log(log, key)
    if measures:
        deduplicated_df = drop_measure_only_changes(deduplicated_df, key, measures)
    return with_validity_intervals(deduplicated_df, key).filter("NOT is_deleted")


def versions(
    log: DataFrame,
    key: Sequence[str],
    measures: Sequence[str] = (),
    changes: Timelines | None = None,
) -> DataFrame:
    """Build SCD Type 2 history. A delete closes the key's last version, and a restore leaves a gap.

    ``measures`` are fast-changing columns, such as a balance, that don't trigger a new version and are
    omitted from the output. Pass precomputed ``Timelines`` as ``changes`` to avoid resampling the log.
    """
    return (changes or build_timelines(log, key)).apply(
        log, lambda df: _build_versions(df, key, measures)
    )


def build_element_history(
    log: DataFrame,
    key: Sequence[str],
    array_column: str,
    identity_fields: Sequence[str],
) -> DataFrame:
    """Build SCD Type 2 history for each element of an array column, regardless of its position.

    Elements are identified by ``identity_fields``. Those with equal values, nulls included, are
    distinguished by array order as a 1-based ``occurrence``. Consecutive parent versions in which an
    element is unchanged are merged into a single version of that element.
    """
    element_key = [*key, *identity_fields, "occurrence"]
    order_by = ["updated_at"]
    attributes = [
        name
        for name in log.schema[array_column].dataType.elementType.names
        if name not in identity_fields
    ]
    occurrence_window = f"OVER (PARTITION BY {comma_separated([*key, *order_by, *identity_fields])} ORDER BY _index)"
    start_state = "struct(valid_from AS at, _element)"
    end_state = "struct(valid_to AS at, _element)"

    def merge_unchanged_versions(df: DataFrame) -> DataFrame:
        elements_df = (
            _build_versions(df, key)
            .selectExpr(
                f"* EXCEPT ({array_column})",
                f"posexplode({array_column}) AS (_index, _element)",
            )
            .selectExpr("*", *(f"_element.{name}" for name in identity_fields))
            .selectExpr("*", f"row_number() {occurrence_window} AS occurrence")
        )
        run_boundaries_df = (
            with_lag_lead(
                elements_df,
                element_key,
                order_by,
                before={"_before": end_state},
                after={"_after": start_state},
            )
            .selectExpr(
                "*",
                f"NOT _before <=> {start_state} AS _starts",
                f"NOT _after <=> {end_state} AS _ends",
            )
            .drop("_before", "_after")
            .filter("_starts OR _ends")
        )
        return with_lag_lead(
            run_boundaries_df, element_key, order_by, after={"_run_end": "valid_to"}
        ).filter("_starts")

    valid_to_expr = "IF(_ends, valid_to, _run_end)"
    projected_df = log.select(
        *key, "updated_at", "batch_id", "is_deleted", array_column
    )
    return (
        build_timelines(log, key)
        .apply(projected_df, merge_unchanged_versions)
        .selectExpr(
            *element_key,
            "valid_from",
            f"{valid_to_expr} AS valid_to",
            f"{valid_to_expr} = {MAX_TIMESTAMP} AS is_current",
            *(f"_element.{name}" for name in attributes),
        )
    )
