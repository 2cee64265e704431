"""Ingest the relational extracts: the core banking tables and the code lists.

All pending batches of all entities are processed by one set of Spark jobs, not one by one.
"""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.concurrency import run_concurrently
from cofferlake.errors import PrivacyError, QualityError
from cofferlake.functions.expressions import (
    any_null,
    date_literal,
    to_columns,
    first_matching_label,
    comma_separated,
    is_in,
    quoted,
)
from cofferlake.functions.tokens import TokenKey
from cofferlake.ingest.schema_drift import agreed_columns, catalogues, schema_drift
from cofferlake.operators import staging
from cofferlake.operators.gate import (
    BREAKING_DRIFT,
    DUPLICATE_KEY,
    NULL_KEY,
    NULL_VALUE,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import first_row_per_key, repeat_rows, union_by_name
from cofferlake.operators.rules import require_no_violations
from cofferlake.operators.staging import broadcast_if_small, materialise, measure
from cofferlake.privacy.tokenise import extract_identifier_values, tokenise
from cofferlake.privacy.vault import Vault
from cofferlake.sources.contracts import (
    CONTRACTS,
    CORE_CONTRACTS,
    REF_CODES,
    TRANSACTIONS,
    Contract,
)
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import (
    BATCH_KEY,
    DRIFT_LOG,
    ROW_COUNT_COLUMNS,
    Lake,
    batch_due_expr,
    entity_name_expr,
)
from cofferlake.sources.manifest import Manifest
from cofferlake.sources.storage import WriteSizeHint

CORE_SOURCE = TRANSACTIONS.source

logger = logging.getLogger(__name__)


def extract_row_metadata(
    logs: Mapping[str, DataFrame],
    *extra_columns: str,
    contracts: Mapping[str, Contract] = CONTRACTS,
) -> DataFrame:
    """Return each log row's validation metadata: batch, key, ``updated_at`` and first null required column."""

    def select_metadata(contract: Contract, log_df: DataFrame) -> DataFrame:
        null_checks = {
            column: f"{column} IS NULL"
            for column in (*contract.key, *contract.required)
        }
        return log_df.selectExpr(
            f"{entity_name_expr(contract)} AS entity",
            "batch_id",
            "ingest_date",
            f"{contract.key[-1]} AS record_key",
            "updated_at",
            f"{quoted(contract.key[-1])} AS key_column",
            f"{first_matching_label(null_checks)} AS null_column",
            *extra_columns,
        )

    return union_by_name(
        select_metadata(contracts[entity], log_df) for entity, log_df in logs.items()
    )


def find_duplicate_keys(metadata_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the keys duplicated within a batch and their count. ``landed_at`` is the latest valid timestamp."""
    duplicate_keys_df, metrics = measure(
        metadata_df.groupBy(*BATCH_KEY, "record_key")
        .agg(
            *to_columns(
                landed_at="max(IF(null_column IS NULL, updated_at, NULL))",
                reads="count(*)",
            )
        )
        .filter("reads > 1"),
        keys="count(*)",
    )
    return broadcast_if_small(duplicate_keys_df, metrics["keys"]), metrics["keys"]


def get_latest_valid_rows(
    log_df: DataFrame, contract: Contract, duplicate_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the latest row with all required values per batch and key. Values are only checked for nulls.

    Given a small ``find_duplicate_keys`` result, only rows with duplicate keys are shuffled.
    This requires an ``entity`` column in ``log_df``.
    """
    valid_df = log_df.filter(f"NOT {any_null((*contract.key, *contract.required))}")
    dedup_columns = ["batch_id", *contract.key]
    if duplicate_keys_df is None:
        return first_row_per_key(valid_df, dedup_columns, "updated_at DESC")
    keys_df = duplicate_keys_df.selectExpr(
        "entity AS _entity", "batch_id AS _batch", "record_key AS _key"
    )
    join_condition = expr(
        f"entity = _entity AND batch_id = _batch AND {contract.key[-1]} = _key"
    )
    unique_df, duplicates_df = (
        valid_df.join(keys_df, join_condition, how)
        for how in ("left_anti", "left_semi")
    )
    return union_by_name(
        [unique_df, first_row_per_key(duplicates_df, dedup_columns, "updated_at DESC")]
    )


def get_rejected_rows(
    metadata_df: DataFrame, duplicate_keys_df: DataFrame | None = None
) -> DataFrame:
    """Return the rows that ``get_latest_valid_rows`` drops, with a reason; ``copies`` counts identical rows.

    One aggregation finds the few duplicate keys; only their rows and incomplete rows are processed further.
    """
    key_columns = [*BATCH_KEY, "record_key"]
    duplicate_keys_df = duplicate_keys_df or find_duplicate_keys(metadata_df)[0]
    is_duplicate = "updated_at <= landed_at"
    reason = first_matching_label(
        {
            NULL_KEY: "record_key IS NULL",
            DUPLICATE_KEY: is_duplicate,
            NULL_VALUE: "true",
        }
    )
    return (
        lookup_join(metadata_df, duplicate_keys_df, key_columns)
        .filter("reads IS NOT NULL OR null_column IS NOT NULL")
        .groupBy(*key_columns, "updated_at", "key_column", "null_column", "landed_at")
        .count()
        .selectExpr(
            *key_columns,
            "updated_at",
            f"IF({is_duplicate}, key_column, null_column) AS column_name",
            f"{reason} AS reason",
            "count - IF(updated_at = landed_at, 1, 0) AS copies",
        )
        .filter("copies > 0")
    )


def compute_batch_statuses(
    metadata_df: DataFrame, *batch_event_dfs: DataFrame
) -> DataFrame:
    """Return the status of each batch with rows or events. An event may supply an ingest date or a failure."""
    read_rows_df = metadata_df.selectExpr(
        *BATCH_KEY,
        "ingest_date",
        "updated_at",
        "1 AS is_read",
        "string(NULL) AS failure",
    )
    return (
        union_by_name([read_rows_df, *batch_event_dfs])
        .groupBy(*BATCH_KEY)
        .agg(
            *to_columns(
                ingest_date="coalesce(min(IF(is_read = 1, ingest_date, NULL)), min(ingest_date))",
                status="IF(count(failure) = 0, 'registered', 'failed')",
                failure_reason=f"IF(count(failure) = 0, NULL, {quoted(BREAKING_DRIFT)})",
                rows_read="IF(count(failure) = 0, count(is_read), 0)",
                watermark_to="IF(count(failure) = 0, max(updated_at), NULL)",
            )
        )
    )


def build_core_batches(
    metadata_df: DataFrame, payloads_df: DataFrame, drift_df: DataFrame
) -> DataFrame:
    """The core batches: a catalogue announces even an empty one, and breaking drift fails one."""
    is_core = is_in("entity", CORE_CONTRACTS)
    catalogued_df = (
        catalogues(payloads_df).filter(is_core).selectExpr(*BATCH_KEY, "ingest_date")
    )
    breaking_drift_df = drift_df.filter(f"is_breaking AND {is_core}").selectExpr(
        *BATCH_KEY, "kind AS failure"
    )
    return compute_batch_statuses(metadata_df, catalogued_df, breaking_drift_df)


def with_row_counts(batches_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Split each batch's ``rows_read`` into landed and quarantined counts."""
    counts_df = rejected_df.groupBy(*BATCH_KEY).agg(*to_columns(copies="sum(copies)"))
    quarantined_expr = "IF(status = 'registered', coalesce(copies, 0), 0)"
    return batches_df.join(counts_df, list(BATCH_KEY), "left").selectExpr(
        "* EXCEPT (copies)",
        f"rows_read - {quarantined_expr} AS rows_landed",
        f"{quarantined_expr} AS rows_quarantined",
    )


def summarise_registry(registry_df: DataFrame) -> DataFrame:
    """Aggregate registered batches by entity and by ingest date, and all batches by status."""
    groupings = "stack(3, 'entity', entity, 'ingest_date', string(ingest_date), 'status', status)"
    return (
        registry_df.selectExpr("*", f"{groupings} AS (grouped_by, group_value)")
        .filter("grouped_by = 'status' OR status = 'registered'")
        .groupBy("grouped_by", "group_value")
        .agg(
            *to_columns(
                "count(*) AS batches",
                *(f"sum({column}) AS {column}" for column in ROW_COUNT_COLUMNS),
            )
        )
    )


def assert_row_counts_reconcile(
    rows_read: int, rows_landed: int, rows_quarantined: int
) -> None:
    """Raise ``QualityError`` unless the landed and quarantined counts add up to the rows read."""
    if rows_read != rows_landed + rows_quarantined:
        raise QualityError(
            f"{rows_read} rows were read, but {rows_landed} landed and {rows_quarantined} were quarantined"
        )


def stage_batches(
    get_source_path: Callable[[str], str],
    logs: Mapping[str, DataFrame],
    batches_df: DataFrame,
    lake: Lake,
    token_key: TokenKey | None = None,
    vault: Vault | None = None,
    *extra_writes: Callable[[], None],
    contracts: Mapping[str, Contract] = CONTRACTS,
) -> DataFrame | None:
    """Write pending batches to bronze, quarantine and the vault, and return their registry rows, if any."""
    first_contract = contracts[next(iter(logs))]
    source = first_contract.source
    batch_count_exprs = (
        ["count(*)"]
        if first_contract.entity_column
        else [f"count_if(entity = {quoted(entity)})" for entity in logs]
    )
    batches_df, metrics = measure(
        lake.pending(source, batches_df),
        batches="count(*)",
        folders=f"greatest(0, {comma_separated(batch_count_exprs)})",
        read="sum(rows_read)",
        first_day="min(ingest_date)",
    )
    if not metrics["batches"]:
        return None
    logger.info(
        "%s resumes on %s with %d batches",
        source,
        metrics["first_day"],
        metrics["batches"],
    )
    size_hint = WriteSizeHint(rows=metrics["read"], folders=metrics["folders"])
    valid_batches_df = batches_df.filter("status = 'registered'").selectExpr(
        *BATCH_KEY, "ingest_date"
    )
    valid_batches_df = broadcast_if_small(valid_batches_df, metrics["batches"])

    def read_pending_rows(entity: str) -> DataFrame:
        """Read an entity's pending rows. No row predates its batch, so the scan can start at the resume date."""
        recent_df = logs[entity].filter(
            f"ingest_date >= {date_literal(metrics['first_day'])}"
        )
        entity_df = recent_df.selectExpr(
            "* EXCEPT (ingest_date)", f"{entity_name_expr(contracts[entity])} AS entity"
        )
        return entity_df.join(valid_batches_df, list(BATCH_KEY))

    pending_dfs = {entity: read_pending_rows(entity) for entity in logs}
    metadata_df = extract_row_metadata(pending_dfs, contracts=contracts)
    duplicate_keys_df, duplicate_key_count = find_duplicate_keys(metadata_df)
    broadcast_keys_df = (
        duplicate_keys_df if duplicate_key_count <= staging.MAX_BROADCAST_ROWS else None
    )
    valid_dfs = {
        entity: get_latest_valid_rows(df, contracts[entity], broadcast_keys_df)
        for entity, df in pending_dfs.items()
    }

    def write_bronze(entity: str) -> int:
        tokenised_df = tokenise(
            valid_dfs[entity], contracts[entity].identifiers, token_key
        )
        return lake.write_bronze(
            contracts[entity], tokenised_df, quoted(get_source_path(entity)), size_hint
        )

    def write_quarantine() -> tuple[DataFrame, int]:
        rejected_df = materialise(get_rejected_rows(metadata_df, duplicate_keys_df))
        return rejected_df, lake.write_quarantine(
            source,
            repeat_rows(rejected_df, "copies").join(valid_batches_df, list(BATCH_KEY)),
        )

    def write_vault() -> None:
        if pii_dfs := {
            entity: df
            for entity, df in valid_dfs.items()
            if contracts[entity].identifiers
        }:
            vault.add(
                extract_identifier_values(
                    pii_dfs, "batch_id", "ingest_date", contracts=contracts
                ),
                token_key,
            )

    write_tasks: list[Callable] = [
        write_quarantine,
        write_vault,
        *(partial(write_bronze, entity) for entity in logs),
    ]
    (rejected_df, rows_quarantined), _, *write_results = run_concurrently(
        lake.spark, *write_tasks, *extra_writes
    )
    assert_row_counts_reconcile(
        metrics["read"], sum(write_results[: len(logs)]), rows_quarantined
    )
    return with_row_counts(batches_df, rejected_df)


def _require_classified_columns(extracts: Extracts) -> None:
    """Stop if a log delivers an agreed column that has no privacy class here; it would silently not land."""
    declared_columns = [
        f"{entity}.{column}"
        for entity, contract in CORE_CONTRACTS.items()
        for column in contract.log_columns
    ]
    is_declared = is_in("concat(entity, '.', column_name)", declared_columns)
    undeclared_df = agreed_columns(extracts.payloads).filter(
        f"{is_in('entity', CORE_CONTRACTS)} AND NOT {is_declared}"
    )
    for (entity,) in undeclared_df.select("entity").distinct().collect():
        source_columns = (
            extracts.spark.read.option("mergeSchema", True)
            .parquet(extracts.path(entity))
            .columns
        )
        unclassified_df = undeclared_df.filter(
            f"entity = {quoted(entity)} AND {is_in('column_name', source_columns)}"
        )
        require_no_violations(
            unclassified_df, "an agreed column has no privacy class", PrivacyError
        )


def stage_core(
    extracts: Extracts,
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame | None:
    """Write the unregistered core batches in a date range without making them visible yet.

    Rows are validated in cleartext and tokenised afterwards. Returns the rows to register.
    """
    manifest = Manifest(extracts, lake, CORE_SOURCE, "batch_id")
    payloads_df = extracts.payloads
    logs, drift_df, _ = run_concurrently(
        lake.spark,
        lambda: manifest.open_tables(
            list(CORE_CONTRACTS), lake.registered(CORE_SOURCE).select(*BATCH_KEY)
        ),
        lambda: materialise(schema_drift(payloads_df)),
        lambda: _require_classified_columns(extracts),
    )
    batches_df = build_core_batches(
        extract_row_metadata(logs), payloads_df, drift_df
    ).filter(batch_due_expr(last_day))
    if first_day:
        batches_df = batches_df.filter(
            f"ingest_date IS NULL OR ingest_date >= {date_literal(first_day)}"
        )
    staged_df = stage_batches(
        extracts.path,
        logs,
        batches_df,
        lake,
        token_key,
        vault,
        lambda: manifest.record(logs),
    )
    if staged_df is not None:
        lake.record(
            DRIFT_LOG,
            CORE_SOURCE,
            drift_df.join(staged_df, list(BATCH_KEY), "left_semi"),
        )
    return staged_df


def land_core(
    extracts: Extracts,
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Stage and then register the core batches in a date range."""
    staged_df = stage_core(extracts, lake, vault, token_key, first_day, last_day)
    if staged_df is not None:
        lake.register(CORE_SOURCE, staged_df)


def land_code_lists(
    extracts: Extracts, lake: Lake, last_day: date | None = None
) -> None:
    """Ingest each code list as a separate entity."""
    logs = {REF_CODES.entity: extracts.table(REF_CODES.entity)}
    staged_df = stage_batches(
        extracts.path,
        logs,
        compute_batch_statuses(extract_row_metadata(logs)).filter(
            batch_due_expr(last_day)
        ),
        lake,
    )
    if staged_df is not None:
        lake.register(REF_CODES.source, staged_df)
