"""Row count reconciliation from the extracts through bronze, silver and gold."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cofferlake.concurrency import for_each
from cofferlake.functions.expressions import to_columns, comma_separated, is_in, quoted
from cofferlake.gold.dimensions import DIMENSIONS
from cofferlake.ingest.change_logs import (
    CORE_SOURCE,
    get_latest_valid_rows,
    extract_row_metadata,
)
from cofferlake.operators import history
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import first_row_per_key, union_by_name
from cofferlake.operators.staging import materialise_lookup_table
from cofferlake.silver.layer import MEASURES, Silver
from cofferlake.silver.tables import CURRENT_TABLES, HISTORY_TABLES
from cofferlake.sources.contracts import CORE_CONTRACTS, ID, INSTANT, TEXT
from cofferlake.sources.lake import BATCH_KEY, Lake
from cofferlake.sources.storage import Build

_PIPELINE_STAGES = ("log_rows", "read", "landed", "observed", "live", "kept")
_DROPPED_ROW_COLUMNS = (
    "failed_rows",
    "quarantined_rows",
    "reread_rows",
    "deleted_rows",
    "superseded_rows",
)

# The gold table for each entity. Account holders appear in gold only as aggregates in the bridge table.
_GOLD_TABLES = {
    **{
        dimension.source: f"dim_{name}"
        for name, dimension in DIMENSIONS.items()
        if dimension.source in CORE_CONTRACTS
    },
    **{entity: f"fact_{entity}" for entity in CURRENT_TABLES},
    "gl_transactions": "fact_ledger_entries",
}


def _named(entity: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(f"{quoted(entity)} AS entity", "batch_id")


def _flag_stage(stage: str, df: DataFrame) -> DataFrame:
    return df.selectExpr(*BATCH_KEY, f"true AS {stage}")


def _build_expected_rows(logs: Mapping[str, DataFrame], lake: Lake) -> list[DataFrame]:
    """Flag log rows with each of the ``_PIPELINE_STAGES`` they should pass, recomputed from the extracts."""
    key = ["entity", "record_key"]
    row_metadata = extract_row_metadata(logs, "is_deleted")
    failed_batches = materialise_lookup_table(
        lake.registry(CORE_SOURCE).filter("status = 'failed'").select(*BATCH_KEY)
    )
    read_rows = lookup_join(row_metadata, failed_batches, BATCH_KEY, "left_anti")
    landed_rows = first_row_per_key(
        read_rows.filter("null_column IS NULL"), [*key, "batch_id"], "updated_at DESC"
    )
    entities_with_measures = sorted(HISTORY_TABLES.keys() & MEASURES.keys())

    def build_expected_versions(entity: str) -> DataFrame:
        entity_log = logs[entity].selectExpr("*", f"{quoted(entity)} AS entity")
        valid_rows = get_latest_valid_rows(
            lookup_join(entity_log, failed_batches, BATCH_KEY, "left_anti"),
            CORE_CONTRACTS[entity],
        )
        return _named(
            entity,
            history.versions(valid_rows, CORE_CONTRACTS[entity].key, MEASURES[entity]),
        )

    # Each key has at most one row per batch, which bounds the window partition size.
    next_updated_at = f"lag(updated_at) OVER (PARTITION BY {comma_separated(key)} ORDER BY updated_at DESC, batch_id)"
    is_retained = f"IF({is_in('entity', CURRENT_TABLES)}, later IS NULL, NOT {is_in('entity', entities_with_measures)})"
    flagged_rows = (
        landed_rows.selectExpr("*", f"{next_updated_at} AS later")
        .selectExpr("*", "NOT later <=> updated_at AS observed")
        .selectExpr("*", "observed AND NOT is_deleted AS live")
        .selectExpr(
            *BATCH_KEY,
            "true AS landed",
            "observed",
            "live",
            f"live AND {is_retained} AS kept",
        )
    )
    retained_versions = (
        _flag_stage("kept", build_expected_versions(entity))
        for entity in entities_with_measures
    )
    return [
        _flag_stage("log_rows", row_metadata),
        _flag_stage("read", read_rows),
        flagged_rows,
        *retained_versions,
    ]


def _get_actual_rows(silver: Silver, gold: Build) -> dict[str, DataFrame]:
    """Return the entity and source batch of the rows stored in each layer."""

    def get_silver_rows(entity: str) -> DataFrame:
        return (
            silver.current(entity)
            if entity in CURRENT_TABLES
            else silver.history(entity)
        )

    def get_gold_rows(entity: str) -> DataFrame:
        (key,) = CORE_CONTRACTS[entity].key
        join_key_schema = (
            {key: ID}
            if entity in CURRENT_TABLES
            else {"durable_key": TEXT, "valid_from": INSTANT}
        )
        silver_rows = get_silver_rows(entity).selectExpr(
            "*", f"string({key}) AS durable_key"
        )
        return _named(
            entity,
            silver_rows.join(
                gold.table(_GOLD_TABLES[entity], join_key_schema),
                list(join_key_schema),
                "left_semi",
            ),
        )

    return {
        "bronze_rows": union_by_name(
            _named(entity, log) for entity, log in silver.bronze.core_logs().items()
        ),
        "silver_rows": union_by_name(
            _named(entity, get_silver_rows(entity)) for entity in CORE_CONTRACTS
        ),
        "gold_rows": union_by_name(for_each(silver.spark, get_gold_rows, _GOLD_TABLES)),
    }


def reconcile_row_counts(
    logs: Mapping[str, DataFrame], lake: Lake, silver: Silver, gold: Build
) -> DataFrame:
    """Count rows extracted, rows excluded from silver by reason, and rows in each layer, per entity and batch.

    ``unexplained`` is 0 unless the lake has missing or extra rows.
    """
    actual_rows = _get_actual_rows(silver, gold)
    stage_flags = union_by_name(
        [
            *_build_expected_rows(logs, lake),
            *(_flag_stage(stage, df) for stage, df in actual_rows.items()),
        ]
    )
    counts = stage_flags.groupBy(*BATCH_KEY).agg(
        *to_columns(
            **{
                stage: f"count_if({stage})"
                for stage in (*_PIPELINE_STAGES, *actual_rows)
            }
        )
    )
    return (
        counts.filter("log_rows > 0")
        .selectExpr(
            *BATCH_KEY,
            "log_rows",
            "log_rows - read AS failed_rows",
            "read - landed AS quarantined_rows",
            "landed - observed AS reread_rows",
            "observed - live AS deleted_rows",
            "live - kept AS superseded_rows",
            "bronze_rows",
            "silver_rows",
            f"IF({is_in('entity', _GOLD_TABLES)}, gold_rows, NULL) AS gold_rows",
        )
        .selectExpr(
            "*",
            f"log_rows - {' - '.join(_DROPPED_ROW_COLUMNS)} - silver_rows AS unexplained",
        )
    )
