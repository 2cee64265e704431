"""Jobs over the card clearing files in a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession

from cofferlake.clearing import deliveries, landing, records
from cofferlake.functions.expressions import to_columns, first_matching_label, quoted
from cofferlake.ingest.feeds import QUARANTINE_FOLDERS, refused_records
from cofferlake.operators import gate
from cofferlake.privacy.vault import Vault
from cofferlake.settings import token_key
from cofferlake.sources.contracts import SETTLEMENTS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import ROW_COUNT_COLUMNS, Lake

_FAILURE_MODES = {
    "whole file, breaking drift": f"reason = {quoted(gate.BREAKING_DRIFT)}",
    "unparseable amount": f"reason = {quoted(gate.UNPARSEABLE)} AND column_name = 'settlement_amount'",
    "invalid date": f"reason = {quoted(gate.UNPARSEABLE)}",
    "missing required field": f"reason = {quoted(gate.NULL_VALUE)}",
}


def clearing_file_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge each delivery's structure, and its layout against the contract in force on arrival."""
    judged = deliveries.validate_layouts(
        deliveries.summarise_deliveries(Extracts(spark, data_dir).clearing_lines)
    )
    return judged.selectExpr(
        "delivery_id",
        "fault",
        *deliveries.FILE_VERSION_FIELDS,
        "IF(fault IS NULL, contract_version, NULL) AS contract_version",
        "is_breaking",
        "array_size(added) AS added_fields",
    )


def clearing_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields that each sound file adds, lacks or reorders against the contract in force on arrival."""
    judged = deliveries.validate_layouts(
        deliveries.summarise_deliveries(Extracts(spark, data_dir).clearing_lines)
    )
    return deliveries.detect_layout_drift(judged)


def _build_tokenised_details(
    spark: SparkSession, data_dir: str, outcomes: str
) -> DataFrame:
    lines = Extracts(spark, data_dir).clearing_lines
    cleartext = records.parse_cleartext_details(
        lines, deliveries.classify_deliveries(lines).filter(outcomes)
    )
    return records.tokenise_records(
        cleartext,
        SETTLEMENTS,
        token_key(spark),
        records.find_embedded_references(lines, cleartext),
    )


def clearing_detail_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed detail records of all landed revisions, each with a copy of its line that shows no card reference."""
    landed = records.deduplicate_valid_records(
        _build_tokenised_details(spark, data_dir, "outcome = 'landed'"), SETTLEMENTS
    )
    return landed.selectExpr(*SETTLEMENTS.columns, "raw_payload").drop(
        "processor_id", "file_created_at"
    )


def _get_rejected_details(details: DataFrame) -> DataFrame:
    return refused_records(
        {SETTLEMENTS.entity: records.flag_duplicate_records(details, SETTLEMENTS)}
    )


def clearing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and list every refused detail record with its first reason, leaking no card reference."""
    lake = Lake.at(spark)
    details = _build_tokenised_details(spark, data_dir, landing.IS_PARSED)
    lake.write_quarantine(
        landing.SOURCE, _get_rejected_details(details), QUARANTINE_FOLDERS
    )
    return lake.quarantine(landing.SOURCE).selectExpr(
        "delivery_id",
        "line_no",
        "reason",
        "column_name",
        "offending_value",
        "raw_payload",
    )


def quarantine_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the refused detail records by the way they were damaged."""
    lines = Extracts(spark, data_dir).clearing_lines
    return (
        _get_rejected_details(
            records.parse_cleartext_details(
                lines, deliveries.classify_deliveries(lines).filter(landing.IS_PARSED)
            )
        )
        .groupBy(
            *to_columns(
                batch_status="IF(outcome = 'landed', 'registered', 'failed')",
                mode=f"coalesce({first_matching_label(_FAILURE_MODES)}, reason)",
            )
        )
        .agg(*to_columns(records="count(*)", deliveries="count(DISTINCT delivery_id)"))
    )


def ingest_card_settlements(
    spark: SparkSession,
    data_dir: str,
    *,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Land clearing files once per content and park the rest; returns each delivery's first verdict."""
    lake = Lake.at(spark, lake_root)
    landing.land_extracted(
        Extracts(spark, data_dir), lake, Vault.at(spark, vault_root), token_key(spark)
    )
    first = landing.sightings(lake).filter("sighting IN ('new', 'copy')")
    return first.selectExpr("delivery_id", "checksum", "outcome", *ROW_COUNT_COLUMNS)


def reattempt_parked_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    contract_version: int = 2,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Land new deliveries, retry the parked ones under a contract version, and report on those."""
    lake = Lake.at(spark, lake_root)
    vault = Vault.at(spark, vault_root)
    key = token_key(spark)
    extracts = Extracts(spark, data_dir)
    landing.land_extracted(extracts, lake, vault, key)
    landing.reattempt_parked(
        extracts.clearing_lines, lake, vault, key, contract_version
    )
    first = landing.sightings(lake).filter(f"sighting = 'new' AND {landing.IS_PARKED}")
    return (
        first.selectExpr("delivery_id", "outcome AS first_outcome")
        .join(landing.latest_sightings(lake), "delivery_id")
        .selectExpr(
            "delivery_id", "first_outcome", "sighting", "outcome", "rows_landed"
        )
    )
