"""Scan a lake's bronze and quarantine data for cleartext identifiers."""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from cofferlake.concurrency import for_each
from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.privacy import leaks
from cofferlake.privacy.vault import Vault
from cofferlake.sources.contracts import (
    CONTRACTS,
    SANCTIONS_ENTITIES,
    SETTLEMENTS,
    SOURCES,
    Contract,
)
from cofferlake.sources.lake import Lake
from cofferlake.sources.storage import ROW_LOCATION_COLUMNS, Build

logger = logging.getLogger(__name__)

# A feed's table is named after the job that outputs it, and that job's columns are its source columns.
_FEED_TABLES = {
    "fx_rates": ("ingest_fx_rates", CONTRACTS["fx_rates"].log_columns),
    "fx_history": ("ingest_fx_history", CONTRACTS["fx_history"].log_columns),
    "macro_series": ("ingest_macro_series", CONTRACTS["macro_series"].log_columns),
    "sanctions_entities": (
        "ingest_sanctions_list",
        SANCTIONS_ENTITIES.columns.keys()
        - {"nationalities", "countries", "datasets", "referents"},
    ),
    "settlements": (
        "clearing_detail_records",
        {*SETTLEMENTS.columns, "raw_payload"} - {"processor_id"},
    ),
    "settlement_totals": ("settlement_totals", ()),
}
_QUARANTINE_TABLES = {
    "core": (
        "quarantine_core_records",
        ("entity", "batch_id", "column_name", "reason"),
    ),
    "clearing": (
        "clearing_quarantine",
        ("reason", "column_name", "offending_value", "raw_payload"),
    ),
}


def _string_array_exprs(value_expr: str, data_type: DataType) -> list[str]:
    """Return SQL array expressions that together contain every string nested in a value."""
    if isinstance(data_type, StructType):
        return [
            expr
            for field in data_type
            for expr in _string_array_exprs(
                f"{value_expr}.{field.name}", field.dataType
            )
        ]
    if isinstance(data_type, ArrayType):
        element_exprs = _string_array_exprs("element", data_type.elementType)
        return [
            f"coalesce(flatten(transform({value_expr}, element -> {expr})), array())"
            for expr in element_exprs
        ]
    return [f"array({value_expr})"] if isinstance(data_type, StringType) else []


def _extract_strings(
    df: DataFrame,
    stage: str,
    source: str,
    table_name: str,
    source_columns: Collection[str],
) -> DataFrame:
    """Collect each stored row's ``strings`` by column. Quarantined trailer records count as other text."""
    df = df.withColumnRenamed("_raw_payload", "raw_payload")
    source_row_condition = (
        "entity != 'settlement_totals'" if stage == "quarantine" else "true"
    )
    struct_exprs = (
        f"struct({quoted(field.name)} AS column_name, concat({comma_separated(array_exprs)}) AS texts, "
        f"{field.name in source_columns} AND {source_row_condition} AS is_source_column)"
        for field in df.drop(*ROW_LOCATION_COLUMNS).schema
        if (array_exprs := _string_array_exprs(field.name, field.dataType))
    )
    label_exprs = (
        f"{quoted(stage)} AS stage",
        f"{quoted(source)} AS source",
        f"{quoted(table_name)} AS table_name",
    )
    location_exprs = ("batch_id", "_file AS file", "_row AS row_index")
    return df.selectExpr(
        *label_exprs,
        *location_exprs,
        f"array({comma_separated(struct_exprs)}) AS strings",
    )


def read_stored_texts(lake: Lake) -> DataFrame:
    """Return every ``text`` in registered bronze and all of quarantine with its location, exploding arrays."""

    def read_bronze_strings(contract: Contract) -> DataFrame:
        bronze_df = lake.only_registered(
            contract, lake.bronze_files(contract, located=True)
        )
        table_spec = _FEED_TABLES.get(
            contract.entity, (contract.entity, contract.log_columns)
        )
        return _extract_strings(bronze_df, "bronze", contract.source, *table_spec)

    def read_quarantine_strings(source: str) -> DataFrame:
        table_spec = _QUARANTINE_TABLES.get(source, (source, ()))
        return _extract_strings(
            lake.quarantine(source, located=True), "quarantine", source, *table_spec
        )

    row_strings_df = union_by_name(
        [
            *for_each(lake.spark, read_bronze_strings, CONTRACTS.values()),
            *for_each(lake.spark, read_quarantine_strings, SOURCES),
        ]
    )
    column_strings_df = row_strings_df.selectExpr(
        "* EXCEPT (strings)", "inline_outer(strings)"
    )
    return column_strings_df.selectExpr("* EXCEPT (texts)", "explode(texts) AS text")


def _summarise_hits(hits_df: DataFrame, condition: str) -> DataFrame:
    """Count rows with a hit per column and token. A sanctioned name is exempt only in the snapshots that list it."""
    sanctions_hits_df = hits_df.filter(
        f"source = {quoted(SANCTIONS_ENTITIES.source)} AND column_name = 'raw_payload'"
    )
    published_tokens_df = sanctions_hits_df.selectExpr(
        "source", "batch_id", "token", "true AS is_published"
    ).distinct()
    return (
        lookup_join(
            hits_df.filter(condition),
            published_tokens_df,
            ["source", "batch_id", "token"],
        )
        .groupBy("stage", "table_name", "column_name", "token")
        .agg(
            *to_columns(
                hit_rows="count(*)", is_excused="count(is_published) = count(*)"
            )
        )
    )


def _find_columns_missing_from_vault(vault_df: DataFrame) -> DataFrame:
    """Return identifier columns that contributed no vault entry, for which a clean scan may be inconclusive."""
    identifier_columns = [
        (c.entity, name.rpartition(".")[2])
        for c in CONTRACTS.values()
        for name in c.identifiers
    ]
    declared_df = create_literal_df(
        vault_df.sparkSession, ["entity", "column_name"], identifier_columns
    )
    observed_df = vault_df.selectExpr(
        "first_entity AS entity", "first_column AS column_name"
    ).distinct()
    return declared_df.join(observed_df, declared_df.columns, "left_anti")


def scan(lake: Lake, vault: Vault, report_root: str) -> Build:
    """Scan the lake and publish a report that contains tokens and locations, but never cleartext values."""
    vault_df = vault.entries()
    hits_df = materialise(
        leaks.find_occurrences(read_stored_texts(lake), vault_df)
        .drop("needle_bytes")
        .distinct()
    )
    table_builders = {
        "in_source_columns": lambda: _summarise_hits(hits_df, "is_source_column"),
        "in_other_text": lambda: _summarise_hits(hits_df, "NOT is_source_column"),
        "places": lambda: hits_df,
        "too_short": lambda: leaks.find_unsearchable_tokens(vault_df),
        "silent_columns": lambda: _find_columns_missing_from_vault(vault_df),
    }
    build = Build.of(lake.spark, report_root, table_builders)
    logger.info(
        "cleartext scan under %s: %s", build.folder, dict(build.manifest().collect())
    )
    return build
