"""Readers for raw, unvalidated cleartext extracts, stored as one Parquet table per name under a root directory."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import date_literal
from cofferlake.sources.contracts import (
    CONTRACTS,
    CORE_CONTRACTS,
    ID,
    INSTANT,
    REF_CODES,
    TEXT,
)
from cofferlake.sources.privacy_classes import build_log_schema
from cofferlake.sources.storage import to_ddl

CLEARING_LINE_COLUMNS = {
    "delivery_id": ID,
    "file_name": TEXT,
    "received_at": INSTANT,
    "line_no": "INT",
    "line_text": TEXT,
}

SOURCE_PAYLOAD_COLUMNS = {
    "payload_id": ID,
    "kind": TEXT,
    "batch_id": TEXT,
    "request_key": TEXT,
    "received_at": INSTANT,
    "http_status": "INT",
    "index_body": TEXT,
    "body": TEXT,
}

EXTRACT_SCHEMAS = {
    **{entity: contract.log_columns for entity, contract in CORE_CONTRACTS.items()},
    "ref_codes": REF_CODES.log_columns,
    "clearing_lines": CLEARING_LINE_COLUMNS,
    "source_payloads": SOURCE_PAYLOAD_COLUMNS,
}


@dataclass(frozen=True)
class Extracts:
    """Reader for the extract tables under ``root``, using their declared schemas.

    If ``core_through`` is set, core logs are filtered to rows ingested on or before that date.
    """

    spark: SparkSession
    root: str
    core_through: date | None = None

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = (
            build_log_schema(CONTRACTS[name])
            if name in CONTRACTS
            else to_ddl(EXTRACT_SCHEMAS[name])
        )
        df = self.spark.read.schema(schema).parquet(self.path(name))
        apply_cutoff = self.core_through and name in CORE_CONTRACTS
        return (
            df.filter(f"ingest_date <= {date_literal(self.core_through)}")
            if apply_cutoff
            else df
        )

    def core_logs(self) -> dict[str, DataFrame]:
        return {entity: self.table(entity) for entity in CORE_CONTRACTS}

    @property
    def payloads(self) -> DataFrame:
        """Raw JSON payloads received from the feeds and the source's catalogue."""
        return self.table("source_payloads")

    @property
    def clearing_lines(self) -> DataFrame:
        """One row per line of a delivered card clearing file."""
        return self.table("clearing_lines")
