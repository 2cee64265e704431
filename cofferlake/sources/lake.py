"""The landing zone: bronze tables, quarantine and the control tables that track committed batches.

Data is written first, then committed by writing its registry row. Readers only see registered batches,
so a job can fail at any point and be rerun safely. Each source supports one writer at a time.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofferlake.errors import QualityError
from cofferlake.functions.clock import subtract_minutes, cast_in_utc
from cofferlake.functions.expressions import date_literal, quoted
from cofferlake.operators.rows import (
    create_literal_df,
    first_row_per_key,
    union_by_name,
)
from cofferlake.operators.staging import measure, new_scratch_path
from cofferlake.sources import storage
from cofferlake.sources.contract_documents import parse_contract, serialise_contract
from cofferlake.sources.contracts import (
    BATCH_COLUMNS,
    DATE,
    FLAG,
    ID,
    INSTANT,
    SOURCES,
    TEXT,
    Contract,
)
from cofferlake.sources.privacy_classes import build_log_schema
from cofferlake.sources.storage import UNKNOWN_SIZE, WriteSizeHint

# Lookback window: extracts start this long before the watermark to catch timestamp ties and late commits.
OVERLAP_MINUTES = 15

BATCH_KEY = ("entity", "batch_id")
ROW_COUNT_COLUMNS = {
    "rows_read": "BIGINT",
    "rows_landed": "BIGINT",
    "rows_quarantined": "BIGINT",
}

AUDIT_COLUMNS = {
    "_ingested_at": INSTANT,
    "_source_system": TEXT,
    "_source_file": TEXT,
    "_batch_id": TEXT,
    "_raw_payload": TEXT,
}

QUARANTINE_COLUMNS = {
    "entity": TEXT,
    **BATCH_COLUMNS,
    "delivery_id": ID,
    "line_no": "INT",
    "record_key": TEXT,
    "updated_at": INSTANT,
    "column_name": TEXT,
    "reason": TEXT,
    "offending_value": TEXT,
    "raw_payload": TEXT,
}


@dataclass(frozen=True)
class ControlTable:
    """An append-only table with one row per batch, delivery or request, never per record."""

    name: str
    key: tuple[str, ...]
    columns: Mapping[str, str]


REGISTRY = ControlTable(
    "registry",
    ("batch_id", "entity", "status"),
    {
        "entity": TEXT,
        **BATCH_COLUMNS,
        "status": TEXT,
        "failure_reason": TEXT,
        **ROW_COUNT_COLUMNS,
        "watermark_from": INSTANT,
        "watermark_to": INSTANT,
        "watermark": INSTANT,
        "contract_version": "INT",
    },
)

CONTRACT_VERSIONS = ControlTable(
    "contract_versions",
    ("entity", "version"),
    {"entity": TEXT, "version": "INT", "document": TEXT},
)

DRIFT_LOG = ControlTable(
    "drift_log",
    ("payload_id", *BATCH_KEY, "column_name", "kind"),
    {
        "payload_id": ID,
        "column_name": TEXT,
        "kind": TEXT,
        "entity": TEXT,
        "batch_id": TEXT,
        "contract_version": "INT",
        "is_breaking": FLAG,
    },
)

REQUESTS = ControlTable(
    "requests",
    ("payload_id", "outcome"),
    {
        "payload_id": ID,
        "kind": TEXT,
        "batch_id": TEXT,
        "request_key": TEXT,
        "outcome": TEXT,
        "batch_status": TEXT,
    },
)

SNAPSHOT_SIGHTINGS = ControlTable(
    "snapshot_sightings",
    ("payload_id",),
    {
        "payload_id": ID,
        "received_at": INSTANT,
        "checksum": TEXT,
        "publisher_version": TEXT,
        "outcome": TEXT,
    },
)

FILE_SIGHTINGS = ControlTable(
    "file_sightings",
    ("delivery_id", "attempt", "sighting"),
    {
        "delivery_id": ID,
        "attempt": "INT",
        "sighting": TEXT,
        "file_name": TEXT,
        "arrived_at": INSTANT,
        "checksum": TEXT,
        "settlement_date": DATE,
        "file_sequence": "INT",
        "revision": "INT",
        "contract_version": "INT",
        "fault": TEXT,
        "outcome": TEXT,
        "batch_id": TEXT,
        **ROW_COUNT_COLUMNS,
    },
)


def entity_name_expr(contract: Contract) -> str:
    """Return the SQL expression for a bronze row's entity name in the registry."""
    return contract.entity_column or quoted(contract.entity)


def batch_due_expr(cutoff_date: date | None) -> str:
    """Return a SQL predicate matching batches ingested on or before ``cutoff_date``, or all batches if it is None."""
    return f"ingest_date <= {date_literal(cutoff_date)}" if cutoff_date else "true"


@dataclass(frozen=True)
class Lake:
    """The landing zone under ``root``."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None = None) -> "Lake":
        """Return the lake under ``root``, defaulting to a new, empty lake in shared scratch storage."""
        return cls(spark, root or new_scratch_path(spark, "lake"))

    def control(self, table: ControlTable, source: str) -> DataFrame:
        return storage.read_table(
            self.spark, self._control_path(table, source), table.columns
        )

    def has(self, table: ControlTable, source: str) -> bool:
        return storage.exists(self.spark, self._control_path(table, source))

    def lands_batches(self) -> bool:
        """Return whether any source has been ingested into this lake, even with zero rows."""
        return storage.exists(self.spark, f"{self.root}/control/{REGISTRY.name}")

    def record(self, table: ControlTable, source: str, df: DataFrame) -> None:
        """Append rows with new keys. Rows with the same value in the first key column become visible atomically."""
        path = self._control_path(table, source)
        new_df = storage.conform(df, table.columns)
        if self.has(table, source):
            existing_keys_df = self.control(table, source).selectExpr(
                *(f"{name} AS known_{name}" for name in table.key)
            )
            join_condition = " AND ".join(
                f"{name} <=> known_{name}" for name in table.key
            )
            new_df, metrics = measure(
                new_df.join(existing_keys_df, F.expr(join_condition), "left_anti"),
                row_count="count(*)",
            )
            if not metrics["row_count"]:
                return
        timestamped_df = new_df.selectExpr("*", "current_timestamp() AS recorded_at")
        timestamped_df.repartition(table.key[0]).write.mode("append").parquet(path)

    def registry(self, source: str) -> DataFrame:
        """Deduplicate the registry to one row per batch. A failed batch that later succeeded counts as registered."""
        return first_row_per_key(
            self.control(REGISTRY, source), BATCH_KEY, "status != 'registered', status"
        )

    def registered(self, source: str) -> DataFrame:
        return self.control(REGISTRY, source).filter("status = 'registered'")

    def all_registered(self) -> DataFrame:
        """Return the registered batches of all sources, with a ``source`` column."""
        return union_by_name(
            self.registered(name).selectExpr("*", f"{quoted(name)} AS source")
            for name in SOURCES
        )

    def pending(self, source: str, batches_df: DataFrame) -> DataFrame:
        """Return the batches still to be written: new batches, and failed batches that would now succeed."""
        registry_df = self.control(REGISTRY, source).selectExpr(
            "entity AS _entity", "batch_id AS _batch", "status AS _status"
        )
        skip_condition = "_status = 'registered' OR (_status = 'failed' AND failure_reason IS NOT NULL)"
        return batches_df.join(
            registry_df,
            F.expr(f"entity = _entity AND batch_id = _batch AND ({skip_condition})"),
            "left_anti",
        )

    def register(self, source: str, batches_df: DataFrame) -> None:
        """Commit batches to the registry, each with its extraction window and the entity's updated watermark."""
        registered_df = self.registered(source).select(*BATCH_KEY, "watermark_to")
        window_prefix = (
            "PARTITION BY entity ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
        )
        previous_watermark = f"max(watermark_to) OVER ({window_prefix} 1 PRECEDING)"
        watermarked_df = union_by_name([batches_df, registered_df]).selectExpr(
            "*",
            f"{subtract_minutes(previous_watermark, OVERLAP_MINUTES)} AS watermark_from",
            f"max(watermark_to) OVER ({window_prefix} CURRENT ROW) AS watermark",
        )
        self.record(REGISTRY, source, watermarked_df.filter("status IS NOT NULL"))

    def recorded_contracts(self, source: str) -> dict[str, list[Contract]]:
        """Return the source's recorded contract versions by entity, oldest first. Entities with none are omitted."""
        version_rows = (
            self.control(CONTRACT_VERSIONS, source).collect()
            if self.has(CONTRACT_VERSIONS, source)
            else []
        )
        return {
            entity: [parse_contract(json.loads(row.document)) for row in rows]
            for entity, rows in groupby(
                sorted(version_rows), key=lambda row: row.entity
            )
        }

    def contract_versions(self, contract: Contract) -> list[Contract]:
        """Return the recorded versions for the contract's entity, oldest first."""
        return self.recorded_contracts(contract.source).get(contract.entity, [])

    def record_contract_versions(self, versions: Sequence[Contract]) -> None:
        """Record one entity's new contract versions. Recorded versions are immutable, as they describe stored files."""
        by_version = {
            contract.version: contract
            for contract in self.contract_versions(versions[0])
        }
        for contract in versions:
            if serialise_contract(
                by_version.setdefault(contract.version, contract)
            ) != serialise_contract(contract):
                raise QualityError(
                    f"version {contract.version} of {contract.entity} differs from the recorded one"
                )
        version_rows = [
            (c.entity, c.version, json.dumps(serialise_contract(c)))
            for c in by_version.values()
        ]
        versions_df = create_literal_df(
            self.spark, list(CONTRACT_VERSIONS.columns), version_rows
        )
        self.record(CONTRACT_VERSIONS, versions[0].source, versions_df)

    def bronze_path(self, contract: Contract) -> str:
        version_suffix = "" if contract.version is None else f".v{contract.version}"
        return f"{self.root}/bronze/{contract.source}/{contract.entity}{version_suffix}"

    def write_bronze(
        self,
        contract: Contract,
        df: DataFrame,
        source_file_expr: str,
        size: WriteSizeHint = UNKNOWN_SIZE,
    ) -> int:
        """Write tokenised rows of unregistered batches, overwriting partitions left by an earlier attempt.

        ``source_file_expr`` is the SQL expression for ``_source_file``. Returns the number of rows written.
        """
        bronze_df = df.selectExpr(
            *contract.log_columns,
            "current_timestamp() AS _ingested_at",
            f"{quoted(contract.source)} AS _source_system",
            f"{source_file_expr} AS _source_file",
            "batch_id AS _batch_id",
            *(["raw_payload AS _raw_payload"] if "raw_payload" in df.columns else []),
        )
        partition_columns = [
            name for name in (contract.entity_column, "ingest_date", "batch_id") if name
        ]
        return storage.overwrite_partitions(
            bronze_df, self.bronze_path(contract), partition_columns, size
        )

    def bronze_files(self, contract: Contract, located: bool = False) -> DataFrame:
        """Read all bronze rows, including unregistered batches. Batch ID and ingest date come from partition paths.

        Schemas are merged across contract versions: a column is null where a row's version lacks it, and is
        cast to its type in the latest version that defines it.
        """

        def read_version(version: Contract) -> DataFrame:
            return storage.read_table(
                self.spark,
                self.bronze_path(version),
                build_log_schema(version, AUDIT_COLUMNS),
                located,
            )

        def read_with_latest_types(version: Contract) -> DataFrame:
            column_exprs = {
                name: cast_in_utc(name, data_type, latest_types[name])
                for name, data_type in version.columns.items()
            }
            column_exprs["contract_version"] = (
                f"int({'NULL' if version.version is None else version.version})"
            )
            return read_version(version).withColumns(
                {name: F.expr(expr) for name, expr in column_exprs.items()}
            )

        if not (versions := self.contract_versions(contract)):
            return read_version(contract)
        versions_to_read = (
            [contract, *versions] if contract.version is None else versions
        )
        latest_types = contract.across(versions).columns
        return union_by_name(map(read_with_latest_types, versions_to_read))

    def bronze(self, contract: Contract) -> DataFrame:
        """Read the registered batches of all contract versions as one typed DataFrame."""
        return self.only_registered(contract, self.bronze_files(contract))

    def only_registered(
        self,
        contract: Contract,
        bronze_df: DataFrame,
        registry_df: DataFrame | None = None,
    ) -> DataFrame:
        """Filter to currently registered batches, or to those in the registry snapshot ``registry_df`` if given."""
        registry_df = (
            self.registered(contract.source) if registry_df is None else registry_df
        )
        batch_keys_df = registry_df.selectExpr(
            "entity AS _entity", "batch_id AS _batch"
        )
        is_registered = F.expr(
            f"batch_id = _batch AND {entity_name_expr(contract)} = _entity"
        )
        return bronze_df.join(batch_keys_df, is_registered, "left_semi")

    def write_quarantine(
        self,
        source: str,
        rejected_df: DataFrame,
        partition_columns: Sequence[str] = BATCH_KEY,
    ) -> int:
        """Write the rejected records of unregistered batches to quarantine and return the row count."""
        df, metrics = measure(
            storage.conform(rejected_df, QUARANTINE_COLUMNS), refused="count(*)"
        )
        if not metrics["refused"]:
            return 0
        return storage.overwrite_partitions(
            df,
            self._quarantine_path(source),
            partition_columns,
            WriteSizeHint(rows=metrics["refused"]),
        )

    def quarantine(self, source: str, located: bool = False) -> DataFrame:
        return storage.read_table(
            self.spark, self._quarantine_path(source), QUARANTINE_COLUMNS, located
        )

    def _control_path(self, table: ControlTable, source: str) -> str:
        return f"{self.root}/control/{table.name}/{source}"

    def _quarantine_path(self, source: str) -> str:
        return f"{self.root}/quarantine/{source}"
