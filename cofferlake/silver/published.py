"""Read a silver build that has been written and validated."""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import compute_once, shared_property
from cofferlake.functions.expressions import quoted
from cofferlake.operators.history import VALIDITY
from cofferlake.operators.rows import first_row_per_key
from cofferlake.operators.staging import materialise
from cofferlake.silver.bronze import Bronze, load_bronze
from cofferlake.silver.layer import MEASURES, Silver
from cofferlake.silver.movements import Movement
from cofferlake.silver.tables import (
    CURRENT_TABLES,
    PARTITION_DATE_EXPRS,
    HISTORY_TABLES,
    align_temporal_types,
    get_versioned_tables,
)
from cofferlake.sources import storage
from cofferlake.sources.contract_documents import parse_contract
from cofferlake.sources.contracts import CONTRACTS, INSTANT, REF_CODES, TEXT, Contract
from cofferlake.sources.releases import resolve_read_root


class PublishedSilver(Silver):
    """Silver tables read from a published build, so reports don't repeat deduplication and FX conversion."""

    def __init__(self, bronze: Bronze, build_dir: str):
        super().__init__(bronze)
        self.folder = build_dir

    @classmethod
    def latest(cls, bronze: Bronze, silver_root: str) -> "PublishedSilver":
        return cls(bronze, storage.Build.latest(bronze.spark, silver_root).folder)

    @classmethod
    def under(cls, spark: SparkSession, root: str) -> "PublishedSilver":
        """Load the latest silver build from a release directory, or from the root of a lake without releases."""
        return cls.latest(load_bronze(spark, root), f"{root}/silver")

    @shared_property
    def _versioned(self) -> dict[str, Contract]:
        """The versioned contracts as of build time, ignoring any versions recorded since."""
        if not storage.exists(self.spark, path := f"{self.folder}/contracts"):
            return {}
        rows = storage.read_table(
            self.spark, path, {"entity": TEXT, "document": TEXT}
        ).collect()
        return {
            entity: parse_contract(json.loads(document)) for entity, document in rows
        }

    @property
    def contracts(self) -> dict[str, Contract]:
        return CONTRACTS | self._versioned

    def manifest(self) -> DataFrame:
        columns = {"table_name": TEXT, "row_count": "BIGINT", "repeated_keys": "BIGINT"}
        return storage.read_table(self.spark, f"{self.folder}/manifest", columns)

    def table(self, name: str) -> DataFrame:
        """Read a stored table, redacting values erased since the build.

        For partitioned tables, filtering on ``month`` enables partition pruning.
        """

        def read() -> DataFrame:
            table = get_versioned_tables(self._versioned)[name]
            schema = table.schema(self.contracts)
            reader = self.spark.read.schema(
                schema.add("month", "date") if name in PARTITION_DATE_EXPRS else schema
            )
            return self._suppressed(
                table.entity, reader.parquet(f"{self.folder}/{name}")
            )

        return compute_once(self, name, read)

    def months(self, name: str) -> int:
        """Count a table's month partitions from a directory listing, without opening any files."""
        return sum(
            child.startswith("month=")
            for child in storage.children(self.spark, f"{self.folder}/{name}")
        )

    def _for_reports(self, entity: str) -> DataFrame:
        return align_temporal_types(
            self.table((HISTORY_TABLES | CURRENT_TABLES)[entity]),
            self.contracts[entity],
        )

    def intermediate(self, build: Callable[..., DataFrame], *args: object) -> DataFrame:
        return compute_once(
            self, (build, args), lambda: materialise(build(self, *args))
        )

    def sharing(self, **columns: Sequence[str]) -> Silver:
        """Return ``self``: stored tables need no deduplication, so each reader scans only the columns it uses."""
        return self

    def current(self, entity: str) -> DataFrame:
        if entity in CURRENT_TABLES:
            return self._for_reports(entity).selectExpr(
                *self.contracts[entity].log_columns
            )
        df = self.history(entity).filter("is_current").drop(*VALIDITY)
        if entity != "accounts":
            return df
        balances_df = first_row_per_key(
            self.balance_observations(), ["account_id"], "observed_at DESC"
        )
        return df.join(
            balances_df.selectExpr(
                "account_id", "balance_amount AS current_balance_amount"
            ),
            "account_id",
        )

    stored_rows = current

    def states(self, entity: str) -> DataFrame:
        is_stored = entity in HISTORY_TABLES and entity not in MEASURES
        return (
            self.history(entity).drop(*VALIDITY)
            if is_stored
            else super().states(entity)
        )

    def history(self, entity: str) -> DataFrame:
        return (
            self._for_reports(entity)
            if entity in HISTORY_TABLES
            else super().history(entity)
        )

    def code_history(self, code_list: str | None = None) -> DataFrame:
        return self.history(REF_CODES.entity).filter(
            f"ref_table = {quoted(code_list)}" if code_list else "true"
        )

    def codes(self, code_list: str) -> DataFrame:
        return self.code_history(code_list).filter("is_current").drop(*VALIDITY)

    def conformed(self, kind: Movement) -> DataFrame:
        return self._for_reports(kind.entity).drop("month")

    movements = in_euro = conformed

    def balance_observations(self) -> DataFrame:
        return self.table("balance_observations")

    def fx_calendar(self) -> DataFrame:
        return self.table("daily_fx_calendar")

    def card_settlements(self) -> DataFrame:
        return self.table("silver_card_settlements")

    def settlement_totals(self) -> DataFrame:
        return self.table("silver_settlement_totals")

    def sanctions_versions(self) -> DataFrame:
        columns = {"publisher_version": TEXT, "published_at": INSTANT}
        return storage.read_table(
            self.spark, f"{self.folder}/sanctions_versions", columns
        )

    def sanctions_names(self) -> DataFrame:
        return self.table("sanctions_names")

    def macro_intervals(self) -> DataFrame:
        return self.table("macro_observed_intervals")


def load_silver(spark: SparkSession, path: str) -> Silver:
    """Load the published silver layer of a lake or release, falling back to the extracts at ``path``."""
    root = resolve_read_root(spark, path)
    is_stored = storage.exists(spark, f"{root}/silver")
    return (
        PublishedSilver.under(spark, root)
        if is_stored
        else Silver.over_extracts(spark, path)
    )
