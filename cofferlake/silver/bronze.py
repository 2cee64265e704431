"""Bronze sources for the silver layer. All return tokenised tables with the columns defined by their contracts."""

from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cofferlake.clearing import deliveries, records
from cofferlake.concurrency import for_each, compute_once, shared_property
from cofferlake.functions.expressions import quoted
from cofferlake.functions.tokens import TokenKey
from cofferlake.ingest import fx, macro, sanctions
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.privacy.tokenise import tokenise
from cofferlake.sources import contracts, storage
from cofferlake.sources.contracts import CONTRACTS, Contract
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake
from cofferlake.sources.privacy_classes import with_privacy_classes, build_log_schema
from cofferlake.sources.releases import Release


class Bronze(ABC):
    """Interface for reading bronze. Persisted bronze belongs to a ``lake``, whose erasures apply to all derived data."""

    spark: SparkSession
    lake: Lake | None

    @abstractmethod
    def table(self, entity: str) -> DataFrame:
        """Return the entity's table: a core change log, the code lists, or a feed's ingested records."""

    def has(self, entity: str) -> bool:
        """Return whether the entity can be read, even if its table is empty."""
        return True

    @property
    def versioned(self) -> dict[str, Contract]:
        """The contract merged across versions, for each entity ingested under recorded contract versions."""
        return {}

    def core_logs(self) -> dict[str, DataFrame]:
        return dict(
            zip(
                contracts.CORE_CONTRACTS,
                for_each(self.spark, self.table, contracts.CORE_CONTRACTS),
                strict=True,
            )
        )

    def rates(self) -> DataFrame:
        """Union the exchange rates from the daily feed and the historical backfill."""
        return union_by_name(
            self.table(contract.entity)
            for contract in (contracts.FX_RATES, contracts.FX_HISTORY)
        )

    def revisions(self) -> DataFrame:
        """Return the date, sequence and revision of each clearing file with ingested records. May contain duplicates."""
        return union_by_name(
            self.table(entity).select(*deliveries.FILE_VERSION_FIELDS)
            for entity in ("settlements", "settlement_totals")
        )


@dataclass(frozen=True)
class CopiedBronze(Bronze):
    """A bronze snapshot with one plain table per entity. Unlike a lake's bronze, it may contain unvalidated logs."""

    lake: Lake
    folder: str

    @classmethod
    def of(
        cls, bronze: Bronze, root: str, entities: Iterable[str] = CONTRACTS
    ) -> "CopiedBronze":
        """Write a snapshot of the entities to a lake or one of its releases."""
        loaders = {entity: partial(bronze.table, entity) for entity in entities}
        build = storage.Build.of(bronze.spark, f"{root}/bronze_copy", loaders)
        release = Release.at(bronze.spark, root)
        return cls(release.lake if release else Lake(bronze.spark, root), build.folder)

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    def table(self, entity: str) -> DataFrame:
        path = f"{self.folder}/{entity}"
        return compute_once(
            self,
            entity,
            lambda: self.spark.read.schema(build_log_schema(CONTRACTS[entity])).parquet(
                path
            ),
        )

    def has(self, entity: str) -> bool:
        return storage.exists(self.spark, f"{self.folder}/{entity}")


@dataclass(frozen=True)
class LakeBronze(Bronze):
    """Reads a lake's registered batches, or the batches pinned when ``release`` was opened.

    While a lake is migrating to batch ingestion, entities it doesn't ingest yet fall back to the ``copy`` snapshot.
    """

    lake: Lake
    release: Release | None = None
    copy: CopiedBronze | None = None

    @property
    def spark(self) -> SparkSession:
        return self.lake.spark

    @shared_property
    def versioned(self) -> dict[str, Contract]:
        versions = self.lake.recorded_contracts(contracts.TRANSACTIONS.source)
        return {
            entity: contracts.CORE_CONTRACTS[entity].across(versions[entity])
            for entity in versions.keys() & contracts.CORE_CONTRACTS
        }

    def files(self, entity: str) -> DataFrame:
        """Read all of an entity's files, including unregistered ones. The file listing is cached."""
        return compute_once(
            self, entity, lambda: self.lake.bronze_files(CONTRACTS[entity])
        )

    def table(self, entity: str) -> DataFrame:
        contract = self.versioned.get(entity, CONTRACTS[entity])
        if self.copy and not (
            entity in self.versioned
            or storage.exists(self.spark, self.lake.bronze_path(contract))
        ):
            return self.copy.table(entity)
        batches_df = self.release and self._opened_with.filter(
            f"source = {quoted(contract.source)}"
        )
        registered_df = self.lake.only_registered(
            contract, self.files(entity), batches_df
        ).selectExpr(*contract.log_columns)
        return (
            with_privacy_classes(registered_df, contract)
            if entity in self.versioned
            else registered_df
        )

    @shared_property
    def _opened_with(self) -> DataFrame:
        return self.release.batches()


def load_bronze(spark: SparkSession, root: str) -> Bronze:
    """Load the bronze layer of the lake or release at ``root``.

    A lake that ingests no batches uses the latest snapshot stored in it or in any of its releases.
    """
    release = Release.at(spark, root)
    ingests_batches = Lake(spark, root).lands_batches()
    lake, search_paths = release.lake if release else Lake(spark, root), [root]
    if not ingests_batches:
        search_paths += [
            f"{root}/releases/{name}"
            for name in storage.children(spark, f"{root}/releases")
        ]
    latest_build = next(
        filter(
            None,
            (
                storage.Build.find(spark, f"{path}/bronze_copy")
                for path in reversed(search_paths)
            ),
        ),
        None,
    )
    snapshot = latest_build and CopiedBronze(lake, latest_build.folder)
    return (
        snapshot
        if snapshot and not ingests_batches
        else LakeBronze(lake, release, snapshot)
    )


@dataclass(frozen=True)
class ExtractBronze(Bronze):
    """Reads extracts in place: change logs in full, and feeds as they would be ingested into an empty lake."""

    extracts: Extracts
    key: TokenKey
    lake = None

    @property
    def spark(self) -> SparkSession:
        return self.extracts.spark

    def table(self, entity: str) -> DataFrame:
        contract = CONTRACTS[entity]
        if contract not in contracts.FEED_CONTRACTS:
            return compute_once(
                self,
                entity,
                lambda: tokenise(
                    self.extracts.table(entity), contract.identifiers, self.key
                ),
            )
        columns = "batch_id", *contract.columns
        return compute_once(
            self,
            entity,
            lambda: with_privacy_classes(
                materialise(self._landed(contract).selectExpr(*columns)), contract
            ),
        )

    def rates(self) -> DataFrame:
        return with_privacy_classes(
            fx.get_accepted_rates(self.extracts.payloads), contracts.FX_RATES
        )

    def revisions(self) -> DataFrame:
        """Return the ingested file revisions. Trailers identify nearly all, so details are parsed only for the rest."""
        totals_df = self.table("settlement_totals")
        unmatched_deliveries_df = self._landed_deliveries.join(
            totals_df, "delivery_id", "left_anti"
        )
        valid_details_df = records.parse_cleartext_details(
            self.extracts.clearing_lines, unmatched_deliveries_df
        ).filter("refusal IS NULL")
        return union_by_name(
            df.select(*deliveries.FILE_VERSION_FIELDS)
            for df in (valid_details_df, totals_df)
        )

    def trailers(self) -> DataFrame:
        """Return the tokenised trailer records of accepted deliveries, including records that fail validation."""
        return records.tokenise_records(
            self._cleartext_trailers,
            contracts.SETTLEMENT_TOTALS,
            self.key,
            self._strays,
        )

    def _landed(self, contract: Contract) -> DataFrame:
        """Parse a feed's accepted records. This is expensive, so ``table`` caches the result for all readers."""
        payloads_df = self.extracts.payloads
        match contract:
            case contracts.MACRO_SERIES:
                return macro.get_accepted_observations(payloads_df)
            case contracts.SANCTIONS_ENTITIES:
                return sanctions.get_accepted_entities(payloads_df)
            case contracts.SETTLEMENTS:
                return records.deduplicate_valid_records(
                    records.tokenise_records(
                        self._cleartext_details, contract, self.key, self._strays
                    ),
                    contract,
                )
            case contracts.SETTLEMENT_TOTALS:
                return records.deduplicate_valid_records(self.trailers(), contract)
        return fx.get_accepted_rates(
            payloads_df.filter(f"kind = {quoted(contract.source)}")
        )

    @shared_property
    def _landed_deliveries(self) -> DataFrame:
        return deliveries.classify_deliveries(self.extracts.clearing_lines).filter(
            "outcome = 'landed'"
        )

    @shared_property
    def _cleartext_details(self) -> DataFrame:
        return records.parse_cleartext_details(
            self.extracts.clearing_lines, self._landed_deliveries
        )

    @shared_property
    def _cleartext_trailers(self) -> DataFrame:
        return records.parse_cleartext_trailers(
            self.extracts.clearing_lines, self._landed_deliveries
        )

    @shared_property
    def _strays(self) -> DataFrame:
        return records.find_embedded_references(
            self.extracts.clearing_lines, self._cleartext_details
        )
