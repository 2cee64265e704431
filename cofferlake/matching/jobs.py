"""Name matching jobs that read from an extracts directory or from a persisted lake and its vault."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.matching import duplicates, screening
from cofferlake.matching.identities import IdentityMap
from cofferlake.matching.screening import MATCH_THRESHOLD, screen_counterparties
from cofferlake.operators.history import current_rows
from cofferlake.operators.staging import new_scratch_path
from cofferlake.privacy.jobs import erase_subjects
from cofferlake.privacy.vault import (
    Vault,
    get_counterparty_name_source,
    get_or_create_vault,
)
from cofferlake.settings import token_key
from cofferlake.silver.bronze import load_bronze
from cofferlake.silver.published import load_silver
from cofferlake.sources import storage
from cofferlake.sources.contracts import CUSTOMERS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake


def _load_current_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_rows(
        Extracts(spark, data_dir).table(CUSTOMERS.entity), CUSTOMERS.key
    )


def screen_sanctions(
    spark: SparkSession,
    data_dir: str,
    *,
    list_version: str | None = None,
    threshold: float = MATCH_THRESHOLD,
    vault_root: str | None = None,
) -> DataFrame:
    """Screen payment counterparties against one sanctions list version, storing only tokens and scores."""
    name_source = get_counterparty_name_source(
        Extracts(spark, data_dir), token_key(spark), vault_root
    )
    matches = screen_counterparties(
        load_silver(spark, data_dir), name_source, list_version, threshold
    )
    return storage.materialise_table(
        matches, new_scratch_path(spark, "sanctions-matches")
    )


def rescreen_sanctions(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = MATCH_THRESHOLD,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Screen new counterparties and new list versions, and return the log of new, rescored and cleared matches.

    Without ``vault_root``, a vault is populated from the extracts and customers deleted in them are erased.
    """
    lake = Lake.at(spark, lake_root)
    vault = get_or_create_vault(Extracts(spark, data_dir), token_key(spark), vault_root)
    if not vault_root:
        erase_subjects(spark, data_dir, vault_root=vault.root)
    screening.rescreen(load_silver(spark, data_dir), vault, lake, threshold)
    return screening.read_match_changes(lake)


def duplicate_customer_pairs(
    spark: SparkSession, data_dir: str, *, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Return customer pairs with the same birth date and country and similar names."""
    return duplicates.find_likely_duplicates(
        _load_current_customers(spark, data_dir), threshold
    )


def approx_duplicate_customers(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Return customer pairs with near-identical names, even if birth date or country differs.

    Name matching is fuzzy, but the search is exact: it finds every pair that meets the threshold.
    """
    return duplicates.find_similar_name_pairs(
        _load_current_customers(spark, data_dir), threshold
    )


def resolve_customers(
    spark: SparkSession, data_dir: str, *, threshold: float = MATCH_THRESHOLD
) -> DataFrame:
    """Cluster duplicate records transitively, tolerating differences in case, accents, homoglyphs and typos."""
    return duplicates.resolve_canonical_ids(
        _load_current_customers(spark, data_dir), threshold
    )


def update_identities(
    spark: SparkSession,
    lake_root: str,
    vault_root: str,
    *,
    last_day: date | None = None,
    run_no: int | None = None,
) -> DataFrame:
    """Apply new loads and erasures to a lake's customer identity map and return the change log."""
    identity_map = IdentityMap(spark, f"{lake_root}/identities")
    customer_log = load_bronze(spark, lake_root).table("customers")
    identity_map.update(customer_log, Vault(spark, vault_root), last_day, run_no)
    return identity_map.changes()


def customer_identities(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the stored map from each current customer to its canonical id, the lowest id for the same person."""
    return IdentityMap(spark, f"{lake_root}/identities").current()
