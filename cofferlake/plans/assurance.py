"""Jobs that vouch for a stored lake, and their forms that first build one from a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.ingest.all_sources import land_everything
from cofferlake.operators.staging import new_scratch_path
from cofferlake.plans.gold_build import build_gold
from cofferlake.plans.silver_build import build_silver
from cofferlake.privacy import lake_scan
from cofferlake.privacy.vault import Vault, extract_cleartext_identifiers
from cofferlake.quality.gate import run_gate
from cofferlake.quality.lineage import reconcile_row_counts
from cofferlake.settings import AS_OF, token_key
from cofferlake.silver.bronze import (
    CopiedBronze,
    ExtractBronze,
    LakeBronze,
    load_bronze,
)
from cofferlake.silver.published import PublishedSilver
from cofferlake.sources import storage
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake
from cofferlake.sources.releases import resolve_read_root
from cofferlake.sources.storage import Build


def gate_silver(
    spark: SparkSession,
    lake_root: str,
    silver_root: str,
    *,
    results_root: str | None = None,
) -> DataFrame:
    """Run the standing checks on a lake's bronze and the latest silver; returns one result per check and subject."""
    silver = PublishedSilver.latest(load_bronze(spark, lake_root), silver_root)
    return (
        run_gate(silver, results_root or f"{lake_root}/gate")
        .table("results")
        .drop("judges", "has_run")
    )


def quality_gate(
    spark: SparkSession, data_dir: str, *, lake_root: str | None = None
) -> DataFrame:
    """Store the extracts, taken whole, as bronze and silver, and decide whether that silver may be promoted."""
    lake_root = lake_root or new_scratch_path(spark, "lake")
    bronze = CopiedBronze.of(
        ExtractBronze(Extracts(spark, data_dir), token_key(spark)), lake_root
    )
    silver = build_silver(bronze, f"{lake_root}/silver")
    return (
        run_gate(silver, f"{lake_root}/gate").table("results").drop("judges", "has_run")
    )


def reconcile_lake(spark: SparkSession, data_dir: str, lake_root: str) -> DataFrame:
    """Account for every row of the extracts in a lake's bronze, silver and gold, and store the result."""
    root = resolve_read_root(spark, lake_root)
    silver = PublishedSilver.under(spark, root)
    gold = Build.latest(spark, f"{root}/gold")
    accounts = reconcile_row_counts(
        Extracts(spark, data_dir).core_logs(), silver.bronze.lake, silver, gold
    )
    return storage.write_new_build(accounts, f"{lake_root}/reconciliation")


def reconcile_source_to_gold(
    spark: SparkSession, data_dir: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Take the extracts through a new lake to gold, and show that no row is lost unexplained."""
    lake, vault = Lake.at(spark), Vault.at(spark)
    land_everything(Extracts(spark, data_dir), lake, vault, token_key(spark))
    build_gold(
        build_silver(LakeBronze(lake), f"{lake.root}/silver"),
        vault,
        f"{lake.root}/gold",
        as_of,
    )
    return reconcile_lake(spark, data_dir, lake.root)


def scan_lake(
    spark: SparkSession,
    lake_root: str,
    vault_root: str,
    *,
    report_root: str | None = None,
) -> DataFrame:
    """Search all of a lake's bronze and quarantine for the values in its vault; returns the hits in source columns.

    The stored report also has the hits in all other text, where each hit lies, and what couldn't be searched.
    """
    lake = Lake(spark, lake_root)
    vault = Vault(spark, vault_root)
    return lake_scan.scan(
        lake, vault, report_root or f"{lake_root}/cleartext_scan"
    ).table("in_source_columns")


def scan_lake_for_cleartext(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the extracts in a new lake, and search it for all their identifiers, those of refused rows too."""
    extracts = Extracts(spark, data_dir)
    lake = Lake.at(spark)
    vault = Vault.at(spark)
    key = token_key(spark)
    land_everything(extracts, lake, vault, key)
    vault.add(extract_cleartext_identifiers(extracts), key)
    return scan_lake(spark, lake.root, vault.root)
