"""Rebuilding the whole gold layer from stored silver: write, test, then publish, as for silver."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import for_each, run_concurrently
from cofferlake.functions.expressions import date_literal, to_columns, quoted
from cofferlake.gold import facts
from cofferlake.gold.dimensions import (
    DIMENSIONS,
    validate_dimension_members,
    extend_date_dimension,
)
from cofferlake.gold.holders import account_holder_bridge
from cofferlake.matching.screening import screen_counterparties
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.rules import require_no_violations
from cofferlake.operators.staging import materialise, new_scratch_path
from cofferlake.plans.silver_build import MAX_MONTHS_OF_A_TASK, build_silver
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.privacy.vault import Vault, get_or_create_vault
from cofferlake.settings import AS_OF, token_key
from cofferlake.silver.bronze import ExtractBronze, load_bronze
from cofferlake.silver.published import PublishedSilver
from cofferlake.sources import storage
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.storage import Build

# The facts that are filed under the same months as a table of silver.
_FILE_LAYOUT_SOURCES = {
    "fact_transactions": "silver_transactions",
    "fact_payments": "silver_payments",
    "fact_ledger_entries": "gl_transactions",
    "fact_login_sessions": "login_sessions",
}


def _check_keys(
    stored: Mapping[str, DataFrame], fact_names: list[str], folder: str
) -> None:
    """Surrogate keys must be unique and every fact's must exist. Those of unknown members are reported."""
    members, usage = run_concurrently(
        stored[fact_names[0]].sparkSession,
        lambda: validate_dimension_members(
            {name: stored[f"dim_{name}"] for name in DIMENSIONS}
        ),
        lambda: materialise(
            facts.count_member_usage({name: stored[name] for name in fact_names})
        ),
    )
    require_no_violations(
        usage.join(members, ["dimension", "surrogate_key"], "left_anti"),
        "facts point at no member",
    )
    storage.write_table(
        facts.count_unknown_member_facts(usage), f"{folder}/unknown_members"
    )


def _summarise_tables(
    stored: Mapping[str, DataFrame], days: Mapping[str, str], calendar: DataFrame
) -> DataFrame:
    """Per table, its ``row_count`` and how many of its distinct ``days`` the date dimension holds."""
    rows = [
        table.selectExpr(
            f"{quoted(name)} AS table_name",
            f"{days.get(name, date_literal(None))} AS day",
            "1 AS one",
        )
        for name, table in stored.items()
    ]
    even_if_empty = create_literal_df(
        calendar.sparkSession, ["table_name"], [(name,) for name in stored]
    )
    return (
        union_by_name([*rows, even_if_empty])
        .groupBy("table_name", "day")
        .agg(*to_columns(count="count(one)"))
        .join(calendar.selectExpr("*", "calendar_date AS day"), "day", "left")
        .groupBy("table_name")
        .agg(*to_columns(row_count="sum(count)", days="count(calendar_date)"))
    )


def gold_models(
    vault: Vault, as_of: date
) -> dict[str, Callable[[PublishedSilver], DataFrame]]:
    """How each table of gold follows from silver. The date dimension follows from the facts instead."""
    return {
        "screen_sanctions": partial(screen_counterparties, names=vault),
        **{name: fact.table for name, fact in facts.build_daily_facts(as_of).items()},
        **{f"fact_{name}": fact.table for name, fact in facts.FACTS.items()},
        **{
            f"dim_{name}": partial(dimension.table, as_of=as_of)
            for name, dimension in DIMENSIONS.items()
        },
        "bridge_account_holder": account_holder_bridge,
    }


def build_gold(
    silver: PublishedSilver, vault: Vault, gold_root: str, as_of: date
) -> Build:
    """Write every dimension, the bridge, every fact and a date dimension that covers them; test; publish."""
    spark = silver.spark
    folder = storage.new_folder_path(gold_root)
    daily = facts.build_daily_facts(as_of)
    dated = daily | {f"fact_{name}": fact for name, fact in facts.FACTS.items()}
    days = {name: fact.day for name, fact in dated.items()}
    tables = gold_models(vault, as_of)
    of_few_months = [
        name
        for name, source in _FILE_LAYOUT_SOURCES.items()
        if silver.months(source) <= MAX_MONTHS_OF_A_TASK
    ]

    def write(name: str) -> tuple[str, DataFrame]:
        size = (
            storage.KEEP_PARTITIONING
            if name in (*daily, *of_few_months)
            else storage.UNKNOWN_SIZE
        )
        return name, storage.materialise_table(
            enforce_privacy_policy(tables[name](silver), name),
            f"{folder}/{name}",
            days.get(name),
            size,
        )

    def summarise() -> DataFrame:
        calendar = extend_date_dimension(
            spark, f"{folder}/dim_date", [stored[name] for name in dated]
        )
        return materialise(_summarise_tables(stored, days, calendar))

    stored = dict(for_each(spark, write, tables))
    summary, _ = run_concurrently(
        spark, summarise, lambda: _check_keys(stored, list(dated), folder)
    )
    return Build.publish(summary, folder)


def build_silver_and_gold(
    extracts: Extracts, lake_root: str, as_of: date, vault_root: str | None = None
) -> Build:
    """Store silver from the extracts taken whole, and gold from that. Without a vault, one is filled first."""
    key = token_key(extracts.spark)
    silver, vault = run_concurrently(
        extracts.spark,
        lambda: build_silver(ExtractBronze(extracts, key), f"{lake_root}/silver"),
        lambda: get_or_create_vault(extracts, key, vault_root),
    )
    return build_gold(silver, vault, f"{lake_root}/gold", as_of)


def rebuild_gold(
    spark: SparkSession,
    silver_root: str,
    vault_root: str,
    gold_root: str,
    *,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rebuild gold from the latest published silver; returns each table's rows and days."""
    lake_root = silver_root.rstrip("/").rpartition("/")[0] or "."
    silver = PublishedSilver.latest(load_bronze(spark, lake_root), silver_root)
    return build_gold(silver, Vault(spark, vault_root), gold_root, as_of).manifest()


def rebuild_lake(
    spark: SparkSession, lake_root: str, vault_root: str, *, as_of: date = AS_OF
) -> DataFrame:
    """Rebuild silver and gold from a lake's bronze, contract versions and erasures; returns gold's rows and days.

    A lake that publishes releases gets its next layers from a new release instead.
    """
    if storage.exists(spark, f"{lake_root}/releases"):
        raise ValueError(
            f"{lake_root} publishes releases, so no reader would see this build"
        )
    silver = build_silver(load_bronze(spark, lake_root), f"{lake_root}/silver")
    return build_gold(
        silver, Vault(spark, vault_root), f"{lake_root}/gold", as_of
    ).manifest()


def transform_gold(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Store silver and then the whole gold layer for a folder of extracts; returns each table's rows and days."""
    lake_root = lake_root or new_scratch_path(spark, "lake")
    return build_silver_and_gold(
        Extracts(spark, data_dir), lake_root, as_of, vault_root
    ).manifest()
