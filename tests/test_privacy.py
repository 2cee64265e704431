"""Tests for the token vault, erasure, leak detection, name matching and the customer snapshot. All PII is synthetic."""

import json

import pyarrow.parquet as pq
import pytest
from cofferlake.gold.jobs import export_gold_snapshot
from cofferlake.matching.jobs import screen_sanctions
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.staging import measure
from cofferlake.privacy import leaks
from cofferlake.privacy.vault import Vault
from cofferlake.sources import storage
from tests.bank import BankBuilder, make_sanctions_line, expected_token
from tests.results import (
    Rows,
    read_parquet_bytes,
    sum_plan_metric,
    read_parquet_as_text,
)

SPECIAL_CHARS_NAME = ' Zoë "Vex" Orl\t'
TYPO_CHAIN = [
    "Brandolf Quexley",
    "Brandolf Quexlin",
    "Trandolf Quexlin",
    "Trendolf Quexlin",
]


def test_values_too_short_to_search_are_reported(spark):
    entries_df = spark.sql(
        "SELECT * FROM VALUES ('t1', 'Listed Name'), ('t2', 'a@b.c') AS entries(token, raw_value)"
    )
    assert Rows.of(leaks.find_unsearchable_tokens(entries_df)).pick("token") == ["t2"]


def references(spark, **counts):
    """Build a DataFrame with the given number of distinct identifier values for each entity."""
    return union_by_name(
        spark.range(count).selectExpr(
            f"'{entity}' AS entity",
            "'reference' AS column_name",
            "entity || id AS value",
            "'first' AS batch_id",
            "DATE '2026-07-20' AS ingest_date",
        )
        for entity, count in counts.items()
    )


def test_small_load_finds_existing_values_without_shuffling_vault(
    spark, key, tmp_path, monkeypatch
):
    session = spark.newSession()
    shuffle_record_counts = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def measure_spy(df, **aggregates):
        df.collect()
        shuffle_record_counts.append(sum_plan_metric(df, "shuffleRecordsWritten"))
        return measure(df, **aggregates)

    vault = Vault(session, str(tmp_path))
    vault.add(references(session, cards=20_000), key)
    monkeypatch.setattr("cofferlake.privacy.vault.measure", measure_spy)
    vault.add(references(session, cards=5, accounts=3), key)
    assert 0 < sum(shuffle_record_counts) < 100 and vault.entries().count() == 20_003


def count_scanned_files(vault, *values):
    tokens_df = create_literal_df(
        vault.spark, ["token"], [(expected_token(value),) for value in values]
    )
    return len(
        [
            path
            for path in vault.entries_near(tokens_df).inputFiles()
            if "/entries/" in path
        ]
    )


@pytest.mark.parametrize("files", [10, 100])
def test_small_load_and_erasure_prune_files_regardless_of_vault_size(
    spark, key, tmp_path, files
):
    vault = Vault(spark, str(tmp_path), entries_per_file=100)
    values = ("cards0", "cards1", "accounts0")
    vault.add(references(spark, cards=100 * files), key)
    assert count_scanned_files(vault, *values) <= 3
    # Corrupt every file whose min/max range excludes these tokens, so the test fails if one is read.
    for path in read_parquet_bytes(f"{tmp_path}/entries"):
        file_tokens = pq.ParquetFile(path).read()["token"].to_pylist()
        if not any(
            min(file_tokens) <= expected_token(value) <= max(file_tokens)
            for value in values
        ):
            path.write_bytes(b"corrupt")
    vault.add(references(spark, cards=2, accounts=1), key)
    vault.erase(make_data_subject(spark, "cards1"))
    resolved_df, unresolved_count = vault.resolve(
        union_by_name(make_data_subject(spark, value) for value in values), "a test"
    )
    assert (Rows.of(resolved_df).pick("raw_value"), unresolved_count) == (
        ["accounts0", "cards0"],
        1,
    )


@pytest.fixture
def numbered_vault(spark, key, tmp_path):
    """Return a vault with 200 values, stored 10 per file."""
    vault = Vault(spark, str(tmp_path), entries_per_file=10)
    lineage_exprs = (
        "current_date() AS ingest_date",
        "'e' AS entity",
        "'b' AS batch_id",
        "'c' AS column_name",
    )
    vault.add(
        spark.range(200).selectExpr("'value ' || id AS value", *lineage_exprs), key
    )
    return vault


def make_data_subject(spark, value):
    return spark.sql(
        f"SELECT 1L AS customer_id, '{expected_token(value)}' AS token, false AS is_shared"
    )


def test_small_erasure_rewrites_one_file(spark, numbered_vault):
    before = read_parquet_bytes(numbered_vault.root)
    numbered_vault.erase(make_data_subject(spark, "value 7"))
    assert (
        len(before) >= 20
        and len(before.items() - read_parquet_bytes(numbered_vault.root).items()) == 1
    )


@pytest.mark.parametrize(
    "failing",
    [(Vault, "_append"), (storage, "remove_own_file")],
    ids=["switch", "removal"],
)
def test_failed_erasure_loses_no_data_and_completes_on_next_erasure(
    spark, numbered_vault, monkeypatch, failing
):
    def get_retained_values():
        return Rows.of(
            numbered_vault.entries().filter("raw_value NOT IN ('value 7', 'value 8')")
        ).pick("raw_value")

    before = get_retained_values()
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(*failing, None)
        numbered_vault.erase(make_data_subject(spark, "value 7"))
    assert get_retained_values() == before
    numbered_vault.erase(make_data_subject(spark, "value 8"))
    assert Rows.of(numbered_vault.entries()).pick("raw_value") == before
    assert read_parquet_as_text(numbered_vault.root).count("'value ") == 198


def test_screening_does_not_checkpoint_names_or_trigrams(
    spark, extracts_of, monkeypatch
):
    bank = BankBuilder()
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    bank.add("payments", 1, counterparty_name="Vex Orlan")
    bank.snapshot(1, "v1", make_sanctions_line("e"))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(result := checkpoint(df)) or result,
    )
    assert screen_sanctions(spark, extracts_of(bank)).count() == 1
    assert not any(
        "grams" in df.columns or "orlan" in repr(df.collect()).lower()
        for df in checkpointed_dfs
    )
