"""Test core banking change log ingestion and the resulting lake state. All data is synthetic."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest

from cofferlake.errors import PrivacyError, QualityError
from cofferlake.ingest import change_logs, extraction, jobs
from cofferlake.plans.backfill import backfill
from cofferlake.privacy.vault import Vault
from cofferlake.sources.contract_documents import serialise_contract
from cofferlake.sources.contracts import CARDS, CUSTOMERS, TRANSACTIONS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import DRIFT_LOG, Lake
from tests.bank import BankBuilder, expected_token
from tests.results import (
    Rows,
    assert_same_rows,
    read_parquet_bytes,
    get_physical_plan,
    read_parquet_as_text,
)

NULL = "null in a non-nullable column"
REPEAT = "primary key is duplicated within the batch"


def make_card_schema(key_type, **fields):
    return {
        "primary_key": "card_id",
        "columns": [{"name": "card_id", "type": key_type}],
        **fields,
    }


def build_bank():
    bank = BankBuilder()
    for hour, channel in [(12, None), (11, "web"), (11, "web"), (10, None)]:
        bank.add(
            "transactions", 1, updated_at=f"2026-07-20 {hour}:00", channel_code=channel
        )
    bank.add("transactions", 2, channel_code=None, value_date=None)
    bank.add("transactions", 3, channel_code="", is_deleted=True)
    bank.add(
        "customers",
        1,
        full_name="Vex Orlan",
        addresses=[None, {"address_line_1": "1 Nowhere Lane"}],
    )
    bank.add(
        "customers",
        2,
        day="2026-07-21",
        full_name="Refused Person",
        kyc_status_code=None,
    )
    bank.add("customers", 3, day="2026-07-21")
    bank.add("cards", 1, day="2026-07-21")
    bank.payload("contract", "c", "cards", make_card_schema("integer", version=1))
    bank.payload(
        "catalogue",
        "cards-20260720T000000-01",
        "cards",
        make_card_schema("integer", ingest_date="2026-07-20"),
    )
    bank.payload(
        "catalogue",
        "cards-20260721T000000-01",
        "cards",
        make_card_schema("bigint", ingest_date="2026-07-21"),
    )
    return bank


@pytest.fixture(scope="module")
def results(run_jobs):
    return run_jobs(build_bank(), "quarantine_core_records")


def test_keeps_latest_valid_row_and_quarantines_others_with_one_reason(results):
    assert results["quarantine_core_records"].pick(
        "record_key", "updated_at", "column_name", "reason", entity="transactions"
    ) == [
        (1, "2026-07-20 10:00:00", "transaction_id", REPEAT),
        (1, "2026-07-20 11:00:00", "transaction_id", REPEAT),
        (1, "2026-07-20 12:00:00", "channel_code", NULL),
        (2, "2026-07-20", "channel_code", NULL),
    ]


def test_load_resumes_is_idempotent_and_retries_failed_batch_after_contract_update(
    spark, results, extracts_of, key, tmp_path
):
    lake = Lake(spark, f"{tmp_path}/lake")
    vault = Vault(spark, f"{tmp_path}/vault")
    change_logs.stage_core(
        Extracts(spark, results.data_dir), lake, vault, key, last_day=date(2026, 7, 20)
    )
    assert lake.bronze_files(CUSTOMERS).count() == 1
    assert lake.bronze(CUSTOMERS).count() == 0

    registry = Rows.of(
        jobs.ingest_core_banking(
            spark, results.data_dir, lake_root=lake.root, vault_root=vault.root
        )
    )
    assert_same_rows(registry, results.restated("ingest_core_banking"))
    assert registry.pick("ingest_date", "status", "rows_read", entity="cards") == [
        ("2026-07-20", "registered", 0),
        ("2026-07-21", "failed", 0),
    ]
    customers = Rows.of(lake.bronze(CUSTOMERS))
    assert customers.pick("customer_id", "full_name") == [
        (1, expected_token("Vex Orlan")),
        (3, expected_token("Person 3")),
    ]
    lake_text = read_parquet_as_text(lake.root)
    vault_text = read_parquet_as_text(vault.root)
    assert all(
        value in vault_text and value not in lake_text
        for value in ("Vex Orlan", "1 Nowhere Lane")
    )
    assert "Refused Person" not in lake_text + vault_text

    files_before = read_parquet_bytes(str(tmp_path))
    backfill(spark, results.data_dir, lake.root, vault.root)
    assert read_parquet_bytes(str(tmp_path)) == files_before

    updated_bank = build_bank()
    updated_bank.payload(
        "contract",
        "c",
        "cards",
        make_card_schema("bigint", version=2, in_force_from="2026-07-21"),
    )
    assert (
        Rows.of(backfill(spark, extracts_of(updated_bank), lake.root, vault.root)).pick(
            "batch_id", status="failed"
        )
        == []
    )
    assert lake.bronze(CARDS).count() == 1
    assert read_parquet_bytes(str(tmp_path)).items() > files_before.items()


def test_incremental_extract_uses_overlap_window_and_monotonic_watermark(
    spark, extracts_of, tmp_path
):
    bank = BankBuilder()
    for transaction_id, update_time in enumerate(
        ["11:44:59.999999", "11:45", "12:00", "12:00:00.000001"]
    ):
        bank.add("transactions", transaction_id, updated_at=f"2026-08-03 {update_time}")
    source = Extracts(spark, extracts_of(bank)).table("transactions")
    lake = Lake(spark, str(tmp_path))

    def extract(df, day, log_path=f"{tmp_path}/log"):
        changes = extraction.extract_changes(
            df, TRANSACTIONS, lake, log_path, date(2026, 8, day)
        )
        return Rows.of(changes).pick("transaction_id", "is_overlap")

    assert extract(source.filter("transaction_id < 3"), 3) == [
        (0, False),
        (1, False),
        (2, False),
    ]
    assert extract(source.filter("false"), 4) == []
    with pytest.raises(Exception, match="unreachable"):
        extract(source, 5, "unreachable://log")
    assert extract(source, 5) == [(1, True), (2, True), (3, False)]
    log = Rows.of(spark.read.parquet(f"{tmp_path}/log"))
    assert log.pick("transaction_id", batch_id="transactions-20260805T000000-01") == [
        1,
        2,
        3,
    ]
    assert extract(source, 5) == [(2, True), (3, True)]
    log = Rows.of(spark.read.parquet(f"{tmp_path}/log"))
    assert log.pick("transaction_id", batch_id="transactions-20260805T000000-02") == [
        2,
        3,
    ]
    incremental_df = extraction.filter_changes_since(
        source, TRANSACTIONS, extraction.read_watermark(lake, TRANSACTIONS)
    )
    assert "GreaterThanOrEqual(updated_at" in get_physical_plan(incremental_df)


def test_contract_column_without_privacy_class_fails_load(spark, tmp_path):
    bank = BankBuilder()
    contract = make_card_schema("integer", version=2)
    contract["columns"].append({"name": "holder_name", "type": "text"})
    bank.payload("contract", "c", "cards", contract)
    cards_path = f"{bank.write(tmp_path)}/cards.parquet"
    pq.write_table(
        pq.read_table(cards_path).rename_columns({"card_bin": "holder_name"}),
        cards_path,
    )
    with pytest.raises(PrivacyError, match="holder_name"):
        jobs.ingest_core_banking(spark, str(tmp_path))


def test_batches_use_effective_contract_version_and_read_with_merged_schema(
    spark, extracts_of, tmp_path
):
    bank = BankBuilder()
    contract_v1 = serialise_contract(CARDS) | {"version": 1}
    for card_id, day in enumerate(["2026-07-31", "2026-08-01", "2026-08-02"]):
        bank.add("cards", card_id, day=day)
    log = (
        Extracts(spark, extracts_of(bank))
        .table("cards")
        .selectExpr("*", "'Vex Orlan' AS holder")
    )
    log.filter("card_id < 2").write.parquet(f"{tmp_path}/source/old")
    retyped = log.selectExpr(
        "* EXCEPT (issued_date)", "TIMESTAMP '2025-01-01 09:30:00Z' AS issued_date"
    )
    retyped.filter("card_id = 2").write.parquet(f"{tmp_path}/source/new")
    columns = [
        c | {"type": "TIMESTAMP"} if c["name"] == "issued_date" else c
        for c in contract_v1["columns"]
    ]

    def ingest(**column_attrs):
        new_column = {"name": "holder", "type": "STRING", **column_attrs}
        contract_v2 = contract_v1 | {
            "version": 2,
            "in_force_from": "2026-08-01",
            "columns": [*columns, new_column],
        }
        (tmp_path / "contracts").write_text(
            f"{json.dumps(contract_v1)}\n{json.dumps(contract_v2)}\n"
        )
        paths = (
            f"{tmp_path}/{name}" for name in ("source", "contracts", "lake", "vault")
        )
        return Rows.of(jobs.ingest_by_contract(spark, *paths)).pick(
            "ingest_date", "contract_version", "status"
        )

    with pytest.raises(PrivacyError, match="holder"):
        ingest()
    registry = ingest(privacy="identifier")
    lake = Lake(spark, f"{tmp_path}/lake")
    assert registry == [
        ("2026-07-31", 1, "registered"),
        ("2026-08-01", 2, "failed"),
        ("2026-08-02", 2, "registered"),
    ]
    assert Rows.of(lake.bronze(CARDS)).pick("card_id", "holder", "issued_date") == [
        (0, None, "2025-01-01"),
        (2, expected_token("Vex Orlan"), "2025-01-01 09:30:00"),
    ]
    drift = Rows.of(lake.control(DRIFT_LOG, "core")).pick(
        "contract_version", "column_name", "kind"
    )
    assert drift == [(1, "holder", "additive"), (2, "issued_date", "type_changed")]
    files_before = read_parquet_bytes(str(tmp_path))
    assert (
        ingest(privacy="identifier") == registry
        and read_parquet_bytes(str(tmp_path)) == files_before
    )
    with pytest.raises(QualityError, match="recorded"):
        ingest(privacy="non_personal")
