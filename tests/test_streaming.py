"""Streaming results match batch results regardless of how the input is split, ordered or replayed."""

import random
from collections import Counter
from decimal import Decimal

import pytest
from cofferlake.silver.layer import Silver
from cofferlake.sources.extracts import Extracts
from cofferlake.streaming.jobs import (
    TRANSACTION_CHANGE_COLUMNS,
    stream_settlement_breaks,
    stream_posted_totals,
)
from cofferlake.streaming.posted_totals import PostedTotals
from cofferlake.streaming.state_store import UpsertStream
from tests.bank import BankBuilder, make_clearing_file
from tests.results import Rows, assert_same_rows, read_parquet_bytes


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    for transaction_id in (1, 2, 3, 4):
        bank.add("transactions", transaction_id, account_id=transaction_id)
    bank.add("transactions", 1, day="2026-09-02", is_deleted=True)
    bank.add("transactions", 1, day="2026-08-02", transaction_amount=-11)
    bank.add("transactions", 2, day="2026-08-02", account_id=3, transaction_amount=25)
    bank.add(
        "transactions",
        4,
        day="2026-09-02",
        updated_at="2026-08-01",
        account_id=4,
        transaction_amount=-1,
    )
    bank.add(
        "transactions",
        4,
        day="2026-08-02",
        updated_at="2026-08-01",
        account_id=4,
        transaction_amount=-2,
    )
    bank.add("transactions", 5, is_deleted=True)
    bank.add("transactions", 5, day="2026-08-02", transaction_status_code="pending")
    return run_jobs(bank, "stream_posted_totals", "stream_latest_transactions")


def test_late_stale_row_does_not_overwrite_or_undelete_record(results):
    latest = results["stream_latest_transactions"].pick(
        "transaction_id", "transaction_amount"
    )
    assert latest == [(2, 25), (3, -10), (4, -2), (5, -10)]


def test_totals_retract_moved_or_deleted_transactions(results):
    totals = results["stream_posted_totals"].pick(
        "account_id", "transactions", "money_in", "money_out"
    )
    assert totals == [(3, 2, 25, 10), (4, 1, 0, 2)]


def test_increment_updates_only_its_own_state_store_keys_after_crash(spark, tmp_path):
    columns = {
        "id": "BIGINT",
        "updated_at": "TIMESTAMP",
        "batch_id": "STRING",
        "is_deleted": "BOOLEAN",
    }
    state = UpsertStream(spark, str(tmp_path), ["id"], columns)

    def write_batch(batch_id, num_keys, seconds_expr):
        version_exprs = (
            f"timestamp_seconds({seconds_expr}) AS updated_at",
            f"'{batch_id}' AS batch_id",
        )
        df = spark.range(num_keys).selectExpr(
            "id", *version_exprs, f"id = 0 AND '{batch_id}' = 'a' AS is_deleted"
        )
        df.write.parquet(f"{tmp_path}/inbound/{batch_id}")

    def apply_and_crash(latest_df, increment):
        state.apply(latest_df, increment)
        raise RuntimeError("lost before saving progress")

    write_batch("a", 20_000, 1)
    with pytest.raises(Exception, match="lost before saving progress"):
        state.inbound().catch_up(apply_and_crash)
    # Deliberately corrupt the stored table so that any read of it during the next increment fails.
    for path in (original_files := read_parquet_bytes(f"{tmp_path}/state")):
        path.write_bytes(b"corrupt")
    write_batch("b", 3, "id")
    (
        query := state.inbound().stream(state.apply).trigger(availableNow=True).start()
    ).awaitTermination()
    (store,) = query.lastProgress["stateOperators"]
    assert (
        query.lastProgress["numInputRows"],
        store["numRowsUpdated"],
        store["numRowsTotal"],
    ) == (3, 3, 20_000)
    for path, data in original_files.items():
        path.write_bytes(data)
    for maybe_compact in (lambda: None, state.table.compact):
        maybe_compact()
        assert Rows.of(state.current().filter("id < 4")).pick("id", "batch_id") == [
            (1, "a"),
            (2, "b"),
            (3, "a"),
        ]
    assert len({path.rpartition("/")[0] for path in state.current().inputFiles()}) == 1


def test_reapplying_increment_after_crash_is_idempotent(spark, results, tmp_path):
    statuses_df = Silver.over_extracts(spark, results.data_dir).codes(
        "transaction_statuses"
    )
    totals = PostedTotals(spark, str(tmp_path), TRANSACTION_CHANGE_COLUMNS, statuses_df)
    inbound = totals.inbound()
    Extracts(spark, results.data_dir).table("transactions").write.parquet(
        f"{inbound.folder}/first"
    )

    def apply_and_crash(batch_df, increment):
        totals.apply(batch_df, increment)
        raise RuntimeError("lost before saving progress")

    with pytest.raises(Exception, match="lost before saving progress"):
        inbound.catch_up(apply_and_crash)
    inbound.catch_up(totals.apply)
    assert_same_rows(Rows.of(totals.current()), results["stream_posted_totals"])


def make_posted_totals(spark, root):
    statuses_df = spark.sql(
        "VALUES ('posted', true), ('pending', false) AS codes(code, is_posted)"
    )
    return PostedTotals(
        spark, str(root), TRANSACTION_CHANGE_COLUMNS, statuses_df, partitions=2
    )


def deliver_changes(spark, folder, changes):
    """Write (id, microsecond, batch, account, amount, status, is_deleted) rows as one increment."""
    schema = (
        "transaction_id long, micros long, batch_id string, account_id long, transaction_amount decimal(18,4), "
        "transaction_status_code string, is_deleted boolean"
    )
    extra_exprs = (
        "timestamp_micros(micros) AS updated_at",
        "'EUR' AS transaction_currency_code",
    )
    spark.createDataFrame(changes, schema).selectExpr("*", *extra_exprs).write.parquet(
        str(folder)
    )


def test_totals_match_full_recomputation_after_each_increment(spark, tmp_path):
    rng = random.Random(0)
    totals = make_posted_totals(spark, tmp_path)
    seen = []
    keys = [*range(-70, 70), -(2**63), 2**63 - 1, *[5] * 70]
    amounts = [
        Decimal(text)
        for text in (
            "0",
            "0.0001",
            "-12.5",
            "99999999999999.9999",
            "-99999999999999.9999",
        )
    ]
    versions = {
        (rng.choice(keys), rng.randint(-20, 20), rng.choice(["a", "a-1", "b", "é"]))
        for _ in range(900)
    }
    outcomes = [("posted", False)] * 3 + [
        ("posted", True),
        ("pending", False),
        ("unknown", False),
    ]
    log = [
        (*version, rng.randint(1, 9), rng.choice(amounts), *rng.choice(outcomes))
        for version in sorted(versions)
    ]
    for increment in range(3):
        seen += (new_changes := rng.choices(log, k=400))
        deliver_changes(
            spark,
            tmp_path / "inbound" / str(increment),
            [*new_changes, (None, *log[0][1:])],
        )
        totals.inbound().catch_up(totals.apply)
        latest_by_id, expected = {}, {}
        for change in sorted(seen, key=lambda change: (-change[1], change[2])):
            latest_by_id.setdefault(change[0], change[3:])
        for account, amount, status, is_deleted in latest_by_id.values():
            if status == "posted" and not is_deleted:
                expected.setdefault(account, Counter()).update(
                    n=1, money_in=max(amount, 0), money_out=max(-amount, 0)
                )
        actual = Rows.of(totals.current()).pick(
            "account_id", "transactions", "money_in", "money_out"
        )
        assert actual == [
            (account, *sums.values()) for account, sums in sorted(expected.items())
        ]


def test_small_totals_increment_updates_one_page_without_reading_stored_table(
    spark, tmp_path
):
    totals = make_posted_totals(spark, tmp_path)
    one = Decimal(1)
    deliver_changes(
        spark,
        tmp_path / "inbound/a",
        [(n, 0, "a", n % 1000, one, "posted", False) for n in range(32_000)],
    )
    totals.inbound().catch_up(totals.apply)
    # Deliberately corrupt the stored table so that any read of it during the next increment fails.
    for path in (original_files := read_parquet_bytes(totals.table.root)):
        path.write_bytes(b"corrupt")
    moved = (7, 1, "b", 8, -one, "posted", False)
    duplicate = (9_000, 0, "b", 0, one, "posted", False)
    deliver_changes(spark, tmp_path / "inbound/b", [moved, duplicate])
    (
        query := totals.inbound()
        .stream(totals.apply)
        .trigger(availableNow=True)
        .start()
    ).awaitTermination()
    stores = [
        (store["numRowsUpdated"], store["numRowsTotal"])
        for store in query.lastProgress["stateOperators"]
    ]
    assert sorted(stores) == [(1, 500), (2, 1000)]
    for path, data in original_files.items():
        path.write_bytes(data)
    written = Rows.of(totals.table.last_load()).pick(
        "account_id", "transactions", "money_in", "money_out"
    )
    assert (
        written == [(7, 31, 31, 0), (8, 33, 32, 1)] and totals.current().count() == 1000
    )


def test_replay_into_same_root_resumes_without_duplicates(spark, results, tmp_path):
    for _ in range(2):
        totals_df = stream_posted_totals(
            spark, results.data_dir, increment_ends=(), stream_root=str(tmp_path)
        )
        assert_same_rows(Rows.of(totals_df), results["stream_posted_totals"])


def test_each_clearing_file_recomputes_breaks_for_its_settlement_date(
    spark, extracts_of, tmp_path
):
    bank = BankBuilder()
    cash_entry = {
        "gl_account_code": "1000",
        "amount": -50_000,
        "entry_currency_code": "EUR",
    }
    bank.add("cards", 1)
    bank.add("transactions", 1, card_id=1)
    posting = {
        "source_entity_code": "transaction",
        "source_entity_id": 1,
        "posting_date": "2026-08-02",
    }
    bank.add("gl_transactions", 1, **posting, entries=[cash_entry])
    ledger_dir = extracts_of(bank)
    roots = [f"{tmp_path}/{name}" for name in ("inbound", "lake", "vault")]

    def ingest_files(*files):
        for number, lines in files:
            (
                folder := tmp_path
                / "inbound"
                / f"delivery_id={number}"
                / f"received_at={number}"
            ).mkdir(parents=True)
            (folder / "made-up.csv").write_text("\n".join(lines))
        return Rows.of(stream_settlement_breaks(spark, *roots, ledger_dir=ledger_dir))

    ingest_files(
        (1, make_clearing_file()),
        (2, make_clearing_file("T,net,EUR,1,49990", "T,net,USD,1,5", revision=2)),
    )
    break_log = ingest_files(
        (3, make_clearing_file("T,net,EUR,1,49000", revision=4)),
        (4, make_clearing_file("T,net,EUR,1,7", revision=3)),
        (5, make_clearing_file("T,net,EUR,1,1000", "T,net,USD,1,0", sequence=2)),
    )
    assert break_log.pick(
        "delivery_id",
        "settlement_currency",
        "difference",
        "severity",
        "previous_severity",
    ) == [
        (1, "EUR", -50_000, "error", None),
        (2, "EUR", -10, "warn", "error"),
        (2, "USD", 5, "error", None),
        (3, "EUR", -1_000, "error", "warn"),
        (4, "EUR", -1_000, "error", "error"),
        (5, "EUR", 0, "none", "error"),
        (5, "USD", 0, "none", None),
    ]
