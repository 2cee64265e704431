"""Test that landing deduplicates only keys that occur more than once in a batch."""

from cofferlake.ingest.change_logs import (
    get_latest_valid_rows,
    find_duplicate_keys,
    extract_row_metadata,
)
from cofferlake.operators.rows import union_by_name
from cofferlake.quality import lineage
from cofferlake.sources.contracts import TRANSACTIONS
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake
from tests.bank import BankBuilder
from tests.results import Rows, assert_same_rows, sum_plan_metric


def test_unique_keys_are_not_shuffled(spark, extracts_of):
    bank = BankBuilder()
    for key in range(300):
        bank.add("transactions", key)
    bank.add("transactions", 1, updated_at="2026-07-20 08:00")
    bank.add("transactions", 2, updated_at="2026-07-20 08:00", account_id=None)
    bank.add("transactions", 3, "2026-07-21")
    change_log = (
        Extracts(spark, extracts_of(bank))
        .table("transactions")
        .selectExpr("*", "'transactions' AS entity")
    )
    duplicate_keys, duplicate_count = find_duplicate_keys(
        extract_row_metadata({"transactions": change_log})
    )
    deduplicated_df = get_latest_valid_rows(change_log, TRANSACTIONS, duplicate_keys)
    assert_same_rows(
        Rows.of(deduplicated_df),
        Rows.of(get_latest_valid_rows(change_log, TRANSACTIONS)),
    )
    assert (
        sum_plan_metric(deduplicated_df, "shuffleRecordsWritten")
        == duplicate_count
        == 2
    )


def test_single_window_distinguishes_reread_deleted_and_superseded_rows(
    spark, extracts_of
):
    bank = BankBuilder()
    for key in (1, 1, 2, 3):
        bank.add("transactions", key)
    bank.add("transactions", 1, "2026-07-21", updated_at="2026-07-20")
    bank.add("transactions", 2, "2026-07-21", is_deleted=True)
    bank.add("transactions", 3, "2026-07-21")
    for day, balance in (("2026-07-20", 1), ("2026-07-21", 2)):
        bank.add("cards", 1, day)
        bank.add("accounts", 1, day, current_balance_amount=balance)
    rows = Rows.of(
        union_by_name(
            lineage._build_expected_rows(
                Extracts(spark, extracts_of(bank)).core_logs(), Lake.at(spark)
            )
        )
    )
    stage_counts = {
        entity: [
            len(rows.pick("batch_id", entity=entity, **{stage: True}))
            for stage in lineage._PIPELINE_STAGES
        ]
        for entity in ("transactions", "cards", "accounts")
    }
    assert stage_counts == {
        "transactions": [7, 7, 6, 5, 4, 2],
        "cards": [2] * 6,
        "accounts": [2, 2, 2, 2, 2, 1],
    }
