"""Test shuffle volume and skew in the silver and gold build. All data is synthetic."""

import pytest

from cofferlake.operators.temporal import interval_join
from cofferlake.plans.gold_build import build_silver_and_gold
from cofferlake.quality.table_checks import find_duplicate_ids
from cofferlake.settings import AS_OF
from cofferlake.sources import storage
from cofferlake.sources.extracts import Extracts
from tests.bank import BankBuilder, make_clearing_file, make_detail_line
from tests.results import Rows, sum_plan_metric

NUM_ROWS = 2_000


@pytest.fixture(scope="module")
def written(spark, extracts_of, tmp_path_factory):
    """Build silver and gold and return the DataFrame planned for each write, keyed by table name."""
    bank = BankBuilder()
    bank.customer_with_account(1)
    bank.add("cards", 1)
    for key in [*range(NUM_ROWS), 3]:
        bank.add("transactions", key, is_deleted=key == 4)
    bank.add("transactions", 1, "2026-07-21", transaction_amount=77)
    bank.add("transactions", 2, "2026-07-21", is_deleted=True)
    bank.delivery(
        1,
        "2026-08-03 05:00",
        make_clearing_file(
            make_detail_line("TR1"), make_detail_line("TR2"), "T,net,EUR,2,20.0000"
        ),
    )
    plans, original_write = {}, storage.write_table

    def spy_write_table(df, path, folders=(), size=storage.UNKNOWN_SIZE):
        plans[path.rpartition("/")[2]] = size.arrange(df, folders)
        return original_write(df, path, folders, size)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "write_table", spy_write_table)
        build_silver_and_gold(
            Extracts(spark, extracts_of(bank)),
            str(tmp_path_factory.mktemp("lake")),
            AS_OF,
        )
    return plans


def test_facts_with_few_month_partitions_are_not_shuffled_on_write(written):
    assert written["fact_transactions"].count() == NUM_ROWS - 2
    assert (
        sum_plan_metric(written["fact_transactions"], "shuffleRecordsWritten")
        < NUM_ROWS / 10
    )


def test_null_join_keys_do_not_skew_interval_join(spark):
    facts = spark.range(300_000).selectExpr(
        "IF(id = 0, 1L, NULL) AS card_id", "xxhash64(id) AS at"
    )
    versions = spark.range(5).selectExpr(
        "id AS card_id", "0L AS valid_from", "9L AS valid_to", "id AS version"
    )
    joined = interval_join(facts, versions.hint("merge"), "card_id", "at")
    assert joined.selectExpr("spark_partition_id()").distinct().count() > 1


def test_finds_duplicate_ids_without_shuffling_every_id(spark):
    extra_rows = spark.sql(
        "VALUES (-1L, 'a'), (63L, 'a'), (63L, 'a'), (64L, 'b'), (NULL, 'a'), (NULL, 'a'), (NULL, 'b')"
    )
    duplicates = find_duplicate_ids(
        spark.range(-NUM_ROWS, NUM_ROWS)
        .selectExpr("id", "'a' AS batch")
        .union(extra_rows),
        ["batch"],
        "id",
    )
    assert Rows.of(duplicates).pick("batch", "id", "count") == [
        ("a", None, 2),
        ("a", -1, 2),
        ("a", 63, 3),
    ]
    assert sum_plan_metric(duplicates, "shuffleRecordsWritten") < NUM_ROWS / 5


def test_silver_deduplication_shuffles_only_duplicate_keys(written):
    df = written["silver_transactions"]
    amounts = Rows.of(df).pick("transaction_id", "transaction_amount")
    assert amounts == [
        (key, 77 if key == 1 else -10) for key in range(NUM_ROWS) if key not in (2, 4)
    ]
    assert sum_plan_metric(df, "shuffleRecordsWritten") < NUM_ROWS / 10


def test_settlement_join_does_not_shuffle_unmatched_transactions(written):
    df = written["silver_card_settlements"]
    lines = Rows.of(df).pick("transaction_reference", "transaction_id", "card_id")
    assert lines == [("TR1", 1, 1), ("TR2", None, 1)]
    assert sum_plan_metric(df, "shuffleRecordsWritten") < NUM_ROWS / 10
