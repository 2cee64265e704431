"""Test that daily facts joined to dimensions by period reference the version valid at each day's last second."""

from dataclasses import replace
from functools import partial

import pytest

from cofferlake.gold import balances, loans
from cofferlake.gold.facts import Fact, UnpartitionedDailyFact, build_daily_facts
from cofferlake.operators import staging
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.settings import AS_OF
from cofferlake.silver.layer import Silver
from tests.bank import BankBuilder
from tests.results import Rows, assert_same_rows, sum_plan_metric

BALANCES = build_daily_facts(AS_OF)["account_balance_daily"]


@pytest.fixture(scope="module")
def silver(spark, extracts_of):
    bank = BankBuilder()
    bank.add("accounts", 2, opened_date="2020-01-01", currency_code="XXX")
    timestamps = [
        "07-20",
        "07-31 23:59:59",
        "08-02 23:59:59.000001",
        "08-05 09:00",
        "08-05 10:00",
        "08-10",
        "09-01 12:00",
    ]
    for ts in timestamps:
        bank.add(
            "accounts",
            1,
            opened_date="2020-01-01",
            updated_at=f"2026-{ts}",
            is_deleted=ts == "08-10",
        )
    for transaction_id, day in enumerate(["2021-01-15", "2026-07-31", "2026-08-12"]):
        bank.add("transactions", transaction_id, booked_at=day, transaction_amount=10)
    installment = {
        "due_date": "2026-07-25",
        "due_amount": 40,
        "paid_amount": 40,
        "paid_at": "2026-08-04",
    }
    bank.add(
        "loan_applications",
        1,
        loan_id=1,
        disbursed_date="2026-06-25",
        principal_amount=100,
        installments=[installment],
    )
    return Silver.over_extracts(spark, extracts_of(bank))


def test_period_join_matches_daily_join_rows_and_lineage(silver):
    build_daily_rows = partial(balances.daily_account_balances, as_of=AS_OF)
    baseline_fact = replace(
        Fact(**vars(BALANCES)),
        rows=build_daily_rows,
        columns=tuple(build_daily_rows(silver).columns),
    )
    actual, expected = (
        enforce_privacy_policy(fact.table(silver), "balances")
        for fact in (BALANCES, baseline_fact)
    )
    assert_same_rows(rows := Rows.of(actual), Rows.of(expected))
    assert len(rows.pick("balance_date", account_sk=-1)) == 22
    assert [field.metadata for field in actual.schema] == [
        field.metadata for field in expected.schema
    ]


def test_large_dimension_join_does_not_shuffle_daily_rows(silver, monkeypatch):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ROWS", 0)
    df = BALANCES.table(silver)
    assert len(Rows.of(df)) > 10 * sum_plan_metric(df, "shuffleRecordsWritten") > 0


def test_daily_rows_per_task_are_bounded(silver, monkeypatch):
    monkeypatch.setattr(balances, "DAYS_PER_TASK", 200, raising=False)
    rows_per_task = (
        BALANCES.table(silver)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    assert max(Rows.of(rows_per_task).pick("count")) < 250


def test_loan_days_past_due_increase_daily_within_period(silver):
    fact = build_daily_facts(AS_OF)["loan_balance_daily"]
    build_daily_rows = partial(loans.daily_loan_balances, as_of=AS_OF)
    baseline_fact = replace(
        Fact(**vars(fact)),
        rows=lambda layer: build_daily_rows(layer.current("loan_applications")),
        columns=loans.LOAN_BALANCE_COLUMNS,
    )
    actual, expected = (
        enforce_privacy_policy(spec.table(silver), "loans")
        for spec in (fact, baseline_fact)
    )
    assert_same_rows(rows := Rows.of(actual), Rows.of(expected))
    assert rows.pick("days_past_due")[-10:] == list(range(10))
    assert [field.metadata for field in actual.schema] == [
        field.metadata for field in expected.schema
    ]


@pytest.mark.parametrize("name", ["account_balance_daily", "loan_balance_daily"])
def test_unpartitioned_daily_fact_skips_repartition_by_month(silver, name):
    partitioned = build_daily_facts(AS_OF)[name].table(silver)
    unpartitioned = build_daily_facts(AS_OF, UnpartitionedDailyFact)[name].table(silver)
    assert_same_rows(Rows.of(unpartitioned), Rows.of(partitioned))
    assert sum_plan_metric(unpartitioned, "shuffleRecordsWritten") < sum_plan_metric(
        partitioned, "shuffleRecordsWritten"
    )
