"""Test boundary conditions in the data marts' business rules."""

from decimal import Decimal

import pytest
from tests.bank import BankBuilder, make_clearing_file

# Currency -> (clearing file total, ledger total, expected severity).
SETTLEMENT_BREAKS = {
    "AAA": ("1000", "1000", "none"),
    "BBB": ("1000", "999.0001", "warn"),
    "CCC": ("1000", "999", "error"),
    "DDD": ("-1000", "-999.5", "warn"),
    "EEE": ("900000", "899900", "error"),
    "FFF": ("0", "0.0001", "error"),
}


def add_cash_deposits(bank):
    bank.customer_with_account(1)
    deposits = [
        ("03-01", 4000),
        ("03-04", 10_000),
        ("03-04", 3000),
        ("03-07", 3000),
        ("03-08", 3999),
    ]
    for transaction_id, (day, amount) in enumerate(deposits, start=100):
        bank.add(
            "transactions",
            transaction_id,
            transaction_type_code="agent_deposit",
            booked_at=f"2026-{day}",
            transaction_amount=amount,
        )


def add_joint_account(bank):
    bank.add("accounts", 2, country_code="FR")
    bank.add("cards", 2, account_id=2)
    bank.add(
        "account_holders", 2, account_id=2, customer_id=2, ownership_weight="0.33333333"
    )
    bank.add(
        "account_holders",
        3,
        account_id=2,
        customer_id=3,
        ownership_weight="0.66666667",
        holder_role_code="joint",
    )
    bank.code("merchants", "shop", mcc_code="1", country_code="DE")
    bank.code("mcc_codes", "1", category="food", band_code="low")
    bank.code("countries", "DE", region_code="home")
    rate_key = {
        "product_class_code": "consumer",
        "region_code": "home",
        "band_code": "low",
    }
    bank.code(
        "interchange_rates", "old", **rate_key, rate=0.01, valid_from_date="2020-01-01"
    )
    bank.code(
        "interchange_rates", "new", **rate_key, rate=0.002, valid_from_date="2026-05-01"
    )
    bank.code(
        "interchange_rates",
        "undecided",
        **rate_key,
        rate=None,
        valid_from_date="2026-07-15",
    )
    for transaction_id, (day, amount) in enumerate(
        [("05-01", -1000), ("05-02", 100), ("07-01", -50), ("07-15", -50)], start=200
    ):
        purchase = {
            "card_id": 2,
            "merchant_code": "shop",
            "booked_at": f"2026-{day}",
            "transaction_amount": amount,
        }
        bank.add("transactions", transaction_id, account_id=2, **purchase)
    bank.add(
        "transactions",
        210,
        account_id=2,
        transaction_type_code="account_fee",
        booked_at="2026-05-31",
    )
    bank.add(
        "transactions",
        211,
        account_id=2,
        transaction_type_code="account_fee",
        booked_at="2026-06-30",
    )


def add_logins(bank):
    bank.customer_with_account(4, country_code="IT")
    sessions = [
        ("01-01 10:00", "failed"),
        ("02-01 10:00", "success"),
        ("05-02 10:00", "success"),
        ("07-31 10:00:01", "success"),
    ]
    for i, (started_at, outcome) in enumerate(sessions):
        bank.add(
            "login_sessions",
            i,
            customer_id=4,
            started_at=f"2025-{started_at}",
            login_outcome_code=outcome,
        )
    for i, booked_at in enumerate(
        ["02-01 10:00", "05-02 11:00", "08-01 10:00", "08-01 10:00:01"], start=400
    ):
        bank.add("transactions", i, account_id=4, booked_at=f"2025-{booked_at}")


def add_late_loans(bank):
    for loan_id, paid_at in [(1, "2025-06-01"), (2, "2025-05-31")]:
        installment = {
            "due_date": "2025-03-02",
            "due_amount": 10,
            "paid_amount": 10,
            "paid_at": paid_at,
        }
        loan = {
            "loan_id": loan_id,
            "disbursed_date": "2025-02-01",
            "principal_amount": 100,
            "installments": [installment],
        }
        bank.add("loan_applications", loan_id, **loan)
    bank.add(
        "loan_applications",
        3,
        loan_id=3,
        disbursed_date="2025-09-19",
        principal_amount=0,
        written_off_date="2025-10-01",
    )
    bank.add("loan_applications", 4, loan_application_status_code="rejected")
    bank.add("loan_applications", 5, loan_application_status_code="withdrawn")


def add_alerts(bank):
    base_alert = {"fraud_rule_code": "rule", "alerted_at": "2026-06-30 23:00"}
    alerts = [
        {
            **base_alert,
            "fraud_disposition_code": "fraud",
            "dispositioned_at": "2026-08-01",
        },
        {
            **base_alert,
            "fraud_disposition_code": "dismissed",
            "dispositioned_at": "2026-05-01",
        },
        {**base_alert, "fraud_disposition_code": "dismissed"},
        None,
    ]
    bank.add("transactions", 500, account_id=9, fraud_alerts=alerts)


def add_settlement_breaks(bank):
    trailers = [
        f"T,net,{currency},1,{file_total}"
        for currency, (file_total, _, _) in SETTLEMENT_BREAKS.items()
    ]
    bank.delivery(1, "2026-08-03", make_clearing_file(*trailers))
    entries = [
        {
            "gl_account_code": "1000",
            "amount": -Decimal(ledger_total),
            "entry_currency_code": currency,
        }
        for currency, (_, ledger_total, _) in SETTLEMENT_BREAKS.items()
    ]
    for gl_transaction_id, (day, source) in enumerate(
        [("02", "transaction"), ("02", "payment"), ("03", "transaction")]
    ):
        source_fields = {"source_entity_code": source, "source_entity_id": 200}
        bank.add(
            "gl_transactions",
            gl_transaction_id,
            posting_date=f"2026-08-{day}",
            entries=entries,
            **source_fields,
        )


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    for add in (
        add_cash_deposits,
        add_joint_account,
        add_logins,
        add_late_loans,
        add_alerts,
        add_settlement_breaks,
    ):
        add(bank)
    return run_jobs(
        bank,
        "revenue_per_customer",
        "settlement_reconciliation",
        "interchange_revenue",
        "device_risk",
        "structuring_candidates",
        "account_activity",
        "underwriting",
        "delinquency",
        "alert_performance",
    )


def test_structuring_uses_seven_day_window_and_excludes_deposits_at_threshold(results):
    assert results["structuring_candidates"].pick(
        "window_end", "deposits", "total_eur"
    ) == [("2026-03-07", 3, 10_000)]


def test_growth_compares_with_previous_calendar_month(results):
    activity = results["account_activity"].pick(
        "month", "previous_accounts", "growth", country_code="FR"
    )
    assert activity == [("2026-05-01", 0, None), ("2026-07-01", 0, None)]


def test_interchange_subtracts_refunds_and_null_rate_makes_monthly_total_null(results):
    assert results["interchange_revenue"].pick(
        "month", "unpriced", "priced_eur", "interchange_eur"
    ) == [
        ("2026-05-01", 0, Decimal("1.8"), Decimal("1.8")),
        ("2026-07-01", 1, Decimal("0.1"), None),
    ]


def test_joint_account_revenue_is_allocated_by_ownership_weight(results):
    assert results["revenue_per_customer"].pick(
        "month", "customer_id", "fee_eur", "revenue_eur"
    )[1:5] == [
        ("2025-05-01", 4, 0, 0),
        ("2025-08-01", 4, 0, 0),
        ("2026-03-01", 1, 0, 0),
        ("2026-05-01", 2, Decimal("3.3333"), Decimal("3.9333")),
    ]
    assert results["revenue_per_customer"].pick("revenue_eur", customer_id=3) == [
        None,
        Decimal("7.8667"),
    ]


def test_device_risk_looks_back_ninety_days_for_successful_logins_and_one_day_for_sessions(
    results,
):
    device_risk = results["device_risk"]
    assert device_risk.pick(
        "month", "transactions", "flagged", session_channel="web"
    ) == [
        ("2025-02-01", 1, 1),
        ("2025-05-01", 1, 0),
        ("2025-08-01", 1, 1),
    ]
    assert device_risk.pick(
        "transactions", "flagged", month="2025-08-01", session_channel="none"
    ) == [(1, 0)]


def test_delinquency_buckets_are_cumulative_and_cure_does_not_restate_prior_months(
    results,
):
    buckets = results["delinquency"]
    buckets_by_month = {
        month: buckets.pick("bucket_days", "delinquent_loans", month=f"2025-{month}-01")
        for month in ("03", "04", "05", "06")
    }
    assert {
        month: [loan_count for _, loan_count in rows]
        for month, rows in buckets_by_month.items()
    } == {
        "03": [0, 0, 0],
        "04": [2, 0, 0],
        "05": [1, 1, 1],
        "06": [0, 0, 0],
    }


def test_default_requires_ninety_days_past_due_and_counts_only_seasoned_loans(results):
    metrics = (
        "decided",
        "approval_rate",
        "withdrawn",
        "seasoned_loans",
        "defaulted_loans",
    )
    assert results["underwriting"].pick(*metrics) == [(4, 0.75, 1, 2, 1)]


def test_alerts_are_counted_in_disposition_month(results):
    assert results["alert_performance"].pick(
        "month", "confirmed", "dismissed", "backlog"
    ) == [
        ("2026-05-01", 0, 1, 0),
        ("2026-06-01", 0, 0, 2),
        ("2026-07-01", 0, 0, 2),
        ("2026-08-01", 1, 0, 1),
        ("2026-09-01", 0, 0, 1),
    ]


def test_settlement_break_is_warning_only_below_both_thresholds(results):
    severities = results["settlement_reconciliation"].pick(
        "settlement_currency", "severity"
    )
    assert severities == [
        (currency, severity) for currency, (_, _, severity) in SETTLEMENT_BREAKS.items()
    ]
