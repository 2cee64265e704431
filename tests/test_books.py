"""Test balance, posting and activity reports against hand-calculated values."""

import math
from decimal import Decimal

import pytest

from tests.bank import BankBuilder


def make_gl_entry(amount, side="D", currency="EUR"):
    return {"amount": amount, "entry_side_code": side, "entry_currency_code": currency}


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.rates("2026-08-28", USD=3)
    bank.code("payment_schemes", "sepa", is_sepa=True)
    for number in (1, 2, 3, 4):
        bank.add("customers", number, signup_date="2026-05-31")
    bank.add("account_holders", 1)
    bank.add("account_holders", 2, customer_id=2, holder_role_code="joint")
    bank.add("account_holders", 3, customer_id=3, holder_role_code="signatory")
    bank.add("accounts", 1, closed_date="2026-08-31")
    bank.add(
        "accounts", 1, day="2026-08-04", closed_date="2026-08-31", country_code="FR"
    )
    bank.add("accounts", 2, currency_code="USD", closed_date="2026-08-30")
    bank.add("accounts", 3, currency_code="USD")

    bank.add(
        "transactions", 1, booked_at="2026-06-30 23:59:59", transaction_amount="-0.02"
    )
    bank.add(
        "transactions", 2, booked_at="2026-08-01 00:00:00", transaction_amount=-100
    )
    bank.add("transactions", 3, booked_at="2026-08-02 00:00:00", transaction_amount=-19)
    bank.add(
        "transactions", 4, booked_at="2026-08-01 12:00:00", transaction_amount="-9.99"
    )
    bank.add(
        "transactions",
        5,
        booked_at="2026-07-15",
        transaction_type_code="account_fee",
        transaction_amount=-1,
    )
    pending_fee = {
        "transaction_type_code": "account_fee",
        "transaction_status_code": "pending",
    }
    bank.add("transactions", 6, booked_at="2026-09-01", **pending_fee)
    usd_deposit = {
        "transaction_type_code": "agent_deposit",
        "transaction_currency_code": "USD",
        "transaction_amount": 1,
    }
    for number in (2, 3):
        bank.add("transactions", 10 + number, account_id=number, **usd_deposit)
    bank.add(
        "login_sessions",
        1,
        started_at="2026-08-01 00:00:00",
        login_outcome_code="failed",
    )

    bank.add("payments", 1, counterparty_country_code="FR")
    bank.add(
        "payments",
        2,
        counterparty_country_code="FR",
        payment_type_code="transfer_in",
        payment_amount=4,
    )
    rejected_payment = {
        "counterparty_country_code": "FR",
        "payment_status_code": "rejected",
    }
    bank.add(
        "payments",
        3,
        **rejected_payment,
        payment_currency_code="XXX",
        payment_scheme_code="other"
    )
    bank.add("payments", 4, **rejected_payment, initiated_at="2026-08-04")

    for day in ("2026-07-20", "2026-07-21"):
        bank.add(
            "gl_transactions",
            1,
            day=day,
            entries=[
                make_gl_entry(5),
                make_gl_entry(-5),
                make_gl_entry(None),
                make_gl_entry("0.0001", "C", "USD"),
            ],
        )
    loan = {"disbursed_date": "2026-07-31", "principal_amount": 3650}
    repayment = {
        "due_date": "2026-08-31",
        "due_amount": 1000,
        "paid_amount": 1000,
        "paid_at": "2026-08-31 23:00",
    }
    bank.add(
        "loan_applications",
        1,
        loan_id=1,
        **loan,
        nominal_annual_rate="0.1",
        installments=[repayment]
    )
    bank.add("loan_applications", 2, loan_id=2, **loan)
    return run_jobs(
        bank,
        "cohort_retention",
        "fx_exposure",
        "deposit_balances",
        "cross_border_payments",
        "login_coverage",
        "net_interest",
        "ledger_postings",
        "gl_integrity",
        "benford_profile",
    )


def test_retention_counts_owner_initiated_activity_and_allows_reactivation(results):
    assert results["cohort_retention"].pick(
        "month_offset", "cohort_size", "retained"
    ) == [
        (1, 4, 2),
        (2, 4, 0),
        (3, 4, 2),
    ]


def test_fx_exposure_converts_balances_after_aggregation(results):
    columns = ("balance_date", "net_balance", "net_balance_eur", "fx_is_provisional")
    usd_by_day = {
        day[5:]: values
        for day, *values in results["fx_exposure"].pick(*columns, currency_code="USD")
    }
    assert usd_by_day["08-27"] == [2, None, False]
    assert usd_by_day["08-30"] == [2, Decimal("0.6667"), False]
    assert usd_by_day["08-31"] == [1, Decimal("0.3333"), True]


def test_deposit_balances_include_accounts_closed_on_month_end(results):
    columns = ("currency_code", "accounts", "overdrawn_accounts", "balance_amount")
    assert results["deposit_balances"].pick(*columns, month_end="2026-08-31") == [
        ("EUR", 1, 1, Decimal("-130.01")),
        ("USD", 1, 0, 1),
    ]


def test_cross_border_payments_use_account_country_at_payment_time(results):
    columns = (
        "account_country",
        "payments",
        "declined",
        "sepa_payments",
        "unconverted",
        "outbound_eur",
        "inbound_eur",
    )
    assert results["cross_border_payments"].pick(*columns) == [
        ("DE", 3, 1, 2, 1, 10, 4)
    ]


def test_interest_accrues_for_whole_months_on_the_month_end_balance(results):
    assert results["net_interest"].pick(
        "month", "loans", "outstanding_principal", "interest_accrued"
    ) == [
        ("2026-07-01", 2, 7300, 31),
        ("2026-08-01", 2, 6300, Decimal("22.5068")),
    ]


def test_outflow_debits_deposits_and_credits_contra_account(results):
    postings = results["ledger_postings"]
    columns = ("gl_account_code", "entry_side_code", "amount", "account_id")
    assert postings.pick(*columns, source_entity_id=5) == [
        ("2000", "D", 1, 1),
        ("4100", "C", -1, None),
    ]
    assert postings.pick(
        "source_entity_id",
        "posting_date",
        "amount",
        source_entity_code="payment",
        leg="contra",
    ) == [
        (1, "2026-08-03", -10),
        (2, "2026-08-03", 4),
    ]


def test_gl_entry_sign_determines_debit_or_credit(results):
    assert results["gl_integrity"].pick(
        "currency_code", "entries", "total_debits", "total_credits", "is_balanced"
    ) == [
        ("EUR", 3, 5, 5, True),
        ("USD", 1, Decimal("0.0001"), 0, False),
    ]


def test_benford_profile_skips_leading_zeros_and_recurring_prices(results):
    profile = results["benford_profile"]
    assert profile.pick("digit", "transactions") == [
        (1, 2),
        (2, 1),
        *((digit, 0) for digit in range(3, 10)),
    ]
    assert profile.pick("mean_abs_deviation", digit=1) == [
        pytest.approx(2 * (1 - math.log10(3)) / 9)
    ]
