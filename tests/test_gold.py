"""Test edge cases in the gold-layer balance, loan and dimensional tables."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest

from tests.bank import BankBuilder


def generate_loan_terms():
    """Return (principal, annual rate, months) tuples keyed by loan ID.

    The cases cover exact half cents, a zero rate, the maximum amount and seeded random terms.
    """
    rng = random.Random(6)
    edges = [
        ("100.5", "0.12", 1),
        ("0.03", "0", 6),
        ("1000.005", "0", 3),
        ("9999999999999.9999", "0.99999999", 360),
    ]
    samples = [
        (f"{rng.uniform(1, 1e6):.4f}", f"{rng.uniform(0, 0.3):.8f}", rng.randint(1, 60))
        for _ in range(20)
    ]
    return dict(enumerate([*edges, *samples], start=100))


def make_address(valid_from, valid_to, postal_code, kind="residential"):
    return {
        "address_type_code": kind,
        "valid_from_date": valid_from,
        "valid_to_date": valid_to,
        "postal_code": postal_code,
    }


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.add(
        "accounts",
        1,
        opened_date="2026-09-14",
        closed_date="2026-09-16",
        current_balance_amount="-0.0003",
    )
    bank.add("accounts", 2, opened_date="2026-09-19")
    bank.add("accounts", 3)
    bank.add("transactions", 1, booked_at="2026-09-13 23:59:59", transaction_amount=100)
    bank.add(
        "transactions",
        2,
        booked_at="2026-09-15",
        transaction_status_code="pending",
        card_id=7,
    )
    bank.add("transactions", 3, booked_at="2026-09-16", account_id=99)
    bank.add("payments", 1, booked_at="2026-09-15", payment_amount=30)
    bank.add("payments", 2, booked_at=None)
    bank.add("account_holders", 1, ownership_weight=0.5)
    bank.add(
        "account_holders",
        2,
        customer_id=2,
        holder_role_code="joint",
        ownership_weight=None,
    )
    bank.add("account_holders", 3, customer_id=3, holder_role_code="signatory")
    addresses = [
        make_address("2020-01-01", "2026-09-13", "11111"),
        None,
        make_address("2026-09-15", None, "22222"),
    ]
    bank.add(
        "customers",
        1,
        addresses=[
            *addresses,
            make_address("2026-09-15", None, "33333"),
            make_address("2026-09-15", None, "4", "postal"),
        ],
    )
    bank.add("customers", 1, day="2026-07-19")

    installments = [
        {
            "due_date": "2026-09-11",
            "due_amount": 50,
            "paid_amount": 50,
            "paid_at": "2026-09-14 23:00",
        },
        {
            "due_date": "2026-09-15",
            "due_amount": 70,
            "paid_amount": 60,
            "paid_at": "2026-09-16",
        },
        {"due_date": "2026-09-01", "due_amount": None},
        None,
    ]
    bank.add(
        "loan_applications",
        1,
        loan_id=1,
        disbursed_date="2026-09-12",
        principal_amount=100,
        installments=installments,
    )
    for loan_id, (principal, rate, months) in generate_loan_terms().items():
        terms = {
            "principal_amount": principal,
            "nominal_annual_rate": rate,
            "term_months": months,
        }
        bank.add(
            "loan_applications",
            loan_id,
            loan_id=loan_id,
            disbursed_date="2027-12-31",
            **terms,
        )
    return run_jobs(
        bank,
        "fact_transactions",
        "account_balance_daily",
        "amortisation_schedule",
        "address_on_booking_date",
        "loan_balance_daily",
        "bridge_account_holder",
    )


def test_daily_balances_cover_account_lifetime_and_include_prior_movements(results):
    balances = results["account_balance_daily"]
    assert balances.pick(
        "balance_date", "net_movement", "balance_amount", account_id=1
    ) == [
        ("2026-09-14", 0, 100),
        ("2026-09-15", -30, 70),
        ("2026-09-16", 0, 70),
    ]
    assert balances.pick("balance_date", account_id=2) == []
    assert balances.pick("balance_date", account_id=3) == [
        f"2026-09-{day}" for day in range(13, 19)
    ]


def test_payment_applies_on_paid_date_and_partial_payment_does_not_cure_delinquency(
    results,
):
    balances = results["loan_balance_daily"].pick(
        "balance_date", "outstanding_principal", "days_past_due"
    )
    assert [row[1:] for row in balances] == [
        (100, 1),
        (100, 2),
        (50, 0),
        (50, 0),
        (0, 1),
        (0, 2),
        (0, 3),
    ]


def test_amortisation_schedule_matches_exact_rational_arithmetic(results):
    def round_to_cents(amount):
        return Fraction(math.floor(amount * 100 + Fraction(1, 2)), 100)

    expected = []
    for loan_id, (principal, annual_rate, months) in generate_loan_terms().items():
        balance = Fraction(principal)
        rate = Fraction(annual_rate) / 12
        payment = round_to_cents(
            balance * rate / (1 - (1 + rate) ** -months) if rate else balance / months
        )
        for month in range(1, months + 1):
            interest = round_to_cents(balance * rate)
            principal_part = (
                balance if month == months else min(payment - interest, balance)
            )
            balance -= principal_part
            expected.append(
                (
                    loan_id,
                    month,
                    principal_part + interest,
                    principal_part,
                    interest,
                    balance,
                )
            )
    schedule = results["amortisation_schedule"]
    amount_columns = ("due_amount", "principal_part", "interest_part", "balance_after")
    assert (
        schedule.pick("loan_application_id", "installment_number", *amount_columns)
        == expected
    )
    assert schedule.pick("due_date", loan_application_id=102) == [
        "2028-01-31",
        "2028-02-29",
        "2028-03-31",
    ]


def test_balance_is_allocated_only_to_owners(results):
    assert results["bridge_account_holder"].pick(
        "customer_id", "ownership_weight", "allocated_balance"
    ) == [
        (1, Decimal("0.5"), Decimal("-0.0002")),
        (2, 0, 0),
        (3, None, None),
    ]


def test_unresolved_foreign_keys_map_to_reserved_dimension_members(results):
    keys = results["fact_transactions"].pick(
        "transaction_id", "account_sk", "card_sk", "merchant_sk", "customer_sk"
    )
    assert [[min(key, 0) for key in fact[1:]] for fact in keys] == [
        [0, -2, -2, 0],
        [0, -1, -2, 0],
        [-1, -2, -2, -1],
    ]
    assert results["fact_transactions"].pick("unknown_keys") == [0, 1, 2]
