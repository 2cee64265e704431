"""Test that each audit rule flags a violating row and accepts valid boundary values.

Key 1 of each entity is the valid row. The account numbers are synthetic.
"""

import pytest

from cofferlake.quality.jobs import find_hard_deletes
from tests.bank import BankBuilder
from tests.results import Rows


def make_gl_entry(amount, side, currency="EUR"):
    return {"amount": amount, "entry_side_code": side, "entry_currency_code": currency}


def make_installment(due_amount=102, **overrides):
    return {
        "due_date": "2026-01-01",
        "due_amount": due_amount,
        "paid_amount": 0,
        "paid_at": "2026-01-01",
        **overrides,
    }


def make_residential_address(first_day, last_day, postal_code):
    validity_dates = {
        "valid_from_date": f"2026-01-{first_day}",
        "valid_to_date": last_day and f"2026-01-{last_day}",
    }
    return {
        "address_type_code": "residential",
        "postal_code": postal_code,
        **validity_dates,
    }


CARD_PRESENT_FIELDS = {"card_id": 1, "is_card_present": True}

INVALID_ROWS = {
    "zero_amount": ("transactions", {"transaction_amount": 0}),
    "card_and_agent": ("transactions", {**CARD_PRESENT_FIELDS, "agent_location_id": 1}),
    "presentment": ("transactions", {"is_card_present": False}),
    "alert_without_card": ("transactions", {"fraud_alerts": [None]}),
    "alert_before_booking": (
        "transactions",
        {**CARD_PRESENT_FIELDS, "fraud_alerts": [{"alerted_at": "2026-08-03 11:59"}]},
    ),
    "amount_not_positive": ("payments", {"payment_amount": 0}),
    "booked_before_initiated": ("payments", {"booked_at": "2026-08-03 11:59"}),
    "settled_out_of_order": ("payments", {"settled_at": "2026-08-04"}),
    "iban_shape": ("payments", {"counterparty_iban": "ZZ0000000000000\n"}),
    "sign_against_side": ("gl_transactions", {"entries": [make_gl_entry(0, "C")]}),
    "updated_before_created": ("login_sessions", {"created_at": "2026-07-21"}),
    "future_stamp": ("login_sessions", {"updated_at": "2026-09-19"}),
}

VALID_LOAN = {
    "disbursed_date": "2026-01-01",
    "principal_amount": 100,
    "approved_amount": 100,
    "nominal_annual_rate": 0.12,
    "term_months": 1,
    "installments": [make_installment(paid_amount=102)],
}
INVALID_LOANS = {
    "not_approved": {"loan_application_status_code": "unheard_of"},
    "no_approved_amount": {"approved_amount": None, "installments": []},
    "above_approval": {"approved_amount": "99.9999"},
    "overpaid": {"installments": [make_installment(paid_amount="102.0001")]},
    "before_disbursement": {
        "installments": [make_installment(paid_at="2025-12-31 23:59")]
    },
    "wrong_count": {"installments": [make_installment(50), make_installment(50)]},
    "total_too_low": {"installments": [make_installment("99.9999")]},
    "total_too_high": {"installments": [make_installment("102.0001")]},
}

INVALID_ADDRESSES = {
    "empty": [
        make_residential_address(11, 10, "a"),
        make_residential_address(11, None, "b"),
    ],
    "overlap": [
        make_residential_address(10, None, "a"),
        make_residential_address(20, None, "b"),
    ],
    "gap": [
        make_residential_address(10, 18, "a"),
        make_residential_address(20, None, "b"),
    ],
    "closed_last": [make_residential_address(10, 19, "a")],
    "same_value": [
        make_residential_address(10, 19, None),
        make_residential_address(20, None, None),
    ],
}


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.add(
        "accounts",
        1,
        opened_date="2026-02-28",
        closed_date="2026-08-03",
        current_balance_amount=-90,
    )
    bank.add(
        "customers",
        1,
        date_of_birth="2008-02-29",
        addresses=[
            make_residential_address(11, None, "b"),
            make_residential_address(10, 10, "a"),
        ],
    )
    bank.add("account_holders", 1)
    bank.add("cards", 1, issued_date="2026-08-03", expiry_date="2026-08-04")
    bank.add(
        "transactions",
        1,
        **CARD_PRESENT_FIELDS,
        fraud_alerts=[{"alerted_at": "2026-08-03 12:00"}],
    )
    bank.add("payments", 1, booked_at="2026-08-03 12:00", settled_at="2026-08-03 12:00")
    for record_key, (entity, values) in enumerate(INVALID_ROWS.values(), start=10):
        bank.add(entity, record_key, **values)
    for record_key, overrides in enumerate([{}, *INVALID_LOANS.values()], start=1):
        bank.add(
            "loan_applications",
            record_key,
            loan_id=record_key,
            **VALID_LOAN | overrides,
        )
    for record_key, addresses in enumerate(INVALID_ADDRESSES.values(), start=10):
        bank.add("customers", record_key, addresses=addresses)

    bank.add(
        "accounts",
        2,
        opened_date="2026-08-04",
        closed_date="2026-08-02",
        current_balance_amount="-9.9999",
    )
    bank.add("customers", 2, date_of_birth="2008-08-05")
    bank.add(
        "account_holders",
        2,
        account_id=2,
        customer_id=2,
        holder_role_code="signatory",
        ownership_weight=None,
    )
    bank.add(
        "cards",
        2,
        account_id=3,
        issued_date="2026-08-04",
        expiry_date="2026-08-03",
        card_status_code="issued",
    )
    bank.add("accounts", 3, is_deleted=True)
    bank.add(
        "transactions",
        2,
        account_id=2,
        card_id=2,
        is_card_present=True,
        reversal_of_transaction_id=2,
    )
    balanced_posting = {
        "source_entity_code": "transaction",
        "entries": [make_gl_entry(5, "D"), make_gl_entry(-5, "C")],
    }
    bank.add("gl_transactions", 1, **balanced_posting, source_entity_id=1)
    bank.add(
        "gl_transactions", 2, **balanced_posting, source_entity_id=2, is_deleted=True
    )
    mixed_currency_entries = [make_gl_entry(5, "D"), make_gl_entry(-5, "C", "USD")]
    bank.add(
        "gl_transactions",
        3,
        source_entity_code="payment",
        source_entity_id=2,
        entries=mixed_currency_entries,
    )
    return run_jobs(
        bank,
        "audit_foreign_keys",
        "audit_row_rules",
        "audit_ledger",
        "audit_balances",
        "audit_account_holders",
        "audit_movement_windows",
        "audit_loan_book",
        "check_interval_tiling",
    )


def test_row_rules(results):
    expected = [(2, "self_reversal"), *enumerate(INVALID_ROWS, start=10)]
    assert results["audit_row_rules"].pick("record_key", "rule") == expected


def test_loan_rules(results):
    assert results["audit_loan_book"].pick("loan_id", "rule") == list(
        enumerate(INVALID_LOANS, start=2)
    )


def test_address_rules(results):
    assert results["check_interval_tiling"].pick("customer_id", "problem") == list(
        enumerate(INVALID_ADDRESSES, start=10)
    )


def test_validity_rules(results):
    rules = [
        "after_closing",
        "before_issue",
        "before_opening",
        "card_expired",
        "card_not_activated",
    ]
    assert results["audit_movement_windows"].pick("record_key", "rule") == [
        (2, rule) for rule in rules
    ]


def test_ownership_rules(results):
    rules = ["no_primary_holder", "under_age", "weights_not_one"]
    assert results["audit_account_holders"].pick("record_key", "rule") == [
        (2, rule) for rule in rules
    ]


def test_balance_audit_flags_smallest_discrepancy(results):
    assert results["audit_balances"].pick("account_id", "computed_balance") == [
        (2, -10)
    ]


def test_ledger_audit_balances_per_currency_and_ignores_deleted_postings(results):
    violations = results["audit_ledger"]
    assert violations.pick("record_key", "currency_code", rule="unbalanced") == [
        (3, "EUR"),
        (3, "USD"),
    ]
    assert violations.pick("record_key", entity="transactions")[0] == 2
    assert violations.pick("record_key", entity="payments")[0] == 1


def test_foreign_key_audit_flags_deleted_or_wrong_type_parents(results):
    dangling_keys = results["audit_foreign_keys"].pick(
        "entity", "column_name", "missing_key"
    )
    assert dangling_keys == [
        ("cards", "account_id", 3),
        ("gl_transactions", "source_entity_id", 2),
    ]


def test_hard_delete_detection_ignores_soft_deleted_rows(spark, results, tmp_path):
    spark.sql("SELECT 'accounts' AS entity, 1L AS record_key").write.parquet(
        f"{tmp_path}/keys"
    )
    hard_deletes_df = find_hard_deletes(
        spark, results.data_dir, f"{tmp_path}/keys", entities=["accounts"]
    )
    assert Rows.of(hard_deletes_df).pick("record_key") == [2]
