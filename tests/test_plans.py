"""Tests for a full business day, its lake builds and checks, and the CLI. All personal data is synthetic."""

import shutil
from dataclasses import replace
from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cofferlake.__main__ import build_argument_parser, main
from cofferlake.gold.jobs import fact_loan_installments
from cofferlake.marts.jobs import monthly_eur_volume
from cofferlake.sources.storage import Build
from tests.bank import (
    BankBuilder,
    make_clearing_file,
    make_detail_line,
    make_sanctions_line,
)


def build_bank():
    """Build a dataset with no rejected rows, so reports from the lake must match those from the extracts."""
    bank = BankBuilder()
    bank.customer_with_account(1)
    bank.add("accounts", 1, day="2026-08-04", current_balance_amount=-7)
    bank.add("cards", 1)
    bank.add("login_sessions", 1)
    bank.rates("2026-07-31", USD=1.25)
    purchase = {
        "card_id": 1,
        "merchant_code": "shop",
        "transaction_currency_code": "USD",
    }
    bank.add(
        "transactions",
        1,
        day="2026-08-03",
        **purchase,
        fraud_alerts=[{"alerted_at": "2026-08-03"}],
    )
    bank.add(
        "payments",
        1,
        day="2026-08-03",
        counterparty_name="Vex Orlan",
        counterparty_country_code="FR",
    )
    bank.add("cards", 2, card_reference="QUOTED-CARD")
    bank.add(
        "payments",
        2,
        day="2026-08-04",
        remittance_reference="for QUOTED-CARD",
        payment_currency_code="XXX",
    )
    bank.snapshot(1, "v1", make_sanctions_line("e", properties={"name": ["Vex Orlan"]}))
    cash_entry = {
        "gl_account_code": "1000",
        "amount": -10,
        "entry_currency_code": "EUR",
    }
    bank.add(
        "gl_transactions",
        1,
        source_entity_code="transaction",
        source_entity_id=1,
        entries=[cash_entry],
    )
    loan = {
        "loan_id": 1,
        "disbursed_date": "2026-06-01",
        "principal_amount": 900,
        "nominal_annual_rate": 0.1,
    }
    bank.add(
        "loan_applications",
        1,
        applied_at="1999-12-31",
        **loan,
        installments=[{"due_date": "2056-02-29"}],
    )
    home_address = {
        "address_type_code": "residential",
        "valid_from_date": "2020-01-01",
        "postal_code": "12345",
    }
    bank.add(
        "customers",
        1,
        day="2026-08-04",
        addresses=[home_address | {"city": "Vex Orlan upon Sea"}],
    )
    records = make_detail_line("TR1"), make_detail_line("UNHEARD-OF"), "T,net,EUR,1,10"
    bank.delivery(1, "2026-08-04", make_clearing_file(*records, day="2026-08-04"))
    return bank


@pytest.fixture(scope="module")
def data_dir(extracts_of):
    return extracts_of(build_bank())


@pytest.fixture(scope="module")
def roots(tmp_path_factory):
    return {
        name: str(tmp_path_factory.mktemp(name)) for name in ("lake_root", "vault_root")
    }


def test_cli_parses_job_parameters_as_typed_options():
    options = build_argument_parser().parse_args(
        ["merge_card_history", "extracts", "--load-ends", "2026-08-01", "2026-08-02"]
    )
    assert (options.data_dir, options.load_ends) == (
        "extracts",
        [date(2026, 8, 1), date(2026, 8, 2)],
    )


def test_cli_runs_job(spark, data_dir, monkeypatch, tmp_path):
    monkeypatch.setattr("cofferlake.__main__.build_session", lambda: spark)
    main(
        [
            "loan_balance_daily",
            data_dir,
            "--as-of",
            "2026-06-03",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3
