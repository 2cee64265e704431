"""Edge case tests for SCD Type 2 history and currency conversion."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from cofferlake.operators.history import versions
from cofferlake.quality import silver_checks
from cofferlake.silver.fx import provenance_check_expr
from cofferlake.silver.history_table import HistoryTable
from cofferlake.silver.layer import Silver
from cofferlake.sources.contracts import CARDS
from cofferlake.sources.extracts import Extracts
from tests.bank import BankBuilder
from tests.results import Rows, assert_same_rows

EPOCH, NEVER = "1900-01-01", "9999-12-31"

# Transaction ID -> booking time and currency, followed by the expected EUR amount, rate date and FX flags.
CONVERSION_CASES = {
    1: ("2026-09-03 13:59:59.999999", "USD", None, None, False, True, False),
    2: (
        "2026-09-03 14:00",
        "USD",
        Decimal("-0.7688"),
        "2026-09-03",
        False,
        False,
        False,
    ),
    3: (
        "2026-09-04 13:00",
        "USD",
        Decimal("-0.7688"),
        "2026-09-03",
        True,
        False,
        False,
    ),
    4: ("2026-09-07 14:00", "USD", Decimal("-0.615"), "2026-09-04", True, False, False),
    5: ("2026-09-08 14:00", "USD", Decimal("-0.41"), "2026-09-08", False, False, False),
    6: ("2026-09-09 14:00", "USD", Decimal("-0.41"), "2026-09-08", True, False, False),
    7: (
        "2026-09-09 14:00:01",
        "USD",
        Decimal("-0.41"),
        "2026-09-08",
        True,
        False,
        True,
    ),
    8: ("2026-09-10 12:00", "OLD", Decimal("-1.23"), "2026-09-03", True, False, False),
    9: ("2026-09-10 12:00", "EUR", Decimal("-1.23"), None, False, False, False),
}


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.rates("2026-09-03", USD=1.6, OLD=1, EUR=2)
    bank.rates("2026-09-04", USD=2)
    bank.rates("2026-09-08", USD=3, OLD=0)
    for transaction_id, (booked_at, currency, *_) in CONVERSION_CASES.items():
        bank.add(
            "transactions",
            transaction_id,
            booked_at=booked_at,
            transaction_currency_code=currency,
            transaction_amount=-1.23,
        )
    bank.code(
        "transaction_types",
        "card_purchase",
        day="2026-09-10",
        is_customer_initiated=False,
    )

    bank.add("customers", 1, day="2026-07-20", is_deleted=True)
    bank.add("customers", 1, day="2026-07-21", risk_band_code="A")
    bank.add(
        "customers",
        1,
        day="2026-07-22",
        updated_at="2026-07-21",
        risk_band_code="misread",
    )
    bank.add("customers", 1, day="2026-07-23", is_deleted=True)
    bank.add("customers", 1, day="2026-07-25")
    home, office = {"city": "Here"}, {"city": "There"}
    for day, addresses in enumerate(
        [[home], [home], [home, office], [office, office], None, [office]], start=20
    ):
        bank.add("customers", 2, day=f"2026-07-{day}", addresses=addresses)

    changes = [
        {},
        {"current_balance_amount": 5},
        {"current_balance_amount": 5},
        {"iban": "X"},
        {"is_deleted": True},
    ]
    for day, change in enumerate([*changes, {"current_balance_amount": 9}], start=20):
        bank.add("accounts", 1, day=f"2026-07-{day}", **change)

    for day, numbers in enumerate([[1, 2, 3], [2, 3], [3, 2]], start=20):
        installments = [
            {"installment_number": number, "due_amount": number} for number in numbers
        ]
        bank.add(
            "loan_applications", 1, day=f"2026-07-{day}", installments=installments
        )

    bank.add("cards", 1)
    bank.add("cards", 2)
    bank.add("cards", 1, day="2026-08-20", is_deleted=True)
    bank.add(
        "cards",
        1,
        day="2026-09-05",
        updated_at="2026-08-10",
        card_status_code="blocked",
    )
    return run_jobs(
        bank,
        "restate_provisional_conversions",
        "merge_card_history",
        "silver_transactions",
        "daily_fx_calendar",
        "customer_history",
        "account_history",
        "address_history",
        "installment_history",
    )


def test_conversion_uses_rate_published_as_of_booking_time(results):
    columns = (
        "amount_eur",
        "fx_rate_date",
        "fx_is_carried",
        "fx_is_missing",
        "fx_is_provisional",
    )
    expected = [
        (transaction_id, *case[2:]) for transaction_id, case in CONVERSION_CASES.items()
    ]
    assert results["silver_transactions"].pick("transaction_id", *columns) == expected


def test_transaction_type_update_does_not_affect_earlier_bookings(results):
    assert results["silver_transactions"].pick(
        "transaction_id", is_customer_initiated=False
    ) == [8, 9]


def test_discontinued_currency_is_forward_filled_but_never_provisional(results):
    calendar = results["daily_fx_calendar"]
    assert (
        len(
            calendar.pick("calendar_date", currency_code="OLD", fx_is_provisional=False)
        )
        == 8
    )
    assert calendar.pick("calendar_date", fx_is_provisional=True) == [
        "2026-09-09",
        "2026-09-10",
    ]


def test_late_arriving_rates_restate_provisional_conversions(results):
    restated = results["restate_provisional_conversions"].pick(
        "transaction_id", "was_provisional", "difference_eur"
    )
    assert restated == [
        (transaction_id, True, Decimal("0.205")) for transaction_id in (5, 6, 7)
    ]


def test_delete_closes_version_and_restore_leaves_gap(results):
    assert results["customer_history"].pick(
        "valid_from", "valid_to", "is_current", "risk_band_code", customer_id=1
    ) == [
        (EPOCH, "2026-07-23", False, "A"),
        ("2026-07-25", NEVER, True, None),
    ]


def test_updates_create_versions_except_for_balance_only_changes(results):
    assert results["account_history"].pick("valid_from", "valid_to") == [
        (EPOCH, "2026-07-22"),
        ("2026-07-22", "2026-07-23"),
        ("2026-07-23", "2026-07-24"),
        ("2026-07-25", NEVER),
    ]


def test_unchanged_array_element_keeps_its_version(results):
    assert results["address_history"].pick("occurrence", "valid_from", "valid_to") == [
        (1, EPOCH, "2026-07-23"),
        (1, "2026-07-23", "2026-07-24"),
        (1, "2026-07-25", NEVER),
        (2, "2026-07-22", "2026-07-24"),
    ]


def test_removing_or_reordering_installments_creates_no_new_versions(results):
    assert results["installment_history"].pick(
        "installment_number", "valid_from", "valid_to"
    ) == [
        (1, EPOCH, "2026-07-21"),
        (2, EPOCH, NEVER),
        (3, EPOCH, NEVER),
    ]


@pytest.mark.parametrize(
    ("column", "damage", "disagreeing_days"),
    [
        ("fx_rate", "fx_rate", 0),
        ("fx_rate", "IF(day(calendar_date) = 5, 1.6, fx_rate)", 1),
        ("fx_is_provisional", "false", 2),
        ("fx_is_carried", "true", 3),
    ],
)
def test_rate_coverage_reports_corrupt_calendar_and_non_eur_base(
    spark, results, column, damage, disagreeing_days
):
    silver = Silver.over_extracts(spark, results.data_dir)
    calendar_df = silver.fx_calendar().withColumn(column, expr(damage))
    quotes_df = silver.bronze.rates()
    usd_base_df = quotes_df.filter("quote_currency = 'EUR'").withColumn(
        "base_currency", lit("USD")
    )
    movement_df = spark.sql(
        "SELECT 'USD' AS currency_code, false AS fx_is_missing, false AS fx_is_provisional"
    )
    coverage = Rows.of(
        silver_checks.compute_rate_coverage(
            calendar_df, quotes_df.union(usd_base_df), movement_df
        )
    )
    assert coverage.pick(
        "disagreeing_days", "quotes_not_per_euro", currency_code="USD"
    ) == [(disagreeing_days, 1)]


def test_late_arriving_update_splits_version_without_restoring_deleted_card(results):
    assert results["merge_card_history"].pick(
        "valid_from", "valid_to", "card_status_code", card_id=1
    ) == [
        (EPOCH, "2026-08-10", "active"),
        ("2026-08-10", "2026-08-20", "blocked"),
    ]


def test_history_merge_is_idempotent(spark, results, tmp_path):
    change_log_df = Extracts(spark, results.data_dir).table("cards")
    table = HistoryTable(spark, str(tmp_path), CARDS)
    table.merge(change_log_df)
    table.merge(change_log_df.filter("is_deleted"))
    assert_same_rows(
        Rows.of(table.versions()), Rows.of(versions(change_log_df, CARDS.key))
    )


def test_detects_each_history_violation_type(spark):
    history_df = spark.sql(
        """SELECT name, to_timestamp(opens || 'T00:00:00Z') AS valid_from, valid_from AS updated_at,
                  to_timestamp(closes || 'T00:00:00Z') AS valid_to, is_current FROM VALUES
            ('sound', '1900-01-01', '2026-01-01', false), ('sound', '2026-02-01', '9999-12-31', true),
            ('gap', '1900-01-01', '2026-01-01', false), ('gap', '2026-02-01', '9999-12-31', true),
            ('overlap', '1900-01-01', '2026-03-01', false), ('overlap', '2026-02-01', '9999-12-31', true),
            ('empty', '1900-01-01', '1900-01-01', false), ('not_at_epoch', '2026-01-01', '9999-12-31', true),
            ('current_flag', '1900-01-01', '9999-12-31', false), ('unfounded', '1900-01-01', '9999-12-31', true)
            AS versions(name, opens, closes, is_current)"""
    )
    change_log_df = spark.sql(
        """SELECT *, TIMESTAMP '2026-01-01 00:00:00Z' AS updated_at, 'b' AS batch_id
           FROM VALUES ('sound', true), ('unversioned', false) AS log(name, is_deleted)"""
    )
    upserts_df = history_df.filter("name != 'unfounded'").selectExpr(
        "name", "false", "updated_at", "'b'"
    )
    violations = Rows.of(
        silver_checks.find_history_violations(
            history_df, change_log_df.union(upserts_df), ["name"]
        )
    ).pick("name", "problem")
    assert len(violations) == 7 and all(
        name == violation for name, violation in violations
    )


def test_detects_version_created_by_balance_only_change(spark, results):
    change_log_df = Extracts(spark, results.data_dir).table("accounts")
    key_cols = ["account_id"]
    violations_df = silver_checks.find_history_violations(
        versions(change_log_df, key_cols),
        change_log_df,
        key_cols,
        ["current_balance_amount"],
    )
    assert Rows.of(violations_df).pick("updated_at", "problem") == [
        ("2026-07-21", "unfounded")
    ]


def test_facts_in_gaps_overlaps_or_before_epoch_are_unresolved(spark):
    history_df = spark.sql(
        """SELECT name, to_timestamp(opens || 'T00:00:00Z') AS valid_from,
                  to_timestamp(ends || 'T00:00:00Z') AS valid_to
           FROM VALUES ('sound', '1900-01-01', '2026-02-01'), ('sound', '2026-02-01', '9999-12-31'),
                       ('gap', '1900-01-01', '2026-02-01'), ('gap', '2026-03-01', '9999-12-31'),
                       ('overlap', '1900-01-01', '2026-03-01'), ('overlap', '2026-02-01', '9999-12-31'),
                       ('ancient', '1900-01-01', '9999-12-31') AS versions(name, opens, ends)"""
    )
    names_df = spark.sql(
        "SELECT explode(array('sound', 'gap', 'gap', 'overlap', 'ancient', 'unknown')) AS name"
    )
    facts_df = names_df.selectExpr(
        "name",
        "to_timestamp(IF(name = 'ancient', '1899', '2026') || '-02-01T00:00:00Z') AS at",
    )
    unresolved = Rows.of(
        silver_checks.find_unresolved_facts(facts_df, history_df, ["name"], by=["name"])
    )
    assert unresolved.pick("name", "facts", "most") == [
        ("ancient", 1, 0),
        ("gap", 2, 0),
        ("overlap", 1, 2),
        ("unknown", 1, 0),
    ]


def test_provenance_check_rejects_inconsistent_conversions(spark):
    df = spark.sql(
        """SELECT *, 10 AS amount, TIMESTAMP '2026-08-03 20:00:00Z' AS at, DATE '2026-08-03' - age AS fx_rate_date
           FROM VALUES
            ('sound', 'USD', 5, 2, 1, true, false, true), ('amount', 'USD', 5.0001, 2, 0, false, false, false),
            ('zero for missing', 'USD', 0, NULL, NULL, false, true, false),
            ('euro', 'EUR', 10, 1, 0, false, false, false),
            ('not carried', 'USD', 5, 2, 1, false, false, false), ('future', 'USD', 5, 2, -1, true, false, false)
           AS conversions(name, currency, amount_eur, fx_rate, age, fx_is_carried, fx_is_missing, fx_is_provisional)"""
    )
    assert Rows.of(df.filter(provenance_check_expr("amount", "currency", "at"))).pick(
        "name"
    ) == ["sound"]


def test_feed_table_checks_detect_invalid_data(spark):
    calendar_df = spark.sql(
        "SELECT 'USD' AS currency_code, DATE '2026-08-01' + int(id) AS calendar_date FROM range(0, 3, 2)"
    )
    assert silver_checks.find_calendar_gaps(calendar_df).count() == 1

    sanctions_df = spark.sql(
        "SELECT 'v' AS publisher_version, 'e' AS entity_id, array('a') AS names, array('b') AS aliases"
    )
    assert (
        silver_checks.find_sanctions_count_mismatches(
            sanctions_df.selectExpr("*", "'a' AS name"), sanctions_df
        ).count()
        == 1
    )

    files_df = spark.sql(
        "SELECT DATE '2026-08-01' AS settlement_date, 1 AS file_sequence, id AS revision FROM range(1, 3)"
    )
    superseded_df = files_df.filter("revision = 1")
    assert (
        silver_checks.find_revision_mismatches(
            superseded_df, superseded_df, files_df
        ).count()
        == 1
    )
