"""Test the load monitoring reports against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from cofferlake.ingest.responses import EXPECTED_KEYS
from tests.bank import BankBuilder, make_clearing_file


def add_macro_payload(bank, batch_id, day, value):
    observation = {
        "realtime_start": day,
        "realtime_end": day,
        "date": "2026-01-01",
        "value": value,
    }
    bank.payload(
        "macro",
        batch_id,
        "GDP",
        dict.fromkeys(EXPECTED_KEYS["macro"]) | {"observations": [observation]},
    )


@pytest.fixture(scope="module")
def results(run_jobs):
    bank = BankBuilder()
    bank.add("cards", 1, day="2026-07-21", updated_at="2026-07-21 00:15")
    bank.add("cards", 1, day="2026-07-22", updated_at="2026-07-21 00:15")
    bank.add("cards", 2, day="2026-07-22", updated_at="2026-07-21 00:15:01")
    bank.add("cards", 3, day="2026-07-23", updated_at="2026-07-21 09:00")
    bank.add("cards", 3, day="2026-07-23", updated_at="2026-07-21 09:00")
    for day in range(20, 29):
        bank.add(
            "accounts",
            1,
            day=f"2026-07-{day}",
            updated_at="2026-07-20",
            overdraft_limit_amount=None,
        )

    bank.add("transactions", 1, booked_at="2026-01-01")
    bank.add("transactions", 1, day="2026-08-05", booked_at="2026-01-01")
    for i, booked_at in enumerate(
        ["2026-08-04 23:59:59", "2026-08-05", "2026-08-09", "2026-08-05 12:00"], 2
    ):
        bank.add("transactions", i, day="2026-08-05", booked_at=booked_at)

    addr_a = {"city": "Here"}
    addr_b = {"city": "There"}
    states_by_customer = {
        1: [
            {"addresses": [addr_a, addr_b]},
            {"addresses": [addr_b, addr_a]},
            {"addresses": [addr_a, addr_b]},
        ],
        2: [
            {"email": "made-up"},
            {"phone": "made-up"},
            {"addresses": []},
            {"addresses": [None]},
            {},
        ],
        3: [{"created_at": "2025-01-01 00:00:00.000001"}, {}],
        4: [{"addresses": [addr_a]}, {"addresses": [addr_a]}],
    }
    for customer_id, states in states_by_customer.items():
        for day, state in enumerate(states, 20):
            bank.add(
                "customers",
                customer_id,
                day=f"2026-07-{day}",
                updated_at="2026-07-20",
                **state,
            )

    bank.delivery(1, "2026-09-14 04:00", make_clearing_file(day="2026-09-14"))
    bank.delivery(2, "2026-09-15 05:00", ["not a clearing file"])
    bank.delivery(3, "2026-09-16 08:00:01", make_clearing_file(day="2026-09-15"))
    bank.delivery(4, "2026-09-17 03:59:59", make_clearing_file(day="2026-09-17"))
    bank.rates("2026-09-11", USD=1)
    bank.rates("2026-09-16", USD=1)
    for i, value in enumerate(["1.5", "1.50", ".", ".", "1.5"], 1):
        add_macro_payload(bank, f"m{i}", f"2026-08-0{i}", value)
    add_macro_payload(bank, "m9", "2026-08-02", "99")
    return run_jobs(
        bank,
        "freshness_sla",
        "feed_gaps",
        "macro_observed_intervals",
        "check_grain_and_nulls",
        "source_reconciliation_daily",
        "reread_share",
        "late_arrivals",
        "check_rereads_agree",
    )


def test_freshness_sla_window_end_is_inclusive(results):
    assert results["freshness_sla"].pick(
        "sla_date", "last_landed_at", "is_fresh", source="clearing"
    ) == [
        ("2026-09-14", "2026-09-14 04:00:00", True),
        ("2026-09-15", "2026-09-14 04:00:00", True),
        ("2026-09-16", "2026-09-14 04:00:00", False),
        ("2026-09-17", "2026-09-17 03:59:59", True),
        ("2026-09-18", "2026-09-17 03:59:59", False),
    ]
    fx_sla = {
        day[-2:]: fresh
        for day, fresh in results["freshness_sla"].pick(
            "sla_date", "is_fresh", source="fx"
        )
    }
    assert fx_sla == {
        "11": True,
        "14": False,
        "15": False,
        "16": True,
        "17": False,
        "18": False,
    }


def test_late_file_fills_feed_gap_and_fx_gaps_start_after_watermark(results):
    assert results["feed_gaps"].pick("feed", "gap_date", "filled_on") == [
        ("clearing", "2026-09-15", "2026-09-16"),
        ("clearing", "2026-09-16", None),
        ("clearing", "2026-09-18", None),
        ("fx", "2026-09-17", None),
        ("fx", "2026-09-18", None),
    ]


def test_batch_covers_full_day_only_if_window_starts_by_midnight(results):
    columns = (
        "rows_claimed",
        "rows_read",
        "difference",
        "batches",
        "partial_batches",
        "rows_re_read",
    )
    assert results["source_reconciliation_daily"].pick(*columns, entity="cards") == [
        (3, 2, -1, 3, 1, 2)
    ]


def test_reread_share_ignores_intra_batch_duplicates_and_warns_on_eighth_full_reread(
    results,
):
    shares = results["reread_share"]
    assert [share for _, share in shares.pick("batch_id", "share", entity="cards")] == [
        0,
        0.5,
        0,
    ]
    assert shares.pick("full_streak", "severity", entity="accounts")[-2:] == [
        (7, "info"),
        (8, "warn"),
    ]


def test_late_arrivals_count_only_new_keys(results):
    assert results["late_arrivals"].pick("lag_days", "records", "share", "is_late") == [
        (0, 3, 0.75, False),
        (1, 1, 0.25, True),
    ]


def test_null_and_reverted_values_start_new_intervals(results):
    assert results["macro_observed_intervals"].pick(
        "observed_from_date", "observed_to_date", "value", "is_latest"
    ) == [
        ("2026-08-01", "2026-08-03", Decimal("1.5"), False),
        ("2026-08-03", "2026-08-05", None, False),
        ("2026-08-05", "9999-12-31", Decimal("1.5"), True),
    ]


def test_reread_check_detects_array_order_null_and_microsecond_differences(results):
    assert results["check_rereads_agree"].pick("entity", "record_key", "states") == [
        ("customers", 1, 2),
        ("customers", 2, 5),
        ("customers", 3, 2),
    ]


def test_counts_unique_violations_per_key_and_not_null_violations_per_row(results):
    failed_checks = results["check_grain_and_nulls"].pick(
        "check_name", "entity", "violations", passed=False
    )
    assert [result for result in failed_checks if result[0] != "min_rows"] == [
        ("flag_split", "transactions", 1),
        ("not_null", "accounts", 9),
        ("unique_key", "cards", 1),
    ]
