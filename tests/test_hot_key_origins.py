"""Test that time-slicing a hot key preserves column lineage and privacy classes. All test data is synthetic."""

import pytest
from cofferlake.operators import ordered
from cofferlake.operators.history import VALIDITY
from cofferlake.operators.provenance import trace_column_origins
from cofferlake.silver.layer import Silver
from tests.bank import BankBuilder


@pytest.fixture(scope="module")
def data_dir(extracts_of):
    bank = BankBuilder()
    bank.customer_with_account(1)
    for i in range(40):
        bank.add(
            "login_sessions",
            i,
            started_at=f"2026-07-01 10:{i:02d}",
            device_fingerprint="one-device",
        )
        bank.add("transactions", i, booked_at=f"2026-07-01 11:{i:02d}")
        bank.add("customers", 1, updated_at=f"2026-07-01 11:{i:02d}")
    return extracts_of(bank)


def test_running_aggregate_lineage_includes_only_its_input_column(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(ordered, "SLICE_ROWS", 16)
    sessions = Silver.over_extracts(spark, data_dir).stored_rows("login_sessions")
    df = ordered.with_running_aggregates(
        sessions, ["device_fingerprint"], "started_at", "max", ["channel_code"]
    )
    assert {origin.source for origin in trace_column_origins(df)["channel_code"]} == {
        "login_sessions.channel_code"
    }


def test_hot_key_slicing_preserves_validity_column_lineage(
    spark, data_dir, monkeypatch
):
    def trace_validity_origins():
        return trace_column_origins(
            Silver.over_extracts(spark, data_dir).history("customers").select(*VALIDITY)
        )

    unsliced_origins = trace_validity_origins()
    monkeypatch.setattr(ordered, "SLICE_ROWS", 16)
    assert trace_validity_origins() == unsliced_origins
