"""Test JSON feeds and schema drift. Responses and sanctions names are synthetic and deliberately malformed."""

from datetime import date
from decimal import Decimal

import pytest

from cofferlake.concurrency import run_concurrently
from cofferlake.ingest import fx, jobs, sanctions
from cofferlake.ingest.responses import EXPECTED_KEYS
from cofferlake.sources.contracts import SANCTIONS_ENTITIES
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import DRIFT_LOG, REQUESTS, SNAPSHOT_SIGHTINGS, Lake
from tests.bank import BankBuilder, make_sanctions_line
from tests.results import JobResults, Rows, assert_same_rows, read_parquet_bytes


def make_fx_daily_response(day, rates):
    return f'{{"amount": 1.0, "base": "EUR", "date": "{day}", "rates": {rates}}}'


def add_fx_range_payload(bank, batch_id, request_key, rates_by_date):
    body = {
        "amount": 1,
        "base": "EUR",
        "start_date": "",
        "end_date": "",
        "rates": rates_by_date,
    }
    bank.payload("fx_range", batch_id, request_key, body)


def make_observation(day, value):
    return {
        "realtime_start": "2026-08-03",
        "realtime_end": "2026-08-03",
        "date": day,
        "value": value,
    }


def shape(*columns, key="id", **fields):
    return {
        "primary_key": key,
        "columns": [{"name": name, "type": dtype} for name, dtype in columns],
        **fields,
    }


@pytest.fixture(scope="module")
def bank():
    bank = BankBuilder()
    rates = '{"USD": 1234567890.12345678, "GBP": "0.85", "SEK": null, "JPY": 1.123456789, "USD": 2}'
    bank.payload(
        "fx_daily", "d1", "2026-08-07", make_fx_daily_response("2026-08-07", rates)
    )
    bank.payload(
        "fx_daily",
        "d1",
        "2026-08-07",
        make_fx_daily_response("2026-08-07", '{"USD": 3, "GBP": 0.86}'),
    )
    bank.payload(
        "fx_daily",
        "d1",
        "2026-08-08",
        make_fx_daily_response("2026-08-07", '{"USD": 4}'),
    )
    bank.payload("fx_daily", "d1", "2026-08-09", "not found", http_status=404)
    bank.payload(
        "fx_daily",
        "d2",
        "2026-08-10",
        make_fx_daily_response("2026-08-10", '{"USD": 5}'),
    )
    bank.payload("fx_daily", "d2", "2026-08-11", None, http_status=None)
    bank.payload(
        "fx_daily",
        "d3",
        "2026-08-12",
        {"amount": "1", "base": None, "rates": [], "notice": 1},
    )
    bank.payload("fx_daily", "d4", "2026-08-13", "[1, 2]")

    usd = {"USD": 1.1}
    add_fx_range_payload(
        bank,
        "overlapping",
        "2026-07-04..2026-07-06",
        {"2026-07-03": usd, "2026-07-06": usd},
    )
    add_fx_range_payload(
        bank, "overlapping", "2026-07-06..2026-07-07", {"2026-07-06": usd}
    )
    add_fx_range_payload(
        bank, "disagreeing", "2026-07-06..2026-07-06", {"2026-07-06": usd}
    )
    add_fx_range_payload(
        bank, "disagreeing", "2026-07-06..2026-07-06", {"2026-07-06": {"USD": 1.2}}
    )
    invalid_ranges = {
        "late": {"2026-07-09": usd},
        "twice early": {"2026-07-01": usd, "2026-07-02": usd},
        "needlessly early": {"2026-07-03": usd, "2026-07-06": usd},
        "bad date": {"2026-7-6": usd},
        "no object": {"2026-07-06": 1},
        "null day": {"2026-07-06": None},
        "text rate": {"2026-07-06": {"USD": "1.1"}},
    }
    for batch_id, rates_by_date in invalid_ranges.items():
        add_fx_range_payload(
            bank,
            batch_id,
            "2026-07-06..2026-07-08",
            {"2026-07-07": usd, **rates_by_date},
        )
    add_fx_range_payload(bank, "bad bound", "2026-07-06", {"2026-07-06": usd})

    series = dict.fromkeys(EXPECTED_KEYS["macro"])
    values = [
        ("2026-01-01", "1e3"),
        ("2026-01-01", "1.5"),
        ("2026-01-01", "2"),
        ("2026-02-01", "."),
        ("", "3"),
    ]
    bank.payload(
        "macro",
        "m1",
        "GDP",
        {
            **series,
            "extra": 1,
            "observations": [*(make_observation(*v) for v in values), 7, None],
        },
    )
    bank.payload(
        "macro",
        "m2",
        "GDP",
        {**series, "observations": [make_observation("2026-03-01", "4")]},
    )
    bank.payload("macro", "m2", "CPI", {"observations": []})

    lines = [
        make_sanctions_line("a", caption=7),
        make_sanctions_line("a"),
        "",
        "[1]",
        '{"id": "cut',
        make_sanctions_line("a", caption="again"),
    ]
    lines += [
        make_sanctions_line(
            "b", properties={"name": "no list", "alias": ["Örl", None]}
        ),
        make_sanctions_line("c", first_seen="once"),
    ]
    bank.snapshot(1, "v1", *lines)
    bank.snapshot(2, "v2", *lines)
    bank.snapshot(3, "v1", make_sanctions_line("d"))
    bank.snapshot(4, "v2", make_sanctions_line("d"))
    bank.snapshot(
        5, "v3", make_sanctions_line("e"), make_sanctions_line("f", without="referents")
    )
    bank.snapshot(6, None, make_sanctions_line("g"))

    bank.payload(
        "contract",
        "c",
        "cards",
        shape(("id", "bigint"), ("note", "varchar(9)"), version=1, in_force_from=None),
    )
    bank.payload(
        "contract",
        "c",
        "cards",
        shape(
            ("id", "bigint"), ("note", "text"), version=2, in_force_from="2026-08-02"
        ),
    )
    bank.payload(
        "catalogue",
        "k1",
        "cards",
        shape(("note", "text"), ("id", "bigint"), ingest_date="2026-08-01"),
    )
    bank.payload(
        "catalogue",
        "k2",
        "cards",
        shape(("note", "text"), ("id", "bigint"), key=None, ingest_date="2026-08-02"),
    )
    bank.payload(
        "catalogue",
        "k3",
        "cards",
        shape(("id", "bigint"), ("new", "text"), key="new", ingest_date="2026-08-03"),
    )
    bank.payload("catalogue", "k4", "cards", '{"columns": [')
    bank.payload(
        "catalogue", "k5", "accounts", shape(("id", "bigint"), ingest_date="2026-08-03")
    )
    return bank


@pytest.fixture(scope="module")
def results(run_jobs, bank):
    return run_jobs(
        bank,
        "feed_shape_drift",
        "feed_request_outcomes",
        "schema_drift_log",
        "published_fx_rates",
        "sanctions_names",
    )


INGEST_JOBS = (
    "ingest_fx_rates",
    "ingest_fx_history",
    "ingest_macro_series",
    "ingest_sanctions_list",
)


def run_ingest_jobs(spark, data_dir, lake):
    job_fns = {
        name: lambda *args, name=name: getattr(jobs, name)(*args, lake_root=lake.root)
        for name in INGEST_JOBS
    }
    return JobResults(spark, data_dir, INGEST_JOBS, job_fns)


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    return Lake(spark, str(tmp_path_factory.mktemp("lake")))


@pytest.fixture(scope="module")
def landed(spark, results, lake):
    return run_ingest_jobs(spark, results.data_dir, lake)


def test_daily_fx_ingest_preserves_precision_and_keeps_first_valid_rate(landed, lake):
    assert landed["ingest_fx_rates"].pick("batch_id", "quote_currency", "rate") == [
        ("d1", "GBP", Decimal("0.86")),
        ("d1", "USD", Decimal("1234567890.12345678")),
    ]
    quarantined = Rows.of(lake.quarantine("fx_daily"))
    assert quarantined.pick("offending_value") == [
        None,
        None,
        '"0.85"',
        "1.123456789",
        "null",
    ]


def test_only_registered_batches_advance_the_watermark(landed, lake):
    registry = Rows.of(lake.registry("fx_daily"))
    assert registry.pick("status", "rows_read", "rows_landed", batch_id="d1") == [
        ("registered", 7, 2)
    ]
    assert registry.pick("watermark", status="failed") == ["2026-08-09"] * 3


def test_request_outcomes_distinguish_unpublished_dates_from_failures(
    results, landed, lake
):
    outcomes = results["feed_request_outcomes"]
    assert (
        outcomes.pick("outcome", batch_id="d1")
        == ["absent_no_publication"] * 2 + ["landed"] * 2
    )
    assert outcomes.pick("outcome", batch_id="d2") == ["discarded", "failed"]
    request_logs = run_concurrently(
        lake.spark,
        *(
            lambda kind=kind: Rows.of(lake.control(REQUESTS, kind))
            for kind in EXPECTED_KEYS
        ),
    )
    assert_same_rows(Rows(row for rows in request_logs for row in rows), outcomes)


def test_detects_response_schema_drift(results, landed, lake):
    drift = results["feed_shape_drift"]
    assert drift.pick("key_name", "drift", kind="fx_daily") == [
        ("*", "type_change"),
        ("amount", "type_change"),
        ("base", "type_change"),
        ("date", "removed_column"),
        ("notice", "additive"),
        ("rates", "type_change"),
    ]
    assert drift.pick("key_name", kind="macro", drift="additive") == []
    assert lake.control(DRIFT_LOG, "fx_daily").count() == 6


def test_fx_range_ingest_is_atomic(landed, lake):
    assert landed["ingest_fx_history"].pick("batch_id", "rate_date") == [
        ("overlapping", "2026-07-03"),
        ("overlapping", "2026-07-06"),
    ]
    unpublished = Rows.of(lake.control(fx.UNPUBLISHED_DATES, "fx_range"))
    assert unpublished.pick("rate_date") == ["2026-07-04", "2026-07-05", "2026-07-07"]
    assert Rows.of(lake.registry("fx_range")).pick(
        "failure_reason", batch_id="disagreeing"
    ) == ["responses disagree"]


def test_rates_read_from_source_match_ingested_rates(results, landed):
    ingested = Rows([*landed["ingest_fx_rates"], *landed["ingest_fx_history"]])
    assert results["published_fx_rates"].pick("rate_date", "rate") == ingested.pick(
        "rate_date", "rate"
    )


def test_invalid_observations_are_quarantined_without_blocking_batch_or_key(
    landed, lake
):
    values = landed["ingest_macro_series"].pick("batch_id", "observation_date", "value")
    assert values == [("m1", "2026-01-01", Decimal("1.5")), ("m1", "2026-02-01", None)]
    assert lake.quarantine("macro").count() == 5


def test_duplicate_and_conflict_checks_consider_only_ingested_snapshots(landed, lake):
    snapshot_outcomes = Rows.of(lake.control(SNAPSHOT_SIGHTINGS, "sanctions")).pick(
        "payload_id", "outcome"
    )
    assert [outcome for _, outcome in snapshot_outcomes] == [
        "landed",
        "duplicate",
        "conflict",
        "landed",
        "breaking_drift",
        "malformed",
    ]
    assert landed["ingest_sanctions_list"].pick(
        "publisher_version", "entity_id", "caption", "names", "last_change"
    ) == [
        ("v1", "a", "X", ["Vex Orl"], "2026-01-01 08:00:00"),
        ("v1", "b", "X", None, "2026-01-01 08:00:00"),
        ("v2", "d", "X", ["Vex Orl"], "2026-01-01 08:00:00"),
    ]
    assert Rows.of(lake.quarantine("sanctions")).pick(
        "record_key", reason="breaking drift"
    ) == ["e", "f"]


def test_incremental_snapshot_load_matches_full_load(spark, landed, lake, tmp_path):
    incremental_lake = Lake(spark, str(tmp_path))
    payloads = Extracts(spark, landed.data_dir).payloads
    for last_day in (date(2026, 8, 1), None):
        sanctions.land_snapshots(payloads, incremental_lake, last_day)
    assert_same_rows(
        *(
            Rows.of(target.control(SNAPSHOT_SIGHTINGS, "sanctions"))
            for target in (incremental_lake, lake)
        )
    )
    assert_same_rows(
        Rows.of(incremental_lake.bronze(SANCTIONS_ENTITIES)),
        landed["ingest_sanctions_list"],
    )


def test_sanctions_names_exclude_null_aliases(results):
    assert results["sanctions_names"].pick("name", "name_type", entity_id="b") == [
        ("Örl", "alias")
    ]


def test_ingest_jobs_are_idempotent(spark, landed, lake):
    files_before = read_parquet_bytes(lake.root)
    rerun_results = run_ingest_jobs(spark, landed.data_dir, lake)
    assert all(rerun_results[name] for name in INGEST_JOBS)
    assert read_parquet_bytes(lake.root) == files_before


def test_catalogues_are_validated_against_contract_effective_on_ingest_date(results):
    assert results["schema_drift_log"].pick(
        "batch_id", "column_name", "kind", "contract_version"
    ) == [
        ("k1", "note", "type_changed", 1),
        ("k3", "new", "additive", 2),
        ("k3", "new", "primary_key_changed", 2),
        ("k3", "note", "column_removed", 2),
        ("k5", "*", "no_contract", None),
    ]
