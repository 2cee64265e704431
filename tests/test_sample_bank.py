"""Test every job on the sample bank dataset against its reference SQL, or a brute-force result if it has none."""

import hashlib
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cofferlake.catalogue import JOBS
from cofferlake.gold.facts import FACTS
from cofferlake.marts.jobs import alert_triage_model
from cofferlake.sources.contracts import CORE_CONTRACTS
from tests.results import STATEMENTS, JobResults, Rows, assert_same_rows

JOBS_WITH_SQL = [name for name in JOBS if name in STATEMENTS]
OTHER_JOBS = [
    "gold_dimensions",
    *(f"fact_{name}" for name in FACTS),
    "table_digest",
    "approx_monthly_activity",
]


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    slow_prefixes = (
        "reconcile",
        "transform",
        "quality_gate",
        "backfill",
        "ingest",
        "reattempt",
        "stream",
    )
    slowest_first = sorted(
        JOBS_WITH_SQL,
        key=lambda name: [not name.startswith(prefix) for prefix in slow_prefixes],
    )
    return JobResults(spark, str(sample_dir / "sf0.001"), [*slowest_first, *OTHER_JOBS])


def test_plans_avoid_cartesian_products_nested_loop_joins_and_row_udfs(results):
    banned_nodes = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
    assert [
        (name, node)
        for name, plan in results.plans.items()
        for node in banned_nodes
        if node in plan
    ] == []


def test_dimensions_contain_all_versions_and_two_reserved_members(results):
    members = results["gold_dimensions"]
    assert_same_rows(
        Rows(row for row in members if row["member"] == "version"),
        results.restated("dimension_versions"),
    )
    assert members.pick("surrogate_key", member="unknown") == [-1] * 7
    assert members.pick("surrogate_key", member="not_applicable") == [-2] * 7
    assert min(members.pick("surrogate_key", member="version")) >= 0
    assert len(set(members.pick("dimension", "surrogate_key"))) == len(members)


@pytest.mark.parametrize("entity", CORE_CONTRACTS)
def test_table_digest_matches_row_by_row_computation(results, entity):
    def serialize(value):
        if isinstance(value, datetime):
            return str(
                (value - datetime(1970, 1, 1, tzinfo=UTC)) // timedelta(microseconds=1)
            )
        if isinstance(value, bool):
            return str(value).lower()
        return (
            "\x1e"
            if value is None
            else f"{value:f}" if isinstance(value, Decimal) else str(value)
        )

    change_log = pq.read_table(f"{results.data_dir}/{entity}.parquet")
    rows = change_log.select(
        [field.name for field in change_log.schema if not pa.types.is_list(field.type)]
    ).to_pylist()
    digests = [
        hashlib.md5("\x1f".join(map(serialize, row.values())).encode()).hexdigest()
        for row in rows
    ]
    expected = (
        len(rows),
        sum(int(digest[:8], 16) for digest in digests),
        sum(int(digest[8:16], 16) for digest in digests),
    )
    assert results["table_digest"].pick(
        "row_count", "sum_first", "sum_second", entity=entity
    ) == [expected]


def test_sketches_stay_within_error_bounds_on_largest_sample(spark, sample_dir):
    large_results = JobResults(
        spark, str(sample_dir / "sf0.1"), ["approx_monthly_activity"]
    )
    exact_by_key = {
        (row["month"], row["currency_code"]): row
        for row in large_results.restated("exact_monthly_activity")
    }
    assert len(large_results["approx_monthly_activity"]) == len(exact_by_key)
    for row in large_results["approx_monthly_activity"]:
        expected = exact_by_key[row["month"], row["currency_code"]]
        amounts, count = expected["amounts"], len(expected["amounts"])
        assert row["transactions"] == count
        assert abs(row["accounts"] - expected["accounts"]) <= max(
            2, 0.05 * expected["accounts"]
        )
        for quantile, amount in [
            (0.5, row["median_amount"]),
            (0.99, row["p99_amount"]),
        ]:
            ranks = range(
                bisect_left(amounts, amount) + 1, bisect_right(amounts, amount) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )
