"""Test disclosure risk assessment and disclosure-safe aggregation for sensitive marts. All data is synthetic."""

import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from cofferlake.privacy.disclosure import (
    PERIODS,
    DiversityPolicy,
    assess_monthly_disclosure,
    count_by_safe_period,
)
from tests.results import Rows

RECORD_SCHEMA = (
    "mart string, category string, month date, customer_id long, value string"
)


def test_count_by_safe_period_matches_recursive_reference_implementation(spark):
    rng = random.Random(0)
    policy = DiversityPolicy(3, 80)
    categories = {
        f"of {size}": [
            (
                date(rng.choice([2024, 2025]), rng.randint(1, 12), 1),
                rng.randrange(40),
                rng.choice("AABC"),
            )
            for _ in range(size)
        ]
        for size in (2, 4, 6, 12, 25, 50, 100, 200, 400)
    }

    def is_safe(records):
        max_frequency = max(Counter(value for *_, value in records).values())
        return len(
            {customer_id for _, customer_id, _ in records}
        ) >= 3 and 100 * max_frequency <= 80 * len(records)

    def assign_safe_periods(records, depth=0, period_start=None):
        groups = defaultdict(list)
        for record in records if depth < 3 else ():
            month = record[0]
            period_months = (12, 3, 1)[depth]
            groups[
                month.replace(
                    month=(month.month - 1) // period_months * period_months + 1
                )
            ].append(record)
        if groups and all(map(is_safe, groups.values())):
            return [
                row
                for start, group in groups.items()
                for row in assign_safe_periods(group, depth + 1, start)
            ]
        return [
            (PERIODS[depth], period_start, value if is_safe(records) else None)
            for *_, value in records
        ]

    df = spark.createDataFrame(
        [("m", name, *row) for name, rows in categories.items() for row in rows],
        RECORD_SCHEMA,
    )
    actual = count_by_safe_period(df, policy).collect()
    expected = Counter(
        (name, *row)
        for name, records in categories.items()
        for row in assign_safe_periods(records)
    )
    assert {
        (row.category, row.period, row.period_start, row.value): row.records
        for row in actual
    } == expected
    assert {row.period for row in actual} == set(PERIODS) and len(actual) == len(
        expected
    )


def test_empty_input_returns_no_rows_and_invalid_policy_raises(spark):
    empty = spark.createDataFrame([], RECORD_SCHEMA)
    assert (
        Rows.of(assess_monthly_disclosure(empty, DiversityPolicy()))
        == Rows.of(count_by_safe_period(empty, DiversityPolicy()))
        == []
    )
    with pytest.raises(ValueError):
        DiversityPolicy(greatest_percent=0)
