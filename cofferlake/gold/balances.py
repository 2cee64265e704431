"""Account balances over time, represented as periods of constant balance.

A period is a row with ``from_date`` and ``through_date``, both inclusive. There is roughly one
period per day with a movement, which keeps shuffles small. Periods are exploded into daily or
month-end rows only in the final step, by the task that writes them.
"""

from datetime import date

from pyspark.sql import DataFrame

from cofferlake.functions.clock import (
    is_complete_month,
    month_start,
    calendar_months_between,
    utc_date,
)
from cofferlake.functions.expressions import date_literal, to_columns
from cofferlake.functions.money import TOTAL, total
from cofferlake.gold.ledger import get_posted_movements
from cofferlake.operators.rows import repartition_across_cores, union_by_name
from cofferlake.operators.staging import measure
from cofferlake.silver.layer import Silver, reused

ACCOUNT_BALANCE_COLUMNS = (
    "account_id",
    "balance_date",
    "currency_code",
    f"IF(balance_date = from_date, net_movement, CAST(0 AS {TOTAL})) AS net_movement",
    "balance_amount",
)

# Each task of a partitioned write sorts its rows first; this many rows take about 300 MB.
DAYS_PER_TASK = 2_000_000


def explode_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per ``balance_date``."""
    return periods.selectExpr(
        "*", "explode(sequence(from_date, through_date)) AS balance_date"
    )


def estimate_daily_partitions(periods: DataFrame) -> int:
    """Estimate the partition count for ``explode_days_by_month``, counting partial months as full months."""
    (months,) = periods.agg(
        *to_columns(
            f"coalesce(sum({calendar_months_between('from_date', 'through_date')} + 1), 0)"
        )
    ).first()
    return max(
        months * 31 // DAYS_PER_TASK + 1,
        periods.sparkSession.sparkContext.defaultParallelism,
    )


def explode_days_by_month(
    segments: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Explode each segment into one row per ``balance_date`` from ``first_day`` through ``last_day``.

    Segments are range-partitioned and sorted by month and key first, to avoid shuffling and sorting daily rows.
    """
    return (
        segments.selectExpr(
            "*",
            f"explode(sequence(0, {calendar_months_between('first_day', 'last_day')})) AS _nth",
        )
        .selectExpr(
            "* EXCEPT (_nth)", f"add_months({month_start('first_day')}, _nth) AS _month"
        )
        .repartitionByRange(num_partitions, "_month", key)
        .sortWithinPartitions("_month", key, "first_day")
        .selectExpr(
            "*",
            "sequence(greatest(first_day, _month), least(last_day, last_day(_month))) AS _days",
        )
        .selectExpr("* EXCEPT (_month, _days)", "explode_outer(_days) AS balance_date")
    )


def explode_month_ends(periods: DataFrame, as_of: date) -> DataFrame:
    """Return one row per complete ``month`` whose last day, ``balance_date``, falls within the period."""
    return (
        periods.filter("last_day(from_date) <= through_date")
        .selectExpr(
            "*",
            f"explode(sequence(1, {calendar_months_between('from_date', 'through_date + 1')})) AS _nth",
        )
        .selectExpr(
            "* EXCEPT (_nth)",
            f"add_months({month_start('from_date')}, _nth - 1) AS month",
        )
        .selectExpr("*", "last_day(month) AS balance_date")
        .filter(is_complete_month("month", as_of))
    )


@reused
def balance_periods(silver: Silver, as_of: date) -> DataFrame:
    """Return each account's end-of-day balance periods while open, from the earliest movement on any account.

    ``net_movement`` applies to the period's first day. Movements are pre-aggregated by day to limit
    skew, so even the busiest account contributes only one movement row per day to its window.
    """
    daily_movements, metrics = measure(
        get_posted_movements(silver)
        .filter("booked_at IS NOT NULL")
        .groupBy(*to_columns("account_id", from_date=utc_date("booked_at")))
        .agg(*to_columns(net_movement=total("signed_amount"))),
        start="min(from_date)",
    )
    first_booking_date = date_literal(metrics["start"])
    start_date = f"greatest(opened_date, {first_booking_date})"
    end_date = f"least(closed_date, {date_literal(as_of)})"
    opening_rows = silver.current("accounts").selectExpr(
        "account_id",
        f"{start_date} AS from_date",
        "true AS is_opening",
        f"CAST(0 AS {TOTAL}) AS net_movement",
        f"struct({end_date} AS closes, currency_code, account_type_code) AS account",
    )
    account_window = (
        "OVER (PARTITION BY account_id ORDER BY from_date, is_opening DESC)"
    )
    return (
        repartition_across_cores(
            union_by_name([daily_movements, opening_rows]), "account_id"
        )
        .selectExpr(
            "* EXCEPT (account, is_opening)",
            f"last(account, true) {account_window} AS account",
            f"sum(net_movement) {account_window} AS balance_amount",
            f"lead(from_date) {account_window} AS next_change",
        )
        .filter("from_date <= account.closes AND NOT from_date <=> next_change")
        .selectExpr(
            "* EXCEPT (account, next_change)",
            "least(next_change - 1, account.closes) AS through_date",
            "account.currency_code",
            "account.account_type_code",
        )
    )


def daily_account_balances(silver: Silver, as_of: date) -> DataFrame:
    """Return the end-of-day balance for each account and day."""
    return explode_days(balance_periods(silver, as_of)).selectExpr(
        *ACCOUNT_BALANCE_COLUMNS
    )


def compute_daily_totals(periods: DataFrame, by: str) -> DataFrame:
    """Compute ``accounts`` and ``net_balance`` per ``by`` and day, without exploding to a row per account and day.

    Totals are running sums of deltas: each period is added on its first day and subtracted the day after its last.
    """
    deltas = "stack(2, from_date, 1, balance_amount, through_date + 1, -1, -balance_amount) AS (day, count, amount)"
    group_window = f"OVER (PARTITION BY {by} ORDER BY day)"
    totals = (
        periods.selectExpr(by, deltas)
        .groupBy(by, "day")
        .agg(*to_columns(count="sum(count)", amount="sum(amount)"))
        .selectExpr(
            by,
            "day AS from_date",
            f"lead(day) {group_window} - 1 AS through_date",
            f"sum(count) {group_window} AS accounts",
            f"sum(amount) {group_window} AS net_balance",
        )
    )
    return explode_days(totals.filter("accounts > 0")).selectExpr(
        "balance_date", by, "accounts", "net_balance"
    )
