"""Assess the disclosure risk of sensitive aggregates, and roll counts up until they are safe to publish.

Gold shows each application's outcome and month, and a mart counts the same applications by risk band. If all
of a month's declined applications share one band, combining the two reveals each of those applicants' band,
even though no table stores it (a homogeneity attack; Machanavajjhala et al., ICDE 2006). The same applies to
alerts and their dispositions.

A *record* here is a ``customer_id`` and a sensitive ``value`` in a *cell* that any reader can derive: a ``mart``,
a ``category`` and a ``month``. A null value discloses nothing, and a null customer is not counted as a person.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from cofferlake.functions.clock import utc_month
from cofferlake.functions.expressions import (
    to_columns,
    first_matching_label,
    string_array,
)
from cofferlake.gold.holders import with_primary_holder
from cofferlake.marts.alerts import fraud_alerts
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.silver.layer import Silver

# A period's path lists the start dates of its year, quarter and month, down to the period's own level.
PERIODS = ("all", "year", "quarter", "month")
_PERIOD_HIERARCHY_EXPR = "array(trunc(month, 'year'), trunc(month, 'quarter'), month)"


@dataclass(frozen=True)
class DiversityPolicy:
    """Thresholds for a safe cell: the minimum distinct persons, and the maximum share of records with one value."""

    least_persons: int = 5
    greatest_percent: int = 90

    def __post_init__(self) -> None:
        if self.least_persons < 1 or not 0 < self.greatest_percent <= 100:
            raise ValueError(
                "a safe cell needs at least one person, and a percentage from 1 to 100"
            )

    @property
    def is_safe(self) -> str:
        return f"persons >= {self.least_persons} AND 100 * commonest <= {self.greatest_percent} * records"


def get_sensitive_records(silver: Silver) -> DataFrame:
    """Return the records underlying the two marts that count by a sensitive value."""
    status_col = "loan_application_status_code"
    outcome_conditions = {"approved": "is_approved", "declined": "is_decided"}
    outcome_conditions |= {
        code: f"{status_col} = '{code}'" for code in ("withdrawn", "expired")
    }
    applications_df = silver.decode(
        silver.current("loan_applications"), status_col, "is_decided", "is_approved"
    ).selectExpr(
        "'underwriting' AS mart",
        f"{first_matching_label(outcome_conditions)} AS category",
        f"{utc_month('coalesce(decided_at, applied_at)')} AS month",
        "customer_id",
        "risk_band_code AS value",
    )
    closed_alerts_df = fraud_alerts(silver).filter(
        "is_final AND alerted_at IS NOT NULL AND dispositioned_at IS NOT NULL"
    )
    alerts_df = with_primary_holder(silver, closed_alerts_df).selectExpr(
        "'alert_performance' AS mart",
        "fraud_rule_code AS category",
        f"{utc_month('dispositioned_at')} AS month",
        "customer_id",
        "IF(is_confirmed_fraud, 'confirmed', 'dismissed') AS value",
    )
    return union_by_name([applications_df.filter("category IS NOT NULL"), alerts_df])


def _count_cell_records(records_df: DataFrame) -> DataFrame:
    """Materialise a ``count`` per cell, customer and value, so that the records are read and shuffled only once."""
    return materialise(
        records_df.groupBy("mart", "category", "month", "customer_id", "value").count()
    )


def _evaluate_cell_safety(counts_df: DataFrame, policy: DiversityPolicy) -> DataFrame:
    """Return each ``cell`` with its ``records``, ``persons``, top value's frequency (``commonest``) and ``is_safe``."""
    value_counts_df = counts_df.groupBy("cell", "value").agg(
        *to_columns(count="sum(count)")
    )
    cell_sizes_df = value_counts_df.groupBy("cell").agg(
        *to_columns(records="sum(count)", commonest="max(IF(value IS NULL, 0, count))")
    )
    person_counts_df = counts_df.groupBy("cell").agg(
        *to_columns(persons="count(DISTINCT customer_id)")
    )
    return cell_sizes_df.join(person_counts_df, "cell").selectExpr(
        "*", f"{policy.is_safe} AS is_safe"
    )


def assess_monthly_disclosure(
    records_df: DataFrame, policy: DiversityPolicy
) -> DataFrame:
    """Return each monthly cell's counts, ``is_safe``, and ``is_disclosed`` (all its records share one value).

    The result contains no sensitive values. It is a lower bound on disclosure: a mart's other measures, such as
    defaults, can reveal more.
    """
    cells_df = _evaluate_cell_safety(
        _count_cell_records(records_df).selectExpr(
            "*", "struct(mart, category, month) AS cell"
        ),
        policy,
    )
    return cells_df.selectExpr(
        "cell.*", "* EXCEPT (cell)", "commonest = records AS is_disclosed"
    )


def count_by_safe_period(records_df: DataFrame, policy: DiversityPolicy) -> DataFrame:
    """Count each category's ``records`` by value at the finest time grain that is safe.

    All time is split into years, a year into quarters and a quarter into months, but only if every child is safe.
    Periods therefore don't overlap, every record is counted once, and no unsafe cell can be derived by differencing
    within the result. A category that is unsafe even in total is flagged ``is_withheld`` and gets one row with a
    null value. Results from different days can still be differenced against each other, so publish only one.
    """
    path_expr = f"explode(transform(sequence(0, {len(PERIODS) - 1}), depth -> slice({_PERIOD_HIERARCHY_EXPR}, 1, depth))) AS path"
    counts_df = (
        _count_cell_records(records_df)
        .selectExpr("*", path_expr)
        .selectExpr("*", "struct(mart, category, path) AS cell")
    )
    parent_path_expr = "slice(cell.path, 1, greatest(size(cell.path) - 1, 0))"
    # A category has one cell per period, so the collected set is bounded by the number of calendar periods.
    unsplit_paths_expr = f"collect_set(IF(is_safe, NULL, {parent_path_expr})) OVER (PARTITION BY cell.mart, cell.category) AS unsplit"
    selected_cells_df = (
        _evaluate_cell_safety(counts_df, policy)
        .selectExpr(
            "cell", "cell.path", "NOT is_safe AS is_withheld", unsplit_paths_expr
        )
        .filter(
            "NOT exists(unsplit, above -> size(above) < size(path) AND above = slice(path, 1, size(above)))"
        )
        .filter(f"size(path) = {len(PERIODS) - 1} OR array_contains(unsplit, path)")
    )
    label_cols = to_columns(
        period=f"{string_array(PERIODS)}[size(path)]",
        period_start="try_element_at(path, -1)",
        value="IF(is_withheld, NULL, value)",
    )
    selected_counts_df = counts_df.join(
        selected_cells_df.select("cell", "is_withheld"), "cell"
    )
    return selected_counts_df.groupBy(
        "mart", "category", *label_cols, "is_withheld"
    ).agg(*to_columns(records="sum(count)"))
