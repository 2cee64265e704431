"""Helpers for composing Spark SQL expressions."""

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_columns(*exprs: str, **aliased_exprs: str) -> list[Column]:
    """Convert expressions to Columns for ``agg`` and ``groupBy``, which don't parse SQL. Keywords become aliases."""
    return [
        F.expr(expr)
        for expr in (
            *exprs,
            *(f"{value} AS {alias}" for alias, value in aliased_exprs.items()),
        )
    ]


def comma_separated(items: Iterable[str]) -> str:
    return ", ".join(items)


def quoted(text: str) -> str:
    """Return an escaped SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def date_literal(value: date | None) -> str:
    """Return a SQL date literal, or a typed null for ``None``."""
    return f"DATE '{value.isoformat()}'" if value else "CAST(NULL AS DATE)"


def literal(value: str | int | float | date) -> str:
    """Return a SQL literal. Integers are typed as BIGINT."""
    if isinstance(value, str):
        return quoted(value)
    if isinstance(value, date):
        return date_literal(value)
    return f"double('{value}')" if isinstance(value, float) else f"{value}L"


def string_array(strings: Iterable[str]) -> str:
    return f"array({comma_separated(map(quoted, strings))})"


def is_in(value: str, strings: Iterable[str]) -> str:
    return f"{value} IN ({comma_separated(map(quoted, strings))})"


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the first label whose condition is true, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN {quoted(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array with one element per condition: its label if true, otherwise null."""
    label_exprs = (
        f"IF({condition}, {quoted(label)}, NULL)"
        for label, condition in conditions.items()
    )
    return f"array({comma_separated(label_exprs)})"


def any_null(columns: Iterable[str]) -> str:
    """Check whether any column is null. Evaluates to false if no columns are given."""
    return (
        "(" + (" OR ".join(f"{column} IS NULL" for column in columns) or "false") + ")"
    )


def pushdown_barrier(value: str) -> str:
    """Wrap an expensive expression in a single-row generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the column's expression at every
    reference to it. It can't do that with a generator's output.
    """
    return f"explode(array({value}))"
