"""Row-level data quality checks that report violations or fail the job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cofferlake.errors import QualityError
from cofferlake.functions.expressions import matching_labels, quoted


def find_rule_violations(
    df: DataFrame, rules: Mapping[str, str], *columns: str
) -> DataFrame:
    """Return ``columns`` and ``rule`` for each violation, in one scan. A rule is violated when its condition is true."""
    return df.selectExpr(*columns, f"explode({matching_labels(rules)}) AS rule").filter(
        "rule IS NOT NULL"
    )


def with_assertion(df: DataFrame, invariant: str, message: str) -> DataFrame:
    """Add a lazy assertion that fails the query if it reads a row for which ``invariant`` is false or null.

    Including the partition ID in the message also stops the optimiser from pushing the check below the
    projections it references, which would evaluate them twice.
    """
    error_expr = (
        f"raise_error({quoted(message)} || ', in partition ' || spark_partition_id())"
    )
    return df.filter(f"IF({invariant}, true, {error_expr})")


def require_no_violations(
    violations_df: DataFrame, message: str, error_type: type[Exception] = QualityError
) -> None:
    """Raise an error with a few sample rows if there are any violations. Checks must not return personal data."""
    examples = violations_df.take(3)
    if examples:
        raise error_type(
            f"{message}, for example: {[row.asDict() for row in examples]}"
        )
