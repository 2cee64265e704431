"""Test helpers for running jobs and comparing their output with the reference SQL."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cofferlake import restated
from cofferlake.catalogue import JOBS
from cofferlake.sources.extracts import EXTRACT_SCHEMAS
from tests.bank import SECRET

STATEMENTS = restated.load_sql_definitions(SECRET)


def _normalise_value(value):
    """Format dates and timestamps as strings, omitting the time at midnight UTC to keep expected values short."""
    if isinstance(value, datetime):
        return (
            value.astimezone(UTC)
            .replace(tzinfo=None)
            .isoformat(" ")
            .removesuffix(" 00:00:00")
        )
    return value.isoformat() if isinstance(value, date) else value


def _sort_key(values: Iterable) -> list:
    return [
        (value is not None, repr(value) if isinstance(value, list) else value)
        for value in values
    ]


class Rows(list):
    """A table as a list of dictionaries."""

    @classmethod
    def of(cls, df: DataFrame) -> "Rows":
        return cls(
            {name: _normalise_value(value) for name, value in row.items()}
            for row in df.toArrow().to_pylist()
        )

    def pick(self, *columns: str, **filters) -> list:
        """Return sorted column values from rows matching the equality filters, as tuples for multiple columns."""
        matching = (
            row
            for row in self
            if all(row[name] == value for name, value in filters.items())
        )
        projected = sorted(
            (tuple(row[name] for name in columns) for row in matching), key=_sort_key
        )
        return projected if len(columns) > 1 else [value for (value,) in projected]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that rows are equal as multisets on the expected columns, within floating-point tolerance."""
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    for actual_row, expected_row in zip(
        actual.pick(*columns), expected.pick(*columns), strict=True
    ):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-9) if isinstance(v, float) else v
                for v in expected_row
            )


class JobResults:
    """Results of running the given jobs on one extract directory. Jobs run concurrently to save time."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        names: Iterable[str],
        jobs: Mapping[str, Callable[..., DataFrame]] = JOBS,
        statements: Mapping[str, str] = STATEMENTS,
    ):
        self.data_dir = data_dir
        self.statements = statements
        self.plans = {}

        def run_job(name: str) -> Rows:
            df = jobs[name](spark, data_dir)
            rows = Rows.of(df)
            self.plans[name] = get_physical_plan(df)
            return rows

        with ThreadPoolExecutor(6) as pool:
            self._runs = {name: pool.submit(run_job, name) for name in names}

    def __getitem__(self, name: str) -> Rows:
        """Return a job's rows, asserting that they match its reference SQL if it has any."""
        rows = self._runs[name].result()
        if name in self.statements:
            expected = self.restated(name)
            assert [list(row) for row in rows[:1]] == [
                list(row) for row in expected[:1]
            ]
            assert_same_rows(rows, expected)
        return rows

    def restated(self, name: str) -> Rows:
        return self.query(f"SELECT * FROM {name}")

    def query(self, sql: str) -> Rows:
        with duckdb.connect() as connection:
            connection.execute("SET timezone = 'UTC'")
            for table in EXTRACT_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{self.data_dir}/{table}.parquet'"
                )
            cursor = connection.execute(restated.prepend_ctes(sql, self.statements))
            names = [column[0] for column in cursor.description]
            return Rows(
                dict(zip(names, map(_normalise_value, row), strict=True))
                for row in cursor.fetchall()
            )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_parquet_bytes(root: str) -> dict[Path, bytes]:
    """Return the raw bytes of every Parquet file under a directory, keyed by path."""
    return {
        path: path.read_bytes()
        for path in Path(root.removeprefix("file:")).rglob("*.parquet")
    }


def read_parquet_as_text(root: str) -> str:
    """Return all Parquet data under a directory as one string, for asserting that a value is absent."""
    return "".join(
        repr(pq.ParquetFile(path).read().to_pylist())
        for path in read_parquet_bytes(root)
    )


def collect_plan_metrics(df: DataFrame) -> list[tuple[str, dict[str, int]]]:
    """Execute the query and return the name and metrics of each node in its final physical plan."""

    def seq_to_list(scala_seq) -> list:
        return [scala_seq.apply(index) for index in range(scala_seq.size())]

    def walk_plan(plan) -> list:
        name = plan.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return walk_plan(
                plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
            )
        metrics = {
            metric._1(): metric._2().value()
            for metric in seq_to_list(plan.metrics().toSeq())
        }
        return [
            (name, metrics),
            *(
                node
                for child in seq_to_list(plan.children())
                for node in walk_plan(child)
            ),
        ]

    df.collect()
    return walk_plan(df._jdf.queryExecution().executedPlan())


def sum_plan_metric(df: DataFrame, metric: str) -> int:
    return sum(metrics.get(metric, 0) for _, metrics in collect_plan_metrics(df))
