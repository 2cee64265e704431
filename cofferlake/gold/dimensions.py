"""Versioned (SCD Type 2) dimensions with stable surrogate keys."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from cofferlake.concurrency import for_each
from cofferlake.functions.clock import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    month_start,
    utc_date,
)
from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.gold.snapshot import generalised_attributes
from cofferlake.operators.history import VALIDITY
from cofferlake.operators.rows import create_literal_df, union_by_name
from cofferlake.operators.rules import require_no_violations
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.quality.table_checks import find_duplicate_keys
from cofferlake.silver.layer import Silver
from cofferlake.sources import storage
from cofferlake.sources.contracts import CORE_CONTRACTS, DATE
from cofferlake.sources.privacy_classes import mark_non_personal

UNKNOWN, NOT_APPLICABLE = -1, -2
MEMBER_COLUMNS = ("member", "durable_key", *VALIDITY, "surrogate_key")


@dataclass(frozen=True)
class Dimension:
    """A dimension built from the history of ``source``, a core entity or code list. ``derived`` attributes depend on ``as_of``."""

    source: str
    attributes: tuple[str, ...]
    derived: Callable[[date], list[Column]] = lambda as_of: []

    def versions(self, silver: Silver) -> DataFrame:
        """Return the source history with ``natural_key``, ``durable_key`` and ``surrogate_key``.

        The surrogate key is a hash of the natural key and ``valid_from``. Unlike a sequence, it needs
        no coordination and is stable across rebuilds and inserts. At 63 bits, the collision
        probability is 1 in 1,800 for 100 million versions, so every build checks uniqueness.
        """
        is_core = self.source in CORE_CONTRACTS
        history = (
            silver.history(self.source) if is_core else silver.code_history(self.source)
        )
        key = CORE_CONTRACTS[self.source].key[0] if is_core else "code"
        return history.selectExpr(
            "*",
            f"{key} AS natural_key",
            f"string({key}) AS durable_key",
            f"shiftrightunsigned(xxhash64(string({key}), valid_from), 1) AS surrogate_key",
        )

    def table(self, silver: Silver, as_of: date) -> DataFrame:
        """Return all versions plus the unknown and not-applicable members that unresolved facts reference."""
        attributes = (*to_columns(*self.attributes), *self.derived(as_of))
        versions = self.versions(silver).select(
            *to_columns(member="'version'"), *MEMBER_COLUMNS[1:], *attributes
        )
        members = [("unknown", UNKNOWN), ("not_applicable", NOT_APPLICABLE)]
        reserved_members = create_literal_df(
            silver.spark, ["member", "surrogate_key"], members
        ).selectExpr(
            "*",
            "'' AS durable_key",
            f"{MIN_TIMESTAMP} AS valid_from",
            f"{MAX_TIMESTAMP} AS valid_to",
            "true AS is_current",
        )
        return union_by_name([versions, reserved_members])


DIMENSIONS = {
    "customer": Dimension("customers", ("customer_reference",), generalised_attributes),
    "account": Dimension(
        "accounts",
        (
            "account_type_code",
            "currency_code",
            "country_code",
            "account_status_code",
            "opened_date",
            "closed_date",
            "overdraft_limit_amount",
        ),
    ),
    "card": Dimension(
        "cards",
        (
            "account_id",
            "card_product_code",
            "card_status_code",
            "issued_date",
            "expiry_date",
        ),
    ),
    "merchant": Dimension(
        "merchants", ("name", "mcc_code", "country_code", "is_active")
    ),
    "loan_product": Dimension("loan_products", ("name", "rate", "is_active")),
    "currency": Dimension("currencies", ("name", "is_active")),
    "detection_rule": Dimension("fraud_rules", ("name", "is_active")),
}


def _extract_dates(table: DataFrame) -> DataFrame:
    """Return every date and timestamp in the table as a ``calendar_date``, excluding validity and version columns."""
    date_exprs = [
        name if dtype == "date" else utc_date(name)
        for name, dtype in table.dtypes
        if dtype in ("date", "timestamp")
        and name not in VALIDITY
        and not name.endswith("_version")
    ]
    return table.selectExpr(
        f"explode(CAST(array({comma_separated(date_exprs)}) AS ARRAY<DATE>)) AS calendar_date"
    )


def extend_date_dimension(
    spark: SparkSession, path: str, tables: Iterable[DataFrame]
) -> DataFrame:
    """Extend the date dimension to cover all dates in ``tables`` without gaps, and return its dates."""
    existing_dates = storage.read_table(spark, path, {"calendar_date": DATE})
    date_bounds = to_columns(
        "coalesce(unix_date(min(calendar_date)), 0)",
        "coalesce(unix_date(max(calendar_date)) + 1, 0)",
    )
    start, end = (
        union_by_name([existing_dates, *map(_extract_dates, tables)])
        .agg(*date_bounds)
        .first()
    )
    all_dates = spark.range(start, end, numPartitions=1).selectExpr(
        "date_from_unix_date(int(id)) AS calendar_date"
    )
    missing_dates = (
        mark_non_personal(all_dates, "calendar")
        .join(existing_dates, "calendar_date", "left_anti")
        .selectExpr(
            "calendar_date",
            f"{month_start('calendar_date')} AS month_start",
            "day(last_day(calendar_date)) AS days_in_month",
            "calendar_date = last_day(calendar_date) AS is_month_end",
            "weekday(calendar_date) < 5 AS is_weekday",
        )
    )
    enforce_privacy_policy(missing_dates, "dim_date").write.mode("append").parquet(path)
    return storage.read_table(spark, path, {"calendar_date": DATE})


def validate_dimension_members(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Check that surrogate keys are unique within each stored dimension, and return all members."""
    members = union_by_name(
        df.selectExpr(f"{quoted(name)} AS dimension", *MEMBER_COLUMNS)
        for name, df in tables.items()
    )
    require_no_violations(
        find_duplicate_keys(members, ["dimension", "surrogate_key"]),
        "surrogate keys collide",
    )
    return members


def write_dimensions(silver: Silver, root: str, as_of: date) -> DataFrame:
    """Rebuild each dimension table, extend the date dimension, and return all members read back from storage."""

    def write_dimension(name: str) -> tuple[str, DataFrame]:
        dimension_df = enforce_privacy_policy(
            DIMENSIONS[name].table(silver, as_of), f"dim_{name}"
        )
        return name, storage.write_new_build(dimension_df, f"{root}/dim_{name}")

    spark = silver.spark
    tables = dict(for_each(silver.spark, write_dimension, DIMENSIONS))
    extend_date_dimension(
        spark,
        f"{root}/dim_date",
        [*tables.values(), create_literal_df(spark, ["as_of"], [(as_of,)])],
    )
    return validate_dimension_members(tables)
