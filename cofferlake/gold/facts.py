"""Fact tables. Each fact references the dimension versions valid at its event time, and no rows are dropped."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from cofferlake.concurrency import for_each, compute_once, run_concurrently
from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import to_columns, comma_separated, quoted
from cofferlake.gold.balances import (
    ACCOUNT_BALANCE_COLUMNS,
    balance_periods,
    explode_days_by_month,
    estimate_daily_partitions,
)
from cofferlake.gold.dimensions import (
    DIMENSIONS,
    NOT_APPLICABLE,
    UNKNOWN,
    extend_date_dimension,
)
from cofferlake.gold.holders import with_primary_holder
from cofferlake.gold.loans import (
    LOAN_BALANCE_COLUMNS,
    days_past_due,
    build_loan_periods,
)
from cofferlake.operators.rows import explode_with_position, union_by_name
from cofferlake.operators.temporal import VersionIndex
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.silver.layer import Silver
from cofferlake.silver.movements import PAYMENT, TRANSACTION
from cofferlake.silver.tables import TABLES
from cofferlake.sources import storage


def _get_version_index(silver: Silver, dimension: str) -> VersionIndex:
    def build_index() -> VersionIndex:
        versions = DIMENSIONS[dimension].versions(silver)
        key_exprs = (
            f"natural_key AS {dimension}_key",
            f"surrogate_key AS {dimension}_sk",
        )
        version_keys = versions.selectExpr(
            *key_exprs, "valid_from", "valid_to", f"valid_from AS {dimension}_version"
        )
        return VersionIndex.of(version_keys, f"{dimension}_key")

    return compute_once(silver, (VersionIndex, dimension), build_index)


@dataclass(frozen=True)
class Fact:
    """A fact table definition. ``references`` maps each dimension to its foreign key, resolved as of ``at``.

    Unresolved foreign keys map to the unknown member. A null key maps to the not-applicable member
    only for ``optional`` dimensions, and only when that dimension's condition holds.
    ``day`` is the date expression for a stored fact row.
    """

    rows: Callable[[Silver], DataFrame]
    at: str
    day: str
    columns: tuple[str, ...]
    references: Mapping[str, str]
    optional: Mapping[str, str] = field(default_factory=dict)

    def table(self, silver: Silver) -> DataFrame:
        source_df, indexes = run_concurrently(
            silver.spark,
            partial(self.rows, silver),
            partial(
                for_each,
                silver.spark,
                partial(_get_version_index, silver),
                self.references,
            ),
        )
        key_exprs = [
            f"{column} AS {name}_key" for name, column in self.references.items()
        ]
        facts = self._resolved(source_df, key_exprs, indexes)
        fact_columns = facts.columns[: len(self.columns)]
        unknown_key_count = " + ".join(
            f"int({name}_sk = {UNKNOWN})" for name in self.references
        )
        return facts.selectExpr(
            *fact_columns,
            *map(self._surrogate_key, self.references),
            *(f"{name}_version" for name in self.references),
        ).selectExpr("*", f"{unknown_key_count} AS unknown_keys")

    def _resolved(
        self, source_df: DataFrame, key_exprs: list[str], indexes: list[VersionIndex]
    ) -> DataFrame:
        """Return the fact columns, followed by each dimension's key and version.

        Each task already sorts its facts on write, so a shuffle hash join is used to avoid sorting them twice.
        """
        facts = source_df.selectExpr(
            *self.columns, *key_exprs, f"{self.at} AS happened_at"
        )
        for version_index in indexes:
            facts = version_index.resolve(facts, "happened_at", join="shuffle_hash")
        return facts

    def _surrogate_key(self, name: str) -> str:
        is_not_applicable = f"{name}_key IS NULL AND {self.optional.get(name, 'false')}"
        return f"coalesce({name}_sk, IF({is_not_applicable}, {NOT_APPLICABLE}, {UNKNOWN})) AS {name}_sk"


class DailyFact(Fact):
    """An end-of-day snapshot fact. ``rows`` returns periods, and the first of ``columns`` is the entity key.

    There are far fewer periods than days, so dimensions are joined before periods are exploded into daily rows.
    """

    def _resolved(
        self, source_df: DataFrame, key_exprs: list[str], indexes: list[VersionIndex]
    ) -> DataFrame:
        segments = source_df.selectExpr(
            "*", *key_exprs, "from_date AS first_day", "through_date AS last_day"
        )
        for version_index in indexes:
            segments = version_index.cut(segments)
        dimension_columns = (
            f"{name}_{suffix}"
            for name in self.references
            for suffix in ("key", "sk", "version")
        )
        return self._days(segments, source_df).selectExpr(
            *self.columns, *dimension_columns
        )

    def _days(self, segments: DataFrame, periods: DataFrame) -> DataFrame:
        return explode_days_by_month(
            segments, self.columns[0], estimate_daily_partitions(periods)
        )


class UnpartitionedDailyFact(DailyFact):
    """A ``DailyFact`` that skips the shuffle by month, for consumers that don't write the rows."""

    def _days(self, segments: DataFrame, periods: DataFrame) -> DataFrame:
        return segments.selectExpr(
            "*", "explode(sequence(first_day, last_day)) AS balance_date"
        )


def _end_of_day(date_expr: str) -> str:
    return f"timestamp_seconds(unix_date({date_expr}) * 86400L + 86399)"


_LOAN_DIMENSION_KEYS = {
    "customer": "customer_id",
    "loan_product": "loan_product_code",
    "currency": "currency_code",
}

# Sensitive columns, such as an alert's disposition or an applicant's risk band, are excluded from fact tables.
FACTS = {
    "transactions": Fact(
        lambda silver: with_primary_holder(silver, silver.in_euro(TRANSACTION)),
        "booked_at",
        "booking_date",
        ("transaction_id", f"{utc_date('booked_at')} AS booking_date", "amount_eur"),
        {
            "account": "account_id",
            "card": "card_id",
            "merchant": "merchant_code",
            "customer": "customer_id",
        },
        optional={"card": "true", "merchant": "true"},
    ),
    "payments": Fact(
        lambda silver: with_primary_holder(silver, silver.in_euro(PAYMENT)),
        "initiated_at",
        "initiation_date",
        (
            "payment_id",
            f"{utc_date('initiated_at')} AS initiation_date",
            "payment_type_code",
            "payment_status_code",
            "counterparty_country_code",
            "amount_eur",
        ),
        {
            "account": "account_id",
            "customer": "customer_id",
            "currency": "payment_currency_code",
        },
    ),
    "ledger_entries": Fact(
        lambda silver: explode_with_position(
            silver.current("gl_transactions"), "entries", "entry_no"
        ),
        _end_of_day("posting_date"),
        "posting_date",
        (
            "gl_transaction_id",
            "entry_no",
            "posting_date",
            "gl_account_code",
            "entry_side_code",
            "amount",
        ),
        {"account": "account_id", "currency": "entry_currency_code"},
        optional={"account": "true"},
    ),
    "fraud_alerts": Fact(
        lambda silver: with_primary_holder(
            silver,
            explode_with_position(
                silver.current("transactions"), "fraud_alerts", "alert_no"
            ),
        ),
        "coalesce(alerted_at, booked_at)",
        utc_date("alerted_at"),
        ("transaction_id", "alert_no", "alerted_at", "dispositioned_at"),
        {
            "detection_rule": "fraud_rule_code",
            "card": "card_id",
            "customer": "customer_id",
        },
        optional={"card": "true"},
    ),
    "login_sessions": Fact(
        lambda silver: silver.current("login_sessions"),
        "started_at",
        utc_date("started_at"),
        (
            "login_session_id",
            "started_at",
            "ended_at",
            "channel_code",
            "login_outcome_code",
        ),
        {"customer": "customer_id"},
    ),
    "loan_applications": Fact(
        lambda silver: silver.current("loan_applications"),
        "applied_at",
        utc_date("applied_at"),
        (
            "loan_application_id",
            "applied_at",
            "decided_at",
            "loan_application_status_code",
            "requested_amount",
            "approved_amount",
            "loan_id",
        ),
        _LOAN_DIMENSION_KEYS,
    ),
    "loan_installments": Fact(
        lambda silver: explode_with_position(
            silver.current("loan_applications"), "installments", "installment_no"
        ),
        _end_of_day("due_date"),
        "due_date",
        (
            "loan_application_id",
            "installment_no",
            "loan_id",
            "due_date",
            "due_amount",
            "paid_amount",
            "paid_at",
        ),
        _LOAN_DIMENSION_KEYS,
    ),
    "card_settlements": Fact(
        lambda silver: silver.card_settlements(),
        _end_of_day("clearing_date"),
        "clearing_date",
        (
            "settlement_date",
            "file_sequence",
            "transaction_reference",
            "transaction_id",
            "clearing_date",
            "network",
            "settlement_amount",
        ),
        {
            "card": "card_id",
            "merchant": "merchant_code",
            "currency": "settlement_currency",
        },
        optional={"merchant": "transaction_id IS NOT NULL"},
    ),
}


def build_daily_facts(
    as_of: date, kind: type[DailyFact] = DailyFact
) -> dict[str, Fact]:
    """Return the daily-grain fact definitions, keyed by table name."""
    daily_exprs = {"days_past_due": f"{days_past_due('balance_date')} AS days_past_due"}
    return {
        "account_balance_daily": kind(
            lambda silver: balance_periods(silver, as_of),
            _end_of_day("balance_date"),
            "balance_date",
            ACCOUNT_BALANCE_COLUMNS,
            {"account": "account_id", "currency": "currency_code"},
        ),
        "loan_balance_daily": kind(
            lambda silver: build_loan_periods(
                silver.current("loan_applications"), as_of
            ),
            _end_of_day("balance_date"),
            "balance_date",
            tuple(daily_exprs.get(name, name) for name in LOAN_BALANCE_COLUMNS),
            {"loan_product": "loan_product_code", "currency": "currency_code"},
        ),
        "daily_fx_calendar": Fact(
            lambda silver: silver.fx_calendar(),
            _end_of_day("calendar_date"),
            "calendar_date",
            tuple(TABLES["daily_fx_calendar"].columns),
            {"currency": "currency_code"},
        ),
    }


def count_member_usage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the ``facts`` in each stored table that reference each ``dimension`` and ``surrogate_key``."""

    def unpivot_surrogate_keys(table_name: str, facts: DataFrame) -> DataFrame:
        key_pairs = [
            f"{quoted(name)}, {name}_sk"
            for name in DIMENSIONS
            if f"{name}_sk" in facts.columns
        ]
        stack_expr = f"stack({len(key_pairs)}, {comma_separated(key_pairs)}) AS (dimension, surrogate_key)"
        return facts.selectExpr(f"{quoted(table_name)} AS table_name", stack_expr)

    references = union_by_name(
        unpivot_surrogate_keys(table_name, facts)
        for table_name, facts in tables.items()
    )
    return references.groupBy(*references.columns).agg(*to_columns(facts="count(*)"))


def count_unknown_member_facts(usage: DataFrame) -> DataFrame:
    """Count facts that reference the unknown member per table and dimension, given ``count_member_usage`` output."""
    unknown_count = f"sum(IF(surrogate_key = {UNKNOWN}, facts, 0))"
    return usage.groupBy("table_name", "dimension").agg(
        *to_columns(unknown_facts=unknown_count)
    )


def write_fact(silver: Silver, name: str, root: str) -> DataFrame:
    """Rebuild a fact table and its unknown-member report, and extend the date dimension to cover it."""
    table_name = f"fact_{name}"
    facts = storage.write_new_build(
        enforce_privacy_policy(FACTS[name].table(silver), table_name),
        f"{root}/{table_name}",
        FACTS[name].day,
    )
    run_concurrently(
        silver.spark,
        lambda: storage.write_new_build(
            count_unknown_member_facts(count_member_usage({table_name: facts})),
            f"{root}/{table_name}_unknown_members",
        ),
        lambda: extend_date_dimension(silver.spark, f"{root}/dim_date", [facts]),
    )
    return facts
