"""Single entry point to the silver layer, used by gold, the marts and the audits."""

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cofferlake.concurrency import (
    for_each,
    compute_once,
    shared_property,
    run_concurrently,
)
from cofferlake.functions.clock import MAX_TIMESTAMP, utc_date
from cofferlake.functions.expressions import to_columns, quoted
from cofferlake.functions.names import normalise_name
from cofferlake.operators import history
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.ordered import Timelines
from cofferlake.operators.rows import prevent_column_pruning, union_by_name
from cofferlake.operators.staging import materialise_lookup_table
from cofferlake.operators.temporal import VersionIndex
from cofferlake.privacy.suppression import (
    ERASED_HOLDINGS,
    get_erased_subjects,
    redact_sensitive_values,
)
from cofferlake.settings import token_key
from cofferlake.silver import feeds, settlements
from cofferlake.silver.bronze import Bronze, ExtractBronze
from cofferlake.silver.fx import RateBook
from cofferlake.silver.movements import MOVEMENTS, Movement
from cofferlake.sources.contracts import (
    CONTRACTS,
    CORE_CONTRACTS,
    CUSTOMERS,
    REF_CODES,
    Contract,
)
from cofferlake.sources.extracts import Extracts

# Maps each code column to its reference code list.
CODE_LISTS = {
    "account_type_code": "account_types",
    "card_product_code": "card_products",
    "country_code": "countries",
    "fraud_disposition_code": "fraud_dispositions",
    "holder_role_code": "holder_roles",
    "loan_application_status_code": "loan_application_statuses",
    "login_outcome_code": "login_outcomes",
    "mcc_code": "mcc_codes",
    "payment_scheme_code": "payment_schemes",
    "payment_status_code": "payment_statuses",
    "payment_type_code": "payment_types",
    "transaction_status_code": "transaction_statuses",
    "transaction_type_code": "transaction_types",
}

# Columns excluded from SCD Type 2 history because they change too often.
MEASURES = {
    "accounts": ("current_balance_amount",),
    "loan_applications": ("installments",),
}


def reused(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Mark a silver transformation whose result is shared by several reports; see ``Silver.intermediate``."""

    @wraps(build)
    def wrapper(silver: "Silver", *args: object) -> DataFrame:
        return silver.intermediate(build, *args)

    return wrapper


class Silver:
    """Silver tables as query plans over bronze. ``PublishedSilver`` reads the same tables from storage.

    Set ``whole_rows`` when reading all columns: an extra pass over the change log's keys is then cheaper
    than shuffling all its rows.
    """

    def __init__(self, bronze: Bronze, whole_rows: bool = False):
        self.bronze = bronze
        self.spark = bronze.spark
        self._current_rows = (
            history.current_rows_in_place if whole_rows else history.current_rows
        )
        self._shared_columns: Mapping[str, Sequence[str]] = {}

    @staticmethod
    def over_extracts(spark: SparkSession, data_dir: str) -> "Silver":
        return Silver(ExtractBronze(Extracts(spark, data_dir), token_key(spark)))

    def intermediate(self, build: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Return an intermediate result as a lazy plan, which is enough for a single report.

        A published build serves many reports, so it overrides this to materialise the result once.
        """
        return build(self, *args)

    @property
    def contracts(self) -> dict[str, Contract]:
        """Each entity's columns, types and privacy classes, with recorded contract versions applied."""
        return CONTRACTS | self.bronze.versioned

    def sharing(self, **columns: Sequence[str]) -> "Silver":
        """Return a copy for queries that read the given entities' current rows more than once.

        Those rows are projected to their key and the given columns, and are deduplicated only once.
        """
        projected = copy(self)
        projected._shared_columns = columns
        return projected

    def current(self, entity: str) -> DataFrame:
        """Return the latest record for each non-deleted key of a core entity."""
        key = CORE_CONTRACTS[entity].key
        df = self._suppressed(
            entity, self._current_rows(self.bronze.table(entity), key)
        )
        return (
            prevent_column_pruning(df, key, self._shared_columns[entity])
            if entity in self._shared_columns
            else df
        )

    def stored_rows(self, entity: str) -> DataFrame:
        """Return the stored table behind ``current``, which has a similar key distribution and is cheap to sample."""
        return self.bronze.table(entity)

    def states(self, entity: str) -> DataFrame:
        """Return a core entity's deduplicated change log, excluding deletes."""
        deduplicated_df = history.deduplicate_log(
            self.bronze.table(entity), CORE_CONTRACTS[entity].key
        )
        return self._suppressed(entity, deduplicated_df.filter("NOT is_deleted"))

    def last_known(self, entity: str) -> DataFrame:
        """Return each key's latest non-deleted record, so facts that reference a deleted key still resolve."""
        return history.get_latest_records(
            self.states(entity), CORE_CONTRACTS[entity].key
        )

    def history(self, entity: str) -> DataFrame:
        """Return the SCD Type 2 history of a core entity."""
        log_df = self.bronze.table(entity)
        key = CORE_CONTRACTS[entity].key
        return self._suppressed(
            entity,
            history.versions(
                log_df, key, MEASURES.get(entity, ()), self._changes(entity)
            ),
        )

    def code_history(self, code_list: str | None = None) -> DataFrame:
        """Return the SCD Type 2 history of one or all code lists. Codes are deactivated, but never deleted."""
        log_df = self._code_log(code_list).selectExpr("*", "false AS is_deleted")
        return history.versions(
            log_df, REF_CODES.key, changes=self._changes(REF_CODES.entity)
        ).drop("is_deleted")

    def codes(self, code_list: str) -> DataFrame:
        """Return the current rows of a code list, including inactive codes."""
        return history.get_latest_records(self._code_log(code_list), REF_CODES.key)

    def decode(self, df: DataFrame, column: str, *attributes: str) -> DataFrame:
        """Look up the code in ``column`` and add the given attributes, which are null for unknown codes."""
        return lookup_join(
            df,
            self.codes(CODE_LISTS[column]).selectExpr(f"code AS {column}", *attributes),
            column,
        )

    def having(self, df: DataFrame, column: str, flag: str) -> DataFrame:
        """Filter to rows whose code in ``column`` has ``flag`` set in its code list."""
        flagged_codes_df = (
            self.codes(CODE_LISTS[column]).filter(flag).selectExpr(f"code AS {column}")
        )
        return lookup_join(df, flagged_codes_df, column, "left_semi")

    @reused
    def primary_holders(self) -> DataFrame:
        """Return each account's primary holder, breaking ties by lowest customer ID."""
        primary_df = self.having(
            self.current("account_holders"), "holder_role_code", "is_primary"
        )
        return primary_df.groupBy("account_id").agg(
            *to_columns(customer_id="min(customer_id)")
        )

    def merchants(self) -> DataFrame:
        """Return merchant history with an added normalised name for matching."""
        return self.code_history("merchants").selectExpr(
            "*", f"{normalise_name('name')} AS name_normalised"
        )

    def movements(self, kind: Movement) -> DataFrame:
        """Return current transactions or payments with ``is_customer_initiated``.

        The flag comes from a point-in-time lookup, so editing a type doesn't change historical rows.
        """
        return self._type_versions(kind).resolve(self.current(kind.entity), kind.at)

    def in_euro(self, kind: Movement) -> DataFrame:
        """Return current transactions or payments with their EUR amount and FX rate provenance."""
        return self.rate_book.convert(
            self.current(kind.entity), kind.amount, kind.currency, kind.at
        )

    def conformed(self, kind: Movement) -> DataFrame:
        """Return current transactions or payments with the columns of both ``movements`` and ``in_euro``.

        Spark doesn't eliminate unused joins, so use this only when you need both.
        """
        rate_book, movements_df = run_concurrently(
            self.spark, lambda: self.rate_book, lambda: self.movements(kind)
        )
        return rate_book.convert(movements_df, kind.amount, kind.currency, kind.at)

    def balance_observations(self) -> DataFrame:
        return self.states("accounts").selectExpr(
            "account_id",
            "updated_at AS observed_at",
            "current_balance_amount AS balance_amount",
            "currency_code",
            "batch_id",
        )

    @shared_property
    def rate_book(self) -> RateBook:
        return RateBook.of(self.bronze.rates())

    def fx_calendar(self) -> DataFrame:
        timestamps_df = union_by_name(
            self.current(kind.entity).selectExpr(f"{kind.at} AS at")
            for kind in MOVEMENTS
        )
        max_date_df = timestamps_df.agg(*to_columns(utc_date("max(at)")))
        rate_book, (last_fact_date,) = run_concurrently(
            self.spark, lambda: self.rate_book, max_date_df.first
        )
        return rate_book.calendar(last_fact_date)

    def landed_clearing(self) -> list[DataFrame]:
        """Return the detail and trailer records of all clearing file revisions."""
        return for_each(
            self.spark, self.bronze.table, ["settlements", "settlement_totals"]
        )

    def card_settlements(self) -> DataFrame:
        details_df = self._of_winning_revisions("settlements")
        return settlements.resolve_lines(
            details_df, self.states("cards"), self.current("transactions")
        )

    def settlement_totals(self) -> DataFrame:
        return settlements.get_control_totals(
            self._of_winning_revisions("settlement_totals")
        )

    def sanctions_versions(self) -> DataFrame:
        """Return each sanctions list version that has at least one ingested entity, with its publication time."""
        return (
            self.bronze.table("sanctions_entities")
            .select("publisher_version", "published_at")
            .distinct()
        )

    def sanctions_names(self) -> DataFrame:
        return feeds.extract_sanctions_names(self.bronze.table("sanctions_entities"))

    def macro_intervals(self) -> DataFrame:
        return feeds.build_observation_intervals(self.bronze.table("macro_series"))

    @shared_property
    def _erased_customers(self) -> DataFrame | None:
        subjects_df = self.bronze.lake and get_erased_subjects(self.bronze.lake)
        return subjects_df and materialise_lookup_table(subjects_df)

    @shared_property
    def _erased_accounts(self) -> DataFrame:
        """Accounts held by erased data subjects now or since their erasure request, with each holding's end time."""
        held_accounts_df = lookup_join(
            self.primary_holders(), self._erased_customers, "customer_id", "left_semi"
        )
        roles_df = self.having(
            self.history("account_holders"), "holder_role_code", "is_primary"
        )
        erased_df = self.bronze.lake.control(ERASED_HOLDINGS, CUSTOMERS.source)
        end_time_dfs = [
            held_accounts_df.selectExpr("account_id", f"{MAX_TIMESTAMP} AS valid_to"),
            lookup_join(roles_df, erased_df, ERASED_HOLDINGS.key, "left_semi").select(
                "account_id", "valid_to"
            ),
        ]
        return materialise_lookup_table(
            union_by_name(end_time_dfs)
            .groupBy("account_id")
            .agg(*to_columns(held_until="max(valid_to)"))
        )

    def _suppressed(self, entity: str, df: DataFrame) -> DataFrame:
        """Redact the sensitive values of erased data subjects. Account rows are attributed to the primary holder."""
        contract = self.contracts[entity]
        if (
            entity not in CORE_CONTRACTS
            or not contract.sensitive
            or self._erased_customers is None
        ):
            return df
        erased_df = (
            self._erased_customers
            if "customer_id" in contract.columns
            else self._erased_accounts
        )
        return redact_sensitive_values(df, contract, erased_df)

    def _of_winning_revisions(self, entity: str) -> DataFrame:
        df, revisions_df = run_concurrently(
            self.spark, lambda: self.bronze.table(entity), self.bronze.revisions
        )
        return settlements.filter_to_latest_revisions(
            df, settlements.get_latest_revisions(revisions_df)
        )

    def _changes(self, entity: str) -> Timelines:
        log_df = self.bronze.table(entity)
        key = CONTRACTS[entity].key
        return compute_once(
            self, (Timelines, entity), lambda: history.build_timelines(log_df, key)
        )

    def _code_log(self, code_list: str | None) -> DataFrame:
        log_df = self.bronze.table(REF_CODES.entity)
        return (
            log_df.filter(f"ref_table = {quoted(code_list)}") if code_list else log_df
        )

    def _type_versions(self, kind: Movement) -> VersionIndex:
        def build_index() -> VersionIndex:
            types = self.code_history(CODE_LISTS[kind.type_code])
            flags = types.selectExpr(
                f"code AS {kind.type_code}",
                "valid_from",
                "valid_to",
                "is_customer_initiated",
            )
            return VersionIndex.of(flags, kind.type_code)

        return compute_once(self, (VersionIndex, kind), build_index)
