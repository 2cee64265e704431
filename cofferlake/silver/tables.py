"""Silver table definitions, with their schemas and constraints."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from cofferlake.functions.clock import cast_in_utc, utc_date
from cofferlake.functions.money import MONEY, RATE
from cofferlake.operators.history import VALIDITY
from cofferlake.privacy.generalise import build_band_intervals
from cofferlake.silver.fx import CONVERSION_COLUMNS, provenance_check_expr
from cofferlake.silver.history_table import VALIDITY_COLUMNS
from cofferlake.silver.layer import MEASURES, Silver
from cofferlake.silver.movements import MOVEMENTS, PAYMENT, TRANSACTION, Movement
from cofferlake.sources.contracts import (
    CONTRACTS,
    DATE,
    FLAG,
    ID,
    INSTANT,
    REF_CODES,
    TEXT,
    Contract,
)
from cofferlake.sources.privacy_classes import build_classified_schema

HISTORY_TABLES = {
    "customers": "customer_history",
    "accounts": "account_history",
    "cards": "merge_card_history",
    "account_holders": "account_holders",
    "ref_codes": "reference_history",
}
CURRENT_TABLES = {
    "transactions": "silver_transactions",
    "payments": "silver_payments",
    "gl_transactions": "gl_transactions",
    "loan_applications": "loan_applications",
    "login_sessions": "login_sessions",
}


@dataclass(frozen=True)
class SilverTable:
    """A table definition: grain, schema, additional non-null columns, tokenised columns and a row-level check.

    Each column inherits its privacy class from the same-named column of ``entity``, or from the source
    column given in ``stems_from``, which may belong to another entity. Any other column is unclassified
    and is not allowed in gold.
    """

    entity: str
    build: Callable[[Silver], DataFrame]
    key: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    invariant: str = "true"
    stems_from: Mapping[str, str] = field(default_factory=dict)

    def schema(self, contracts: Mapping[str, Contract]) -> StructType:
        """Return the table schema with privacy classes as column metadata."""
        lineage = {
            name: name for name in contracts[self.entity].log_columns
        } | self.stems_from
        parts = {
            name: source_column.rpartition(".")
            for name, source_column in lineage.items()
        }
        sources = {
            name: (contracts[entity or self.entity], column)
            for name, (entity, _, column) in parts.items()
        }
        return build_classified_schema(self.columns, sources)


def align_temporal_types(df: DataFrame, contract: Contract) -> DataFrame:
    """Cast columns that a contract version changed between date and timestamp back to the types reports expect."""
    cast_exprs = {
        name: f"{cast_in_utc(name, contract.columns[name], expected_type)} AS {name}"
        for name, expected_type in CONTRACTS[contract.entity].columns.items()
        if {expected_type, contract.columns[name].upper()} == {DATE, INSTANT}
    }
    return (
        df.selectExpr(*(cast_exprs.get(name, name) for name in df.columns))
        if cast_exprs
        else df
    )


def _define_history_table(contract: Contract) -> SilverTable:
    entity = contract.entity
    columns = {
        name: dtype
        for name, dtype in contract.log_columns.items()
        if name not in MEASURES.get(entity, ())
    }
    return SilverTable(
        entity,
        (
            Silver.code_history
            if contract is REF_CODES
            else partial(Silver.history, entity=entity)
        ),
        (*contract.key, "valid_from"),
        columns | VALIDITY_COLUMNS,
        VALIDITY,
        contract.identifiers,
        stems_from=dict.fromkeys(VALIDITY, "updated_at"),
    )


def _define_current_table(contract: Contract) -> SilverTable:
    return SilverTable(
        contract.entity,
        partial(Silver.current, entity=contract.entity),
        contract.key,
        contract.log_columns,
        ("updated_at",),
        contract.identifiers,
        "NOT is_deleted",
    )


def _define_conformed_table(contract: Contract, kind: Movement) -> SilverTable:
    lineage = {"is_customer_initiated": kind.type_code, "amount_eur": kind.amount}
    return SilverTable(
        contract.entity,
        partial(Silver.conformed, kind=kind),
        contract.key,
        {**contract.log_columns, "is_customer_initiated": FLAG, **CONVERSION_COLUMNS},
        ("account_id", kind.at, kind.amount, kind.currency),
        contract.identifiers,
        provenance_check_expr(kind.amount, kind.currency, kind.at),
        dict.fromkeys(CONVERSION_COLUMNS, "fx_rates.rate") | lineage,
    )


def _define_balance_table(contract: Contract) -> SilverTable:
    lineage = {"observed_at": "updated_at", "balance_amount": "current_balance_amount"}
    column_names = ("account_id", *lineage, "currency_code", "batch_id")
    return SilverTable(
        contract.entity,
        Silver.balance_observations,
        ("account_id", "observed_at"),
        {name: contract.log_columns[lineage.get(name, name)] for name in column_names},
        ("balance_amount", "currency_code"),
        stems_from=lineage,
    )


def _define_contract_tables(contracts: Iterable[Contract]) -> dict[str, SilverTable]:
    """Define the tables whose schemas are derived from the given contracts."""
    tables = {}
    movements_by_entity = {kind.entity: kind for kind in MOVEMENTS}
    for contract in contracts:
        entity = contract.entity
        if entity in HISTORY_TABLES:
            tables[HISTORY_TABLES[entity]] = _define_history_table(contract)
        elif entity in movements_by_entity:
            tables[CURRENT_TABLES[entity]] = _define_conformed_table(
                contract, movements_by_entity[entity]
            )
        else:
            tables[CURRENT_TABLES[entity]] = _define_current_table(contract)
        if entity == "accounts":
            tables["balance_observations"] = _define_balance_table(contract)
    return tables


_SETTLEMENT_FILE_COLUMNS = {
    "settlement_date": DATE,
    "file_sequence": "INT",
    "revision": "INT",
    "network": TEXT,
    "settlement_currency": TEXT,
}

TABLES = {
    **_define_contract_tables(
        CONTRACTS[entity] for entity in (*HISTORY_TABLES, *reversed(CURRENT_TABLES))
    ),
    "customer_bands": SilverTable(
        "customers",
        lambda silver: build_band_intervals(
            align_temporal_types(
                silver.last_known("customers"), silver.contracts["customers"]
            )
        ),
        ("customer_id", "band_kind", "band"),
        {
            "customer_id": ID,
            "band_kind": TEXT,
            "band": TEXT,
            "valid_from_date": DATE,
            "valid_to_date": DATE,
        },
        ("valid_from_date", "valid_to_date"),
        stems_from=dict.fromkeys(
            ("band_kind", "band", "valid_from_date", "valid_to_date"), "date_of_birth"
        ),
    ),
    "daily_fx_calendar": SilverTable(
        "fx_rates",
        Silver.fx_calendar,
        ("currency_code", "calendar_date"),
        {
            "currency_code": TEXT,
            "calendar_date": DATE,
            "fx_rate": RATE,
            "fx_rate_date": DATE,
            "fx_published_at": INSTANT,
            "fx_is_carried": FLAG,
            "fx_is_provisional": FLAG,
        },
        ("fx_published_at", "fx_is_provisional"),
        invariant="fx_rate > 0 AND fx_rate_date <= calendar_date AND fx_is_carried = (fx_rate_date < calendar_date)",
        stems_from={
            "currency_code": "quote_currency",
            **dict.fromkeys(("fx_rate", "fx_is_carried", "fx_is_provisional"), "rate"),
            **dict.fromkeys(
                ("calendar_date", "fx_rate_date", "fx_published_at"), "rate_date"
            ),
        },
    ),
    "silver_card_settlements": SilverTable(
        "settlements",
        Silver.card_settlements,
        ("settlement_date", "file_sequence", "transaction_reference"),
        {
            **_SETTLEMENT_FILE_COLUMNS,
            "transaction_reference": TEXT,
            "clearing_date": DATE,
            "settlement_amount": MONEY,
            "card_id": ID,
            "transaction_id": ID,
            "merchant_code": TEXT,
        },
        (*_SETTLEMENT_FILE_COLUMNS, "clearing_date", "settlement_amount"),
        stems_from={
            "card_id": "cards.card_id",
            "transaction_id": "transactions.transaction_id",
            "merchant_code": "transactions.merchant_code",
        },
    ),
    "silver_settlement_totals": SilverTable(
        "settlement_totals",
        Silver.settlement_totals,
        ("settlement_date", "file_sequence", "network", "settlement_currency"),
        {
            **_SETTLEMENT_FILE_COLUMNS,
            "record_count": "BIGINT",
            "file_total_amount": MONEY,
        },
        ("revision", "record_count", "file_total_amount"),
        stems_from={"file_total_amount": "amount_total"},
    ),
    "sanctions_names": SilverTable(
        "sanctions_entities",
        Silver.sanctions_names,
        ("publisher_version", "entity_id", "name"),
        {
            "publisher_version": TEXT,
            "entity_id": TEXT,
            "name": TEXT,
            "name_type": TEXT,
            "name_normalised": TEXT,
        },
        ("name_type", "name_normalised"),
        stems_from=dict.fromkeys(("name", "name_type", "name_normalised"), "names"),
    ),
    "macro_observed_intervals": SilverTable(
        "macro_series",
        Silver.macro_intervals,
        ("series_id", "observation_date", "observed_from_date"),
        {
            "series_id": TEXT,
            "observation_date": DATE,
            "observed_from_date": DATE,
            "observed_to_date": DATE,
            "value": RATE,
            "is_latest": FLAG,
            "batch_id": TEXT,
        },
        ("observed_to_date", "is_latest"),
        stems_from=dict.fromkeys(
            ("observed_from_date", "observed_to_date", "is_latest"), "realtime_start"
        ),
    ),
}

# The largest tables are partitioned by the month of these date expressions.
PARTITION_DATE_EXPRS = {
    "silver_transactions": utc_date(TRANSACTION.at),
    "silver_payments": utc_date(PAYMENT.at),
    "gl_transactions": "posting_date",
    "login_sessions": utc_date("started_at"),
}

# These tables depend on other silver tables, so they are built last, from the stored upstream tables.
DERIVED_TABLES = ("silver_card_settlements", "daily_fx_calendar")


def get_versioned_tables(
    versioned_contracts: Mapping[str, Contract],
) -> dict[str, SilverTable]:
    """Return all table definitions, with the versioned contracts overriding the defaults."""
    return TABLES | _define_contract_tables(versioned_contracts.values())
