"""Data contracts that define each source's schemas and privacy classes. Schemas are never inferred."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date

from cofferlake.functions.money import MONEY, RATE
from cofferlake.sources.storage import to_ddl

TEXT = "STRING"
ID = "BIGINT"
DATE = "DATE"
INSTANT = "TIMESTAMP"
FLAG = "BOOLEAN"
TEXT_ARRAY = "ARRAY<STRING>"

BATCH_COLUMNS = {"batch_id": TEXT, "ingest_date": DATE}


@dataclass(frozen=True)
class Contract:
    """The data contract for one entity. Nested fields of an array column are named ``array.field``.

    ``required`` columns are nullable in the source but must be non-null in the lake.
    ``identifiers`` are tokenised before they are stored. Gold exposes ``quasi_identifiers`` only
    after generalisation, and ``sensitive`` columns only in aggregates. ``entity_column`` is the
    discriminator for a table that holds several entities, each with its own batches. If ``version``
    is set, the contract is one of a series, and its batches are stored with that version's schema.
    """

    entity: str
    source: str
    key: tuple[str, ...]
    columns: Mapping[str, str]
    required: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()
    quasi_identifiers: tuple[str, ...] = ()
    sensitive: tuple[str, ...] = ()
    entity_column: str | None = None
    version: int | None = None
    in_force_from: date | None = None

    @property
    def log_columns(self) -> dict[str, str]:
        return {**self.columns, **BATCH_COLUMNS}

    def across(self, versions: Sequence["Contract"]) -> "Contract":
        """Merge this contract with later ``versions``, given oldest first, so one table can hold all their rows.

        The merged schema is the union of their columns plus ``contract_version``. Each column takes its
        type and privacy class from the latest version that defines it.
        """
        latest_by_column = {
            name: contract
            for contract in (self, *versions)
            for name in contract.columns
        }

        def get_columns_in_class(attr: str) -> tuple[str, ...]:
            candidates = (
                (column, name)
                for column, contract in latest_by_column.items()
                for name in getattr(contract, attr)
            )
            return tuple(
                name for column, name in candidates if name.partition(".")[0] == column
            )

        return replace(
            self,
            columns={
                **{
                    name: contract.columns[name]
                    for name, contract in latest_by_column.items()
                },
                "contract_version": "INT",
            },
            required=(),
            **{
                attr: get_columns_in_class(attr)
                for attr in ("identifiers", "quasi_identifiers", "sensitive")
            },
        )


def _struct_array_type(**fields: str) -> str:
    return f"ARRAY<STRUCT<{to_ddl(fields)}>>"


def _core_contract(
    entity: str, columns: Mapping[str, str], **kwargs: tuple[str, ...]
) -> Contract:
    """Build a core banking contract keyed on its first column, adding the source's audit columns."""
    audit_columns = {"created_at": INSTANT, "updated_at": INSTANT, "is_deleted": FLAG}
    return Contract(
        entity, "core", (next(iter(columns)),), {**columns, **audit_columns}, **kwargs
    )


TRANSACTIONS = _core_contract(
    "transactions",
    {
        "transaction_id": ID,
        "transaction_reference": TEXT,
        "account_id": ID,
        "card_id": ID,
        "merchant_code": TEXT,
        "agent_location_id": ID,
        "transaction_type_code": TEXT,
        "channel_code": TEXT,
        "transaction_status_code": TEXT,
        "authorisation_outcome_code": TEXT,
        "booked_at": INSTANT,
        "value_date": DATE,
        "transaction_amount": MONEY,
        "transaction_currency_code": TEXT,
        "is_card_present": FLAG,
        "reversal_of_transaction_id": ID,
        "counterparty_reference": TEXT,
        "fraud_alerts": _struct_array_type(
            alert_reference=TEXT,
            fraud_rule_code=TEXT,
            fraud_disposition_code=TEXT,
            alerted_at=INSTANT,
            dispositioned_at=INSTANT,
            alert_score=RATE,
        ),
    },
    required=("channel_code", "value_date"),
    identifiers=("counterparty_reference",),
    sensitive=("fraud_alerts.fraud_disposition_code", "fraud_alerts.alert_score"),
)

PAYMENTS = _core_contract(
    "payments",
    {
        "payment_id": ID,
        "payment_reference": TEXT,
        "account_id": ID,
        "payment_type_code": TEXT,
        "payment_scheme_code": TEXT,
        "payment_status_code": TEXT,
        "initiated_at": INSTANT,
        "booked_at": INSTANT,
        "settled_at": INSTANT,
        "payment_amount": MONEY,
        "payment_currency_code": TEXT,
        "counterparty_iban": TEXT,
        "counterparty_name": TEXT,
        "counterparty_country_code": TEXT,
        "remittance_reference": TEXT,
    },
    required=("payment_scheme_code",),
    identifiers=("counterparty_iban", "counterparty_name"),
    quasi_identifiers=("remittance_reference",),
)

ACCOUNTS = _core_contract(
    "accounts",
    {
        "account_id": ID,
        "account_number": TEXT,
        "iban": TEXT,
        "account_type_code": TEXT,
        "currency_code": TEXT,
        "country_code": TEXT,
        "account_status_code": TEXT,
        "opened_date": DATE,
        "closed_date": DATE,
        "overdraft_limit_amount": MONEY,
        "current_balance_amount": MONEY,
    },
    required=("overdraft_limit_amount",),
    identifiers=("account_number", "iban"),
)

ACCOUNT_HOLDERS = _core_contract(
    "account_holders",
    {
        "account_holder_id": ID,
        "account_id": ID,
        "customer_id": ID,
        "holder_role_code": TEXT,
        "ownership_weight": RATE,
    },
)

CARDS = _core_contract(
    "cards",
    {
        "card_id": ID,
        "card_reference": TEXT,
        "account_id": ID,
        "card_product_code": TEXT,
        "card_bin": TEXT,
        "card_last_four": TEXT,
        "card_status_code": TEXT,
        "issued_date": DATE,
        "expiry_date": DATE,
    },
    required=("card_bin",),
    identifiers=("card_reference",),
)

CUSTOMERS = _core_contract(
    "customers",
    {
        "customer_id": ID,
        "customer_reference": TEXT,
        "full_name": TEXT,
        "email": TEXT,
        "phone": TEXT,
        "national_identifier": TEXT,
        "date_of_birth": DATE,
        "kyc_status_code": TEXT,
        "risk_band_code": TEXT,
        "signup_date": DATE,
        "residence_country_code": TEXT,
        "addresses": _struct_array_type(
            address_type_code=TEXT,
            address_line_1=TEXT,
            city=TEXT,
            postal_code=TEXT,
            country_code=TEXT,
            valid_from_date=DATE,
            valid_to_date=DATE,
        ),
    },
    required=("kyc_status_code",),
    identifiers=(
        "customer_reference",
        "full_name",
        "email",
        "phone",
        "national_identifier",
        "addresses.address_line_1",
    ),
    quasi_identifiers=(
        "date_of_birth",
        "signup_date",
        "residence_country_code",
        "addresses",
    ),
    sensitive=("kyc_status_code", "risk_band_code"),
)

GL_TRANSACTIONS = _core_contract(
    "gl_transactions",
    {
        "gl_transaction_id": ID,
        "gl_transaction_reference": TEXT,
        "posting_date": DATE,
        "description": TEXT,
        "source_entity_code": TEXT,
        "source_entity_id": ID,
        "account_id": ID,
        "entries": _struct_array_type(
            gl_account_code=TEXT,
            entry_side_code=TEXT,
            amount=MONEY,
            entry_currency_code=TEXT,
        ),
    },
    required=("gl_transaction_reference",),
)

LOAN_APPLICATIONS = _core_contract(
    "loan_applications",
    {
        "loan_application_id": ID,
        "application_reference": TEXT,
        "customer_id": ID,
        "loan_product_code": TEXT,
        "loan_application_status_code": TEXT,
        "risk_band_code": TEXT,
        "decision_reason_code": TEXT,
        "applied_at": INSTANT,
        "decided_at": INSTANT,
        "requested_amount": MONEY,
        "approved_amount": MONEY,
        "currency_code": TEXT,
        "loan_id": ID,
        "loan_status_code": TEXT,
        "disbursed_date": DATE,
        "maturity_date": DATE,
        "written_off_date": DATE,
        "principal_amount": MONEY,
        "nominal_annual_rate": RATE,
        "term_months": "SMALLINT",
        "installments": _struct_array_type(
            installment_number="SMALLINT",
            due_date=DATE,
            due_amount=MONEY,
            paid_amount=MONEY,
            paid_at=INSTANT,
        ),
    },
    required=("application_reference",),
    sensitive=("risk_band_code", "decision_reason_code"),
)

LOGIN_SESSIONS = _core_contract(
    "login_sessions",
    {
        "login_session_id": ID,
        "session_reference": TEXT,
        "customer_id": ID,
        "channel_code": TEXT,
        "login_outcome_code": TEXT,
        "started_at": INSTANT,
        "ended_at": INSTANT,
        "device_fingerprint": TEXT,
        "ip_address": TEXT,
        "ip_country_code": TEXT,
    },
    required=("ip_address",),
    identifiers=("device_fingerprint", "ip_address"),
    quasi_identifiers=("ip_country_code",),
)

CORE_CONTRACTS = {
    contract.entity: contract
    for contract in (
        TRANSACTIONS,
        PAYMENTS,
        ACCOUNTS,
        ACCOUNT_HOLDERS,
        CARDS,
        CUSTOMERS,
        GL_TRANSACTIONS,
        LOAN_APPLICATIONS,
        LOGIN_SESSIONS,
    )
}

REF_CODES = Contract(
    "ref_codes",
    "code_lists",
    ("ref_table", "code"),
    {
        "ref_table": TEXT,
        "code": TEXT,
        "name": TEXT,
        "is_active": FLAG,
        "is_posted": FLAG,
        "is_customer_initiated": FLAG,
        "is_declined": FLAG,
        "is_final": FLAG,
        "is_confirmed_fraud": FLAG,
        "is_sepa": FLAG,
        "is_deposit_taking": FLAG,
        "is_open": FLAG,
        "is_primary": FLAG,
        "carries_ownership": FLAG,
        "is_decided": FLAG,
        "is_approved": FLAG,
        "implies_default": FLAG,
        "is_successful": FLAG,
        "direction": TEXT,
        "network": TEXT,
        "product_class_code": TEXT,
        "region_code": TEXT,
        "category": TEXT,
        "band_code": TEXT,
        "mcc_code": TEXT,
        "country_code": TEXT,
        "rate": RATE,
        "valid_from_date": DATE,
        "valid_to_date": DATE,
        "created_at": INSTANT,
        "updated_at": INSTANT,
    },
    entity_column="ref_table",
)

_QUOTE_COLUMNS = {
    "rate_date": DATE,
    "quote_currency": TEXT,
    "base_currency": TEXT,
    "rate": RATE,
}
FX_RATES = Contract(
    "fx_rates", "fx_daily", ("rate_date", "quote_currency"), _QUOTE_COLUMNS
)
FX_HISTORY = Contract(
    "fx_history", "fx_range", ("rate_date", "quote_currency"), _QUOTE_COLUMNS
)

MACRO_SERIES = Contract(
    "macro_series",
    "macro",
    ("series_id", "observation_date", "realtime_start"),
    {
        "series_id": TEXT,
        "observation_date": DATE,
        "realtime_start": DATE,
        "realtime_end": DATE,
        "value": RATE,
    },
)

SANCTIONS_ENTITIES = Contract(
    "sanctions_entities",
    "sanctions",
    ("entity_id",),
    {
        "publisher_version": TEXT,
        "entity_id": TEXT,
        "published_at": INSTANT,
        "entity_schema": TEXT,
        "caption": TEXT,
        "first_seen": INSTANT,
        "last_change": INSTANT,
        "names": TEXT_ARRAY,
        "aliases": TEXT_ARRAY,
        "birth_dates": TEXT_ARRAY,
        "topics": TEXT_ARRAY,
        "nationalities": TEXT_ARRAY,
        "countries": TEXT_ARRAY,
        "datasets": TEXT_ARRAY,
        "referents": TEXT_ARRAY,
    },
    sensitive=(
        "caption",
        "names",
        "aliases",
        "birth_dates",
        "topics",
        "nationalities",
        "countries",
    ),
)

_CLEARING_HEADER_COLUMNS = {
    "delivery_id": ID,
    "line_no": "INT",
    "processor_id": TEXT,
    "file_created_at": INSTANT,
    "settlement_date": DATE,
    "file_sequence": "INT",
    "revision": "INT",
}

SETTLEMENTS = Contract(
    "settlements",
    "clearing",
    ("transaction_reference",),
    {
        **_CLEARING_HEADER_COLUMNS,
        "transaction_reference": TEXT,
        "transaction_date": DATE,
        "clearing_date": DATE,
        "network": TEXT,
        "card_reference": TEXT,
        "masked_pan": TEXT,
        "merchant_category_code": TEXT,
        "presentment": TEXT,
        "settlement_currency": TEXT,
        "settlement_amount": MONEY,
    },
    required=(
        "transaction_date",
        "clearing_date",
        "network",
        "card_reference",
        "masked_pan",
        "presentment",
        "settlement_currency",
        "settlement_amount",
    ),
    identifiers=("card_reference",),
)

SETTLEMENT_TOTALS = Contract(
    "settlement_totals",
    "clearing",
    ("network", "settlement_currency"),
    {
        **_CLEARING_HEADER_COLUMNS,
        "network": TEXT,
        "settlement_currency": TEXT,
        "record_count": "BIGINT",
        "amount_total": MONEY,
    },
    required=("record_count", "amount_total"),
)

FEED_CONTRACTS = (
    FX_RATES,
    FX_HISTORY,
    MACRO_SERIES,
    SANCTIONS_ENTITIES,
    SETTLEMENTS,
    SETTLEMENT_TOTALS,
)

CONTRACTS = {
    contract.entity: contract
    for contract in (*CORE_CONTRACTS.values(), REF_CODES, *FEED_CONTRACTS)
}
SOURCES = sorted({contract.source for contract in CONTRACTS.values()})
