"""Builder for small test extracts. All names, numbers and keys are synthetic."""

import hashlib
import hmac
import json
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cofferlake.clearing.deliveries import LAYOUTS
from cofferlake.sources.contracts import CORE_CONTRACTS
from cofferlake.sources.extracts import EXTRACT_SCHEMAS
from cofferlake.sources.storage import to_ddl

SECRET = "made-up-secret"

_DEFAULTS = {
    "transactions": {
        "transaction_reference": "TR{}",
        "account_id": 1,
        "transaction_type_code": "card_purchase",
        "channel_code": "web",
        "transaction_status_code": "settled",
        "booked_at": "2026-08-03 12:00",
        "value_date": "2026-08-03",
        "transaction_amount": -10,
        "transaction_currency_code": "EUR",
    },
    "payments": {
        "payment_reference": "PA{}",
        "account_id": 1,
        "payment_type_code": "transfer_out",
        "payment_scheme_code": "sepa",
        "payment_status_code": "settled",
        "initiated_at": "2026-08-03 12:00",
        "payment_amount": 10,
        "payment_currency_code": "EUR",
    },
    "accounts": {
        "account_number": "ACCOUNT-{}",
        "account_type_code": "current",
        "currency_code": "EUR",
        "country_code": "DE",
        "account_status_code": "active",
        "opened_date": "2025-01-01",
        "overdraft_limit_amount": 0,
        "current_balance_amount": 0,
    },
    "account_holders": {
        "account_id": 1,
        "customer_id": 1,
        "holder_role_code": "primary",
        "ownership_weight": 1,
    },
    "cards": {
        "card_reference": "CARD-{}",
        "account_id": 1,
        "card_product_code": "debit",
        "card_bin": "999000",
        "card_last_four": "0001",
        "card_status_code": "active",
        "issued_date": "2025-01-01",
        "expiry_date": "2030-01-01",
    },
    "customers": {
        "customer_reference": "CUSTOMER-{}",
        "full_name": "Person {}",
        "date_of_birth": "1980-01-01",
        "kyc_status_code": "verified",
        "signup_date": "2025-01-01",
        "residence_country_code": "DE",
    },
    "gl_transactions": {
        "gl_transaction_reference": "GL{}",
        "posting_date": "2026-08-03",
    },
    "loan_applications": {
        "application_reference": "LA{}",
        "customer_id": 1,
        "loan_product_code": "personal",
        "loan_application_status_code": "approved",
        "applied_at": "2025-01-01 09:00",
        "requested_amount": 1000,
        "currency_code": "EUR",
    },
    "login_sessions": {
        "session_reference": "SE{}",
        "customer_id": 1,
        "channel_code": "web",
        "login_outcome_code": "success",
        "started_at": "2026-08-03 11:00",
        "device_fingerprint": "device-a",
        "ip_address": "192.0.2.1",
    },
}

_CODES = {
    "transaction_statuses": {"settled": {"is_posted": True}, "pending": {}},
    "payment_statuses": {
        "settled": {"is_posted": True},
        "rejected": {"is_declined": True},
    },
    "transaction_types": {
        "card_purchase": {"is_customer_initiated": True},
        "agent_deposit": {"is_customer_initiated": True},
        "account_fee": {"is_customer_initiated": False},
    },
    "payment_types": {
        "transfer_out": {"direction": "debit", "is_customer_initiated": True},
        "transfer_in": {"direction": "credit"},
    },
    "holder_roles": {
        "primary": {"is_primary": True, "carries_ownership": True},
        "joint": {"carries_ownership": True},
        "signatory": {},
    },
    "account_types": {"current": {"is_deposit_taking": True}},
    "card_products": {"debit": {"network": "net", "product_class_code": "consumer"}},
    "login_outcomes": {"success": {"is_successful": True}, "failed": {}},
    "loan_application_statuses": {
        "approved": {"is_decided": True, "is_approved": True},
        "rejected": {"is_decided": True},
    },
    "fraud_dispositions": {
        "fraud": {"is_final": True, "is_confirmed_fraud": True},
        "dismissed": {"is_final": True},
    },
    "currencies": {"EUR": {}},
}


def expected_token(value: str, secret: str = SECRET) -> str:
    return hmac.new(secret.encode(), value.encode(), hashlib.sha256).hexdigest()[:32]


def make_detail_line(reference: str, layout=LAYOUTS[1], **overrides: str) -> str:
    """Build a detail line for a clearing file."""
    values = {
        "record_type": "D",
        "transaction_reference": reference,
        "transaction_date": "2026-08-01",
        "clearing_date": "2026-08-02",
        "network": "net",
        "card_reference": "CARD-1",
        "masked_pan": "999000******0001",
        "presentment": "CP",
        "settlement_currency": "EUR",
        "settlement_amount": "10.0000",
        **overrides,
    }
    return ",".join(values.get(name, "") for name in layout)


def make_clearing_file(
    *records: str, day="2026-08-03", sequence=1, revision=1, layout=LAYOUTS[1]
) -> list[str]:
    """Build the lines of a valid clearing file containing the given detail and trailer records."""
    detail_count = sum(record.startswith("D,") for record in records)
    return [
        f"H,HUB,{day},{sequence},{revision},{day}T04:30:00Z,1",
        ",".join(layout),
        *records,
        f"Z,{detail_count}",
    ]


def make_sanctions_line(entity_id: str, without: str | None = None, **overrides) -> str:
    """Build a JSON line for a sanctions list."""
    timestamp = "2026-01-01T10:00:00"
    record = {
        "id": entity_id,
        "schema": "Person",
        "caption": "X",
        "datasets": [],
        "referents": [],
    }
    record |= {
        "first_seen": timestamp,
        "last_change": timestamp + "+02:00",
        "properties": {"name": ["Vex Orl"]},
        **overrides,
    }
    record.pop(without, None)
    return json.dumps(record)


class BankBuilder:
    """Builds test extracts with defaults for unspecified columns. Dates, timestamps and amounts may be strings."""

    def __init__(self, with_codes: bool = True):
        self.tables = {name: [] for name in EXTRACT_SCHEMAS}
        for ref_table, codes in _CODES.items() if with_codes else ():
            for code, attributes in codes.items():
                self.code(ref_table, code, **attributes)

    def add(self, entity: str, key: int, day: str = "2026-07-20", **values) -> None:
        """Add a change log row to the batch ingested on ``day``."""
        defaults = {
            name: value.format(key) if isinstance(value, str) else value
            for name, value in _DEFAULTS[entity].items()
        }
        row = {
            CORE_CONTRACTS[entity].key[0]: key,
            "is_deleted": False,
            **_ingest_metadata(entity, day),
            **defaults,
            **values,
        }
        self.tables[entity].append(row)

    def code(
        self, ref_table: str, code: str, day: str = "2026-07-20", **values
    ) -> None:
        row = {
            "ref_table": ref_table,
            "code": code,
            "is_active": True,
            **_ingest_metadata(ref_table, day),
            **values,
        }
        self.tables["ref_codes"].append(row)

    def customer_with_account(self, key: int, **account_overrides) -> None:
        self.add("customers", key)
        self.add("accounts", key, **account_overrides)
        self.add("account_holders", key, account_id=key, customer_id=key)

    def payload(
        self, kind: str, batch_id: str, request_key: str, body, **values
    ) -> int:
        payloads = self.tables["source_payloads"]
        text = body if body is None or isinstance(body, str) else json.dumps(body)
        row = {
            "kind": kind,
            "batch_id": batch_id,
            "request_key": request_key,
            "body": text,
        }
        payloads.append(
            {
                "payload_id": len(payloads) + 1,
                "received_at": "2026-08-03 16:30",
                "http_status": 200,
                **row,
                **values,
            }
        )
        return len(payloads)

    def rates(self, day: str, **rates: float) -> None:
        body = {"amount": 1.0, "base": "EUR", "date": day, "rates": rates}
        self.payload("fx_daily", f"fx-{day}", day, body, received_at=f"{day} 16:30")

    def snapshot(self, day: int, version: str | None, *lines: str) -> None:
        """Add a sanctions list snapshot received on the given day of August 2026."""
        index = json.dumps(
            {"version": version, "last_export": "2026-08-01T06:00:00", "resources": []}
        )
        received_at = f"2026-08-{day:02d} 08:00"
        self.payload(
            "sanctions",
            f"list-{day}",
            "latest",
            "\n".join(lines),
            index_body=index,
            received_at=received_at,
        )

    def delivery(
        self, delivery_id: int, received_at: str, lines: list[str], first_line: int = 1
    ) -> None:
        metadata = {
            "delivery_id": delivery_id,
            "file_name": f"file-{delivery_id}.csv",
            "received_at": received_at,
        }
        self.tables["clearing_lines"] += [
            {**metadata, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(lines, first_line)
        ]

    def write(self, output_dir: Path) -> str:
        for name, rows in self.tables.items():
            schema = _arrow_schema(name)
            typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows]
            pq.write_table(
                pa.Table.from_pylist(typed_rows, schema), output_dir / f"{name}.parquet"
            )
        return str(output_dir)


def _ingest_metadata(entity: str, day: str) -> dict:
    batch_id = f"{entity}-{day.replace('-', '')}T000000-01"
    return {
        "created_at": "2025-01-01",
        "updated_at": day,
        "batch_id": batch_id,
        "ingest_date": day,
    }


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(to_ddl(EXTRACT_SCHEMAS[table])))


def _coerce_value(value, data_type: pa.DataType):
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field, data_type.field(name).type)
            for name, field in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value)).replace(tzinfo=UTC)
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    return Decimal(str(value)) if pa.types.is_decimal(data_type) else value
