"""Parse and serialise the JSON documents that define contract versions for core tables.

A document has ``entity``, ``version``, ``in_force_from`` (a date, or null for the first version),
``primary_key`` and ``columns``. Each column has ``name``, a Spark SQL ``type``, a ``privacy`` class
and, if it must not be null, ``required``.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

from cofferlake.errors import PrivacyError
from cofferlake.sources.contracts import TRANSACTIONS, Contract
from cofferlake.sources.privacy_classes import NON_PERSONAL, RESTRICTED_CLASSES

# Maps each privacy class allowed on nested array fields to the column's JSON key that lists those fields.
_FIELD_CLASSES = {"identifiers": "identifier_fields", "sensitive": "sensitive_fields"}


def parse_contract(document: Mapping[str, Any]) -> Contract:
    """Parse a contract document, raising ``PrivacyError`` if any column lacks a valid privacy class.

    An array column lists its nested identifier fields in ``identifier_fields``
    and its nested sensitive fields in ``sensitive_fields``.
    """
    entity = document["entity"]
    columns = document["columns"]
    if unclassified := [
        c["name"]
        for c in columns
        if c.get("privacy") not in (*RESTRICTED_CLASSES, NON_PERSONAL)
    ]:
        raise PrivacyError(
            f"version {document['version']} of {entity} gives no privacy class for {unclassified}"
        )
    privacy_classes = {
        attr: tuple(c["name"] for c in columns if c["privacy"] == name)
        for name, attr in RESTRICTED_CLASSES.items()
    }
    for attr, key in _FIELD_CLASSES.items():
        privacy_classes[attr] += tuple(
            f"{c['name']}.{name}" for c in columns for name in c.get(key, ())
        )
    return Contract(
        entity,
        TRANSACTIONS.source,
        (document["primary_key"],),
        {column["name"]: column["type"] for column in columns},
        required=tuple(column["name"] for column in columns if column.get("required")),
        **privacy_classes,
        version=document["version"],
        in_force_from=document.get("in_force_from")
        and date.fromisoformat(document["in_force_from"]),
    )


def serialise_contract(contract: Contract) -> dict[str, Any]:
    """Convert a contract to a JSON-serialisable document."""
    class_by_column = {
        column: name
        for name, attr in RESTRICTED_CLASSES.items()
        for column in getattr(contract, attr)
    }

    def get_nested_fields(column: str, attr: str) -> list[str]:
        return [
            name.partition(".")[2]
            for name in getattr(contract, attr)
            if name.startswith(f"{column}.")
        ]

    return {
        "entity": contract.entity,
        "version": contract.version,
        "in_force_from": contract.in_force_from and contract.in_force_from.isoformat(),
        "primary_key": contract.key[0],
        "columns": [
            {
                "name": name,
                "type": data_type,
                "privacy": class_by_column.get(name, NON_PERSONAL),
                "required": name in contract.required,
                **{
                    key: get_nested_fields(name, attr)
                    for attr, key in _FIELD_CLASSES.items()
                },
            }
            for name, data_type in contract.columns.items()
        ],
    }
