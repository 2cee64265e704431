"""Privacy classification of source columns, and schemas that store it as Spark column metadata."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType

from cofferlake.operators.provenance import Origin, origins_to_metadata, with_metadata
from cofferlake.sources.contracts import CORE_CONTRACTS, Contract
from cofferlake.sources.storage import to_ddl

IDENTIFIER = "identifier"
QUASI_IDENTIFIER = "quasi_identifier"
SENSITIVE = "sensitive"
PSEUDONYMOUS_KEY = "pseudonymous_key"
NON_PERSONAL = "non_personal"

# Maps each restricted privacy class to the Contract attribute that lists its columns.
RESTRICTED_CLASSES = {
    IDENTIFIER: "identifiers",
    QUASI_IDENTIFIER: "quasi_identifiers",
    SENSITIVE: "sensitive",
}

# Pseudonymous keys: columns that don't identify a person directly, but link to their record in the lake.
_RECORD_KEYS = {
    *(contract.key[0] for contract in CORE_CONTRACTS.values()),
    "loan_id",
    "reversal_of_transaction_id",
    "source_entity_id",
    "alert_reference",
    "application_reference",
    "gl_transaction_reference",
    "payment_reference",
    "session_reference",
    "transaction_reference",
}


def get_column_origin(contract: Contract, name: str) -> Origin:
    """Return the origin and privacy class of a column or a nested ``array.field``.

    A nested field with no class of its own inherits the class of its parent array.
    """
    restricted_classes = [
        privacy_class
        for candidate_name in (name, name.partition(".")[0])
        for privacy_class, attribute in RESTRICTED_CLASSES.items()
        if candidate_name in getattr(contract, attribute)
    ]
    default_class = (
        PSEUDONYMOUS_KEY if name.rpartition(".")[2] in _RECORD_KEYS else NON_PERSONAL
    )
    return Origin(f"{contract.entity}.{name}", [*restricted_classes, default_class][0])


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def build_classified_schema(
    columns: Mapping[str, str], sources: Mapping[str, tuple[Contract, str]]
) -> StructType:
    """Build a schema that tags each column with the privacy class of its source contract column.

    Columns missing from ``sources`` are left unclassified.
    """

    def classify_field(
        field: StructField, contract: Contract, name: str
    ) -> StructField:
        element_type = getattr(field.dataType, "elementType", None)
        if not isinstance(element_type, StructType):
            return StructField(
                field.name,
                field.dataType,
                metadata=origins_to_metadata([get_column_origin(contract, name)]),
            )
        classified_type = StructType(
            [
                classify_field(child, contract, f"{name}.{child.name}")
                for child in element_type
            ]
        )
        origins = (
            get_column_origin(contract, f"{name}.{child}")
            for child in element_type.names
        )
        return StructField(
            field.name,
            ArrayType(classified_type),
            metadata=origins_to_metadata(origins),
        )

    return StructType(
        [
            classify_field(f, *sources[f.name]) if f.name in sources else f
            for f in _parse_schema(to_ddl(columns))
        ]
    )


def build_log_schema(
    contract: Contract, extra_columns: Mapping[str, str] | None = None
) -> StructType:
    """Build the contract's log schema with privacy classes, plus any unclassified ``extra_columns``."""
    sources = {name: (contract, name) for name in contract.log_columns}
    return build_classified_schema(
        {**contract.log_columns, **(extra_columns or {})}, sources
    )


def with_privacy_classes(df: DataFrame, contract: Contract) -> DataFrame:
    """Attach the contract's privacy classes to data not read with ``build_log_schema``, such as parsed records."""
    return with_metadata(
        df, {field.name: field.metadata for field in build_log_schema(contract)}
    )


def mark_non_personal(df: DataFrame, source: str) -> DataFrame:
    """Tag all columns as non-personal, for tables built without personal data, such as calendars or check counts."""
    return with_metadata(
        df,
        {
            name: origins_to_metadata([Origin(f"{source}.{name}", NON_PERSONAL)])
            for name in df.columns
        },
    )
