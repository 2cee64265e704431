"""Enforce the privacy policy on every table written to gold, a mart or an export.

A column's privacy class comes from its lineage (the source columns it was computed from or looked up by),
regardless of renames. The guard rejects a table before any of it is written, and stores each class in file metadata.
"""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from cofferlake.errors import PrivacyError
from cofferlake.functions.expressions import (
    to_columns,
    comma_separated,
    quoted,
    string_array,
)
from cofferlake.functions.tokens import is_cleartext
from cofferlake.operators import provenance
from cofferlake.operators.provenance import AGGREGATED, COUNTED, UNCLASSIFIED, Origin
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.rules import with_assertion
from cofferlake.sources.privacy_classes import (
    IDENTIFIER,
    NON_PERSONAL,
    PSEUDONYMOUS_KEY,
    QUASI_IDENTIFIER,
    SENSITIVE,
)

GENERALISED = "generalised"
SENSITIVE_AGGREGATE = "sensitive_aggregate"

# The approved generalisations that make a restricted column publishable, and the columns each may be applied to.
ALLOWED_GENERALISATIONS = {
    "age_band": ("customers.date_of_birth",),
    "tenure_band": ("customers.signup_date",),
    "signup_month": ("customers.signup_date",),
    "postal_district": ("customers.addresses",),
    "address_country_code": ("customers.addresses",),
    "name_similarity": ("vault.raw_value", "sanctions_entities.names"),
}

# Quasi-identifiers that are coarse enough to publish without generalisation.
COUNTRY_COLUMNS = (
    "customers.residence_country_code",
    "customers.addresses.country_code",
    "login_sessions.ip_country_code",
)

# Columns that are populated from literals. Any other column without source lineage is unclassified.
LABEL_COLUMNS = ("member", "snapshot_date", "bucket_days", "month_offset", "mart")

_REJECTION_REASONS = {
    UNCLASSIFIED: "has no privacy class",
    QUASI_IDENTIFIER: "may be published only generalised",
    SENSITIVE: "may be published only in aggregates that hold no record's key, instant or list",
}
_PRIVACY_CLASS_PRECEDENCE = (
    *_REJECTION_REASONS,
    IDENTIFIER,
    SENSITIVE_AGGREGATE,
    PSEUDONYMOUS_KEY,
    GENERALISED,
    NON_PERSONAL,
)
_TIMESTAMP_OR_COLLECTION_REGEX = re.compile(r"(^|:)(timestamp|array<|map<)")


def _classify_origin(origin: Origin) -> str:
    source_column = ".".join(origin.source.split(".")[:2])
    if any(
        source_column in ALLOWED_GENERALISATIONS.get(step, ()) for step in origin.steps
    ):
        return GENERALISED
    if origin.label == QUASI_IDENTIFIER and origin.source in COUNTRY_COLUMNS:
        return GENERALISED
    if origin.label == SENSITIVE and AGGREGATED in origin.steps:
        return SENSITIVE_AGGREGATE
    if origin.label in (IDENTIFIER, PSEUDONYMOUS_KEY) and COUNTED in origin.steps:
        return NON_PERSONAL
    return origin.label or NON_PERSONAL


def _classify_columns(
    origins: Mapping[str, set[Origin]], data_types: Iterable[str]
) -> dict[str, str]:
    """Return each column's strictest privacy class. Sensitive aggregates count as sensitive in record-level tables.

    A table is record-level if it has a key, a timestamp (which identifies a record just as well), or an array or
    map (which exposes the values it collects).
    """
    classes_by_column = {
        name: set(map(_classify_origin, column_origins))
        for name, column_origins in origins.items()
    }
    has_key = any(
        classes & {IDENTIFIER, PSEUDONYMOUS_KEY}
        for classes in classes_by_column.values()
    )
    is_record_level = has_key or any(
        map(_TIMESTAMP_OR_COLLECTION_REGEX.search, data_types)
    )
    for name, classes in classes_by_column.items():
        if not classes:
            classes.add(NON_PERSONAL if name in LABEL_COLUMNS else UNCLASSIFIED)
        if is_record_level and SENSITIVE_AGGREGATE in classes:
            classes.add(SENSITIVE)
    return {
        name: min(classes, key=_PRIVACY_CLASS_PRECEDENCE.index)
        for name, classes in classes_by_column.items()
    }


def enforce_privacy_policy(df: DataFrame, table_name: str) -> DataFrame:
    """Validate that every column may be published, and attach its ``privacy`` class and origins as metadata.

    Unclassified, ungeneralised and sensitive columns raise ``PrivacyError`` immediately. A column derived from
    an identifier must contain tokens, and any cleartext in it fails the write.
    """
    origins = provenance.trace_column_origins(
        df, key_labels=(QUASI_IDENTIFIER, SENSITIVE)
    )
    privacy_classes = _classify_columns(origins, dict(df.dtypes).values())
    violations = [
        f"{table_name}.{name} {_REJECTION_REASONS[label]}: it stems from {sorted({origin.source for origin in origins[name]})}"
        for name, label in privacy_classes.items()
        if label in _REJECTION_REASONS
    ]
    if violations:
        raise PrivacyError("; ".join(violations))
    if cleartext_checks := [
        is_cleartext(f"string({name})")
        for name, label in privacy_classes.items()
        if label == IDENTIFIER
    ]:
        df = with_assertion(
            df,
            f"NOT ({' OR '.join(cleartext_checks)})",
            f"{table_name} holds a cleartext identifier",
        )
    metadata = {
        name: {"privacy": label, **provenance.origins_to_metadata(origins[name])}
        for name, label in privacy_classes.items()
    }
    return provenance.with_metadata(df, metadata)


def build_column_catalogue(tables: Mapping[tuple[str, str], DataFrame]) -> DataFrame:
    """List every column by layer and table, with its stored privacy class and origins, and its non-null count.

    A column that bypassed the guard is listed as unclassified.
    """

    def build_entries_expr(df: DataFrame) -> str:
        entry_exprs = []
        for field in df.schema:
            origins = provenance.origins_from_metadata(field.metadata)
            lineage = {
                "origins": {origin.source for origin in origins},
                "reductions": {
                    step
                    for origin in origins
                    for step in origin.steps
                    if step in ALLOWED_GENERALISATIONS
                },
            }
            field_exprs = {
                "column_name": quoted(field.name),
                "data_type": quoted(field.dataType.simpleString()),
                "privacy_class": quoted(field.metadata.get("privacy", UNCLASSIFIED)),
                **{
                    name: f"CAST({string_array(sorted(values))} AS ARRAY<STRING>)"
                    for name, values in lineage.items()
                },
                "stored_values": f"count({field.name})",
            }
            entry_exprs.append(
                f"struct({comma_separated(f'{expr} AS {name}' for name, expr in field_exprs.items())})"
            )
        return f"array({comma_separated(entry_exprs)})"

    return union_by_name(
        df.agg(
            *to_columns(
                layer=quoted(layer),
                table_name=quoted(name),
                entries=build_entries_expr(df),
            )
        )
        for (layer, name), df in tables.items()
    ).selectExpr("layer", "table_name", "inline_outer(entries)")
