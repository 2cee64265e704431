"""Duplicate customer detection. This module handles customer names in cleartext."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns
from cofferlake.functions.names import normalise_for_matching, strip_whitespace
from cofferlake.operators.components import connected_components
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.similarity import (
    build_trigram_profiles,
    find_similar_forms,
    find_similar_rows,
)
from cofferlake.operators.staging import materialise

DEFAULT_BLOCKING_KEYS = ("date_of_birth", "residence_country_code")
_PAIR_COLUMNS = ("low.customer_id", "high.customer_id AS duplicate_id", "similarity")


def find_likely_duplicates(customers: DataFrame, threshold: float) -> DataFrame:
    """Return customer pairs with the same birth date and country and similar names, ignoring case."""
    with build_trigram_profiles(
        customers,
        f"lower({strip_whitespace('full_name')})",
        ["customer_id"],
        DEFAULT_BLOCKING_KEYS,
    ) as profiles:
        return find_similar_rows(profiles, "customer_id", threshold).selectExpr(
            *_PAIR_COLUMNS
        )


def find_similar_name_pairs(customers: DataFrame, threshold: float) -> DataFrame:
    """Return pairs with near-identical names across all customers, without blocking on other attributes."""
    with build_trigram_profiles(
        customers,
        normalise_for_matching("full_name"),
        ["customer_id", *DEFAULT_BLOCKING_KEYS],
    ) as profiles:
        pairs = find_similar_rows(
            profiles.filter("NOT is_empty"), "customer_id", threshold
        )
    return pairs.selectExpr(
        *_PAIR_COLUMNS,
        "low.date_of_birth = high.date_of_birth AS same_birth_date",
        "low.residence_country_code = high.residence_country_code AS same_country",
    )


def resolve_canonical_ids(
    customers: DataFrame,
    threshold: float,
    blocking_keys: Sequence[str] = DEFAULT_BLOCKING_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Map each customer to the lowest id in its connected component of the name similarity graph.

    Edges connect distinct normalised names, so a thousand exact duplicates produce one node, not half
    a million edges. The ``keep`` columns are written to shared storage, so they must not contain cleartext.
    """
    with build_trigram_profiles(
        customers,
        normalise_for_matching("full_name"),
        ["customer_id", *keep],
        blocking_keys,
    ) as profiles:
        customer_forms = materialise(
            profiles.select("customer_id", "form_id", "is_empty", *keep)
        )
        edges = find_similar_forms(profiles.filter("NOT is_empty"), threshold).select(
            "form_id", "other_form_id"
        )
    clustered = lookup_join(
        customer_forms,
        connected_components(edges).toDF("form_id", "component"),
        "form_id",
    ).selectExpr(
        "customer_id",
        "coalesce(component, form_id) AS person",
        "IF(is_empty, customer_id, 0) AS nameless_id",
        *keep,
    )
    cluster_stats = clustered.groupBy("person", "nameless_id").agg(
        *to_columns(canonical_id="min(customer_id)", records="count(*)")
    )
    return lookup_join(
        clustered, cluster_stats, ["person", "nameless_id"], "inner"
    ).selectExpr("customer_id", "canonical_id", "records", *keep)
