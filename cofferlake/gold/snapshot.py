"""The customer snapshot exported from the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from cofferlake.functions.expressions import date_literal
from cofferlake.operators.provenance import tag_lineage_step
from cofferlake.privacy.generalise import band_as_of
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.silver.addresses import residence_as_of_expr
from cofferlake.sources import storage


def generalised_attributes(as_of: date) -> list[Column]:
    """Return a customer's quasi-identifier columns, generalised as of the given date."""
    residence = residence_as_of_expr(date_literal(as_of))
    return [
        tag_lineage_step(band_as_of("age", as_of), "age_band"),
        tag_lineage_step(band_as_of("tenure", as_of), "tenure_band"),
        col("residence_country_code"),
        tag_lineage_step(f"{residence}.postal_district", "postal_district"),
        tag_lineage_step(f"{residence}.country_code", "address_country_code"),
    ]


def build_customer_snapshot(customers: DataFrame, as_of: date) -> DataFrame:
    """Return one row per current customer, with quasi-identifiers generalised as of the given date."""
    snapshot_date = expr(f"{date_literal(as_of)} AS snapshot_date")
    return customers.select(
        "customer_id", snapshot_date, *generalised_attributes(as_of)
    )


def export_snapshot(snapshot: DataFrame, root: str) -> DataFrame:
    """Enforce the privacy policy and write the snapshot to a new timestamped directory, keeping earlier exports."""
    return storage.materialise_table(
        enforce_privacy_policy(snapshot, "customer_snapshot"),
        storage.new_folder_path(root, "customers"),
    )
