"""Test that privacy classes propagate through column lineage and are enforced. All test data is synthetic."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, struct

from cofferlake.errors import PrivacyError
from cofferlake.gold import dimensions, facts
from cofferlake.operators.provenance import trace_column_origins, tag_lineage_step
from cofferlake.operators.rows import explode_with_position
from cofferlake.operators.staging import materialise
from cofferlake.privacy.generalise import band_as_of
from cofferlake.privacy.guard import enforce_privacy_policy
from cofferlake.settings import AS_OF
from cofferlake.silver.layer import Silver
from cofferlake.sources.extracts import Extracts
from tests.bank import BankBuilder, expected_token
from tests.results import read_parquet_bytes

AGE_BAND = band_as_of("age", AS_OF)

# Transformations that obscure a column's lineage back to date_of_birth.
OBFUSCATING_TRANSFORMS = {
    "renamed": lambda df: df.selectExpr("date_of_birth AS born"),
    "computed": lambda df: df.selectExpr(
        "unix_date(date_of_birth) + 1 AS n"
    ).selectExpr("string(n) AS age_band"),
    "nested": lambda df: df.selectExpr("struct(date_of_birth) AS s").selectExpr(
        "explode(array(s.date_of_birth))"
    ),
    "aggregated": lambda df: df.groupBy("customer_id").agg({"date_of_birth": "max"}),
    "lagged": lambda df: df.selectExpr(
        "lag(date_of_birth) OVER (PARTITION BY email ORDER BY customer_id) AS x"
    ),
    "checkpointed": lambda df: materialise(df.selectExpr("date_of_birth + 0 AS day")),
    "self_joined": lambda df: df.select("customer_id")
    .join(df, "customer_id")
    .selectExpr("year(date_of_birth)"),
    "in_a_subquery": lambda df: df.select(
        df.created_at > df.selectExpr("max(date_of_birth)").scalar()
    ),
    "looked_up": lambda df: (
        df.join(
            df.selectExpr("date(created_at) AS day"), expr("day = date_of_birth")
        ).select("day")
    ),
    "behind_a_country": lambda df: (
        df.selectExpr("explode(addresses) AS a")
        .union(
            df.select(
                col("addresses")[0].withField(
                    "country_code", expr("string(date_of_birth)")
                )
            )
        )
        .select("a.country_code")
    ),
    "under_another_generalisation": lambda df: df.select(
        tag_lineage_step("date_of_birth + 0", "postal_district")
    ),
    "in_a_second_branch": lambda df: (
        df.select(tag_lineage_step(AGE_BAND, "age_band"))
        .union(df.selectExpr("string(date_of_birth)"))
        .toDF("band")
    ),
}


@pytest.fixture(scope="module")
def data_dir(extracts_of):
    bank = BankBuilder()
    bank.customer_with_account(1)
    bank.add(
        "transactions",
        1,
        fraud_alerts=[{"alerted_at": "2026-08-03", "alert_score": 0.5}],
    )
    return extracts_of(bank)


@pytest.fixture(scope="module")
def silver(spark, data_dir):
    return Silver.over_extracts(spark, data_dir)


def get_privacy_classes(df):
    return [
        field.metadata["privacy"]
        for field in enforce_privacy_policy(df, "model").schema
    ]


@pytest.mark.parametrize("disguise", OBFUSCATING_TRANSFORMS)
def test_rejects_obfuscated_birth_date(silver, disguise):
    with pytest.raises(PrivacyError, match="only generalised.*customers.date_of_birth"):
        enforce_privacy_policy(
            OBFUSCATING_TRANSFORMS[disguise](silver.current("customers")), "model"
        )


@pytest.mark.parametrize(
    "column", ["date_of_birth", "addresses", "kyc_status_code", "42 AS shoe_size"]
)
def test_rejects_restricted_and_unclassified_columns(silver, column):
    with pytest.raises(PrivacyError, match=f"model.{column.split()[-1]} "):
        enforce_privacy_policy(
            silver.current("customers").selectExpr("customer_id", column), "model"
        )


def test_column_from_table_without_contract_is_unclassified(spark, data_dir):
    with pytest.raises(PrivacyError, match="model.amount has no privacy class"):
        enforce_privacy_policy(
            spark.read.parquet(f"{data_dir}/payments.parquet").selectExpr(
                "-payment_amount AS amount"
            ),
            "model",
        )


def test_column_inherits_strictest_source_privacy_class(silver):
    columns = (
        "customer_id",
        "email",
        "residence_country_code",
        tag_lineage_step(AGE_BAND, "age_band"),
        "created_at",
    )
    verified_df = (
        silver.current("customers")
        .filter("kyc_status_code = 'verified'")
        .select(*columns)
    )
    df = verified_df.selectExpr("*", "xxhash64(customer_id, created_at) AS key")
    expected = [
        "pseudonymous_key",
        "identifier",
        "generalised",
        "generalised",
        "non_personal",
        "pseudonymous_key",
    ]
    assert get_privacy_classes(df) == expected
    assert {origin.source for origin in trace_column_origins(df)["key"]} == {
        "customers.customer_id",
        "customers.created_at",
    }


def test_sensitive_field_requires_aggregation_but_sibling_fields_do_not(silver):
    alerts = explode_with_position(
        silver.current("transactions"), "fraud_alerts", "alert_no"
    )
    per_alert_df = alerts.select("transaction_id", "alert_no", "alerted_at")
    assert get_privacy_classes(per_alert_df) == [
        "pseudonymous_key",
        "non_personal",
        "non_personal",
    ]
    counts_df = (
        alerts.groupBy("fraud_disposition_code")
        .agg({"transaction_id": "count"})
        .toDF("outcome", "alerts")
    )
    assert get_privacy_classes(counts_df) == ["sensitive_aggregate", "non_personal"]
    decoded_df = silver.decode(
        alerts, "fraud_disposition_code", "is_confirmed_fraud"
    ).select("is_confirmed_fraud")
    for df in (
        alerts.selectExpr("alert_score * 2"),
        alerts.groupBy("account_id").max("alert_score"),
        decoded_df,
    ):
        with pytest.raises(PrivacyError, match="only in aggregates"):
            enforce_privacy_policy(df, "model")


def test_rejects_aggregates_that_expose_individual_records(silver):
    customers = silver.current("customers")
    by_timestamp_df = customers.groupBy("updated_at").agg(
        F.max("risk_band_code").alias("band")
    )
    by_struct_df = customers.groupBy(
        struct("updated_at").alias("version"), "risk_band_code"
    ).count()
    collect_list_df = customers.agg(collect_list("risk_band_code").alias("bands"))
    for df in (by_timestamp_df, by_struct_df, collect_list_df):
        with pytest.raises(PrivacyError, match="only in aggregates"):
            enforce_privacy_policy(df, "model")


def test_identifier_is_allowed_only_when_tokenised(spark, silver, data_dir):
    assert enforce_privacy_policy(
        silver.current("customers").selectExpr("full_name AS who"), "m"
    ).first().who == expected_token("Person 1")
    with pytest.raises(Exception, match="cleartext identifier"):
        enforce_privacy_policy(
            Extracts(spark, data_dir)
            .table("customers")
            .selectExpr("lower(full_name) AS who"),
            "m",
        ).collect()


def test_restricted_column_blocks_dimension_and_fact_writes(
    silver, monkeypatch, tmp_path
):
    dimension_spec = replace(
        dimensions.DIMENSIONS["customer"], attributes=("date_of_birth AS born",)
    )
    monkeypatch.setattr(dimensions, "DIMENSIONS", {"customer": dimension_spec})
    with pytest.raises(PrivacyError, match="dim_customer.born"):
        dimensions.write_dimensions(silver, str(tmp_path), AS_OF)
    fact_spec = replace(
        facts.FACTS["loan_applications"], columns=("risk_band_code AS grade",)
    )
    monkeypatch.setitem(facts.FACTS, "loan_applications", fact_spec)
    with pytest.raises(PrivacyError, match="fact_loan_applications.grade"):
        facts.write_fact(silver, "loan_applications", str(tmp_path))
    assert not read_parquet_bytes(str(tmp_path))
