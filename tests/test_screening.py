"""Test sanctions screening against hand-computed results. All names are fictitious."""

from decimal import Decimal

import pytest

from cofferlake.matching import screening
from cofferlake.matching.jobs import rescreen_sanctions, screen_sanctions
from cofferlake.privacy.vault import (
    Vault,
    extract_cleartext_identifiers,
    get_or_create_vault,
)
from cofferlake.sources.extracts import Extracts
from cofferlake.sources.lake import Lake
from tests.bank import BankBuilder, make_sanctions_line, expected_token
from tests.results import Rows, assert_same_rows, read_parquet_bytes

# "VEX ORLAN" has 10 trigrams. It shares 7 of the 8 in "VEX ORL" and 6 of the 7 in "VEX OR".
VEX = expected_token(" véx  ORLAN")
CLOSE = 7 / 11


def build_bank(num_versions):
    bank = BankBuilder()
    bank.add("account_holders", 1, ownership_weight="0.66666667")
    bank.add(
        "account_holders",
        2,
        customer_id=2,
        holder_role_code="joint",
        ownership_weight="0.33333333",
    )
    bank.add("account_holders", 3, customer_id=3, holder_role_code="signatory")
    bank.add("customers", 9, full_name="Gone Person", is_deleted=True)
    payment_overrides = [
        {},
        {"payment_type_code": "transfer_in"},
        {"payment_currency_code": "XXX"},
        {"is_deleted": True},
    ]
    for i, overrides in enumerate(payment_overrides):
        bank.add("payments", i, counterparty_name=" véx  ORLAN", **overrides)
    bank.add("payments", 9, account_id=9, counterparty_name="Gone Person")
    for i, names in enumerate(
        [["Vex Orlan"], ["Vex Orl"], ["Vex Or"], ["Vex Or", "Vex Orl"]][:num_versions],
        1,
    ):
        erased_name_line = make_sanctions_line(
            "gone", properties={"alias": ["Gone Person"]}
        )
        bank.snapshot(
            i,
            f"v{i}",
            make_sanctions_line("vex", properties={"name": names}),
            erased_name_line,
        )
    return bank


@pytest.fixture(scope="module")
def results(run_jobs):
    return run_jobs(
        build_bank(4), "rescreen_sanctions", "screen_sanctions", "sanctions_exposure"
    )


def test_screening_returns_best_score_per_entity_from_latest_list(results):
    assert results["screen_sanctions"].pick(
        "entity_id", "token", "publisher_version", "score"
    ) == [
        ("gone", expected_token("Gone Person"), "v4", 1.0),
        ("vex", VEX, "v4", CLOSE),
    ]


def test_exposure_is_split_by_ownership_without_netting_inflows_and_outflows(results):
    assert results["sanctions_exposure"].pick(
        "customer_id", "payments", "unconverted", "exposure_eur"
    ) == [
        (1, 3, 1, Decimal("13.3333")),
        (2, 3, 1, Decimal("6.6667")),
    ]


def test_rescreening_tracks_match_changes_and_excludes_erased_names(results):
    assert results["rescreen_sanctions"].pick(
        "publisher_version", "token", "change", "score", "previous_score"
    ) == [
        ("v1", VEX, "new", 1.0, None),
        ("v2", VEX, "rescored", CLOSE, 1.0),
        ("v3", VEX, "cleared", None, CLOSE),
        ("v4", VEX, "new", CLOSE, None),
    ]


def test_rescreening_logs_each_version_and_vault_access_once(
    spark, results, extracts_of, key, tmp_path
):
    vault = get_or_create_vault(Extracts(spark, results.data_dir), key)
    lake = Lake(spark, str(tmp_path))
    vault.erase(
        spark.sql(
            f"SELECT 9L AS customer_id, '{expected_token('Gone Person')}' AS token"
        )
    )
    roots = {"lake_root": lake.root, "vault_root": vault.root}
    assert rescreen_sanctions(spark, extracts_of(build_bank(2)), **roots).count() == 2
    assert_same_rows(
        Rows.of(rescreen_sanctions(spark, results.data_dir, **roots)),
        results["rescreen_sanctions"],
    )
    files_before_rerun = read_parquet_bytes(lake.root)
    rescreen_sanctions(spark, results.data_dir, **roots)
    assert read_parquet_bytes(lake.root) == files_before_rerun
    assert Rows.of(vault.access_log()).pick("requested", "unresolved") == [
        (2, 1),
        (2, 1),
    ]
    assert (
        Rows.of(lake.control(screening.SCREENED_VERSIONS, "sanctions")).pick(
            "unscreened_tokens"
        )
        == [1] * 4
    )


def test_match_log_tracks_counterparties_added_and_deleted_between_runs(
    spark, extracts_of, key, tmp_path
):
    bank, vault = BankBuilder(), Vault.at(spark)
    sanctions_lines = [
        make_sanctions_line(name, properties={"name": [name]})
        for name in ("Vex Orlan", "Ilo Brandt", "Mira Tolan")
    ]

    def rescreen():
        vault.add(
            extract_cleartext_identifiers(
                Extracts(spark, data_dir := extracts_of(bank)), ["payments"]
            ),
            key,
        )
        match_log_df = rescreen_sanctions(
            spark, data_dir, lake_root=str(tmp_path), vault_root=vault.root
        )
        return Rows.of(match_log_df).pick("publisher_version", "entity_id", "change")

    bank.snapshot(1, "v1", *sanctions_lines)
    bank.add("payments", 1, counterparty_name="Vex Orlan")
    assert rescreen() == [("v1", "Vex Orlan", "new")]
    bank.add("payments", 2, counterparty_name="Ilo Brandt")
    assert rescreen() == [("v1", "Ilo Brandt", "new"), ("v1", "Vex Orlan", "new")]
    bank.snapshot(2, "v2", sanctions_lines[0], sanctions_lines[2])
    bank.add("payments", 3, counterparty_name="Mira Tolan")
    bank.add("payments", 1, day="2026-08-02", is_deleted=True)
    assert rescreen() == [
        ("v1", "Ilo Brandt", "new"),
        ("v1", "Mira Tolan", "new"),
        ("v2", "Ilo Brandt", "cleared"),
    ]
    stored_changes = Rows.of(
        Lake(spark, str(tmp_path)).control(screening.MATCH_CHANGES, "sanctions")
    )
    assert stored_changes.pick("revision", "change", entity_id="Vex Orlan") == [
        (1, "new"),
        (2, "withdrawn"),
    ]
    matches_df = screen_sanctions(spark, extracts_of(bank), vault_root=vault.root)
    assert Rows.of(matches_df).pick("entity_id") == ["Mira Tolan"]
    assert Rows.of(vault.access_log()).pick("purpose", "requested") == [
        *[("sanctions re-screening", requested) for requested in (1, 1, 2)],
        ("sanctions screening", 2),
    ]
