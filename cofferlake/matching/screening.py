"""Screen payment counterparties against a sanctions list, on demand or incrementally as the list changes."""

import logging
from itertools import pairwise

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import (
    to_columns,
    first_matching_label,
    is_in,
    quoted,
)
from cofferlake.functions.names import normalise_for_matching
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.provenance import tag_lineage_step
from cofferlake.operators.rows import (
    create_literal_df,
    first_row_per_key,
    union_by_name,
)
from cofferlake.operators.similarity import find_matching_forms, build_trigram_profiles
from cofferlake.operators.staging import materialise, measure
from cofferlake.privacy.vault import Vault
from cofferlake.silver.layer import Silver
from cofferlake.sources import storage
from cofferlake.sources.contracts import SANCTIONS_ENTITIES, TEXT
from cofferlake.sources.lake import ControlTable, Lake
from cofferlake.sources.storage import Build

MATCH_THRESHOLD = 0.55
SOURCE = SANCTIONS_ENTITIES.source

_MATCH_KEY_COLUMNS = {"publisher_version": TEXT, "token": TEXT, "entity_id": TEXT}
_CHANGE_COLUMNS = {"change": TEXT, "score": "DOUBLE", "previous_score": "DOUBLE"}

# This log is append-only. A later ``revision`` corrects a row or marks it as ``withdrawn``.
MATCH_CHANGES = ControlTable(
    "match_changes",
    (*_MATCH_KEY_COLUMNS, "revision"),
    {**_MATCH_KEY_COLUMNS, **_CHANGE_COLUMNS, "payments": "BIGINT", "revision": "INT"},
)
SCREENED_VERSIONS = ControlTable(
    "screened_versions",
    ("publisher_version",),
    {"publisher_version": TEXT, "unscreened_tokens": "BIGINT"},
)

# State persisted between re-screening runs: every stored token has been screened against every stored version.
_SCREENING_STATE_SCHEMAS = {
    "tokens": {"token": TEXT},
    "versions": {"publisher_version": TEXT, "threshold": "DOUBLE"},
    "matches": {**_MATCH_KEY_COLUMNS, "score": "DOUBLE"},
}

logger = logging.getLogger(__name__)


def get_watchlist_versions(silver: Silver) -> list[str]:
    """Return the ingested list versions in publication order. At a few per day at most, they are safe to collect."""
    versions_df = silver.sanctions_versions().selectExpr(
        "unix_micros(published_at)", "publisher_version"
    )
    return [name for _, name in sorted(versions_df.collect())]


def count_payments_by_counterparty(silver: Silver) -> DataFrame:
    """Return the number of current ``payments`` for each counterparty name ``token``."""
    payments_df = silver.current("payments").filter("counterparty_name IS NOT NULL")
    return payments_df.groupBy(*to_columns(token="counterparty_name")).agg(
        *to_columns(payments="count(*)")
    )


def find_best_matches(
    entries_df: DataFrame, watchlist_df: DataFrame, threshold: float
) -> DataFrame:
    """Return the highest name similarity per token, listed entity and list version, if it meets the threshold."""
    names_df = union_by_name(
        [
            entries_df.selectExpr("true AS is_ours", "token", "raw_value AS name"),
            watchlist_df.selectExpr(
                "false AS is_ours", "entity_id", "publisher_version", "name"
            ),
        ]
    )
    with build_trigram_profiles(
        names_df, normalise_for_matching("name"), ["is_ours", *_MATCH_KEY_COLUMNS]
    ) as profiles_df:
        similar_forms_df = find_matching_forms(
            profiles_df.filter("NOT is_empty"), "is_ours", threshold
        )
        watchlist_forms_df = profiles_df.filter("NOT is_ours").selectExpr(
            "form_id AS other_form_id", "entity_id", "publisher_version"
        )
        matches_df = lookup_join(
            watchlist_forms_df, similar_forms_df, "other_form_id", "inner"
        )
        best_matches_df = materialise(
            lookup_join(
                profiles_df.filter("is_ours").select("form_id", "token"),
                matches_df,
                "form_id",
                "inner",
            )
            .groupBy("token", "entity_id", "publisher_version")
            .agg(*to_columns(score="max(similarity)"))
        )
    return best_matches_df.select(
        *(
            tag_lineage_step(name, name, "name_similarity")
            for name in best_matches_df.columns
        )
    )


def screen_counterparties(
    silver: Silver,
    names: Vault | DataFrame,
    list_version: str | None = None,
    threshold: float = MATCH_THRESHOLD,
) -> DataFrame:
    """Run ``find_best_matches`` for all counterparties against one list version, by default the latest.

    Silver stores only tokens, so names are resolved through the vault, which logs the access. Erased names are
    not screened. To screen extracts without a vault, pass the equivalent vault entries as ``names``.
    """
    version = list_version or ["", *get_watchlist_versions(silver)][-1]
    tokens_df = count_payments_by_counterparty(silver)
    if isinstance(names, Vault):
        entries_df, _ = names.resolve(tokens_df, "sanctions screening")
    else:
        entries_df = names.join(materialise(tokens_df), "token", "left_semi")
    watchlist_df = materialise(
        silver.sanctions_names().filter(f"publisher_version = {quoted(version)}")
    )
    return find_best_matches(entries_df, watchlist_df, threshold)


def _get_latest_revisions(lake: Lake) -> DataFrame:
    return first_row_per_key(
        lake.control(MATCH_CHANGES, SOURCE), list(_MATCH_KEY_COLUMNS), "revision DESC"
    )


def read_match_changes(lake: Lake) -> DataFrame:
    """Read the change log with all corrections applied. Replaying it through a version gives that version's matches."""
    return _get_latest_revisions(lake).filter("change != 'withdrawn'").drop("revision")


def _changes(matches_df: DataFrame, versions: list[str]) -> DataFrame:
    """Diff each version's matches against those of the previous version."""
    roles = [(version, version, "this") for version in versions]
    roles += [
        (version, previous_version, "previous")
        for previous_version, version in pairwise(versions)
    ]
    change_conditions = {
        "new": "previous_score IS NULL",
        "cleared": "score IS NULL",
        "rescored": "score != previous_score",
    }
    roles_df = create_literal_df(
        matches_df.sparkSession, ["version", "publisher_version", "role"], roles
    )
    return (
        matches_df.join(roles_df, "publisher_version")
        .groupBy(*to_columns("token", "entity_id", publisher_version="version"))
        .agg(
            *to_columns(
                score="max(IF(role = 'this', score, NULL))",
                previous_score="max(IF(role = 'this', NULL, score))",
            )
        )
        .selectExpr("*", f"{first_matching_label(change_conditions)} AS change")
        .filter("change IS NOT NULL")
    )


def _append_log_corrections(lake: Lake, changes_df: DataFrame) -> None:
    """Append the revisions needed to make the stored log match ``changes_df`` exactly."""
    logged_df = _get_latest_revisions(lake).selectExpr(
        *_MATCH_KEY_COLUMNS, "struct(*) AS logged"
    )
    joined_df = changes_df.join(logged_df, list(_MATCH_KEY_COLUMNS), "full").fillna(
        {"change": "withdrawn"}
    )
    corrections_df = joined_df.filter(
        " OR ".join(f"NOT {name} <=> logged.{name}" for name in _CHANGE_COLUMNS)
    )
    lake.record(
        MATCH_CHANGES,
        SOURCE,
        corrections_df.selectExpr("*", "coalesce(logged.revision, 0) + 1 AS revision"),
    )


def rescreen(
    silver: Silver, vault: Vault, lake: Lake, threshold: float = MATCH_THRESHOLD
) -> None:
    """Incrementally update the match change log to equal a full run on the current payments, lists and vault.

    New counterparties are screened against all versions, and existing ones only against new versions.
    A counterparty's matches are withdrawn if it was erased or all of its payments were deleted.
    """
    spark = lake.spark
    state_path = f"{lake.root}/screened"
    versions = get_watchlist_versions(silver)
    if not versions:
        return
    last_build = Build.find(spark, state_path)
    previous_state = {
        name: (
            last_build.table(name, schema)
            if last_build
            else storage.empty_table(spark, schema)
        )
        for name, schema in _SCREENING_STATE_SCHEMAS.items()
    }
    screened_versions = [
        version
        for version, previous_threshold in previous_state["versions"].collect()
        if previous_threshold == threshold and version in versions
    ]
    is_screened_version = (
        is_in("publisher_version", screened_versions) if screened_versions else "false"
    )
    payment_counts_df = materialise(count_payments_by_counterparty(silver))
    erased_df = vault.erasure_log().selectExpr("token", "true AS is_erased").distinct()
    tokens_df, metrics = measure(
        payment_counts_df.join(erased_df, "token", "left")
        .join(
            previous_state["tokens"].selectExpr("token", "true AS was_screened"),
            "token",
            "full",
        )
        .selectExpr("*", "payments IS NOT NULL AND is_erased IS NULL AS is_due")
        .fillna({"was_screened": False}),
        changed="count_if(is_due != was_screened)",
    )
    if len(screened_versions) == len(versions) and not metrics["changed"]:
        return
    tokens_to_resolve_df = tokens_df.filter(
        f"payments > 0 AND ({len(screened_versions) < len(versions)} OR is_erased OR NOT was_screened)"
    )
    entries_df, unscreened_count = vault.resolve(
        tokens_to_resolve_df, "sanctions re-screening"
    )
    logger.log(
        logging.WARNING if unscreened_count else logging.INFO,
        "%d counterparties could not be screened",
        unscreened_count,
    )
    retained_tokens_df = tokens_df.filter("is_due AND was_screened").select("token")
    watchlist_df = materialise(silver.sanctions_names())
    match_dfs = [
        previous_state["matches"]
        .filter(is_screened_version)
        .join(retained_tokens_df, "token", "left_semi")
    ]
    if len(screened_versions) < len(versions):
        match_dfs.append(
            find_best_matches(
                entries_df, watchlist_df.filter(f"NOT {is_screened_version}"), threshold
            )
        )
    if screened_versions and metrics["changed"]:
        match_dfs.append(
            find_best_matches(
                entries_df.join(retained_tokens_df, "token", "left_anti"),
                watchlist_df.filter(is_screened_version),
                threshold,
            )
        )
    _append_log_corrections(
        lake,
        lookup_join(
            _changes(union_by_name(match_dfs), versions),
            payment_counts_df,
            "token",
            "inner",
        ),
    )
    completed_versions_df = create_literal_df(
        spark,
        list(SCREENED_VERSIONS.columns),
        [(version, unscreened_count) for version in versions],
    )
    lake.record(SCREENED_VERSIONS, SOURCE, completed_versions_df)
    state_builders = {
        "tokens": lambda: union_by_name(
            [retained_tokens_df, entries_df.select("token")]
        ).distinct(),
        "versions": lambda: completed_versions_df.selectExpr(
            "publisher_version", f"{threshold}D AS threshold"
        ),
        "matches": lambda: union_by_name(match_dfs),
    }
    Build.of(spark, state_path, state_builders)
