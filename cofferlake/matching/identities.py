"""A persisted map from customer records to canonical ids, updated incrementally from tokenised bronze and the vault.

Records are linked only within a *block* with the same birth date and country, so no identity spans two blocks.
Each run recomputes only the blocks in which a record was added, removed or renamed. This handles both merges
and splits, and gives the same result as a full recompute. The map stores tokens, never cleartext names.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import (
    date_literal,
    to_columns,
    first_matching_label,
    comma_separated,
)
from cofferlake.matching.duplicates import DEFAULT_BLOCKING_KEYS, resolve_canonical_ids
from cofferlake.matching.screening import MATCH_THRESHOLD
from cofferlake.operators.history import get_latest_records
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import (
    broadcast_if_small,
    materialise_lookup_table,
    measure,
)
from cofferlake.privacy.vault import Vault
from cofferlake.sources import storage
from cofferlake.sources.contracts import (
    BATCH_COLUMNS,
    CUSTOMERS,
    FLAG,
    ID,
    INSTANT,
    TEXT,
)
from cofferlake.sources.keyed_table import KeyedTable
from cofferlake.sources.lake import ControlTable, Lake, batch_due_expr

CHANGE_COLUMNS = {
    "run_no": "INT",
    "customer_id": ID,
    "change": TEXT,
    "previous_canonical_id": ID,
    "canonical_id": ID,
}

RUNS = ControlTable(
    "runs", ("run_no",), {"run_no": "INT", "compared": "BIGINT", "unresolved": "BIGINT"}
)
_PROCESSED_BATCHES = ControlTable("taken_batches", tuple(BATCH_COLUMNS), BATCH_COLUMNS)

# A deleted record is kept as a tombstone with no canonical id, so a late-arriving older version can't restore it.
_RECORD_COLUMNS = {
    "customer_id": ID,
    "updated_at": INSTANT,
    "batch_id": TEXT,
    "is_deleted": FLAG,
    "token": TEXT,
    "block": TEXT,
}
_IDENTITY_MAP_COLUMNS = {
    **_RECORD_COLUMNS,
    "resolves": FLAG,
    "canonical_id": ID,
    "previous_canonical_id": ID,
    "run_no": "INT",
}
_UNCHANGED_IDENTITY_EXPRS = ("resolves AS now_resolves", "canonical_id AS person")

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class IdentityMap:
    """The identity map stored under ``root``. Each run commits in one write; the next run recovers from a failed one."""

    spark: SparkSession
    root: str

    def current(self) -> DataFrame:
        """Return each current customer's ``canonical_id`` and whether the vault still ``resolves`` their name."""
        return (
            self._table.read()
            .filter("NOT is_deleted")
            .select("customer_id", "canonical_id", "resolves")
        )

    def changes(self) -> DataFrame:
        """Return the log of customers ``added``, ``removed`` or ``relinked`` per run. Replaying it rebuilds the map."""
        return storage.read_table(
            self.spark, f"{self.root}/changes", CHANGE_COLUMNS
        ).select(*CHANGE_COLUMNS)

    def runs(self) -> DataFrame:
        """Return the counts of ``compared`` customers and ``unresolved`` names for each run that changed the map."""
        return self._control.control(RUNS, CUSTOMERS.source)

    def update(
        self,
        customer_log: DataFrame,
        vault: Vault,
        last_day: date | None = None,
        run_no: int | None = None,
    ) -> None:
        """Apply vault erasures and the unprocessed batches of the tokenised customer log through ``last_day``.

        Runs are numbered from 1 unless ``run_no`` is given. Reusing a run number is a no-op.
        """
        self._log_last_run()
        next_run = max(self._table.next_load(), 1)
        if (run_no := run_no or next_run) < next_run:
            return
        due_batches = customer_log.filter(batch_due_expr(last_day)).select(
            *BATCH_COLUMNS
        )
        new_batches = due_batches.subtract(
            self._control.control(_PROCESSED_BATCHES, CUSTOMERS.source)
        )
        new_batches, batch_stats = measure(
            new_batches, batches="count(*)", since="min(ingest_date)"
        )
        recent_log = customer_log.filter(
            f"ingest_date >= {date_literal(batch_stats['since'])}"
        )
        incoming = recent_log.join(
            broadcast_if_small(new_batches, batch_stats["batches"]),
            list(BATCH_COLUMNS),
            "left_semi",
        )
        affected, affected_stats = measure(
            self._touched(incoming, vault), compared="count_if(is_due)"
        )
        relinked = (
            _recompute_identities(affected, vault)
            if affected_stats["compared"]
            else affected.selectExpr("*", *_UNCHANGED_IDENTITY_EXPRS)
        )
        changed_rows, change_stats = measure(
            _get_changed_map_rows(relinked, run_no), rows="count(*)"
        )
        if change_stats["rows"]:
            self._table.upsert(changed_rows, run_no)
            self._log_last_run()
            self._report(run_no, affected_stats["compared"])
        if batch_stats["batches"]:
            self._control.record(_PROCESSED_BATCHES, CUSTOMERS.source, new_batches)

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.root}/map", CUSTOMERS.key, _IDENTITY_MAP_COLUMNS
        )

    @property
    def _control(self) -> Lake:
        return Lake(self.spark, self.root)

    def _touched(self, customer_log: DataFrame, vault: Vault) -> DataFrame:
        """Return new or updated records and all records in changed blocks, with their existing canonical ids."""
        stored = self._table.read()
        block_expr = f"md5(to_json(struct({comma_separated(DEFAULT_BLOCKING_KEYS)})))"
        incoming = (
            get_latest_records(customer_log, CUSTOMERS.key)
            .selectExpr("*", "full_name AS token", f"{block_expr} AS block")
            .select(*_RECORD_COLUMNS)
        )
        incoming, stats = measure(incoming, records="count(*)")
        existing = stored.join(
            broadcast_if_small(incoming, stats["records"]), "customer_id", "left_semi"
        )
        upsert_condition = "old IS NULL OR updated_at > old.updated_at OR (updated_at = old.updated_at AND batch_id < old.batch_id)"
        joined = incoming.join(
            existing.selectExpr("customer_id", "struct(*) AS old"),
            "customer_id",
            "left",
        )
        upserts, stats = measure(joined.filter(upsert_condition), records="count(*)")

        changed_records = upserts.filter(
            "NOT (token <=> old.token AND block <=> old.block AND is_deleted <=> old.is_deleted)"
        )
        erased_tokens = materialise_lookup_table(
            vault.erasure_log().selectExpr("token", "true AS is_erased").distinct()
        )
        erasure_changes = lookup_join(
            stored.filter("NOT is_deleted"), erased_tokens, "token"
        ).filter("resolves = (is_erased IS NOT NULL)")
        new_and_old_blocks_expr = "explode(array(IF(is_deleted, NULL, block), IF(old.is_deleted, NULL, old.block))) AS block"
        changed_blocks = union_by_name(
            [
                changed_records.selectExpr(new_and_old_blocks_expr),
                erasure_changes.select("block"),
            ]
        )
        changed_blocks = materialise_lookup_table(
            changed_blocks.distinct().selectExpr("block", "true AS has_changed")
        )

        unchanged_records = stored.join(
            broadcast_if_small(upserts, stats["records"]), "customer_id", "left_anti"
        )
        affected_dfs = [
            lookup_join(upserts, changed_blocks, "block").selectExpr(
                "*", "old.resolves", "old.canonical_id", "true AS is_new"
            ),
            lookup_join(unchanged_records, changed_blocks, "block", "inner"),
        ]
        flag_exprs = (
            "is_new IS TRUE AS is_new",
            "has_changed IS TRUE AND NOT is_deleted AS is_due",
        )
        return union_by_name(affected_dfs).selectExpr(
            *_RECORD_COLUMNS, "resolves", "canonical_id", *flag_exprs
        )

    def _log_last_run(self) -> None:
        """Copy the last run's changes from the map to the change log, unless they are already logged."""
        run_no = self._table.next_load() - 1
        if run_no < 0 or storage.exists(
            self.spark, target_path := f"{self.root}/changes/run_no={run_no}"
        ):
            return
        change_conditions = {
            "added": "previous_canonical_id IS NULL",
            "removed": "canonical_id IS NULL",
            "relinked": "true",
        }
        changed_rows = self._table.last_load().filter(
            f"run_no = {run_no} AND NOT canonical_id <=> previous_canonical_id"
        )
        log_rows = (
            changed_rows.selectExpr(
                "*", f"{first_matching_label(change_conditions)} AS change"
            )
            .select(*CHANGE_COLUMNS)
            .drop("run_no")
        )
        storage.write_table(
            log_rows, staging_path := storage.new_folder_path(f"{self.root}/unlogged")
        )
        storage.publish_folder(self.spark, staging_path, target_path)

    def _report(self, run_no: int, compared_count: int) -> None:
        metric_columns = to_columns(
            run_no=str(run_no),
            compared=str(compared_count),
            unresolved="count_if(NOT resolves)",
        )
        report, stats = measure(
            self.current().agg(*metric_columns), unresolved="max(unresolved)"
        )
        logger.info(
            "run %d compared %d customers; %d names don't resolve",
            run_no,
            compared_count,
            stats["unresolved"],
        )
        self._control.record(RUNS, CUSTOMERS.source, report)


def _recompute_identities(affected: DataFrame, vault: Vault) -> DataFrame:
    """Add each record's updated canonical id as ``person``. Names missing from the vault are blank and never match."""
    to_recompute = affected.filter("is_due").select("customer_id", "block", "token")
    vault_entries, _ = vault.resolve(
        to_recompute.select("token").distinct(), "customer identity resolution"
    )
    detokenised = lookup_join(
        to_recompute, vault_entries.select("token", "raw_value"), "token"
    ).selectExpr(
        "*",
        "coalesce(raw_value, '') AS full_name",
        "raw_value IS NOT NULL AS now_resolves",
    )
    canonical_ids = resolve_canonical_ids(
        detokenised, MATCH_THRESHOLD, ["block"], keep=["now_resolves"]
    )
    identities = canonical_ids.selectExpr(
        "customer_id", "now_resolves", "canonical_id AS person"
    )
    return union_by_name(
        [
            affected.join(identities, "customer_id"),
            affected.filter("NOT is_due").selectExpr("*", *_UNCHANGED_IDENTITY_EXPRS),
        ]
    )


def _get_changed_map_rows(relinked: DataFrame, run_no: int) -> DataFrame:
    """Return the records that are new or differ from the stored map."""
    return relinked.filter(
        "is_new OR now_resolves != resolves OR person != canonical_id"
    ).selectExpr(
        *_RECORD_COLUMNS,
        "now_resolves AS resolves",
        "canonical_id AS previous_canonical_id",
        "IF(is_deleted, NULL, person) AS canonical_id",
        f"{run_no} AS run_no",
    )
