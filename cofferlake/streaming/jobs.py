"""The streams, loaded with the history in a folder of extracts. ``Inbound.follow`` runs them live.

Given the same ``stream_root`` again, a new process resumes from the progress stored there.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.clearing import landing
from cofferlake.clearing.deliveries import FILE_VERSION_FIELDS
from cofferlake.functions.clock import period_index, utc_date
from cofferlake.functions.expressions import to_columns
from cofferlake.functions.money import total
from cofferlake.gold.ledger import build_card_items
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise_lookup_table, new_scratch_path
from cofferlake.privacy.vault import Vault
from cofferlake.settings import token_key
from cofferlake.silver.published import load_silver
from cofferlake.sources.contracts import SETTLEMENTS, TRANSACTIONS
from cofferlake.sources.extracts import CLEARING_LINE_COLUMNS, Extracts
from cofferlake.sources.lake import Lake
from cofferlake.streaming.inbound import MicroBatchHandler, InboundStream, catch_up
from cofferlake.streaming.posted_totals import PostedTotals
from cofferlake.streaming.settlement_breaks import BreakLog
from cofferlake.streaming.state_store import UpsertStream

MONTH_ENDS = (date(2026, 7, 31), date(2026, 8, 31))

# The columns of the transaction change stream, which carries no identifier.
TRANSACTION_CHANGE_COLUMNS = {
    name: TRANSACTIONS.log_columns[name]
    for name in (
        "transaction_id",
        "account_id",
        "transaction_status_code",
        "channel_code",
        "booked_at",
        "transaction_amount",
        "transaction_currency_code",
        "updated_at",
        "batch_id",
        "is_deleted",
    )
}


def _replay_transactions(
    extracts: Extracts,
    inbound: InboundStream,
    ends: Sequence[date],
    apply: MicroBatchHandler,
) -> None:
    """The initial load first, then the most recent changes, and the ones in between last."""
    numbered = extracts.table(TRANSACTIONS.entity).selectExpr(
        "*", f"{period_index('ingest_date', ends)} AS increment"
    )
    inbound.replay(numbered, [0, *range(len(ends), 0, -1)], apply)


def stream_latest_transactions(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_ends: Sequence[date] = MONTH_ENDS,
    stream_root: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Keep each transaction's latest state current over overlapping, out-of-order change batches."""
    root = stream_root or new_scratch_path(spark, "latest-transactions")
    state = UpsertStream(
        spark, root, TRANSACTIONS.key, TRANSACTION_CHANGE_COLUMNS, state_partitions
    )
    _replay_transactions(
        Extracts(spark, data_dir), state.inbound(), increment_ends, state.apply
    )
    return state.current().drop("is_deleted")


def stream_posted_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_ends: Sequence[date] = MONTH_ENDS,
    stream_root: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain each account's posted total, taking back what is later changed or deleted."""
    root = stream_root or new_scratch_path(spark, "posted-totals")
    statuses = (
        load_silver(spark, data_dir)
        .codes("transaction_statuses")
        .select("code", "is_posted")
    )
    totals = PostedTotals(
        spark,
        root,
        TRANSACTION_CHANGE_COLUMNS,
        materialise_lookup_table(statuses),
        state_partitions,
    )
    _replay_transactions(
        Extracts(spark, data_dir), totals.inbound(), increment_ends, totals.apply
    )
    return totals.current()


def stream_settlement_breaks(
    spark: SparkSession,
    inbound_folder: str,
    lake_root: str,
    vault_root: str,
    *,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Land the raw clearing files that arrived since the last run; returns the log of the breaks they restated.

    The ledger is that of the lake's published silver, or of the extracts in ``ledger_dir``.
    """
    log = BreakLog.against(
        Lake(spark, lake_root),
        build_card_items(load_silver(spark, ledger_dir or lake_root)),
    )
    catch_up(log.stream(inbound_folder, Vault(spark, vault_root), token_key(spark)))
    return log.read()


def stream_clearing_deliveries(
    spark: SparkSession,
    data_dir: str,
    *,
    increment_ends: Sequence[date] = MONTH_ENDS,
    stream_root: str | None = None,
    lake_root: str | None = None,
    vault_root: str | None = None,
) -> DataFrame:
    """Land clearing files as they arrive, once per content; returns what the lake holds of each.

    The inbound folder under ``stream_root`` holds the files as they were sent, in cleartext.
    """
    root = stream_root or new_scratch_path(spark, "clearing-stream")
    lake = Lake(spark, lake_root or f"{root}/lake")
    vault = Vault(spark, vault_root or f"{root}/vault")
    lines = Extracts(spark, data_dir).clearing_lines
    key = token_key(spark)
    increment = period_index(utc_date("min(received_at)"), increment_ends)
    arrivals = lines.groupBy("delivery_id").agg(*to_columns(increment=increment))
    InboundStream(
        spark,
        f"{root}/inbound",
        f"{root}/progress",
        CLEARING_LINE_COLUMNS,
        max_bytes=None,
    ).replay(
        lookup_join(lines, materialise_lookup_table(arrivals), "delivery_id", "inner"),
        range(len(increment_ends) + 1),
        lambda arrived, _: landing.land_deliveries(arrived, lake, vault, key),
    )
    held = union_by_name(
        [
            lake.bronze(SETTLEMENTS).selectExpr("batch_id", "settlement_amount"),
            lake.quarantine(landing.SOURCE)
            .filter("entity = 'settlements'")
            .selectExpr("batch_id", "reason"),
        ]
    )
    landed = (
        landing.sightings(lake)
        .filter("outcome = 'landed'")
        .selectExpr("batch_id", "checksum", *FILE_VERSION_FIELDS)
    )
    counts = (
        union_by_name([held, landed.select("batch_id")])
        .groupBy("batch_id")
        .agg(
            *to_columns(
                rows_landed="count(settlement_amount)",
                rows_quarantined="count(reason)",
                landed_amount=total("settlement_amount"),
            )
        )
    )
    return landed.join(counts, "batch_id").drop("batch_id")
