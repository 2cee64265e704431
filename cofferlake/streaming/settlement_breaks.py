"""Track how each landed clearing file opens, updates or closes its settlement date's breaks against the ledger."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cofferlake.clearing.deliveries import FILE_VERSION_FIELDS
from cofferlake.clearing.landing import SOURCE, sightings
from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.functions.money import TOTAL, total
from cofferlake.functions.tokens import TokenKey
from cofferlake.marts.treasury import graded_breaks
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise
from cofferlake.privacy.vault import Vault
from cofferlake.sources.contracts import DATE, ID, SETTLEMENT_TOTALS, TEXT
from cofferlake.sources.lake import ControlTable, Lake
from cofferlake.sources.text_files import FILES_PER_CHUNK
from cofferlake.streaming.clearing_files import build_clearing_file_stream

_CELL_KEY_COLUMNS = {
    "network": TEXT,
    "settlement_currency": TEXT,
    "settlement_date": DATE,
}

BREAK_LOG = ControlTable(
    "settlement_breaks",
    ("delivery_id", "network", "settlement_currency"),
    {
        "delivery_id": ID,
        **_CELL_KEY_COLUMNS,
        **dict.fromkeys(("file_amount", "ledger_amount", "difference"), TOTAL),
        "severity": TEXT,
        "previous_severity": TEXT,
    },
)


def _compute_total_deltas(files: DataFrame, trailers: DataFrame) -> DataFrame:
    """Add the totals of each new highest revision of a sequence at its ``turn``, and retract them when superseded."""
    sequence_window = "PARTITION BY settlement_date, file_sequence ORDER BY turn"
    max_prior_revision = f"max(revision) OVER ({sequence_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    effective_revisions = (
        files.join(trailers.groupBy("batch_id").count(), "batch_id", "left")
        .filter("rows_landed > 0 OR count > 0")
        .selectExpr("*", f"(revision <= {max_prior_revision}) IS NOT TRUE AS wins")
        .filter("wins")
        .selectExpr(
            "batch_id",
            "turn AS won_in",
            f"lead(turn) OVER ({sequence_window}) AS lost_in",
        )
    )
    deltas_expr = "stack(2, won_in, 1, amount_total, lost_in, -1, -amount_total) AS (turn, totals, amount)"
    return (
        trailers.join(effective_revisions, "batch_id")
        .selectExpr(*_CELL_KEY_COLUMNS, deltas_expr)
        .filter("turn IS NOT NULL")
    )


def restate_breaks(
    files: DataFrame, trailers: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the day's breaks per network and currency as of each landed file, with their previous severity.

    Daily totals are computed as a running sum across files, which avoids a self-join.
    """
    arrival_rank = "row_number() OVER (PARTITION BY settlement_date ORDER BY arrived_at, delivery_id) AS turn"
    files = materialise(
        files.selectExpr(
            "delivery_id", "batch_id", "rows_landed", *FILE_VERSION_FIELDS, arrival_rank
        )
    )
    deltas = materialise(_compute_total_deltas(files, trailers))
    cells = (
        union_by_name([deltas, ledger])
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(*to_columns(booked="max(ledger_amount)"))
    )
    running_window = (
        f"OVER (PARTITION BY {comma_separated(_CELL_KEY_COLUMNS)} ORDER BY turn)"
    )
    running_totals = union_by_name(
        [files.join(cells, "settlement_date"), deltas]
    ).selectExpr(
        "*",
        f"booked IS NOT NULL OR sum(totals) {running_window} > 0 AS is_present",
        f"CAST(coalesce(sum(amount) {running_window}, 0) AS {TOTAL}) AS file_amount",
        f"CAST(coalesce(booked, 0) AS {TOTAL}) AS ledger_amount",
    )
    breaks = graded_breaks(running_totals.filter("delivery_id IS NOT NULL"))
    restatements = breaks.selectExpr(
        "*",
        f"lag(IF(is_present, severity, NULL)) {running_window} AS previous_severity",
    )
    return restatements.filter("is_present").selectExpr(*BREAK_LOG.columns)


@dataclass(frozen=True)
class BreakLog:
    """A lake's log of break restatements, reconciled against ``ledger_amount`` per network, currency and date."""

    lake: Lake
    ledger: DataFrame

    @classmethod
    def against(cls, lake: Lake, card_items: DataFrame) -> "BreakLog":
        return cls(
            lake,
            materialise(
                card_items.groupBy(*_CELL_KEY_COLUMNS).agg(
                    *to_columns(ledger_amount=total("amount"))
                )
            ),
        )

    def read(self) -> DataFrame:
        return self.lake.control(BREAK_LOG, SOURCE)

    def restate(self, deliveries: DataFrame) -> None:
        """Restate breaks for the settlement dates of the landed deliveries, skipping rows already logged."""
        landed = sightings(self.lake).filter("outcome = 'landed'")
        affected_dates = landed.join(deliveries, "delivery_id", "left_semi").select(
            "settlement_date"
        )
        files = landed.join(affected_dates, "settlement_date", "left_semi")
        self.lake.record(
            BREAK_LOG,
            SOURCE,
            restate_breaks(
                files, self.lake.bronze_files(SETTLEMENT_TOTALS), self.ledger
            ),
        )

    def stream(
        self,
        source_dir: str,
        vault: Vault,
        token_key: TokenKey,
        files_per_batch: int = FILES_PER_CHUNK,
    ) -> DataStreamWriter:
        """Build a stream writer that lands raw files and restates their breaks, checkpointing under the lake root."""
        checkpoint_dir = f"{self.lake.root}/progress/settlement_breaks"
        return build_clearing_file_stream(
            source_dir,
            checkpoint_dir,
            self.lake,
            vault,
            token_key,
            self.restate,
            files_per_batch,
        )
