"""Totals over each transaction's latest state, maintained incrementally by retracting superseded rows."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import to_columns
from cofferlake.functions.money import TOTAL, total
from cofferlake.sources.contracts import ID, TEXT
from cofferlake.sources.keyed_table import KeyedTable
from cofferlake.streaming.inbound import InboundStream
from cofferlake.streaming.retractions import build_retraction_stream
from cofferlake.streaming.state_store import create_stateful_stream, upsert_groups

_GROUP_COLUMNS = {"account_id": ID, "currency_code": TEXT}
_SUM_COLUMNS = {"transactions": "BIGINT", "money_in": TOTAL, "money_out": TOTAL}


@dataclass(frozen=True)
class PostedTotals:
    """Maintains the count and sums of currently posted transactions per account and currency.

    ``columns`` is the schema of the transaction change stream under ``root``, and ``statuses`` maps each ``code``
    to ``is_posted``. Each transaction's contribution and the running sums are both kept in the state store,
    which Spark checkpoints together with the stream's offsets. A micro-batch therefore reads no stored table,
    writes only the updated totals, and is safe to retry after a failure at any point.
    """

    spark: SparkSession
    root: str
    columns: Mapping[str, str]
    statuses: DataFrame
    partitions: int | None = None

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/totals",
            list(_GROUP_COLUMNS),
            _GROUP_COLUMNS | _SUM_COLUMNS,
            loads_per_snapshot=None,
        )

    def inbound(self) -> InboundStream:
        """Return the inbound stream whose micro-batches should be passed to ``apply``."""
        return create_stateful_stream(
            self.spark, self.root, self.columns, self._totals, self.partitions
        )

    def apply(self, totals: DataFrame, micro_batch_id: int) -> None:
        upsert_groups(self.table, totals, micro_batch_id)

    def current(self) -> DataFrame:
        non_empty_groups = self.table.read().filter("transactions > 0")
        return non_empty_groups.selectExpr(
            "*", f"CAST(money_in - money_out AS {TOTAL}) AS net_amount"
        )

    def _totals(self, changes: DataFrame) -> DataFrame:
        statuses = self.statuses.selectExpr(
            "code AS transaction_status_code", "is_posted"
        )
        enriched_df = changes.join(
            statuses, "transaction_status_code", "left"
        ).selectExpr(
            "*",
            "transaction_currency_code AS currency_code",
            "transaction_amount AS amount",
            "is_posted AND NOT is_deleted AS counts",
        )
        aggregations = to_columns(
            transactions="sum(sign)",
            money_in=total("sign * greatest(amount, 0)"),
            money_out=total("sign * greatest(-amount, 0)"),
        )
        deltas = build_retraction_stream(
            enriched_df, "transaction_id", [*_GROUP_COLUMNS, "amount", "counts"]
        )
        return deltas.filter("counts").groupBy(*_GROUP_COLUMNS).agg(*aggregations)
