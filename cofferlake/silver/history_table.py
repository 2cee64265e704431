"""An SCD Type 2 history table that is updated incrementally instead of being rebuilt."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofferlake.operators.history import (
    build_timelines,
    deduplicate_log,
    with_validity_intervals,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise_lookup_table
from cofferlake.sources.contracts import FLAG, INSTANT, Contract
from cofferlake.sources.keyed_table import KeyedTable

VALIDITY_COLUMNS = {"valid_from": INSTANT, "valid_to": INSTANT, "is_current": FLAG}


@dataclass(frozen=True)
class HistoryTable:
    """An SCD Type 2 table. Deletes are kept as tombstones, so a late-arriving older record can't restore a deleted key."""

    spark: SparkSession
    root: str
    contract: Contract

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            self.root,
            self.contract.key,
            {**self.contract.log_columns, **VALIDITY_COLUMNS},
        )

    def merge(self, log_df: DataFrame) -> None:
        """Upsert change log rows into the history. Only the affected keys are shuffled and rewritten."""
        table = self._table
        key_columns = self.contract.key
        if table.next_load():
            affected_keys = materialise_lookup_table(
                log_df.selectExpr(*key_columns).distinct()
            )
            log_df = union_by_name(
                [
                    lookup_join(table.read(), affected_keys, key_columns, "left_semi"),
                    log_df,
                ]
            )
        log_df = log_df.selectExpr(*self.contract.log_columns)
        table.upsert(
            build_timelines(log_df, key_columns).apply(
                log_df,
                lambda df: with_validity_intervals(
                    deduplicate_log(df, key_columns), key_columns
                ),
            )
        )

    def versions(self) -> DataFrame:
        return self._table.read().filter("NOT is_deleted")
