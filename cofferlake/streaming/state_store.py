"""Keep the latest row per key in Spark's state store, so a micro-batch's cost scales with its own size.

Only the keys in a micro-batch are looked up in the store. There is no watermark or state eviction,
and deletes are retained as tombstones, so arbitrarily late rows are handled correctly.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.sources.keyed_table import KeyedTable
from cofferlake.streaming.inbound import InboundStream

# RocksDB keeps state on executor disks instead of the heap. Each micro-batch writes only its changes
# to the checkpoint location, from which a lost executor's state is restored.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Spark rejects chained stateful operators because a watermark can drop rows between them. None is set here.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


def create_stateful_stream(
    spark: SparkSession,
    root: str,
    columns: Mapping[str, str],
    aggregate: Callable[[DataFrame], DataFrame],
    num_partitions: int | None,
) -> InboundStream:
    """Create the stream under ``root``, using a separate session to isolate the state store configuration."""
    session = spark.newSession()
    num_partitions = num_partitions or spark.sparkContext.defaultParallelism
    for name, value in {
        **_STATE_STORE_CONF,
        "spark.sql.shuffle.partitions": num_partitions,
    }.items():
        session.conf.set(name, value)
    return InboundStream(
        session, f"{root}/inbound", f"{root}/progress", columns, aggregate=aggregate
    )


def upsert_groups(
    table: KeyedTable, updated_groups: DataFrame, micro_batch_id: int
) -> None:
    """Upsert a micro-batch's updated groups. A replay writes nothing, but must still run to update the state store."""
    if micro_batch_id < table.next_load():
        updated_groups.write.format("noop").mode("append").save()
    else:
        table.upsert(updated_groups, micro_batch_id)


@dataclass(frozen=True)
class UpsertStream:
    """Upserts the change stream under ``root`` into a target table without reading that table.

    ``columns`` must include ``updated_at``, ``batch_id`` and ``is_deleted``. The number of state ``partitions``
    (one per core by default) is fixed when the stream first starts, and every micro-batch processes all of them.
    Compact ``table`` periodically to keep reads fast.
    """

    spark: SparkSession
    root: str
    key: Sequence[str]
    columns: Mapping[str, str]
    partitions: int | None = None

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark,
            f"{self.root}/state",
            self.key,
            self.columns,
            loads_per_snapshot=None,
        )

    def inbound(self) -> InboundStream:
        """Return the inbound stream whose micro-batches should be passed to ``apply``."""
        return create_stateful_stream(
            self.spark, self.root, self.columns, self._winners, self.partitions
        )

    def apply(self, latest_rows: DataFrame, micro_batch_id: int) -> None:
        upsert_groups(self.table, latest_rows, micro_batch_id)

    def current(self) -> DataFrame:
        return self.table.read().filter("NOT is_deleted")

    def _winners(self, changes: DataFrame) -> DataFrame:
        latest_expr = f"min_by(struct({comma_separated(self.columns)}), struct(-unix_micros(updated_at), batch_id))"
        return (
            changes.groupBy(*self.key)
            .agg(*to_columns(winner=latest_expr))
            .select("winner.*")
        )
