"""Read an inbound directory as a stream of micro-batches."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cofferlake.functions.expressions import is_in
from cofferlake.sources import storage

MicroBatchHandler = Callable[[DataFrame, int], None]

# By default a file stream ignores a file that is a week older than the newest one it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

MAX_BYTES_PER_MICRO_BATCH = 64 << 30


@dataclass(frozen=True)
class InboundStream:
    """A streaming source for Parquet files that senders move into ``folder``, one complete subdirectory at a time.

    ``progress`` is the checkpoint location, which tracks processed files. A backlog is processed in micro-batches
    limited by ``max_bytes``; without that limit, a subdirectory's files always arrive in the same micro-batch.
    If ``aggregate`` is set, it runs over all rows seen so far and each micro-batch contains only the updated groups.
    """

    spark: SparkSession
    folder: str
    progress: str
    columns: Mapping[str, str]
    max_bytes: int | None = MAX_BYTES_PER_MICRO_BATCH
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def follow(
        self, handler: MicroBatchHandler, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start a query that processes new data as it arrives, resuming from the last checkpoint."""
        return self.stream(handler).trigger(processingTime=trigger_interval).start()

    def catch_up(self, handler: MicroBatchHandler) -> None:
        """Process all data that has arrived since the last run, then stop."""
        catch_up(self.stream(handler))

    def stream(self, handler: MicroBatchHandler) -> DataStreamWriter:
        rate_limit = {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}
        reader = self.spark.readStream.schema(storage.to_ddl(self.columns)).options(
            **ALL_FILES_OPTIONS, **rate_limit
        )
        df = reader.parquet(self.folder)
        writer = (
            self.aggregate(df).writeStream.outputMode("update")
            if self.aggregate
            else df.writeStream
        )
        return writer.option("checkpointLocation", self.progress).foreachBatch(handler)

    def replay(
        self, df: DataFrame, order: Sequence[int], handler: MicroBatchHandler
    ) -> None:
        """Replay stored rows through the stream, for example to backfill a new consumer.

        Each row must have an ``increment`` number. Increments published by an earlier run are skipped.
        """
        is_published = is_in(
            "concat('increment=', increment)",
            ["", *storage.children(self.spark, self.folder)],
        )
        pending_df = df.filter(f"NOT {is_published}").selectExpr(
            *self.columns, "increment"
        )
        staging_dir = storage.new_folder_path(f"{self.folder}-waiting")
        storage.write_table(
            pending_df,
            staging_dir,
            ["increment"],
            storage.WriteSizeHint(folders=len(order)),
        )
        replay_increments(
            self.spark, staging_dir, order, self.folder, lambda: self.stream(handler)
        )


def catch_up(writer: DataStreamWriter) -> None:
    """Run a stream until it has processed all available data."""
    writer.trigger(availableNow=True).start().awaitTermination()


def replay_increments(
    spark: SparkSession,
    staging_dir: str,
    order: Sequence[int],
    source_dir: str,
    build_writer: Callable[[], DataStreamWriter],
) -> None:
    """Move staged ``increment=`` partitions into a stream's source directory, one at a time in the given order.

    The query is stopped before the last partition and then resumed from its checkpoint.
    """
    staged = storage.children(spark, staging_dir)
    partitions, query = [
        name for increment in order if (name := f"increment={increment}") in staged
    ], None
    try:
        for name in partitions[:-1]:
            storage.publish_folder(
                spark, f"{staging_dir}/{name}", f"{source_dir}/{name}"
            )
            query = query or build_writer().trigger(processingTime="0 seconds").start()
            query.processAllAvailable()
    finally:
        if query:
            query.stop()
    for name in partitions[-1:]:
        storage.publish_folder(spark, f"{staging_dir}/{name}", f"{source_dir}/{name}")
    if storage.exists(spark, source_dir):
        catch_up(build_writer())
