"""Streaming ingestion of raw clearing files from the sender's drop directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cofferlake.clearing.landing import land_files, sightings
from cofferlake.functions.tokens import TokenKey
from cofferlake.operators.staging import iter_file_batches
from cofferlake.privacy.vault import Vault
from cofferlake.sources.files import list_files
from cofferlake.sources.lake import Lake
from cofferlake.sources.text_files import (
    ARRIVAL_ORDER,
    FILES_PER_CHUNK,
    with_delivery_metadata,
)
from cofferlake.streaming.inbound import ALL_FILES_OPTIONS

_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def build_clearing_file_stream(
    source_dir: str,
    checkpoint_dir: str,
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
    after_landing: Callable[[DataFrame], None] = lambda deliveries: None,
    files_per_batch: int = FILES_PER_CHUNK,
) -> DataStreamWriter:
    """Build a stream writer that lands new files in arrival order. The caller sets the trigger and starts it.

    Spark would split a backlog by modification time, which is unrelated to arrival time. The stream therefore
    discovers all new files at once and lands them in batches, including the empty files that Spark doesn't report.
    ``after_landing`` is called with each batch's ``delivery_id`` values, and again if the micro-batch is replayed.
    """

    def process_micro_batch(discovered: DataFrame, _: int) -> None:
        deliveries = with_delivery_metadata(list_files(lake.spark, source_dir))
        processed = deliveries.join(discovered, "path", "left_anti").join(
            sightings(lake), "delivery_id", "left_semi"
        )
        for batch in iter_file_batches(
            deliveries.join(processed, "path", "left_anti"),
            ARRIVAL_ORDER,
            files_per_batch,
        ):
            land_files(batch, lake, vault, token_key)
            after_landing(batch.select("delivery_id"))

    reader = (
        lake.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**ALL_FILES_OPTIONS)
    )
    return (
        reader.load(source_dir)
        .select("path")
        .writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(process_micro_batch)
    )
