"""Ingest raw files from the inbound folder. Files are identified and validated by content only.

``clearing/`` holds card clearing files. Under ``sanctions/`` each list is a JSON Lines file in its own folder,
next to the publisher's ``index.json``. Upload the index first, because a list without one is rejected.
See ``sources.text_files`` for how a file's arrival time is specified.
"""

from pyspark.sql import DataFrame

from cofferlake.clearing import landing
from cofferlake.concurrency import for_each
from cofferlake.functions.expressions import quoted
from cofferlake.functions.tokens import TokenKey
from cofferlake.ingest import sanctions
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import iter_file_batches
from cofferlake.privacy.vault import Vault
from cofferlake.sources import files, storage
from cofferlake.sources.contracts import ID, SANCTIONS_ENTITIES, TEXT
from cofferlake.sources.lake import Lake
from cofferlake.sources.text_files import (
    ARRIVAL_ORDER,
    FILES_PER_CHUNK,
    with_delivery_metadata,
    opened,
)

INDEX_NAME = "index.json"

FILE_OUTCOME_COLUMNS = {
    "feed": TEXT,
    "path": TEXT,
    "delivery_id": ID,
    "checksum": TEXT,
    "size_bytes": "BIGINT",
    "outcome": TEXT,
    "rows_landed": "BIGINT",
}


def _land_clearing(
    listing_df: DataFrame,
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
    portion_size: int,
) -> DataFrame:
    deliveries_df = with_delivery_metadata(listing_df)
    unprocessed_df = deliveries_df.join(
        landing.sightings(lake), "delivery_id", "left_anti"
    )
    for chunk_df in iter_file_batches(unprocessed_df, ARRIVAL_ORDER, portion_size):
        landing.land_files(chunk_df, lake, vault, token_key)
    return deliveries_df.drop("file_name").join(
        landing.latest_sightings(lake), "delivery_id"
    )


def _with_index_body(list_files_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Add ``index_body``, the content of the index file next to each sanctions list, or null if missing."""
    list_files_df = list_files_df.selectExpr(
        "*", f"regexp_replace(path, '[^/]+$', {quoted(INDEX_NAME)}) AS index_path"
    )
    existing_indexes = (
        listing_df.selectExpr("path AS index_path")
        .join(list_files_df, "index_path", "left_semi")
        .collect()
    )
    if not existing_indexes:
        return list_files_df.selectExpr("*", "string(NULL) AS index_body")
    indexes_df = files.read_binary_files(
        list_files_df.sparkSession, (row.index_path for row in existing_indexes)
    )
    index_bodies_df = indexes_df.selectExpr(
        "path AS index_path", "try_validate_utf8(string(content)) AS index_body"
    )
    return list_files_df.join(index_bodies_df, "index_path", "left")


def _land_sanctions_lists(
    listing_df: DataFrame, lake: Lake, portion_size: int
) -> DataFrame:
    def read_processed_deliveries() -> DataFrame:
        return (
            sanctions.sightings(lake)
            .withColumnRenamed("payload_id", "delivery_id")
            .drop("received_at")
        )

    deliveries_df = with_delivery_metadata(
        listing_df.filter(f"split_part(path, '/', -1) != {quoted(INDEX_NAME)}")
    )
    for chunk_df in iter_file_batches(
        deliveries_df.join(read_processed_deliveries(), "delivery_id", "left_anti"),
        ARRIVAL_ORDER,
        portion_size,
    ):
        with opened(chunk_df) as (list_files_df, lines_df):
            sanctions.validate_and_land_snapshots(
                sanctions.Snapshots.of_files(
                    _with_index_body(list_files_df, listing_df), lines_df
                ),
                lake,
            )
    outcomes_df = deliveries_df.selectExpr(
        "*", f"{sanctions.FILE_BATCH_ID_EXPR} AS batch_id"
    ).join(read_processed_deliveries(), "delivery_id")
    counts_df = lake.registered(SANCTIONS_ENTITIES.source).select(
        "batch_id", "rows_landed"
    )
    return outcomes_df.join(counts_df, "batch_id", "left").fillna({"rows_landed": 0})


def land_folder(
    folder: str,
    lake: Lake,
    vault: Vault,
    token_key: TokenKey,
    portion_size: int = FILES_PER_CHUNK,
) -> DataFrame:
    """Ingest unprocessed files in arrival order and return the outcome of every file."""
    feed_handlers = {
        "clearing": lambda listing_df: _land_clearing(
            listing_df, lake, vault, token_key, portion_size
        ),
        "sanctions": lambda listing_df: _land_sanctions_lists(
            listing_df, lake, portion_size
        ),
    }

    def land_feed(feed: str) -> DataFrame:
        if not storage.exists(lake.spark, f"{folder}/{feed}"):
            return storage.empty_table(lake.spark, FILE_OUTCOME_COLUMNS)
        outcomes_df = feed_handlers[feed](
            files.list_files(lake.spark, f"{folder}/{feed}")
        )
        return storage.conform(
            outcomes_df.selectExpr("*", f"{quoted(feed)} AS feed"), FILE_OUTCOME_COLUMNS
        )

    return union_by_name(for_each(lake.spark, land_feed, feed_handlers))
