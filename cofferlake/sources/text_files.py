"""Identify delivered text files by checksum and read their lines into a DataFrame.

A gateway may supply a file's ID and arrival time (epoch microseconds) as the partition directories ``delivery_id=``
and ``received_at=``. Otherwise a delivery is identified by its path and modification time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import to_columns
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rules import require_no_violations
from cofferlake.operators.staging import cached, materialise_lookup_table, materialise
from cofferlake.sources import files, storage
from cofferlake.sources.contracts import FLAG
from cofferlake.sources.extracts import CLEARING_LINE_COLUMNS

# Number of files read and landed per batch. Limits the work per step without affecting results.
FILES_PER_CHUNK = 1000
ARRIVAL_ORDER = "received_at, delivery_id"


def _partition_value_expr(name: str) -> str:
    return f"try_cast(regexp_extract(path, '/{name}=(-?[0-9]+)/') AS BIGINT)"


_DELIVERY_EXPRS = (
    f"coalesce({_partition_value_expr('delivery_id')}, xxhash64(path, modified_at)) AS delivery_id",
    "split_part(path, '/', -1) AS file_name",
    f"coalesce(timestamp_micros({_partition_value_expr('received_at')}), modified_at) AS received_at",
)


def with_delivery_metadata(files_df: DataFrame) -> DataFrame:
    """Derive ``delivery_id``, ``file_name`` and ``received_at`` for each file returned by ``files.list_files``."""
    deliveries = files_df.selectExpr("path", "size_bytes", *_DELIVERY_EXPRS)
    duplicate_ids = (
        deliveries.groupBy("delivery_id")
        .agg(*to_columns(one="min(path)", other="max(path)"))
        .filter("one != other")
    )
    require_no_violations(duplicate_ids, "several files state the same delivery number")
    return deliveries


@contextmanager
def delivered_lines(spark: SparkSession, *paths: str) -> Iterator[DataFrame]:
    """Yield the lines of the given files or directories, with the ``clearing_lines`` columns plus ``is_garbled``.

    Lines end with LF or CRLF. ``is_garbled`` flags lines with invalid UTF-8; invalid bytes are replaced with U+FFFD.

    Large files are read in multiple splits, so line numbers come from a running sum of the per-split line counts.
    The scan is cached so that the count and all downstream readers see the same splits.
    """
    if not paths:
        yield storage.empty_table(spark, {**CLEARING_LINE_COLUMNS, "is_garbled": FLAG})
        return
    scan = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        files.escape_glob_paths(paths)
    )
    lines = scan.selectExpr(
        "regexp_replace(url_decode(replace(_metadata.file_path, '+', '%2B')), '^([^/]*:)///', '$1/') AS path",
        "_metadata.file_modification_time AS modified_at",
        "_metadata.file_block_start AS split",
        "_metadata.file_size",
        "value",
    ).selectExpr(
        *_DELIVERY_EXPRS,
        "split",
        "file_size",
        "octet_length(value) + 1 AS bytes",
        "monotonically_increasing_id() AS ordinal",
        "make_valid_utf8(value) AS text",
        "NOT is_valid_utf8(value) AS is_garbled",
    )
    file_window = "OVER (PARTITION BY delivery_id)"
    with cached(lines):
        offsets = (
            lines.groupBy("delivery_id", "split", "file_size")
            .agg(
                *to_columns(
                    count="count(*)", last_ordinal="max(ordinal)", bytes="sum(bytes)"
                )
            )
            .selectExpr(
                "delivery_id",
                "split",
                "sum(count) OVER (PARTITION BY delivery_id ORDER BY split) - last_ordinal AS offset",
                f"sum(count) {file_window} AS last_line",
                f"file_size - sum(bytes) {file_window} AS unseen_bytes",
            )
        )
        # The reader strips the byte order mark (BOM) and any trailing newline, so infer both from the file size.
        has_bom = "line_no = 1 AND unseen_bytes IN (2, 3)"
        has_newline = "line_no < last_line OR unseen_bytes IN (0, 3)"
        strip_cr_expr = rf"IF(endswith(text, '\r') AND ({has_newline}), left(text, length(text) - 1), text)"
        lines_with_offsets = lookup_join(
            lines, materialise_lookup_table(offsets), ["delivery_id", "split"], "inner"
        )
        yield lines_with_offsets.selectExpr(
            "*", "int(ordinal + offset) AS line_no"
        ).selectExpr(
            "delivery_id",
            "file_name",
            "received_at",
            "line_no",
            rf"IF({has_bom}, '\uFEFF', '') || {strip_cr_expr} AS line_text",
            "is_garbled",
        )


@contextmanager
def opened(deliveries: DataFrame) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield a batch of deliveries with a content ``checksum`` added, together with their lines."""
    spark = deliveries.sparkSession
    sizes = dict(deliveries.select("path", "size_bytes").collect())
    deliveries_with_checksums = materialise(
        deliveries.join(files.compute_checksums(spark, sizes), "path")
    )
    with delivered_lines(
        spark, *(path for path, size in sizes.items() if size)
    ) as lines:
        yield deliveries_with_checksums, lines
