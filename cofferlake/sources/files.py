"""File metadata as DataFrames: directory listings, checksums and Parquet schemas."""

import re
from collections.abc import Iterable, Mapping
from hashlib import sha256
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cofferlake.operators.rows import (
    create_literal_df,
    repartition_across_cores,
    union_by_name,
)
from cofferlake.operators.staging import measure
from cofferlake.sources import file_bytes, storage

# Files up to this size are hashed in memory in the JVM. Larger files are streamed through a Python worker.
MAX_WHOLE_FILE_BYTES = 16 << 20


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path) for path in paths]


def read_binary_files(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Read binary files recursively. Spark skips empty and hidden files, and only reads ``content`` if it is used."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(escape_glob_paths(paths))
    )


def list_files(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the ``path``, ``modified_at`` and ``size_bytes`` of each file under ``folders``, including empty files.

    Names starting with a dot or an underscore are skipped, as they conventionally mark files still being written.
    """
    binary_df = read_binary_files(spark, folders)
    files_df = binary_df.selectExpr(
        "path", "modificationTime AS modified_at", "length AS size_bytes"
    )
    files_df, metrics = measure(files_df, files="count(*)")
    if metrics["files"] == len(binary_df._jdf.inputFiles()):
        return files_df
    # Empty files appear in inputFiles() but are never assigned to a task, so add them separately.
    paths = [unquote(uri).replace(":///", ":/", 1) for uri in binary_df.inputFiles()]
    empty_files = (
        spark.createDataFrame(pa.table({"path": paths}))
        .join(files_df, "path", "left_anti")
        .toArrow()
    )
    mtimes = pa.array(
        [
            storage.get_modified_millis(spark, path)
            for path in empty_files["path"].to_pylist()
        ],
        pa.int64(),
    )
    empty_files_df = spark.createDataFrame(empty_files.append_column("millis", mtimes))
    return union_by_name(
        [
            files_df,
            empty_files_df.selectExpr(
                "path", "timestamp_millis(millis) AS modified_at", "0L AS size_bytes"
            ),
        ]
    )


def compute_checksums(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Return the SHA-256 ``checksum`` of each ``path``, hex-encoded to match ``sha256sum``.

    ``sizes`` maps each path to its size in bytes.
    """
    large_paths = [path for path, size in sizes.items() if size > MAX_WHOLE_FILE_BYTES]
    streamed_paths = (
        set(large_paths)
        if large_paths and file_bytes.can_open(large_paths[0])
        else set()
    )
    checksum_dfs = [
        storage.empty_table(spark, {"path": "STRING", "checksum": "STRING"})
    ]
    if empty_file_rows := [
        (path, sha256().hexdigest()) for path, size in sizes.items() if not size
    ]:
        checksum_dfs.append(
            create_literal_df(spark, ["path", "checksum"], empty_file_rows)
        )
    if in_memory_paths := [
        path for path, size in sizes.items() if size and path not in streamed_paths
    ]:
        checksum_dfs.append(
            read_binary_files(spark, in_memory_paths).selectExpr(
                "path", "sha2(content, 256) AS checksum"
            )
        )
    if streamed_paths:
        paths_df = create_literal_df(
            spark, ["path"], [(path,) for path in sorted(streamed_paths)]
        ).repartition(len(streamed_paths))
        checksum_dfs.append(
            paths_df.mapInArrow(file_bytes.digests, "path STRING, checksum STRING")
        )
    return union_by_name(checksum_dfs)


def read_parquet_footers(spark: SparkSession, *folders: str) -> DataFrame:
    """Return the output of ``list_files`` with each file's ``row_count`` and ``columns`` (name and type).

    Both are null for non-Parquet files. Tasks read only the footers, unless Arrow doesn't support the
    file system, in which case Spark must read each file in full.
    """
    files_df = list_files(spark, *folders)
    paths_df = repartition_across_cores(
        files_df.filter("size_bytes > 0").select("path"), "path"
    )
    sample_file = files_df.first()
    if sample_file and not file_bytes.can_open(sample_file.path):
        footer_length_expr = (
            "conv(hex(concat("
            + ", ".join(f"substring(content, {-offset}, 1)" for offset in range(5, 9))
            + ")), 16, 10)"
        )
        tail_expr = f"substring(content, -int(least(coalesce(try_cast({footer_length_expr} AS BIGINT), 0) + 12, length)))"
        paths_df = read_binary_files(spark, folders).selectExpr(
            "path", f"{tail_expr} AS tail"
        )
    footers_df = paths_df.mapInArrow(
        file_bytes.footers, "path STRING, row_count BIGINT, columns ARRAY<STRING>"
    )
    return files_df.join(footers_df, "path", "left")
