"""Parquet storage helpers for any file system that Spark is configured to use."""

import math
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from cofferlake.concurrency import for_each
from cofferlake.functions.clock import month_start
from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.operators.provenance import with_metadata
from cofferlake.operators.rows import create_literal_df, repartition_across_cores

_SINGLE_TASK_MAX_ROWS = 200_000
_SINGLE_TASK_MAX_PARTITIONS = 4

# A row's physical location: its file path and its index within that file.
ROW_LOCATION_COLUMNS = {"_file": "STRING", "_row": "BIGINT"}

_folders_created_this_run: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_modified_millis(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def new_folder_path(root: str, label: str = "build") -> str:
    """Generate a unique directory path under ``root``. The names sort chronologically."""
    folder = (
        f"{root}/{label}-{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:8]}"
    )
    _folders_created_this_run.add(folder)
    return folder


def find_latest_build(spark: SparkSession, root: str, written_last: str = ".") -> str:
    """Return the path of the latest completed build under ``root``.

    A build is either a single table or a directory of tables that is complete once ``written_last`` is committed.
    """
    for name in reversed(children(spark, root)):
        if name.startswith("build-") and exists(
            spark, f"{root}/{name}/{written_last}/_SUCCESS"
        ):
            return f"{root}/{name}"
    raise FileNotFoundError(f"no build has been published under {root}")


def remove_own_file(spark: SparkSession, folder: str, name: str) -> bool:
    """Delete a file only if this run created its directory. Return whether it was deleted."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{folder}/{name}")
    return folder in _folders_created_this_run and fs.delete(hadoop_path, False)


def remove_own_folder(spark: SparkSession, folder: str) -> bool:
    """Recursively delete a directory only if this run created it. Return whether it was deleted."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    return folder in _folders_created_this_run and fs.delete(hadoop_path, True)


def publish_folder(spark: SparkSession, written: str, target: str) -> None:
    """Publish a directory written by this run by renaming it to ``target``."""
    fs, source_path = _get_fs_and_path(spark, written)
    _, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not publish {written} as {target}")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a DDL schema string."""
    return comma_separated(f"{name} {data_type}" for name, data_type in columns.items())


def read_table(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | StructType,
    located: bool = False,
) -> DataFrame:
    """Read a table with an explicit schema, adding ``ROW_LOCATION_COLUMNS`` if ``located`` is set.

    Columns are matched by name and are null where a file lacks them. A missing table returns an empty DataFrame.
    """
    is_struct_type = isinstance(columns, StructType)
    if not exists(spark, path):
        column_types = (
            {field.name: field.dataType.simpleString() for field in columns}
            if is_struct_type
            else columns
        )
        empty_df = empty_table(
            spark, {**column_types, **ROW_LOCATION_COLUMNS} if located else column_types
        )
        return (
            with_metadata(empty_df, {field.name: field.metadata for field in columns})
            if is_struct_type
            else empty_df
        )
    df = spark.read.schema(columns if is_struct_type else to_ddl(columns)).parquet(path)
    return (
        df.selectExpr(
            "*", "_metadata.file_path AS _file", "_metadata.row_index AS _row"
        )
        if located
        else df
    )


def empty_table(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Return a typed DataFrame that the optimiser recognises as empty, so it can eliminate joins against it."""
    null_exprs = (
        f"CAST(NULL AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {comma_separated(null_exprs)} LIMIT 0")


def conform(rows: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select and cast to exactly the declared schema, filling missing columns with nulls."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in columns.items()
        )
    )


@dataclass(frozen=True)
class WriteSizeHint:
    """Upper bounds on a write's row and output partition counts, for callers that already know them."""

    rows: float = math.inf
    folders: float = math.inf

    def arrange(self, rows: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Repartition by the partition columns in ``folders`` as needed to produce few, evenly sized files.

        With few output partitions, skip the shuffle and let every task write to each. Otherwise, rebalance
        to split large partitions and merge small ones. Merging makes a single task wait on the file system
        for each small partition in turn, so data known to be small is repartitioned across cores instead.
        """
        if not folders or self.folders <= _SINGLE_TASK_MAX_PARTITIONS:
            return rows
        return (
            repartition_across_cores(rows, *folders)
            if self.rows <= _SINGLE_TASK_MAX_ROWS
            else rows.hint("rebalance", *folders)
        )


UNKNOWN_SIZE = WriteSizeHint()

# Skips the shuffle. Use when each task already has enough rows for every output partition it writes to.
KEEP_PARTITIONING = WriteSizeHint(folders=0)


def codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd if unset. Spark's default, Snappy, can't compress tokens at all."""
    return spark.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _observe_row_count(rows: DataFrame) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return rows.observe(observation, *to_columns(row_count="count(*)")), observation


def write_table(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    size: WriteSizeHint = UNKNOWN_SIZE,
) -> int:
    """Write a new table partitioned by ``folders`` and return its row count. Fails if the path already exists."""
    observed_df, observation = _observe_row_count(size.arrange(rows, folders))
    observed_df.write.partitionBy(*folders).parquet(
        path, compression=codec(rows.sparkSession)
    )
    return observation.get["row_count"]


def materialise_table(
    rows: DataFrame,
    path: str,
    day: str | None = None,
    size: WriteSizeHint = UNKNOWN_SIZE,
) -> DataFrame:
    """Write a new table and read it back. If ``day`` is given, partition by a ``month`` column derived from it."""
    reader = rows.sparkSession.read.schema(rows.schema)
    if not day:
        write_table(rows, path)
        return reader.parquet(path)
    with_month_df = rows.selectExpr("*", f"{month_start(day)} AS month")
    if not write_table(with_month_df, path, ["month"], size):
        # An empty partitioned write produces no data files, so write one for readers to infer the schema from.
        rows.limit(0).write.mode("append").parquet(path)
    return reader.parquet(path).selectExpr(*rows.columns)


def write_new_build(rows: DataFrame, root: str, day: str | None = None) -> DataFrame:
    """Write the rows as a new build of the table under ``root``. Use ``find_latest_build`` to locate it."""
    return materialise_table(rows, new_folder_path(root), day)


def overwrite_partitions(
    rows: DataFrame,
    path: str,
    folders: Sequence[str],
    size: WriteSizeHint = UNKNOWN_SIZE,
) -> int:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite) and return the row count."""
    observed_df, observation = _observe_row_count(size.arrange(rows, folders))
    writer = observed_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(*folders).parquet(path, compression=codec(rows.sparkSession))
    return observation.get["row_count"]


@dataclass(frozen=True)
class Build:
    """A directory of tables that is committed by writing its manifest, so readers never see a partial build."""

    spark: SparkSession
    folder: str

    @classmethod
    def publish(cls, manifest_df: DataFrame, folder: str) -> "Build":
        write_table(manifest_df, f"{folder}/manifest")
        return cls(manifest_df.sparkSession, folder)

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        root: str,
        tables: Mapping[str, Callable[[], DataFrame]],
    ) -> "Build":
        """Concurrently write tables that need no validation, then publish a manifest of their row counts."""
        folder = new_folder_path(root)
        row_counts = for_each(
            spark,
            lambda name: (name, write_table(tables[name](), f"{folder}/{name}")),
            tables,
        )
        return cls.publish(
            create_literal_df(spark, ["table_name", "row_count"], row_counts).coalesce(
                1
            ),
            folder,
        )

    @classmethod
    def latest(cls, spark: SparkSession, root: str) -> "Build":
        return cls(spark, find_latest_build(spark, root, "manifest"))

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> "Build | None":
        """Return the latest published build, or None if there isn't one."""
        try:
            return cls.latest(spark, root)
        except FileNotFoundError:
            return None

    def table(self, name: str, columns: Mapping[str, str] | None = None) -> DataFrame:
        """Read a table from this build, optionally limited to the declared ``columns``."""
        reader = self.spark.read.schema(to_ddl(columns)) if columns else self.spark.read
        return reader.parquet(f"{self.folder}/{name}")

    def manifest(self) -> DataFrame:
        return self.table("manifest")
