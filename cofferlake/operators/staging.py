"""Stage intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from cofferlake.functions.expressions import to_columns
from cofferlake.operators.provenance import register_checkpoint_plan
from cofferlake.sources import storage

# Lookup table rows are about 100 bytes, so a broadcast stays within tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

_checkpoint_dir_lock = Lock()
_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")


def _resolve_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        current_dir = sc.getCheckpointDir()
        if configured_dir and configured_dir.split(":")[-1].strip("/") not in (
            current_dir or ""
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if sc.master.split("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="cofferlake-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path under ``spark.checkpoint.dir``, for a job that was given nowhere to write."""
    return f"{_resolve_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def materialise(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame so that it is computed once for reuse and its lineage is truncated."""
    _resolve_checkpoint_dir(rows.sparkSession)
    checkpoint = rows.checkpoint()
    register_checkpoint_plan(checkpoint, rows)
    return checkpoint


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows on the executors within the context, keeping cleartext off shared storage. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def measure(rows: DataFrame, /, **aggregates: str) -> tuple[DataFrame, dict[str, Any]]:
    """Materialise the rows and compute named aggregates over them in the same pass."""
    observation = Observation()
    return (
        materialise(rows.observe(observation, *to_columns(**aggregates))),
        observation.get,
    )


def write_scratch_table(
    rows: DataFrame, compression: str | None = None
) -> tuple[DataFrame, int]:
    """Write the rows to a scratch table and return it with its row count.

    Use this instead of a checkpoint for iterative joins. A checkpoint keeps its plan's size estimate,
    which each join multiplies. After a dozen iterations the estimate has millions of digits, and
    planning takes longer than execution.
    """
    path = storage.new_folder_path(_resolve_checkpoint_dir(rows.sparkSession), "table")
    observation = Observation()
    _temporary_tables.get([]).append(path)
    rows.observe(observation, *to_columns(row_count="count(*)")).write.parquet(
        path, compression=compression
    )
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["row_count"],
    )


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables this thread created with ``write_scratch_table`` inside the context.

    Results needed after the context exits must be stored elsewhere.
    """
    reset_token = _temporary_tables.set(paths := [])
    try:
        yield
    finally:
        _temporary_tables.reset(reset_token)
        for path in paths:
            storage.remove_own_folder(spark, path)


def broadcast_if_small(
    rows: DataFrame,
    row_count: int,
    max_rows: int | None = None,
    otherwise: str = "merge",
) -> DataFrame:
    """Add a broadcast hint to a narrow table within the row limit, or else the ``otherwise`` shuffle join hint."""
    return rows.hint(
        "broadcast" if row_count <= (max_rows or MAX_BROADCAST_ROWS) else otherwise
    )


def materialise_lookup_table(rows: DataFrame) -> DataFrame:
    """Materialise and count a narrow table, and add a broadcast hint if it is small enough."""
    materialised, metrics = measure(rows, row_count="count(*)")
    return broadcast_if_small(materialised, metrics["row_count"])


def iter_file_batches(
    files: DataFrame, order_by: str, size: int
) -> Iterator[DataFrame]:
    """Yield all files in ordered batches of at most ``size``, for operations that need explicit file paths."""
    batch_expr = f"(row_number() OVER (ORDER BY {order_by}) - 1) div {size} AS _portion"
    batched_files, metrics = measure(
        files.selectExpr("*", batch_expr), files="count(*)"
    )
    for batch_index in range(-(-metrics["files"] // size)):
        yield batched_files.filter(f"_portion = {batch_index}").select(*files.columns)
