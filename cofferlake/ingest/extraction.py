"""Incremental extraction from a source table using an ``updated_at`` watermark."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.clock import subtract_minutes
from cofferlake.functions.expressions import date_literal, to_columns, quoted
from cofferlake.operators.staging import measure
from cofferlake.sources import storage
from cofferlake.sources.contracts import BATCH_COLUMNS, INSTANT, TEXT, Contract
from cofferlake.sources.lake import OVERLAP_MINUTES, ControlTable, Lake

WATERMARKS = ControlTable(
    "extract_watermarks",
    ("entity", "watermark"),
    {"entity": TEXT, "watermark": INSTANT},
)


def read_watermark(lake: Lake, contract: Contract) -> int | None:
    """Return the latest ``updated_at`` extracted so far, in microseconds since the Unix epoch."""
    watermarks_df = lake.control(WATERMARKS, contract.source).filter(
        f"entity = {quoted(contract.entity)}"
    )
    return watermarks_df.agg(*to_columns("unix_micros(max(watermark))")).first()[0]


def advance_watermark(lake: Lake, contract: Contract, df: DataFrame) -> None:
    """Record the maximum ``updated_at`` as the watermark. Empty input leaves it unchanged."""
    watermark_df = df.agg(
        *to_columns(entity=quoted(contract.entity), watermark="max(updated_at)")
    )
    lake.record(
        WATERMARKS, contract.source, watermark_df.filter("watermark IS NOT NULL")
    )


def filter_changes_since(
    source_df: DataFrame, contract: Contract, watermark: int | None
) -> DataFrame:
    """Select the contract columns for rows updated since the watermark minus the overlap interval.

    The lower bound is a constant, so it is pushed down to a Parquet or JDBC scan. Rows that an earlier
    extract may already contain are flagged with ``is_overlap``.
    """
    if watermark is None:
        return source_df.selectExpr(*contract.columns, "false AS is_overlap")
    watermark_expr = f"timestamp_micros({watermark})"
    changes_df = source_df.filter(
        f"updated_at >= {subtract_minutes(watermark_expr, OVERLAP_MINUTES)}"
    )
    return changes_df.selectExpr(
        *contract.columns, f"updated_at <= {watermark_expr} AS is_overlap"
    )


def _next_batch_id(
    spark: SparkSession, log_path: str, contract: Contract, ingest_date: date
) -> str:
    prefix = f"{contract.entity}-{ingest_date:%Y%m%d}T000000-"
    same_day_df = storage.read_table(spark, log_path, BATCH_COLUMNS).filter(
        f"startswith(batch_id, {quoted(prefix)})"
    )
    last_sequence = same_day_df.agg(
        *to_columns("coalesce(max(int(substring_index(batch_id, '-', -1))), 0)")
    ).first()[0]
    return f"{prefix}{last_sequence + 1:02d}"


def extract_changes(
    source_df: DataFrame,
    contract: Contract,
    lake: Lake,
    log_path: str,
    ingest_date: date,
) -> DataFrame:
    """Append incremental changes to the entity's change log as the next batch for ``ingest_date`` and return them.

    The watermark advances only after the write, so a failure in between causes rows to be re-read, not skipped.
    """
    incremental_df = filter_changes_since(
        source_df, contract, read_watermark(lake, contract)
    )
    changes_df, metrics = measure(incremental_df, new_rows="count_if(NOT is_overlap)")
    batch_id = quoted(_next_batch_id(lake.spark, log_path, contract, ingest_date))
    batch_df = changes_df.selectExpr(
        *contract.columns,
        f"{batch_id} AS batch_id",
        f"{date_literal(ingest_date)} AS ingest_date",
    )
    batch_df.write.mode("append").parquet(log_path)
    if metrics["new_rows"]:
        advance_watermark(lake, contract, changes_df)
    return changes_df
