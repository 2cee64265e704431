"""Helpers for preparing input documents and attaching results while preserving the caller's columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct, xxhash64

from cofferlake.operators.joins import lookup_join


def sanitise_text(column_name: str) -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column_name), lit(""))


def document_key(id_column: str, text_column: str) -> Column:
    """Build a null-safe ``document`` join key that distinguishes texts sharing an ``id``. Null IDs sort last."""
    identifier = col(id_column)
    return struct(
        identifier.isNull().alias("unnamed"),
        identifier.alias("id"),
        xxhash64(text_column).alias("text_hash"),
    ).alias("document")


def wrap_rows(rows: DataFrame, *extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct alongside ``extra_columns`` to avoid name collisions."""
    return rows.select(struct("*").alias("row"), *extra_columns)


def unwrap_rows(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add the result columns, replacing any column of the same name."""
    original_columns = {
        name: col("row")[name] for name in rows.schema["row"].dataType.names
    }
    output_columns = {
        name.lower(): value.alias(name)
        for name, value in (*original_columns.items(), *results.items())
    }
    return rows.select(*output_columns.values())


def join_document_results(
    documents: DataFrame, join_key: Column, results: DataFrame, how: str
) -> DataFrame:
    """Wrap the documents and join them to ``results``, which must have at most one row per ``document`` key."""
    return lookup_join(wrap_rows(documents, join_key), results, "document", how)
