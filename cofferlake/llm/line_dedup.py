"""Line-level deduplication across documents, to remove boilerplate such as banners and licence notices."""

import string
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    length,
    lit,
    posexplode_outer,
    sha2,
    size,
    split,
    translate,
    unhex,
    when,
    xxhash64,
)

from cofferlake.llm.bloom import find_candidate_duplicates
from cofferlake.llm.documents import (
    join_document_results,
    document_key,
    unwrap_rows,
    sanitise_text,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.staging import (
    broadcast_if_small,
    measure,
    write_scratch_table,
)

_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def _split_lines(text_column: str) -> Column:
    return split(sanitise_text(text_column), "\n")


def _hash_lines(
    documents: DataFrame, key: Column, text_column: str, min_length: int
) -> DataFrame:
    """Return the SHA-256 digest of each normalised line of at least ``min_length`` code points."""
    lines = documents.select(key, _split_lines(text_column).alias("lines"))
    lines = lines.select("document", posexplode_outer("lines").alias("line_no", "line"))
    stripped = btrim("line", lit(string.whitespace))
    normalised = translate(stripped, string.ascii_uppercase, string.ascii_lowercase)
    return lines.filter(length(stripped) >= min_length).select(
        "document", "line_no", unhex(sha2(normalised, 256)).alias("digest")
    )


def drop_duplicate_lines(
    documents: DataFrame,
    *,
    min_length: int = 20,
    min_documents: int = 3,
    keep: Literal["first", "last"] = "first",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, adding ``n_lines`` (the original count) and ``n_dropped``.

    Lines are compared after trimming ASCII whitespace and lowercasing A-Z. A normalised line of at least
    ``min_length`` code points that appears in at least ``min_documents`` documents is kept only in the one
    with the first (or last) id. Bloom filters select candidate duplicates, and only their SHA-256 digests
    are grouped to confirm them and choose the document that keeps the line. This shuffles no line text.

    The row count is preserved. A null or empty text counts as one empty line and is left unchanged; a text
    with all its lines dropped becomes empty. Rows with the same id count as one document, as do rows with
    a null id, which never keep a duplicate line. Result columns overwrite existing columns of the same name.
    """
    if min_documents < 2:
        raise ValueError("a shared line is in at least two documents")
    key = document_key(id_column, text_column)
    lines, line_count = write_scratch_table(
        _hash_lines(documents, key, text_column, max(min_length, 1))
    )
    candidates = find_candidate_duplicates(
        lines.withColumn("hash", xxhash64("digest")), line_count
    )
    line_docs = candidates.select("digest", "document.id").distinct()
    line_stats = line_docs.groupBy("digest").agg(
        count("*").alias("holders"), _KEEP_AGGREGATES[keep]("id").alias("keeper")
    )
    duplicates = lookup_join(
        candidates,
        line_stats.filter(col("holders") >= min_documents),
        "digest",
        "inner",
    )
    lines_to_drop, metrics = measure(
        duplicates.filter("NOT document.id <=> keeper")
        .groupBy("document")
        .agg(collect_set("line_no").alias("lost")),
        lines="coalesce(sum(size(lost)), 0)",
    )
    joined = join_document_results(
        documents, key, broadcast_if_small(lines_to_drop, metrics["lines"]), "left"
    )
    dedup_expr = "array_join(transform(array_except(sequence(0, size(lines) - 1), lost), n -> lines[n]), '\\n')"
    text = when(col("lost").isNull(), col("row")[text_column]).otherwise(
        expr(dedup_expr)
    )
    return unwrap_rows(
        joined.withColumn("lines", _split_lines(f"row.{text_column}")),
        **{text_column: text},
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(array_size("lost"), lit(0)).cast("long"),
    )
