"""Near-duplicate document detection with SimHash fingerprints (Charikar, STOC 2002; Manku et al., WWW 2007)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from cofferlake.llm.batches import map_slices
from cofferlake.llm.documents import (
    join_document_results,
    document_key,
    unwrap_rows,
    sanitise_text,
)
from cofferlake.llm.vantage_trees import SHARD_ROWS, find_hamming_edges
from cofferlake.operators.components import connected_components
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import first_row_per_key
from cofferlake.operators.staging import (
    broadcast_if_small,
    materialise_lookup_table,
    measure,
    write_scratch_table,
)

SEED = 42

_SHINGLE_BATCH_SIZE = 1 << 15


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def _compute_simhash_batch(shingle_words: int, texts: pa.Array) -> pa.Array:
    packed = b"".join(
        _compute_simhash(text, shingle_words)
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return pa.array(np.frombuffer(packed, "<i8"))


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Return a text's SimHash as a long: the bits set in more than half of its word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and repeated shingles count each time. A text with fewer than
    ``shingle_words`` words is a single shingle. A null text, or one without words, has the fingerprint 0.
    """
    return map_slices(
        partial(_compute_simhash_batch, shingle_words),
        sanitise_text(text_column),
        "long",
    )


def _with_canonical_documents(
    df: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add ``leader``, the minimum ``document`` in each row's group. Fingerprints are deduplicated before the search."""
    df, _ = write_scratch_table(df)
    distinct_df, distinct_count = write_scratch_table(
        df.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    components_df = connected_components(
        find_hamming_edges(distinct_df, distinct_count, max_distance, shard_rows)
    )
    labelled_df = lookup_join(
        distinct_df,
        materialise_lookup_table(components_df.toDF("fingerprint", "component")),
        "fingerprint",
    )
    canonical_df = (
        labelled_df.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    # Fill null join keys with the fingerprint to avoid skew. An isolated fingerprint never matches a component id.
    filled_df = labelled_df.withColumn(
        "component", coalesce("component", "fingerprint")
    )
    lookup_df = lookup_join(filled_df, canonical_df, "component").select(
        "fingerprint", coalesce("leader", "first").alias("leader")
    )
    return lookup_join(df, lookup_df, "fingerprint", "inner")


def find_near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = SHARD_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, and the search is exact.
    Null, empty and blank texts all have the fingerprint 0, so they share a group. Every row is returned,
    including duplicates. ``component_id`` is null only if every id in the group is. Other columns aren't read.
    """
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    clustered_df = _with_canonical_documents(
        documents.select(document_key(id_column, text_column), fingerprint_col),
        max_distance,
        shard_rows,
    )
    return clustered_df.select(
        col("document.id").alias(id_column),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = SHARD_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row per ``find_near_duplicate_groups`` group: the one with the minimum id.

    Only rows duplicated on both id and text are shuffled together to break the tie.
    """
    key = document_key(id_column, text_column)
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    clustered_df = _with_canonical_documents(
        documents.select(key, fingerprint_col), max_distance, shard_rows
    )
    conditions = {"single": "count = 1", "repeated": "count > 1"}
    canonical_df, row_counts = measure(
        clustered_df.filter("document = leader").groupBy("document").count(),
        **{name: f"count_if({condition})" for name, condition in conditions.items()},
    )
    unique_df, duplicates_df = (
        join_document_results(
            documents,
            key,
            broadcast_if_small(canonical_df.filter(condition), row_counts[name]),
            "left_semi",
        )
        for name, condition in conditions.items()
    )
    return unwrap_rows(
        unique_df.union(first_row_per_key(duplicates_df, ["document"], "to_json(row)"))
        if row_counts["repeated"]
        else unique_df
    )
