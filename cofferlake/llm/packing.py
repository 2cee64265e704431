"""Pack tokenised documents into fixed-length training sequences.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which Spark slices and
shuffles as a single value and which a data loader can view without copying.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    collect_list,
    concat,
    expr,
    from_json,
    lit,
    sort_array,
    struct,
)

from cofferlake.llm.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    apply_batch_generator,
)
from cofferlake.llm.documents import sanitise_text
from cofferlake.llm.numbering import with_group_row_number
from cofferlake.llm.packing_plan import Run, plan_runs
from cofferlake.llm.vocabulary import Vocabulary
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import (
    broadcast_if_small,
    measure,
    write_scratch_table,
)

# Each row is just a piece id and a position, so this many rows make a broadcast of about 100 MB.
_MAX_BROADCAST_PLACES = 2_000_000


def _split_into_windows(
    end_id: int, window: int, encoded: pa.ListArray
) -> pa.StructArray:
    """Append ``end_id`` to each text's token ids and split them into full windows and a remainder."""
    token_ids = np.insert(
        encoded.values.to_numpy().view("<u4"), encoded.offsets.to_numpy()[1:], end_id
    )
    doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64) + 1
    doc_offsets = lengths_to_offsets(-(-doc_lengths // window))
    piece_lengths = np.full(doc_offsets[-1], window)
    piece_lengths[doc_offsets[1:] - 1] = (doc_lengths - 1) % window + 1
    pieces = to_list_array(
        to_binary_array(token_ids, 4 * lengths_to_offsets(piece_lengths)), doc_offsets
    )
    return pa.StructArray.from_arrays(
        [pa.array(doc_lengths), pieces], ["doc_tokens", "pieces"]
    )


def _assign_plan_positions(
    pieces_df: DataFrame, window: int, depth: int, min_fill: float
) -> DataFrame:
    """Add each piece's ``position`` in the packing plan, looked up by its row number among pieces of the same length."""
    histogram = dict(pieces_df.groupBy("length").count().collect())
    runs = np.array(plan_runs(histogram, window, depth, min_fill), np.int64).reshape(
        -1, len(Run._fields)
    )
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.table(dict(zip(Run._fields, runs.T)))
    )
    piece_counts = np.array(
        [histogram.get(length, 0) for length in range(window + 1)], float
    )
    token_counts = piece_counts * np.arange(window + 1)
    fractions = np.maximum(
        piece_counts / max(piece_counts.sum(), 1),
        token_counts / max(token_counts.sum(), 1),
    )
    group_fraction = from_json(lit(str(fractions.tolist())), "array<double>")[
        col("length").cast("int")
    ]
    numbered_df = with_group_row_number(
        pieces_df,
        "length",
        ["id", "start", "doc_tokens", "digest"],
        "number",
        group_fraction,
    )
    joined_df = lookup_join(
        numbered_df, broadcast_if_small(plan_df, len(runs)), "length", "inner"
    )
    position_expr = f"origin + (number - first) div per_sequence * {window} + (number - first) % per_sequence * length"
    return joined_df.filter("number >= first AND number < first + pieces").withColumn(
        "position", expr(position_expr)
    )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    *,
    window: int = 2048,
    depth: int = 3,
    min_fill: float = 0.98,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenise documents, split them into pieces and pack the pieces into sequences of up to ``window`` tokens.

    Returns one row per piece: the document id, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset``.

    Token ids are materialised once and left out while pieces are numbered and positioned. If ``with_ids`` is set,
    the positions are then joined back to ``ids``, with a broadcast join if their row count is small enough and
    a shuffle join otherwise.

    Each document's token ids are followed by ``end_id`` and split at multiples of the window. Combinations of
    up to ``depth`` lengths that fill a window are fitted to the length histogram by non-negative least squares,
    and pieces left over after rounding are packed greedily. Pieces are split again only if their sequence is
    still below ``min_fill``, so all sequences but the last are at least that full. With a ``min_fill`` of 0,
    a document that fits in one window is never split.

    Every token belongs to exactly one piece, and sequence ids and offsets start at 0 and leave no gaps. A null
    or empty text produces only ``end_id``. Rows with null or duplicate ids are packed too. Pieces of equal
    length are ordered by a content hash, so the result doesn't depend on input row order. Empty input produces
    no pieces. Other columns aren't read.
    """
    if window < 1 or not 1 <= depth <= 3:
        raise ValueError("the window must be positive, and the depth between 1 and 3")
    split_col = apply_batch_generator(
        lambda texts: (
            _split_into_windows(end_id, window, encoded)
            for encoded in vocabulary.encode(texts)
        ),
        sanitise_text(text_column),
        "doc_tokens long, pieces array<binary>",
    )
    pieces_df, _ = write_scratch_table(
        documents.select(col(id_column).alias("id"), split_col.alias("cut"))
        .selectExpr("id", "cut.doc_tokens", "cut.pieces")
        .selectExpr("id", "doc_tokens", "posexplode(pieces) AS (piece, ids)")
        .selectExpr(
            "id",
            f"piece * {window}L AS start",
            "length(ids) div 4 AS length",
            "ids",
            "doc_tokens",
        )
        .selectExpr(
            "*",
            "monotonically_increasing_id() AS piece",
            "xxhash64(ids) AS digest",
            "crc32(ids) AS crc",
        ),
        compression="zstd",
    )
    first_sequence = f"position div {window}"
    last_sequence = f"(position + length - 1) div {window}"
    needs_ids = "true" if with_ids else f"{first_sequence} < {last_sequence}"
    metadata_df = pieces_df.drop("ids")
    positioned_df = _assign_plan_positions(metadata_df, window, depth, min_fill).select(
        *metadata_df.columns, "position"
    )
    positioned_df, row_counts = measure(
        positioned_df, fetching=f"count_if({needs_ids})"
    )
    lookup_df = positioned_df.filter(needs_ids).select("piece", "position")
    joined_df = lookup_join(
        pieces_df,
        broadcast_if_small(lookup_df, row_counts["fetching"], _MAX_BROADCAST_PLACES),
        "piece",
        "inner",
    )
    segments_df = (
        union_by_name([joined_df, positioned_df.filter(f"NOT ({needs_ids})")])
        .selectExpr(
            "*", f"explode(sequence({first_sequence}, {last_sequence})) AS sequence_id"
        )
        .selectExpr(
            "*",
            f"greatest(sequence_id * {window} - position, 0) AS skipped",
            f"least((sequence_id + 1) * {window} - position, length) AS reached",
        )
        .withColumn(
            "ids",
            expr("substring(ids, int(4 * skipped + 1), int(4 * (reached - skipped)))"),
        )
    )
    return segments_df.selectExpr(
        "id",
        "start + skipped AS start",
        "reached - skipped AS length",
        f"IF({first_sequence} < {last_sequence}, crc32(ids), crc) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        f"(position + skipped) % {window} AS offset",
        *(["ids"] if with_ids else []),
    ).withColumnRenamed("id", id_column)


def assemble_sequences(
    pieces_df: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` padded to the window, ``n_tokens`` and piece ``offsets``."""
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        F.sum("length").alias("n_tokens"),
    )
    token_ids = aggregate("parts", lit(b""), lambda acc, part: concat(acc, part["ids"]))
    padded_ids = call_function(
        "rpad", token_ids, lit(4 * window), lit(pad_id.to_bytes(4, "little"))
    )
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("parts.offset").alias("offsets"),
    )
