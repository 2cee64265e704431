"""Substring search for a large set of values across a large set of texts.

Values and texts may be cleartext, so nothing derived from them is written to shared storage.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row

from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.operators import staging
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.sifting import sifted

# Limits for the filter-only strategy: prefixes (as a multiple of the broadcast row limit) and distinct lengths.
_PREFIXES_PER_BROADCAST_ROW = 50
_MAX_CANDIDATE_LENGTHS = 512
_MAX_UNHASHED_BYTES = 32


def _hash_expr(value: str, within: Sequence[str]) -> str:
    return f"xxhash64({comma_separated([*within, value])})"


def _explode_positions(
    texts: DataFrame, min_bytes: int, within: Sequence[str]
) -> DataFrame:
    positions = texts.selectExpr(
        "*", f"explode(sequence(1, length(_bytes) - {min_bytes - 1})) AS _at"
    )
    return positions.selectExpr(
        "*", f"{_hash_expr(f'substring(_bytes, _at, {min_bytes})', within)} AS _start"
    )


def _find_candidate_positions(
    texts: DataFrame,
    needles: DataFrame,
    stats: Row,
    min_bytes: int,
    within: Sequence[str],
) -> DataFrame:
    """Return one row per text, candidate match position (``_at``) and length (``needle_bytes``).

    If the prefixes fit in a Bloom filter, it also supplies the candidate lengths, so no text is shuffled.
    Otherwise the filtered positions are joined to the prefixes as narrow rows of three numbers, then
    aggregated to one row per text and joined back.
    """
    capacity = _PREFIXES_PER_BROADCAST_ROW * staging.MAX_BROADCAST_ROWS
    if stats.starts <= capacity and len(stats.lengths) <= _MAX_CANDIDATE_LENGTHS:
        length_bit = "shiftleft(1L, needle_bytes & 63)"
        return (
            sifted(
                _explode_positions(texts, min_bytes, within),
                needles,
                "_start",
                stats.starts,
                _lengths=f"bit_or({length_bit})",
            )
            .selectExpr(
                "*",
                f"explode(array({comma_separated(map(str, stats.lengths or [min_bytes]))})) AS needle_bytes",
            )
            .filter(f"(_lengths & {length_bit}) != 0")
            .drop("_start", "_lengths")
        )
    prefixes = needles.groupBy("_start").agg(
        *to_columns(_lengths="sort_array(collect_set(needle_bytes))")
    )
    hashed_texts = texts.selectExpr("*", f"{_hash_expr('_bytes', within)} AS _text")
    positions = _explode_positions(
        hashed_texts.select("_text", "_bytes", *within), min_bytes, within
    ).select("_text", "_at", "_start")
    candidates_by_text = (
        lookup_join(
            sifted(positions, needles, "_start", stats.starts),
            prefixes.hint("merge"),
            "_start",
            "inner",
        )
        .groupBy("_text")
        .agg(*to_columns(_proposed="collect_set(struct(_at, _lengths))"))
    )
    joined = lookup_join(
        hashed_texts, candidates_by_text.hint("merge"), "_text", "inner"
    )
    candidates = joined.selectExpr("* EXCEPT (_text, _proposed)", "inline(_proposed)")
    return candidates.selectExpr(
        "* EXCEPT (_lengths)", "explode(_lengths) AS needle_bytes"
    )


def _substring_join_key(substring_expr: str) -> str:
    """Build the join key expression, replacing long substrings with their SHA-256 to limit shuffle size."""
    return f"IF(needle_bytes > {_MAX_UNHASHED_BYTES}, unhex(sha2({substring_expr}, 256)), {substring_expr}) AS _piece"


def find_substrings(
    texts: DataFrame, needles: DataFrame, min_bytes: int, within: Sequence[str] = ()
) -> DataFrame:
    """Join each ``text`` to every ``needle`` it contains, returning one row per occurrence.

    Needles shorter than ``min_bytes`` UTF-8 bytes are ignored, and both rows must match on the
    ``within`` columns. The result has the remaining columns of both sides plus ``needle_bytes``.

    Each position in a text looks up the *lengths* of the needles whose prefix occurs there, and the
    substrings of those lengths are then equi-joined to the needles. Unlike a join on the prefix itself,
    this stays linear when millions of account numbers share a prefix. Only substrings that pass a
    Bloom filter of the full needles are shuffled for that join.
    """
    hashed_needles = needles.selectExpr(
        "*",
        "octet_length(needle) AS needle_bytes",
        f"{_hash_expr(f'substring(binary(needle), 1, {min_bytes})', within)} AS _start",
        f"{_hash_expr('binary(needle)', within)} AS _whole",
    ).filter(f"needle_bytes >= {min_bytes}")
    aggregates = to_columns(
        needles="count(*)",
        starts="approx_count_distinct(_start)",
        lengths="collect_set(needle_bytes)",
    )
    stats = hashed_needles.agg(*aggregates).first()
    substring_expr = "substring(_bytes, _at, needle_bytes)"
    binary_texts = texts.filter(f"octet_length(text) >= {min_bytes}").selectExpr(
        "* EXCEPT (text)", "binary(text) AS _bytes"
    )
    candidates = _find_candidate_positions(
        binary_texts, hashed_needles, stats, min_bytes, within
    ).filter("_at + needle_bytes - 1 <= length(_bytes)")
    filtered = sifted(
        candidates.selectExpr("*", f"{_hash_expr(substring_expr, within)} AS _whole"),
        hashed_needles,
        "_whole",
        stats.needles,
    )
    substrings = filtered.selectExpr(
        "* EXCEPT (_bytes, _at, _whole)", _substring_join_key(substring_expr)
    )
    keyed_needles = hashed_needles.selectExpr(
        "* EXCEPT (needle, _start, _whole)", _substring_join_key("binary(needle)")
    )
    return lookup_join(
        substrings,
        keyed_needles.hint("merge"),
        [*within, "needle_bytes", "_piece"],
        "inner",
    ).drop("_piece")
