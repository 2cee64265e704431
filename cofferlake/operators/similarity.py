"""Exact trigram similarity joins that avoid comparing all pairs.

Similarity is the Jaccard index of two texts' sets of three-character substrings, after padding with
two leading spaces and one trailing. Identical texts are first deduplicated into one *form*. With each
form's trigrams sorted by ascending frequency, two similar forms must share two trigrams near the
start of both lists, so only forms with such a pair in common are compared (prefix and position
filters: Xiao et al., WWW 2008; longer prefixes: Wang, Li and Feng, SIGMOD 2012). Forms are joined as
narrow rows with a bitmap filter (Sandes, Teodoro and Melo, 2017), and trigrams are fetched only for
the few candidates that pass. Small blocks are self-joined directly, using only the bitmap filter.

A text can be reconstructed from its trigrams, so they stay on the executors and are never written to
shared storage. Only form IDs are written, and those are keyed with an ephemeral per-process secret.
"""

import secrets
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.functions.tokens import KEY_COLUMN, TokenKey, tokenise_value
from cofferlake.operators.joins import TILE_ROWS, lookup_join, tiled_join
from cofferlake.operators.rows import first_row_per_key, union_by_name
from cofferlake.operators.sifting import sifted
from cofferlake.operators.staging import (
    broadcast_if_small,
    cached,
    materialise,
    measure,
)

SMALL_BLOCK_ROWS = 64

# Trigram pairs grow quadratically with form size, so longer forms are joined on single trigrams.
_LONG_FORM_THRESHOLD = 40

# Each trigram flips one of 128 bits, so the Hamming distance is a lower bound on the number of differing trigrams.
_BITMAP_COLUMNS = ("low_bits", "high_bits")

# Tolerance so that floating-point error never prunes a true match. The final comparison does not use it.
_EPSILON = "1e-9"

_FORM_KEY = TokenKey(secrets.token_hex(32))


def build_trigram_profiles(
    rows: DataFrame, text: str, keep: Sequence[str], block: Sequence[str] = ()
) -> AbstractContextManager[DataFrame]:
    """Compute ``form_id`` and hashed trigrams for the ``text`` expression, retaining the ``keep`` columns.

    Only rows with the same blocking key (the ``block`` columns) will be compared. The text itself is dropped.
    Profiles are cached until the context exits. Drop ``grams`` before materialising any result.
    """
    block_id = f"md5(to_json(struct({comma_separated(block)})))" if block else "''"
    trigrams = "transform(sequence(1, length(_padded) - 2), i -> xxhash64(substring(_padded, i, 3)))"
    padded = rows.selectExpr(
        *keep, f"unhex({block_id}) AS block_id", f"'  ' || {text} || ' ' AS _padded"
    )
    return cached(
        _FORM_KEY.attach(padded).selectExpr(
            f"* EXCEPT (_padded, {KEY_COLUMN})",
            f"unhex({tokenise_value('block_id || binary(_padded)')}) AS form_id",
            f"array_distinct({trigrams}) AS grams",
            "length(_padded) = 3 AS is_empty",
        )
    )


def _with_trigram_bitmaps(forms: DataFrame) -> DataFrame:
    """Add each form's trigram count (``size``) and bitmap columns."""
    bitmap_exprs = (
        f"aggregate(grams, 0L, (bits, g) -> bits ^ IF(getbit(g, 6) = {word_index}, shiftleft(1L, int(g & 63)), 0)) AS {name}"
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    )
    return forms.selectExpr("*", "size(grams) AS size", *bitmap_exprs)


def _can_overlap(threshold: float, bound_col: str) -> str:
    """Build a predicate that checks whether both forms' bitmaps and ``bound_col`` allow the required overlap."""
    min_overlap = f"(size + other_size) * {threshold / (1 + threshold)}D - {_EPSILON}"
    hamming_distance = " + ".join(
        f"bit_count({name} ^ other_{name})" for name in _BITMAP_COLUMNS
    )
    return f"least({bound_col}, other_{bound_col}, (size + other_size - ({hamming_distance})) / 2) >= {min_overlap}"


@contextmanager
def _sort_trigrams_by_frequency(
    profiled: DataFrame, form_key: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield a cached DataFrame with one row per form and trigrams sorted by ascending global frequency.

    The log frequency is stored in the high bits of the hash, so a numeric sort gives the required order.
    """
    trigrams = profiled.selectExpr(*form_key, "block_id", "explode(grams) AS gram")
    rank = "shiftleft(bigint(4 * log2(count)), 55) | shiftrightunsigned(gram, 9)"
    ranks = trigrams.groupBy("gram").count().selectExpr("gram", f"{rank} AS rank")
    with cached(ranks):
        ranked = lookup_join(
            trigrams, broadcast_if_small(ranks, ranks.count()), "gram", "inner"
        )
        forms = ranked.groupBy(*form_key, "block_id").agg(
            *to_columns(grams="sort_array(collect_set(rank))")
        )
        with cached(_with_trigram_bitmaps(forms)) as forms_with_bitmaps:
            yield forms_with_bitmaps


def _signatures(
    forms: DataFrame, threshold: float, min_overlap_ratio: float, alias: str
) -> DataFrame:
    """Generate join keys that match a form to any other sharing at least ``min_overlap_ratio`` of its trigrams.

    ``reach`` is the maximum possible overlap, assuming the key contains the first shared trigrams.
    """
    max_unmatched = f"size - int(ceil(size * {min_overlap_ratio}D - {_EPSILON}))"
    use_pairs = f"size * {threshold}D <= {_LONG_FORM_THRESHOLD} + {_EPSILON}"
    use_singles = (
        f"size > {_LONG_FORM_THRESHOLD} OR size * {threshold}D <= 1 + {_EPSILON}"
    )
    return (
        forms.selectExpr("*", f"{max_unmatched} AS spare")
        .selectExpr("*", "explode(sequence(0, spare)) AS i")
        .selectExpr(
            "*",
            f"explode(sequence(i, IF({use_pairs}, least(spare + 1, size - 1), i))) AS j",
        )
        .filter(f"i < j OR {use_singles}")
        .selectExpr(
            "xxhash64(block_id, grams[i], grams[j]) AS signature",
            f"size - j + IF(i < j, 1, 0) AS {alias}reach",
            *(
                f"{name} AS {alias}{name}"
                for name in ("form_id", "size", *_BITMAP_COLUMNS)
            ),
        )
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float, pair_condition: str = "true"
) -> DataFrame:
    """Return distinct pairs of forms that share a signature and could meet the required overlap."""
    return (
        tiled_join(left, right, "signature", "other_form_id")
        .filter(f"{_can_overlap(threshold, 'reach')} AND ({pair_condition})")
        .select("form_id", "other_form_id")
        .distinct()
    )


def _prefix_form_columns(forms: DataFrame, alias: str = "") -> DataFrame:
    return forms.selectExpr(
        *(f"{name} AS {alias}{name}" for name in ("form_id", "block_id", "grams"))
    )


def _filter_by_similarity(pairs: DataFrame, threshold: float) -> DataFrame:
    overlap = "size(array_intersect(grams, other_grams))"
    similarity = (
        f"{overlap} / (size(grams) + size(other_grams) - {overlap}) AS similarity"
    )
    return pairs.selectExpr("form_id", "other_form_id", similarity).filter(
        f"similarity >= {threshold}D"
    )


def _verify_candidates(
    candidates: DataFrame, forms: DataFrame, other_forms: DataFrame, threshold: float
) -> DataFrame:
    with_left_trigrams = lookup_join(
        candidates, _prefix_form_columns(forms), "form_id", "inner"
    )
    pairs = lookup_join(
        with_left_trigrams,
        _prefix_form_columns(other_forms, "other_"),
        "other_form_id",
        "inner",
    )
    return _filter_by_similarity(pairs.filter("block_id = other_block_id"), threshold)


def _compare_small_blocks(profiled: DataFrame, threshold: float) -> DataFrame:
    """Find similar forms within small blocks. Deduplication and the self-join share a single shuffle."""
    forms = _with_trigram_bitmaps(
        first_row_per_key(
            _prefix_form_columns(profiled).repartition("block_id"),
            ["block_id", "form_id"],
            "form_id",
        )
    )
    other_forms = forms.selectExpr(
        *(f"{name} AS other_{name}" for name in forms.columns)
    )
    pairs = forms.join(other_forms.hint("merge"), expr("block_id = other_block_id"))
    return _filter_by_similarity(
        pairs.filter(f"other_form_id < form_id AND {_can_overlap(threshold, 'size')}"),
        threshold,
    )


def _check_threshold(threshold: float) -> None:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be above 0 and at most 1, not {threshold}"
        )


def find_similar_forms(profiled: DataFrame, threshold: float) -> DataFrame:
    """Return each pair of distinct, similar forms once, as ``form_id``, ``other_form_id`` and ``similarity``.

    Signatures are skipped if every block fits in a tile and the row-weighted mean block size is small.
    """
    _check_threshold(threshold)
    block_sizes = profiled.groupBy("block_id").count()
    has_many_pairs = f"max(count) > {TILE_ROWS} OR sum(pow(count, 2)) > {SMALL_BLOCK_ROWS} * sum(count)"
    if not block_sizes.agg(*to_columns(has_many_pairs)).first()[0]:
        return materialise(_compare_small_blocks(profiled, threshold))
    large_blocks, metrics = measure(
        block_sizes.filter(f"count > {SMALL_BLOCK_ROWS}"), blocks="count(*)"
    )
    large_blocks = broadcast_if_small(large_blocks, metrics["blocks"])
    small_block_rows, large_block_rows = (
        lookup_join(profiled, large_blocks, "block_id", how)
        for how in ("left_anti", "left_semi")
    )
    with _sort_trigrams_by_frequency(large_block_rows, ["form_id"]) as forms:
        larger_form_signatures = _signatures(forms, threshold, threshold, "")
        smaller_form_signatures = _signatures(
            forms, threshold, 2 * threshold / (1 + threshold), "other_"
        )
        is_ordered = (
            "other_size < size OR (other_size = size AND other_form_id < form_id)"
        )
        matches = _verify_candidates(
            _find_candidate_pairs(
                larger_form_signatures, smaller_form_signatures, threshold, is_ordered
            ),
            forms,
            forms,
            threshold,
        )
        return materialise(
            union_by_name([matches, _compare_small_blocks(small_block_rows, threshold)])
        )


def find_matching_forms(
    profiled: DataFrame, is_left_col: str, threshold: float
) -> DataFrame:
    """Match forms where ``is_left_col`` is true to identical or similar forms where it is false."""
    _check_threshold(threshold)
    with _sort_trigrams_by_frequency(profiled, [is_left_col, "form_id"]) as forms:
        left = forms.filter(is_left_col)
        right = forms.filter(f"NOT {is_left_col}")
        right_signatures = _signatures(right, threshold, threshold, "other_")
        left_signatures = sifted(
            _signatures(left, threshold, threshold, ""),
            right_signatures,
            "signature",
            right_signatures.count(),
        )
        return materialise(
            _verify_candidates(
                _find_candidate_pairs(left_signatures, right_signatures, threshold),
                left,
                right,
                threshold,
            )
        )


def find_similar_rows(profiled: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """Return each pair of similar rows once, with retained columns in ``low`` and ``high`` structs ordered by ID."""
    records = materialise(profiled.drop("block_id", "grams", "is_empty"))
    duplicate_forms = records.groupBy("form_id").count().filter("count > 1")
    exact_matches = duplicate_forms.selectExpr(
        "form_id", "form_id AS other_form_id", "1D AS similarity"
    )
    left = records.selectExpr("form_id", "struct(*) AS one")
    right = records.selectExpr("form_id AS other_form_id", "struct(*) AS other")
    left_matches = lookup_join(
        left,
        union_by_name([find_similar_forms(profiled, threshold), exact_matches]),
        "form_id",
        "inner",
    )
    is_ascending = f"one.{id_col} < other.{id_col}"
    return (
        tiled_join(left_matches, right, "other_form_id", f"other.{id_col}")
        .filter(f"form_id != other_form_id OR {is_ascending}")
        .selectExpr(
            f"IF({is_ascending}, one, other) AS low",
            f"IF({is_ascending}, other, one) AS high",
            "similarity",
        )
    )
