"""Map-side Bloom filtering to reduce the input of an exact operation that requires a shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from cofferlake.functions.expressions import to_columns

# A filter of this many 64-bit words has a 1% false positive rate at 25 million hashes.
_MAX_FILTER_WORDS = 1 << 22
_HASHES_PER_WORD = 6

_FILTER_MATCH_CONDITION = "(_bits & _mask) = _mask"


def _probe_bloom_filter(
    rows: DataFrame,
    wanted: DataFrame,
    on: str,
    count: int,
    how: str,
    carried: Mapping[str, str],
) -> DataFrame:
    """Build a Bloom filter from ``wanted`` and add each row's ``_mask`` and its filter word's ``_bits``."""
    num_words = min(1 << (count // _HASHES_PER_WORD).bit_length(), _MAX_FILTER_WORDS)
    mask = " | ".join(f"shiftleft(1L, int({on} >> {6 * i} & 63))" for i in range(5))
    probe_exprs = f"({on} >>> 30) & {num_words - 1} AS _word", f"{mask} AS _mask"
    bloom_filter = (
        wanted.selectExpr("*", *probe_exprs)
        .groupBy("_word")
        .agg(*to_columns(_bits="bit_or(_mask)", **carried))
    )
    return rows.selectExpr("*", *probe_exprs).join(
        bloom_filter.hint("broadcast"), "_word", how
    )


def sifted(
    rows: DataFrame, wanted: DataFrame, on: str, count: int, **carried: str
) -> DataFrame:
    """Return rows whose 64-bit hash ``on`` passes a Bloom filter of the roughly ``count`` hashes in ``wanted``.

    The filter size is capped, so false positives increase beyond its capacity. ``carried`` aggregates are
    added to each row, computed over all ``wanted`` rows in the same filter word, including any true matches.
    """
    return (
        _probe_bloom_filter(rows, wanted, on, count, "inner", carried)
        .filter(_FILTER_MATCH_CONDITION)
        .select(*rows.columns, *carried)
    )


def sifted_out(rows: DataFrame, wanted: DataFrame, on: str, count: int) -> DataFrame:
    """Return exactly the rows that ``sifted`` drops. None of their hashes are in ``wanted``."""
    return (
        _probe_bloom_filter(rows, wanted, on, count, "left", {})
        .filter(f"({_FILTER_MATCH_CONDITION}) IS NOT TRUE")
        .select(*rows.columns)
    )
