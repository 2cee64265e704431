"""Normalisation of personal and company names for matching."""

import unicodedata
from functools import cache

from cofferlake.functions.expressions import quoted

# Upper-case Cyrillic homoglyphs and their Latin equivalents.
_HOMOGLYPHS = ("АСЕОР", "ACEOP")

# No character beyond the first three Unicode planes has a case mapping or a decomposition.
_MAPPED_CODE_POINTS = range(0x30000)


@cache
def _build_translation_table() -> tuple[str, str]:
    """Build ``translate`` arguments that map each character to a single unaccented upper-case character.

    Spark has no Unicode normalisation, and its ``upper`` can lengthen text (ß becomes SS).
    """
    table = {"ß": "ẞ"}
    for character in map(chr, _MAPPED_CODE_POINTS):
        decomposed = unicodedata.normalize("NFD", character)
        if decomposed == character == character.upper():
            continue
        base = "".join(
            part for part in decomposed if unicodedata.category(part)[0] != "M"
        )
        folded = base.upper() if len(base.upper()) == 1 else base
        if len(folded) == 1 and folded != character:
            table[character] = folded
    return quoted("".join(table)), quoted("".join(table.values()))


def _decompose_hangul(text: str) -> str:
    """Decompose Hangul syllables into jamo. No other characters decompose into multiple letters."""
    syllable_index = "(ascii(c) - 44032)"
    trailing_jamo_hex = (
        f"IF({syllable_index} % 28 = 0, '', hex(4519 + {syllable_index} % 28))"
    )
    jamo_hex = f"hex(4352 + {syllable_index} div 588) || hex(4449 + {syllable_index} % 588 div 28) || {trailing_jamo_hex}"
    decomposed_character = f"IF({syllable_index} BETWEEN 0 AND 11171, decode(unhex({jamo_hex}), 'UTF-16BE'), c)"
    decomposed_text = (
        f"array_join(transform(split({text}, ''), c -> {decomposed_character}), '')"
    )
    return f"IF({text} RLIKE '[가-힣]', {decomposed_text}, {text})"


def normalise_name(name: str) -> str:
    """Strip accents, convert to upper case and collapse whitespace. Ł and Ø have no accent to strip."""
    source, target = _build_translation_table()
    without_marks = rf"regexp_replace({_decompose_hangul(name)}, r'\p{{M}}+', '')"
    folded = f"translate({without_marks}, {source}, {target})"
    return rf"trim(regexp_replace({folded}, r'[ \t\n\f\r]+', ' '))"


def normalise_for_matching(name: str) -> str:
    """Normalise a name and replace Cyrillic homoglyphs with their Latin equivalents."""
    cyrillic, latin = _HOMOGLYPHS
    return f"translate({normalise_name(name)}, '{cyrillic}', '{latin}')"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing ASCII whitespace."""
    return f"btrim({text}, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13)))"
