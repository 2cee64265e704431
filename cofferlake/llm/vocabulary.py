"""Byte-level BPE vocabularies, loaded from rank files and ``tokenizers`` JSON files."""

import base64
import json
import os
import string
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, normalizers

from cofferlake.llm.batches import (
    flatten_to_bytes,
    concat_lists,
    to_list_array,
    iter_slices,
    words_of,
)
from cofferlake.llm.merge_trees import MergeRules, merge_pieces

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Default pre-tokenization regex, which splits text into pieces before BPE merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In a ``tokenizers`` file these bytes map to their own code points; the rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Context-independent normalisers: the result for a word does not depend on the surrounding text.
_LOCAL_NORMALISERS = (
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_FIRST_COMBINING_MARK = 0x300
_WORD_BATCH_BYTES = 256 << 10
_PROBE_WORDS = ("The", "year's", "12", "“Köln”,", "a", "end.")


def resolve_tokenizer_path(name: str | Path) -> Path:
    """Return the path of a tokenizer file, resolving a relative name against ``TOKENIZER_DIR`` if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_VARIABLE, "")) / name


@cache
def _find_newer_unicode_chars() -> str:
    """Return a character class of letters and digits in ``regex`` but not in the tokenizers' older Unicode tables."""
    alphanumerics = regex.sub(
        r"[^\p{L}\p{N}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The last code point is never a letter; including it keeps the character class non-empty.
    codes = {
        sys.maxunicode,
        *map(
            ord,
            normalizers.Replace(Regex(r"[\p{L}\p{N}]+"), "").normalize_str(
                alphanumerics
            ),
        ),
    }
    starts, ends = (
        sorted(code for code in codes if code + step not in codes) for step in (-1, 1)
    )
    return (
        "["
        + "".join(f"{chr(start)}-{chr(end)}" for start, end in zip(starts, ends))
        + "]"
    )


class PreTokenizer:
    """Splits normalised text into regex matches, excluding ``newer_chars`` from the letter and digit classes.

    Special tokens are extracted first, each as a separate piece.
    """

    def __init__(
        self,
        pattern: str,
        newer_chars: str,
        special_tokens: Sequence[str] = (),
        normaliser: normalizers.Normalizer | None = None,
    ):
        self._newer = newer_chars
        self._normaliser = normaliser
        self._usual = regex.compile(pattern)
        self._or_line_feed = regex.compile(rf"\n|{pattern}")
        restricted_pattern = regex.sub(
            r"\\p\{[LN]\}", lambda match: f"[{match[0]}--{newer_chars}]", pattern
        )
        self._without_newer = regex.compile(restricted_pattern, regex.VERSION1)
        self._special = "|".join(
            map(regex.escape, sorted(special_tokens, key=len, reverse=True))
        )
        latin = list(map(chr, range(0x21, _FIRST_COMBINING_MARK)))
        unchanged = "".join(
            rf"\x{{{ord(old):x}}}"
            for old, new in zip(latin, self._normalised(latin))
            if old == new
        )
        self._not_plain = "|".join(filter(None, [f"[^{unchanged}]", self._special]))
        probe_pieces = [
            piece for word in _PROBE_WORDS for piece in self._usual.findall(word)
        ]
        self.drops_white_space = set(self._special).isdisjoint(
            string.whitespace
        ) and all(
            self._usual.findall(sep + sep.join(_PROBE_WORDS) + sep) == probe_pieces
            for sep in string.whitespace
        )

    def _normalised(self, texts: list[str]) -> list[str]:
        """Normalise the texts in one batched call, falling back to one call each if any contains the separator."""
        if self._normaliser is None:
            return texts
        normalised = self._normaliser.normalize_str("\0".join(texts)).split("\0")
        return (
            normalised
            if len(normalised) == len(texts)
            else list(map(self._normaliser.normalize_str, texts))
        )

    def _around_special_strings(
        self, text: str, find_pieces: Callable[[str], list[str]]
    ) -> list[str]:
        parts = regex.split(f"({self._special})", text)
        parts[1::2] = ([special_token] for special_token in parts[1::2])
        parts[::2] = map(find_pieces, self._normalised(parts[::2]))
        return [piece for pieces in parts for piece in pieces]

    def pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return the pieces of all texts as dictionary-encoded bytes, and the offsets that delimit each text."""

        def any_text_matches(pattern: str) -> bool:
            return (
                bool(pattern)
                and pc.any(pc.match_substring_regex(texts, pattern)).as_py()
            )

        find_pieces = (
            self._without_newer if any_text_matches(self._newer) else self._usual
        ).findall
        strings = texts.to_numpy(zero_copy_only=False).tolist()
        if any_text_matches(self._special):
            pieces_by_text = (
                self._around_special_strings(text, find_pieces) for text in strings
            )
        else:
            pieces_by_text = map(find_pieces, self._normalised(strings))
        pieces, offsets = [], [0]
        for text_pieces in pieces_by_text:
            pieces += text_pieces
            offsets.append(len(pieces))
        return pa.array(pieces, pa.string()).cast(
            pa.binary()
        ).dictionary_encode(), np.array(offsets)

    def is_plain(self, words: pa.Array) -> np.ndarray:
        """Return a mask of words with no special tokens and only Latin characters unchanged by normalisation."""
        return ~pc.match_substring_regex(words, self._not_plain).to_numpy(
            zero_copy_only=False
        )

    def plain_pieces(self, words: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Compute ``pieces`` for plain words in a single regex pass. The pattern must drop whitespace."""
        lines = "\n".join(words.to_numpy(zero_copy_only=False)) + "\n"
        matches = pa.array(self._or_line_feed.findall(lines), pa.binary())
        is_piece = pc.not_equal(matches, b"\n").to_numpy(zero_copy_only=False)
        return matches.filter(is_piece).dictionary_encode(), np.append(
            0, is_piece.cumsum()[~is_piece]
        )


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from token ids to bytes, with the rules for encoding text.

    ``byte_ids`` has one row for the non-final bytes of a piece and one for its final byte, which takes the
    ``word_end`` suffix if there is one. A piece that exactly matches an ``atomic`` token maps directly to its id.
    """

    tokens: pa.BinaryArray
    byte_ids: np.ndarray
    atomic: np.ndarray
    rules: MergeRules
    splitter: PreTokenizer
    word_end: bytes

    @classmethod
    def of(
        cls,
        ids: Mapping[bytes, int],
        atomic: list[int],
        rules: MergeRules,
        splitter: PreTokenizer,
        word_end: bytes = b"",
    ) -> "Vocabulary":
        byte_ids = np.array(
            [
                [ids.get(bytes([byte]) + suffix, -1) for byte in range(256)]
                for suffix in (b"", word_end)
            ]
        )
        if (byte_ids < 0).any():
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        id_to_token = {token_id: token for token, token_id in ids.items()}
        tokens = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)],
            pa.binary(),
        )
        return cls(
            tokens,
            byte_ids.astype(np.int32),
            np.array(atomic, np.int32),
            rules,
            splitter,
            word_end,
        )

    def merged(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Apply BPE merges to each piece's bytes and return the resulting token ids."""
        data, offsets = flatten_to_bytes(pieces)
        initial_ids = self.byte_ids[0][data]
        last_indices = offsets[offsets > 0] - 1
        initial_ids[last_indices] = self.byte_ids[1][data[last_indices]]
        return merge_pieces(initial_ids, offsets, self.rules)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches.

        If the pre-tokenizer drops whitespace, a word's encoding is independent of its context. Each
        distinct word across all texts is then normalised, split and merged only once.
        """
        if not self.splitter.drops_white_space:
            yield from (
                self._ids(*self.splitter.pieces(batch)) for batch in iter_slices(texts)
            )
        elif len(texts):
            word_batches, offsets = zip(*map(words_of, iter_slices(texts)))
            word_batches = pa.chunked_array(word_batches).unify_dictionaries().chunks
            word_ids = self._ids_of_words(word_batches[0].dictionary)
            yield from (
                concat_lists(word_ids.take(words.indices), bounds)
                for words, bounds in zip(word_batches, offsets)
            )

    def _ids_of_words(self, words: pa.Array) -> pa.ListArray:
        is_plain = self.splitter.is_plain(words)
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for mask, split in (
            (is_plain, self.splitter.plain_pieces),
            (~is_plain, self.splitter.pieces),
        ):
            encoded += [
                self._ids(*split(batch))
                for batch in iter_slices(words.filter(mask), _WORD_BATCH_BYTES)
            ]
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return pa.concat_arrays(encoded).take(indices)

    def _ids(self, pieces: pa.DictionaryArray, offsets: np.ndarray) -> pa.ListArray:
        """Encode the pieces and group their token ids by ``offsets``. Each distinct piece is merged only once."""
        unique_pieces = pieces.dictionary
        atomic_ids = self.atomic
        atomic_indices = (
            pc.index_in(unique_pieces, self.tokens.take(atomic_ids))
            .fill_null(-1)
            .to_numpy()
        )
        encodings = pa.concat_arrays(
            [
                self.merged(unique_pieces),
                to_list_array(atomic_ids, np.arange(len(atomic_ids) + 1)),
            ]
        )
        encoding_indices = np.where(
            atomic_indices < 0,
            np.arange(len(unique_pieces)),
            len(unique_pieces) + atomic_indices,
        )
        return concat_lists(
            encodings.take(encoding_indices[pieces.indices.to_numpy()]), offsets
        )


def _load_rank_file(path: Path, pattern: str) -> Vocabulary:
    """Load a rank file. Two tokens merge if their concatenation is a token, whose id is the merge rank."""
    lines = filter(None, map(bytes.split, path.read_bytes().splitlines()))
    ids = {base64.b64decode(token): int(rank) for token, rank in lines}
    rules = [
        (ids[token[:split_at]], ids[token[split_at:]], rank, rank)
        for token, rank in ids.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ids and token[split_at:] in ids
    ]
    return Vocabulary.of(
        ids,
        list(ids.values()),
        MergeRules(rules),
        PreTokenizer(pattern, _find_newer_unicode_chars()),
    )


def _extract_split_pattern(config: dict) -> str:
    """Return a byte-level BPE tokenizer's split pattern. Raise ``ValueError`` for unsupported types or options."""
    model = config["model"]
    normaliser_config = config["normalizer"] or {"normalizers": []}
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_flags = (
        "single_word",
        "lstrip",
        "rstrip",
        *(["normalized"] if config["normalizer"] else []),
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not any(
            added_token[flag]
            for added_token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and all(
            step in _LOCAL_NORMALISERS
            for step in normaliser_config.get("normalizers", [normaliser_config])
        )
    )
    match is_supported and config["pre_tokenizer"]:
        case {"type": "ByteLevel", "add_prefix_space": False, **rest} if rest.get(
            "use_regex", True
        ):
            return SPLIT_PATTERN
        case {
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": pattern},
                    "behavior": "Removed",
                    "invert": True,
                },
                {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
            ]
        }:
            return pattern
    raise ValueError("this is not a plain byte-level BPE tokenizer")


def _load_tokenizer_json(path: Path) -> Vocabulary:
    """Load a ``tokenizers`` JSON file. Only the pairs in its merge list are merged, ranked by list order."""
    config = json.loads(path.read_bytes())
    pattern = _extract_split_pattern(config)
    model = config["model"]
    vocab = model["vocab"]
    word_end = model.get("end_of_word_suffix") or ""
    pairs = (
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    )
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    rules = [
        (vocab[left], vocab[right], rank, vocab[left + right])
        for (left, right), rank in ranks.items()
    ]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))
    ids = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in vocab.items()
    }
    special_tokens = {
        added_token["content"]: added_token["id"]
        for added_token in config["added_tokens"]
    }
    ids |= {text.encode(): token_id for text, token_id in special_tokens.items()}
    splitter = PreTokenizer(
        pattern,
        _find_newer_unicode_chars(),
        list(special_tokens),
        Tokenizer.from_file(str(path)).normalizer,
    )
    return Vocabulary.of(
        ids,
        list(special_tokens.values()),
        MergeRules(rules),
        splitter,
        word_end.encode(),
    )


def read_vocabulary(name: str | Path, pattern: str = SPLIT_PATTERN) -> Vocabulary:
    """Read a ``.json`` file as ``tokenizers`` would, or a rank file with its split pattern as ``tiktoken`` would."""
    path = resolve_tokenizer_path(name)
    return (
        _load_tokenizer_json(path)
        if path.suffix == ".json"
        else _load_rank_file(path, pattern)
    )
