"""Parse raw chat transcripts into turns and render them in a canonical format.

Speaker markers vary in style, may be missing, and may be quoted in the middle of a turn, so they are
treated as noisy observations. A hidden Markov model (Rabiner, 1989) has two states per role, one for
a line that starts a turn and one for a continuation line. Viterbi decoding finds the most likely
state sequence for the whole transcript.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, concat, lit, replace, transform

from cofferlake.llm.batches import map_slices, iter_slices
from cofferlake.llm.documents import sanitise_text
from cofferlake.operators.staging import write_scratch_table

ROLES = ("system", "user", "assistant")

# Speaker labels that map to each role.
ROLE_ALIASES = {
    "system": ("system", "sys", "developer", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "prompt"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "model",
        "answer",
        "a",
        "response",
    ),
}

# Labels that introduce a remark and are never treated as speaker names.
NON_SPEAKER_LABELS = (
    "caution",
    "edit",
    "error",
    "example",
    "hint",
    "important",
    "input",
    "note",
    "output",
    "ps",
    "result",
    "source",
    "subject",
    "summary",
    "tip",
    "update",
    "warning",
)

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

_LABEL_PATTERN = r"([^\W\d_][\w.-]{0,23}(?: \w[\w.-]{0,15})?)"
_MARKER_STYLE_PATTERNS = (
    rf"<\|im_start\|>{_LABEL_PATTERN}\s*$",
    rf"<\|{_LABEL_PATTERN}\|>",
    rf"\[{_LABEL_PATTERN}\]:?",
    rf"\*\*{_LABEL_PATTERN}(?::\*\*|\*\*:)",
    rf"#{{1,4}} {_LABEL_PATTERN}(?::|\s*$)",
    rf"{_LABEL_PATTERN}:(?!\S)",
)
_MARKER_REGEX = re.compile(rf"([ \t>]*+)(?:{'|'.join(_MARKER_STYLE_PATTERNS)}) ?")

# Speaker ids: no marker (0), a role (1-3), the first or second personal name (4-5), or another label (6).
_UNMARKED = 0
_FIRST_NAME = 4
_OTHER_LABEL = 6
_SPEAKERS = 7
_ROLE_ID_BY_ALIAS = {
    alias: 1 + ROLES.index(role)
    for role, aliases in ROLE_ALIASES.items()
    for alias in aliases
}

# Type of the preceding line. A heading is a line that contains only a marker.
_TEXT, _BLANK_LINE, _HEADING = range(3)

_LONG_LINE_THRESHOLD = 200
_TURN_TYPE = pa.struct(
    {
        "role": pa.string(),
        "content": pa.string(),
        "marked": pa.bool_(),
        "marker": pa.string(),
    }
)


class _LineFeatures(NamedTuple):
    """Observed features of a non-blank line.

    ``speaker`` is offset by ``_SPEAKERS`` where a marker would be ambiguous: quoted, inside a code fence,
    or not in the transcript's dominant style.
    """

    speaker: int
    follows: int
    after_question: bool
    is_question: bool
    is_long: bool


class _TranscriptLines(NamedTuple):
    """A transcript's lines, plus the line number, speaker marker end offset and features of each non-blank line."""

    texts: list[str]
    numbers: list[int]
    marker_ends: list[int]
    features: np.ndarray


def _infer_speaker_names(labels: Sequence[str]) -> list[str]:
    """Return the two most frequent unknown labels in first-seen order, or none if there is only one occurrence."""
    name_counts = Counter(
        label
        for label in labels
        if label not in _ROLE_ID_BY_ALIAS and label not in NON_SPEAKER_LABELS
    )
    top_names = dict(name_counts.most_common(2)) if name_counts.total() > 1 else {}
    return [label for label in name_counts if label in top_names]


def _resolve_speakers(markers: Sequence[re.Match]) -> tuple[int | None, dict[str, int]]:
    """Return the transcript's dominant marker style and a mapping from label to speaker id.

    Single-letter aliases apply only if no longer user or assistant alias appears, so the Q and A of a quiz
    inside a chat aren't treated as speakers. Falls back to personal names if no user or assistant alias appears.
    """
    unquoted = [
        (marker.lastindex, marker[marker.lastindex].lower())
        for marker in markers
        if not marker[1]
    ]
    role_markers = [
        (style, label)
        for style, label in unquoted
        if _ROLE_ID_BY_ALIAS.get(label, 0) > 1
    ]
    word_markers = [(style, label) for style, label in role_markers if len(label) > 1]
    style_counts = Counter(
        style
        for style, label in word_markers or role_markers or unquoted
        if label not in NON_SPEAKER_LABELS
    )
    dominant_style = max(style_counts, key=style_counts.get, default=None)
    names = (
        []
        if role_markers
        else _infer_speaker_names(
            [label for style, label in unquoted if style == dominant_style]
        )
    )
    role_ids = {
        alias: role_id
        for alias, role_id in _ROLE_ID_BY_ALIAS.items()
        if len(alias) > 1 or not word_markers
    }
    return dominant_style, role_ids | {
        name: speaker for speaker, name in enumerate(names, _FIRST_NAME)
    }


def _read(transcript: str) -> _TranscriptLines:
    lines = transcript.replace("\r\n", "\n").split("\n")
    line_numbers = [
        line_number for line_number, line in enumerate(lines) if line.strip()
    ]
    markers = [_MARKER_REGEX.match(lines[line_number]) for line_number in line_numbers]
    dominant_style, speaker_by_label = _resolve_speakers(
        [marker for marker in markers if marker]
    )
    features = []
    fences_seen = 0
    fences_remaining = transcript.count("```")
    prev_line_number = -2
    after_question = False
    after_heading = False
    marker_ends = []
    for line_number, marker in zip(line_numbers, markers):
        line, label = (
            lines[line_number].rstrip(),
            marker and marker[marker.lastindex].lower(),
        )
        speaker = speaker_by_label.get(label, _OTHER_LABEL) if marker else _UNMARKED
        is_ambiguous = marker and (marker[1] or marker.lastindex != dominant_style)
        if label in NON_SPEAKER_LABELS or (is_ambiguous and speaker == _OTHER_LABEL):
            speaker, is_ambiguous = _UNMARKED, False
        if (
            (fences_seen % 2 and fences_remaining)
            or is_ambiguous
            or (speaker == _OTHER_LABEL and label in _ROLE_ID_BY_ALIAS)
        ):
            speaker += _SPEAKERS
        prev_line_type = (
            _HEADING
            if after_heading
            else _BLANK_LINE if line_number > prev_line_number + 1 else _TEXT
        )
        features.append(
            _LineFeatures(
                speaker,
                prev_line_type,
                after_question,
                line.endswith("?"),
                len(line) > _LONG_LINE_THRESHOLD,
            )
        )
        marker_ends.append(marker.end() if label in speaker_by_label else 0)
        fences_seen = fences_seen + line.count("```")
        fences_remaining = fences_remaining - line.count("```")
        prev_line_number = line_number
        after_question = line.endswith("?")
        after_heading = marker_ends[-1] >= len(line)
    return _TranscriptLines(
        lines,
        line_numbers,
        marker_ends,
        np.array(features, np.uint8).reshape(-1, len(_LineFeatures._fields)),
    )


@dataclass(frozen=True)
class TranscriptModel:
    """Unnormalised HMM weight tables: initial state, transitions, and one emission table per feature.

    States 0 to 2 start a turn for each of the ``ROLES``, and states 3 to 5 continue it.
    """

    tables: tuple[np.ndarray, ...]

    def probabilities(self) -> list[np.ndarray]:
        return [table / table.sum(axis=1, keepdims=True) for table in self.tables]

    def decode(self, transcripts: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return the most likely state sequence for each transcript, batching transcripts of equal length."""
        with np.errstate(divide="ignore"):
            initial, transitions, *emissions = map(np.log, self.probabilities())
        paths = [np.zeros(0, np.uint8)] * len(transcripts)
        indices_by_length = defaultdict(list)
        for index, features in enumerate(transcripts):
            indices_by_length[len(features)].append(index)
        indices_by_length.pop(0, None)
        for indices in indices_by_length.values():
            features = np.stack([transcripts[index] for index in indices], axis=1)
            log_likelihoods = sum(
                table.T[features[..., feature]]
                for feature, table in enumerate(emissions)
            )
            for index, path in zip(
                indices, _viterbi(initial, transitions, log_likelihoods).T
            ):
                paths[index] = path
        return paths


def _viterbi(
    initial: np.ndarray, transitions: np.ndarray, log_likelihoods: np.ndarray
) -> np.ndarray:
    """Return the best paths, shaped (line, transcript), from log likelihoods shaped (line, transcript, state)."""
    best_scores = initial + log_likelihoods[0]
    backpointers = np.zeros(log_likelihoods.shape, np.uint8)
    for line in range(1, len(log_likelihoods)):
        scores = best_scores[:, :, None] + transitions
        best_scores, backpointers[line] = scores.max(axis=1) + log_likelihoods[
            line
        ], scores.argmax(axis=1)
    paths = np.empty(log_likelihoods.shape[:2], np.uint8)
    states = best_scores.argmax(axis=1)
    for line in reversed(range(len(log_likelihoods))):
        paths[line], states = states, backpointers[line, np.arange(len(states)), states]
    return paths


def _build_prior_model() -> TranscriptModel:
    """Build the prior model for a typical transcript. Continuation lines never change the role."""
    initial = [[10, 85, 5, 0, 0, 0]]
    transitions = [
        [0.5, 40, 1, 58, 0, 0],
        [0.2, 0.3, 40, 0, 59, 0],
        [0.2, 30, 0.3, 0, 0, 69],
    ] * 2
    # Columns: unmarked, system, user, assistant, first name, second name, other label; then their ambiguous variants.
    speakers = [
        [
            30,
            60,
            0.001,
            0.001,
            0.5,
            0.1,
            1,
            0.001,
            1,
            0.001,
            0.001,
            0.001,
            0.001,
            0.001,
        ],
        [
            10,
            0.001,
            70,
            0.001,
            15,
            0.5,
            2,
            0.001,
            0.001,
            0.1,
            0.001,
            0.001,
            0.001,
            0.001,
        ],
        [
            10,
            0.001,
            0.001,
            70,
            0.5,
            15,
            2,
            0.001,
            0.001,
            0.001,
            0.1,
            0.001,
            0.001,
            0.001,
        ],
        *[[90, 0.01, 0.01, 0.01, 0.1, 0.1, 2, 5, 0.3, 0.3, 0.3, 0.1, 0.1, 1]] * 3,
    ]
    prev_line_type = [[40, 60, 0.2]] * 3 + [[70, 15, 15]] * 3
    after_question = [[95, 5], [85, 15], [50, 50]] + [[92, 8]] * 3
    is_question = [[97, 3], [60, 40], [92, 8]] * 2
    is_long = [[70, 30], [75, 25], [60, 40]] * 2
    tables = (
        initial,
        transitions,
        speakers,
        prev_line_type,
        after_question,
        is_question,
        is_long,
    )
    return TranscriptModel(tuple(np.array(table, float) for table in tables))


PRIOR_MODEL = _build_prior_model()
_PRIOR_PSEUDOCOUNT = 100


def _extract_packed_features(transcripts: pa.Array) -> pa.Array:
    return pa.array(
        [_read(text).features.tobytes() for text in transcripts.to_pylist()],
        pa.binary(),
    )


def _count_path_events(
    model: TranscriptModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count the initial states, transitions and emissions along the decoded paths."""
    counts = initial, transitions, *emissions = [
        np.zeros(table.shape, np.int64) for table in model.tables
    ]
    for chunk in (
        chunk for batch in batches for chunk in iter_slices(batch["features"])
    ):
        transcripts = [
            np.frombuffer(packed, np.uint8).reshape(-1, len(emissions))
            for packed in chunk.to_pylist()
        ]
        paths = model.decode(transcripts)
        np.add.at(initial[0], np.concatenate([path[:1] for path in paths]), 1)
        np.add.at(
            transitions, tuple(np.hstack([(path[:-1], path[1:]) for path in paths])), 1
        )
        for table, values in zip(emissions, np.concatenate(transcripts).T):
            np.add.at(table, (np.concatenate(paths), values), 1)
    for table_idx, table in enumerate(counts):
        yield pa.record_batch(
            {
                "part": [table_idx] * table.size,
                "cell": np.arange(table.size),
                "events": table.ravel(),
            }
        )


def fit_transcript_model(
    transcripts: DataFrame, *, passes: int = 3, text_column: str = "transcript"
) -> TranscriptModel:
    """Adapt the prior model to all transcripts with unsupervised Viterbi training.

    The model learns corpus-specific turn starts from marked turns and uses them to detect unmarked ones.
    The text is scanned once; each pass then reads five bytes per line and collects a few hundred counts.
    """
    packed = map_slices(_extract_packed_features, sanitise_text(text_column), "binary")
    features, _ = write_scratch_table(transcripts.select(packed.alias("features")))
    model = PRIOR_MODEL
    for _ in range(passes):
        counts = features.mapInArrow(
            partial(_count_path_events, model), "part long, cell long, events long"
        )
        tables = [_PRIOR_PSEUDOCOUNT * table for table in PRIOR_MODEL.probabilities()]
        for table_idx, cell_idx, event_count in (
            counts.groupBy("part", "cell").sum("events").collect()
        ):
            tables[table_idx].flat[cell_idx] += event_count
        model = TranscriptModel(tuple(tables))
    return model


def _extract_turns(lines: _TranscriptLines, path: np.ndarray) -> Iterator[dict]:
    turn_starts = np.flatnonzero(path < len(ROLES)).tolist()
    for start, end in zip(
        turn_starts,
        [*(lines.numbers[next_start] for next_start in turn_starts[1:]), None],
    ):
        text = "\n".join(lines.texts[lines.numbers[start] : end])
        marker = text[: lines.marker_ends[start]]
        content = text.removeprefix(marker).lstrip("\n").rstrip()
        content = (
            content.removesuffix(TURN_END) if marker.startswith(TURN_START) else content
        )
        yield {
            "role": ROLES[path[start]],
            "content": content,
            "marked": bool(marker),
            "marker": marker,
        }


def _parse_transcripts(model: TranscriptModel, transcripts: pa.Array) -> pa.ListArray:
    parsed = [_read(text) for text in transcripts.to_pylist()]
    paths = model.decode([lines.features for lines in parsed])
    return pa.array(
        [list(_extract_turns(lines, path)) for lines, path in zip(parsed, paths)],
        pa.list_(_TURN_TYPE),
    )


def rendered(turns: Column) -> Column:
    """Render turns as ChatML, escaping delimiters in the content with a space to prevent turn injection."""

    def render_turn(turn: Column) -> Column:
        content = replace(turn["content"], lit("<|im_"), lit("< |im_"))
        return concat(
            lit(TURN_START), turn["role"], lit("\n"), content, lit(TURN_END + "\n")
        )

    return array_join(transform(turns, render_turn), "")


def format_chats(
    transcripts: DataFrame,
    model: TranscriptModel = PRIOR_MODEL,
    *,
    text_column: str = "transcript",
) -> DataFrame:
    """Add the parsed ``turns`` (role, content, whether a marker was present, and its text) and the ``rendered`` chat.

    Removes only speaker markers and whitespace between turns, and normalises CRLF to LF. A null or blank
    transcript has no turns and renders as an empty string. Ties between parses are broken in ``ROLES``
    order. Each row is parsed independently regardless of its length, so the row count is preserved.
    Output columns overwrite existing columns of the same name.
    """
    turns_schema = (
        "array<struct<role: string, content: string, marked: boolean, marker: string>>"
    )
    turns = map_slices(
        partial(_parse_transcripts, model), sanitise_text(text_column), turns_schema
    )
    return transcripts.withColumn("turns", turns).withColumn(
        "rendered", rendered(col("turns"))
    )
