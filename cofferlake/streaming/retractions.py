"""Convert a change stream into additions and retractions, to incrementally sum over the latest row per key.

A built-in streaming aggregation emits a key's new latest row but not the row it supersedes. This module keeps the
latest rows in the state store, grouped into pages of adjacent keys. Source keys are sequential, so a micro-batch
touches few pages, and one Python call handles a whole page. A page is capped at 64 slots, even with hot keys.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    expr,
    from_json,
    inline,
    shiftright,
    struct,
    substring_index,
    to_json,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

_SLOT_BITS = 6
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

# String sort key that orders by ``updated_at`` descending, then ``batch_id`` ascending.
_PRECEDENCE_EXPR = (
    f"concat(lpad(hex(unix_micros(updated_at) ^ {2**63 - 1}L), 16, '0'), batch_id)"
)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep only the latest row per key in each Arrow batch to reduce shuffle volume."""
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by(["page", "slot"], use_threads=False)
            .aggregate([("entry", "min")])
        )
        yield from latest.rename_columns({"entry_min": "entry"}).select(
            batch.schema.names
        ).to_batches()


def _update_page_state(
    page: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = dict(zip(*state.get)) if state.exists else {}
    latest = dict(previous)
    for pdf in arrivals:
        for slot, entry in zip(pdf["slot"].tolist(), pdf["entry"]):
            latest[slot] = min(entry, latest.get(slot, entry))
    changed = [slot for slot, entry in latest.items() if entry != previous.get(slot)]
    if changed:
        state.update((list(latest), list(latest.values())))
        deltas = [(1, latest[slot]) for slot in changed] + [
            (-1, previous[slot]) for slot in changed if slot in previous
        ]
        yield pd.DataFrame(deltas, columns=["sign", "entry"])


def build_retraction_stream(
    changes: DataFrame, key_column: str, columns: Sequence[str]
) -> DataFrame:
    """Emit the ``columns`` of each key's new latest row with ``sign`` 1, and of the row it supersedes with -1.

    ``changes`` needs an integer ``key_column``, ``updated_at`` and ``batch_id``; rows with a null in any of them
    are dropped. Duplicates and stale versions are ignored however late they arrive, because state never expires.
    """
    payload = to_json(struct(*columns), _LOSSLESS_JSON_OPTIONS)
    entries = changes.dropna(subset=[key_column, "updated_at", "batch_id"]).select(
        shiftright(col(key_column).cast("long"), _SLOT_BITS).alias("page"),
        col(key_column).bitwiseAND(2**_SLOT_BITS - 1).cast("int").alias("slot"),
        concat_ws("\0", expr(_PRECEDENCE_EXPR), payload).alias("entry"),
    )
    pages = entries.mapInArrow(
        _deduplicate_batches, "page long, slot int, entry string"
    ).groupBy("page")
    state_schema = "slots array<int>, entries array<string>"
    deltas = pages.applyInPandasWithState(
        _update_page_state,
        "sign int, entry string",
        state_schema,
        "append",
        GroupStateTimeout.NoTimeout,
    )
    row = from_json(
        substring_index("entry", "\0", -1),
        changes.select(*columns).schema,
        _LOSSLESS_JSON_OPTIONS,
    )
    return deltas.select("sign", inline(array(row)))
