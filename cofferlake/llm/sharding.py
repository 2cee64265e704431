"""Assign rows to a weighted hierarchy of regions, racks and shards (Weil et al., CRUSH, SC 2006).

Each level uses weighted rendezvous hashing. A hash of the row's key and a child's path gives that child an
exponentially distributed score with its weight as the rate, and the lowest score wins. A child's score doesn't
depend on its siblings, so rows never move between two siblings whose weights are unchanged.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    ln,
    shiftrightunsigned,
    struct,
    to_json,
    transform,
    xxhash64,
)

from cofferlake.llm.documents import unwrap_rows, wrap_rows
from cofferlake.llm.numbering import with_group_row_number

_TOPOLOGY_LEVELS = ("region", "rack", "number")
_SHARDS_SCHEMA = "array<struct<path: string, weight: double, region: string, rack: string, number: int>>"
_PARENTS_SCHEMA_TEMPLATE = "array<struct<path: string, weight: double, children: {}>>"


@dataclass(frozen=True)
class Shard:
    """A leaf of the topology tree. It receives rows in proportion to its weight; a weight of 0 drains it."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def build_uniform_layout(
    regions: int, racks_per_region: int, shards_per_rack: int
) -> list[Shard]:
    """Return equally weighted shards, numbered from 0 rack by rack."""
    locations = product(range(regions), range(racks_per_region), range(shards_per_rack))
    return [
        Shard(number, f"region-{region}", f"rack-{rack}")
        for number, (region, rack, _) in enumerate(locations)
    ]


def with_new_region(layout: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the layout extended with a new region that contains a single shard.

    Existing subtree weights are unchanged, so rows move only to the new shard. Adding a shard to an
    existing rack would also move rows to its sibling shards.
    """
    number = max(shard.number for shard in layout) + 1
    return [*layout, Shard(number, f"region-of-shard-{number}", "rack-0", weight)]


def _build_subtrees(shards: Sequence[Shard], depth: int = 1) -> list[dict]:
    shards_by_path = defaultdict(list)
    for shard in shards:
        shards_by_path[
            json.dumps([getattr(shard, level) for level in _TOPOLOGY_LEVELS[:depth]])
        ].append(shard)
    return [
        {"path": path, "weight": math.fsum(shard.weight for shard in leaves)}
        | (
            vars(leaves[0])
            if depth == len(_TOPOLOGY_LEVELS)
            else {"children": _build_subtrees(leaves, depth + 1)}
        )
        for path, leaves in shards_by_path.items()
    ]


def _select_child_by_hash(children: Column, key_hash: Column) -> Column:
    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key_hash, child["path"]), 12) + 0.5
        ) / 2.0**52
        return struct(
            (-ln(uniform) / child["weight"]).alias("wait"), child.alias("child")
        )

    return array_min(transform(children, score_child))["child"]


def shard_for_key(key: Column, layout: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``number`` of a key's shard. Keys are cast to string; null is a valid key."""
    if len({shard.number for shard in layout}) < len(layout):
        raise ValueError("shard numbers must be distinct")
    if not all(0 <= shard.weight < math.inf for shard in layout) or not any(
        shard.weight for shard in layout
    ):
        raise ValueError(
            "weights must be finite and not negative, and at least one must be positive"
        )
    tree_json = json.dumps(_build_subtrees([shard for shard in layout if shard.weight]))
    key_hash = xxhash64(lit(seed), key.cast("string"))
    region = _select_child_by_hash(
        from_json(
            lit(tree_json),
            _PARENTS_SCHEMA_TEMPLATE.format(
                _PARENTS_SCHEMA_TEMPLATE.format(_SHARDS_SCHEMA)
            ),
        ),
        key_hash,
    )
    rack = _select_child_by_hash(region["children"], key_hash)
    return _select_child_by_hash(rack["children"], key_hash)


def _shard_row_fraction(sharded_df: DataFrame) -> Column:
    """Return the fraction of all rows that are in each row's shard. Collects one count per shard to the driver."""
    row_counts = dict(sharded_df.groupBy("shard").count().collect())
    total = sum(row_counts.values())
    fractions_json = json.dumps(
        {shard: count / total for shard, count in row_counts.items()}
    )
    return from_json(lit(fractions_json), "map<string, double>")[
        col("shard").cast("string")
    ]


def assign_shards(
    df: DataFrame,
    layout: Sequence[Shard],
    *,
    id_column: str = "doc_id",
    slot_columns: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a consecutive zero-based row number within the shard.

    The shard depends only on the id, the layout and the seed, so null or large values in other columns
    don't affect it. Slots are ordered by a hash of the id, which is pseudo-random but deterministic. Rows
    with the same id, including null, get adjacent slots in one shard, ordered by a hash of all their
    columns. Output columns overwrite columns of the same name, and empty input gives an empty result.

    If the ids are skewed, as when sharding by source, pass ``slot_columns`` that distinguish rows sharing an
    id. They are included in the slot hash, so that even the largest source is numbered across many tasks.
    """
    shard_col = col("shard")
    sharded_df = unwrap_rows(
        wrap_rows(df, shard_for_key(col(id_column), layout, seed).alias("shard")),
        region=shard_col["region"],
        rack=shard_col["rack"],
        shard=shard_col["number"],
    )
    weights = [shard.weight for shard in layout]
    shard_fraction = (
        _shard_row_fraction(sharded_df)
        if slot_columns
        else lit(max(weights) / sum(weights))
    )
    return with_group_row_number(
        sharded_df,
        "shard",
        [id_column, *slot_columns],
        "slot",
        shard_fraction,
        xxhash64(to_json(struct("*"))),
    )
