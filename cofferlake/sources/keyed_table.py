"""Merge-on-read upserts for plain Parquet, with a cost proportional to the change rather than the table size."""

import math
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cofferlake.functions.expressions import to_columns
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import union_by_name
from cofferlake.sources import storage


@dataclass(frozen=True)
class KeyedTable:
    """A table updated by numbered loads, each of which replaces all rows for the keys it contains.

    A load writes only its own rows, with a full snapshot every ``loads_per_snapshot`` loads to limit
    read amplification. If that is None, snapshotting is left to ``compact``. Committed loads are
    immutable, which makes replays idempotent and allows time travel to before any load. Output from
    incomplete attempts is ignored.
    """

    spark: SparkSession
    root: str
    key: Sequence[str]
    columns: Mapping[str, str]
    loads_per_snapshot: int | None = 16

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table with all loads applied, or only those numbered below ``before``."""
        return self._merged(
            [self._rows(load_dir) for load_dir in self._since_snapshot(before)]
        )

    def next_load(self) -> int:
        load_dirs = self._since_snapshot(None)
        return _parse_load_number(load_dirs[-1]) + 1 if load_dirs else 0

    def upsert(self, df: DataFrame, load: int | None = None) -> None:
        """Upsert ``df`` under the given load number (default: the next one). Already applied loads are skipped."""
        expected_load = self.next_load()
        load = expected_load if load is None else load
        if load < expected_load:
            return
        load_dirs = self._since_snapshot(load)
        df = storage.conform(df, self.columns)
        kind = "changes"
        if not load_dirs or len(load_dirs) >= (self.loads_per_snapshot or math.inf):
            df = self._merged([*map(self._rows, load_dirs), df])
            kind = "snapshot"
        self._write(df, load, kind)

    def last_load(self) -> DataFrame:
        """Read the last load without scanning earlier ones. If it is a snapshot, unchanged rows are included."""
        return self._merged(
            [self._rows(load_dir) for load_dir in self._since_snapshot(None)[-1:]]
        )

    def compact(self) -> None:
        """Write a snapshot as of the last load for later reads to start from. Safe to run concurrently with loads."""
        if len(load_dirs := self._since_snapshot(None)) > 1:
            self._write(
                self._merged(list(map(self._rows, load_dirs))),
                _parse_load_number(load_dirs[-1]),
                "snapshot",
            )

    def _write(self, df: DataFrame, load: int, kind: str) -> None:
        df.write.parquet(f"{self.root}/load-{load:012d}-{uuid.uuid4().hex[:8]}-{kind}")

    def _since_snapshot(self, before: int | None) -> list[str]:
        """Return the directory names of the latest committed snapshot and the committed loads after it."""
        committed_dirs = []
        load_dirs = [
            name
            for name in storage.children(self.spark, self.root)
            if name.startswith("load-")
        ]
        for name in sorted(
            load_dirs,
            key=lambda name: (_parse_load_number(name), name.endswith("snapshot")),
            reverse=True,
        ):
            if before is not None and _parse_load_number(name) >= before:
                continue
            if storage.exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                committed_dirs.insert(0, name)
                if name.endswith("snapshot"):
                    break
        return committed_dirs

    def _rows(self, load_dir: str) -> DataFrame:
        return storage.read_table(self.spark, f"{self.root}/{load_dir}", self.columns)

    def _merged(self, load_dfs: list[DataFrame]) -> DataFrame:
        """Merge loads, keeping each key's rows from its latest load. Small sets of changed keys are broadcast."""
        if len(load_dfs) < 2:
            return (
                load_dfs[0]
                if load_dfs
                else storage.empty_table(self.spark, self.columns)
            )
        indexed_dfs = [
            df.selectExpr("*", f"{load_index} AS _load")
            for load_index, df in enumerate(load_dfs)
        ]
        changed_keys_df = (
            union_by_name(indexed_dfs[1:])
            .groupBy(*self.key)
            .agg(*to_columns(_latest="max(_load)"))
        )
        latest_df = lookup_join(
            union_by_name(indexed_dfs), changed_keys_df, self.key
        ).filter("_load = coalesce(_latest, 0)")
        return latest_df.selectExpr(*self.columns)


def _parse_load_number(load_dir: str) -> int:
    return int(load_dir.split("-")[1])
