"""Releases: point-in-time snapshots of silver, gold and the marts, published atomically.

Each release is built in its own directory, from the bronze batches registered when it was opened. Readers use the
highest-numbered release logged as promoted and not withdrawn. A single small write therefore promotes or rolls back
all layers, and incomplete or held-back releases don't affect readers. Releases support one writer at a time.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cofferlake.errors import QualityError
from cofferlake.functions.expressions import to_columns
from cofferlake.operators.rows import create_literal_df
from cofferlake.sources import storage
from cofferlake.sources.contracts import DATE, INSTANT, TEXT
from cofferlake.sources.lake import ControlTable, Lake
from cofferlake.sources.storage import Build

LAYERS = ("silver", "gold", "marts")
PROMOTED = "promoted"
HELD_BACK = "held_back"
WAIVED = "waived"
SUPERSEDED = "superseded"
WITHDRAWN = "withdrawn"

RELEASE_LOG = ControlTable(
    "release_log",
    ("release_no", "decision", "check_name"),
    {
        "release_no": "INT",
        "decision": TEXT,
        "check_name": TEXT,
        "blocking_results": "BIGINT",
        "reason": TEXT,
    },
)

_LOG_SOURCE, _ALL_CHECKS = "releases", "*"
_RELEASE_BATCH_COLUMNS = {"source": TEXT, "entity": TEXT, "batch_id": TEXT}


def read_release_decisions(lake: Lake) -> DataFrame:
    """Read the timestamped log of holds, waivers, promotions and withdrawals. Waivers have one row per check."""
    log_table = ControlTable(
        RELEASE_LOG.name,
        RELEASE_LOG.key,
        {**RELEASE_LOG.columns, "recorded_at": INSTANT},
    )
    return lake.control(log_table, _LOG_SOURCE)


@dataclass(frozen=True)
class Release:
    """A numbered release of a lake."""

    lake: Lake
    number: int

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Release | None":
        """Return the release at ``path``, or None if it isn't a release directory path."""
        match = re.fullmatch(r"(.*)/releases/release-(\d+)/?", path)
        return match and cls(Lake(spark, match[1]), int(match[2]))

    @classmethod
    def latest(cls, lake: Lake) -> "Release | None":
        """Return the most recently started release, regardless of its status."""
        names = storage.children(lake.spark, f"{lake.root}/releases")
        releases = (
            cls.at(lake.spark, f"{lake.root}/releases/{name}") for name in names
        )
        return max(
            filter(None, releases), key=lambda release: release.number, default=None
        )

    @classmethod
    def next(cls, lake: Lake) -> "Release":
        """Return a release with the next unused number.

        A deleted release's logged number is never reused, as the new release would inherit its waivers and decision.
        """
        (max_logged_number,) = (
            read_release_decisions(lake)
            .agg(*to_columns("coalesce(max(release_no), 0)"))
            .first()
        )
        return cls(
            lake,
            max(max_logged_number, latest.number if (latest := cls.latest(lake)) else 0)
            + 1,
        )

    @classmethod
    def standing(cls, lake: Lake, limit: int) -> list["Release"]:
        """Return up to ``limit`` releases that were promoted and not withdrawn, newest first."""
        is_active = f"bool_or(decision = '{PROMOTED}') AND NOT bool_or(decision = '{WITHDRAWN}')"
        active_df = (
            read_release_decisions(lake)
            .groupBy("release_no")
            .agg(*to_columns(stands=is_active))
            .filter("stands")
        )
        return [
            cls(lake, row.release_no)
            for row in active_df.orderBy("release_no", ascending=False).take(limit)
        ]

    @classmethod
    def promoted(cls, lake: Lake) -> "Release | None":
        """Return the release served to readers. Resolve it once and read all tables from it for a consistent view."""
        return next(iter(cls.standing(lake, 1)), None)

    def previous(self) -> "Release | None":
        """Return the last release opened before this one."""
        earlier_releases = (
            Release(self.lake, number) for number in range(self.number - 1, 0, -1)
        )
        return next(
            (release for release in earlier_releases if release.has("opening")), None
        )

    @property
    def folder(self) -> str:
        """The release directory. It has the layout of a lake without releases, so it can be read as a lake root."""
        return f"{self.lake.root}/releases/release-{self.number:06d}"

    def root(self, area: str) -> str:
        return f"{self.folder}/{area}"

    def has(self, area: str) -> bool:
        return Build.find(self.lake.spark, self.root(area)) is not None

    def build(self, area: str) -> Build:
        return Build.latest(self.lake.spark, self.root(area))

    def open(self, as_of: date) -> None:
        """Pin the as-of date and registered batches, so the release reads the same bronze data whenever it finishes."""
        build_dir = storage.new_folder_path(self.root("opening"))
        storage.write_table(
            self.lake.all_registered().select(*_RELEASE_BATCH_COLUMNS),
            f"{build_dir}/batches",
        )
        Build.publish(
            create_literal_df(self.lake.spark, ["as_of"], [(as_of,)]), build_dir
        )

    def as_of(self) -> date:
        return self.build("opening").table("manifest", {"as_of": DATE}).first().as_of

    def batches(self) -> DataFrame:
        return self.build("opening").table("batches", _RELEASE_BATCH_COLUMNS)

    def decide(
        self, waived_checks: Sequence[str] | None = (), reason: str = ""
    ) -> tuple[str, int]:
        """Promote the release unless its quality gate blocks it. Return the decision and the blocking result count.

        ``waived_checks`` names the checks to waive, or is None to waive all blocking checks. Earlier waivers
        still apply. An already promoted or withdrawn release is left unchanged, and a release superseded by
        a later one is not promoted, so readers are never rolled back.
        """
        if missing_areas := [area for area in (*LAYERS, "gate") if not self.has(area)]:
            raise QualityError(
                f"release {self.number} can't be promoted without its {missing_areas}"
            )
        log_rows = (
            read_release_decisions(self.lake)
            .filter(f"release_no >= {self.number}")
            .collect()
        )
        withdrawn = {row.release_no for row in log_rows if row.decision == WITHDRAWN}
        promoted = {
            row.release_no for row in log_rows if row.decision == PROMOTED
        } - withdrawn
        if self.number in promoted | withdrawn:
            return PROMOTED if self.number in promoted else WITHDRAWN, 0
        already_waived = {
            row.check_name
            for row in log_rows
            if row.release_no == self.number and row.decision == WAIVED
        }
        blocking_df = (
            self.build("gate")
            .table("results")
            .filter("blocks_promotion")
            .groupBy("check_name")
            .count()
        )
        blocking_counts = {
            check: count
            for check, count in blocking_df.collect()
            if check not in already_waived
        }
        newly_waived = [
            check
            for check in blocking_counts
            if waived_checks is None or check in waived_checks
        ]
        waivers = [
            (WAIVED, check, blocking_counts.pop(check)) for check in newly_waived
        ]
        decision = (
            HELD_BACK if blocking_counts else SUPERSEDED if promoted else PROMOTED
        )
        self._record(
            [*waivers, (decision, _ALL_CHECKS, sum(blocking_counts.values()))], reason
        )
        return decision, sum(blocking_counts.values())

    def withdraw(self, reason: str) -> None:
        """Permanently withdraw a release with a defect that its quality gate missed, keeping its files for debugging.

        If it is currently served, readers roll back to the previously promoted release. The only remaining
        promoted release can't be withdrawn.
        """
        if not 0 < self.number < self.next(self.lake).number:
            raise FileNotFoundError(f"{self.lake.root} has no release {self.number}")
        if self.standing(self.lake, 2) == [self]:
            raise QualityError(
                f"release {self.number} can't be withdrawn, since readers have no other to return to"
            )
        self._record([(WITHDRAWN, _ALL_CHECKS, 0)], reason)

    def _record(self, decisions: Sequence[tuple[str, str, int]], reason: str) -> None:
        rows = [(self.number, *row, reason) for row in decisions]
        self.lake.record(
            RELEASE_LOG,
            _LOG_SOURCE,
            create_literal_df(self.lake.spark, list(RELEASE_LOG.columns), rows),
        )


def resolve_read_root(spark: SparkSession, lake_root: str) -> str:
    """Return the default read root: the promoted release's directory, or ``lake_root`` if the lake has no releases."""
    if not storage.exists(spark, f"{lake_root}/releases"):
        return lake_root
    if release := Release.promoted(Lake(spark, lake_root)):
        return release.folder
    raise FileNotFoundError(f"no release of {lake_root} has been promoted")
