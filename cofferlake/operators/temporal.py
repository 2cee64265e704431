"""Point-in-time joins of facts to the dimension version valid at event time."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import comma_separated
from cofferlake.operators.ordered import with_running_aggregates
from cofferlake.operators.provenance import exclude_from_lineage
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import broadcast_if_small, measure

MAX_SCANNED_VERSIONS = 128


def interval_join(
    facts: DataFrame, versions: DataFrame, on: str, time_col: str
) -> DataFrame:
    """Left join on the key and ``valid_from <= time_col < valid_to``.

    Each fact is compared with every version of its key, so call this through ``VersionIndex``, which
    checks that histories are short. See ``lookup_join`` for why the condition includes the key's hash.
    Facts with a null key never match, and are partitioned by timestamp to avoid skew.
    """
    right = versions.selectExpr(
        f"* EXCEPT ({on}, valid_from, valid_to)",
        f"{on} AS _key",
        "valid_from AS _from",
        "valid_to AS _to",
    )
    partition_hash = f"IF({on} IS NULL, hash({time_col}), hash({on}))"
    condition = f"{on} = _key AND {partition_hash} = hash(_key) AND _from <= {time_col} AND {time_col} < _to"
    return facts.join(right, expr(condition), "left").drop("_key", "_from", "_to")


def as_of_join(
    facts: DataFrame, versions: DataFrame, on: str, time_col: str
) -> DataFrame:
    """Compute the same result as ``interval_join`` in one sorted pass. Versions must not overlap."""
    attributes = [
        name for name in versions.columns if name not in (on, "valid_from", "valid_to")
    ]
    version_starts = versions.filter("valid_from < valid_to").selectExpr(
        on,
        f"valid_from AS {time_col}",
        f"struct({comma_separated(['valid_from', 'valid_to', *attributes])}) AS _version",
    )
    events = union_by_name([facts.selectExpr("*", "true AS _is_fact"), version_starts])
    return (
        with_running_aggregates(events, [on], time_col, "max", ["_version"])
        .filter("_is_fact")
        .selectExpr(
            *facts.columns,
            *(
                f"IF({time_col} < _version.valid_to, _version.{name}, NULL) AS {name}"
                for name in attributes
            ),
        )
    )


def _build_day_spans(versions: DataFrame, on: str) -> DataFrame:
    """Build date ranges (``_from``, ``_through``) per ``_key``, based on the version valid at each day's last second.

    Gaps have null attributes, and unbounded ends are null. Versions that cover no end of day are
    dropped, so even the longest history has at most one range per day.
    """

    def effective_date_expr(time_col: str) -> str:
        return utc_date(f"timestamp_micros(unix_micros({time_col}) + 999999)")

    attributes = [
        name for name in versions.columns if name not in (on, "valid_from", "valid_to")
    ]
    window = f"OVER (PARTITION BY {on} ORDER BY _opens)"
    spans = """stack(3,
        date(NULL), _opens - 1, IF(_is_first, false, NULL),
        _opens, _closes - 1, true,
        _closes, _next - 1, IF(_closes = _next, NULL, false)) AS (_from, _through, _is_held)"""
    return (
        versions.select(
            "*",
            exclude_from_lineage(effective_date_expr("valid_from"), "_opens"),
            exclude_from_lineage(effective_date_expr("valid_to"), "_closes"),
        )
        .filter("_opens < _closes")
        .selectExpr(
            "*",
            f"lag(_opens) {window} IS NULL AS _is_first",
            f"lead(_opens) {window} AS _next",
        )
        .selectExpr(f"{on} AS _key", *attributes, spans)
        .filter("_is_held IS NOT NULL")
        .selectExpr(
            "_key",
            "_from",
            "_through",
            *(f"IF(_is_held, {name}, NULL) AS {name}" for name in attributes),
        )
    )


@dataclass(frozen=True)
class VersionIndex:
    """A narrow version history with the statistics needed to choose a safe point-in-time join strategy."""

    versions: DataFrame
    on: str
    row_count: int
    has_long_history: bool

    @classmethod
    def of(cls, versions: DataFrame, on: str) -> "VersionIndex":
        materialised, metrics = measure(versions, row_count="count(*)")
        long_histories = (
            materialised.groupBy(on).count().filter(f"count > {MAX_SCANNED_VERSIONS}")
        )
        has_long_history = (
            metrics["row_count"] > MAX_SCANNED_VERSIONS and not long_histories.isEmpty()
        )
        return cls(materialised, on, metrics["row_count"], has_long_history)

    def resolve(
        self, facts: DataFrame, time_col: str, join: str = "merge"
    ) -> DataFrame:
        """Add the attributes valid at each fact's timestamp without dropping or duplicating facts.

        ``join`` is the join strategy used when histories are short but the table is too large to broadcast.
        """
        if self.has_long_history:
            return as_of_join(facts, self.versions, self.on, time_col)
        return interval_join(
            facts,
            broadcast_if_small(self.versions, self.row_count, otherwise=join),
            self.on,
            time_col,
        )

    def cut(self, periods: DataFrame) -> DataFrame:
        """Split periods (``first_day`` through ``last_day``) at version boundaries and add end-of-day attributes."""
        spans = broadcast_if_small(
            _build_day_spans(self.versions, self.on), 3 * self.row_count
        )
        overlap_start = "greatest(first_day, _from)"
        overlap_end = "least(last_day, _through)"
        overlaps = f"{self.on} = _key AND hash({self.on}) = hash(_key) AND {overlap_start} <= {overlap_end}"
        return periods.join(spans, expr(overlaps), "left").selectExpr(
            "* EXCEPT (_key, _from, _through, first_day, last_day)",
            f"{overlap_start} AS first_day",
            f"{overlap_end} AS last_day",
        )
