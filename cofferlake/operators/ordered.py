"""Time-ordered window functions that avoid processing a hot key in a single task.

Hot keys are detected by sampling. All other keys are shuffled once, and every window reuses that partitioning.
Each hot key is range-partitioned into time slices of roughly equal row count, regardless of its time distribution.
Windows within a slice are partitioned by key and slice; cross-slice steps need only a few rows from each.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.expressions import to_columns, comma_separated
from cofferlake.operators.provenance import exclude_from_lineage
from cofferlake.operators.rows import union_by_name
from cofferlake.operators.staging import materialise, measure

SLICE_ROWS = 100_000

# Slice ID column, added to hot-key rows for the duration of a transformation.
SLICE = "_slice"

_PRECEDING_BOUNDARIES = "_earlier_cuts"
_SAMPLES_PER_BOUNDARY = 16
_MAX_BOUNDARIES = 50_000


@dataclass(frozen=True)
class Timelines:
    """Slice boundaries (``cuts``) for a table's hot keys, if any. They affect load balancing, never results."""

    key: Sequence[str]
    at: str
    cuts: DataFrame | None = None

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], timestamp_column: str
    ) -> "Timelines":
        """Choose boundaries by sampling keys and timestamps. Past the limit of 50,000 boundaries, slices grow."""
        sample_df = rows.select(*key, timestamp_column).sample(
            min(_SAMPLES_PER_BOUNDARY / SLICE_ROWS, 1.0), seed=0
        )
        sample_count = sample_df.count()
        step = max(_SAMPLES_PER_BOUNDARY, sample_count // _MAX_BOUNDARIES + 1)
        if sample_count < step:
            return cls(key, timestamp_column)
        numbered_df = sample_df.selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {comma_separated(key)} ORDER BY {timestamp_column}) AS _number",
        )
        boundaries_df, metrics = measure(
            numbered_df.filter(f"_number % {step} = 0").drop("_number"), cuts="count(*)"
        )
        return cls(key, timestamp_column, boundaries_df if metrics["cuts"] else None)

    def apply(
        self, rows: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transformation made of ``with_lag_lead`` steps, each partitioned by at least the key.

        ``transform`` must order by ``at`` or an equivalent ordering, and pass unknown columns through.
        """
        regular_df, hot_df = self.parted(rows)
        if hot_df is None:
            return transform(regular_df)
        return union_by_name(
            [
                transform(regular_df),
                transform(hot_df.drop(_PRECEDING_BOUNDARIES)).drop(SLICE),
            ]
        )

    def parted(self, rows: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split the input into regular rows, repartitioned by key, and hot-key rows.

        Each hot-key row gets two boundary counts: those at or before its key and timestamp, and those strictly before.
        """
        if self.cuts is None:
            return rows.repartition(*self.key), None
        key_expr = f"struct({comma_separated(self.key)})"
        sort_key = f"struct({comma_separated([*self.key, self.at])})"
        hot_keys_df = (
            self.cuts.selectExpr(f"{key_expr} AS _hot_key").distinct().hint("broadcast")
        )
        regular_df, hot_df = (
            rows.join(hot_keys_df, expr(f"{key_expr} = _hot_key"), how)
            for how in ("left_anti", "left_semi")
        )
        binary_search_steps = comma_separated(
            str(1 << bit) for bit in reversed(range(_MAX_BOUNDARIES.bit_length()))
        )
        boundary_counts = (
            exclude_from_lineage(
                f"aggregate(array({binary_search_steps}), 0, (_n, _d) -> _n + IF(get(_cuts, _n + _d - 1) {comparison}, _d, 0))",
                name,
            )
            for name, comparison in (
                (SLICE, f"<= {sort_key}"),
                (_PRECEDING_BOUNDARIES, f"< {sort_key}"),
            )
        )
        sorted_boundaries = self.cuts.agg(
            *to_columns(f"sort_array(collect_list({sort_key}))")
        ).scalar()
        sliced_df = hot_df.withColumn("_cuts", sorted_boundaries).select(
            *rows.columns, *boundary_counts
        )
        return regular_df.repartition(*self.key), sliced_df


def with_lag_lead(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    *,
    before: Mapping[str, str] | None = None,
    after: Mapping[str, str] | None = None,
    first_where: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add ``lag`` (``before``) and ``lead`` (``after``) columns from mappings of column name to expression.

    ``first_where`` adds flags for each key's first row that meets a condition. ``order_by`` must be unique
    within a key. Call this inside ``Timelines.apply``.

    For hot keys, a first window computes values within each slice. A second window per key then brings
    together only the slice boundary rows, filling in their missing values from the adjacent slice.
    """
    before, after, first_where = before or {}, after or {}, first_where or {}

    def build_window(*extra_keys: str) -> str:
        return f"OVER (PARTITION BY {comma_separated([*key, *extra_keys])} ORDER BY {comma_separated(order_by)})"

    def is_first_match(condition: str, window: str) -> str:
        return f"({condition}) IS TRUE AND count_if({condition}) {window} = 1"

    def build_window_exprs(window: str) -> list[str]:
        return [
            *(f"lag({value}) {window} AS {name}" for name, value in before.items()),
            *(f"lead({value}) {window} AS {name}" for name, value in after.items()),
            *(
                f"{is_first_match(condition, window)} AS {name}"
                for name, condition in first_where.items()
            ),
        ]

    if SLICE not in rows.columns:
        return rows.selectExpr("*", *build_window_exprs(build_window()))
    slice_window = build_window(SLICE)
    cross_slice_window = build_window("_inner_slice")
    is_boundary_row = " OR ".join(["_opens", "_closes", *first_where])
    boundary_flags = (
        f"lag({SLICE}) {slice_window} IS NULL AS _opens",
        f"lead({SLICE}) {slice_window} IS NULL AS _closes",
    )
    return (
        rows.selectExpr("*", *boundary_flags, *build_window_exprs(slice_window))
        .selectExpr("*", f"IF({is_boundary_row}, NULL, {SLICE}) AS _inner_slice")
        .selectExpr(
            *rows.columns,
            *(
                f"IF(_opens, lag({value}) {cross_slice_window}, {name}) AS {name}"
                for name, value in before.items()
            ),
            *(
                f"IF(_closes, lead({value}) {cross_slice_window}, {name}) AS {name}"
                for name, value in after.items()
            ),
            *(
                f"{is_first_match(name, cross_slice_window)} AS {name}"
                for name in first_where
            ),
        )
    )


def with_running_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    timestamp_column: str,
    agg_function: Literal["max", "sum"],
    columns: Sequence[str],
    strictly_before: bool = False,
    sample_source_df: DataFrame | None = None,
) -> DataFrame:
    """Replace ``columns`` with their running maximum or sum per key, up to each row's timestamp.

    The running maximum of a struct that starts with a timestamp gives a linear-time as-of join. Each
    slice of a hot key gets one carry-forward row that aggregates all earlier slices. Rows tied on a
    boundary timestamp all have the same result, so they are salted into one bucket per boundary, whose
    carry-forward row holds that result. The input is materialised for sampling unless
    ``sample_source_df`` provides a cheaper table with a similar distribution.
    """
    passthrough_columns = [column for column in rows.columns if column not in columns]
    frame_end = "1 PRECEDING" if strictly_before else "CURRENT ROW"

    def build_running_expr(
        value: str,
        partition_by: Sequence[str],
        order_by: str = f"unix_micros({timestamp_column})",
        end: str = frame_end,
    ) -> str:
        frame = f"ORDER BY {order_by} RANGE BETWEEN UNBOUNDED PRECEDING AND {end}"
        return f"{agg_function}({value}) OVER (PARTITION BY {comma_separated(partition_by)} {frame})"

    def map_columns(build_expr: Callable[[str], str]) -> list[str]:
        return [f"{build_expr(column)} AS {column}" for column in columns]

    def build_carry_forward_expr(column: str) -> str:
        inclusive, exclusive = (
            build_running_expr(column, key, SLICE, end)
            for end in ("CURRENT ROW", "1 PRECEDING")
        )
        return f"IF(_share IS NOT NULL AND _counts_itself, {inclusive}, {exclusive})"

    if sample_source_df is None:
        rows = sample_source_df = materialise(rows)
    regular_df, hot_df = Timelines.of(sample_source_df, key, timestamp_column).parted(
        rows
    )
    regular_result_df = regular_df.selectExpr(
        *passthrough_columns,
        *map_columns(lambda column: build_running_expr(column, key)),
    )
    if hot_df is None:
        return regular_result_df
    salted_key = [*key, SLICE, "_share"]
    salt_expr = f"pmod(xxhash64(to_json(struct({comma_separated(rows.columns)}))), {SLICE} - {_PRECEDING_BOUNDARIES})"
    salted_df = hot_df.select(
        *rows.columns,
        exclude_from_lineage(
            f"IF({SLICE} > {_PRECEDING_BOUNDARIES}, {salt_expr}, NULL)", "_share"
        ),
        exclude_from_lineage(f"{SLICE} + {_PRECEDING_BOUNDARIES}", SLICE),
    )
    # In a range frame, rows with null timestamps include each other even if the frame ends before the current row.
    includes_current_row = exclude_from_lineage(
        f"bool_and({timestamp_column} IS NULL OR {not strictly_before})",
        "_counts_itself",
    )
    carry_forward_df = (
        salted_df.groupBy(*salted_key)
        .agg(
            includes_current_row,
            *to_columns(*map_columns(lambda column: f"{agg_function}({column})")),
        )
        .selectExpr(
            *salted_key, "true AS _is_extra", *map_columns(build_carry_forward_expr)
        )
    )
    # The carry-forward row has a null timestamp, so it sorts first.
    result_exprs = map_columns(
        lambda column: build_running_expr(
            f"IF(_is_extra OR _share IS NULL, {column}, NULL)", salted_key
        )
    )
    hot_result_df = union_by_name([salted_df, carry_forward_df]).selectExpr(
        *passthrough_columns, "_is_extra", *result_exprs
    )
    return union_by_name(
        [regular_result_df, hot_result_df.filter("_is_extra IS NULL").drop("_is_extra")]
    )
