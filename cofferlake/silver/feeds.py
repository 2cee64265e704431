"""Silver transformations for the macroeconomic series and the sanctions list."""

from pyspark.sql import DataFrame

from cofferlake.functions.clock import MAX_DATE
from cofferlake.functions.expressions import comma_separated
from cofferlake.functions.names import normalise_name
from cofferlake.operators.rows import first_row_per_key

PERIOD_KEY = ("series_id", "observation_date")


def build_observation_intervals(observations_df: DataFrame) -> DataFrame:
    """Build the request-date intervals during which each published value was current, per series and period.

    Null counts as a value, and a reverted revision produces three intervals. A period has at most
    one row per request date, which bounds the size of its window partition.
    """
    window_spec = (
        f"OVER (PARTITION BY {comma_separated(PERIOD_KEY)} ORDER BY realtime_start)"
    )
    next_start_expr = f"lead(realtime_start) {window_spec}"
    return (
        first_row_per_key(observations_df, [*PERIOD_KEY, "realtime_start"], "batch_id")
        .selectExpr(
            "*", f"NOT struct(value) <=> lag(struct(value)) {window_spec} AS is_change"
        )
        .filter("is_change")
        .selectExpr(
            *PERIOD_KEY,
            "realtime_start AS observed_from_date",
            f"coalesce({next_start_expr}, {MAX_DATE}) AS observed_to_date",
            "value",
            f"{next_start_expr} IS NULL AS is_latest",
            "batch_id",
        )
    )


def extract_sanctions_names(entities_df: DataFrame) -> DataFrame:
    """Return each distinct raw name or alias per entity and list version, with its normalised form."""
    all_names_expr = "array_compact(array_union(coalesce(names, array()), coalesce(aliases, array())))"
    return entities_df.selectExpr(
        "publisher_version", "entity_id", "names", f"explode({all_names_expr}) AS name"
    ).selectExpr(
        "* EXCEPT (names)",
        "IF(array_contains(names, name), 'name', 'alias') AS name_type",
        f"{normalise_name('name')} AS name_normalised",
    )
