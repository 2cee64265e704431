"""Data quality checks for history tables, intervals, FX conversions and clearing files in silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cofferlake.clearing.deliveries import FILE_VERSION_FIELDS
from cofferlake.functions.clock import (
    MIN_TIMESTAMP,
    MAX_TIMESTAMP,
    MAX_DATE,
    next_weekday,
)
from cofferlake.functions.expressions import (
    to_columns,
    first_matching_label,
    comma_separated,
)
from cofferlake.functions.money import TOTAL, total
from cofferlake.operators.history import (
    VALIDITY,
    build_timelines,
    deduplicate_log,
    drop_measure_only_changes,
)
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.ordered import (
    Timelines,
    with_running_aggregates,
    with_lag_lead,
)
from cofferlake.operators.rows import (
    first_row_per_key,
    explode_with_position,
    union_by_name,
)
from cofferlake.operators.staging import materialise
from cofferlake.silver.feeds import PERIOD_KEY
from cofferlake.silver.fx import RateBook
from cofferlake.silver.movements import Movement


def _select_violations(
    df: DataFrame, conditions: dict[str, str], *columns: str
) -> DataFrame:
    return df.selectExpr(
        *columns, f"{first_matching_label(conditions)} AS problem"
    ).filter("problem IS NOT NULL")


def find_version_violations(
    history: DataFrame, log: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Find versions with inconsistent validity intervals or current flags. Gaps are allowed only after a logged delete."""
    deletes = (
        deduplicate_log(log, key)
        .filter("is_deleted")
        .selectExpr(*key, "updated_at AS closed_at", "is_deleted")
    )
    order_by = ["valid_from", "updated_at"]
    lag_columns = {"closed_at": "valid_to"}
    lead_columns = {"next_from": "valid_from"}
    with_neighbours = Timelines.of(history, key, "valid_from").apply(
        history.selectExpr(*key, "updated_at", *VALIDITY),
        lambda df: with_lag_lead(
            df, key, order_by, before=lag_columns, after=lead_columns
        ),
    )
    conditions = {
        "empty": "valid_from >= valid_to",
        "not_at_epoch": f"closed_at IS NULL AND valid_from != {MIN_TIMESTAMP}",
        "overlap": "valid_from < closed_at",
        "gap": "valid_from > closed_at AND is_deleted IS NULL",
        "current_flag": f"is_current != (valid_to = {MAX_TIMESTAMP})",
        "current_not_last": "is_current AND next_from IS NOT NULL",
    }
    return _select_violations(
        lookup_join(with_neighbours, deletes, [*key, "closed_at"]),
        conditions,
        *key,
        "updated_at",
    )


def find_history_violations(
    history: DataFrame, log: DataFrame, key: Sequence[str], measures: Sequence[str] = ()
) -> DataFrame:
    """Run ``find_version_violations`` and also report logged changes with no version, and vice versa.

    A change that affects only ``measures`` must not create a version.
    """
    changes = deduplicate_log(log, key)
    change_key = [*key, "updated_at"]
    if measures:
        timelines = build_timelines(log, key)
        changes = timelines.apply(
            log,
            lambda df: drop_measure_only_changes(
                deduplicate_log(df, key), key, measures
            ),
        )
    expected = changes.filter("NOT is_deleted").selectExpr(
        *change_key, "true AS is_due"
    )
    joined = expected.join(
        history.selectExpr(*change_key, "true AS is_held"), change_key, "full"
    )
    unmatched = _select_violations(
        joined,
        {"unversioned": "is_held IS NULL", "unfounded": "is_due IS NULL"},
        *change_key,
    )
    return union_by_name([find_version_violations(history, log, key), unmatched])


def find_interval_violations(
    intervals: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    end: str,
    value_columns: Sequence[str],
    is_latest: str | None = None,
) -> DataFrame:
    """Find date intervals with a gap, overlap, closed final end date or redundant split, labelled by ``problem``.

    ``order_by`` must begin with the start date. The ``end`` expression is exclusive, and null for open intervals.
    """
    start = order_by[0]
    value_struct = f"struct({comma_separated(value_columns)})"
    window = f"OVER (PARTITION BY {comma_separated(key)} ORDER BY {comma_separated(order_by)})"
    with_neighbours = intervals.selectExpr(
        "*",
        f"lag({start}) {window} IS NULL AS _is_first",
        f"lead({start}) {window} IS NULL AS _is_last",
        f"lag({end}) {window} AS _previous_end",
        f"lag({value_struct}) {window} AS _previous_value",
    )
    conditions = {
        "empty": f"{start} >= {end}",
        "overlap": f"NOT _is_first AND ({start} < _previous_end) IS NOT FALSE",
        "gap": f"{start} > _previous_end",
        "closed_last": f"_is_last AND {end} IS NOT NULL",
        "same_value": f"{value_struct} <=> _previous_value",
        "latest_flag": f"NOT {is_latest} <=> _is_last" if is_latest else "false",
    }
    return _select_violations(with_neighbours, conditions, *key, *order_by)


def find_address_continuity_errors(customers: DataFrame) -> DataFrame:
    """Find continuity errors in residential address periods. Address end dates are inclusive."""
    addresses = explode_with_position(
        customers.select("customer_id", "addresses"), "addresses", "address_no"
    )
    residential = addresses.filter(
        "address_type_code = 'residential' AND valid_from_date IS NOT NULL"
    )
    order_by = ["valid_from_date", "address_no"]
    address_columns = ["address_line_1", "postal_code"]
    return find_interval_violations(
        residential, ["customer_id"], order_by, "valid_to_date + 1", address_columns
    ).drop("valid_from_date")


def find_band_continuity_errors(bands: DataFrame) -> DataFrame:
    """Find continuity errors in customer age and tenure bands. Dates are omitted because they are personal data."""
    end = f"nullif(valid_to_date, {MAX_DATE})"
    violations = find_interval_violations(
        bands, ["customer_id", "band_kind"], ["valid_from_date"], end, ["band"]
    )
    return violations.drop("valid_from_date")


def find_observation_interval_errors(intervals: DataFrame) -> DataFrame:
    """Check that each series period has contiguous intervals, with the last and no other flagged as latest."""
    end = f"nullif(observed_to_date, {MAX_DATE})"
    return find_interval_violations(
        intervals, PERIOD_KEY, ["observed_from_date"], end, ["value"], "is_latest"
    )


def find_calendar_gaps(calendar: DataFrame) -> DataFrame:
    """Find currencies that don't have exactly one row per day between their first and last dates."""
    expected_days = "datediff(max(calendar_date), min(calendar_date)) + 1"
    return (
        calendar.groupBy("currency_code")
        .agg(
            *to_columns(
                span=expected_days,
                row_count="count(*)",
                days="count(DISTINCT calendar_date)",
            )
        )
        .filter("row_count != span OR days != span")
    )


def _compare_calendar_to_quotes(calendar: DataFrame, quotes: DataFrame) -> DataFrame:
    """Full outer join the calendar to the quotes and flag mismatched days in ``disagrees``.

    The rule is reimplemented independently of ``RateBook``: each day uses the currency's latest EUR-based
    quote. A quote from the feed's last date becomes provisional from the next weekday onwards.
    """
    join_key = ["currency_code", "calendar_date"]
    valid_quotes = quotes.filter("base_currency = 'EUR' AND rate > 0").selectExpr(
        "quote_currency AS currency_code",
        "rate_date AS calendar_date",
        "batch_id",
        "struct(rate_date, rate) AS quote",
    )
    is_provisional = (
        f"quote.rate_date = feed_end AND calendar_date >= {next_weekday('feed_end')}"
    )
    matches_quote = (
        "fx_rate = quote.rate AND fx_rate_date = quote.rate_date "
        f"AND fx_is_carried = (quote.rate_date < calendar_date) AND fx_is_provisional = ({is_provisional})"
    )
    return (
        calendar.join(
            first_row_per_key(valid_quotes, join_key, "batch_id, quote.rate"),
            join_key,
            "full",
        )
        .withColumn(
            "feed_end", valid_quotes.agg(*to_columns("max(calendar_date)")).scalar()
        )
        .selectExpr(
            "* EXCEPT (quote)",
            "max(quote) OVER (PARTITION BY currency_code ORDER BY calendar_date) AS quote",
        )
        .selectExpr(
            *join_key, "fx_rate_date", f"({matches_quote}) IS NOT TRUE AS disagrees"
        )
    )


def compute_rate_coverage(
    calendar: DataFrame, quotes: DataFrame, facts: DataFrame
) -> DataFrame:
    """Summarise how well the landed ``quotes`` cover the calendar and converted ``facts``, per non-EUR currency.

    Quotes counted in ``quotes_not_per_euro`` are never used for conversion. Those with EUR as the
    quote currency are counted under their base currency.
    """
    non_eur_base_quotes = quotes.filter("NOT base_currency <=> 'EUR'").selectExpr(
        "IF(quote_currency = 'EUR', base_currency, quote_currency) AS currency_code",
        "true AS is_misquoted",
    )
    converted = facts.selectExpr("currency_code", "fx_is_missing", "fx_is_provisional")
    return (
        union_by_name(
            [
                _compare_calendar_to_quotes(calendar, quotes),
                non_eur_base_quotes,
                converted,
            ]
        )
        .filter("currency_code != 'EUR'")
        .groupBy("currency_code")
        .agg(
            *to_columns(
                first_rate_date="min(fx_rate_date)",
                last_rate_date="max(fx_rate_date)",
                calendar_days="count(fx_rate_date)",
                longest_carry_days="max(datediff(calendar_date, fx_rate_date))",
                disagreeing_days="count_if(disagrees)",
                quotes_not_per_euro="count(is_misquoted)",
                movements="count(fx_is_missing)",
                unconverted="count_if(fx_is_missing)",
                provisional="count_if(fx_is_provisional)",
            )
        )
    )


def find_sanctions_count_mismatches(names: DataFrame, entities: DataFrame) -> DataFrame:
    """Find sanctions list versions whose count of names, or of entities with a name, differs from bronze."""
    distinct_name_count = "size(array_distinct(array_compact(flatten(array_compact(array(names, aliases))))))"
    bronze_counts = entities.selectExpr(
        "publisher_version", "entity_id", f"{distinct_name_count} AS landed"
    )
    return (
        union_by_name(
            [bronze_counts, names.selectExpr("publisher_version", "entity_id", "name")]
        )
        .groupBy("publisher_version")
        .agg(
            *to_columns(
                names_landed="coalesce(sum(landed), 0)",
                names_held="count(name)",
                entities_landed="count_if(landed > 0)",
                entities_held="count(DISTINCT IF(name IS NULL, NULL, entity_id))",
            )
        )
        .filter("names_landed != names_held OR entities_landed != entities_held")
    )


def find_unresolved_facts(
    facts: DataFrame, versions: DataFrame, key: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Summarise facts that match zero or multiple versions of their key at timestamp ``at``, grouped on ``by``.

    The number of versions valid at a timestamp is the number opened minus the number closed by then, so a
    running sum avoids a range join. In a contiguous history all deltas cancel except the first and last,
    and facts for those keys are filtered out before the running sum.
    """
    deltas = materialise(
        versions.filter("valid_from < valid_to")
        .selectExpr(*key, "stack(2, valid_from, 1L, valid_to, -1L) AS (at, step)")
        .groupBy(*key, "at")
        .agg(*to_columns(matches="sum(step)"))
        .filter("matches != 0")
    )
    is_boundary_delta = f"(at = {MIN_TIMESTAMP} AND matches = 1) OR (at = {MAX_TIMESTAMP} AND matches = -1)"
    covered_keys = (
        deltas.groupBy(*key)
        .agg(*to_columns(is_covered=f"bool_and({is_boundary_delta})"))
        .filter("is_covered")
    )
    flagged_facts = facts.selectExpr(
        "*", f"{MIN_TIMESTAMP} <= at AND at < {MAX_TIMESTAMP} AS is_covered"
    )
    candidate_facts = (
        lookup_join(flagged_facts, covered_keys, [*key, "is_covered"], "left_anti")
        .groupBy(*facts.columns)
        .count()
    )
    events = union_by_name([candidate_facts.selectExpr("*", "0L AS matches"), deltas])
    return (
        with_running_aggregates(events, key, "at", "sum", ["matches"])
        .filter("count IS NOT NULL AND matches != 1")
        .groupBy(*by)
        .agg(
            *to_columns(
                facts="sum(count)",
                first_at="min(at)",
                fewest="min(matches)",
                most="max(matches)",
            )
        )
    )


def find_conversion_errors(
    movements: DataFrame, rate_book: RateBook, kind: Movement
) -> DataFrame:
    """Find conversions whose rate date differs from the latest published at the time, with the error in EUR."""
    input_columns = (kind.amount, kind.currency, kind.at)
    stored_conversions = movements.selectExpr(
        kind.key,
        *input_columns,
        "fx_rate_date AS stored_rate_date",
        "amount_eur AS stored_amount_eur",
    )
    return (
        rate_book.convert(stored_conversions, *input_columns)
        .filter("NOT stored_rate_date <=> fx_rate_date")
        .selectExpr(
            kind.key,
            "IF(fx_is_missing, 'should_be_missing', 'wrong_rate') AS problem",
            "stored_rate_date",
            "fx_rate_date AS right_rate_date",
            "stored_amount_eur",
            "amount_eur AS right_amount_eur",
            f"CAST(stored_amount_eur - amount_eur AS {TOTAL}) AS error_eur",
        )
    )


def find_revision_mismatches(
    lines: DataFrame, landed_details: DataFrame, landed_trailers: DataFrame
) -> DataFrame:
    """Find file revisions with unexpected line counts. Silver must contain exactly the highest landed revision."""
    tagged_rows = union_by_name(
        [
            lines.selectExpr(*FILE_VERSION_FIELDS, "'held' AS origin"),
            landed_details.selectExpr(*FILE_VERSION_FIELDS, "'detail' AS origin"),
            landed_trailers.selectExpr(*FILE_VERSION_FIELDS, "'trailer' AS origin"),
        ]
    )
    latest_revision = "max(IF(has_landed, revision, NULL)) OVER (PARTITION BY settlement_date, file_sequence)"
    return (
        tagged_rows.groupBy(*FILE_VERSION_FIELDS)
        .agg(
            *to_columns(
                held="count_if(origin = 'held')",
                landed="count_if(origin = 'detail')",
                has_landed="bool_or(origin != 'held')",
            )
        )
        .selectExpr(
            *FILE_VERSION_FIELDS,
            "held",
            f"IF(revision = {latest_revision}, landed, 0) AS expected",
        )
        .filter("held != expected")
    )


def find_trailer_mismatches(
    lines: DataFrame, totals: DataFrame, lag_days: int
) -> DataFrame:
    """Find (file, network, currency) groups whose lines don't match the trailer totals or the agreed settlement lag."""
    return (
        union_by_name([lines, totals])
        .groupBy("settlement_date", "file_sequence", "network", "settlement_currency")
        .agg(
            *to_columns(
                line_count="count(transaction_reference)",
                trailer_count="coalesce(sum(record_count), 0)",
                line_amount=total("settlement_amount"),
                trailer_amount=total("file_total_amount"),
                wrong_lag_lines=f"count_if(datediff(settlement_date, clearing_date) != {lag_days})",
            )
        )
        .filter(
            "line_count != trailer_count OR line_amount != trailer_amount OR wrong_lag_lines > 0"
        )
    )
