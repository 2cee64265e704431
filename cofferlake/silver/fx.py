"""Point-in-time exchange rates and currency conversion to euro.

A fact uses the latest rate *published* at or before its timestamp, so a morning booking uses the
previous day's rate. Every converted amount includes the rate applied and its quality flags.
"""

from dataclasses import dataclass
from datetime import date, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cofferlake.functions.clock import (
    MAX_TIMESTAMP,
    timestamp_in_zone,
    next_weekday,
    utc_date,
)
from cofferlake.functions.expressions import date_literal, comma_separated
from cofferlake.functions.money import MONEY, RATE, divide_by_rate
from cofferlake.operators.rows import first_row_per_key
from cofferlake.operators.staging import broadcast_if_small, measure
from cofferlake.sources.contracts import DATE, FLAG

# Rates are quoted in currency units per euro and published on weekdays at this local time.
PUBLICATION_TIME = time(16)
PUBLICATION_ZONE = "Europe/Berlin"

CONVERSION_COLUMNS = {
    "amount_eur": MONEY,
    "fx_rate": RATE,
    "fx_rate_date": DATE,
    "fx_is_carried": FLAG,
    "fx_is_missing": FLAG,
    "fx_is_provisional": FLAG,
}


def _publication_time_expr(date_expr: str) -> str:
    return timestamp_in_zone(date_expr, PUBLICATION_TIME, PUBLICATION_ZONE)


def provenance_check_expr(amount: str, currency: str, event_time: str) -> str:
    """Build a SQL predicate checking that a converted row's amount, rate, rate date and flags are consistent."""
    unflagged_condition = "NOT fx_is_carried AND NOT fx_is_provisional"
    return f"""CASE
        WHEN {currency} = 'EUR'
            THEN amount_eur = {amount} AND fx_rate = 1 AND fx_rate_date IS NULL AND NOT fx_is_missing AND {unflagged_condition}
        WHEN fx_is_missing
            THEN amount_eur IS NULL AND fx_rate IS NULL AND fx_rate_date IS NULL AND {unflagged_condition}
        WHEN NOT fx_is_missing
            THEN abs(amount_eur * fx_rate - {amount}) <= fx_rate * 0.00005 AND fx_rate_date <= {utc_date(event_time)}
                AND fx_is_carried = (fx_rate_date != {utc_date(event_time)}) AND (fx_is_carried OR NOT fx_is_provisional)
        END"""


@dataclass(frozen=True)
class RateBook:
    """A materialised lookup table of one rate per currency and date, with the metadata needed to join facts to it."""

    rates: DataFrame
    latest_date: date | None
    day_rows: int

    @classmethod
    def of(cls, quotes_df: DataFrame) -> "RateBook":
        """Build from ingested quotes, deduplicating by currency and date and keeping the earliest batch."""
        valid_df = quotes_df.filter("base_currency = 'EUR' AND rate > 0")
        deduplicated_df = first_row_per_key(
            valid_df, ["quote_currency", "rate_date"], "batch_id, rate"
        )
        return cls._linked(
            deduplicated_df.selectExpr(
                "quote_currency AS currency_code", "rate_date", "rate"
            )
        )

    @classmethod
    def _linked(cls, rates_df: DataFrame) -> "RateBook":
        next_date_expr = "lead(rate_date) OVER (PARTITION BY currency_code ORDER BY rate_date) AS next_rate_date"
        materialised_df, metrics = measure(
            rates_df.selectExpr("currency_code", "rate_date", "rate", next_date_expr),
            latest="max(rate_date)",
            day_rows="count(*) + count_if(next_rate_date IS NULL) * datediff(max(rate_date), min(rate_date))",
        )
        return cls(materialised_df, metrics["latest"], metrics["day_rows"] or 0)

    def through(self, cutoff_date: date) -> "RateBook":
        """Return the rate book as if no rates dated after ``cutoff_date`` had been ingested."""
        return self._linked(
            self.rates.filter(f"rate_date <= {date_literal(cutoff_date)}")
        )

    def _timed(self) -> DataFrame:
        return self.rates.selectExpr(
            "*",
            f"{_publication_time_expr('rate_date')} AS published_at",
            f"{_publication_time_expr(next_weekday('rate_date'))} AS next_published_at",
            f"rate_date = {date_literal(self.latest_date)} AS is_latest_publication",
        )

    def published(self) -> DataFrame:
        """Return each rate with its publication time and the next scheduled publication time."""
        return self._timed().drop("next_rate_date")

    def convert(
        self, facts_df: DataFrame, amount: str, currency: str, event_time: str
    ) -> DataFrame:
        """Convert amounts to euro, adding ``CONVERSION_COLUMNS``. A missing rate gives null, never zero.

        A rate is *carried* if it is dated before the fact's date, and *provisional* if it is the
        feed's latest but a newer one was due. The as-of join is an equi-join on currency and
        date, which yields at most two candidate rates and avoids shuffling the facts.
        """
        latest_date_literal = date_literal(self.latest_date)
        daily_rates_df = self._timed().selectExpr(
            "currency_code AS _currency",
            f"explode(sequence(rate_date, coalesce(next_rate_date, {latest_date_literal}))) AS _day",
            f"coalesce({_publication_time_expr('next_rate_date')}, {MAX_TIMESTAMP}) AS _superseded_at",
            "published_at AS _published_at",
            "IF(is_latest_publication, next_published_at, NULL) AS _overdue_at",
            "rate AS _rate",
            "rate_date AS _rate_date",
        )
        join_condition = (
            f"{currency} = _currency AND least({utc_date(event_time)}, {latest_date_literal}) = _day "
            f"AND _currency != 'EUR' AND _published_at <= {event_time} AND {event_time} < _superseded_at"
        )
        return facts_df.join(
            broadcast_if_small(daily_rates_df, self.day_rows),
            expr(join_condition),
            "left",
        ).selectExpr(
            f"* EXCEPT ({comma_separated(daily_rates_df.columns)})",
            f"CASE WHEN {currency} = 'EUR' THEN {amount} "
            f"WHEN _rate IS NOT NULL THEN {divide_by_rate(amount, '_rate')} END AS amount_eur",
            f"IF({currency} = 'EUR', CAST(1 AS {RATE}), _rate) AS fx_rate",
            "_rate_date AS fx_rate_date",
            f"(_rate_date != {utc_date(event_time)}) IS TRUE AS fx_is_carried",
            f"{currency} != 'EUR' AND _rate IS NULL AS fx_is_missing",
            f"({event_time} > _overdue_at) IS TRUE AS fx_is_provisional",
        )

    def calendar(self, last_fact_date: date | None) -> DataFrame:
        """Return the end-of-day rate per currency and calendar day, forward-filled through ``last_fact_date``."""
        end_date_expr = f"coalesce(next_rate_date - 1, greatest(rate_date, {date_literal(last_fact_date)}))"
        end_of_day_expr = timestamp_in_zone("calendar_date", time(23, 59, 59))
        return (
            self._timed()
            .selectExpr(
                "*", f"explode(sequence(rate_date, {end_date_expr})) AS calendar_date"
            )
            .selectExpr(
                "currency_code",
                "calendar_date",
                "rate AS fx_rate",
                "rate_date AS fx_rate_date",
                "published_at AS fx_published_at",
                "rate_date != calendar_date AS fx_is_carried",
                f"is_latest_publication AND {end_of_day_expr} > next_published_at AS fx_is_provisional",
            )
        )


def restate_conversions(
    existing_df: DataFrame,
    rate_book: RateBook,
    amount: str,
    currency: str,
    event_time: str,
) -> DataFrame:
    """Recompute stored conversions and return those that were provisional or changed, with prior values in ``old``."""
    conversion_struct = f"struct({comma_separated(CONVERSION_COLUMNS)})"
    non_eur_df = existing_df.filter(f"{currency} != 'EUR'").selectExpr(
        f"* EXCEPT ({comma_separated(CONVERSION_COLUMNS)})",
        f"{conversion_struct} AS old",
    )
    return rate_book.convert(non_eur_df, amount, currency, event_time).filter(
        f"old.fx_is_provisional OR old != {conversion_struct}"
    )
