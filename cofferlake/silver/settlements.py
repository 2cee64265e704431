"""Apply clearing file corrections and match the records to the bank's cards and transactions."""

from pyspark.sql import DataFrame

from cofferlake.clearing.deliveries import FILE_VERSION_FIELDS
from cofferlake.functions.expressions import to_columns
from cofferlake.operators.joins import lookup_join
from cofferlake.operators.rows import first_row_per_key
from cofferlake.operators.sifting import sifted


def get_latest_revisions(revisions_df: DataFrame) -> DataFrame:
    """Return the highest ingested revision per settlement date and file sequence, regardless of arrival order.

    Trailer-only revisions are included, since a correction may withdraw every detail record.
    """
    return revisions_df.groupBy("settlement_date", "file_sequence").agg(
        *to_columns(revision="max(revision)")
    )


def filter_to_latest_revisions(
    df: DataFrame, latest_revisions_df: DataFrame
) -> DataFrame:
    """Keep only the records from each file's latest revision."""
    return lookup_join(df, latest_revisions_df, FILE_VERSION_FIELDS, "left_semi")


def get_control_totals(trailers_df: DataFrame) -> DataFrame:
    """Return the sender's control totals as reported, without recomputing them from the detail records."""
    return trailers_df.selectExpr(
        "settlement_date",
        "file_sequence",
        "network",
        "settlement_currency",
        "revision",
        "record_count",
        "amount_total AS file_total_amount",
    )


def resolve_lines(
    details_df: DataFrame, card_states_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Left join detail records to cards and transactions, keeping unmatched records and avoiding join fan-out.

    Most transactions match no detail record, so they are filtered out before the shuffle.
    """
    cards_df = card_states_df.groupBy("card_reference").agg(
        *to_columns(card_id="min(card_id)")
    )
    hash_expr = "xxhash64(transaction_reference) AS _reference"
    references_df = transactions_df.selectExpr(
        "transaction_reference", "transaction_id", "merchant_code", hash_expr
    )
    booked_df = first_row_per_key(
        sifted(
            references_df,
            details_df.selectExpr(hash_expr),
            "_reference",
            details_df.count(),
        ).drop("_reference"),
        ["transaction_reference"],
        "transaction_id",
    )
    return lookup_join(
        lookup_join(details_df, cards_df, "card_reference"),
        booked_df,
        "transaction_reference",
    ).selectExpr(
        "settlement_date",
        "file_sequence",
        "transaction_reference",
        "revision",
        "clearing_date",
        "network",
        "settlement_currency",
        "settlement_amount",
        "card_id",
        "transaction_id",
        "merchant_code",
    )
