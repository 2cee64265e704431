"""Loan balances over time and amortisation schedules."""

from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cofferlake.functions.clock import utc_date
from cofferlake.functions.expressions import date_literal, to_columns
from cofferlake.functions.money import MONEY, TOTAL
from cofferlake.gold.balances import explode_days
from cofferlake.operators.rows import repartition_across_cores

IS_LOAN = "loan_id IS NOT NULL AND disbursed_date IS NOT NULL AND principal_amount IS NOT NULL"

LOAN_BALANCE_COLUMNS = (
    "loan_application_id",
    "balance_date",
    "loan_id",
    "currency_code",
    "outstanding_principal",
    "days_past_due",
)

_TERMS = (
    "loan_application_id",
    "loan_id",
    "loan_product_code",
    "currency_code",
    "disbursed_date",
    "principal_amount",
    "nominal_annual_rate",
)

# Monthly interest in cents = balance (in units of 1e-4) * annual rate (in units of 1e-8) / this divisor.
_INTEREST_DIVISOR = 12 * 10**10


def build_loan_periods(applications: DataFrame, as_of: date) -> DataFrame:
    """Compute each loan's ``outstanding_principal`` and ``oldest_unpaid_date`` for the periods between payments.

    Periods are defined as in ``gold.balances``. A payment takes effect on its payment date, so curing
    arrears never restates history. Payments include interest, so the principal is floored at zero.
    """
    has_payment = "due.paid_at IS NOT NULL AND due.paid_amount IS NOT NULL"
    loan_window = "OVER (PARTITION BY loan_application_id ORDER BY from_date)"
    later_periods_window = (
        "OVER (PARTITION BY loan_application_id ORDER BY from_date DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    installments_with_opening = (
        "array_append(coalesce(installments, array()), get(installments, -1))"
    )
    return (
        repartition_across_cores(applications.filter(IS_LOAN), "loan_application_id")
        .selectExpr(*_TERMS, f"explode({installments_with_opening}) AS due")
        .selectExpr(
            "*",
            f"greatest(disbursed_date, IF({has_payment}, {utc_date('due.paid_at')}, NULL)) AS from_date",
            f"IF({has_payment}, due.paid_amount, 0) AS paid",
        )
        .groupBy(*_TERMS, "from_date")
        .agg(
            *to_columns(
                repaid="sum(paid)",
                owed_until_now="min(IF(0 < due.due_amount, due.due_date, NULL))",
                owed_from_now="min(IF(paid < due.due_amount, due.due_date, NULL))",
            )
        )
        .selectExpr(
            *_TERMS,
            "from_date",
            f"least(lead(from_date) {loan_window} - 1, {date_literal(as_of)}) AS through_date",
            f"CAST(greatest(principal_amount - CAST(sum(repaid) {loan_window} AS DECIMAL(30, 4)), 0) AS {TOTAL})"
            " AS outstanding_principal",
            f"least(min(owed_from_now) {loan_window}, min(owed_until_now) {later_periods_window}) AS oldest_unpaid_date",
        )
        .filter("from_date <= through_date")
    )


def days_past_due(date_expr: str) -> str:
    """Return a SQL expression for the days past due on a given date within a loan period."""
    return f"greatest(datediff({date_expr}, oldest_unpaid_date), 0)"


def daily_loan_balances(applications: DataFrame, as_of: date) -> DataFrame:
    """Explode the loan periods into one row per ``balance_date`` and add ``days_past_due``."""
    daily_balances = explode_days(build_loan_periods(applications, as_of))
    return daily_balances.selectExpr(
        "*", f"{days_past_due('balance_date')} AS days_past_due"
    )


def _compute_level_payment(*columns: str) -> Column:
    """Compute the annuity payment, in units of 1e-4, from the integer-scaled principal and rate, and the term.

    Exact rounding requires powers with hundreds of digits, so this step uses a UDF with Python's
    arbitrary-precision integers.
    """

    @arrow_udf("bigint")
    def level_payment(
        principals: pa.Array, rates: pa.Array, terms: pa.Array
    ) -> pa.Array:
        rate_scale = 12 * 10**8
        loans = list(
            zip(
                principals.to_pylist(),
                rates.to_pylist(),
                terms.to_pylist(),
                strict=True,
            )
        )
        payment_factors = {}
        for rate, term in {loan[1:] for loan in loans}:
            compound_factor = (rate_scale + rate) ** term
            payment_factors[rate, term] = (
                (
                    rate * compound_factor,
                    rate_scale * (compound_factor - rate_scale**term),
                )
                if rate
                else (1, term)
            )
        fractions = (
            (principal, *payment_factors[rate, term]) for principal, rate, term in loans
        )
        return pa.array(
            [
                (p * num + 50 * denom) // (100 * denom) * 100
                for p, num, denom in fractions
            ],
            pa.int64(),
        )

    return level_payment(*columns)


def build_amortisation_schedule(applications: DataFrame) -> DataFrame:
    """Build each loan's installments. Interest is rounded to cents monthly; the final installment clears the balance."""

    def interest_expr(balance: str) -> str:
        return f"(CAST({balance} AS DECIMAL(18, 0)) * rate + {_INTEREST_DIVISOR // 2}) div {_INTEREST_DIVISOR} * 100"

    previous_balance = "element_at(path, -1)"
    next_balance = f"IF(n = term, 0, greatest({previous_balance} + {interest_expr(previous_balance)} - level, 0))"
    balances = f"aggregate(sequence(1, term), array(principal), (path, n) -> array_append(path, {next_balance}))"
    balance_pairs = "arrays_zip(slice(balances, 1, term), slice(balances, 2, term))"
    loans = applications.filter(
        f"{IS_LOAN} AND principal_amount > 0 AND term_months > 0 AND nominal_annual_rate >= 0"
    )
    return (
        repartition_across_cores(loans, "loan_application_id")
        .selectExpr(
            "loan_application_id",
            "disbursed_date",
            "bigint(principal_amount * 10000) AS principal",
            "bigint(nominal_annual_rate * 100000000) AS rate",
            "int(term_months) AS term",
        )
        .withColumn("level", _compute_level_payment("principal", "rate", "term"))
        .selectExpr("*", f"{balances} AS balances")
        .selectExpr(
            "* EXCEPT (balances)",
            f"posexplode(CAST({balance_pairs} AS ARRAY<STRUCT<before BIGINT, after BIGINT>>)) AS (position, balance)",
        )
        .selectExpr(
            "*",
            "balance.before - balance.after AS repaid",
            f"{interest_expr('balance.before')} AS interest",
        )
        .selectExpr(
            "loan_application_id",
            "position + 1 AS installment_number",
            "add_months(disbursed_date, position + 1) AS due_date",
            f"CAST((repaid + interest) * 0.0001 AS {MONEY}) AS due_amount",
            f"CAST(repaid * 0.0001 AS {MONEY}) AS principal_part",
            f"CAST(interest * 0.0001 AS {MONEY}) AS interest_part",
            f"CAST(balance.after * 0.0001 AS {MONEY}) AS balance_after",
        )
    )
