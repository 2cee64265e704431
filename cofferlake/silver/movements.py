"""The two movement types, transactions and payments, which are conformed by the same rules."""

from dataclasses import dataclass

# Fixed subscription and standing-order prices, as opposed to customer-chosen amounts.
RECURRING_PRICES = (
    "4.99, 7.99, 9.99, 11.99, 12.99, 14.99, 17.99, 19.99, 24.99, 29.99, 34.99, 39.99, 49.99, 59.99, 79.99, "
    "99, 120, 250, 450"
)
IS_RECURRING_PRICE = f"(abs(transaction_amount) IN ({RECURRING_PRICES}))"


@dataclass(frozen=True)
class Movement:
    """Entity and column names for one movement type. ``at`` is its event time column."""

    noun: str
    at: str

    @property
    def entity(self) -> str:
        return f"{self.noun}s"

    @property
    def key(self) -> str:
        return f"{self.noun}_id"

    @property
    def amount(self) -> str:
        return f"{self.noun}_amount"

    @property
    def currency(self) -> str:
        return f"{self.noun}_currency_code"

    @property
    def type_code(self) -> str:
        return f"{self.noun}_type_code"

    @property
    def status_code(self) -> str:
        return f"{self.noun}_status_code"


TRANSACTION = Movement("transaction", "booked_at")
PAYMENT = Movement("payment", "initiated_at")
MOVEMENTS = (TRANSACTION, PAYMENT)
