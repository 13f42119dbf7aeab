"""Validation checks that a parsed message must pass to be loaded into Silver as a payment."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.settings import DEFAULT_VALIDATION, Validation


def rejection_reason(config: Validation = DEFAULT_VALIDATION) -> Column:
    """Return the first check that a Bronze row fails, or null for a valid row. A NaN amount counts as too high."""
    amount = F.col("amount")
    is_accepted_currency = F.upper("currency").isin(*config.currencies)
    return (
        F.when(F.col("transactionId").isNull(), "missing_id")
        .when(F.col("eventTime").isNull(), "bad_time")
        .when(amount.isNull(), "missing_amount")
        .when(amount <= config.low, "amount_too_low")
        .when(amount >= config.high, "amount_too_high")
        .when(~is_accepted_currency.eqNullSafe(True), "bad_currency")
    )
