"""Mean and standard deviation from exact sums that support adding and removing amounts.

In floating point, removing a large amount from a sum of squares causes catastrophic cancellation:
the error exceeds the spread of the remaining small amounts. Whole cents and their squares are
therefore summed as integers. Only the sub-cent residual (the `dust` fields) uses floating point.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

_CENTS = 100

# Sum the high and low bits of each square separately to avoid 64-bit overflow below 10^12 payments.
_HALF_BITS = 20


class Moments(NamedTuple):
    """Additive statistics for a group of amounts. Groups are merged and subtracted field by field."""

    payments: Column
    cents: Column
    dust: Column
    squares_high: Column
    squares_low: Column
    squares_dust: Column

    @classmethod
    def of(cls, amount: Column) -> "Moments":
        """Return the moments of a single `amount`."""
        cents = F.rint(amount * _CENTS).cast("long")
        residual = amount - cents / _CENTS
        return cls(
            F.lit(1),
            cents,
            residual,
            *_halves(cents * cents),
            residual * (2 * amount - residual)
        )

    @classmethod
    def in_columns(cls) -> "Moments":
        """Build moments from the columns that match the field names."""
        return cls(*map(F.col, cls._fields))

    def named(
        self, transform: Callable[[Column], Column] = lambda column: column
    ) -> dict[str, Column]:
        """Apply `transform` to each field and return the results keyed by column name."""
        return {
            name: transform(column)
            for name, column in zip(self._fields, self, strict=True)
        }

    def without(self, other: "Moments") -> "Moments":
        """Return these moments with `other` subtracted."""
        return Moments(*(left - right for left, right in zip(self, other, strict=True)))

    @property
    def total(self) -> Column:
        """Sum of the amounts."""
        return self.cents / _CENTS + self.dust

    @property
    def mean(self) -> Column:
        """Mean amount; null for an empty group."""
        return F.try_divide(self.cents, self.payments) / _CENTS + F.try_divide(
            self.dust, self.payments
        )

    @property
    def deviation(self) -> Column:
        """Sample standard deviation; null for fewer than two amounts, and exactly 0 for equal whole-cent amounts."""
        count = self.payments
        floor_mean = F.floor(self.cents / count)
        remainder = self.cents - count * floor_mean
        high, low = _halves(self.cents + remainder)
        shifted_sum_sq = (self.squares_high - floor_mean * high) * float(
            2**_HALF_BITS
        ) + (self.squares_low - floor_mean * low)
        cents_m2 = (shifted_sum_sq - remainder / count * remainder) / _CENTS**2
        residual_correction = (
            self.squares_dust
            - self.dust * (2 * self.cents / _CENTS + self.dust) / count
        )
        return F.when(
            count > 1,
            F.sqrt(
                F.greatest(cents_m2 + residual_correction, F.lit(0.0)) / (count - 1)
            ),
        )


def _halves(value: Column) -> tuple[Column, Column]:
    return F.shiftright(value, _HALF_BITS), value.bitwiseAND(2**_HALF_BITS - 1)
