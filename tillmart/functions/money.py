"""Fixed-point money arithmetic that stays exact over any number of rows.

A till amount excluding VAT is not a whole number of cents, so the fact tables store it as a double. Summing
doubles accumulates floating-point error that depends on row count and partitioning, which makes checks for
"exactly zero" or "exactly 2%" unreliable. However, at 15% VAT every such amount is a multiple of 1/115
and every cost is a multiple of 1/100, so all are integer multiples of 1/2300, called a *tick*. Jobs convert
amounts to ticks, sum and compare them as integers, and round to cents once, as the final step.

Ticks use a decimal type wide enough that no valid line or sum of lines overflows. They are derived from the original
till cents where available. The stored fact tables have only the double, which is exact up to about 10^11 per line.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, rint, try_divide, try_multiply, try_subtract

from tillmart.functions.columns import as_column, reusable

AMOUNT_TYPE = "decimal(18,2)"
TICKS_TYPE = "decimal(24,0)"


@dataclass(frozen=True)
class Money:
    """Conversions between till amounts, VAT-exclusive amounts and ticks for a given VAT rate."""

    vat_pct: int

    @property
    def ticks_per_unit(self) -> int:
        return math.lcm(100, 100 + self.vat_pct)

    def without_vat(self, cents_incl: Column) -> Column:
        """Convert VAT-inclusive integer cents to an unrounded VAT-exclusive amount."""
        return cents_incl / float(100 + self.vat_pct)

    def with_vat(self, ticks: Column | str) -> Column:
        """Convert VAT-exclusive ticks to VAT-inclusive ticks, as charged at the till."""
        return wide(ticks) * (100 + self.vat_pct) / 100

    @reusable
    def ticks(self, amount: Column | str) -> Column:
        """Convert a VAT-exclusive double to the nearest whole number of ticks."""
        return rint(as_column(amount) * self.ticks_per_unit).cast(TICKS_TYPE)

    @reusable
    def ticks_of_decimal(self, amount: Column | str) -> Column:
        """Convert a decimal cost, ledger or budget amount to ticks."""
        return (as_column(amount) * self.ticks_per_unit).cast(TICKS_TYPE)

    def ticks_of_till_cents(self, cents_incl: Column) -> Column:
        """Convert VAT-inclusive integer cents to VAT-exclusive ticks."""
        return (
            cents_incl.cast("decimal(19,0)")
            * (self.ticks_per_unit // (100 + self.vat_pct))
        ).cast(TICKS_TYPE)

    @reusable
    def rounded(self, ticks: Column | str) -> Column:
        """Convert ticks to an amount rounded to cents, rounding half away from zero."""
        return (as_column(ticks).cast("decimal(28,4)") / self.ticks_per_unit).cast(
            AMOUNT_TYPE
        )

    def in_cents(self, *names: str) -> list[Column]:
        """Convert tick columns to amounts rounded to cents, preserving the column names."""
        return [self.rounded(name).alias(name) for name in names]

    def unrounded(self, ticks: Column | str) -> Column:
        """Convert ticks to an unrounded amount of type double."""
        return as_column(ticks).cast("double") / self.ticks_per_unit


@reusable
def whole_cents(amount: Column | str) -> Column:
    """Convert a feed amount to integer cents, which are much faster to multiply than decimals."""
    return rint(as_column(amount).cast("double") * 100).cast("long")


@reusable
def wide(total: Column | str) -> Column:
    """Cast a total to a decimal type with enough precision headroom for exact multiplication and division."""
    return as_column(total).cast(TICKS_TYPE)


def cross_difference(
    a: Column | str, b: Column | str, c: Column | str, d: Column | str
) -> Column:
    """Return ``a * b - c * d`` for four totals as a double, computed exactly unless a product exceeds 38 digits."""
    exact = try_subtract(try_multiply(wide(a), wide(b)), try_multiply(wide(c), wide(d)))
    return coalesce(
        exact.cast("double"),
        wide(a).cast("double") * wide(b) - wide(c).cast("double") * wide(d),
    )


def ratio(part: Column | str, whole: Column | str) -> Column:
    """Return ``part / whole`` as a double, or null if ``whole`` is zero or null."""
    return try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


@reusable
def percent(part: Column | str, whole: Column | str) -> Column:
    """Return ``part`` as a percentage of ``whole``, or null if ``whole`` is zero or null."""
    return ratio(as_column(part).cast("double") * 100, whole)


@reusable
def change_percent(actual: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``actual``."""
    return percent(as_column(actual) - as_column(base), base)


def exceeds_percent(
    part: Column | str, whole: Column | str, threshold_pct: Column | int
) -> Column:
    """Check that ``whole`` is positive and ``part`` is strictly greater than ``threshold_pct`` percent of it."""
    return (as_column(whole) > 0) & (wide(part) * 100 > wide(whole) * threshold_pct)
