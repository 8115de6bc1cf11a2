"""Column expressions for parsing, summing and rounding amounts."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, when

NOISE_THRESHOLD = 0.0001

_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def finite(value: Column) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above every number, so it would exceed any limit."""
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number, or return null. Stricter than a cast, which accepts `7.5d` and hexadecimal."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0 in a double column."""
    return coalesce(value, lit(0.0))


def total(value: Column | str) -> Column:
    """Sum doubles, returning 0 instead of null for empty or all-null input."""
    return null_to_zero(F.sum(value))


def exact_sum(value: Column) -> Column:
    """Compute a `total` independent of row order, so the same amounts always produce the same sum."""
    whole, coarse, fine = map(total, _split_exact_parts(value))
    return whole + coarse + fine


def decimal_sum(value: Column | str) -> Column:
    """Sum ledger quantities exactly, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0)).cast("decimal(38,12)")


def normalize_negative_zero(value: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return value + 0.0


def denoise(value: Column, threshold: float = NOISE_THRESHOLD) -> Column:
    """Replace magnitudes below `threshold` with 0 to remove floating-point error from cancelling large sums."""
    return when(F.abs(value) < threshold, 0.0).otherwise(value)


def round_cents(value: Column) -> Column:
    """Round to two decimal places using half-even rounding."""
    return normalize_negative_zero(rint(value * 100) / 100)


@dataclass(frozen=True)
class ExactAmount:
    """A double split into three component columns that can be summed without rounding error.

    A running total of plain doubles retains rounding error after an amount is added and then subtracted, so a
    flat position appears slightly nonzero. Each component stores a fixed range of bits, leaving headroom for
    carries at typical magnitudes. Such amounts cancel exactly, regardless of summation order.
    """

    name: str

    @property
    def parts(self) -> list[str]:
        return [f"{self.name}_{part}" for part in ("whole", "coarse", "fine")]

    def split(self, value: Column) -> dict[str, Column]:
        """Split `value` into component expressions, keyed by column name."""
        return dict(zip(self.parts, _split_exact_parts(value)))

    def joined(self) -> Column:
        """Recombine the component columns into a single amount."""
        whole, coarse, fine = map(col, self.parts)
        return normalize_negative_zero(whole + coarse + fine)

    def minus(self, other: ExactAmount) -> Column:
        """Subtract `other` component-wise and return the combined difference."""
        whole, coarse, fine = (
            col(left) - col(right) for left, right in zip(self.parts, other.parts)
        )
        return normalize_negative_zero(whole + coarse + fine)

    def summing(self, other: ExactAmount) -> dict[str, Column]:
        """Map each component column name to the column of `other` that it accumulates."""
        return {target: col(source) for target, source in zip(self.parts, other.parts)}


def _split_exact_parts(value: Column) -> tuple[Column, Column, Column]:
    whole = rint(value)
    coarse = rint((value - whole) * 2.0**26) / 2.0**26
    return whole, coarse, value - whole - coarse
