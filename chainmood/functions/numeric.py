"""Arithmetic expressions that never raise, with or without ANSI mode."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVEL_STEPS = 100_000


def as_column(column: Column | str) -> Column:
    """Accept a column or its name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning null if the denominator is zero or null."""
    return F.try_divide(numerator, denominator)


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, and 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def quantile_level_to_steps(level: float) -> int:
    """Convert a quantile level in [0, 1] to an integer, scaled by `LEVEL_STEPS`."""
    steps = Fraction(str(level)) * LEVEL_STEPS
    if steps.denominator != 1 or not 0 <= level <= 1:
        raise ValueError(
            f"A quantile level lies from 0 to 1 with at most five decimals: {level}"
        )
    return int(steps)


def quantile_rank(count: str, steps: str | int) -> Column:
    """Return max(1, ceil(level * count)), with the level scaled by `quantile_level_to_steps`.

    Uses integer arithmetic, because doubles would put the 0.07 quantile of 100 values at rank 8.
    """
    return F.expr(
        f"greatest(1, ({count} * {steps} + {LEVEL_STEPS - 1}) div {LEVEL_STEPS})"
    )


def trailing_bit_count(value: Column, leading_bits: int) -> Column:
    """Count the bits of an integer that follow its `leading_bits` most significant bits."""
    magnitude = F.when(value < 0, F.bitwise_not(value)).otherwise(value)
    return F.greatest(F.length(F.bin(magnitude)) - leading_bits, F.lit(0))


def shift_left(value: Column, num_bits: Column) -> Column:
    """Shift `value` left by `num_bits`, where both are columns."""
    return F.call_function("shiftleft", value, num_bits)


def truncate_to_leading_bits(value: Column, leading_bits: int) -> Column:
    """Round an integer down to `leading_bits` significant bits, preserving sort order."""
    trailing_bits = trailing_bit_count(value, leading_bits)
    return shift_left(
        F.call_function("shiftright", value, trailing_bits), trailing_bits
    )


def uniform_draw(row_id: Column | str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the row ID and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / float(2**53)
