"""Parsing of quote size strings such as `40 x 130`, and large-trade flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from chainmood.functions.numeric import as_column, flag

_NUMBER = r"\s*+[+-]?[0-9]++\s*+"
_TWO_PART_SIZE_PATTERN = rf"^{_NUMBER}x{_NUMBER}\z"
_FIRST_PART_SIZE_PATTERN = rf"^{_NUMBER}(?:\z|x[^x]*+x)"


def parse_quote_size(raw_size: Column | str) -> Column:
    """Parse a quote size string into a bigint.

    Returns the product of two parts separated by a lowercase x, or the first part for any other
    number of parts. Malformed input and 64-bit overflow return null. The format is validated first,
    which avoids building an array and the cost of a failed cast on malformed input.
    """
    raw_size = as_column(raw_size)
    first = F.substring_index(raw_size, "x", 1).try_cast("bigint")
    last = F.substring_index(raw_size, "x", -1).try_cast("bigint")
    product = F.when(
        raw_size.rlike(_TWO_PART_SIZE_PATTERN), F.try_multiply(first, last)
    )
    return product.when(raw_size.rlike(_FIRST_PART_SIZE_PATTERN), first)


def exceeds_threshold(size: Column | str, threshold: Column | int | None) -> Column:
    """Check whether a size is strictly above the threshold. Returns null if either is null."""
    return as_column(size) > F.lit(threshold).cast("bigint")


def is_large_trade(
    call_size: Column | str, put_size: Column | str, threshold: Column | int | None
) -> Column:
    """Return 1 if either size is strictly above the threshold, otherwise 0. Never null."""
    return flag(
        exceeds_threshold(call_size, threshold) | exceeds_threshold(put_size, threshold)
    )


def large_side(
    call_size: Column | str, put_size: Column | str, threshold: Column | int | None
) -> Column:
    """Return which side exceeds the threshold (call, put or both), or null if neither does."""
    call = exceeds_threshold(call_size, threshold)
    put = exceeds_threshold(put_size, threshold)
    return F.when(call & put, "both").when(call, "call").when(put, "put")
