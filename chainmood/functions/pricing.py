"""Mid prices and bid-ask spreads."""

from pyspark.sql import Column

from chainmood.functions.numeric import as_column, safe_ratio


def mid_price(bid: Column | str, ask: Column | str) -> Column:
    """Return the midpoint of the bid and ask."""
    return (as_column(ask) + as_column(bid)) / 2


def spread(bid: Column | str, ask: Column | str) -> Column:
    """Return ask minus bid, which is negative for a crossed quote."""
    return as_column(ask) - as_column(bid)


def relative_spread(bid: Column | str, ask: Column | str) -> Column:
    """Return the spread as a fraction of the mid price, or null if the mid price is 0."""
    return safe_ratio(spread(bid, ask), mid_price(bid, ask))
