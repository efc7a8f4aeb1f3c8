"""Model fitting and evaluation.

All quotes on a given day share the same indicators, so models are fitted on one row per day,
weighted by that day's quote count. This is equivalent to fitting on the individual quotes, at a
cost that doesn't grow with the number of quotes.
"""
