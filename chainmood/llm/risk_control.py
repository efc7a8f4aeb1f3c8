"""Exact binomial confidence bounds and selection of the strictest threshold they certify."""

from typing import NamedTuple

import numpy as np


class RiskCertificate(NamedTuple):
    """A certified slack, its holdout error count, and the upper bound on its true error rate."""

    slack: int
    errors: int
    bound: float


def binomial_cdf(max_k: int, trials: int, rate: float) -> np.ndarray:
    """Return P(X <= k) for k from 0 to `max_k`, where X ~ Binomial(`trials`, `rate`)."""
    k = np.arange(max_k)
    log_ratios = np.log((trials - k) / (k + 1) * rate / (1 - rate))
    log_pmf = trials * np.log1p(-rate) + np.concatenate(([0], np.cumsum(log_ratios)))
    return np.exp(np.logaddexp.accumulate(log_pmf))


def clopper_pearson_upper_bound(errors: int, trials: int, risk: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound on the error rate at confidence `1 - risk`."""
    low, high = 0.0, 1.0
    while high - low > 1e-10:
        rate = (low + high) / 2
        low, high = (
            (rate, high)
            if binomial_cdf(errors, trials, rate)[-1] > risk
            else (low, rate)
        )
    return high


def certify_min_slack(
    excess_counts: np.ndarray, max_rate: float, risk: float
) -> RiskCertificate | None:
    """Find the smallest slack with an error rate of at most `max_rate`, at confidence `1 - risk`.

    `excess_counts[e]` is the number of holdout examples that are errors at every slack below `e`.
    Slacks are tested in descending order until one fails. This fixed-sequence testing bounds the
    probability of certifying any invalid slack by `risk`. Returns None if the holdout is too small
    to certify any slack.
    """
    trials = int(excess_counts.sum())
    errors = trials - np.cumsum(excess_counts)
    p_values = binomial_cdf(int(errors[0]), trials, max_rate)[errors]
    slack = int(np.flatnonzero(p_values > risk).max(initial=-1)) + 1
    if slack == len(errors):
        return None
    return RiskCertificate(
        slack,
        int(errors[slack]),
        clopper_pearson_upper_bound(int(errors[slack]), trials, risk),
    )
