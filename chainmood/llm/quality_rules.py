"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

`compute_quality_metrics` computes the rule inputs, `calibrate_cutoffs` learns cutoffs from labelled
documents, and `apply_quality_rules` applies them. `quality_rules` runs all three steps.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm.arrays import Ragged, interval_mask, mix64, span_hashes
from chainmood.llm.batches import with_computed_columns
from chainmood.llm.columns import named, text_hash, unique_column_name
from chainmood.llm.risk_control import certify_min_slack
from chainmood.llm.training import get_consistent_labels
from chainmood.llm.words import WHITESPACE, Words
from chainmood.operators.joins import lookup_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

# Byte classes counted in each text. A code point is counted by its first UTF-8 byte.
BYTE_CLASSES = {
    "word_chars": set(range(256)) - set(WHITESPACE) - set(range(0x80, 0xC0)),
    "n_symbols": set(b"#*$%&|<>"),
    "n_capitals": set(string.ascii_uppercase.encode()),
    "n_digits": set(string.digits.encode()),
}
COUNT_COLUMNS = ("n_words", *BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# Each rule is a (numerator, denominator) pair of count columns and rejects high ratios.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repetition": ("n_repeat_words", "n_words"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# Cutoffs lie on a geometric grid: level n corresponds to the ratio 2 ** (n / 8).
LEVELS_PER_DOUBLING = 8
MAX_LEVEL = 80
TUNING_FRACTION = 0.25
FALSE_REJECTION_COST = 4


@dataclass(frozen=True)
class Calibration:
    """Proposed cutoff levels for the selected rules, and the per-stratum slack added to them all.

    `strata` has the columns `stratum`, `holdout` (number of good holdout documents), `slack` (in
    levels; null if none is certified), `false_rejections` (on the holdout) and `bound` (upper bound
    on the true false rejection rate).
    """

    levels: dict[str, int]
    strata: DataFrame
    stratum_column: str


def _count_repeated_words(word_hashes: Ragged) -> np.ndarray:
    starts = word_hashes.windows(REPEAT_WINDOW)
    keys = span_hashes(word_hashes.values, starts.values, REPEAT_WINDOW)
    keys ^= mix64(starts.rows().view(np.uint64))
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeat_starts = starts.values[counts[group_ids] > 1]
    return word_hashes.sums(
        interval_mask(
            len(word_hashes.values), repeat_starts, repeat_starts + REPEAT_WINDOW
        ),
        np.int64,
    )


def _count(texts: pa.Array) -> list:
    words = Words(texts)
    excluded_by_class = [
        bytes(set(range(256)) - byte_class) for byte_class in BYTE_CLASSES.values()
    ]
    lines_by_doc = [
        list(filter(bytes.strip, text.split(b"\n"))) for text in words.texts
    ]
    return [
        np.diff(words.offsets),
        *(
            [len(text.translate(None, excluded)) for text in words.texts]
            for excluded in excluded_by_class
        ),
        [len(lines) for lines in lines_by_doc],
        [len(lines) - len(set(lines)) for lines in lines_by_doc],
        _count_repeated_words(words.hashes()),
    ]


def compute_quality_metrics(docs: DataFrame, keep_text: bool = True) -> DataFrame:
    """Add `text_hash`, the `COUNT_COLUMNS` computed over each full text, and `base_failed`.

    Words are split on ASCII whitespace. Only non-blank lines are counted, and a line is a duplicate
    if it equals an earlier one. Repeated words are those in an 8-word window that occurs more than
    once in the text. A text fails the base rules if it has fewer than 20 words (including null and
    empty texts) or more than 30% repeated words.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    hashed_df = docs.withColumn("text_hash", text_hash())
    counts_df = with_computed_columns(
        hashed_df, _count, schema, drop=() if keep_text else ["text"]
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return counts_df.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )


def _rule_level(rule: str) -> Column:
    level = F.ceil(F.log2(F.try_divide(*RULES[rule])) * LEVELS_PER_DOUBLING)
    return F.least(F.greatest(level, F.lit(-MAX_LEVEL)), F.lit(MAX_LEVEL)).cast("int")


def _worst_violation(levels: dict[str, int]) -> Column:
    """Return a struct of the `rule` furthest over its cutoff and its `excess` in levels (>= 0)."""
    candidates = [
        (F.lit(0), None),
        *((_rule_level(rule) - levels[rule], rule) for rule in levels),
    ]
    structs = [
        F.struct(excess.alias("excess"), F.lit(rule).cast("string").alias("rule"))
        for excess, rule in candidates
    ]
    return F.array_max(F.array(structs))


def _stratum(column: str) -> Column:
    return F.coalesce(named(column).cast("string"), F.lit(""))


def _propose_cutoffs(tuning_df: DataFrame) -> dict[str, int]:
    """Greedily add the highest-gain cutoff until none gains enough on the remaining documents."""
    levels: dict[str, int] = {}
    rejection_gain = F.sum(F.when(F.col("good"), -FALSE_REJECTION_COST).otherwise(1))
    while unused_rules := [rule for rule in RULES if rule not in levels]:
        level_gains_df = (
            tuning_df.filter(_worst_violation(levels)["excess"] == 0)
            .select(
                "good",
                F.posexplode(F.array([_rule_level(rule) for rule in unused_rules])),
            )
            .groupBy("pos", "col")
            .agg(rejection_gain)
        )
        level_gains = np.zeros((len(unused_rules), 2 * MAX_LEVEL + 1), np.int64)
        for rule_idx, level, gain in level_gains_df.collect():
            level_gains[rule_idx, level + MAX_LEVEL] = gain
        cutoff_gains = level_gains.sum(axis=1, keepdims=True) - level_gains.cumsum(
            axis=1
        )
        if cutoff_gains.max() < FALSE_REJECTION_COST:
            break
        best_rule_idx = cutoff_gains.max(axis=1).argmax()
        tied_indices = np.flatnonzero(cutoff_gains[best_rule_idx] == cutoff_gains.max())
        levels[unused_rules[best_rule_idx]] = (
            int(tied_indices[len(tied_indices) * 3 // 4]) - MAX_LEVEL
        )
    return levels


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_column: str = "lang",
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> Calibration:
    """Calibrate cutoffs on all documents whose `labels.quality` is 1 (good) or 0 (bad).

    A quarter of the labelled texts is used to propose per-rule cutoffs. The rest form the holdout,
    on which the cutoffs are relaxed per stratum until an exact binomial test shows that the rules
    together reject at most `max_false_rejection` of the good documents that pass the base rules.
    `risk` is split across strata (Bonferroni correction), so the guarantee holds for all strata
    simultaneously with probability `1 - risk`.

    Texts are deduplicated because duplicates are not independent samples. Null and empty strata are
    treated as one stratum. A stratum with too few labels for a guarantee gets no cutoffs.
    """
    labelled_df = materialize(
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            "text_hash",
            _stratum(stratum_column).alias("stratum"),
            *COUNT_COLUMNS,
        )
        .join(get_consistent_labels(labels, ["quality"]), "doc_id")
        .groupBy("text_hash", "stratum", *COUNT_COLUMNS)
        .agg((F.avg(F.col("marks")[0]) >= 0.5).alias("good"))
    )
    is_tuning = F.pmod("text_hash", F.lit(100)) < 100 * TUNING_FRACTION
    levels = _propose_cutoffs(labelled_df.filter(is_tuning))
    holdout_df = labelled_df.filter(~is_tuning & F.col("good"))
    excess = _worst_violation(levels)["excess"].alias("excess")
    histogram_df = materialize(holdout_df.groupBy("stratum", excess).count())
    stratum_risk = risk / max(histogram_df.select("stratum").distinct().count(), 1)

    def certify_stratum(histogram: pa.Table) -> pa.Table:
        counts = np.bincount(histogram["excess"], histogram["count"]).astype(np.int64)
        slack, errors, bound = (
            certify_min_slack(counts, max_false_rejection, stratum_risk) or [None] * 3
        )
        return pa.table(
            {
                "stratum": histogram["stratum"][:1],
                "holdout": [counts.sum()],
                "slack": pa.array([slack], pa.int64()),
                "false_rejections": pa.array([errors], pa.int64()),
                "bound": pa.array([bound], pa.float64()),
            }
        )

    schema = (
        "stratum string, holdout long, slack long, false_rejections long, bound double"
    )
    strata_df = histogram_df.groupBy("stratum").applyInArrow(certify_stratum, schema)
    return Calibration(levels, materialize(strata_df), stratum_column)


def apply_quality_rules(metrics_df: DataFrame, calibration: Calibration) -> DataFrame:
    """Add `kept`, `failed_rule` ("base" or one of `RULES`) and `false_rejection_bound`.

    A value equal to its cutoff passes. A null bound means only the base rules were applied.
    """
    key_col, slack_col, bound_col = (
        unique_column_name(metrics_df, name) for name in ("stratum", "slack", "bound")
    )
    strata_df = calibration.strata.select("stratum", "slack", "bound").toDF(
        key_col, slack_col, bound_col
    )
    keyed_df = metrics_df.withColumn(key_col, _stratum(calibration.stratum_column))
    violation = _worst_violation(calibration.levels)
    failed_rule = F.when(F.col("base_failed"), "base").when(
        violation.excess > F.col(slack_col), violation.rule
    )
    return (
        lookup_join(keyed_df, strata_df, [key_col], "left")
        .withColumns({"kept": failed_rule.isNull(), "failed_rule": failed_rule})
        .withColumn("false_rejection_bound", F.col(bound_col))
        .drop(key_col, slack_col, bound_col)
    )


def quality_rules(docs: DataFrame, labels: DataFrame, **settings) -> DataFrame:
    """Compute quality metrics and apply cutoffs calibrated on `labels`; see `calibrate_cutoffs`.

    The texts are read twice to avoid materializing or shuffling them.
    """
    return apply_quality_rules(
        compute_quality_metrics(docs),
        calibrate_cutoffs(
            compute_quality_metrics(docs, keep_text=False), labels, **settings
        ),
    )
