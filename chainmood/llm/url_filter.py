"""URL filtering with allow/block rules, falling back to a logistic model when no rule matches.

Parsing, rule matching, featurization and scoring run in one Spark SQL pass without a shuffle.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainmood.llm.columns import let, with_struct_fields
from chainmood.llm.logistic import DesignMatrix, fit_logistic

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
NGRAM_ORDERS = (3, 4, 5)
RIDGE = 0.05


@dataclass(frozen=True)
class UrlRule:
    """An "allow" or "block" `verdict` for a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str


# The default crawl policy: allow and block rules for sites and sections, which override the model.
URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


@dataclass(frozen=True)
class UrlModel:
    """A logistic model of whether to block a URL: one weight per hash bucket, and an intercept."""

    weights: tuple[float, ...]
    intercept: float


def split_url(urls: DataFrame) -> DataFrame:
    """Add `host`, with A-Z lower-cased, and `path`. Both are empty if `url` is null or lacks "://".

    The host runs from the first "://" to a "/", "?" or "#", and the path on to a "?" or "#".
    """
    url = F.coalesce("url", F.lit(""))
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1), UPPER_CASE, UPPER_CASE.lower()
    )
    path = F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2)
    return with_struct_fields(urls, F.struct(host.alias("host"), path.alias("path")))


def _ngram_buckets(part: str, buckets: int) -> Column:
    """Hash the character n-grams of `host` or `path`, with boundary markers. Never empty."""

    def hash_ngrams(chars: Column, order: int) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(chars) - order + 1, F.lit(1)))
        return F.transform(
            starts,
            lambda start: F.pmod(
                F.hash(F.lit(part), F.slice(chars, start, order)), buckets
            ),
        )

    padded_chars = F.split(F.concat(F.lit("^"), part, F.lit("$")), "")
    return let(
        padded_chars,
        lambda chars: F.concat(*[hash_ngrams(chars, n) for n in NGRAM_ORDERS]),
    )


def train_url_model(
    labelled_urls: DataFrame, buckets: int = 2**13, max_training_rows: int = 5_000
) -> UrlModel:
    """Fit the model on the `url` and `blocked` (boolean or 0/1) columns, ignoring rows with nulls.

    URLs are deduplicated by host and path, averaging their labels. At most `max_training_rows` are
    sampled by hash. With no training rows, every URL scores 0.5.
    """
    examples = (
        split_url(labelled_urls.select("url", F.col("blocked").cast("int")).dropna())
        .groupBy("host", "path")
        .agg(F.avg("blocked").alias("blocked"))
        .orderBy(F.xxhash64("host", "path"))
        .limit(max_training_rows)
        .select(
            "blocked", _ngram_buckets("host", buckets), _ngram_buckets("path", buckets)
        )
        .collect()
    )
    parts = [part for example in examples for part in example[1:]]
    sizes = np.array([len(part) for part in parts], int)
    design = DesignMatrix(
        np.repeat(np.arange(len(parts)) // 2, sizes),
        np.array([bucket for part in parts for bucket in part], int),
        np.repeat(sizes**-0.5, sizes),
        (len(examples), buckets),
    )
    labels = np.array([example.blocked for example in examples])
    *weights, intercept = fit_logistic(design, labels, RIDGE).round(5).tolist()
    return UrlModel(tuple(weights), intercept)


def _block_score(model: UrlModel) -> Column:
    weights = F.from_json(F.lit(json.dumps(model.weights)), "array<double>")

    def score_ngrams(ngrams: Column) -> Column:
        total = F.aggregate(
            ngrams, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
        )
        return total / F.sqrt(F.size(ngrams))

    # Normalize host and path separately so that a long path can't outweigh the host.
    parts = F.array(
        [_ngram_buckets(part, len(model.weights)) for part in ("host", "path")]
    )
    margin = F.aggregate(
        parts, F.lit(model.intercept), lambda acc, part: acc + score_ngrams(part)
    )
    return 1 / (1 + F.exp(-margin))


def _best_matching_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == "block"

    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        outcome = F.struct(name.alias("rule"), verdict.alias("verdict"))
        return F.when(in_domain & F.col("path").startswith(rule.path), outcome)

    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)), no_match
    )


def filter_urls(
    urls: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Add `host`, `path`, the matching `rule` (or null), `verdict` and `block_score`.

    The longest matching rule applies; ties go to the longer host, then to "block". If none matches,
    a URL is blocked when its score exceeds `threshold`. Null and malformed URLs are scored as empty.
    """
    matched = with_struct_fields(split_url(urls), _best_matching_rule(rules))
    scored = with_struct_fields(
        matched, F.struct(_block_score(model).alias("block_score"))
    )
    model_verdict = F.when(F.col("block_score") > threshold, "block").otherwise("allow")
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def judge_pages(
    pages: DataFrame, labelled_urls: DataFrame, rules: Sequence[UrlRule] = URL_RULES
) -> DataFrame:
    """Train on labelled URLs and return the `filter_urls` columns for each `page_id`."""
    urls = pages.select("page_id", "url")
    return filter_urls(urls, rules, train_url_model(labelled_urls)).drop("url")
