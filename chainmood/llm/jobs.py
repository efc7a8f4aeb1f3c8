"""Jobs that run one corpus operator on the tables in a data directory, with per-row results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import materialize
from chainmood.llm import quality_rules, tokenizing
from chainmood.llm.decontamination import mark_contaminated
from chainmood.llm.inputs import load_piece_model, read_corpus_table
from chainmood.llm.language_id import identify_language, train_language_filters
from chainmood.llm.quality_classifier import score_quality, train_quality_model
from chainmood.llm.secret_scan import BASE_KINDS, scan_secrets
from chainmood.llm.simhash import find_near_duplicate_groups
from chainmood.llm.substring_dedup import remove_repeated_passages
from chainmood.llm.toxicity import CUE_WORDS, score_toxicity, train_toxicity_chain
from chainmood.llm.training import held_out
from chainmood.llm.url_filter import judge_pages


def _read_documents(
    spark: SparkSession, data_dir: str, *more: str | Column
) -> DataFrame:
    return read_corpus_table(spark, data_dir).select("doc_id", "text", *more)


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    max_false_rejection: float = 0.05,
    risk: float = 0.05,
) -> DataFrame:
    """Compute document quality metrics and apply rules calibrated per language on `labels`."""
    docs = _read_documents(spark, data_dir, "lang")
    labels = read_corpus_table(spark, data_dir, "labels")
    metrics = materialize(quality_rules.compute_quality_metrics(docs, keep_text=False))
    calibration = quality_rules.calibrate_cutoffs(
        metrics, labels, "lang", max_false_rejection, risk
    )
    return quality_rules.apply_quality_rules(metrics, calibration).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "failed_rule", "false_rejection_bound"),
    )


def repeated_passage_removal(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and the cleaned text's hash."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window)
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def document_tokens(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to its text."""
    model = load_piece_model(model_path)
    return tokenizing.encode(
        _read_documents(spark, data_dir), model, verify=True, keep_text=False
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality classifier with 20% held out for evaluation, then score every document."""
    docs = _read_documents(spark, data_dir, held_out(5, 0).alias("held_out"))
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_quality_model(docs.filter("NOT held_out"), labels)
    return score_quality(docs, model, threshold).drop("text")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a hash for `BASE_KINDS`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias(
        "fingerprint"
    )
    return groups.select("doc_id", fingerprint_hex, "component_id")


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict insult, contempt and toxicity probabilities with a classifier chain fit to `labels`."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    chain = train_toxicity_chain(docs, labels, ["toxic"], CUE_WORDS)
    return score_toxicity(docs, chain, threshold).drop("text")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a `benchmark` item and report the best alignment."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return mark_contaminated(_read_documents(spark, data_dir), benchmark).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block `pages` by crawl policy, falling back to a model trained on `url_labels`."""
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "url_labels")
    )
    return judge_pages(pages, labels)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding 25% out of training for evaluation."""
    docs = _read_documents(spark, data_dir, "lang", held_out(4, 2).alias("held_out"))
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), filters).drop("text")
