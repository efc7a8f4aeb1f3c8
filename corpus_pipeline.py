"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the folder containing the `labels` and
`benchmark` tables. All stages but the last keep the input schema and pass extra columns through
unchanged. Empty input produces empty output.
"""

import logging
from collections.abc import Callable
from functools import partial
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainmood.execution import make_scratch_path
from chainmood.llm.decontamination import mark_contaminated
from chainmood.llm.inputs import load_piece_model, read_corpus_table
from chainmood.llm.quality_rules import quality_rules
from chainmood.llm.secret_scan import redact_secrets
from chainmood.llm.simhash import drop_near_duplicates
from chainmood.llm.tokenizing import encode
from chainmood.sources.files import exists, is_same_path, load_or_create_settings

log = logging.getLogger(__name__)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _run_preserving_extra_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` with extra columns temporarily renamed so it can't overwrite them."""
    columns = enumerate(docs.columns)
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"extra_{index}"
        for index, name in columns
    ]
    return transform(docs.toDF(*aliases)).select(aliases).toDF(*docs.columns)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the calibrated quality rules reject, null and empty ones included."""
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    return _run_preserving_extra_columns(
        docs, lambda df: quality_rules(df, labels_df).filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate each group of near duplicates to a single row, keeping the lowest id."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return _run_preserving_extra_columns(
        docs, lambda df: mark_contaminated(df, benchmark_df).filter("NOT contaminated")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute `n_chars` for redacted documents."""
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return _run_preserving_extra_columns(
        docs, lambda df: redact_secrets(df).withColumn("n_chars", n_chars)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids`, `n_tokens` and a `round_trip` decoding check."""
    return encode(docs, load_piece_model(), verify=True, keep_text=False)


STAGES = [
    ("quality_rules", keep_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", tokenize),
]


def _load_or_compute_stage(
    spark: SparkSession, output: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Return a stage's output, computing it unless its manifest shows it already completed.

    Output from an interrupted attempt is left in place, and the retry writes to a numbered folder.
    """

    def write_stage() -> dict:
        candidates = chain([name], (f"{name}-{attempt}" for attempt in count(2)))
        folder = next(
            folder for folder in candidates if not exists(spark, f"{output}/{folder}")
        )
        compute().write.parquet(f"{output}/{folder}")
        return {
            "folder": folder,
            "documents": spark.read.parquet(f"{output}/{folder}").count(),
        }

    manifest = load_or_create_settings(spark, f"{output}/{name}.json", write_stage)
    log.info("%d documents are left after %s", manifest["documents"], name)
    return spark.read.parquet(f"{output}/{manifest['folder']}")


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the final stage's output.

    Each result is written to Parquet and read back, so losing an executor costs at most part of one
    stage. Tables are written under `output` or a new shared folder, each with a `<stage>.json`
    manifest recording its `folder` and number of `documents`.

    Rerunning with the same `output` resumes after the last completed stage, so changed documents
    need a new `output`. An `output` that belongs to a different `sf_dir` raises `ValueError`.
    """
    output = output or make_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    source_dir = load_or_create_settings(
        spark, f"{output}/source.json", lambda: {"folder": sf_dir}
    )["folder"]
    if not is_same_path(spark, source_dir, sf_dir):
        raise ValueError(f"{output} holds the stages of another corpus, {source_dir}")
    for name, stage in STAGES:
        docs = _load_or_compute_stage(
            spark, output, name, partial(stage, spark, docs, sf_dir)
        )
    return docs
