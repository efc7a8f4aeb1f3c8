"""Training data for the classifiers: label cleaning, holdout splits and bounded sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainmood.llm.columns import named, document_join_key, text_hash


def held_out(folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of `doc_id`, cast to string, maps to `fold`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def get_consistent_labels(labels: DataFrame, label_cols: Sequence[str]) -> DataFrame:
    """Return one row per `doc_id`, with the 0/1 values of `label_cols` in the array `marks`.

    Rows with a null id or a non-binary label are dropped, as are documents with conflicting labels.
    """
    label_array = F.array([named(name).try_cast("int") for name in label_cols])
    return (
        labels.select("doc_id", label_array.alias("marks"))
        .filter(
            F.col("doc_id").isNotNull()
            & F.forall("marks", lambda label: label.isin(0, 1))
        )
        .groupBy("doc_id")
        .agg(F.min("marks").alias("marks"), F.max("marks").alias("highest"))
        .filter(F.col("marks") == F.col("highest"))
        .drop("highest")
    )


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Sample distinct, untruncated labelled texts, up to `max_rows` and `max_bytes`.

    The result has the columns `draw`, `text` and `marks`. Texts are selected in order of `draw`, a
    hash of the text, so the sample is independent of partitioning and duplicates count once. Only
    ids and sizes are shuffled during selection. Texts larger than a quarter of `max_bytes` are
    skipped so that no single text dominates the sample.
    """
    sizes = docs.select("doc_id", text_hash(), F.octet_length("text").alias("size"))
    sampled_labels = (
        sizes.filter(F.col("size") <= max_bytes // 4)
        .join(get_consistent_labels(labels, label_cols), "doc_id")
        .groupBy("text_hash", "size")
        .agg(F.min(F.struct("doc_id", "marks")).alias("first"))
        .orderBy("text_hash")
        .limit(max_rows)
        .withColumn("bytes_so_far", F.sum("size").over(Window.orderBy("text_hash")))
        .filter(F.col("bytes_so_far") <= max_bytes)
        .select("text_hash", "first.*")
        .select(document_join_key("text_hash").alias("key"), "marks")
    )
    texts = docs.select(
        document_join_key().alias("key"), F.make_valid_utf8("text").alias("text")
    )
    sample = texts.join(F.broadcast(sampled_labels), "key")
    return sample.select(
        F.col("key.text_hash").alias("draw"), "text", "marks"
    ).distinct()
