"""Load the input tables and tokenizer model for the corpus jobs."""

import os

from pyspark.sql import DataFrame, SparkSession

from chainmood.llm.piece_model import PieceModel
from chainmood.sources.tables import table_path

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read all columns of a table such as `documents`, `labels`, `benchmark` or `pages`."""
    return spark.read.parquet(table_path(data_dir, name))


def load_piece_model(model_path: str | None = None) -> PieceModel:
    """Load the SentencePiece model at `model_path`, or the default model in TOKENIZER_DIR."""
    if model_path is None:
        if "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Give the path of a SentencePiece model, or set TOKENIZER_DIR"
            )
        model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return PieceModel.load(model_path)
