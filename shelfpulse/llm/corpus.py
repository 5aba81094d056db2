"""Readers for the corpus tables in a data directory, and settings shared by built-in queries."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfpulse.llm.mixing import MixTarget

# Match the corpus token count, with near-uniform source weights and little repetition.
MIX_TARGET = MixTarget(entropy=0.999, max_epochs=1.3, budget=1.0)

SEQUENCE_TOKENS = 2048


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``labels`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and one label column (``quality`` or ``toxic``), aliased to ``label``."""
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level BPE vocabulary path. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
