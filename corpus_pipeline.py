"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return the ``documents`` schema. See each stage's operator for how it handles null or empty text,
duplicate rows and empty tables. Extra columns are passed through until packing.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from shelfpulse.llm.corpus import (
    MIX_TARGET,
    SEQUENCE_TOKENS,
    read_labels,
    read_corpus_table,
    get_tokenizer_path,
)
from shelfpulse.llm.frames import unpack_row, pack_row
from shelfpulse.llm.mixing import mix_sources
from shelfpulse.llm.near_duplicates import drop_near_duplicates
from shelfpulse.llm.packing import pack_documents, explode_pieces
from shelfpulse.llm.quality import filter_documents_by_quality, train_quality_model
from shelfpulse.llm.secret_scan import redact_secrets
from shelfpulse.llm.signatures import MinHash
from shelfpulse.sources.workspace import new_workspace


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels.quality``. No-op without labels."""
    return filter_documents_by_quality(
        docs, train_quality_model(docs, read_labels(spark, sf_dir, "quality"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Reduce each near-duplicate cluster to its first document. Keep all documents with no words."""
    return drop_near_duplicates(docs, MinHash(percent=80, shingle_words=5))


def blank_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` where the text changed. No rows are dropped."""
    row, text = col("row"), col("text")
    updated_row = row.withField("text", text).withField(
        "n_chars", length(text).cast("long")
    )
    redacted_df = redact_secrets(docs.select(pack_row(), "text"))
    return unpack_row(
        redacted_df.withColumn(
            "row", when(text != row["text"], updated_row).otherwise(row)
        )
    )


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, dropping documents with no words.

    A document sampled twice appears as two rows. Each output file is sorted by mix position.
    """
    mixed_df = mix_sources(
        docs.select(pack_row(), "doc_id", "text", "source"), MIX_TARGET
    )
    return unpack_row(mixed_df.sortWithinPartitions("position"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token IDs and position."""
    return explode_pieces(pack_documents(docs, get_tokenizer_path(), SEQUENCE_TOKENS))


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", remove_near_duplicates),
    ("secret_scan", blank_out_secrets),
    ("source_mixing", mix_by_source),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared workspace as Parquet."""
    workspace = new_workspace(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{workspace}/{name}")
        docs = spark.read.parquet(f"{workspace}/{name}")
    return docs
