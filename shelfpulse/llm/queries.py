"""Predefined queries that run each operator on a full table in a data directory.

When an operator outputs text or tokens, the query returns a digest instead, so two runs can be
compared without storing a second copy of the corpus.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from shelfpulse.llm.corpus import (
    MIX_TARGET,
    SEQUENCE_TOKENS,
    read_labels,
    read_corpus_table,
    get_tokenizer_path,
)
from shelfpulse.llm.embedding_duplicates import cluster_embedding_duplicates
from shelfpulse.llm.mixing import mix_sources
from shelfpulse.llm.near_duplicates import cluster_near_duplicates
from shelfpulse.llm.packing import pack_documents, explode_pieces
from shelfpulse.llm.quality import score_quality, train_quality_model
from shelfpulse.llm.repeated_passages import remove_repeated_passages
from shelfpulse.llm.search import build_index, search
from shelfpulse.llm.secret_scan import BASE_RULES, scan_secrets
from shelfpulse.llm.sharding import assign_hilbert_shards
from shelfpulse.llm.signatures import MinHash
from shelfpulse.llm.toxicity import score_toxicity, train_toxicity_model
from shelfpulse.sources.workspace import new_workspace


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85 percent Jaccard similarity of 5-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(percent=85)
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity of 0.98."""
    return cluster_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), 0.98, within="label"
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document occurrence in a temperature-sampled mix, with its epoch and position."""
    mix = mix_sources(read_corpus_table(spark, data_dir, "documents"), MIX_TARGET)
    return mix.select("doc_id", "source", "n_tokens", "epoch", "position")


def bm25_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches for every 50th document, including self-matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    index_path = new_workspace(spark, "index")
    build_index(docs, index_path)
    queries = docs.filter("doc_id % 50 = 0").selectExpr("doc_id AS query_id", "text")
    return search(queries, index_path, k=10)


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and a CRC of its token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pieces = explode_pieces(pack_documents(docs, get_tokenizer_path(), SEQUENCE_TOKENS))
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size, clustered by metadata."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(_text_or_empty())
    )
    return assign_hilbert_shards(
        docs, 40, ["source", "lang", "n_chars"], balance="bytes"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 50-word passages; return word counts and a digest of each remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), window=50
    )
    normalised_text = trim(regexp_replace(_text_or_empty(), r"\s\s+|[\t-\r]", " "))
    digest = sha2(normalised_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    is_held_out = _fold_id(5) == 0
    return _train_and_score(
        spark, data_dir, "toxic", is_held_out, train_toxicity_model, score_toxicity
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a digest for base kinds."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out a third of the labels from training."""
    is_held_out = _fold_id(3) == 1
    return _train_and_score(
        spark, data_dir, "quality", is_held_out, train_quality_model, score_quality
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _fold_id(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds


def _train_and_score(
    spark: SparkSession,
    data_dir: str,
    label: str,
    is_held_out: Column,
    train_fn: Callable,
    score_fn: Callable,
) -> DataFrame:
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_fn(docs, read_labels(spark, data_dir, label).filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return score_fn(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )
