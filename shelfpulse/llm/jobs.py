"""Job entry points for the operators. Models, indexes and shards are written to new directories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from shelfpulse.llm.corpus import SEQUENCE_TOKENS
from shelfpulse.llm.embedding_duplicates import cluster_embedding_duplicates
from shelfpulse.llm.examples import SampleLimits
from shelfpulse.llm.mixing import MixTarget, mix_sources
from shelfpulse.llm.near_duplicates import drop_near_duplicates
from shelfpulse.llm.packing import pack_documents
from shelfpulse.llm.quality import (
    QualityModel,
    filter_documents_by_quality,
    train_quality_model,
)
from shelfpulse.llm.repeated_passages import remove_repeated_passages
from shelfpulse.llm.search import build_index, search
from shelfpulse.llm.secret_scan import redact_secrets, scan_secrets
from shelfpulse.llm.sharding import assign_hilbert_shards, write_shards
from shelfpulse.llm.signatures import MinHash
from shelfpulse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from shelfpulse.sources.locations import Location, read_table


def drop_copies(
    spark: SparkSession, docs: Location, method: MinHash = MinHash()
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest-id document in each cluster."""
    return drop_near_duplicates(read_table(spark, docs), method)


def group_embeddings(
    spark: SparkSession,
    embeddings: Location,
    cosine: float = 0.98,
    within: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings and flag the one to keep in each cluster."""
    return cluster_embedding_duplicates(read_table(spark, embeddings), cosine, within)


def cut_repeats(spark: SparkSession, docs: Location, window: int = 50) -> DataFrame:
    """Remove passages that also appear in a document with a lower id."""
    return remove_repeated_passages(read_table(spark, docs), window)


def train_quality(
    spark: SparkSession,
    docs: Location,
    labels: Location,
    model: str,
    label: str = "quality",
    bounds: SampleLimits = SampleLimits(),
) -> None:
    """Train and save a document quality classifier."""
    classifier = train_quality_model(
        read_table(spark, docs), _read_labels(spark, labels, label), bounds
    )
    classifier.save(spark, model)


def keep_good(
    spark: SparkSession, docs: Location, model: str, threshold: float = 0.5
) -> DataFrame:
    """Filter documents by their score from a saved quality model."""
    return filter_documents_by_quality(
        read_table(spark, docs), QualityModel.load(spark, model), threshold
    )


def train_toxicity(
    spark: SparkSession,
    docs: Location,
    labels: Location,
    model: str,
    label: str = "toxic",
    bounds: SampleLimits = SampleLimits(),
) -> None:
    """Train and save a toxicity classifier."""
    classifier = train_toxicity_model(
        read_table(spark, docs), _read_labels(spark, labels, label), bounds
    )
    classifier.save(spark, model)


def rate_toxicity(spark: SparkSession, docs: Location, model: str) -> DataFrame:
    """Score each document with a saved toxicity model."""
    return score_toxicity(read_table(spark, docs), ToxicityModel.load(spark, model))


def find_secrets(spark: SparkSession, docs: Location) -> DataFrame:
    """List the kind and position of each detected secret without exposing its value."""
    return scan_secrets(read_table(spark, docs)).select("doc_id", inline("secrets"))


def redact(spark: SparkSession, docs: Location) -> DataFrame:
    """Replace each detected secret with a redaction marker."""
    return redact_secrets(read_table(spark, docs))


def mix(
    spark: SparkSession, docs: Location, target: MixTarget = MixTarget(), seed: int = 0
) -> DataFrame:
    """Rebalance the sources with temperature sampling."""
    return mix_sources(read_table(spark, docs), target, seed=seed)


def pack(
    spark: SparkSession,
    docs: Location,
    tokenizer: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return pack_documents(read_table(spark, docs), tokenizer, capacity, end_id)


def shard(
    spark: SparkSession,
    docs: Location,
    output: str,
    shards: int,
    dimensions: Sequence[str],
    balance: str = "bytes",
) -> None:
    """Write the documents as balanced shards, clustered for data skipping on every dimension."""
    sharded = assign_hilbert_shards(
        read_table(spark, docs), shards, dimensions, balance=balance
    )
    write_shards(sharded, output)


def index_corpus(spark: SparkSession, docs: Location, index: str) -> None:
    """Build the inverted index used for search."""
    build_index(read_table(spark, docs), index)


def search_corpus(
    spark: SparkSession, queries: Location, index: str, k: int = 10
) -> DataFrame:
    """Return the top-k indexed documents for each query, ranked by BM25."""
    return search(read_table(spark, queries), index, k)


def _read_labels(spark: SparkSession, labels: Location, label_col: str) -> DataFrame:
    return read_table(spark, labels).select("doc_id", col(label_col).alias("label"))
