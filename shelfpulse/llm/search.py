"""Exact BM25 top-k search over a sharded inverted index.

Each task indexes its own partition, so postings are never shuffled. Term and length statistics
are aggregated across all shards, so per-shard scores are comparable and merge exactly. Queries
are broadcast in blocks of bounded size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    avg,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    floor,
    inline,
    log1p,
    posexplode,
    size,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.arrays import flatten_list_array, to_list_array
from shelfpulse.llm.frames import with_text_columns
from shelfpulse.llm.texts import split_batches
from shelfpulse.llm.wand import (
    MAX_SHARD_DOCUMENTS,
    SHARD_COLUMNS,
    Queries,
    Shard,
    TopK,
    build_inverted_shard,
    extract_terms,
)
from shelfpulse.operators.ordered import with_running_aggregates, sum_before
from shelfpulse.sources.workspace import checkpoint, new_workspace

_HITS_SCHEMA = "query_id long, rank int, doc_id long, score double"
_LISTS_PER_MERGE = 1024


def build_index(docs: DataFrame, index_dir: str, shard_bytes: int = 1 << 23) -> None:
    """Write an inverted index to a new ``index_dir`` as Parquet tables ``shards`` and ``lexicon``.

    A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased, and is
    identified by a 64-bit hash. Each shard covers about ``shard_bytes`` of text.

    A null or empty text counts as a document of length 0. Duplicate rows are indexed separately,
    rows with a null id are dropped, and other columns are ignored. Empty input produces an empty
    index.
    """
    schema = to_arrow_schema(StructType.fromDDL(SHARD_COLUMNS))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, shard_bytes):
            for shard in pa.table(batch).to_batches(MAX_SHARD_DOCUMENTS):
                term_chunks = zip(
                    *(extract_terms(chunk["text"]) for chunk in split_batches([shard]))
                )
                row = build_inverted_shard(
                    shard["doc_id"].to_numpy(), *map(np.concatenate, term_chunks)
                )
                yield pa.RecordBatch.from_pylist([row], schema)

    texts = docs.select(col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    texts.mapInArrow(build_shards, SHARD_COLUMNS).write.parquet(
        f"{index_dir}/shards", compression="zstd"
    )
    shards = docs.sparkSession.read.parquet(f"{index_dir}/shards")
    posting_counts = shards.select(inline(arrays_zip("terms", "list_sizes")))
    lexicon = posting_counts.groupBy(col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("holders")
    )
    lexicon.write.parquet(f"{index_dir}/lexicon")


def search(
    queries: DataFrame,
    index_dir: str,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_terms: int = 1 << 20,
) -> DataFrame:
    """Return the top ``k`` documents in ``index_dir`` for each query (``query_id``, ``text``).

    The output has ``query_id``, a one-based ``rank``, ``doc_id`` and ``score``. Each distinct
    query term counts once, with IDF weight ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Scores are
    rounded to six decimal places and ties are broken by the smaller id. The index is scanned once
    per query block. A block's terms plus results exceed ``block_terms`` by less than one query.

    Only documents that contain a query term match, so a null or empty query returns no hits. Rows
    with the same id form one query, rows with a null id are dropped, and other columns are ignored.
    """
    if k < 1:
        raise ValueError("A search returns at least one document")
    spark = queries.sparkSession
    shards = spark.read.parquet(f"{index_dir}/shards")
    doc_lengths = shards.select(explode("lengths").alias("length"))
    num_docs, avg_doc_length = doc_lengths.agg(count("*"), avg("length")).first()
    weighted_queries = _weight_query_terms(
        queries, spark.read.parquet(f"{index_dir}/lexicon"), num_docs
    )

    workspace = new_workspace(spark, "search")
    running_aggs = {"load": sum_before(size("terms") + k)}
    blocks = with_running_aggregates(
        weighted_queries, [], ["query_id"], running_aggs
    ).selectExpr(
        "query_id", "terms.term", "terms.weight", f"load DIV {block_terms} AS block"
    )
    blocks.write.partitionBy("block").parquet(f"{workspace}/queries")
    blocks = spark.read.schema(blocks.schema).parquet(f"{workspace}/queries")
    for block_id in range((blocks.agg(F.max("block")).first()[0] or 0) + 1):
        block_broadcast = _broadcast_block(blocks.where(col("block") == block_id))
        hits = _merge_top_k(
            _top_k_per_partition(
                shards, block_broadcast, k, (k1, b, avg_doc_length or 1)
            ),
            k,
        )
        hits.write.mode("append").parquet(f"{workspace}/hits")
        block_broadcast.destroy()
    return spark.read.schema(_HITS_SCHEMA).parquet(f"{workspace}/hits")


def _weight_query_terms(
    queries: DataFrame, lexicon: DataFrame, num_docs: int
) -> DataFrame:
    """Return each query's ``terms`` with their IDF weights, dropping out-of-vocabulary terms."""
    texts = queries.select(col("query_id").cast("long"), "text").where(
        "query_id IS NOT NULL"
    )
    hashed = with_text_columns(
        texts, lambda text: [to_list_array(*extract_terms(text))], "terms array<long>"
    )
    idf = log1p((num_docs - col("holders") + 0.5) / (col("holders") + 0.5))
    return checkpoint(
        hashed.select("query_id", explode(array_distinct("terms")).alias("term"))
        .join(lexicon, "term")
        .groupBy("query_id")
        .agg(collect_set(struct("term", idf.alias("weight"))).alias("terms"))
    )


def _broadcast_block(queries: DataFrame) -> Broadcast:
    """Broadcast a query block as a tuple of its query ids followed by the ``Queries`` fields."""
    block = queries.toArrow()
    term_hashes, term_counts = flatten_list_array(block["term"])
    vocabulary, first_indices, term_ids = np.unique(
        term_hashes, return_index=True, return_inverse=True
    )
    weights = flatten_list_array(block["weight"])[0][first_indices]
    return queries.sparkSession.sparkContext.broadcast(
        (
            block["query_id"].to_numpy(),
            term_counts,
            term_ids.astype(np.int32),
            pd.Index(vocabulary),
            weights,
        )
    )


def _top_k_per_partition(
    shards: DataFrame, block_broadcast: Broadcast, k: int, bm25_params: tuple
) -> DataFrame:
    """Return the top-k ``hits`` per partition and query.

    Score thresholds carry over between the shards of a partition.
    """

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, *fields = block_broadcast.value
        queries = Queries(*fields)
        top_k = TopK(len(query_ids), k)
        for batch in batches:
            for row in batch.to_struct_array():
                Shard(row, queries, *bm25_params).search(top_k)
        is_hit = top_k.scores >= 0
        hits = pa.record_batch(
            {"loss": -top_k.scores[is_hit], "doc_id": top_k.doc_ids[is_hit]}
        )
        hit_lists = to_list_array(hits.to_struct_array(), is_hit.sum(axis=1))
        yield pa.record_batch({"query_id": query_ids, "hits": hit_lists}).filter(
            is_hit[:, 0]
        )

    output_schema = "query_id long, hits array<struct<loss double, doc_id long>>"
    return shards.mapInArrow(search_shards, output_schema)


def _merge_top_k(partition_hits: DataFrame, k: int) -> DataFrame:
    """Merge per-partition top-k lists in two stages to avoid collecting all of a query's lists."""

    def top_k_agg() -> Column:
        return F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")

    return (
        partition_hits.withColumn(
            "branch", floor(spark_partition_id() / _LISTS_PER_MERGE)
        )
        .groupBy("query_id", "branch")
        .agg(top_k_agg())
        .groupBy("query_id")
        .agg(top_k_agg())
        .select("query_id", posexplode("hits"))
        .selectExpr(
            "query_id", "pos + 1 AS rank", "col.doc_id", "abs(col.loss) AS score"
        )
    )
