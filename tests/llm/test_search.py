import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfpulse.llm.queries import bm25_top_k
from shelfpulse.llm.search import build_index, search
from shelfpulse.llm.wand import (
    Queries,
    Shard,
    TopK,
    build_inverted_shard,
    extract_terms,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df

QUERIES_SCHEMA = "query_id long, text string"


def terms(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", ascii_lower(text))


def brute_force(docs, queries, k):
    postings = defaultdict(list)
    doc_lengths = [len(terms(text)) for _, text in docs]
    avg_doc_length = sum(doc_lengths) / len(docs)
    for doc_index, (_, text) in enumerate(docs):
        length_norm = 1.2 * (0.25 + 0.75 * doc_lengths[doc_index] / avg_doc_length)
        for term, tf in Counter(terms(text)).items():
            postings[term].append((doc_index, tf * 2.2 / (tf + length_norm)))
    hits = []
    for query_id, text in queries:
        scores = Counter()
        for term in set(terms(text)):
            doc_freq = len(postings[term])
            for doc_index, impact in postings[term]:
                scores[doc_index] += (
                    math.log1p((len(docs) - doc_freq + 0.5) / (doc_freq + 0.5)) * impact
                )
        top_k = sorted(
            (-round(score, 6), docs[doc_index][0])
            for doc_index, score in scores.items()
        )[:k]
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
        ]
    return hits


def run_search(spark, index_dir, docs, queries, k, shard_bytes=1 << 23, **options):
    build_index(
        with_conflicting_columns(create_df(spark, docs, DOCUMENTS_SCHEMA), "terms"),
        index_dir,
        shard_bytes,
    )
    return search(
        with_conflicting_columns(create_df(spark, queries, QUERIES_SCHEMA)),
        index_dir,
        k,
        **options,
    )


def test_sample_corpus_matches_brute_force(spark):
    docs = sample_rows("documents", "doc_id", "text")
    queries = [row for row in docs if row[0] % 50 == 0]
    assert_rows_equal(
        bm25_top_k(spark, data_dir("sf0.01")), brute_force(docs, queries, 10)
    )


def test_top_k_is_exact_across_shards_and_query_blocks(spark, tmp_path):
    rng = random.Random(1)

    def generate_skewed_text(num_words):
        return " ".join(f"t{int(rng.paretovariate(0.4))}" for _ in range(num_words))

    docs = [
        (n, generate_skewed_text(rng.randrange(60)) if n % 3 else "t1 t2 tied")
        for n in range(3000)
    ]
    queries = [(n, generate_skewed_text(1 + n)) for n in range(40)] + [(99, "tied")]
    index_dir = str(tmp_path / "index")
    build_index(
        create_df(spark, docs, DOCUMENTS_SCHEMA).repartition(3),
        index_dir,
        shard_bytes=100_000,
    )
    assert spark.read.parquet(f"{index_dir}/shards").count() > 6
    hits = search(
        create_df(spark, queries, QUERIES_SCHEMA), index_dir, 5, block_terms=300
    )
    assert_rows_equal(hits, brute_force(docs, queries, 5))


def test_handles_edge_case_rows(spark, tmp_path):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, "one " * 70_000, generate_text(50_000, 1), "?!"]),
        (3, "one"),
    ]
    queries = [*docs[:-1], (50, "unknown")]
    null_id_rows = [(None, "one")]
    hits = run_search(
        spark,
        str(tmp_path),
        docs + null_id_rows,
        queries + queries[:5] + null_id_rows,
        20,
        1,
    )
    assert_rows_equal(hits, brute_force(docs, queries, 20))


@pytest.mark.parametrize(
    "docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, "")], [(1, "")])]
)
def test_empty_documents_or_queries_return_no_hits(spark, tmp_path, docs, queries):
    assert run_search(spark, str(tmp_path), docs, queries, 3).collect() == []


def test_wand_skips_blocks_without_pivot():
    texts = [
        f"common {generate_text(20, seed)}" + " rare" * (seed % 1000 == 0)
        for seed in range(5000)
    ]
    shard_row = pa.scalar(
        build_inverted_shard(np.arange(5000), *extract_terms(pa.array(texts)))
    )
    term_hashes, term_counts = extract_terms(pa.array(["rare common"]))
    queries = Queries(
        term_counts, np.arange(2), pd.Index(term_hashes), np.array([7, 0.1])
    )
    top_k = TopK(1, 3)
    assert Shard(shard_row, queries, 1.2, 0.75, 21).search(top_k) <= 3
    assert top_k.doc_ids.tolist() == [[0, 1000, 2000]]
