from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfpulse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from shelfpulse.llm.queries import minhash_near_dedup
from shelfpulse.llm.signatures import MinHash
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    ascii_lower,
    generate_text,
    count_shuffled_rows,
    sample_rows,
    reference_connected_components,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_distributed,
    assert_rows_equal,
    data_dir,
    create_df,
    collect_stage_metrics,
)


def brute_force(rows, threshold_percent):
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in rows:
        words = words_of(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    pairs = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def test_sample_corpus_matches_brute_force(spark):
    result = minhash_near_dedup(spark, data_dir("sf0.01"))
    assert_distributed(result)
    assert_rows_equal(
        result, brute_force(sample_rows("documents", "doc_id", "text"), 85)
    )


@pytest.mark.parametrize("block_shingles", [1 << 19, 4000])
def test_dense_clusters_chains_and_near_misses_across_block_sizes(
    spark, block_shingles
):
    base = generate_text(150, 1)
    chain = [generate_text(200, 2)]
    for seed in range(40):
        chain.append(mutate_text(chain[-1], 2, seed))
    variants = [mutate_text(base, 1 + seed % 5, seed) for seed in range(120)]
    derived_variants = [
        mutate_text(text, 1, 1000 + seed) for seed, text in enumerate(variants[::3])
    ]
    templated = [
        f"{generate_text(80, 3)} {generate_text(5 + seed, 100 + seed)}"
        for seed in range(30)
    ]
    texts = [
        *variants,
        *chain[::2],
        *derived_variants,
        *templated,
        *chain[1::2],
        *[base.upper()] * 100,
    ]
    result = cluster_near_duplicates(
        make_documents(spark, texts), MinHash(85), block_shingles
    )
    expected = brute_force(enumerate(texts), 85)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 150
    assert_rows_equal(result, expected)


@pytest.mark.parametrize("with_close_copies", [False, True])
def test_shuffle_scales_linearly_for_templated_documents(
    spark, no_broadcasts, with_close_copies
):
    def generate_templated_text(seed):
        suffix_words = 1 if with_close_copies and seed % 2 else 13
        return f"{generate_text(113 - suffix_words, 1)} {generate_text(suffix_words, seed, 10**9)}"

    def measure_shuffled_rows(count):
        docs = make_documents(spark, map(generate_templated_text, range(2, count)))
        return count_shuffled_rows(
            spark, lambda: cluster_near_duplicates(docs, MinHash(85), 1000).count()
        )

    assert measure_shuffled_rows(2000) < 4.4 * measure_shuffled_rows(500)


def test_shingle_sets_are_shuffled_once_without_broadcasts(spark, no_broadcasts):
    originals = [generate_text(10_000, seed) for seed in range(20)]
    docs = make_documents(
        spark, [*originals, *(mutate_text(text, 5, 0) for text in originals)]
    )
    stages = collect_stage_metrics(
        spark, lambda: cluster_near_duplicates(docs).collect()
    )
    text_bytes = 2 * sum(map(len, originals))
    shingle_bytes = 40 * 10_000 * 8
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 1.2 * (
        text_bytes + shingle_bytes
    )


def test_threshold_is_inclusive_and_similarity_uses_full_text(spark):
    words = generate_text(104, 4, 10**6).split()
    long_text = generate_text(60_000, 5)
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    texts += [
        long_text,
        mutate_text(long_text, 20, 6),
        long_text[:100_000] + generate_text(40_000, 7),
    ]
    result = cluster_near_duplicates(make_documents(spark, texts), MinHash(85)).orderBy(
        "doc_id"
    )
    assert [row.component_id for row in result.collect()] == [0, 0, 2, 3, 3, 5]


def test_handles_edge_case_rows(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "ONE", "école", "ÉCOLE"])
    )
    docs = with_conflicting_columns(
        create_df(spark, [*rows, rows[3], (None, "one")], DOCUMENTS_SCHEMA), "kept"
    )
    expected = brute_force(rows, 80)
    assert_rows_equal(
        cluster_near_duplicates(docs), [*expected, expected[3], (None, 1, None, True)]
    )

    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_rows_equal(
        deduped_df.select("doc_id"),
        [(None,), *((row[0],) for row in expected if row[3])],
    )


def test_rows_sharing_doc_id_are_treated_as_one_document(spark):
    text_a, text_b, unrelated_text = (generate_text(200, seed) for seed in range(3))
    rows = [
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (5, None),
        (8, unrelated_text),
        (9, mutate_text(text_b, 1, 0)),
    ]
    docs = create_df(spark, [*rows, (10, text_b)], DOCUMENTS_SCHEMA)
    clusters_df = cluster_near_duplicates(docs).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df, [(1, 1), (5, 1), (5, 1), (5, 1), (8, 8), (9, 1), (10, 1)]
    )


def test_keeps_longest_text_for_canonical_doc_id(spark):
    rows = [
        (None, 1),
        ("short", 1),
        (generate_text(50, 1), 1),
        ("", 1),
        (generate_text(50, 1), 2),
    ]
    assert_rows_equal(
        drop_near_duplicates(create_df(spark, rows, "text string, doc_id long")),
        [rows[2]],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents(spark, [])).collect() == []


def test_collisions_follow_binomial_distribution():
    minhash, texts = MinHash(shingle_words=1), []
    for seed in range(1000):
        words = [f"{seed}x{i}" for i in range(100)]
        texts += [" ".join(words[:90]), " ".join(words[10:])]
    signatures = np.array(minhash.sketch(pa.array(texts))["signature"].to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(64 * 0.8, abs=0.4)
    assert collisions.var() == pytest.approx(64 * 0.8 * 0.2, rel=0.15)
    assert collisions.min() > minhash.min_collisions()


def test_rejects_too_few_signature_coordinates():
    with pytest.raises(ValueError, match="cannot find"):
        MinHash(percent=30, coordinates=4).min_collisions()
