import hashlib
import math

import pytest

from shelfpulse.llm.queries import substring_dedup
from shelfpulse.llm.repeated_passages import remove_repeated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    mutate_text,
    generate_text,
    sample_rows,
    with_conflicting_columns,
    words_of,
)
from tests.support import (
    assert_distributed,
    assert_rows_equal,
    data_dir,
    create_df,
    get_query_plan,
)


def brute_force(rows, window):
    """Return (doc_id, word count, removed word count, remaining text) for each row."""
    first_rank_by_ngram, result = {}, []
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    for rank, doc_id, text in sorted(ranked, key=lambda row: row[0]):
        words, removed_indices = words_of(text), set()
        for start in range(len(words) - window + 1):
            if (
                first_rank_by_ngram.setdefault(
                    " ".join(words[start : start + window]), rank
                )
                < rank
            ):
                removed_indices.update(range(start, start + window))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, len(words), len(removed_indices), remaining_text))
    return result


def summary(cleaned_df):
    rows = cleaned_df.collect()
    return [
        (row.doc_id, row.n_words, row.n_removed, " ".join(words_of(row.text)))
        for row in rows
    ]


def hash_texts(rows):
    return [(*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in rows]


def test_sample_corpus_matches_brute_force_and_reuses_shuffle(spark, no_broadcasts):
    result = substring_dedup(spark, data_dir("sf0.01"))
    assert_rows_equal(
        result, hash_texts(brute_force(sample_rows("documents", "doc_id", "text"), 50))
    )
    assert_distributed(result)
    assert "ReusedExchange" in get_query_plan(result)


@pytest.mark.parametrize(
    "window, gram, bucket_windows", [(50, 8, 200), (12, 3, 100), (1, 8, 5000)]
)
def test_deduplicates_skewed_passages_split_across_buckets(
    spark, window, gram, bucket_windows
):
    passage = generate_text(70, 1)
    texts = [
        f"{generate_text(seed % 9, seed)} {passage} {generate_text(20, seed + 500)}"
        for seed in range(60)
    ]
    texts += [mutate_text(generate_text(200, 2), 2, seed) for seed in range(20)] + [
        generate_text(90, 3)
    ] * 40
    texts += [generate_text(120, seed, vocabulary=2) for seed in range(20)] + [
        "la " * 3000,
        "la " * 55,
    ]
    rows = [((i * 37) % 211, text) for i, text in enumerate(texts)]
    cleaned_df = remove_repeated_passages(
        create_df(spark, rows, DOCUMENTS_SCHEMA), window, gram, bucket_windows
    )
    assert_rows_equal(summary(cleaned_df), brute_force(rows, window))


def test_preserves_whitespace_in_remaining_text(spark):
    docs = make_documents(
        spark, ["a b c", "Title\n\na  b\tc end,\n a b", "A b c", "x y z x y z"]
    )
    cleaned_rows = remove_repeated_passages(docs, window=3).orderBy("doc_id").collect()
    assert [row.text for row in cleaned_rows] == [
        "a b c",
        "Title\n\nend,\n a b",
        "A b c",
        "x y z x y z",
    ]
    assert [list(map(tuple, row.removed)) for row in cleaned_rows] == [
        [],
        [(1, 4)],
        [],
        [],
    ]


def test_handles_edge_case_rows(spark, tmp_path):
    long_text = generate_text(80_000, 1)
    short_text = generate_text(50, 2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"\n{long_text[-2000:]}\r\n ",
        short_text,
    ]
    texts.append(short_text.rpartition(" ")[0])
    rows = [
        *enumerate(texts),
        (16, short_text),
        (16, "other"),
        (None, short_text),
        (30, short_text),
        (30, short_text),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA), "spans")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        substring_dedup(spark, str(tmp_path)), hash_texts(brute_force(rows, 50))
    )


def test_handles_null_text_and_empty_input(spark):
    assert_rows_equal(
        remove_repeated_passages(make_documents(spark, [None])), [(0, None, 0, 0, [])]
    )
    assert remove_repeated_passages(make_documents(spark, [])).collect() == []
