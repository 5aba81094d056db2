from collections import Counter

import pytest

import corpus_pipeline
from shelfpulse.llm.corpus import read_corpus_table
from tests.llm import test_near_duplicates, test_packing, test_secret_scan
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df

CORPUS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def run_stages(spark, docs, input_dir, output_dir):
    results, expected_dtypes = [], docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, input_dir).write.parquet(str(output_dir / name))
        docs = spark.read.parquet(str(output_dir / name))
        results.append(docs.collect())
    return results


@pytest.fixture
def unlabelled(spark, tmp_path):
    create_df(spark, [], LABELS_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    return str(tmp_path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    input_dir = data_dir("sf0.01")
    docs = read_corpus_table(spark, input_dir, "documents")
    filtered, deduped, redacted, mixed, pieces = run_stages(
        spark, docs, input_dir, tmp_path
    )

    filtered_ids = {row.doc_id for row in filtered}
    labels = sample_rows("labels", "doc_id", "quality")
    assert all((doc_id in filtered_ids) == quality for doc_id, quality in labels)

    clusters = test_near_duplicates.brute_force([row[:2] for row in filtered], 80)
    canonical_ids = {doc_id for doc_id, *_, is_canonical in clusters if is_canonical}
    assert canonical_ids < filtered_ids
    assert_rows_equal(deduped, [row for row in filtered if row.doc_id in canonical_ids])

    ids_with_secrets = {
        row.doc_id for row in deduped if test_secret_scan.brute_force(*row[:2])[-1]
    }
    changed = set(redacted) - set(deduped)
    assert (
        ids_with_secrets
        and ids_with_secrets <= {row.doc_id for row in changed}
        and len(redacted) == len(deduped)
    )
    assert all(
        "[REDACTED]" in row.text and row.n_chars == len(row.text) for row in changed
    )
    assert not any(test_secret_scan.brute_force(*row[:2])[-1] for row in redacted)

    assert set(mixed) < set(redacted) and set(Counter(mixed).values()) == {1, 2}

    expected = test_packing.expected_pieces([row[:2] for row in mixed], 2048)
    assert_rows_equal([(*row[:4], row.token_ids) for row in pieces], list(expected))
    assert max(test_packing.sequence_lengths(pieces)) == 2048


def test_handles_edge_case_rows_and_extra_columns(spark, tmp_path, unlabelled):
    texts = [*EDGE_CASE_TEXTS, generate_text(40_000, 1), "ONE"]
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    rows += [rows[3], (None, "no id", None, None, None)]
    docs = with_conflicting_columns(
        create_df(spark, rows, CORPUS_SCHEMA), "score", "secrets", "kept", "position"
    )
    *stage_outputs, pieces = run_stages(spark, docs, unlabelled, tmp_path)
    assert [len(rows) for rows in stage_outputs] == [11, 9, 9, 6]
    assert {value for row in stage_outputs[-1] for value in row[5:]} == {"mine"}
    assert {row.doc_id for row in pieces} == {3, 4, 5, 6, 7, None}


def test_empty_corpus_returns_no_rows(spark, unlabelled):
    create_df(spark, [], CORPUS_SCHEMA).write.parquet(f"{unlabelled}/documents.parquet")
    assert corpus_pipeline.run(spark, unlabelled).collect() == []
