import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from shelfpulse.llm.corpus import read_corpus_table
from shelfpulse.llm.examples import (
    SampleLimits,
    TrainingSchedule,
    SparseRows,
    sample_labelled_documents,
)
from shelfpulse.llm.quality import (
    FtrlSettings,
    fit_ftrl,
    filter_documents_by_quality,
    score_quality,
    train_quality_model,
)
from shelfpulse.llm.queries import quality_scores, toxicity_scores
from shelfpulse.llm.toxicity import (
    FactorizationSettings,
    vectorise_texts,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, data_dir, create_df, get_query_plan

LABELS_SCHEMA = "doc_id long, label int"
QUERIES = [(quality_scores, "quality", 3, 1), (toxicity_scores, "toxic", 5, 0)]
CLASSIFIERS = [
    (train_quality_model, score_quality),
    (train_toxicity_model, score_toxicity),
]


@pytest.mark.parametrize("query, label, folds, fold", QUERIES)
def test_held_out_accuracy_overall_and_per_class(spark, query, label, folds, fold):
    scores = query(spark, data_dir("sf0.1"))
    assert "Exchange" not in get_query_plan(scores)
    rows = scores.join(
        read_corpus_table(spark, data_dir("sf0.1"), "labels"), "doc_id"
    ).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % folds == fold) for r in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert np.mean([row.predicted == row[label] for row in held_out_rows]) >= 0.98
    # Some low-quality documents are labelled toxic although no toxic words remain in the text.
    reliable_rows = [
        row
        for row in held_out_rows
        if not (label == "toxic" and row.toxic and not row.quality)
    ]
    for expected in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == expected
                    for row in reliable_rows
                    if row[label] == expected
                ]
            )
            >= 0.95
        )


@pytest.mark.parametrize("query, label, folds, fold", QUERIES)
def test_held_out_labels_and_metadata_do_not_affect_scores(
    spark, tmp_path, query, label, folds, fold
):
    corpus_dir = data_dir("sf0.001")
    flipped_label = expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    labels = read_corpus_table(spark, corpus_dir, "labels").withColumn(
        label, flipped_label
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = (
        read_corpus_table(spark, corpus_dir, "documents")
        .drop("lang", "source")
        .repartition(3)
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(query(spark, str(tmp_path)), query(spark, corpus_dir))


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_handles_edge_case_rows(spark, train, score):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(150_000, 1)]),
        (3, "one"),
        (None, "one"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA), "score")
    labels = [
        (0, 1),
        (1, 0),
        (3, 1),
        (3, 1),
        (4, None),
        (5, 7),
        (7, 0),
        (99, 1),
        (None, 1),
    ]
    scored_rows = score(
        docs, train(docs, create_df(spark, labels, LABELS_SCHEMA))
    ).collect()
    assert_rows_equal([row[:2] for row in scored_rows], rows)
    assert all(0 <= row.score <= 1 and row.label == "mine" for row in scored_rows)
    assert len({row.score for row in scored_rows if not (row.text or "").strip()}) == 1
    assert len({row.score for row in scored_rows if row.text == "one"}) == 1


@pytest.mark.parametrize("train, score", CLASSIFIERS)
def test_handles_empty_tables(spark, train, score):
    model = train(make_documents(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert score(make_documents(spark, []), model).collect() == []
    assert_rows_equal(
        score(make_documents(spark, ["any text"]), model), [(0, "any text", 0.5)]
    )


def test_sample_respects_row_and_byte_limits(spark):
    docs = make_documents(spark, [f"{doc_id:010}" for doc_id in range(100)])
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(1000)], LABELS_SCHEMA
    )
    for limits, expected_count in (
        (SampleLimits(rows=30), 30),
        (SampleLimits(text_bytes=125), 12),
    ):
        assert (
            sample_labelled_documents(docs.union(docs), labels, limits).count()
            == expected_count
        )


def test_filter_drops_low_quality_documents_and_preserves_columns(spark):
    # Synthetic low-quality documents consist of one repeated word.
    texts = [
        generate_text(40, seed) if seed % 2 else f"w{seed} " * 40 for seed in range(200)
    ]
    docs = with_conflicting_columns(make_documents(spark, texts), "score")
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(100)], LABELS_SCHEMA
    )
    filtered_docs = filter_documents_by_quality(docs, train_quality_model(docs, labels))
    assert get_query_plan(filtered_docs).count("ArrowEvalPython") == 1
    assert_rows_equal(filtered_docs, docs.filter("doc_id % 2 = 1"))


def test_single_ftrl_step_produces_expected_weights():
    row = SparseRows(np.array([3, 5]), np.array([1.0, 0.1]), np.array([2]))
    settings = FtrlSettings(
        alpha=0.5, beta=1, l1=0.1, l2=1, schedule=TrainingSchedule(1, 1, 1)
    )
    model = fit_ftrl(row, np.array([1.0]), settings)
    assert model.weights[3] == pytest.approx((0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1))
    assert np.flatnonzero(model.weights).tolist() == [3]


def generate_toxicity_examples(spark, num_examples, seed):
    """Generate documents whose labels depend only on the interaction between two terms.

    The pairs "rude"/"folk" and "kind"/"thugs" are toxic; the other two combinations are not.
    """
    rng, texts, labels = random.Random(seed), [], []
    for _ in range(num_examples):
        has_rude = rng.random() < 0.5
        has_folk = rng.random() < 0.5
        filler = generate_text(12, rng.randrange(10**9), 200)
        texts.append(
            f"{'rude' if has_rude else 'kind'} {filler} {'folk' if has_folk else 'thugs'}"
        )
        labels.append(int(has_rude == has_folk))
    return make_documents(spark, texts), create_df(
        spark, enumerate(labels), LABELS_SCHEMA
    )


def test_latent_factors_learn_interactions_that_linear_weights_miss(spark):
    held_out_docs, labels = generate_toxicity_examples(spark, 500, 2)

    def compute_accuracy(factors):
        settings = FactorizationSettings(factors)
        model = train_toxicity_model(
            *generate_toxicity_examples(spark, 1500, 1), settings=settings
        )
        rows = score_toxicity(held_out_docs, model).join(labels, "doc_id").collect()
        return np.mean([(row.score >= 0.5) == row.label for row in rows])

    assert compute_accuracy(factors=0) < 0.6 and compute_accuracy(factors=8) > 0.97


def test_score_sums_all_pairwise_term_interactions(spark):
    model = train_toxicity_model(*generate_toxicity_examples(spark, 100, 1))
    row = vectorise_texts(pa.array(["rude w1 w2 w2 folk"]), model.terms)
    vectors = model.factors[row.features] * row.unit_values()[:, None]
    interaction_sum = np.triu(vectors @ vectors.T, 1).sum()
    margin = model.bias + model.weights[row.features] @ row.values + interaction_sum
    assert model.forward(row)[0] == pytest.approx(1 / (1 + np.exp(-margin)), rel=1e-4)


def test_detects_toxic_term_at_end_of_long_text(spark):
    # "grumph" is a made-up insult.
    texts = [
        generate_text(30, seed) + " grumph" * (seed % 4 == 0) for seed in range(300)
    ]
    labels = create_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(300)], LABELS_SCHEMA
    )
    model = train_toxicity_model(make_documents(spark, texts), labels)
    long_docs = make_documents(
        spark, [generate_text(50_000, 1), generate_text(50_000, 1) + " Grumph!"]
    )
    assert [row.score >= 0.5 for row in score_toxicity(long_docs, model).collect()] == [
        False,
        True,
    ]
