import math
from collections import Counter

import pytest

from shelfpulse.llm.mixing import MixTarget, mix_sources, compute_source_weights
from shelfpulse.llm.queries import temperature_mix
from tests.llm.support import (
    EDGE_CASE_TEXTS,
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

SOURCE_DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCE_SIZES = {"web": 90_000, "books": 9000, None: 1000}
ROWS = [
    (doc_id, generate_text(5 + doc_id % 11, doc_id), source)
    for doc_id, source in enumerate(["web"] * 900 + ["books"] * 200 + [None] * 50)
]


def weights_for(spark, target, source_sizes=SOURCE_SIZES):
    sources_df = create_df(spark, source_sizes.items(), "source string, tokens long")
    return {
        row.source: row for row in compute_source_weights(sources_df, target).collect()
    }


def normalized_entropy(weights):
    return -sum(
        w / sum(weights) * math.log(w / sum(weights), len(weights)) for w in weights
    )


def tokens_by_source(pairs):
    totals = Counter()
    for source, token_count in pairs:
        totals[source] += token_count
    return totals


def test_exponent_achieves_target_entropy(spark):
    rows = weights_for(spark, MixTarget(entropy=0.8, max_epochs=100))
    assert normalized_entropy([row.weight for row in rows.values()]) == pytest.approx(
        0.8, abs=1e-6
    )
    assert rows["web"].weight / rows["books"].weight == pytest.approx(
        10 ** rows["web"].exponent
    )


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = weights_for(spark, MixTarget(entropy=0.99, max_epochs=3, budget=0.5))
    assert rows[None].quota == 3000
    assert sum(row.quota for row in rows.values()) == pytest.approx(50_000, abs=2)


def test_mix_target_boundary_values(spark):
    assert weights_for(spark, MixTarget(entropy=0.1))["web"].exponent == 1
    assert weights_for(spark, MixTarget(entropy=1, max_epochs=100))["web"].exponent == 0
    assert weights_for(spark, MixTarget(), {"only": 7, "blank": 0})["only"].quota == 7
    with pytest.raises(ValueError):
        MixTarget(max_epochs=1, budget=2)


def test_mix_meets_quotas_and_interleaves_sources_evenly(spark, any_slicing):
    target = MixTarget(entropy=0.95, max_epochs=3.5)
    input_tokens = tokens_by_source(
        (source, len(words_of(text))) for _, text, source in ROWS
    )
    source_weights = weights_for(spark, target, input_tokens)
    mixed_rows = mix_sources(
        create_df(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA), target, block_tokens=100
    ).collect()
    output_tokens = tokens_by_source((row.source, row.n_tokens) for row in mixed_rows)
    first_quarter_tokens = tokens_by_source(
        (row.source, row.n_tokens) for row in mixed_rows if row.position < 0.25
    )
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    assert len({(row.doc_id, row.epoch) for row in mixed_rows}) == len(mixed_rows)
    for source, row in source_weights.items():
        assert (
            abs(output_tokens[source] - row.quota) <= 8
            and abs(first_quarter_tokens[source] - row.quota / 4) <= 8
        )
        epochs = row.quota / row.tokens
        counts = {
            doc_counts[doc_id] for doc_id, _, doc_source in ROWS if doc_source == source
        }
        assert counts == {math.floor(epochs), math.ceil(epochs)}


def test_sampling_depends_on_seed_not_partitioning(spark, no_broadcasts):
    docs = create_df(spark, ROWS, SOURCE_DOCUMENTS_SCHEMA)
    mixed_rows = mix_sources(docs, block_tokens=100).collect()
    assert_rows_equal(mix_sources(docs.repartition(5), block_tokens=100), mixed_rows)
    reseeded_rows = mix_sources(docs, block_tokens=100, seed=1).collect()
    assert {row.doc_id for row in reseeded_rows} != {row.doc_id for row in mixed_rows}


def test_handles_edge_case_rows(spark):
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, generate_text(100_000, 1)])
    ]
    rows += [rows[3], (None, "no id", None), (99, "", "blank")]
    docs = with_conflicting_columns(
        create_df(spark, rows, SOURCE_DOCUMENTS_SCHEMA), "position"
    )
    mixed_df = mix_sources(docs)
    assert set(mixed_df.columns) == {*docs.columns, "n_tokens"}
    expected = [
        (*row, len(words_of(row[1])), "mine", 0) for row in rows if words_of(row[1])
    ]
    assert_rows_equal(
        mixed_df.select("doc_id", "text", "source", "n_tokens", "block", "epoch"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(create_df(spark, [], SOURCE_DOCUMENTS_SCHEMA)).collect() == []


def test_rebalances_sample_corpus_without_python_udfs(spark):
    mixed_df = temperature_mix(spark, data_dir("sf0.01"))
    assert_distributed(mixed_df)
    assert "Python" not in get_query_plan(mixed_df) and "Arrow" not in get_query_plan(
        mixed_df
    )
    rows = sample_rows("documents", "source", "text")
    input_tokens = tokens_by_source(
        (source, len(words_of(text))) for source, text in rows
    )
    output_tokens = tokens_by_source(mixed_df.select("source", "n_tokens").collect())
    assert normalized_entropy(output_tokens.values()) > normalized_entropy(
        input_tokens.values()
    )
    assert output_tokens.total() == pytest.approx(input_tokens.total(), rel=0.02)
