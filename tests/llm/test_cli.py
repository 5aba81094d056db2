import re
import shlex

import pytest
from pyspark.sql.functions import explode, lit

from shelfpulse import cli
from shelfpulse.llm.cli import COMMANDS, build_corpus_parser
from shelfpulse.llm.corpus import read_labels, read_corpus_table, get_tokenizer_path
from shelfpulse.llm.quality import QualityModel, score_quality, train_quality_model
from shelfpulse.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from tests.llm.support import make_documents, mutate_text, generate_text
from tests.support import assert_rows_equal, data_dir, create_df
from tests.test_cli import README


@pytest.fixture
def run(spark, monkeypatch, tmp_path):
    """Return a function that runs a CLI command and reads the table at its last argument.

    Each ``@`` in the command expands to the test's temporary directory.
    """
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)

    def run_command(command):
        arguments = shlex.split(command.replace("@", f"{tmp_path}/"))
        cli.main(arguments, build_corpus_parser())
        return (
            spark.read.parquet(arguments[-1])
            if "index-corpus" not in arguments
            else None
        )

    return run_command


def test_corpus_pipeline_end_to_end(spark, run, tmp_path):
    # The password is a dummy test value.
    texts = [
        generate_text(100, 1),
        mutate_text(generate_text(100, 1), 3, 0),
        "my password=madeupvalue",
        generate_text(60, 1),
    ]
    docs = make_documents(spark, texts).withColumn("source", lit("web"))
    docs.write.parquet(f"{tmp_path}/raw")
    docs.selectExpr("doc_id AS query_id", "text").write.parquet(f"{tmp_path}/queries")

    assert_rows_equal(
        run("find-secrets --docs @raw --save-to @found"), [(2, "assign", 3, 23)]
    )
    deduplicated_docs = run("cut-repeats --docs @raw --window 60 --save-to @cut")
    assert_rows_equal(
        deduplicated_docs.filter("n_removed > 0").select("doc_id", "text"), [(3, "")]
    )
    run("drop-copies --docs @raw --percent 70 --save-to @single")
    redacted_docs = run("redact --docs @single --save-to @clean")
    assert_rows_equal(
        redacted_docs.drop("source"),
        [(0, texts[0]), (2, "my [REDACTED]"), (3, texts[3])],
    )

    assert run("mix --docs @clean --budget 2 --save-to @mix").count() == 6
    packed_sequences = run(
        f"pack --docs @mix --tokenizer {get_tokenizer_path()} --save-to @packed"
    )
    assert packed_sequences.select(explode("pieces")).count() == 6
    sharded_docs = run(
        "shard --docs @clean --shards 3 --dimensions doc_id --balance rows --output @out"
    )
    assert_rows_equal(sharded_docs.select("doc_id", "shard"), [(0, 0), (2, 1), (3, 2)])
    run("index-corpus --docs @clean --index @index")
    hits = run("search-corpus --queries @queries --index @index --k 1 --save-to @hits")
    assert_rows_equal(
        hits.select("query_id", "doc_id"), [(0, 0), (1, 0), (2, 2), (3, 3)]
    )


def test_group_embeddings_uses_cosine_threshold(spark, run, tmp_path):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.3]), (3, [0.0, 1.0])]
    create_df(spark, rows, "vec_id long, embedding array<double>").write.parquet(
        f"{tmp_path}/vectors"
    )
    groups = run(
        "group-embeddings --embeddings @vectors --cosine 0.9 --save-to @groups"
    )
    assert_rows_equal(groups, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True)])


def test_saved_models_match_freshly_trained_models(spark, run):
    corpus_dir = data_dir("sf0.001")
    docs = read_corpus_table(spark, corpus_dir, "documents")
    docs_arg = f"--docs {corpus_dir}/documents.parquet"
    for model_type in ("quality", "toxicity"):
        run(
            f"train-{model_type} {docs_arg} --labels {corpus_dir}/labels.parquet --model @{model_type}"
        )

    quality_scores = score_quality(
        docs, train_quality_model(docs, read_labels(spark, corpus_dir, "quality"))
    )
    filtered_docs = run(
        f"keep-good {docs_arg} --model @quality --threshold 0.9 --save-to @good"
    )
    assert 0 < filtered_docs.count() < docs.count()
    assert_rows_equal(
        filtered_docs, quality_scores.filter("score >= 0.9").drop("score")
    )
    toxicity_scores = score_toxicity(
        docs, train_toxicity_model(docs, read_labels(spark, corpus_dir, "toxic"))
    )
    assert_rows_equal(
        run(f"rate-toxicity {docs_arg} --model @toxicity --save-to @rated"),
        toxicity_scores,
    )


@pytest.mark.parametrize(
    ("train", "load", "score"),
    [
        (train_quality_model, QualityModel.load, score_quality),
        (train_toxicity_model, ToxicityModel.load, score_toxicity),
    ],
)
def test_model_trained_without_labels_can_be_saved_and_loaded(
    spark, tmp_path, train, load, score
):
    docs = make_documents(spark, ["some text"])
    model_dir = f"{tmp_path}/model"
    train(docs, create_df(spark, [], "doc_id long, label int")).save(spark, model_dir)
    assert_rows_equal(score(docs, load(spark, model_dir)), [(0, "some text", 0.5)])


def test_readme_lists_all_commands_and_examples_parse():
    assert [
        job for job in COMMANDS if f"`{job.__name__.replace('_', '-')}`" not in README
    ] == []
    examples = re.findall(
        r"(?m)^python -m shelfpulse\.llm (.*)", README.replace("\\\n", "")
    )
    assert examples
    for example in examples:
        build_corpus_parser().parse_args(shlex.split(example))
