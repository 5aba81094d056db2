"""Small test corpora and pure-Python reference implementations of the operators."""

import random
import re
from collections.abc import Callable, Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import data_dir, create_df, collect_stage_metrics

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row added salt node key count hub block epoch spent quota tokens draw rank before first "
    "content holder version start words features values label weight _slice _task axis_0 a.b"
).split()

# Synthetic texts: null, empty, whitespace only, unusual separators and characters, a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ÉCOLE\x0bécole\xa0x\x1cy\x00z",
    "😀 😀",
    "x" * 50_000,
]


def generate_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a synthetic text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, num_changes: int, seed: int) -> str:
    """Return ``text`` with ``num_changes`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_changes):
        words[index] = f"e{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *extra_cols: str) -> DataFrame:
    missing_cols = [
        name for name in (*CONFLICTING_COLUMNS, *extra_cols) if name not in df.columns
    ]
    return df.select("*", *(lit("mine").alias(name) for name in missing_cols))


def sample_rows(table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir('sf0.01')}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
