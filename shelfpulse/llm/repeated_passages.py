"""Cross-document substring deduplication using super-k-mer partitioning.

1. Split each text into runs of windows that share a minimiser, and aggregate by minimiser.
   A minimiser found in only one document cannot yield a duplicate, so its runs are dropped
   before their words are shuffled.
2. Pack each remaining run into one string and shuffle it to its minimiser's bucket. Sort within
   the bucket to find the earliest document that contains each window.
3. Salt skewed minimisers across several buckets. Each salted part's first occurrences are then
   shuffled again, keyed by window text.
4. Join the duplicate windows back to their documents and remove them.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    list_parent_indices,
    concat_ranges,
    find_equal_runs,
)
from shelfpulse.llm.frames import map_texts
from shelfpulse.llm.super_kmers import find_runs, min_doc_id_per_window
from shelfpulse.llm.texts import split_batches, split_words, to_utf8_buffer
from shelfpulse.sources.workspace import checkpoint

_MAX_ID = 2**63 - 1
_PARTS_PER_BUCKET = 4

# Documents are keyed by id and text hash. Neither key column is ever null.
_DOCUMENT_KEY = ["holder", "version"]
_RUNS_SCHEMA = "holder long, version long, minimiser long, start long, windows long"
_PACKED_SCHEMA = (
    "holder long, version long, start long, bucket long, is_split boolean, words binary"
)
_REPEATS_SCHEMA = (
    "holder long, version long, words binary, windows long, starts array<long>"
)
_CLEANED_SCHEMA = """
    doc_id long, text string, n_words long, n_removed long,
    removed array<struct<start long, end long>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    minimiser_words: int = 8,
    windows_per_bucket: int = 1 << 15,
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    Returns ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and ``removed`` per row.
    Words are split on ASCII whitespace and compared exactly. A word is removed if it is in a
    ``window`` of consecutive words that also occurs in an earlier document's input text.
    ``removed`` lists those word ranges, zero-based and end-exclusive; the remaining text keeps
    its formatting. ``minimiser_words`` and ``windows_per_bucket`` only affect performance.

    A null text stays null and has no words. Duplicates within a document are kept, as are those
    between rows with the same id, which each produce an output row. Null ids sort last. Other
    columns are ignored, and empty input returns an empty result.
    """
    if window < 1 or minimiser_words < 1:
        raise ValueError("Windows and minimisers need at least one word")
    doc_id = col("doc_id").cast("long")
    texts = docs.select(
        doc_id,
        "text",
        coalesce(doc_id, lit(_MAX_ID)).alias("holder"),
        xxhash64("text").alias("version"),
    )
    runs = _find_shared_runs(
        texts, window, min(minimiser_words, window), windows_per_bucket
    )
    repeats = _find_repeated_windows(
        _pack_runs(texts.join(runs, _DOCUMENT_KEY), window), window
    )

    span = struct("start", (col("start") + col("windows") + window - 1).alias("end"))
    spans = repeats.groupBy(_DOCUMENT_KEY).agg(
        sort_array(collect_set(span)).alias("spans")
    )
    schema = to_arrow_schema(StructType.fromDDL(_CLEANED_SCHEMA))

    def clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            yield pa.record_batch(
                [batch["doc_id"], *zip(*_remove_spans(batch))], schema=schema
            )

    # Both joins read the same columns from texts, so Spark reuses the shuffle.
    return map_texts(
        texts.join(spans, _DOCUMENT_KEY, "left"), clean_batches, _CLEANED_SCHEMA
    )


def _find_shared_runs(
    texts: DataFrame, window: int, ngram_size: int, windows_per_bucket: int
) -> DataFrame:
    """Return each document's ``runs`` that share a minimiser with another document, with buckets."""

    def extract_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            rows, run_columns = find_runs(batch["text"], window, ngram_size)
            yield pa.record_batch(
                {name: batch[name].take(rows) for name in _DOCUMENT_KEY} | run_columns
            )

    runs = checkpoint(map_texts(texts, extract_runs, _RUNS_SCHEMA))
    num_salts = ceil(F.sum("windows") * _PARTS_PER_BUCKET / windows_per_bucket)
    shared_minimisers = checkpoint(
        runs.groupBy("minimiser")
        .agg(
            F.sum("windows").alias("load"),
            num_salts.alias("parts"),
            (F.min("holder") < F.max("holder")).alias("is_shared"),
        )
        .where("is_shared")
    )
    num_buckets = math.ceil(
        (shared_minimisers.agg(F.sum("load")).first()[0] or 1) / windows_per_bucket
    )
    salt = pmod(xxhash64("holder", "start"), "parts")
    bucket = pmod(xxhash64("minimiser", salt), lit(num_buckets))
    run = array("start", "windows", bucket, "parts")
    return (
        runs.join(shared_minimisers, "minimiser")
        .groupBy(_DOCUMENT_KEY)
        .agg(collect_set(run).alias("runs"))
    )


def _pack_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per run, with its words packed into a space-separated byte string."""
    schema = to_arrow_schema(StructType.fromDDL(_PACKED_SCHEMA))

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = [
                text.split() for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            rows = batch["runs"].value_parent_indices().to_numpy()
            starts, window_counts, buckets, salt_counts = (
                batch["runs"].flatten(recursive=True).to_numpy().reshape(-1, 4).T
            )
            word_ranges = zip(
                rows.tolist(),
                starts.tolist(),
                (starts + window_counts + window - 1).tolist(),
            )
            packed_runs = [
                b" ".join(words[row][start:end]) for row, start, end in word_ranges
            ]
            key_columns = [batch[name].take(rows) for name in _DOCUMENT_KEY]
            yield pa.record_batch(
                [*key_columns, starts, buckets, salt_counts > 1, packed_runs],
                schema=schema,
            )

    return map_texts(texts, pack_batches, _PACKED_SCHEMA)


def _find_repeated_windows(packed_runs: DataFrame, window: int) -> DataFrame:
    """Return the window ranges (``start``, ``windows``) that also occur in an earlier document."""
    schema = to_arrow_schema(StructType.fromDDL(_REPEATS_SCHEMA))

    def find_candidates(bucket: pa.Table) -> pa.Table:
        window_ranges = pa.table(
            _find_bucket_repeats(bucket, window), names=schema.names
        )
        by_document = window_ranges.group_by(schema.names[:-1], use_threads=False)
        return pa.table(
            by_document.aggregate([("starts", "list")]).columns, schema=schema
        )

    candidates = packed_runs.groupBy("bucket").applyInArrow(
        find_candidates, _REPEATS_SCHEMA
    )
    is_resolved = col("words").isNull()
    # An unresolved window contributes one row per salted part, however often it occurs there.
    window_spec = Window.partitionBy("words", when(is_resolved, col("holder")))
    is_repeat = is_resolved | (col("holder") > F.min("holder").over(window_spec))
    repeats = candidates.withColumn("is_repeat", is_repeat).where("is_repeat")
    return repeats.select(*_DOCUMENT_KEY, "windows", explode("starts").alias("start"))


def _find_bucket_repeats(bucket: pa.Table, window: int) -> list:
    """Return a bucket's confirmed duplicate ranges, plus its unresolved windows with their text."""
    doc_ids = bucket["holder"].to_numpy()
    packed_runs = bucket["words"].combine_chunks()
    run_texts = packed_runs.to_numpy(zero_copy_only=False)
    window_counts = (
        np.array([run_text.count(b" ") for run_text in run_texts]) + 2 - window
    )
    rows = list_parent_indices(window_counts)
    positions = concat_ranges(0, window_counts)
    is_repeat = min_doc_id_per_window(packed_runs, doc_ids, window) < doc_ids[rows]
    starts, lengths = find_equal_runs(rows, is_repeat)
    starts, lengths = starts[is_repeat[starts]], lengths[is_repeat[starts]]

    unresolved = np.flatnonzero(~is_repeat & bucket["is_split"].to_numpy()[rows])
    words_by_row = {
        row: run_texts[row].split() for row in set(rows[unresolved].tolist())
    }
    unresolved_texts = [
        b" ".join(words_by_row[row][position : position + window])
        for row, position in zip(
            rows[unresolved].tolist(), positions[unresolved].tolist()
        )
    ]
    output_indices = np.concatenate([starts, unresolved])
    return [
        *(bucket[name].take(rows[output_indices]) for name in _DOCUMENT_KEY),
        pa.array([None] * len(starts) + unresolved_texts, pa.binary()),
        np.concatenate([lengths, np.ones_like(unresolved)]),
        bucket["start"].to_numpy()[rows[output_indices]] + positions[output_indices],
    ]


def _remove_spans(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Yield each row's cleaned text, total and removed word counts, and merged spans."""
    data, offsets = to_utf8_buffer(batch["text"])
    words = split_words(batch["text"])
    word_offsets = sizes_to_offsets(words.counts)
    is_null = batch["text"].is_null().to_pylist()
    for row, spans in enumerate(batch["spans"].to_pylist()):
        merged = []
        for span in spans or []:
            if merged and span["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], span["end"])
            else:
                merged.append(span)
        byte_offsets = np.append(
            words.starts[word_offsets[row] : word_offsets[row + 1]], offsets[row + 1]
        )
        bounds = [
            offsets[row],
            *(byte_offsets[i] for span in merged for i in span.values()),
            byte_offsets[-1],
        ]
        cleaned_bytes = b"".join(
            data[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )
        n_removed = sum(span["end"] - span["start"] for span in merged)
        text = None if is_null[row] else cleaned_bytes.decode(errors="replace")
        yield text, int(words.counts[row]), n_removed, merged
