"""Sequence packing using online best-fit bin packing with a bounded number of open bins.

Each task tokenises and packs its own partition, so there is no shuffle and a task only keeps its
open bins in memory.
"""

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, monotonically_increasing_id, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfpulse.llm.arrays import sizes_to_offsets
from shelfpulse.llm.frames import map_texts
from shelfpulse.llm.texts import split_batches
from shelfpulse.llm.tokens import (
    TOKEN_TYPE,
    Encoder,
    load_tokenizer,
    build_text_encoder,
)

_SEQUENCE_SCHEMA = """
    token_ids binary,
    pieces array<struct<doc_id long, piece int, start long, length long, offset long>>
"""
_BATCH_BYTES = 1 << 22
_SEQUENCES_PER_BATCH = 256


class Piece(NamedTuple):
    """A document or document chunk that is packed into a sequence without further splitting."""

    doc_id: int | None
    number: int
    start: int
    length: int
    token_ids: bytes


class OpenBins:
    """Bins indexed by free space. Bit ``n`` of a bitmask is set if a bin has ``n`` free slots."""

    def __init__(self):
        self._free_spaces = 0
        self._bins: dict[int, list[list[Piece]]] = defaultdict(list)
        self.count = 0

    def put(self, free_space: int, pieces: list[Piece]) -> None:
        self._bins[free_space].append(pieces)
        self._free_spaces |= 1 << free_space
        self.count += 1

    def take_fullest(self, required_space: int = 0) -> tuple[int, list[Piece]] | None:
        """Pop the fullest bin with enough room as ``(free_space, pieces)``, or return None."""
        eligible_mask = self._free_spaces >> required_space
        if not eligible_mask:
            return None
        free_space = required_space + (eligible_mask & -eligible_mask).bit_length() - 1
        pieces = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._free_spaces ^= 1 << free_space
        self.count -= 1
        return free_space, pieces


def pack_best_fit(
    pieces: Iterable[Piece], capacity: int, open_bins: int
) -> Iterator[list[Piece]]:
    """Pack pieces by best fit, closing the fullest bin whenever ``open_bins`` is exceeded."""
    bins = OpenBins()
    for piece in pieces:
        free_space, bin_pieces = bins.take_fullest(piece.length) or (capacity, [])
        bin_pieces.append(piece)
        bins.put(free_space - piece.length, bin_pieces)
        if free_space == piece.length or bins.count > open_bins:
            yield bins.take_fullest()[1]
    while bins.count:
        yield bins.take_fullest()[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    eos_token_id: int = 0,
    open_bins: int = 1024,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``capacity`` tokens.

    Returns ``sequence_id``, ``token_ids`` (little-endian uint32) and ``pieces``.

    ``tokenizer_path`` points to a ``tokenizers`` definition on the submitting machine.
    ``eos_token_id`` is appended to each document. Only documents longer than ``capacity`` are
    split: the remainder comes first, followed by full-length pieces. Pieces are packed longest
    first within each batch of a few megabytes of text. Sequences depend on input order, so pass a
    stored or sorted table if they must be deterministic across retries.

    Null or empty text yields only ``eos_token_id``. Every row is packed, including duplicates and
    rows with a null id. Other columns are ignored, and empty input returns no sequences.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("Packing needs room for at least one token and one open bin")
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_path))
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading, since Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode = build_text_encoder(*tokenizer.value)
        pieces = (
            piece
            for batch in split_batches(batches, _BATCH_BYTES)
            for piece in _split_into_sorted_pieces(
                batch, encode, capacity, eos_token_id
            )
        )
        bins = pack_best_fit(pieces, capacity, open_bins)
        while closed_bins := list(islice(bins, _SEQUENCES_PER_BATCH)):
            yield pa.record_batch(
                list(zip(*map(_build_sequence, closed_bins))), schema=schema
            )

    sequences = map_texts(
        docs.select(col("doc_id").cast("long"), "text"),
        pack_partition,
        _SEQUENCE_SCHEMA,
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Explode ``pack_documents`` output to one row per piece, with its slice of ``token_ids``."""
    token_bytes = TOKEN_TYPE.itemsize
    piece_tokens = substring(
        "token_ids", col("offset") * token_bytes + 1, col("length") * token_bytes
    )
    pieces = sequences.select(inline("pieces"), "sequence_id", "token_ids")
    return pieces.withColumn("token_ids", piece_tokens)


def _split_into_sorted_pieces(
    batch: pa.RecordBatch, encode: Encoder, capacity: int, eos_token_id: int
) -> list[Piece]:
    ids, counts = encode(batch["text"])
    ids = np.insert(ids, np.cumsum(counts), eos_token_id)
    offsets = sizes_to_offsets(counts + 1).tolist()
    pieces = []
    for doc_id, doc_start, doc_end in zip(
        batch["doc_id"].to_pylist(), offsets, offsets[1:]
    ):
        for piece_index, end in enumerate(
            reversed(range(doc_end, doc_start, -capacity))
        ):
            start = max(end - capacity, doc_start)
            token_ids = ids[start:end].tobytes()
            pieces.append(
                Piece(doc_id, piece_index, start - doc_start, end - start, token_ids)
            )
    return sorted(pieces, key=lambda piece: -piece.length)


def _build_sequence(pieces: list[Piece]) -> tuple[bytes, list[tuple]]:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.number, piece.start, piece.length, offset)
        )
        offset += piece.length
    return b"".join(piece.token_ids for piece in pieces), piece_metadata
