"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest cell and
also probes any cell close enough to contain a match, so partitioning saves work without losing
recall. Large cells are compared in tiles (pairs of blocks), and each tile emits match counts and
spanning edges rather than all matching pairs.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    first,
    lit,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from shelfpulse.llm.arrays import flatten_list_array, list_parent_indices, to_list_array
from shelfpulse.llm.cells import (
    assign_cells,
    spherical_kmeans,
    chunk_slices,
    to_unit_vectors,
)
from shelfpulse.llm.components import union_pairs, with_components
from shelfpulse.llm.frames import hash_block_id, checkpoint_small, bottom_k_sample
from shelfpulse.sizing import broadcast_if_small
from shelfpulse.sources.workspace import checkpoint

_CELL_KEY = ["label", "width", "cell"]

# A distinct vector is keyed by its smallest id, plus a hash in case that id has several vectors.
_VECTOR_KEY = ["node", "version"]


def cluster_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    cell_rows: int = 512,
    max_cells: int = 4096,
    sample_rows: int = 32_768,
    block_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates in a table with ``vec_id`` and ``embedding`` columns.

    Returns ``vec_id``, ``n_links`` (the match count), ``component_id`` and ``kept`` for each row.
    Two rows match if their double-precision cosine similarity is at least ``threshold`` and they
    have the same value in the ``within`` column. ``component_id`` is the smallest id in the
    connected component, and that vector is kept. One centroid is fitted per ``cell_rows`` vectors
    in the largest ``within`` group, up to ``max_cells``, using at most ``sample_rows`` vectors.
    These limits and ``block_rows`` affect performance only, not the result.

    A row has no matches and is kept if its id, ``within`` value or vector is null, or if the vector
    is empty, all zeros, or has a null or non-finite element. Vectors of different dimensions never
    match. Rows with the same id share a component but count their matches separately, including
    matches with each other. Other columns are ignored, and empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    df = embeddings.select(
        col("vec_id").cast("long"),
        (col(within).cast("string") if within else lit("")).alias("label"),
        "embedding",
    )
    is_valid = expr("""coalesce(
        vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf')), false)""")
    content_hash = array(
        *(xxhash64(lit(seed), "label", "embedding") for seed in range(2))
    )
    valid_df = df.filter(is_valid).withColumn("content", content_hash)
    vectors = checkpoint(
        valid_df.groupBy("content", "label").agg(
            F.min("vec_id").alias("node"),
            col("content")[0].alias("version"),
            count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )

    centroids = _fit_centroids(vectors, threshold, cell_rows, max_cells, sample_rows)
    matches = _compare_blocks(
        _with_cell_assignments(vectors.drop("content"), centroids, threshold),
        threshold,
        block_rows,
    )
    match_counts = matches.groupBy(_VECTOR_KEY).agg(F.sum("partners").alias("partners"))
    n_links = (zeroifnull("partners") + col("copies") - 1).alias("n_links")
    degrees = vectors.join(match_counts, _VECTOR_KEY, "left").select(
        "content", "node", n_links
    )
    members = checkpoint_small(
        valid_df.join(checkpoint_small(degrees), "content")
        .select("vec_id", "n_links", "node")
        .union(df.filter(~is_valid).select("vec_id", lit(0), "vec_id"))
    )
    edges = matches.select("node", "root").union(members.select("vec_id", "node"))
    return with_components(members.drop("node"), "vec_id", edges)


def _fit_centroids(
    vectors: DataFrame,
    threshold: float,
    cell_rows: int,
    max_cells: int,
    sample_rows: int,
) -> np.ndarray:
    max_group_size = (
        vectors.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    num_cells = min(max(math.ceil(max_group_size / cell_rows), 2), max_cells)
    sample = (
        bottom_k_sample(vectors, col("version"), sample_rows)
        .select("embedding")
        .toArrow()
    )
    return spherical_kmeans(to_unit_vectors(sample["embedding"]), num_cells, threshold)


def _with_cell_assignments(
    vectors: DataFrame, centroids: np.ndarray, threshold: float
) -> DataFrame:
    """Add each vector's nearest cell (``home``), its ``in_core`` flag and the ``cells`` to probe."""
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (
            batch[chunk] for batch in batches for chunk in chunk_slices(len(batch))
        ):
            unit_vectors = to_unit_vectors(part["embedding"])
            nearest_cells, in_core, probe_mask = assign_cells(
                unit_vectors, centroids_bc.value, threshold
            )
            cells = to_list_array(np.nonzero(probe_mask)[1], probe_mask.sum(axis=1))
            names = [*part.column_names, "home", "in_core", "cells"]
            yield pa.record_batch([*part.columns, nearest_cells, in_core, cells], names)

    schema = f"{vectors.schema.toDDL()}, home long, in_core boolean, cells array<long>"
    return checkpoint(vectors.mapInArrow(assign_batches, schema))


def _compare_blocks(
    assignments: DataFrame, threshold: float, block_rows: int
) -> DataFrame:
    """Compare every block of a cell's base vectors with every block of its query vectors.

    Base vectors (``is_host``) have this cell as their nearest. Query vectors (``is_guest``) are
    those probing from other cells, plus base vectors outside the core. Matches within the core are
    counted without any comparisons.
    """
    is_base = expr("cell = home")
    in_core = expr("cell = home AND in_core")
    cell_vectors = assignments.withColumns(
        {"width": size("embedding"), "cell": explode("cells")}
    )
    cell_stats = cell_vectors.groupBy(_CELL_KEY).agg(
        ceil(count_if(is_base) / block_rows).alias("host_blocks"),
        ceil(count_if(~in_core) / block_rows).alias("guest_blocks"),
        F.sum(when(in_core, col("copies"))).alias("core_copies"),
        F.min(when(in_core, col("node"))).alias("core_root"),
    )
    non_empty_cells = checkpoint_small(cell_stats.filter("host_blocks > 0"))
    cell_vectors = cell_vectors.join(broadcast_if_small(non_empty_cells), _CELL_KEY)
    core_matches = cell_vectors.filter(in_core).selectExpr(
        *_VECTOR_KEY, "core_copies - copies", "core_root"
    )

    block_ids = {
        "as_host": when(is_base, hash_block_id("node", "host_blocks")),
        "as_guest": when(~in_core, hash_block_id("node", "guest_blocks")),
    }
    tiles = expr("""array_union(
        if(as_guest IS NULL, array(),
           transform(sequence(0, host_blocks - 1), n -> array(n, as_guest))),
        if(as_host IS NULL, array(),
           transform(sequence(0, guest_blocks - 1), n -> array(as_host, n))))
    """)
    role_exprs = "as_host <=> tile[0] AS is_host", "as_guest <=> tile[1] AS is_guest"

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, threshold)

    return checkpoint_small(
        cell_vectors.filter("guest_blocks > 0")
        .withColumns(block_ids)
        .withColumn("tile", explode(tiles))
        .selectExpr(*assignments.columns, "width", "cell", "tile", *role_exprs)
        .repartition(*_CELL_KEY, "tile")
        .groupBy(*_CELL_KEY, "tile")
        .applyInArrow(compare_tile, "node long, version long, partners long, root long")
        .union(core_matches)
    )


def _find_tile_links(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the match count and local component root of each vector with a match counted here."""
    tile = tile.sort_by([(name, "ascending") for name in _VECTOR_KEY])
    vectors = to_unit_vectors(tile["embedding"])
    cell = tile["cell"][0].as_py()
    nearest_cells, copies, in_core = (
        tile[name].to_numpy() for name in ("home", "copies", "in_core")
    )
    base_indices, query_indices = (
        np.flatnonzero(tile[role].to_numpy()) for role in ("is_host", "is_guest")
    )

    # Vectors that probe each other's cells are compared twice; count them in the lower cell only.
    cells, counts = flatten_list_array(tile["cells"])
    probes_lower = np.zeros((len(tile), cells.max() + 1), bool)
    probes_lower[list_parent_indices(counts), cells] = cells < cell

    match_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    query_vectors = vectors[query_indices].T
    for base_chunk in (
        base_indices[chunk] for chunk in chunk_slices(len(base_indices))
    ):
        rows, columns = np.nonzero(vectors[base_chunk] @ query_vectors >= threshold)
        base = base_chunk[rows]
        query = query_indices[columns]
        is_canonical = in_core[base] | (base < query)
        should_count = np.where(
            nearest_cells[query] == cell,
            is_canonical,
            ~probes_lower[base, nearest_cells[query]],
        )
        base = base[should_count]
        query = query[should_count]
        np.add.at(match_counts, base, copies[query])
        np.add.at(match_counts, query, copies[base])
        union_pairs(roots, base, query)
    results = {"partners": match_counts, "root": tile["node"].take(roots)}
    return pa.table({name: tile[name] for name in _VECTOR_KEY} | results).filter(
        match_counts > 0
    )
