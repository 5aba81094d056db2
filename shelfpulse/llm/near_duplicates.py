"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Deduplicate documents with identical shingle sets.
2. Index each document by its coordinate-value pairs and apply prefix filtering. Two signatures
   with enough collisions must share one of their shortest posting lists, so a document keeps only
   those (its prefix). Most documents have too many singleton lists to match and are pruned here.
3. Assign each remaining document to a hub, the most typical document in any of its lists. Blocks
   of bounded size, each with a replica of the hub, count collisions and verify links on the full
   shingle sets.
4. Join block against block to find any remaining links: compare documents that share a list but
   have not been compared yet, unless both are connected to the same hub.

Blocks emit only spanning links, so no step enumerates all pairs in a duplicate cluster. Block
assignment runs on narrow rows, so the full shingle sets are shuffled only for comparison.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    length,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfpulse.llm.components import with_components
from shelfpulse.llm.frames import (
    hash_block_id,
    checkpoint_small,
    explode_block_ids,
    map_texts,
    unpack_row,
    pack_row,
    with_salted_aggregate,
)
from shelfpulse.llm.signatures import MinHash, join_block
from shelfpulse.llm.texts import split_batches
from shelfpulse.sizing import broadcast_if_small
from shelfpulse.sources.workspace import checkpoint

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, signature array<long>"
_MEMBER_COLUMNS = ("doc_id", "prefix", "signature", "shingles")
_VERSION_KEY = ["doc_id", "version"]
_LINKS_SCHEMA = "doc_id long, root long"

# Loads are integers so that their sums are deterministic across retries.
_BLOCK_CAPACITY = 1 << 20


def cluster_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), shingles_per_block: int = 1 << 19
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Text is split on ASCII whitespace, with A to Z case-folded. A document's shingle set holds the
    distinct shingles of its whole text as 64-bit hashes; a text with too few words is one shingle.
    ``component_id`` is the lowest id in the connected component, and that document is kept. Tasks
    compare blocks of about ``shingles_per_block`` shingles, which affects performance only.

    Null or blank text has an empty set and matches nothing. Rows with a null id also match nothing
    and are kept. Rows with the same id are treated as one document: they share the links of all
    their texts and the same component. Other columns are ignored, and empty input returns an empty
    result.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    sketches = checkpoint(_compute_sketches(texts, minhash, _SKETCH_SCHEMA))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")

    prefixes = _compute_prefixes(valid_sketches, minhash.min_collisions())
    members = _assign_hubs(valid_sketches, prefixes, minhash, shingles_per_block)
    block_counts = members.groupBy("hub").agg(
        _required_block_count(col("load")).alias("blocks")
    )
    hubs = broadcast_if_small(checkpoint_small(block_counts))
    shingle_sets = _attach_shingle_sets(texts, _assign_blocks(members, hubs), minhash)
    intra_hub_links = _find_intra_hub_links(shingle_sets, minhash)
    cross_block_links = _find_cross_block_links(
        shingle_sets, _assign_groups(members, intra_hub_links), hubs, minhash
    )

    links = intra_hub_links.union(cross_block_links).union(
        _link_exact_duplicates(valid_sketches)
    )
    return with_components(sketches.select("doc_id", "n_shingles"), "doc_id", links)


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``cluster_near_duplicates`` keeps, with all their columns.

    If several rows share the id of a kept document, one row with the longest text is retained.
    """
    clusters = cluster_near_duplicates(docs, minhash).filter("doc_id IS NOT NULL")
    counts = clusters.groupBy("doc_id", "kept").count()
    duplicate_ids = checkpoint_small(counts.filter("NOT kept OR count > 1"))
    unique_docs = docs.join(
        broadcast_if_small(duplicate_ids.select("doc_id")), "doc_id", "left_anti"
    )
    unique_docs = unique_docs.to(docs.schema)
    repeated_ids = duplicate_ids.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unique_docs
    packed_rows = docs.select("doc_id", pack_row())
    repeated_rows = packed_rows.join(
        broadcast_if_small(repeated_ids), "doc_id", "left_semi"
    )
    longest_row = max_by("row", struct(length("row.text"), "row.text")).alias("row")
    return unique_docs.union(
        unpack_row(repeated_rows.groupBy("doc_id").agg(longest_row))
    )


def _compute_sketches(texts: DataFrame, minhash: MinHash, sketch_ddl: str) -> DataFrame:
    """Replace the ``text`` column with the sketch columns listed in ``sketch_ddl``."""
    output_ddl = f"{texts.drop('text').schema.toDDL()}, {sketch_ddl}"
    output_columns = StructType.fromDDL(output_ddl).names

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            input_columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(input_columns | minhash.sketch(batch["text"])).select(
                output_columns
            )

    return map_texts(texts, sketch_batches, output_ddl)


def _text_version() -> Column:
    """Return a hash that distinguishes different texts with the same id."""
    return xxhash64("fingerprint").alias("version")


def _link_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Link each document to the lowest id with an identical shingle set."""
    fingerprints = sketches.select("doc_id", "fingerprint")
    roots = with_salted_aggregate(
        fingerprints, "fingerprint", "root", F.min, "doc_id", spread_by="doc_id"
    )
    return roots.select("doc_id", "root")


def _compute_prefixes(sketches: DataFrame, min_collisions: int) -> DataFrame:
    """Return candidate documents with their prefix and typicality (summed shared-list lengths)."""
    postings = (
        sketches.groupBy("fingerprint")
        .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
        .select("doc_id", explode("signature").alias("key"))
    )
    shared_keys = checkpoint_small(postings.groupBy("key").count().filter("count > 1"))
    keys_by_frequency = sort_array(collect_list(struct("count", "key")))["key"]
    prefix = F.slice("keys", 1, size("keys") - min_collisions + 1)
    return checkpoint_small(
        postings.join(shared_keys, "key")
        .groupBy("doc_id")
        .agg(keys_by_frequency.alias("keys"), F.sum("count").alias("typicality"))
        .filter(size("keys") >= min_collisions)
        .select("doc_id", "typicality", prefix.alias("prefix"))
    )


def _assign_hubs(
    sketches: DataFrame, prefixes: DataFrame, minhash: MinHash, shingles_per_block: int
) -> DataFrame:
    """Assign each candidate to a hub and add its shingle set ``size`` and block ``load``."""
    postings = prefixes.select("doc_id", "typicality", explode("prefix").alias("key"))
    best_per_key = checkpoint_small(
        postings.groupBy("key").agg(F.max(struct("typicality", "doc_id")).alias("best"))
    )
    hub_assignments = (
        postings.join(best_per_key, "key")
        .groupBy("doc_id")
        .agg(F.max("best")["doc_id"].alias("hub"), collect_list("key").alias("prefix"))
    )
    block_fraction = (col("n_shingles") + 2 * minhash.coordinates) / shingles_per_block
    load = ceil(least(block_fraction, lit(1)) * _BLOCK_CAPACITY).alias("load")
    sizes = sketches.select(
        "doc_id", _text_version(), col("n_shingles").alias("size"), load
    )
    return checkpoint_small(sizes.distinct().join(hub_assignments, "doc_id"))


def _assign_blocks(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Assign each document a ``block`` within its hub. Hubs also get their ``blocks`` count."""
    hub_members = members.dropDuplicates(["doc_id"]).join(hubs, "hub")
    assignments = hub_members.select(
        "doc_id", "prefix", "hub", hash_block_id("doc_id", "blocks").alias("block")
    )
    return checkpoint_small(
        assignments.join(hubs.withColumnRenamed("hub", "doc_id"), "doc_id", "left")
    )


def _attach_shingle_sets(
    texts: DataFrame, assignments: DataFrame, minhash: MinHash
) -> DataFrame:
    """Add each document's signature and shingles to its block assignment."""
    candidate_texts = texts.join(
        broadcast_if_small(assignments.select("doc_id")), "doc_id", "left_semi"
    )
    assigned_texts = candidate_texts.distinct().join(assignments, "doc_id")
    shingle_sets = _compute_sketches(
        assigned_texts, minhash, f"{_SKETCH_SCHEMA}, shingles array<long>"
    ).filter("n_shingles > 0")
    return checkpoint(
        shingle_sets.select(*_MEMBER_COLUMNS, _text_version(), "hub", "block", "blocks")
    )


def _required_block_count(load: Column) -> Column:
    return ceil(F.sum(load) / _BLOCK_CAPACITY)


def _spanning_links(ids: np.ndarray, roots: np.ndarray) -> pa.Table:
    is_linked = ids != roots
    return pa.table({"doc_id": ids[is_linked], "root": roots[is_linked]})


def _find_intra_hub_links(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Find links within each block of a hub. Documents connected to the hub have it as root."""

    def link_block(key: tuple, block: pa.Table) -> pa.Table:
        ids = block["doc_id"].to_numpy()
        hub_first_order = np.lexsort((ids, ids != key[0].as_py()))
        all_rows = np.ones(len(block), bool)
        roots = join_block(block.take(hub_first_order), all_rows, all_rows, minhash)
        return _spanning_links(ids[hub_first_order], ids[hub_first_order][roots])

    non_hub_rows = shingle_sets.filter("doc_id != hub").select(
        "hub", "block", *_MEMBER_COLUMNS
    )
    hub_replicas = shingle_sets.select(
        col("doc_id").alias("hub"), explode_block_ids("blocks"), *_MEMBER_COLUMNS
    )
    blocks = non_hub_rows.union(hub_replicas).groupBy("hub", "block")
    return checkpoint_small(blocks.applyInArrow(link_block, _LINKS_SCHEMA))


def _assign_groups(members: DataFrame, intra_hub_links: DataFrame) -> DataFrame:
    """Add the group key ``team``: the document's hub and whether it is connected to that hub."""
    connected = intra_hub_links.select(
        "doc_id", col("root").alias("hub"), lit(True).alias("linked")
    )
    group_key = struct(
        "hub", expr("linked IS NOT NULL OR doc_id = hub").alias("reached")
    )
    flagged = members.join(connected.distinct(), ["doc_id", "hub"], "left")
    return checkpoint_small(flagged.withColumn("team", group_key).drop("hub", "linked"))


def _find_cross_block_links(
    shingle_sets: DataFrame, group_members: DataFrame, hubs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Find links across blocks by comparing group pairs one tile (pair of blocks) at a time."""

    def link_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        is_indexed = tile["is_host"].to_numpy()
        return _spanning_links(
            ids, ids[join_block(tile, is_indexed, ~is_indexed, minhash)]
        )

    pair_sides = _explode_pair_sides(_find_candidate_group_pairs(group_members, hubs))
    if pair_sides.isEmpty():
        return shingle_sets.select("doc_id", col("hub").alias("root")).limit(0)

    candidates = checkpoint_small(
        group_members.drop("prefix").join(pair_sides, "team", "left_semi")
    )
    candidate_keys = broadcast_if_small(candidates.select(_VERSION_KEY))
    shingle_sets = checkpoint(
        shingle_sets.select(*_MEMBER_COLUMNS, "version").join(
            candidate_keys, _VERSION_KEY, "left_semi"
        )
    )
    pair_members = _select_pair_candidates(
        candidates, shingle_sets, pair_sides, minhash
    )
    is_host = col("is_host")
    load = col("load")
    block_counts = pair_members.groupBy("meeting").agg(
        _required_block_count(when(is_host, load)).alias("host_blocks"),
        _required_block_count(when(~is_host, load)).alias("guest_blocks"),
    )
    block_columns = {
        "own": hash_block_id("doc_id", expr("if(is_host, host_blocks, guest_blocks)")),
        "other_blocks": expr("if(is_host, guest_blocks, host_blocks)"),
    }
    assignments = pair_members.join(
        checkpoint_small(block_counts.dropna()), "meeting"
    ).withColumns(block_columns)
    assignments = broadcast_if_small(
        assignments.select(*_VERSION_KEY, "meeting", "is_host", *block_columns)
    )
    return (
        shingle_sets.join(assignments, _VERSION_KEY)
        .withColumn("other", explode_block_ids("other_blocks"))
        .withColumn("tile", expr("if(is_host, array(own, other), array(other, own))"))
        .filter("meeting.host != meeting.guest OR tile[0] <= tile[1]")
        .select("meeting", "tile", "is_host", *_MEMBER_COLUMNS)
        .groupBy("meeting", "tile")
        .applyInArrow(link_tile, _LINKS_SCHEMA)
    )


def _find_candidate_group_pairs(group_members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Find group pairs (``meeting``) that share a posting list and may contain a new link."""
    postings = group_members.select("team", explode("prefix").alias("key")).distinct()
    pairs = (
        postings.toDF("host", "key")
        .join(postings.toDF("guest", "key"), "key")
        .drop("key")
        .distinct()
    )
    return checkpoint_small(
        pairs.join(hubs, col("host.hub") == col("hub"))
        .filter(
            "host.hub < guest.hub OR host.hub = guest.hub AND NOT guest.reached AND blocks > 1"
        )
        .select(struct("host", "guest").alias("meeting"))
    )


def _explode_pair_sides(group_pairs: DataFrame) -> DataFrame:
    """Emit two rows per group pair: its build side (``host``) and its probe side (``guest``)."""
    return group_pairs.selectExpr(
        "meeting",
        """stack(2, true, meeting.host, meeting.guest, false, meeting.guest, meeting.host)
        AS (is_host, team, opponent)""",
    )


def _select_pair_candidates(
    candidates: DataFrame,
    shingle_sets: DataFrame,
    pair_sides: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """For each group pair, select the candidates that could reach the Jaccard threshold.

    Shingles unique to one candidate add to every union but to no intersection. Documents with too
    many are pruned, so large sets of templated documents are never compared block against block.
    """
    unique_shingle_counts = (
        shingle_sets.select(*_VERSION_KEY, explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            *(F.min(name).alias(name) for name in _VERSION_KEY),
        )
        .filter("holders = 1")
        .groupBy(_VERSION_KEY)
        .agg(count("*").alias("private"))
    )
    doc_stats = checkpoint_small(
        candidates.join(unique_shingle_counts, _VERSION_KEY, "left").fillna(
            0, "private"
        )
    )
    group_minimums = doc_stats.groupBy(col("team").alias("opponent")).agg(
        F.min("private").alias("least_private"), F.min("size").alias("least_size")
    )
    max_intersection = col("size") - col("private")
    min_union = col("size") + greatest(
        "least_private", col("least_size") - max_intersection
    )
    return checkpoint_small(
        doc_stats.join(pair_sides.join(group_minimums, "opponent"), "team")
        .filter(100 * max_intersection >= minhash.percent * min_union)
        .select(*_VERSION_KEY, "meeting", "is_host", "load")
    )
