import random
import re
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from shelfpulse.llm.hilbert import hilbert_index
from shelfpulse.llm.queries import hilbert_sharding
from shelfpulse.llm.sharding import assign_hilbert_shards, write_shards
from tests.llm.support import EDGE_CASE_TEXTS, sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, create_df, get_query_plan

METADATA_DOCUMENTS_SCHEMA = "doc_id long, text string, host string, score double"


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    columns = [f"x{axis}" for axis in range(dimensions)]
    cells_df = create_df(
        spark,
        product(range(2**bits), repeat=dimensions),
        ", ".join(f"{c} int" for c in columns),
    )
    curve = sorted(
        cells_df.select(
            hilbert_index([col(c) for c in columns], bits), *columns
        ).collect()
    )
    assert [row[0] for row in curve] == list(range(2 ** (bits * dimensions)))
    assert all(
        sum(abs(x - y) for x, y in zip(a[1:], b[1:])) == 1 for a, b in pairwise(curve)
    )


def test_shards_sample_corpus_evenly_without_python_udfs(spark):
    result = hilbert_sharding(spark, data_dir("sf0.01"))
    plan = get_query_plan(result)
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)
    single_partition_inputs = re.findall(r"Exchange SinglePartition.*\n(.*)", plan)
    assert all(
        "Aggregate(keys=[_slice" in plan_node for plan_node in single_partition_inputs
    )
    rows = result.collect()
    docs = sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text in docs
    ]
    assert_rows_equal([row[:3] for row in rows], expected)

    shards = group_by_shard(rows)
    sizes = [row.size for row in rows]
    curve_indices = [row.curve_index for shard in shards.values() for row in shard]
    assert list(shards) == list(range(40)) and curve_indices == sorted(curve_indices)
    for shard in shards.values():
        assert abs(sum(row.size for row in shard) - sum(sizes) / 40) <= max(sizes)


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, "text", f"host{rng.randrange(500):03}", rng.expovariate(1))
        for n in range(4000)
    ]
    sharded_df = assign_hilbert_shards(
        create_df(spark, rows, METADATA_DOCUMENTS_SCHEMA), 36, ["host", "score"]
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    table = pq.read_table(tmp_path / "shards")
    shard_stats = table.group_by("shard").aggregate(
        [("host", "min_max"), ("score", "min_max")]
    )
    assert table.num_rows == 4000 and shard_stats.num_rows == 36
    for column, value in (("host", "host123"), ("score", 1.5)):
        shards_to_scan = sum(
            s["min"] <= value <= s["max"]
            for s in shard_stats[f"{column}_min_max"].to_pylist()
        )
        assert shards_to_scan <= 12


def test_balances_row_counts_with_edge_cases_and_tied_keys(spark):
    rows = [
        (n, text, None, float("nan") if n % 2 else None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(50, "same", "h", 1.0)] * 200 + [(None, "no id", "", float("-inf"))]
    docs = with_conflicting_columns(
        create_df(spark, rows, METADATA_DOCUMENTS_SCHEMA), "shard", "SIZE"
    )
    result = assign_hilbert_shards(docs, 7, ["host", "score"], balance="rows").collect()
    assert_rows_equal([row[:4] for row in result], rows)
    assert sorted(map(len, group_by_shard(result).values())) == [29] * 2 + [30] * 5
    assert {row["rank"] for row in result} == {"mine"} and min(
        row.size for row in result
    ) == 16


def test_handles_fewer_rows_than_shards_and_empty_input(spark):
    single_row_df = create_df(spark, [(1, "a", "h", 1.0)], METADATA_DOCUMENTS_SCHEMA)
    assert_rows_equal(
        assign_hilbert_shards(single_row_df, 5, ["host"]).select("shard", "slot"),
        [(2, 0)],
    )
    assert (
        assign_hilbert_shards(single_row_df.limit(0), 5, ["host", "score"]).collect()
        == []
    )
