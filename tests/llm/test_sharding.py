import json
import math
import zlib
from collections import Counter
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from cofferlake.llm import jobs
from cofferlake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_layout,
    shard_for_key,
    with_new_region,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    collect_sorted_by_id,
    make_documents_with_conflicts,
    make_documents,
    conflicting_columns_preserved,
)

LAYOUT = build_uniform_layout(2, 2, 2)
NUM_KEYS = 40_000


def count_shard_moves(spark, old_layout, new_layout):
    shard_columns = (
        shard_for_key(col("id"), layout)["number"].alias(name)
        for name, layout in (("a", old_layout), ("b", new_layout))
    )
    return {
        (a, b): count
        for a, b, count in spark.range(NUM_KEYS)
        .select(*shard_columns)
        .groupBy("a", "b")
        .count()
        .collect()
    }


def has_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    return sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in sorted(sizes) for n in range(sizes[s])
    ]


def test_placement_matches_reference_rendezvous_hashing(spark):
    def chain_hashes(*parts):
        state = 42
        for part in parts:
            state = xxhash.xxh64_intdigest(part, state)
        return state

    def select_shard(key, shards):
        key_hash = chain_hashes(bytes(4), str(key).encode()).to_bytes(8, "little")
        for depth in (1, 2, 3):
            paths = {
                shard: json.dumps([shard.region, shard.rack, shard.number][:depth])
                for shard in shards
            }
            weights = {
                path: sum(shard.weight for shard in shards if paths[shard] == path)
                for path in paths.values()
            }
            uniform_draws = {
                path: ((chain_hashes(key_hash, path.encode()) >> 12) + 0.5) / 2**52
                for path in weights
            }
            selected_path = min(
                weights, key=lambda path: -math.log(uniform_draws[path]) / weights[path]
            )
            shards = [shard for shard in shards if paths[shard] == selected_path]
        return shards[0].number

    layout = [
        replace(shard, weight=1 + shard.number % 5)
        for shard in build_uniform_layout(3, 2, 3)
    ]
    assignments = (
        spark.range(500).select(shard_for_key(col("id"), layout)["number"]).collect()
    )
    assert [shard for (shard,) in assignments] == [
        select_shard(key, layout) for key in range(500)
    ]


def test_slots_for_duplicate_ids_are_independent_of_row_order(spark):
    rows = [(1, f"text {i}") for i in range(9)]
    forward_df, reversed_df = (
        spark.createDataFrame(data, "doc_id long, text string").coalesce(1)
        for data in (rows, rows[::-1])
    )
    assert collect_multiset(assign_shards(forward_df, LAYOUT)) == collect_multiset(
        assign_shards(reversed_df, LAYOUT)
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    weighted_layout = [replace(shard, weight=shard.number) for shard in LAYOUT]
    fractions = {
        shard: count / NUM_KEYS
        for (shard, _), count in count_shard_moves(
            spark, weighted_layout, weighted_layout
        ).items()
    }
    assert fractions == pytest.approx(
        {number: number / 28 for number in range(1, 8)}, abs=0.007
    )


@pytest.mark.parametrize(
    "layout", [LAYOUT, with_new_region(LAYOUT), build_uniform_layout(3, 1, 5)]
)
def test_adding_region_moves_proportional_share_to_new_shard_only(spark, layout):
    moves = {
        pair: count
        for pair, count in count_shard_moves(
            spark, layout, with_new_region(layout)
        ).items()
        if pair[0] != pair[1]
    }
    assert {target for _, target in moves} == {len(layout)}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(
        1 / (len(layout) + 1), abs=0.007
    )


def test_rows_move_only_into_subtrees_with_increased_weight(spark):
    layout = build_uniform_layout(3, 2, 2)
    reweighted_layout = [replace(layout[0], weight=3), *layout[1:]]
    moves = [
        pair
        for pair in count_shard_moves(spark, layout, reweighted_layout)
        if pair[0] != pair[1]
    ]
    subtrees = (range(4), range(2), range(1))
    assert moves and all(
        any(target in subtree and source not in subtree for subtree in subtrees)
        for source, target in moves
    )


def test_job_reports_every_document_without_python_udfs(spark, corpus_dir, sample):
    sharded_df = jobs.document_shards(spark, corpus_dir)
    rows = collect_sorted_by_id(sharded_df)
    texts = [document["text"].encode() for document in sample]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(text) + 1, zlib.crc32(text)) for text in texts
    ]
    assert {row.shard for row in rows} == set(range(8)) and has_contiguous_slots(rows)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()


def test_slots_do_not_depend_on_partitioning(spark):
    df = spark.range(3000).toDF("doc_id")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 3)
    assert collect_multiset(assign_shards(df, LAYOUT)) == collect_multiset(
        assign_shards(session.range(2999, -1, -1, 5).toDF("doc_id"), LAYOUT)
    )


def test_handles_edge_case_rows(spark):
    ids = [None, None, 7, 7, 7, -(2**63), *range(len(EDGE_CASE_TEXTS) - 6)]
    rows = assign_shards(
        make_documents_with_conflicts(
            spark, EDGE_CASE_TEXTS, ids, SHARD=["old"] * len(ids)
        ),
        LAYOUT,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(ids, EDGE_CASE_TEXTS)
    )
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    assert has_contiguous_slots(rows) and conflicting_columns_preserved(rows)
    assert assign_shards(make_documents(spark, []), LAYOUT).count() == 0


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "r", "a", 0)], [Shard(0, "r", "a"), Shard(0, "r", "b")]]
)
def test_rejects_invalid_layouts(spark, layout):
    with pytest.raises(ValueError):
        shard_for_key(lit(1), layout)


def test_hot_key_maps_to_one_shard_with_slots_assigned_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, NULL, id % 101) AS source"
    )
    sharded_df = assign_shards(
        df, build_uniform_layout(4, 4, 4), id_column="source", slot_columns=["doc_id"]
    )
    rows = sharded_df.selectExpr(
        "source", "shard", "slot", "spark_partition_id() AS task"
    ).collect()
    assert len({(row.source, row.shard) for row in rows}) == 102
    sizes = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, n) for shard in sizes for n in range(sizes[shard])
    }
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4
    assert assign_shards(
        df.limit(0),
        build_uniform_layout(1, 1, 2),
        id_column="source",
        slot_columns=["doc_id"],
    ).isEmpty()
