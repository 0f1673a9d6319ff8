"""Tests for hierarchical rendezvous hashing: shard assignment, rebalancing and slot numbering."""

import json
import math
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash
from pyspark.sql import functions as F

from cabledger.llm.sharding import (
    Shard,
    build_uniform_tree,
    assign_shards,
    shard_for_key,
    add_shard,
    write_shards,
)
from cabledger.session import temporary_settings
from tests.llm.made_up import make_docs_df, make_edge_case_docs
from tests.support.compare import get_physical_plan

TREE = build_uniform_tree(regions=2, racks=2, shards=4)


def find_expected_shard(key, shards):
    for depth in (1, 2, 3):
        subtrees = defaultdict(list)
        for shard in shards:
            subtrees[
                json.dumps([shard.region, shard.rack, shard.number][:depth])
            ].append(shard)
        scores = {}
        for name, members in subtrees.items():
            digest = xxhash.xxh64_intdigest(name.encode(), 42)
            digest = (
                digest
                if key is None
                else xxhash.xxh64_intdigest(str(key).encode(), digest)
            )
            scores[name] = math.log(((digest >> 12) + 0.5) / 2**52) / sum(
                s.weight for s in members
            )
        shards = subtrees[max(scores, key=scores.get)]
    return shards[0].number


def collect_shard_assignments(spark, *trees):
    return (
        spark.range(20_000)
        .select([shard_for_key(F.col("id"), tree) for tree in trees])
        .collect()
    )


def test_assigns_shards_by_highest_score_with_contiguous_slots_across_files(spark):
    docs = (
        make_edge_case_docs()
        + [(None, "crowd")] * 700
        + [(doc_id, "") for doc_id in range(1400)]
    )
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        sharded_df = assign_shards(make_docs_df(spark, docs, clashing=True), TREE)
    rows = sharded_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(docs)
    assert all(
        row.shard == find_expected_shard(row.doc_id, TREE) and row.tie == "mine"
        for row in rows
    )
    shard_sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (shard, slot) for shard in range(16) for slot in range(shard_sizes[shard])
    ]
    assert "Python" not in get_physical_plan(sharded_df)


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = [replace(shard, weight=shard.number % 5) for shard in TREE]
    shard_sizes = Counter(shard for (shard,) in collect_shard_assignments(spark, tree))
    for shard in tree:
        assert shard_sizes[shard.number] == pytest.approx(
            20_000 * shard.weight / 30, rel=0.12
        )


def test_adding_shard_moves_rows_only_to_new_shard(spark):
    expanded_tree = add_shard(TREE)
    rows = collect_shard_assignments(
        spark, TREE, expanded_tree, add_shard(expanded_tree)
    )
    for step, new_shard in enumerate((16, 17)):
        destinations = [row[step + 1] for row in rows if row[step] != row[step + 1]]
        assert set(destinations) == {new_shard} and len(destinations) == pytest.approx(
            20_000 / (new_shard + 1), rel=0.1
        )


def test_rows_move_only_to_subtrees_with_increased_weight(spark):
    tree = build_uniform_tree(regions=3, racks=3, shards=3)
    for before, after in collect_shard_assignments(
        spark, tree, [replace(tree[0], weight=4), *tree[1:]]
    ):
        changed_subtree_size = next(
            (size for size in (9, 3, 1) if before // size != after // size), None
        )
        assert changed_subtree_size is None or after // changed_subtree_size == 0


def test_write_shards_preserves_all_rows(spark, folder):
    write_shards(make_docs_df(spark, make_edge_case_docs()), TREE, f"{folder}/shards")
    rows = spark.read.parquet(f"{folder}/shards").collect()
    assert Counter((row.doc_id, row.text, row.shard) for row in rows) == Counter(
        (doc_id, text, find_expected_shard(doc_id, TREE))
        for doc_id, text in make_edge_case_docs()
    )


def test_empty_input(spark):
    assert assign_shards(make_docs_df(spark, []), TREE).collect() == []


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0)] * 2]
)
def test_rejects_invalid_shard_tree(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)
