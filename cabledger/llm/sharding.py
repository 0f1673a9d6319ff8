"""Shard assignment using a weighted hash tree of regions, racks and shards, in plain Spark SQL.

At each level, every child is scored as ``ln(u) / weight``, where ``u`` is a hash of its name and
the row's key, and the highest score wins (the straw buckets of Weil et al., "CRUSH", 2006). A child
is selected with probability proportional to its weight, and its score is independent of its
siblings. Changing a weight therefore moves rows only into or out of the subtrees containing that
node, never between two other subtrees.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabledger.llm.texts import unwrap_rows, wrap_rows
from cabledger.operators.joins import materialize_lookup
from cabledger.storage import IterationTables

LEVELS = 3


@dataclass(frozen=True, order=True)
class Shard:
    """A leaf node. Racks and regions sum their shards' weights; a weight of 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Build equal-weight shards numbered from 0: ``shards`` per rack and ``racks`` per region."""
    return [
        Shard(
            f"region-{shard_id // (racks * shards)}",
            f"rack-{shard_id // shards % racks}",
            shard_id,
        )
        for shard_id in range(regions * racks * shards)
    ]


def add_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """Return the tree with a new shard in its own region, so rows move only to the new shard.

    Adding the shard to an existing rack would also move rows to that rack's other shards.
    """
    shard_id = max(shard.number for shard in tree) + 1
    return [*tree, Shard(f"region-of-{shard_id}", "rack-0", shard_id, weight)]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number that ``key`` maps to. Null is treated like any other key.

    Keys are hashed as strings, so the width of an integer type does not affect the result.
    """
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("shard numbers must differ")
    if any(shard.weight < 0 for shard in tree) or not any(
        shard.weight > 0 for shard in tree
    ):
        raise ValueError("no weight may be negative, and one must be positive")
    schema = "int"
    for _ in range(LEVELS):
        schema = f"array<struct<name:string, weight:double, below:{schema}>>"
    active_shards = sorted(shard for shard in tree if shard.weight > 0)
    subtree = F.from_json(
        F.lit(json.dumps(_build_child_nodes(active_shards, depth=1))), schema
    )

    def score_child(child: Column) -> Column:
        hash_bits = F.shiftrightunsigned(
            F.xxhash64(child["name"], key.cast("string")), 12
        )
        score = F.log((hash_bits + 0.5) / 2**52) / child["weight"]
        return F.struct(score.alias("draw"), child["below"].alias("below"))

    for _ in range(LEVELS):
        subtree = F.array_max(F.transform(subtree, score_child))["below"]
    return subtree


def assign_shards(
    df: DataFrame, tree: Sequence[Shard], key_col: str = "doc_id"
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index in the shard by key hash order.

    No task has to hold a whole shard. Rows are range-partitioned into evenly sized sorted files,
    and a slot is the row's position among its shard's rows in that file plus the shard's row count
    in earlier files. Rows with equal keys, including null, share a shard and get adjacent slots in
    arbitrary order; they can also span several files. Text content is not inspected. Existing
    ``shard`` and ``slot`` columns are replaced, all others are preserved, and empty input yields
    empty output.
    """
    keyed_df = wrap_rows(
        df,
        shard=shard_for_key(F.col(key_col), tree),
        order=F.xxhash64(F.col(key_col).cast("string")),
        tie=F.monotonically_increasing_id(),
    )
    tables = IterationTables(df.sparkSession, "placement")
    sort_cols = ["shard", "order", "tie"]
    # Materialize first so a retried task partitions equal keys exactly as the original attempt did.
    sorted_df = tables.store(
        tables.store(keyed_df)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    tables.keep_only(sorted_df)
    indexed_df = sorted_df.select(
        "*",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.row_index").alias("line"),
    )
    file_stats = indexed_df.groupBy("shard", "file").agg(
        F.count("*").alias("size"),
        F.min("line").alias("first_line"),
        F.min(F.struct("order", "tie")).alias("first"),
    )
    preceding_rows = F.sum("size").over(
        Window.partitionBy("shard").orderBy("first")
    ) - F.col("size")
    slot_offsets = file_stats.select(
        "shard", "file", (preceding_rows - F.col("first_line")).alias("shift")
    )
    joined_df = indexed_df.join(
        materialize_lookup(slot_offsets, "shifts"), ["shard", "file"]
    )
    return unwrap_rows(
        joined_df.withColumn("slot", F.col("line") + F.col("shift")), "shard", "slot"
    )


def write_shards(
    df: DataFrame, tree: Sequence[Shard], output_dir: str, key_col: str = "doc_id"
) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by ``shard``.

    ``output_dir`` must not already exist.
    """
    sharded_df = assign_shards(df, tree, key_col).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def _build_child_nodes(shards: list[Shard], depth: int) -> list[dict]:
    """Recursively build the nodes at ``depth`` from sorted ``shards``, naming each by its path."""
    nodes = []
    for path, group in groupby(
        shards, lambda leaf: [leaf.region, leaf.rack, leaf.number][:depth]
    ):
        members = list(group)
        subtree = (
            members[0].number
            if depth == LEVELS
            else _build_child_nodes(members, depth + 1)
        )
        weight = sum(shard.weight for shard in members)
        nodes.append({"name": json.dumps(path), "weight": weight, "below": subtree})
    return nodes
