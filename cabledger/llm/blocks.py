"""Partition a corpus into blocks that fit in task memory, and exchange data between blocks.

Some operators need the corpus-wide document frequency of every term or anchor in a block. That
table grows with the corpus, so it is never collected or broadcast. Each block sends its local
counts to the blocks that own the keys, which respond with the global totals.

Items are batched into arrays, one row per sender and receiver, at a cost of a few bytes per item.
In an all-to-all exchange among a million blocks, each array would hold one item, and the owner of a
common word would receive a million rows. Each block therefore sends to at most ``fan_out`` others,
and routing takes one shuffle per digit of the target block ID. Counts are aggregated at every hop,
and totals return along the reverse path (the nested butterfly of Zhao and Canny, "Kylix", 2014).
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabledger.llm.arrays import find_run_boundaries
from cabledger.llm.texts import list_array, text_bytes
from cabledger.operators.joins import broadcast_if_small
from cabledger.storage import materialize

BLOCK_BYTES = 4 * 1024 * 1024
# An extra hop costs another shuffle, which pays off once a block has few items per destination.
# With 4 MiB blocks, routing takes one hop for up to 64 GiB of text and two for up to 1 PiB.
FAN_OUT = 2**14
# Spark tracks a size per map/reduce task pair, so cap the tasks and give each more blocks instead.
MAX_TASKS = 100_000

ROUTING_SCHEMA = "block int, sender int, targets array<int>"
COUNTS_SCHEMA = f"{ROUTING_SCHEMA}, keys array<int>, counts array<long>"

# Per-row overhead on top of the text size, so that a block of empty texts is also bounded.
ROW_BYTES = 256
REPEATS_PER_ROW = 4096

Items = np.ndarray | pa.Array


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes as its ``text`` size plus a fixed overhead."""
    return text_bytes() + ROW_BYTES


def with_distribution_hash(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``spread``, a hash that distributes rows evenly and is stable across task retries.

    The hash is computed from ``doc_id`` and ``text``. Rows with enough duplicates to overflow a
    block are salted: they are counted and then expanded again, with a different hash per copy.
    """
    docs = docs.withColumn("spread", F.xxhash64("doc_id", "text"))
    skewed_keys = materialize(
        docs.groupBy("spread")
        .agg(
            (F.sum(estimate_row_bytes()) - F.max(estimate_row_bytes())).alias("excess")
        )
        .filter(F.col("excess") > block_bytes)
        .select("spread"),
        "crowds",
    )
    if skewed_keys.isEmpty():
        return docs
    skewed_keys = broadcast_if_small(skewed_keys)
    salts = F.sequence("first", F.least(F.col("first") + REPEATS_PER_ROW - 1, "count"))
    salted_docs = (
        docs.join(skewed_keys, "spread", "left_semi")
        .groupBy(docs.columns)
        .count()
        .withColumn("spread", F.xxhash64(F.struct("*").cast("string")))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), "count", F.lit(REPEATS_PER_ROW)))
        )
        .repartition("spread", "first")
        .withColumn("repeat", F.explode(salts))
        .withColumn("spread", F.xxhash64("spread", "repeat"))
    )
    return docs.join(skewed_keys, "spread", "left_anti").unionByName(
        salted_docs.select(docs.columns)
    )


def apply_to_groups(
    groups: GroupedData, func: Callable, schema: StructType | str
) -> DataFrame:
    """Apply ``func`` to each group's Arrow table. Unlike Spark, this also accepts bound methods."""
    return groups.applyInArrow(lambda table: func(table), schema)


def apply_to_cogroups(
    left: GroupedData, right: GroupedData, func: Callable, schema: str
) -> DataFrame:
    """Apply ``func`` to each pair of cogrouped Arrow tables, as in :func:`apply_to_groups`."""
    return left.cogroup(right).applyInArrow(lambda lhs, rhs: func(lhs, rhs), schema)


def get_block_id(table: pa.Table) -> int:
    """Return the block ID shared by a group's rows."""
    return table["block"][0].as_py()


def flatten_list_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten a numeric list column into a single NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()


class Postings:
    """An inverted index from each distinct hash to the documents containing it, grouped by hash.

    For each posting, ``keys`` holds an index into ``hashes``, ``owners`` the document and
    ``repeats`` the term frequency. ``counts`` holds the document frequency of each hash.
    """

    def __init__(self, hashes: np.ndarray, doc_indices: np.ndarray) -> None:
        encoded = pa.array(hashes).dictionary_encode()
        pairs = np.sort(encoded.indices.to_numpy().astype(np.int64) << 32 | doc_indices)
        bounds = find_run_boundaries(pairs)
        pairs = pairs[bounds[:-1]]
        self.hashes = encoded.dictionary.to_numpy()
        self.keys = pairs >> 32
        self.owners = pairs & 0xFFFFFFFF
        self.repeats = np.diff(bounds)
        self.counts = np.bincount(self.keys, minlength=len(self.hashes))


@dataclass(frozen=True)
class Blocks:
    """The partitioning of a corpus: block count, task count and maximum fan-out per block."""

    count: int
    tasks: int
    fan_out: int = FAN_OUT

    def __post_init__(self) -> None:
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @classmethod
    def of(
        cls,
        df: DataFrame,
        block_bytes: int,
        blocks_per_task: int = 4,
        fan_out: int = FAN_OUT,
    ) -> "Blocks":
        """Size the partitioning from the total ``weight``. Tasks process blocks sequentially."""
        num_blocks = (df.agg(F.sum("weight")).first()[0] or 0) // block_bytes + 1
        cores = df.sparkSession.sparkContext.defaultParallelism
        return cls(
            num_blocks,
            max(2 * cores, min(ceil(num_blocks / blocks_per_task), MAX_TASKS)),
            fan_out,
        )

    @cached_property
    def strides(self) -> list[int]:
        """The place value of the target block ID digit that each hop resolves."""
        hops = next(hops for hops in range(1, 64) if self.fan_out**hops >= self.count)
        base = next(
            base for base in range(1, self.fan_out + 1) if base**hops >= self.count
        )
        return [base**exponent for exponent in reversed(range(hops))]

    def deal(self, df: DataFrame) -> GroupedData:
        """Assign blocks to partitions round-robin and group the rows by ``block``.

        Multiple passes over the result reuse one shuffle, and cogrouping needs no extra shuffle.
        """
        return df.repartitionById(self.tasks, "block").groupBy("block")

    def owner(self, hashes: np.ndarray) -> np.ndarray:
        """Return the ID of the block that owns each hash."""
        return ((hashes >> 32) * self.count >> 32).astype(np.int64)

    def send(
        self, sender: int, targets: np.ndarray, hop: int = 0, **columns: Items
    ) -> pa.Table:
        """Batch items into one row per next-hop block: ``ROUTING_SCHEMA`` plus list columns."""
        stride = self.strides[hop]
        return _pack_by_destination(
            sender, targets // stride * stride + sender % stride, targets, columns
        )

    def deliver(
        self, messages: DataFrame, relay: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        """Route rows from :meth:`send` to their targets via ``relay(hop, table)`` at later hops."""
        for hop in range(1, len(self.strides)):
            messages = apply_to_groups(
                self.deal(messages), partial(relay, hop), messages.schema
            )
        return messages

    def own_counts(self, block_id: int, postings: Postings) -> pa.Table:
        """Return a block's local document frequencies as ``COUNTS_SCHEMA`` rows."""
        return self._send_counts(
            block_id, self._keys(postings.hashes), postings.counts, hop=0
        )

    def corpus_counts(self, local_counts: DataFrame) -> GroupedData:
        """Return the corpus-wide totals for the keys each block sent, keeping only those over 1."""
        requests = [self.deal(local_counts)]
        for hop in range(1, len(self.strides)):
            requests.append(
                self.deal(
                    apply_to_groups(
                        requests[-1], partial(self._add_up, hop), COUNTS_SCHEMA
                    )
                )
            )
        answers = self.deal(
            apply_to_groups(requests.pop(), _aggregate_requests, COUNTS_SCHEMA)
        )
        for asked in reversed(requests):
            answers = self.deal(
                apply_to_cogroups(asked, answers, _relay_responses, COUNTS_SCHEMA)
            )
        return answers

    def look_up(self, corpus_counts: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up each hash's total in the responses a block received, defaulting to 1."""
        return _lookup_totals(corpus_counts, self._keys(hashes))

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys from the owner block ID and low 32 hash bits. Colliding keys share a total."""
        return self.owner(hashes) << 32 | hashes.astype(np.uint32)

    def _send_counts(
        self, sender: int, keys: np.ndarray, counts: np.ndarray, hop: int
    ) -> pa.Table:
        return self.send(
            sender, keys >> 32, hop, keys=keys.astype(np.int32), counts=counts
        )

    def _add_up(self, hop: int, asked: pa.Table) -> pa.Table:
        keys, _, sums = _sum_counts_by_key(asked)
        return self._send_counts(get_block_id(asked), keys, sums, hop)


def _pack_by_destination(
    sender: int, next_hops: np.ndarray, targets: np.ndarray, columns: dict
) -> pa.Table:
    """Build one row per next-hop block, collecting its targets and column values into lists."""
    sort_keys = np.sort(next_hops.astype(np.int64) << 32 | np.arange(len(next_hops)))
    order = sort_keys & 0xFFFFFFFF
    next_hops = (sort_keys >> 32).astype(np.int32)
    bounds = find_run_boundaries(next_hops)
    columns = {"targets": targets.astype(np.int32), **columns}
    list_columns = {
        name: list_array(values.take(order), bounds) for name, values in columns.items()
    }
    senders = np.full(len(bounds) - 1, sender, np.int32)
    return pa.table(
        {"block": next_hops[bounds[:-1]], "sender": senders, **list_columns}
    )


def _extract_keys(table: pa.Table) -> np.ndarray:
    owners = flatten_list_column(table, "targets").astype(np.int64)
    return owners << 32 | flatten_list_column(table, "keys").astype(np.uint32)


def _sum_counts_by_key(asked: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each input key's index into them, and the total count per key."""
    encoded = pa.array(_extract_keys(asked)).dictionary_encode()
    indices = encoded.indices.to_numpy()
    sums = np.bincount(indices, flatten_list_column(asked, "counts")).astype(np.int64)
    return encoded.dictionary.to_numpy(), indices, sums


def _lookup_totals(answers: pa.Table, keys: np.ndarray) -> np.ndarray:
    indices = pc.index_in(keys, pa.array(_extract_keys(answers)))
    return np.append(flatten_list_column(answers, "counts"), 1)[
        indices.fill_null(-1).to_numpy()
    ]


def _aggregate_requests(asked: pa.Table) -> pa.Table:
    _, indices, sums = _sum_counts_by_key(asked)
    return _build_responses(asked, sums[indices])


def _relay_responses(asked: pa.Table, answers: pa.Table) -> pa.Table:
    return _build_responses(asked, _lookup_totals(answers, _extract_keys(asked)))


def _build_responses(asked: pa.Table, totals: np.ndarray) -> pa.Table:
    """Build a response to each sender with the totals for its keys, keeping only those over 1."""
    shared_indices = np.flatnonzero(totals > 1)
    senders = (
        asked["sender"]
        .to_numpy()
        .repeat(pc.list_value_length(asked["keys"]).to_numpy())
    )
    columns = {
        "keys": flatten_list_column(asked, "keys")[shared_indices],
        "counts": totals[shared_indices],
    }
    return _pack_by_destination(
        get_block_id(asked),
        senders[shared_indices],
        flatten_list_column(asked, "targets")[shared_indices],
        columns,
    )
