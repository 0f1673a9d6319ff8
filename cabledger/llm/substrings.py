"""Exact substring deduplication across documents, using sharded suffix arrays.

A suffix array of the whole corpus does not fit on one machine, and partitioning arbitrarily would
miss matches across partitions. The data is therefore sharded by content:

1. A *window* is a substring of the minimum length, and its *anchor* (minimizer) is the minimum hash
   of its byte n-grams. Equal windows have equal anchors.
2. Anchors are counted over the whole corpus. An anchor that occurs in only one document cannot
   belong to a duplicate window, which filters out most of the text.
3. Each run of windows with the same shared anchor is a *snippet*, routed to its anchor's shard.
4. Each shard builds a suffix array of its snippets by induced sorting. Adjacent suffixes whose
   longest common prefix (LCP) covers a full window form an equivalence class, and occurrences
   outside the earliest document of the class are removed.

Skew is bounded even if a passage occurs in a third of the corpus. Each block and each relay hop
forwards only its first occurrence of a snippet, so a shard receives it from at most ``fan_out``
senders. Snippets of a hot anchor (flagged ``crowded``) are repartitioned by content hash,
deduplicated, and split into single windows, which are repartitioned by their own hashes. Hashes are
used only for routing; matches are always decided by comparing bytes.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabledger.llm.arrays import (
    hash_ngrams,
    merge_spans,
    sliding_uint64,
    lengths_to_offsets,
    hash_slices,
    concat_ranges,
    mix64,
    sliding_window_min,
)
from cabledger.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    ROUTING_SCHEMA,
    FAN_OUT,
    ROW_BYTES,
    Blocks,
    Postings,
    apply_to_cogroups,
    apply_to_groups,
    get_block_id,
    estimate_row_bytes,
    flatten_list_column,
    with_distribution_hash,
)
from cabledger.llm.suffix_arrays import (
    build_suffix_array_by_induction,
    compute_permuted_lcp,
)
from cabledger.llm.texts import (
    iter_text_batches,
    binary_array,
    list_array,
    unwrap_rows,
    to_utf8_bytes,
)
from cabledger.operators.joins import materialize_lookup
from cabledger.storage import materialize

MAX_RANK = 2**63 - 1
ANCHOR_BATCH_BYTES = 48 * 1024

# An address is block_id * 2**32 plus a byte offset into the block's texts. A one-byte gap after
# each text prevents spans in adjacent texts from merging.
SNIPPETS_SCHEMA = (
    f"{ROUTING_SCHEMA}, data array<binary>, ranks array<long>, addresses array<long>, "
    "lanes array<short>, crowded array<boolean>"
)
SPANS_SCHEMA = f"{ROUTING_SCHEMA}, starts array<long>, ends array<long>"
DEDUPLICATED_SCHEMA = "n_bytes long, removed array<struct<start:long, end:long>>, kept_bytes binary, text string"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove ``text`` substrings of at least ``min_bytes`` that also occur in a lower ``doc_id``.

    Matches are computed on the original input and never cross document boundaries. Repeats within
    one ``doc_id`` are kept. All rows and columns are returned, with these added or replaced:

    - ``n_bytes``: the original UTF-8 length.
    - ``removed``: the maximal removed spans, as byte offsets ``start`` and ``end`` (exclusive).
    - ``kept_bytes``: all bytes outside the removed spans.
    - ``text``: the remaining text, without any partially removed characters.

    A null text is treated as empty and stays null. A null ``doc_id`` sorts last. Duplicate rows get
    identical results. A text longer than ``block_bytes`` is not split, so its task needs memory
    proportional to its size. Empty input gives empty output. Neither ``block_bytes`` nor
    ``fan_out`` (the number of blocks each block writes to) affects the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    keyed_df = with_distribution_hash(
        docs.select(passthrough, "doc_id", "text"), block_bytes
    ).withColumns(
        {
            "rank": F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_RANK)),
            "digest": F.unhex(F.sha2("text", 256)),
        }
    )
    digests_df = materialize(
        keyed_df.select(
            "spread", "rank", "digest", estimate_row_bytes().alias("weight")
        ),
        "digests",
    )
    blocks = Blocks.of(digests_df, block_bytes, fan_out=fan_out)
    key_columns = {
        "block": F.pmod("spread", F.lit(blocks.count)).cast("int"),
        "name": F.concat("digest", F.col("rank").cast("string").cast("binary")),
    }
    grouped_texts = blocks.deal(
        keyed_df.withColumns(key_columns).select("block", "name", "rank", "text", "row")
    )
    duplicates_df = (
        _find_exact_duplicates(digests_df, min_bytes)
        .withColumns(key_columns)
        .select("block", "name")
    )

    spans_df = _RepeatedWindowSearch(blocks, min_bytes, block_bytes).spans(
        grouped_texts, duplicates_df
    )
    grouped_matches = blocks.deal(
        spans_df.unionByName(duplicates_df, allowMissingColumns=True)
    )
    schema = StructType(
        [keyed_df.schema["row"], *StructType.fromDDL(DEDUPLICATED_SCHEMA)]
    )
    return unwrap_rows(
        grouped_texts.cogroup(grouped_matches).applyInArrow(
            _remove_duplicate_spans, schema
        ),
        *schema.names[1:],
    )


def _find_exact_duplicates(digests_df: DataFrame, min_bytes: int) -> DataFrame:
    """Find exact duplicates of earlier documents, so only the first occurrence is searched."""
    eligible_df = digests_df.filter(F.col("weight") >= ROW_BYTES + min_bytes)
    rank_bounds_df = eligible_df.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    duplicate_digests_df = materialize_lookup(
        rank_bounds_df.filter("first < last"), "copied"
    )
    return eligible_df.join(duplicate_digests_df, "digest").filter("rank > first")


@dataclass(frozen=True)
class _RepeatedWindowSearch:
    """Distributed search for duplicate windows of ``width`` bytes, with its per-task steps."""

    blocks: Blocks
    width: int
    block_bytes: int

    def spans(self, grouped_texts: GroupedData, duplicates_df: DataFrame) -> DataFrame:
        """Return the spans covered by duplicate windows in each block, as ``SPANS_SCHEMA`` rows."""
        group_by_block = self.blocks.deal
        route = self.blocks.deliver
        anchor_counts_df = apply_to_cogroups(
            grouped_texts,
            group_by_block(duplicates_df),
            self.count_anchors,
            COUNTS_SCHEMA,
        )
        corpus_counts = self.blocks.corpus_counts(anchor_counts_df)
        snippets_df = apply_to_cogroups(
            grouped_texts, corpus_counts, self.cut_snippets, SNIPPETS_SCHEMA
        )
        grouped_snippets = group_by_block(route(snippets_df, self.relay_snippets))
        windows_df = apply_to_groups(
            grouped_snippets, self.split_crowded, SNIPPETS_SCHEMA
        )
        grouped_windows = group_by_block(route(windows_df, self.relay_snippets))
        spans_df = apply_to_groups(
            grouped_snippets, self.find_repeats, SPANS_SCHEMA
        ).unionByName(apply_to_groups(grouped_windows, self.find_repeats, SPANS_SCHEMA))
        return route(spans_df, self.relay_spans)

    def count_anchors(self, block: pa.Table, duplicates: pa.Table) -> pa.Table:
        """Compute each anchor's document frequency in a block, excluding exact duplicates."""
        originals = block["text"].filter(
            pc.invert(_is_exact_duplicate(block, duplicates))
        )
        anchors, doc_indices, _, _ = self._runs(to_utf8_bytes(originals))
        return self.blocks.own_counts(
            get_block_id(block), Postings(anchors, doc_indices)
        )

    def cut_snippets(self, block: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        """Extract snippets whose anchor occurs in multiple documents and route them to shards."""
        block_id = get_block_id(block)
        block = block.sort_by("name")
        texts = to_utf8_bytes(block["text"])
        runs = self._runs(texts)
        doc_freqs = self.blocks.look_up(corpus_counts, runs[0])
        anchors, doc_indices, starts, lengths, doc_freqs = (
            column[doc_freqs > 1] for column in (*runs, doc_freqs)
        )

        data = b"".join(texts)
        is_hot = doc_freqs * 4 * self.width > self.block_bytes
        anchors[is_hot] = hash_slices(data, starts[is_hot], lengths[is_hot])
        snippets = _Snippets(
            _extract_slices(data, starts, lengths),
            block["rank"].to_numpy()[doc_indices],
            (block_id << 32) + starts + doc_indices,
            anchors.astype(np.int16),
            is_hot,
        )
        return self._send_firsts(block_id, snippets, self.blocks.owner(anchors), hop=0)

    def relay_snippets(self, hop: int, relay_block: pa.Table) -> pa.Table:
        """Forward the first occurrence of each snippet received by a relay block."""
        shard_ids = flatten_list_column(relay_block, "targets")
        return self._send_firsts(
            get_block_id(relay_block), _Snippets.of(relay_block), shard_ids, hop
        )

    def relay_spans(self, hop: int, relay_block: pa.Table) -> pa.Table:
        """Forward the spans received by a relay block."""
        spans = {
            name: flatten_list_column(relay_block, name) for name in ("starts", "ends")
        }
        return self.blocks.send(
            get_block_id(relay_block),
            flatten_list_column(relay_block, "targets"),
            hop,
            **spans,
        )

    def split_crowded(self, shard: pa.Table) -> pa.Table:
        """Split first occurrences of hot-anchor snippets into windows and route each by hash."""
        snippets = _Snippets.of(shard)
        snippets = snippets.take(np.flatnonzero(snippets.crowded))
        _, codes, min_ranks = snippets.distinct()
        snippets = snippets.take(np.flatnonzero(snippets.ranks == min_ranks[codes]))

        data, offsets = _concat_slices(snippets.data)
        window_counts = np.diff(offsets) - self.width + 1
        starts = concat_ranges(offsets[:-1], window_counts)
        lengths = np.full(len(starts), self.width)
        hashes = hash_slices(data, starts, lengths)
        windows = _Snippets(
            _extract_slices(data, starts, lengths),
            np.repeat(snippets.ranks, window_counts),
            concat_ranges(snippets.addresses, window_counts),
            hashes.astype(np.int16),
            np.zeros(len(starts), bool),
        )
        return self.blocks.send(
            get_block_id(shard), self.blocks.owner(hashes), **windows._asdict()
        )

    def find_repeats(self, shard: pa.Table) -> pa.Table:
        """Find spans to remove, bucketing large shards into several suffix arrays by ``lanes``."""
        snippets = _Snippets.of(shard)
        n_buckets = 2 * snippets.data.unique().nbytes // self.block_bytes + 1
        bucket_ids = snippets.lanes.astype(np.int64) % n_buckets
        buckets = (
            snippets.take(np.flatnonzero(bucket_ids == bucket_id))
            for bucket_id in np.unique(bucket_ids)
        )
        addresses = np.concatenate(
            [self._repeated_windows(bucket) for bucket in buckets]
        )
        starts, ends = merge_spans(addresses, addresses + self.width)
        spans = {"starts": starts & 0xFFFFFFFF, "ends": ends & 0xFFFFFFFF}
        return self.blocks.send(get_block_id(shard), starts >> 32, **spans)

    def _send_firsts(
        self, sender_id: int, snippets: "_Snippets", shard_ids: np.ndarray, hop: int
    ) -> pa.Table:
        """Route only the earliest document's copy of each snippet to its target shard.

        Later duplicates go to shard ``sender_id``, along with the earliest copy to match against.
        """
        _, codes, min_ranks = snippets.distinct()
        is_first = snippets.ranks == min_ranks[codes]
        forward_indices = np.flatnonzero(is_first)
        local_indices = np.flatnonzero(np.isin(codes, codes[~is_first]))
        local_indices = local_indices[np.argsort(codes[local_indices], kind="stable")]
        shard_ids = np.append(
            shard_ids[forward_indices], np.full(len(local_indices), sender_id)
        )
        outgoing = snippets.take(np.append(forward_indices, local_indices))
        return self.blocks.send(sender_id, shard_ids, hop, **outgoing._asdict())

    def _repeated_windows(self, snippets: "_Snippets") -> np.ndarray:
        """Return the addresses of windows that also occur in an earlier (lower-rank) document."""
        distinct, codes, min_ranks = snippets.distinct()
        data, offsets = _concat_slices(distinct)
        symbols = np.frombuffer(data, np.uint8)
        window_counts = np.diff(offsets) - self.width + 1
        suffix_array = build_suffix_array_by_induction(symbols)
        is_class_start = (
            compute_permuted_lcp(symbols, suffix_array)[suffix_array] < self.width
        )
        class_ids = np.empty(len(symbols), np.int32)
        class_ids[suffix_array] = np.cumsum(is_class_start, dtype=np.int32) - 1

        class_min_ranks = np.full(len(symbols), MAX_RANK)
        np.minimum.at(
            class_min_ranks,
            class_ids[concat_ranges(offsets[:-1], window_counts)],
            min_ranks.repeat(window_counts),
        )
        window_counts = window_counts[codes]
        is_duplicate = class_min_ranks[
            class_ids[concat_ranges(offsets[codes], window_counts)]
        ] < snippets.ranks.repeat(window_counts)
        return concat_ranges(snippets.addresses, window_counts)[is_duplicate]

    def _runs(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return the anchor, text index, byte offset and byte length of each anchor run."""
        batch_runs = [_find_anchor_runs([], self.width)]
        doc_offset = 0
        byte_offset = 0
        for batch in iter_text_batches(texts, ANCHOR_BATCH_BYTES):
            anchors, doc_indices, starts, lengths = _find_anchor_runs(batch, self.width)
            batch_runs.append(
                (anchors, doc_indices + doc_offset, starts + byte_offset, lengths)
            )
            doc_offset += len(batch)
            byte_offset += sum(map(len, batch))
        return [np.concatenate(column) for column in zip(*batch_runs)]


class _Snippets(NamedTuple):
    """The payload columns of ``SNIPPETS_SCHEMA``, flattened into parallel arrays."""

    data: pa.Array
    ranks: np.ndarray
    addresses: np.ndarray
    lanes: np.ndarray
    crowded: np.ndarray

    @classmethod
    def of(cls, shard: pa.Table) -> "_Snippets":
        data = pc.list_flatten(shard["data"]).combine_chunks()
        return cls(
            data, *(flatten_list_column(shard, name) for name in cls._fields[1:])
        )

    def take(self, indices: np.ndarray) -> "_Snippets":
        return self._make(column.take(indices) for column in self)

    def distinct(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return distinct values, each snippet's dictionary code, and each value's minimum rank."""
        encoded = self.data.dictionary_encode()
        codes = encoded.indices.to_numpy()
        min_ranks = np.full(len(encoded.dictionary), MAX_RANK)
        np.minimum.at(min_ranks, codes, self.ranks)
        return encoded.dictionary, codes, min_ranks


def _find_anchor_runs(texts: list[bytes], width: int) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows with the same anchor.

    Each n-gram is about half a window long. Runs end at text boundaries and are capped at the
    number of windows that a single n-gram can fall in.
    """
    ngram_size = max(width // 16, 1)
    max_run_length = width - 8 * ngram_size + 1
    offsets = lengths_to_offsets([len(text) for text in texts])
    start_limits = np.maximum(offsets[1:] - width + 1, offsets[:-1])
    packed_bytes = sliding_uint64(b"".join([*texts, bytes(width)])).copy()
    min_hashes = sliding_window_min(
        hash_ngrams(packed_bytes, ngram_size, stride=8), max_run_length
    )[: offsets[-1] + 1]

    is_boundary = np.append(True, min_hashes[1:] != min_hashes[:-1])
    is_boundary[offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // max_run_length
    is_boundary[
        bounds[:-1].repeat(n_splits)
        + max_run_length * concat_ranges(np.ones_like(n_splits), n_splits)
    ] = True
    bounds = np.flatnonzero(is_boundary)

    doc_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(bounds, offsets))
    )
    valid_runs = np.flatnonzero(bounds[:-1] < start_limits[doc_indices])
    starts = bounds[valid_runs]
    return (
        mix64(min_hashes[starts]),
        doc_indices[valid_runs],
        starts,
        bounds[valid_runs + 1] - starts + width - 1,
    )


def _extract_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    max_length = int(lengths.max(initial=1))
    windows = sliding_window_view(
        np.frombuffer(data + bytes(max_length), np.uint8), max_length
    )[starts]
    slices = binary_array(
        windows[np.arange(max_length) < lengths[:, None]], lengths_to_offsets(lengths)
    )
    return slices.cast(pa.binary())


def _concat_slices(slices: pa.Array) -> tuple[bytes, np.ndarray]:
    return b"".join(slices.to_pylist()), lengths_to_offsets(
        pc.binary_length(slices).to_numpy()
    )


def _is_exact_duplicate(block: pa.Table, duplicates: pa.Table) -> pa.ChunkedArray:
    return pc.is_in(block["name"], duplicates["name"].combine_chunks(), skip_nulls=True)


def _remove_duplicate_spans(block: pa.Table, found: pa.Table) -> pa.Table:
    """Remove the spans and exact duplicates listed in ``found`` from a block's texts."""
    block = block.sort_by("name")
    data, offsets = _concat_slices(block["text"].cast(pa.large_binary()).fill_null(b""))
    duplicate_indices = np.flatnonzero(_is_exact_duplicate(block, found))
    padded_offsets = offsets + np.arange(len(offsets))
    starts, ends = merge_spans(
        np.append(
            flatten_list_column(found, "starts"), padded_offsets[duplicate_indices]
        ),
        np.append(
            flatten_list_column(found, "ends"),
            padded_offsets[duplicate_indices + 1] - 1,
        ),
    )
    span_offsets = np.searchsorted(starts, padded_offsets)
    spans = (
        np.column_stack([starts, ends])
        - np.repeat(padded_offsets[:-1], np.diff(span_offsets))[:, None]
    )

    kept_bytes, kept_texts = [], []
    for row in range(len(block)):
        text = data[offsets[row] : offsets[row + 1]]
        bounds = [
            0,
            *spans[span_offsets[row] : span_offsets[row + 1]].ravel().tolist(),
            len(text),
        ]
        segments = [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
        kept_bytes.append(b"".join(segments))
        kept_texts.append(
            "".join(segment.decode(errors="ignore") for segment in segments)
        )
    return pa.table(
        {
            "row": block["row"],
            "n_bytes": np.diff(offsets),
            "removed": list_array(
                pa.StructArray.from_arrays(spans.T, ["start", "end"]), span_offsets
            ),
            "kept_bytes": pa.array(kept_bytes, pa.binary()),
            "text": pa.array(
                kept_texts, pa.string(), mask=block["text"].is_null().to_numpy()
            ),
        }
    )
