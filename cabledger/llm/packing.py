"""Training sequences that are filled with related documents, found by BM25 retrieval.

Documents are ordered by a MinHash of their text, so that those with wording in common tend to meet,
and cut into shards of equal bytes. Each shard has an inverted index of its own; document
frequencies and the mean length are those of the whole corpus. A seed document opens a sequence and
its best unused neighbours fill it. The one that overflows is cut, and seeds the next sequence, so
only the last sequence of a shard needs padding.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.llm.arrays import compute_minhashes, lengths_to_offsets, concat_ranges
from cabledger.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    FAN_OUT,
    Blocks,
    Postings,
    apply_to_cogroups,
    apply_to_groups,
    get_block_id,
    estimate_row_bytes,
    with_distribution_hash,
)
from cabledger.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    iter_text_batches,
    binary_array,
    to_utf8_bytes,
    with_text_metrics,
)
from cabledger.llm.tokens import BytePairEncoder
from cabledger.storage import materialize

# BM25's saturation of repeated terms, and the weight of a document's length.
K1, B = 1.2, 0.75

MINHASH_BUCKETS = 2**16
# A task remembers the words that it has encoded, which pays off over several shards.
SHARDS_PER_TASK = 10
CHUNK_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, "
    "sequence_id long, offset long, relevance double"
)


def pack_documents(
    docs: DataFrame,
    encoder: BytePairEncoder,
    window: int = 1024,
    end_id: int = 0,
    shard_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Put the ids of each ``text``, and then ``end_id``, into sequences of at most ``window`` ids.

    Returns a row per piece: its ``doc_id``, ``start`` and ``length`` in the document's
    ``doc_tokens`` ids, those ``ids`` (little-endian, 32 bits each), its ``sequence_id`` and
    ``offset`` there, and ``relevance``, the BM25 score for which the document was chosen.

    A null or empty text is just ``end_id``, and a long one spans as many sequences as it needs.
    Every row is packed, also one that is repeated or has a null ``doc_id``. Equal scores go to the
    smaller ``doc_id``. Other columns are ignored, and an empty table gives no pieces. ``fan_out``
    bounds the shards with which one exchanges term counts, and does not change the result.
    """
    rows = with_distribution_hash(
        docs.select(F.col("doc_id").cast("long"), "text"), shard_bytes
    )
    sketched = with_text_metrics(
        rows, _compute_buckets_and_term_counts, "cell int, n_terms long"
    )
    totals = sketched.groupBy("cell").agg(
        F.sum(estimate_row_bytes()).alias("weight"),
        F.sum("n_terms").alias("terms"),
        F.count("*").alias("documents"),
    )
    # There are at most CELLS rows, whatever the corpus.
    cells = materialize(
        totals.withColumn("end", F.sum("weight").over(Window.orderBy("cell"))), "cells"
    )
    documents, terms = cells.agg(F.sum("documents"), F.sum("terms")).first()
    shards = Blocks.of(cells, shard_bytes, SHARDS_PER_TASK, fan_out)
    corpus = CorpusStats(documents or 0, terms / documents if terms else 1.0)
    packer = _Packer(shards, corpus, encoder, window, end_id)

    # A cell takes as many shards as its bytes need, so a large group of copies is split.
    place = F.col("end") - 1 - F.pmod("spread", "weight")
    texts = shards.deal(
        with_text_metrics(rows, _compute_buckets, "cell int")
        .join(F.broadcast(cells), "cell", "left")
        .select(
            F.floor(place / shard_bytes).cast("int").alias("block"), "doc_id", "text"
        )
    )
    frequencies = shards.corpus_counts(
        apply_to_groups(texts, packer.count_terms, COUNTS_SCHEMA)
    )
    return apply_to_cogroups(texts, frequencies, packer.pack, CHUNK_SCHEMA)


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Each sequence's ``n_tokens`` and ``ids``, padded to ``window`` except at a power of two."""
    in_order = F.array_sort(F.collect_list(F.struct("offset", "ids")))["ids"]
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.aggregate(in_order, F.lit(b""), lambda ids, more: F.concat(ids, more)).alias(
            "ids"
        ),
    )
    padded = F.rpad("ids", 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded)
    )


@dataclass(frozen=True)
class CorpusStats:
    """What BM25 needs to know of all documents, beside their terms."""

    documents: int
    mean_terms: float


class Bm25Index:
    """The inverted index of one shard, with a BM25 weight in each posting.

    The postings of a term that many documents have are kept as a dense row, which adds up faster.
    """

    def __init__(
        self,
        postings: Postings,
        size: int,
        corpus: CorpusStats,
        frequencies: np.ndarray,
    ):
        terms = postings.keys
        owners = postings.owners
        repeats = postings.repeats
        lengths = np.bincount(owners, repeats, minlength=size)
        rarity = np.log1p((corpus.documents - frequencies + 0.5) / (frequencies + 0.5))
        damping = K1 * (1 - B + B * lengths / corpus.mean_terms)
        self._weights = rarity[terms] * repeats * (K1 + 1) / (repeats + damping[owners])
        self._owners = owners
        self._counts = postings.counts
        self._size = size
        self._starts = lengths_to_offsets(postings.counts)

        common = postings.counts > max(size // 16, 1)
        row_of = np.cumsum(common) - 1
        dense = common[terms]
        self._rows = np.zeros((common.sum(), size), np.float32)
        self._rows[row_of[terms[dense]], owners[dense]] = self._weights[dense]
        sparse = ~dense & (postings.counts[terms] > 1)
        self._common_terms = _group_by_owner(row_of[terms[dense]], owners[dense], size)
        self._rare_terms = _group_by_owner(terms[sparse], owners[sparse], size)

    def scores(self, seed: int) -> np.ndarray:
        """The score of each other document for the query of all distinct terms of ``seed``."""
        terms = self._rare_terms[seed]
        hits = concat_ranges(self._starts[terms], self._counts[terms])
        scores = np.bincount(
            self._owners[hits], self._weights[hits], minlength=self._size
        )
        return scores + self._rows.take(self._common_terms[seed], axis=0).sum(axis=0)


def build_term_postings(texts: list[bytes]) -> Postings:
    """The postings of the words in ``texts``, without regard to ASCII case."""
    hashes, counts = [], []
    for batch in iter_text_batches(texts):
        words = Words(batch, NOT_ALPHANUMERIC, lower=True)
        hashes.append(words.hashes)
        counts.append(words.counts)
    return Postings(
        np.concatenate(hashes), np.arange(len(texts)).repeat(np.concatenate(counts))
    )


def iter_packing_order(
    index: Bm25Index, lengths: list[int], window: int
) -> Iterator[tuple[int, float]]:
    """All documents in the order in which they fill sequences, each with its score.

    A document is a seed if it opens a sequence, or if the seed before has no neighbour left.
    """
    used = np.zeros(len(lengths), bool)
    scores, filled = np.zeros(len(lengths)), 0
    for _ in lengths:
        chosen = int(scores.argmax())
        yield chosen, scores[chosen]
        is_seed = (
            filled == 0 or filled + lengths[chosen] > window or scores[chosen] == 0
        )
        used[chosen], scores[chosen] = True, -np.inf
        filled = (filled + lengths[chosen]) % window
        if is_seed:
            scores = np.where(used, -np.inf, index.scores(chosen))


@dataclass(frozen=True)
class _Packer:
    """The two steps that tasks run on a shard."""

    shards: Blocks
    corpus: CorpusStats
    encoder: BytePairEncoder
    window: int
    end_id: int

    def count_terms(self, shard: pa.Table) -> pa.Table:
        return self.shards.own_counts(
            get_block_id(shard), build_term_postings(to_utf8_bytes(shard["text"]))
        )

    def pack(self, shard: pa.Table, corpus_counts: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = to_utf8_bytes(shard["text"])
        ids, offsets = self.encoder.encode(texts)
        ids = np.insert(ids, offsets[1:], self.end_id)
        lengths = np.diff(offsets) + 1

        postings = build_term_postings(texts)
        frequencies = self.shards.look_up(corpus_counts, postings.hashes)
        index = Bm25Index(postings, len(texts), self.corpus, frequencies)
        order, relevance = map(
            np.array, zip(*iter_packing_order(index, lengths.tolist(), self.window))
        )

        documents = np.split(ids, np.cumsum(lengths))
        stream = np.concatenate([documents[number] for number in order])
        openings = lengths_to_offsets(lengths[order])
        cuts = np.union1d(openings, np.arange(0, len(stream), self.window))
        starts = cuts[:-1]
        places = np.searchsorted(openings, starts, side="right") - 1
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(order[places]),
                "start": starts - openings[places],
                "length": np.diff(cuts),
                "ids": binary_array(stream, 4 * cuts).cast(pa.binary()),
                "doc_tokens": lengths[order[places]],
                "sequence_id": (get_block_id(shard) << 32) + starts // self.window,
                "offset": starts % self.window,
                "relevance": relevance[places],
            }
        )


def _group_by_owner(
    values: np.ndarray, owners: np.ndarray, size: int
) -> list[np.ndarray]:
    grouped = np.sort(owners << 32 | values) & 0xFFFFFFFF
    return np.split(grouped, np.cumsum(np.bincount(owners, minlength=size)))


def _compute_buckets(texts: list[bytes]) -> dict[str, np.ndarray]:
    return {"cell": compute_minhashes(texts, gram_octets=1) % MINHASH_BUCKETS}


def _compute_buckets_and_term_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    return _compute_buckets(texts) | {"n_terms": Words(texts, NOT_ALPHANUMERIC).counts}
