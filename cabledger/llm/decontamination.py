"""Detect benchmark passages in training text by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Documents and benchmark items are fingerprinted with the minimum k-gram hash of each word window.
The choice depends only on the window, so a shared window always yields a common fingerprint.
Fingerprints are joined along with their context words, and each match is extended in both
directions by comparing words. No shared window is missed, and no hash collision counts as a match.

A size-bounded Bloom filter discards nearly all document fingerprints during the scan, so the texts
are never shuffled, regardless of benchmark size.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    concat_ranges,
    find_run_boundaries,
    mix64,
    sliding_window_min,
)
from cabledger.llm.texts import (
    NOT_ALPHANUMERIC,
    Words,
    decode_utf8,
    list_array,
    row_key,
    unwrap_rows,
    with_text_metrics,
    wrap_rows,
)
from cabledger.operators.joins import broadcast_if_small, materialize_lookup
from cabledger.storage import IterationTables

# The Bloom filter uses two 64-bit words per fingerprint, capped at 16 MiB.
MAX_FILTER_WORDS = 2**21
FILTER_SHIFTS = (40, 46, 52, 58)

FINGERPRINTS_SCHEMA = (
    "n_words long, marks array<struct<fingerprint:long, guarantee:int, position:long, "
    "before:array<string>, onward:array<string>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    min_percent: int = 5,
) -> DataFrame:
    """Find spans in each ``text`` that match ``window`` consecutive words of a benchmark item.

    A shorter, non-empty item counts as one window. Words are runs of letters, digits and non-ASCII
    characters, ignoring ASCII case. For each row of ``docs``, returns ``doc_id``, ``row_key``,
    ``n_words``, ``hit_words`` (matched word positions), ``item_ids`` (sorted strings) and
    ``contaminated`` (true if at least one word and at least ``min_percent`` of all words match).

    Null texts have no words, and long texts are not truncated. Items with a null id still match but
    are omitted from ``item_ids``, which is deduplicated. Duplicate rows get the same result, and
    ``doc_id`` may be null. Other columns are ignored. An empty benchmark produces no matches.
    """
    if not 0 < gram <= window:
        raise ValueError("gram must lie between 1 and window")
    winnower = _Winnower(window, gram)
    tables = IterationTables(docs.sparkSession, "contamination")
    items_df = tables.store(_fingerprint_benchmark_items(benchmark, winnower))
    n_fingerprints, guarantees = items_df.agg(
        F.count("*"), F.collect_set("guarantee")
    ).first()
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(items_df, n_fingerprints)
    )

    scanned_df = with_text_metrics(
        docs.select("doc_id", "text"),
        lambda texts: winnower.mark_documents(texts, guarantees, bloom.value),
        FINGERPRINTS_SCHEMA,
    )
    scanned_df = tables.store(
        scanned_df.select("doc_id", row_key().alias("row_key"), "n_words", "marks")
    )
    matches_df = tables.store(
        _extend_matches(
            scanned_df.select("row_key", F.inline("marks")), items_df, window
        )
    )
    tables.keep_only(scanned_df, matches_df)
    n_matched = F.size("hit_words").cast("long")
    return (
        scanned_df.join(matches_df, "row_key", "left")
        .select(
            "doc_id",
            "row_key",
            "n_words",
            F.coalesce("hit_words", F.array()).alias("hit_words"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
        .withColumn(
            "contaminated",
            (n_matched > 0) & (100 * n_matched >= min_percent * F.col("n_words")),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    flagged_df = find_contamination(docs, benchmark, **options).filter("contaminated")
    flagged_keys_df = materialize_lookup(
        flagged_df.select("row_key").distinct(), "contaminated"
    )
    return unwrap_rows(
        wrap_rows(docs, row_key=row_key()).join(flagged_keys_df, "row_key", "left_anti")
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, winnower: "_Winnower"
) -> DataFrame:
    """Return each item's fingerprints, deduplicated by context.

    Otherwise a phrase repeated in both an item and a document would cause a many-to-many join.
    """
    items_df = benchmark.select(F.col("item_id").cast("string"), "text")
    fingerprints_df = with_text_metrics(
        items_df, winnower.mark_items, FINGERPRINTS_SCHEMA
    )
    return (
        fingerprints_df.select("item_id", "n_words", F.inline("marks"))
        .drop("position")
        .distinct()
    )


def _extend_matches(
    doc_fingerprints_df: DataFrame, items_df: DataFrame, window: int
) -> DataFrame:
    """Collect, per document, the word positions and item ids of matches that span a full window."""
    start = F.col("doc.position") - _common_prefix_length("doc.before", "item.before")
    end = F.col("doc.position") + _common_prefix_length("doc.onward", "item.onward")
    min_length = F.least("item.n_words", F.lit(window))
    spans = F.collect_set(F.struct("start", "end"))
    positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    return (
        doc_fingerprints_df.alias("doc")
        .join(broadcast_if_small(items_df).alias("item"), "fingerprint")
        .filter(end - start >= min_length)
        .select("row_key", "item_id", start.alias("start"), end.alias("end"))
        .groupBy("row_key")
        .agg(
            F.sort_array(F.array_distinct(positions)).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )


def _common_prefix_length(left: str, right: str) -> Column:
    is_equal = F.zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return F.array_position(F.array_append(is_equal, False), False) - 1


def _build_bloom_filter(items_df: DataFrame, n_fingerprints: int) -> np.ndarray:
    """Build a blocked Bloom filter in which each fingerprint sets a few bits of one 64-bit word."""
    words = np.zeros(
        min(2 ** (n_fingerprints.bit_length() + 1), MAX_FILTER_WORDS), np.int64
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(fingerprint >> {shift} & 63))" for shift in FILTER_SHIFTS
    )
    word_index = F.col("fingerprint").bitwiseAND(len(words) - 1).alias("place")
    word_masks = (
        items_df.groupBy(word_index)
        .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
        .toArrow()
    )
    words[word_masks["place"].to_numpy()] = word_masks["bits"].to_numpy()
    return words.view(np.uint64)


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    words = bloom[(fingerprints & len(bloom) - 1).astype(np.int64)]
    all_bits_set = np.ones_like(words)
    for shift in FILTER_SHIFTS:
        all_bits_set &= words >> (fingerprints >> shift & 63)
    return all_bits_set.astype(bool)


@dataclass(frozen=True)
class _Winnower:
    """Select fingerprints so that every shared span reaching the guarantee threshold contains one.

    The threshold is ``window`` words. Shorter items use the smaller of their own length and
    ``gram``, and documents are winnowed at those thresholds as well.
    """

    window: int
    gram: int

    def mark_items(self, texts: list[bytes]) -> dict:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        short_guarantees = np.minimum(words.counts, self.gram)
        item_guarantees = np.where(
            words.counts < self.window, short_guarantees, self.window
        )
        candidates = self._winnow(words, set(item_guarantees.tolist()) - {0})
        positions, _, guarantees = candidates
        return self._with_context(
            words, candidates, item_guarantees[words.owners[positions]] == guarantees
        )

    def mark_documents(
        self, texts: list[bytes], guarantees: list[int], bloom: np.ndarray
    ) -> dict:
        words = Words(texts, NOT_ALPHANUMERIC, lower=True)
        candidates = self._winnow(words, set(guarantees))
        return self._with_context(
            words, candidates, _might_contain(bloom, candidates[1])
        )

    def _winnow(self, words: Words, guarantees: set[int]) -> list[np.ndarray]:
        """Return the position, fingerprint and guarantee of each window's rightmost minimum hash."""
        results = []
        for guarantee in sorted(guarantees | {self.window}):
            gram_size = min(guarantee, self.gram)
            hashes = hash_ngrams(words.hashes, gram_size)
            keys = (hashes | 0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
            minima = sliding_window_min(keys, guarantee - gram_size + 1)
            positions = (~minima[find_run_boundaries(minima)[:-1]] & 0xFFFFFFFF).astype(
                np.int64
            )
            positions = positions[
                words.owners[positions] == words.owners[positions + gram_size - 1]
            ]
            guarantee_tags = np.full(len(positions), guarantee, np.int32)
            results.append(
                (positions, mix64(hashes[positions] + guarantee), guarantee_tags)
            )
        return [np.concatenate(column) for column in zip(*results)]

    def _with_context(
        self, words: Words, candidates: list[np.ndarray], mask: np.ndarray
    ) -> dict:
        """Build the ``FINGERPRINTS_SCHEMA`` columns for the candidates selected by ``mask``.

        Each fingerprint includes enough context words to cover any window that selected it.
        """
        order = np.flatnonzero(mask)[np.argsort(candidates[0][mask], kind="stable")]
        positions, fingerprints, guarantees = (column[order] for column in candidates)
        text_indices = words.owners[positions]
        local_positions = positions - words.offsets[text_indices]
        n_before = np.minimum(local_positions, np.maximum(guarantees - self.gram, 0))
        n_onward = np.minimum(words.counts[text_indices] - local_positions, self.window)

        def gather_words(indices: np.ndarray, counts: np.ndarray) -> pa.Array:
            return list_array(
                decode_utf8(words.spellings.take(indices)), lengths_to_offsets(counts)
            )

        fields = {
            "fingerprint": fingerprints.view(np.int64),
            "guarantee": guarantees,
            "position": local_positions,
            "before": gather_words(-concat_ranges(1 - positions, n_before), n_before),
            "onward": gather_words(concat_ranges(positions, n_onward), n_onward),
        }
        rows = pa.record_batch(fields).to_struct_array()
        offsets = np.searchsorted(positions, words.offsets)
        return {"n_words": words.counts, "marks": list_array(rows, offsets)}
