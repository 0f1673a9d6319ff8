"""Quality filters for within-document repetition, measured with a word-level suffix array.

Suffixes with a common prefix form an LCP interval, and the deepest interval containing a suffix
gives the longest repeat starting at that position. A repeat is maximal unless it is contained in
the repeat starting at the previous word. The union of maximal repeats is the text's repeated part.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.llm.arrays import merge_spans, lengths_to_offsets, reduce_segments
from cabledger.llm.suffix_arrays import (
    build_suffix_array_by_doubling,
    compute_permuted_lcp,
)
from cabledger.llm.texts import WHITE_SPACE, Words, list_array, with_text_metrics

SYMBOLS = b"#*$%&|<>"
METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeats array<struct<start:long, end:long>>"
)


@dataclass(frozen=True)
class RepetitionLimits:
    """Filter thresholds. Repeats shorter than ``min_repeat_words`` do not count toward coverage."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_word_percent: int = 20
    max_char_percent: int = 20
    max_repeat_words: int = 200


def evaluate_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Compute repetition metrics per ``text`` and flag passing rows as ``kept``, without a shuffle.

    Words are split on ASCII whitespace. These columns are added or replaced:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (any of ``#*$%&|<>``).
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``repeats``: the word spans covered by repeats, including first occurrences.
      ``n_repeat_words`` and ``repeat_chars`` give their total size; ``longest_repeat`` is in words.
    - ``base_failed``: the text has too few words or too high a percentage of repeated words.
    - ``kept``: ``base_failed`` is false, and both the percentage of repeated characters and the
      longest repeat are within limits.

    Null and empty texts have zero metrics and fail. Limits are inclusive. Each row is evaluated
    independently and in full, regardless of length or duplicates. Empty input yields empty output.
    """
    metrics_df = with_text_metrics(
        docs,
        lambda texts: _compute_metrics(texts, limits.min_repeat_words),
        METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < limits.min_words) | (
        100 * F.col("n_repeat_words") > limits.max_word_percent * n_words
    )
    within_limits = (F.col("longest_repeat") <= limits.max_repeat_words) & (
        100 * F.col("repeat_chars") <= limits.max_char_percent * F.col("word_chars")
    )
    return metrics_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & within_limits}
    )


def compute_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    suffix_array = build_suffix_array_by_doubling(symbols)
    lcp = compute_permuted_lcp(symbols, suffix_array)
    lcp[suffix_array[:-1]] = np.maximum(lcp[suffix_array[:-1]], lcp[suffix_array[1:]])
    return lcp


def _compute_metrics(texts: list[bytes], min_repeat_words: int) -> dict:
    words = Words(texts, WHITE_SPACE)
    vocabulary, word_ids = words.numbered()
    char_offsets = lengths_to_offsets(pc.utf8_length(vocabulary).to_numpy()[word_ids])

    # Give each text a disjoint id range so the batch's suffix array finds no repeats across texts.
    repeat_lengths = compute_longest_repeats(words.owners * len(vocabulary) + word_ids)
    maximal_starts = np.flatnonzero(
        (repeat_lengths >= min_repeat_words) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    doc_shifts = words.owners[maximal_starts]
    starts, ends = merge_spans(
        maximal_starts + doc_shifts,
        maximal_starts + repeat_lengths[maximal_starts] + doc_shifts,
    )
    span_offsets = np.searchsorted(
        starts, words.offsets + np.arange(len(words.offsets))
    )
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(span_offsets))
    starts = starts - doc_indices
    ends = ends - doc_indices
    spans = [starts - words.offsets[doc_indices], ends - words.offsets[doc_indices]]
    return {
        "n_words": words.counts,
        "word_chars": np.diff(char_offsets[words.offsets]),
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": reduce_segments(np.add, ends - starts, span_offsets),
        "repeat_chars": reduce_segments(
            np.add, char_offsets[ends] - char_offsets[starts], span_offsets
        ),
        "longest_repeat": reduce_segments(np.maximum, repeat_lengths, words.offsets),
        "repeats": list_array(
            pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
        ),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
