"""Vectorized suffix array and longest common prefix (LCP) construction within a single task."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cabledger.llm.arrays import lengths_to_offsets, concat_ranges, find_run_boundaries

PENDING = -1


def build_suffix_array_by_induction(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by induced sorting (SA-IS).

    Each suffix is classified as S-type (smaller than the next) or L-type (larger). The substrings
    between leftmost S-type (LMS) positions are ranked, the reduced string of ranks is sorted
    recursively, and the order of all other suffixes is induced in two linear scans (Nong, Zhang and
    Chan, 2009). Best suited to long texts with short runs of the same symbol, since each symbol in
    a run takes a separate iteration.
    """
    return _sort_suffixes(np.append(symbols.astype(np.int32) + 1, np.int32(0)))[1:]


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    lms_ranks = _rank_lms_substrings(2 * text + is_s_type, lms_positions)
    order = (
        _sort_suffixes(lms_ranks)
        if lms_ranks.max() + 1 < len(lms_positions)
        else np.argsort(lms_ranks)
    )
    return _induced_sort(text, is_s_type, lms_positions[order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, determined by the symbol after each one's leading run."""
    bounds = find_run_boundaries(text)
    run_symbols = text[bounds[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], True), np.diff(bounds)
    )


def _rank_lms_substrings(
    typed_symbols: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring.

    Uses a radix sort that packs as many symbols as fit into each integer key. The suffix type is
    stored in each symbol's lowest bit, so no substring is a proper prefix of another.
    """
    lms_ends = np.append(lms_positions[1:], lms_positions[-1])
    symbol_bits = int(typed_symbols.max()).bit_length()
    ranks = np.zeros(len(lms_positions), np.int64)
    tied, depth = np.arange(len(lms_positions)), 0
    while len(tied):
        keys = ranks[tied]
        starts = lms_positions[tied]
        limits = lms_ends[tied]
        for _ in range((63 - int(keys.max()).bit_length()) // symbol_bits):
            keys = keys << symbol_bits | typed_symbols.take(
                np.minimum(starts + depth, limits)
            )
            depth += 1
        order = np.argsort(keys)
        tied = tied[order]
        old_bounds = find_run_boundaries(ranks[tied])
        new_bounds = find_run_boundaries(keys[order])
        sizes = np.diff(new_bounds)
        ranks[tied] += new_bounds[:-1].repeat(sizes) - old_bounds[:-1].repeat(
            np.diff(old_bounds)
        )
        tied = tied[(sizes > 1).repeat(sizes) & (starts + depth <= limits)[order]]
    return (np.cumsum(np.bincount(ranks) > 0, dtype=np.int32) - 1)[ranks]


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type order from the sorted LMS suffixes, then the S-type order from that."""
    size, max_symbol = len(text), int(text.max())
    counts = np.bincount(2 * text + is_s_type, minlength=2 * max_symbol + 2)
    offsets = lengths_to_offsets(counts)
    bucket_starts = offsets[:-1:2]
    bucket_ends = offsets[2::2]
    is_l_slot = np.repeat(np.tile([True, False], max_symbol + 1), counts)

    suffix_array = is_l_slot * np.int32(PENDING)
    lms_counts = np.bincount(text[sorted_lms], minlength=max_symbol + 1)
    suffix_array[concat_ranges(bucket_ends - lms_counts, lms_counts)] = sorted_lms
    _induce_pass(suffix_array, bucket_starts.copy(), np.roll(text * ~is_s_type, 1))
    suffix_array[1:][~is_l_slot[1:]] = PENDING
    _induce_pass(suffix_array[::-1], size - bucket_ends, np.roll(text * is_s_type, 1))
    return suffix_array


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan ``suffix_array`` once, inserting each suffix's predecessor at the head of its bucket.

    All slots before the first pending one are final, so they are processed as one batch. A 0 in
    ``predecessor_buckets`` means the suffix has no predecessor to insert in this pass.
    """
    cursor, batch_size = 0, 256
    while cursor < len(suffix_array):
        batch = suffix_array[cursor : cursor + batch_size]
        min_index = batch.argmin()
        if batch[min_index] == PENDING:
            batch = batch[:min_index]
        cursor = cursor + len(batch)
        batch_size = min(2 * len(batch) + 1024, 32768)

        buckets = predecessor_buckets.take(batch)
        active_indices = (buckets != 0).nonzero()[0]
        if len(active_indices):
            sort_keys = (
                buckets.take(active_indices).astype(np.int64) << 32 | active_indices
            )
            sort_keys.sort()
            buckets = sort_keys >> 32
            bounds = find_run_boundaries(buckets)
            run_starts = bounds[:-1]
            buckets = buckets.take(run_starts)
            insert_counts = bounds[1:] - run_starts
            free_slots = bucket_heads.take(buckets)
            targets = (free_slots - run_starts).repeat(insert_counts) + np.arange(
                len(sort_keys)
            )
            suffix_array[targets] = batch[sort_keys & 0xFFFFFFFF] - 1
            bucket_heads[buckets] = free_slots + insert_counts


def build_suffix_array_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    Each iteration sorts only the suffixes that are still tied (Larsson and Sadakane, 2007). Best
    suited to word sequences, where most ties resolve within two iterations and even long repeats
    need only a few more.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    keys = symbols
    prefix_length = 1
    while len(tied):
        order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied[order]]
        bounds = find_run_boundaries(keys[order])
        sizes = np.diff(bounds)
        ranks[suffixes] = np.repeat(tied[bounds[:-1]] + 1, sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        suffixes = suffix_array[tied]
        keys = ranks[suffixes] << 32 | ranks[np.minimum(suffixes + prefix_length, size)]
        prefix_length *= 2
    return suffix_array


def compute_permuted_lcp(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its suffix array predecessor, in text order (PLCP).

    Only irreducible values need comparisons; every other value is the previous one minus 1
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(symbols)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    positions = np.arange(size, dtype=np.int32)
    is_boundary = (positions == 0) | (predecessors == 0) | (predecessors == size)
    irreducible = np.flatnonzero(
        is_boundary | (np.roll(symbols, 1) != symbols.take(predecessors - 1))
    )
    ends = positions.copy()
    ends[irreducible] += _common_prefix_lengths(
        symbols, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(ends) - positions


def _common_prefix_lengths(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the LCP length of each suffix pair, comparing chunks that double in width."""
    limits = len(symbols) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active_pairs = np.arange(len(left))
    offset = 0
    width = 16 // symbols.itemsize
    while len(active_pairs):
        chunks = sliding_window_view(np.pad(symbols, (0, width))[offset:], width)
        mismatches = chunks[left[active_pairs]] != chunks[right[active_pairs]]
        match_lengths = mismatches.argmax(axis=1)
        match_lengths[(match_lengths == 0) & ~mismatches[:, 0]] = width
        lengths[active_pairs] += match_lengths
        offset += width
        active_pairs = active_pairs[
            (match_lengths == width) & (limits[active_pairs] > offset)
        ]
        width *= 2
    return np.minimum(lengths, limits)
