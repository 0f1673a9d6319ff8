"""Array steps that several operators take inside their tasks."""

import numpy as np

GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where each of some items starts when they lie end to end, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the number of values."""
    changes = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=changes[1:-1])
    return changes.nonzero()[0]


def reduce_segments(
    operation: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype=np.int64
) -> np.ndarray:
    """``operation`` over the values between each offset and the next; 0 where there are none."""
    filled = offsets[1:] > offsets[:-1]
    results = np.zeros(len(filled), dtype)
    results[filled] = operation.reduceat(values, offsets[:-1][filled], dtype=dtype)
    return results


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are one run."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.ones(len(starts) + 1, bool)
    gaps[1:-1] = starts[1:] > ends[:-1]
    return starts[gaps[:-1]], ends[gaps[1:]]


def sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` consecutive ones."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def mix64(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every bit spread over all others (the SplitMix64 finaliser)."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(symbols: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """A polynomial hash, at every start, of ``size`` unsigned symbols that lie ``stride`` apart."""
    count = max(len(symbols) - (size - 1) * stride, 0)
    hashes = np.full(count, size, np.uint64)
    for shift in range(0, size * stride, stride):
        hashes += symbols[shift : shift + count]
        hashes *= GOLDEN_RATIO
    return hashes


def sliding_uint64(data: bytes) -> np.ndarray:
    """The eight bytes from each position of ``data`` on, as one number; zeros follow the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def compute_minhashes(texts: list[bytes], gram_octets: int) -> np.ndarray:
    """A MinHash of each text's strings of ``8 * gram_octets`` bytes, which similar texts share."""
    padded = (sliding_uint64(text.ljust(8 * gram_octets))[:-7] for text in texts)
    least = [hash_ngrams(loads, gram_octets, stride=8).min() for loads in padded]
    return mix64(np.array(least, np.uint64))


def hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece of ``data``. No piece may be empty."""
    loads = sliding_uint64(data)

    def leading(at: np.ndarray, available: np.ndarray) -> np.ndarray:
        return loads[at] << (64 - 8 * np.minimum(available, 8)).astype(np.uint64)

    hashes = leading(starts, lengths) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    shifts = 8 * concat_ranges(np.ones_like(counts), counts)
    pieces = np.repeat(longer, counts)
    rest = leading(starts[pieces] + shifts, lengths[pieces] - shifts)
    rest = mix64(rest + shifts.astype(np.uint64) * GOLDEN_RATIO)
    hashes[longer] += reduce_segments(
        np.add, rest, lengths_to_offsets(counts), np.uint64
    )
    return mix64(hashes)
