"""Shared helpers for text operators: row keys, batching and word tokenization."""

import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabledger.llm.arrays import (
    lengths_to_offsets,
    hash_slices,
    reduce_segments,
    find_run_boundaries,
)

# Small enough that the arrays built from one batch fit in the CPU cache.
BATCH_BYTES = 512 * 1024

MetricsFunction = Callable[[list[bytes]], Mapping[str, Sequence]]


def bytes_matching(pattern: bytes) -> bytes:
    """Return the byte values matched by a regex character class."""
    return b"".join(re.findall(pattern, bytes(range(256))))


WHITE_SPACE = bytes_matching(rb"[\x20\x09-\x0D]")
NOT_ALPHANUMERIC = bytes_matching(rb"[^0-9A-Za-z\x80-\xFF]")


def row_key() -> Column:
    """Return a 128-bit hash key derived from ``doc_id`` and ``text``."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("doc_id", "text")
    ]
    return F.unhex(F.substring(F.sha2(F.concat_ws(":", *parts), 256), 1, 32))


def text_bytes() -> Column:
    """Return the UTF-8 byte length of ``text``, or 0 if it is null."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def alphanumeric_words(text: Column) -> Column:
    """Split ``text`` into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    lowered = F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input in a ``row`` struct so ``columns`` can be added without name collisions."""
    working_columns = [column.alias(name) for name, column in columns.items()]
    return df.select(F.struct("*").alias("row"), *working_columns)


def unwrap_rows(df: DataFrame, *column_names: str) -> DataFrame:
    """Flatten the ``row`` struct, adding or replacing fields with the named working columns."""
    row = F.col("row")
    for name in column_names:
        row = row.withField(name, F.col(name))
    return df.select(row.alias("row")).select("row.*")


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each string as UTF-8 bytes, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_text_batches(
    texts: list[bytes], batch_bytes: int = BATCH_BYTES
) -> Iterator[list[bytes]]:
    """Yield consecutive batches of about ``batch_bytes`` without splitting any text."""
    starts = lengths_to_offsets([len(text) + 1 for text in texts])[:-1]
    bounds = find_run_boundaries(starts // batch_bytes)
    for start, end in zip(bounds, bounds[1:]):
        yield texts[start:end]


def with_text_metrics(
    docs: DataFrame, metrics_fn: MetricsFunction, schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``metrics_fn`` to batches of texts.

    Only ``text`` is sent to Python, with null treated as empty. Existing columns with the same
    names are replaced.
    """
    schema = ddl_to_arrow_schema(schema_ddl)

    @F.arrow_udf(StructType.fromDDL(schema_ddl))
    def measure_texts(texts: pa.Array) -> pa.Array:
        results = [
            pa.record_batch(dict(metrics_fn(batch)), schema)
            for batch in iter_text_batches(to_utf8_bytes(texts))
        ]
        return pa.concat_batches(results).to_struct_array()

    metrics = measure_texts("text")
    return docs.withColumns({name: metrics[name] for name in schema.names})


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and 64-bit ``offsets``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing invalid bytes with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )


class Words:
    """A batch of texts tokenized into one flat sequence of words.

    ``counts`` holds each text's word count, and ``offsets`` the index of its first word.
    """

    def __init__(
        self, texts: list[bytes], separators: bytes, lower: bool = False
    ) -> None:
        data = b"\n".join([b"", *texts, b""])
        self._data = data.lower() if lower else data
        self._separators = separators
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(data.translate(word_byte_table), bool)
        bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        self._starts = bounds[::2] + 1
        self._lengths = bounds[1::2] - bounds[::2]
        self.offsets = np.searchsorted(
            self._starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, stable across batches."""
        return hash_slices(self._data, self._starts, self._lengths)

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each word."""
        return binary_array(
            self._data.translate(None, self._separators),
            lengths_to_offsets(self._lengths),
        )

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the string vocabulary and each word's index."""
        encoded = self.spellings.dictionary_encode()
        return decode_utf8(encoded.dictionary), encoded.indices.to_numpy()

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return reduce_segments(np.add, word_values, self.offsets)
