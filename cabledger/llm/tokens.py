"""Batched byte-level BPE tokenization using the JSON file of a ``tokenizers`` model.

BPE merges dominate the cost, and words repeat often. Texts are therefore split at boundaries where
the pre-tokenizer always splits, and each task encodes a distinct fragment once, with ``tiktoken``.
"""

import json
import os
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from cabledger.llm.arrays import lengths_to_offsets
from cabledger.llm.texts import binary_array, bytes_matching

DEFAULT_MODEL = "byte_bpe_50k.json"
FRAGMENT_CACHE_SIZE = 400_000

# Pre-tokenization regex that byte-level BPE models apply before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Safe as a delimiter because no fragment contains a letter followed by punctuation.
DIVIDER = "a!"

LETTER, ENDS_LETTERS, SOLID, PRINTABLE, SPACE, NEWLINE = (1 << bit for bit in range(6))
BYTE_KINDS = {
    LETTER: rb"[A-Za-z]",
    ENDS_LETTERS: rb"[^A-Za-z\x80-\xFF]",
    SOLID: rb"[!-~\xC3-\xE0\xE4-\xF4]",  # first byte of a character that cannot be whitespace
    PRINTABLE: rb"[!-~]",
    SPACE: rb" ",
    NEWLINE: rb"\n",
}


class BytePairEncoder:
    """BPE encoder that produces the same ids as ``tokenizers``, without adding special tokens.

    Special token strings are encoded as ordinary text. The model file is read at construction, and
    the vocabulary is shipped to executors in the task closure. Defaults to the 50k model in the
    directory given by the ``TOKENIZER_DIR`` environment variable.
    """

    def __init__(self, path: str | None = None) -> None:
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            model = json.load(file)
        _validate_bpe_model(model)
        vocab = model["model"]["vocab"]
        char_to_byte = _build_byte_char_mapping()
        self.vocabulary = [
            token.translate(char_to_byte).encode("latin-1")
            for token in sorted(vocab, key=vocab.get)
        ]
        self.size = max(
            [len(vocab), *(token["id"] + 1 for token in model["added_tokens"])]
        )
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data = b"".join(texts)
        starts = lengths_to_offsets([len(text) for text in texts])
        is_boundary = self._safe_cuts(data)
        is_boundary[starts] = True
        bounds = np.flatnonzero(is_boundary)
        fragments = binary_array(data, bounds).dictionary_encode()
        encoded = self._merged(fragments.dictionary).take(fragments.indices)
        offsets = (
            lengths_to_offsets(pc.binary_length(encoded).to_numpy())[
                bounds.searchsorted(starts)
            ]
            // 4
        )
        return np.frombuffer(encoded.buffers()[2] or b"", "<u4", offsets[-1]), offsets

    def _safe_cuts(self, data: bytes) -> np.ndarray:
        """Mark splits after letter runs, before a word's leading space and after a lone newline."""
        byte_flags = np.frombuffer(
            bytes(2) + data.translate(self._kinds) + bytes(2), np.uint8
        )

        def has_flag(flag: int, shift: int) -> np.ndarray:
            return byte_flags[2 + shift : 3 + shift + len(data)] & flag != 0

        return (
            has_flag(LETTER, -1) & has_flag(ENDS_LETTERS, 0)
            | has_flag(SPACE, 0) & has_flag(SOLID, 1)
            | has_flag(PRINTABLE, -2) & has_flag(NEWLINE, -1) & has_flag(SOLID, 0)
        )

    def _merged(self, fragments: pa.Array) -> pa.Array:
        """Return each fragment's token ids as packed bytes, encoding only cache misses."""
        if len(self._known) > FRAGMENT_CACHE_SIZE:
            self._known.clear()
        fragment_bytes = fragments.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(self._known.get, fragment_bytes)), pa.large_binary())
        cache_misses = fragment_bytes[cached.is_null().to_numpy(zero_copy_only=False)]

        joined = DIVIDER.encode().join([*cache_misses, b""]).decode(errors="replace")
        token_ids = self._merger.encode_to_numpy(joined, allowed_special="all")
        is_divider = token_ids == self.size
        ends = np.flatnonzero(is_divider) - np.arange(len(cache_misses))
        encoded = binary_array(
            token_ids[~is_divider].astype("<u4"), 4 * np.append(0, ends)
        )
        self._known.update(zip(cache_misses, encoded.to_numpy(zero_copy_only=False)))
        return pc.replace_with_mask(cached, cached.is_null(), encoded)

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-pairs",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={token: rank for rank, token in enumerate(self.vocabulary)},
            special_tokens={DIVIDER: self.size},
        )

    @cached_property
    def _kinds(self) -> bytes:
        byte_flags = np.zeros(256, np.uint8)
        for flag, pattern in BYTE_KINDS.items():
            byte_flags[list(bytes_matching(pattern))] |= flag
        return byte_flags.tobytes()


def _validate_bpe_model(model: dict) -> None:
    pre_tokenizer = model["pre_tokenizer"] or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if not is_byte_level or pre_tokenizer["add_prefix_space"] or model["normalizer"]:
        raise ValueError(
            "only byte-level BPE without normalisation or prefix space is supported"
        )
    vocab = model["model"]["vocab"]
    merges = model["model"]["merges"]
    merged_ids = [vocab["".join(pair).replace(" ", "")] for pair in merges]
    if merged_ids != sorted(merged_ids):
        raise ValueError("the model's ids must follow the order of its merges")


def _build_byte_char_mapping() -> dict[int, int]:
    """Map the model file's placeholder code points (U+0100 and up) to non-printable bytes."""
    return dict(enumerate(bytes_matching(rb"[^!-~\xA1-\xAC\xAE-\xFF]"), start=256))
