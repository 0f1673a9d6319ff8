"""Tests for suffix arrays, the BPE encoder and corpus counts against reference implementations."""

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cabledger.llm.arrays import merge_spans, hash_slices, sliding_window_min
from cabledger.llm.blocks import (
    BLOCK_BYTES,
    COUNTS_SCHEMA,
    MAX_TASKS,
    Blocks,
    Postings,
    with_distribution_hash,
)
from cabledger.llm.suffix_arrays import (
    build_suffix_array_by_doubling,
    build_suffix_array_by_induction,
    compute_permuted_lcp,
)
from cabledger.llm.tokens import DEFAULT_MODEL, BytePairEncoder
from tests.llm.made_up import make_docs_df, make_edge_case_docs, prose
from tests.support.compare import to_multiset

HYPOTHESIS_SETTINGS = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)
EDGE_CASE_FRAGMENTS = [
    *"ab Z1.'!\n\t\r\x1c\x85\u00a0\u2003\u3000é語\U0001f695",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def fibonacci_word(length: int) -> bytes:
    previous, current = b"b", b"a"
    while len(current) < length:
        previous, current = current, current + previous
    return current


def assert_suffix_array_correct(text: bytes) -> None:
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_array = build_suffix_array_by_induction(symbols)
    assert (
        suffix_array.tolist()
        == build_suffix_array_by_doubling(symbols).tolist()
        == expected
    )
    expected_lcp = [
        len(os.path.commonprefix([text[prev_start:], text[start:]]))
        for prev_start, start in zip([len(text), *expected], expected)
    ]
    assert (
        compute_permuted_lcp(symbols, suffix_array)[suffix_array].tolist()
        == expected_lcp
    )


@HYPOTHESIS_SETTINGS
@given(st.lists(st.sampled_from([0, 1, 2, 255]), max_size=120).map(bytes))
def test_suffix_arrays_of_random_texts(text):
    assert_suffix_array_correct(text)


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(2000),
        b"a" * 1500,
        b"ab" * 700,
        bytes(range(256)) * 5,
        prose(1, 900).encode(),
    ],
    ids=["fibonacci", "run", "period", "rising", "prose"],
)
def test_suffix_arrays_of_texts_that_need_recursion_or_many_passes(text):
    assert_suffix_array_correct(text)


@pytest.fixture(scope="module")
def encoders():
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )
    reference.encode_special_tokens = True
    return BytePairEncoder(), reference


def assert_encodings_match(encoders, texts: list[str]) -> None:
    encoder, reference = encoders
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_encoder_matches_tokenizers_at_pretokenization_boundaries(encoders, texts):
    assert_encodings_match(encoders, texts)


def test_encoder_matches_tokenizers_on_edge_case_documents(encoders):
    assert_encodings_match(encoders, [text or "" for _, text in make_edge_case_docs()])


def test_encoder_rejects_non_byte_level_model():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 2, 5, 12]), np.array([11, 5, 3, 7, 13]))
    assert list(zip(starts, ends)) == [(0, 7), (9, 11), (12, 13)]


@pytest.mark.parametrize("width", [1, 2, 5, 8, 19, 40])
def test_sliding_window_min(width):
    values = np.random.default_rng(0).integers(0, 99, 30)
    assert sliding_window_min(values, width).tolist() == [
        min(values[start : start + width]) for start in range(31 - width)
    ]


def test_slice_hashes_depend_only_on_content():
    data = b"abcdefgh\0\0ijklmnopqrstuvwxabcdefgh\0\0qrstuvwxijklmnop"
    slices = [(start, end) for end in range(len(data) + 1) for start in range(end)]
    starts, ends = np.array(slices).T
    pairs = set(
        zip((data[a:b] for a, b in slices), hash_slices(data, starts, ends - starts))
    )
    assert len(pairs) == len(dict(pairs)) == len({value for _, value in pairs})


@pytest.mark.parametrize("fan_out", [1024, 3, 2])
def test_each_block_receives_corpus_counts_for_its_keys(spark, fan_out):
    rng = np.random.default_rng(0)
    blocks = Blocks(count=5, tasks=3, fan_out=fan_out)
    all_keys = rng.integers(0, 2**64, 900, np.uint64)
    postings = [
        Postings(rng.choice(all_keys, 300), rng.integers(0, 9, 300)) for _ in range(5)
    ]
    totals = sum(
        (Counter(dict(zip(local.hashes, local.counts))) for local in postings),
        Counter(),
    )
    local_counts = pa.concat_tables(
        blocks.own_counts(block, local) for block, local in enumerate(postings)
    )
    global_counts = blocks.corpus_counts(spark.createDataFrame(local_counts))
    global_counts = global_counts.applyInArrow(
        lambda rows: rows, COUNTS_SCHEMA
    ).toArrow()
    for block, local in enumerate(postings):
        actual = blocks.look_up(
            global_counts.filter(global_counts["block"].to_numpy() == block),
            local.hashes,
        )
        assert actual.tolist() == [totals[key] for key in local.hashes]


@pytest.mark.parametrize(
    ("count", "fan_out"), [(1, 2), (7, 7), (8, 7), (50, 4), (64, 4), (65, 4)]
)
def test_routes_items_to_target_blocks_within_fan_out_limit(count, fan_out):
    blocks = Blocks(count, tasks=1, fan_out=fan_out)
    items_by_block = {
        block: [(target, block) for target in range(count)] for block in range(count)
    }
    for hop in range(len(blocks.strides)):
        messages = []
        for block, items in items_by_block.items():
            targets, origins = np.array(items).T
            messages += blocks.send(block, targets, hop, origins=origins).to_pylist()
        for endpoint in ("sender", "block"):
            assert max(Counter(row[endpoint] for row in messages).values()) <= fan_out
        items_by_block = defaultdict(list)
        for row in messages:
            items_by_block[row["block"]] += zip(row["targets"], row["origins"])
    assert {block: sorted(items) for block, items in items_by_block.items()} == {
        block: [(block, origin) for origin in range(count)] for block in range(count)
    }


def test_100_tb_corpus_uses_two_hops_and_bounded_task_count(spark):
    blocks = Blocks.of(spark.createDataFrame([(10**14,)], "weight long"), BLOCK_BYTES)
    assert (len(blocks.strides), blocks.tasks) == (2, MAX_TASKS)
    hashes = np.random.default_rng(0).integers(0, 2**64, 60_000, np.uint64)
    messages = blocks.own_counts(
        blocks.count - 1, Postings(hashes, np.zeros(len(hashes), np.int64))
    )
    assert len(hashes) / len(messages) > 10


def test_rejects_fan_out_below_two():
    with pytest.raises(ValueError, match="fan_out"):
        Blocks(count=5, tasks=1, fan_out=1)


def test_distribution_hash_salts_skewed_duplicates_and_preserves_rows(spark):
    docs_df = make_docs_df(
        spark, [(1, "same")] * 9000 + [(None, None)] * 500 + [(2, "rare")] * 2
    )
    hashed_df = with_distribution_hash(docs_df, block_bytes=10_000)
    assert to_multiset(hashed_df.drop("spread")) == to_multiset(docs_df)
    assert max(to_multiset(hashed_df.select("spread")).values()) == 2
