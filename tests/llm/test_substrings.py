"""Test repeated substring removal against a brute-force sliding-window reference."""

import random
import re
from collections import Counter

import pytest

from cabledger.llm.substrings import remove_repeated_substrings
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    make_docs_df,
    make_edge_case_docs,
    prose,
)


def brute_force(docs, width):
    ranked = [
        (2**63 if id_ is None else id_, id_, (text or "").encode())
        for id_, text in docs
    ]
    first_seen_rank = {}
    for rank, _, data in sorted(ranked, key=lambda row: row[0]):
        for start in range(len(data) - width + 1):
            first_seen_rank.setdefault(data[start : start + width], rank)
    for rank, id_, data in ranked:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_seen_rank[data[start : start + width]] < rank:
                removal_mask[start : start + width] = b"\1" * width
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        yield id_, len(data), spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )


def assert_matches_brute_force(spark, docs, width=50, **options):
    rows = remove_repeated_substrings(
        make_docs_df(spark, docs), width, **options
    ).collect()
    actual = (
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept_bytes))
        for r in rows
    )
    assert Counter(actual) == Counter(brute_force(docs, width))


@pytest.mark.parametrize("block_bytes", [2**22, 6000])
def test_handles_edge_case_docs_in_single_and_multiple_blocks(spark, block_bytes):
    assert_matches_brute_force(spark, make_edge_case_docs(), block_bytes=block_bytes)


@pytest.mark.parametrize("width", [8, 13, 17])
def test_removes_random_repeats_over_binary_alphabet(spark, width):
    rng = random.Random(width)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(80)]
    assert_matches_brute_force(spark, docs, width, block_bytes=1500)


def test_removes_random_repeats_with_small_fan_out(spark):
    rng = random.Random(0)
    docs = [(n, "".join(rng.choices("ab", k=rng.randrange(200)))) for n in range(80)]
    assert_matches_brute_force(spark, docs, 13, block_bytes=1500, fan_out=5)


@pytest.mark.parametrize("fan_out", [1024, 4])
def test_handles_skew_from_frequent_substring_and_duplicate_rows(spark, fan_out):
    shared_text = prose(1, 9)
    affixes = [prose(seed, 12) for seed in range(10, 30)]
    docs = [
        (n, f"{affixes[n % 20]}{n % 7}{shared_text}{n % 11}{affixes[n % 13]}")
        for n in range(400, 0, -1)
    ]
    assert_matches_brute_force(
        spark, docs + [(7, prose(2, 40))] * 200, block_bytes=8000, fan_out=fan_out
    )


def test_matches_require_minimum_length_and_never_span_documents(spark):
    text = "".join(map(chr, range(33, 127)))
    docs = [
        (1, text[:60]),
        (2, text[60:]),
        (3, text[:50]),
        (4, text[:49]),
        (5, text[30:90]),
    ]
    deduplicated = (
        remove_repeated_substrings(make_docs_df(spark, docs))
        .select("doc_id", "text")
        .collect()
    )
    assert dict(deduplicated) == {**dict(docs), 3: ""}


def test_partial_utf8_character_is_dropped_from_text_but_kept_in_bytes(spark):
    shared = "s" * 25 + "t" * 25
    result_df = remove_repeated_substrings(
        make_docs_df(spark, [(1, f"{shared}é"), (2, f"a{shared}èb")])
    )
    second_doc = result_df.filter("doc_id = 2").first()
    assert (second_doc.text, second_doc.kept_bytes) == ("ab", b"a\xa8b")


def test_preserves_extra_columns_and_null_text(spark):
    docs_df = make_docs_df(spark, [(1, None), (2, "short")], clashing=True)
    rows = remove_repeated_substrings(docs_df).orderBy("doc_id").collect()
    assert [(row.text, row.removed) for row in rows] == [(None, []), ("short", [])]
    assert {rows[0][name] for name in CONFLICTING_COLUMNS if name != "removed"} == {
        "mine"
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_docs_df(spark, [])).collect() == []


def test_text_shuffle_is_reused_across_all_three_passes(spark):
    result_df = remove_repeated_substrings(
        make_docs_df(spark, make_edge_case_docs()), block_bytes=20_000
    )
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert len(re.findall(r"ReusedExchange .*text#", final_plan)) >= 2
    assert "hashpartitioning(block" not in final_plan
