"""Tests for repetition metrics against brute-force n-gram counts."""

import random
import re
from collections import Counter

from cabledger.llm.repetition import RepetitionLimits, evaluate_repetition
from tests.llm.made_up import make_docs_df, make_edge_case_docs, split_on_whitespace


def hash_ngrams(words, size):
    return [
        hash(tuple(words[start : start + size]))
        for start in range(len(words) - size + 1)
    ]


def assert_repetition_metrics_correct(row):
    words = split_on_whitespace(row.text)
    ngram_counts = Counter(hash_ngrams(words, 5))
    repeat_mask = bytearray(len(words))
    for start, ngram_hash in enumerate(hash_ngrams(words, 5)):
        if ngram_counts[ngram_hash] > 1:
            repeat_mask[start : start + 5] = b"\1" * 5
    lines = [line for line in (row.text or "").split("\n") if split_on_whitespace(line)]
    assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
    assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", row.text or ""))
    assert row.n_dup_lines == len(lines) - len(set(lines))
    assert row.repeats == [run.span() for run in re.finditer(b"\1+", repeat_mask)]
    assert row.n_repeat_words == sum(repeat_mask)
    assert row.repeat_chars == sum(
        len(word) for word, is_repeated in zip(words, repeat_mask) if is_repeated
    )
    assert row.base_failed == (
        len(words) < 10 or 100 * sum(repeat_mask) > 20 * len(words)
    )
    longest_repeat_hashes, next_size_hashes = (
        hash_ngrams(words, row.longest_repeat + extra) for extra in (0, 1)
    )
    assert (
        len(set(longest_repeat_hashes)) < len(longest_repeat_hashes)
        or row.longest_repeat == 0
    )
    assert len(set(next_size_hashes)) == len(next_size_hashes)


def test_metrics_on_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "bé ", "<b>\n", "\n"]
    texts = ("".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300))
    docs = [*make_edge_case_docs(), *enumerate(texts)]
    rows = evaluate_repetition(make_docs_df(spark, docs, clashing=True)).collect()
    assert Counter(row[:2] for row in rows) == Counter(docs)
    for row in rows:
        assert_repetition_metrics_correct(row)
        assert row["a.b"] == "mine" and not (row.kept and row.base_failed)


def test_each_limit_is_enforced_independently(spark):
    def make_text(n_repeated, n_unique, prefix="r"):
        repeated_phrase = " ".join(f"{prefix}{i:03}" for i in range(n_repeated))
        return " ".join(
            [repeated_phrase, *(f"w{i:03}" for i in range(n_unique)), repeated_phrase]
        )

    docs = [
        make_text(5, 40),
        make_text(5, 39),
        make_text(5, 40, "longer"),
        make_text(8, 400),
        make_text(9, 400),
        make_text(0, 9),
    ]
    limits = RepetitionLimits(max_repeat_words=8)
    rows = (
        evaluate_repetition(make_docs_df(spark, list(enumerate(docs))), limits)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in rows] == [False, True, False, False, False, True]
    assert [row.kept for row in rows] == [True, False, False, True, False, False]


def test_empty_input_and_null_text(spark):
    assert evaluate_repetition(make_docs_df(spark, [])).collect() == []
    assert_repetition_metrics_correct(
        evaluate_repetition(make_docs_df(spark, [(1, None)])).first()
    )
