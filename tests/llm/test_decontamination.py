"""Tests for winnowing-based decontamination against a brute-force n-gram search."""

import random
from collections import Counter, defaultdict

import pytest

from cabledger.llm.decontamination import drop_contaminated, find_contamination
from cabledger.operators.joins import BROADCAST_LIMIT_SETTING
from cabledger.session import temporary_settings
from tests.llm.made_up import (
    make_docs_df,
    make_edge_case_docs,
    tokenize_words,
    prose,
    with_conflicting_columns,
)


def benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def brute_force(docs, items, window):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in docs:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    hit_positions.update(range(start, start + size))
                    matched_ids.update(str(item_id) for item_id in item_ids - {None})
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(matched_ids)
        ), contaminated


def assert_matches_brute_force(spark, docs, items, window=13, ngram_size=7):
    result_df = find_contamination(
        make_docs_df(spark, docs, True), benchmark(spark, items), window, ngram_size
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(row.hit_words),
            tuple(row.item_ids),
            row.contaminated,
        )
        for row in result_df.collect()
    ) == Counter(brute_force(docs, items, window))


def test_edge_case_documents_and_benchmark_items(spark):
    words = tokenize_words(prose(7, 170))
    items = [(size, " ".join(words[10 * size : 11 * size])) for size in range(1, 16)]
    items += [
        (10, prose(100, 60)),
        (10, prose(100, 60)),
        (None, prose(2, 20)),
        (20, "ha " * 20),
    ]
    assert_matches_brute_force(
        spark,
        make_edge_case_docs(),
        [*items, (21, None), (22, " .. "), (23, "one, two!")],
    )


@pytest.mark.parametrize(("window", "gram"), [(13, 7), (9, 2), (6, 6)])
def test_random_overlaps_in_small_vocabulary_with_broadcast_disabled(
    spark, window, gram
):
    rng = random.Random(window)

    def make_random_docs(count, min_words, max_words):
        sizes = (rng.randint(min_words, max_words) for _ in range(count))
        return [
            (n, " ".join(rng.choices("aAb", k=size))) for n, size in enumerate(sizes)
        ]

    no_broadcast_conf = {
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with temporary_settings(spark, no_broadcast_conf):
        assert_matches_brute_force(
            spark,
            make_random_docs(100, 0, 60),
            make_random_docs(12, 5, 25),
            window,
            gram,
        )


def test_drops_at_five_percent_overlap_and_ignores_partial_windows(spark):
    words = [f"w{i}" for i in range(20)]
    docs = [
        (1, " ".join(words[:13] + ["x"] * 247)),
        (2, " ".join(words[:13] + ["x"] * 248)),
        (3, " ".join(words[:12])),
        (3, " ".join(words[3:])),
        (None, None),
    ]
    input_df = make_docs_df(spark, docs, clashing=True)
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, " ".join(words))]))
    assert clean_df.columns == input_df.columns
    assert Counter(row[:2] for row in clean_df.collect()) == Counter(
        [docs[1], docs[2], docs[4]]
    )


def test_phrase_repeated_on_both_sides_does_not_cause_join_explosion(spark):
    docs = [(1, "ha " * 50_000), (2, "ho hum " * 20_000), (3, "ha " * 12)]
    assert_matches_brute_force(
        spark, docs, [(1, "ha " * 50_000), *[(2, "hum ho " * 100)] * 500]
    )


def test_empty_inputs(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, [(1, "a document")], [])
