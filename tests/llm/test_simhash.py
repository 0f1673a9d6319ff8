"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash

from cabledger.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cabledger.storage import materialize
from tests.llm.made_up import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    make_docs_df,
    make_edge_case_docs,
    prose,
    split_on_whitespace,
)
from tests.support.compare import to_multiset
from tests.support.events import recorded_work


def signed(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return signed(
        sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))
    )


@pytest.fixture(scope="module")
def corpus():
    """Return edge-case documents and a chain of near duplicates as (doc_id, text, fingerprint, group)."""
    words = prose(50, 900).split(" ")
    docs = make_edge_case_docs() + [
        (200 - step, " ".join(words[3 * step :])) for step in range(40)
    ]
    fingerprints = [reference_simhash(text) for _, text in docs]
    groups = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        if distance(fingerprints[i], fingerprints[j]) <= 2:
            groups = [groups[i] if group == groups[j] else group for group in groups]
    return [(*doc, *expected) for doc, expected in zip(docs, zip(fingerprints, groups))]


def get_min_id_in_group(corpus, group):
    return min(
        (row[0] for row in corpus if row[3] == group and row[0] is not None),
        default=None,
    )


def test_groups_are_connected_components_of_near_duplicate_pairs(spark, corpus):
    groups_df = near_duplicate_groups(
        make_docs_df(spark, [row[:2] for row in corpus], clashing=True)
    )
    assert to_multiset(
        groups_df.select("doc_id", "fingerprint", "component_id")
    ) == Counter(
        (doc_id, fingerprint, get_min_id_in_group(corpus, group))
        for doc_id, _, fingerprint, group in corpus
    )
    assert any(
        a[3] == b[3] and distance(a[2], b[2]) > 2 for a, b in combinations(corpus, 2)
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark, corpus):
    docs_df = make_docs_df(spark, [row[:2] for row in corpus], clashing=True)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    group_by_doc = {row[:2]: row[3] for row in corpus}
    assert Counter(
        (group_by_doc[row[:2]], row.doc_id) for row in deduplicated_rows
    ) == Counter(
        (group, get_min_id_in_group(corpus, group))
        for group in set(group_by_doc.values())
    )
    assert {row[2:] for row in deduplicated_rows} == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


@pytest.mark.parametrize(
    ("limit", "segment_bits"), [(0, 2), (1, 4), (2, 2), (2, 8), (3, 8)]
)
def test_range_join_finds_exactly_the_pairs_within_hamming_distance(
    spark, limit, segment_bits
):
    rng = random.Random(limit)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(8))]
    for _ in range(300):
        flipped_bits = rng.sample([0, 1, 2, 3, 7, 8, 31, 32, 62, 63], rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints[:20]) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted(set(map(signed, fingerprints)))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    assert to_multiset(
        find_near_duplicate_pairs(fingerprints_df, limit, segment_bits)
    ) == Counter(
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= limit
    )


def test_grid_cells_of_small_materialized_table_are_not_broadcast(spark, tmp_path):
    fingerprints_df = materialize(
        spark.createDataFrame([(0,), (3,), (-1,)], "fingerprint long"), "prints"
    )
    with recorded_work(spark, tmp_path) as work:
        assert find_near_duplicate_pairs(fingerprints_df).collect() == [(0, 3)]
    assert work.nodes("Generate") and not work.broadcast_unmeasured("cell")


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_document_and_group_tables_are_not_broadcast(spark, corpus, tmp_path, operator):
    with recorded_work(spark, tmp_path) as work:
        assert operator(make_docs_df(spark, [row[:2] for row in corpus])).collect()
    assert not work.broadcast_columns() & {"doc_id", "row_key", "fingerprint", "leader"}


def test_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).collect() == []
