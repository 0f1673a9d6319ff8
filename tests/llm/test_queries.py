"""Tests for the named queries on the sample tables."""

import re
import zlib
from collections import Counter
from hashlib import sha256

import pytest

from cabledger.definitions import get_definition_path
from cabledger.llm import queries
from cabledger.llm.corpus import read_table
from tests.llm.test_simhash import reference_simhash
from tests.llm.test_substrings import brute_force
from tests.support.compare import assert_matches_sql, to_multiset


@pytest.fixture(scope="module")
def docs(spark, data_dirs):
    return (
        read_table(spark, data_dirs["small"], "documents")
        .select("doc_id", "text")
        .collect()
    )


def test_benchmark_overlap_matches_reference_sql(spark, data_dirs):
    result_df = queries.benchmark_overlap(spark, data_dirs["medium"])
    sql = get_definition_path(queries.benchmark_overlap).read_text(encoding="utf-8")
    assert_matches_sql(result_df, data_dirs["medium"], sql)
    assert result_df.filter("contaminated").count() > 0


def test_repeated_substrings_match_brute_force(spark, data_dirs, docs):
    assert to_multiset(
        queries.repeated_substrings(spark, data_dirs["small"])
    ) == Counter(
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(docs, 50)
    )


def test_fingerprints_are_sixteen_hex_digits(spark, data_dirs, docs):
    result_df = queries.simhash_groups(spark, data_dirs["small"]).select(
        "doc_id", "fingerprint"
    )
    assert dict(result_df.collect()) == {
        doc_id: f"{reference_simhash(text) % 2**64:016x}" for doc_id, text in docs
    }


def test_toxicity_f1_on_held_out_set(spark, data_dirs):
    scores_df = queries.toxicity_scores(spark, data_dirs["medium"])
    rows = scores_df.join(
        read_table(spark, data_dirs["medium"], "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_language_accuracy_on_held_out_set(spark, data_dirs):
    predictions_df = queries.language_predictions(spark, data_dirs["medium"]).filter(
        "held_out"
    )
    rows = predictions_df.join(
        read_table(spark, data_dirs["medium"], "documents"), "doc_id"
    ).collect()
    assert sum(row.lang == row.lang_pred for row in rows) >= 0.98 * len(rows) > 0


def test_packing_pads_only_one_sequence(spark, data_dirs, docs):
    chunks = queries.retrieval_packing(spark, data_dirs["small"]).collect()
    token_counts = {chunk.doc_id: chunk.doc_tokens for chunk in chunks}
    assert len(token_counts) == len(docs) and sum(token_counts.values()) == sum(
        chunk.length for chunk in chunks
    )
    assert len({chunk.sequence_id for chunk in chunks}) == -(
        -sum(token_counts.values()) // 1024
    )


def test_shard_manifest(spark, data_dirs, docs):
    rows = queries.hash_tree_shards(spark, data_dirs["small"]).collect()
    assert {row[:3] for row in rows} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in docs
    }
    assert all(row.grown_shard in (row.shard, 16) and row.shard < 16 for row in rows)


def test_most_documents_pass_repetition_rules(spark, data_dirs, docs):
    passed_df = queries.repetition_rules(spark, data_dirs["small"]).filter("kept")
    assert 0.8 < passed_df.count() / len(docs) < 1


def test_only_documents_with_notices_get_license_labels(spark, data_dirs, docs):
    labelled_rows = (
        queries.license_labels(spark, data_dirs["small"])
        .filter("labels != ''")
        .collect()
    )
    assert {row.doc_id for row in labelled_rows} == {
        doc_id
        for doc_id, text in docs
        if re.search("(?i)licen[sc]e|rights reserved", text)
    }
