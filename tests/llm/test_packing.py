"""Tests that packing preserves token IDs and that BM25 scores match the reference formula."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from cabledger.llm.packing import (
    B,
    K1,
    Bm25Index,
    CorpusStats,
    assemble_sequences,
    pack_documents,
    build_term_postings,
)
from cabledger.llm.tokens import BytePairEncoder
from tests.llm.made_up import make_docs_df, make_edge_case_docs, tokenize_words, prose
from tests.support.compare import to_multiset


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder()


def encode_with_eos(encoder, text):
    return [*encoder.encode([(text or "").encode()])[0].tolist(), 0]


def group_by_sequence(chunks):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        sequences[chunk.sequence_id].append(chunk)
    return sequences


def bm25(query, text, corpus):
    doc_term_counts = [Counter(tokenize_words(doc)) for doc in corpus]
    tf = Counter(tokenize_words(text))
    avg_doc_len = np.mean([counts.total() for counts in doc_term_counts])
    score = 0.0
    for term in set(tokenize_words(query)) & set(tf):
        doc_freq = sum(term in counts for counts in doc_term_counts)
        idf = math.log(1 + (len(corpus) - doc_freq + 0.5) / (doc_freq + 0.5))
        score += (
            idf
            * tf[term]
            * (K1 + 1)
            / (tf[term] + K1 * (1 - B + B * tf.total() / avg_doc_len))
        )
    return score


@pytest.mark.parametrize("shard_bytes", [2**22, 5000])
def test_packs_each_token_once_and_fills_sequences(spark, encoder, shard_bytes):
    docs = make_edge_case_docs() + [(7, "again and again")] * 100
    packed_df = pack_documents(
        make_docs_df(spark, docs, clashing=True), encoder, 64, shard_bytes=shard_bytes
    )
    chunks = packed_df.collect()
    assert Counter(
        (chunk.doc_id, chunk.doc_tokens, pos, token)
        for chunk in chunks
        for pos, token in enumerate(
            np.frombuffer(chunk.ids, "<u4").tolist(), chunk.start
        )
    ) == Counter(
        (doc_id, len(ids), pos, token)
        for doc_id, text in docs
        for ids in [encode_with_eos(encoder, text)]
        for pos, token in enumerate(ids)
    )
    sequences = group_by_sequence(chunks)
    for sequence_id, sequence_chunks in sequences.items():
        ends = np.cumsum([chunk.length for chunk in sequence_chunks]).tolist()
        assert [chunk.offset for chunk in sequence_chunks] == [0, *ends[:-1]]
        assert ends[-1] == 64 or (ends[-1] < 64 and sequence_id + 1 not in sequences)


def test_bm25_index_matches_reference_formula():
    texts = [prose(seed, 10 + seed) for seed in range(70)] + [""]
    postings = build_term_postings([text.encode() for text in texts])
    corpus_stats = CorpusStats(
        len(texts), np.mean([len(tokenize_words(text)) for text in texts])
    )
    scores = Bm25Index(postings, len(texts), corpus_stats, postings.counts).scores(0)
    assert scores[1:] == pytest.approx(
        [bm25(texts[0], text, texts) for text in texts[1:]], 1e-5
    )


def test_shards_score_with_global_corpus_statistics(spark, encoder):
    texts = [f"{prose(seed, 15)} everywhere" for seed in range(60)]
    packed_df = pack_documents(
        make_docs_df(spark, list(enumerate(texts))), encoder, 256, shard_bytes=6000
    )
    sequences = group_by_sequence(packed_df.collect())
    assert len({sequence_id >> 32 for sequence_id in sequences}) > 2
    for seed, *neighbours in sequences.values():
        expected = [
            bm25(texts[seed.doc_id], texts[chunk.doc_id], texts) for chunk in neighbours
        ]
        assert [chunk.relevance for chunk in neighbours] == pytest.approx(
            expected, 1e-5
        )
        assert expected == pytest.approx(sorted(expected, reverse=True), 1e-5)


def test_packing_is_independent_of_hop_count(spark, encoder):
    docs_df = make_docs_df(
        spark, [(seed, f"{prose(seed, 15)} everywhere") for seed in range(90)]
    )
    single_hop, multi_hop = (
        to_multiset(
            pack_documents(docs_df, encoder, 256, shard_bytes=3000, fan_out=fan_out)
        )
        for fan_out in (1024, 3)
    )
    assert single_hop == multi_hop


def test_same_topic_documents_are_packed_together(spark, encoder):
    topics = ["ba be", "ko ku", "ri ro", "za zu"]
    docs = [(doc_id, prose(doc_id, 25, topics[doc_id % 4])) for doc_id in range(80)]
    packed_df = pack_documents(make_docs_df(spark, docs), encoder, 256).orderBy(
        "sequence_id", "offset"
    )
    assert (
        np.count_nonzero(np.diff([chunk.doc_id % 4 for chunk in packed_df.collect()]))
        == 3
    )


def test_large_duplicate_group_is_balanced_across_shards(spark, encoder):
    docs_df = make_docs_df(spark, [(doc_id, prose(0, 100)) for doc_id in range(900)])
    first_chunks = (
        pack_documents(docs_df, encoder, shard_bytes=100_000)
        .filter("start = 0")
        .collect()
    )
    assert (
        max(Counter(chunk.sequence_id >> 32 for chunk in first_chunks).values()) < 140
    )


@pytest.mark.parametrize(("words", "sizes"), [(10, [8, 8]), (11, [8, 4]), (15, [8, 8])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoder, words, sizes
):
    packed_df = pack_documents(
        make_docs_df(spark, [(1, " the" * words)]), encoder, window=8
    )
    rows = (
        assemble_sequences(packed_df, window=8, pad_id=7)
        .orderBy("sequence_id")
        .collect()
    )
    ids = [np.frombuffer(row.ids, "<u4").tolist() for row in rows]
    assert list(map(len, ids)) == sizes
    assert (
        sum(ids, [])
        == (encode_with_eos(encoder, " the" * words) + [7] * 8)[: sum(sizes)]
    )


@pytest.mark.parametrize("docs", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_text(spark, encoder, docs):
    chunks = (
        pack_documents(make_docs_df(spark, docs), encoder)
        .select("doc_id", "length")
        .collect()
    )
    assert dict(chunks) == {doc_id: 1 for doc_id, _ in docs}
