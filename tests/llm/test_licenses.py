"""Tests for the license containment join against a comparison of all block-template pairs."""

import random
from collections import Counter
from fractions import Fraction

import pytest

from cabledger.llm.license_texts import PHRASES, TEMPLATES
from cabledger.llm.licenses import scan_licenses
from tests.llm.made_up import make_docs_df, make_edge_case_docs, tokenize_words, prose

# Synthetic documents that quote or mention licenses.
NOTICES = [
    (
        50,
        "# Redistribution and use in source and binary forms, with or\n# without modification,"
        " are permitted provided that these conditions are met",
    ),
    (
        51,
        f"{prose(1, 500)}\nLicensed under CC BY-NC 4.0. MIT license; the mit\nLICENSE",
    ),
    (52, "GNU General Public License apache license cc by cc"),
    (
        53,
        "A summit licensed by an Apache; cc: bystanders. GNU general public. M\u0130T license",
    ),
]


def brute_force(docs, templates, threshold, stride):
    for doc_id, text in docs:
        words = tokenize_words(text)
        bigrams = list(zip(words, words[1:]))
        matches = set()
        mentions = [
            (pos, label)
            for phrase, label in PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        for label, template_text in templates:
            template_bigrams = set(
                zip(tokenize_words(template_text), tokenize_words(template_text)[1:])
            )
            for start in range(0, len(bigrams), stride):
                overlap = len(
                    template_bigrams.intersection(bigrams[start : start + 2 * stride])
                )
                if overlap and overlap >= Fraction(str(threshold)) * len(
                    template_bigrams
                ):
                    matches.add((start, label, overlap / len(template_bigrams)))
        yield doc_id, len(words), tuple(sorted(mentions)), tuple(sorted(matches))


def scan_and_verify(spark, docs, templates=TEMPLATES, threshold=0.8, stride=64):
    rows = scan_licenses(
        make_docs_df(spark, docs, True), templates, PHRASES, threshold, stride
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.mentions)),
            tuple(map(tuple, row.matches)),
        )
        for row in rows
    ) == Counter(brute_force(docs, templates, threshold, stride))
    return rows


def test_detects_notices_among_edge_case_documents(spark):
    docs = [*make_edge_case_docs(), *NOTICES, NOTICES[1], (None, "All rights reserved")]
    rows = scan_and_verify(spark, docs)
    assert {
        row.doc_id: (row.labels, round(row.score, 2)) for row in rows if row.labels
    } == {
        50: (["bsd"], 0.85),
        51: (["cc-by", "cc-by-nc", "mit"], 1.0),
        52: (["apache", "cc-by", "gpl"], 0.0),
        None: (["all-rights-reserved"], 1.0),
    }


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives_on_small_vocabulary(
    spark, threshold
):
    rng = random.Random(0)

    def make_random_text(word_limit):
        return " ".join(rng.choices("aaabbcde", k=rng.randrange(word_limit)))

    templates = [(f"t{i}", make_random_text(14)) for i in range(25)]
    docs = [(doc_id, make_random_text(70)) for doc_id in range(60)]
    rows = scan_and_verify(spark, docs, templates, threshold, stride=8)
    assert any(row.matches for row in rows)


def test_no_documents_or_no_templates(spark):
    assert scan_and_verify(spark, []) == []
    scan_and_verify(spark, NOTICES, templates=[])
