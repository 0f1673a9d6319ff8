"""Test toxicity feature extraction, model fitting on known functions, and held-out accuracy."""

from collections import Counter

import numpy as np
import pytest

from cabledger.llm.boosting import fit_boosted_trees, fit_isotonic
from cabledger.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from cabledger.llm.toxicity_features import FEATURES, Lexicon, extract_text_features
from tests.llm.made_up import (
    make_docs_df,
    make_edge_case_docs,
    prose,
    with_conflicting_columns,
)


def comment(number):
    """Return a synthetic (doc_id, text) row. Every fifth has fake slurs not in any built-in lexicon."""
    slurs = [f"grubx{suffix}" for suffix in ("a", "el", "or", "ine", "um", "et", "ish")]
    injected_slurs = (
        [slurs[(number + offset) % 7] for offset in range(3)] if number % 5 == 0 else []
    )
    return number, " ".join([prose(1000 + number, 20 + number % 50), *injected_slurs])


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, toxic int")
    )


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_docs_df(
        spark, [*map(comment, range(100, 500)), *make_edge_case_docs()], clashing=True
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(100, 500)]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (3, 0),
        (3, 0),
        (25, 0),
        (26, 0),
        (34, 0),
        (9999, 1),
    ]
    return fit_toxicity(
        docs_df, make_labels_df(spark, labels + edge_case_labels), max_rows=350
    )


def test_classifies_held_out_documents(spark, model):
    # Include obfuscated variants of the fake slurs, with suffixes absent from the training data.
    docs = [
        *map(comment, range(500, 700)),
        (5, f"{prose(5, 30)} GRUBX0N grubxy grubx3st"),
    ]
    for row in score_toxicity(make_docs_df(spark, docs), model).collect():
        assert row.score > 0.9 if row.doc_id % 5 == 0 else row.score < 0.1


def test_drop_toxic_preserves_edge_case_docs_and_their_columns(spark, model):
    input_df = make_docs_df(
        spark, [*make_edge_case_docs(), comment(500)], clashing=True
    )
    non_toxic_rows = drop_toxic(input_df, model).collect()
    assert Counter(row[:2] for row in non_toxic_rows) == Counter(make_edge_case_docs())
    assert {row.score for row in non_toxic_rows} == {"mine"}


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_docs_df(spark, [(1, "some words"), (2, None), (3, "")])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, make_labels_df(spark, labels))
    )
    assert [row.score for row in scored_df.collect()] == [score] * 3


def test_empty_input_returns_no_rows(spark, model):
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_features_match_hand_computed_values():
    # Synthetic abusive text. The first text's final pronoun must not count as near the second's insult.
    texts = [b"You 1d10t, STOP blorping it! a b c d e you", b"moron", b""]
    first, second, empty = extract_text_features(texts, Lexicon(likely=("blorp*",)))
    assert dict(zip(FEATURES, first)) == pytest.approx(
        {
            "n_words": 11,
            "certain_density": 1 / 11,
            "certain_words": 1,
            "likely_density": 2 / 11,
            "likely_words": 2,
            "densest_passage": 2,
            "disguised_density": 1 / 11,
            "second_person_density": 2 / 11,
            "second_person_proximity": 2 / 11,
            "shouting_rate": 1 / 11,
            "obfuscation_rate": 0,
            "capital_rate": 5 / 42,
            "punctuation_rate": 2 / 42,
            "exclamation_rate": 1 / 42,
            "masking_rate": 0,
        }
    )
    assert second[FEATURES.index("second_person_proximity")] == 0 and not empty.any()


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    trees = fit_boosted_trees(features[:3000], labels[:3000])
    assert np.mean((trees.margins(features[3000:]) > 0) == labels[3000:]) > 0.97


def test_isotonic_calibration_pools_violators_and_ties():
    scores = np.array([1, 2, 3, 4, 4, 5, 6.0])
    labels = np.array([0, 1, 0, 0, 1, 1, 1.0])
    probabilities = fit_isotonic(scores, labels)(np.array([0, 1, 2, 3, 4, 4.5, 9]))
    assert probabilities.tolist() == [0, 0, 0.5, 0.5, 0.5, 0.75, 1]
