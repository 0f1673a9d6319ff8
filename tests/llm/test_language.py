"""Tests for language identification on synthetic languages, some closely related."""

from collections import Counter

import pytest

from cabledger.llm.language import (
    build_one_vs_one_pairs,
    fit_languages,
    identify_languages,
)
from tests.llm.made_up import (
    make_docs_df,
    make_edge_case_docs,
    prose,
    with_conflicting_columns,
)

# Synthetic syllables keyed by real language codes. Related languages share most syllables.
SYLLABLES = {
    "da": "sk en ter hol mø gade",
    "nb": "sk en ter hol mø gate",
    "sv": "sk en ter hol mö gata",
    "es": "la ra do mi ción",
    "pt": "la ra do mi ção",
    "ja": "か な 語 の",
}


def make_labelled_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "lang string, text string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(n, 40, syllables))
        for lang, syllables in SYLLABLES.items()
        for n in range(60)
    ]
    edge_cases = [(None, "no label"), ("xx", None), ("xx", "123"), *[rows[0]] * 300]
    return fit_languages(
        make_labelled_df(spark, rows + edge_cases), rows_per_language=40
    )


def test_fits_classifiers_between_and_within_language_families(model):
    assert model.families == [["da", "nb", "sv"], ["es", "pt"], ["ja"]]
    assert (
        len(build_one_vs_one_pairs(model.families))
        == model.weights.shape[1]
        == 3 + 3 + 1
    )


def test_classifies_unseen_texts(spark, model):
    rows = [
        (lang, prose(n, 30, SYLLABLES[lang]))
        for lang in SYLLABLES
        for n in range(90, 120)
    ]
    for row in identify_languages(make_labelled_df(spark, rows), model).collect():
        assert row.lang_pred == row.lang and 0.5 < row.score <= 1


def test_prediction_uses_full_text(spark, model):
    text = f"{prose(1, 3000, SYLLABLES['es'])} {prose(2, 60_000, SYLLABLES['sv'])}"
    assert (
        identify_languages(make_docs_df(spark, [(1, text)]), model).first().lang_pred
        == "sv"
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = [*make_edge_case_docs(), (40, "12 + 3 = 15 € \U0001f695"), (41, "…é")]
    rows = identify_languages(make_docs_df(spark, docs, clashing=True), model).collect()
    assert Counter(row[:2] for row in rows) == Counter(docs)
    assert {
        (row.doc_id, row.score) for row in rows if row.lang_pred not in SYLLABLES
    } == {(doc_id, 0) for doc_id in (25, 26, 27, 40, None)}


@pytest.mark.parametrize(
    ("rows", "answer"), [([], ("und", 0)), ([("sv", "hej")], ("sv", 1))]
)
def test_training_with_zero_or_one_language(spark, rows, answer):
    fitted_model = fit_languages(make_labelled_df(spark, rows))
    assert (
        identify_languages(make_docs_df(spark, [(1, "word")]), fitted_model).first()[2:]
        == answer
    )


def test_empty_input(spark, model):
    assert identify_languages(make_docs_df(spark, []), model).collect() == []
