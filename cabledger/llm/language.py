"""Two-stage language identification: predict the family, then the language within it.

Each stage uses voting among one-vs-one linear support vector machines (SVMs) over hashed byte
n-grams. A within-family classifier is trained on only its two languages, so its weights capture the
small differences between closely related languages.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabledger.functions.literals import create_literal_table
from cabledger.llm.arrays import sliding_uint64, find_run_boundaries
from cabledger.llm.texts import with_text_metrics
from cabledger.operators.joins import broadcast_if_small
from cabledger.storage import IterationTables

UNDETERMINED = "und"
FEATURE_BITS = 16
GRAM_SIZES = (1, 2, 3, 4)

# Each classifier has 256 KiB of weights, so this caps the broadcast model at 128 MiB.
MAX_CLASSIFIERS = 512

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "semitic": ("am", "ar", "he", "mt"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages by family, with a weight column per :func:`build_one_vs_one_pairs` pair."""

    families: list[list[str]]
    weights: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the predicted language and its confidence score."""
        if not self.families or not any(map(str.isalpha, text.decode(errors="ignore"))):
            return UNDETERMINED, 0.0
        features, values = gram_features(text)
        margins = (values @ self.weights.take(features, axis=0)).tolist()
        family_index, family_score = _predict_by_vote(len(self.families), margins)
        languages = self.families[family_index]
        lang_index, lang_score = _predict_by_vote(
            len(languages), margins[self._first_duels[family_index] :]
        )
        return languages[lang_index], family_score * lang_score

    @cached_property
    def _first_duels(self) -> list[int]:
        sizes = np.array([len(self.families), *map(len, self.families)])
        return np.cumsum(sizes * (sizes - 1) // 2).tolist()


def build_one_vs_one_pairs(
    families: list[list[str]],
) -> list[tuple[list[str], list[str]]]:
    """List each classifier's positive and negative languages: between families, then within each."""
    within_family = [
        ([left], [right])
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *within_family]


def fit_languages(
    labelled_df: DataFrame,
    rows_per_language: int = 1000,
    families: Mapping[str, Sequence[str]] = FAMILIES,
) -> LanguageModel:
    """Train on at most ``rows_per_language`` distinct texts per ``lang``, sampled by hash.

    Rows with a null ``lang`` or no letters in ``text`` are ignored. Each classifier is fitted in its
    own task. Raises ``ValueError`` if the languages need more than ``MAX_CLASSIFIERS`` classifiers.
    """
    is_valid = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    valid_df = labelled_df.select(
        "lang", "text", F.xxhash64("text").alias("draw")
    ).filter(is_valid)
    cutoffs = _compute_sample_cutoffs(valid_df, rows_per_language)
    family_by_lang = {
        code: family for family, codes in families.items() for code in codes
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang in sorted(cutoffs):
        langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)
    model_families = list(langs_by_family.values())
    class_pairs = build_one_vs_one_pairs(model_families)
    if len(class_pairs) > MAX_CLASSIFIERS:
        raise ValueError(
            f"these languages and families need over {MAX_CLASSIFIERS} machines"
        )

    assignments = [
        (lang, cutoffs[lang], classifier_id, sign)
        for classifier_id, pair in enumerate(class_pairs)
        for sign, languages in zip((1, -1), pair)
        for lang in languages
    ]
    schema = {"lang": "string", "cutoff": "bigint", "machine": "int", "sign": "int"}
    assignments = create_literal_table(labelled_df.sparkSession, schema, assignments)
    sample_df = valid_df.join(F.broadcast(assignments), "lang").filter("draw <= cutoff")
    sample_df = sample_df.select("machine", "sign", "draw", "text").distinct()
    classifiers_df = (
        with_text_metrics(
            sample_df, _extract_features, "features array<int>, values array<float>"
        )
        .drop("text")
        .repartition(4 * len(class_pairs) + 1, "machine")
        .groupBy("machine")
        .applyInArrow(_fit_binary_classifier, "machine int, weights binary")
    )
    weights = np.zeros((2**FEATURE_BITS, len(class_pairs)), np.float32)
    for classifier_id, weight_bytes in classifiers_df.collect():
        weights[:, classifier_id] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(model_families, weights)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace ``lang_pred`` and ``score``, a confidence from 0 to 1, for each ``text``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has
    no languages. Tied votes are broken by the larger margin sum, then by sort order. Each row is
    classified independently, regardless of length or duplicates. Empty input returns an empty result.
    """
    families = model.families
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)

    def predict_batch(texts: list[bytes]) -> dict:
        languages, scores = zip(
            *map(LanguageModel(families, weights.value).predict, texts)
        )
        return {"lang_pred": languages, "score": scores}

    return with_text_metrics(docs, predict_batch, "lang_pred string, score double")


def gram_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: n-gram hashes and square roots of their relative frequencies."""
    windows = sliding_uint64(b" " + text.lower() + b" ").astype(np.uint32)
    ngrams = [
        (windows[: len(windows) - size + 1] << 32 - 8 * size) + size
        for size in GRAM_SIZES
    ]
    ngrams = np.concatenate(ngrams)
    hashes = np.sort((ngrams ^ ngrams >> 15) * 0x9E3779B1 >> 32 - FEATURE_BITS)
    bounds = find_run_boundaries(hashes)
    frequencies = (bounds[1:] - bounds[:-1]).astype(np.float32) / len(hashes)
    return hashes[bounds[:-1]].astype(np.int32), np.sqrt(frequencies)


def fit_linear_svm(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    cost: float = 10.0,
    epochs: int = 12,
) -> np.ndarray:
    """Fit weights that minimise hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)).tolist():
            features, values = rows[i]
            residual = 1 - labels[i] * float(weights.take(features) @ values)
            dual = min(max(duals[i] + residual / float(values @ values), 0.0), cost)
            if dual != duals[i]:
                weights[features] += (dual - duals[i]) * labels[i] * values
                duals[i] = dual
    return weights


def _compute_sample_cutoffs(df: DataFrame, sample_size: int) -> dict[str, int]:
    """Return the ``draw`` cutoff that selects up to ``sample_size`` distinct hashes per language.

    Hashes are uniform, so a language's count gives a threshold that retains about twice the sample
    size. Only hashes below it are ranked, regardless of how many rows the language has.
    """
    tables = IterationTables(df.sparkSession, "language-draws")
    hashes_df = tables.store(df.select("lang", "draw").distinct())
    counts_df = broadcast_if_small(tables.store(hashes_df.groupBy("lang").count()))
    expected_rank = (F.col("draw") / 2.0**64 + 0.5) * F.col("count")
    sample_df = (
        hashes_df.join(counts_df, "lang")
        .filter(expected_rank <= 2 * sample_size + 200)
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("place") <= sample_size)
    )
    cutoffs = dict(
        sample_df.groupBy("lang").agg(F.max("draw")).take(MAX_CLASSIFIERS + 2)
    )
    tables.keep_only()
    return cutoffs


def _extract_features(texts: list[bytes]) -> dict:
    features, values = zip(*map(gram_features, texts))
    return {"features": features, "values": values}


def _fit_binary_classifier(sample: pa.Table) -> pa.Table:
    sample = sample.sort_by([("draw", "ascending"), ("sign", "ascending")])
    rows = list(zip(sample["features"].to_numpy(), sample["values"].to_numpy()))
    weights = fit_linear_svm(rows, sample["sign"].to_pylist())
    return pa.table({"machine": sample["machine"][:1], "weights": [weights.tobytes()]})


def _predict_by_vote(n_classes: int, margins: list[float]) -> tuple[int, float]:
    """Return the class with the most votes and a confidence based on its minimum pairwise margin."""
    margins_by_class: list[list[float]] = [[] for _ in range(n_classes)]
    for (i, j), margin in zip(combinations(range(n_classes), 2), margins):
        margins_by_class[i].append(margin)
        margins_by_class[j].append(-margin)
    scores = [
        (sum(margin > 0 for margin in values), sum(values))
        for values in margins_by_class
    ]
    best_class = scores.index(max(scores))
    return (
        best_class,
        float(1 + np.tanh(2 * min(margins_by_class[best_class], default=np.inf))) / 2,
    )
