"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

Both the lexicon and the trees are fitted on labels, so either could leak the target into the next
stage. Training therefore uses cross-fitting: a row's features come from a lexicon fitted on the
other folds, and the calibrator is fitted only on out-of-fold margins.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.arrays import compute_minhashes
from cabledger.llm.boosting import (
    BoostedTrees,
    IsotonicCalibrator,
    fit_boosted_trees,
    fit_isotonic,
)
from cabledger.llm.texts import (
    alphanumeric_words,
    iter_text_batches,
    list_array,
    unwrap_rows,
    to_utf8_bytes,
    with_text_metrics,
    wrap_rows,
)
from cabledger.llm.toxicity_features import (
    DISGUISED,
    DISGUISES,
    FEATURES,
    INSULTS,
    STEM_LENGTHS,
    Lexicon,
    extract_text_features,
)
from cabledger.storage import IterationTables

FOLDS = 5
THRESHOLD = 0.3

# A lexicon entry's evidence is the log-likelihood ratio of its documents being toxic at TOXIC_SHARE
# versus at the base rate. The thresholds are the minimum evidence for the likely and certain tiers.
TOXIC_SHARE = 0.95
LIKELY_EVIDENCE, CERTAIN_EVIDENCE = 5.0, 12.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, tree ensemble and calibrator. Model size is independent of corpus size."""

    lexicon: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCalibrator

    def chances(self, texts: list[bytes]) -> np.ndarray:
        """Return the calibrated probability that each text is toxic."""
        return self.calibration(
            self.trees.margins(extract_text_features(texts, self.lexicon))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 10_000,
    max_entries: int = 50_000,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, sampled by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in either are ignored.
    Documents are deduplicated by id, keeping the first text in sort order, and are toxic if any of
    their labels is. Near-duplicates are also dropped, since all their rare words would otherwise
    look toxic. At most ``max_entries`` entries are added to the lexicon, ranked by evidence. With
    no labelled documents, the model scores everything 0.
    """
    sampled_labels_df = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    labelled_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )
    tables = IterationTables(docs.sparkSession, "toxicity-sample")
    sample_df = tables.store(
        with_text_metrics(labelled_df, _compute_signatures, "signature long")
        .groupBy("signature", "toxic")
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("first.*", "toxic", F.pmod("signature", F.lit(FOLDS)).alias("fold"))
    )
    *fold_lexicons, lexicon = _fit_lexicons(sample_df, max_entries)
    features, targets, folds = _build_feature_matrix(sample_df, fold_lexicons)
    tables.keep_only()
    margins = np.zeros(len(features))
    for fold in range(FOLDS):
        in_fold = folds == fold
        margins[in_fold] = fit_boosted_trees(
            features[~in_fold], targets[~in_fold]
        ).margins(features[in_fold])
    return ToxicityModel(
        lexicon, fit_boosted_trees(features, targets), fit_isotonic(margins, targets)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that ``text`` as a whole is toxic.

    The score depends only on the text, which is never truncated, so duplicate rows score the same.
    A null text is scored as empty. No shuffle is needed, and empty input gives empty output.
    """
    return with_text_metrics(
        docs, lambda texts: {"score": model.chances(texts)}, "score double"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, with their columns unchanged."""
    scored_df = score_toxicity(wrap_rows(docs, text=F.col("text")), model)
    return unwrap_rows(scored_df.filter(F.col("score") < threshold))


def _compute_signatures(texts: list[bytes]) -> dict[str, np.ndarray]:
    return {"signature": compute_minhashes(texts, gram_octets=4).view(np.int64)}


def _fit_lexicons(sample_df: DataFrame, max_entries: int) -> list[Lexicon]:
    """Fit one lexicon with each fold held out, followed by one on the full sample."""
    n_toxic, n_rows = sample_df.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_rows + 1)
    toxic_rate = max(TOXIC_SHARE, base_rate)
    weight = F.when(F.col("toxic"), math.log(toxic_rate / base_rate)).otherwise(
        math.log((1 - toxic_rate) / (1 - base_rate))
    )
    # Use fixed-point weights (thousandths) so that sums do not depend on aggregation order.
    weight = (1000 * weight).cast("long").alias("weight")
    words = alphanumeric_words(F.translate("text", DISGUISES, DISGUISED))
    entries_df = sample_df.select(
        "fold", weight, F.array_distinct(words).alias("words")
    ).select("fold", "weight", F.explode(_with_stems(F.col("words"))).alias("entry"))
    evidence_sums = [
        F.sum(F.when(F.col("fold") != held_out_fold, F.col("weight")).otherwise(0))
        / 1000
        for held_out_fold in range(FOLDS + 1)
    ]
    top_entries = (
        entries_df.groupBy("entry")
        .agg(F.array(*evidence_sums).alias("evidence"))
        .filter(F.array_max("evidence") >= LIKELY_EVIDENCE)
        .orderBy(F.array_max("evidence").desc(), "entry")
        .limit(max_entries)
        .collect()
    )

    def select_entries(min_evidence: float, fold: int) -> tuple[str, ...]:
        return tuple(
            entry for entry, evidence in top_entries if evidence[fold] >= min_evidence
        )

    return [
        Lexicon(
            (*INSULTS, *select_entries(CERTAIN_EVIDENCE, fold)),
            select_entries(LIKELY_EVIDENCE, fold),
        )
        for fold in range(FOLDS + 1)
    ]


def _with_stems(words: Column) -> Column:
    """Append each word's prefix stems, so a stem gathers evidence from all its forms in a text."""

    def extract_stems(length: int) -> Column:
        eligible_words = F.filter(words, lambda word: F.length(word) >= length)
        return F.transform(
            eligible_words, lambda word: F.concat(word.substr(1, length), F.lit("*"))
        )

    return F.concat(words, *map(extract_stems, STEM_LENGTHS))


def _build_feature_matrix(
    sample_df: DataFrame, lexicons: list[Lexicon]
) -> tuple[np.ndarray, ...]:
    """Collect the features, labels and folds of the size-limited sample, ordered by ``doc_id``."""

    @F.arrow_udf("array<double>")
    def compute_features(texts: pa.Array, folds: pa.Array) -> pa.Array:
        features = np.zeros((len(texts), len(FEATURES)))
        for fold in folds.unique().to_pylist():
            in_fold = folds.to_numpy() == fold
            batches = iter_text_batches(to_utf8_bytes(texts.filter(in_fold)))
            features[in_fold] = np.concatenate(
                [extract_text_features(batch, lexicons[fold]) for batch in batches]
            )
        return list_array(features.ravel(), len(FEATURES) * np.arange(len(texts) + 1))

    features_df = sample_df.select(
        "doc_id", "toxic", "fold", compute_features("text", "fold").alias("features")
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = pc.list_flatten(table["features"]).to_numpy().reshape(-1, len(FEATURES))
    return features, table["toxic"].to_numpy().astype(float), table["fold"].to_numpy()
