"""Detect licence notices in documents with an exact set-similarity join in plain Spark SQL.

Tokens are word bigrams. Each text is split into blocks with 50% overlap, so any passage of up to
half a block fits entirely in one block, regardless of line wrapping. A block matches a template if
it contains a given fraction of the template's distinct tokens.

The join follows Xiao, Wang, Lin and Yu (2008), adapted for containment. Tokens are ordered by
ascending corpus frequency. Two sets with enough overlap share a token in their prefixes (prefix
filter), are both large enough (length filter), and have enough tokens remaining after the last
shared prefix token (positional filter). The exact overlap is computed for the remaining pairs.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabledger.llm.license_texts import PHRASES, TEMPLATES
from cabledger.llm.texts import alphanumeric_words, row_key
from cabledger.operators.joins import broadcast_if_small, materialize_lookup
from cabledger.storage import materialize


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = 0.8,
    stride: int = 64,
) -> DataFrame:
    """Find the licences mentioned or quoted anywhere in each ``text``.

    Words are runs of letters, digits and non-ASCII characters, ignoring ASCII case.
    For each row, returns ``doc_id``, ``n_words`` and:

    - ``mentions``: the ``start`` (word position) and ``label`` of each exact occurrence of one of
      the ``phrases``. Phrases must be lowercase, space-separated words.
    - ``matches``: the ``start``, ``label`` and ``containment`` of each block of ``2 * stride``
      tokens that contains at least ``threshold`` of one of the ``templates`` (label, text).
    - ``labels``: the sorted, distinct labels from ``mentions`` and ``matches``.
    - ``score``: the highest containment, or 0 if there are no matches.

    Null texts have no words. Duplicate rows get the same result, and ``doc_id`` may be null.
    Other columns are ignored, and empty input returns an empty result. Texts are read once and
    never shuffled; only tokens that appear in a template are passed downstream.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie above 0 and not above 1")
    template_tokens_df = _tokenize_templates(docs.sparkSession, templates)
    vocabulary = sorted(template_tokens_df.agg(F.collect_set("token")).first()[0])
    words_df = docs.select(
        "doc_id",
        row_key().alias("row_key"),
        alphanumeric_words(F.col("text")).alias("words"),
    )
    known_tokens = F.filter(
        _build_tokens(F.col("words")), lambda x: x["token"].isin(vocabulary)
    )
    scanned_df = materialize(
        words_df.select(
            "doc_id",
            "row_key",
            F.size("words").cast("long").alias("n_words"),
            _find_mentions(F.col("words"), phrases).alias("mentions"),
            known_tokens.alias("marks"),
        ),
        "license-marks",
    )
    doc_tokens_df = scanned_df.select("row_key", F.inline("marks"))
    ranks_df = _rank_tokens_by_frequency(doc_tokens_df, template_tokens_df)
    pairs_df = _join_by_containment(
        _build_block_token_sets(doc_tokens_df, ranks_df, stride),
        _build_template_token_sets(template_tokens_df, ranks_df, threshold),
    )
    matches_df = pairs_df.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "label", "containment"))).alias(
            "matches"
        )
    )
    labels = F.concat("mentions.label", "matches.label")
    return (
        scanned_df.join(materialize(matches_df, "license-matches"), "row_key", "left")
        .select(
            "doc_id",
            "n_words",
            "mentions",
            F.coalesce("matches", F.array()).alias("matches"),
        )
        .withColumn("labels", F.sort_array(F.array_distinct(labels)))
        .withColumn("score", F.coalesce(F.array_max("matches.containment"), F.lit(0.0)))
    )


def _build_tokens(words: Column) -> Column:
    """Return each word's ``position`` and bigram ``token``, which is null for the last word."""
    return F.transform(
        words,
        lambda word, i: F.struct(
            i.alias("position"),
            F.concat(word, F.lit(" "), F.get(words, i + 1)).alias("token"),
        ),
    )


def _find_mentions(words: Column, phrases: Mapping[str, str]) -> Column:
    empty_array = F.array().cast("array<struct<start:long, label:string>>")

    def find_phrase(phrase_words: list[str], label: str) -> Column:
        starts = F.filter(
            F.sequence(F.lit(0), F.size(words) - 1),
            lambda i: F.slice(words, i + 1, len(phrase_words)) == F.lit(phrase_words),
        )
        mentions = F.transform(
            starts,
            lambda i: F.struct(
                i.cast("long").alias("start"), F.lit(label).alias("label")
            ),
        )
        return F.when(F.array_contains(words, phrase_words[0]), mentions).otherwise(
            empty_array
        )

    mention_arrays = [
        find_phrase(phrase.split(), label) for phrase, label in phrases.items()
    ]
    return F.sort_array(F.concat(empty_array, *mention_arrays))


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    template_array = F.lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    return (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(template_array).alias("template", "parts"))
        .withColumn("words", alphanumeric_words(F.col("parts")[1]))
        .select(
            "template",
            F.col("parts")[0].alias("label"),
            F.inline(_build_tokens(F.col("words"))),
        )
        .dropna()
    )


def _rank_tokens_by_frequency(
    doc_tokens_df: DataFrame, template_tokens_df: DataFrame
) -> DataFrame:
    """Rank template tokens by ascending frequency. The row count is independent of corpus size."""
    counts_df = (
        doc_tokens_df.select("token")
        .unionByName(template_tokens_df.select("token"))
        .groupBy("token")
        .count()
    )
    rank = F.row_number().over(Window.orderBy("count", "token"))
    return materialize_lookup(
        counts_df.select("token", rank.alias("rank")), "token-ranks"
    )


def _build_block_token_sets(
    doc_tokens_df: DataFrame, ranks_df: DataFrame, stride: int
) -> DataFrame:
    block_start = F.floor(F.col("position") / stride) * stride
    return (
        doc_tokens_df.join(ranks_df, "token")
        .select(
            "row_key",
            "rank",
            F.explode(F.array(block_start - stride, block_start)).alias("start"),
        )
        .filter("start >= 0")
        .groupBy("row_key", "start")
        .agg(F.sort_array(F.collect_set("rank")).alias("held"))
    )


def _build_template_token_sets(
    template_tokens_df: DataFrame, ranks_df: DataFrame, threshold: float
) -> DataFrame:
    token_sets_df = (
        template_tokens_df.join(ranks_df, "token")
        .groupBy("template", "label")
        .agg(F.sort_array(F.collect_set("rank")).alias("tokens"))
        .withColumn(
            "needed", F.ceil(F.size("tokens") * Decimal(str(threshold))).cast("int")
        )
    )
    return materialize(token_sets_df, "template-sets")


def _join_by_containment(blocks_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Join each block to the templates with which it shares at least ``needed`` tokens."""
    global_min_overlap = templates_df.agg(F.min("needed")).first()[0] or 1
    template_size = F.size("tokens")
    block_size = F.size("held")
    min_overlap = F.col("needed")
    prefix_index_df = templates_df.select(
        "template",
        "needed",
        template_size.alias("size"),
        F.posexplode(F.slice("tokens", 1, template_size - min_overlap + 1)).alias(
            "in_template", "rank"
        ),
    )
    probes_df = blocks_df.filter(block_size >= global_min_overlap).select(
        "*",
        F.posexplode(F.slice("held", 1, block_size - global_min_overlap + 1)).alias(
            "in_block", "rank"
        ),
    )
    length_filter = block_size >= min_overlap
    prefix_filter = F.col("in_block") <= block_size - min_overlap
    n_remaining = (
        F.least(block_size - F.col("in_block"), F.col("size") - F.col("in_template"))
        - 1
    )
    candidates_df = (
        probes_df.join(materialize_lookup(prefix_index_df, "template-prefixes"), "rank")
        .filter(length_filter & prefix_filter)
        .groupBy("row_key", "start", "held", "template", "needed")
        .agg((F.count("*") + F.min(n_remaining)).alias("reachable"))
        .filter(F.col("reachable") >= min_overlap)
    )
    overlap = F.size(F.array_intersect("held", "tokens"))
    return (
        candidates_df.join(broadcast_if_small(templates_df), ["template", "needed"])
        .filter(overlap >= min_overlap)
        .select(
            "row_key", "start", "label", (overlap / template_size).alias("containment")
        )
    )
