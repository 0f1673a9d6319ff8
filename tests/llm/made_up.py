"""Small synthetic corpora for testing the text operators."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row row_key spread block name rank digest cell weight shard slot order tie file line words "
    "marks fingerprint fold draw score n_words kept removed section count a.b"
).split()


def prose(
    seed: int, num_words: int, syllables: str = "ka lo mi nu pre sto é ß 語 zan"
) -> str:
    """Generate seeded random words with occasional capitals, punctuation and line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    case_funcs = [str, str, str, str.capitalize]
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        rng.choice(case_funcs)("".join(rng.choices(syllable_pool, k=rng.randint(1, 4))))
        + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def make_edge_case_docs() -> list[Doc]:
    """Return regular documents plus duplicates, shared passages and edge-case rows."""
    shared_passage = prose(100, 60)
    base_docs = [(doc_id, prose(doc_id, 30 + 20 * doc_id)) for doc_id in range(12)]
    return [
        *base_docs,
        (20, base_docs[5][1]),
        (21, base_docs[9][1].replace(" ", " ha ", 1)),
        (22, f"{prose(22, 40)} {shared_passage} {prose(23, 40)}"),
        (-3, f"{shared_passage}\n{prose(24, 90)}\n{shared_passage}"),
        (24, shared_passage.upper()),
        (25, None),
        (26, ""),
        (27, " \t\r\n\x0b\x0c"),
        (28, "one"),
        (29, "One TWO"),
        (30, "a\u00a0b\u2003c \x00 \u212a \U0001f695 \x1c d"),
        (31, "ha " * 3000),
        (32, "x" * 5000),
        (33, "x" * 300),
        (34, f"{prose(34, 30_000)} {shared_passage}"),
        (2**62, prose(35, 50)),
        base_docs[3],
        base_docs[3],
        (4, prose(36, 70)),
        (None, f"{prose(37, 50)} {shared_passage}"),
        (None, prose(37, 50)),
        (None, None),
    ]


def make_docs_df(
    spark: SparkSession, docs: list[Doc], clashing: bool = False
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus ``CONFLICTING_COLUMNS`` if ``clashing``."""
    df = spark.createDataFrame(docs, "doc_id long, text string")
    return with_conflicting_columns(df) if clashing else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS`` with the literal value "mine"."""
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def split_on_whitespace(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def tokenize_words(text: str | None) -> list[str]:
    """Tokenize text into runs of letters, digits and non-ASCII characters, lowercasing A-Z."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
