"""Dense feature extraction for the toxicity classifier."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabledger.llm.arrays import reduce_segments
from cabledger.llm.texts import Words, bytes_matching

# Seed lexicon of common English insults. Training extends it from the labels, in any language.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumbass fuck fucking idiot imbecile jerk loser moron "
    "pathetic scum scumbag shit stupid worthless"
).split()

# Second-person pronouns of English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves tu toi vous votre du dich dir dein deine euch tú usted "
    "ustedes vosotros"
).split()

# Leetspeak characters used to evade filters, and the letters they replace.
DISGUISES, DISGUISED = "013457@$", "oieastas"

STEM_LENGTHS = (4, 5)
NEARBY_WORDS, PASSAGE_WORDS = 5, 50
SEPARATORS = bytes_matching(rb"[^0-9A-Za-z@$\x80-\xFF]")

BYTE_RATES = {
    "capital_rate": rb"[A-Z]",
    "punctuation_rate": rb"[!-/:-@\[-`{-~]",
    "exclamation_rate": rb"[!?]",
    "masking_rate": rb"[#$%&*@]",
}
WORD_RATES = {
    "shouting_rate": r"^[A-Z]{3,}$",
    "obfuscation_rate": r"^[A-Za-z]+[0-9@$]+[A-Za-z][A-Za-z0-9@$]{0,8}$",
}
FEATURES = (
    "n_words",
    "certain_density",
    "certain_words",
    "likely_density",
    "likely_words",
    "densest_passage",
    "disguised_density",
    "second_person_density",
    "second_person_proximity",
    *WORD_RATES,
    *BYTE_RATES,
)


@dataclass(frozen=True)
class Lexicon:
    """Normalized, lowercase toxic words and stems (``stem*``), grouped by confidence tier."""

    certain: tuple[str, ...] = tuple(INSULTS)
    likely: tuple[str, ...] = ()

    def grades(self, words: pa.Array) -> np.ndarray:
        """Return each word's highest matching tier: 2 for certain, 1 for likely, 0 for no match."""
        tiers = np.zeros(len(words), np.int8)
        for length, (entries, entry_tiers) in self._by_stem_length.items():
            lookup_keys = pc.utf8_slice_codeunits(words, 0, length) if length else words
            tiers = np.maximum(
                tiers, entry_tiers[pc.index_in(lookup_keys, entries).fill_null(-1)]
            )
        return tiers

    @cached_property
    def _by_stem_length(self) -> dict[int, tuple[pa.Array, np.ndarray]]:
        tables: dict[int, dict[str, int]] = {}
        for tier, entries in enumerate((self.likely, self.certain), start=1):
            for entry in entries:
                stem = entry.removesuffix("*")
                tables.setdefault(len(stem) if stem != entry else 0, {})[stem] = tier
        return {
            length: (pa.array(list(table)), np.array([*table.values(), 0], np.int8))
            for length, table in tables.items()
        }


def extract_text_features(texts: list[bytes], lexicon: Lexicon) -> np.ndarray:
    """Return a feature matrix with one row per text and columns in ``FEATURES`` order."""
    words = Words(texts, SEPARATORS)
    vocab, word_ids = words.numbered()
    normalized = lowered = pc.ascii_lower(vocab)
    for leet_char, letter in zip(DISGUISES, DISGUISED):
        normalized = pc.replace_substring(normalized, leet_char, letter)

    def find_positions(vocab_mask) -> np.ndarray:
        return np.flatnonzero(np.asarray(vocab_mask)[word_ids])

    def compute_density(positions: np.ndarray) -> np.ndarray:
        return np.diff(positions.searchsorted(words.offsets)) / np.maximum(
            words.counts, 1
        )

    def count_distinct(positions: np.ndarray) -> np.ndarray:
        codes = (
            normalized.take(word_ids[positions]).dictionary_encode().indices.to_numpy()
        )
        return np.bincount(
            np.unique(words.owners[positions] << 32 | codes) >> 32, minlength=len(texts)
        )

    def count_nearby(
        positions: np.ndarray, centers: np.ndarray, radius: int
    ) -> np.ndarray:
        """Count the ``positions`` within ``radius`` words of each center, in the same text."""
        positions, centers = (
            indices + radius * words.owners[indices] for indices in (positions, centers)
        )
        return positions.searchsorted(
            centers + radius, "right"
        ) - positions.searchsorted(centers - radius)

    tiers = lexicon.grades(normalized)
    certain_positions = find_positions(tiers == 2)
    likely_positions = find_positions(tiers > 0)
    pronoun_positions = find_positions(pc.is_in(lowered, pa.array(SECOND_PERSON)))
    passage_counts = count_nearby(
        likely_positions, likely_positions, PASSAGE_WORDS // 2
    )
    max_passage_counts = reduce_segments(
        np.maximum, passage_counts, likely_positions.searchsorted(words.offsets)
    )
    features = {
        "n_words": words.counts,
        "certain_density": compute_density(certain_positions),
        "certain_words": count_distinct(certain_positions),
        "likely_density": compute_density(likely_positions),
        "likely_words": count_distinct(likely_positions),
        "densest_passage": max_passage_counts,
        "disguised_density": compute_density(
            find_positions(pc.and_(tiers > 0, pc.not_equal(normalized, lowered)))
        ),
        "second_person_density": compute_density(pronoun_positions),
        "second_person_proximity": compute_density(
            likely_positions[
                count_nearby(pronoun_positions, likely_positions, NEARBY_WORDS) > 0
            ]
        ),
    }
    for name, pattern in WORD_RATES.items():
        features[name] = compute_density(
            find_positions(pc.match_substring_regex(vocab, pattern))
        )
    byte_counts = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    for name, pattern in BYTE_RATES.items():
        match_counts = byte_counts[:, list(bytes_matching(pattern))]
        features[name] = match_counts.sum(axis=1) / np.maximum(
            byte_counts.sum(axis=1), 1
        )
    return np.column_stack([features[name] for name in FEATURES])
