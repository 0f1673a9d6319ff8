"""SimHash near-duplicate detection using a range join on per-segment popcounts.

Each fingerprint is split into segments whose popcounts form a point on an integer grid. Flipping a
bit moves that point by one step, so Manhattan distance is a lower bound on Hamming distance. Any
two points within the maximum distance have a grid cell at their midpoint. Each point is therefore
exploded to the cells within half that distance, an equi-join on the cell produces candidate pairs,
and their fingerprints are then compared exactly.

A point is stored in 64 bits, with each count unary-encoded in the low bits of its segment. The
Manhattan distance between two points then equals the Hamming distance between their encodings.
"""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabledger.llm.texts import row_key, unwrap_rows, with_text_metrics, wrap_rows
from cabledger.operators.components import connected_components
from cabledger.operators.joins import force_shuffle_join
from cabledger.storage import IterationTables

HASH_SEED = 42
SHINGLE_BATCH_SIZE = 2**15


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Return each row's ``doc_id``, ``row_key``, ``fingerprint`` and near-duplicate group.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``.
    ``component_id`` is the smallest ``doc_id`` in the connected component, and ``is_first`` marks
    the group's canonical document.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts with
    no words have fingerprint 0 and are matched like any other. Long texts are not truncated. A null
    ``doc_id`` sorts last, and the text digest breaks ties. Duplicate rows get identical results.
    Other columns are ignored, and empty input yields empty output.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict[str, list[int]]:
        return {"fingerprint": [fingerprint(text, shingle_words) for text in texts]}

    hashed_docs = with_text_metrics(
        docs.select("doc_id", "text"), compute_fingerprints, "fingerprint long"
    )
    tables = IterationTables(docs.sparkSession, "fingerprints")
    doc_fingerprints = tables.store(
        hashed_docs.select("doc_id", row_key().alias("row_key"), "fingerprint")
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "row_key")
    distinct_fingerprints = tables.store(
        doc_fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct_fingerprints, max_distance, segment_bits)
    )
    components = components.withColumnRenamed("node", "fingerprint")
    matched_df = tables.store(
        distinct_fingerprints.join(force_shuffle_join(components), "fingerprint")
    )
    # Materialize aggregates before joining them back so Spark can split skewed partitions.
    canonical_by_component = tables.store(
        matched_df.groupBy("component").agg(F.min("first").alias("leader"))
    )
    matched_canonical = matched_df.join(
        force_shuffle_join(canonical_by_component), "component"
    ).select("fingerprint", "leader")
    canonical_by_fingerprint = distinct_fingerprints.join(
        force_shuffle_join(matched_canonical), "fingerprint", "left"
    ).select("fingerprint", F.coalesce("leader", "first").alias("first"))
    canonical_by_fingerprint = tables.store(canonical_by_fingerprint)
    tables.keep_only(doc_fingerprints, canonical_by_fingerprint)
    return doc_fingerprints.join(
        force_shuffle_join(canonical_by_fingerprint), "fingerprint"
    ).select(
        *doc_fingerprints.columns,
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_key") == F.col("row_key")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from :func:`near_duplicate_groups`."""
    canonical_docs = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "is_first"
    )
    distinct_docs = wrap_rows(docs, row_key=row_key()).dropDuplicates(["row_key"])
    canonical_keys = canonical_docs.select("row_key").distinct()
    return unwrap_rows(
        distinct_docs.join(force_shuffle_join(canonical_keys), "row_key", "left_semi")
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of ``text`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. Words are split on ASCII
    whitespace, and only ASCII letters are lowercased.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(shingle_size))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    n_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for _ in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), "<u8")
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_near_duplicate_pairs(
    distinct_fingerprints: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """Find all ``fingerprint`` pairs ``a`` < ``b`` with Hamming distance at most ``max_distance``.

    Narrow segments give a finer grid: with 2-bit segments and a distance of 2, each point expands
    to about 49 cells and collides with about three in 10**11 unrelated fingerprints. Wider segments
    give fewer cells and more candidates, which suits larger distances and smaller corpora.
    """
    if segment_bits not in (2, 4, 8):
        raise ValueError("segment_bits must be 2, 4 or 8")
    grid = _Grid(segment_bits)
    probes = distinct_fingerprints.select(
        "fingerprint", grid.point(F.col("fingerprint")).alias("point")
    )
    probes = probes.withColumn("cells", F.array("point"))
    for _ in range((max_distance + 1) // 2):
        neighbour_cells = F.flatten(F.transform("cells", grid.within_one_step))
        probes = probes.withColumn("cells", F.array_distinct(neighbour_cells))
    probes = probes.select("fingerprint", "point", F.explode("cells").alias("cell"))

    left = probes.toDF("a", "from_a", "cell")
    right = probes.toDF("b", "from_b", "cell")
    manhattan = _hamming_distance("from_a", "from_b")
    is_midpoint = (
        _hamming_distance("from_a", "cell") == F.shiftright(manhattan, 1)
    ) & (_hamming_distance("from_b", "cell") == F.shiftright(manhattan + 1, 1))
    # Force a shuffle join: each fingerprint explodes into dozens of rows, but Spark estimates the
    # result at roughly the input size and would broadcast it.
    return (
        left.join(force_shuffle_join(right), "cell")
        .filter((F.col("a") < F.col("b")) & (manhattan <= max_distance) & is_midpoint)
        .filter(_hamming_distance("a", "b") <= max_distance)
        .select("a", "b")
        .distinct()
    )


def _hamming_distance(left: str, right: str) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right)))


class _Grid:
    """Integer grid whose coordinates are the popcounts of ``segment_bits``-bit segments."""

    def __init__(self, segment_bits: int) -> None:
        self.bits = segment_bits
        self.lowest = sum(1 << shift for shift in range(0, 64, segment_bits))

    def point(self, value: Column) -> Column:
        """Encode ``value`` as a grid point of unary popcounts, counting all segments in parallel."""

        def count_bit(acc: Column, bit_index: Column) -> Column:
            is_set = F.call_function("shiftrightunsigned", value, bit_index).bitwiseAND(
                self.lowest
            )
            segment_mask = is_set
            for shift in range(1, self.bits):
                segment_mask = segment_mask.bitwiseOR(F.shiftleft(is_set, shift))
            return acc.bitwiseOR(self._raised(acc).bitwiseAND(segment_mask))

        return F.aggregate(
            F.lit(list(range(self.bits))), F.lit(0).cast("long"), count_bit
        )

    def within_one_step(self, point: Column) -> Column:
        """Return ``point`` and its in-bounds neighbours at Manhattan distance 1."""
        decremented = F.shiftrightunsigned(point.bitwiseAND(~self.lowest), 1)
        flip_masks = [
            point.bitwiseXOR(shifted) for shifted in (self._raised(point), decremented)
        ]
        segment_mask = F.lit(2**self.bits - 1).cast("long")
        return F.array(
            point,
            *(
                point.bitwiseXOR(flip_mask.bitwiseAND(F.shiftleft(segment_mask, shift)))
                for flip_mask in flip_masks
                for shift in range(0, 64, self.bits)
            ),
        )

    def _raised(self, point: Column) -> Column:
        return F.shiftleft(point, 1).bitwiseOR(self.lowest)
