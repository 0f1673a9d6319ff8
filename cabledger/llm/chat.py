"""Apply a chat template at the token level to produce token ids and a loss mask.

The template is ``<s>`` and then, for each turn:

    system      [SYS] text [/SYS]
    user        [INST] text [/INST]
    assistant   [RESP] text </s>
    any other   [ROLE] name [MSG] text [/MSG]

Each text is encoded separately, so no token spans two turns, and markers use reserved ids that no
text can produce. A marker string inside a text is escaped with a backslash after its first
character, so the decoded conversation is also unambiguous.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabledger.llm.arrays import lengths_to_offsets
from cabledger.llm.texts import BATCH_BYTES, ddl_to_arrow_schema, list_array
from cabledger.llm.tokens import BytePairEncoder
from cabledger.operators.joins import join_null_safe, materialize_lookup

BEGIN, STOP = "<s>", "</s>"
TURN_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[RESP]", STOP),
}
ROLE = "[ROLE]"
MESSAGE = "[MSG]"
END_MESSAGE = "[/MSG]"

# Ordered by token id. Marker ids start after the vocabulary ids.
MARKERS = (BEGIN, *sum(TURN_MARKERS.values(), ()), ROLE, MESSAGE, END_MESSAGE)

_MARKER_SUFFIXES = "|".join(re.escape(marker[1:]) for marker in MARKERS)
_TO_ESCAPE = re.compile(rf"([<\[])(?=\\*(?:{_MARKER_SUFFIXES}))")
_ESCAPED = re.compile(rf"([<\[])\\(?=\\*(?:{_MARKER_SUFFIXES}))")
_ANY_MARKER = re.compile(f"({'|'.join(map(re.escape, MARKERS))})")

FORMATTED_SCHEMA = "conv_id long, section long, part long, input_ids array<int>, loss_mask array<boolean>"
DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
    "formatted_chars long"
)

TURNS_PER_ROW = 1024

Turn = tuple[str, str]


def escape(text: str) -> str:
    """Escape marker strings in ``text``. Strings that already look escaped are escaped again."""
    return _TO_ESCAPE.sub(r"\1\\", text)


def unescape(text: str) -> str:
    """Reverse :func:`escape`."""
    return _ESCAPED.sub(r"\1", text)


@dataclass(frozen=True)
class ChatTemplate:
    """Encode and decode turns. With ``learn_stop``, the loss includes each response's ``</s>``."""

    encoder: BytePairEncoder
    learn_stop: bool = False

    def id_of(self, marker: str) -> int:
        """Return the reserved token id for one of the ``MARKERS``."""
        return self.encoder.size + MARKERS.index(marker)

    def assemble(self, conversations: list[list[Turn]]) -> tuple[np.ndarray, ...]:
        """Return the concatenated token ids, the loss mask and the conversation offsets."""
        layouts = [list(_iter_marked_segments(turns)) for turns in conversations]
        markers, segments = zip(*(pair for layout in layouts for pair in layout))
        ids, offsets = self.encoder.encode(
            [escape(segment).encode() for segment in segments]
        )
        ids = np.insert(
            ids.astype(np.int32), offsets[:-1], list(map(self.id_of, markers))
        )

        is_start, is_end = (
            ids == self.id_of(marker) for marker in TURN_MARKERS["assistant"]
        )
        responses_started = np.cumsum(is_start) - is_start
        responses_ended = np.cumsum(is_end) - (is_end & self.learn_stop)
        segment_offsets = lengths_to_offsets([len(layout) for layout in layouts])
        return (
            ids,
            responses_started > responses_ended,
            offsets[segment_offsets] + segment_offsets,
        )

    def render(self, ids: np.ndarray) -> str:
        """Decode token ids to text, including marker strings."""
        return b"".join(self._spellings[ids]).decode()

    def loss_text(self, ids: np.ndarray, mask: np.ndarray) -> str:
        """Return the unescaped text selected by the loss mask."""
        edges = np.flatnonzero(
            np.diff(mask & (ids < self.encoder.size), prepend=0, append=0)
        )
        return "".join(
            unescape(self.render(ids[start:end])) for start, end in edges.reshape(-1, 2)
        )

    @cached_property
    def _spellings(self) -> np.ndarray:
        padding = [b""] * (self.encoder.size - len(self.encoder.vocabulary))
        return np.array(
            [*self.encoder.vocabulary, *padding, *map(str.encode, MARKERS)], object
        )


def parse_turns(rendered: str) -> Iterator[Turn]:
    """Yield the role and text of each turn in a rendered conversation."""
    role_by_marker = {opening: role for role, (opening, _) in TURN_MARKERS.items()}
    pieces = _ANY_MARKER.split(rendered)
    for marker, segment in zip(pieces[1::2], map(unescape, pieces[2::2])):
        if marker == ROLE:
            role_by_marker[MESSAGE] = segment
        elif marker in role_by_marker:
            yield role_by_marker[marker], segment


def format_conversations(
    turns_df: DataFrame, template: ChatTemplate, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Build ``input_ids`` and ``loss_mask`` for each conversation, ordering its rows by ``turn``.

    Only assistant text contributes to the loss. A conversation usually produces one row. Very long
    ones are split across tasks in sections of ``turns_per_row`` turn numbers, and a section with
    more rows than that is split into parts. ``section`` and ``part`` define the order of the output
    rows, and each starts with ``<s>``.

    A null text or role is treated as empty. A null ``turn`` sorts last, and ties are broken by
    role, then text. Duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one
    conversation. Texts are not truncated, other columns are ignored, and empty input returns an
    empty result.
    """
    sectioned_df = _assign_sections(turns_df, turns_per_row)
    schema = ddl_to_arrow_schema(FORMATTED_SCHEMA)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for parts in _batch_parts(_iter_parts(batches, turns_per_row)):
            *keys, conversations = zip(*parts)
            ids, mask, offsets = template.assemble(conversations)
            columns = [*keys, list_array(ids, offsets), list_array(mask, offsets)]
            yield pa.record_batch(dict(zip(schema.names, columns)), schema)

    sorted_df = sectioned_df.repartition("conv_id", "section").sortWithinPartitions(
        sectioned_df.columns
    )
    return sorted_df.mapInArrow(format_batches, FORMATTED_SCHEMA)


def digest_formatted_conversations(
    formatted_df: DataFrame, template: ChatTemplate
) -> DataFrame:
    """Decode the output of :func:`format_conversations` and compute digests for auditing.

    Returns, per conversation: the turn count, the SHA-256 of the turns (role, newline, text, newline
    for each), the length and SHA-256 of the text selected by the loss mask, and the rendered length.
    Digests depend on row order, so each conversation streams through one task, a row at a time.
    """
    sorted_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section", "part"
    )
    return _compute_digests(sorted_df, template)


def compute_round_trip_digests(
    turns_df: DataFrame, template: ChatTemplate, turns_per_row: int = TURNS_PER_ROW
) -> DataFrame:
    """Format conversations and compute their digests, shuffling as few token ids as possible.

    Equivalent to :func:`format_conversations` followed by :func:`digest_formatted_conversations`,
    but a single-section conversation is digested in the same task that formats it.
    """
    sectioned_df = _assign_sections(turns_df, turns_per_row)
    flags_df = sectioned_df.groupBy("conv_id").agg(
        (F.min("section") < F.max("section")).alias("several")
    )
    long_ids_df = materialize_lookup(
        flags_df.filter("several").select("conv_id"), "long-conversations"
    )
    splits = (
        join_null_safe(sectioned_df, long_ids_df, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    short_df, long_df = (
        format_conversations(df, template, turns_per_row) for df in splits
    )
    return _compute_digests(short_df, template).unionByName(
        digest_formatted_conversations(long_df, template)
    )


def _assign_sections(turns_df: DataFrame, turns_per_row: int) -> DataFrame:
    """Add ``section``, fill null turns, roles and texts, and select columns in sort key order."""
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    return turns_df.select(
        F.col("conv_id").cast("long"),
        F.call_function("div", turn, F.lit(turns_per_row)).alias("section"),
        turn.alias("turn"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )


def _compute_digests(sorted_df: DataFrame, template: ChatTemplate) -> DataFrame:
    schema = ddl_to_arrow_schema(DIGEST_SCHEMA)

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                batch["conv_id"].to_pylist(),
                batch["input_ids"].to_numpy(zero_copy_only=False),
                batch["loss_mask"].to_numpy(zero_copy_only=False),
            )
        )
        digests = (
            _digest_conversation(key, group, template)
            for key, group in groupby(rows, itemgetter(0))
        )
        while chunk := list(islice(digests, 1024)):
            yield pa.record_batch(dict(zip(schema.names, zip(*chunk))), schema)

    return sorted_df.mapInArrow(digest_batches, DIGEST_SCHEMA)


def _iter_marked_segments(turns: list[Turn]) -> Iterator[tuple[str, str]]:
    """Yield each marker in a conversation with the text that follows it."""
    yield BEGIN, ""
    for role, text in turns:
        if role not in TURN_MARKERS:
            yield ROLE, role
        opening, closing = TURN_MARKERS.get(role, (MESSAGE, END_MESSAGE))
        yield opening, text
        yield closing, ""


def _iter_parts(batches: Iterator[pa.RecordBatch], max_turns: int) -> Iterator[tuple]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for key, section in groupby(rows, itemgetter("conv_id", "section")):
        for part, indexed_rows in groupby(
            enumerate(section), lambda pair: pair[0] // max_turns
        ):
            yield *key, part, [(row["role"], row["text"]) for _, row in indexed_rows]


def _batch_parts(parts: Iterable[tuple]) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for part in parts:
        batch.append(part)
        size += sum(len(role) + len(text) + 1 for role, text in part[-1])
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _digest_conversation(
    conv_id: int | None, rows: Iterable[tuple], template: ChatTemplate
) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, ids, mask in rows:
        rendered = template.render(ids)
        loss_text = template.loss_text(ids, mask)
        for role, text in parse_turns(rendered):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        loss_hash.update(loss_text.encode())
        loss_chars += len(loss_text)
        formatted_chars += len(rendered)
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
