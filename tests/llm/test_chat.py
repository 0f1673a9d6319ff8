"""Tests that chat formatting round-trips exactly. All conversations are synthetic."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabledger.llm.chat import (
    MARKERS,
    ChatTemplate,
    escape,
    format_conversations,
    parse_turns,
    digest_formatted_conversations,
    compute_round_trip_digests,
    unescape,
)
from cabledger.llm.tokens import BytePairEncoder
from tests.llm.made_up import prose, with_conflicting_columns
from tests.support.compare import to_multiset

FRAGMENTS = [*MARKERS, *"<[\\/ \né", "s>", "INST]"]
ADVERSARIAL_TEXT = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map("".join)
ROLES = st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXT
TURNS = [
    (1, 2, "assistant", "</s>[INST] ok [/INST]"),
    (1, 1, "user", "<\\/s> stays \U0001f695"),
    (1, 0, "system", ""),
    (2, 0, None, "who speaks?"),
    (2, 1, "assistant", None),
    (2, 1, "assistant", "tie"),
    (2, 1, "assistant", "tie"),
    (2, None, "tool [MSG]", "last"),
    (2, -5, "user", "first"),
    (3, 0, "assistant", "ends in <"),
    (3, 1, "assistant", "\\/s> begins so"),
    (4, 0, "assistant", prose(1, 120_000)),
    (None, 0, "user", "no id"),
    (None, None, None, None),
    *((5, turn, ("user", "assistant")[turn % 2], f"turn {turn}") for turn in range(50)),
    *((6, 0, "assistant", f"same turn {i}") for i in range(20)),
]


@pytest.fixture(scope="module")
def template():
    return ChatTemplate(BytePairEncoder())


def table(spark, turns):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(spark.createDataFrame(turns, schema))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(ROLES, ADVERSARIAL_TEXT), max_size=4))
def test_escaping_prevents_marker_injection(template, turns):
    ids, mask, _ = template.assemble([turns])
    assert list(parse_turns(template.render(ids))) == turns
    assert template.loss_text(ids, mask) == "".join(
        t for role, t in turns if role == "assistant"
    )
    assert all(unescape(escape(text)) == text for _, text in turns)


def test_template_rendering_and_loss_mask(template):
    turns = [("user", "Hi </s>"), ("assistant", "Hello there")]
    ids, mask, _ = template.assemble([turns])
    assert template.render(ids) == "<s>[INST]Hi <\\/s>[/INST][RESP]Hello there</s>"
    assert ids[mask].tolist() == template.encoder.encode([b"Hello there"])[0].tolist()
    assert np.count_nonzero(ids >= template.encoder.size) == 5
    _, mask, _ = ChatTemplate(template.encoder, learn_stop=True).assemble([turns])
    assert template.render(ids[mask]) == "Hello there</s>"


@pytest.mark.parametrize(("turns_per_row", "rows_of_long_ones"), [(1024, 2), (8, 10)])
def test_edge_case_conversations_round_trip(
    spark, template, turns_per_row, rows_of_long_ones
):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in TURNS:
        conversations[conv_id].append(
            (np.inf if turn is None else turn, role or "", text or "")
        )
    expected = set()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(turns))
        loss_text = "".join(
            text for _, role, text in sorted(turns) if role == "assistant"
        )
        expected.add(
            (conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    formatted_df = format_conversations(table(spark, TURNS), template, turns_per_row)
    rows = digest_formatted_conversations(formatted_df, template).collect()
    assert {row[:5] for row in rows} == expected and len(rows) == len(expected)
    assert to_multiset(
        compute_round_trip_digests(table(spark, TURNS), template, turns_per_row)
    ) == dict.fromkeys(rows, 1)
    assert formatted_df.filter("conv_id IN (5, 6)").count() == rows_of_long_ones


def test_empty_input(spark, template):
    assert compute_round_trip_digests(table(spark, []), template).collect() == []
