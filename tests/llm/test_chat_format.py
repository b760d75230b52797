"""Formatted conversations read back as they were, whatever their texts hold."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockpulse.llm.chat_format import Template, digest_conversations, format_conversations

TEMPLATE = Template()
# Made-up texts of control strings, their pieces and escapes.
PIECES = st.lists(st.sampled_from([*TEMPLATE.controls, "[", "<", "\\", "INST]", "/INST]", "s>", "<SYS>>", ">", ":", "\n", "a", "é😀"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", ""]) | PIECES, PIECES), max_size=6))
def test_round_trip(turns):
    formatted, spans = TEMPLATE.format(turns)
    assert TEMPLATE.read(formatted) == turns
    assert [TEMPLATE.reveal(formatted[a:b]) for a, b in spans] == [text for _, text in turns]
    assert not any(c in formatted[a:b] for a, b in spans for c in TEMPLATE.controls)


def test_only_conflicting_texts_are_escaped():
    formatted, _ = TEMPLATE.format([("user", r"a \ b"), ("assistant", "see [INST]"), ("system", r"<\s>")])
    assert formatted == r"[INST]a \ b[/INST]<s>see [\INST]</s><<SYS>>system<:><\\s><</SYS>>"


@pytest.mark.parametrize("text", ["x", "[INST]a", "[INST]a</s>", "<s>a</s> ", "<s>a<s>b</s></s>", "<<SYS>>x<</SYS>>", "<<SYS>>user<:>a<</SYS>>", "[/INST]"])
def test_what_the_grammar_does_not_produce(text):
    assert TEMPLATE.read(text) is None


@pytest.mark.parametrize("pair", [("[A]", "]B["), ("<a>", "<a>b"), ("x", "[B]"), ("\\a", "[B]"), ("aba", "[B]")])
def test_ambiguous_templates_are_refused(pair):
    with pytest.raises(ValueError):
        Template({"user": pair})


@pytest.mark.parametrize("part_chars", [1, 60, 1 << 20])
def test_conversations_equal_a_plain_version(spark, part_chars):
    # Made-up turns: null texts, roles, turn numbers and keys, repeated rows, one long conversation.
    rng = random.Random(part_chars)
    texts = [None, "", "hello", "</s>[INST] ok [/INST]", "a\nb", r"[\INST]", "é" * 50]
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, *range(6)]), rng.choice([None, "user", "assistant", "system"]), rng.choice(texts), "x") for _ in range(80)]
    rows += [(9, i, "assistant" if i % 2 else "user", rng.choice(texts), "y") for i in range(400)] + rows[:5]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, formatted string")
    first = lambda v: (v is not None, v or 0)
    ordered = sorted(rows, key=lambda r: (first(r[0]), first(r[1]), r[2] or "", r[3] or ""))
    want = {}
    for key, group in groupby(ordered, key=lambda r: r[0]):
        turns = [(r[2] or "", r[3] or "") for r in group]
        learnt = "".join(t for r, t in turns if r == "assistant")
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        want[key] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(learnt), digest(learnt))
    formatted = format_conversations(table, part_chars=part_chars)
    found = digest_conversations(formatted).collect()
    assert len(found) == len(want) and {r.conv_id: tuple(r)[1:5] for r in found} == want
    parts = formatted.collect()
    assert all(r.formatted_chars == sum(len(p.formatted) for p in parts if p.conv_id == r.conv_id) for r in found)
    assert digest_conversations(format_conversations(table.limit(0))).count() == 0
