"""Chat formatting that is checked by a grammar: what was written must read back the same.

A conversation is rendered as text with control strings around each turn. A deterministic
parser reads the text again, and the recovered turns are compared with the source. Turns that
come back otherwise, as they hold control strings or look escaped already, are escaped, until the
two are identical. So no text of a user can end its own turn or begin another's.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A formatted conversation is cut, between turns, into parts of about so many characters.
PART_CHARS = 1 << 23


@dataclass(frozen=True)
class Template:
    """Control strings before and after the turns of each role, and how they are escaped.

    Roles without strings of their own are written out: ``other`` holds what stands before the role,
    between role and text, and after the text. No control string may begin like another ends
    or hold another, and none may contain ``escape``; else reading would be ambiguous."""

    roles: dict[str, tuple[str, str]] = field(default_factory=lambda: {"user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    other: tuple[str, str, str] = ("<<SYS>>", "<:>", "<</SYS>>")
    escape: str = "\\"

    def __post_init__(self) -> None:
        for a in self.controls:
            if len(a) < 2 or self.escape in a:
                raise ValueError(f"{a!r} can't be escaped")
            for b in self.controls:
                if a != b and a in b or any(a.endswith(b[:n]) for n in range(1, min(len(a), len(b)))):
                    raise ValueError(f"{a!r} and {b!r} can overlap")

    @cached_property
    def controls(self) -> list[str]:
        return sorted({*self.other, *(s for pair in self.roles.values() for s in pair)})

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self.controls)))

    @cached_property
    def _escaped(self) -> re.Pattern:
        """A control string with any number of escapes after its first character."""
        mark = re.escape(self.escape)
        return re.compile("|".join(f"(?<={re.escape(c[0])})(?:{mark})*(?={re.escape(c[1:])})" for c in self.controls))

    def hide(self, text: str) -> str:
        """Text without control strings, from which ``reveal`` gives the same text again."""
        return self._escaped.sub(lambda m: m[0] + self.escape, text)

    def reveal(self, text: str) -> str:
        if self.escape not in text:
            return text
        return self._escaped.sub(lambda m: m[0][len(self.escape) :], text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """What stands before the text of a turn, the text, and what stands after it."""
        if role in self.roles:
            before, after = self.roles[role]
            return before, text, after
        return self.other[0] + role + self.other[1], text, self.other[2]

    def read(self, formatted: str) -> list[tuple[str, str]] | None:
        """Roles and texts of a formatted conversation; None if the grammar doesn't produce it."""
        marks = [(m[0], *m.span()) for m in self._control.finditer(formatted)]
        begins = {before: (role, after) for role, (before, after) in self.roles.items()}
        turns, at, i = [], 0, 0
        while i < len(marks):
            name, start, end = marks[i]
            if start != at:  # something stands between two turns
                return None
            if name in begins:
                (role, after), i = begins[name], i + 1
            elif name == self.other[0] and i + 1 < len(marks) and marks[i + 1][0] == self.other[1]:
                role, after, i = self.reveal(formatted[end : marks[i + 1][1]]), self.other[2], i + 2
                if role in self.roles:
                    return None
            else:
                return None
            if i == len(marks) or marks[i][0] != after:
                return None
            turns.append((role, self.reveal(formatted[marks[i - 1][2] : marks[i][1]])))
            at, i = marks[i][2], i + 1
        return turns if at == len(formatted) else None

    def format(self, turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
        """The conversation as text that reads back as ``turns``, and where each turn's text stands in it."""
        pieces = [self.render(*turn) for turn in turns]
        plain = set(range(len(turns)))
        while self.read(formatted := "".join(map("".join, pieces))) != turns:
            conflicts = {i for i in plain if self.read("".join(pieces[i])) != [turns[i]]} or plain
            if not conflicts:
                raise ValueError("the template can't express these turns")
            for i in conflicts:
                role, text = turns[i]
                pieces[i] = self.render(role if role in self.roles else self.hide(role), self.hide(text))
            plain = plain - conflicts
        spans, at = [], 0
        for before, text, after in pieces:
            at += len(before)
            spans.append((at, at + len(text)))
            at += len(text) + len(after)
        return formatted, spans


def _batch(rows: list, types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], list(types))


def _ordered(turns: DataFrame, key: str, turn: str, role: str, text: str) -> DataFrame:
    named = turns.select(F.col(key).alias("key"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    return named.repartition("key").sortWithinPartitions("key", "turn", "role", "text").drop("turn")


def format_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
                         learn: str = "assistant", template: Template = Template(), part_chars: int = PART_CHARS) -> DataFrame:
    """Formatted conversations: ``key``, ``part``, ``n_turns``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` says which characters of ``formatted`` a model is trained to write: the texts
    of the role ``learn``. Turns come in the order of ``turn``, nulls first, equal numbers by role and text; repeated rows
    are turns of their own. Null roles and texts count as empty, rows with a null ``key`` as one conversation.
    Other columns are ignored, and an empty table gives an empty result.

    Turns stream through a task in their order, so its memory is bounded by ``part_chars`` and the longest turn.
    Only a conversation above ``part_chars`` has more than one part; its parts follow each other.
    """

    def parts(batches):
        last, held, size, part = None, [], 0, 0
        spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        types = {key: None, "part": pa.int32(), "n_turns": pa.int64(), "formatted": pa.string(), "loss_spans": spans}

        def emit():
            formatted, spans = template.format(held)
            loss = [{"start": a, "end": b} for (r, _), (a, b) in zip(held, spans) if r == learn]
            return [last, part, len(held), formatted, loss]

        for batch in batches:
            rows, types[key] = [], batch.schema.field(0).type
            for k, r, t in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (k != last or size >= part_chars):
                    rows.append(emit())
                    part, held, size = part + 1 if k == last else 0, [], 0
                last = k
                held.append((r, t))
                size += len(t)
            yield _batch(rows, types)
        if held:
            yield _batch([emit()], types)

    schema = f"`{key}` {turns.schema[key].dataType.simpleString()}, part int, n_turns long, formatted string, loss_spans array<struct<start: int, end: int>>"
    return _ordered(turns, key, turn, role, text).mapInArrow(parts, schema)


def digest_conversations(formatted: DataFrame, key: str = "conv_id", template: Template = Template()) -> DataFrame:
    """What the formatted text of each conversation holds, as read back from it.

    ``n_turns`` and ``turns_sha256`` (role, line break, text, line break for each turn), ``loss_chars`` and
    ``loss_sha256`` (all text to be learnt, escapes removed), and ``formatted_chars``. The parts of a
    conversation must follow each other, as ``format_conversations`` returns them."""
    def digests(batches):
        last = None
        types = {key: None, "n_turns": pa.int64(), "turns_sha256": pa.string(), "loss_chars": pa.int64(), "loss_sha256": pa.string(), "formatted_chars": pa.int64()}

        def done():
            k, n, turns, chars, loss, size = last
            return [k, n, turns.hexdigest(), chars, loss.hexdigest(), size]

        for batch in batches:
            rows, types[key] = [], batch.schema.field(0).type
            for k, part, text, spans in zip(*(column.to_pylist() for column in batch.columns)):
                if part == 0:
                    if last:
                        rows.append(done())
                    last = [k, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                turns = template.read(text)
                for role, said in turns:
                    last[2].update(f"{role}\n{said}\n".encode("utf-8", "surrogatepass"))
                for span in spans:
                    learnt = template.reveal(text[span["start"] : span["end"]])
                    last[4].update(learnt.encode("utf-8", "surrogatepass"))
                    last[3] += len(learnt)
                last[1], last[5] = last[1] + len(turns), last[5] + len(text)
            yield _batch(rows, types)
        if last:
            yield _batch([done()], types)

    schema = f"`{key}` {formatted.schema[key].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return formatted.select(key, "part", "formatted", "loss_spans").mapInArrow(digests, schema)
