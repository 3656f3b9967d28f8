"""Chats as training text, with a flag on each segment that tells whether the model learns from it.

A template declares the marks around a turn, which roles are learned from, and which role may follow which.
A state machine over the roles walks through each conversation once, in order, without holding it in memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadcast.session import ship_package

_SEGMENT = "conv_id long, turn_no long, part int, text string, loss boolean, valid boolean"


@dataclass(frozen=True)
class Template:
    """Marks ``open + role + role_end`` and ``close`` around each text, and the allowed order of roles.

    ``next_roles`` maps a role to those that may follow it; the empty role stands for the start.
    """

    open: str = "<|"
    role_end: str = "|>\n"
    close: str = "<|end|>\n"
    learned: frozenset[str] = frozenset({"assistant"})
    next_roles: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def escape(self, text: str) -> str:
        """Break up every opening mark inside a text with a backslash, one more than it has already."""
        return re.sub(f"{re.escape(self.open[0])}(\\\\*){re.escape(self.open[1:])}",
                      lambda m: f"{self.open[0]}\\{m[1]}{self.open[1:]}", text)

    def unescape(self, text: str) -> str:
        return re.sub(f"{re.escape(self.open[0])}\\\\(\\\\*){re.escape(self.open[1:])}",
                      lambda m: self.open[0] + m[1] + self.open[1:], text)


def format_chats(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Write out every conversation as text segments: ``conv_id``, ``turn_no``, ``part``, ``text``, ``loss``, ``valid``.

    Expects columns ``conv_id``, ``turn``, ``role`` and ``text``; others are ignored. Rows are taken in order
    of turn, ties by role and text; repeated rows are turns of their own, and ``turn_no`` counts from 0. Each
    turn has three segments: its opening mark, its text with control strings escaped, and its closing mark.
    ``loss`` is set on texts of learned roles alone. ``valid`` is false from the first turn whose role may not
    follow the one before. Null texts and roles are empty; rows with a null ``conv_id`` are one conversation.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, state, valid, number = object(), "", True, 0
        for batch in batches:
            rows = []
            for conv, _, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if conv != conversation:
                    conversation, state, valid, number = conv, "", True, 0
                valid = valid and role in template.next_roles.get(state, ())
                for part, segment in enumerate((template.open + template.escape(role) + template.role_end,
                                                template.escape(text), template.close)):
                    rows.append((conv, number, part, segment, part == 1 and role in template.learned, valid))
                state, number = role, number + 1
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 6, kinds)],
                                             ["conv_id", "turn_no", "part", "text", "loss", "valid"])
    empty = F.lit("")
    return (turns.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", empty).alias("role"),
                         F.coalesce("text", empty).alias("text"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, _SEGMENT))


def read_chats(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Read conversations back from their segments and sum each up in one row.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line end, text, line end for each turn),
    ``loss_chars`` and ``loss_sha256`` (of all text under the loss flags), ``formatted_chars`` and ``valid``.
    """
    ship_package(segments.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "valid"]
        last, row, turns, learned = None, None, None, None

        def done() -> dict:
            row["turns_sha256"], row["loss_sha256"] = turns.hexdigest(), learned.hexdigest()
            return row

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            return pa.RecordBatch.from_pylist(rows, pa.schema(list(zip(names, kinds))))

        for batch in batches:
            rows = []
            for conv, _, part, text, loss, valid in zip(*(c.to_pylist() for c in batch.columns)):
                if row is None or conv != last:
                    if row is not None:
                        rows.append(done())
                    last, turns, learned = conv, hashlib.sha256(), hashlib.sha256()
                    row = dict.fromkeys(names, 0) | {"conv_id": conv}
                row["formatted_chars"] += len(text)
                row["valid"] = valid
                if part == 0:
                    row["n_turns"] += 1
                    text = template.unescape(text[len(template.open):-len(template.role_end)])
                elif part == 1:
                    text = template.unescape(text)
                if part < 2:
                    turns.update(f"{text}\n".encode())
                if loss:
                    row["loss_chars"] += len(text)
                    learned.update(text.encode())
            yield batch_of(rows)
        if row is not None:
            yield batch_of([done()])
    schema = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
              "formatted_chars long, valid boolean")
    return (segments.select("conv_id", "turn_no", "part", "text", "loss", "valid").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn_no", "part").mapInArrow(run, schema))
