"""Chat formatting: conversations to training text with a loss mask.

A template says how each role's turn starts and ends and whether its text is
learnt. A finite-state machine over roles checks the order of turns and emits
text segments, each with a loss flag. Markers inside texts are escaped, so the
formatted text can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type


@dataclass(frozen=True)
class Template:
    """How turns are written. ``follows`` maps each state, the previous role or
    ``start``, to the roles that may come next."""

    opening: str = "### {role}: "
    closing: str = " </turn>\n"
    escape: str = "\\"
    learnt: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, frozenset[str]] = field(
        default_factory=lambda: {
            "start": frozenset({"system", "user"}),
            "system": frozenset({"user"}),
            "user": frozenset({"assistant"}),
            "assistant": frozenset({"user", "tool"}),
            "tool": frozenset({"assistant"}),
        }
    )

    @property
    def controls(self) -> re.Pattern:
        """What must be escaped in a text: the escape itself and the fixed
        first part of each marker, without its outer white space."""
        marks = (self.escape, self.opening.split("{role}")[0].strip(), self.closing.strip())
        return re.compile("|".join(map(re.escape, marks)))

    def protect(self, text: str) -> str:
        """``text`` with the escape before each control string."""
        return self.controls.sub(lambda m: self.escape + m[0], text)

    def restore(self, text: str) -> str:
        """The opposite of :meth:`protect`."""
        return re.sub(re.escape(self.escape) + f"({self.controls.pattern})", lambda m: m[1], text)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The segments of one turn with their loss flags."""
        head = self.opening.format(role=self.protect(role))
        return [(head, False), (self.protect(text), role in self.learnt), (self.closing, False)]

    def read(self, written: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        before, after = self.opening.split("{role}")
        body = written.removeprefix(before).removesuffix(self.closing)
        role, text = body.split(after, 1)
        return self.restore(role), self.restore(text)


CHAT = Template()
_SEGMENTS = "array<struct<text: string, loss: boolean>>"
_SEGMENT_TYPE = pa.list_(pa.struct([("text", pa.string()), ("loss", pa.bool_())]))


def format_turns(
    turns: DataFrame,
    template: Template = CHAT,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """Format every turn: ``(conv, turn, segments, in_order)``.

    Rows come out grouped by conversation, in order of turn, then of role and
    text where turns tie or rows repeat; all are kept. Conversations are sorted
    on disk and read as a stream, so one of any length takes no more memory
    than a batch. ``in_order`` is false for a turn whose role may not follow the
    one before. Null roles and texts count as empty; rows with a null
    conversation form one. Further columns are left out, whatever their names.
    """
    rows = turns.select(
        turns[conv_col].alias("conv"),
        turns[turn_col].alias("turn"),
        F.coalesce(turns[role_col].cast("string"), F.lit("")).alias("role"),
        F.coalesce(turns[text_col].cast("string"), F.lit("")).alias("text"),
    )
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema}
    ordered = rows.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, current = "start", object()
        for batch in batches:
            segments, valid = [], []
            convs, roles, texts = (batch.column(i).to_pylist() for i in (0, 2, 3))
            for conv, role, text in zip(convs, roles, texts):
                if conv != current:
                    state, current = "start", conv
                valid.append(role in template.follows.get(state, ()))
                segments.append([{"text": t, "loss": loss} for t, loss in template.turn(role, text)])
                state = role
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(segments, _SEGMENT_TYPE), pa.array(valid, pa.bool_())],
                ["conv", "turn", "segments", "in_order"],
            )

    schema = f"conv {kinds['conv']}, turn {kinds['turn']}, segments {_SEGMENTS}, in_order boolean"
    return ordered.mapInArrow(formatted, schema)


def read_back(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation, read from the output of :func:`format_turns`
    as it comes: number of turns, digests of turns and learnt text, sizes, and
    whether all turns were in order. Digests are taken while reading, so no
    conversation is held whole."""
    kind = formatted.schema["conv"].dataType.simpleString()
    names = ["conv", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, None

        def row() -> list:
            n, turns, chars, loss, written, valid = total
            return [current[0], n, turns.hexdigest(), chars, loss.hexdigest(), written, valid]

        for batch in batches:
            done = []
            for conv, segments, valid in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if current != (conv,):
                    if current:
                        done.append(row())
                    current, total = (conv,), [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True]
                written = "".join(s["text"] for s in segments)
                role, text = template.read(written)
                learnt = "".join(template.restore(s["text"]) for s in segments if s["loss"])
                total[0] += 1
                total[1].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
                total[2] += len(learnt)
                total[3].update(learnt.encode("utf-8", "surrogatepass"))
                total[4] += len(written)
                total[5] = total[5] and valid
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([c], t) for c, t in zip(row(), types)], names)

    types = [
        to_arrow_type(formatted.schema["conv"].dataType),
        pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_(),
    ]
    return formatted.mapInArrow(
        summed,
        f"conv {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,"
        " formatted_chars bigint, in_order boolean",
    )


def format_conversations(turns: DataFrame) -> DataFrame:
    """Digest of every formatted conversation, read back from its text."""
    return read_back(format_turns(turns)).withColumnRenamed("conv", "conv_id")
