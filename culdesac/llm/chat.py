"""Conversations as token ids for training, with a mask of what the model learns to say.

Texts are encoded on their own and joined by reserved ids, so nothing that a text says can open or
close a turn.  Control strings in texts are escaped as well, so the formatted text can be read back too.
"""
from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from culdesac.llm.tokens import TokenizerFile

#: A conversation with more ids than this continues in another row, which bounds the memory of a task.
MOST_IDS = 1 << 20


@dataclass(frozen=True)
class Template:
    """The control strings of a chat format.  They hold no backslash, and none overlaps another."""

    openings: dict[str, str] = field(default_factory=lambda: {"system": "### System: ", "user": "### User: ", "assistant": "### Assistant: "})
    named: str = "### Role: "  # opens the turn of any other role, whose name follows
    says: str = "</role>"  # ends that name
    end: str = "</turn>"
    learned: str = "assistant"

    @cached_property
    def controls(self) -> list[str]:
        """All control strings; their places here give their reserved ids."""
        return [*self.openings.values(), self.named, self.says, self.end]

    @cached_property
    def _control(self) -> str:
        return "|".join(map(re.escape, self.controls))

    @cached_property
    def _plain(self) -> re.Pattern:
        return re.compile(rf"({self._control})|\\\Z")

    @cached_property
    def _escapable(self) -> re.Pattern:
        return re.compile(rf"(\\*)({self._control}|\Z)")

    def escape(self, text: str) -> str:
        """Put a backslash before control strings and double those that stand before one or at the end."""
        if not self._plain.search(text):
            return text
        return self._escapable.sub(lambda m: m[1] * 2 + ("\\" + m[2] if m[2] else ""), text)

    def unescape(self, text: str) -> str:
        """The text that ``escape`` was given."""
        if not self._plain.search(text):
            return text
        return self._escapable.sub(lambda m: m[1][: len(m[1]) // 2] + m[2], text)


def format_conversations(turns: DataFrame, tokenizer: TokenizerFile, template: Template | None = None, most_ids: int = MOST_IDS) -> DataFrame:
    """``(conv_id, piece, whole, ids, learned)``: the ids of each conversation and which of them are learned.

    ``turns`` has ``(conv_id, turn, role, text)``; other columns are ignored.  Turns stand in the order of ``turn``, nulls first, then of role
    and text, and repeated rows are turns of their own.  Null roles and texts count as empty; rows without a ``conv_id``
    are one conversation.  Reserved ids follow those of the tokenizer, in the order of ``Template.controls``.
    ``learned`` covers the texts of the assistant and nothing else.  A conversation is one row,
    ``whole``, unless it is longer than ``most_ids``; then it is cut between turns into numbered pieces.
    """
    template = template or Template()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        code = {control: array("I", [encoder.free_id + i]).tobytes() for i, control in enumerate(template.controls)}
        end = code[template.end]
        openings = {role: code[opening] for role, opening in template.openings.items()}

        def segments(role: str, text: str) -> list[bytes]:
            """What a turn is made of: its opening, its text and its end."""
            opening = openings.get(role) or code[template.named] + encoder.encode(template.escape(role)) + code[template.says]
            return [opening, encoder.encode(template.escape(text)), end]

        def said(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

        out = _Rows()
        for conv_id, conversation in groupby(said(batches), key=lambda turn: turn[0]):
            parts, learned, size, piece = [], [], 0, 0
            for _, role, text in conversation:
                if size > most_ids:
                    yield from out.add(conv_id, piece, False, parts, learned)
                    parts, learned, size, piece = [], [], 0, piece + 1
                new = segments(role, text)
                parts += new
                learned += [False, role == template.learned, False]
                size += sum(map(len, new)) // 4
            yield from out.add(conv_id, piece, piece == 0, parts, learned)
        yield from out.flush()

    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select(F.col("conv_id").cast("long"), "turn", role, text).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(rows, "conv_id long, piece int, whole boolean, ids array<int>, learned array<boolean>")


class _Rows:
    """Finished rows, given out a few million ids at a time."""

    def __init__(self) -> None:
        self.keys, self.ids, self.masks, self.size = [], [], [], 0

    def add(self, conv_id: int | None, piece: int, whole: bool, parts: list[bytes], learned: list[bool]) -> Iterator[pa.RecordBatch]:
        ends = np.cumsum([len(p) // 4 for p in parts])
        starts = np.r_[0, ends[:-1]]
        edges = np.zeros(ends[-1] + 1, np.int32)
        np.add.at(edges, starts[learned], 1)
        np.add.at(edges, ends[learned], -1)
        self.keys.append((conv_id, piece, whole))
        self.ids.append(np.frombuffer(b"".join(parts), np.int32))
        self.masks.append(np.cumsum(edges[:-1]) > 0)
        self.size += len(self.ids[-1])
        if self.size > 2 * MOST_IDS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.keys:
            conv_id, piece, whole = zip(*self.keys, strict=True)
            ends = pa.array(np.r_[0, np.cumsum([len(i) for i in self.ids])].astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in (self.ids, self.masks)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(conv_id, pa.int64()), pa.array(piece, pa.int32()), pa.array(whole), *lists], ["conv_id", "piece", "whole", "ids", "learned"]
            )
        self.__init__()


@dataclass
class Turn:
    """A turn as read back: role and text as they were given, whether the text is learned, and the turn as formatted."""

    role: str
    text: str
    learned: bool
    formatted: str


def read_turns(ids: np.ndarray, learned: np.ndarray, tokenizer: TokenizerFile, template: Template) -> Iterator[Turn]:
    """The turns of one row of ``format_conversations``, from its ids and mask alone."""
    encoder = tokenizer.encoder()
    starts = np.flatnonzero(ids >= encoder.free_id)
    controls = [template.controls[i] for i in (ids[starts] - encoder.free_id).tolist()]
    spans = [slice(a + 1, b) for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)], strict=True)]
    roles = {opening: role for role, opening in template.openings.items()}
    formatted = ""
    for control, span, segment in zip(controls, spans, encoder.decode([ids[s].tolist() for s in spans]), strict=True):
        formatted += control + segment
        if control == template.end:
            yield Turn(role, template.unescape(text), mask, formatted)
            formatted = ""
        elif control == template.named:
            role = template.unescape(segment)
        else:
            role, text, mask = roles.get(control) or role, segment, bool(learned[span].any())


def digest_conversations(formatted: DataFrame, tokenizer: TokenizerFile, template: Template | None = None) -> DataFrame:
    """What the output of ``format_conversations`` says, one row for each conversation.

    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``: the hash of role, line break, text and line
    break of each turn, then the length and hash of all learned texts in a row.  Only conversations in several pieces
    are moved; their pieces pass through a task one by one.
    """
    template = template or Template()

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        pieces = ((batch["conv_id"][i].as_py(), batch["ids"][i].values, batch["learned"][i].values) for batch in batches for i in range(batch.num_rows))
        for conv_id, conversation in groupby(pieces, key=lambda piece: piece[0]):
            turns, said, n, said_chars, chars = sha256(), sha256(), 0, 0, 0
            for _, ids, learned in conversation:
                for turn in read_turns(ids.to_numpy(), learned.to_numpy(zero_copy_only=False), tokenizer, template):
                    turns.update(f"{turn.role}\n{turn.text}\n".encode())
                    n, chars = n + 1, chars + len(turn.formatted)
                    if turn.learned:
                        said.update(turn.text.encode())
                        said_chars += len(turn.text)
            yield dict(zip(schema.names, (conv_id, n, turns.hexdigest(), said_chars, said.hexdigest(), chars), strict=True))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in batched(digests(batches), 1000):
            yield pa.RecordBatch.from_pylist(list(some), schema)

    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    ddl = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    cut = formatted.where("not whole").repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    return formatted.where("whole").mapInArrow(rows, ddl).union(cut.mapInArrow(rows, ddl))
