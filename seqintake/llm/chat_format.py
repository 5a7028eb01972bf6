"""Conversations as token sequences with a mask of the tokens to learn from.

Markers between turns are reserved ids that no text can produce: every text is
encoded by itself and the ids are spliced in. Control strings that occur in a
text are escaped all the same, so the sequence written out as text can be
parsed again too. Formatted conversations can be read back without loss.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqintake.llm.byte_bpe import PATTERN
from seqintake.llm.words import portions

CONVERSATION_BYTES = 64 << 20  # longer conversations take several rows
FORMATTED = "part int, ids array<int>, learn array<boolean>"


@dataclass(frozen=True)
class Template:
    """The markers around turns.

    ``roles`` gives the opening and closing marker of known roles; an empty
    opening marker is left out. Turns of other roles carry the role's name
    between the first two markers of ``other``. The model learns the texts of
    ``learnt``.
    """

    start: str = "<s>"
    roles: tuple[tuple[str, str, str], ...] = (("system", "[SYS]", "[/SYS]"), ("user", "[INST]", "[/INST]"), ("assistant", "", "</s>"))
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learnt: str = "assistant"

    @functools.cached_property
    def markers(self) -> list[str]:
        return [self.start, *(m for _, *pair in self.roles for m in pair if m), *self.other]

    @functools.cached_property
    def _controls(self) -> tuple[re.Pattern, re.Pattern]:
        """Find the start of control strings in plain and in escaped text."""
        return tuple(re.compile("|".join(f"{re.escape(m[0])}{between}(?=\\\\*{re.escape(m[1:])})" for m in self.markers))
                     for between in ("", r"\\"))

    def escaped(self, text: str) -> str:
        """``text`` with one more backslash after the first character of each control string."""
        return self._controls[0].sub(lambda m: m[0] + "\\", text)

    def unescaped(self, text: str) -> str:
        return self._controls[1].sub(lambda m: m[0][0], text)


class Codec:
    """Encodes turns by a rank file, with the template's markers as the ids after its last one."""

    def __init__(self, ranks: bytes, template: Template):
        known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.template, self.first = template, max(known.values()) + 1
        self.text = tiktoken.Encoding("turns", pat_str=PATTERN.removeprefix("(?U)"), mergeable_ranks=known, special_tokens={})
        self.number = {marker: self.first + i for i, marker in enumerate(template.markers)}
        self.roles = {role: (opening, closing) for role, opening, closing in template.roles}
        self.closing = {self.number[closing]: role for role, _, closing in template.roles} | {self.number[template.other[2]]: None}

    def encode(self, text: str | None) -> list[int]:
        return self.text.encode_ordinary(self.template.escaped(text or ""))

    def decode(self, ids: np.ndarray) -> str:
        return self.template.unescaped(self.written(ids))

    def written(self, ids: np.ndarray) -> str:
        """The ids as text, markers included."""
        inside, out, at = ids >= self.first, [], 0
        for place in np.flatnonzero(inside):
            out += [self.text.decode_bytes(ids[at:place].tolist()), self.template.markers[ids[place] - self.first].encode()]
            at = place + 1
        return b"".join([*out, self.text.decode_bytes(ids[at:].tolist())]).decode()

    def turn(self, role: str | None, text: str | None) -> tuple[np.ndarray, int, int]:
        """A turn's ids with their markers, and where its text starts and ends among them."""
        ids = self.encode(text)
        if role in self.roles:
            opening, closing = self.roles[role]
            head = [self.number[opening]] if opening else []
        else:
            opening, middle, closing = self.template.other
            head = [self.number[opening], *self.encode(role), self.number[middle]]
        return np.array([*head, *ids, self.number[closing]], "<i4"), len(head), len(head) + len(ids)

    def turns(self, ids: np.ndarray) -> Iterator[tuple[str, int, int, int]]:
        """Role, start of the turn, start and end of its text, for each turn of a sequence."""
        start = previous = before = -1
        for place in np.flatnonzero(ids >= self.first).tolist():
            if ids[place] in self.closing:
                role = self.closing[ids[place]]
                yield self.decode(ids[before + 1:previous]) if role is None else role, start + 1, previous + 1, place
                start = place
            before, previous = previous, place


@functools.lru_cache(1)
def _codec(ranks: bytes, template: Template) -> Codec:
    return Codec(ranks, template)


def _encoded(ranks: bytes, template: Template):
    """Encodes turns one by one, before their conversations are put together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, template)
        for batch in portions(batches):
            turns = [codec.turn(role, text) for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
            learnt = [role == template.learnt for role in batch["role"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "ids": pa.array([ids.tobytes() for ids, _, _ in turns], pa.binary()),
                "learn_from": pa.array([a if own else b for (_, a, b), own in zip(turns, learnt)], pa.int32()),
                "learn_to": pa.array([b for _, _, b in turns], pa.int32())})
    return run


def _assembled(start: int):
    """Joins the turns of each conversation, which arrive in order, behind the start marker.

    The mask is a running sum: one up where a text to learn starts, one down
    where it ends.
    """
    def joined(batch: pa.RecordBatch, part: int) -> pa.RecordBatch:
        conversation = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
        first = np.flatnonzero(np.diff(conversation, prepend=-1))
        turns = batch["ids"].to_pylist()
        sizes = np.array([len(turn) // 4 for turn in turns], np.int64)
        marked = first[int(part > 0):]  # the first conversation may have started in an earlier part
        ids = np.frombuffer(b"".join(turns), "<i4")
        ends = np.cumsum(sizes)
        ids = np.insert(ids, (ends - sizes)[marked], start)
        starts = ends - sizes + np.cumsum(np.isin(np.arange(len(batch)), marked))
        steps = np.zeros(len(ids) + 1, np.int64)
        np.add.at(steps, starts + batch["learn_from"].to_numpy(), 1)
        np.add.at(steps, starts + batch["learn_to"].to_numpy(), -1)
        bounds = pa.array(np.append(starts[first] - np.isin(first, marked), len(ids)).astype(np.int32))
        return pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"].take(pa.array(first)), "part": pa.array([part] + [0] * (len(first) - 1), pa.int32()),
            "ids": pa.ListArray.from_arrays(bounds, pa.array(ids, pa.int32())),
            "learn": pa.ListArray.from_arrays(bounds, pa.array(np.cumsum(steps[:-1]) > 0))})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, part, key = None, 0, None  # the last conversation so far, as more of it may follow
        for batch in portions(batches):
            if waiting is not None:
                batch = pa.concat_batches([waiting, batch])
            elif part and batch["conv_id"][0].as_py() != key:
                part = 0
            same = batch["conv_id"].dictionary_encode(null_encoding="encode").indices.to_numpy()
            last = int(np.searchsorted(same, same[-1]))
            if last:
                yield joined(batch.slice(0, last), part)
                part = 0
            waiting = batch.slice(last)
            if waiting.nbytes > CONVERSATION_BYTES:
                yield joined(waiting, part)
                waiting, part, key = None, part + 1, waiting["conv_id"][0].as_py()
        if waiting is not None:
            yield joined(waiting, part)
    return run


def formatted(conversations: DataFrame, ranks: bytes, template: Template = Template()) -> DataFrame:
    """One token sequence per conversation: ``conv_id, part, ids, learn``.

    ``conversations`` has ``conv_id, turn, role, text``, a row per turn. Turns
    without number come last; equal numbers are ordered by their ids, and
    repeated rows are turns of their own. Null texts and roles are empty. Rows
    without ``conv_id`` make up one conversation. A conversation beyond
    ``CONVERSATION_BYTES`` continues in further parts, which follow each other
    in the same partition.
    """
    kinds = {name: conversations.schema[name].dataType.simpleString() for name in ("conv_id", "turn")}
    turns = conversations.select("conv_id", "turn", "role", "text").mapInArrow(
        _encoded(ranks, template), f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, ids binary, learn_from int, learn_to int")
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "ids")
    return ordered.mapInArrow(_assembled(Codec(ranks, template).number[template.start]), f"conv_id {kinds['conv_id']}, {FORMATTED}")


def read_back(sequences: DataFrame, ranks: bytes, template: Template = Template()) -> DataFrame:
    """The turns of formatted conversations, in order: ``conv_id, role, text, learnt, n_chars``.

    ``learnt`` is the turn's text under the mask, null where there is none.
    ``n_chars`` counts the characters of the turn as written, with its markers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, template)
        for batch in portions(batches):
            out = []
            for key, ids, learn in zip(batch["conv_id"].to_pylist(), batch["ids"], batch["learn"]):
                ids, learn = ids.values.to_numpy(), learn.values.to_numpy(zero_copy_only=False)
                for role, begin, a, b in codec.turns(ids):
                    written = codec.written(ids[a:b])
                    text = template.unescaped(written)
                    masked = begin + np.flatnonzero(learn[begin:b + 1])
                    learnt = None if not len(masked) else text if np.array_equal(masked, np.arange(a, b)) else codec.decode(ids[masked])
                    around = codec.written(ids[begin:a]) + codec.written(ids[b:b + 1])
                    out.append((key, role, text, learnt, len(around) + len(written)))
            columns = list(zip(*out)) or [[]] * 5
            yield pa.RecordBatch.from_pydict({"conv_id": pa.array(columns[0], batch["conv_id"].type)} | dict(
                zip(("role", "text", "learnt"), (pa.array(c, pa.string()) for c in columns[1:4]))) | {"n_chars": pa.array(columns[4], pa.int64())})
    return sequences.mapInArrow(run, f"conv_id {sequences.schema['conv_id'].dataType.simpleString()}, "
                                     "role string, text string, learnt string, n_chars long")


def digests(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``read_back``, to compare with other formatters.

    ``turns_sha256`` covers role, newline, text and newline of each turn,
    ``loss_sha256`` all text under the mask, whose characters are ``loss_chars``.
    The turns of a conversation are hashed as they pass, so its length takes no memory.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = None, None

        def row():
            return {"conv_id": key, "n_turns": seen[0], "turns_sha256": seen[1].hexdigest(), "loss_chars": seen[2],
                    "loss_sha256": seen[3].hexdigest(), "formatted_chars": seen[4]}

        schema = None
        for batch in batches:
            schema = pa.schema([("conv_id", batch["conv_id"].type), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            done = []
            for turn in batch.to_pylist():
                if seen is None or turn["conv_id"] != key:
                    if seen:
                        done.append(row())
                    key, seen = turn["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                seen[0] += 1
                seen[1].update(f"{turn['role']}\n{turn['text']}\n".encode())
                seen[2] += len(turn["learnt"] or "")
                seen[3].update((turn["learnt"] or "").encode())
                seen[4] += turn["n_chars"]
            yield pa.RecordBatch.from_pylist(done, schema)
        if seen:
            yield pa.RecordBatch.from_pylist([row()], schema)
    return turns.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, "
                                 "loss_chars long, loss_sha256 string, formatted_chars long")
