"""Format conversations for training, sharing the turns that they have in common.

Conversations that start alike are merged into a prefix tree, which is laid out
depth first as one token sequence: every shared turn appears once. Position ids
continue from the parent turn, and each segment lists the intervals of its
ancestors, the only earlier tokens that it may attend to. Each conversation thus
sees exactly the tokens it would see on its own.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tokens import encoder_done, piece_encoder

# Tokens after which a sequence is closed. A longer conversation has its own.
SEQUENCE_TOKENS = 8192
# Conversations whose turns are tokenized in one call.
TOGETHER = 256
LEARNED_ROLE = "assistant"
END = "</turn>\n"

_INTERVAL = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_SEQUENCE = pa.schema(
    [
        ("input_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss", pa.list_(pa.bool_())),
        ("segments", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("attends", pa.list_(_INTERVAL))]))),
        ("members", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", pa.int32())]))),
    ]
)
SEQUENCE_COLUMNS = (
    "input_ids array<int>, position_ids array<int>, loss array<boolean>, "
    "segments array<struct<start:int,end:int,attends:array<struct<start:int,end:int>>>>, "
    "members array<struct<conv_id:bigint,segment:int>>"
)


def escape(text: str) -> str:
    """``text`` without the template's own markers ``###`` and ``</turn>``; see :func:`unescape`."""
    return re.sub(r"\\|(?<=##)#|(?<=<)/(?=turn>)", r"\\\g<0>", text)


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """Header, escaped text and end marker of a turn."""
    name = re.sub(r"[\\:#/]", r"\\\g<0>", role)
    return f"### {name}:\n", escape(text), END


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns = []
    for part in formatted.split(END)[:-1]:
        header = re.match(r"### ((?:[^\\:]|\\.)*):\n", part, flags=re.DOTALL)
        turns.append((unescape(header[1]), unescape(part[header.end() :])))
    return turns


class SequenceBuilder:
    """Lay out conversations, given in prefix order, as one tree sequence."""

    def __init__(self) -> None:
        self.ids: list[np.ndarray] = []
        self.positions: list[np.ndarray] = []
        self.loss: list[np.ndarray] = []
        self.size = 0
        self.segments: list[dict] = []
        self.members: list[dict] = []
        # The turns from the root to the last segment: (turn, segment number, next position).
        self.path: list[tuple[tuple[str, str], int, int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns are already laid out on the current path."""
        count = 0
        while count < min(len(turns), len(self.path)) and self.path[count][0] == turns[count]:
            count += 1
        return count

    def add(self, conv_id: int, turns: list[tuple[str, str]], parts: list[list[np.ndarray]]) -> None:
        """Add a conversation; ``parts`` are the token ids of its turns that are not shared."""
        self.path = self.path[: len(turns) - len(parts)]
        for turn, ids in zip(turns[len(self.path) :], parts, strict=True):
            position, attends = self.path[-1][2] if self.path else 0, []
            for _, at, _ in self.path:
                start, end = self.segments[at]["start"], self.segments[at]["end"]
                if attends and attends[-1]["end"] == start:
                    start = attends.pop()["start"]
                attends.append({"start": start, "end": end})
            length = sum(map(len, ids))
            self.ids += ids
            self.positions.append(np.arange(position, position + length))
            self.loss += [np.full(len(x), k == 1 and turn[0] == LEARNED_ROLE) for k, x in enumerate(ids)]
            self.segments.append({"start": self.size, "end": self.size + length, "attends": attends})
            self.size += length
            self.path.append((turn, len(self.segments) - 1, position + length))
        self.members.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        columns = [[np.concatenate(x)] for x in (self.ids, self.positions, self.loss)] + [[self.segments], [self.members]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SEQUENCE, strict=True)], schema=_SEQUENCE)


def format_conversations(conversations: DataFrame, tokenizer_file: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tree sequences (``SEQUENCE_COLUMNS``) that hold all ``conversations``.

    Rows of a conversation are ordered by turn, then role and text; repeated
    turns are all kept. Null roles and texts count as empty. Only texts of
    ``LEARNED_ROLE`` are under the loss mask, without their markers.
    Conversations are sorted by their turns over the whole table, so a very
    common opening is spread over many tasks and sequences, each of which
    holds it once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    keyed = whole.withColumn("path", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = keyed.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_ = piece_encoder(tokenizer_file), SequenceBuilder()

        def tokenized(turns: set[tuple[str, str]]) -> dict[tuple[str, str], list[np.ndarray]]:
            """Token ids of each turn's three parts, found in one call."""
            ids = [np.frombuffer(x, "<u4") for x in encoder.encode([part for turn in turns for part in turn_parts(*turn)], plain_markers=True)]
            return {turn: ids[3 * i : 3 * i + 3] for i, turn in enumerate(turns)}

        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                some = batch.slice(at, TOGETHER)
                each = [[(t["role"], t["text"]) for t in rows] for rows in some.column("turns").to_pylist()]
                tokens = tokenized({turn for turns in each for turn in turns})
                for conv_id, turns in zip(some.column("conv_id").to_pylist(), each, strict=True):
                    parts = [tokens[turn] for turn in turns[open_.shared(turns) :]]
                    if open_.members and open_.size + sum(len(x) for part in parts for x in part) > most:
                        yield open_.row()
                        open_, parts = SequenceBuilder(), [tokens[turn] for turn in turns]
                    open_.add(conv_id, turns, parts)
        if open_.members:
            yield open_.row()
        encoder_done()

    return ordered.select("conv_id", "turns").mapInArrow(build, SEQUENCE_COLUMNS)


def describe_sequences(sequences: DataFrame, tokenizer_file: str) -> DataFrame:
    """Read every conversation back from tree sequences.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline per turn), ``loss_chars`` and ``loss_sha256`` of the unescaped
    text under the loss mask, and ``formatted_chars``.
    """
    names = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = piece_encoder(tokenizer_file).tokenizer
        text = lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False) if len(ids) else ""
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        for batch in batches:
            for i in range(batch.num_rows):
                ids, loss = (batch.column(c)[i].values.to_numpy(zero_copy_only=False) for c in ("input_ids", "loss"))
                segments, found = batch.column("segments")[i].as_py(), []
                for member in batch.column("members")[i].as_py():
                    own = segments[member["segment"]]
                    seen = np.concatenate([np.arange(s["start"], s["end"]) for s in [*own["attends"], own]])
                    formatted, learned = text(ids[seen]), unescape(text(ids[seen[loss[seen]]]))
                    turns = parse_turns(formatted)
                    spoken = "".join(f"{role}\n{said}\n" for role, said in turns)
                    found.append((member["conv_id"], len(turns), digest(spoken), len(learned), digest(learned), len(formatted)))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=list(names))
        encoder_done()

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return sequences.mapInArrow(read, schema)
