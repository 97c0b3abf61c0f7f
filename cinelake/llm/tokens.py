"""Store a corpus as token ids in an entropy-coded, seekable file format.

A token store is a folder with two Parquet tables:

* ``code``: one row per used token id with its Huffman code length. Lengths
  are limited, and the codes themselves follow from the lengths (canonical
  codes), so nothing else is stored.
* ``segments``: runs of documents in the chosen order. A row holds
  the document ids and token counts of one run, the coded bits of all its
  tokens, and the bit offset of every block of ``BLOCK`` tokens. Any block can
  be decoded on its own.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import threading
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Tokens between two bit-offset checkpoints.
BLOCK = 256
# Tokens after which a segment is closed at the next document's end.
SEGMENT_TOKENS = 1 << 20
# Word pieces whose ids a worker remembers before it forgets the later half.
REMEMBERED = 600_000
# Seconds without a task after which a worker frees what it learned. Spark keeps
# workers for other queries, which need the memory.
IDLE_SECONDS = 3
# New pieces tokenized as one text; longer texts take the tokenizer more time per piece.
TOGETHER = 50
# A byte-level tokenizer never joins a non-space with the white space after it.
# Python counts four control characters as white space that tokenizers do not.
_PIECES = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")


class _Known(dict):
    """Ids of word pieces; one that is looked up for the first time gets an empty place to be filled later."""

    def __init__(self) -> None:
        self.new: dict[str, bytearray] = {}

    def __missing__(self, piece: str) -> bytearray:
        self[piece] = self.new[piece] = bytearray()
        return self[piece]

    def fill(self, pieces: list[str], ids: list[bytes]) -> None:
        """Put ids into the places handed out, and keep them for later look-ups."""
        for piece, found in zip(pieces, ids, strict=True):
            self.new[piece][:] = found
            self[piece] = found

    def forget(self, keep: int) -> None:
        """Drop all but the pieces seen first, among which are the most frequent ones."""
        for piece in list(itertools.islice(self, keep, None)):
            del self[piece]


class PieceEncoder:
    """Encode texts by looking up pieces that were tokenized before.

    Texts are cut only where the tokenizer's own pre-tokenizer always cuts, so
    joining the pieces' ids gives exactly the ids of the whole text. This
    holds for byte-level tokenizers, whose tokens carry their leading space.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True  # markers inside a piece are plain text
        self.markers = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        # In a byte-level vocabulary every character of a token stands for one byte.
        self.byte_length = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, at in vocabulary.items():
            self.byte_length[at] = len(token)
        self.known = _Known()

    def _learn(self, pieces: list[str]) -> None:
        """Tokenize many pieces as one text and cut the ids where the pieces end."""
        alone = [p for p in pieces if p[0] not in " \n" or p[-1].isspace()]
        found = self.tokenizer.encode_batch_fast(alone, add_special_tokens=False)
        self.known.fill(alone, [np.array(f.ids, dtype="<u4").tobytes() for f in found])
        rest = [p for p in pieces if p[0] in " \n" and not p[-1].isspace()]
        if not rest:
            return
        joined = ["".join(rest[i : i + TOGETHER]) for i in range(0, len(rest), TOGETHER)]
        found = self.tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.fromiter(itertools.chain.from_iterable(f.ids for f in found), "<u4")
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, rest)), np.int64, len(rest)))
        cuts = (4 * (np.searchsorted(np.cumsum(self.byte_length[ids]), ends) + 1)).tolist()
        raw = ids.tobytes()
        self.known.fill(rest, [raw[start:end] for start, end in zip([0, *cuts], cuts, strict=False)])

    def encode(self, texts: list[str], plain_markers: bool = False) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers.

        A special token's string in a text becomes that token, as the tokenizer
        does by default, or ordinary text with ``plain_markers``.
        """
        if len(self.known) > REMEMBERED:
            self.known.forget(REMEMBERED // 2)
        places = [list(map(self.known.__getitem__, _PIECES.findall(text))) for text in texts]
        self._learn(list(self.known.new))
        self.known.new = {}
        found = [b"".join(ids) for ids in places]
        if not plain_markers:
            marked = [at for at, text in enumerate(texts) if any(marker in text for marker in self.markers)]
            self.tokenizer.encode_special_tokens = False
            for at in marked:
                found[at] = np.array(self.tokenizer.encode(texts[at], add_special_tokens=False).ids, "<u4").tobytes()
            self.tokenizer.encode_special_tokens = True
        return found


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> PieceEncoder:
    # Spark already runs a task per core; threads inside a task only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(tokenizer_file)


def _free_encoder() -> None:
    _encoder.cache_clear()
    pa.default_memory_pool().release_unused()


_idle = threading.Timer(IDLE_SECONDS, _free_encoder)


def piece_encoder(tokenizer_file: str) -> PieceEncoder:
    """The encoder for a tokenizer file; a worker keeps what it learned from task to task."""
    _idle.cancel()
    return _encoder(tokenizer_file)


def encoder_done() -> None:
    """End a task's use of the encoder, which is freed unless another task soon asks for it."""
    global _idle
    _idle.cancel()
    _idle = threading.Timer(IDLE_SECONDS, _free_encoder)
    _idle.daemon = True
    _idle.start()


def _pack_ids(ids: bytes) -> bytes:
    """Compress 32-bit ids for the trip between stages: bytes of equal rank side by side, then zstd."""
    planes = np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack_ids(packed: bytes, count: int) -> np.ndarray:
    planes = pa.decompress(packed, 4 * count, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int, order: str = "doc_id") -> DataFrame:
    """``doc_id``, ``place``, ``n_tokens`` and the compressed ids of every whole text.

    ``place`` is the column ``order``; ``end_id`` ends each document. A null
    text has only the end id.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in encoder.encode([t or "" for t in part.column("text").to_pylist()])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("place"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(map(_pack_ids, ids), pa.binary())],
                    names=["doc_id", "place", "n_tokens", "ids"],
                )
        encoder_done()

    texts = docs.select(F.col("doc_id").cast("long"), F.col(order).cast("long").alias("place"), "text")
    return texts.mapInArrow(encode, "doc_id long, place long, n_tokens long, ids binary")


def token_counts(tokens: DataFrame) -> DataFrame:
    """``id`` and ``n``: how often each token id occurs in a :func:`tokenize` result."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            ids = [_unpack_ids(x, n) for x, n in zip(batch["ids"], batch["n_tokens"], strict=True)]
            found = np.bincount(np.concatenate(ids)) if ids else total
            if len(found) > len(total):
                found, total = total, found.copy()
            total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pd.DataFrame({"id": used, "n": total[used]})

    return tokens.select("n_tokens", "ids").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Optimal code lengths of at most ``max(16, bits needed)`` bits, by package-merge."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    limit = max(16, (n - 1).bit_length())
    order = np.argsort(counts, kind="stable")
    leaves = counts[order].astype(np.int64)
    level, from_leaf = leaves, []
    for _ in range(limit - 1):
        from_leaf.append(np.ones(len(level), bool) if not from_leaf else is_leaf)
        even = len(level) // 2 * 2
        packages = level[0:even:2] + level[1:even:2]
        joined = np.concatenate([leaves, packages])
        rank = np.argsort(joined, kind="stable")
        level, is_leaf = joined[rank], rank < n
    from_leaf.append(is_leaf)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(from_leaf):
        chosen = int(leaf[:taken].sum())
        lengths[order[:chosen]] += 1
        taken = 2 * (taken - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes for ``lengths``: counted up by length, then by position."""
    order = np.argsort(lengths, kind="stable")
    top = int(lengths.max(initial=1))
    steps = np.left_shift(1, top - lengths[order])
    codes = np.zeros(len(lengths), np.int64)
    codes[order] = np.right_shift(np.cumsum(steps) - steps, top - lengths[order])
    return codes


def pack_bits(codes: np.ndarray, lengths: np.ndarray) -> tuple[bytes, np.ndarray]:
    """Concatenate codes (at most 32 bits each) and return the bytes and each code's bit offset."""
    starts = np.cumsum(lengths) - lengths
    words = np.zeros(int(starts[-1] + lengths[-1]) // 64 + 2, np.uint64)
    at, room = starts >> 6, 64 - (starts & 63) - lengths
    codes = codes.astype(np.uint64)
    inside = np.where(room >= 0, codes << np.maximum(room, 0).astype(np.uint64), codes >> np.maximum(-room, 0).astype(np.uint64))
    first = np.flatnonzero(np.diff(at, prepend=-1))
    words[at[first]] = np.add.reduceat(inside, first)
    over = np.flatnonzero(room < 0)
    words[at[over] + 1] += codes[over] << (64 + room[over]).astype(np.uint64)
    return words.astype(">u8").tobytes(), starts


def unpack_bits(data: bytes, checkpoints: np.ndarray, count: int, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Decode ``count`` symbols; all blocks advance together, one table look-up per step."""
    top = int(lengths.max(initial=1))
    order = np.argsort(lengths, kind="stable")
    spans = np.left_shift(1, top - lengths[order])
    table = np.repeat(order, spans)
    raw = np.frombuffer(data, np.uint8).astype(np.uint32)
    window = (raw[:-4] << 24) | (raw[1:-3] << 16) | (raw[2:-2] << 8) | raw[3:-1]
    at, out = checkpoints.astype(np.int64), np.zeros((BLOCK, len(checkpoints)), np.int64)
    last = count - BLOCK * (len(checkpoints) - 1)
    for step in range(BLOCK):
        if step == last:  # the last block is shorter
            at = at[:-1]
        peek = (window[at >> 3] << (at & 7).astype(np.uint32)) >> np.uint32(32 - top)
        found = table[peek]
        out[step, : len(at)] = found
        at = at + lengths[found]
    return symbols[out.T.ravel()[:count]]


def write_tokens(spark: SparkSession, docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, order: str = "doc_id") -> None:
    """Tokenize ``docs`` and write a token store to the new ``folder``.

    Ids are kept once in ``folder/ids`` between counting and coding. Documents
    follow each other by the whole-number column ``order``; repeated ids stay
    separate documents.
    """
    tokenize(docs, tokenizer_file, end_id, order).write.parquet(f"{folder}/ids")
    tokens = spark.read.parquet(f"{folder}/ids")
    # One row per used id, so at most the size of the vocabulary.
    counts = token_counts(tokens).toPandas().sort_values("id")
    ids, lengths = counts["id"].to_numpy(np.int64), code_lengths(counts["n"].to_numpy(np.int64))
    code = pd.DataFrame({"id": ids, "length": lengths})
    spark.createDataFrame(code, "id long, length long").coalesce(1).write.parquet(f"{folder}/code")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = int(ids.max(initial=0)) + 1
        code_of, length_of = np.zeros(size, np.int64), np.zeros(size, np.int64)
        code_of[ids], length_of[ids] = canonical_codes(lengths), lengths
        part, before = TaskContext.get().partitionId(), 0
        held: list[tuple[int, np.ndarray]] = []

        def segment() -> pd.DataFrame:
            tokens = np.concatenate([x for _, x in held])
            data, starts = pack_bits(code_of[tokens], length_of[tokens])
            row = {
                "part": part, "before": before, "n_tokens": len(tokens),
                "doc_ids": np.array([d for d, _ in held], "<i8").tobytes(),
                "doc_tokens": np.array([len(x) for _, x in held], "<i8").tobytes(),
                "checkpoints": starts[::BLOCK].astype("<i8").tobytes(), "bits": data,
            }
            return pd.DataFrame([row])

        waiting = 0
        for batch in batches:
            for doc, n, packed in zip(batch["doc_id"], batch["n_tokens"], batch["ids"], strict=True):
                held.append((doc, _unpack_ids(packed, n)))
                waiting += n
                if waiting >= SEGMENT_TOKENS:
                    yield segment()
                    held, waiting, before = [], 0, before + waiting
        if held:
            yield segment()

    ordered = tokens.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id")
    ordered.mapInPandas(
        encode, "part int, before long, n_tokens long, doc_ids binary, doc_tokens binary, checkpoints binary, bits binary"
    ).write.option("compression", "none").parquet(f"{folder}/segments")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token store: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` are
    little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{folder}/code").toPandas().sort_values("id")
    symbols, lengths = code["id"].to_numpy(np.int64), code["length"].to_numpy(np.int64)
    segments = spark.read.parquet(f"{folder}/segments")
    # One row per task of the writer; a segment knows what its own task wrote before it.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = segments.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset")
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                count = np.frombuffer(one["doc_tokens"], "<i8")
                ids = unpack_bits(one["bits"], np.frombuffer(one["checkpoints"], "<i8"), one["n_tokens"], symbols, lengths)
                raw, ends = ids.astype("<u4").tobytes(), np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(one["doc_ids"], "<i8")),
                        pa.array(one["part"] + np.zeros(len(count), np.int32), pa.int32()),
                        pa.array(one["before"] + ends - count),
                        pa.array([raw[4 * (e - n) : 4 * e] for e, n in zip(ends, count, strict=True)], pa.binary()),
                    ],
                    names=["doc_id", "part", "before", "ids"],
                )

    decoded = segments.mapInArrow(decode, "doc_id long, part int, before long, ids binary")
    return decoded.join(F.broadcast(parts), "part").select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "ids")
