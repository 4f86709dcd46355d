"""Token ids as files, coded by a static range asymmetric numeral system.

A written folder holds two Parquet tables. ``frequencies`` is the one table of
symbol frequencies that all blocks share. ``blocks`` has one row for about a
million ids of whole documents: which documents they are and the coded words.
A block is cut into segments, each coded over ``LANES`` interleaved states. A
segment's checkpoint (its first states and where its words begin) is all that
is needed to decode from there, so the segments of a block are decoded side by
side, or one alone, and blocks are independent tasks. A checksum of its ids
guards every block.

Documents lie in ascending order of their ids, file by file and row by row.
Null texts count as empty; each document ends with ``end_id`` if that is given.
Repeated document ids keep one entry per row.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.llm.chunks import Memory, words
from adbeta.llm.tables import map_rows, text_or_empty, tokenizer_file
from adbeta.llm.tokencount import byte_symbols

LANES = 32
#: Ids from one checkpoint to the next, at most.
SEGMENT = 16_384
#: A block is closed once it holds so many ids; a document is never divided.
BLOCK = 1 << 20

#: States stay between this and its 2**32-fold; 32 bits leave or enter at a time.
LOW = np.uint64(1 << 31)
_32 = np.uint64(32)


#: A word of Latin letters, and signs after it.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
#: The symbols that stand for the bytes of such letters.
_SYMBOLS = {ord(c): "".join(map(byte_symbols().__getitem__, c.encode())) for c in map(chr, range(256)) if _PLAIN.fullmatch(c)}
#: The steps before merging by which both parts of such a word are merged alone, the letters in lower case.
_PLAIN_STEPS = {
    "truncation": None,
    "padding": None,
    "normalizer": {
        "type": "Sequence",
        "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
}


def _merges_alone(path: str) -> bool:
    """Whether a tokenizer file treats :data:`_PLAIN` words as :data:`_PLAIN_STEPS` do."""
    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    steps = {name: told.get(name) for name in _PLAIN_STEPS}
    return steps == _PLAIN_STEPS and not any(_PLAIN.fullmatch(f"a{t['content']}") for t in told["added_tokens"])


@lru_cache(maxsize=2)
def _memory(path: str) -> Memory:
    """Ids by word. Most new words are plain and go straight to the tokenizer's merges, which takes a third of the time.

    Capitals and signs make many forms of the same letters, so these are merged once for all forms.
    """
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)

    plain = _PLAIN.fullmatch if _merges_alone(path) else lambda word: None
    merge = tokenizer.model.tokenize

    def ids(word: str) -> bytes:
        part = plain(word)
        if not part:
            return array("I", tokenizer.encode_batch_fast([word], add_special_tokens=False)[0].ids).tobytes()
        letters, signs = part.groups()
        letters = letters.lower()
        if letters != word:
            return memory[letters] + memory[signs] if signs else memory[letters]
        symbols = letters if letters.isascii() else letters.translate(_SYMBOLS)
        return array("I", [token.id for token in merge(symbols)]).tobytes()

    memory = Memory(lambda words: [ids(word) for word in words])
    return memory


def pack(ids: bytes) -> bytes:
    """Little-endian unsigned 32-bit numbers in little space, for storing and shuffling: like bytes together, compressed."""
    return zstandard.compress(np.frombuffer(ids, np.uint8).reshape(-1, 4).T.tobytes(), 1) if ids else b""


def unpack(packed: bytes) -> np.ndarray:
    """The numbers of :func:`pack`."""
    if not packed:
        return np.empty(0, np.uint32)
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def tokenize(docs: DataFrame, end_id: int | None, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``packed`` token ids (see :func:`pack`) of every text.

    ``path`` is a file of the tokenizers library whose tokenizer drops white
    space, so that words are encoded one by one; it defaults to
    word_bpe_49k.json in the folder TOKENIZER_DIR.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def rows(batches):
        memory = _memory(path or tokenizer_file("word_bpe_49k.json"))
        with memory:
            for batch in batches:
                memory.trim()
                for doc_id, text in batch:
                    yield doc_id, pack(b"".join(map(memory.__getitem__, words(text))) + end)

    return map_rows(docs.select("doc_id", text_or_empty()), "doc_id long, packed binary", rows)


class Code:
    """Encoder and decoder for one table of symbol counts."""

    def __init__(self, counts: np.ndarray):
        used = int((counts > 0).sum())
        self.bits = max(12, used.bit_length() + 2)
        self.frequency = self._fit(counts, 1 << self.bits).astype(np.uint64)
        self.start = (np.cumsum(self.frequency) - self.frequency).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(counts), dtype=np.uint32), self.frequency.astype(np.int64))
        self.common = int(np.argmax(self.frequency))

    @staticmethod
    def _fit(counts: np.ndarray, total: int) -> np.ndarray:
        """Whole frequencies that add up to ``total``, at least 1 for each symbol that occurs."""
        counts = counts if counts.any() else np.eye(1, len(counts), dtype=np.int64)[0]
        share = np.where(counts > 0, np.maximum(1, counts / counts.sum() * total), 0).astype(np.int64)
        for most in np.argsort(-share, kind="stable"):
            spare = total - share.sum()
            share[most] = max(1, share[most] + spare)
            if share.sum() == total:
                break
        return share

    def encode(self, ids: np.ndarray) -> dict:
        """The fields of a block that holds ``ids``."""
        segments = max(1, -(-len(ids) // SEGMENT))
        steps = -(-len(ids) // (segments * LANES))
        padded = np.full(segments * steps * LANES, self.common, np.int64)
        padded[: len(ids)] = ids
        grid = padded.reshape(segments, steps, LANES).transpose(1, 0, 2).reshape(steps, segments * LANES)
        frequency, start = self.frequency[grid], self.start[grid]
        bits, room = np.uint64(self.bits), np.uint64(63 - self.bits)
        state = np.full(segments * LANES, LOW, np.uint64)
        out, gone = np.zeros(grid.shape, np.uint32), np.zeros(grid.shape, bool)
        for step in range(steps - 1, -1, -1):  # the last id goes in first, so that the first comes out first
            f = frequency[step]
            full = gone[step] = state >= f << room
            out[step] = state.astype(np.uint32)
            state = np.where(full, state >> _32, state)
            whole = state // f
            state = (whole << bits) + (state - whole * f) + start[step]
        by_segment = lambda x: x.reshape(steps, segments, LANES).transpose(1, 0, 2)
        sizes = by_segment(gone).sum(axis=(1, 2))
        return {
            "n_tokens": len(ids),
            "crc32": zlib.crc32(ids.astype("<u4").tobytes()),
            "states": state.astype("<u8").tobytes(),
            "offsets": (np.cumsum(sizes) - sizes).astype("<u4").tobytes(),
            "words": by_segment(out)[by_segment(gone)].astype("<u4").tobytes(),
        }

    def decode(self, n_tokens: int, crc32: int, states: bytes, offsets: bytes, coded: bytes, segment: int | None = None) -> np.ndarray:
        """A block's ids, or those from one checkpoint to the next; a wrong checksum of the whole is an error."""
        at = np.frombuffer(offsets, "<u4").astype(np.int64)
        steps = -(-n_tokens // (len(at) * LANES))
        state = np.frombuffer(states, "<u8").reshape(-1, LANES)
        if segment is not None:
            at, state = at[segment : segment + 1], state[segment : segment + 1]
        stream, mask = np.frombuffer(coded, "<u4"), np.uint64((1 << self.bits) - 1)
        out = np.empty((steps, len(at), LANES), np.uint32)
        for step in range(steps):
            slot = state & mask
            symbol = out[step] = self.symbol[slot]
            state = self.frequency[symbol] * (state >> np.uint64(self.bits)) + slot - self.start[symbol]
            low = state < LOW
            place = np.cumsum(low, axis=1)
            state[low] = (state[low] << _32) | stream[(at[:, None] + place - 1)[low]]
            at = at + place[:, -1]
        first = (segment or 0) * steps * LANES
        ids = out.transpose(1, 0, 2).reshape(-1)[: n_tokens - first]
        if segment is None and zlib.crc32(ids.astype("<u4").tobytes()) != crc32:
            raise ValueError("a block's ids do not match its checksum")
        return ids


def count_symbols(tokens: DataFrame) -> DataFrame:
    """``symbol`` and ``n``, how often it occurs; the rows are as many as the vocabulary has symbols."""

    def run(batches):
        total = np.zeros(1, np.int64)
        for batch in batches:
            for at in range(0, len(batch), 64):  # many texts at once, since each count spans the vocabulary
                found = np.bincount(np.concatenate([unpack(packed.as_py()) for packed in batch.column(0).slice(at, 64)]))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["symbol", "n"])

    return tokens.select("packed").mapInArrow(run, "symbol long, n long").groupBy("symbol").agg(F.sum("n").alias("n"))


def _code(frequencies: DataFrame) -> Code:
    rows = frequencies.select("symbol", "n").toPandas()
    counts = np.zeros(int(rows["symbol"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["symbol"]] = rows["n"]
    return Code(counts)


BLOCK_FIELDS = (
    "part int, start long, doc_ids array<long>, lengths array<long>, "
    "n_tokens long, crc32 long, states binary, offsets binary, words binary"
)


def write_tokens(tokens: DataFrame, folder: str) -> None:
    """Writes ``doc_id`` and ``packed`` ids as coded blocks under a new folder.

    ``tokens`` is read three times, so it should be a stored table.
    """
    spark = tokens.sparkSession
    count_symbols(tokens).coalesce(1).write.parquet(f"{folder}/frequencies")
    code = _code(spark.read.parquet(f"{folder}/frequencies"))
    shared = spark.sparkContext.broadcast(code)

    def rows(batches):
        code, part, start = shared.value, TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        size = 0

        def block():
            made = code.encode(np.concatenate([ids for _, ids in held]))
            return (part, start, [d for d, _ in held], [len(ids) for _, ids in held], *made.values())

        for batch in batches:
            for doc_id, packed in batch:
                held.append((doc_id, unpack(packed)))
                size += len(held[-1][1])
                if size >= BLOCK:
                    yield block()
                    start, held, size = start + size, [], 0
        if held:
            yield block()

    ordered = tokens.select("doc_id", "packed").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "packed")
    map_rows(ordered, BLOCK_FIELDS, rows, 4).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a written folder: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    blocks = spark.read.parquet(f"{folder}/blocks")
    shared = spark.sparkContext.broadcast(_code(spark.read.parquet(f"{folder}/frequencies")))
    before, total = {}, 0
    for part, n in sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_tokens")).collect())):  # one row for each file
        before[part], total = total, total + n

    def rows(batches):
        for batch in batches:
            for part, start, doc_ids, lengths, *block in batch:
                ids = shared.value.decode(*block).astype("<u4").tobytes()
                at = 0
                for doc_id, n in zip(doc_ids, lengths, strict=True):
                    yield doc_id, before[part] + start + at, ids[4 * at : 4 * (at + n)]
                    at += n

    return map_rows(blocks, "doc_id long, start long, ids binary", rows)
