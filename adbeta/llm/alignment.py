"""Aligning the tokens that two tokenizers make of the same texts.

Tokens end at byte offsets. Where a token of both tokenizers ends, a group ends:
the smallest stretches that both tokenize by themselves. Most stretches of a text
differ between the tokenizers only now and then, so the two rows of ends are
compared at the current shift between their places: as long as one-to-one groups
follow, ever longer slices are compared at once; a group that differs is walked
through token by token and gives the new shift.

Two tokens are linked if they share bytes. :func:`count_links` counts for each
pair of token ids how many links of all texts hold it, which shows what each
token mostly corresponds to, and measures every text by these counts.

Null and empty texts, and texts of which a tokenizer does not keep every byte,
have no tokens. Equal texts are aligned alike. Only the id and text columns are
read.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from adbeta.llm.chunks import Memory
from adbeta.llm.static_ans import pack, unpack
from adbeta.llm.tables import bound_batches, map_rows, text_or_empty, tokenizer_file
from adbeta.llm.tokencount import byte_symbols
from adbeta.plans.workspace import run_folder

#: Neither tokenizer joins characters across a single space between two words, so texts are cut there.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACE = re.compile(r"\s | (?=\s|$)|^ ")

#: Texts are gathered into blocks of about so many links; each block knows its pairs by number.
BLOCK_LINKS = 4_000_000


def spaced_words(text: str) -> list[str]:
    """What stands between single spaces; other white space stays with the words around it."""
    return _BETWEEN_WORDS.split(text) if _OTHER_SPACE.search(text) else text.split(" ")


def group_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each side lie before the end of each group; both sides end at the same byte."""
    n = len(left)
    # Unlike last numbers, so that no slice runs over the end as equal.
    left, right = [*left.tolist(), -1], [*right.tolist(), -2]
    starts: list[int] = []  # where one-to-one stretches begin, and the shift that they keep
    shifts: list[int] = []
    i = j = 0
    while True:
        starts.append(i)
        shifts.append(j - i)
        size = 1
        while left[i : i + size] == right[j : j + size]:
            i, j, size = i + size, j + size, size * 2
        while size > 1:  # the slice holds a difference: halve it down to the token before
            size //= 2
            if left[i : i + size] == right[j : j + size]:
                i, j = i + size, j + size
        if i == n:
            break
        # A group of several tokens; with its last one on either side begins the next stretch.
        starts.append(-i)
        a, b = left[i], right[j]
        while a != b:
            if a < b:
                i += 1
                a = left[i]
            else:
                j += 1
                b = right[j]
    begin, stop = np.array(starts[::2], np.int64), np.append(-np.array(starts[1::2], np.int64), n)
    lefts = np.repeat(begin - np.cumsum(stop - begin) + (stop - begin), stop - begin) + np.arange(1, (stop - begin).sum() + 1)
    return lefts, lefts + np.repeat(np.array(shifts, np.int64), stop - begin)


def _endings(count: int, last: str) -> np.ndarray:
    """Ids as text: with a comma after them in row 0, with ``last`` in row 1."""
    return np.array([[f"{i}{end}" for i in range(count)] for end in (",", last)], dtype=object)


class Aligner:
    """Tokenizes texts with a byte-level BPE file and a sentencepiece file, and aligns the tokens."""

    def __init__(self, byte_bpe: str, pieces: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.left = Tokenizer.from_file(byte_bpe)
        self.left.encode_special_tokens = True
        self.right = SentencePieceProcessor(model_file=pieces)
        with open(byte_bpe, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        byte_of = {c: b for b, c in enumerate(byte_symbols())}
        self.left_bytes = [b""] * self.left.get_vocab_size()
        for token, i in vocabulary.items():
            self.left_bytes[i] = bytes(byte_of.get(c, 0) for c in token)
        self.right_bytes = [self._piece(i) for i in range(self.right.get_piece_size())]
        self.left_size = np.array([len(b) for b in self.left_bytes])
        self.right_size = np.array([len(b) for b in self.right_bytes])
        self.left_text = _endings(len(self.left_bytes), "|")
        self.right_text = _endings(len(self.right_bytes), ";")
        self.memory = Memory(self._encode)

    def _piece(self, i: int) -> bytes:
        if self.right.is_byte(i):
            return bytes([int(self.right.id_to_piece(i)[3:-1], 16)])
        return b"" if self.right.is_control(i) or self.right.is_unknown(i) else self.right.id_to_piece(i).replace("▁", " ").encode()

    def _encode(self, chunks: list[str]) -> list[bytes]:
        """Both rows of ids of each chunk, after a space: the number of the left ones, these, and the right ones.

        A chunk of which a tokenizer does not keep every byte has none.
        """
        spaced = [f" {c}" for c in chunks]
        found = []
        lefts = (e.ids for e in self.left.encode_batch_fast(spaced, add_special_tokens=False))
        for text, a, b in zip(spaced, lefts, self.right.encode(chunks, num_threads=1), strict=True):
            same = b"".join(map(self.left_bytes.__getitem__, a)) == b"".join(map(self.right_bytes.__getitem__, b)) == text.encode()
            found.append(array("I", [len(a), *a, *b]).tobytes() if same else b"")
        return found

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids of both sides, text after text, and how many each text has."""
        chunks = [spaced_words(t) if t else [] for t in texts]
        self.memory.learn(chunks)
        coded = [list(map(self.memory.__getitem__, c)) for c in chunks]
        coded = [[] if b"" in c else c for c in coded]
        joined = np.frombuffer(b"".join(b"".join(c) for c in coded), "<u4")
        sizes = np.array([len(x) for c in coded for x in c], np.int64) // 4
        starts = np.cumsum(sizes) - sizes
        n_left = joined[starts].astype(np.int64)
        # In each chunk: one number, the left ids, the right ids.
        edge = np.zeros(len(joined) + 1, np.int64)
        edge[starts + 1] += 1
        np.subtract.at(edge, starts + 1 + n_left, 1)
        is_left = np.cumsum(edge[:-1]) > 0
        is_right = ~is_left
        is_right[starts] = False
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in coded])
        count = lambda n: np.bincount(owner, n, len(texts)).astype(np.int64)
        ids = joined.astype(np.int64)
        return ids[is_left], ids[is_right], count(n_left), count(sizes - 1 - n_left)

    def align(self, texts: list[str]) -> list[tuple]:
        """For each text: tokens of both sides, groups, the groups as text, and the links.

        All texts are aligned as one, since both sides end together after each.
        """
        left, right, n_left, n_right = self.tokens(texts)
        ends = np.cumsum(self.left_size[left]), np.cumsum(self.right_size[right])
        lefts, rights = group_ends(*ends)

        # Each token as text, those of a group's left side before those of its right side.
        told = np.empty(len(left) + len(right), dtype=object)
        for ids, own, other, texts_of in (
            (left, lefts, np.append(0, rights[:-1]), self.left_text),
            (right, rights, lefts, self.right_text),
        ):
            last = np.zeros(len(ids), np.int64)
            last[own - 1] = 1
            before = np.repeat(other[: len(own)], np.diff(own, prepend=0))
            told[np.arange(len(ids)) + before] = texts_of[last, ids]
        told = told.tolist()

        # Between two ends next to each other, of whichever side, lies exactly one pair of tokens.
        cuts = np.sort(np.concatenate(ends), kind="stable")
        cuts = cuts[np.diff(cuts, prepend=0) > 0]
        links = left[np.searchsorted(ends[0], cuts)] << 32 | right[np.searchsorted(ends[1], cuts)]

        found, i, j = [], 0, 0
        n_left, n_right = np.cumsum(n_left), np.cumsum(n_right)
        groups = np.searchsorted(lefts, n_left, side="right")
        stops = np.searchsorted(cuts, np.append(0, ends[0])[n_left], side="right")
        group = stop = 0
        for to_i, to_j, to_group, to_stop in zip(n_left.tolist(), n_right.tolist(), groups.tolist(), stops.tolist(), strict=True):
            text = "".join(told[i + j : to_i + to_j])[:-1]
            found.append((to_i - i, to_j - j, to_group - group, text, links[stop:to_stop].tobytes()))
            i, j, group, stop = to_i, to_j, to_group, to_stop
        return found


@lru_cache(maxsize=2)
def aligner(byte_bpe: str, pieces: str) -> Aligner:
    """The aligner of two tokenizer files, kept by each Python process."""
    return Aligner(byte_bpe, pieces)


def align_tokens(
    docs: DataFrame,
    byte_bpe: str | None = None,
    pieces: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Per text: its id, ``n_left``, ``n_right`` and ``n_groups``, the ``groups`` and the ``links``.

    ``groups`` is text: groups stand between semicolons, the two sides between
    bars, ids between commas. ``links`` has a little-endian 64-bit number for
    each link, the left id in its upper half and the right id in its lower one.
    The paths name the files of the left (tokenizers library, byte-level BPE) and
    the right tokenizer (sentencepiece) on every executor; they default to
    byte_bpe_50k.json and piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def rows(batches):
        both = aligner(byte_bpe or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model"))
        with both.memory:
            for batch in batches:
                for at in range(0, len(batch), 64):
                    some = batch[at : at + 64]
                    yield from ((key, *found) for (key, _), found in zip(some, both.align([t for _, t in some]), strict=True))

    schema = f"{id_column} {kind}, n_left long, n_right long, n_groups long, groups string, links binary"
    return map_rows(docs.select(id_column, text_or_empty(text_column)), schema, rows, 64)


def _blocks(texts: DataFrame) -> DataFrame:
    """Rows of ``text`` and ``links`` with the links as places in their block's list of pairs, and rows with these lists."""
    kind = texts.schema["text"].dataType.simpleString()
    schema = f"text {kind}, block long, coded binary, first long, pairs array<long>, totals array<long>"
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        task, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        links = 0

        def block():
            name = task << 32 | number
            found = [pairs for _, counted in held for pairs in counted]
            distinct, places = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
            totals = np.bincount(places, np.concatenate([n for _, n in found]), len(distinct)).astype(np.int64)
            at = 0
            for rows, counted in held:
                coded = []
                for pairs, n in counted:
                    steps = np.diff(places[at : at + len(pairs)], prepend=0)
                    coded.append(pack(np.concatenate([steps, n]).astype("<u4").tobytes()))
                    at += len(pairs)
                size = len(coded)
                columns = [rows.cast(arrow.types[0]), pa.array([name] * size, pa.int64()), pa.array(coded, pa.binary())]
                yield pa.RecordBatch.from_arrays([*columns, *(pa.nulls(size, t) for t in arrow.types[3:])], schema=arrow)
            for first in range(0, len(distinct), 1 << 16):
                part = slice(first, first + (1 << 16))
                values = (None, name, None, first, distinct[part], totals[part])
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, arrow.types, strict=True)], schema=arrow)

        for batch in batches:
            counted = [np.unique(np.frombuffer(x.as_py(), "<i8"), return_counts=True) for x in batch.column("links")]
            held.append((batch.column("text"), counted))
            links += sum(int(n.sum()) for _, n in counted)
            if links >= BLOCK_LINKS:
                yield from block()
                held, links, number = [], 0, number + 1
        if held:
            yield from block()

    bound_batches(texts.sparkSession)
    return texts.mapInArrow(run, schema)


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of :func:`align_tokens`, with any other columns, measured by how common their links are in all of them.

    In place of ``links`` come ``n_links``, ``n_best`` (links that are the
    commonest of their right token, ties included) and ``count_sum``, over all
    links how many links of all texts hold the same pair of ids.

    Texts are not joined with the counts one by one. A block of texts lists its
    pairs once; the counts come back to that list, and then meet the block's texts.
    """
    spark, folder = aligned.sparkSession, run_folder(aligned.sparkSession, "alignment")
    _blocks(aligned.select(F.struct(*(c for c in aligned.columns if c != "links")).alias("text"), "links")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    listed = stored.filter("pairs IS NOT NULL").select("block", "first", F.posexplode(F.arrays_zip("pairs", "totals")).alias("at", "pair"))
    listed = listed.select("block", (F.col("first") + F.col("at")).alias("place"), F.col("pair.pairs").alias("pair"), "pair.totals")
    counts = listed.groupBy("pair").agg(F.sum("totals").alias("count"))
    right = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("right")
    highest = counts.groupBy(right).agg(F.max("count").alias("highest"))
    judged = counts.select("*", right).join(highest, "right").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    known = listed.join(judged, "pair").select("block", "place", "count", "best")

    texts = stored.filter("pairs IS NULL").select("block", "coded", "text")
    both = texts.unionByName(known, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", F.col("place").asc_nulls_last())
    schema = f"text {texts.schema['text'].dataType.simpleString()}, n_links long, n_best long, count_sum long"
    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches):
        block, lists = None, ([], [])
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            edges = np.flatnonzero(np.diff(blocks, prepend=blocks[:1] - 1, append=blocks[-1:] - 1))
            for start, stop in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                if blocks[start] != block:
                    block, lists = blocks[start], ([], [])
                part = batch.slice(start, stop - start)
                pairs = len(part) - part.column("place").null_count
                if pairs:
                    for held, name in zip(lists, ("count", "best"), strict=True):
                        held.append(part.column(name).slice(0, pairs).to_numpy(zero_copy_only=False))
                if pairs < len(part):
                    count, best = (np.concatenate([*held, np.empty(0, t)]) for held, t in zip(lists, (np.int64, bool), strict=True))
                    lists = ([count], [best])
                    found = []
                    for coded in part.column("coded").slice(pairs):
                        steps, n = unpack(coded.as_py()).astype(np.int64).reshape(2, -1)
                        places = np.cumsum(steps)
                        found.append((n.sum(), n[best[places]].sum(), (n * count[places]).sum()))
                    sums = np.array(found, np.int64).T
                    columns = [part.column("text").slice(pairs).cast(arrow.types[0]), *map(pa.array, sums)]
                    yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return both.mapInArrow(run, schema).select("text.*", "n_links", "n_best", "count_sum")
