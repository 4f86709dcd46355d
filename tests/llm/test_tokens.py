"""Token ids, counts and token files against the tokenizer libraries."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from adbeta.llm import bytepair, static_ans, tokencount
from adbeta.llm.chunks import Memory
from adbeta.llm.tables import BATCH_ROWS, map_rows, tokenizer_file
from adbeta.plans.workspace import run_folder

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def scrambled(n: int) -> list[str]:
    """Short texts of signs that are hard to split."""
    pick = random.Random(5)
    signs = ["ab", "= ", "aeiou nthers", "\n \t\x1c\x85A", "éèñß'sdt É", "0123-. ", " a's'tre", "语言́x e"]
    return ["".join(pick.choices(pick.choice(signs), k=pick.choice([0, 3, 10, 40, 200]))) for _ in range(800)]


def test_tree_encoding_equals_the_library(docs, texts):
    coder = bytepair.encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    for text, ids in zip(scrambled(800), coder.texts(scrambled(800)), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text), text
    for row in bytepair.decode(bytepair.encode(docs)).collect():
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(row["decoded"]).decode() == text


def test_joined_halves_equal_the_whole():
    coder = bytepair.encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    pick = random.Random(8)
    for _ in range(500):
        piece = "".join(pick.choices(pick.choice(["thern", "a", "ab", "éin"]), k=pick.randint(2, 60))).encode()
        cut = pick.randint(0, len(piece))
        assert coder.join(coder.merge(piece[:cut]), coder.merge(piece[cut:])) == coder.merge(piece)


def test_counts_equal_the_library(docs, texts):
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    some = scrambled(800) + ["a<|endoftext|> b", "<|endoftext|><|endoftext|>"]
    assert tokencount.counter(tokenizer_file("byte_bpe_50k.json")).texts(some) == [count(t) for t in some]
    for row in tokencount.count_tokens(docs, limit=1).collect():
        text = texts[row["doc_id"]] or ""
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), count(text), count(text) > 1)


def test_token_files_give_back_all_ids_in_order(spark, docs, texts):
    library = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    tokens = static_ans.tokenize(docs, end_id=1).cache()
    folder = run_folder(spark, "test")
    static_ans.write_tokens(tokens, folder)
    start = 0
    for row in sorted(static_ans.read_tokens(spark, folder).collect()):
        ids = library.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert row["start"] == start
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids
        start += len(ids)


@pytest.mark.parametrize("n", [0, 1, 31, 33, static_ans.SEGMENT, static_ans.SEGMENT + 1, 100_000])
def test_any_number_of_ids_survives_coding(n):
    ids = np.random.default_rng(n).zipf(1.3, n).clip(max=40_000)
    code = static_ans.Code(np.bincount(ids, minlength=2))
    block = code.encode(ids)
    assert code.decode(*block.values()).tolist() == ids.tolist()
    if n > static_ans.SEGMENT:
        first = code.decode(*block.values(), segment=0)
        assert code.decode(*block.values(), segment=1).tolist() == ids[len(first) : 2 * len(first)].tolist()


def test_a_damaged_block_is_an_error():
    ids = np.arange(5000) % 97
    code = static_ans.Code(np.bincount(ids))
    block = code.encode(ids) | {"crc32": zlib.crc32(b"other")}
    with pytest.raises(ValueError, match="checksum"):
        code.decode(*block.values())


def test_no_documents_give_no_rows(spark, no_docs):
    folder = run_folder(spark, "test")
    static_ans.write_tokens(static_ans.tokenize(no_docs, 1), folder)
    assert static_ans.read_tokens(spark, folder).count() == 0
    assert bytepair.decode(bytepair.encode(no_docs)).count() == 0
    assert tokencount.count_tokens(no_docs).count() == 0


def test_words_that_skip_the_first_steps_equal_the_library():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(6)
    kinds = ["abT", "éÀßÿþ", "ŁıİΣς", "e\u0301", ".,$*", "'s", "09", "µªº×÷", "-_~`", "\x01\x7f"]
    some = ["".join(pick.choices("".join(pick.sample(kinds, 2)), k=pick.randint(1, 12))) for _ in range(3000)]
    some += ["It's", "end.<|endoftext|>", "Straße,###", "NAÏVE..."]
    found = static_ans._memory(path).fill(some)
    for word, ids in zip(some, found, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(word, add_special_tokens=False).ids, word
    assert static_ans._merges_alone(path)
    assert not static_ans._merges_alone(tokenizer_file("byte_bpe_50k.json"))


def test_forms_of_a_word_are_merged_once():
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with static_ans._memory(path) as memory:
        for word in ["Northerly,", "NORTHERLY", "northerly...", "Élevée;"]:
            assert np.frombuffer(memory[word], "<u4").tolist() == library.encode(word, add_special_tokens=False).ids
        assert {"northerly", "élevée"} <= set(memory)


def test_symbols_are_counted_over_all_texts(spark):
    ids = [[7] * n + [n] for n in range(150)] + [[]]
    rows = [(static_ans.pack(np.array(i, "<u4").tobytes()),) for i in ids]
    found = static_ans.count_symbols(spark.createDataFrame(rows, "packed binary").coalesce(1)).collect()
    assert {r["symbol"]: r["n"] for r in found} == Counter(symbol for i in ids for symbol in i)


def test_a_task_leaves_its_memory_empty():
    with Memory(lambda chunks: list(map(len, chunks))) as memory:
        memory.learn([["some", "words"]])
        assert memory["words"] == 5 and memory.held
    assert not memory and not memory.held


def test_python_holds_few_rows_at_a_time(spark):
    def sizes(batches):
        import pyarrow as pa

        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], ["n"])

    same = map_rows(spark.range(5000, numPartitions=1), "id long", lambda batches: (row for batch in batches for row in batch))
    found = [r["n"] for r in same.mapInArrow(sizes, "n long").collect()]
    assert sum(found) == 5000 and max(found) <= BATCH_ROWS
