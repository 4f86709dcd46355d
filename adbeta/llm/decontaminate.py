"""Benchmark items that stand in documents, by size-partitioned MinHash containment.

Items are short and documents long, so likeness says nothing; what counts is
how much of an item a document contains. If it has at least ``share`` of an
item's shingles, it lacks so few that it must have one of any set of shingles
larger than that. Items are therefore partitioned by their number of shingles,
and each partition keeps as many of the smallest hashes as that takes: 8 of an
item with 36 shingles. A document that has none of an item's minima cannot
contain the item; the few pairs that share one are verified on the shingles themselves.
No leak is missed, and of the corpus only hashes meet the minima.

Words are runs of letters and digits in lower case; in scripts that put no space
between words, such as Chinese, Japanese and Thai, each letter is one. An item with
fewer than ``width`` words is a single shingle of its own length. Null and empty
texts contain nothing, and items without words are never found.
Repeated items are each reported; rows with the same ``doc_id`` are one document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adbeta.llm.joins import staged_side
from adbeta.plans.workspace import cut_lineage


#: Letters of scripts without spaces: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u4DBF\u4E00-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def word_list(text: str = "text") -> Column:
    """The words of a text column; null gives none."""
    spaced = F.regexp_replace(F.lower(F.coalesce(F.col(text), F.lit(""))), UNSPACED, " $0 ")
    return F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str, width: int, make) -> Column:
    """``make`` of each ``width`` words in a row."""
    places = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: make(*(F.get(F.col(words), i + k) for k in range(width))))


def _joined(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def find_leaks(docs: DataFrame, items: DataFrame, width: int = 5, share: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id``, ``n_shared`` of the item's ``n_shingles``, and ``containment`` of at least ``share``."""
    item = items.select("item_id", word_list().alias("words")).filter(F.size("words") > 0).withColumn("span", F.least(F.size("words"), F.lit(width)))
    whole = F.array(F.concat_ws(" ", "words"))
    item = item.withColumn("shingles", F.when(F.col("span") < width, whole).otherwise(F.array_distinct(_shingles("words", width, _joined))))
    item = cut_lineage(item.select("item_id", "span", "shingles", F.size("shingles").alias("n_shingles")))
    spans = sorted(r["span"] for r in item.select("span").distinct().collect()) or [width]
    all_shingles = lambda make: F.concat(*(_shingles("words", span, make) for span in spans))
    hashes = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    kept = F.col("n_shingles") - F.ceil(F.col("n_shingles") * share - 1e-9).cast("int") + 1
    minima = item.select("item_id", F.explode(F.slice(hashes, F.lit(1), kept)).alias("hash"))

    words = docs.select("doc_id", word_list().alias("words"))
    met = words.select("doc_id", F.explode(all_shingles(lambda *w: F.xxhash64(_joined(*w)))).alias("hash"))
    suspects = staged_side(met.join(staged_side(minima), "hash").select("doc_id", "item_id").distinct())
    asked = item.select(F.col("item_id").alias("asked"), "n_shingles", F.explode("shingles").alias("shingle"))
    wanted = staged_side(suspects.join(asked, F.expr("item_id <=> asked")).drop("asked"))
    own = words.join(suspects, "doc_id", "left_semi").select("doc_id", F.explode(F.array_distinct(all_shingles(_joined))).alias("shingle"))
    common = own.join(wanted, ["doc_id", "shingle"])
    shared = common.groupBy("doc_id", "item_id", "n_shingles").agg(F.countDistinct("shingle").alias("n_shared"))
    return shared.select(
        "doc_id", "item_id", "n_shared", "n_shingles", (F.col("n_shared") / F.col("n_shingles")).alias("containment")
    ).filter(F.col("containment") >= share - 1e-9)
