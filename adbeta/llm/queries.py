"""The operators applied to the tables of a data folder; each function takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adbeta.llm import alignment, bytepair, decontaminate, mixing, neardup, periodic, personal, repetition, static_ans, tokencount, toxicity, urlfilter
from adbeta.llm.tables import table
from adbeta.plans.workspace import run_folder

#: The id that ends each document in the written token files.
END_ID = 1

#: Hosts and beginnings of paths, and what becomes of their pages.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as coded token files and reads them back: where each starts, its length and checksum."""
    folder = run_folder(spark, "token-files")
    static_ans.tokenize(table(spark, data_dir, "documents"), END_ID).write.parquet(f"{folder}/tokens")
    static_ans.write_tokens(spark.read.parquet(f"{folder}/tokens"), f"{folder}/coded")
    read = static_ans.read_tokens(spark, f"{folder}/coded")
    return read.select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind of the exact rules, their digest, and all spans."""
    found = personal.find_spans(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("ruled", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id",
        *map(count, ("email", "ip", "card", "phone")),
        F.sha2(personal.spans_text("ruled"), 256).alias("base_sha256"),
        personal.spans_text("spans").alias("spans"),
    )


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents and the bytes they decode to, as digests."""
    decoded = bytepair.decode(bytepair.encode(table(spark, data_dir, "documents")))
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; a third of them, by a checksum of the id, is held out from learning."""
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, data_dir, "labels").filter(~held_out & F.col("toxic").isNotNull())
    labels = labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    lexicon = toxicity.learn(docs.select("doc_id", "text").join(labels, "doc_id"))
    return toxicity.score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed a context of 1024 tokens."""
    return tokencount.count_tokens(table(spark, data_dir, "documents"), limit=1024)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles, and which one of each is kept."""
    return neardup.group_duplicates(table(spark, data_dir, "documents"), width=4, percent=80)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all documents repeat within themselves, and which are kept."""
    found = repetition.measure(table(spark, data_dir, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return found.select(*first, *(c for c in found.columns if c not in first))


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed."""
    return urlfilter.judge(spark, table(spark, data_dir, "pages"), URL_RULES)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of half as many words again takes from each document, sources weighing 3, 1, 2 in turn."""
    counted = mixing.count_copies(table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2)
    return counted.select(
        "document.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def digest_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in each text: how many, the longest one, and digests of all runs and of the rest."""
    found = periodic.collapse_runs(docs)
    # The greatest length, then the smallest start and period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"], r.alias("run"))))["run"]
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select("*", longest.alias("longest")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *(F.col("longest")[c].alias(c) for c in ("start", "length", "period")),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in all documents, and how common their links are in all of them."""
    aligned = alignment.align_tokens(table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return found.select(
        "doc_id", F.col("n_left").alias("n_a"), F.col("n_right").alias("n_b"),
        "n_groups", "n_links", "n_best", "count_sum", "groups_sha256",
    )
