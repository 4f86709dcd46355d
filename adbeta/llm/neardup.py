"""Near-duplicate texts by b-bit MinHash.

Texts are sets of word shingles. Texts with equal sets are one from the start.
The minima of 128 hashes, four to a band, put texts that are 80 % alike in a
common bucket with all but certainty (a miss has a chance of 5 in 10**8). Of
each minimum two bits are kept, packed in four numbers, and the bits that agree,
corrected for chance, estimate how alike two texts are. What passes the estimate
is confirmed on the full sets. Linked texts form components.

In a bucket all texts are first compared with its most central one (that shares
most buckets), which joins nearly all copies. Then only texts of different
components are compared, in buckets split until few of them meet. So the work
follows the texts and not their pairs.

Null texts and those without words have an empty set and stay alone. Repeated
document ids count as one document with several texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adbeta.llm.components import components
from adbeta.llm.joins import MOST_BROADCAST_ROWS, staged_side
from adbeta.llm.shingles import mix, shingle_set
from adbeta.llm.tables import map_rows, text_or_empty
from adbeta.plans.workspace import cut_lineage

HASHES, BAND = 128, 4
BITS = 2
#: The estimate's standard deviation is 0.042 at a likeness of 0.8; pairs within six of them are confirmed.
SLACK = 0.25
#: Texts that share a bucket with more others are compared by their rarest shingles instead of each with each.
OTHERS = 64
#: Sets are matched in classes of size; each class reaches this much further than the one before.
STEP = 1.05
#: Shingles are counted by one more task for each so many, and added up whenever a task holds the larger number.
SHINGLES_A_TASK, MOST_SHINGLES = 100_000, 1_000_000

_FACTORS = mix(np.arange(1, HASHES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash over a set of shingle numbers."""
    low = shingles.astype(np.uint32)
    found = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 4096):
        found = np.minimum(found, (low[None, at : at + 4096] * _FACTORS[:, None]).min(axis=1))
    return found


def bands(smallest: np.ndarray) -> np.ndarray:
    """A number for each band: equal where all its minima are."""
    keys = np.arange(HASHES // BAND, dtype=np.uint64)
    for column in smallest.reshape(-1, BAND).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys.view(np.int64)


def packed(smallest: np.ndarray) -> np.ndarray:
    """The low bits of all minima in a few 64-bit numbers."""
    places = np.arange(0, 64, BITS, dtype=np.uint64)
    low = (smallest & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << places, axis=1).view(np.int64)


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles from two columns of packed minima."""
    low_bits = int("01" * 32, 2)
    differing = F.lit(0)
    for i in range(HASHES * BITS // 64):
        x = F.col(one)[i].bitwiseXOR(F.col(other)[i])
        differing = differing + F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(low_bits)))
    chance = 2.0**-BITS
    return (1 - differing / HASHES - chance) / (1 - chance)


def sketch(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``same`` (equal for equal sets), ``bands`` and ``bits`` of each text."""

    def rows(batches):
        for batch in batches:
            for doc_id, text in batch:
                shingles = shingle_set(text, width)
                if len(shingles):
                    smallest = minima(shingles)
                    same = [int(np.bitwise_xor.reduce(mix(shingles)).view(np.int64)), int(shingles.sum(dtype=np.uint64).view(np.int64))]
                    yield doc_id, len(shingles), same, bands(smallest).tolist(), packed(smallest).tolist()
                else:
                    yield doc_id, 0, None, None, None

    schema = "doc_id long, n_shingles long, same array<long>, bands array<long>, bits array<long>"
    return map_rows(docs.select("doc_id", text_or_empty()), schema, rows)


def shared_buckets(texts: DataFrame) -> DataFrame:
    """``at`` (which band), ``band``, ``doc_id`` and ``size`` of every bucket that several texts share; stored."""
    rows = texts.select(F.posexplode("bands").alias("at", "band"), "doc_id").distinct()
    shared = rows.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1")
    return cut_lineage(rows.join(shared, "band"))


def central_links(shared: DataFrame) -> DataFrame:
    """``lead`` and ``doc_id`` of texts that share a bucket, one of them being its most central text."""
    central = shared.groupBy("doc_id").agg(F.sum("size").alias("central"))
    leads = shared.join(central, "doc_id").groupBy("band").agg(F.max(F.struct("central", -F.col("doc_id"), "doc_id")).alias("top"))
    return (
        shared.join(leads.select("band", F.col("top.doc_id").alias("lead")), "band")
        .filter("lead != doc_id")
        .select(F.greatest("lead", "doc_id").alias("doc_id"), F.least("lead", "doc_id").alias("lead"), F.col("lead").alias("central"))
        .groupBy("lead", "doc_id")
        .agg(F.min("central").alias("central"))
        .select(F.col("central").alias("lead"), F.expr("if(central = lead, doc_id, lead)").alias("doc_id"))
    )


def probable(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Those pairs of ``lead`` and ``doc_id`` that are at least ``least`` alike by estimate."""
    bits = texts.select("doc_id", "bits")
    return (
        pairs.join(bits, "doc_id")
        .join(bits.select(F.col("doc_id").alias("lead"), F.col("bits").alias("lead_bits")), "lead")
        .filter(likeness("bits", "lead_bits") >= least)
        .select("lead", "doc_id")
        .distinct()
    )


def across(rows: DataFrame, keys: list[str], matching: Column | bool = True) -> DataFrame:
    """``lead`` and ``doc_id`` of rows with equal ``keys`` and different components.

    ``matching`` may compare a row's ``n`` and ``left`` with ``lead_n`` and
    ``lead_left``. Texts of a key's largest component are not paired with each other.
    """
    sizes = rows.groupBy(*keys, "component").agg(F.count("*").alias("n"))
    mains = sizes.groupBy(*keys).agg(F.max(F.struct("n", "component")).alias("main"), F.count("*").alias("several")).filter("several > 1")
    mixed = rows.join(mains.select(*keys, F.col("main.component").alias("main")), keys)
    leads = mixed.filter("component != main").drop("main")
    leads = leads.select(*keys, *(F.col(c).alias(f"lead_{c}") for c in leads.columns if c not in keys))
    pairs = mixed.join(leads, keys).filter((F.col("component") != F.col("lead_component")) & matching)
    return pairs.select(F.least("lead_doc_id", "doc_id").alias("lead"), F.greatest("lead_doc_id", "doc_id").alias("doc_id")).distinct()


def common_shingles(found: DataFrame, common: DataFrame) -> DataFrame:
    """``found`` with ``common``, those of each set's shingles that the table ``common`` lists, from rare to frequent.

    A short table is sent to all tasks, which spares one row for each shingle of
    each text; a longer one is joined. Both give the same lists.
    """
    if common.count() > MOST_BROADCAST_ROWS:
        rows = found.select("doc_id", "text", "n", "component", F.explode("shingles").alias("shingle")).join(common, "shingle")
        listed = rows.groupBy("doc_id", "text", "n", "component").agg(F.sort_array(F.collect_list(F.struct("often", "shingle"))).alias("common"))
        return listed.withColumn("common", F.col("common.shingle"))
    table = common.sort("shingle").toPandas()
    shared = found.sparkSession.sparkContext.broadcast((table["shingle"].to_numpy(np.int64), table["often"].to_numpy(np.int64)))

    def rows(batches):
        names, often = shared.value
        for batch in batches:
            for doc_id, text, n, component, shingles in batch:
                own = np.array(shingles, np.int64)
                at = np.searchsorted(names, own)
                at = at[names[np.minimum(at, len(names) - 1)] == own] if len(names) else at[:0]
                yield doc_id, text, n, component, names[at[np.lexsort((names[at], often[at]))]].tolist()

    return map_rows(found.select("doc_id", "text", "n", "component", "shingles"), "doc_id long, text long, n long, component long, common array<long>", rows, 64)


def shingle_counts(sets: DataFrame) -> DataFrame:
    """``shingle``, ``times`` (texts that have it) and their ``low``est and ``high``est component; a row from each task that met it.

    Large families share most shingles. So that these meet before the shuffle,
    few texts go to few tasks, and a task adds up all its texts.
    """
    tasks = 1 + (sets.agg(F.sum("n")).first()[0] or 0) // SHINGLES_A_TASK

    def added(held):
        shingles, times, low, high = np.concatenate(held, axis=1)
        order = np.argsort(shingles)
        first = np.flatnonzero(np.append(True, np.diff(shingles[order]) != 0))
        sums = (np.add, times), (np.minimum, low), (np.maximum, high)
        return np.stack([shingles[order[first]], *(f.reduceat(x[order], first) for f, x in sums)])

    def listed(table):
        for at in range(0, table.shape[1], 4096):
            yield tuple(table[:, at : at + 4096].tolist())

    def rows(batches):
        held, size = [], 0
        for batch in batches:
            for component, shingles in batch:
                own = np.array(shingles, np.int64)
                held.append(np.stack([own, np.ones_like(own), np.full_like(own, component), np.full_like(own, component)]))
                size += len(own)
            if size > MOST_SHINGLES:
                held = [added(held)]
                size = held[0].shape[1]
                if size > MOST_SHINGLES // 2:
                    yield from listed(held[0])
                    held, size = [], 0
        if size:
            yield from listed(added(held))

    columns = ("shingle", "times", "low", "high")
    found = map_rows(sets.coalesce(tasks).select("component", "shingles"), ", ".join(f"{c} array<long>" for c in columns), rows, 16)
    return found.select(F.inline(F.arrays_zip(*columns)))


def rare_links(docs: DataFrame, known: DataFrame, width: int, percent: int) -> DataFrame:
    """``lead`` and ``doc_id`` of all texts of different components that can have ``percent`` of their union in common.

    ``known`` has ``doc_id`` and ``component`` of the texts to compare. Of each
    set, the shingles that no other component has come first, then the others
    from rare to frequent. The first shingle that two sets share must leave both
    of them enough further ones, so only sets that meet early are candidates.
    """
    texts = docs.select("doc_id", text_or_empty()).join(known.select("doc_id"), "doc_id", "left_semi")

    def sets(batches):
        for batch in batches:
            for doc_id, text in batch:
                shingles = shingle_set(text, width).view(np.int64)
                yield doc_id, int(np.bitwise_xor.reduce(shingles)), len(shingles), shingles.tolist()

    found = cut_lineage(map_rows(texts, "doc_id long, text long, n long, shingles array<long>", sets, 64).join(known, "doc_id"))

    often = shingle_counts(found).groupBy("shingle").agg(F.sum("times").alias("often"), F.min("low").alias("low"), F.max("high").alias("high"))
    common = cut_lineage(often.filter("low < high").select("shingle", "often"))
    # Only the first common shingles of a set leave enough further ones; the others are not listed.
    least_left = F.expr(f"({percent} * (n + ({percent} * n + 99) div 100) + {99 + percent}) div {100 + percent}")
    first_ones = F.slice("common", 1, F.greatest(F.size("common") - least_left + 1, F.lit(0)).cast("int"))
    ranked = common_shingles(found, common).select(
        "doc_id", "n", "component", F.size("common").alias("size"), F.posexplode(first_ones).alias("place", "shingle")
    )
    size_class = lambda n: F.floor(F.log(n) / float(np.log(STEP)))
    keys = (
        ranked.select("doc_id", "n", "component", "shingle", F.expr("size - place").alias("left"))
        .withColumn("smallest", F.expr(f"({percent} * n + 99) div 100"))
        .withColumn("largest", F.expr(f"least(100 * n div {percent}, {100 + percent} * left div {percent} - n)"))
        .filter("smallest <= largest")
        .withColumn("own", size_class(F.col("n")))
        .withColumn("other", F.explode(F.sequence(size_class(F.col("smallest")), size_class(F.col("largest")))))
        .select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "doc_id", "component", "n", "left")
    )
    enough = F.least("left", "lead_left") * (100 + percent) >= percent * (F.col("n") + F.col("lead_n"))
    return across(cut_lineage(keys), ["shingle", "low", "high"], enough)


def other_links(shared: DataFrame, texts: DataFrame, linked: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``lead`` and ``doc_id`` of texts that share a bucket but no component of ``linked``, and may be ``percent`` alike."""
    rows = shared.join(linked.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = rows.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    rows = cut_lineage(rows.join(mixed.select("band"), "band").select("band", "size", "doc_id", "component"))
    few, many = rows.filter(F.col("size") <= OTHERS + 1), rows.filter(F.col("size") > OTHERS + 1)
    pairs = across(few.drop("size"), ["band"])
    if not many.isEmpty():
        pairs = pairs.union(rare_links(docs, cut_lineage(many.select("doc_id", "component").distinct()), width, percent))
    return cut_lineage(probable(pairs, texts, percent / 100 - SLACK))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``a`` and ``b`` of those pairs whose full sets have ``percent`` of their union in common."""
    needed = pairs.select(F.explode(F.array("lead", "doc_id")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", text_or_empty()).join(staged_side(needed), "doc_id", "left_semi")

    def sets(batches):
        for batch in batches:
            for doc_id, text in batch:
                yield doc_id, shingle_set(text, width).tobytes()

    found = cut_lineage(map_rows(texts, "doc_id long, shingles binary", sets))
    both = pairs.join(found, "doc_id").join(found.select(F.col("doc_id").alias("lead"), F.col("shingles").alias("others")), "lead")

    def compare(batches):
        for batch in batches:
            for a, b, one, other in batch:
                one, other = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * common >= percent * (len(one) + len(other) - common):
                    yield a, b

    return map_rows(both.select("lead", "doc_id", "shingles", "others"), "a long, b long", compare, 64)


def group_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept`` (it is that one)."""
    sketches = cut_lineage(sketch(docs, width))
    first = sketches.filter("n_shingles > 0").groupBy("same", "n_shingles").agg(F.min("doc_id").alias("first"))
    members = cut_lineage(sketches.select("doc_id", "n_shingles", "same").join(first, ["same", "n_shingles"], "left").select("doc_id", "n_shingles", "first"))
    single = sketches.join(members.filter("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")
    shared = shared_buckets(single)
    likely = cut_lineage(probable(central_links(shared), single, percent / 100 - SLACK))
    linked = cut_lineage(components(confirmed(likely, docs, width, percent)))
    others = confirmed(other_links(shared, single, linked, docs, width, percent), docs, width, percent)
    linked = components(linked.select(F.col("node").alias("a"), F.col("component").alias("b")).union(others))
    component = F.coalesce("component", "first", "doc_id")
    return (
        members.join(linked.withColumnRenamed("node", "first"), "first", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )
