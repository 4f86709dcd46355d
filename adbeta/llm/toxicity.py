"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: lower case, accented letters to plain ones, digits and
signs inside words to the letters they stand for. Letters of all alphabets are
kept, but a word that look-alikes of Latin letters complete is read as Latin.
Where a script puts no space between words, a run of letters counts as one. The lexicon holds words and beginnings of words with a weight each,
learned from labelled texts; exception phrases (a term with the word before or
after it, seen in harmless texts only) take a match back. The sum of matched
weights, against the text's length, goes through a logistic curve.

A null or empty text has no match and gets the lowest score of its length.
Rows without a label are not learned from; repeated labels of one text count as
toxic if one of them does.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.llm.chunks import Memory, words
from adbeta.llm.shingles import shingle_set
from adbeta.llm.tables import map_rows, text_or_empty
from adbeta.plans.workspace import cut_lineage

#: Letters of other alphabets, and digits and signs, that are read as plain letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "к": "k", "м": "m", "о": "o", "р": "p", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

_IN_WORD = re.compile(r"(?<=[a-z])[0134578@$!]+(?=[a-z])|(?<![^\s])[0134578@$!]+(?=[a-z]{2})")
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_SWAP = str.maketrans(DIGITS)
_LATIN = str.maketrans(LOOKALIKES)
#: Letters from here on are not Latin.
_OTHER_SCRIPTS = "\u0250"

#: Lengths of the beginnings of words that can be terms.
BEGINNINGS = (4, 5, 6)


@lru_cache(maxsize=100_000)
def _plain(letter: str) -> str:
    """Lower case without accents; nothing for a mark that stands alone."""
    plain = unicodedata.normalize("NFKD", letter.lower())[0]
    return "" if unicodedata.category(plain)[0] == "M" else plain


def _as_latin(word: re.Match) -> str:
    latin = word[0].translate(_LATIN)
    return latin if max(latin) < _OTHER_SCRIPTS else word[0]


def fold(chunk: str) -> str:
    """The words of a piece of text in plain letters, one space before and after each."""
    chunk = chunk.lower() if chunk.isascii() else _LETTERS.sub(_as_latin, "".join(map(_plain, chunk)))
    chunk = _IN_WORD.sub(lambda m: m[0].translate(_SWAP), chunk)
    return f" {_NOT_LETTERS.sub(' ', chunk).strip()} "


def terms(words: set[str]) -> set[str]:
    """What a text shows of its words to learning: each word, and its beginnings."""
    return {f" {w} " for w in words if len(w) > 2} | {f" {w[:n]}" for w in words for n in BEGINNINGS if len(w) > n}


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    exceptions: frozenset[str]
    slope: float = 1.0
    offset: float = 0.0


class Matcher:
    """Finds the lexicon's terms in texts; the result for a word is remembered."""

    def __init__(self, lexicon: Lexicon):
        import ahocorasick

        self.lexicon = lexicon
        self.automaton = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            self.automaton.add_word(term, (len(term), weight))
        if lexicon.weights:
            self.automaton.make_automaton()
        self.memory = Memory(lambda chunks: list(map(self._weight, chunks)))

    def _weight(self, chunk: str) -> float:
        """The heaviest term of each word, added up."""
        best: dict[int, float] = {}
        for last, (size, weight) in self.automaton.iter(fold(chunk)) if self.lexicon.weights else ():
            best[last - size] = max(weight, best.get(last - size, 0.0))
        return sum(best.values())

    def matches(self, text: str) -> list[tuple[float, str, str]]:
        """Weight of each matched piece of a text, and its phrases with the word before and the word after."""
        self.memory.trim()
        chunks = words(text)
        found = []
        for i, weight in enumerate(map(self.memory.__getitem__, chunks)):
            if weight:
                before, own, after = (fold(" ".join(chunks[max(0, j) : j + 1])).split() for j in (i - 1, i, i + 1))
                found.append((weight, " ".join(before[-1:] + own), " ".join(own + after[:1])))
        return found

    def density(self, text: str) -> float:
        """Matched weight against length: a short text needs fewer matches than a long one."""
        none = self.lexicon.exceptions
        total = sum(w for w, before, after in self.matches(text) if before not in none and after not in none)
        return total / math.sqrt(1 + math.log1p(len(text) / 100))


def _sample(labelled: DataFrame, most_rows: int) -> DataFrame:
    """About ``most_rows`` labelled texts at most, with few copies of one another.

    Copies would lend their chance words weight, so of texts with the same
    smallest shingle one is kept.
    """
    share = min(1.0, most_rows / max(1, labelled.count()))
    bucket = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(1 << 20))
    chosen = labelled.filter(bucket < int(share * (1 << 20)) + 1)

    def rows(batches):
        for batch in batches:
            for text, toxic in batch:
                shingles = shingle_set(text, 4)
                yield int(shingles[0] >> np.uint64(1)) if len(shingles) else -1, text, toxic

    keyed = map_rows(chosen.select(text_or_empty(), F.col("toxic").cast("int")), "shingle long, text string, toxic int", rows)
    single = keyed.groupBy("shingle").agg(F.max(F.struct("toxic", "text")).alias("row")).select("row.text", "row.toxic")
    return cut_lineage(single.repartition(labelled.sparkSession.sparkContext.defaultParallelism))


def learn(labelled: DataFrame, most_rows: int = 20_000, least_share: float = 0.005, most_terms: int = 5_000) -> Lexicon:
    """Learns from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    At most about ``most_rows`` labelled rows are used, chosen by a hash of
    their id. A term must occur in 4 toxic texts and in ``least_share`` of them;
    the lexicon keeps the ``most_terms`` heaviest.
    """
    sample = _sample(labelled, most_rows)
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if not sizes.get(0) or not sizes.get(1):
        return Lexicon({}, frozenset())
    least = max(4, least_share * sizes[1])
    toxic = _count_terms(sample.filter("toxic = 1"), None, least)
    harmless = _count_terms(sample.filter("toxic = 0"), frozenset(toxic), 1)
    weight = {t: math.log((n + 0.5) / (sizes[1] + 1)) - math.log((harmless.get(t, 0) + 0.5) / (sizes[0] + 1)) for t, n in toxic.items()}
    heavy = sorted((t for t, w in weight.items() if w > 2), key=lambda t: (-weight[t] * math.sqrt(toxic[t]), t))[:most_terms]
    weights = {t: weight[t] for t in heavy}
    return _calibrate(sample, Lexicon(weights, _learn_exceptions(sample, weights, int(least))))


def _count_terms(texts: DataFrame, only: frozenset[str] | None, least: float) -> dict[str, int]:
    """In how many texts each term occurs, for terms of ``only`` (None: all) that occur in ``least`` texts."""

    def rows(batches):
        folded = Memory(lambda chunks: [fold(c).split() for c in chunks])
        seen: Counter = Counter()
        for batch in batches:
            folded.trim()
            for (text,) in batch:
                found = terms({w for c in set(words(text)) for w in folded[c]})
                seen.update(found if only is None else found & only)
            if len(seen) > 500_000:
                yield from seen.items()
                seen.clear()
        yield from seen.items()

    counted = map_rows(texts.select("text"), "term string, n long", rows, 4096).groupBy("term").agg(F.sum("n").alias("n"))
    return {r["term"]: r["n"] for r in counted.filter(F.col("n") >= least).collect()}


def _learn_exceptions(sample: DataFrame, weights: dict[str, float], least_texts: int) -> frozenset[str]:
    """Two-word phrases with a lexicon term that only harmless texts have."""

    def rows(batches):
        matcher = Matcher(Lexicon(weights, frozenset()))
        for batch in batches:
            for text, toxic in batch:
                found = {phrase for _, *phrases in matcher.matches(text) for phrase in phrases}
                yield from ((phrase, toxic) for phrase in found if " " in phrase)

    phrases = map_rows(sample, "phrase string, toxic int", rows, 4096).groupBy("phrase").agg(F.max("toxic").alias("toxic"), F.count("*").alias("n"))
    kept = phrases.filter((F.col("toxic") == 0) & (F.col("n") >= least_texts)).orderBy(F.desc("n"), "phrase").limit(len(weights) + 1)
    return frozenset(r["phrase"] for r in kept.collect())


def _calibrate(sample: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Fits the logistic curve on counts of densities, rounded to tenths."""

    def rows(batches):
        matcher = Matcher(lexicon)
        for batch in batches:
            for text, toxic in batch:
                yield round(matcher.density(text) * 10), toxic

    counted = map_rows(sample, "tenths long, toxic int", rows, 4096).groupBy("tenths", "toxic").count().collect()
    x = np.array([r["tenths"] / 10 for r in counted])
    y, n = np.array([r["toxic"] for r in counted], float), np.array([r["count"] for r in counted], float)
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):  # Newton steps, with a little shrinkage so that separable labels converge
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - 0.01 * beta
        beta = beta + np.linalg.solve(design.T @ (design * (n * p * (1 - p))[:, None]) + 0.01 * np.eye(2), gradient)
    return Lexicon(lexicon.weights, lexicon.exceptions, float(beta[0]), float(beta[1]))


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.7) -> DataFrame:
    """Per text: ``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from ``threshold`` on)."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    def rows(batches):
        lexicon, matcher = shared.value, Matcher(shared.value)
        for batch in batches:
            for doc_id, text in batch:
                x = lexicon.slope * matcher.density(text) + lexicon.offset
                yield doc_id, 1 / (1 + math.exp(-max(-30.0, min(30.0, x))))

    scored = map_rows(docs.select("doc_id", text_or_empty()), "doc_id long, score double", rows)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
