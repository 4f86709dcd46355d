"""Personal data and secrets in texts, by rules and by weak supervision.

Four kinds have exact rules: e-mail addresses, IP addresses, card numbers and
international phone numbers. Other spans are candidates only: words that look
like keys, whatever follows "password:" and the like, and local phone numbers.
Three labelers vote on each: regular expressions of its form, a gazetteer of
known beginnings, and the words before it; each may abstain.
Expectation-maximisation over the counts of voting patterns tells how reliable
each labeler is, and with that how likely each pattern means personal data. On
these soft labels a logistic classifier is trained that sees the span's form as
well, and it decides.

Null texts count as empty and have no spans. Places count code points, the end
is exclusive. Repeated rows get the same spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adbeta.llm.tables import map_rows, text_or_empty
from adbeta.plans.workspace import cut_lineage

KINDS = ("email", "ip", "card", "phone", "secret")

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBERED_WORD = re.compile(r"(?<!\S)[^\s0-9]*+[0-9]\S*")
_KEY = re.compile(r"[A-Za-z0-9+/_-]{12,}")
#: What is given after a colon or equals sign, quoted or not.
_GIVEN = re.compile(r"""[:=](?=[ \t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"',;]+)))""")
_LOCAL_PHONE = re.compile(r"(?<![0-9+])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: Labelers. Forms of keys and numbers, beginnings that issuers of keys give them, and words that announce a span.
FORM = {"secret": re.compile(r"[A-Z0-9]{16,}|[0-9a-f]{16,}"), "phone": re.compile(r"\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}")}
#: Forms of harmless spans: words joined by signs, one of them with a number.
HARMLESS = {"secret": re.compile(r"[A-Za-z]*[0-9]*([-/_+][A-Za-z]*[0-9]{0,4})+"), "phone": re.compile(r"[0-9]{3}\.[0-9]{3}\.[0-9]{4}")}
KNOWN = {"secret": ("AKIA", "ASIA", "ghp_", "gho_", "sk-", "sk_", "xoxb-", "xoxp-", "AIza", "glpat-"), "phone": ("800", "888", "(800", "(888")}
BEFORE = {
    "secret": re.compile(r"(pass(word|wd|phrase|code)|pwd|token|secret|api.?key|credentials?)\W*$", re.IGNORECASE),
    "phone": re.compile(r"(phone|tel|call|fax|mobile|cell)\W*$", re.IGNORECASE),
}
ABSTAINS = -1


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found.split("."))
    digits = _digits(found)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def ruled_spans(text: str) -> list[tuple[int, str, int]]:
    """Start, kind and end of what the exact rules find, in order."""
    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)] if "@" in text else []
    for number, pattern in enumerate((IP, CARD, PHONE), 1):
        found += [(m.start(), number, m.end()) for m in pattern.finditer(text) if _passes(KINDS[number], m[0])]
    return [(start, KINDS[kind], end) for start, kind, end in sorted(found)]


def candidates(text: str, taken: list[tuple[int, str, int]]) -> Iterator[tuple[int, str, int]]:
    """Spans that may be personal data and touch none that is ``taken``."""
    found = [(m.start(), "phone", m.end()) for m in _LOCAL_PHONE.finditer(text)]
    for word in _NUMBERED_WORD.finditer(text):
        for m in _KEY.finditer(text, word.start(), word.end()):
            if re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0]):
                found.append((m.start(), "secret", m.end()))
    for m in _GIVEN.finditer(text):
        if BEFORE["secret"].search(text, max(0, m.start() - 24), m.start()):
            found.append((m.start(m.lastindex), "secret", m.end(m.lastindex)))
    reach = 0
    for start, kind, end in sorted(found):
        if start >= reach and all(end <= a or b <= start for a, _, b in taken):
            reach = end
            yield start, kind, end


def votes(text: str, start: int, kind: str, end: int) -> tuple[int, int, int]:
    """1 for, 0 against, -1 abstains: by form, by known beginnings, by the words before."""
    span = text[start:end]
    return (
        1 if FORM[kind].fullmatch(span) else 0 if HARMLESS[kind].fullmatch(span) else ABSTAINS,
        1 if span.startswith(KNOWN[kind]) else ABSTAINS,
        1 if BEFORE[kind].search(text, max(0, start - 24), start) else ABSTAINS,
    )


def form(text: str, start: int, kind: str, end: int) -> tuple[int, ...]:
    """What the classifier sees: kind, length, shares of digits and capitals, the sign before; few values each."""
    span = text[start:end]
    share = lambda pattern: min(3, 4 * len(re.findall(pattern, span)) // len(span))
    before = text[start - 1 : start]
    return KINDS.index(kind), min(4, len(span) // 8), share("[0-9]"), share("[A-Z]"), 1 + "= \"'".find(before) if before else 0


def reliabilities(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely each voting pattern means personal data, by expectation-maximisation.

    Every labeler has rates of voting for, against and not at all on true and on
    false spans. They start from trust in its vote, which counts as much as a
    fifth of the spans, so that the most frequent pattern can't turn votes round.
    """
    answers = patterns + 1
    n_labelers = patterns.shape[1]
    trust = np.array([[0.7, 0.25, 0.05], [0.45, 0.05, 0.5]])  # truth, answer
    rates = np.tile(trust, (n_labelers, 1, 1))
    prior = np.array([0.5, 0.5])
    for _ in range(rounds):
        joint = np.log(prior) + sum(np.log(rates[i][:, answers[:, i]]).T for i in range(n_labelers))
        posterior = np.exp(joint - joint.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        weight = posterior * counts[:, None]
        prior = (weight.sum(axis=0) + 1) / (counts.sum() + 2)
        for i in range(n_labelers):
            for answer in range(3):
                rates[i, :, answer] = weight[answers[:, i] == answer].sum(axis=0) + counts.sum() / 5 * trust[:, answer]
            rates[i] /= rates[i].sum(axis=1, keepdims=True)
    return posterior[:, 1]


def _one_hot(forms: np.ndarray) -> np.ndarray:
    columns = [np.eye(6)[forms[:, i]] for i in range(forms.shape[1])]
    return np.hstack([np.ones((len(forms), 1)), *columns])


def train(forms: np.ndarray, answers: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic weights for a span's form and votes, from soft labels."""
    design = np.hstack([_one_hot(forms), _one_hot(answers + 1)])
    beta = np.zeros(design.shape[1])
    for _ in range(30):  # Newton steps with shrinkage
        p = 1 / (1 + np.exp(-design @ beta))
        slope = design.T @ (counts * (labels - p)) - beta
        beta += np.linalg.solve(design.T @ (design * (counts * p * (1 - p))[:, None]) + np.eye(len(beta)), slope)
    return beta


def accepted_signs(staged: DataFrame) -> set[tuple[int, ...]]:
    """Which combinations of form and votes the trained classifier takes for personal data.

    ``staged`` has ``signs``, a row's list of them per candidate. There are a
    few thousand combinations at most, so their counts fit the driver.
    """
    counted = staged.select(F.explode("signs").alias("signs")).groupBy("signs").count().collect()
    if not counted:
        return set()
    signs = np.array(sorted(tuple(r["signs"]) for r in counted))
    sizes = {tuple(r["signs"]): r["count"] for r in counted}
    counts = np.array([sizes[tuple(s)] for s in signs.tolist()], float)
    forms, answers = signs[:, :-3], signs[:, -3:]
    labels = np.zeros(len(signs))
    for kind in np.unique(forms[:, 0]):  # labelers differ by kind
        own = forms[:, 0] == kind
        labels[own] = reliabilities(answers[own], counts[own])
    beta = train(forms, answers, labels, counts)
    chance = np.hstack([_one_hot(forms), _one_hot(answers + 1)]) @ beta
    return {tuple(s) for s in signs[chance > 0].tolist()}


SPAN = "array<struct<start:int,kind:string,end:int>>"


def find_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per text: its id, ``ruled`` (spans of the exact rules) and ``spans`` (those and the learned ones), in order."""
    kind_of_id = docs.schema[id_column].dataType.simpleString()

    def scan(batches):
        for batch in batches:
            for key, text in batch:
                ruled = ruled_spans(text)
                more = list(candidates(text, ruled))
                yield key, _structs(ruled), _structs(more), [list(form(text, *s) + votes(text, *s)) for s in more]

    schema = f"{id_column} {kind_of_id}, ruled {SPAN}, candidates {SPAN}, signs array<array<int>>"
    staged = cut_lineage(map_rows(docs.select(id_column, text_or_empty(text_column)), schema, scan))
    accepted = accepted_signs(staged)

    def decide(batches):
        for batch in batches:
            for key, ruled, more, signs in batch:
                taken = [s for s, sign in zip(more, signs, strict=True) if tuple(sign) in accepted]
                yield key, ruled, sorted(ruled + taken, key=lambda s: (s["start"], KINDS.index(s["kind"])))

    return map_rows(staged, f"{id_column} {kind_of_id}, ruled {SPAN}, spans {SPAN}", decide)


def _structs(spans: list[tuple[int, str, int]]) -> list[dict]:
    return [{"start": a, "kind": k, "end": b} for a, k, b in spans]


def spans_text(spans: str):
    """A column of spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The same rows and columns with each span of the text replaced by its kind in brackets; null texts stay null.

    Texts are scanned twice, to learn and to replace, and never leave their rows.
    """

    def scan(batches):
        for batch in batches:
            for (text,) in batch:
                yield ([list(form(text, *s) + votes(text, *s)) for s in candidates(text, ruled_spans(text))],)

    accepted = accepted_signs(map_rows(docs.select(text_or_empty(text_column)), "signs array<array<int>>", scan))
    at = docs.columns.index(text_column)

    def rows(batches):
        for batch in batches:
            for row in batch:
                yield *row[:at], None if row[at] is None else _replaced(row[at], accepted), *row[at + 1 :]

    return map_rows(docs, docs.schema, rows)


def _replaced(text: str, accepted: set[tuple[int, ...]]) -> str:
    ruled = ruled_spans(text)
    learned = [s for s in candidates(text, ruled) if form(text, *s) + votes(text, *s) in accepted]
    parts, reach = [], 0
    for start, kind, end in sorted(ruled + learned):
        if start >= reach:
            parts += [text[reach:start], f"[{kind.upper()}]"]
        reach = max(reach, end)
    return "".join([*parts, text[reach:]])
