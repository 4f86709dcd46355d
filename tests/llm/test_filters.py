"""Quality, toxicity, URL and personal-data rules against plain versions of them."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from made_texts import prose
from pyspark.sql import functions as F

from adbeta.llm import personal, repetition, toxicity, urlfilter


def test_longest_repeats_equal_brute_force():
    pick = random.Random(1)
    for _ in range(200):
        some = [[pick.randrange(pick.choice([1, 2, 5])) for _ in range(pick.randrange(25))] for _ in range(3)]
        expected = [
            max((n for q in range(len(d)) if q != p for n in range(len(d) - max(p, q) + 1) if d[p : p + n] == d[q : q + n]), default=0)
            for d in some
            for p in range(len(d))
        ]
        owner = np.repeat(np.arange(3), [len(d) for d in some])
        assert repetition.longest_repeats(np.array(sum(some, []), int), owner).tolist() == expected


def test_quality_counts_and_verdicts(docs, texts):
    rows = {r["doc_id"]: r for r in repetition.measure(docs).collect()}
    assert len(rows) == len(texts)
    for doc_id, row in rows.items():
        text = texts[doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)} if len(words) < 3000 else set()
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_dup_lines"] == sum(x in lines[:i] for i, x in enumerate(lines))
        if len(words) < 3000:
            assert row["n_repeat_words"] == len(repeated)
    assert [i for i, r in sorted(rows.items()) if r["kept"]] == [6, 7, 8, 9, 12]


def test_one_long_repeat_is_rejected_and_short_ones_are_not(spark):
    passage, rest = prose(1, 100), prose(2, 60)
    texts = [(1, f"{passage} {rest} {passage}"), (2, f"{prose(3, 10)} {prose(4, 200)} {prose(3, 10)}")]
    found = repetition.measure(spark.createDataFrame(texts, "doc_id long, text string"), repetition.Limits(most_window_share=1.0))
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {1: False, 2: True}


def test_toxicity_on_held_out_texts(spark):
    pick = random.Random(3)
    insults = ["grumblefoot", "mudbrain", "snotling"]  # made up for the test
    rows = []
    for i in range(600):
        words = prose(i, pick.randint(20, 200)).split()
        if i % 3 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(insults))
        rows.append((i, " ".join(words), int(i % 3 == 0)))
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(labelled.filter("doc_id < 400"))
    tested = labelled.filter("doc_id >= 400")
    scored = toxicity.score(tested, lexicon).join(tested, "doc_id").collect()
    assert np.mean([r["predicted"] == r["toxic"] for r in scored]) > 0.97
    disguised = [(1, "you Mudbra1n"), (2, "yоu mudbrаin"), (3, None), (4, ""), (5, "mud brain")]
    found = toxicity.score(spark.createDataFrame(disguised, "doc_id long, text string"), lexicon)
    assert {r["doc_id"]: r["predicted"] for r in found.collect()} == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_exception_phrases_take_a_match_back():
    matcher = toxicity.Matcher(toxicity.Lexicon({" clown ": 5.0}, frozenset({"clown fish"})))
    assert matcher.density("a clown fish") == 0 < matcher.density("a clown, fishy")


def test_nothing_to_learn_from_gives_low_scores(docs):
    lexicon = toxicity.learn(docs.withColumn("toxic", F.lit(0)))
    assert {r["predicted"] for r in toxicity.score(docs, lexicon).collect()} == {0}


RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_equal_a_plain_search(spark):
    pick = random.Random(4)
    hosts = ["example.com", "www.example.com", "a.www.example.com", "badexample.com", "x.net", "net", "example.org", "EXAMPLE.com", "com", ""]
    urls = [f"{pick.choice(['http', ''])}://{pick.choice(hosts)}{pick.choice(['', '/', '/en/', '/en', '/es/a?b=/en/', '?x', '#/en/'])}" for _ in range(400)]
    urls += [None, "", "example.com/en/", "http://a\n.com/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for row in urlfilter.judge(spark, pages, RULES).collect():
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [r for r in RULES if f".{host}".endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/") :])]
        rule = max(fits, key=len, default=None)
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, RULES.get(rule, "allow"))


def test_cascade_is_exact_over_its_keys(spark):
    keys = [f"host{i}.example/" for i in range(20_000)]
    prints = urlfilter.fingerprints(keys)
    listed = [i % 50 == 0 for i in range(len(keys))]
    rows = [(a, b, known) for (a, b), known in zip(prints.view(np.int64).tolist(), listed, strict=True)]
    levels = urlfilter.build_cascade(spark.createDataFrame(rows, "a long, b long, listed boolean"))
    assert len(levels) > 1
    assert (urlfilter.depth(levels, prints) % 2 == 1).tolist() == listed


#: Made up for the test.
PERSONAL = "Mail jo.do-e@mail.example.org, or 10.0.0.255 and 300.1.1.1; card 4111 1111 1111 1111, not 4111 1111 1111 1112; +1 (555) 010-9999."


def test_ruled_spans():
    found = [(kind, PERSONAL[a:b]) for a, kind, b in personal.ruled_spans(PERSONAL)]
    assert found == [("email", "jo.do-e@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]


@pytest.fixture(scope="module")
def secrets(spark):
    """Invented keys after telling words, and harmless words of letters and digits."""
    pick = random.Random(7)
    rows = []
    for i in range(300):
        key = "".join(pick.choices("0123456789abcdef", k=24))
        said = [f'{prose(i, 9)} token = "{key}" {prose(i + 1, 5)}', f"{prose(i, 8)} chapter2-of-the-long-story {prose(i, 3)}", prose(i, 12)][i % 3]
        rows.append((i, said, f"x{i}"))
    return spark.createDataFrame([*rows, (900, None, None), (901, "", None), (902, PERSONAL, "y")], "doc_id long, text string, spans string")


def test_learned_spans_add_secrets_and_keep_the_ruled_ones(secrets):
    rows = {r["doc_id"]: r for r in personal.find_spans(secrets).collect()}
    assert all([s["kind"] for s in rows[i]["spans"]] == (["secret"] if i % 3 == 0 else []) for i in range(300))
    assert rows[900]["spans"] == rows[901]["spans"] == []
    assert set(rows[902]["ruled"]) <= set(rows[902]["spans"]) and len(rows[902]["ruled"]) == 4


def test_redaction_keeps_rows_and_columns(secrets):
    clean = personal.redact(secrets)
    assert clean.schema.names == secrets.schema.names
    rows = {r["doc_id"]: r for r in clean.collect()}
    assert len(rows) == secrets.count() and rows[900]["text"] is None and rows[1]["spans"] == "x1"
    assert 'token = "[SECRET]"' in rows[0]["text"] and "[EMAIL], or [IP] and 300.1.1.1; card [CARD]," in rows[902]["text"]


def test_long_repeats_reject_texts_that_pass_the_base_rules(spark):
    """A passage that comes twice makes up 43 % of one text and 30 % of the other."""
    passage = prose(50, 43)
    texts = [(1, f"{passage} {prose(51, 57)} {passage} {prose(52, 57)}"), (2, f"{passage} {prose(53, 100)} {passage} {prose(54, 100)}")]
    found = {r["doc_id"]: r for r in repetition.measure(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert [(found[i]["base_failed"], found[i]["kept"]) for i in (1, 2)] == [(False, False), (False, True)]


def test_letters_of_all_scripts_are_kept_and_look_alikes_read_as_latin():
    """The words are made up or harmless."""
    folded = {"Été, ÜBER": "ete uber", "yоu mudbrаin": "you mudbrain", "плохие слова": "плохие слова", "坏话 كلمة": "坏话 كلمة", "mudbrа1n": "mudbrain", "": ""}
    assert {text: toxicity.fold(text).strip() for text in folded} == folded


def test_matches_equal_a_plain_search():
    pick = random.Random(8)
    weights = {" tare ": 2.0, " mis": 1.0, " miso ": 3.0, " vadi": 1.5, " en ": 0.5}
    matcher = toxicity.Matcher(toxicity.Lexicon(weights, frozenset()))
    for seed in range(50):
        text = prose(seed, pick.randint(0, 300))
        expected = [max((w for t, w in weights.items() if f" {word} ".startswith(t)), default=0) for word in re.findall("[a-z]+", text)]
        assert [w for w, *_ in matcher.matches(text)] == [w for w in expected if w]


def test_planted_secrets_are_found(spark):
    """Keys, passwords and harmless look-alikes are made up for the test."""
    pick = random.Random(5)
    key = lambda letters, n: "".join(pick.choices(letters, k=n))
    rows = []
    for i in range(1000):
        word = prose(i, 3).replace(" ", "").rstrip(".")
        secret = [f"AKIA{key('ABCDEFGH234567', 16)}", key("0123456789abcdef", 32), word, f"{word[:6]}7", prose(i, 4).rstrip("."), None, None, None][i % 8]
        said = ["key {} ", "token={} ", "password: {} ", "Password = {} ", 'passphrase: "{}" ', "chapter2-of-the-story ", "the secret of it ", "covid19-test-centre "]
        rows.append((i, f"{prose(i, 8)} {said[i % 8].format(secret)}{prose(i + 1, 5)}", secret))
    found = personal.find_spans(spark.createDataFrame(rows, "doc_id long, text string, secret string")).collect()
    spans = {r["doc_id"]: [rows[r["doc_id"]][1][s["start"] : s["end"]] for s in r["spans"]] for r in found}
    right = [spans[i] == ([secret] if secret else []) for i, _, secret in rows]
    assert np.mean([r for r, (*_, secret) in zip(right, rows, strict=True) if secret]) > 0.95
    assert np.mean([r for r, (*_, secret) in zip(right, rows, strict=True) if not secret]) > 0.95


def test_empty_tables_give_empty_results(spark, no_docs):
    assert personal.find_spans(no_docs).isEmpty() and personal.redact(no_docs).isEmpty()
    assert repetition.measure(no_docs).isEmpty() and repetition.good_documents(no_docs).isEmpty()
    lexicon = toxicity.learn(no_docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score(no_docs, lexicon).isEmpty()
    assert urlfilter.judge(spark, spark.createDataFrame([], "page_id long, url string"), RULES).isEmpty()
