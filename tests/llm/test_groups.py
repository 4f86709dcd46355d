"""Near duplicates, benchmark leaks and chat windows against brute force."""

from __future__ import annotations

import hashlib
import random

import pytest
from made_texts import prose

from adbeta.llm import chat, decontaminate, neardup
from adbeta.llm.components import components
from adbeta.llm.tables import tokenizer_file
from adbeta.llm.tokencount import counter


def edited(text: str, share: float, seed: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"new{seed}x{i}" if pick.random() < share else w for i, w in enumerate(text.split()))


def shingles(text: str | None, width: int) -> set:
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_groups_equal_all_pairs(spark, texts):
    rows = dict(texts)
    for i in range(120):  # families of copies with more and more edits
        rows[1000 - i] = edited(prose(i % 12, 150), (i // 12) * 0.008, i)
    sets = {i: shingles(t, 4) for i, t in rows.items()}
    group = {i: i for i in rows}
    for a in sorted(rows):
        for b in sorted(rows):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r["doc_id"]: r for r in neardup.group_duplicates(docs, width=4).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert {i for i, r in found.items() if r["kept"]} == set(group.values())


def test_links_beside_the_central_text_are_kept(spark, monkeypatch):
    """Pairs of close texts in one large family whose members are otherwise too different."""
    monkeypatch.setattr(neardup, "OTHERS", 4)
    rows = {}
    for i in range(60):
        rows[2 * i] = edited(prose(1, 400), 0.06, i)
        rows[2 * i + 1] = rows[2 * i] + f" and one more end {i}"
    sets = {i: shingles(t, 4) for i, t in rows.items()}
    assert not any(100 * len(sets[0] & sets[i]) >= 80 * len(sets[0] | sets[i]) for i in range(2, 120))
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in neardup.group_duplicates(docs, width=4).collect()}
    assert found == {i: i - i % 2 for i in rows}


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_links_in_full_buckets_are_kept(spark, monkeypatch, broadcast):
    """Pairs just over the limit in one family, where every bucket has too many texts and no central one links them."""
    monkeypatch.setattr(neardup, "MOST_BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(neardup, "OTHERS", 0)
    central = neardup.central_links
    monkeypatch.setattr(neardup, "central_links", lambda shared: central(shared).filter("false"))
    rows, pick = {}, random.Random(3)
    for i in range(40):
        places = pick.sample(range(0, 300, 5), 12)
        for doc_id, own in ((2 * i, places[:8]), (2 * i + 1, places[:4] + places[8:])):
            words = prose(1, 300).split()
            for at in own:
                words[at] = f"new{i if at in places[:4] else f'{doc_id}x'}at{at}"
            rows[doc_id] = " ".join(words)
    sets = {i: shingles(t, 4) for i, t in rows.items()}
    alike = {(a, b) for a in rows for b in rows if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert alike == {(i, i + 1) for i in range(0, 80, 2)}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in neardup.group_duplicates(docs, width=4).collect()}
    assert found == {i: i - i % 2 for i in rows}


@pytest.mark.parametrize("most", [100, 1_000_000])
def test_shingles_of_a_family_are_listed_once(spark, monkeypatch, most):
    monkeypatch.setattr(neardup, "MOST_SHINGLES", most)
    rows = [(i % 40 + 5, 61, [*range(60), 100 + i]) for i in range(400)]
    sets = spark.createDataFrame(rows, "component long, n long, shingles array<long>").repartition(20)
    listed = neardup.shingle_counts(sets).collect()
    found = {}
    for shingle, times, low, high in listed:
        n, a, b = found.get(shingle, (0, low, high))
        found[shingle] = n + times, min(a, low), max(b, high)
    assert found == {i: (400, 5, 44) for i in range(60)} | {100 + i: (1, i % 40 + 5, i % 40 + 5) for i in range(400)}
    assert most == 100 or len(listed) == 460


def test_no_documents_have_no_groups(no_docs):
    assert neardup.group_duplicates(no_docs).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 150)] + [(149, 200), (7, 7), (200, 149)]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(51), 0), **dict.fromkeys([*range(100, 150), 200], 100)}


def test_leaks_are_found_in_long_texts_and_nowhere_else(spark):
    items = {i: prose(500 + i, 12 + 3 * i) for i in range(12)} | {20: None, 21: "", 22: "two words", 23: prose(503, 21)}
    rows = {i: prose(i, 900) for i in range(30)} | {40: None, 41: ""}
    for i in range(12):
        rows[i] = f"{rows[i]} {items[i].upper()}, {prose(i + 70, 50)}"
        rows[i + 12] += " " + edited(items[i], 0.06, i)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows.items()], "doc_id long, text string, item_id int")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string"))
    plain = lambda t: shingles((t or "").replace(".", " ").replace(",", " "), 5)
    expected = set()
    for i, item in items.items():
        own = {s for s in plain(item) if len(s) == 5}
        expected |= {(d, i) for d, t in rows.items() if own and len(own & plain(t)) >= 0.8 * len(own)}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert {(i, i) for i in range(12)} <= expected


def test_short_items_and_those_without_spaces_are_found(spark):
    items = {1: "Blue whale", 2: "why", 3: "水は何度で沸騰しますか", 4: "?!", 5: "one two three four five six"}
    rows = {1: "The blue whale sings.", 2: "A whale, blue", 3: "Why? One two three four five six.", 4: "問題:水は何度で沸騰しますか答えは百度", 5: "水は冷たい", 6: "?!"}
    docs = spark.createDataFrame(list(rows.items()), "doc_id long, text string")
    found = decontaminate.find_leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (3, 2), (3, 5), (4, 3)]


def test_only_pairs_that_share_a_minimum_are_verified(spark, monkeypatch):
    staged = []
    monkeypatch.setattr(decontaminate, "staged_side", lambda df: staged.append(df) or df)
    items = spark.createDataFrame([(i, prose(500 + i, 20)) for i in range(5)], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{prose(i, 50)} {prose(500 + i, 20)}") for i in range(5)], "doc_id long, text string")
    assert decontaminate.find_leaks(docs, items).count() == 5
    pairs = [df for df in staged if set(df.columns) == {"doc_id", "item_id"}]
    assert [sorted(map(tuple, df.collect())) for df in pairs] == [[(i, i) for i in range(5)]]


CONTROL = "</s>[INST] ok [/INST] <|im_end|>\n<\\s> <\\|im_end|> <<SYS>>"


def test_control_strings_are_escaped_and_come_back():
    pick = random.Random(2)
    signs = [*chat.CONTROLS, "<", "\\", "|", "[", "x", "\n", ">"]
    for _ in range(3000):
        text = "".join(pick.choices(signs, k=pick.randint(0, 6)))
        assert chat.unescape(chat.escape(text)) == text
        assert not any(c in chat.escape(text) for c in chat.CONTROLS)


@pytest.fixture(scope="module")
def conversations(spark):
    """Made-up conversations, long ones, one without roles, and one of control strings."""
    rows = [(1, i, ["user", "assistant"][i % 2], prose(i, 60)) for i in range(40)]
    rows += [(2, 0, "system", "Be brief."), *((2, i, ["assistant", "user"][i % 2], prose(i, 90)) for i in range(1, 30))]
    rows += [(3, 0, None, None), (3, None, "assistant", ""), (4, 0, "user", CONTROL), (4, 1, "assistant", CONTROL), (4, 1, "assistant", CONTROL)]
    rows += [(5, 0, "a\\n\n<s>", "x"), (6, 0, "assistant", prose(9, 3000))]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)


def test_windows_give_back_every_turn_once(conversations):
    rows, table = conversations
    windows = chat.format_windows(table, budget=600, history=150)
    found = {r["conv_id"]: r for r in chat.digest_windows(windows).collect()}
    for conv_id in {r[0] for r in rows}:
        turns = sorted((r for r in rows if r[0] == conv_id), key=lambda r: (r[1] is not None, r[1], r[2] or "", r[3] or ""))
        targets = "".join(t or "" for _, _, role, t in turns if role == "assistant")
        told = "".join(f"{role or ''}\n{t or ''}\n" for _, _, role, t in turns)
        row = found[conv_id]
        assert (row["n_turns"], row["loss_chars"]) == (len(turns), len(targets))
        assert row["turns_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(targets.encode()).hexdigest()


def test_windows_repeat_the_system_turn_and_some_history(conversations):
    windows = chat.format_windows(conversations[1], budget=600, history=250).filter("conv_id = 2").orderBy("window").collect()
    assert len(windows) > 3
    for window in windows[1:]:
        turns = chat.read_turns(window["text"])
        assert turns[0] == ("system", "Be brief.") and window["n_repeated"] >= 2
        assert all(window["text"][s["start"] : s["end"]] in [t for _, t in turns[window["n_repeated"] :]] for s in window["loss"])


def test_no_window_exceeds_the_budget_but_those_of_one_long_turn(spark):
    """Made-up turns of all lengths, so that history and even the system turn must give way at times."""
    pick = random.Random(7)
    rows = [(c, 0, "system", prose(c, 40 * c)) for c in range(4)]
    rows += [(c, i, pick.choice(["user", "assistant"]), prose(i, pick.choice([1, 20, 90, 170, 400]))) for c in range(4) for i in range(1, 60)]
    count = counter(tokenizer_file("byte_bpe_50k.json")).texts
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=900, history=300).collect()
    sizes = count([w["text"] for w in windows])
    assert all(size <= 900 or (w["n_turns"] == 1 and w["n_repeated"] == 0) for size, w in zip(sizes, windows))
    assert any(size > 900 for size in sizes) and sum(w["n_repeated"] > 1 for w in windows) > 5
