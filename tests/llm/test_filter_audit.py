"""The filter audit and its text tries against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from drawstats.llm import filter_audit, tries

# Made-up texts: one for each way to fail, with copies, common openings and odd rows.
LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    None, "", "", " \n\t", LONG, LONG, LONG + " ", LONG + " #", LONG.upper(), "a " * 300, "b", "bb", "bbb", "b", " ", " x \x85", "漢字 😀" * 50, LONG[:900], "b",
]


def failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search(r"[#$%&*|]", text) is not None,
    }
    return {letter for letter, fails in tests.items() if fails}


def test_trie_keeps_the_smallest_id_of_every_text():
    rng, trie, least, terminals = random.Random(1), tries.TextTrie(), {}, {}
    for name in rng.sample(range(5_000), 5_000):
        text = "".join(rng.choices("ab", k=rng.randint(0, 9)))
        terminal = trie.insert(text, name)
        assert terminals.setdefault(text, terminal) == terminal or trie.least[terminal] <= name
        least[text] = min(least.get(text, name), name)
    assert {text: trie.least[trie.insert(text, 9_999)] for text in least} == least


def test_copies_are_found_across_ranges(spark):
    rng = random.Random(2)
    texts = ["licence " * 50 + rng.choice("abcdefgh") * rng.randint(0, 9) for _ in range(600)]
    docs = spark.createDataFrame([(i, "p", t, "x") for i, t in enumerate(texts)], "doc_id long, part string, text string, copy string").repartition(5)
    got = {r.doc_id: (r.measured, r.copy) for r in tries.mark_copies(docs, len, range_bytes=20_000).collect()}
    assert got == {i: (len(t), t in texts[:i]) for i, t in enumerate(texts)}
    assert len(tries.separators(docs, 600, 10)) > 3


def test_audit_equals_brute_force(spark):
    rows = [(i, t, ["en", None, ""][i % 3], i) for i, t in enumerate(TEXTS)]
    labels = [(4, 1, 0), (5, 1, 1), (5, None, None), (8, 0, 1), (9, 1, None), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, mask long")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {4, 5, 9}, {5, 8}
    masks = [failed(t or "") | ({"E"} if (t or "") in [x or "" for x in TEXTS[:i]] else set()) for i, t in enumerate(TEXTS)]
    expected, shapley = {}, Counter()
    for part in ("en", ""):
        ids = [i for i, _, lang, _ in rows if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = list(ids)
            for step, letter in enumerate(order, 1):
                fails = [i for i in ids if letter in masks[i]]
                removed = [i for i in left if i in fails]
                left = [i for i in left if i not in fails]
                alone = sum(masks[i] == {letter} for i in ids)
                expected[part, "".join(order), step] = [len(left), len(removed), len(fails) - len(removed), alone, len(good & {*removed}), len(toxic & {*removed})]
                shapley[part, letter] += len(removed)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]
    got = filter_audit.audit(docs, marks).collect()
    assert {(r.part, r.filter_order, r.step): [r[c] for c in columns] for r in got} == expected and len(got) == len(expected)
    assert all(r.shapley == shapley[r.part, r.filter_order[r.step - 1]] for r in got)
    assert filter_audit.audit(docs.limit(0), marks).count() == 0
