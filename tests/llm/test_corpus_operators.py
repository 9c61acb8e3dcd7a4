"""Text operators against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from drawstats.llm import contamination, extraction, interpolation, language, packing, quality, rules, simhash, tokens, urls
from drawstats.llm.common import in_share, bounded_sample, fold
from drawstats.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, fp string, hits string, score string"


def frame(spark, texts, lang="en"):
    """Documents with made-up texts, and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, "s", "x", "x", "x") for i, t in enumerate(texts)], DOCS)


def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


ODD = [None, "", "   \n\t", "one", "two words", "a\u0301 \u00a0b \ud7ff 漢字 😀", "x" * 5_000, "to be or not " * 500]


# ---------------------------------------------------------------- tokens and packing

BITS = [
    "a", "the", " ", "  ", "\n", " \n", "\t", "'s", "'re", "'", "'r", "12", "²", "é", "漢字", "😀", "<|endoftext|>", "<|endof", "...", "\x85", "\u3000", "\x1c", "_", "Ⅷ", "Ing",
]


def test_every_prefix_has_the_librarys_token_count():
    library, own, rng = Tokenizer.from_file(vocabulary()), tokens.WordTokenizer(vocabulary()), random.Random(5)
    for _ in range(400):
        text = "".join(rng.choices(BITS, k=rng.randint(0, 12)))
        own.learn([text])
        found = own.stretches(text)
        counts = np.cumsum([len(f) // 4 for f in found])
        expected = [len(library.encode(text[:i], add_special_tokens=False).ids) for i in range(len(text) + 1)]
        assert np.frombuffer(b"".join(found), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert [tokens.prefix_tokens(own, text, counts, i) for i in range(len(text) + 1)] == expected
        for budget in (0, 3, 7):
            assert tokens.longest_within(own, text, counts, budget) == max(i for i, n in enumerate(expected) if n <= budget)


def test_token_counts_of_odd_rows(spark):
    library = Tokenizer.from_file(vocabulary())
    got = {r.doc_id: r for r in tokens.count_tokens(frame(spark, ODD), vocabulary()).collect()}
    for i, text in enumerate(ODD):
        assert got[i].n_tokens == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i].n_bytes == len((text or "").encode())
    assert tokens.count_tokens(frame(spark, ODD).limit(0), vocabulary()).count() == 0


def test_packing_round_trip(spark):
    library, rng = Tokenizer.from_file(vocabulary()), random.Random(3)
    texts = [*ODD, *(" ".join(rng.choices("the of and to in that".split(), k=rng.randint(1, 150))) for _ in range(200))]
    capacity = packing.Capacity(tokens=128)
    packed = packing.pack(packing.pieces_of(frame(spark, texts), vocabulary(), capacity), 2, capacity).toPandas()
    for doc_id, own in packed.sort_values("piece").groupby("doc_id"):
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*library.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert (own["length"].iloc[1:] == 128).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 128
    assert packed["sequence_id"].nunique() <= math.ceil(packed["length"].sum() / 128) * 1.02 + 2
    assert packing.pack(packing.pieces_of(frame(spark, []), vocabulary(), capacity), 1, capacity).count() == 0


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(1).integers(1, 100, 500)
    capacity = packing.Capacity(tokens=100, documents=3, attention=6_000 + 99**2, rule=rule)
    sequence, offset = packing.best_fit(lengths, capacity)
    assert np.bincount(sequence, lengths).max() <= 100
    assert np.bincount(sequence).max() <= 3
    assert np.bincount(sequence, lengths**2).max() <= capacity.attention
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), capacity)


# ---------------------------------------------------------------- near duplicates


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 160)] + [(200, 200), (300, 299), (300, 299)]
    got = dict(connected_components(spark.createDataFrame(links, "u long, v long")).collect())
    assert got == {i: 0 for i in range(1, 31)} | {i: 100 for i in range(101, 160)} | {300: 299}
    assert connected_components(spark.createDataFrame([], "u long, v long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(2)
    base = [" ".join(rng.choices([f"w{i}" for i in range(60)], k=120)) for _ in range(15)]
    texts = [*ODD, *base]
    for text in base:
        for _ in range(8):
            words = text.split()
            words[rng.randrange(len(words))] = "other"
            texts.append(" ".join(words))
    prints = [simhash.fingerprint_of(t, 3) & (2**64 - 1) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 20
    assert got[0].fp == got[1].fp == got[2].fp == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_chains_lose_no_pair(spark, bits):
    rng = random.Random(bits)
    prints = []
    for _ in range(60):
        base = rng.getrandbits(64)
        prints += [base] + [base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for _ in range(4)]
    prints = sorted({p - 2**64 if p >> 63 else p for p in prints})
    expected = {(a, b) for a in prints for b in prints if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= bits}
    got = simhash.near_pairs(spark.createDataFrame([(p,) for p in prints], "fp long"), bits)
    assert {tuple(r) for r in got.collect()} == expected


# ---------------------------------------------------------------- contamination


def test_contamination_equals_brute_force(spark):
    rng = random.Random(4)
    draw = lambda n: rng.choices("a b c d e f g h i j k".split(), k=n)
    items = [draw(n) for n in (40, 30, 14, 13, 12, 7, 2, 1)] + [[], ["zz", "y"] * 12]
    texts = list(ODD)
    for _ in range(150):
        words = draw(rng.randint(0, 60)) if rng.random() < 0.5 else [f"n{rng.random()}" for _ in range(30)]
        item = rng.choice(items)
        at, start = rng.randint(0, len(words)), rng.randint(0, len(item))
        texts.append(" ".join([*words[:at], *item[start : start + rng.randint(0, 40)], *words[at:]]).title())
    items_df = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)] + [(98, None), (99, " ".join(items[0]))], "item_id long, text string")
    windows: dict[tuple, set[str]] = {}
    for name, item in [*enumerate(items), (99, items[0])]:
        item = [w.encode() for w in item]
        k = min(13, len(item))
        for i in range(len(item) - k + 1 if k else 0):
            windows.setdefault(tuple(item[i : i + k]), set()).add(str(name))
    for block_bytes in (10**9, 60):
        spans = contamination.shared_spans(frame(spark, texts), items_df, span=13, block_bytes=block_bytes)
        got = {r.doc_id: r for r in contamination.contamination(spans).collect()}
        for i, text in enumerate(texts):
            words, hit, names = contamination.words_of(text), set(), set()
            for k in range(1, 14):
                for at in range(len(words) - k + 1):
                    if found := windows.get(tuple(words[at : at + k])):
                        names |= found
                        hit |= set(range(at, at + k))
            assert (got[i].n_words, got[i].n_hit, got[i].item_ids) == (len(words), len(hit), sorted(names))
            assert got[i].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_repeated_documents_keep_their_rows_with_any_number_of_blocks(spark):
    docs = frame(spark, ["a b c d e f g"] * 2 + ["x"]).withColumn("doc_id", F.lit(7).cast("long"))
    items = spark.createDataFrame([(i, f"{x} b c d e f") for i, x in enumerate("az")], "item_id long, text string")
    one, many = ([tuple(r) for r in contamination.shared_spans(docs, items, span=5, block_bytes=b).orderBy("n_words").collect()] for b in (10**9, 8))
    assert len(one) == 3 and [(r[0], r[1], sorted(r[2])) for r in one] == [(r[0], r[1], sorted(r[2])) for r in many]


# ---------------------------------------------------------------- rules and addresses


def test_rule_measures_equal_brute_force(spark):
    rng = random.Random(6)
    texts = [*ODD, *(re.sub(" x ", "\n", " ".join(rng.choices("a b c x # |<".split(), k=rng.randint(0, 60)))) for _ in range(150))]
    got = {r.doc_id: r for r in rules.apply_rules(frame(spark, texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:]))
        seen = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words)) and not (r.base_failed and r.kept)


def test_thresholds_adapt_to_the_source(spark):
    rng = random.Random(8)
    text = lambda mark: " ".join(f"w{rng.randrange(10**6)}{mark}" for _ in range(80))
    rows = [(i, text("#" if i % 20 == 0 else ""), "en", "prose") for i in range(400)] + [(1_000 + i, text("#"), "en", "tables") for i in range(400)]
    rows += [(5_000, text(""), None, None)]
    got = {r.doc_id: r.kept for r in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(got[i] == (i % 20 > 0) for i in range(400))  # marks are odd in prose
    assert all(got[1_000 + i] for i in range(400)) and got[5_000]  # and usual in tables


def test_limits_follow_high_quantiles_of_each_source(spark):
    text = lambda marks: " ".join(f"w{i}" for i in range(100)) + " #" * marks
    rows = [(i, text(i % 3), "en", "prose") for i in range(300)] + [(1_000 + i, text(20 + i % 11), "en", "code") for i in range(300)]
    rows += [(5_000, text(20), "en", "prose"), (5_001, text(31), "en", "code"), (5_002, text(90), "en", "code")]
    got = {r.doc_id: r.kept for r in rules.apply_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(kept for i, kept in got.items() if i < 5_000)
    assert [got[i] for i in (5_000, 5_001, 5_002)] == [False, True, False]


def test_url_rules_and_templates(spark):
    known = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block")]
    cases = {
        None: ("", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        "http://A.Example.COM/en/1?x=/y#z": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://badexample.com/en/1": ("badexample.com", "/en/1", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://x.net#a://b/c": ("x.net", "", None, "allow"),
        "https://x.org/es/4": ("x.org", "/es/4", None, "allow"),
        "https://shop.net/ES/7": ("shop.net", "/ES/7", None, "block"),  # built like the blocked pages of its host
    }
    addresses = [*cases, *(f"https://shop.net/es/{i}" for i in range(20))]
    rows = spark.createDataFrame([(i, u, "x", "y") for i, u in enumerate(addresses)], "page_id long, url string, host string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in urls.judge_urls(rows, known).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
    assert urls.judge_urls(rows.limit(0), known).count() == 0


def test_unlabelled_branches_follow_their_nearest_labelled_ancestor(spark):
    known = [(f"farm.org/{s}/", "block") for s in "abcd"] + [(f"shop.org/news/{s}/", "block") for s in "abcd"]
    known += [("two.org/a/", "block"), ("two.org/b/", "block"), *((f"half.org/{s}/", v) for s, v in zip("abcdef", ["block", "allow"] * 3))]
    cases = {
        "http://farm.org/e/1": "block",
        "http://farm.org/e/f/1": "block",
        "http://shop.org/news/e/1": "block",
        "http://shop.org/cart/1": "allow",  # one blocked branch says little about another
        "http://two.org/c/1": "allow",
        "http://half.org/g/1": "allow",
        "http://other.org/a/1": "allow",
    }
    labelled = [f"http://{rule}{i}" for rule, _ in known for i in range(30)]
    rows = spark.createDataFrame(list(enumerate([*cases, *labelled])), "page_id long, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in urls.judge_urls(rows, known).collect()}
    assert len(got) == len(cases) + len(labelled)
    assert [got[i] for i in range(len(cases))] == [(None, v) for v in cases.values()]


def test_names_that_vary_below_one_branch_are_wildcards_there(spark):
    name = lambda i: "".join(chr(97 + int(c)) for c in str(i))
    paths = [["shop", name(i), "photos", name(7 * i + 1)] for i in range(60)] + [["news", x] for x in "abc"] * 30
    rows = spark.createDataFrame([("h.org", p, 1) for p in paths], "host string, segments array<string>, pages long")
    got = urls.templates(rows.groupBy("host", "segments").agg(F.sum("pages").alias("pages"))).select("template").distinct().collect()
    assert sorted(r.template for r in got) == [["news", "a"], ["news", "b"], ["news", "c"], ["shop", "*", "photos", "*"]]


# ---------------------------------------------------------------- pages

PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1><p>First   <b>part</b><p>x < y
<ul><li>one</li><li>two</li></ul><aside>See also</aside><script>var a = "<p>no</p>";</script></article>
<div id=comments><p>A reader's long comment about the article above, which is none of it.</p></div><footer>(c)</footer>"""  # made up for the test


def test_extraction_of_marked_and_unmarked_pages(spark):
    model = extraction.fit([PAGE] * 20)
    expected = "Head & line\nFirst part\nx < y\none\ntwo"
    unmarked = PAGE.replace("<article>", '<div class="content">').replace("</article>", "</div>")
    rows = spark.createDataFrame(list(enumerate([PAGE, unmarked, None, "", "<", "<p" * 2_000])), "page_id long, html string").withColumn("url", F.lit("u")).withColumn("text", F.lit(1))
    got = {r.page_id: r.text for r in extraction.extract_text(rows, model).collect()}
    assert got[0] == got[1] == expected and got[2] == got[3] == ""


def test_unfinished_tags_take_linear_time():
    model = extraction.fit([PAGE])
    start = time.monotonic()
    for bit in ("<a ", "<a<a", "<a '", "<! ", "<script ", "</p>", "<div></p>", "<p><b class=ad>"):
        extraction.main_text(model, bit * (1_000_000 // len(bit)))
    assert time.monotonic() - start < 60


def test_closed_tags_and_adverts_within_a_sentence():
    model = extraction.fit([PAGE])
    page = "<article><p>one <svg/>two <span class='ad'>buy <span>this</span> now</span> three<p><b class=ad>buy<p>four</article>"
    assert extraction.main_text(model, page) == "one two three\nfour"


def test_training_decides_about_unlisted_names():
    # Made-up pages whose two parts differ in their class names alone.
    part = lambda name: f"<div class={name}><p>Some words that could stand anywhere.</p></div>"
    pages = [f"<body><article>{part(a)}</article>{part(b)}</body>" for a, b in (("alpha", "omega"), ("omega", "alpha"))]
    learned = [extraction.fit([page] * 50) for page in pages]
    plain = f"<body>{part('alpha').replace('Some', 'First')}{part('omega').replace('Some', 'Second')}</body>"
    assert [extraction.main_text(m, plain).split()[:1] for m in learned] == [["First"], ["Second"]]


def test_marginals_equal_enumeration():
    model = extraction.fit([PAGE] * 3)
    page = extraction.parse("<body><div><p>some words of text<p>more</div><ul><li><a>x</a></ul>")
    nodes, own = page.nodes, [sum(model.feature.get(f, 0.0) for f in found) for found in extraction.evidence(page)]
    weight = np.zeros(len(nodes))
    total = 0.0
    for state in range(2 ** len(nodes)):
        on = [state >> i & 1 for i in range(len(nodes))]
        p = math.exp(sum(o for o, s in zip(own, on) if s))
        for i, x in enumerate(nodes[1:], 1):
            p *= model.edge[int(nodes[x.parent].tag in extraction.SHELL), on[x.parent], on[i]]
        total += p
        weight += p * np.array(on)
    assert model.marginals(page) == pytest.approx((weight / total).tolist())


# ---------------------------------------------------------------- learned from text


def test_language_and_quality_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 4) == 2
    models = language.train(docs.where(~held_out))
    found = language.identify(docs, models).join(docs.select("doc_id", "lang"), "doc_id").where(held_out).toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.98 and found["rejected"].mean() < 0.01
    odd = {r.doc_id: r for r in language.identify(frame(spark, [*ODD, "1234 !!", "qxzj wvkq " * 200]), models).collect()}
    assert [odd[i].lang_pred for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[9].rejected and odd[9].lang_pred != "und"
    model = quality.train(docs.where(~held_out), labels)
    scored = quality.score(docs, model).join(labels, "doc_id").where(held_out).toPandas()
    assert ((scored["score"] >= 0.3) == (scored["quality"] == 1)).mean() > 0.95
    assert quality.score(frame(spark, ODD), model).where("score between 0 and 1").count() == len(ODD)


def test_without_labels_nothing_is_rejected(spark):
    docs = frame(spark, ["some words", "²", "½ Ⅷ", None])
    models = language.train(docs.limit(0))
    assert [tuple(r)[1:] for r in language.identify(docs, models).collect()] == [("und", 0.0, x) for x in (False, True, True, True)]
    assert language.identify(docs.limit(0), models).count() == 0
    model = quality.train(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int"))
    assert {r.score for r in quality.score(docs, model).collect()} == {0.5}
    known = language.identify(docs, language.train(docs))  # numerals that are no letters
    assert [r.lang_pred for r in known.collect()] == ["en", "und", "und", "und"]


def test_samples_of_any_table_size(spark):
    rows = spark.range(200_000)
    assert 60 < bounded_sample(rows, F.col("id"), 100).count() < 140
    share = spark.range(3_000_000).where(in_share(F.col("id"), F.lit(3e-6))).count()
    assert 1 <= share < 30


def test_text_probabilities(spark):
    rng = random.Random(9)
    # Each word tells much about the next one, so a model of single words must do worse.
    texts = list(ODD)
    for _ in range(300):
        at, words = rng.randrange(40), []
        for _ in range(60):
            at = (at * 3 + rng.randrange(3)) % 40
            words.append(f"W{at}")
        texts.append(" ".join(words))
    docs = frame(spark, texts).withColumn("training", F.col("doc_id") % 5 != 1)
    got = {r.doc_id: r for r in interpolation.score_texts(docs).collect()}
    split = lambda t: [*(t or "").encode().lower().split(), "end"]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 != 1 for w in split(t))
    total, kinds = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = split(text)
        expected = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert got[i].base_score == pytest.approx(expected)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), total)
    held_out = [r for i, r in got.items() if i % 5 == 1 and i >= len(ODD)]
    assert sum(r.score for r in held_out) > 0.6 * sum(r.base_score for r in held_out)
    assert interpolation.score_texts(docs.limit(0)).count() == 0


def test_mixture_weights_rest_on_every_training_token(spark, monkeypatch):
    held_out, weight = [], interpolation._weight
    monkeypatch.setattr(interpolation, "_weight", lambda ratios, counts: held_out.append(counts.sum()) or weight(ratios, counts))
    docs = frame(spark, [f"w{i % 7} w{i % 11} w{i % 13}" for i in range(600)]).withColumn("training", F.col("doc_id") % 5 != 1)
    interpolation.score_texts(docs)
    assert held_out[0] == 480 * 4


def test_rare_languages_are_learned_beside_common_ones(spark):
    # Made-up languages: one with a thousand documents and one with two.
    docs = frame(spark, ["lorem ipsum dolor amet"] * 1_000, "aa").union(frame(spark, ["zyx wvu tsr qpo"] * 2, "bb"))
    models = language.train(docs, 20)
    assert models.languages == ["aa", "bb"]
    assert language.identify(frame(spark, ["wvu zyx"]), models).first().lang_pred == "bb"
