"""Language identification with interpolated Kneser-Ney character models.

Each language has a model of the characters inside words, a word being a run
of letters between two boundary marks.  All languages share one set of sorted
hash arrays: for every character n-gram of the training sample, its probability
in each language.  A text gets the language with the lowest cross-entropy per
character.  A text whose cross-entropy lies beyond what the training texts of
that language reach is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm.common import bounded_sample_of_each, release_memory

UNDETERMINED = "und"
_LETTERS = regex.compile(r"\p{L}+")
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_CACHED_WORDS = 150_000
_TOGETHER = 100  # texts whose new words are scored at once
_SLACK = 8.0  # bits; the fewer characters a text has, the more its cross-entropy may stray


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Characters of the words with boundary marks, each one's word, and its place in the word."""
    chars = np.frombuffer(("".join(f" {w} " for w in words)).encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    sizes = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(chars)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return chars, word, place


def _grams(chars: np.ndarray, n: int) -> np.ndarray:
    """The hash of the ``n`` characters that end at each character (the first ``n - 1`` are of no use)."""
    out = np.full(len(chars), np.uint64(n))
    for back in range(n - 1, -1, -1):
        shifted = np.concatenate([np.zeros(back, np.uint64), chars[: len(chars) - back]])
        out = (out ^ shifted) * _PRIME
        out ^= out >> np.uint64(29)
    return out


@dataclass
class LanguageModels:
    """Kneser-Ney models of all languages over shared sorted n-gram hashes."""

    languages: list[str]
    order: int
    grams: list[np.ndarray] = field(default_factory=list)  # per order, sorted hashes
    probability: list[np.ndarray] = field(default_factory=list)  # [n-gram, language]
    contexts: list[np.ndarray] = field(default_factory=list)  # per order, sorted hashes
    backoff: list[np.ndarray] = field(default_factory=list)  # [context, language]
    unseen: float = 1e-6
    limit: np.ndarray | None = None  # highest accepted cross-entropy of each language

    def entropies(self, words: list[str]) -> np.ndarray:
        """Negative log2 probability of each word (its end mark included) in each language."""
        chars, word, place = _codes(words)
        p = np.full((len(chars), len(self.languages)), self.unseen)
        for n in range(1, self.order + 1):
            at = np.flatnonzero(place >= n - 1)
            if n > 1:
                context = _grams(chars, n - 1)[at - 1]
                where = np.minimum(np.searchsorted(self.contexts[n - 1], context), len(self.contexts[n - 1]) - 1)
                known = self.contexts[n - 1][where] == context
                p[at[known]] *= self.backoff[n - 1][where[known]]
            gram = _grams(chars, n)[at]
            where = np.minimum(np.searchsorted(self.grams[n - 1], gram), len(self.grams[n - 1]) - 1)
            known = self.grams[n - 1][where] == gram
            p[at[known]] = self.probability[n - 1][where[known]]
        bits = -np.log2(p)
        bits[place == 0] = 0  # the mark before a word is given
        out = np.zeros((len(words), len(self.languages)))
        np.add.at(out, word, bits)
        return out


def fit_models(counts: Iterable[tuple[str, str, int]] | pd.DataFrame, order: int = 4) -> LanguageModels:
    """Models from rows of ``lang``, ``word`` and ``n``, its count; ``order`` is the longest n-gram."""
    table = pd.DataFrame(counts, columns=["lang", "word", "n"])
    languages = sorted(table["lang"].unique())
    models = LanguageModels(languages, order)
    if not languages:
        return models
    k = len(languages)
    # n-grams of every order with counts: raw for the highest order, else the number of
    # different characters before them (a gram that starts a word keeps its raw count).
    # One language is counted after another, which needs less memory.
    parts, letters_seen = [[] for _ in range(order)], set()
    for lang, (_, own) in enumerate(table.groupby("lang")):
        chars, word, place = _codes(own["word"].tolist())
        letters_seen.update(np.unique(chars).tolist())
        weight = own["n"].to_numpy(np.float64)[word]
        for n in range(1, order + 1):
            at = np.flatnonzero(place >= max(1, n - 1))
            shorter = _grams(chars, n - 1) if n > 1 else np.zeros(len(chars), np.uint64)
            rows = pd.DataFrame({"g": _grams(chars, n)[at], "c": shorter[at - 1], "s": shorter[at], "l": lang, "w": weight[at]})
            if n < order:
                inside = place[at] >= n
                inner = rows[inside].assign(x=_grams(chars, n + 1)[at][inside], w=1.0).drop_duplicates(["g", "x"])
                rows = pd.concat([inner, rows[~inside]])
            parts[n - 1].append(rows.groupby(["g", "c", "s", "l"], as_index=False)["w"].sum())
    levels = [pd.concat(p) for p in parts]
    alphabet = len(letters_seen) + 1
    models.unseen = 1.0 / alphabet
    for n, rows in enumerate(levels, 1):
        grams, g = np.unique(rows["g"].to_numpy(), return_inverse=True)
        contexts, c = np.unique(rows["c"].to_numpy(), return_inverse=True)
        lang_of, w = rows["l"].to_numpy(), rows["w"].to_numpy()
        once, twice = (np.bincount(lang_of[w == x], minlength=k) for x in (1, 2))
        discount = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        total, kinds, count = np.zeros((len(contexts), k)), np.zeros((len(contexts), k)), np.zeros((len(grams), k))
        np.add.at(total, (c, lang_of), w)
        np.add.at(kinds, (c, lang_of), 1)
        np.add.at(count, (g, lang_of), w)
        backoff = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        context_of = np.zeros(len(grams), np.int64)
        context_of[g] = c
        if n == 1:
            lower = np.full((len(grams), k), models.unseen)
            models.unseen = float((backoff[0] / alphabet).max())
        else:
            shorter = np.zeros(len(grams), np.uint64)  # each n-gram without its first character
            shorter[g] = rows["s"].to_numpy()
            lower = models.probability[n - 2][np.searchsorted(models.grams[n - 2], shorter)]
        models.probability.append(np.maximum(count - discount, 0) / np.maximum(total[context_of], 1) + backoff[context_of] * lower)
        models.grams.append(grams)
        models.contexts.append(contexts)
        models.backoff.append(backoff)
    return models


def letters(text: Column) -> Column:
    """The lower-case runs of letters of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def train(docs: DataFrame, language_rows: int = 2_000, order: int = 4) -> LanguageModels:
    """Learn from about ``language_rows`` documents of each ``lang``, or all of a rarer one.

    The words are counted by Spark; the driver gets one row for each different
    word of the sample.  The limit for rejection is calibrated for each language:
    halfway between the cross-entropy of its own words and that of random words
    over its own letters.  Without such documents there is no language to choose from.
    """
    labelled = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = bounded_sample_of_each(labelled, "lang", F.col("doc_id"), language_rows)
    words = sample.select("lang", F.explode(letters(F.col("text"))).alias("word"))
    counts = words.groupBy("lang", "word").count().toArrow().to_pandas()
    models = fit_models(counts.rename(columns={"count": "n"}), order)
    rng = np.random.default_rng(7)
    limits = []
    for i, language in enumerate(models.languages):
        own = counts[counts["lang"] == language]
        chars = np.frombuffer("".join(own["word"]).encode("utf-32-le"), "<u4")
        noise = ["".join(map(chr, w)) for w in rng.choice(np.unique(chars), size=(2_000, 6))]
        usual = np.average(_per_character(models, own["word"].tolist())[:, i], weights=own["count"] * (own["word"].str.len() + 1))
        limits.append((usual + _per_character(models, noise)[:, i].mean()) / 2)
    models.limit = np.array(limits)
    return models


def _per_character(models: LanguageModels, words: list[str]) -> np.ndarray:
    blocks = [models.entropies(words[i : i + 20_000]) for i in range(0, len(words), 20_000)]
    return np.concatenate(blocks) / np.array([len(w) + 1 for w in words])[:, None]


class _Scorer:
    """Scores texts through a bounded cache of word scores."""

    def __init__(self, models: LanguageModels):
        self.models, self.known = models, {}
        self.rows = np.zeros((65_536, len(models.languages) + 1))

    def prepare(self, texts: list[str]) -> None:
        """Score the new words of several texts at once, which costs less than text by text."""
        new = set().union(*(t.split() for t in texts)).difference(self.known)
        if len(self.known) + len(new) <= _CACHED_WORDS:
            self._learn(list(new))

    def _learn(self, tokens: list[str]) -> None:
        found = [_LETTERS.findall(t.lower()) for t in tokens]
        words = [w for f in found for w in f]
        k = len(self.models.languages)
        rows = np.zeros((len(tokens), k + 1))
        if words:
            owner = np.repeat(np.arange(len(tokens)), [len(f) for f in found])
            if k:
                np.add.at(rows[:, :k], owner, self.models.entropies(words))
            np.add.at(rows[:, k], owner, np.fromiter((len(w) + 1 for w in words), np.float64, len(words)))
        at = len(self.known)
        if at + len(tokens) > len(self.rows):
            grown = np.zeros((max(2 * len(self.rows), at + len(tokens)), k + 1))
            grown[:at] = self.rows[:at]
            self.rows = grown
        self.rows[at : at + len(tokens)] = rows
        self.known.update(zip(tokens, range(at, at + len(tokens))))

    def total(self, text: str) -> np.ndarray:
        """Bits of the text in each language, then its number of characters."""
        out = np.zeros(len(self.models.languages) + 1)
        tokens = text.split()
        for start in range(0, len(tokens), 100_000):
            part = tokens[start : start + 100_000]
            new = list(set(part).difference(self.known))
            if len(self.known) + len(new) > _CACHED_WORDS:
                self.known.clear()
                new = list(set(part))
            if new:
                self._learn(new)
            out += self.rows[np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))].sum(0)
        return out


def predictor(spark: SparkSession, models: LanguageModels) -> Callable[[Column], Column]:
    """A function of a text column: a struct of ``lang_pred``, ``score`` and ``rejected``.

    A null text and a text without letters are ``und`` with score 0 and rejected.
    Any other text gets the learned language with the lowest cross-entropy per
    character (ties: the first in alphabetical order); it is rejected if it reads
    like random letters.  ``score`` is that language's share of the likelihood, a
    text counting as fifty characters at most.  If no language was learned, every
    text is ``und`` with score 0, and only those without letters are rejected.
    """
    shared = spark.sparkContext.broadcast(models)  # bounded by the training sample

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        release_memory()
        scorer = _Scorer(shared.value)
        names = shared.value.languages
        for texts in parts:
            rows = []
            for i, text in enumerate(texts):
                if i % _TOGETHER == 0:
                    scorer.prepare([t for t in texts.iloc[i : i + _TOGETHER] if t and len(t) < 100_000])
                total = scorer.total(text) if text else None
                if total is None or not total[-1] or not names:
                    rows.append((UNDETERMINED, 0.0, total is None or not total[-1]))
                    continue
                entropy = total[:-1] / total[-1]
                best = int(entropy.argmin())
                odds = np.exp2((entropy[best] - entropy) * min(total[-1], 50.0)).sum()
                rows.append((names[best], float(1 / odds), bool(entropy[best] > shared.value.limit[best] + _SLACK / np.sqrt(total[-1]))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

    return predict


def identify(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``rejected`` for every row of ``docs``.

    Reads ``doc_id`` and ``text`` alone; see ``predictor`` for the values.
    """
    return docs.select("doc_id", predictor(docs.sparkSession, models)(F.col("text")).alias("p")).select("doc_id", "p.*")
