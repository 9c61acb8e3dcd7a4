"""Text quality by a generalised additive model with pairwise interactions.

Every feature is cut into bins.  Training cycles over the features, and each
turn fits one shallow regression tree to the gradient of the logistic loss and
adds it to that feature's lookup table; then the feature pairs that explain
most of what is left get small two-way tables in the same manner.  A score is
the sum of one table entry for each feature and each pair.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from drawstats.llm.common import bounded_sample

FEATURES = (
    "log_bytes", "log_words", "word_length", "upper", "digit", "symbol", "stop", "other_punctuation", "space",
    "different_words", "repeated_next", "different_lines", "words_a_line", "symbol_words", "lone_symbol_words", "top_word",
)
_BYTES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digit": b"0123456789",
    "symbol": b"#*$%&|<>@^~_=+\\/{}[]",
    "stop": b".!?",
    "other_punctuation": b",;:'\"()-",
    "space": b" \t\n\r",
}
_CLASSES = np.stack([np.isin(np.arange(256), list(chars)) for chars in _BYTES.values()]).astype(np.float64)
_SYMBOLS = tuple(chr(c).encode() for c in _BYTES["symbol"] + b"!")


def features_of(text: str | None) -> list[float]:
    """The features of one whole text, in the order of ``FEATURES``; all 0 for an empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n = len(words)
    shares = _CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    different = set(words)
    lines = [x for x in data.split(b"\n") if x.strip()]
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    marked = sum(map(bytes.endswith, words, [_SYMBOLS] * n))
    alone = sum(words.count(x) for x in (b"|", b"-", b"*", b"#"))
    return [
        float(np.log1p(len(data))), float(np.log1p(n)), sum(map(len, words)) / n, *shares.tolist(),
        len(different) / n ** 0.8, repeated / n, len(set(lines)) / len(lines), n / len(lines), marked / n, alone / n,
        words.count(words[0]) / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``logit`` adds up one entry of each table."""

    edges: list[np.ndarray]
    base: float
    single: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]  # features, their coarse bins, table

    def logit(self, x: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(e, x[:, i], side="right") for i, e in enumerate(self.edges)]
        out = np.full(len(x), self.base)
        for table, b in zip(self.single, bins):
            out += table[b]
        for i, j, coarse_i, coarse_j, table in self.pairs:
            out += table[coarse_i[bins[i]], coarse_j[bins[j]]]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logit(x), -30, 30)))


def _tree(gradient: np.ndarray, weight: np.ndarray, depth: int, smooth: float, least: float) -> np.ndarray:
    """A regression tree over ordered bins, as each bin's Newton step."""
    g, w = np.cumsum(gradient), np.cumsum(weight)
    value = np.full(len(gradient), g[-1] / (w[-1] + smooth))
    if depth and len(gradient) > 1:
        left, right = w[:-1], w[-1] - w[:-1]
        gain = np.where((left >= least) & (right >= least), g[:-1] ** 2 / (left + smooth) + (g[-1] - g[:-1]) ** 2 / (right + smooth), -1.0)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > g[-1] ** 2 / (w[-1] + smooth):
            value[:cut] = _tree(gradient[:cut], weight[:cut], depth - 1, smooth, least)
            value[cut:] = _tree(gradient[cut:], weight[cut:], depth - 1, smooth, least)
    return value


def fit(x: np.ndarray, y: np.ndarray, *, bins: int = 64, rounds: int = 150, rate: float = 0.15, pairs: int = 6, depth: int = 2) -> AdditiveModel:
    """Fit features ``x`` to labels ``y`` of 0 and 1.  Without labels every text has even odds."""
    if not len(y):
        return AdditiveModel([], 0.0, [], [])
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = [np.searchsorted(e, c, side="right") for e, c in zip(edges, x.T)]
    share = (y.sum() + 0.5) / (len(y) + 1)
    base = float(np.log(share / (1 - share)))
    single = [np.zeros(len(e) + 1) for e in edges]
    score = np.full(len(y), base)

    def slope() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-score))
        return y - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for table, b in zip(single, binned):
            g, w = slope()
            step = rate * _tree(np.bincount(b, g, len(table)), np.bincount(b, w, len(table)), depth, 1.0, 0.5)
            table += step
            score += step[b]
    coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in edges]
    g, w = slope()

    def cells(i: int, j: int) -> np.ndarray:
        return coarse[i][binned[i]] * 8 + coarse[j][binned[j]]

    def explained(i: int, j: int) -> float:
        at = cells(i, j)
        return float((np.bincount(at, g, 64) ** 2 / (np.bincount(at, w, 64) + 1)).sum())

    chosen = sorted(combinations(range(len(edges)), 2), key=lambda p: -explained(*p))[:pairs]
    tables = [np.zeros(64) for _ in chosen]
    for _ in range(rounds // 3):
        for (i, j), table in zip(chosen, tables):
            at = cells(i, j)
            g, w = slope()
            step = rate * np.bincount(at, g, 64) / (np.bincount(at, w, 64) + 2)
            table += step
            score += step[at]
    return AdditiveModel(edges, base, single, [(i, j, coarse[i], coarse[j], t.reshape(8, 8)) for (i, j), t in zip(chosen, tables)])


@F.pandas_udf(ArrayType(DoubleType()))
def text_features(texts: pd.Series) -> pd.Series:
    return pd.Series([features_of(t) for t in texts], dtype=object)


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8_000) -> AdditiveModel:
    """Learn ``labels.quality`` from about ``sample_rows`` labelled documents.

    The driver gets the features of the sample, never its texts.  Rows without
    a label of 0 or 1 are left out.
    """
    marked = bounded_sample(labels.where("quality in (0, 1)").select("doc_id", "quality"), F.col("doc_id"), sample_rows)
    rows = docs.select("doc_id", "text").join(marked, "doc_id").select(text_features("text").alias("x"), "quality").toPandas()
    order = np.lexsort(np.stack(rows["x"].to_list()).T) if len(rows) else []
    rows = rows.iloc[order]  # the same sums whatever order the rows arrive in
    return fit(np.stack(rows["x"].to_list()) if len(rows) else np.zeros((0, len(FEATURES))), rows["quality"].to_numpy(np.float64))


def scorer(model: AdditiveModel) -> Callable[[Column], Column]:
    """A function of a text column: the probability of label 1.

    Null, empty and blank texts have all features at 0 and are scored like any other.
    """

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        x = np.array([features_of(t) for t in texts]).reshape(len(texts), len(FEATURES))
        return pd.Series(model.probability(x))

    return probability


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``, from ``doc_id`` and ``text`` alone."""
    return docs.select("doc_id", scorer(model)(F.col("text")).alias("score"))
