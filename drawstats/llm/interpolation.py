"""Text probabilities under a deleted-interpolation bigram model of the whole corpus.

The probability of a token mixes its maximum-likelihood estimates: given the
token before it, on its own, and uniform over the vocabulary.  How much each
counts depends on how often the context was seen.  These weights are learned by
expectation-maximisation on held-out counts: each part of the corpus is predicted
from the counts of everything else.

The vocabulary grows with the corpus, so no task ever holds the model.  Documents
are taken in chunks of a few megabytes, which are numbered and written once.  A
chunk sends its different n-grams, as
sorted hashes with their counts, to the tasks that add up each range of hashes,
and gets back the corpus counts in the same order.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored

MOST_CHUNK = 5_000_000  # characters
START, END = np.uint64(1), np.uint64(2)  # stand for hashes of words
_PRIME = np.uint64(0x9E3779B97F4A7C15)
_LEVELS = 40  # buckets of context frequency, two for each power of two
_STEPS = 8  # bins of a likelihood ratio for each power of two


def _packed(values: np.ndarray) -> bytes:
    """Integers with their like bytes side by side, which compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()


def _unpacked(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


@dataclass
class Chunk:
    """The tokens of some documents and their different n-grams."""

    sizes: np.ndarray  # tokens of each document
    learned: np.ndarray  # whether each token belongs to a training document
    words: np.ndarray  # different token hashes, sorted
    word: np.ndarray  # each token's place there
    context: np.ndarray  # the previous token's place, or -1 at a document's start
    pairs: np.ndarray
    pair: np.ndarray

    @classmethod
    def of(cls, texts: list[str], training: list[bool]) -> Chunk:
        hashed = []
        for text in texts:
            words = text.encode("utf-8", "replace").lower().split()
            own = np.empty(len(words) + 1, np.uint64)
            own[:-1] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
            own[-1] = END
            hashed.append(own)
        sizes = np.array([len(h) for h in hashed])
        tokens = np.concatenate(hashed)
        before = np.concatenate([[START], tokens[:-1]])
        starts = np.cumsum(sizes) - sizes
        before[starts] = START
        mixed = (before * _PRIME) ^ tokens
        mixed = (mixed ^ (mixed >> np.uint64(32))) * _PRIME
        words, word = np.unique(tokens, return_inverse=True)
        pairs, pair = np.unique(mixed ^ (mixed >> np.uint64(29)), return_inverse=True)
        context = np.concatenate([[-1], word[:-1]])
        context[starts] = -1
        return cls(sizes, np.repeat(np.array(training), sizes), words, word, context, pairs, pair)

    def own_counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often each word and each pair occurs in the training documents."""
        return (
            np.bincount(self.word[self.learned], minlength=len(self.words)),
            np.bincount(self.pair[self.learned], minlength=len(self.pairs)),
        )


def _chunks(parts: Iterator[pd.DataFrame], characters: int) -> Iterator[tuple[int, pd.DataFrame]]:
    """The rows of one partition in chunks, each with a number of its own."""
    number, held, size = TaskContext.get().partitionId() << 32, [], 0
    for part in parts:
        part = part.assign(text=part["text"].fillna(""))
        begin = 0
        for i, length in enumerate(part["text"].str.len().tolist(), 1):
            size += length
            if size >= characters:
                yield number, pd.concat([*held, part.iloc[begin:i]])
                number, held, size, begin = number + 1, [], 0, i
        held.append(part.iloc[begin:])
    if sum(map(len, held)):
        yield number, pd.concat(held)


def _texts_packed(rows: pd.DataFrame) -> bytes:
    texts = [t.encode("utf-8", "replace") for t in rows["text"]]
    columns = [rows["doc_id"].to_numpy("<i8"), np.array([len(t) for t in texts], "<i8"), rows["training"].to_numpy("<i8")]
    return zstandard.compress(b"".join([np.array([len(texts)], "<i8").tobytes(), *(c.tobytes() for c in columns), *texts]), 3)


def _texts_unpacked(packed: bytes) -> tuple[np.ndarray, list[str], list[bool]]:
    data = zstandard.decompress(packed)
    n = int(np.frombuffer(data, "<i8", 1)[0])
    ids, sizes, training = np.frombuffer(data, "<i8", 3 * n, 8).reshape(3, n)
    ends = np.cumsum(sizes) + 8 + 24 * n
    return ids, [data[e - s : e].decode("utf-8") for s, e in zip(sizes, ends)], (training > 0).tolist()


def stored_chunks(docs: DataFrame, characters: int) -> DataFrame:
    """The texts of all documents in numbered chunks of about ``characters``, written once.

    Every later job finds the same texts under the same number, however the
    documents' files are split or whichever executor is lost.
    """

    def send(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, rows in _chunks(parts, characters):
            yield pd.DataFrame({"chunk": [number], "texts": [_texts_packed(rows)]})

    return stored(docs.mapInPandas(send, "chunk long, texts binary"), "text-chunks")


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of the equal ranges of hashes begins in a sorted array, and the end."""
    edges = [(i << 64) // ranges for i in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(hashes, np.array(edges, np.uint64)), [len(hashes)]]).astype(np.int64)


def corpus_counts(chunks: DataFrame, ranges: int) -> DataFrame:
    """The corpus counts of every chunk's n-grams.

    A row is for one ``chunk``, n-gram ``size`` and ``range`` of hashes; ``tokens``
    and ``types`` are set in one row of each range and add up to those of the corpus.
    """

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for number, texts in (row for part in parts for row in zip(part["chunk"], part["texts"])):
            chunk, out = Chunk.of(*_texts_unpacked(texts)[1:]), []
            for size, hashes, counts in zip((1, 2), (chunk.words, chunk.pairs), chunk.own_counts()):
                cuts = _ranges(hashes, ranges)
                for i in np.flatnonzero(np.diff(cuts)).tolist():
                    own = hashes[cuts[i] : cuts[i + 1]]
                    gaps = np.diff(own, prepend=np.uint64(0))
                    out.append((number, size, i, _packed(gaps), _packed(counts[cuts[i] : cuts[i + 1]].astype("<u4"))))
            yield pd.DataFrame(out, columns=["chunk", "size", "range", "hashes", "counts"])

    def add_up(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk", ignore_index=True)
        hashes = [np.cumsum(_unpacked(h, "<u8"), dtype=np.uint64) for h in rows["hashes"]]
        counts = np.concatenate([_unpacked(c, "<u4") for c in rows["counts"]])
        different, place = np.unique(np.concatenate(hashes), return_inverse=True)
        total = np.bincount(place, counts, len(different)).astype("<u8")
        ends = np.cumsum([len(h) for h in hashes])
        back = [_packed(total[p]) for p in np.split(place, ends[:-1])]
        out = rows[["chunk", "size", "range"]].assign(totals=back, tokens=0, types=0)
        if key[0] == 1:
            out.loc[0, ["tokens", "types"]] = int(total.sum()), int((total > 0).sum())
        return out

    sent = chunks.mapInPandas(count, "chunk long, size int, range int, hashes binary, counts binary")
    return sent.groupBy("size", "range").applyInPandas(add_up, "chunk long, size int, range int, totals binary, tokens long, types long")


@dataclass
class Weights:
    """What the learned estimates count for."""

    word: float  # a word's own estimate, against the uniform one
    pair: np.ndarray  # the estimate given the context, for each level of its frequency


def _level(seen: np.ndarray) -> np.ndarray:
    """The bucket of a context that was seen so often."""
    return np.minimum((2 * np.log2(np.maximum(seen, 1))).astype(np.int64), _LEVELS - 1)


def _with_counts(chunks: DataFrame, counts: DataFrame, use: Callable, schema: str) -> DataFrame:
    """Bring the texts and the corpus counts of every chunk together and apply ``use`` to each."""

    def join(texts: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
        ids, plain, training = _texts_unpacked(texts["texts"][0])
        totals = totals.sort_values("range")
        word, pair = (np.concatenate([_unpacked(t, "<u8") for t in totals.loc[totals["size"] == k, "totals"]]).astype(np.int64) for k in (1, 2))
        return use(ids, Chunk.of(plain, training), word, pair)

    back = counts.select("chunk", "size", "range", "totals")
    return chunks.groupBy("chunk").cogroup(back.groupBy("chunk")).applyInPandas(join, schema)


def _weight(ratios: np.ndarray, counts: np.ndarray, rounds: int = 100) -> float:
    """The weight of an estimate whose likelihood is ``ratios`` times that of the other one."""
    weight = 0.5
    for _ in range(rounds):
        weight = float((counts * weight * ratios / (weight * ratios + 1 - weight)).sum() / counts.sum())
    return min(weight, 0.9999)  # what was never seen keeps some probability


def learn_weights(chunks: DataFrame, counts: DataFrame, tokens: int, types: int, documents: int) -> Weights:
    """Expectation-maximisation over the held-out counts of the whole corpus.

    The training documents of each chunk are predicted from the counts of
    the rest of the corpus.  The driver gets a histogram of likelihood ratios.
    """

    def ratios(_: np.ndarray, chunk: Chunk, word: np.ndarray, pair: np.ndarray) -> pd.DataFrame:
        own_word, own_pair = chunk.own_counts()
        word, pair, held = word - own_word, pair - own_pair, chunk.learned
        rest = tokens - int(held.sum())
        if not held.any() or not rest:
            return pd.DataFrame(columns=["level", "bin", "n"])
        first = chunk.context < 0
        seen = np.where(first, documents - int((first & held).sum()), word[chunk.context])[held]
        single = word[chunk.word[held]] / rest * (types + 1)
        double = pair[chunk.pair[held]] / np.maximum(seen, 1) * (types + 1) / (0.95 * single + 0.05)
        level = np.concatenate([np.full(len(single), -1), _level(seen)[seen > 0]])
        ratio = np.concatenate([single, double[seen > 0]])
        with np.errstate(divide="ignore"):
            bins = np.where(ratio > 0, np.round(_STEPS * np.log2(ratio)), -(10**6)).astype(np.int64)
        return pd.DataFrame({"level": level, "bin": bins}).value_counts().reset_index(name="n")

    found = _with_counts(chunks, counts, ratios, "level long, bin long, n long")
    table = found.groupBy("level", "bin").agg(F.sum("n").alias("n")).toPandas().sort_values(["level", "bin"])
    learned = {k: _weight(np.exp2(g["bin"].to_numpy(np.float64) / _STEPS), g["n"].to_numpy(np.float64)) for k, g in table.groupby("level")}
    known = sorted(k for k in learned if k >= 0)
    pair = np.interp(np.arange(_LEVELS), known, [learned[k] for k in known]) if known else np.zeros(_LEVELS)
    return Weights(learned.get(-1, 0.9), pair)


def score_texts(docs: DataFrame) -> DataFrame:
    """The log10 probability of every text, learned from the rows marked ``training``.

    ``docs`` has an integer ``doc_id``, ``text`` and the boolean ``training``; other
    columns are ignored.  Tokens are runs of anything but ASCII white space with A-Z
    lower-cased, then one end.  A null text counts as an empty one, which is just
    its end.  Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (single words with half a count
    added) and ``score``.  Repeated rows each count and get their row.
    """
    docs = docs.select("doc_id", "text", "training")
    size = docs.agg(F.sum(F.length("text")).alias("characters"), F.count("*").alias("n"), F.count_if("training").alias("training")).first()
    characters = min(max((size["characters"] or 0) // 32, 1), MOST_CHUNK)
    ranges = max(12, (size["characters"] or 0) // MOST_CHUNK)
    chunks = stored_chunks(docs, characters)
    counts = stored(corpus_counts(chunks, ranges), "ngram-counts")
    total = counts.agg(F.sum("tokens").alias("tokens"), F.sum("types").alias("types")).first()
    tokens, types, documents = total["tokens"] or 0, total["types"] or 0, size["training"]
    weights = learn_weights(chunks, counts, tokens, types, documents)

    def score(ids: np.ndarray, chunk: Chunk, word: np.ndarray, pair: np.ndarray) -> pd.DataFrame:
        count = word[chunk.word]
        seen = np.where(chunk.context < 0, documents, word[chunk.context])
        share = np.where(seen > 0, weights.pair[_level(seen)], 0.0)
        single = weights.word * count / max(tokens, 1) + (1 - weights.word if tokens else 1.0) / (types + 1)
        mixed = share * pair[chunk.pair] / np.maximum(seen, 1) + (1 - share) * single
        starts = np.cumsum(chunk.sizes) - chunk.sizes
        return pd.DataFrame({
            "doc_id": ids,
            "n_tokens": chunk.sizes,
            "n_known": np.add.reduceat((count > 0).astype(np.int64), starts),
            "train_tokens": tokens,
            "base_score": np.add.reduceat(np.log10((count + 0.5) / (tokens + 0.5 * (types + 1))), starts),
            "score": np.add.reduceat(np.log10(mixed), starts),
        })

    schema = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    return _with_counts(chunks, counts, score, schema)
