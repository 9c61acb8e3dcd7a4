"""Benchmark contamination by winnowed fingerprints.

Texts are sequences of lower-case words.  Of every ``WINDOW`` consecutive
word k-grams the one with the smallest hash is a fingerprint, so two texts that
share ``span`` words in a row share a fingerprint inside them.  Fingerprints of
documents are matched with those of the benchmark items, and each match is
extended in both directions for as long as the words agree.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import release_memory, stored

GRAM = 5
_SPACED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_PRIME = np.uint64(0x9E3779B97F4A7C15)
RESULT = "doc_id long, n_words long, hits array<struct<item_id:string,start:long,end:long>>"


def words_of(text: str | None) -> list[bytes]:
    """Runs of letters and digits, A-Z lower-cased; every non-ASCII character counts as a letter."""
    return (text or "").encode("utf-8", "replace").translate(_SPACED).split()


def gram_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A mixed hash of every ``k`` consecutive word hashes."""
    n = len(words) - k + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(k):
        out = (out + words[i : i + n]) * _PRIME
        out ^= out >> np.uint64(31)
    return out


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of every ``window`` hashes in a row (the last one among equals)."""
    n = len(hashes) - window + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, place = hashes[:n].copy(), np.arange(n)
    for i in range(1, window):
        other = hashes[i : i + n]
        lower = other <= best
        best[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + i
    return np.unique(place)


def _hashed(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


class Benchmark:
    """Fingerprints of benchmark items, each with its places."""

    def __init__(self, items: list[tuple[str, str | None]], span: int):
        self.span, self.texts = span, []
        places: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for name, text in items:
            words = words_of(text)
            if not words:
                continue
            self.texts.append((name, words))
            hashed = _hashed(words)
            # An item shorter than a span is looked for as a whole, so its only gram is all of it.
            k = GRAM if len(words) >= span else len(words)
            grams = gram_hashes(hashed, k)
            chosen = winnow(grams, span - GRAM + 1) if len(words) >= span else [0]
            for at in chosen:
                places[k if len(words) < span else 0][int(grams[at])].append((len(self.texts) - 1, int(at)))
        self.places = {k: dict(v) for k, v in places.items()}
        self.sorted = {k: np.array(sorted(v), np.uint64) for k, v in places.items()}

    def hits(self, words: list[bytes]) -> set[tuple[str, int, int]]:
        """Maximal ``(item, start, end)`` runs of words that the document shares with an item."""
        out: set[tuple[str, int, int]] = set()
        hashed = _hashed(words) if self.places else None
        for k, known in self.sorted.items():
            grams = gram_hashes(hashed, k or GRAM)
            at = np.arange(len(grams)) if k else winnow(grams, self.span - GRAM + 1)
            where = np.minimum(np.searchsorted(known, grams[at]), len(known) - 1)
            reached: dict[tuple[int, int], int] = {}
            for place in at[known[where] == grams[at]].tolist():
                for item, offset in self.places[k][int(grams[place])]:
                    if reached.get((item, place - offset), 0) > place:
                        continue  # inside a run that is already known
                    name, other = self.texts[item]
                    start, end = place, place
                    while end < len(words) and end - place + offset < len(other) and words[end] == other[end - place + offset]:
                        end += 1
                    while start and start - place + offset and words[start - 1] == other[start - 1 - place + offset]:
                        start -= 1
                    reached[item, place - offset] = end
                    if end - start >= min(self.span, len(other)):
                        out.add((name, start, end))
        return out


def _scan(docs: DataFrame, benchmark: Benchmark) -> tuple[DataFrame, Broadcast]:
    """The hits of every document, and the broadcast that they need until they are written."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)  # one block of bounded size

    def find(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        for part in parts:
            rows = []
            for doc_id, text in zip(part["doc_id"], part["text"]):
                words = words_of(text)
                rows.append((doc_id, len(words), sorted(shared.value.hits(words))))
            yield pd.DataFrame(rows, columns=["doc_id", "n_words", "hits"])

    return docs.select("doc_id", "text").mapInPandas(find, RESULT), shared


def shared_spans(docs: DataFrame, benchmark: DataFrame, span: int = 13, block_bytes: int = 32_000_000) -> DataFrame:
    """``doc_id``, ``n_words`` and the ``hits`` of every document.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id``
    and ``text``; other columns are ignored.  A hit is a maximal run of at least
    ``span`` words that the document shares with an item, or a whole item of
    fewer words: ``item_id`` as text, first word and the word after the last.
    Null texts have no words, items without words never occur, and repeated
    items each get their hits.  A benchmark of more than ``block_bytes`` of text
    is taken in several blocks, and the documents are read once for each.  Repeated
    documents each get their row.
    """
    if span < GRAM:
        raise ValueError(f"span must be {GRAM} or more")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    if blocks == 1:
        return _scan(docs, _benchmark(items, span))[0]
    # Rows are told apart by a stored number.  Each block's hits are written before the next block is loaded.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text"), "numbered-documents")
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        hits, shared = _scan(rows.select(F.col("row").alias("doc_id"), "text"), _benchmark(own, span))
        found.append(stored(hits.where(F.size("hits") > 0) if block else hits, "benchmark-hits"))
        shared.destroy()
    merged = reduce(DataFrame.union, found).groupBy("doc_id").agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list("hits")).alias("hits"))
    return merged.withColumnRenamed("doc_id", "row").join(rows.select("row", "doc_id"), "row").select("doc_id", "n_words", "hits")


def _benchmark(items: DataFrame, span: int) -> Benchmark:
    return Benchmark([(x.item_id, x.text) for x in items.collect()], span)


def contamination(spans: DataFrame, share: int = 20) -> DataFrame:
    """Each document's hit words, its items and the verdict.

    A document is contaminated if at least one in ``share`` of its words lies in
    a hit.  Returns ``doc_id``, ``n_words``, ``n_hit``, ``item_ids`` (sorted, each
    once) and ``contaminated``.
    """

    @F.pandas_udf("long")
    def covered(hits: pd.Series) -> pd.Series:
        return pd.Series([_covered(x) for x in hits], dtype="int64")

    return (
        spans.withColumn("n_hit", F.when(F.size("hits") > 0, covered("hits")).otherwise(F.lit(0).cast("long")))
        .withColumn("item_ids", F.array_sort(F.array_distinct("hits.item_id")))
        .select("doc_id", "n_words", "n_hit", "item_ids", ((F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
    )


def _covered(hits: list) -> int:
    total = reached = 0
    for start, end in sorted((x["start"], x["end"]) for x in hits):
        total += max(0, end - max(start, reached))
        reached = max(reached, end)
    return total
