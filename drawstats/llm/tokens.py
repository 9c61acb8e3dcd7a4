"""Exact token counts of every prefix of a text, by dynamic programming over its words.

A byte-level BPE tokenizer never joins what stands before a space that follows
a visible character with what comes after, so a text falls into stretches that
are encoded on their own.  The token count after each stretch is the count
before it plus the stretch's own, which is looked up for words seen before.
The table of these counts tells how many tokens a prefix has, and how much text
fits a budget, without encoding the text again: only the one word that the
prefix cuts is looked at.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

_CACHED_WORDS = 400_000
_TOGETHER = 500  # texts whose new words are encoded at once
_LATIN = re.compile("[\x00-\x1b -\x7e\xa1-\u017f]*")
# How byte-level vocabularies cut a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_STRETCH = re.compile(r"(?<=\S)(?= )")


def _word_encoder(described: dict, special: list[str]) -> Callable[[str], list[int]] | None:
    """A faster encoder of single words, if the ids of the vocabulary follow the order of its merges."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = described["model"]["vocab"]
    merged = [vocabulary[m.replace(" ", "") if isinstance(m, str) else "".join(m)] for m in described["model"]["merges"]]
    if merged != sorted(merged):
        return None
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


class WordTokenizer:
    """Encodes texts through a bounded cache of encoded words; the result is the library's own."""

    def __init__(self, path: str, cached_words: int = _CACHED_WORDS):
        self.cached_words = cached_words
        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        if type(self.library.pre_tokenizer).__name__ != "ByteLevel" or self.library.normalizer is not None:
            raise ValueError(f"{path} is no plain byte-level vocabulary")
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        self._special = [x["content"] for x in described["added_tokens"]]
        self._single = _word_encoder(described, self._special)
        self._line_end = self._single("\n")[0] if self._single else None
        self._words: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}  # the words that filled the cache before

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """As ``_encode``; words of Latin letters take a shorter way to the same ids.

        They are encoded together, one a line.  A line end is always a token of its own
        there, as these words have no white space but the one before them.
        """
        if self._single is None:
            return self._encode(words)
        special = any(x in "\n".join(words) for x in self._special)
        plain = [w[-1:] > " " and w.isprintable() and (w.isascii() or _LATIN.fullmatch(w) is not None) for w in words]
        if special:
            plain = [p and not any(x in w for x in self._special) for w, p in zip(words, plain)]
        ids = np.array(self._single("".join([f"{w}\n" for w, p in zip(words, plain) if p])), "<u4")
        ends, raw = np.flatnonzero(ids == self._line_end) * 4, ids.tobytes()
        together = iter([raw[start:end] for start, end in zip([0, *(ends + 4).tolist()], ends.tolist())])
        others = iter(self._encode([w for w, p in zip(words, plain) if not p]))
        return [next(together) if p else next(others) for p in plain]

    def stretches_of(self, texts: list[str]) -> list[list[bytes]]:
        """The ids of each text's stretches, 32 bits an id; joined, they are the text's encoding.

        Every word is looked up once, and the new ones of all texts are encoded together.
        """
        split = [text.split(" ") for text in texts]
        found = [list(map(self._words.get, words)) for words in split]
        heads, missing = {words[0] for words in split}, set()
        gaps = []  # where the words lie that have no ids yet
        for words, ids in zip(split, found):
            ids[0] = b""  # a first word has no space before it
            gaps.append([at for at, x in enumerate(ids) if x is None] if None in ids else [])
            missing.update([words[at] for at in gaps[-1]])
        if len(self._words) + len(missing) > self.cached_words:
            # Words that are not met again before the next time are forgotten then.
            self._earlier, self._words = self._words, {}
        new = {w: self._earlier[w] for w in missing if w in self._earlier}
        # White space at a word's end, or between two spaces, belongs to the next word's stretch.
        words = [w for w in missing if w and w not in new and not w[-1].isspace()]
        encoded_words = self._encode_words([*(" " + w for w in words), *heads])
        new.update(zip(words, encoded_words))
        first = dict(zip(heads, encoded_words[len(words) :]))
        self._words.update(new)
        out = []
        for text, words, ids, places in zip(texts, split, found, gaps):
            for at in places:
                ids[at] = new.get(words[at])
            if not text:
                out.append([])
            elif not words[0] or words[0][-1].isspace() or places and None in ids:
                out.append(self._encode(_STRETCH.split(text)))
            else:
                ids[0] = first[words[0]]
                out.append(ids)
        return out

    def learn(self, texts: list[str]) -> None:
        """Keep the ids of the words of ``texts``."""
        self.stretches_of(texts)

    def stretches(self, text: str) -> list[bytes]:
        """``stretches_of`` a single text."""
        return self.stretches_of([text])[0]

    def count(self, text: str) -> int:
        return len(self.library.encode(text, add_special_tokens=False).ids)


def prefix_tokens(tokenizer: WordTokenizer, text: str, counts: np.ndarray, chars: int) -> int:
    """How many tokens ``text[:chars]`` has, by the ``counts`` after each stretch."""
    start = 0
    for before, stretch in zip([0, *counts], _STRETCH.split(text)):
        if chars <= start + len(stretch):
            return int(before) + tokenizer.count(text[start:chars])
        start += len(stretch)
    return int(counts[-1]) if len(counts) else 0


def longest_within(tokenizer: WordTokenizer, text: str, counts: np.ndarray, budget: int) -> int:
    """The length in characters of the longest prefix of at most ``budget`` tokens."""
    stretches = _STRETCH.split(text)
    whole = int(np.searchsorted(counts, budget, side="right"))
    start = sum(map(len, stretches[:whole]))
    if whole == len(counts):
        return len(text)
    left = budget - (int(counts[whole - 1]) if whole else 0)
    cut = stretches[whole]
    return start + max(k for k in range(len(cut)) if tokenizer.count(cut[:k]) <= left)


_LOADED: dict[tuple[str, int], WordTokenizer] = {}


def tokenizer_on_executor(name: str, cached_words: int = _CACHED_WORDS) -> WordTokenizer:
    """The tokenizer shipped as ``name``, kept with its cache for the worker's later tasks."""
    if (name, cached_words) not in _LOADED:
        _LOADED[name, cached_words] = WordTokenizer(SparkFiles.get(name), cached_words)
    return _LOADED[name, cached_words]


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name to load it by."""
    spark.sparkContext.addFile(path)
    return path.rpartition("/")[2]


def encoded(tokenizer: WordTokenizer, texts: pd.Series) -> Iterator[list[bytes]]:
    """The stretches of each text; a null text counts as an empty one."""
    for at in range(0, len(texts), _TOGETHER):
        yield from tokenizer.stretches_of([t or "" for t in texts.iloc[at : at + _TOGETHER]])


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``prefix_counts`` for every row of ``docs``.

    Reads ``doc_id`` and ``text`` alone; a null text counts as an empty one.
    ``prefix_counts`` has the token count after each stretch as 32-bit integers,
    the table that ``prefix_tokens`` and ``longest_within`` read.
    """
    name = ship_tokenizer(docs.sparkSession, tokenizer_path)

    @F.pandas_udf("n_tokens long, prefix_counts binary")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tokenizer = tokenizer_on_executor(name)
        for texts in parts:
            rows = []
            for found in encoded(tokenizer, texts):
                table = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) // 4)
                rows.append((int(table[-1]) if len(table) else 0, table.astype("<i4").tobytes()))
            yield pd.DataFrame(rows, columns=["n_tokens", "prefix_counts"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), count("text").alias("t")).select("doc_id", "n_bytes", "t.*")
