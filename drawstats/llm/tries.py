"""Compressed text tries over ranges of texts, and what they tell about copies.

Texts are cut into ranges by adaptive prefixes: a sample of the texts is sorted,
and each range begins with the shortest prefix that tells a sampled text from the
one before it.  Where many texts begin alike the prefixes grow, so a common opening
is cut like any other.  The whole texts of a range are inserted into one compressed
trie, whose terminals hold the smallest id of each text.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HELD = 32 << 20  # characters of texts that a task holds before it passes them on
_ROWS = 5_000  # rows sent on together
_LAST = (1 << 63) - 1  # stands for a null id, which counts as the largest
_ROW = [("doc_id", pa.int64()), ("part", pa.string()), ("measured", pa.int64())]
_KEPT = pa.schema([*_ROW, ("text", pa.string()), ("place", pa.int32())])
_MARKED = pa.schema([*_ROW, ("copy", pa.bool_())])


class TextTrie:
    """A radix tree of texts.  ``insert`` gives each text's terminal, ``least[terminal]`` its smallest id."""

    def __init__(self) -> None:
        self._edges: list[dict[str, tuple[str, int]]] = [{}]  # of each node: first character -> label, node below
        self.least: list[int] = [_LAST]

    def _node(self) -> int:
        self._edges.append({})
        self.least.append(_LAST)
        return len(self.least) - 1

    def insert(self, text: str, name: int) -> int:
        node, at = 0, 0
        while at < len(text):
            edges = self._edges[node]
            found = edges.get(text[at])
            if found is None:
                below = self._node()
                edges[text[at]] = (text[at:], below)
                node = below
                break
            label, below = found
            if not text.startswith(label, at):
                shared = _shared(label, text[at : at + len(label)])
                middle = self._node()
                edges[text[at]] = (label[:shared], middle)
                self._edges[middle][label[shared]] = (label[shared:], below)
                label, below = label[:shared], middle
            node, at = below, at + len(label)
        self.least[node] = min(self.least[node], name)
        return node


def _shared(a: str, b: str) -> int:
    """The length of the longest common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


@dataclass
class _Held:
    """The texts that a task holds: their trie, each terminal's measure, and the rows."""

    trie: TextTrie = field(default_factory=TextTrie)
    measured: dict[int, int] = field(default_factory=dict)
    rows: list[tuple] = field(default_factory=list)
    chars: int = 0


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)


def separators(texts: DataFrame, rows: int, ranges: int, per_range: int = 8) -> list[str]:
    """At most ``ranges - 1`` prefixes, ascending, that cut ``texts`` into ranges of about equal size.

    ``texts`` has ``rows`` rows with ``doc_id`` and ``text``.  Some ``per_range``
    texts for each range are sampled by a hash of their ids and sorted in one task;
    only the prefixes reach the driver.
    """
    chosen = F.xxhash64("doc_id") <= F.lit(per_range * ranges / rows) * 2.0**64 - 2.0**63
    sample = texts.where(chosen).select("text").distinct()

    def shorten(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, seen = "", 0
        for part in parts:
            found = []
            for text in part["text"].to_pylist():
                seen += 1
                if seen % per_range == 0:
                    found.append(text[: _shared(before, text) + 1])
                before = text
            yield pa.record_batch([pa.array(found, pa.string())], names=["text"])

    cut = sample.repartition(1).sortWithinPartitions("text").mapInArrow(shorten, "text string")
    return sorted({r["text"] for r in cut.collect()} - {""})[: ranges - 1]


def mark_copies(docs: DataFrame, measure: Callable[[str], int], range_bytes: int = 32 << 20) -> DataFrame:
    """``doc_id``, ``part``, ``measured`` and ``copy`` for every row of ``docs``.

    ``docs`` has ``doc_id`` (long), ``part`` (string) and ``text``; a null text counts
    as an empty one.  ``copy`` tells whether a smaller id has the same text anywhere in
    the table; a null id counts as the largest, and rows that repeat an id are no copies
    of each other.  ``measured`` is what ``measure`` gives for the text.

    Every task first inserts its own texts into tries, so that a text with very many
    copies leaves it only once for every 32 million characters.  The tries of the ranges
    then hold what is left.  A range has about ``range_bytes`` of text, which one task
    holds in memory.
    """
    docs = docs.select("doc_id", "part", F.coalesce("text", F.lit("")).alias("text"))
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = -(-size // range_bytes) or 1
    starts = separators(docs, rows, ranges) if ranges > 1 else []

    def collapse(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Measure every text; only those with the smallest id so far keep their text."""
        held = _Held()
        for part in parts:
            for doc_id, of, text in zip(*(part[c].to_pylist() for c in ("doc_id", "part", "text"))):
                terminal = held.trie.insert(text, _LAST if doc_id is None else doc_id)
                if terminal not in held.measured:
                    held.measured[terminal] = measure(text)
                    held.chars += len(text)
                held.chars += 100
                held.rows.append((doc_id, of, terminal, text))
                if held.chars > _HELD:
                    yield from finished(held)
                    held = _Held()
        yield from finished(held)

    def finished(held: _Held) -> Iterator[pa.RecordBatch]:
        out = []
        for at, (doc_id, of, terminal, text) in enumerate(held.rows):
            first = held.trie.least[terminal] == (_LAST if doc_id is None else doc_id)
            # A known copy may go to any range, as its text is not looked at again.
            place = bisect_right(starts, text) if first else at % ranges
            out.append((doc_id, of, held.measured[terminal], text if first else None, place))
        for at in range(0, len(out), _ROWS):
            yield _batch(out[at : at + _ROWS], _KEPT)

    def resolve(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Flag the copies of one range by the smallest ids at its trie's terminals."""
        trie, rows = TextTrie(), []
        for part in parts:
            for doc_id, of, measured, text in zip(*(part[c].to_pylist() for c in _KEPT.names[:4])):
                key = _LAST if doc_id is None else doc_id
                rows.append((doc_id, of, measured, None if text is None else trie.insert(text, key)))
        for at in range(0, len(rows), _ROWS):
            some = rows[at : at + _ROWS]
            flags = [t is None or trie.least[t] < (_LAST if doc_id is None else doc_id) for doc_id, _, _, t in some]
            yield _batch([(*row[:3], flag) for row, flag in zip(some, flags)], _MARKED)

    kept = docs.mapInArrow(collapse, "doc_id long, part string, measured long, text string, place int")
    return kept.repartitionById(ranges, "place").mapInArrow(resolve, "doc_id long, part string, measured long, copy boolean")
