"""Packing of tokenized documents into training sequences by vector best-fit.

A sequence has three capacities: tokens, documents and attention cost (the sum
of squared piece lengths).  Pieces are placed from the longest to the shortest.
Each goes into the open sequence that has room in every dimension and fits best:
by the largest weighted dot product of demand and residual capacity, or by the
smallest weighted norm of what would be left.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import release_memory, stored
from drawstats.llm.tokens import encoded, ship_tokenizer, tokenizer_on_executor

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds.  No document or attention limit binds unless it is set."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"  # or "dot"


def pieces_of(
    docs: DataFrame, tokenizer_path: str, capacity: Capacity, end_id: int = 0, with_ids: bool = True, cached_words: int = 400_000
) -> DataFrame:
    """The token ids of every document, closed by ``end_id`` and cut to the capacity.

    Reads ``doc_id`` and ``text`` alone; a null text is an empty document of one
    token.  A document that exceeds the capacity is cut from its end, so that
    only its first piece may be shorter.  ``ids`` are unsigned 32-bit integers, and
    ``ids_crc32`` is their checksum; without ``with_ids`` only that is returned.
    A worker remembers the ids of up to twice ``cached_words`` words.
    """
    name, size = ship_tokenizer(docs.sparkSession, tokenizer_path), capacity.tokens
    end = np.array([end_id], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]

    def cut(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release_memory()
        tokenizer = tokenizer_on_executor(name, cached_words)
        for part in parts:
            rows = []
            for doc_id, found in zip(part["doc_id"], encoded(tokenizer, part["text"])):
                ids = b"".join([*found, end])
                total = len(ids) // 4
                starts = [0] if total <= size else [0, *range(total % size or size, total, size)]
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], total])):
                    own = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, crc32(own), own)[: len(columns)])
                if len(rows) >= 1_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    return docs.select("doc_id", "text").mapInPandas(cut, PIECE + ", ids binary" * with_ids)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence and its offset there.

    Open sequences with the same residual vector are alike, so the search runs
    over the different vectors, not over the sequences.
    """
    size = capacity.tokens
    documents = capacity.documents or size
    attention = capacity.attention or size * size
    full = np.array([size, documents, attention], np.float64)
    weights = np.array(capacity.weights)
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_bins: dict[tuple[int, int, int], list[int]] = {}
    table = np.zeros((1024, 3))  # the residual vectors of the open sequences
    slot: dict[tuple[int, int, int], int] = {}
    free: list[int] = list(range(1023, -1, -1))
    n = 0
    for at in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[at])
        if length > size or length * length > attention:
            raise ValueError(f"a piece of {length} tokens exceeds the capacity of a sequence")
        demand = np.array([length, 1, length * length], np.float64)
        left = table - demand
        if capacity.rule == "dot":
            value = -(table / full * (demand / full)) @ weights
        else:
            value = (left / full) ** 2 @ weights
        value[(left < 0).any(1)] = np.inf
        best = int(value.argmin())
        if value[best] < np.inf:
            key = tuple(table[best].astype(np.int64).tolist())
            bins = open_bins[key]
            chosen = bins.pop()
            if not bins:
                del open_bins[key]
                free.append(slot.pop(key))
                table[best] = 0
        else:
            key, chosen, n = (size, documents, attention), n, n + 1
        sequence[at], offset[at] = chosen, size - key[0]
        rest = (key[0] - length, key[1] - 1, key[2] - length * length)
        if min(rest) > 0:
            if rest not in open_bins:
                if not free:
                    free = list(range(2 * len(table) - 1, len(table) - 1, -1))
                    table = np.concatenate([table, np.zeros_like(table)])
                slot[rest] = free.pop()
                table[slot[rest]] = rest
            open_bins.setdefault(rest, []).append(chosen)
    return sequence, offset


def pack(pieces: DataFrame, groups: int, capacity: Capacity) -> DataFrame:
    """Place every piece; adds ``sequence_id`` and ``offset`` to its columns.

    ``pieces`` has ``doc_id``, ``piece``, ``length`` and any other columns.  They
    are dealt by a hash of document and piece into ``groups``, each packed on its
    own, so the work is spread and costs at most one badly filled sequence a
    group.  An empty table gives an empty result.
    """
    out = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long"

    def place(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["doc_id", "piece"], ignore_index=True)
        sequence, offset = best_fit(part["length"].to_numpy(np.int64), capacity)
        return part.drop(columns="packing_group").assign(sequence_id=(int(key[0]) << 32) + sequence, offset=offset)

    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    return pieces.withColumn("packing_group", group).groupBy("packing_group").applyInPandas(place, out)


def packed_ids(docs: DataFrame, tokenizer_path: str, capacity: Capacity) -> DataFrame:
    """The pieces of ``docs`` with their ``ids``, ``sequence_id`` and ``offset``.

    The pieces are written once.  Only their lengths go through the packing, and the
    ids join their places afterwards, so no task holds the ids of a whole group.
    """
    # The ids need memory of their own, so fewer words are remembered.
    pieces = stored(pieces_of(docs, tokenizer_path, capacity, cached_words=60_000).withColumn("row", F.monotonically_increasing_id()), "pieces")
    places = pack(pieces.select("row", "doc_id", "piece", "length"), groups_for(docs), capacity)
    return pieces.join(places.select("row", "sequence_id", "offset"), "row").drop("row")


def groups_for(docs: DataFrame, documents: int = 8_000) -> int:
    """How many groups to pack in, for about ``documents`` documents in each."""
    return -(-docs.count() // documents) or 1
