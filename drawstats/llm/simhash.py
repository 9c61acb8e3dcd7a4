"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A 64-bit fingerprint is split into a ring of four 16-bit segments.  If two
fingerprints differ in at most ``t`` bits, then somewhere on the ring a chain
of segments starts whose first ``l`` segments differ in at most ``l * t / 4``
bits together, for every ``l``.  With ``t`` of 3, the chain's first segment is
equal, the first two differ in one bit at most and the first three in two.
The equal segment, with whichever half of the next segment has no differing
bit, makes the join key; the rest of the chain is checked before the full
Hamming distance is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored
from drawstats.llm.components import connected_components

SEGMENTS = 4
SEGMENT_BITS = 16


def fingerprint_of(text: str | None, shingle: int) -> int:
    """The SimHash of one text as a signed 64-bit integer; 0 where it has no words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    if len(words) < shingle:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        n = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
        n = len(words) - shingle + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):  # a very long text never unpacks all its bits at once
        block = hashes[at : at + 65_536].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fp`` of every document."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fp"))


def _segment(fp: Column, i: int) -> Column:
    return F.shiftrightunsigned(fp, SEGMENT_BITS * (i % SEGMENTS)).bitwiseAND(F.lit(0xFFFF))


def _chain_keys(fp: Column) -> Column:
    """One key for each ring position and each half of the segment after it."""
    keys = []
    for i in range(SEGMENTS):
        for half in (0, 1):
            rest = F.shiftrightunsigned(_segment(fp, i + 1), 8 * half).bitwiseAND(F.lit(0xFF))
            keys.append(
                F.lit((2 * i + half) << 24)
                .bitwiseOR(F.shiftleft(_segment(fp, i), 8))
                .bitwiseOR(rest)
            )
    return F.array(*keys)


def near_pairs(fps: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct fingerprints ``fp`` at ``max_bits`` differing bits or fewer."""
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be from 0 to {SEGMENTS - 1}")
    keyed = fps.select("fp", F.explode(_chain_keys(F.col("fp"))).alias("key"))
    left, right = keyed.withColumnRenamed("fp", "a"), keyed.withColumnRenamed("fp", "b")
    diff = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(False)
    for i in range(SEGMENTS):
        differing = [F.bit_count(_segment(diff, i + j)) for j in range(3)]
        chain |= (
            (F.shiftright("key", 25) == i)
            & (differing[0] + differing[1] <= 2 * max_bits // SEGMENTS)
            & (differing[0] + differing[1] + differing[2] <= 3 * max_bits // SEGMENTS)
        )
    near = (F.col("a") < F.col("b")) & chain & (F.bit_count(diff) <= max_bits)
    return left.join(right, "key").where(near).select("a", "b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    Reads ``doc_id`` and ``text``; other columns are ignored.  Returns one row
    per input row: ``doc_id``, ``fp`` and ``component_id``, the smallest
    ``doc_id`` reachable over links, the document's own included.  Null, empty
    and blank texts share the fingerprint 0, and a text of fewer words than a
    shingle is one shingle.  Equal fingerprints are joined once through their
    smallest ``doc_id``, so a group of copies of any size costs one row.
    """
    prints = stored(fingerprints(docs, shingle), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "distinct-fingerprints")
    pairs = near_pairs(distinct, max_bits)
    edges = pairs.join(distinct.select(F.col("fp").alias("a"), F.col("rep").alias("u")), "a").join(
        distinct.select(F.col("fp").alias("b"), F.col("rep").alias("v")), "b"
    )
    linked = connected_components(edges.select("u", "v"))
    classes = distinct.join(linked.withColumnRenamed("node", "rep"), "rep", "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id")
    )
    return prints.join(classes, "fp").select("doc_id", "fp", "component_id")
