"""Packed 0/1 strings of trial series, and their row form.

A packed series is one string whose character at position ``pos`` is '1' for
a hit.  Packing builds the string per block of positions from the sparse
hits, then joins the block strings in order, so no task ever collects more
than one block of hits; only the finished string, which is the output
itself, is one row.  Unpacking splits a string into one row per position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PACK_BLOCK = 1 << 16


def _block_string(hits: Column, lo: Column, hi: Column) -> Column:
    """The 0/1 text of positions lo..hi from the ascending hit positions."""
    gaps = F.transform(
        hits,
        lambda h, i: F.concat(
            F.repeat(
                F.lit("0"),
                (h - F.when(i == 0, lo - 1).otherwise(F.try_element_at(hits, i)) - 1).cast("int"),
            ),
            F.lit("1"),
        ),
    )
    tail = F.repeat(F.lit("0"), (hi - F.coalesce(F.try_element_at(hits, F.lit(-1)), lo - 1)).cast("int"))
    return F.concat(F.array_join(gaps, ""), tail)


def pack(
    hits: DataFrame,
    lengths: DataFrame,
    keys: Sequence[str],
    block: int = DEFAULT_PACK_BLOCK,
) -> DataFrame:
    """Pack sparse hits into strings.

    ``hits`` has (keys, pos); ``lengths`` has one row per packed string with
    (keys, length), where ``length`` is the number of trials.  Keys without
    hits give all-zero strings.
    """
    keys = list(keys)
    blk = F.floor((F.col("pos") - 1) / F.lit(block)).cast("long")
    per_block = hits.groupBy(*keys, blk.alias("_blk")).agg(
        F.sort_array(F.collect_list("pos")).alias("_hits")
    )
    blocks = lengths.select(
        *keys,
        "length",
        F.explode(
            F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / F.lit(block)).cast("long"))
        ).alias("_blk"),
    ).filter(F.col("length") > 0)
    lo = F.col("_blk") * block + 1
    hi = F.least(F.col("length"), (F.col("_blk") + 1) * block)
    text = blocks.join(per_block, [*keys, "_blk"], "left").select(
        *keys,
        "_blk",
        _block_string(F.coalesce(F.col("_hits"), F.array().cast("array<long>")), lo, hi).alias("_text"),
    )
    joined = text.groupBy(*keys).agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("_blk", "_text"))), lambda s: s["_text"]),
            "",
        ).alias("bits")
    )
    return lengths.join(joined, keys, "left").select(
        *keys, F.coalesce(F.col("bits"), F.lit("")).alias("bits")
    )


def describe(bits: Column) -> list[Column]:
    """Length, first 10 and last 10 characters of a packed string."""
    n = F.length(bits)
    return [
        n.cast("long").alias("length"),
        F.substring(bits, 1, 10).alias("head"),
        F.when(n <= 10, bits).otherwise(F.substring(bits, -10, 10)).alias("tail"),
    ]


def latest_registrations(packed: DataFrame) -> DataFrame:
    """Per label the registration with the latest time, ties to larger bits."""
    latest = packed.groupBy("label").agg(
        F.max_by(
            F.struct("bits", "note", "active", "registered_at"),
            F.struct("registered_at", "bits"),
        ).alias("r")
    )
    return latest.select("label", "r.*")


def rejection(bits: Column) -> Column:
    """Null for an accepted string, else 'empty' or 'bad_character'."""
    return F.when(bits == "", F.lit("empty")).when(~bits.rlike(r"\A[01]+\z"), F.lit("bad_character"))


def unpack(accepted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per character: (keys, pos, hit)."""
    return accepted.select(
        *keys, F.posexplode(F.split(F.col("bits"), "", -1)).alias("_i", "_c")
    ).select(*keys, (F.col("_i") + 1).cast("long").alias("pos"), (F.col("_c") == "1").alias("hit"))


def hit_positions(accepted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Positions of the '1' characters only: (keys, pos)."""
    return unpack(accepted, keys).filter("hit").drop("hit")
