"""Ordinals, predecessors and running totals along a long ordered series.

A window partitioned by a series key puts the whole series in one task, and
one series may hold a third of all rows.  These helpers cut each series into
blocks of ``block`` consecutive order values, run the window inside each
block only, and carry what earlier blocks contribute (their row counts, their
last value, their flag totals) through a small per-block summary.  The
summary has one row per block, so even a window over a whole series of it
stays small, and no task ever holds more than one block of detail rows.

The order column must be a non-negative integer that is unique per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order values per block: bounds the rows one window task sorts.
DEFAULT_BLOCK = 1 << 14


def _block_col(order: str, block: int):
    # A product of values without nulls has none either, unlike a quotient, so joins on it filter no branch in its own way.
    return F.floor(F.col(order) * F.lit(1 / block)).cast("long")


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "pos",
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add ``out`` = 1, 2, ... per ``keys`` by ascending ``order``."""
    return link_rows(df, keys, order, ordinal=out, prev=None, block=block)


def link_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    ordinal: str | None = "ordinal",
    prev: str | None = "prev",
    flag: str | None = None,
    running: str | None = None,
    block: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Add per-key ordinal, previous order value and a running flag count.

    ``ordinal`` numbers rows 1, 2, ... by ``order``; ``prev`` is the order
    value of the previous row of the key, 0 for the first; ``running`` is the
    number of rows up to and including this one whose boolean ``flag`` is
    true.  Rows that come in blocks already, numbered along ``order`` in a
    column ``_blk``, keep them.
    """
    keys = list(keys)
    blk = "_blk"
    staged = df if blk in df.columns else df.withColumn(blk, _block_col(order, block))

    aggs = [F.count(F.lit(1)).alias("_n"), F.max(order).alias("_last")]
    if flag:
        aggs.append(F.sum(F.col(flag).cast("long")).alias("_f"))
    summary = staged.groupBy(*keys, blk).agg(*aggs)
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carried = [
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"),
        F.coalesce(F.max("_last").over(before), F.lit(0)).cast("long").alias("_prev_last"),
    ]
    if flag:
        carried.append(F.coalesce(F.sum("_f").over(before), F.lit(0)).alias("_f_off"))
    summary = summary.select(*keys, blk, *carried)

    inner = Window.partitionBy(*keys, blk).orderBy(order)
    out = staged.join(summary, [*keys, blk], "inner")
    if ordinal:
        out = out.withColumn(ordinal, (F.row_number().over(inner) + F.col("_off")).cast("long"))
    if prev:
        out = out.withColumn(
            prev, F.coalesce(F.lag(order, 1).over(inner), F.col("_prev_last")).cast("long")
        )
    if flag and running:
        upto = inner.rowsBetween(Window.unboundedPreceding, 0)
        out = out.withColumn(
            running, (F.sum(F.col(flag).cast("long")).over(upto) + F.col("_f_off")).cast("long")
        )
    return out.drop(blk, "_off", "_prev_last", "_f_off")


def running(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: dict[str, tuple[str, Column]],
    block: int = DEFAULT_BLOCK,
    inclusive: bool = True,
) -> DataFrame:
    """Add running sums, maxima and exclusive ors per ``keys``, up to and including each row.

    Without ``inclusive`` they cover the rows before each row only.
    ``out`` maps a new column to ``("sum", "max" or "xor", value)``.  A sum or
    exclusive or of no values is 0 and a maximum of none is null.
    """
    keys, blk = list(keys), "_blk"
    reduce = {"sum": F.sum, "max": F.max, "xor": F.bit_xor}
    staged = df.withColumn(blk, _block_col(order, block)).withColumns({f"_v_{name}": value for name, (_, value) in out.items()})
    summary = staged.groupBy(*keys, blk).agg(*[reduce[kind](f"_v_{name}").alias(f"_b_{name}") for name, (kind, _) in out.items()])
    before = Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, blk, *[reduce[kind](f"_b_{name}").over(before).alias(f"_c_{name}") for name, (kind, _) in out.items()])
    upto = Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    joined = staged.join(summary, [*keys, blk])
    for name, (kind, _) in out.items():
        here, carried = reduce[kind](f"_v_{name}").over(upto), F.col(f"_c_{name}")
        if kind == "max":
            total = F.greatest(here, carried)
        else:
            here, carried = F.coalesce(here, F.lit(0)), F.coalesce(carried, F.lit(0))
            total = here + carried if kind == "sum" else here.bitwiseXOR(carried)
        joined = joined.withColumn(name, total)
    return joined.select(*df.columns, *out)


def expand_range(df: DataFrame, first: Column, last: Column, out: str, chunk: int = 1 << 16) -> DataFrame:
    """One row for every integer from ``first`` to ``last``, both included, none if ``last`` is smaller.

    The range is cut into chunks first, so that no row ever holds all of a long one.
    """
    ranged = df.withColumns({"_first": first.cast("long"), "_last": last.cast("long")}).filter("_first <= _last")
    chunks = ranged.withColumn("_at", F.explode(F.sequence("_first", "_last", F.lit(chunk).cast("long"))))
    values = F.explode(F.sequence("_at", F.least(F.col("_at") + (chunk - 1), F.col("_last"))))
    return chunks.withColumn(out, values).drop("_first", "_last", "_at")
