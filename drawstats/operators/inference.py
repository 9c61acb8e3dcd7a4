"""Grouped hypothesis tests: one result row per key, many keys in one job.

Each test is an aggregation down to one row per key, followed by a p-value
computed on that reduced row.  Chi-square tails come from Commons Math on
the JVM; the exact binomial test runs in a pandas UDF over the reduced rows.

Goodness-of-fit tests compare a histogram of x = wait - r with the negative
binomial law of r hits at rate p (geometric for r = 1).  Cells run over
0..max(x), zero-filled; the last cell takes the whole upper tail for the
Pearson statistic, while the likelihood-ratio statistic uses untailed
expected counts over non-empty cells.  Probabilities are evaluated in log
space with closed forms that need no gamma function in SQL.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawstats.functions.special import binom_two_sided, chi2_upper_tail, clopper_pearson

ALPHA = 0.05


def _with_p_value(df: DataFrame, stat: str = "statistic", dof: str = "df") -> DataFrame:
    p = chi2_upper_tail(F.col(stat), F.col(dof))
    return df.withColumn("p_value", p).withColumn("reject", F.col("p_value") < ALPHA)


def pearson_uniformity(counts: DataFrame, keys: Sequence[str], count: str) -> DataFrame:
    """Chi-square test that the categories of each key are equally likely.

    ``counts`` has one row per (keys, category) with a positive count.
    Returns (keys, statistic, df, k, total) for keys with k >= 2.
    """
    keys = list(keys)
    per_key = counts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"), F.sum(count).cast("double").alias("total")
    )
    joined = counts.join(per_key, keys).withColumn("_e", F.col("total") / F.col("k"))
    stat = joined.groupBy(*keys).agg(
        F.sum(F.pow(F.col(count) - F.col("_e"), 2) / F.col("_e")).alias("statistic"),
        F.first("k").alias("k"),
    )
    return stat.filter(F.col("k") >= 2).withColumn("df", (F.col("k") - 1).cast("int"))


def uniformity(counts: DataFrame, keys: Sequence[str], count: str, factor: Column | None = None) -> DataFrame:
    """Pearson uniformity test with p-value; ``factor`` rescales the statistic."""
    stat = pearson_uniformity(counts, keys, count)
    if factor is not None:
        stat = stat.withColumn("statistic", F.col("statistic") * factor)
    return _with_p_value(stat)


def proportions(summary: DataFrame, keys: Sequence[str], p: Column | None = None) -> DataFrame:
    """Test that all rates x/n of a key are equal (pooled) or equal to ``p``.

    ``summary`` has (keys, x, n) per category and, when ``p`` is given, the
    column it refers to.  No continuity correction.  A rate of 0 or 1 leaves
    nothing to test, so the statistic is null.
    """
    keys = list(keys)
    if p is None:
        pooled = summary.groupBy(*keys).agg(
            (F.sum("x") / F.sum("n")).alias("_q"), F.count(F.lit(1)).alias("k")
        )
        rows = summary.join(pooled, keys).filter((F.col("_q") > 0) & (F.col("_q") < 1))
        dof = F.col("k") - 1
    else:
        rows = summary.withColumn("_q", p)
        rows = rows.withColumn("k", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
        dof = F.col("k")
    term = F.pow(F.col("x") - F.col("n") * F.col("_q"), 2) / (
        F.nullif(F.col("n") * F.col("_q") * (1 - F.col("_q")), F.lit(0.0))
    )
    stat = rows.groupBy(*keys).agg(F.sum(term).alias("statistic"), F.first(dof).alias("df"))
    stat = stat.filter(F.col("df") >= 1).withColumn("df", F.col("df").cast("int"))
    return _with_p_value(stat)


_BINOM = T.StructType(
    [
        T.StructField("p_value", T.DoubleType()),
        T.StructField("ci_low", T.DoubleType()),
        T.StructField("ci_high", T.DoubleType()),
    ]
)


@F.pandas_udf(_BINOM)
def _binomial(x: pd.Series, n: pd.Series, p: pd.Series) -> pd.DataFrame:
    xs, ns, ps = (s.to_numpy(dtype=float) for s in (x, n, p))
    low, high = clopper_pearson(xs, ns)
    return pd.DataFrame(
        {"p_value": binom_two_sided(xs, ns, ps), "ci_low": low, "ci_high": high}
    )


def binomial(summary: DataFrame, p: Column) -> DataFrame:
    """Exact two-sided binomial test and 95% interval for each (x, n) row."""
    out = summary.withColumn("_b", _binomial(F.col("x"), F.col("n"), p))
    return out.select("*", "_b.*").drop("_b").withColumn("reject", F.col("p_value") < ALPHA)


# A smaller expected share counts as this, so that a very long wait gives a huge statistic.
SMALLEST = 1e-280

# Largest order r the closed forms below are unrolled for by default.
MAX_ORDER = 8


def _log_choose_small(top: Column, small: Column, bound: int) -> Column:
    """log C(top, small) for an integer 0 <= small <= bound.

    Written as the sum of log((top - i + 1) / i) for i = 1..small, unrolled
    to ``bound`` terms so that it stays a plain, code-generated expression.
    """
    terms = [F.when(F.lit(i) <= small, F.log((top - i + 1) / i)).otherwise(0.0) for i in range(1, bound + 1)]
    total = F.lit(0.0)
    for t in terms:
        total = total + t
    return total


def nb_log_mass(x: Column, r: Column, p: Column, max_r: int = MAX_ORDER) -> Column:
    """log P(X = x) for failures X before the r-th success at rate p (r <= max_r)."""
    return (
        _log_choose_small(x + r - 1, r - 1, max_r - 1)
        + r * F.log(p)
        + x * F.log1p(-p)
    )


def nb_upper_tail(m: Column, r: Column, p: Column, max_r: int = MAX_ORDER) -> Column:
    """P(X >= m): fewer than r successes in the first m + r - 1 trials (r <= max_r)."""
    trials = m + r - 1
    total = F.lit(0.0)
    for j in range(max_r):
        term = F.exp(_log_choose_small(trials, F.lit(j), j) + j * F.log(p) + (trials - j) * F.log1p(-p))
        total = total + F.when(F.lit(j) <= r - 1, term).otherwise(0.0)
    return total


def goodness_of_fit(values: DataFrame, keys: Sequence[str], max_r: int = MAX_ORDER, times: Column | None = None) -> DataFrame:
    """Pearson and likelihood-ratio fit of x to a negative binomial law.

    ``values`` has (keys, x, r, p) with r and p constant per key and
    1 <= r <= max_r; a row stands for ``times`` values, if given.  Returns
    (keys, pearson, pearson_df, pearson_p, lr, lr_df, lr_p, reject, cells)
    for every key; p-values are null with fewer than 2 cells.
    """
    keys = list(keys)
    carried = [c for c in ("r", "p") if c not in keys]
    # As r and p are keys too, both uses below need the same columns and are counted once.
    counts = values.groupBy(*keys, *carried, "x").agg((F.count(F.lit(1)) if times is None else F.sum(times)).alias("o"))
    extent = counts.groupBy(*keys).agg(
        F.max("x").alias("_max"),
        F.sum("o").alias("_n"),
        *[F.first(c).alias(c) for c in carried],
        F.count(F.lit(1)).alias("_nonempty"),
    )
    # The expected counts of all cells from 0 to the largest x add up to n, so
    # the sum of (o - e)^2 / e over them is that of o^2 / e over the cells with
    # observations, less n.  Empty cells need no rows, however long a wait is.
    r = F.when(F.col("r") <= max_r, F.col("r")).otherwise(
        F.raise_error(F.lit(f"an order above {max_r} needs a larger max_r"))
    )
    p, x = F.col("p"), F.col("x")
    # The tail is a long expression, so it is worked out once per key and not beside every cell.
    tail = nb_upper_tail(F.col("_max"), r, p, max_r).alias("_tail")
    cells = counts.join(extent.select(*keys, "_max", "_n", "_nonempty", tail), keys)
    log_mass = nb_log_mass(x, r, p, max_r)
    expected = F.when(x == F.col("_max"), F.col("_tail")).otherwise(F.exp(log_mass))
    cells = cells.withColumn("_e", F.col("_n") * F.greatest(expected, F.lit(SMALLEST)))
    sums = cells.groupBy(*keys).agg(
        (F.sum(F.pow(F.col("o"), 2) / F.col("_e")) - F.first("_n")).alias("pearson"),
        F.sum(F.col("o") * (F.log(F.col("o") / F.col("_n")) - log_mass)).alias("_lr"),
        (F.first("_max") + 1).alias("cells"),
        F.first("_nonempty").alias("_nonempty"),
    )
    out = (
        sums.withColumn("lr", 2 * F.col("_lr"))
        .withColumn("pearson_df", (F.col("cells") - 1).cast("int"))
        .withColumn("lr_df", (F.col("_nonempty") - 1).cast("int"))
    )
    enough = F.col("cells") >= 2
    out = out.withColumn(
        "pearson_p", F.when(enough, chi2_upper_tail(F.col("pearson"), F.col("pearson_df")))
    ).withColumn("lr_p", F.when(enough & (F.col("lr_df") > 0), chi2_upper_tail(F.col("lr"), F.col("lr_df"))))
    out = out.withColumn("reject", F.col("pearson_p") < ALPHA)
    return out.select(
        *keys, "pearson", "pearson_df", "pearson_p", "lr", "lr_df", "lr_p", "reject", "cells"
    )


def kruskal_wallis(values: DataFrame, keys: Sequence[str], group: str, value: str) -> DataFrame:
    """Kruskal-Wallis H per key with mid-ranks and the tie correction.

    Ranks come from the per-key value histogram; groups only contribute
    their per-value counts, so raw rows are aggregated, never sorted.
    """
    keys = list(keys)
    per_group = values.groupBy(*keys, group, F.col(value).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    ties = per_group.groupBy(*keys, "_v").agg(F.sum("_c").alias("_t"))
    upto = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    ranks = ties.withColumn(
        "_mid", F.coalesce(F.sum("_t").over(upto), F.lit(0)) + (F.col("_t") + 1) / 2.0
    )
    tie_sum = ranks.groupBy(*keys).agg(
        F.sum(F.pow(F.col("_t").cast("double"), 3) - F.col("_t")).alias("_ties"),
        F.sum("_t").cast("double").alias("_n"),
    )
    sums = (
        per_group.join(ranks.select(*keys, "_v", "_mid"), [*keys, "_v"])
        .groupBy(*keys, group)
        .agg(F.sum(F.col("_c") * F.col("_mid")).alias("_r"), F.sum("_c").cast("double").alias("_ng"))
    )
    per_key = sums.groupBy(*keys).agg(
        F.sum(F.pow(F.col("_r"), 2) / F.col("_ng")).alias("_s"), F.count(F.lit(1)).alias("_groups")
    ).join(tie_sum, keys)
    n = F.col("_n")
    raw = 12.0 / (n * (n + 1)) * F.col("_s") - 3 * (n + 1)
    correction = 1 - F.col("_ties") / (F.pow(n, 3) - n)
    out = (
        per_key.filter(F.col("_groups") >= 2)
        .withColumn("statistic", F.when(correction > 0, raw / correction))
        .withColumn("df", (F.col("_groups") - 1).cast("int"))
    )
    return _with_p_value(out).select(*keys, "statistic", "df", "p_value", "reject")
