"""How text filters interact: what each removes, alone and after others, in every order.

Each document's failed filters form a mask.  Masks are counted per part of the
corpus, and all orders of the filters are worked out from these few counts.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.llm.tries import mark_copies

#: The filters, in the order of their bits: few words, few different words, many capitals, symbols, copies.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_STEPS = "array<struct<filter_order: string, step: int, bit: int, before: int>>"


def failed_filters(text: str) -> int:
    """The bits of the filters A to D that ``text`` fails.  Words are cut at ASCII white space alone."""
    raw = text.encode()
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return (
        (len(words) < 200)
        | (100 * len(set(words)) < 50 * len(words)) << 1
        | (100 * capitals > 3 * len(text)) << 2
        | (len(raw.translate(None, b"#$%&*|")) < len(raw)) << 3
    )


def _all_steps() -> list[dict]:
    """Every step of every order, with the bit of its filter and those of the filters before it."""
    return [
        {"filter_order": "".join(order), "step": i + 1, "bit": 1 << FILTERS.index(letter), "before": sum(1 << FILTERS.index(x) for x in order[:i])}
        for order in permutations(FILTERS)
        for i, letter in enumerate(order)
    ]


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every step of every order, per ``part`` of the corpus.

    ``docs`` has ``doc_id``, ``lang`` and ``text``; ``labels`` has ``doc_id``, ``quality``
    and ``toxic``, and marks a document if any of its rows does.  A null language is the
    part of the empty name, and a null text is an empty one.  An empty table gives an
    empty result.  Returns, for each part and step:

    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail this filter, but were
    removed before), ``unique_fails`` (fail this filter alone), ``good_lost`` and
    ``toxic_lost`` among the removed, and ``shapley``: what the filter removes, summed
    over all orders.
    """
    marked = mark_copies(docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text"), failed_filters)
    mask = F.col("measured").bitwiseOR(F.col("copy").cast("long") * 16).alias("mask")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    counts = (
        marked.select("doc_id", "part", mask)
        .join(known, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    )
    steps = counts.select("*", F.inline(F.from_json(F.lit(json.dumps(_all_steps())), _STEPS)))
    fails = F.col("mask").bitwiseAND(F.col("bit")) != 0
    gone = F.col("mask").bitwiseAND(F.col("before")) != 0

    def total(condition: Column, of: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0)).cast("long")

    found = steps.groupBy("part", "filter_order", "step", "bit").agg(
        total(~gone & ~fails).alias("kept"),
        total(~gone & fails).alias("removed"),
        total(gone & fails).alias("redundant"),
        total(F.col("mask") == F.col("bit")).alias("unique_fails"),
        total(~gone & fails, "good").alias("good_lost"),
        total(~gone & fails, "toxic").alias("toxic_lost"),
    )
    shapley = found.groupBy("part", "bit").agg(F.sum("removed").alias("shapley"))
    return found.join(shapley, ["part", "bit"]).drop("bit")
