"""Quality rules with thresholds that adapt to each language and source.

Every document gets a few measures of its whole text.  Mergeable quantile
sketches of these measures, one for each language and source, give the range of
usual values there; documents far outside it are dropped.  A source with few
documents in a language is judged by the merged sketches of the language.
Everything here is made of built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.llm.common import stored

_SPACE = r"[\x20\x09-\x0D]+"
#: Measures and the smallest difference from usual values that means anything.
SLACK = {"symbols_a_word": 0.05, "repeated_lines": 0.05, "repeated_words": 0.3, "word_length": 0.5}


def _windows(words: Column, n: Column) -> Column:
    """The hash and place of every 3-word window, sorted, so that equal windows stand together."""
    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(n - 2, F.lit(0))),
            lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("place")),
        )
    )


def measures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``source`` and the counts of every row of ``docs``.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` counts the
    lines with a word that equal an earlier one, and ``n_repeat_words`` the words
    in 3-word windows that occur twice or more.  A null text has no words.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", "lang", "source",
        F.filter(F.split(text, _SPACE), lambda w: w != "").alias("words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    ).withColumn("n", F.size("words"))
    rows = rows.select(
        "doc_id", "lang", "source", "n_symbols",
        F.col("n").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _windows(F.col("words"), F.col("n")).alias("windows"),
    )

    def same(x: Column, i: Column) -> Column:
        return F.coalesce(x["hash"] == F.get("windows", i)["hash"], F.lit(False))

    twice = F.filter("windows", lambda x, i: same(x, i + 1) | same(x, i - 1))
    # Windows with an equal neighbour, in text order: each covers three words, less what the next one covers too.
    rows = rows.withColumn("places", F.sort_array(F.transform(twice, lambda x: x["place"].cast("long"))))
    covered = F.aggregate(
        F.transform("places", lambda p, i: F.least(F.lit(3).cast("long"), F.coalesce(F.get("places", i + 1) - p, F.lit(3).cast("long")))),
        F.lit(0).cast("long"),
        lambda total, x: total + x,
    )
    return rows.withColumn("n_repeat_words", covered).drop("windows", "places")


def _shares() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "symbols_a_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / words,
        "repeated_words": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def thresholds(measured: DataFrame, high: float = 0.9, reach: float = 1.0, least: int = 200) -> DataFrame:
    """``lang``, ``source`` and the highest usual value of every measure.

    A limit is the group's ``high`` quantile plus ``reach`` times its distance from
    the median, and the measure's slack.  Groups of fewer than ``least`` documents take the limit
    of their language, from the merged sketches of all its sources.
    """
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(x.cast("double")).alias(m) for m, x in _shares().items()]
    )

    def limits(df: DataFrame) -> list[Column]:
        out = []
        for m, slack in SLACK.items():
            middle, upper = (F.kll_sketch_get_quantile_double(df[m], F.lit(q)) for q in (0.5, high))
            out.append((upper + reach * (upper - middle) + slack).alias(m))
        return out

    merged = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(m) for m in SLACK])
    own = sketches.select("lang", "source", "n", F.struct(*limits(sketches)).alias("own"))
    shared = merged.select("lang", F.struct(*limits(merged)).alias("shared"))
    chosen = F.when(F.col("n") >= least, F.col("own")).otherwise(F.col("shared"))
    return own.join(shared, "lang").select("lang", "source", chosen.alias("limit"))


def apply_rules(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5) -> DataFrame:
    """The measures of every row of ``docs``, with ``base_failed`` and ``kept``.

    Reads ``doc_id``, ``text``, ``lang`` and ``source``; a null language or source
    is one of its own.  ``base_failed`` marks texts of fewer than ``min_words``
    words or with more than ``max_repeated`` of them in repeated windows.  A
    document is kept if it has not failed so and no measure exceeds the limit of
    its language and source.  Repeated rows each count and get their row.
    """
    named = docs.select("doc_id", "text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    measured = stored(measures(named), "rule-measures")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    usual = F.lit(True)
    for m, x in _shares().items():
        usual &= x <= F.col(f"limit.{m}")
    return (
        measured.join(thresholds(measured), ["lang", "source"])
        .select(*measured.columns, failed.alias("base_failed"), (~failed & usual).alias("kept"))
        .drop("lang", "source")
    )
