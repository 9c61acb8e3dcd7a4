"""Text normalization of winner places."""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawstats.functions.parsing import strip

# Connecting words of place names kept in lower case in the display style.
CONNECTING_WORDS = ["de", "da", "do", "dos"]


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode composed form (NFC), so decomposed accents compare equal.

    Spark has no Unicode normalization built in; this vectorized helper runs
    on Arrow batches.
    """
    return text.str.normalize("NFC")


def null_placeholder(text: Column) -> Column:
    """Null for empty text or the text NULL in any case."""
    return F.when((text == "") | (F.upper(text) == "NULL"), F.lit(None)).otherwise(text)


def place_key(text: Column) -> Column:
    """Stripped, composed, upper-cased place text; blanks and NULL as null."""
    return F.upper(null_placeholder(nfc(strip(text))))


def display_city(text: Column) -> Column:
    """Title case with lower-case connecting words after the first word."""
    t = F.initcap(F.lower(null_placeholder(nfc(strip(text)))))
    for word in CONNECTING_WORDS:
        t = F.regexp_replace(t, rf"(?<=\s){word.capitalize()}(?=\s|$)", word)
    return t


def display_state(text: Column) -> Column:
    """Stripped and upper-cased; empty text as null."""
    t = F.upper(strip(text))
    return F.when(t == "", F.lit(None)).otherwise(t)


def with_places(
    rows: DataFrame,
    city: Callable[[Column], Column],
    state: Callable[[Column], Column],
    corrections: DataFrame | None = None,
) -> DataFrame:
    """``rows`` with ``city`` and ``state`` normalized, each different place only once.

    ``corrections`` has misspelled cities as ``wrong`` and ``right``, both written in
    any way that normalizes to the same city; the first right name of a wrong one counts.
    """
    places = rows.select("city", "state").distinct()
    known = places.select(
        F.col("city").alias("_city"), F.col("state").alias("_state"), city(F.col("city")).alias("_c"), state(F.col("state")).alias("_s")
    )
    if corrections is not None:
        right = corrections.select(city(F.col("wrong")).alias("_c"), city(F.col("right")).alias("_right"))
        known = known.join(right.groupBy("_c").agg(F.min("_right").alias("_right")), "_c", "left")
        known = known.withColumn("_c", F.coalesce("_right", "_c"))
    same = F.col("city").eqNullSafe(F.col("_city")) & F.col("state").eqNullSafe(F.col("_state"))
    normal = {"city": F.col("_c").alias("city"), "state": F.col("_s").alias("state")}
    return rows.join(known, same).select([normal.get(c, c) for c in rows.columns])
