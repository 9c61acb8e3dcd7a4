"""Column expressions that type raw text fields.

All parsing uses ``try_`` functions and anchored patterns, so dirty text
becomes null instead of failing the job under ANSI mode, and a field is only
accepted when its whole text has the expected form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"

# Accepted date layouts: (anchored pattern, Spark datetime format).
ISO_DATE = [(r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd")]
LANDED_DATES = ISO_DATE + [
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^\d{4}\.\d{2}\.\d{2}$", "yyyy.MM.dd"),
]
ANY_DATES = LANDED_DATES + [
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{2}\.\d{2}\.\d{4}$", "dd.MM.yyyy"),
]
DAY_FIRST = [(r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy")]


def strip(text: Column) -> Column:
    """Text without surrounding white space (spaces, tabs, CR, LF, VT, FF)."""
    return F.btrim(text, F.lit(" \t\r\n\x0b\f"))


def blank_to_null(text: Column) -> Column:
    """Stripped text, with empty text and '&nbsp' placeholders as null."""
    t = strip(text)
    return F.when((t == "") | t.rlike(r"^(&nbsp;?)+$"), F.lit(None)).otherwise(t)


def parse_date(text: Column, layouts=LANDED_DATES) -> Column:
    """A date in one of ``layouts``; impossible calendar dates give null."""
    t = strip(text)
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(layouts):
        out = F.when(t.rlike(pattern), F.try_to_date(t, fmt)).otherwise(out)
    return out


def parse_amount(text: Column, comma_decimal: bool = True) -> Column:
    """A money amount as decimal(18,2).

    With ``comma_decimal``, text holding a comma uses dots as thousands
    separators and the comma as the decimal mark (1.234,56); otherwise a dot
    is the decimal mark.  Without it, only plain decimal-point numbers parse.
    """
    t = strip(text)
    plain = F.when(t.rlike(r"^-?\d+(\.\d+)?$"), t)
    if not comma_decimal:
        return plain.try_cast(AMOUNT_TYPE)
    european = F.when(
        t.rlike(r"^-?\d{1,3}(\.\d{3})*(,\d+)?$") | t.rlike(r"^-?\d+(,\d+)?$"),
        F.translate(F.regexp_replace(t, r"\.", ""), ",", "."),
    )
    return F.when(t.contains(","), european).otherwise(plain).try_cast(AMOUNT_TYPE)


def parse_long(text: Column) -> Column:
    """An optionally signed, possibly zero-padded integer."""
    t = strip(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t).try_cast("bigint")
