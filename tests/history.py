"""Build small history folders for tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from drawstats.sources.tables import SCHEMAS

BASE_DATE = dt.date(2021, 1, 4)


def draw_row(series_id, draw_id, items, winners_1=0, date=None, landed=None, batch=0):
    """A draws row with the tier columns filled in."""
    day = date if date is not None else BASE_DATE + dt.timedelta(days=int(draw_id))
    landed_at = landed if landed is not None else dt.datetime(2021, 1, 1) + dt.timedelta(hours=int(draw_id))
    return (
        series_id, draw_id, day, items, Decimal("1000.00"), winners_1, 1, 2, 3, 4,
        Decimal("10.00"), Decimal("1.00"), None, Decimal("0.10"), Decimal("0.01"),
        Decimal("5.00"), Decimal("6.00"), Decimal("7.00"), landed_at, batch,
    )


def series_row(series_id, universe_size=25, draw_size=15, source="store", weekdays="1,2,3,4,5,6",
               draw_time="20:00"):
    return (series_id, f"Series {series_id}", universe_size, draw_size, weekdays, draw_time, source, False)


def write_tables(spark, folder: str, **tables) -> str:
    """Write each named table (rows in schema order) as Parquet under ``folder``."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


# The golden draws: 1..15, 11..25, a mixed set, and 1..15 again.
GOLDEN_SETS = [
    list(range(1, 16)),
    list(range(11, 26)),
    [1, 2, 3, 5, 7, 8, 10, 12, 13, 14, 15, 18, 20, 24, 25],
    list(range(1, 16)),
]


def golden_history(spark, folder: str) -> str:
    draws = [draw_row(7, i + 1, items) for i, items in enumerate(GOLDEN_SETS)]
    return write_tables(spark, folder, draws=draws, series=[series_row(7)])
