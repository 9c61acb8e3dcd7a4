"""Fixed schemas of the stored history and its raw feeds, and their readers.

Every reader passes an explicit schema, so no file is sampled to infer types
and a column that changes type fails loudly instead of drifting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

AMOUNT = T.DecimalType(18, 2)

# The prize-tier columns of a draw, in the order of the landed layouts.
WINNER_COLUMNS = [f"winners_{i}" for i in range(1, 6)]
PAYOUT_COLUMNS = [f"payout_{i}" for i in range(1, 6)]
POOL_COLUMNS = ["rollover_amount", "estimated_prize", "special_pool"]

DRAW_FIELDS = [
    T.StructField("series_id", T.LongType()),
    T.StructField("draw_id", T.LongType()),
    T.StructField("draw_date", T.DateType()),
    T.StructField("items", T.ArrayType(T.IntegerType())),
    T.StructField("revenue", AMOUNT),
    *[T.StructField(c, T.LongType()) for c in WINNER_COLUMNS],
    *[T.StructField(c, AMOUNT) for c in PAYOUT_COLUMNS],
    *[T.StructField(c, AMOUNT) for c in POOL_COLUMNS],
]

# A typed draw without load metadata: what parsers produce.
DRAW_VALUES = T.StructType(DRAW_FIELDS)

DRAWS = T.StructType(
    DRAW_FIELDS
    + [
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

WINNERS = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("draw_id", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
    ]
)

SERIES = T.StructType(
    [
        T.StructField("series_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("universe_size", T.IntegerType()),
        T.StructField("draw_size", T.IntegerType()),
        T.StructField("draw_weekdays", T.StringType()),
        T.StructField("draw_time", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("retired", T.BooleanType()),
    ]
)

RESULT_PAGES = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
    ]
)

DRAW_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

PACKED_SERIES = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("bits", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("active", T.BooleanType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

REFRESH_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("run_at", T.TimestampNTZType()),
        T.StructField("pages_fetched", T.IntegerType()),
        T.StructField("status", T.StringType()),
    ]
)

DELETION_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("draw_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("reason", T.StringType()),
    ]
)

BASKETS = T.StructType(
    [
        T.StructField("basket_id", T.LongType()),
        T.StructField("store_id", T.LongType()),
        T.StructField("basket_type", T.StringType()),
        T.StructField("basket_no", T.LongType()),
        T.StructField("items", T.ArrayType(T.IntegerType())),
    ]
)

#: Registered 0/1 series that follow an item of a stored series, or its top-tier award.
TRACKED_SERIES = T.StructType(
    [
        T.StructField("tracking_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("series_id", T.LongType()),
        T.StructField("item", T.IntegerType()),
        T.StructField("first_draw_id", T.LongType()),
        T.StructField("bits", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "draws": DRAWS,
    "winners": WINNERS,
    "series": SERIES,
    "result_pages": RESULT_PAGES,
    "draw_lines": DRAW_LINES,
    "packed_series": PACKED_SERIES,
    "refresh_runs": REFRESH_RUNS,
    "tracked_series": TRACKED_SERIES,
    "deletion_requests": DELETION_REQUESTS,
    "baskets": BASKETS,
}


#: The tables that a store may keep partitioned by series.
PARTITIONED = ("draws", "winners")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table of a history folder with its fixed schema.

    A table may be one file, a folder of files or partitioned by series.  A row
    without a draw id only keeps an emptied partition open, and is left out.
    """
    table = spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
    return table.select(SCHEMAS[name].fieldNames()).filter("draw_id is not null") if name in PARTITIONED else table


class History:
    """The tables of one history folder, read lazily with fixed schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)
