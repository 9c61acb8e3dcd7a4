"""The stored history as Parquet tables in one folder.

A store folder holds ``draws.parquet``, ``winners.parquet`` and
``series.parquet``, each a Parquet file or folder.  Appends add files to a
table through Spark's commit protocol, so a failed job leaves no partial
batch behind.  Rewrites (deletions) always go to a new folder and never
overwrite a path that the same job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.sources.tables import DRAWS, SCHEMAS, read_table, table_path


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def ensure_tables(spark: SparkSession, base: str, names=("draws", "winners", "series")) -> list[str]:
    """Create empty tables with their fixed schemas where absent; returns those made."""
    made = []
    for name in names:
        path = table_path(base, name)
        if not path_exists(spark, path):
            spark.createDataFrame([], SCHEMAS[name]).write.parquet(path)
            made.append(name)
    return made


def register_views(spark: SparkSession, base: str, occurrences: DataFrame) -> None:
    """Named views for ad hoc SQL over the store."""
    read_table(spark, base, "draws").createOrReplaceTempView("draws")
    read_table(spark, base, "winners").createOrReplaceTempView("winners")
    occurrences.createOrReplaceTempView("occurrences")


def append_draws(spark: SparkSession, store: str, new_draws: DataFrame, batch_id: int) -> None:
    """Append typed draws as one landed batch."""
    landed(spark, store, new_draws, batch_id).write.mode("append").parquet(table_path(store, "draws"))


def landed(spark: SparkSession, store: str, new_draws: DataFrame, batch_id: int) -> DataFrame:
    """``new_draws`` as stored rows that take precedence over all rows of ``store``."""
    latest = read_table(spark, store, "draws").agg(F.max("landed_at")).first()[0]
    at = F.greatest(F.localtimestamp(), F.lit(latest).cast("timestamp_ntz"))
    rows = new_draws.withColumn("landed_at", at).withColumn("batch_id", F.lit(batch_id).cast("long"))
    return rows.select(*DRAWS.fieldNames())


def append_winners(spark: SparkSession, store: str, winners: DataFrame) -> None:
    winners.select("series_id", "draw_id", "city", "state").write.mode("append").parquet(
        table_path(store, "winners")
    )


def append_absent(rows: DataFrame, path: str, key: tuple[str, ...]) -> None:
    """Append the rows whose ``key`` the table at ``path`` does not have yet."""
    spark = rows.sparkSession
    if path_exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select(*key), [*key], "left_anti").select(rows.columns)
    rows.write.mode("append").parquet(path)


def next_batch_id(spark: SparkSession, store: str) -> int:
    """One more than the largest stored batch id (0 for an empty store)."""
    row = read_table(spark, store, "draws").agg(F.max("batch_id")).first()
    return 0 if row[0] is None else int(row[0]) + 1


def write_table(df: DataFrame, base: str, name: str) -> None:
    df.write.mode("errorifexists").parquet(table_path(base, name))


def write_partitioned(df: DataFrame, base: str, name: str) -> None:
    """Write a new table with one folder per series."""
    df.write.partitionBy("series_id").parquet(table_path(base, name))


def replace_series(kept: DataFrame, touched: DataFrame, base: str, name: str) -> None:
    """Replace the partitions of the ``touched`` series by their ``kept`` rows; others stay as they are.

    A series that keeps no rows gets one without a draw id, as a partition is only
    replaced by rows of its own.
    """
    emptied = touched.join(kept.select("series_id").distinct(), "series_id", "left_anti")
    rows = kept.unionByName(emptied, allowMissingColumns=True)
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("series_id").parquet(table_path(base, name))
