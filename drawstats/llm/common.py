"""Small helpers shared by the text operators."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drawstats.session import scratch_path


def fold(doc_id: Column, folds: int) -> Column:
    """A document's stable fold: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later branches then read the table instead of computing it again, and a
    lost executor costs no more than its own unfinished tasks.  The files stay
    until the checkpoint folder is cleaned, as a lazy result may still need them.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_share(key: Column, share: Column) -> Column:
    """Whether the hash of ``key`` falls in the lowest ``share`` of all hashes, however small that is."""
    # Hashes are spread evenly from -2^63 to 2^63.
    return F.xxhash64(key) <= share * 2.0**64 - 2.0**63


def bounded_sample(df: DataFrame, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of ``df`` chosen by a hash of ``key``, or all of them if fewer.

    The choice depends on keys alone, so a rerun or a retried task picks the same rows.
    """
    total = df.count()
    return df if total <= rows else df.where(in_share(key, F.lit(rows / total)))


def bounded_sample_of_each(df: DataFrame, group: str, key: Column, rows: int) -> DataFrame:
    """About ``rows`` rows of every ``group`` of ``df``, or all of a group that has no more.

    Groups are few, as their sizes go to every task.  The choice depends on keys and sizes alone.
    """
    sizes = df.groupBy(group).agg(F.count("*").alias("_size"))
    return df.join(F.broadcast(sizes), group).where(in_share(key, F.lit(rows) / F.col("_size"))).select(df.columns)


def release_memory() -> None:
    """Give memory that earlier tasks freed back to the system.

    Spark keeps Python workers for later stages, and what they freed would still count as theirs.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)
