"""From raw documents to packed training sequences, one stored table after another.

Each stage takes the session, the documents that are left and the data folder,
and works on all of them.  All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm import contamination, language, packing, quality, simhash
from drawstats.llm.common import fold
from drawstats.llm.queries import vocabulary
from drawstats.session import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like no learned language."""
    models = language.train(docs.where(fold(F.col("doc_id"), 4) != 2))
    return docs.where(~language.predictor(spark, models)(F.col("text"))["rejected"])


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model takes for junk."""
    learned = fold(F.col("doc_id"), 5) != 0
    model = quality.train(docs.where(learned), spark.read.parquet(f"{sf_dir}/labels.parquet").where(learned))
    return docs.where(quality.scorer(model)(F.col("text")) >= 0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = simhash.near_duplicates(docs, shingle=3, max_bits=3).where("doc_id <> component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more comes from the benchmark."""
    spans = contamination.shared_spans(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), span=13)
    found = contamination.contamination(spans.where(F.size("hits") > 0), share=20).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and place their pieces in sequences of at most 2048 tokens."""
    return packing.packed_ids(docs, vocabulary(), packing.Capacity(tokens=2048))


STAGES = [
    ("language", identify_language),
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
