"""One job for each text operator, over the whole tables of a data folder.

Each takes the session and the folder.  Token ids come from the vocabulary
``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawstats.llm import (
    contamination,
    extraction,
    filter_audit,
    interpolation,
    language,
    neighbours,
    packing,
    quality,
    rules,
    simhash,
    tokens,
    urls,
)
from drawstats.llm.common import fold

#: Addresses known to be good or bad; the longest rule that fits an address decides.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page, without menus, adverts, comments and the like."""
    pages = _table(spark, sf_dir, "pages")
    return extraction.extract_text(pages, extraction.train(pages)).withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the documents is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = quality.train(docs.where(~held_out), _table(spark, sf_dir, "labels").where(~held_out))
    scores = quality.score(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to keep or block every page, by its address alone."""
    return urls.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint of every document and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of at most 2048 tokens."""
    docs, capacity = _table(spark, sf_dir, "documents"), packing.Capacity(tokens=2048)
    pieces = packing.pieces_of(docs, vocabulary(), capacity, with_ids=False)
    return packing.pack(pieces, packing.groups_for(docs), capacity)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The measures of every document and whether the adaptive quality rules keep it."""
    return rules.apply_rules(_table(spark, sf_dir, "documents"))


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document lie in passages of 13 words or more from the benchmark."""
    spans = contamination.shared_spans(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"), span=13)
    found = contamination.contamination(spans, share=20)
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The exact token count of every document and whether it exceeds 512 tokens."""
    counts = tokens.count_tokens(_table(spark, sf_dir, "documents"), vocabulary())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"))


def text_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability of every document under a model of four fifths of the corpus."""
    held_out = fold(F.col("doc_id"), 5) == 1
    scores = interpolation.score_texts(_table(spark, sf_dir, "documents").withColumn("training", ~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of the documents is held out of training."""
    docs = _table(spark, sf_dir, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = language.identify(docs, language.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove from every language, in each order they could run in."""
    return filter_audit.audit(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by the inner product of their 64-fold whole parts."""
    rows = _table(spark, sf_dir, "embeddings")
    vectors = rows.select(F.col("vec_id").alias("id"), neighbours.whole_vectors("embedding", scale=64).alias("vector"))
    found = neighbours.nearest(vectors, vectors.where("id % 20 = 0"), k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
