"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept. All but
the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import exact_dedup, near_dedup, packing, substring_dedup, toxicity
from skytally.llm.frames import settle
from skytally.sources.tables import new_scratch_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without those that a classifier, learned from the labelled ones, calls toxic."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label")).dropna()
    model = toxicity.fit(docs, labels)
    return docs.filter(toxicity.score_of(F.col("text"), model) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group whose texts differ in the case of A-Z at most."""
    copies = exact_dedup.exact_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingle sets of similarity 0.8 or more."""
    copies = near_dedup.near_groups(docs).filter(~F.col("kept")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one holds, too."""
    others = tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars"))
    found = substring_dedup.remove_repeats(docs, with_text=True, keep=others)
    cut = found.withColumn("text", F.col("kept_text")).withColumn("n_chars", F.char_length("text").cast("long"))
    return cut.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents in pieces, each with its sequence of at most 2048 tokens and its place there."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = settle(packing.token_pieces(docs, file.read()))
    places = packing.pack(pieces.select("doc_id", "piece", "length")).drop("length")
    return pieces.join(places, ["doc_id", "piece"])


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to documents; each result is written as Parquet and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_scratch_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
