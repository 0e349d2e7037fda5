"""One job per named query of the training-data operators: job(spark, tables_dir) over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import byte_bpe, exact_dedup, html_extract, knn_join, near_dedup, packing, quality, sharding, substring_dedup, toxicity
from skytally.llm.frames import settle

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 24 equal ones, its slot there, and its shard once a 25th joins."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents").select("doc_id", "text"), "doc_id", [1.0] * SHARDS)
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    size = (F.octet_length(text) + F.lit(8)).cast("long")
    return placed.select(
        "doc_id", size.alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts but for the case of A-Z, and the document that stays."""
    return exact_dedup.exact_groups(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents linked by four-word shingle sets of similarity 0.8 or more."""
    return near_dedup.near_groups(_table(spark, tables_dir, "documents"), words=4)


def _file(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token pieces, packed into sequences of at most 2048 tokens."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _file("word_bpe_49k.json").decode())
    return packing.pack(settle(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))))


def byte_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-level token counts and digests of every document, and of the text decoded from them."""
    return byte_bpe.token_digests(_table(spark, tables_dir, "documents"), _file("byte_bpe_multi_50k.tiktoken"))


def _labels(spark: SparkSession, tables_dir: str, column: str, learned: Column) -> DataFrame:
    """Labels of those documents from which they may be learned."""
    return _table(spark, tables_dir, "labels").filter(learned).select("doc_id", F.col(column).alias("label")).dropna()


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the documents."""
    documents = _table(spark, tables_dir, "documents")
    model = toxicity.fit(documents, _labels(spark, tables_dir, "toxic", _remainder(5) != 0))
    found = toxicity.score(documents, model)
    return found.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from good documents of two thirds and from unlabelled ones."""
    documents = _table(spark, tables_dir, "documents")
    good = documents.select("doc_id", "text").join(_labels(spark, tables_dir, "quality", _remainder(3) != 1).filter("label = 1"), "doc_id")
    web = documents.join(_table(spark, tables_dir, "labels").select("doc_id"), "doc_id", "left_anti")
    found = quality.score(documents, quality.fit(good, web))
    return found.select("doc_id", (_remainder(3) == 1).alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_extract.extract(_table(spark, tables_dir, "pages"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector, the five others of highest inner product, components in 256ths."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = _table(spark, tables_dir, "embeddings").filter(usable)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    found = knn_join.top_k(vectors.select("vec_id", whole.alias("vector")), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumn("score", F.col("score").cast("long"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's words, less those in passages of 50 words that an earlier document holds."""
    return substring_dedup.remove_repeats(_table(spark, tables_dir, "documents"), window=50)
