"""From raw documents to token ids for language-model training.

    spark-submit --py-files fuelwatch.zip corpus_pipeline.py TABLES_DIR

The folder holds the tables `documents`, `labels` and `benchmark`. Each stage
reads what the one before it has written.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.llm import byte_bpe, compression_quality, decontamination, simhash, suffix_dedup
from fuelwatch.llm.columns import fresh_name
from fuelwatch.session import build_session, new_job_dir


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier takes for good ones.

    It learns from the labelled documents among those given.
    """
    model = compression_quality.fit_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    score = fresh_name(docs, "score")
    scored = compression_quality.score_quality(docs, model, score=score)
    return scored.where(F.col(score) >= compression_quality.THRESHOLD).drop(score)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-copies, the one with the least id."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds.

    A document that loses all of its text goes.
    """
    cut = suffix_dedup.remove_repeats(docs, rewrite=True).where("kept <> X'' or size(cut_starts) = 0")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, which decode to its text."""
    return byte_bpe.bpe_encode(docs).select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "token_ids", "token_ends")


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_texts),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; the last one's result is read from its files."""
    folder = new_job_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    run(build_session(), sys.argv[1]).selectExpr("count(*) as documents", "sum(n_tokens) as tokens").show()
