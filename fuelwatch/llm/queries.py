"""The corpus operators applied to whole tables; each query takes (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelwatch.llm import (byte_bpe, compression_quality, decontamination, html_text, licenses, quality_rules, simhash,
                           source_divergence, suffix_dedup, token_files, url_filters, warc)
from fuelwatch.session import new_job_dir

#: Host and path rules of the page filter.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def quality_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the rule cascade for every document."""
    return quality_rules.judge_quality(table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document keeps when passages of earlier documents are cut out."""
    cut = suffix_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return cut.select("doc_id", n_bytes.alias("n_bytes"), (n_bytes - F.octet_length("kept")).alias("n_removed"),
                      F.size("cut_starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicate_groups(table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = decontamination.scan_benchmark(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("item_ids").cast("array<string>")), ",")
    n_hit = F.size("hit_words").cast("long")
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return html_text.extract_pages(pages).withColumn("n_chars", F.char_length("text").cast("long"))


def compression_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = compression_quality.fit_quality(docs, table(spark, tables_dir, "labels"))
    return compression_quality.score_quality(docs, model).select(
        "doc_id", compression_quality.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= compression_quality.THRESHOLD).cast("int").alias("predicted"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encoded = byte_bpe.bpe_encode(table(spark, tables_dir, "documents"), decoded=True)
    return encoded.select(
        "doc_id", F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filters.judge_urls(table(spark, tables_dir, "pages"), rules)


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, and read each one's place and checksum back."""
    path = f"{new_job_dir(spark, 'tokens')}/ids"
    token_files.write_token_files(table(spark, tables_dir, "documents"), path)
    return token_files.token_positions(token_files.read_token_files(spark, path))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store all pages as web archives, and read back how each one is kept."""
    path = f"{new_job_dir(spark, 'archive')}/pages"
    warc.write_archive(table(spark, tables_dir, "pages"), path)
    number = lambda uri: F.substring_index(uri, ":", -1).cast("long")
    return warc.read_archive(spark, path, payload=False).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"))


def source_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the vocabulary of every source differs from other sources and from its language."""
    return source_divergence.audit_sources(table(spark, tables_dir, "documents"))
