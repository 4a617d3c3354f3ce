"""Benchmark decontamination by word windows.

Windows of normalised benchmark words form a hash set. All document windows
are tested against a bitmap of its hashes, which is sent to every task. The few
that pass are joined with the windows themselves, so that only equal words
count as a hit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import ascii_lower, broadcast_if_small, fresh_name, let

WINDOW_WORDS = 10
#: Size of the bitmap of window hashes. A fuller one lets more windows through to the join.
BITMAP_BITS = 1 << 20


def letter_words(text: Column) -> Column:
    """Runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased first; null has none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def count_letter_words(text: Column) -> Column:
    """Number of `letter_words`, which is the same before lower-casing."""
    between = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), between), "")).cast("long")


def window_hash(words: Column, first: Column, length: int) -> Column:
    """Hash of the `length` words from place `first` on, counted from 0."""
    return F.xxhash64(*(F.get(words, first + k) for k in range(length)))


def window_text(words: Column, first: Column, length: Column | int) -> Column:
    """Those words themselves, joined by spaces."""
    return F.array_join(F.slice(words, first + 1, length), " ")


def hash_bitmap(hashes: DataFrame, bits: int) -> Column:
    """A constant array of `bits` bits, 64 to a number, with those of the hashes set."""
    place = hashes.select(F.pmod("hash", F.lit(bits)).cast("int").alias("place"))
    found = (place.groupBy(F.expr("place div 64").cast("int").alias("at"))
             .agg(F.bit_or(F.expr("shiftleft(1L, place % 64)")).alias("number")).collect())
    numbers = dict(found)
    return F.split(F.lit(",".join(str(numbers.get(i, 0)) for i in range(bits // 64))), ",").cast("array<bigint>")


def row_key(doc_id: Column, text: Column) -> Column:
    """Tells rows apart that differ in id or text."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("text"))


def find_hits(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
              item_id: str = "item_id", item_text: str = "text", window: int = WINDOW_WORDS,
              bits: int = BITMAP_BITS) -> DataFrame:
    """Documents that contain benchmark windows, one row per distinct id and text.

    A benchmark item of fewer than `window` words is one window of its own
    length; an item without words has none. Returns `row_key`, `hit_words`
    (places of the words inside a hit, from 1) and `item_ids` (those with a
    window in the document).
    """
    items = benchmark.select(F.col(item_id).alias("item"), letter_words(F.col(item_text)).alias("found"))
    items = items.withColumn("length", F.least(F.size("found"), F.lit(window))).where("length > 0")
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # 1 to `window`
    hashed = F.coalesce(*(F.when(F.col("length") == n, window_hash(F.col("found"), F.col("first"), n))
                          for n in lengths or [window]))
    known = (items.select("*", F.explode(F.sequence(F.lit(0), F.size("found") - F.col("length"))).alias("first"))
             .select("item", hashed.alias("hash"), window_text(F.col("found"), F.col("first"), F.col("length")).alias("words"))
             .groupBy("hash", "words").agg(F.collect_set("item").alias("items")))
    bitmap = hash_bitmap(known, bits)
    known = broadcast_if_small(known, F.octet_length("words") + 16 * F.size("items"))

    def candidates(words: Column, length: int) -> Column:
        """Windows whose hash has its bit set: first place, last place and words."""
        def listed(first: Column) -> Column:
            bit = F.pmod(window_hash(words, first, length), F.lit(bits))
            return F.getbit(F.get(bitmap, F.shiftright(bit, 6).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1

        places = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (length - 1), F.lit(0))), lambda _, i: i)
        return F.transform(F.filter(places, listed), lambda first: F.struct(
            (first + 1).alias("at"), (first + length).alias("last"), window_text(words, first, length).alias("words")))

    all_candidates = let(letter_words(F.col("text")),
                         lambda words: F.concat(*(candidates(words, n) for n in lengths or [window])))
    scanned = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
               .select(row_key(F.col("id"), F.col("text")).alias("row_key"), F.explode(all_candidates).alias("w"))
               .select("row_key", "w.*"))
    covered = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["last"])))
    return (scanned.join(known.drop("hash"), "words")
            .groupBy("row_key")
            .agg(F.collect_set(F.struct("at", "last")).alias("hits"), F.collect_set("items").alias("items"))
            .select("row_key", F.array_sort(F.array_distinct(covered)).alias("hit_words"),
                    F.array_distinct(F.flatten("items")).alias("item_ids")))


def scan_benchmark(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   window: int = WINDOW_WORDS) -> DataFrame:
    """Count benchmark words in every document.

    Returns one row per document, repeated rows included: `doc_id`, `n_words`,
    `hit_words` and `item_ids` (both empty for a clean document). Null and
    empty texts have no words.
    """
    hits = find_hits(docs, benchmark, doc_id, text, window=window)
    counted = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).select(
        "doc_id", row_key(F.col("doc_id"), F.col("text")).alias("doc_key"),
        count_letter_words(F.col("text")).alias("n_words"))
    return (counted.join(hits, F.col("doc_key").eqNullSafe(F.col("row_key")), "left")
            .select("doc_id", "n_words",
                    F.coalesce("hit_words", F.array().cast("array<int>")).alias("hit_words"),
                    F.coalesce("item_ids", F.array().cast(hits.schema["item_ids"].dataType)).alias("item_ids")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    key = fresh_name(docs, "row_key")
    hits = find_hits(docs, benchmark, doc_id, text, window=window).select(F.col("row_key").alias(key))
    keyed = docs.withColumn(key, row_key(docs[doc_id], docs[text]))
    return keyed.join(hits, keyed[key].eqNullSafe(hits[key]), "left_anti").drop(key)
