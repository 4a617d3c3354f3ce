"""Rule-based quality filter: a short-circuit cascade in a measured order.

Each rule rejects a text on one fact about it. How long a rule takes and how
much it rejects is measured on a bounded sample; rules that reject most per
second come first, and a text that one rejects is not shown to the next.
The order changes the time taken, never the verdict.
"""

from __future__ import annotations

import string
import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import let, space_words

SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 1000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50


def repeat_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur twice or more.

    A window is a number that is a multiple of the word count, made from its
    hash, plus its place. Sorting these numbers puts equal windows side by
    side; comparing the words confirms them.
    """
    n = F.greatest(F.size(words), F.lit(1)).cast("long")
    at = lambda number: F.pmod(number, n).cast("int")
    word = lambda number, k: F.get(words, at(number) + k)

    def number(first: Column, i: Column) -> Column:
        half = F.shiftright(F.xxhash64(first, F.get(words, i + 1), F.get(words, i + 2)), 1)
        return half - F.pmod(half, n) + i

    def same(one: Column, other: Column) -> Column:
        close = (one - at(one)) == (other - at(other))
        return F.coalesce(close, F.lit(False)) & (word(one, 0) == word(other, 0)) & (
            word(one, 1) == word(other, 1)) & (word(one, 2) == word(other, 2))

    def places(numbers: Column) -> Column:
        repeated = F.filter(numbers, lambda one, i: same(one, F.get(numbers, i - 1)) | same(one, F.get(numbers, i + 1)))
        return F.transform(repeated, at)

    whole = F.greatest(F.size(words) - 2, F.lit(0))  # windows that have three words
    numbers = F.sort_array(F.transform(F.slice(words, 1, whole), number))
    return let(let(numbers, places), lambda found: F.when(F.size(found) == 0, 0).otherwise(F.size(F.array_distinct(
        F.concat(found, F.transform(found, lambda i: i + 1), F.transform(found, lambda i: i + 2))))))


def text_facts(text: Column) -> Column:
    """Counts over a whole text: words, their characters, symbols, repeated lines and words."""
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: F.trim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    return let(space_words(whole), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeat_words(words).cast("long").alias("n_repeat_words"),
    ))


def default_rules() -> dict[str, Column]:
    """Rules by name; each is true for a text that it rejects.

    They see the text as `text` and its counts as `facts`.
    """
    text, facts = F.col("text"), F.col("facts")
    size = F.greatest(F.length(text), F.lit(1))
    share_without = lambda letters: F.length(F.translate(text, letters, "")) / size
    n_words = F.greatest(facts["n_words"], F.lit(1))
    return {
        "many_symbols": facts["n_symbols"] > 0.1 * n_words,
        "many_repeated_lines": 3 * facts["n_dup_lines"] > F.size(F.split(text, "\n")),
        "odd_word_length": ~(facts["word_chars"] / n_words).between(2, 20),
        "mostly_capitals": share_without(string.ascii_uppercase) < 0.6,
        "shouting": share_without("!") < 0.97,
        "mostly_digits": share_without(string.digits) < 0.7,
    }


def measure_rules(sample: DataFrame, rules: Mapping[str, Column]) -> dict[str, tuple[float, float]]:
    """Seconds that each rule takes on the sample, and the share that it rejects."""
    measured = {}
    for name, rejects in rules.items():
        started = time.perf_counter()
        share = sample.agg(F.avg(F.coalesce(rejects, F.lit(False)).cast("double"))).first()[0] or 0.0
        measured[name] = (time.perf_counter() - started, share)
    return measured


def order_rules(measured: Mapping[str, tuple[float, float]]) -> list[str]:
    """Rule names by rejected share per second, highest first; ties by name."""
    return sorted(measured, key=lambda name: (-measured[name][1] / max(measured[name][0], 1e-6), name))


def judge_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  rules: Mapping[str, Column] | None = None, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Judge every whole text by the base checks and then by the cascade of rules.

    Base checks fail texts of fewer than 50 words or with over half of their
    words in repeated three-word windows; so null and empty texts fail. Returns one
    row per document, repeated rows included: the id, the five counts of
    `text_facts`, `base_failed` and `kept`.
    """
    rules = default_rules() if rules is None else rules
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    sample = texts.limit(sample_rows).withColumn("facts", text_facts(F.col("text"))).persist()
    sample.count()  # so that no rule is charged for making the sample
    order = order_rules(measure_rules(sample, rules))
    sample.unpersist()

    base_failed = (F.col("facts.n_words") < MIN_WORDS) | (
        100 * F.col("facts.n_repeat_words") > MAX_REPEAT_PERCENT * F.col("facts.n_words"))
    kept = F.when(F.col("base_failed"), False)
    for name in order:
        kept = kept.when(rules[name], False)
    return (texts.withColumn("facts", text_facts(F.col("text")))
            .withColumn("base_failed", base_failed)
            .select("doc_id", "facts.*", "base_failed", kept.otherwise(True).alias("kept")))
