"""How far the vocabulary of each source differs from that of its language and of other sources.

Only terms of several documents count, and most distinct terms of a large corpus
are rare: names, numbers, broken words. They are dropped early, by their
prefixes. A prefix found in too few documents can't begin a frequent
term, so its terms go before any longer text is compared. The prefixes grow
level by level until whole terms remain.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelwatch.llm.byte_bpe import text_batches
from fuelwatch.llm.columns import broadcast_if_small
from fuelwatch.session import new_job_dir

#: Lengths in bytes of the prefixes compared before whole terms.
PREFIX_BYTES = (3, 6)
LEAST_DOCS = 3
TOP_TERMS = 200
#: Shares are counted in billionths.
SCALE = 1_000_000_000
#: Text counted together before its counts are handed on.
CHUNK_CHARS = 32 << 20
#: Counted terms compared in one task, and shares compared at one time in it.
BLOCK_ROWS = 1 << 18
DENSE_CELLS = 1 << 20

#: Lower-cases A-Z and puts a space for every other ASCII character that is no letter.
LETTERS = bytes(ord(chr(b).lower()) if chr(b) in string.ascii_letters else b if b > 0x7F else 0x20 for b in range(256))

COUNTS = "size int, lang string, term binary, docs bigint, sources array<string>, counts array<bigint>"


def summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys and the sum of each value over them."""
    number, distinct = pd.factorize(keys)
    return distinct, *(np.bincount(number, v, len(distinct)).astype(np.int64) for v in values)


class Tally:
    """Occurrences and documents of words in groups (numbers below 2^31), added up batch by batch."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, group: np.ndarray, words: np.ndarray, word: np.ndarray, n: np.ndarray) -> None:
        """Add documents' words: the group, place in `words` and occurrences of each."""
        known = np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words], np.int64)
        self.parts.append(summed(group << 32 | known[word], n, np.ones(len(n))))

    def total(self) -> tuple[np.ndarray, ...]:
        """Group, number of the word, occurrences and documents, by group and word."""
        keys, n, docs = summed(*map(np.concatenate, zip(*self.parts)))
        order = np.argsort(keys)
        return keys[order] >> 32, keys[order] & 0xFFFFFFFF, n[order], docs[order]


class ChunkCounts:
    """Counts of terms and of prefixes over a part of the documents."""

    def __init__(self, prefix_bytes: tuple[int, ...]):
        self.langs: dict[str, int] = {}
        self.sources: dict[str, int] = {}
        self.tallies = {size: Tally() for size in (*prefix_bytes, None)}
        self.chars = 0

    def add(self, langs: list[str], sources: list[str], texts: list[str]) -> None:
        self.chars += sum(map(len, texts))
        lang, source = (np.array([seen.setdefault(v, len(seen)) for v in values], np.int64)
                        for seen, values in ((self.langs, langs), (self.sources, sources)))
        found = [text.encode().translate(LETTERS).split() for text in texts]
        every = np.empty(sum(map(len, found)), object)
        every[:] = [word for words in found for word in words]
        if not len(every):
            return
        codes, terms = pd.factorize(every)
        doc = np.repeat(np.arange(len(texts)), [len(words) for words in found])
        pairs, n = summed(doc * len(terms) + codes, np.ones(len(codes)))
        doc, term = np.divmod(pairs, len(terms))
        for size, tally in self.tallies.items():
            if size is None:
                tally.add(source[doc] << 16 | lang[doc], terms, term, n)
                continue
            begins = np.empty(len(terms), object)
            begins[:] = [word[:size] for word in terms]
            begin, words = pd.factorize(begins)
            # A document counts once for each prefix.
            in_doc = np.divmod(pd.unique(doc * len(words) + begin[term]), len(words))
            tally.add(lang[in_doc[0]], words, in_doc[1], np.ones(len(in_doc[0])))

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The counts as rows of `COUNTS`: a row for each prefix, and one without a size for each term."""
        langs, sources = pa.array(list(self.langs), pa.string()), pa.array(list(self.sources), pa.string())
        for size, tally in self.tallies.items():
            if not tally.parts:
                continue
            group, word, n, docs = tally.total()
            lists = [None, None]
            if size is None:
                order = np.lexsort((word, group & 0xFFFF))
                group, word, n, docs = (v[order] for v in (group, word, n, docs))
                lang = group & 0xFFFF
                first = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(lang) != 0)))
                offsets = pa.array(np.append(first, len(word)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, v) for v in (sources.take(pa.array(group >> 16)), pa.array(n))]
                docs, group, word = np.add.reduceat(docs, first), lang[first], word[first]
            names = pa.array(list(tally.numbers), pa.binary())
            empty = [pa.nulls(len(word), pa.list_(kind)) for kind in (pa.string(), pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array([size] * len(word), pa.int32()), langs.take(pa.array(group)), names.take(pa.array(word)), pa.array(docs),
                 *(made if made is not None else none for made, none in zip(lists, empty))],
                [column.split()[0] for column in COUNTS.split(", ")])


def count_terms(docs: DataFrame, prefix_bytes: tuple[int, ...]) -> DataFrame:
    """Counts of terms and prefixes of the documents (lang, source, text), summed up within parts of them."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = ChunkCounts(prefix_bytes)
        for batch in batches:
            langs, sources = (batch.column(i).to_pylist() for i in (0, 1))
            for first, texts in text_batches(batch.column(2)):
                rows = slice(first, first + len(texts))
                chunk.add(langs[rows], sources[rows], texts)
                if chunk.chars > CHUNK_CHARS or max(len(chunk.langs), len(chunk.sources)) > 1 << 15:
                    yield from chunk.batches()
                    chunk = ChunkCounts(prefix_bytes)
        yield from chunk.batches()

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS)


def drop_rare_prefixes(counts: DataFrame, least_docs: int, prefix_bytes: tuple[int, ...]) -> DataFrame:
    """The terms whose prefixes are all found in at least so many documents of their language."""
    longer = counts
    for size in prefix_bytes:
        frequent = (longer.where(F.col("size") == size).groupBy("lang", F.col("term").alias("begin"))
                    .agg(F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).select("lang", "begin").checkpoint())
        frequent = broadcast_if_small(frequent, F.octet_length("lang") + F.octet_length("begin"))
        longer = (counts.where(F.col("size").isNull() | (F.col("size") > size))
                  .withColumn("begin", F.substring("term", 1, size))
                  .join(frequent, ["lang", "begin"], "left_semi").drop("begin"))
    return longer.where(F.col("size").isNull())


def flat_lists(rows: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Row, source and count of every entry in the rows' lists."""
    sources, counts = (rows[name].combine_chunks() for name in ("sources", "counts"))
    return np.repeat(np.arange(len(rows)), pc.list_value_length(sources)), sources.flatten(), counts.flatten().to_numpy()


def keep_frequent_terms(least_docs: int):
    """A function that adds up the counts of a language's terms and keeps those in enough documents."""
    def keep(key: tuple, rows: pa.Table) -> pa.Table:
        terms = rows["term"].combine_chunks().dictionary_encode()
        number = terms.indices.to_numpy()
        frequent = np.bincount(number, rows["docs"].to_numpy()) >= least_docs
        row, source, n = flat_lists(rows)
        source = source.dictionary_encode()
        size = max(len(source.dictionary), 1)
        cells, n = summed(number[row] * size + source.indices.to_numpy(), n)
        order = np.argsort(cells)
        order = order[frequent[cells[order] // size]]
        term, source_no = np.divmod(cells[order], size)
        first = np.flatnonzero(np.diff(term, prepend=-1))
        offsets = pa.array(np.append(first, len(term)), pa.int32())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(first), pa.string()), "block": pa.array([key[1].as_py()] * len(first), pa.int64()),
                         "term": terms.dictionary.take(pa.array(term[first])),
                         "sources": pa.ListArray.from_arrays(offsets, source.dictionary.take(pa.array(source_no))),
                         "counts": pa.ListArray.from_arrays(offsets, pa.array(n[order]))})

    return keep


def share(n: np.ndarray, total: np.ndarray | int) -> np.ndarray:
    """Smoothed shares of a total in billionths, at least 1; exact for any counts."""
    if n.size and n.max() >= (1 << 63) // SCALE - 1:
        return (1 + SCALE * (n.astype(object) + 1) // total).astype(np.int64)
    return 1 + SCALE * (n + 1) // total


def compare_block(top: int):
    """A function that compares all sources of a language over some of its terms."""
    def compare(key: tuple, rows: pa.Table, groups: pa.Table) -> pa.Table:
        names, totals = groups["source"].combine_chunks(), groups["total"].to_numpy()
        sums, found = np.zeros((len(names), len(names)), np.int64), []
        if len(rows):
            rows = rows.sort_by("term")
            row, source, n = flat_lists(rows)
            source = pc.index_in(source, names).to_numpy()
            kept, in_lang = groups["terms"][0].as_py(), int(totals.sum())
            step = max(DENSE_CELLS // len(names), 1)
            for first in range(0, len(rows), step):
                low, high = np.searchsorted(row, [first, first + step])
                counts = np.zeros((min(step, len(rows) - first), len(names)), np.int64)
                counts[row[low:high] - first, source[low:high]] = n[low:high]
                shares, whole = share(counts, totals + kept), share(counts.sum(axis=1), in_lang + kept)
                for i in range(len(names)):
                    apart = shares[:, i, None] - shares
                    sums[i] += (apart * apart // shares).sum(axis=0)
                    above = np.flatnonzero((counts[:, i] > 0) & (shares[:, i] > whole))
                    value = (shares[above, i] - whole[above]) ** 2 // whole[above]
                    best = np.argsort(-value, kind="stable")[:top]  # terms are in order already
                    found.append((np.full(len(best), i), first + above[best], value[best]))
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        source, term, value = map(np.concatenate, zip(*found)) if found else [np.zeros(0, np.int64)] * 3
        items = [names.take(pa.array(other)), rows["term"].combine_chunks().take(pa.array(term)).cast(pa.string())]
        return pa.table({"lang": pa.array([key[0].as_py()] * (len(one) + len(term)), pa.string()),
                         "source": names.take(pa.array(np.append(one, source))),
                         "part": pa.array(["pair"] * len(one) + ["term"] * len(term), pa.string()),
                         "item": pa.concat_arrays(items), "value": pa.array(np.append(sums[one, other], value))})

    return compare


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                  least_docs: int = LEAST_DOCS, top: int = TOP_TERMS,
                  prefix_bytes: tuple[int, ...] = PREFIX_BYTES) -> DataFrame:
    """Compare the term shares of every source with those of the other sources and of the whole language.

    Terms are stretches of letters and characters beyond ASCII; only A-Z is lower-cased. A language keeps
    the terms found in at least `least_docs` of its documents (rows). The difference of a share p from
    a share q is the whole part of (p - q)^2 / q, in billionths. Returns lang, source, part, item, value, rank:

    * part `pair`: for each other source of the language, the differences from it summed over all kept terms;
    * part `term`: the `top` terms by which the source exceeds its language most.

    Null languages, sources and texts are read as empty. A source without terms is compared too.
    """
    spark = docs.sparkSession
    folder = new_job_dir(spark, "terms")
    read = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))))
    count_terms(read, prefix_bytes).write.parquet(f"{folder}/counted")
    counts = spark.read.parquet(f"{folder}/counted")
    blocks = F.lit(counts.count() // BLOCK_ROWS + 1)
    (drop_rare_prefixes(counts, least_docs, prefix_bytes)
     .select("lang", F.pmod(F.xxhash64("term"), blocks).alias("block"), "term", "docs", "sources", "counts")
     .groupBy("lang", "block").applyInArrow(keep_frequent_terms(least_docs), "lang string, block bigint, term binary, sources array<string>, counts array<bigint>")
     .write.parquet(f"{folder}/kept"))
    kept = spark.read.parquet(f"{folder}/kept")

    totals = (kept.select("lang", F.inline(F.arrays_zip("sources", "counts")).alias("source", "n"))
              .groupBy("lang", "source").agg(F.sum("n").alias("total")))
    groups = (read.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
              .join(kept.groupBy("lang").agg(F.count("*").alias("terms")), "lang", "left").na.fill(0, ["total", "terms"]))
    everywhere = groups.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), blocks.cast("bigint") - 1)).alias("block"))
    compared = (kept.groupBy("lang", "block").cogroup(everywhere.groupBy("lang", "block"))
                .applyInArrow(compare_block(top), "lang string, source string, part string, item string, value bigint")
                .groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value")))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (compared.withColumn("rank", F.row_number().over(order))
            .where((F.col("part") == "pair") | (F.col("rank") <= top))
            .select("lang", "source", "part", "item", "value", "rank"))
