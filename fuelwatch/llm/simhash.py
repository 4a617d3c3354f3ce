"""Near-duplicates by SimHash fingerprints.

Fingerprints are cut into blocks. Two that differ in at most `max_bits` bits
agree on all but `max_bits` blocks, so they meet under a key made of the
blocks on which they agree, where their Hamming distance is verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import fresh_name
from fuelwatch.operators.components import connected_components
from fuelwatch.session import shared_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Keyed fingerprints that one task compares, on average.
GROUP_ROWS = 200_000


def shingle_hashes(text: str, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 of every run of `words` words, A-Z lower-cased; a shorter text is one run."""
    found = text.encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    begins = [0, *(ends[:-1] + 1).tolist()]
    runs = zip(begins, ends[min(words, len(found)) - 1:].tolist())
    return np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in runs], np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that over half of the hashes have, as a signed number; zero without hashes."""
    if not len(hashes):
        return 0
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 words: int = SHINGLE_WORDS) -> DataFrame:
    """`doc_id` and the 64-bit `fingerprint` of every whole text; null and empty ones have zero."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(shingle_hashes(t or "", words)) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], ["doc_id", "fingerprint"])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(mark, f"doc_id {chosen.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def block_masks(max_bits: int, count: int) -> list[int]:
    """Masks of the blocks on which two close fingerprints may agree.

    There are `max_bits` blocks more than a key has. The more fingerprints there are, the more
    blocks are cut, so that a key tells as many values apart as there are fingerprints.
    """
    for blocks in range(max_bits + 1, 13):
        kept = blocks - max_bits
        if 64 * kept // blocks >= max(count, 2).bit_length():
            break
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(block, kept)]


def spanning_links(group: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join all close fingerprints of a group, one fewer than its connected ones.

    Each fingerprint is compared only with those that no link has reached yet,
    so a large group of near-copies takes few comparisons.
    """
    links, left = [], group
    while len(left):
        root, left = left[0], left[1:]
        reached = [root]
        while reached and len(left):
            close = np.bitwise_count(left ^ reached.pop()) <= max_bits
            new = left[close]
            links += [(root, other) for other in new]
            reached += list(new)
            left = left[~close]
    return links


def close_pairs(values: np.ndarray, mask: int, max_bits: int) -> list[tuple[int, int]]:
    """Links between the close ones of the distinct fingerprints that agree under a mask."""
    keys = values & np.uint64(mask)
    order = np.argsort(keys, kind="stable")
    values, keys = values[order], keys[order]
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    sizes = np.diff(bounds)
    links = []
    two = bounds[:-1][sizes == 2]  # most groups have one or two
    close = two[np.bitwise_count(values[two] ^ values[two + 1]) <= max_bits]
    links += zip(values[close], values[close + 1])
    for start, size in zip(bounds[:-1][sizes > 2], sizes[sizes > 2]):
        links += spanning_links(values[start:start + size], max_bits)
    return links


def close_links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links `a`, `b` that connect all distinct fingerprints differing in at most `max_bits` bits."""
    distinct = marks.select("fingerprint").distinct()
    count = distinct.count()
    masks = block_masks(max_bits, count)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = max(1, count * len(masks) // GROUP_ROWS, int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keyed = (distinct.select("fingerprint", F.posexplode(F.array(*map(F.lit, signed))).alias("mask", "bits"))
             .select("fingerprint", "mask", F.pmod(
                 F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("bits"))), F.lit(groups)).alias("group")))

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for mask, part in rows.groupby("mask"):
            found += close_pairs(part["fingerprint"].to_numpy().view(np.uint64), masks[mask], max_bits)
        return pd.DataFrame(np.array(found, np.uint64).reshape(-1, 2).view(np.int64), columns=["a", "b"])

    return keyed.groupBy("group").applyInPandas(link, "a bigint, b bigint")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The fingerprint of every document and the component that its links lead to.

    Fingerprints that differ in at most `max_bits` bits are linked, those of
    texts without words too. Returns one row per document, repeated rows
    included: `doc_id`, `fingerprint` and `component_id`, the least id reachable
    (null only if all are).
    """
    shared_dir(docs.sparkSession)
    marks = fingerprints(docs, doc_id, text, words).checkpoint()
    classes = marks.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    roots = connected_components(close_links(marks, max_bits))
    rooted = (classes.join(roots, F.col("fingerprint") == F.col("node"), "left")
              .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    named = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return marks.join(rooted.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                     words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with the least id of their component, with all columns.

    Each text is judged by its own component, also where ids are null or stand
    for several texts. A component whose ids are all null keeps all its rows,
    and its rows that repeat the kept id all stay.
    """
    row = fresh_name(docs, "row")
    # A null id comes after all others.
    keyed = docs.withColumn(row, F.struct(docs[doc_id].isNull().alias("unnamed"), docs[doc_id].alias("id"),
                                          F.xxhash64(docs[text]).alias("text")))
    groups = near_duplicate_groups(keyed, row, text, words, max_bits)
    out = fresh_name(keyed, "dropped")
    others = groups.where("not (doc_id.id <=> component_id.id)").select(F.col("doc_id").alias(out)).distinct()
    return keyed.join(others, keyed[row].eqNullSafe(others[out]), "left_anti").drop(row)
