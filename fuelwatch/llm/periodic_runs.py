"""Stretches of text that repeat with a period, such as looped phrases and stuck generators.

A run is a stretch of words that repeats itself at least twice. To find all runs:

1. The words of a batch of texts are compressed to a grammar, level by level. One kind of
   level replaces blocks of an equal symbol, the next replaces pairs whose
   first symbol is in one random half of the alphabet and whose second is in the other.
   Equal stretches thus get equal symbols, but for a few at their ends.
2. A run of period p matches itself p words later for at least p words, so one
   of the places 0, p, 2p, ... shows it. Only places with equal words
   there are candidates.
3. The grammar tells how far the two places of a candidate agree, to either
   side, by comparing symbols of ever higher levels and then going down again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.byte_bpe import column_types, text_batches
from fuelwatch.llm.columns import fresh_name
from fuelwatch.llm.suffix_dedup import spread

LEAST_WORDS = 12
#: Candidate places looked at together.
GRID_PLACES = 1 << 20
#: A level with so few symbols needs none above it.
TOP_SYMBOLS = 64
RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass
class Level:
    """Symbols of one level, and the place that each has in the level above (none for the top)."""

    symbols: np.ndarray
    parent: np.ndarray | None = None
    blocks: bool = False

    def __post_init__(self) -> None:
        if self.parent is None:
            return
        self.starts_parent = np.append(True, self.parent[1:] != self.parent[:-1])
        self.first_child = np.append(np.flatnonzero(self.starts_parent), len(self.symbols))

    def steps(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Symbols by which places with equal symbols surely agree: the rest of the shorter block."""
        if not self.blocks:
            return np.ones(len(a), np.int64)
        return np.minimum(self.first_child[self.parent[a] + 1] - a, self.first_child[self.parent[b] + 1] - b)

    def mirrored(self) -> Level:
        """The same level read from its end."""
        parent = None if self.parent is None else self.parent[-1] - self.parent[::-1]
        return Level(self.symbols[::-1], parent, self.blocks)


def numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each distinct pair of numbers."""
    return pd.factorize(first * (int(second.max()) + 1) + second)[0]


def grammar(symbols: np.ndarray) -> list[Level]:
    """All levels of a sequence, the sequence itself first."""
    levels = []
    while len(symbols) > TOP_SYMBOLS:
        fresh = np.append(True, symbols[1:] != symbols[:-1])
        if not fresh.all():
            starts = np.flatnonzero(fresh)
            levels.append(Level(symbols, np.cumsum(fresh) - 1, blocks=True))
            symbols = numbered(symbols[starts], np.diff(starts, append=len(symbols)))
        half = ((symbols + 1) * (2 * len(levels) + 0x9E3779B97F4A7C1) >> 29 & 1).astype(bool)
        second = np.append(False, ~half[1:] & half[:-1])
        if second.any():
            starts = np.flatnonzero(~second)
            follower = np.where(np.append(second, False)[starts + 1], np.append(symbols, 0)[starts + 1] + 1, 0)
            levels.append(Level(symbols, np.cumsum(~second) - 1))
            symbols = numbered(symbols[starts], follower)
        elif fresh.all():
            levels.append(Level(symbols, np.arange(len(symbols))))  # another level draws other halves
    return [*levels, Level(symbols)]


def common_length(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols of the lowest level agree from the places `a` and `b` on.

    They must differ before the sequence ends.
    """
    x, y, stopped = a.copy(), b.copy(), np.full(len(a), len(levels) - 1)
    climbing = np.arange(len(a))
    for height, level in enumerate(levels[:-1]):
        equal = level.symbols[x[climbing]] == level.symbols[y[climbing]]
        stopped[climbing[~equal]] = height
        climbing = climbing[equal]
        if not len(climbing):
            break
        inside = climbing[~(level.starts_parent[x[climbing]] & level.starts_parent[y[climbing]])]
        step = level.steps(x[inside], y[inside])
        x[inside] += step
        y[inside] += step
        aligned = level.starts_parent[x[climbing]] & level.starts_parent[y[climbing]]
        stopped[climbing[~aligned]] = height
        climbing = climbing[aligned]
        x[climbing], y[climbing] = level.parent[x[climbing]], level.parent[y[climbing]]
    for height in range(int(stopped.max(initial=0)), -1, -1):
        level, here = levels[height], np.flatnonzero(stopped >= height)
        if height < len(levels) - 1:
            above = here[stopped[here] > height]
            x[above], y[above] = level.first_child[x[above]], level.first_child[y[above]]
        while len(here := here[level.symbols[x[here]] == level.symbols[y[here]]]):
            step = level.steps(x[here], y[here])
            x[here] += step
            y[here] += step
    return x - a


def grid_places(sizes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Text, period and place of all points that runs of texts with so many words can't avoid."""
    periods = np.where(sizes >= least, sizes // 2, 0)
    text = np.repeat(np.arange(len(sizes)), periods)
    period = spread(np.ones(len(sizes), np.int64), periods)
    stride = np.maximum(least - period, period)
    points = -(-(sizes[text] - period) // stride)
    batch = np.cumsum(points) // GRID_PLACES
    bounds = np.flatnonzero(np.diff(batch, prepend=-1, append=-1)) if len(batch) else []
    for low, high in zip(bounds, bounds[1:]):
        of = np.repeat(np.arange(low, high), points[low:high])
        yield text[of], period[of], spread(np.zeros(high - low, np.int64), points[low:high]) * stride[of]


def word_runs(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[np.ndarray]:
    """Start, length and period of every run of each text, by start and period."""
    sizes = np.array([len(words) for words in texts], np.int64)
    # A common symbol lies before, between and after the texts.
    starts = np.cumsum(sizes + 1) - sizes
    symbols = np.zeros(int(sizes.sum()) + len(sizes) + 1, np.int64)
    every = np.empty(int(sizes.sum()), object)
    every[:] = [word for words in texts for word in words]
    symbols[spread(starts, sizes)] = pd.factorize(every)[0] + 1
    levels = grammar(symbols)
    backwards, found = [level.mirrored() for level in levels], []
    for text, period, place in grid_places(sizes, least):
        at = starts[text] + place
        same = np.flatnonzero(symbols[at] == symbols[at + period])
        text, period, at = text[same], period[same], at[same]
        before = common_length(backwards, len(symbols) - at - period, len(symbols) - at)
        length = before + period + common_length(levels, at, at + period)
        whole = length >= np.maximum(least, 2 * period)
        found.append(np.stack([text, at - before - starts[text], length, period], axis=1)[whole])
    runs = np.concatenate(found) if found else np.zeros((0, 4), np.int64)
    # A stretch also has the multiples of its period; the first one in this order is the period itself.
    runs = runs[np.lexsort(runs.T[::-1])]
    new = np.append(True, (runs[1:, :3] != runs[:-1, :3]).any(axis=1))[: len(runs)]
    runs = runs[new]
    runs = runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]
    ends = np.searchsorted(runs[:, 0], np.arange(len(sizes)), "right")
    return [runs[a:b, 1:] for a, b in zip([0, *ends], ends)]


def without_repeats(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with only the first period of each run."""
    if not len(runs):
        return b" ".join(words)
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0))


def find_runs(docs: DataFrame, text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """Add the runs of at least `least` words in every whole text, and the text without their repetitions.

    Words lie between ASCII white space. A run has the smallest period that its words repeat with,
    holds it at least twice, and can't be made longer. `runs` lists their `start` (a word
    number from 0), `length` and `period`; `collapsed` joins the words outside
    runs and in the first period of each by single spaces, unless another run repeats them.
    Null and empty texts have no runs and collapse to an empty text. Repeated
    rows are each answered. The two columns replace any of the same name.
    """
    others = docs.select(*(docs[c] for c in docs.columns if c.lower() not in ("runs", "collapsed")))
    kept = docs.select(*(docs[c] for c in others.columns), docs[text].alias(fresh_name(docs, "whole_text")))
    schema = ", ".join(filter(None, [column_types(others), "runs array<struct<start: bigint, length: bigint, period: bigint>>",
                                     "collapsed string"]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_batches(batch.column(batch.num_columns - 1)):
                words = [t.encode().split() for t in texts]
                runs = word_runs(words, least)
                flat = np.concatenate(runs)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *map(len, runs)]), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(flat[:, i]) for i in range(3)], fields=list(RUN_TYPE)))
                collapsed = pa.array([without_repeats(w, r).decode() for w, r in zip(words, runs)], pa.string())
                rows = batch.slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], lists, collapsed],
                                                 [*rows.schema.names[:-1], "runs", "collapsed"])

    return kept.mapInArrow(search, schema)


def longest_run() -> F.Column:
    """The longest of a row's `runs`, null if it has none; the earliest and then the shortest period wins ties."""
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"),
                                                   (-r["period"]).alias("period")))
    best = F.array_max(order)
    return F.when(F.size("runs") > 0, F.struct((-best["start"]).alias("start"), best["length"].alias("length"),
                                               (-best["period"]).alias("period")))


def summarise_runs(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Number of runs, the longest one, and digests of all runs and of the collapsed text, for each document.

    `exponent_milli` is how often the longest run holds its period, in thousandths.
    """
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (find_runs(docs.select(doc_id, text), text).withColumn("longest", longest_run())
            .select(doc_id, F.size("runs").cast("long").alias("n_runs"), "longest.*",
                    F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256")))
