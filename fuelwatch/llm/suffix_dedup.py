"""Removal of passages that earlier documents hold already.

Two texts share a passage of `LENGTH` bytes if suffixes of them agree that far.
To bring such suffixes together without sorting all of them in one place:

1. Documents are grouped into chunks. Each `LENGTH`-byte window has an anchor,
   the least hash of the short strings in it, so equal windows have equal
   anchors. Neighbouring windows with one anchor form a run.
2. Chunks send the hashes and the least document of their distinct runs to the
   task of the anchor. A run that an earlier document holds whole goes without its
   text being sent.
3. Only the first document with a run sends its text, and only if others have
   another run with that anchor, which may share some of the windows.
4. The task of the anchor sorts the suffixes into buckets by their first bytes and refines
   these by the bucket identifiers found at later offsets, until a bucket
   means `LENGTH` equal bytes. The least document of each bucket keeps it.
5. Chunks cut out what came back.

All passes read the same shuffled chunks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.columns import fresh_name

LENGTH = 50
ANCHOR_BYTES = 24
CHUNK_BYTES = 8 << 20
BLOCK_BYTES = 1 << 18
#: Suffixes sorted together. Small blocks stay in the processor's cache.
SORTED_BYTES = 1 << 18
#: Windows in a run at most. The first and the last one, which are hashed, then cover all of its bytes.
RUN_WINDOWS = LENGTH + 1
#: An anchor for which more chunks than this send text has its windows collected one by one, in many tasks.
SPREAD_CHUNKS = 200

RUN = np.dtype([("start", "i8"), ("windows", "i8"), ("doc", "i8"), ("anchor", "u8"), ("content", "u8")])
#: What a chunk tells of a run. The bucket of the anchor and this part of the hashes tell runs apart.
ENTRY = np.dtype([("anchor", "<u4"), ("content", "<u4"), ("more", "<u2")])
#: What becomes of a run: it stays, sends its text, sends each window by itself, or goes as an earlier document holds it.
STAYS, SENT, SINGLY, GONE = range(4)
MESSAGE = "bucket int, chunk int, numbers binary, windows binary, docs binary, routes binary, texts binary"
REPLY = "chunk int, numbers binary, windows binary, starts binary, gone binary"


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash pairs of 64-bit numbers."""
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))


def spread(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of ranges given by start and size, one after another."""
    shift = starts - (np.cumsum(sizes) - sizes)
    return np.arange(sizes.sum()) + np.repeat(shift, sizes)


def short_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the `ANCHOR_BYTES` at each place."""
    eight = eight_bytes(data)
    return mix(mix(eight[:-16], eight[8:-8]), eight[16:])


def window_hash(short: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hash the windows at these places, given the short hashes."""
    return mix(mix(short[at], short[at + ANCHOR_BYTES]), short[at + LENGTH - ANCHOR_BYTES])


def content_hash(short: np.ndarray, starts: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Hash all bytes of runs: their first and last windows cover them."""
    return mix(mix(window_hash(short, starts), window_hash(short, starts + windows - 1)), windows.astype("u8"))


def block_runs(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Runs of windows with one anchor in a block of texts that end at `ends`.

    `doc` is the text's place in the block.
    """
    if len(data) < LENGTH:
        return np.zeros(0, RUN)
    short = short_hashes(data)
    anchor, width = short, 1
    want = LENGTH - ANCHOR_BYTES + 1
    while width < want:
        step = min(width, want - width)
        anchor, width = np.minimum(anchor[:-step], anchor[step:]), width + step
    # Windows that would cross the end of a text are left out, so no run goes on into the next one.
    sizes = np.diff(ends, prepend=0)
    over = np.minimum(sizes, LENGTH - 1)
    outside = np.zeros(len(anchor) + 1, bool)
    crossing = spread(ends - over, over)
    outside[crossing[crossing < len(anchor)]] = outside[-1] = True
    turns = np.append(True, anchor[1:] != anchor[:-1])
    first = np.flatnonzero((turns | np.append(True, outside[:-2])) & ~outside[:-1])
    if not len(first):
        return np.zeros(0, RUN)
    last = np.flatnonzero((np.append(turns[1:], True) | outside[1:]) & ~outside[:-1])
    sizes = last - first + 1
    parts = -(-sizes // RUN_WINDOWS)
    within = spread(np.zeros(len(first), np.int64), parts) * RUN_WINDOWS
    runs = np.zeros(len(within), RUN)
    runs["start"] = np.repeat(first, parts) + within
    runs["windows"] = np.minimum(np.repeat(sizes, parts) - within, RUN_WINDOWS)
    runs["doc"] = np.searchsorted(ends, runs["start"], "right")
    runs["content"] = content_hash(short, runs["start"], runs["windows"])
    runs["anchor"] = np.repeat(anchor[first], parts)
    return runs


def run_texts(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """The bytes of runs, one after another."""
    return data[spread(runs["start"], runs["windows"] + LENGTH - 1)]


def single_windows(data: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Each window of runs as a run by itself, with its own hash for an anchor."""
    singles = np.repeat(runs, runs["windows"])
    if len(singles):
        sizes = runs["windows"] + LENGTH - 1
        short, at = short_hashes(run_texts(data, runs)), spread(np.cumsum(sizes) - sizes, runs["windows"])
        singles["start"], singles["windows"] = spread(runs["start"], runs["windows"]), 1
        singles["anchor"] = window_hash(short, at)
        singles["content"] = content_hash(short, at, singles["windows"])
    return singles


class Chunk:
    """Texts of a chunk in order of document id, and the runs in them."""

    def __init__(self, rows: pa.Table, doc_id: str, text: str):
        ids = rows[doc_id].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        texts = [(t or "").encode() for t in rows[text].to_pylist()]
        self.order = sorted(range(len(ids)), key=lambda i: (ids[i], texts[i]))
        self.ids = ids[self.order]
        self.data = np.frombuffer(b"".join(texts[i] for i in self.order), np.uint8)
        self.ends = np.cumsum([len(texts[i]) for i in self.order]).astype(np.int64)

    def runs(self) -> np.ndarray:
        found, first = [], 0
        while first < len(self.ends):
            begin = self.ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(self.ends, begin + BLOCK_BYTES)))
            runs = block_runs(self.data[begin:self.ends[last - 1]], self.ends[first:last] - begin)
            runs["start"] += begin
            runs["doc"] += first
            found.append(runs)
            first = last
        return np.concatenate(found) if found else np.zeros(0, RUN)


def distinct_runs(runs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first of each distinct run, ordered by the bucket of their anchors; these buckets; and which run each one is."""
    first, number = distinct(runs["content"])
    bucket = (runs["anchor"][first] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return first[order], bucket[order], place[number]


def groups_of(keys: np.ndarray) -> list[tuple[int, slice]]:
    """Each value of sorted keys with its place."""
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])) if len(keys) else [0]
    return [(int(keys[a]), slice(a, b)) for a, b in zip(bounds, bounds[1:])]


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each distinct value, and which of these each value is."""
    number, found = pd.factorize(values)
    first = np.empty(len(found), np.int64)
    first[number[::-1]] = np.arange(len(number))[::-1]
    return first, number


def least_by(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each row, the least value in its group."""
    number, distinct = pd.factorize(groups)
    least = np.full(len(distinct), np.iinfo(values.dtype).max, values.dtype)
    np.minimum.at(least, number, values)
    return least[number]


def refine(buckets: np.ndarray, offset: int) -> np.ndarray:
    """Buckets of suffixes by their own bucket and the one `offset` bytes later.

    A suffix alone in its bucket is told apart already and isn't sorted again.
    """
    refined, top = buckets[:-offset].copy(), int(buckets.max()) + 1
    shared = np.flatnonzero(np.bincount(buckets)[refined] > 1)
    pairs = refined[shared] * top + buckets[offset:][shared]
    refined[shared] = top + np.unique(pairs, return_inverse=True)[1]
    return refined


def suffix_buckets(data: np.ndarray) -> np.ndarray:
    """Buckets of all suffixes that agree in their first `LENGTH` bytes."""
    buckets = pd.factorize(eight_bytes(data))[0].astype(np.int64)
    for depth, longer in ((8, 16), (16, 32), (32, LENGTH)):
        buckets = refine(buckets, longer - depth)
    return buckets


def held_earlier(texts: np.ndarray, windows: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Windows of runs that a document with a smaller id holds too.

    Returns run, first window and number of windows of each stretch of them.
    """
    sizes = windows + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    places = spread(begins, windows)
    run = np.repeat(np.arange(len(windows)), windows)
    earlier = least_by(suffix_buckets(texts)[places], docs[run]) < docs[run]
    found, run = places[earlier], run[earlier]
    if not len(found):
        return run, found, found
    first = np.flatnonzero(np.concatenate([[True], (np.diff(found) != 1) | (run[1:] != run[:-1])]))
    return run[first], found[first] - begins[run[first]], np.diff(first, append=len(found))


def run_states(entries: np.ndarray, docs: np.ndarray, spread_chunks: int) -> np.ndarray:
    """What becomes of runs that chunks told of, each with its least document there."""
    anchor = entries["anchor"].astype("u8")
    content = entries["content"].astype("u8") << np.uint64(16) | entries["more"]
    states = np.full(len(entries), GONE, np.uint8)
    first = np.flatnonzero(docs == least_by(mix(anchor, content), docs))
    anchor, docs = anchor[first], docs[first]
    # Runs of one document only needn't be compared.
    several = least_by(anchor, docs) < -least_by(anchor, -docs)
    number, found = pd.factorize(anchor)
    crowded = np.bincount(number, minlength=len(found))[number] > spread_chunks
    states[first] = np.where(several, np.where(crowded, SINGLY, SENT), STAYS)
    return states


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", chunk_bytes: int = CHUNK_BYTES,
                   spread_chunks: int = SPREAD_CHUNKS, rewrite: bool = False) -> DataFrame:
    """Cut out all bytes in a `LENGTH`-byte string that also starts in a document with a smaller id.

    Texts are compared as UTF-8 bytes, as they were given. Ids are whole
    numbers; a null id counts as greater than all others, and documents with equal
    ids don't cut each other. Null texts are empty. Returns all rows and columns,
    and `kept` (the remaining bytes), `cut_starts` and `cut_sizes` (the removed
    stretches of the text); these replace columns of the same name. With `rewrite`,
    texts that lost something become what remains, without characters that lost some of their bytes.
    """
    added = ("kept", "cut_starts", "cut_sizes")
    chunk = fresh_name(docs, "chunk")
    columns = [c for c in docs.columns if c not in added]
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = total // chunk_bytes + 1
    buckets = 2 * chunks  # a bucket collects more text than a chunk holds
    rows = docs.select(*(docs[c] for c in columns),
                       F.pmod(F.xxhash64(docs[doc_id], docs[text]), F.lit(chunks)).cast("int").alias(chunk))

    def tell_runs(key: tuple, group: pa.Table) -> pa.Table:
        texts = Chunk(group, doc_id, text)
        runs = texts.runs()
        first, bucket, _ = distinct_runs(runs, buckets)
        told, content = np.empty(len(first), ENTRY), runs["content"][first]
        told["anchor"] = runs["anchor"][first] // np.uint64(buckets)
        told["content"], told["more"] = content, content >> np.uint64(32)
        # Texts are in order of their ids, so the first place of a run is in its least document.
        least, parts = texts.ids[runs["doc"][first]], groups_of(bucket)
        return pa.table({"bucket": pa.array([b for b, _ in parts], pa.int32()),
                         "chunk": pa.array([key[0].as_py()] * len(parts), pa.int32()),
                         "runs": pa.array([told[at].tobytes() for _, at in parts], pa.binary()),
                         "docs": pa.array([zstandard.compress(np.diff(least[at], prepend=0).tobytes()) for _, at in parts],
                                          pa.binary())})

    def judge_runs(key: tuple, group: pa.Table) -> pa.Table:
        sent = group["runs"].to_pylist()
        docs = [np.cumsum(np.frombuffer(zstandard.decompress(d), "i8")) for d in group["docs"].to_pylist()]
        states = run_states(np.frombuffer(b"".join(sent), ENTRY), np.concatenate(docs), spread_chunks).tobytes()
        ends = np.cumsum([len(d) for d in docs]).tolist()
        return pa.table({"chunk": group["chunk"], "bucket": group["bucket"],
                         "states": pa.array([states[a:b] for a, b in zip([0, *ends], ends)], pa.binary())})

    def send_texts(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(group):
            return MESSAGE_SCHEMA.empty_table()
        texts = Chunk(group, doc_id, text)
        runs = texts.runs()
        first, _, number = distinct_runs(runs, buckets)
        states = np.frombuffer(b"".join(replies.sort_by("bucket")["states"].to_pylist()), "u1")[number]
        runs["doc"] = texts.ids[runs["doc"]]
        gone = (states == GONE) | (runs["doc"] > runs["doc"][first][number])
        sent = np.concatenate([runs[~gone & (states == SENT)], single_windows(texts.data, runs[~gone & (states == SINGLY)])])
        return messages(key[0].as_py(), texts.data, sent, runs[gone], buckets)

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        notes = group.filter(group["docs"].is_null())
        sent = group.filter(group["docs"].is_valid())
        passed = pa.table([notes["chunk"], notes["numbers"], notes["windows"], notes["texts"], notes["routes"]],
                          schema=REPLY_SCHEMA)
        return pa.concat_tables([passed, answers(sent)]) if len(sent) else passed

    def cut(key: tuple, group: pa.Table, replies: pa.Table) -> pa.Table:
        texts = Chunk(group, doc_id, text)
        starts, sizes = removed_ranges(replies)
        edge = np.zeros(len(texts.data) + 1, np.int32)
        np.add.at(edge, starts, 1)
        np.add.at(edge, starts + sizes, -1)
        removed = np.cumsum(edge[:-1], dtype=np.int32) > 0
        results = []
        for begin, end in zip([0, *texts.ends.tolist()], texts.ends.tolist()):
            gone = removed[begin:end]
            turns = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            results.append((texts.data[begin:end][~gone].tobytes(), turns[::2], turns[1::2] - turns[::2]))
        out = group.take(pa.array(texts.order, pa.int64())).select(columns)
        if rewrite:
            left = [kept.decode(errors="ignore") if len(lost) else old
                    for (kept, lost, _), old in zip(results, out[text].to_pylist())]
            out = out.set_column(columns.index(text), text, pa.array(left, pa.string()))
        for name, kind, values in zip(added, (pa.binary(), *[pa.list_(pa.int64())] * 2), zip(*results)):
            out = out.append_column(name, pa.array(values, kind))
        return out

    keyed = rows.groupBy(chunk)
    states = (keyed.applyInArrow(tell_runs, "bucket int, chunk int, runs binary, docs binary")
              .groupBy("bucket").applyInArrow(judge_runs, "chunk int, bucket int, states binary"))
    replies = (keyed.cogroup(states.groupBy("chunk")).applyInArrow(send_texts, MESSAGE)
               .groupBy("bucket").applyInArrow(compare, REPLY))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(columns).schema)
    return keyed.cogroup(replies.groupBy("chunk")).applyInArrow(
        cut, f"{kinds}, kept binary, cut_starts array<bigint>, cut_sizes array<bigint>")


def binary_schema(columns: str) -> pa.Schema:
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in map(str.split, columns.split(", "))])


MESSAGE_SCHEMA, REPLY_SCHEMA = binary_schema(MESSAGE), binary_schema(REPLY)


def merged_ranges(runs: np.ndarray) -> np.ndarray:
    """Start and size of each stretch of bytes that runs cover, in turn."""
    order = np.argsort(runs["start"], kind="stable")
    starts = runs["start"][order]
    ends = np.maximum.accumulate(starts + runs["windows"][order] + LENGTH - 1)
    first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[:len(runs)])
    if not len(first):
        return np.zeros((0, 2), np.int64)
    return np.stack([starts[first], np.maximum.reduceat(ends, first) - starts[first]], 1)


def messages(chunk: int, data: np.ndarray, runs: np.ndarray, gone: np.ndarray, buckets: int) -> pa.Table:
    """Each distinct run for the task of its anchor, and a note of where they lie and what is gone already.

    The note passes through one of these tasks and returns to the chunk.
    """
    if not len(runs) + len(gone):
        return MESSAGE_SCHEMA.empty_table()
    first, number = distinct(runs["content"])
    least = least_by(number, runs["doc"])
    later = runs["doc"] > least
    gone = np.concatenate([gone, runs[later]])
    sent, least = runs[first], least[first]
    bucket = (sent["anchor"] % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sent, docs = sent[order], least[order]
    table = []
    for b, at in groups_of(bucket[order]):
        part = sent[at]
        table.append((b, chunk, order[at].astype("u4").tobytes(), part["windows"].astype("u1").tobytes(),
                      docs[at].tobytes(), part["anchor"].tobytes(), zstandard.compress(run_texts(data, part).tobytes())))
    runs, number = runs[~later], number[~later]
    table.append((chunk % buckets, chunk, number.astype("u4").tobytes(), runs["windows"].astype("u1").tobytes(), None,
                  merged_ranges(gone).astype("u4").tobytes(), runs["start"].astype("u4").tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*table), MESSAGE_SCHEMA)], schema=MESSAGE_SCHEMA)


def answers(sent: pa.Table) -> pa.Table:
    """For every chunk, the windows of its runs that an earlier document of another chunk holds."""
    joined = lambda name, kind: np.frombuffer(b"".join(sent[name].to_pylist()), kind)
    numbers, windows, docs = joined("numbers", "u4"), joined("windows", "u1").astype(np.int64), joined("docs", "i8")
    routes = joined("routes", "u8")
    texts = np.frombuffer(b"".join(map(zstandard.decompress, sent["texts"].to_pylist())), "u1")
    chunk = np.repeat(sent["chunk"].to_numpy(), [len(n) // 4 for n in sent["numbers"].to_pylist()])
    sizes = windows + LENGTH - 1
    begins = np.cumsum(sizes) - sizes
    # Equal runs of several chunks are sorted once, for the least document. The others lose all of theirs.
    content = content_hash(short_hashes(texts), begins, windows)
    single, of = distinct(content)
    least = least_by(of, docs)
    later = np.flatnonzero(docs > least)
    found = [(chunk[later], numbers[later], np.zeros(len(later), np.int64), windows[later])]
    holders = np.flatnonzero(docs == least)
    holders = holders[np.argsort(of[holders], kind="stable")]
    parts = np.uint64(sizes[single].sum() // SORTED_BYTES + 1)
    part = mix(routes, routes)[single] % parts
    for p in range(int(parts)):
        at = np.flatnonzero(part == p)
        if len(at):
            here = single[at]
            run, first, count = held_earlier(texts[spread(begins[here], sizes[here])], windows[here], least[here])
            low, high = (np.searchsorted(of[holders], at[run], side) for side in ("left", "right"))
            holder = holders[spread(low, high - low)]
            found.append((chunk[holder], numbers[holder], np.repeat(first, high - low), np.repeat(count, high - low)))
    chunks, numbers, first, count = map(np.concatenate, zip(*found))
    order = np.argsort(chunks, kind="stable")
    table = [(c, numbers[order[at]].astype("u4").tobytes(), count[order[at]].astype("u1").tobytes(),
              first[order[at]].astype("u4").tobytes(), None) for c, at in groups_of(chunks[order])]
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*table) if table else [[]] * 5, REPLY_SCHEMA)],
                    schema=REPLY_SCHEMA)


def removed_ranges(replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Starts and sizes of the byte ranges that a chunk loses."""
    read = lambda table, name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind).astype(np.int64)
    note = replies.filter(replies["gone"].is_valid())
    found = replies.filter(replies["gone"].is_null())
    number, start = read(note, "numbers", "u4"), read(note, "starts", "u4")
    gone = read(note, "gone", "u4")
    starts, sizes = [gone[::2]], [gone[1::2]]
    if len(found):
        # Every place of a run gets the stretches found for it.
        of, first, count = read(found, "numbers", "u4"), read(found, "starts", "u4"), read(found, "windows", "u1")
        order = np.argsort(of, kind="stable")
        low, high = np.searchsorted(of[order], number, "left"), np.searchsorted(of[order], number, "right")
        stretch = order[spread(low, high - low)]
        starts.append(np.repeat(start, high - low) + first[stretch])
        sizes.append(count[stretch] + LENGTH - 1)
    return np.concatenate(starts), np.concatenate(sizes)
