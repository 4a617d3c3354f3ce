"""Byte-level BPE encoding and decoding.

Texts are cut into pieces without a regular expression: every character gets
a symbol from its class, each symbol stands for a function between the states
of a small automaton, and a scan over these functions, which may be grouped in any
way, gives the state before every character. A piece starts wherever the
state and the symbol say so. Pieces are merged into tokens once and cached.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelwatch.llm.suffix_dedup import distinct, spread

#: Symbols. White space is split by what follows it; an apostrophe that may
#: begin a contraction by the number of letters after it.
LETTER, NUMBER, OTHER, WHITE, LAST_SPACE, LAST_WHITE, SHORT, LONG, BREAK = range(9)
#: States: what the piece under way consists of so far.
FRESH, LETTERS, NUMBERS, OTHERS, PREFIX, WHITES, ONE_LEFT, TWO_LEFT = range(8)
CONTRACTIONS = {"s": SHORT, "t": SHORT, "m": SHORT, "d": SHORT, "re": LONG, "ve": LONG, "ll": LONG}
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: For each symbol: the states whose piece it continues, and the state after it.
CONTINUES = {
    LETTER: ({LETTERS, PREFIX, ONE_LEFT, TWO_LEFT}, LETTERS),
    NUMBER: ({NUMBERS, PREFIX}, NUMBERS),
    OTHER: ({OTHERS, PREFIX}, OTHERS),
    WHITE: ({WHITES}, WHITES),
    LAST_SPACE: (set(), PREFIX),
    LAST_WHITE: (set(), FRESH),
    SHORT: ({OTHERS, PREFIX}, OTHERS),
    LONG: ({OTHERS, PREFIX}, OTHERS),
    BREAK: (set(), FRESH),
}

BATCH_CHARS = 1 << 21
#: Merged pieces that are older than this many bytes of newer ones are forgotten. Each takes so much besides its text and ids.
CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 200


def step(state: int, symbol: int) -> int:
    """The state after a symbol."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return FRESH if state == ONE_LEFT else ONE_LEFT
    if symbol in (SHORT, LONG) and state not in (OTHERS, PREFIX):
        return ONE_LEFT if symbol == SHORT else TWO_LEFT
    return CONTINUES[symbol][1]


def transition_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All functions that symbols and their sequences make, numbered.

    Returns the number of each symbol's function, the number of every
    composition (first, then second), and the values of each function.
    Function 0 changes nothing.
    """
    of_symbol = [tuple(step(state, symbol) for state in range(8)) for symbol in range(9)]
    functions = [tuple(range(8))]
    number = {functions[0]: 0}
    for first in functions:  # grows while it is read
        for then in of_symbol:
            both = tuple(then[state] for state in first)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    compose = np.array([[number[tuple(then[s] for s in first)] for then in functions] for first in functions], np.uint8)
    return np.array([number[f] for f in of_symbol], np.uint8), compose, np.array(functions, np.uint8)


OF_SYMBOL, COMPOSE, VALUES = transition_tables()
STARTS = np.array([[state not in CONTINUES[symbol][0] for symbol in range(9)] for state in range(8)])


def character_classes() -> np.ndarray:
    """LETTER, NUMBER, WHITE or OTHER for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8)
    classes[WHITE_SPACE] = WHITE
    return classes


def scan(functions: np.ndarray, width: int = 64) -> np.ndarray:
    """For each place, the composition of all functions before it."""
    rows = -(-len(functions) // width)
    grid = np.zeros(rows * width, np.uint8)
    grid[: len(functions)] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, width).T)
    before, so_far = np.empty_like(grid), np.zeros(rows, np.uint8)
    for i in range(width):
        before[i] = so_far
        so_far = COMPOSE[so_far, grid[i]]
    if rows > 1:
        before = COMPOSE[scan(so_far, width), before]
    return before.T.ravel()[: len(functions)]


def piece_starts(codes: np.ndarray, breaks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Places at which pieces start in the code points of texts with a break after each."""
    symbols = classes[codes]
    symbols[breaks] = BREAK
    following = np.append(symbols[1:], BREAK)
    last = (symbols == WHITE) & (following != WHITE) & (following != BREAK)
    symbols[last] = np.where(codes[last] == ord(" "), LAST_SPACE, LAST_WHITE)
    quotes = np.flatnonzero(codes == ord("'"))
    quotes = quotes[symbols[quotes] == OTHER]
    padded = np.append(codes, [0, 0])
    padded[breaks] = 0
    for letters, symbol in CONTRACTIONS.items():
        fits = np.logical_and.reduce([padded[quotes + 1 + i] == ord(c) for i, c in enumerate(letters)])
        symbols[quotes[fits]] = symbol
    states = VALUES[scan(OF_SYMBOL[symbols]), FRESH]
    return np.flatnonzero(STARTS[states, symbols])


def find_pieces(texts: list[str], classes: np.ndarray) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts joined, their code points, start and size of each piece, and how many pieces end with each text."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    starts = piece_starts(codes, breaks, classes)
    at = np.searchsorted(starts, breaks)
    sizes = np.diff(starts, append=len(codes))
    return joined, codes, np.delete(starts, at), np.delete(sizes, at), at - np.arange(len(at))


def split_texts(texts: list[str], classes: np.ndarray) -> list[list[str]]:
    """The pieces of every text, in order."""
    joined, _, starts, sizes, ends = find_pieces(texts, classes)
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]
    return [pieces[a:b] for a, b in zip([0, *ends], ends)]


def number_pieces(joined: str, codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One number for all equal pieces, and the first piece with each number.

    Pieces are told apart by a hash taken from running sums, and then compared with the first of their number.
    """
    powers = np.cumprod(np.full(len(codes) + 1, 0x9E3779B97F4A7C15, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((codes + np.uint64(1)) * powers[:-1]))
    keys = (sums[starts + sizes] - sums[starts]) * powers[len(codes) - starts]
    for exact in (False, True):
        if exact:  # two pieces share a hash
            keys = np.array([joined[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())], object)
        first, number = distinct(keys)
        alike = first[number]
        if exact or (np.array_equal(sizes[alike], sizes)
                     and np.array_equal(codes[spread(starts[alike], sizes)], codes[spread(starts, sizes)])):
            return number, first


class TokenCache:
    """Token ids of pieces as little-endian 32-bit numbers. Frequent pieces are merged once."""

    def __init__(self, merge: Callable[[list[str]], list[list[int]]]):
        self.merge = merge
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.size = 0

    def look_up(self, pieces: list[str]) -> list[bytes]:
        """The ids of each of these distinct pieces."""
        if self.size > CACHE_BYTES:
            self.older, self.ids, self.size = self.ids, {}, 0
        found = list(map(self.ids.get, pieces))
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = []
        for i in missing:
            found[i] = self.older.get(pieces[i])
            if found[i] is None:
                new.append(i)
        for i, ids in zip(new, self.merge([pieces[i] for i in new])):
            found[i] = array("I", ids).tobytes()
        for i in missing:
            self.ids[pieces[i]] = found[i]
            self.size += CACHE_ENTRY_BYTES + len(pieces[i]) + len(found[i])
        return found

    def encode(self, texts: list[str], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and how many there are up to the end of each text."""
        joined, codes, starts, sizes, ends = find_pieces(texts, classes)
        number, first = number_pieces(joined, codes, starts, sizes)
        found = self.look_up([joined[a:b] for a, b in zip(starts[first].tolist(), (starts + sizes)[first].tolist())])
        counts = np.fromiter(map(len, found), np.int64, len(found)) // 4
        begins = np.cumsum(counts) - counts
        ids = np.frombuffer(b"".join(found), "<u4")[spread(begins[number], counts[number])]
        return ids, np.append(0, np.cumsum(counts[number]))[ends]


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte sequences and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def rank_merger(ranks: dict[bytes, int]) -> Callable[[list[str]], list[list[int]]]:
    """Merges whole pieces by the ranks."""
    whole = tiktoken.Encoding("pieces", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    return lambda pieces: [whole.encode_ordinary(piece) for piece in pieces]


def text_batches(column: pa.Array, limit: int = BATCH_CHARS) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about `limit` characters together, with the first one's place; null is empty."""
    batch, size, first = [], 0, 0
    for place, value in enumerate(column):
        text = value.as_py() or ""
        if batch and size + len(text) > limit:
            yield first, batch
            batch, size, first = [], 0, place
        batch.append(text)
        size += len(text)
    if batch:
        yield first, batch


def encode_documents(docs: DataFrame, make_merger: Callable[[], Callable[[list[str]], list[list[int]]]],
                     make_columns: Callable[[], Callable[[np.ndarray, np.ndarray], list[pa.Array]]], columns: dict[str, str],
                     doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text, as `doc_id` and the columns made from the token ids.

    `columns` has their names and types. They are made from the ids of several texts and
    the number of ids up to the end of each text. Null and empty texts have none. Repeated rows are each encoded.
    """
    context = docs.sparkSession.sparkContext
    classes = context.broadcast(character_classes())
    kept = context.broadcast({})  # each Python worker fills its own copy, and has it for its later tasks

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not kept.value:
                kept.value.update(cache=TokenCache(make_merger()), columns=make_columns())
            for first, texts in text_batches(batch.column(1)):
                made = kept.value["columns"](*kept.value["cache"].encode(texts, classes.value))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), *made], ["doc_id", *columns])

    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kinds = {"doc_id": chosen.schema["doc_id"].dataType.simpleString()} | columns
    return chosen.mapInArrow(encode, ", ".join(f"{name} {kind}" for name, kind in kinds.items()))


def as_binary(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The bytes of all values up to each end, from the end before it on."""
    offsets = (np.append(0, ends) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, *map(pa.py_buffer, (offsets, np.ascontiguousarray(values)))])


def bpe_encode(docs: DataFrame, ranks_path: str | None = None, doc_id: str = "doc_id", text: str = "text",
               decoded: bool = False) -> DataFrame:
    """Encode every whole text by a rank file, without special tokens.

    Returns `doc_id`, `token_ids` (little-endian unsigned 32-bit numbers) and
    `token_ends`, which tells where in the text's UTF-8 bytes each token ends. With
    `decoded`, the ids are also decoded at once, as by `bpe_decode`. See
    `encode_documents` for odd rows. The path defaults to `byte_bpe_50k.tiktoken`
    in the folder that TOKENIZER_DIR names.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def from_ids() -> Callable[[np.ndarray, np.ndarray], list[pa.Array]]:
        lengths = token_lengths(ranks.value)
        vocabulary, begins = token_bytes(ranks.value, lengths)

        def make(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
            ends = np.cumsum(lengths[ids])
            text_ends = np.append(0, ends)[bounds]
            within = ends - np.repeat(np.append(0, text_ends[:-1]), np.diff(bounds, prepend=0))
            columns = [as_binary(ids, bounds), as_binary(within.astype("<u4"), bounds)]
            if decoded:
                columns.append(as_binary(np.frombuffer(decode_tokens(ids, ends, vocabulary, begins), np.uint8), text_ends))
            return columns

        return make

    columns = {"token_ids": "binary", "token_ends": "binary"} | ({"decoded": "binary"} if decoded else {})
    return encode_documents(docs, lambda: rank_merger(ranks.value), from_ids, columns, doc_id, text)


def bpe_decode(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add the decoded bytes as `decoded` to the result of `bpe_encode`."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(ranks_path or default_ranks()))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = token_lengths(ranks.value)
        vocabulary, begins = token_bytes(ranks.value, lengths)
        for batch in batches:
            at = batch.schema.get_field_index
            texts = [
                decode_tokens(np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64), vocabulary, begins)
                for ids, ends in zip(batch.column(at("token_ids")).to_pylist(), batch.column(at("token_ends")).to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             [*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, f"{column_types(encoded)}, decoded binary")


def decode_tokens(ids: np.ndarray, ends: np.ndarray, vocabulary: np.ndarray, begins: np.ndarray) -> bytes:
    """Put each token's bytes at its offset."""
    if not len(ids):
        return b""
    sizes = np.diff(ends, prepend=0)
    shift = begins[ids] - (ends - sizes)
    return vocabulary[np.arange(ends[-1]) + np.repeat(shift, sizes)].tobytes()


def token_lengths(ranks: dict[bytes, int]) -> np.ndarray:
    """Bytes of every token, by id."""
    lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    lengths[list(ranks.values())] = [len(token) for token in ranks]
    return lengths


def token_bytes(ranks: dict[bytes, int], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens by id, and where each token begins in them."""
    return np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8), np.cumsum(lengths) - lengths


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def column_types(frame: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in frame.schema)
