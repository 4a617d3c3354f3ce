"""Token ids in ORC files, ordered by document id.

ORC keeps the ids as run-length encoded integers in stripes that are read in
parallel. Row indexes and Bloom filters on the document id let a reader skip
what cannot hold a wanted document.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fuelwatch.llm.byte_bpe import column_types, encode_documents

STRIPE_BYTES = 64 << 20
INDEX_ROWS = 1000


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in the vocabulary: printable ones for themselves."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def library_merger(tokenizer_json: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes pieces with a tokenizer file's own model; special tokens are plain text."""
    model, letters = Tokenizer.from_str(tokenizer_json).model, byte_letters()
    spelled = lambda piece: piece.encode().decode("latin-1").translate(letters)
    return lambda pieces: [[token.id for token in model.tokenize(spelled(piece))] for piece in pieces]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = 0,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every whole text and write its ids in ascending order of document id.

    Each document ends with `end_id`, also one whose text is null or empty.
    Null ids come first; rows with equal ids are all written. The column
    `row_order` ascends over all files, and `n_tokens` tells lengths without reading the ids. The tokenizer defaults to
    `byte_bpe_50k.json` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    ordered = (docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))

    def as_lists(ids: np.ndarray, bounds: np.ndarray) -> list[pa.Array]:
        with_ends = pa.array(np.insert(ids, bounds, end_id).view("<i4"))
        offsets = np.append(0, bounds + np.arange(1, len(bounds) + 1)).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(offsets), with_ends)]

    (encode_documents(ordered, lambda: library_merger(model.value), lambda: as_lists, {"token_ids": "array<int>"})
     .withColumn("n_tokens", F.size("token_ids").cast("long"))
     .withColumn("row_order", F.monotonically_increasing_id())
     .write.option("orc.stripe.size", STRIPE_BYTES).option("orc.row.index.stride", INDEX_ROWS)
     .option("orc.bloom.filter.columns", "doc_id").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: `doc_id`, `token_ids`, `n_tokens`, `row_order`."""
    return spark.read.orc(path)


def token_positions(tokens: DataFrame) -> DataFrame:
    """Where each document lies in the whole sequence of ids, and a checksum of its ids.

    Returns `doc_id`, `start` (ids of all documents before it), `n_tokens` and
    `ids_crc32` (of the ids as little-endian unsigned 32-bit numbers).
    """
    def sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            bounds = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(bounds).astype(np.int64)),
                 pa.array(sums, pa.int64())], ["doc_id", "row_order", "n_tokens", "ids_crc32"])

    chosen = tokens.select("doc_id", "row_order", "token_ids")
    part = F.shiftright("row_order", 33).alias("part")  # one for each written partition
    counted = (chosen.mapInArrow(sum_up, f"{column_types(chosen.drop('token_ids'))}, n_tokens bigint, ids_crc32 bigint")
               .withColumn("part", part))
    parts = (tokens.groupBy(part).agg(F.sum("n_tokens").alias("in_part"))
             .withColumn("before_part", F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")))
    within = F.sum("n_tokens").over(Window.partitionBy("part").orderBy("row_order")) - F.col("n_tokens")
    return (counted.withColumn("within", within).join(parts, "part")
            .select("doc_id", (F.col("before_part") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
