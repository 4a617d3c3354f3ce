"""Text quality by compression.

Two Zstandard dictionaries are built from good and bad labelled text. A text
that the good one helps more is likelier to be good. The difference in compressed size and
the size itself, both over the text's length, become a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that a fit uses at most, half for the dictionaries and half to calibrate.
FIT_ROWS = 8000
#: Characters that each row adds to its dictionary.
EXCERPT_CHARS = 512
#: Texts are compressed in blocks, so that a dictionary helps all of a long text alike.
BLOCK_BYTES = 1024
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries, and the weights of intercept, size difference and size."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def score(self, features: np.ndarray) -> np.ndarray:
        logit = self.weights[0] + features @ np.array(self.weights[1:])
        return 1 / (1 + np.exp(-np.clip(logit, -500, 500)))


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Compresses blocks with a dictionary, all of which is within reach."""
    reach = (len(content) + BLOCK_BYTES).bit_length()
    return zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
        compression_params=zstandard.ZstdCompressionParameters.from_level(
            LEVEL, dict_size=len(content), window_log=reach, hash_log=reach - 1, chain_log=reach - 1,
            write_content_size=False, write_checksum=False, write_dict_id=False))


def compressed_sizes(texts: list[str | None], good: bytes, bad: bytes) -> np.ndarray:
    """For each whole text: how much smaller the good dictionary makes it, and its smaller size, per byte.

    Null and empty texts have a difference of 0 and a size of 1.
    """
    compressors = [compressor(content) for content in (good, bad)]
    found = np.tile([0.0, 1.0], (len(texts), 1))
    for row, text in zip(found, texts):
        data = (text or "").encode()
        if data:
            blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
            by_good, by_bad = (sum(len(c.compress(block)) for block in blocks) for c in compressors)
            row[:] = (by_bad - by_good) / len(data), min(1.0, min(by_good, by_bad) / len(data))
    return found


def fit_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-5) -> tuple[float, ...]:
    """Logistic regression by Newton's method on standardised features."""
    centre, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([np.ones(len(features)), (features - centre) / spread])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -500, 500)))
        slope = x.T @ (p - labels) / len(labels) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x / len(labels) + ridge * np.eye(len(w))
        w -= np.linalg.solve(bend, slope)
    inner = w[1:] / spread
    return (float(w[0] - inner @ centre), *map(float, inner))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of documents whose labels no fit sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                label: str = "quality", fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on at most `fit_rows` labelled rows, chosen by a hash of the document id.

    Each dictionary holds an excerpt of every row drawn for it, a quarter of `fit_rows` at most.
    Rows without a label, held-out rows and labels of unknown documents don't
    count. With labels of fewer than two kinds every text scores that kind's share.
    """
    chosen = (labels.select(F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label"))
              .where("id is not null and label in (0, 1)").where(~held_out(F.col("id"))).distinct()
              .withColumn("draw", F.xxhash64("id", F.lit("fit"))))
    # As many bad rows as good ones for the dictionaries; calibration needs the true shares.
    calibrating = chosen.where("draw % 2 = 0").orderBy("draw", "id", "label").limit(fit_rows // 2)
    for_dictionary = [chosen.where(f"draw % 2 <> 0 and label = {k}").orderBy("draw", "id").limit(fit_rows // 4)
                      for k in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where("text <> ''")

    size = F.char_length("text")
    begin = 1 + F.pmod(F.xxhash64("text"), F.greatest(size - EXCERPT_CHARS, F.lit(1))).cast("int")
    excerpts = (texts.join(F.broadcast(for_dictionary[0].union(for_dictionary[1])), "id")
                .select("draw", "label", F.substring("text", begin, F.lit(EXCERPT_CHARS)).alias("excerpt"))
                .orderBy("draw", "excerpt").collect())
    good, bad = ("\n".join(r.excerpt for r in excerpts if r.label == k).encode() or b"\n" * 8
                 for k in (1, 0))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = compressed_sizes(batch.column(1).to_pylist(), good, bad)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sizes.T)], ["label", "difference", "size"])

    rows = (texts.join(F.broadcast(calibrating), "id").select("label", "text")
            .mapInArrow(measure, "label int, difference double, size double").collect())
    seen = np.array(sorted(map(tuple, rows)), float).reshape(-1, 3)
    if len({*seen[:, 0]}) < 2:
        share = seen[:, 0].mean() if len(seen) else 0.5
        return QualityModel(good, bad, (float(np.log((share + 1e-3) / (1 - share + 1e-3))), 0.0, 0.0))
    return QualityModel(good, bad, fit_weights(seen[:, 1:], seen[:, 0]))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add each whole text's score, 0 to 1, higher for better text; null and empty texts get one too."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(compressed_sizes(texts.tolist(), model.good, model.bad)))

    return docs.withColumn(score, scored(docs[text]))
