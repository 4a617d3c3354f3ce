"""Rows made up for the corpus tests."""

import random

SCHEMA = "doc_id long, text string, row_key string, chunk int, score double, kept string"


def invented_texts(seed: int, count: int) -> list[str]:
    """Texts of invented words that share some passages."""
    draw = random.Random(seed)
    words = ["".join(draw.choice("abcdeéß'X1.") for _ in range(draw.randrange(1, 9))) for _ in range(200)]
    passage = lambda low, high: " ".join(draw.choice(words) for _ in range(draw.randrange(low, high)))
    shared = [passage(5, 60) for _ in range(10)] + ["ab" * 90, "x" * 200]
    return ["\n".join(draw.choice(shared) if draw.random() < 0.4 else passage(1, 40)
                      for _ in range(draw.randrange(0, 6))) for _ in range(count)]


def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and ids, and columns with the operators' own names."""
    long_text = " ".join(f"word{i % 5000}" for i in range(60_000))
    rows = [(1, "One two three.\n\nOne two three."), (1, "One two three.\n\nOne two three."), (2, None), (3, ""),
            (None, "no id"), (None, None), (4, long_text), (5, long_text), (6, " \t\n"), (1, "another text")]
    return spark.createDataFrame([(*row, "k", 7, 0.5, "x") for row in rows], SCHEMA)
