"""Column helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A table of at most so many bytes may be broadcast.
BROADCAST_BYTES = 64 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def space_words(text: Column) -> Column:
    """Words between ASCII white space; null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def fresh_name(frame: DataFrame, wanted: str) -> str:
    """`wanted`, or a longer name when the frame has a column called so."""
    taken = {name.lower() for name in frame.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def broadcast_if_small(frame: DataFrame, size: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark the frame for broadcast if its measured size allows it.

    `size` is the size in bytes of one row. A larger frame is returned as it
    is, so that its join shuffles both sides.
    """
    total = frame.agg(F.sum(size + F.lit(32))).first()[0] or 0
    return F.broadcast(frame) if total <= limit else frame
