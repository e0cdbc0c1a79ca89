"""Texts as arrays of code points, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_CHARS = 1_000_000


def held_out(id_col: Column) -> Column:
    """One row in five, chosen by its id, that models never learn from."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def chunks(column: pa.Array) -> Iterator[list[str]]:
    """The texts of an Arrow column (null as empty) in lists of about a million characters,
    which bounds memory; a longer text is a list of its own."""
    texts: list[str] = []
    size = 0
    for value in column:
        text = value.as_py() or ""
        if texts and size + len(text) > CHUNK_CHARS:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, each followed by a line feed, and where each text starts
    (with one more entry for the end)."""
    joined = "\n".join([*texts, ""])
    starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32), starts


@cache
def character_table(test: str) -> np.ndarray:
    """For every code point, whether the string method ``test`` holds (``isalpha`` ...)."""
    return np.fromiter((getattr(chr(c), test)() for c in range(0x110000)), bool, 0x110000)
