"""Helpers that run inside tasks: batches in small slices, word hashes, and token ids kept per word."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256

# Odd multipliers that mix the hashes of neighbouring words into one hash per window.
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
                 0x27D4EB2F165667C5], dtype=np.uint64)


def slices(batches: Iterable[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into slices small enough to hold as Python strings."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema of columns written as in SQL; call it on the driver."""
    return to_arrow_schema(StructType.fromDDL(columns))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash per window of `width` neighbouring words (at most five); none if there are fewer words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = hashes[:n] * MIX[0]
    for i in range(1, width):
        out += hashes[i:i + n] * MIX[i]
    return out ^ (out >> np.uint64(29))


class WordCodes(dict):
    """Encoded form of each word seen, so that a frequent word is tokenised once per task.

    `encode` turns a list of words (all strings or all bytes) into a list of byte strings.  When the table
    holds `limit` words it is emptied and refilled, which bounds its memory and
    changes no result.
    """

    def __init__(self, encode: Callable[[list], list[bytes]], limit: int = 500_000):
        super().__init__()
        self.encode, self.limit = encode, limit

    def join(self, texts_words: list[list]) -> list[bytes]:
        """The codes of each text's words, one after the other."""
        unseen = list(set().union(*texts_words).difference(self))
        if len(self) + len(unseen) > self.limit:
            self.clear()
            unseen = list(set().union(*texts_words))
        self.update(zip(unseen, self.encode(unseen), strict=True))
        return [b"".join(map(self.__getitem__, words)) for words in texts_words]
