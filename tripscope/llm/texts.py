"""Whole texts as numpy arrays: words, word hashes and hashes of word windows.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return, which is what ``bytes.split`` yields. Operators ship texts to Python as binary columns, so
that no text is decoded only to be cut into words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHIFT = np.uint64(32)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text; NULL counts as the empty text."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def packed(data: bytes) -> bytes:
    """A text compressed behind its length, for tables that are written and shuffled several times."""
    return len(data).to_bytes(8) + pa.compress(data, "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True)


def with_packed_data(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows with their last column packed; NULL stays NULL."""
    for batch in batches:
        data = pa.array([None if data.as_py() is None else packed(data.as_py()) for data in batch.columns[-1]], pa.binary())
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], data], names=batch.schema.names)


def rows_of(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    """The rows of an Arrow batch, one Python value at a time."""
    columns = [batch.column(batch.schema.get_field_index(name)) for name in names]
    for row in range(batch.num_rows):
        yield tuple(column[row].as_py() for column in columns)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on every input bit."""
    values = (values ^ (values >> SHIFT)) * MULTIPLIER
    values = (values ^ (values >> np.uint64(29))) * MULTIPLIER
    return values ^ (values >> SHIFT)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` consecutive words; none if there are fewer words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * MULTIPLIER + hashes[i:i + count]
    return mixed(total)


def shingles(data: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a text, A-Z read as a-z.

    A text with fewer words has its whole sequence as the one shingle; without words, none.
    """
    hashes = word_hashes(data.lower().split())
    if not len(hashes):
        return hashes
    return np.unique(window_hashes(hashes, min(width, len(hashes))) + np.uint64(len(hashes) < width))


def without_clashes(documents: DataFrame, *added: str) -> DataFrame:
    """``documents`` without columns whose names the result needs for itself."""
    taken = {name.lower() for name in added}
    return documents.drop(*[c for c in documents.columns if c.lower() in taken])
