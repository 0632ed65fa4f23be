"""Removal of line blocks that documents share, such as menus, notices and signatures.

A rolling hash over the last lines of a text says where a boundary lies, so a block has the same boundaries
wherever it stands. Boundaries are dense, and even a block of three lines nearly always has one. Documents
whose boundaries occur again somewhere are looked at line by line: from a boundary, a repeated chunk grows in
both directions for as long as each line and its neighbour stand side by side at an earlier place too. There
the block stays. Hashes only nominate documents; lines are removed once their bytes have been compared.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripscope.llm.texts import rows_of, text_bytes, unpacked, with_packed_data, without_clashes

#: Of so many places between lines, one is no boundary.
SPARED = 4
#: Bytes that a chunk needs before it can be removed; it always has two lines with text.
LEAST_BYTES = 40


def neighbours(data: bytes) -> list[tuple[int, int, bytes]]:
    """Every line with text and the next such line: their numbers and both lines as one text."""
    lines = data.split(b"\n")
    filled = [number for number, line in enumerate(lines) if line.strip()]
    return [(first, second, lines[first] + b"\n" + lines[second]) for first, second in pairwise(filled)]


def boundary(both: bytes) -> int | None:
    """The hash of two neighbouring lines if there is a boundary."""
    value = xxh3_64_intdigest(both)
    return value - (1 << 63) if (value >> 32) % SPARED else None


def boundaries(data: bytes) -> Counter[int]:
    """The boundaries of a text, and how often each occurs."""
    found = Counter(boundary(both) for _, _, both in neighbours(data))
    del found[None]
    return found


def candidates(data: bytes, repeated: set[int]) -> Iterator[tuple[int, int, bytes]]:
    """The neighbours that may stand elsewhere too: repeated boundaries, and what lies between them and others."""
    marked = [(pair, boundary(pair[2])) for pair in neighbours(data)]
    for is_own, run in groupby(marked, key=lambda x: x[1] is not None and x[1] not in repeated):
        run = list(run)
        if not is_own and any(value is not None for _, value in run):
            yield from (pair for pair, _ in run)


def chunks(spans: list[tuple[int, int]], lines: list[bytes]) -> list[tuple[int, int]]:
    """First and last line of the chunks that repeated neighbours make up, without too small ones."""
    found: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if found and first <= found[-1][1]:
            found[-1] = found[-1][0], max(last, found[-1][1])
        else:
            found.append((first, last))
    return [(first, last) for first, last in found if sum(map(len, lines[first:last + 1])) >= LEAST_BYTES]


def _boundary_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [boundaries(data) for (data,) in rows_of(batch, "data")]
        rows = pa.array([row for row, hashes in enumerate(found) for _ in hashes], pa.int64())
        values = pa.array([value for hashes in found for value in hashes], pa.int64())
        times = pa.array([count for hashes in found for count in hashes.values()], pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.select(["doc_id", "text_key"]).take(rows).columns, values, times],
                                         names=["doc_id", "text_key", "boundary", "times"])


def _neighbour_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(row, *pair) for row, (data, repeated) in enumerate(rows_of(batch, "data", "repeated"))
                 for pair in candidates(unpacked(data), set(repeated))]
        rows, first, last, lines = zip(*found) if found else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [*batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64())).columns,
             pa.array(first, pa.int32()), pa.array(last, pa.int32()), pa.array(lines, pa.binary())],
            names=["doc_id", "text_key", "first", "last", "lines"])


def _without_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, removed = [], []
        for data, spans in rows_of(batch, "text", "spans"):
            text, count = None if data is None else unpacked(data), 0
            if spans:
                lines = text.split(b"\n")
                for first, last in reversed(chunks([(s["first"], s["last"]) for s in spans], lines)):
                    del lines[first:last + 1]
                    count += last + 1 - first
                text = b"\n".join(lines)
            texts.append(text)
            removed.append(count)
        rest = batch.drop_columns(["text", "spans"])
        yield pa.RecordBatch.from_arrays([*rest.columns, pa.array(texts, pa.binary()).cast(pa.string()), pa.array(removed, pa.int64())],
                                         names=[*rest.schema.names, "text", "removed_lines"])


def remove_repeated_chunks(documents: DataFrame) -> DataFrame:
    """``documents`` without line chunks that stand earlier in the corpus, and ``removed_lines``.

    Earlier is what has the smaller doc_id or, in the same text, comes first; every line keeps one place at
    least. Lines without text count as part of a chunk only between its other lines. NULL texts stay NULL.
    Rows that are equal in doc_id and text are one document and are treated alike. Rows without a doc_id are
    returned as they are. A column called ``removed_lines`` is replaced, and columns called ``text_key`` or
    ``spans`` are left out, as the removal needs the names.
    """
    key = ["doc_id", "text_key"]
    keys = f"doc_id {dict(documents.dtypes)['doc_id']}, text_key long"
    texts = (documents.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull())
             .select("doc_id", F.xxhash64("text").alias("text_key"), text_bytes().alias("data")))
    places = texts.mapInArrow(_boundary_rows, f"{keys}, boundary long, times int").distinct().checkpoint()
    repeated = places.groupBy("boundary").agg(F.sum("times").alias("times")).where("times > 1").select("boundary")
    nominated = places.join(repeated, "boundary", "left_semi").groupBy(key).agg(F.collect_list("boundary").alias("repeated"))
    packed = texts.mapInArrow(with_packed_data, f"{keys}, data binary")
    pairs = packed.join(nominated, key).dropDuplicates(key).mapInArrow(
        _neighbour_rows, f"{keys}, first int, last int, lines binary").checkpoint()
    place = F.struct("doc_id", "text_key", "first")
    earliest = pairs.groupBy("lines").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    later = (pairs.join(earliest, "lines").where(place != F.col("earliest"))
             .groupBy(key).agg(F.collect_list(F.struct("first", "last")).alias("spans")))

    rest = without_clashes(documents, "removed_lines", "text_key", "spans")
    order = [c for c in rest.columns if c != "text"]
    types = ", ".join(f"`{c}` {t}" for c, t in rest.select(order).dtypes)
    whole = rest.select(*order, F.xxhash64("text").alias("text_key"), F.col("text").cast("binary")).mapInArrow(
        with_packed_data, f"{types}, text_key long, text binary")
    marked = whole.join(later, key, "left")
    return (marked.select(*order, "text", "spans")
            .mapInArrow(_without_chunks, f"{types}, text string, removed_lines long")
            .select(*rest.columns, "removed_lines"))
