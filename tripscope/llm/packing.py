"""Packing of tokenized documents into training sequences.

A sequence has room for tokens, for documents and for attention cost (the sum of squared lengths).
Pieces of equal length are interchangeable, so packing works on how many pieces have each length: a
table of at most ``capacity`` rows, whatever the corpus. Every length, longest first, goes to the open
sequences where it fits best by all three measures. The resulting plan says which of the pieces of a
length go where, and pieces are numbered within their length by parallel counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.texts import rows_of, text_bytes
from tripscope.llm.vocabulary import vocabulary

SEPARATOR = np.zeros(1, np.uint32).tobytes()
#: Pieces of one length that one task numbers.
PIECES_PER_GROUP = 100_000


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds; ``None`` sets no limit on documents or on attention cost."""

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None

    def longest(self) -> int:
        """The longest piece that any sequence can hold."""
        return self.tokens if self.attention is None else min(self.tokens, isqrt(self.attention))


def best_fit_plan(lengths: dict[int, int], capacity: Capacity) -> np.ndarray:
    """Where the pieces of each length go.

    ``lengths`` has the number of pieces of each length. A row (length, first, sequence, offset, each)
    says: from the piece numbered ``first`` of this length on, each ``each`` pieces go to one sequence,
    starting with ``sequence``, at ``offset`` and behind one another. Open sequences of equal contents
    are kept as one entry with a count. A piece goes where the residual capacities left over have the
    smallest norm, weighted by how scarce each capacity is over the whole corpus.
    """
    full = np.array([capacity.tokens, capacity.documents or np.inf, capacity.attention or np.inf])
    demand = np.array([[n, 1, n * n] for n in lengths], float).reshape(-1, 3)
    weights = np.array(list(lengths.values()), float) @ (demand / full)
    limited = np.isfinite(full)
    weights, scale = weights[limited] / max(weights.sum(), 1e-9), full[limited]
    rooms, held = np.empty((0, 3)), []  # by entry: residual capacities; first sequence and count
    plan, opened = [], 0
    for length in sorted(lengths, reverse=True):
        need, first, left = np.array([length, 1, length * length], float), 0, lengths[length]
        while left:
            fits = np.flatnonzero((rooms >= need).all(axis=1))
            if len(fits):
                over = (rooms[fits] - need)[:, limited] / scale
                entry = fits[np.argmin((over ** 2) @ weights)]
                room, (sequence, count) = rooms[entry], held[entry]
            else:
                entry, room, sequence, count = None, full, opened, left
            each = int(min(left, (room // need)[limited].min()))
            used = min(count, left // each)
            plan.append((length, first, sequence, capacity.tokens - int(room[0]), each))
            if entry is None:
                opened += used
            elif used < count:
                held[entry] = (sequence + used, count - used)
            else:
                rooms = np.delete(rooms, entry, axis=0)
                held.pop(entry)
            rest = room - each * need
            if rest[0] > 0:
                rooms, held = np.vstack([rooms, rest]), [*held, (sequence, used)]
            first, left = first + used * each, left - used * each
    return np.array(plan, np.int64).reshape(-1, 5)


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer: str, longest: int) -> Iterator[pa.RecordBatch]:
    words = vocabulary(tokenizer)
    for batch in batches:
        rows, found = [], []
        for row, (data,) in enumerate(rows_of(batch, "data")):
            ids = words.text(data) + SEPARATOR
            for piece, start in enumerate(range(0, len(ids) // 4, longest)):
                part = ids[4 * start:4 * (start + longest)]
                rows.append(row)
                found.append((piece, start, len(part) // 4, crc32(part)))
        found = np.array(found, np.int64).reshape(-1, 4)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(found[:, 0], pa.int32()),
             *(pa.array(found[:, i]) for i in (1, 2, 3))], names=["doc_id", "piece", "start", "length", "ids_crc32"])


def _places(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    key = lambda length, number: (length << 44) + number
    plan = plan[np.argsort(key(plan[:, 0], plan[:, 1]))]
    keys = key(plan[:, 0], plan[:, 1])
    for batch in batches:
        length, number = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
        _, first, sequence, offset, each = plan[np.searchsorted(keys, key(length, number), "right") - 1].T
        after, behind = np.divmod(number - first, each)
        rest = batch.drop_columns(["number"])
        yield pa.RecordBatch.from_arrays(
            [*rest.columns, pa.array(sequence + after), pa.array(offset + behind * length)],
            names=[*rest.schema.names, "sequence_id", "offset"])


def pack_documents(documents: DataFrame, tokenizer: str, capacity: Capacity = Capacity()) -> DataFrame:
    """The place of every piece of every document in sequences.

    A document is its token ids and a closing 0; it is cut only if no sequence could hold it whole.
    ``tokenizer`` is the file of a vocabulary that drops white space, readable by every executor. NULL
    texts count as empty. Repeated rows are packed each for itself.
    """
    kind = dict(documents.dtypes)["doc_id"]
    longest = capacity.longest()
    columns = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"
    pieces = (documents.select("doc_id", text_bytes().alias("data"))
              .mapInArrow(lambda batches: _pieces(batches, tokenizer, longest), columns).checkpoint())
    lengths = {row.length: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = best_fit_plan(lengths, capacity)

    groups = sum(lengths.values()) // PIECES_PER_GROUP + 1
    pieces = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece"))
    numbered = (pieces.withColumn("within", within).join(starts, ["length", "group"])
                .select("doc_id", "piece", "start", "length", "ids_crc32",
                        (F.col("before") + F.col("within") - 1).alias("number")))
    return numbered.mapInArrow(lambda batches: _places(batches, plan), f"{columns}, sequence_id long, offset long")
