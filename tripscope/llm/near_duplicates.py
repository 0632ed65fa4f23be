"""Groups of near-duplicate documents by SetSketch registers.

A document's set of word shingles becomes a row of registers. A register keeps the smallest of many
exponentially distributed hashes, rounded down to a power of ``BASE`` and truncated to one byte. Registers
of a union are the larger registers of its parts, so sketches merge, and similar sets agree in many
registers. Documents that agree in a whole band of registers meet in a bucket. Within buckets, sorted by
all registers, each document is compared with its neighbours by a joint likelihood over the registers that
are equal, larger and smaller. Pairs that may reach the threshold are confirmed on their full shingle sets.

In a crowded bucket two similar sets may lie too far apart to be compared. Sets of such buckets that are
still in different groups are therefore compared with one another block by block. A task takes two blocks and
returns confirmed links only, so time may grow with the square of such a crowd, but no table does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tripscope.llm.components import connected_components
from tripscope.llm.texts import rows_of, shingles, text_bytes

BANDS, BAND = 30, 6
REGISTERS = BANDS * BAND
BASE = 1.1
#: Register value of a hash near 1; smaller hashes give larger values.
LOWEST = 32
#: Neighbours in a sorted bucket that each document is compared with.
NEIGHBOURS = 64
#: Bytes of text in a block of a crowded bucket; a task takes two blocks.
BLOCK_BYTES = 1 << 24
#: How far below the threshold an estimate may lie for the pair to be confirmed on full sets.
MARGIN = 0.1

_random = np.random.default_rng(7)
FACTORS = _random.integers(0, 1 << 32, REGISTERS, np.uint32) | np.uint32(1)
TERMS = _random.integers(0, 1 << 32, REGISTERS, np.uint32)
SIMILARITIES = np.linspace(0.0, 1.0, 101)


def registers(found: np.ndarray) -> np.ndarray:
    """The registers of a non-empty set of 64-bit hashes."""
    short = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    for start in range(0, len(short), 512):
        np.minimum(least, (short[start:start + 512, None] * FACTORS + TERMS).min(axis=0), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0 ** 32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)) + LOWEST, 0, 255).astype(np.uint8)


def estimate(larger: np.ndarray, smaller: np.ndarray, size: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of pairs of sets of known sizes.

    ``larger`` and ``smaller`` count the registers in which the first set exceeds the second and the
    reverse; the remaining ones are equal.
    """
    share = (size / (size + other))[:, None]
    possible = SIMILARITIES <= np.minimum(share / (1 - share), (1 - share) / share)

    def exceeds(part: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(part, 0, 1) * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    up, down = exceeds(share - (1 - share) * SIMILARITIES), exceeds(1 - share - share * SIMILARITIES)
    equal = REGISTERS - larger - smaller
    likelihood = (larger[:, None] * np.log(up) + smaller[:, None] * np.log(down)
                  + equal[:, None] * np.log(np.clip(1 - up - down, 1e-9, 1)))
    return SIMILARITIES[np.argmax(np.where(possible, likelihood, -np.inf), axis=1)]


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, sketches = [], [], []
        for (data,) in rows_of(batch, "data"):
            found = shingles(data, width)
            sizes.append(len(found))
            keys.append(xxh3_128_digest(found.tobytes()) if len(found) else None)
            sketches.append(registers(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(sketches, pa.binary())], names=["doc_id", "n_shingles", "set_key", "registers"])


def _neighbours(batches: Iterator[pa.RecordBatch], threshold: float, few: bool) -> Iterator[pa.RecordBatch]:
    """Likely pairs of different components among rows sorted by bucket.

    The last rows of a batch meet the next batch too. With ``few``, each row gets one partner only: the
    smallest that seems to reach the threshold, else the likeliest. Otherwise a pair that shares several
    buckets comes from the first of them that is not crowded.
    """
    waiting = None
    for batch in batches:
        rows = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(6)]
        rows.append(np.frombuffer(b"".join(batch.column(6).to_pylist()), np.uint8).reshape(-1, REGISTERS))
        old = len(waiting[0]) if waiting else 0
        if old:
            rows = [np.concatenate(x) for x in zip(waiting, rows)]
        bucket, ids, sizes, components, bands, crowded, sketches = rows
        pairs = []
        for step in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            first = np.flatnonzero(bucket[step:] == bucket[:-step])
            if not len(first):
                break
            first = first[first + step >= old]
            second = first + step
            near = (np.minimum(sizes[first], sizes[second]) >= threshold * np.maximum(sizes[first], sizes[second]) - 1e-9)
            near &= components[first] != components[second]
            first, second = first[near], second[near]
            equal = np.count_nonzero(sketches[first] == sketches[second], axis=1)
            near = equal >= (threshold - MARGIN - 0.02) * REGISTERS  # fewer can't give such an estimate
            first, second = first[near], second[near]
            larger = (sketches[first] > sketches[second]).sum(axis=1)
            smaller = (sketches[first] < sketches[second]).sum(axis=1)
            likeness = estimate(larger, smaller, sizes[first], sizes[second])
            found = likeness >= threshold - MARGIN
            pairs.append((first[found], second[found], likeness[found]))
        waiting = [x[-NEIGHBOURS:] for x in rows]
        if not pairs:
            continue
        first, second, likeness = (np.concatenate(x) for x in zip(*pairs))
        if few:
            order = np.lexsort((-likeness, second))
            likeliest = order[np.unique(second[order], return_index=True)[1]]
            sure = np.flatnonzero(likeness >= threshold)
            order = sure[np.lexsort((ids[first[sure]], second[sure]))]
            smallest = order[np.unique(second[order], return_index=True)[1]]
            chosen = np.concatenate([smallest, likeliest[~np.isin(second[likeliest], second[smallest])]])
        else:
            common = (sketches[first] == sketches[second]).reshape(-1, BANDS, BAND).all(axis=2)
            common &= (crowded[first][:, None] >> np.arange(BANDS)) & 1 == 0
            chosen = np.flatnonzero(np.argmax(common, axis=1) == bands[first])
        a, b = ids[first[chosen]], ids[second[chosen]]
        found = np.unique(np.stack([np.maximum(a, b), np.minimum(a, b)]), axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["a", "b"])


def _confirmed(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    last_id, last = None, None
    for batch in batches:
        linked = []
        for a, data, other in rows_of(batch, "a", "data_a", "data_b"):
            if a != last_id:
                last_id, last = a, shingles(data, width)
            found = shingles(other, width)
            common = len(np.intersect1d(last, found, assume_unique=True))
            linked.append(100 * common >= percent * (len(last) + len(found) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def _bucket_members(sets: DataFrame) -> DataFrame:
    """The sets in each bucket that has several; ``crowded`` has a bit for each band whose bucket has many."""
    bands = F.array(*[F.struct(F.lit(i).alias("band"), F.xxhash64(F.lit(i), F.substring("registers", i * BAND + 1, BAND))
                               .alias("bucket")) for i in range(BANDS)])
    places = sets.where("n_shingles > 1").select("id", F.inline(bands))
    shared = places.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    places = places.join(shared, "bucket").checkpoint()
    crowded = places.where(F.col("members") > NEIGHBOURS).groupBy("id").agg(
        F.sum(F.expr("shiftleft(1L, band)")).alias("crowded"))
    known = places.select("id").distinct().join(sets, "id").join(crowded, "id", "left").select(
        "id", "n_shingles", "registers", F.coalesce("crowded", F.lit(0)).cast("long").alias("crowded"))
    return places.select("bucket", "band", "id").join(known, "id")


def _likely_pairs(members: DataFrame, groups: DataFrame | None, threshold: float, few: bool) -> DataFrame:
    """Pairs in a common bucket that may reach the threshold and are not in one of ``groups`` yet."""
    component = F.col("id")
    if groups is not None:
        members, component = members.join(groups, "id", "left"), F.coalesce("component", "id")
    rows = members.select("bucket", "id", "n_shingles", component.alias("component"), "band", "crowded", "registers")
    # Without ``few``, buckets are small, and a pair comes from one of them only: no bucket may be split.
    dealt = rows.repartitionByRange("bucket", "registers") if few else rows.repartition("bucket")
    return (dealt.sortWithinPartitions("bucket", "registers", "id")
            .mapInArrow(lambda batches: _neighbours(batches, threshold, few), "a long, b long").distinct().checkpoint())


def _links_between_blocks(rows: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between sets of two blocks of a crowded bucket that are in different components.

    Once a link joins two components, no more links between them are looked for. Pairs that share an earlier
    crowded bucket are left to it.
    """
    ids, sizes, components, bands, crowded, block, first, second = (rows[name].to_numpy() for name in (
        "id", "n_shingles", "component", "band", "crowded", "block", "first", "second"))
    sketches = np.frombuffer(b"".join(rows["registers"].to_pylist()), np.uint8).reshape(-1, REGISTERS)
    data, components, sets = rows["data"].to_pylist(), components.copy(), {}
    threshold, links = percent / 100, []

    def shingles_of(row: int) -> np.ndarray:
        if row not in sets:
            sets[row] = shingles(data[row], width)
        return sets[row]

    right = np.flatnonzero(block == second[0])
    for row in np.flatnonzero(block == first[0]):
        others = right[right > row] if first[0] == second[0] else right
        near = components[others] != components[row]
        near &= np.minimum(sizes[others], sizes[row]) >= threshold * np.maximum(sizes[others], sizes[row]) - 1e-9
        others = others[near]
        same = sketches[others] == sketches[row]
        near = np.count_nonzero(same, axis=1) >= (threshold - MARGIN - 0.02) * REGISTERS
        others, same = others[near], same[near]
        if not len(others):
            continue
        common = same.reshape(-1, BANDS, BAND).all(axis=2) & ((crowded[row] >> np.arange(BANDS)) & 1 == 1)
        larger = (sketches[row] > sketches[others]).sum(axis=1)
        smaller = (sketches[row] < sketches[others]).sum(axis=1)
        likeness = estimate(larger, smaller, np.full(len(others), sizes[row]), sizes[others])
        for other in others[(likeness >= threshold - MARGIN) & (np.argmax(common, axis=1) == bands[row])]:
            if components[other] == components[row]:
                continue
            shared = len(np.intersect1d(shingles_of(row), shingles_of(other), assume_unique=True))
            if 100 * shared >= percent * (sizes[row] + sizes[other] - shared):
                links.append((max(ids[row], ids[other]), min(ids[row], ids[other])))
                components[components == components[other]] = components[row]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _crowded_links(members: DataFrame, groups: DataFrame, suspects: DataFrame, width: int, percent: int) -> DataFrame:
    """Confirmed links between the different components that a crowded bucket still holds."""
    crowd = (members.where("shiftright(crowded, band) % 2 = 1").join(groups, "id", "left")
             .withColumn("component", F.coalesce("component", "id"))
             .join(suspects.select(F.col("doc_id").alias("id"), F.length("data").alias("bytes")), "id")).checkpoint()
    blocks = crowd.groupBy("bucket").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks")).where("low != high").select("bucket", "blocks")
    # A row goes to every pair of blocks that its own block is part of.
    placed = (crowd.join(blocks, "bucket").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
              .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}))
    return (placed.drop("bytes", "blocks", "other").join(suspects.withColumnRenamed("doc_id", "id"), "id")
            .groupBy("bucket", "first", "second")
            .applyInArrow(lambda rows: _links_between_blocks(rows, width, percent), "a long, b long").distinct())


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Shingle count, group and verdict of every document.

    Documents are linked if their sets of ``width``-word shingles share at least ``percent`` hundredths of
    their union. ``component_id`` is the smallest doc_id that links reach, and ``kept`` marks its document.
    Equal sets are sketched as one. In two rounds, a few likely links of each document are confirmed, which
    joins most groups; then all likely pairs of different groups are confirmed, first those in small buckets,
    last those in crowded ones.

    Texts that are NULL or have no words have no shingles and no links. Rows with the same doc_id are the
    same document. Rows without a doc_id are kept and belong to no group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("data"))
    sketches = texts.mapInArrow(lambda batches: _sketches(batches, width),
                                "doc_id long, n_shingles long, set_key binary, registers binary").checkpoint()
    sets = (sketches.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("set_key")
            .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"),
                 F.first("registers").alias("registers"), F.count("*").alias("copies"))).checkpoint()
    members = _bucket_members(sets).checkpoint()
    suspects = texts.join(members.select(F.col("id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    suspects = suspects.checkpoint()
    first = suspects.select(F.col("doc_id").alias("a"), F.col("data").alias("data_a"))
    second = suspects.select(F.col("doc_id").alias("b"), F.col("data").alias("data_b"))

    def confirmed(places: str, groups: DataFrame | None, few: bool) -> DataFrame:
        pairs = _likely_pairs(members.where(places), groups, percent / 100, few)
        return pairs.join(second, "b").join(first, "a").mapInArrow(
            lambda batches: _confirmed(batches, width, percent), "a long, b long").checkpoint()

    groups = connected_components(confirmed("band < 5", None, few=True)).checkpoint()
    links = confirmed("band >= 5", groups, few=True).union(groups.select("id", "component"))
    groups = connected_components(links).checkpoint()
    links = (confirmed("shiftright(crowded, band) % 2 = 0", groups, few=False)
             .union(_crowded_links(members, groups, suspects, width, percent).checkpoint())
             .union(groups.select("id", "component")))
    groups = connected_components(links).checkpoint()

    copies = sets.where("copies > 1").select("set_key", F.col("id").alias("copy_of"))
    return (sketches.join(copies, "set_key", "left").withColumn("id", F.coalesce("copy_of", "doc_id"))
            .join(groups, "id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
