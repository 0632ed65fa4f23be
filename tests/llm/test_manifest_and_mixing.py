"""The dataset manifest and the mix of sources against plain versions, on small made-up tables."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tripscope.llm import manifest, mixing
from tripscope.llm.running_totals import totals_before

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place long, total string, digest int"


@pytest.fixture(scope="module")
def documents(spark):
    """One language over two blocks of nodes, one with nine documents, one alone, and odd rows; texts are made up."""
    rows = [(i, f"s{i % 3}", "en", 5, f"Text {i}") for i in range(1000, 6000)]
    rows += [(100 + i, "s1", None if i < 9 else "ü", None, "AbC é" * i) for i in range(10)]
    rows += [(200, None, "de", 0, None), (201, None, "de", 0, ""), (202, "", "de", 0, " \n"), (None, "s1", "de", 1, "a"),
             (203, "s2", "de", 1, "B"), (203, "s2", "de", 1, "B"), (204, "s2", "de", 60000, "Long words " * 30_000)]
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], SCHEMA).repartition(4)


def digest(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text) -> str:
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return digest("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root, and the siblings before and after every node on its way there."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            start = place - place % 8
            ways[i].append((nodes[start:place], nodes[place + 1:start + 8]))
            at[i] = place // 8
        nodes = [digest(nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], ways


def test_manifest_matches_a_plain_tree(documents):
    lowered = {"text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}
    groups = {}
    for row in documents.collect():
        groups.setdefault(row.lang, []).append((row.doc_id is not None, row.doc_id or 0, leaf(row, row.text), row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([node for *_, node, _ in sorted(groups[name], key=lambda x: x[:3])]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    expected = []
    for name, above in zip(names, upper):
        for (*_, node, row), way in zip(sorted(groups[name], key=lambda x: x[:3]), trees[name][1]):
            changed = row.doc_id is not None and row.doc_id % 3 == 0 and row.text is not None
            folded = leaf(row, row.text.lower()) if changed else node
            for before, after in way + above:
                folded = digest([*before, folded, *after])
            proof = digest(part for pair in way + above for side in pair for part in side)
            expected.append((str(row.doc_id), node, trees[name][0], root, proof, folded, folded == root))
    found = [(str(row[0]), *row[1:]) for row in manifest.merkle_manifest(documents, lowered).collect()]
    assert sorted(found) == sorted(expected)
    assert {row[-1] for row in found} == {True, False}


def test_manifest_of_one_document_and_of_none(documents):
    alone = manifest.merkle_manifest(documents.where("doc_id = 204"), {"text": F.lit("new")}).first()
    assert alone.leaf == alone.subroot == alone.root and alone.proof_sha256 == digest([]) and not alone.verified
    assert manifest.merkle_manifest(documents.where("false"), {}).count() == 0


def test_totals_before_hold_in_large_and_null_groups(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, "a").alias("name"), "id", (F.col("id") % 5).alias("n"))
    seen = {}
    found = totals_before(rows, "name", ["id"], "n").orderBy("id").collect()
    for row in found:
        assert row.before == seen.get(row[0], 0)
        seen[row[0]] = row.before + row.n
    assert all(row.total == seen[row[0]] for row in found) and len(found) == 3000


def shared(sizes: dict, weights: dict, most: int) -> dict:
    """Targets by handing on, again and again, what full sources can't take."""
    left, free, targets = float(sum(sizes.values())), set(sizes), {}
    while free:
        whole = sum(weights[name] for name in free)
        full = [name for name in free if left * weights[name] / whole > most * sizes[name]]
        for name in full or list(free):
            targets[name] = most * sizes[name] if full else left * weights[name] / whole
        left -= sum(targets[name] for name in full)
        free -= set(full or free)
    return targets


def test_mix_meets_the_targets(documents):
    found = mixing.mix_sources(documents, F.col("place") % 3 + 1).collect()
    words = {row.doc_id: len((row.text or "").encode().split()) for row in documents.collect()}
    assert len(found) == documents.count() and all(row.size == words[row.doc_id] for row in found)
    sources = {row.doc_id: row.source for row in documents.collect()}
    sizes, taken, target = {}, {}, {}
    for row in found:
        name = sources[row.doc_id]
        sizes[name] = sizes.get(name, 0) + row.size
        taken[name] = taken.get(name, 0) + row.taken
        target[name] = row.target
        assert 0 <= row.taken <= 3 * row.size
    order = sorted(sizes, key=lambda name: (name is None, name or ""))
    assert target == pytest.approx(shared(sizes, {name: i % 3 + 1 for i, name in enumerate(order)}, 3))
    assert all(abs(taken[name] - target[name]) < 1 for name in sizes)
    again = mixing.mix_sources(documents.repartition(7), F.col("place") % 3 + 1).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_mix_prefers_clean_documents_and_repeats_small_sources(spark):
    rows = [(i, "large", "plain words only " * 5 if i % 2 else "w## w$$ w!! " * 5) for i in range(2000)]
    rows += [(5000 + i, None, "a few words") for i in range(9)] + [(6000, "empty", None)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), F.lit(1)).collect()
    taken = {row.doc_id: row.taken for row in found}
    assert all(taken[5000 + i] == 9 for i in range(9)) and taken[6000] == 0
    few = mixing.mix_sources(spark.createDataFrame([*rows[:2000], *((9000 + i, "b", "x " * 30) for i in range(1000))],
                             "doc_id long, source string, text string"), F.when(F.col("source") == "b", 2).otherwise(1)).collect()
    clean = sum(row.taken for row in few if row.doc_id < 2000 and row.doc_id % 2)
    marked = sum(row.taken for row in few if row.doc_id < 2000 and row.doc_id % 2 == 0)
    assert clean > 2 * marked > 0
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"), F.lit(1)).count() == 0
