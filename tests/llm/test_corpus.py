"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests from a small list of invented words.
"""

from __future__ import annotations

import os
import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripscope.llm import (lines, near_duplicates, nearest, packing, quality, segmentation, token_counts,
                           toxicity, urls)
from tripscope.llm.queries import URL_RULES, document_segmentations, tokenizer_file

SYLLABLES = ["ba", "ce", "di", "fo", "gu", "la", "me", "ni", "po", "ru"]


def words(count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 5))) for _ in range(count)]


def edited(text: list[str], every: int) -> list[str]:
    return [f"x{i}" if i % every == every - 1 else word for i, word in enumerate(text)]


ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "Ünïcode … word"), (905, "a b"), (905, "a b")]


@pytest.fixture(scope="module")
def documents(spark):
    base = [words(200, seed) for seed in range(12)]
    rows = [(i, " ".join(text)) for i, text in enumerate(base)]
    rows += [(20 + i, " ".join(edited(base[0], 60 + i))) for i in range(8)]
    rows += [(40, " ".join(base[1])), (41, " ".join(base[1]).upper()), (42, " ".join(words(80, 50) + base[2][50:130]))]
    rows = [(i, text, "en", f"s{i % 2}", 1.0) for i, text in rows + ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_id double").repartition(3)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def test_near_duplicates_match_brute_force(documents):
    def shingles(text):
        found = (text or "").lower().split()
        return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()

    sets = {row.doc_id: shingles(row.text) for row in documents.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = min(group[a], group[b])
    found = near_duplicates.near_duplicate_groups(documents).collect()
    assert {row.doc_id: row.component_id for row in found} == group
    assert all(row.kept == (row.doc_id == row.component_id) and row.n_shingles == len(sets[row.doc_id]) for row in found)
    assert len(found) == documents.count()


def test_near_duplicates_meet_in_crowded_buckets(spark):
    form, rows = words(100, 502), []
    for i in range(1500):  # unlike one another, but all alike enough to crowd the buckets
        start = 6 + 13 * i % 78
        rows.append((i, " ".join([*form[:start], *(f"u{i}x{j}" for j in range(10)), *form[start + 10:]])))
    rows += [(2000, " ".join([*"abcde", *form[5:]])), (2001, " ".join([*form[:-5], *"vwxyz"]))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [row.doc_id for row in found.where("NOT kept").collect()] == [2001]


def test_packing_is_gapless_and_keeps_all_tokens(documents):
    capacity = packing.Capacity(tokens=300, documents=3, attention=70_000)
    found = packing.pack_documents(documents.dropDuplicates(["doc_id"]), tokenizer_file(), capacity).toPandas()
    for _, part in found.groupby("sequence_id"):
        part = part.sort_values("offset")
        assert (part.offset == part.length.cumsum() - part.length).all()
        assert part.length.sum() <= 300 and len(part) <= 3 and (part.length ** 2).sum() <= 70_000
    tokenizer = Tokenizer.from_file(tokenizer_file())
    for row in documents.dropDuplicates(["doc_id"]).collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0], np.uint32)
        own = found[found.doc_id == row.doc_id].sort_values("piece")
        assert own.length.sum() == len(ids)
        assert [crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length)] == own.ids_crc32.tolist()


def test_token_counts_match_the_library(documents):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    for row in token_counts.count_tokens(documents, tokenizer_file(), limit=100).collect():
        expected = len(tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids)
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (
            expected, len(texts[row.doc_id].encode()), expected > 100)


def test_quality_counts_and_thresholds(spark):
    assert quality.text_counts(b"a b c a b c\nx #\n\nx #\n")[:5] == (10, 10, 2, 1, 6)
    assert quality.text_counts("é ü".encode())[1] == 2
    rows = [(i, " ".join(words(100, i)), "en", "web") for i in range(300)]
    rows += [(1000, " ".join(w + "$$" for w in words(100, 7)), "en", "web"), (1001, "short", None, None)]
    verdicts = {r.doc_id: r for r in quality.judge_quality(
        spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert all(verdicts[i].kept for i in range(300))
    assert not verdicts[1000].kept and not verdicts[1000].base_failed and verdicts[1001].base_failed


def test_quality_follows_the_habits_of_a_source(spark):
    """The same text is unusual among plain texts and usual where all texts are full of symbols."""
    marked = " ".join(w + "$" * (i % 2) for i, w in enumerate(words(200, 5)))
    rows = [(i, " ".join(words(100, i)), "en", "news") for i in range(250)]
    rows += [(1000 + i, " ".join(w + "#" * (j % 3 != i % 2) for j, w in enumerate(words(100, i))), "en", "code")
             for i in range(250)]
    rows += [(2000, marked, "en", "news"), (2001, marked, "en", "code")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    rejected = {row.doc_id for row in quality.judge_quality(table).where("NOT kept").collect()}
    assert rejected == {2000}


def test_toxicity_on_held_out_documents(spark):
    draw = random.Random(3)
    rows = []
    for i in range(600):
        text = words(60, i)
        if i % 4 == 0:  # an invented insult
            for _ in range(3):
                text.insert(draw.randrange(60), draw.choice(["zorgling", "quabble"]))
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = toxicity.score_toxicity(table.drop("toxic"), table.drop("text")).join(table, "doc_id").where("held_out")
    assert found.count() > 50 and found.where("predicted = toxic").count() >= 0.97 * found.count()


def test_repeated_line_blocks_stay_once(spark):
    block = [" ".join(words(8, 100 + i)) for i in range(30)]
    rows = [(i, "\n".join([*(" ".join(words(6, 1000 * i + j)) for j in range(5)), *block, "end"])) for i in range(1, 4)]
    table = spark.createDataFrame([*rows, (9, None), (10, "")], "doc_id long, text string")
    found = {row.doc_id: row for row in lines.remove_repeated_chunks(table).collect()}
    assert found[1].text == rows[0][1] and found[1].removed_lines == 0 and found[9].text is None
    assert found[2].removed_lines >= 10 and set(found[2].text.split("\n")) < set(rows[1][1].split("\n"))
    assert rows[1][1].startswith("\n".join(found[2].text.split("\n")[:5]))


def test_lines_that_one_text_repeats_stay_once(spark):
    notice = [" ".join(words(6, i)) for i in range(3)]
    text = "\n".join([*notice, "one", *notice, "two", "three", *notice])
    found = lines.remove_repeated_chunks(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string"))
    assert [tuple(row) for row in found.collect()] == [(1, "\n".join([*notice, "one", "two", "three"]), 6)] * 2


def test_short_line_blocks_go_wherever_they_stand(spark):
    """Blocks of 3 to 30 lines, each in two documents between lines of their own."""
    def lines_of(seed: int, count: int) -> list[str]:
        return [" ".join(words(5, 100 * seed + i)) for i in range(count)]

    blocks = {i: lines_of(10_000 + i, size) for i, size in enumerate([3] * 30 + [5] * 20 + [10] * 10 + [30] * 5)}
    own = {i: (lines_of(i, 1 + i % 4), lines_of(500 + i, 2)) for i in range(2 * len(blocks))}
    rows = [(i, "\n".join([*own[i][0], *blocks[i % len(blocks)], *own[i][1]]), 1, 2) for i in own]
    table = spark.createDataFrame(rows, "doc_id long, text string, text_key int, Removed_Lines int")
    found = {row.doc_id: row for row in lines.remove_repeated_chunks(table).collect()}
    assert set(table.columns) - set(lines.remove_repeated_chunks(table).columns) == {"text_key", "Removed_Lines"}
    assert all(found[i].text == rows[i][1] for i in blocks)
    for size in (3, 5, 10, 30):
        later = [i + len(blocks) for i in blocks if len(blocks[i]) == size]
        assert sum(found[i].removed_lines for i in later) >= 0.9 * size * len(later)
    assert all(found[i].text.split("\n") in ([*own[i][0], *own[i][1]], rows[i][1].split("\n")) for i in own)


def test_segmentations_differ_and_decode_to_the_text(documents):
    model = tokenizer_file("piece_bpe_32k.model")
    found = segmentation.decode_pieces(segmentation.sample_segmentations(documents.dropDuplicates(["doc_id"]), model, k=3), model)
    texts = {row.doc_id: row.text or "" for row in documents.collect()}
    seen = {}
    for row in found.collect():
        assert row.decoded == texts[row.doc_id] and row.log_inclusion <= 0
        seen.setdefault(row.doc_id, []).append(tuple(row.ids))
    assert set(seen) == set(texts) and all(len(set(ids)) == len(ids) for ids in seen.values())


def test_segmentation_query_returns_pieces_and_texts(spark, documents, tmp_path):
    documents.dropDuplicates(["doc_id"]).write.parquet(f"{tmp_path}/documents.parquet")
    texts, seen = {row.doc_id: row.text or "" for row in documents.collect()}, set()
    for row in document_segmentations(spark, str(tmp_path)).collect():
        assert row.decoded == texts[row.doc_id] and (len(row.ids), len(row.decoded)) == (row.n_pieces, row.n_chars)
        seen.add(row.doc_id)
    assert seen == set(texts)


def test_segmentations_follow_their_probabilities():
    pieces = segmentation.lattice(tokenizer_file("piece_bpe_32k.model"))
    draws = 5000
    seeds = [int(x) for x in np.random.default_rng(1).integers(0, 1 << 62, draws)]
    counts, chances = {}, {}
    for (ids, log, _), *_ in pieces.samples(["tha ab"] * draws, seeds, 2):
        counts[tuple(ids)] = counts.get(tuple(ids), 0) + 1
        chances[tuple(ids)] = np.exp(log)
    assert all(abs(counts[ids] / draws - chances[ids]) < 0.03 for ids in counts)


@pytest.mark.parametrize("query_rows", [2048, 2])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, query_rows):
    monkeypatch.setattr(nearest, "QUERY_ROWS", query_rows)
    values = np.random.default_rng(0).normal(size=(3000, 8)).round(1)  # rounded, so that scores tie
    rows = [(i, value.tolist()) for i, value in enumerate(values)]
    odd = [(5000, None), (5020, []), (5040, [1.0, None] + [0.0] * 6), (5060, [float("nan")] * 8)]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>").repartition(4)
    found = nearest.nearest_vectors(table, F.col("vec_id") % 500 == 0, k=5, task_blocks=2).toPandas()
    whole = np.floor(64 * values).astype(int)
    for query in range(0, 3000, 500):
        scores = whole @ whole[query]
        expected = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:5]
        assert found[found.query_id == query].sort_values("rank").vec_id.tolist() == expected
    assert len(found) == 30


def test_url_rules(spark):
    cases = [("http://a.example.NET/en/x?q", "a.example.net", "/en/x", "example.net/en/", "allow"),
             ("https://b.net/en/", "b.net", "/en/", "net/", "block"), ("http://b.net", "b.net", "", None, "allow"),
             ("x://example.com/de/1#t", "example.com", "/de/1", "example.com/de/", "block"),
             ("x://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"), (None, "", "", None, "allow"),
             ("no scheme", "", "", None, "allow"), ("x://a.org/fr/://b", "a.org", "/fr/://b", "org/fr/", "allow")]
    pages = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "page_id long, url string")
    found = urls.filter_urls(pages, URL_RULES).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == [case[1:] for case in cases]


def test_cascade_is_exact_for_all_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    cascade = urls.Cascade.of(keys.where("key LIKE '%77'"), keys)
    wrong = keys.where(cascade.holds(F.col("key")) != F.col("key").like("%77"))
    assert len(cascade.levels) > 1 and wrong.count() == 0


def test_pipeline_keeps_columns_between_stages(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, " ".join(words(150, i)), "en", "web", 0) for i in range(30)]
    rows += [(100 + i, " ".join(words(150, i)), "en", "web", 0) for i in range(10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    columns = docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == columns
    assert sorted(row.doc_id for row in docs.collect()) == list(range(30))
