"""Quality rules whose thresholds follow each language and source.

Fixed cutoffs judge a forum like a newspaper. Here every text gets a few rates, such as symbols per word,
and quantile sketches of them are kept per language and source. They alone say which rate is still usual
there; a text is rejected if it has more of something than that rate and chance explain. Sketches merge:
those of a language's sources give the language's own, which stands in where a source has too few texts, and
all languages together stand in for a rare one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.texts import rows_of, text_bytes, window_hashes, word_hashes

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUED = bytes(range(0x80, 0xC0))
MIN_WORDS = 50
#: What is counted -> what it is measured against, and the quantile up to which texts are surely usual. It is
#: higher for what most sound texts lack.
RATES = {"n_symbols": ("n_words", 0.75), "n_capitals": ("word_chars", 0.75),
         "n_repeat_words": ("n_words", 0.95), "n_dup_lines": ("n_words", 0.98)}
#: Rates stay usual up to so many times the distance between the median and that quantile beyond it.
SPANS = 4.0
#: Standard deviations by which chance may lift a count above the usual.
CHANCE = 3.0
#: Texts that a language and source need for thresholds of their own.
MIN_TEXTS = 200

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_capitals long"
NAMES = [part.split()[0] for part in COUNTS.split(", ")]


def text_counts(data: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS``: words, code points in words, symbols, lines equal to an earlier one,
    words in 3-word windows that the text repeats, and capitals A-Z."""
    words = data.split()
    joined = b"".join(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    windows = window_hashes(word_hashes(words), 3)
    covered = np.zeros(len(words), bool)
    if len(windows):
        _, group, times = np.unique(windows, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(times[group] > 1)
        for i in range(3):
            covered[starts + i] = True

    def found(characters: bytes) -> int:
        return len(joined) - len(joined.translate(None, characters))

    return (len(words), len(joined) - found(CONTINUED), found(SYMBOLS), len(lines) - len(set(lines)),
            int(covered.sum()), found(CAPITALS))


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = np.array([text_counts(data) for (data,) in rows_of(batch, "data")], np.int64).reshape(-1, len(NAMES))
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in range(3)), *(pa.array(counts[:, i]) for i in range(len(NAMES)))],
            names=["doc_id", "lang", "source", *NAMES])


def measured(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of every whole text."""
    kinds = dict(documents.dtypes)
    return documents.select("doc_id", "lang", "source", text_bytes().alias("data")).mapInArrow(
        _count_batches, f"doc_id {kinds['doc_id']}, lang string, source string, {COUNTS}")


def thresholds(counts: DataFrame) -> DataFrame:
    """Per language and source, the highest rate of everything in ``RATES`` that is still usual."""
    sketches = counts.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count("*").alias("texts"),
        *[F.kll_sketch_agg_double(F.col(name) / F.greatest(F.col(size), F.lit(1))).alias(name)
          for name, (size, _) in RATES.items()])
    merged = [F.kll_merge_agg_double(name).alias(name) for name in RATES]

    def limits(groups: DataFrame, prefix: str) -> list[Column]:
        found = []
        for name, (_, usual) in RATES.items():
            middle, upper = (F.kll_sketch_get_quantile_double(groups[name], F.lit(q)) for q in (0.5, usual))
            found.append((upper + SPANS * (upper - middle)).alias(f"{prefix}{name}"))
        return found

    language = sketches.groupBy("lang").agg(F.sum("texts").alias("texts"), *merged)
    everywhere = sketches.agg(*merged)
    own = sketches.select("lang", "source", F.col("texts").alias("own_texts"), *limits(sketches, "own_"))
    shared = language.select(F.col("lang").alias("of_lang"), F.col("texts").alias("lang_texts"),
                             *limits(language, "lang_"))
    overall = everywhere.select(*limits(everywhere, "all_"))
    return (own.join(shared, own.lang.eqNullSafe(shared.of_lang)).join(overall, F.lit(True), "left")
            .select(own.lang.alias("of_lang"), own.source.alias("of_source"), *[
                F.when(F.col("own_texts") >= MIN_TEXTS, F.col(f"own_{name}"))
                .when(F.col("lang_texts") >= MIN_TEXTS, F.col(f"lang_{name}"))
                .otherwise(F.col(f"all_{name}")).alias(f"most_{name}") for name in RATES]))


def judge_quality(documents: DataFrame) -> DataFrame:
    """Counts and verdict of every document.

    ``base_failed`` marks texts of under 50 words and texts more than half of whose words lie in
    repeated 3-word windows. The others are kept unless they have more symbols, capitals, repeated words
    or repeated lines than the usual rate of their language and source explains. NULL texts count as empty, NULL languages and sources form groups of their
    own, and repeated rows each get their row.
    """
    counts = measured(documents).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    counts = counts.checkpoint()
    usual = thresholds(counts)
    within = F.lit(True)
    for name, (size, _) in RATES.items():
        usual_count = F.col(f"most_{name}") * F.col(size)
        most = usual_count + CHANCE * F.sqrt(usual_count + CHANCE ** 2)
        within = within & (F.col(name) <= F.coalesce(most, F.lit(float("inf"))))
    return (counts.join(usual, counts.lang.eqNullSafe(usual.of_lang) & counts.source.eqNullSafe(usual.of_source),
                        "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    (~F.col("base_failed") & within).alias("kept")))
