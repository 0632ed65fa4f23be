"""Toxicity scores from two Kneser-Ney word models, one of toxic and one of ordinary texts.

A word counts by the number of different words it follows, so a text copied a hundred times, or a word
repeated in one breath, weighs no more than once. From each count a fixed discount goes to a distribution
that both classes share; a word too rare to have evidence of its own is then as likely in one class as in
the other. A text's statistic is the highest log-likelihood ratio per word among its passages: an insult
weighs the same in a long text as in a short one, which the mean over a whole text would drown.

The models learn from a bounded sample of labelled texts. Only words with more contexts than the discount
carry evidence, so what is sent to every task is bounded by that sample too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripscope.llm.texts import rows_of, text_bytes, word_hashes

DISCOUNT = 3.0
PASSAGE = 3
#: Labelled texts that the models learn from at most.
MOST_LABELS = 20_000
#: Width of the steps in which thresholds are tried, and steepness of scores around the threshold.
STEP, STEEPNESS = 0.02, 6.0
#: A-Z become a-z, and other ASCII characters than letters and digits end a word.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def folded_hashes(data: bytes) -> np.ndarray:
    return word_hashes(data.translate(FOLDED).split())


@dataclass(frozen=True)
class ToxicityModel:
    """Words by ascending hash, and how much likelier each is in toxic texts, as a logarithm."""

    words: np.ndarray
    evidence_of: np.ndarray

    def evidence(self, hashes: np.ndarray) -> np.ndarray:
        """The evidence of each word; 0 for words that the model doesn't know."""
        if not len(self.words):
            return np.zeros(len(hashes))
        places = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[places] == hashes, self.evidence_of[places], 0.0)

    def statistic(self, data: bytes) -> float:
        """The highest mean evidence of ``PASSAGE`` words in a row, or of a shorter text; 0 without words."""
        evidence = self.evidence(folded_hashes(data))
        if not len(evidence):
            return 0.0
        width = min(PASSAGE, len(evidence))
        sums = np.concatenate([[0.0], np.cumsum(evidence)])
        return float((sums[width:] - sums[:-width]).max() / width)


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct pairs of neighbouring words by class, a text at a time."""
    names = ["word", "before", "toxic"]
    for batch in batches:
        found, size = [], 0
        for data, toxic in rows_of(batch, "data", "toxic"):
            words = folded_hashes(data)
            before = np.concatenate([[np.uint64(0)], words[:-1]])[:len(words)]
            pairs = np.unique(np.stack([words, before]), axis=1) if len(words) else np.empty((2, 0), np.uint64)
            found.append((*pairs.view(np.int64), np.full(pairs.shape[1], toxic, np.int8)))
            size += pairs.shape[1]
            if size > 200_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)
                found, size = [], 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=names)


def fit_toxicity(texts: DataFrame) -> ToxicityModel | None:
    """The models of texts with the columns ``data`` and ``toxic`` (0 or 1); None if a class has no words."""
    words = (texts.select("data", F.col("toxic").cast("tinyint").alias("toxic"))
             .mapInArrow(_contexts, "word long, before long, toxic tinyint").distinct()
             .groupBy("word").agg(F.count_if(F.col("toxic") == 0).alias("ordinary"),
                                  F.count_if(F.col("toxic") == 1).alias("toxic")).checkpoint())
    classes = ("ordinary", "toxic")
    sums = words.agg(*[F.sum(c) for c in classes], *[F.sum(F.least(F.lit(DISCOUNT), c)) for c in classes]).first()
    if not sums[0] or not sums[1]:
        return None
    totals, backoff = sums[:2], [sums[2] / sums[0], sums[3] / sums[1]]
    shared = (F.col("ordinary") + F.col("toxic") + 1) / (sum(totals) + 1)
    ordinary, toxic = (F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total / share + shared)
                       for c, total, share in zip(classes, totals, backoff))
    known = words.where((F.col("ordinary") > DISCOUNT) | (F.col("toxic") > DISCOUNT)).select("word", toxic - ordinary).toArrow()
    hashes = known.column(0).to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return ToxicityModel(hashes[order], known.column(1).to_numpy()[order])


def _statistics(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [model.statistic(data) for (data,) in rows_of(batch, "data")]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.float64())], names=["doc_id", "statistic"])


def _threshold(labelled: DataFrame) -> float:
    """The statistic that separates the classes with the fewest errors, in the middle of ties."""
    steps = labelled.groupBy(F.floor(F.col("statistic") / STEP).alias("step")).agg(
        F.count_if(F.col("toxic") == 0), F.count_if(F.col("toxic") == 1)).orderBy("step").collect()
    step, ordinary, toxic = np.array([tuple(row) for row in steps], np.int64).T
    errors = np.cumsum(toxic) + ordinary.sum() - np.cumsum(ordinary)
    best = int(np.argmin(errors))
    above = step[best + 1] if best + 1 < len(step) else step[best] + 1
    return float(step[best] + 1 + above) / 2 * STEP


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth whose labels are not learnt from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def score_toxicity(documents: DataFrame, labels: DataFrame, most_labels: int = MOST_LABELS) -> DataFrame:
    """A toxicity score from 0 to 1 for every document; from 0.5 on, ``predicted`` is 1.

    Only labels of documents outside the held-out fifth are learnt from, ``most_labels`` of them at most,
    drawn by the hash of doc_id. Only texts are scored, and all of them whole. NULL
    texts count as empty; rows that repeat get the same score. Labels that are NULL or other than 0 and 1
    are left out. If a class has no labelled words, every score is 0.
    """
    texts = documents.select("doc_id", text_bytes().alias("data"))
    learnt = (labels.where("toxic IN (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(most_labels))
    model = fit_toxicity(texts.join(learnt, "doc_id"))
    answer = [held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")]
    if model is None:
        return texts.withColumn("score", F.lit(0.0)).select("doc_id", *answer)
    kind = dict(documents.dtypes)["doc_id"]
    found = texts.mapInArrow(lambda batches: _statistics(batches, model), f"doc_id {kind}, statistic double").checkpoint()
    threshold = _threshold(found.join(learnt, "doc_id"))
    score = 1 / (1 + F.exp(-STEEPNESS * (F.col("statistic") - threshold)))
    return found.withColumn("score", score).select("doc_id", *answer)
