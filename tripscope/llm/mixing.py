"""Mixing sources to target weights: how many words of each document a training mix takes.

Sources share a budget by weight. A source whose share is larger than itself is repeated: whole epochs
first, then a part of it. That part is a weighted sample without replacement after Efraimidis and
Spirakis: every document draws an exponential key with its quality as rate, and documents are taken in
order of their keys until their words fill the budget.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripscope.llm.running_totals import totals_before

WORD = r"[^\x20\x09-\x0D]+"
MARKS = "#*$%&|<>!"


def quality(text: Column, size: Column) -> Column:
    """Between 0 and 1: the fewer marks such as ``#`` or ``!`` for each word, the higher; 1 without words."""
    marks = F.length(text) - F.length(F.translate(text, MARKS, ""))
    return F.coalesce((size + 1) / (size + 1 + 10 * marks), F.lit(1.0))


def uniform(seed: int, *columns: str) -> Column:
    """A number strictly between 0 and 1 that follows from the seed and the row."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 12) + 0.5) / 2.0 ** 52


def source_targets(sources: DataFrame, weight: Column, most_epochs: int) -> DataFrame:
    """``sources`` (source, source_size) with ``target``, its share of the words of all sources.

    Every target is the weight times one common level, but at most ``most_epochs`` times the source's size.
    That level is the highest of those at which the sources that reach their limit first are full and the
    others share the rest. The table has one row for each source, whatever the number of documents.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    rest = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole) - F.sum("limit").over(whole) + F.sum("limit").over(rest)) / F.sum("weight").over(rest)
    return (sources.withColumn("place", F.row_number().over(by_name) - 1)
            .withColumns({"weight": weight.cast("double"), "limit": (most_epochs * F.col("source_size")).cast("double")})
            .withColumn("level", level)
            .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(whole)))
            .select("source", "source_size", "target"))


def mix_sources(documents: DataFrame, weight: Column, most_epochs: int = 3, seed: int = 42) -> DataFrame:
    """How many words of each document go into a mix with as many words as all ``documents`` have.

    ``weight`` is a positive expression over ``source``, ``source_size`` and ``place``, the number of the
    source in order of its name (from 0, NULL last). A source fills at most ``most_epochs`` times its size;
    what it can't fill goes to the others by weight.

    Returns doc_id, size (words), source_size, target (words for the source) and taken (words of the
    document in the mix, repeats counted). In each source ``taken`` sums to ``target``, rounded: the last
    document is taken up to the word at which the budget ends. The same documents and seed give the same mix.

    NULL is a source of its own. A document without text or words has size 0 and nothing taken. Equal rows
    draw equal keys and follow one another, each with words of its own. Without documents the result is empty.
    """
    text, size = F.col("text"), F.col("size")
    drawn = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                             "text", uniform(seed, "doc_id", "text").alias("draw"))
    keyed = drawn.select("doc_id", "source", "size", (-F.log("draw") / quality(text, size)).alias("key"))
    placed = totals_before(keyed, "source", ["key", "doc_id", "size"], "size").withColumnRenamed("total", "source_size")

    sources = placed.groupBy("source").agg(F.max("source_size").alias("source_size"))
    targets = source_targets(sources, weight, most_epochs).select(F.col("source").alias("of"), "target")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    part = F.round(F.col("target") - epochs * F.col("source_size")).cast("long")
    return placed.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target",
        (epochs * size + F.greatest(F.lit(0), F.least(size, part - F.col("before")))).alias("taken"))
