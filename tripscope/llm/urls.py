"""URL rules and blocked hosts, looked up in a cascade of Bloom filters.

A rule names a host and the start of a path, and holds for all subdomains. Rules live in Bloom filters
that go with the query as constants, so no page is joined to a list. A first filter holds the listed
keys. The keys of the corpus that it lets through by mistake go into a second one, the listed keys that
this catches by mistake into a third, and so on until there are no more mistakes. As every key of the
corpus went through this, membership is exact, not likely, for all of them. A level is a few bits for
each key that it holds, and levels shrink fast, so the size follows the list, not the corpus.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import ceil, log2
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = 4
#: Bits for each key of a level.
BITS_PER_KEY = 8


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def key(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter whose 64-bit words are a constant of the query."""

    words: Column
    bits: int
    seed: int

    @staticmethod
    def places(key: Column, seed: int, bits: int) -> list[Column]:
        return [F.pmod(F.xxhash64(key, F.lit(seed), F.lit(i)), F.lit(bits)) for i in range(HASHES)]

    @classmethod
    def of(cls, keys: DataFrame, bits: int, seed: int) -> BloomFilter:
        """The filter that holds the column ``key``, in ``bits`` bits rounded up to whole words."""
        bits = 64 * ceil(bits / 64)
        set_bits = keys.select(F.explode(F.array(*cls.places(F.col("key"), seed, bits))).alias("place")).select(
            F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place & 63 as int))").alias("bits"))
        empty = keys.sparkSession.range(bits // 64).select(F.col("id").alias("word"), F.lit(0).cast("long").alias("bits"))
        words = empty.union(set_bits).groupBy("word").agg(F.bit_or("bits").alias("bits")).orderBy("word").collect()
        written = " ".join(str(row.bits) for row in words)
        return cls(F.split(F.lit(written), " ").cast("array<bigint>"), bits, seed)

    def may_hold(self, key: Column) -> Column:
        found = F.lit(True)
        for place in self.places(key, self.seed, self.bits):
            word = F.element_at(self.words, (F.shiftright(place, 6) + 1).cast("int"))
            found = found & (F.getbit(word, place.bitwiseAND(63)) == 1)
        return found


@dataclass(frozen=True)
class Cascade:
    """Filters that hold, in turn, listed keys and keys that the filter before let through by mistake."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(cls, listed: DataFrame, universe: DataFrame) -> Cascade:
        """Exact membership in ``listed`` for every key of ``universe``; both have the column ``key``."""
        listed = listed.distinct()
        count = listed.count()
        if not count:
            return cls(())
        known = universe.agg(F.approx_count_distinct("key")).first()[0]
        spread = max(BITS_PER_KEY, ceil(2.5 * log2(max(2, known / count))))
        levels = [BloomFilter.of(listed, count * spread, 0)]
        inside = listed
        outside = universe.where(levels[0].may_hold(F.col("key"))).distinct().join(listed, "key", "left_anti").checkpoint()
        while count := outside.count():
            levels.append(BloomFilter.of(outside, count * BITS_PER_KEY, len(levels)))
            inside, outside = outside, inside.where(levels[-1].may_hold(F.col("key")))
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        found = F.lit(False)
        for level in reversed(self.levels):
            found = level.may_hold(key) & ~found
        return found


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a url; both empty if it is NULL or has no ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def rule_keys(host: Column, path: Column, rules: Iterable[Rule]) -> list[Column]:
    """The keys under which a url could be listed: one for each shape that a rule has, or NULL."""
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    return [F.when((F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= length),
                   F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))
            for labels, length in shapes]


def filter_urls(pages: DataFrame, rules: list[Rule], otherwise: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    Of the rules that fit, the longest decides; where none fits, ``rule`` is NULL and the verdict is
    ``otherwise``. A key under both verdicts blocks. Each row of ``pages`` gets its row, repeated rows
    and NULL urls included.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    if not rules:
        return split.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))
    keys = rule_keys(F.col("host"), F.col("path"), rules)
    universe = split.select(F.explode(F.array(*keys)).alias("key")).where("key IS NOT NULL")
    spark = pages.sparkSession

    def cascade(verdict: str) -> Cascade:
        listed = [(rule.key,) for rule in rules if rule.verdict == verdict]
        return Cascade.of(spark.createDataFrame(listed, "key string"), universe)

    blocked, allowed = cascade("block"), cascade("allow")
    fitting = [F.when(blocked.holds(key) | allowed.holds(key), F.struct(F.length(key).alias("size"), key.alias("key")))
               for key in keys]
    longest = F.array_max(F.array(*fitting))["key"]
    return (split.withColumn("rule", longest)
            .withColumn("verdict", F.when(F.col("rule").isNull(), otherwise)
                        .when(blocked.holds(F.col("rule")), "block").otherwise("allow")))
