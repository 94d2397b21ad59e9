"""Allow and block decisions for URLs, with a cascade of Bloom filters instead of a join.

A rule names a host and the start of a path, and covers all subdomains. A URL can meet a rule
in a few ways only: one key for each ending of its host and each length of a rule's path. The
keys of all URLs of the corpus are the universe. The first filter of a cascade holds the listed
keys; the next holds the keys of the universe that the first one reports by mistake; the next
the listed keys that the second reports, and so on until no mistake is left. Membership is then
exact for every key of the universe, at a few bits per listed key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import read_table, written

RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
PROBES = 4
BITS_PER_KEY = 8
# A level is sent to every task: 128 MB, enough for about 130 million listed keys.
MAX_LEVEL_BITS = 1 << 30


@dataclass(frozen=True)
class Level:
    """One Bloom filter; its number seeds the hashes, so levels err on different keys."""

    number: int
    bits: np.ndarray

    def positions(self, key: str) -> list[int]:
        code = xxhash.xxh3_128_intdigest(key, seed=self.number)
        first, second = code >> 64, code & 0xFFFFFFFFFFFFFFFF | 1
        return [(first + i * second) % (64 * len(self.bits)) for i in range(PROBES)]

    def __contains__(self, key: str) -> bool:
        return all(int(self.bits[p >> 6]) >> (p & 63) & 1 for p in self.positions(key))


class Cascade:
    """Exact membership for the keys of the universe it was built over."""

    def __init__(self, levels: list[Level]):
        self.levels = levels

    def __contains__(self, key: str) -> bool:
        depth = next((i for i, level in enumerate(self.levels) if key not in level), len(self.levels))
        return depth % 2 == 1


def _level(keys: DataFrame, number: int, count: int) -> Level:
    words = -(-count * BITS_PER_KEY // 64)
    if 64 * words > MAX_LEVEL_BITS:
        raise ValueError(f"{count} keys need a filter beyond {MAX_LEVEL_BITS} bits; split the list")
    empty = Level(number, np.zeros(words, np.uint64))

    def bits(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            at = np.array([p for key in part["key"] for p in empty.positions(key)], np.uint64)
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bits": (np.uint64(1) << (at & np.uint64(63))).view(np.int64)})

    merged = keys.select("key").mapInPandas(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    filled = empty.bits.copy()
    filled[merged["word"].to_numpy()] = merged["bits"].to_numpy(np.int64).view(np.uint64)
    return Level(number, filled)


def _reported(keys: DataFrame, level: Level) -> DataFrame:
    def keep(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield part[[key in level for key in part["key"]]]

    return written(keys.mapInPandas(keep, "key string"), "reported")


def build_cascade(listed: DataFrame, others: DataFrame) -> Cascade:
    """The cascade that tells ``listed`` keys from ``others``; both have one distinct ``key``
    column and share no key."""
    levels: list[Level] = []
    inside, outside = listed, others
    while count := inside.count():
        levels.append(_level(inside, len(levels), count))
        inside, outside = _reported(outside, levels[-1]), inside
    return Cascade(levels)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty without a ``://``."""
    rest = F.when(url.contains("://"), F.substring_index(F.substring(url, F.locate("://", url) + 3, F.length(url)), "#", 1)).otherwise("")
    rest = F.coalesce(F.substring_index(rest, "?", 1), F.lit(""))
    host = F.substring_index(rest, "/", 1)
    path = F.substring(rest, F.length(host) + 1, F.length(rest))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def rule_keys(host: str, path: str, lengths: tuple[int, ...], depth: int) -> list[str]:
    """Every rule that could cover a URL, longest first. No rule's host has more than ``depth``
    labels, so a host of very many labels has no more keys than others."""
    labels = host.rsplit(".", depth)[-depth:] if host else []
    endings = [".".join(labels[i:]) for i in range(len(labels))]
    keys = [(len(end) + n, len(end), end + path[:n]) for end in endings if end for n in lengths if n <= len(path)]
    return [key for _, _, key in sorted(keys, reverse=True)]


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """The longest rule that covers each URL, from ``rules`` with distinct ``key`` (host and start
    of the path, as in ``example.com/en/``) and ``verdict`` (allow or block).

    Returns ``key, host, path, rule, verdict`` for every row. A URL that no rule covers, also a
    null one, is not on the list: its rule is null and it is allowed."""
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.col(key).alias("id"), host.alias("host"), path.alias("path"))
    listed_host = F.substring_index("key", "/", 1)
    lengths = tuple(sorted(r[0] for r in rules.select(F.length("key") - F.length(listed_host)).distinct().collect()))
    depth = rules.agg(F.max(F.size(F.split(listed_host, r"\.")))).first()[0] or 1

    def candidates(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"key": list({k for h, p in zip(part["host"], part["path"]) for k in rule_keys(h, p, lengths, depth)})}, dtype=object)

    universe = written(urls.select("host", "path").mapInPandas(candidates, "key string").distinct(), "universe")
    rules = written(rules, "rules")
    known = rules.select("key")
    listed = spark.sparkContext.broadcast(build_cascade(known, universe.join(known, "key", "left_anti")))
    blocked = spark.sparkContext.broadcast(
        build_cascade(rules.where("verdict = 'block'").select("key"), rules.where("verdict <> 'block'").select("key"))
    )

    def judge(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rule = [next((k for k in rule_keys(h, p, lengths, depth) if k in listed.value), None) for h, p in zip(part["host"], part["path"])]
            verdict = ["block" if r is not None and r in blocked.value else "allow" for r in rule]
            yield part.assign(rule=pd.Series(rule, dtype=object, index=part.index), verdict=verdict)

    kind = dict(pages.dtypes)[key]
    return urls.mapInPandas(judge, f"id {kind}, host string, path string, rule string, verdict string").withColumnRenamed("id", key)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the crawl rules."""
    rules = spark.createDataFrame([(key, verdict) for verdict, key in RULES], "key string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
