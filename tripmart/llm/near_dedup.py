"""Documents whose sets of word shingles are similar, linked by a set-similarity join.

All shingles stand in one order, rare ones first. Two sets of n and m shingles with a Jaccard
similarity of t share at least k of the first n - ceil(t n) + k and m - ceil(t m) + k shingles in
that order, for any k. A longer prefix thus asks for more common shingles before a pair is
compared in full. Each document takes the k with the least estimated cost: shingles sent, plus
documents met at least k times, which the frequencies of its shingles bound.

Only links between different sets matter for groups of similar documents, and within a group only
enough of them to hold it together. So equal sets are merged first. Then each document is compared
with one other that it shares much of its prefix with. Where many documents share a shingle, they next
meet in random blocks of bounded size, each document once, which joins nearly all of a large group
at a cost in proportion to its size. At last come all documents that share enough of their
prefixes and are still in different groups: as pairs, or in pairs of blocks where they are many.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.components import components
from tripmart.llm.hashing import scramble, shingle_set, text_chunks, word_hashes
from tripmart.llm.repeats import repeat_map
from tripmart.llm.tables import BROADCAST_IDS, read_table, with_ids, written

SHINGLE_WORDS = 5
PERCENT = 80
MATCHES = (4, 8, 16, 32)
# Shingles counted together, and how many frequent ones are ranked by frequency (8 MB on each worker).
HELD_SHINGLES = 1_000_000
RANKED = 500_000
# Other documents that an unranked shingle leads to on average, and the cost of comparing two sets
# relative to sending one of their shingles.
CHANCE_MEETING = 0.3
COMPARING = 0.5
COMPARED_TOGETHER = 500
# Random meetings of documents that share frequent shingles.
MEETINGS = 2
# Documents of a shingle beyond which their pairs are not listed; such documents meet in blocks.
CROWD = 100


def _sets(column: pa.Array) -> Iterator[np.ndarray]:
    for _, data, offsets in text_chunks(column):
        words, rows = word_hashes(data, offsets)
        for start, end in zip(rows, rows[1:]):
            yield shingle_set(words[start:end], SHINGLE_WORDS)


def least_overlap(size: int) -> int:
    """Shingles that a set of ``size`` shares with any similar one."""
    return -(-PERCENT * size // 100)


def frequent_shingles(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The shingles found in most documents, sorted, with about how many documents hold them.

    Only the order of comparison depends on the counts, so those that are rare within every task
    need not be exact."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def often() -> pa.RecordBatch:
            found, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found[counts > 1].view(np.int64)), pa.array(counts[counts > 1])], ["shingle", "docs"])

        for batch in batches:
            for shingles in _sets(batch.column(0)):
                held.append(shingles)
                size += len(shingles)
                if size >= HELD_SHINGLES:
                    yield often()
                    held, size = [], 0
        if held:
            yield often()

    counts = docs.select("text").mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    rows = counts.orderBy(F.desc("docs"), "shingle").limit(RANKED).toArrow()
    shingles = rows["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], rows["docs"].to_numpy()[order]


def prefix(shingles: np.ndarray, ranked: np.ndarray, counts: np.ndarray) -> tuple[int, np.ndarray]:
    """The number of matches that a sorted set asks for, and the prefix that goes with it."""
    if not len(shingles):
        return 0, shingles
    frequency = np.zeros(len(shingles), np.int64)
    if len(ranked):
        at = np.searchsorted(ranked, shingles).clip(max=len(ranked) - 1)
        frequency = np.where(ranked[at] == shingles, counts[at], 0)
    known = np.flatnonzero(frequency)
    order = np.concatenate([np.flatnonzero(frequency == 0), known[np.argsort(frequency[known], kind="stable")]])
    meetings = np.cumsum(np.maximum(frequency[order], CHANCE_MEETING))
    overlap = least_overlap(len(shingles))
    best = None
    for matches in sorted({min(k, overlap) for k in MATCHES}):
        length = len(shingles) - overlap + matches
        cost = length + meetings[length - 1] * (1 + COMPARING * len(shingles) / matches)
        if best is None or cost < best[0]:
            best = cost, matches, length
    return best[1], shingles[order[: best[2]]]


def describe(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, set_hash, matches, prefix`` of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_shingles(docs))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for shingles in _sets(batch.column(1)):
                matches, first = prefix(shingles, *shared.value)
                code = np.bitwise_xor.reduce(scramble(shingles)) if len(shingles) else np.uint64(0)
                rows.append((len(shingles), (shingles.sum() ^ code).astype(np.int64), matches, first.tobytes()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))]
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_shingles", "set_hash", "matches", "prefix"])

    kinds = "doc_id long, n_shingles long, set_hash long, matches int, prefix binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(look, kinds)


def shared_shingles(sets: DataFrame) -> DataFrame:
    """``shingle, doc_id, matches, size`` for the prefix shingles that several sets may hold.

    Most prefix shingles occur once. A first pass over the shingles alone maps those that occur
    again, and the rest are left out."""
    total = sets.agg(F.sum(F.length("prefix"))).first()[0] or 0
    again = repeat_map(sets.select("prefix"), total // 8, part_keys=HELD_SHINGLES)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefixes = batch.column(3).to_pylist()
            shingles = np.frombuffer(b"".join(prefixes), np.uint64)
            rows = np.repeat(np.arange(len(prefixes)), [len(x) // 8 for x in prefixes])
            keep = again.value.holds(shingles)
            shingles, rows = shingles[keep], rows[keep]
            columns = [pa.array(shingles.view(np.int64)), *(batch.column(i).take(pa.array(rows)) for i in range(3))]
            yield pa.RecordBatch.from_arrays(columns, ["shingle", "doc_id", "matches", "size"])

    rows = sets.select("doc_id", "matches", F.col("n_shingles").alias("size"), "prefix")
    return rows.mapInArrow(spread, "shingle long, doc_id long, matches int, size long")


def _placed_sets(docs: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``places`` (``doc_id`` and other columns) with the document's ``shingles``."""
    others = [c for c in places.columns if c != "doc_id"]
    places = written(places.groupBy("doc_id").agg(F.collect_list(F.struct(*others)).alias("places")), "places")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    small = places.limit(BROADCAST_IDS // 8 + 1).count() <= BROADCAST_IDS // 8
    texts = texts.join(F.broadcast(places) if small else places, "doc_id").select("doc_id", "places", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = pa.array([s.tobytes() for s in _sets(batch.column(2))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), packed], ["doc_id", "places", "shingles"])

    made = texts.mapInArrow(sets, f"doc_id long, places {dict(places.dtypes)['places']}, shingles binary")
    return made.select("doc_id", "shingles", F.inline("places"))


def compare(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The similar ones of ``pairs`` (``a``, ``b``: ids of ``docs``).

    The sets of the documents concerned are made again from the text. Those paired with one
    document meet it in groups of at most about ``COMPARED_TOGETHER``."""
    pairs = written(pairs, "pairs")
    sizes = written(pairs.groupBy("a").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("groups")), "groups")
    grouped = pairs.join(sizes, "a").select("a", F.pmod(F.xxhash64("b"), "groups").alias("block"), F.col("b").alias("doc_id"))
    centres = sizes.select("a", F.explode(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1)).alias("block"), F.col("a").alias("doc_id"))
    places = grouped.unionByName(centres)

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.empty(0, np.uint64)
        for batch in batches:
            keep = []
            for centre, packed in zip(batch.column(2), batch.column(3)):
                second = np.frombuffer(packed.as_buffer(), np.uint64)
                if centre.as_py():
                    first = second
                    keep.append(False)
                else:
                    both = len(np.intersect1d(first, second, assume_unique=True))
                    keep.append(100 * both >= PERCENT * (len(first) + len(second) - both) > 0)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    # Each block begins with its centre, so that one set is held at a time.
    rows = _placed_sets(docs, places).select("a", F.col("doc_id").alias("b"), (F.col("doc_id") == F.col("a")).alias("centre"), "shingles", "block")
    rows = rows.repartition("a", "block").sortWithinPartitions("a", "block", F.desc("centre")).drop("block")
    return written(rows.mapInArrow(similar, "a long, b long"), "similar")


def _undecided(entries: DataFrame) -> DataFrame:
    """The entries whose shingle occurs in more than one group."""
    mixed = entries.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    return entries.join(mixed.select("shingle"), "shingle")


def _regrouped(entries: DataFrame, links: DataFrame) -> DataFrame:
    """The undecided entries when ``links`` have joined their groups."""
    groups = components(links).withColumnRenamed("node", "doc_id")
    entries = entries.drop("component").join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    return written(_undecided(entries), "undecided")


def _similar_sizes(left: str, right: str) -> str:
    return f"100 * least({left}, {right}) >= {PERCENT} * greatest({left}, {right})"


def _closest(entries: DataFrame) -> DataFrame:
    """``a, b``: each document ``b`` with the one that leads most of the shingles they share."""
    lead = F.min_by(F.struct("doc_id", "component", "size"), F.struct(F.xxhash64("component"), F.xxhash64("doc_id")))
    met = entries.join(entries.groupBy("shingle").agg(lead.alias("lead")), "shingle")
    met = met.where("component <> lead.component AND " + _similar_sizes("size", "lead.size"))
    met = met.groupBy(F.col("lead.doc_id").alias("a"), F.col("doc_id").alias("b")).agg(F.count("*").alias("common"))
    return met.groupBy("b").agg(F.max_by("a", F.struct("common", "a")).alias("a")).select("a", "b")


def _all_pairs(entries: DataFrame) -> DataFrame:
    """``a, b``: all documents in different groups that share enough of their prefixes."""
    left, right = (entries.select("shingle", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "matches", "size", "component"))) for side in "ab")
    pairs = left.join(right, "shingle").where("doc_id_a < doc_id_b AND component_a <> component_b AND " + _similar_sizes("size_a", "size_b"))
    pairs = pairs.groupBy(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b"))
    return pairs.agg(F.count("*").alias("common"), F.min(F.least("matches_a", "matches_b")).alias("matches")).where("common >= matches").select("a", "b")


def _crowded(entries: DataFrame) -> DataFrame:
    """The entries whose shingle many documents hold."""
    crowded = entries.groupBy("shingle").agg(F.count("*").alias("docs")).where(F.col("docs") > CROWD)
    return entries.join(crowded.select("shingle"), "shingle")


def _families(entries: DataFrame) -> DataFrame:
    """``doc_id, component, family``: documents tied by shingles that they share form a family."""
    leads = entries.groupBy("shingle").agg(F.min("doc_id").alias("lead"))
    ties = components(entries.join(leads, "shingle").select(F.col("doc_id").alias("a"), F.col("lead").alias("b")))
    ties = ties.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
    docs = entries.select("doc_id", "component").distinct().join(ties, "doc_id", "left")
    return written(docs.withColumn("family", F.coalesce("family", "doc_id")), "families")


def _random_blocks(families: DataFrame, turn: int) -> DataFrame:
    """``doc_id, component, block``: every document in one block of its family, another one at every turn."""
    blocks = families.groupBy("family").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("blocks"))
    block = F.xxhash64("family", F.pmod(F.xxhash64("doc_id", F.lit(turn)), "blocks"))
    return families.join(blocks, "family").select("doc_id", "component", block.alias("block"))


def _block_pairs(families: DataFrame) -> DataFrame:
    """``doc_id, component, block``: the documents of each family by pairs of blocks, so that any two of
    different groups meet. Small groups share blocks; two blocks of one large group need not meet."""
    groups = families.groupBy("family", "component").agg(F.count("*").alias("n"))
    pooled = families.join(groups, ["family", "component"]).withColumn("large", F.col("n") > COMPARED_TOGETHER)
    pooled = pooled.withColumn("pool", F.when(F.col("large"), F.col("component")).otherwise(0)).drop("n")
    pools = pooled.groupBy("family", "large", "pool").agg(F.ceil(F.count("*") / COMPARED_TOGETHER).alias("blocks"))
    blocks = pooled.join(pools, ["family", "large", "pool"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks"))
    blocks = written(blocks.withColumn("key", F.xxhash64("large", "pool", "block")).drop("block"), "blocks")
    left, right = (blocks.select("family", *(F.col(c).alias(f"{c}_{side}") for c in ("key", "large", "pool"))).distinct() for side in "ab")
    meeting = left.join(right, "family").where("key_a <= key_b AND NOT (large_a AND large_b AND pool_a = pool_b)")
    meeting = written(meeting.select("family", "key_a", "key_b", F.xxhash64("family", "key_a", "key_b").alias("block")), "meeting")
    sides = meeting.select("family", F.explode(F.array_distinct(F.array("key_a", "key_b"))).alias("key"), "block")
    return blocks.join(sides, ["family", "key"]).select("doc_id", "component", "block")


def _tied_groups(similar: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each group that similar rows tie to a smaller one, with the smallest it can reach."""
    names, code = np.unique(group, return_inverse=True)
    a, b = (code[x] for x in np.nonzero(similar))
    least = np.arange(len(names))
    while True:
        before = least.copy()
        np.minimum.at(least, a, before[b])
        np.minimum.at(least, b, before[a])
        least = least[least]
        if (least == before).all():
            tied = np.flatnonzero(least != np.arange(len(names)))
            return names[least[tied]], names[tied]


def _compare_blocks(docs: DataFrame, places: DataFrame) -> DataFrame:
    """``a, b``: for each group of a block in ``places``, at most one link to the smallest group that
    links within the block lead to."""

    def similar(rows: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"]]
        sizes, group = np.array([len(x) for x in sets]), rows["component"].to_numpy()
        found, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        owner, several = np.repeat(np.arange(len(sets)), sizes), counts > 1
        column, owner = (np.cumsum(several) - 1)[column[several[column]]], owner[several[column]]
        both = np.zeros((len(sets), len(sets)), np.float32)
        for at in range(0, int(several.sum()), 4096):
            held = np.zeros((len(sets), 4096), np.float32)
            here = (column >= at) & (column < at + 4096)
            held[owner[here], column[here] - at] = 1
            both += held @ held.T
        a, b = _tied_groups((100 * both >= PERCENT * (sizes[:, None] + sizes - both)) & (group[:, None] < group), group)
        return pd.DataFrame({"a": a, "b": b})

    return written(_placed_sets(docs, places).groupBy("block").applyInPandas(similar, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of similar rows of ``docs`` (``doc_id``, ``text``): ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id reachable by links, the row's own included. A text of
    fewer than five words is one shingle; a null text or one without words links with nothing.
    Rows that share an id are compared by one of their texts."""
    sets = written(describe(docs), "sets")
    same = written(sets.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first")), "same")
    merged = sets.select("doc_id", "n_shingles", "set_hash").join(same, ["set_hash", "n_shingles"], "left")
    merged = written(merged.select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")), "merged")
    firsts = written(same.select(F.col("first").alias("doc_id")).where("doc_id IS NOT NULL").distinct(), "firsts")
    entries = written(shared_shingles(with_ids(sets.where("n_shingles > 0"), firsts, "doc_id")), "entries")
    compared = docs.dropDuplicates(["doc_id"]) if docs.where("doc_id IS NOT NULL").count() > sets.select("doc_id").distinct().count() else docs

    entries = entries.withColumn("component", F.col("doc_id"))
    links = compare(compared, _closest(entries))
    entries = _regrouped(entries, links)
    families = _families(_crowded(entries))
    for turn in range(MEETINGS if not families.isEmpty() else 0):
        links = links.unionByName(_compare_blocks(compared, _random_blocks(families, turn)))
    if not families.isEmpty():
        entries = _regrouped(entries, links)
        families = _families(_crowded(entries))
        links = links.unionByName(_compare_blocks(compared, _block_pairs(families)))
    several = entries.join(_crowded(entries).select("shingle").distinct(), "shingle", "left_anti")
    links = links.unionByName(compare(compared, _all_pairs(several)))

    final = components(links).withColumnRenamed("node", "first")
    return merged.join(final, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the smallest id of each group of similar documents, all columns as they were.

    Rows that share an id are separate documents; one of them stays where they are similar."""
    if docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").isEmpty():
        groups = near_duplicates(docs)
        return with_ids(docs, written(groups.where("doc_id <> component_id").select("doc_id").distinct(), "dropped"), "doc_id", "left_anti")
    # Numbers of their own tell the rows apart.
    rows = written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "rows")
    named = rows.where("doc.doc_id IS NOT NULL")
    groups = near_duplicates(named.select(F.col("row").alias("doc_id"), "doc.text")).select(F.col("doc_id").alias("row"), "component_id")
    groups = written(groups.join(named.select("row", "doc.doc_id"), "row"), "groups")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias("first"))
    dropped = written(groups.join(first, "component_id").where("row <> first").select("row"), "dropped")
    return with_ids(rows, dropped, "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
