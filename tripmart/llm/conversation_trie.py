"""The tree of shared conversation beginnings, and the tokens that keeping each only once would save.

A node stands for all conversations that begin with the same turns; its parent for the same turns
but the last. Totals over subtrees come from an Euler tour: every node has an arc that enters it and
one that leaves it, linked in the order of a walk around the tree. Ranking that list gives every arc a
position, and with running totals by position, the total of a subtree is the difference between
its two arcs. No step follows the tree level by level or gathers a subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.list_ranking import positions
from tripmart.llm.tables import written
from tripmart.operators.running import in_ranges, running_totals

WORD = r"[^\x20\x09-\x0D]+"
NODE = ["depth", "key_a", "key_b"]


def beginnings(turns: DataFrame) -> DataFrame:
    """For every turn of ``turns``: its number from 1 in the conversation (``depth``) and the key of
    all turns up to it (``key_a, key_b``, 128 bits), with the turn's own share of it (``own_a, own_b``).

    A key combines one random number for each turn and its place, so that ranges of a very long
    conversation are worked on apart."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), "turn", role.alias("role"), F.xxhash64(role, text).alias("content_a"),
        F.xxhash64(F.lit(1), text, role).alias("content_b"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), "role", "content_a"]
    rows = running_totals(in_ranges(hashed, "conv_id", *order), ["conv_id"], order, {"depth": F.lit(1)})
    own = [F.xxhash64("depth", f"content_{x}").alias(f"own_{x}") for x in "ab"]
    rows = written(rows.select("conv_id", "part", "depth", "words", *own), "turns")
    keys = running_totals(rows, ["conv_id"], ["depth"], {"key_a": F.col("own_a"), "key_b": F.col("own_b")}, xor=True)
    return written(keys.drop("part"), "beginnings")


def _numbered_tree(begun: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with their parent, children and a number ``no``; brothers have successive numbers."""
    nodes = begun.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), *(F.min(c).alias(c) for c in ("words", "own_a", "own_b"))
    )
    root = conversations.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    nodes = written(nodes.unionByName(root.select("*", *(F.lit(0).cast("long").alias(c) for c in [*NODE, "words", "own_a", "own_b"]))), "nodes")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.withColumns({f"up_{x}": F.col(f"key_{x}").bitwiseXOR(F.col(f"own_{x}")) for x in "ab"})
    nodes = nodes.join(parents, ["depth", "up_a", "up_b"], "left").drop("up_a", "up_b", "own_a", "own_b")

    order = ["depth", "parent_conv_id", "conv_id"]
    nodes = in_ranges(nodes, *order)
    nodes = running_totals(running_totals(nodes, [], order, {"no": F.lit(1)}), order[:2], order, {"brother": F.lit(1)})
    nodes = written(nodes.drop("part"), "numbered")
    families = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_conv_id").alias("conv_id"))
    families = families.agg(F.min("no").alias("first_child"), F.max("no").alias("last_child"), F.count("*").alias("n_children"))
    return written(nodes.join(families, ["depth", "conv_id"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "tree")


def euler_tour(tree: DataFrame) -> DataFrame:
    """``arc, before``: node ``no`` is entered by arc 2 * no and left by arc 2 * no + 1."""
    enters, leaves = 2 * F.col("no"), 2 * F.col("no") + 1
    links = [
        tree.select(leaves.alias("arc"), F.coalesce(2 * F.col("last_child") + 1, enters).alias("before")),
        tree.where("first_child IS NOT NULL").select((2 * F.col("first_child")).alias("arc"), enters.alias("before")),
        tree.where("brother > 1").select(enters.alias("arc"), (enters - 1).alias("before")),
        tree.where("depth = 0").select(enters.alias("arc"), F.lit(None).cast("long").alias("before")),
    ]
    return links[0].unionByName(links[1]).unionByName(links[2]).unionByName(links[3])


def conversation_ends(begun: DataFrame, conversations: DataFrame) -> DataFrame:
    """The node that each conversation ends at: ``conv_id, depth, key_a, key_b``."""
    last = begun.groupBy("conv_id").agg(F.max(F.struct(*NODE)).alias("last"))
    return conversations.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in NODE))


def end_digests(ends: DataFrame) -> DataFrame:
    """``ends_sha256`` per node: the digest of its conversations' ids in ascending order, joined by commas.

    The ids of a node pass by in order and are never held together."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, sha = None, None

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(NODE, node), ends_sha256=sha.hexdigest())])

        for batch in batches:
            keys = np.stack([batch.column(i).to_numpy() for i in range(3)], 1)
            ids = batch.column(3).to_pylist()
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                text = ",".join(map(str, ids[a:b]))
                if node == tuple(keys[a].tolist()):
                    sha.update(f",{text}".encode())
                    continue
                if node is not None:
                    yield row()
                node, sha = tuple(keys[a].tolist()), hashlib.sha256(text.encode())
        if node is not None:
            yield row()

    ordered = ends.select(*NODE, "conv_id").repartition(*NODE).sortWithinPartitions(*NODE, "conv_id")
    return ordered.mapInArrow(digest, "depth long, key_a long, key_b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix tree of ``turns`` (``conv_id, turn, role, text``), one row per node.

    ``conversations`` (``conv_id``) also names conversations without turns; left out, they are those
    of ``turns``. A node is named by its smallest member ``conv_id`` and its ``depth``, the number of
    turns; the root has none and a null ``parent_conv_id``. ``n_convs`` counts the conversations
    that begin with these turns, ``n_leaves`` the childless nodes of its subtree, and ``saved_tokens``
    the words of last turns that its subtree holds once instead of once per conversation.

    Turns stand in the order of ``turn``, null first, and where that is equal by role and a
    fingerprint of the text. A null role or text is empty, a null ``conv_id`` belongs to no
    conversation. Without conversations there are no nodes."""
    begun = beginnings(turns)
    source = begun if conversations is None else conversations
    conversations = written(source.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct(), "conversations")
    tree = _numbered_tree(begun, conversations)

    own = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}
    arcs = positions(euler_tour(tree)).select(F.floor(F.col("arc") / 2).alias("no"), (F.col("arc") % 2 == 0).alias("enters"), "position")
    arcs = arcs.join(tree.select("no", *(c.alias(f"own_{n}") for n, c in own.items())), "no")
    sums = running_totals(in_ranges(arcs, "position"), [], ["position"], {n: F.when(F.col("enters"), F.col(f"own_{n}")).otherwise(0) for n in own})
    inside = [F.sum(F.when(F.col("enters"), F.col(f"own_{n}") - F.col(n)).otherwise(F.col(n))).alias(n) for n in own]
    found = tree.join(sums.groupBy("no").agg(*inside), "no").join(end_digests(conversation_ends(begun, conversations)), NODE, "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
