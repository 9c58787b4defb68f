"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that start with the same turns need those turns processed only once. Each distinct
beginning is a node below the one that is a turn shorter; the root is the empty beginning.

A beginning goes by a 128-bit fingerprint: the exclusive or of its turns' fingerprints, each bound to its
place. Totals over subtrees come from parallel tree contraction. In each round, stretches of nodes
with at most one child shrink to their last node (compress), and then all leaves hand their totals to
their parents and leave the tree (rake). So even a conversation of a million turns takes only a few
rounds. Going back through the rounds, every node that left a stretch gets its own total.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import written

#: Turns of one conversation that are folded together in a task, and the growth of a stretch per round.
FOLD = 1_024
STRETCH = 64
#: Conversation ids that are joined into one text at a time.
ID_BLOCK = 4_096
KEY = ["depth", "name_a", "name_b"]


def numbered_turns(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of all turns, in order of ``turn``, null first.

    Null roles and texts become empty; turns with the same number go by role and text. Rows without a
    conv_id belong to no conversation and are left out. The rows are sorted over all tasks, so a
    conversation of any length is spread over several of them.
    """
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    placed = written(rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
                     .sortWithinPartitions("conv_id", "turn", "role", "text")
                     .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at"))
                     .withColumn("part", F.shiftright("at", 33)), "sorted-turns")
    parts = placed.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return placed.join(parts, ["conv_id", "part"]).select(
        "conv_id", (F.col("at") - F.col("first") + F.col("before") + 1).alias("place"), "role", "text")


def named_beginnings(turns: DataFrame) -> DataFrame:
    """Per turn its conversation, the name of the beginning that it ends and of the one before it."""
    def half(start: int):
        return F.conv(F.substring("print", start, 16), 16, -10).cast("long")

    turn = F.concat_ws(":", "place", F.length("role"), "role", "text").cast("binary")
    rows = (turns.withColumn("print", F.md5(turn)).withColumn("a", half(1)).withColumn("b", half(17))
            .select("conv_id", F.col("place").alias("depth"), F.floor((F.col("place") - 1) / FOLD).alias("fold"), "a", "b",
                    F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")))
    so_far = Window.partitionBy("conv_id", "fold").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = written(rows.withColumn("in_a", F.bit_xor("a").over(so_far)).withColumn("in_b", F.bit_xor("b").over(so_far)),
                   "folded-turns")
    folds = Window.partitionBy("conv_id").orderBy("fold").rowsBetween(Window.unboundedPreceding, 0)
    full = rows.where(F.col("depth") % FOLD == 0).select(
        "conv_id", (F.col("fold") + 1).alias("fold"), F.bit_xor("in_a").over(folds).alias("before_a"),
        F.bit_xor("in_b").over(folds).alias("before_b"))
    joined = rows.join(full, ["conv_id", "fold"], "left")
    names = {h: F.col(f"in_{h}").bitwiseXOR(F.coalesce(f"before_{h}", F.lit(0))) for h in "ab"}
    return joined.select("conv_id", "depth", names["a"].alias("name_a"), names["b"].alias("name_b"),
                         names["a"].bitwiseXOR(F.col("a")).alias("up_a"), names["b"].bitwiseXOR(F.col("b")).alias("up_b"), "words")


# ---- Tree contraction ------------------------------------------------------------------------

def compressed(tree: DataFrame, width: int, totals: list[str]) -> DataFrame:
    """``tree`` with the last node of every stretch in place of the stretch.

    Nodes above the last one get ``into``, the depth of that node, and in ``add_*`` what their total
    has beyond its. The last node takes over the link upwards and carries the totals of the others.
    """
    row = Window.partitionBy("conv_id", "thin", "block").orderBy("depth")
    stretch = Window.partitionBy("conv_id", "thin", "block", "stretch")
    upwards = stretch.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    below = stretch.orderBy("depth")
    # A node with more children, or the root, is a stretch of its own.
    thin = (F.col("kids") <= 1) & (F.col("depth") > 0)
    follows = F.col("thin") & (F.col("up_conv") == F.col("conv_id")) & (F.col("up_depth") == F.lag("depth").over(row))
    out = (tree.withColumn("thin", thin).withColumn("block", F.floor(F.col("depth") / width))
           .withColumn("new", F.when(follows, 0).otherwise(1)).withColumn("stretch", F.sum("new").over(row))
           .withColumn("last", F.max("depth").over(stretch)).withColumn("top", F.min("depth").over(stretch)))
    for t in totals:
        step = F.when(F.col("depth") < F.col("last"), F.col(t) + F.lead(f"carry_{t}").over(below)).otherwise(0)
        out = out.withColumn(f"step_{t}", step).withColumn(f"add_{t}", F.sum(f"step_{t}").over(upwards))
    at_top = F.col("depth") == F.col("top")
    link = F.struct("up_conv", "up_depth", *[(F.col(f"carry_{t}") + F.col(f"add_{t}")).alias(f"carry_{t}") for t in totals])
    out = out.withColumn("link", F.max(F.when(at_top, link)).over(stretch))
    return out.select("conv_id", "depth", "kids", *totals, "link.*", *[f"add_{t}" for t in totals],
                      F.when(F.col("depth") < F.col("last"), F.col("last")).alias("into"))


def subtree_totals(tree: DataFrame, totals: list[str]) -> DataFrame:
    """conv_id, depth and the sums of the columns ``totals`` over each node's subtree.

    ``tree`` has a row per node: conv_id and depth (its key), up_conv and up_depth (its parent's; the
    root, at depth 0, has null), kids (number of children) and the columns to sum.
    """
    left = tree.select("conv_id", "depth", "up_conv", "up_depth", "kids", *totals,
                       *[F.lit(0).cast("long").alias(f"carry_{t}") for t in totals])
    rounds, width = [], STRETCH
    while True:
        now = written(compressed(left, width, totals), "contracted-tree")
        rounds.append(now)
        stays = now.where("into is null")
        if stays.where("kids > 0").isEmpty():
            break
        raked = (stays.where("kids = 0").groupBy("up_conv", "up_depth")
                 .agg(F.count(F.lit(1)).alias("gone"), *[F.sum(F.col(t) + F.col(f"carry_{t}")).alias(f"more_{t}") for t in totals])
                 .select(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth"), "gone", *[f"more_{t}" for t in totals]))
        left = stays.where("kids > 0").join(raked, ["conv_id", "depth"], "left").select(
            "conv_id", "depth", "up_conv", "up_depth", (F.col("kids") - F.coalesce("gone", F.lit(0))).alias("kids"),
            *[(F.col(t) + F.coalesce(f"more_{t}", F.lit(0))).alias(t) for t in totals], *[f"carry_{t}" for t in totals])
        width *= STRETCH

    known = [r.where("into is null and kids = 0").select("conv_id", "depth", *totals) for r in rounds]
    for r in reversed(rounds):
        ends = reduce(DataFrame.unionByName, known).select(
            "conv_id", F.col("depth").alias("into"), *[F.col(t).alias(f"end_{t}") for t in totals])
        known.append(written(r.where("into is not null").join(ends, ["conv_id", "into"]).select(
            "conv_id", "depth", *[(F.col(f"end_{t}") + F.col(f"add_{t}")).alias(t) for t in totals]), "expanded-nodes"))
    return reduce(DataFrame.unionByName, known)


# ---- The operator ----------------------------------------------------------------------------

def conversation_tree(turns: DataFrame, ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the tree of beginnings, and for each conversation the node at which it ends.

    ``turns`` has conv_id, turn, role and text, read as in ``numbered_turns``; ``ids`` may name more
    conversations (conv_id), which take part without turns. Nodes: conv_id (the smallest one that starts so) and
    depth, which together name a node; parent_conv_id (null at the root), n_convs, n_children, n_leaves and
    saved_tokens, the words that need not be processed again in the subtree because several
    conversations share them. Ends: conv_id, node_conv_id and depth. Without any conversation both are empty.
    """
    rows = written(named_beginnings(numbered_turns(turns)), "beginnings")
    ends = rows.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("end")).select("conv_id", "end.*")
    if ids is not None:
        zero = F.lit(0).cast("long")
        silent = ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null").distinct().join(
            ends, "conv_id", "left_anti")
        ends = ends.unionByName(silent.select("conv_id", *[zero.alias(k) for k in KEY]))
    ends = written(ends, "conversation-ends")
    nodes = written(rows.groupBy(*KEY).agg(
        F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.first("words").alias("words"),
        F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b")), "beginning-nodes")
    root = ends.agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        *[F.lit(0).cast("long").alias(k) for k in KEY], "node", "n_convs", F.lit(0).cast("long").alias("words"),
        F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"))
    nodes = nodes.unionByName(root)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("name_a").alias("up_a"), F.col("name_b").alias("up_b"),
                           F.col("node").alias("up_conv"))
    tree = written(nodes.join(parents, ["depth", "up_a", "up_b"], "left").withColumn(
        "up_depth", F.when(F.col("depth") > 0, F.col("depth") - 1)), "tree-nodes")
    kids = tree.where("depth > 0").groupBy(F.col("up_conv").alias("node"), F.col("up_depth").alias("depth")).agg(
        F.count(F.lit(1)).alias("kids"))
    tree = written(tree.join(kids, ["node", "depth"], "left").select(
        F.col("node").alias("conv_id"), "depth", "name_a", "name_b", "up_conv", "up_depth", "n_convs",
        F.coalesce("kids", F.lit(0)).alias("kids"), F.when(F.col("kids").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")), "tree")
    sums = subtree_totals(tree, ["n_leaves", "saved_tokens"])
    found = tree.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"])
    ends = ends.join(tree.select(*KEY, F.col("conv_id").alias("node_conv_id")), KEY)
    return (found.select("conv_id", "depth", F.col("up_conv").alias("parent_conv_id"), "n_convs",
                         F.col("kids").alias("n_children"), "n_leaves", "saved_tokens"),
            ends.select("conv_id", "node_conv_id", "depth"))


def hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per node over its sorted rows of joined ids, however many there are."""
    def row(key: tuple, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"conv_id": pa.array([key[0]], pa.int64()), "depth": pa.array([key[1]], pa.int64()),
                                           "ends_sha256": pa.array([digest.hexdigest()])})

    last, digest = None, None
    for batch in batches:
        for node, depth, ids in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if (node, depth) != last:
                if last:
                    yield row(last, digest)
                last, digest = (node, depth), hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
    if last:
        yield row(last, digest)


def conversation_tree_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The nodes of ``conversation_tree`` with a digest of the ids of the conversations that end there."""
    nodes, ends = conversation_tree(turns, ids)
    block = F.floor(F.col("conv_id") / ID_BLOCK)
    joined = (ends.groupBy("node_conv_id", "depth", block.alias("block"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
              .repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "block")
              .select("node_conv_id", "depth", "ids"))
    digests = joined.mapInArrow(hashed_ids, "conv_id long, depth long, ends_sha256 string")
    return nodes.join(digests, ["conv_id", "depth"], "left").select(
        *nodes.columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
