"""Exact n-gram Jaccard join with an R-tree over count vectors.

Two texts link when their sets of word shingles have at least a given Jaccard similarity; linked
texts form groups. Equal sets are one node from the start, so copies cost nothing.

A node's shingles are hashed into groups, and the counts per group are a point. The overlap of
two sets is at most the sum of the smaller coordinates of their points, and for a whole subtree
of an R-tree at most that of the coordinates' maxima, so the tree finds all pairs whose bound
still allows a link without looking at the others. Those pairs are verified on the full sets.

To spread the search over a cluster, nodes meet only where they share a shingle that every linked
pair has in common: with all shingles in one fixed order, a link needs a common one among the
first few of both sets. Rare shingles come first in that order. Groups of near copies are first
joined to one member each, after which only places where different groups meet need the tree.

Two large groups may just miss each other, so that every pair of their members has to be looked at. These
pairs are never written: each member of the smaller group visits the larger one once, where a task compares it
with all members and reports one link at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.rows import bitmap, utf8, written
from ledgerlens.llm.shingles import count_vector, set_id, shingle_set
from ledgerlens.operators.graph import connected_components
from ledgerlens.sources.tables import read_table

#: Groups that shingles are hashed into: the dimensions of the tree.
GROUPS = 128
LEAF = 32
#: Members of one place that a task compares at a time; larger places are dealt over several tasks.
BLOCK = 2_048
#: Shingles that are known to be frequent, at most; which ones they are only affects speed.
MOST_FREQUENT = 1 << 19
#: Members of one group that a task holds for visitors; visitors of a larger group go to several tasks.
HOSTS = 512
COUNT_WINDOW = 4_000_000
#: Bits of the filter that picks documents by id; several times the number of documents keeps it sharp.
FILTER_BITS = 1 << 24
MARKS = 4


def common_places(size, percent: int):
    """How many of their first shingles two linked sets share at least if the smaller one has ``size``; also for arrays.

    Long texts that just quote the same sentence share one or two, so asking for more tells them apart early.
    """
    return np.minimum(1 + size // 64, np.maximum(1, -(-percent * size // 100)))


def first_shingles(size: int, percent: int) -> int:
    """How many of the first shingles of a set hold those that a linked set has to share."""
    return size - -(-percent * size // 100) + int(common_places(size, percent))


def packed_point(counts: np.ndarray) -> bytes:
    """A count vector in one byte per group where the counts allow it."""
    return counts.astype(np.uint8 if counts.max(initial=0) < 256 else np.int32).tobytes()


def stacked_points(points: list[bytes]) -> np.ndarray:
    if all(len(p) == GROUPS for p in points):
        return np.frombuffer(b"".join(points), np.uint8).reshape(-1, GROUPS)
    return np.stack([np.frombuffer(p, np.uint8 if len(p) == GROUPS else np.int32).astype(np.int32) for p in points])


# ---- Passes over the texts -------------------------------------------------------------------

def node_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes, sizes, points, marks = [], [], [], []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text, words)
            nodes.append(set_id(shingles) if len(shingles) else None)
            sizes.append(len(shingles))
            points.append(packed_point(count_vector(shingles, GROUPS)))
            # The smallest shingle of each residue class; similar sets share most of them.
            classes = shingles % np.uint64(MARKS)
            own = [shingles[classes == c] for c in range(MARKS)]
            marks.append([int(s[0].view(np.int64)) for s in own if len(s)])
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()),
             pa.array(points, pa.binary()), pa.array(marks, pa.list_(pa.int64()))],
            ["doc_id", "node", "n_shingles", "point", "marks"])


def frequent_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles that recur among the texts of a task, with their number of texts."""
    def counted(sets: list[np.ndarray]) -> pa.RecordBatch:
        shingles, n = np.unique(np.concatenate(sets), return_counts=True)
        often = n >= 4
        return pa.RecordBatch.from_arrays(
            [pa.array(shingles[often].view(np.int64)), pa.array(n[often], pa.int64())], ["shingle", "n"])

    sets, held = [], 0
    for batch in batches:
        for text in batch.column(0).to_pylist():
            sets.append(shingle_set(text, words))
            held += len(sets[-1])
            if held >= COUNT_WINDOW:
                yield counted(sets)
                sets, held = [], 0
    if held:
        yield counted(sets)


def place_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int, frequent: np.ndarray,
                  counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The first shingles of each text's set, rare ones before frequent ones."""
    for batch in batches:
        nodes, places = [], []
        for text in batch.column(0).to_pylist():
            shingles = shingle_set(text, words)
            if not len(shingles):
                continue
            often = np.zeros(len(shingles), np.int64)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)
                often = np.where(frequent[at] == shingles, counts[at], 0)
            first = np.lexsort((shingles, often))[:first_shingles(len(shingles), percent)]
            nodes.append(set_id(shingles))
            places.append(shingles[first].view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array(places, pa.list_(pa.int64()))], ["node", "places"])


def text_batches(batches: Iterator[pa.RecordBatch], words: int, wanted: bytes) -> Iterator[pa.RecordBatch]:
    """Compressed texts, with their nodes, of the documents that the filter lets through."""
    bits, pack = np.frombuffer(wanted, np.uint8), zstandard.ZstdCompressor(level=3)
    for batch in batches:
        bit = batch.column(0).to_numpy()
        chosen = pa.array(np.flatnonzero(bits[bit >> 3] >> (bit & 7) & 1))
        texts = batch.column(1).take(chosen).to_pylist()
        sets = [shingle_set(text, words) for text in texts]
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) if len(s) else None for s in sets], pa.int64()),
             pa.array([pack.compress(t) for t in texts], pa.binary())], ["node", "packed"])


# ---- Verification ----------------------------------------------------------------------------

def packed_texts(rows: DataFrame, nodes: DataFrame, asked: DataFrame, words: int) -> DataFrame:
    """Compressed texts of the nodes in ``asked``, each from one of its documents.

    The filter only saves work: what it lets through by chance finds no partner in later joins. Ids are hashed
    for it, as row numbers of different partitions have the same last bits.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)).alias("bit")
    wanted = bitmap(nodes.join(asked, "node", "left_semi").select(bit), "bit", FILTER_BITS)
    packed = rows.select(bit, "t").mapInArrow(lambda b: text_batches(b, words, wanted), "node long, packed binary")
    return written(packed.groupBy("node").agg(F.first("packed").alias("packed")), "packed-texts")


def verified_links(rows: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int, percent: int) -> DataFrame:
    """Of ``pairs`` (a, b) of nodes those whose sets are similar enough, on the full sets."""
    packed = packed_texts(rows, nodes, pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), words)
    both = (pairs.join(packed.select(F.col("node").alias("b"), F.col("packed").alias("text_b")), "b")
            .join(packed.select(F.col("node").alias("a"), F.col("packed").alias("text_a")), "a"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack, last, left = zstandard.ZstdDecompressor(), None, np.empty(0, np.uint64)
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if a != last:
                    last, left = a, shingle_set(unpack.decompress(text_a), words)
                right = shingle_set(unpack.decompress(text_b), words)
                common = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(100 * common >= percent * (len(left) + len(right) - common))
            keep = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])

    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long"), "links")


def linked_hosts(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """For each visitor of a group one member that it links with, if there is any.

    The rows of a group come one after the other, its members (side 0) before the visitors. Overlaps are
    counted from an inverted list of the members' shingles.
    """
    unpack, key, sets, lists = zstandard.ZstdDecompressor(), None, [], None
    for batch in batches:
        links = []
        for host, block, side, node, packed in zip(*(batch.column(i).to_pylist() for i in range(5))):
            if (host, block) != key:
                key, sets, lists = (host, block), [], None
            shingles = shingle_set(unpack.decompress(packed), words)
            if side == 0:
                sets.append((node, shingles))
                continue
            if lists is None:
                sizes = np.array([len(own) for _, own in sets])
                listed = np.concatenate([own for _, own in sets])
                order = np.argsort(listed, kind="stable")
                lists = listed[order], np.repeat(np.arange(len(sets)), sizes)[order]
            first, last = (np.searchsorted(lists[0], shingles, side) for side in ("left", "right"))
            found = last - first
            at = np.repeat(last - np.cumsum(found), found) + np.arange(found.sum())
            common = np.bincount(lists[1][at], minlength=len(sets))
            near = np.flatnonzero(100 * common >= percent * (sizes + len(shingles) - common))
            if len(near):
                links.append(sorted((node, sets[near[0]][0])))
        yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in range(2)], ["a", "b"])


def visited_links(rows: DataFrame, nodes: DataFrame, groups: DataFrame, visits: DataFrame, words: int, percent: int) -> DataFrame:
    """One link at most for each of ``visits`` (node, host): of a node with any member of another group."""
    members = nodes.select("node").join(groups, "node", "left").select(F.coalesce("component", "node").alias("host"), "node")
    members = members.join(visits.select("host").distinct(), "host", "left_semi")
    blocks = members.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / HOSTS).cast("int").alias("blocks"))
    hosts = members.join(blocks, "host").select(
        "host", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"), F.lit(0).alias("side"), "node")
    guests = visits.join(blocks, "host").select(
        "host", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(1).alias("side"), "node")
    meeting = written(hosts.unionByName(guests), "visits")
    packed = packed_texts(rows, nodes, meeting.select("node").distinct(), words)
    together = (meeting.join(packed, "node").select("host", "block", "side", "node", "packed")
                .repartition("host", "block").sortWithinPartitions("host", "block", "side"))
    return written(together.mapInArrow(lambda b: linked_hosts(b, words, percent), "a long, b long"), "links")


# ---- The tree --------------------------------------------------------------------------------

def needed_overlap(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Common shingles that sets of these sizes need for a link."""
    return percent * (left + right) / (100 + percent) - 1e-6


class CountTree:
    """An R-tree over count vectors; each node keeps the coordinates' maxima and the least size."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self.points, self.sizes = points, sizes
        # Leaves hold neighbours by size and then by their strongest coordinate.
        self.order = np.lexsort((points.argmax(1), sizes))
        self.levels = []
        most, least = points[self.order], sizes[self.order]
        while len(least) > 1:
            cuts = np.arange(0, len(least), LEAF)
            most, least = np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)
            self.levels.append((most, least))

    def partners(self, point: np.ndarray, size: int, percent: int) -> np.ndarray:
        """Positions whose sum of coordinate minima with ``point`` allows a link."""
        alive = np.zeros(1, np.int64)
        for level in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[level]
            alive = alive[np.minimum(most[alive], point).sum(1) >= needed_overlap(size, least[alive], percent)]
            alive = (alive[:, None] * LEAF + np.arange(LEAF)).ravel()
            alive = alive[alive < (len(self.levels[level - 1][1]) if level else len(self.order))]
        found = self.order[alive]
        return found[np.minimum(self.points[found], point).sum(1) >= needed_overlap(size, self.sizes[found], percent)]


class Members(NamedTuple):
    """Members of places, one after the other; ``key`` numbers the places."""

    key: np.ndarray
    side: np.ndarray
    node: np.ndarray
    group: np.ndarray
    weight: np.ndarray  # members of the whole group
    size: np.ndarray
    point: np.ndarray

    def hosts(self, left, right) -> np.ndarray:
        """Whether the group of ``left`` is visited by that of ``right``: it is larger, or as large and has the larger name."""
        more, same = self.weight[left] > self.weight[right], self.weight[left] == self.weight[right]
        return more | same & (self.group[left] > self.group[right])

    def part(self, rows) -> Members:
        return Members(*(column[rows] for column in self))


def best_partners(left: np.ndarray, right: np.ndarray, bound: np.ndarray) -> np.ndarray:
    """Which pairs are the best for at least one of their two members."""
    member = np.concatenate([left, right])
    order = np.lexsort((np.concatenate([right, left]), -np.concatenate([bound, bound]), member))
    first = order[np.unique(member[order], return_index=True)[1]]
    return np.unique(first % max(len(left), 1))


def distinct_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T)]
    return rows[np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])[:len(rows)]]


def leaf_pairs(members: Members, percent: int, closest: bool) -> np.ndarray:
    """Pairs of different groups that may link, in places no larger than a leaf, all at once.

    Columns: number of the place, member, partner (or its group), size of the member.
    """
    lefts, rights, bounds = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
    for gap in range(1, LEAF):
        left = np.flatnonzero(members.key[:-gap] == members.key[gap:])
        if not len(left):
            break
        right = left + gap
        sizes, others = members.size[left], members.size[right]
        near = ((members.group[left] != members.group[right])
                & (100 * np.minimum(sizes, others) >= percent * np.maximum(sizes, others)))
        left, right = left[near], right[near]
        bound = np.minimum(members.point[left], members.point[right]).sum(1, dtype=np.int64)
        near = bound >= needed_overlap(members.size[left], members.size[right], percent)
        lefts.append(left[near])
        rights.append(right[near])
        bounds.append((bound / (members.size[left] + members.size[right]))[near])
    left, right = np.concatenate(lefts), np.concatenate(rights)
    if not closest:
        host, guest = (np.where(members.hosts(left, right), a, b) for a, b in ((left, right), (right, left)))
        return distinct_rows(np.stack([members.key[left], members.node[guest], members.group[host], members.size[guest]], 1))
    best = best_partners(left, right, np.concatenate(bounds))
    return np.stack([members.key[left], members.node[left], members.node[right], members.size[left]], 1)[best]


def tree_pairs(members: Members, percent: int, closest: bool) -> np.ndarray:
    """The same for one larger place, with a tree over its members."""
    sides = [members.part(members.side != 1), members.part(members.side != 0)]
    found = [np.empty((0, 4), np.int64)]
    # Guests look for hosts, so members of two different blocks have to ask each other.
    both = not closest and (members.side != 2).any()
    for asking, held in (sides, sides[::-1])[:1 + both]:
        if not len(held.node):
            continue
        tree = CountTree(held.point, held.size)
        for node, group, weight, size, point in zip(asking.node, asking.group, asking.weight, asking.size, asking.point):
            near = tree.partners(point, size, percent)
            near = near[held.group[near] != group]
            if closest and len(near) > 1:
                bound = np.minimum(held.point[near], point).sum(1, dtype=np.int64) / (size + held.size[near])
                near = near[np.lexsort((held.node[near], -bound))[:1]]
            partners = held.node[near]
            if not closest:
                larger = (held.weight[near] > weight) | (held.weight[near] == weight) & (held.group[near] > group)
                partners = np.unique(held.group[near[larger]])
            found.append(np.stack([np.full(len(partners), value) for value in (members.key[0], node)]
                                  + [partners, np.full(len(partners), size)], 1))
    return np.concatenate(found)


def search_batches(batches: Iterator[pa.RecordBatch], percent: int, closest: bool) -> Iterator[pa.RecordBatch]:
    """Pairs that may link in places that come one after the other, over the ends of batches.

    ``closest`` takes for each member only the partner in another group with the largest bound. Otherwise the
    result is each member (a) with every larger group (b) in which it may have a link. ``needed`` is the number of
    places in which such a pair meets at least if it links.
    """
    def searched(members: Members, places: np.ndarray) -> pa.RecordBatch:
        counts = np.bincount(members.key)
        starts = np.cumsum(counts) - counts
        pairs = np.concatenate([leaf_pairs(members.part(counts[members.key] <= LEAF), percent, closest)] + [
            tree_pairs(members.part(slice(starts[k], starts[k] + counts[k])), percent, closest)
            for k in np.flatnonzero(counts > LEAF)])
        ends = np.sort(pairs[:, 1:3], axis=1) if closest else pairs[:, 1:3]
        # The partner may be smaller, but no smaller than a linked set can be.
        needed = common_places(-(-percent * pairs[:, 3] // 100), percent)
        return pa.RecordBatch.from_arrays([pa.array(places[starts[pairs[:, 0]]]), pa.array(ends[:, 0]), pa.array(ends[:, 1]),
                                           pa.array(needed)], ["place", "a", "b", "needed"])

    rest = None
    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        if not batch.num_rows:
            continue
        place, low, high, *numbers = (batch.column(i).to_numpy() for i in range(8))
        changes = (place[1:] != place[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])
        key = np.concatenate([[0], np.cumsum(changes)])
        last = int(np.searchsorted(key, key[-1]))
        rest = batch.slice(last)
        if last:
            points = stacked_points(batch.column(8).slice(0, last).to_pylist())
            yield searched(Members(key[:last], *(n[:last] for n in numbers), points), place)
    if rest is not None:
        numbers = [rest.column(i).to_numpy() for i in range(3, 8)]
        yield searched(Members(np.zeros(rest.num_rows, np.int64), *numbers, stacked_points(rest.column(8).to_pylist())),
                       rest.column(0).to_numpy())


def candidate_pairs(meetings: DataFrame, nodes: DataFrame, groups: DataFrame, percent: int, closest: bool) -> DataFrame:
    """Pairs that may link wherever members of different groups meet, with the place.

    ``meetings`` has a row per place and node. A place with more than a block of members is cut
    into blocks, and every two blocks are compared in a task of their own.
    """
    same_place = Window.partitionBy("place")
    weights = groups.join(groups.groupBy("component").agg(F.count(F.lit(1)).alias("weight")), "component")
    rows = (meetings.join(weights, "node", "left").withColumn("component", F.coalesce("component", "node"))
            .withColumn("weight", F.coalesce("weight", F.lit(1)))
            .withColumn("least", F.min("component").over(same_place))
            .withColumn("most", F.max("component").over(same_place))
            .withColumn("blocks", F.ceil(F.count(F.lit(1)).over(same_place) / BLOCK).cast("int"))
            .where("least <> most").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")))
    rows = (rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .withColumn("side", F.when(F.col("own") == F.col("other"), 2)
                        .when(F.col("own") < F.col("other"), 0).otherwise(1)))
    key = ["place", "low", "high"]
    ordered = (rows.select(*key, "side", "node", "component", "weight").join(nodes.select("node", "n_shingles", "point"), "node")
               .select(*key, "side", "node", "component", "weight", "n_shingles", "point")
               .repartition(*key).sortWithinPartitions(*key))
    return written(ordered.mapInArrow(lambda b: search_batches(b, percent, closest),
                                      "place long, a long, b long, needed long"), "candidate-pairs")


def met_often(candidates: DataFrame) -> DataFrame:
    """The pairs (a, b) that meet in as many places as linked ones do."""
    return (candidates.groupBy("a", "b").agg(F.count(F.lit(1)).alias("places"), F.min("needed").alias("needed"))
            .where("places >= needed").select("a", "b"))


# ---- The join --------------------------------------------------------------------------------

def shortened_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of each batch as one from every node to the smallest one that it reaches by them."""
    for batch in batches:
        least: dict[int, int] = {}

        def end(node: int) -> int:
            while (near := least.get(node, node)) != node:
                least[node] = least.get(near, near)
                node = near
            return node

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            low, high = sorted((end(a), end(b)))
            least[high] = low
        nodes = list(least)
        yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array([end(n) for n in nodes], pa.int64())], ["src", "dst"])


def groups_of(links: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Nodes that are linked to others, each with the smallest node of its group.

    ``groups`` is the result for earlier links, which then need not be followed again. Links are shortened
    within tasks first, so that fewer rounds over the cluster remain.
    """
    if groups is not None:
        links = links.select("a", "b").unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b")))
    edges = links.select("a", "b").mapInArrow(shortened_links, "src long, dst long")
    return written(connected_components(edges).withColumnRenamed("id", "node"), "text-groups")


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                  percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id of its group.

    Words are cut at ASCII white space, A-Z lower-cased. Two documents link when their sets of
    distinct shingles of ``words`` words have a Jaccard similarity of at least ``percent`` / 100; a
    text with fewer words is one shingle. Null or empty texts link with nothing. Rows with a null
    id take part; a group without any id, and a text alone, has its row's own id, which may be null.
    Sets go by a 64-bit hash: among a billion different texts two share one with odds of 1 in 37.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("doc_id"), utf8(text_col).alias("t"))
    texts = rows.select("t")
    found = written(rows.mapInArrow(lambda b: node_batches(b, words),
                                    "doc_id long, node long, n_shingles long, point binary, marks array<long>"),
                    "text-nodes")
    nodes = written(found.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("point").alias("point"), F.first("marks").alias("marks")),
        "distinct-nodes")

    # Near copies share most marks: each node is compared with the first node of its best mark.
    marked = nodes.select("node", "n_shingles", F.explode("marks").alias("mark"))
    heads = marked.groupBy("mark").agg(F.min("node").alias("head"), F.count(F.lit(1)).alias("members"))
    near = (marked.join(heads.where("members > 1"), "mark").where("head <> node").groupBy("node")
            .agg(F.max_by("head", F.struct("members", "head")).alias("a")).withColumnRenamed("node", "b"))
    sizes = nodes.select(F.col("node").alias("a"), F.col("n_shingles").alias("n_a"))
    near = (near.join(sizes, "a").join(sizes.toDF("b", "n_b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= percent * F.greatest("n_a", "n_b")).select("a", "b"))
    groups = groups_of(verified_links(rows, nodes, written(near, "near-pairs"), words, percent))

    counted = (texts.mapInArrow(lambda b: frequent_batches(b, words), "shingle long, n long").groupBy("shingle")
               .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle").limit(MOST_FREQUENT).toPandas())
    shingles = counted["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(shingles)
    frequent, counts = shingles[order], counted["n"].to_numpy(np.int64)[order]
    places = (texts.mapInArrow(lambda b: place_batches(b, words, percent, frequent, counts),
                               "node long, places array<long>")
              .join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"),
                                                   F.explode("places").alias("place")))
    same_place = Window.partitionBy("place")
    meetings = written(places.withColumn("least", F.min("component").over(same_place))
                       .withColumn("most", F.max("component").over(same_place)).where("least <> most")
                       .groupBy("place", "node").agg(F.lit(1)).select("place", "node"), "meetings")

    # Each node is first tried with its likeliest partner, which joins most groups, and then members of groups that
    # are still apart once more. Where different groups meet after that and may link, the members of the smaller one
    # visit the larger one.
    found_here = candidate_pairs(meetings, nodes, groups, percent, closest=True)
    meetings = meetings.join(found_here.select("place").distinct(), "place", "left_semi")
    tested = written(met_often(found_here), "untested-pairs")
    if not tested.isEmpty():
        groups = groups_of(verified_links(rows, nodes, tested, words, percent), groups)
        apart = candidate_pairs(meetings.join(groups.select("node"), "node", "left_semi"), nodes, groups, percent, closest=True)
        pairs = written(met_often(apart).join(tested, ["a", "b"], "left_anti"), "untested-pairs")
        if not pairs.isEmpty():
            groups = groups_of(verified_links(rows, nodes, pairs, words, percent), groups)
    visits = written(met_often(candidate_pairs(meetings, nodes, groups, percent, closest=False)).toDF("node", "host"), "guests")
    if not visits.isEmpty():
        links = visited_links(rows, nodes, groups, visits, words, percent)
        if not links.isEmpty():
            groups = groups_of(links, groups)

    grouped = found.select("doc_id", "node", "n_shingles").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    heads = written(grouped.where("component is not null").groupBy("component").agg(
        F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("members")).where("members > 1"), "group-heads")
    return grouped.join(heads, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("component_id"))


def keep_one_of_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without those that are similar to another one that stays.

    Of each group the row with the smallest id stays; a null id loses against any other, and of rows with the
    same id one stays. Texts without words are similar to nothing and all stay.
    """
    numbered = written(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered-documents")
    found = written(similar_texts(numbered, "__row", text_col), "similar-rows")
    several = found.where("doc_id <> component_id").select("component_id").distinct()
    ids = numbered.select(F.col("__row").alias("doc_id"), F.col(f"`{id_col}`").alias("id"))
    members = written(found.join(several, "component_id", "left_semi").join(ids, "doc_id").select(
        "component_id", "doc_id", "id"), "similar-groups")
    first = members.groupBy("component_id").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "doc_id")).alias("first"))
    gone = members.join(first, "component_id").where("doc_id <> first.doc_id").select(F.col("doc_id").alias("__row"))
    return numbered.join(gone, "__row", "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of ``documents`` whose sets of four-word shingles are similar by 0.85 or more."""
    return similar_texts(read_table(spark, data_dir, "documents"), words=4, percent=85)
