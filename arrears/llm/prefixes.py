"""The tree of shared conversation openings, and what caching them would save.

A node is a distinct sequence of first turns. Its key is a sum of hashes of
each turn and its place, so a running total over the turns gives the keys
of all prefixes of a conversation, however long it is.

Totals of subtrees are found by time-forward processing. Conversations are
dealt to shards; in each, nodes are sorted deepest level first, and every
node sends its total to its parent through a priority queue that is ordered
in the same way, so that the messages for the next node are always the first
in the queue. A value belongs to one conversation alone. So the totals that shards find for a
node that they share, such as the root, add up to its whole total. Long
conversations are cut into bands of turns, each of which starts from the total of those behind it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.ordering import running_totals
from arrears.llm.spilling import SpillingQueue
from arrears.llm.tables import written

#: Turns of a band.
BAND = 1000
#: Turns that a shard has on average.
SHARD_TURNS = 200_000
#: Messages that a task keeps in memory.
MESSAGES = 200_000
#: Ids that are joined to one text before they are hashed.
IDS = 10_000


_NO_TURN = hashlib.md5(b"0|0|0").hexdigest()


def _turn_nodes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node``, ``parent`` and ``chars`` of each turn."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.filter("conv_id is not null").select(
        "conv_id", "turn", F.sha2(F.concat(F.length(text("role")).cast("string"), F.lit(":"), text("role"), text("text")), 256)
        .alias("said"), F.char_length(text("text")).cast("long").alias("chars"), F.lit(1).alias("one"))
    rows = running_totals(rows, "conv_id", ["turn", "said"], {"before": "one"}).withColumn("depth", F.col("before") + 1)
    hashed = lambda seed: F.xxhash64(F.lit(seed), "depth", "said").cast("decimal(20,0)")
    rows = running_totals(rows.select("conv_id", "depth", "chars", hashed(1).alias("h1"), hashed(2).alias("h2")),
                          "conv_id", ["depth"], {"s1": "h1", "s2": "h2"})
    return written(rows.select("conv_id", "depth", _key(F.col("depth"), F.col("s1") + F.col("h1"), F.col("s2") + F.col("h2")).alias("node"),
                               _key(F.col("depth") - 1, F.col("s1"), F.col("s2")).alias("parent"), "chars"), "turn-nodes")


def _key(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws("|", depth.cast("long").cast("string"), *[s.cast("decimal(38,0)").cast("string") for s in sums]))


def _pass_up(batches: Iterator[pa.RecordBatch], most: int, band_turns: int) -> Iterator[pa.RecordBatch]:
    """Totals of all nodes of a shard, whose rows come deepest level first and sorted by node within a level."""
    queue, done, now = SpillingQueue(most), [], None

    def finish(node: tuple) -> None:
        """Add what was sent to ``node`` (level, key, parent, leaves, saved) and pass its total on."""
        level, key, parent, leaves, saved = node
        while (first := queue.peek()) is not None and first[:2] == (level, key):
            *_, more_leaves, more_saved = queue.pop()
            leaves, saved = leaves + more_leaves, saved + more_saved
        done.append((key, leaves, saved))
        if level == -1 or level < 0 and (-level - 1) % band_turns:  # the band before has this band's total already
            queue.push((level + 1, parent, leaves, saved))

    def out() -> pa.RecordBatch:
        rows = list(zip(*done)) or [[], [], []]
        done.clear()
        return pa.RecordBatch.from_arrays([pa.array(rows[0], pa.string()), pa.array(rows[1], pa.int64()),
                                           pa.array(rows[2], pa.int64())], ["node", "n_leaves", "saved_tokens"])

    for batch in batches:
        for level, key, parent, leaves, saved in zip(*[batch[c].to_pylist() for c in ("level", "node", "parent", "leaf", "saved")]):
            if now and now[1] == key:
                now = (level, key, parent, now[3] + leaves, now[4] + saved)
            else:
                if now:
                    finish(now)
                now = (level, key, parent, leaves, saved)
        yield out()
    if now:
        finish(now)
    yield out()


def _subtree_totals(turns: DataFrame, nodes: DataFrame, most: int, band_turns: int) -> DataFrame:
    """``node``, ``n_leaves`` and ``saved_tokens`` of each node: sums of ``leaf`` and ``saved`` over its subtree."""
    band = F.floor((F.col("depth") - 1) / band_turns).alias("band")
    own = nodes.filter("depth > 0").select("conv_id", "depth", "node", "parent", "leaf", "saved")
    behind = Window.partitionBy("conv_id").orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    # What lies behind a band enters at the last node that the conversation has in it.
    sums = (turns.groupBy("conv_id", band).agg(F.max(F.struct("depth", "node", "parent")).alias("last"))
            .join(own.groupBy("conv_id", band).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved")), ["conv_id", "band"], "left"))
    carried = sums.select("conv_id", "last.*", F.sum("leaf").over(behind).alias("leaf"), F.sum("saved").over(behind).alias("saved"))
    none = F.lit(0).cast("long")
    rows = (turns.select("conv_id", "depth", "node", "parent", none.alias("leaf"), none.alias("saved"))
            .union(own).union(carried.filter("leaf is not null")))
    roots = turns.filter("depth = 1").select("conv_id", none.alias("depth"), F.lit(_NO_TURN).alias("node"),
                                             F.lit(None).cast("string").alias("parent"), none.alias("leaf"), none.alias("saved"))
    shards = turns.count() // SHARD_TURNS + 1
    shard = F.pmod(F.xxhash64("conv_id"), F.lit(shards))
    return (rows.union(roots).select(shard.alias("shard"), F.greatest(band, none).alias("band"), (-F.col("depth")).alias("level"), "node", "parent", "leaf", "saved")
            .repartition("shard", "band").sortWithinPartitions("level", "node")
            .select("level", "node", "parent", "leaf", "saved")
            .mapInArrow(lambda batches: _pass_up(batches, most, band_turns), "node string, n_leaves long, saved_tokens long")
            .groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))


def _digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the hash of the ids (``conv_id``) that end in a node.

    Ids are sorted and joined in pieces by many tasks. Only the pieces of a node, in
    order, pass through one task, which keeps none of them.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nr = 0
        for batch in batches:
            node, ids = batch["node"].to_pylist(), batch["conv_id"].to_pylist()
            cuts = [i for i in range(len(node)) if i == 0 or node[i] != node[i - 1] or i % IDS == 0] + [len(node)]
            parts = [(node[a], nr + a, ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:])]
            nr += len(node)
            if parts:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*parts)], names=["node", "nr", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in batches:
            done = []
            for node, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if node != now:
                    if now is not None:
                        done.append((now, digest.hexdigest()))
                    now, digest = node, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["node", "ends_sha256"])
        if now is not None:
            yield pa.RecordBatch.from_pydict({"node": [now], "ends_sha256": [digest.hexdigest()]})

    joined = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
              .mapInArrow(pieces, "node string, nr long, ids string").withColumn("slice", F.spark_partition_id()))
    return (joined.repartition("node").sortWithinPartitions("node", "slice", "nr").select("node", "ids")
            .mapInArrow(digests, "node string, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, messages: int = MESSAGES,
                band_turns: int = BAND) -> DataFrame:
    """A row for each distinct sequence of first turns, the empty one (``depth`` 0) included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``
    (``conv_id``) may name more that have no turns. Turns are ordered by ``turn``, null first; those that
    tie are ordered by what they say. Null role and text count as empty, repeated rows as turns of their own;
    rows without conv_id are left out. No conversation gives no row.

    ``conv_id`` is the least member, that is conversation that starts so, and ``n_convs`` their number;
    ``parent_conv_id`` is the parent's (root: null); ``n_children`` counts children, ``n_leaves`` childless nodes of the
    subtree. ``saved_tokens`` sums, over the subtree, the characters of a node's last text for each member but one: what a prefix
    cache saves. ``ends_sha256`` hashes the ids of members without further turns, in order and joined by commas.
    """
    turns = _turn_nodes(turns)
    ids = turns.filter("depth = 1").select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id").filter("conv_id is not null")).distinct()
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0").select(
        F.lit(_NO_TURN).alias("node"), "conv_id", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("string").alias("parent"),
        "n_convs", F.lit(0).cast("long").alias("chars"))
    nodes = written(turns.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"),
        F.count("*").alias("n_convs"), F.min("chars").alias("chars")).unionByName(root), "nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = written(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                    .withColumn("leaf", (F.col("n_children") == 0).cast("long"))
                    .withColumn("saved", (F.col("n_convs") - 1) * F.col("chars")), "nodes")
    last = turns.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    ends = ids.join(last, "conv_id", "left").select("conv_id", F.coalesce("node", F.lit(_NO_TURN)).alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(_subtree_totals(turns, nodes, messages, band_turns), "node", "left").join(_digests(ends), "node", "left")
            .join(parents, "parent", "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", "leaf").alias("n_leaves"),
                F.coalesce("saved_tokens", "saved").alias("saved_tokens"),
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
