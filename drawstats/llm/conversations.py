"""Shared beginnings of conversations as a prefix trie, rolled up in depth bands.

Every different sequence of first turns is a node, and conversations that begin alike
share its nodes.  A node is named by its depth and a 128-bit key that combines the
hashes of its turns, so the nodes of a conversation come from running totals over
blocks of turns, and no conversation has to fit one task.

Totals over subtrees are found band by band.  Within a band of ``BAND`` depths every
node is added to its ancestors there, so none is copied more than ``BAND`` times.  The
top nodes of all bands form a trie of their own, ``BAND`` times lower, that is rolled up
in the same way; each top's completed total then passes to its parent in the band above.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from drawstats.llm.common import stored
from drawstats.operators.ordinals import running

BAND = 16  # depths per band
_BLOCK = 1 << 14  # turn numbers, or conversation ids, that are handled together


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth`` (1, 2, ...), ``role`` and ``text`` of every turn.

    A conversation is ordered by ``turn``, a null first, and turns of the same number by
    role and text.  A null role or text becomes empty.  Turns are numbered in blocks, so a
    very long conversation is not sorted in one task.
    """
    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # A null number comes before all blocks.
    filled = filled.withColumn("block", F.coalesce(F.floor(F.col("turn") / _BLOCK), F.lit(-(1 << 62))))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = filled.groupBy("conv_id", "block").agg(F.count("*").alias("n"))
    sizes = sizes.select("conv_id", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    numbered = filled.withColumn("depth", F.row_number().over(within)).join(sizes, ["conv_id", "block"])
    return numbered.select("conv_id", (F.col("depth") + F.col("before")).alias("depth"), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every prefix of every conversation, the empty one included.

    ``node`` names the prefix and ``parent`` the one a turn shorter; ``chars`` is the
    length of its last text.
    """
    role_text = [F.xxhash64("depth", "role", "text"), F.xxhash64("text", "depth", "role")]
    turns = turns.select("conv_id", "depth", F.length("text").cast("long").alias("chars"), *[h.alias(f"h{i}") for i, h in enumerate(role_text)])
    roots = conversations.select("conv_id").distinct().select("conv_id", *[F.lit(0).cast("long").alias(c) for c in ("depth", "chars", "h0", "h1")])
    keys = running(turns.unionByName(roots), ["conv_id"], "depth", {f"k{i}": ("xor", F.col(f"h{i}")) for i in (0, 1)}, block=_BLOCK)
    above = [F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"k{i}") for i in (0, 1)]
    parent = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), *above))
    return keys.select("conv_id", F.struct("depth", "k0", "k1").alias("node"), parent.alias("parent"), "chars")


def _band_tops(prefixes: DataFrame, height: int) -> DataFrame:
    """Of the prefixes whose depth is a multiple of ``height``: ``node`` and ``up``.

    ``up`` has the node and its ancestors of that kind within its band, the top one first.
    """
    depth = F.col("node.depth")
    band = Window.partitionBy("conv_id", F.floor(depth / (height * BAND))).orderBy("node")
    rows = prefixes.where(depth % height == 0).withColumn("up", F.collect_list("node").over(band.rowsBetween(Window.unboundedPreceding, 0)))
    return rows.groupBy("node").agg(F.min("up").alias("up"))


def _rolled_up(nodes: DataFrame, ups: list[DataFrame], values: list[str]) -> DataFrame:
    """``node`` and the totals of ``values`` over its subtree.

    ``nodes`` has ``node``, ``parent`` and the values.  ``ups`` has the ancestors within
    bands for this trie and for those of its tops, which end with one of a single band.
    """
    here = nodes.join(ups[0], "node")
    if len(ups) > 1:
        top = F.col("up")[0].alias("node")
        sums = here.groupBy(top).agg(*[F.sum(v).alias(v) for v in values])
        # The parent of a top, in the trie of tops, is the top of the band above.
        tops = here.where(F.col("node") == F.col("up")[0]).select("node", "parent")
        above = here.select(F.col("node").alias("parent"), top.alias("band_above")).withColumnRenamed("node", "band_above")
        linked = tops.join(above, "parent", "left")
        rolled = _rolled_up(sums.join(linked.select("node", F.col("band_above").alias("parent")), "node"), ups[1:], values)
        passed = rolled.join(linked, "node").where("parent is not null").groupBy(F.col("parent").alias("node"))
        passed = passed.agg(*[F.sum(v).alias(f"from_{v}") for v in values])
        here = here.join(passed, "node", "left")
        here = here.withColumns({v: F.col(v) + F.coalesce(f"from_{v}", F.lit(0)) for v in values})
    return here.select(F.explode("up").alias("node"), *values).groupBy("node").agg(*[F.sum(v).alias(v) for v in values])


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """``node`` and the SHA-256 hash of its ``conv_id`` values, ascending and joined by commas.

    Ids become text in blocks, and the hash runs through a node's blocks in order, so a
    node with very many ids takes no more memory than one with few.
    """
    block = F.floor(F.col("conv_id") / _BLOCK).alias("block")
    joined = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    blocks = ends.groupBy("node", block).agg(joined.alias("ids"))
    name = F.concat_ws(" ", "node.depth", "node.k0", "node.k1")
    rows = blocks.select(name.alias("name"), "block", "ids").repartition("name").sortWithinPartitions("name", "block")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for part in parts:
            done = []
            for of, ids in zip(part["name"].to_pylist(), part["ids"].to_pylist()):
                if of != current:
                    done += [] if current is None else [(current, state.hexdigest())]
                    current, state = of, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.record_batch([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], names=["name", "ends_sha256"])
        if current is not None:
            yield pa.record_batch([[current], [state.hexdigest()]], names=["name", "ends_sha256"])

    key = F.split("name", " ")
    node = F.struct(*[key[i].cast("long").alias(c) for i, c in enumerate(("depth", "k0", "k1"))])
    return rows.mapInArrow(run, "name string, ends_sha256 string").select(node.alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every shared beginning of the conversations in ``turns``, with its totals.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, ordered as ``ordered_turns``
    says.  ``conversations`` names all conversations by ``conv_id`` where some have no turns.
    An empty table gives an empty result.  One row per node:

    ``depth`` turns; ``conv_id``, the smallest that begins so, and ``parent_conv_id``, that of
    the node a turn shorter (null for the empty beginning); ``n_convs`` that begin so;
    ``n_children``; ``n_leaves``, the childless nodes in its subtree; ``saved_tokens``, the
    characters that the subtree's nodes save by holding a text once for all conversations;
    and ``ends_sha256``, the hash of the ids of those that end here.
    """
    conversations = turns if conversations is None else conversations
    prefixes = stored(_prefixes(ordered_turns(turns), conversations), "prefixes")
    deepest = prefixes.agg(F.max("node.depth")).first()[0] or 0
    heights = [1]
    while deepest >= heights[-1] * BAND:
        heights.append(heights[-1] * BAND)
    nodes = prefixes.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("chars").alias("chars")
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
    nodes = stored(nodes, "nodes")
    values = {"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("chars")}
    weighted = nodes.select("node", "parent", *[v.alias(k) for k, v in values.items()])
    totals = _rolled_up(weighted, [_band_tops(prefixes, h) for h in heights], list(values))
    ends = prefixes.groupBy("conv_id").agg(F.max("node").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(totals, "node").join(parents, "parent", "left").join(_hashed_ids(ends), "node", "left")
    return found.select(
        "conv_id", F.col("node.depth").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
