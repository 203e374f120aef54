"""A trie of the turns that conversations begin with.

Each distinct opening of any length is a node.  Conversations are first
grouped by blocks of several turns: those with equal digests up to a block
stay together.  Only where the conversations after a shared opening go on with
different blocks are these cut at every turn to find where they part.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affordability.llm.running import in_order, running, salted_join
from affordability.llm.tables import stored

BLOCK_TURNS = 4
#: Ids in so wide a range are joined to one text before they are hashed.
ID_RANGE = 4096
#: A node's digest: over its turns and their places, as two numbers.
NODE = ["depth", "a", "b"]
UP = ["up_depth", "up_a", "up_b"]


def _salted(*columns: str | Column) -> list[Column]:
    return [F.xxhash64(*columns, F.lit(salt)).alias(name) for salt, name in ((1, "a"), (2, "b"))]


def turn_blocks(turns: DataFrame) -> DataFrame:
    """Each conversation's turns in blocks, with the digest of all turns before the block (``a``, ``b``) and its own."""
    order = [F.col("turn").asc_nulls_first(), F.col("a"), F.col("b")]
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    rows = turns.select("conv_id", "turn", F.length(texts[1]).cast("long").alias("chars"), *_salted(*texts))
    placed = running(in_order(rows, ["conv_id"], order), ["conv_id"], order, place=(F.sum, F.lit(1)))
    placed = placed.select("_part", "conv_id", "place", "chars", *_salted("place", "a", "b"))
    blocks = placed.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block")).agg(
        F.min("_part").alias("_part"), F.sort_array(F.collect_list(F.struct("place", "a", "b", "chars"))).alias("turns"),
        F.bit_xor("a").alias("own_a"), F.bit_xor("b").alias("own_b"),
    )
    return running(blocks, ["conv_id"], [F.col("block")], a=(F.bit_xor, F.col("own_a")), b=(F.bit_xor, F.col("own_b")))


def openings(blocks: DataFrame) -> DataFrame:
    """All nodes below the root: digest, parent's digest, conversations, smallest id, code points of the last turn."""
    same = blocks.groupBy("block", "a", "b", "own_a", "own_b")
    same = stored(same.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.first("turns").alias("turns")))
    siblings = same.groupBy("block", "a", "b").agg(F.count("*").alias("siblings"))
    level = lambda name, upto: F.aggregate(F.slice("turns", 1, upto), F.col(name), lambda x, t: x.bitwiseXOR(t[name]))
    turn = lambda n: F.struct(
        (F.element_at("turns", n)["place"] + 1).alias("depth"), level("a", n).alias("a"), level("b", n).alias("b"),
        F.element_at("turns", n)["place"].alias("up_depth"), level("a", n - 1).alias("up_a"), level("b", n - 1).alias("up_b"),
        F.element_at("turns", n)["chars"].alias("chars"),
    )
    steps = F.inline(F.transform(F.sequence(F.lit(1), F.size("turns")), turn))
    cut = salted_join(same, siblings, ["block", "a", "b"], "own_a").select("siblings", "n_convs", "conv_id", steps)
    alone = cut.where("siblings = 1").drop("siblings")
    parted = cut.where("siblings > 1").groupBy(*NODE).agg(
        F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"), *[F.first(c).alias(c) for c in (*UP, "chars")]
    )
    return alone.unionByName(parted)


def _hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its ids, which come in order and in parts."""
    node = state = None
    done: list[tuple] = []

    def flush() -> pa.RecordBatch:
        columns = [pa.array([d[n] for d in done], pa.int64()) for n in range(3)]
        return pa.RecordBatch.from_arrays([*columns, pa.array([d[3] for d in done], pa.string())], [*NODE, "ends_sha256"])

    for batch in batches:
        for *key, ids in zip(*(batch.column(c).to_pylist() for c in (*NODE, "ids"))):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, state.hexdigest()))
            node, state = key, sha256(ids.encode())
        yield flush()
        done = []
    if node:
        done.append((*node, state.hexdigest()))
        yield flush()


def end_digests(blocks: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per node where conversations end: SHA-256 of their ids, ascending and joined by commas."""
    ends = blocks.groupBy("conv_id").agg(F.sum(F.size("turns")).alias("depth"), F.bit_xor("own_a").alias("a"), F.bit_xor("own_b").alias("b"))
    none = F.lit(0).cast("long")
    ends = conversations.join(ends, "conv_id", "left").select("conv_id", *[F.coalesce(c, none).alias(c) for c in NODE])
    parts = ends.groupBy(*NODE, F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
    parts = parts.agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return parts.repartition(*NODE).sortWithinPartitions(*NODE, "range").mapInArrow(_hash_ids, "depth long, a long, b long, ends_sha256 string")


def subtree_sums(nodes: DataFrame, *values: str) -> DataFrame:
    """``conv_id`` and ``depth`` of every node, with its values summed over its subtree.

    A node's smallest conversation is also the smallest of the nodes further
    down its way, so each conversation owns one chain of nodes.  Chain totals
    are handed up to the chains they hang from until none is left; the
    number of rounds is the number of chains above one another, not of turns.
    """
    sums = [F.sum(v).alias(v) for v in values]
    hung = [F.min_by("parent_conv_id", "depth").alias("up_conv"), (F.min("depth") - 1).alias("up_depth")]
    chains = stored(nodes.groupBy("conv_id").agg(*sums, *hung).where("up_conv is not null"))
    ways = chains.select("conv_id", "up_conv", "up_depth")
    whole = nodes.select("conv_id", "depth", *values)
    moving = chains
    while not moving.isEmpty():
        arrived = stored(moving.groupBy(F.col("up_conv").alias("conv_id"), F.col("up_depth").alias("depth")).agg(*sums))
        whole = whole.unionByName(arrived)
        moving = arrived.groupBy("conv_id").agg(*sums).join(ways, "conv_id")
    whole = whole.groupBy("conv_id", "depth").agg(*sums).withColumn("above", -F.col("depth"))
    order = [F.col("above")]
    below = {f"below_{v}": (F.sum, F.col(v)) for v in values}
    found = running(in_order(whole, ["conv_id"], order), ["conv_id"], order, **below)
    return found.select("conv_id", "depth", *[(F.col(v) + F.col(f"below_{v}")).alias(v) for v in values])


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the trie over all conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; further columns
    are ignored.  Turns are ordered by ``turn`` (null first, ties by a hash of
    role and text), and a null role or text counts as empty.  ``conversations``
    lists all ``conv_id`` if some may have no turn; those end at the root.
    Rows without ``conv_id`` are left out.  Without conversations the trie is
    empty, without even a root.

    A node is known by its smallest member (``conv_id``) and ``depth``.
    ``saved_tokens`` is what its subtree saves by storing each shared turn
    once, in code points.
    """
    turns = turns.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    listed = (turns if conversations is None else conversations).select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
    listed = stored(listed.distinct())
    blocks = stored(turn_blocks(turns))
    none = F.lit(0).cast("long")
    root = listed.agg(F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
    root = root.select("*", *[none.alias(c) for c in (*NODE, "chars")], *[F.lit(None).cast("long").alias(c) for c in UP])
    nodes = stored(openings(blocks).unionByName(root))
    children = nodes.groupBy(*UP).agg(F.count("*").alias("n_children")).toDF(*NODE, "n_children")
    parents = nodes.select(*[F.col(c).alias(u) for c, u in zip(NODE, UP)], F.col("conv_id").alias("parent_conv_id"))
    linked = salted_join(nodes.where("depth > 0"), parents, UP, "a").unionByName(nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    linked = linked.drop(*UP).join(children, NODE, "left").join(end_digests(blocks, listed), NODE, "left").na.fill(0, ["n_children"])
    linked = linked.withColumn("n_leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("chars"))
    linked = stored(linked)
    sums = subtree_sums(linked, "n_leaves", "saved_tokens")
    return linked.drop("n_leaves", "saved_tokens").join(sums, ["conv_id", "depth"]).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")
    )
