"""A Merkle manifest of a dataset: one root digest, and a proof for every record.

Each source has a tree over its records, and one tree above joins the sources.
Trees are cut into aligned blocks of up to three levels of sixteen-fold
branching.  A block keeps its nodes in van Emde Boas order: the upper half of
its levels first, then each subtree below it, all laid out by the same rule.
So a node and its relatives lie close together at any scale, and simple
arithmetic finds them.  Blocks are built side by side, then blocks over their
roots, until one is left.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affordability.llm.running import in_order, running, salted_join
from affordability.llm.tables import stored, with_package

FAN = 16
#: Levels of branching in a block, which so has up to FAN ** LEVELS leaves.
LEVELS = 3
BLOCK = FAN**LEVELS
#: Characters of a digest in hex.
HEX = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@cache
def addresses(levels: int) -> tuple[np.ndarray, ...]:
    """Where the nodes of a full tree lie, per level from the root down."""
    if levels == 1:
        return (np.zeros(1, np.int64),)
    top = levels // 2
    size = lambda n: (FAN**n - 1) // (FAN - 1)
    starts = size(top) + size(levels - top) * np.arange(FAN**top)
    return addresses(top) + tuple((starts[:, None] + below).ravel() for below in addresses(levels - top))


def height_of(leaves: int) -> int:
    """Levels of branching over so many leaves, at most those of a block."""
    return next((n for n in range(LEVELS) if FAN**n >= leaves), LEVELS)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def build_block(leaves: Sequence[bytes], height: int) -> bytes:
    """All nodes over ``leaves`` in van Emde Boas order; the root comes first."""
    where = addresses(height + 1)
    nodes = np.zeros((sum(map(len, where)), HEX // 2), np.uint8)
    row = b"".join(leaves)
    for depth in range(height, -1, -1):
        level = np.frombuffer(row, np.uint8).reshape(-1, HEX // 2)
        nodes[where[depth][: len(level)]] = level
        text = row.hex()
        row = b"".join(sha256(text[at : at + FAN * HEX].encode()).digest() for at in range(0, len(text), FAN * HEX))
    return nodes.tobytes()


def sibling_runs(nodes: bytes, height: int, leaves: int) -> list[str]:
    """The block's levels from the leaves up to below the root, each in hex."""
    where, table, runs = addresses(height + 1), np.frombuffer(nodes, np.uint8).reshape(-1, HEX // 2), []
    for depth in range(height, 0, -1):
        runs.append(table[where[depth][:leaves]].tobytes().hex())
        leaves = -(-leaves // FAN)
    return runs


def path_of(runs: list[str], leaf: int) -> Iterator[tuple[int, str]]:
    """Per level upwards: how many siblings come before the path's node, and the siblings."""
    for level in runs:
        run, own = divmod(leaf, FAN)
        run *= FAN * HEX
        yield own, level[run : run + own * HEX] + level[run + (own + 1) * HEX : run + FAN * HEX]
        leaf //= FAN


def fold(leaf: str, path: Sequence[tuple[int, str]]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, siblings in path:
        leaf = digest(siblings[: before * HEX] + leaf + siblings[before * HEX :])
    return leaf


def record_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of all fields, each with its length in front; nulls are told from empty texts."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


@dataclass
class Tree:
    """A tree per ``key``: its blocks in tiers (from the leaves up) and its root."""

    tiers: list[DataFrame]
    roots: DataFrame


def _build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        made = [build_block(leaves.as_py(), height.as_py()) for leaves, height in zip(batch.column("leaves"), batch.column("height"))]
        columns = [batch.column(n) for n in ("key", "block", "total", "height")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(made, pa.binary()), pa.array([m[: HEX // 2] for m in made], pa.binary())], ["key", "block", "total", "height", "nodes", "root"])


def build_trees(leaves: DataFrame) -> Tree:
    """Trees over rows with ``key``, ``place`` (from 0), ``total`` (rows of the key) and ``digest``."""
    tiers, roots = [], None
    while True:
        blocks = leaves.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("key", "block", "total")
        blocks = blocks.agg(F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("leaves"))
        height = F.lit(LEVELS)
        for n in range(LEVELS - 1, -1, -1):
            height = F.when(F.col("total") <= FAN**n, n).otherwise(height)
        made = with_package(blocks.withColumn("height", height)).mapInArrow(_build, "key string, block long, total long, height int, nodes binary, root binary")
        tiers.append(stored(made))
        done = tiers[-1].where(F.col("total") <= BLOCK).select("key", F.col("root").alias("digest"))
        roots = done if roots is None else roots.unionByName(done)
        more = tiers[-1].where(F.col("total") > BLOCK)
        if more.isEmpty():
            return Tree(tiers, roots)
        leaves = more.select("key", F.col("block").alias("place"), F.ceil(F.col("total") / BLOCK).alias("total"), F.col("root").alias("digest"))


PATHS = "key string, block long, subroot binary, befores array<int>, siblings array<string>"


def _descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths from a block's leaves to the top, given the block's own."""
    for batch in batches:
        for row in batch.to_pylist():
            leaves = min(BLOCK, row["total"] - row["block"] * BLOCK)
            runs = sibling_runs(row["nodes"], row["height"], leaves)
            paths = [list(path_of(runs, n)) for n in range(leaves)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["key"]] * leaves, pa.string()),
                    pa.array(np.arange(leaves) + row["block"] * BLOCK),
                    pa.array([row["subroot"]] * leaves, pa.binary()),
                    pa.array([[before for before, _ in p] + row["befores"] for p in paths], pa.list_(pa.int32())),
                    pa.array([[s for _, s in p] + row["siblings"] for p in paths], pa.list_(pa.string())),
                ],
                ["key", "block", "subroot", "befores", "siblings"],
            )


def block_paths(tree: Tree, tops: DataFrame, lowest: int) -> DataFrame:
    """Paths of what lies under the blocks of tier ``lowest``, or of the first tier's blocks for ``lowest`` 1.

    ``tops`` holds the path from each tree's root on (``PATHS``, with block 0).
    """
    paths = None
    for tier in range(len(tree.tiers) - 1, lowest - 1, -1):
        blocks = tree.tiers[tier]
        here = tops.join(blocks.where(F.col("total") <= BLOCK).select("key"), "key", "left_semi")
        above = here if paths is None else here.unionByName(paths)
        paths = with_package(blocks.join(above, ["key", "block"])).mapInArrow(_descend, PATHS)
    return paths


@dataclass
class Manifest:
    """``records`` (a leaf each), the sources' trees and their roots in order, the tree above, and its root."""

    records: DataFrame
    sources: Tree
    subroots: DataFrame
    top: Tree
    root: str | None


def build_manifest(docs: DataFrame, fields: Sequence[str | Column] = FIELDS, held: Sequence[str | Column] | None = None, source: str = "source", key: str = "doc_id") -> Manifest:
    """The manifest of all rows of ``docs``.

    Records of a source are ordered by ``key`` (nulls first), then by digest;
    sources by their UTF-8 bytes (null first).  Rows equal in all fields are
    leaves of their own.  ``held`` names the fields of a copy whose records are
    to be checked against the manifest, by default the records themselves.  An
    empty table has no root.
    """
    own = record_digest(fields)
    group = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    records = docs.select(group.alias("key"), F.col(key).alias("id"), own.alias("digest"), (own if held is None else record_digest(held)).alias("held"))
    records = _placed(stored(records), [F.col("id").asc_nulls_first(), F.col("digest")])
    sources = build_trees(records)
    subroots = _placed(sources.roots.select(F.lit("all").alias("key"), F.col("key").alias("id"), "digest"), [F.col("id")])
    top = build_trees(subroots)
    root = top.roots.first()
    return Manifest(records, sources, subroots, top, root and bytes(root["digest"]).hex())


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in their key's order, and the key's number of rows."""
    found = running(in_order(rows, ["key"], order), ["key"], order, place=(F.sum, F.lit(1)))
    return stored(salted_join(found, rows.groupBy("key").agg(F.count("*").alias("total")), ["key"], "place").drop("_part"))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            runs = sibling_runs(row["nodes"], row["height"], len(row["records"]))
            above = list(zip(row["befores"], row["siblings"]))
            found = []
            for n, record in enumerate(row["records"]):
                path = [*path_of(runs, n), *above]
                found.append((record["digest"].hex(), digest("".join(s for _, s in path)), fold(record["held"].hex(), path)))
            leaf, proof, folded = (pa.array(c, pa.string()) for c in zip(*found))
            numbers = pa.array([r["place"] for r in row["records"]], pa.int64())
            same = lambda value: pa.array([value] * len(found), pa.string())
            yield pa.RecordBatch.from_arrays([same(row["key"]), numbers, leaf, same(row["subroot"].hex()), proof, folded], ["key", "place", "leaf", "subroot", "proof_sha256", "folded_root"])


def prove_records(manifest: Manifest, key: str = "doc_id") -> DataFrame:
    """Per record: its leaf, its source's root, the root, and whether the held copy leads to that root.

    ``proof_sha256`` is the digest of all siblings on the way up;
    ``folded_root`` is worked out from the held record and these siblings.
    """
    first_block = F.lit(0).cast("long").alias("block")
    start = manifest.top.roots.select(
        "key", first_block, F.lit(None).cast("binary").alias("subroot"), F.array().cast("array<int>").alias("befores"), F.array().cast("array<string>").alias("siblings")
    )
    order = manifest.subroots.select(F.col("id").alias("source"), F.col("place").alias("block"), "digest")
    tops = block_paths(manifest.top, start, 0).join(order, "block")
    tops = stored(tops.select(F.col("source").alias("key"), first_block, F.col("digest").alias("subroot"), "befores", "siblings"))
    tree = manifest.sources
    single = tops.join(tree.tiers[0].where(F.col("total") <= BLOCK).select("key"), "key", "left_semi")
    above = block_paths(tree, tops, 1)
    above = single if above is None else single.unionByName(above)
    records = manifest.records.withColumn("block", F.floor(F.col("place") / BLOCK)).groupBy("key", "block")
    records = records.agg(F.sort_array(F.collect_list(F.struct("place", "digest", "held"))).alias("records"))
    joined = records.join(tree.tiers[0].drop("root", "total"), ["key", "block"]).join(above, ["key", "block"])
    found = with_package(joined).mapInArrow(_prove, "key string, place long, leaf string, subroot string, proof_sha256 string, folded_root string")
    ids = manifest.records.select("key", "place", F.col("id").alias(key))
    root = F.lit(manifest.root)
    return found.join(ids, ["key", "place"]).select(key, "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
