"""Nearest neighbours by inner product with a hierarchical k-means tree."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.tables import stored, with_package

#: Vectors that the tree is fitted on, children of a node, and rows of a leaf, about.
SAMPLE, BRANCHES, LEAF_ROWS, MAX_LEAVES = 20_000, 8, 400, 2048
#: Queries whose exact neighbours set how many leaves to visit, and the recall to reach.
TRIALS, RECALL = 200, 0.96
#: Rows and queries that are compared with each other at a time.
BLOCK = 8192


@dataclass
class Tree:
    """Centres of all nodes; ``children`` of a leaf are empty.  Node 0 is the root."""

    centres: np.ndarray
    children: list[np.ndarray]
    radius: float

    def lift(self, vectors: np.ndarray) -> np.ndarray:
        """Rows with one more component that gives them all one length.

        Among such rows the nearest to a query is the one of largest inner product.
        """
        rest = np.sqrt(np.maximum(self.radius**2 - (vectors**2).sum(axis=1), 0))
        return np.concatenate([vectors, rest[:, None]], axis=1)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each row falls into, by the nearest centre on each level."""
        lifted, found = self.lift(vectors), np.zeros(len(vectors), np.int32)
        open_nodes = [0]
        while open_nodes:
            node = open_nodes.pop()
            own = np.flatnonzero(found == node)
            if len(self.children[node]) and len(own):
                found[own] = self.children[node][_nearest(lifted[own], self.centres[self.children[node]])]
                open_nodes.extend(self.children[node].tolist())
        return found

    def leaves(self) -> list[int]:
        """All leaves, those of one branch next to each other."""
        found, open_nodes = [], [0]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes.extend(self.children[node].tolist())
            if not len(self.children[node]):
                found.append(node)
        return found

    def visits(self, query: np.ndarray, wanted: int, rows: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``wanted`` leaves for a query, best bin first.

        More are opened while they hold fewer than ``least`` rows, by ``rows`` of each leaf.
        A priority queue holds the nodes met so far by the distance of their
        centres; the nearest is opened next, wherever in the tree it is.
        """
        # The query keeps its direction; its length doesn't change the order of inner products.
        target = np.append(query * (self.radius / max(np.sqrt((query**2).sum()), 1e-300)), 0.0)
        distance = ((self.centres - target) ** 2).sum(axis=1)
        queue, found, held = [(0.0, 0)], [], 0
        while queue and (len(found) < wanted or held < least):
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (float(distance[child]), child))
            else:
                found.append(node)
                held += rows.get(node, 0) if rows else 0
        return found


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * rows @ centres.T).argmin(axis=1)


def fit_tree(sample: np.ndarray, radius: float, leaves: int, seed: int = 5) -> Tree:
    """Split the fullest leaf by k-means again and again until there are ``leaves``, or none can be split."""
    rng = np.random.default_rng(seed)
    tree = Tree(np.zeros((1, sample.shape[1] + 1)), [np.zeros(0, np.int64)], radius)
    lifted = tree.lift(sample)
    centres, children = [lifted.mean(axis=0) if len(lifted) else tree.centres[0]], tree.children
    queue = [(-len(lifted), 0, np.arange(len(lifted)))]
    count = 1
    while queue and count < leaves:
        _, node, own = heapq.heappop(queue)
        different = np.unique(lifted[own], axis=0)
        if len(different) < BRANCHES:
            continue
        middle = different[rng.choice(len(different), BRANCHES, replace=False)]
        for _ in range(10):
            near = _nearest(lifted[own], middle)
            middle = np.stack([lifted[own[near == k]].mean(axis=0) if (near == k).any() else middle[k] for k in range(BRANCHES)])
        near = _nearest(lifted[own], middle)
        children[node] = np.arange(len(centres), len(centres) + BRANCHES)
        for k in range(BRANCHES):
            heapq.heappush(queue, (-int((near == k).sum()), len(centres), own[near == k]))
            centres.append(middle[k])
            children.append(np.zeros(0, np.int64))
        count += BRANCHES - 1
    return Tree(np.stack(centres), children, radius)


def usable(embedding: Column) -> Column:
    """Vectors that aren't null or zero and whose components are all finite numbers."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def _top(queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int, met: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of queries, ids and exact scores of each query's ``k`` best rows, itself left out.

    ``met`` marks, by query and row, which pairs count; by default all do.

    A matrix product finds the rows that may be among the best.  Their scores
    are then summed one by one, so that equal vectors get equal scores.
    """
    rough = queries @ vectors.T
    rough[own[:, None] == ids[None, :]] = -np.inf
    if met is not None:
        rough[~met] = -np.inf
    k = min(k, len(ids))
    edge = np.partition(rough, len(ids) - k, axis=1)[:, len(ids) - k]
    slack = 1e-9 * np.sqrt((queries**2).sum(axis=1)) * np.sqrt((vectors**2).sum(axis=1).max())
    at, row = np.nonzero((rough >= (edge - slack)[:, None]) & (rough > -np.inf))
    score = (queries[at] * vectors[row]).sum(axis=1)
    order = np.lexsort([ids[row], -score, at])
    at, row, score = at[order], row[order], score[order]
    rank = np.arange(len(at)) - np.searchsorted(at, at)
    keep = rank < k
    return at[keep], ids[row[keep]], score[keep]


FOUND = "query_id long, vec_id long, score double"


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(rows: DataFrame, queries: list[tuple[int, list[float]]], k: int) -> DataFrame:
    """The true ``k`` nearest rows of a few queries, by comparing them with every row."""
    ids, matrix = np.array([q[0] for q in queries]), np.array([q[1] for q in queries], float)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), BLOCK):
                part = frame.iloc[at : at + BLOCK]
                query, vec, score = _top(matrix, part["vec_id"].to_numpy(), np.stack(part["embedding"]).astype(float), ids, k)
                yield pd.DataFrame({"query_id": ids[query], "vec_id": vec, "score": score})

    return _best(with_package(rows).select("vec_id", "embedding").mapInPandas(run, FOUND), k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = RECALL) -> DataFrame:
    """Each query's ``k`` nearest other rows by inner product, nearest first.

    ``vectors`` has ``vec_id`` (unique) and ``embedding``; ``is_query`` marks
    the queries among its rows.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``, the inner product in double precision; ties go to
    the smaller ``vec_id``.  Vectors that are null, zero or hold a null or
    non-finite component take no part, nor do those of another length than
    most.  If there are fewer other rows than ``k``, all are returned.

    The tree is fitted on about ``SAMPLE`` rows, but every row is put into a
    leaf.  About ``TRIALS`` queries are also answered exactly; how many leaves
    they need for the wanted recall is how many all queries visit, and more if
    these hold too few rows.  Leaves of any size are compared in blocks.
    """
    double = F.transform("embedding", lambda x: x.cast("double"))
    rows = vectors.where(usable(F.col("embedding"))).select(F.col("vec_id").cast("long"), double.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = rows.groupBy(F.size("embedding").alias("n")).agg(
        F.count("*").alias("rows"), F.sum(F.col("asks").cast("int")).alias("asks"),
        F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))).alias("length"),
    )
    most = sizes.orderBy(F.desc("rows"), "n").first()
    if most is None or not most["asks"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("embedding") == most["n"])
    spot = F.pmod(F.xxhash64("vec_id", F.lit(3)), F.lit(1_000_000))
    share = lambda wanted, there: spot < max(1, wanted * 1_000_000 // there + 1)
    sample = rows.where(share(SAMPLE, most["rows"])).select("vec_id", "embedding").toPandas().sort_values("vec_id")
    matrix = np.stack(sample["embedding"]) if len(sample) else np.zeros((0, most["n"]))
    tree = fit_tree(matrix, most["length"], min(MAX_LEAVES, max(1, most["rows"] // LEAF_ROWS)))
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                yield frame.assign(leaf=shared.value.leaf_of(np.stack(frame["embedding"])))

    placed = stored(with_package(rows).mapInPandas(place, "vec_id long, embedding array<double>, asks boolean, leaf int"))
    trials = [tuple(r) for r in placed.where("asks").where(share(TRIALS, most["asks"])).select("vec_id", "embedding").orderBy("vec_id").limit(2 * TRIALS).collect()]
    visits = _visits_for(placed, tree, trials, k, recall)

    held = dict(placed.groupBy("leaf").count().collect())
    bins = pack_leaves(tree, held)
    bin_of = F.create_map(*(F.lit(x) for leaf, (number, _) in bins.items() for x in (leaf, number)))
    blocks_of = F.create_map(*(F.lit(x) for number, n in {b: n for b, n in bins.values()}.items() for x in (number, n)))

    def ask(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 512):
                rows = []
                for vec, query in frame[["vec_id", "embedding"]].iloc[at : at + 512].itertuples(index=False):
                    wanted: dict[int, list[int]] = {}
                    for leaf in shared.value.visits(np.asarray(query), visits, held, k + 1):
                        if leaf in bins:
                            wanted.setdefault(bins[leaf][0], []).append(leaf)
                    rows += [(vec, query, number, leaves) for number, leaves in wanted.items()]
                yield pd.DataFrame(rows, columns=["vec_id", "embedding", "bin", "leaves"])

    asked = placed.where("asks").select("vec_id", "embedding").mapInPandas(ask, "vec_id long, embedding array<double>, bin int, leaves array<int>")
    asked = stored(asked)
    # One row for each bin, of which there are no more than leaves.
    shares = F.broadcast(asked.groupBy("bin").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("query_blocks")))
    every = lambda n: F.explode(F.sequence(F.lit(0), n - 1))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), n).cast("int")
    left = placed.withColumn("bin", bin_of[F.col("leaf")]).join(shares, "bin")
    left = left.select("bin", own(blocks_of[F.col("bin")]).alias("r"), every(F.col("query_blocks")).alias("q"), "vec_id", "embedding", "leaf")
    right = asked.join(shares, "bin").select("bin", every(blocks_of[F.col("bin")]).alias("r"), own(F.col("query_blocks")).alias("q"), "vec_id", "embedding", "leaves")

    def compare(some: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(queries):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids, matrix = some["vec_id"].to_numpy(), np.stack(some["embedding"])
        there, place = np.unique(some["leaf"], return_inverse=True)
        parts = []
        for at in range(0, len(queries), 512):
            part = queries.iloc[at : at + 512]
            open_leaves = np.stack([np.isin(there, leaves) for leaves in part["leaves"]])
            query, vec, score = _top(np.stack(part["embedding"]), ids, matrix, part["vec_id"].to_numpy(), k, open_leaves[:, place])
            parts.append(pd.DataFrame({"query_id": part["vec_id"].to_numpy()[query], "vec_id": vec, "score": score}))
        return pd.concat(parts)

    keys = ["bin", "r", "q"]
    return _best(left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, FOUND), k)


def pack_leaves(tree: Tree, rows: dict[int, int]) -> dict[int, tuple[int, int]]:
    """The bin of each leaf that has rows, and the number of blocks of that bin.

    Neighbouring leaves share a bin of up to ``BLOCK`` rows, so that a query
    meets few bins and each gives it its best rows once.  A larger leaf has a
    bin of its own, in several blocks.
    """
    found: dict[int, tuple[int, int]] = {}
    number = size = 0
    for leaf in tree.leaves():
        own = rows.get(leaf, 0)
        if own:
            if size and size + own > BLOCK:
                number, size = number + 1, 0
            size += own
            found[leaf] = number, max(1, -(-own // BLOCK))
    return found


def _visits_for(placed: DataFrame, tree: Tree, trials: list[tuple[int, list[float]]], k: int, recall: float) -> int:
    """Leaves that the trial queries must visit for this share of their true neighbours."""
    leaves = sum(not len(c) for c in tree.children)
    if not trials:
        return leaves
    true = exact_neighbours(placed, trials, k)
    there = true.join(placed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").toPandas()
    if not len(there):
        return leaves
    order = {q: {leaf: n for n, leaf in enumerate(tree.visits(np.asarray(v), leaves), 1)} for q, v in trials}
    needed = np.sort([order[q][leaf] for q, leaf in zip(there["query_id"], there["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)])
