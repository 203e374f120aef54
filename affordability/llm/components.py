"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.llm.tables import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``a`` and ``b`` name two columns of one orderable type.  Returns ``node``
    and ``component`` for every node that has a link to another one; nulls and
    links of a node to itself are ignored, and no links give an empty table.

    Large-star and small-star steps alternate: the first ties each node's
    larger neighbours to its smallest neighbour, the second each node and its
    smaller neighbours.  The number of rounds grows with the logarithm of the
    longest path, and no neighbourhood is ever gathered in one row.
    """
    high, low = F.greatest(a, b), F.least(a, b)
    pairs = stored(links.where(F.col(a) != F.col(b)).select(high.alias("node"), low.alias("near")).distinct())
    state = _state(pairs)
    while state[0]:
        both = pairs.unionByName(pairs.select(F.col("near").alias("node"), F.col("node").alias("near")))
        least = stored(both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least")))
        starred = (
            both.where("near > node").join(least, "node").select(F.col("near").alias("node"), F.col("least").alias("near"))
        ).distinct()
        starred = stored(starred)
        least = stored(starred.groupBy("node").agg(F.min("near").alias("least")))
        joined = starred.join(least, "node")
        pairs = stored(
            least.select("node", F.col("least").alias("near"))
            .unionByName(joined.where("near != least").select(F.col("near").alias("node"), F.col("least").alias("near")))
            .distinct()
        )
        now = _state(pairs)
        if now == state:
            break
        state = now
    return pairs.select("node", F.col("near").alias("component")).unionByName(
        pairs.select(F.col("near").alias("node"), F.col("near").alias("component")).distinct()
    )


def _state(pairs: DataFrame) -> tuple:
    """Row count and a sum over hashes, which change whenever the links do."""
    row = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
    return row[0], row[1]
