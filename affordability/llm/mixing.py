"""Mixing sources to target weights by Sainte-Laguë apportionment of equal blocks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.tables import stored, with_package

#: Words of a block, the unit that quotas count.
BLOCK_WORDS = 8
#: Words of one source that a shard holds, about.
SHARD_WORDS = 100_000
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], max_repeats: int = MAX_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by ``weights``, none above ``max_repeats`` times its size.

    What a full source can't take goes to the others by weight, again and again.
    """
    total, found = Fraction(sum(sizes)), [Fraction(0)] * len(sizes)
    open_ones = [i for i, size in enumerate(sizes) if size]
    while open_ones:
        weight = sum(Fraction(weights[i]) for i in open_ones)
        full = [i for i in open_ones if total * Fraction(weights[i]) >= max_repeats * sizes[i] * weight]
        for i in full or open_ones:
            found[i] = Fraction(max_repeats * sizes[i]) if full else total * Fraction(weights[i]) / weight
        if not full:
            break
        total -= sum(found[i] for i in full)
        open_ones = [i for i in open_ones if i not in full]
    return [float(x) for x in found]


def apportion(shares: np.ndarray, seats: int) -> np.ndarray:
    """Give ``seats`` blocks out one by one, each to the highest quotient share / (2 * given + 1).

    Most blocks are given at once: with a common divisor, rounding each share
    gives the same result up to the last few blocks.  Ties go to the first.
    """
    shares = np.asarray(shares, float)
    if not len(shares) or shares.sum() <= 0:
        return np.zeros(len(shares), np.int64)
    ideal = shares * (max(0, seats - len(shares)) / shares.sum())
    given = np.floor(ideal + 0.5).astype(np.int64)
    while given.sum() > seats:
        ideal *= 1 - 1e-3
        given = np.floor(ideal + 0.5).astype(np.int64)
    for _ in range(seats - int(given.sum())):
        given[int(np.argmax(shares / (2 * given + 1)))] += 1
    return given


def plan_sources(sized: DataFrame, weights: Sequence[float], max_repeats: int = MAX_REPEATS, shard_words: int = SHARD_WORDS) -> DataFrame:
    """One row per source: its size, target and number of shards.

    The list of sources is the mix's specification and small; it is put in
    order of code points, null last, and ``weights`` repeat along it.
    """
    rows = sized.groupBy("source").agg(F.sum("size").alias("source_size")).collect()
    rows = sorted(rows, key=lambda r: (r[0] is None, r[0] or ""))
    wanted = targets([r[1] for r in rows], [weights[i % len(weights)] for i in range(len(rows))], max_repeats)
    made = [(r[0], r[1], t, max(1, -(-r[1] // shard_words))) for r, t in zip(rows, wanted)]
    return sized.sparkSession.createDataFrame(made, "source string, source_size long, target double, shards long")


def mix_plan(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = MAX_REPEATS, block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = 11) -> DataFrame:
    """How many words of each document the mix takes, and from where.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (the source's), ``taken`` (words taken, repeats counted),
    ``rounds`` (times the whole text is taken) and ``parts``, arrays ``first``
    and ``until`` of words taken once more.  Every row of ``docs`` gets a row.
    A text that is null or has no word has size 0 and is never taken.

    Every source is dealt by a seeded hash to shards of about ``shard_words``
    words.  Each shard gives equal blocks of words to its sources by highest
    quotients, which makes an integer quota for each source and shard.  The
    documents of a source and shard form a ring in seeded order, of which its
    blocks are taken from a seeded start, round after round.
    """
    sized = docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), word_count(F.col("text")).alias("size"))
    sized = stored(sized)
    sources = plan_sources(sized, weights, max_repeats, shard_words)
    mark = F.xxhash64("doc_id", F.lit(seed))
    placed = sized.join(F.broadcast(sources), sized.source.eqNullSafe(sources.source)).drop(sources.source)
    placed = placed.withColumn("shard", F.when(F.col("size") > 0, F.pmod(mark, F.col("shards"))).otherwise(-1 - F.pmod(mark, F.lit(4096))))

    def quotas(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("source", na_position="last", ignore_index=True)
        share = cells["words"] * cells["target"] / cells["source_size"]
        given = apportion(share.to_numpy(), round(share.sum() / block_words))
        cells["quota"] = np.minimum(given * block_words, max_repeats * cells["words"])
        return cells[["source", "shard", "words", "quota"]]

    cells = placed.where("size > 0").groupBy("shard", "source").agg(
        F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size")
    )
    cells = with_package(cells).groupBy("shard").applyInPandas(quotas, "source string, shard long, words long, quota long").alias("c")
    ring = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    placed = placed.withColumn("until", F.when(F.col("size") > 0, F.sum("size").over(ring.rowsBetween(Window.unboundedPreceding, 0)))).alias("d")
    both = placed.join(cells, (F.col("d.shard") == F.col("c.shard")) & F.col("d.source").eqNullSafe(F.col("c.source")), "left")
    words, quota = F.col("c.words"), F.coalesce("c.quota", F.lit(0))
    start = F.pmod(F.xxhash64("d.source", "d.shard", F.lit(seed + 2)), words)
    first, until = F.col("until") - F.col("size"), F.col("until")
    rest = F.pmod(quota, words)
    cut = lambda low, high: F.struct(F.greatest(low - first, F.lit(0)).alias("first"), (F.least(high, until) - first).alias("until"))
    parts = F.filter(F.array(cut(start, start + rest), cut(F.lit(0), start + rest - words)), lambda p: p["until"] > p["first"])
    rounds = F.coalesce(F.floor(quota / words), F.lit(0)).cast("long")
    parts = F.when(F.col("size") > 0, parts).otherwise(F.filter(parts, lambda p: F.lit(False)))
    taken = F.col("size") * rounds + F.coalesce(F.aggregate(parts, F.lit(0).cast("long"), lambda n, p: n + p["until"] - p["first"]), F.lit(0))
    return both.select("doc_id", "d.source", "size", "source_size", "target", taken.alias("taken"), rounds.alias("rounds"), parts.alias("parts"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents as often as it takes them, with the columns of ``docs``.

    A document that it takes in part has the text of that part, white space
    kept, and ``n_chars`` (if there) to match.  ``doc_id`` must be unique.
    Options are those of :func:`mix_plan`.
    """
    plan = mix_plan(docs, **options).where("taken > 0").select("doc_id", "size", "rounds", "parts")
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("first"), F.col("size").alias("until")), F.col("rounds").cast("int"))
    takes = plan.select("doc_id", F.col("size").alias("_words"), F.explode(F.concat(whole, F.coalesce("parts", F.array()))).alias("_take"))
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    pieces = F.filter(pieces, lambda p: p.rlike(WORD))
    part = F.array_join(F.slice(pieces, (F.col("_take.first") + 1).cast("int"), (F.col("_take.until") - F.col("_take.first")).cast("int")), "")
    text = F.when(F.col("_take.until") - F.col("_take.first") == F.col("_words"), F.col("text")).otherwise(part)
    made = docs.join(takes, "doc_id").withColumn("text", text)
    if "n_chars" in docs.columns:
        made = made.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return made.select(docs.columns)
