"""Running totals of ordered groups of any size, spread over many tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.tables import stored

#: Rows of one hot key are spread over so many tasks in a salted join.
SALTS = 16


def in_order(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """``df``, stored, with ``_part``: ascending ranges of ``group`` and ``order``.

    Ranges cut through large groups, so none has to fit in one task.  ``group``
    columns must not be null.
    """
    return stored(df.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()))


def running(df: DataFrame, group: Sequence[str], order: Sequence[Column], **totals: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """``df`` of :func:`in_order` with totals over the earlier rows of each row's group.

    Each total is ``F.sum`` or ``F.bit_xor`` and the value it takes; before a
    group's first row it is 0.  Every range is summed alone and starts from the
    sum of the ranges before it.
    """
    earlier = (Window.unboundedPreceding, -1)
    near = Window.partitionBy("_part", *group).orderBy(*order).rowsBetween(*earlier)
    far = Window.partitionBy(*group).orderBy("_part").rowsBetween(*earlier)
    none = F.lit(0).cast("long")
    parts = df.groupBy("_part", *group).agg(*[how(value).alias(f"_all_{name}") for name, (how, value) in totals.items()])
    parts = parts.select("_part", *group, *[F.coalesce(how(f"_all_{name}").over(far), none).alias(f"_far_{name}") for name, (how, _) in totals.items()])
    found = df.select("*", *[F.coalesce(how(value).over(near), none).alias(f"_near_{name}") for name, (how, value) in totals.items()])
    joined = found.join(parts, ["_part", *group])
    both = lambda how, a, b: F.col(a).bitwiseXOR(F.col(b)) if how is F.bit_xor else F.col(a) + F.col(b)
    return joined.select(*df.columns, *[both(how, f"_near_{name}", f"_far_{name}").alias(name) for name, (how, _) in totals.items()])


def salted_join(df: DataFrame, once: DataFrame, keys: Sequence[str], spread: str) -> DataFrame:
    """Inner join with a table that has each key once; a hot key of ``df`` is spread by column ``spread``."""
    left = df.withColumn("_salt", F.pmod(F.col(spread), F.lit(SALTS)).cast("int"))
    right = once.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return left.join(right, [*keys, "_salt"]).drop("_salt")


def hot_join(df: DataFrame, once: DataFrame, keys: Sequence[str], rows: str) -> DataFrame:
    """Inner join with a table that has each key once and, in ``rows``, how many rows of ``df`` have it.

    Keys of more than a thousandth of all rows, so fewer than a thousand, are
    broadcast and their rows stay where they are; all others are joined by a
    shuffle.  Both tables are read twice and should be stored.
    """
    total = once.agg(F.sum(rows)).first()[0] or 0
    is_hot = F.col(rows) * 1000 > total
    hot = F.broadcast(once.where(is_hot).drop(rows))
    rest = df.join(F.broadcast(once.where(is_hot).select(*keys)), keys, "left_anti")
    return df.join(hot, keys).unionByName(rest.join(once.where(~is_hot).drop(rows), keys))
