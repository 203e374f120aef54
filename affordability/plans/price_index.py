"""A food price index without a base year, and the years in which a price trend changed."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.plans.series_sql import with_series
from affordability.sources.sinks import ensure_checkpoint_dir


def multilateral_price_index(annual_prices: DataFrame) -> DataFrame:
    """Every year's food price level against the first year (100), by way of all years.

    Two years are compared by the geometric mean of the price ratios of the
    foods priced in both.  The index goes from the first year to each other one
    through every third year and takes the geometric mean of these ways, so no
    year is the base and foods may come and go.  Years without a way have a
    NULL index.  ``annual_prices`` has one row per year and category; prices of
    0 are left out.
    """
    ensure_checkpoint_dir(annual_prices.sparkSession)
    priced = annual_prices.filter(F.col("avg_price") > 0).select("year", "category_code", F.log(F.col("avg_price").cast("double")).alias("log_price")).checkpoint()
    left, right = priced.toDF("a", "category_code", "log_a"), priced.toDF("b", "category_code", "log_b")
    ratios = left.join(right, "category_code").groupBy("a", "b").agg(F.avg(F.col("log_b") - F.col("log_a")).alias("ratio"))
    first = priced.agg(F.min("year")).scalar()
    out = ratios.filter(F.col("a") == first).select(F.col("b").alias("by"), F.col("ratio").alias("out"))
    onward = ratios.select(F.col("a").alias("by"), F.col("b").alias("year"), F.col("ratio").alias("onward"))
    index = out.join(onward, "by").groupBy("year").agg((F.exp(F.avg(F.col("out") + F.col("onward"))) * 100).alias("price_index"))
    years = priced.groupBy("year").agg(F.count(F.lit(1)).alias("categories"))
    return years.join(index, "year", "left").select("year", "categories", "price_index").orderBy("year")


#: Fewest points that a trend line may have.
LEAST_POINTS = 4
#: Mean squared residual (CZK squared) below which a fit counts as perfect.
PERFECT = 0.0001


def line_errors(years: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """Squared residuals of a least-squares line through points ``i`` to ``j - 1``, at ``[i, j]``."""
    size = len(years)
    errors = np.full((size + 1, size + 1), np.inf)
    for i in range(size):
        for j in range(i + LEAST_POINTS, size + 1):
            x, y = years[i:j] - years[i:j].mean(), prices[i:j] - prices[i:j].mean()
            errors[i, j] = ((y - x * (x @ y) / (x @ x)) ** 2).sum()
    return errors


def best_starts(years: Sequence[int], prices: Sequence[float]) -> list[int]:
    """Where the runs of the best split into straight trends start; empty for too few points.

    The split weighs fit against the number of runs; ties go to fewer runs,
    then to the earliest breaks.  ``least[k][i]`` is the smallest error of the
    points from ``i`` on in ``k`` runs, so no split is tried twice.
    """
    size = len(years)
    errors = line_errors(np.asarray(years, float), np.asarray(prices, float))
    least = [np.where(np.arange(size + 1) == size, 0.0, np.inf)]
    best = None
    for runs in range(1, size // LEAST_POINTS + 1):
        least.append(np.array([(errors[i] + least[-1]).min() for i in range(size + 1)]))
        cost = size * np.log(max(least[runs][0] / size, PERFECT)) + 3 * runs * np.log(size)
        if best is None or cost < best[0] - 1e-9:
            best = (cost, runs)
    if best is None:
        return []
    runs = best[1]
    left = max(least[runs][0], PERFECT * size) * (1 + 1e-12)
    starts = [0]
    for more in range(runs - 1, 0, -1):
        at = starts[-1]
        end = next(j for j in range(at + LEAST_POINTS, size) if errors[at, j] + least[more][j] <= left)
        left -= errors[at, end]
        starts.append(end)
    return starts


def price_break_years(annual_prices: DataFrame) -> DataFrame:
    """Each food's price history in straight trends; every start after the first is a break year.

    ``annual_prices`` has one row per year and category.  One food's years are
    few, so each food is split in one task, and foods side by side.
    """

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("year")
        years, prices = rows["year"].to_numpy(), rows["price"].to_numpy()
        starts = best_starts(years, prices)
        found = []
        for i, j in zip(starts, [*starts[1:], len(rows)]):
            x = years[i:j] - years[i:j].mean()
            slope = round(float(x @ prices[i:j] / (x @ x)), 6) + 0.0
            found.append((rows["category_code"].iloc[0], rows["food_category_name"].iloc[0], years[i], years[j - 1], j - i, slope))
        return pd.DataFrame(found, columns=["category_code", "food_category_name", "start_year", "end_year", "points", "slope_per_year"])

    points = annual_prices.filter(F.col("avg_price").isNotNull()).select("category_code", "food_category_name", "year", F.col("avg_price").cast("double").alias("price"))
    return points.groupBy("category_code").applyInPandas(
        split, "category_code int, food_category_name string, start_year int, end_year int, points bigint, slope_per_year double"
    )


# ------------------------------------------------------------ reference SQL

MULTILATERAL_PRICE_INDEX_SQL = with_series(
    """SELECT CAST(n.year AS INTEGER) AS year, n.categories, i.price_index
FROM (SELECT year, count(*) AS categories FROM priced GROUP BY year) n
LEFT JOIN (
    SELECT o.year, 100 * exp(avg(f.ratio + o.ratio)) AS price_index
    FROM ratios f JOIN (SELECT a, b AS year, ratio FROM ratios) o ON f.b = o.a
    WHERE f.a = (SELECT min(year) FROM priced) GROUP BY o.year
) i ON n.year = i.year""",
    """priced AS (SELECT year, category_code, ln(CAST(avg_price AS DOUBLE)) AS log_price FROM annual_prices WHERE avg_price > 0),
ratios AS (
    SELECT x.year AS a, y.year AS b, avg(y.log_price - x.log_price) AS ratio
    FROM priced x JOIN priced y USING (category_code) GROUP BY 1, 2
)""",
)
