"""Intervals for wage means, and estimates of missing regional prices and Gini figures."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.functions.labels import FULL_TIME_EQUIVALENT, GROSS_WAGE
from affordability.functions.numeric import cents_sql, money_mean_of
from affordability.sources.sinks import ensure_checkpoint_dir

#: The 97.5 % point of the normal distribution.
NORMAL_POINT = 1.959963984540054


def wage_mean_intervals(payroll: DataFrame, branches: DataFrame, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT) -> DataFrame:
    """Each annual industry mean with its 95 % interval under drawing the records anew.

    The interval follows from the records' second and third moments (a normal
    interval, shifted for skewness), which one scan adds up; nothing is drawn at
    random, so the same rows always give the same interval.  Copies of a record
    (equal ``id``) stay together: it weighs as much as it has copies.  The
    bounds never leave the range of the values.
    """
    facts = payroll.filter(
        (F.col("value_type_code") == value_type) & (F.col("calculation_code") == calculation) & F.col("industry_branch_code").isNotNull() & F.col("value").isNotNull()
    )
    group = [F.col("payroll_year").alias("year"), "industry_branch_code"]
    records = facts.groupBy(*group, "id").agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value"))
    m, v = F.col("copies").cast("double"), F.col("value").cast("double")
    powers = [F.sum(F.pow(m, F.lit(p)) * F.pow(v, F.lit(q))).alias(f"s{p}{q}") for p in (2, 3) for q in range(p + 1)]
    sums = records.groupBy("year", "industry_branch_code").agg(
        F.count(F.lit(1)).alias("records"), F.sum("copies").alias("rows"), F.expr(f"sum(copies * {cents_sql('value')})").alias("cents"),
        F.min(v).alias("least"), F.max(v).alias("most"), *powers,
    )
    known = branches.select(F.col("code").alias("industry_branch_code")).distinct()
    mean = F.col("cents").cast("double") / 100 / F.col("rows")
    sums = sums.join(known, "industry_branch_code", "left_semi").withColumn("mean", mean)
    mu = F.col("mean")
    # Sums of the records' second and third powers of copies * (value - mean).
    second = F.greatest(F.col("s22") - 2 * mu * F.col("s21") + mu * mu * F.col("s20"), F.lit(0.0))
    third = F.col("s33") - 3 * mu * F.col("s32") + 3 * mu * mu * F.col("s31") - mu * mu * mu * F.col("s30")
    error = F.sqrt(second) / F.col("rows")
    skewed = F.coalesce(F.try_divide(third, F.pow(second, F.lit(1.5))), F.lit(0.0)) * (NORMAL_POINT**2 - 1) / 6
    bound = lambda z: F.round(F.least(F.greatest(mu + error * (F.lit(z) + skewed), F.col("least")), F.col("most")), 6)
    return sums.select(
        F.col("year").cast("int").alias("year"), "industry_branch_code", "records", money_mean_of("cents", "rows").alias("avg_wages"),
        bound(-NORMAL_POINT).alias("low_wage"), bound(NORMAL_POINT).alias("high_wage"),
    )


# ------------------------------------------------------------ regional prices

#: Rounds of fitting month levels and regional levels in turn.
FIT_ROUNDS = 3
CELL = ["region_code", "category_code", "month"]


def monthly_cells(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """The mean observed price per region, category and calendar month."""
    rows = prices.filter(F.col("region_code").isNotNull() & F.col("value").isNotNull())
    sums = rows.groupBy("region_code", "category_code", F.to_date(F.trunc("date_from", "month")).alias("month")).agg(
        F.expr(f"sum({cents_sql('value')})").alias("cents"), F.count("value").alias("seen")
    )
    known = categories.select(F.col("code").alias("category_code")).distinct()
    return sums.join(known, "category_code", "left_semi").select(*CELL, money_mean_of("cents", "seen").alias("observed_price"))


def fill_prices(cells: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """``wanted`` cells (by default the full table) with an estimate for each that ``cells`` lacks.

    A price is taken as the category's level of that month times the region's
    level for the category.  Both are fitted in turn, as medians of logarithms,
    to the observed prices above 0.  A month without any price takes its level
    from the nearest months with one, a region without prices of a category its
    usual level over all of them.  ``cells`` should be stored, as it is read
    several times.
    """
    if wanted is None:
        span = cells.groupBy("category_code").agg(F.min("month").alias("first"), F.max("month").alias("last"))
        months = span.select("category_code", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
        wanted = months.join(cells.select("region_code").distinct())
    logs = cells.filter("observed_price > 0").withColumn("log_price", F.log(F.col("observed_price").cast("double")))
    regional = logs.select("region_code", "category_code").distinct().withColumn("regional", F.lit(0.0))
    for _ in range(FIT_ROUNDS):
        levels = logs.join(regional, ["region_code", "category_code"]).groupBy("category_code", "month").agg(F.median(F.col("log_price") - F.col("regional")).alias("level")).checkpoint()
        regional = logs.join(levels, ["category_code", "month"]).groupBy("region_code", "category_code").agg(F.median(F.col("log_price") - F.col("level")).alias("regional")).checkpoint()
    usual = regional.groupBy("region_code").agg(F.median("regional").alias("usual"))
    order = Window.partitionBy("category_code").orderBy("month")
    before, after = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(0, Window.unboundedFollowing)
    every = wanted.select("category_code", "month").distinct().join(levels, ["category_code", "month"], "full")
    last, following = F.last("level", True).over(before), F.first("level", True).over(after)
    every = every.withColumn("filled", F.coalesce("level", (last + following) / 2, last, following)).select("category_code", "month", "filled")
    found = wanted.join(cells, CELL, "left").join(every, ["category_code", "month"], "left").join(regional, ["region_code", "category_code"], "left").join(usual, "region_code", "left")
    estimate = F.coalesce(F.exp(F.col("filled") + F.coalesce("regional", "usual", F.lit(0.0))), F.lit(0.0))
    return found.select(*CELL, "observed_price", F.coalesce(F.col("observed_price").cast("double"), estimate).alias("filled_price"))


def hidden_cell_error(cells: DataFrame, hide: Column | None = None) -> DataFrame:
    """Mean relative error of the estimates for hidden cells, beside that of the other regions' mean price.

    By default a tenth of the cells is hidden, by a hash.  Only those with a price above 0
    and with a price of another region in the same month count.
    """
    marked = cells.withColumn("hidden", F.pmod(F.xxhash64(*CELL), F.lit(10)) == 0 if hide is None else hide).checkpoint()
    shown, hidden = marked.filter("not hidden").drop("hidden"), marked.filter("hidden and observed_price > 0")
    simple = shown.groupBy("category_code", "month").agg(F.avg(F.col("observed_price").cast("double")).alias("simple"))
    guesses = fill_prices(shown, hidden.select(CELL)).select(*CELL, "filled_price")
    price = F.col("observed_price").cast("double")
    both = hidden.join(guesses, CELL).join(simple, ["category_code", "month"])
    return both.agg(
        F.count(F.lit(1)).alias("hidden_cells"), F.avg(F.abs(F.col("filled_price") - price) / price).alias("estimate_error"), F.avg(F.abs(F.col("simple") - price) / price).alias("simple_error")
    )


def regional_prices_filled(prices: DataFrame, categories: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The complete monthly price table, and the error measured on hidden cells."""
    ensure_checkpoint_dir(prices.sparkSession)
    cells = monthly_cells(prices, categories).checkpoint()
    return fill_prices(cells), hidden_cell_error(cells)


# ------------------------------------------------------------ Gini figures

#: Shares of the level's steps in the whole variance that each round tries.
SHARES = 41
SEARCH_ROUNDS = 4


def surprises(years: Sequence[int], figures: Sequence[float], share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per share: the scaled squared errors of predicting each figure from the earlier ones, and the log variances.

    The level moves by ``share`` a year and a figure lies ``1 - share`` around it (variances).
    """
    level, spread = np.full(len(share), float(figures[0])), 1 - share
    errors, logs = np.zeros(len(share)), np.zeros(len(share))
    for gap, figure in zip(np.diff(years), figures[1:]):
        spread = spread + gap * share
        total = spread + 1 - share
        errors += (figure - level) ** 2 / total
        logs += np.log(total)
        level, spread = level + spread / total * (figure - level), spread * (1 - share) / total
    return errors, logs


def smoothed(years: Sequence[int], figures: Sequence[float], step: float, noise: float, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and variance of the level in each ``wanted`` year, given all figures.

    A filter runs forward over the years between the first and the last figure
    and a smoother back; outside them the level only drifts.
    """
    known = dict(zip(years, figures))
    span = range(min(years), max(years) + 1)
    means, spreads = [float(known[span[0]])], [noise]
    for year in span[1:]:
        mean, spread = means[-1], spreads[-1] + step
        if year in known and spread + noise > 0:
            gain = spread / (spread + noise)
            mean, spread = mean + gain * (known[year] - mean), spread * (1 - gain)
        means.append(mean)
        spreads.append(spread)
    for n in range(len(means) - 2, -1, -1):
        ahead = spreads[n] + step
        gain = spreads[n] / ahead if ahead > 0 else 1.0
        means[n], spreads[n] = means[n] + gain * (means[n + 1] - means[n]), spreads[n] + gain**2 * (spreads[n + 1] - ahead)
    at = np.clip(wanted, span[0], span[-1]) - span[0]
    return np.array(means)[at], np.array(spreads)[at] + np.abs(wanted - span[0] - at) * step


def fit_variances(figures: DataFrame) -> tuple[float, float] | None:
    """Yearly step and noise variance that make all countries' figures most likely; None without two different ones.

    Each round tries shares of the step in the whole variance side by side,
    country by country, and adds the results up; the next looks closer around the best.
    """
    low, high, best = 0.0, 1.0, None
    for _ in range(SEARCH_ROUNDS):
        shares = np.linspace(low, high, SHARES)

        def run(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("year")
            errors, logs = surprises(rows["year"].tolist(), rows["gini"].tolist(), shares)
            return pd.DataFrame({"at": range(SHARES), "errors": errors, "logs": logs, "figures": len(rows) - 1})

        tried = figures.groupBy("country").applyInPandas(run, "at int, errors double, logs double, figures long")
        sums = tried.groupBy("at").agg(F.sum("errors"), F.sum("logs"), F.sum("figures")).orderBy("at").collect()
        if not sums or not sums[0][3] or max(r[1] for r in sums) <= 0:
            return None
        count = sums[0][3]
        costs = [count * np.log(r[1] / count) + r[2] if r[1] > 0 else np.inf for r in sums]
        at = int(np.argmin(costs))
        best = (shares[at] * sums[at][1] / count, (1 - shares[at]) * sums[at][1] / count)
        low, high = shares[max(at - 1, 0)], shares[min(at + 1, SHARES - 1)]
    return best


def gini_filled(economies: DataFrame) -> DataFrame:
    """Every country's Gini figures with the missing ones estimated, each with its standard error.

    A country's level is taken to drift by independent yearly steps, and a
    figure to lie around it.  Both variances are shared by all countries.  Only
    countries with a known figure are returned, repeated rows once.
    """
    ensure_checkpoint_dir(economies.sparkSession)
    rows = economies.select("country", "year", F.when(~F.isnan("gini"), F.col("gini")).alias("gini")).groupBy("country", "year").agg(F.max("gini").alias("gini"))
    rows = rows.checkpoint()
    known = rows.filter("gini is not null")
    variances = fit_variances(known)

    def fill(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("year").reset_index(drop=True)
        seen = table["gini"].notna()
        years, figures = table.loc[seen, "year"].tolist(), table.loc[seen, "gini"].tolist()
        if not years:
            return pd.DataFrame(columns=["country", "year", "gini", "gini_filled", "standard_error"])
        means, spreads = smoothed(years, figures, *(variances or (0.0, 0.0)), table["year"].to_numpy())
        errors = np.sqrt(spreads + variances[1]) if variances else np.full(len(table), np.nan)
        table["gini_filled"] = table["gini"].where(seen, means)
        table["standard_error"] = np.where(seen, 0.0, errors)
        return table

    filled = rows.groupBy("country").applyInPandas(fill, "country string, year int, gini double, gini_filled double, standard_error double")
    clean = lambda c: F.when(~F.isnan(c), F.col(c)).alias(c)
    return filled.select("country", "year", clean("gini"), "gini_filled", clean("standard_error"))
