"""Price indexes, summaries, intervals and estimates against plain computations.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import os
import random
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from affordability import jobs
from affordability.operators import series as S
from affordability.plans import estimates as E
from affordability.plans import price_index as PI
from affordability.plans import price_summaries as PS
from affordability.plans.price_cube import price_cube
from affordability.plans.quarters import quarterly_panel
from affordability.plans.research import research_on_clean_data
from affordability.sources.schemas import PRICES, SCHEMAS
from affordability.sources.tables import load_sources

from tests import golden
from tests.conftest import data_dir

YEARLY = "year int, category_code int, food_category_name string, avg_price decimal(18,2)"


def price_rows(spark, rows):
    """(category, first day, last day, region, value) as price records."""
    noon = lambda day: day and dt.datetime.combine(day, dt.time(12))
    return spark.createDataFrame([(n, v, c, noon(a), noon(b), r) for n, (c, a, b, r, v) in enumerate(rows)], SCHEMAS[PRICES])


def test_quarters_share_a_week_by_days(spark):
    src = golden.build(spark)
    object.__setattr__(src, "prices", price_rows(spark, [
        (1, dt.date(2006, 12, 29), dt.date(2007, 1, 4), None, D("10.00")),  # three days in 2006, four in 2007
        (1, dt.date(2007, 1, 1), None, None, D("20.00")),  # no end: seven days
        (1, dt.date(2007, 3, 30), dt.date(2007, 3, 1), None, D("30.00")),  # an end before the start: seven days, two of them in March
        (1, dt.date(2006, 12, 30), None, "R1", D("99.00")),
        (9, dt.date(2006, 12, 30), None, None, D("99.00")),
    ]))
    payroll = src.payroll.withColumn("payroll_quarter", F.when(F.col("payroll_year") == 2006, 4).otherwise(1))
    object.__setattr__(src, "payroll", payroll)
    found = {(r["year"], r["quarter"], r["industry_branch_code"]): (r["avg_wages"], r["avg_price"]) for r in quarterly_panel(src).collect()}
    # First quarter of 2007: (4 * 10 + 7 * 20 + 2 * 30) / 13 days.
    assert found == {
        (2006, 4, "A"): (D("10000.01"), D("10.00")), (2006, 4, "B"): (D("20000.00"), D("10.00")),
        (2007, 1, "A"): (D("11000.00"), D("18.46")), (2007, 1, "B"): (D("19999.50"), D("18.46")),
    }


def yearly(spark, prices):
    return spark.createDataFrame([(y, c, f"food {c}", None if p is None else D(str(p))) for (y, c), p in prices.items()], YEARLY)


def index_of(spark, prices):
    return {r["year"]: (r["categories"], r["price_index"]) for r in PI.multilateral_price_index(yearly(spark, prices)).collect()}


def test_index_does_not_depend_on_the_base_year_or_on_one_food(spark):
    rng = random.Random(4)
    prices = {(y, c): round(rng.uniform(5, 50), 2) for y in range(2000, 2006) for c in range(5) if c == 0 or rng.random() < 0.7}
    found = index_of(spark, prices)
    years = sorted(found)

    def ratio(a, b):
        shared = [c for c in range(5) if (a, c) in prices and (b, c) in prices]
        return math.prod(prices[b, c] / prices[a, c] for c in shared) ** (1 / len(shared))

    for t in years:
        assert found[t][0] == sum((t, c) in prices for c in range(5))
        assert found[t][1] == pytest.approx(100 * math.prod(ratio(2000, k) * ratio(k, t) for k in years) ** (1 / len(years)))
    later = index_of(spark, {k: p for k, p in prices.items()} | {(2003, c): prices[2003, c] * 2 for c in range(5) if (2003, c) in prices})
    assert all(later[t][1] == pytest.approx(found[t][1] * (2 if t == 2003 else 1)) for t in years)


def test_index_of_years_without_a_shared_food(spark):
    assert index_of(spark, {(2000, 1): 5, (2001, 2): 7, (2002, 1): 10, (2002, 3): 0, (2003, 3): None}) == {2000: (1, pytest.approx(100)), 2001: (1, None), 2002: (1, pytest.approx(200))}
    assert index_of(spark, {}) == {}


def plain_split(years, prices):
    """The best starts among all splits, tried one by one."""
    n, best = len(years), None
    for runs in range(1, n // 4 + 1):
        for starts in itertools.combinations(range(4, n - 3), runs - 1):
            edges = [0, *starts, n]
            if any(b - a < 4 for a, b in zip(edges, edges[1:])):
                continue
            error = sum(((np.polyval(np.polyfit(years[a:b], prices[a:b], 1), years[a:b]) - prices[a:b]) ** 2).sum() for a, b in zip(edges, edges[1:]))
            cost = n * math.log(max(error / n, 0.0001)) + 3 * runs * math.log(n)
            if best is None or cost < best[0] - 1e-7:
                best = cost, list(edges[:-1])
    return best[1] if best else []


def test_trend_breaks_equal_trying_all_splits(spark):
    rng = np.random.default_rng(5)
    for case in range(60):
        n = int(rng.integers(1, 19))
        years = np.cumsum(rng.integers(1, 3, n)) + 2000.0
        prices = np.where(np.arange(n) < n // 2, years, 3 * years - 2 * years[n // 2]) + rng.normal(size=n) * [0, 0.3, 2][case % 3]
        assert PI.best_starts(years, prices) == plain_split(years - 2000, prices)
    prices = {(2000 + n, 1): 10 + n for n in range(8)} | {(2000 + n, 2): 10 + max(0, n - 5) * 9 for n in range(12)} | {(2000 + n, 3): 1 for n in range(3)} | {(2009, 1): None}
    rows = sorted(tuple(r) for r in PI.price_break_years(yearly(spark, prices)).collect())
    # 2005 lies on both lines of food 2; the earlier break wins.
    assert rows == [(1, "food 1", 2000, 2007, 8, 1.0), (2, "food 2", 2000, 2004, 5, 0.0), (2, "food 2", 2005, 2011, 7, 9.0)]


def test_cube_totals_add_up(spark):
    day = dt.date(2010, 5, 3)
    rows = [(1, day, None, "R1", D("1.00")), (1, day, None, "R1", D("2.01")), (1, day, None, "r1 ", None), (2, day, None, "R1", D("0.00")), (1, day, None, None, D("9.00")), (7, day, None, "R1", D("9.00"))]
    src = golden.build(spark)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in price_cube(price_rows(spark, rows), src.categories).collect()}
    assert found["R1", 1, 2010] == (2, D("1.51"), D("1.00"), D("2.01")) and found["r1 ", 1, 2010] == (0, None, None, None)
    assert found[None, None, None] == (3, D("1.00"), D("0.00"), D("2.01"))
    for level in itertools.product((True, False), repeat=3):
        assert sum(v[0] for k, v in found.items() if tuple(x is None for x in k) == level) == 3
    assert price_cube(price_rows(spark, []), src.categories).count() == 0


def test_quantiles_of_spans_come_from_stored_summaries(spark, scratch):
    rng = random.Random(6)
    rows = [(1 + n % 2, dt.date(2000 + n % 5, 1 + n % 12, 3), None, None, D(rng.randint(0, 3000)) / 100) for n in range(20_000)]
    src = golden.build(spark)
    early = [r for r in rows if r[1].year < 2004]
    object.__setattr__(src, "prices", price_rows(spark, early))
    PS.store_price_summaries(src, scratch + "/s")
    # The new year's summary comes from its own prices; the earlier ones are no longer there to be read.
    object.__setattr__(src, "prices", price_rows(spark, [r for r in rows if r[1].year == 2004]))
    PS.store_price_summaries(src, scratch + "/s", years=[2004])
    found = PS.price_quantiles(PS.read_price_summaries(spark, scratch + "/s")).collect()
    assert len(found) == 15 * 2
    for r in found:
        values = sorted(v for c, a, _, _, v in rows if c == r["category_code"] and r["first_year"] <= a.year <= r["last_year"])
        assert r["observations"] == len(values) and r["p25"] <= r["p50"] <= r["p75"]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            ranks = [n for n, v in enumerate(values, 1) if v == r[name]]
            assert min(abs(rank - math.ceil(q * len(values))) for rank in ranks) <= 0.01 * len(values)


def test_wage_intervals_equal_drawing_records_anew(spark):
    rng = np.random.default_rng(7)
    rows, groups = [], {}
    for year, size in ((2000, 30), (2001, 400), (2002, 1), (2003, 3)):
        values = np.round(rng.lognormal(10, 0.8, size), 2)
        copies = rng.choice([1, 1, 1, 4], size)
        groups[year] = values, copies
        rows += [(year * 1000 + n, D(str(v)), 1, 301, 100, "A", year, 1) for n, v in enumerate(values) for _ in range(copies[n])]
    src = golden.build(spark)
    found = {r["year"]: r for r in E.wage_mean_intervals(spark.createDataFrame(rows, src.payroll.schema), src.branches).collect()}
    for year, (values, copies) in groups.items():
        r, n = found[year], len(values)
        assert r["records"] == n and min(values) <= r["low_wage"] <= r["high_wage"] <= max(values)
        if n >= 30:
            drawn = rng.integers(0, n, (20_000, n))
            means = (values * copies)[drawn].sum(axis=1) / copies[drawn].sum(axis=1)
            low, high = np.quantile(means, [0.025, 0.975])
            assert abs(r["low_wage"] - low) < means.std() / 4 and abs(r["high_wage"] - high) < means.std() / 4


def test_missing_regional_prices_are_closer_than_the_other_regions_mean(spark):
    src = load_sources(spark, os.path.join(data_dir(), "sf0.01"))
    filled, error = E.regional_prices_filled(src.prices, src.categories)
    row = error.first()
    assert row["hidden_cells"] > 1000 and row["estimate_error"] <= 0.9 * row["simple_error"]
    assert filled.filter("filled_price is null or filled_price < 0").count() == 0


def test_cells_of_missing_months_regions_and_zero_prices_are_filled(spark):
    rows = [(1, dt.date(2010, m, 3), None, r, D(p)) for m, r, p in ((1, "a", 10), (1, "b", 20), (2, "a", 10), (5, "b", 40), (6, "a", 0))]
    rows += [(2, dt.date(2010, 1, 3), None, "a", D(5)), (3, dt.date(2010, 1, 3), None, "a", D(0))]
    cells = E.monthly_cells(price_rows(spark, rows), golden.build(spark).categories).checkpoint()
    found = {(r["category_code"], r["region_code"], r["month"].month): r["filled_price"] for r in E.fill_prices(cells).collect()}
    assert len(found) == 2 * (6 + 1 + 1) and all(p >= 0 for p in found.values())
    # Region b is about twice as dear as a.
    assert found[1, "b", 2] == pytest.approx(20, rel=0.15) and found[1, "a", 5] == pytest.approx(20, rel=0.15) and found[3, "b", 1] == 0


def plain_gini(years, figures, wanted, step, noise):
    """Mean and variance of a missing figure by conditioning one large normal distribution."""
    every = sorted({*years, wanted})
    at = {y: n for n, y in enumerate(every)}
    start = 1e7
    cover = np.array([[start + step * (min(a, b) - every[0]) for b in every] for a in every], float)
    known = [at[y] for y in years]
    own = cover[np.ix_(known, known)] + noise * np.eye(len(known))
    cross = cover[at[wanted], known]
    weights = np.linalg.solve(own, cross)
    middle = np.mean(figures)
    return middle + weights @ (np.array(figures) - middle), cover[at[wanted], at[wanted]] - weights @ cross + noise


def test_gini_estimates_equal_conditional_expectations(spark):
    rng = np.random.default_rng(8)
    rows, known = [], {}
    for n in range(30):
        level = 30 + np.cumsum(rng.normal(size=25) * 0.7)
        seen = rng.random(25) < 0.4
        seen[3] = True
        known[f"c{n}"] = {2000 + t: round(float(level[t] + rng.normal() * 0.5), 2) for t in range(25) if seen[t]}
        rows += [(f"c{n}", 2000 + t, 1.0, 1, known[f"c{n}"].get(2000 + t), 1.0, None, None) for t in range(25)]
    rows += [rows[0], ("unknown", 2000, 1.0, 1, None, 1.0, None, None)]
    table = spark.createDataFrame(rows, SCHEMAS["economies"])
    step, noise = E.fit_variances(table.filter("gini is not null").dropDuplicates(["country", "year"]))

    def likelihood(step, noise):
        total = 0.0
        for figures in known.values():
            (first, base), *rest = sorted(figures.items())
            if rest:
                gaps = np.array([y - first for y, _ in rest], float)
                cover = step * np.minimum.outer(gaps, gaps) + noise * (np.eye(len(rest)) + 1)
                off = np.array([v for _, v in rest]) - base
                total -= np.linalg.slogdet(cover)[1] + off @ np.linalg.solve(cover, off)
        return total

    best = likelihood(step, noise)
    assert all(best >= likelihood(step * a, noise * b) - 1e-6 for a in (0.9, 1, 1.1) for b in (0.9, 1, 1.1))
    found = {(r["country"], r["year"]): r for r in E.gini_filled(table).collect()}
    assert len(found) == 750
    for (country, year), r in found.items():
        if year in known[country]:
            assert (r["gini"], r["gini_filled"], r["standard_error"]) == (known[country][year], known[country][year], 0)
        else:
            mean, spread = plain_gini(list(known[country]), list(known[country].values()), year, step, noise)
            assert r["gini"] is None and r["gini_filled"] == pytest.approx(mean, abs=1e-3) and r["standard_error"] == pytest.approx(math.sqrt(spread), rel=1e-3)


def test_equal_gini_figures_are_repeated_without_an_error(spark):
    rows = [("x", y, 1.0, 1, g, 1.0, None, None) for y, g in ((2000, None), (2001, 30.0), (2002, None), (2003, 30.0))]
    found = [tuple(r)[1:] for r in E.gini_filled(spark.createDataFrame(rows, SCHEMAS["economies"])).orderBy("year").collect()]
    assert found == [(2000, None, 30.0, None), (2001, 30.0, 30.0, 0.0), (2002, None, 30.0, None), (2003, 30.0, 30.0, 0.0)]


def test_repeated_records_change_the_source_answers_only(spark):
    def answers(copies):
        src = golden.build(spark)
        extra = spark.createDataFrame([(99, D("20000.00"), 1, 301, 100, "A", 2006, 1)] * copies, src.payroll.schema)
        object.__setattr__(src, "payroll", src.payroll.union(extra))
        return [tuple(r) for r in research_on_clean_data(src).collect()]

    once, thrice = answers(1), answers(3)
    assert {r[0] for r in once} == {1, 2, 3, 4} and all(r[3] == r[4] for r in once)
    assert [r[:3] + r[4:] for r in thrice] == [r[:3] + r[4:] for r in once] and thrice != once


def test_a_job_needs_only_its_own_tables_and_replaces_its_results(spark, scratch):
    for name in ("czechia_payroll", "czechia_payroll_industry_branch", "czechia_price", "czechia_price_category"):
        os.symlink(os.path.join(data_dir(), "sf0.001", f"{name}.parquet"), f"{scratch}/{name}.parquet")
    assert jobs.wage_trend(spark, scratch).count() > 0
    for n, job in enumerate((jobs.build_wage_price_panel, jobs.quarterly_price_wage_panel, jobs.clean_fact_tables)):
        first = job(spark, scratch, f"{scratch}/out{n}").count()
        assert job(spark, scratch, f"{scratch}/out{n}").count() == first > 0
    assert S.annual_wages(load_sources(spark, scratch).payroll, load_sources(spark, scratch).branches).count() > 0
