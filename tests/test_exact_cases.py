"""Hand-worked cases: zero base prices and exact half cents."""

from __future__ import annotations

import dataclasses
import datetime as dt
from decimal import Decimal

from affordability.functions.numeric import index_pct, real_growth_pct
from affordability.plans import composition as CO
from affordability.plans import extras as X
from affordability.plans.cleaning import REJECTED, clean_fact_tables
from affordability.plans.panels import AnnualSeries, macro_panel
from tests import golden


def test_index_has_no_value_without_a_base_price(spark):
    rows = [(Decimal(w), Decimal(p), Decimal("100.00"), Decimal(p0)) for w, p, p0 in (("110.00", "5.00", "0.00"), ("110.00", "5.00", "4.00"))]
    df = spark.createDataFrame(rows, "w decimal(18,2), p decimal(18,2), w0 decimal(18,2), p0 decimal(18,2)")
    got = df.select(index_pct("w", "p", "w0", "p0"), real_growth_pct("w", "w0", "p", "p0")).collect()
    # 100 * (110 / 5) / (100 / 4) = 88; growth 88 - 100.
    assert [tuple(r) for r in got] == [(None, None), (Decimal("88.00"), Decimal("-12.00"))]


def test_weighted_wage_rounds_an_exact_half_cent_up(spark):
    values = (("A", 1, "27612.28"), ("B", 1, "17873.51"), ("A", 2, "80.93"), ("B", 2, "80.93"))
    payroll = [(2010, code, kind, 100, Decimal(value)) for code, kind, value in values]
    src = golden.build(spark, payroll=payroll, branches=[("A", "First"), ("B", "Second")])
    row = X.headcount_weighted_wage(src).first()
    # Equal headcounts: (27612.28 + 17873.51) / 2 = 22742.895.
    assert (row["unweighted_wage"], row["weighted_wage"]) == (Decimal("22742.90"), Decimal("22742.90"))


def test_gini_beside_real_wage(spark):
    wages = (("100.00", 2006), ("110.00", 2007), ("110.00", 2008))
    payroll = [(year, "A", 1, 100, Decimal(value)) for value, year in wages]
    prices = [(dt.datetime(year, 3, 1), 1, None, Decimal(value)) for year, value in ((2006, "10.00"), (2007, "10.00"), (2008, "0.00"))]
    economies = [("Czech Republic", year, 9.0, 1000, gini, 15.0, None, None) for year, gini in ((2006, 25.0), (2006, 25.0), (2007, 26.5), (2008, None))]
    src = golden.build(spark, payroll=payroll, prices=prices, branches=[("A", "First")], economies=economies)
    series = AnnualSeries.from_sources(src)
    macro = macro_panel(src.economies, src.countries, series.panel_years())
    got = [tuple(r) for r in X.gini_vs_real_wage(series, macro).collect()]
    # The wage buys 10, 11, then an unknown number of units.
    assert got == [
        (2006, 25.0, None, Decimal("100.00"), None),
        (2007, 26.5, 1.5, Decimal("110.00"), Decimal("10.00")),
        (2008, None, None, None, None),
    ]
    assert all(r["gini"] is None for r in X.gini_vs_real_wage(series, macro, "Nowhere").collect())


def test_wage_change_is_split_into_pay_and_mix(spark):
    # Year: wage and headcount of industries A and B; 2013 has A only, with no heads.
    years = {2010: ("100.00", "1.00", "200.00", "1.00"), 2011: ("100.00", "1.00", "200.00", "3.00"), 2012: ("120.00", "2.00", "220.00", "6.00")}
    payroll = [(y, code, kind, 100, Decimal(v)) for y, row in years.items() for (code, kind), v in zip((("A", 1), ("A", 2), ("B", 1), ("B", 2)), row)]
    payroll += [(2013, "A", 1, 100, Decimal("130.00")), (2013, "A", 2, 100, Decimal("0.00"))]
    src = golden.build(spark, payroll=payroll, branches=[("A", "First"), ("B", "Second")])
    got = [tuple(r) for r in CO.wage_growth_decomposition(src).collect()]
    # Mean wage 150, then 175 as people move to B, then 195 as both earn 20 more.
    assert got == [(2011, 2010, 2, 25.0, 0.0, 25.0), (2012, 2011, 2, 20.0, 20.0, 0.0), (2013, 2012, 1, None, None, None)]


def test_new_foods_are_not_inflation(spark):
    rows = [(2006, 1, "10.00"), (2007, 1, "11.00"), (2007, 2, "90.00"), (2009, 1, "11.00"), (2009, 2, "0.00"), (2010, 3, "5.00"), (2011, 3, "5.00")]
    prices = spark.createDataFrame([(y, c, Decimal(p)) for y, c, p in rows] + [(2008, 1, None)], "year int, category_code int, avg_price decimal(18,2)")
    got = [(r[0], r[1], r[2] and float(r[2]), r[3] and round(r[3], 6)) for r in CO.same_basket_inflation(prices).collect()]
    assert got == [(2006, 0, None, 100.0), (2007, 1, 10.0, 110.0), (2009, 2, -89.11, round(110 * 11 / 101, 6)), (2010, 0, None, None), (2011, 1, 0.0, None)]


def test_a_steady_rise_has_no_season(spark):
    # Prices rise by 1 a month; every July costs double.
    months = [(2006 + n // 12, n % 12 + 1, 100 + n) for n in range(36)]
    prices = [(dt.datetime(y, m, 3), 1, None, Decimal(v * (2 if m == 7 else 1))) for y, m, v in months]
    rows = {r["month"]: r for r in CO.food_price_seasonality(golden.build(spark, prices=prices, categories=[(1, "Food", 1.0, "kg")])).collect()}
    assert {r["years"] for r in rows.values()} == {2} and max(rows, key=lambda m: rows[m]["seasonal_index"]) == 7
    # Around January 2007 (112) the mean is 112, and the Julys at both ends (106, 118) add half their price once more.
    assert abs(rows[1]["seasonal_index"] - 50 * (112 / (112 + (106 + 118) / 2 / 12) + 124 / (124 + (118 + 130) / 2 / 12))) < 1e-9


def test_clean_tables_hold_each_usable_record_once(spark, scratch):
    src = golden.build(
        spark, branches=[("A", "First")], categories=[(1, "Food", 1.0, "kg")],
        payroll=[(2010, "A", 1, 100, Decimal("5.00")), (2010, "a", 1, 100, None), (2010, None, 1, 100, Decimal("0.00"))],
        prices=[(dt.datetime(2010, 1, 4), 1, None, Decimal("1.00")), (dt.datetime(2010, 1, 4), 2, None, Decimal("1.00"))],
    )
    src = dataclasses.replace(src, payroll=src.payroll.unionByName(src.payroll))
    for _ in range(2):
        bad = clean_fact_tables(spark, src, scratch)
        assert sorted(map(tuple, bad.collect())) == [
            ("czechia_payroll", 1, "missing_value", "a", 2), ("czechia_payroll", 1, "unknown_code", "a", 2), ("czechia_price", 1, "unknown_code", "2", 1)
        ]
        assert sorted(r["id"] for r in spark.read.parquet(f"{scratch}/czechia_payroll").collect()) == [0, 2]
        assert [r["id"] for r in spark.read.parquet(f"{scratch}/czechia_price").collect()] == [0]
        assert spark.read.parquet(f"{scratch}/{REJECTED}").count() == 3
