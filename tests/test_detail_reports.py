"""Regional and per-industry reports on small made-up tables."""

from __future__ import annotations

import datetime as dt
import statistics
from decimal import ROUND_HALF_UP, Decimal

from affordability.plans import detail as DT
from affordability.plans import panels as P
from affordability.plans.panels import AnnualSeries

from tests import golden

D = Decimal


def _national(levels):
    """National price rows from {code: {year: value}} dated 1 June."""
    return [(dt.datetime(y, 6, 1), code, None, D(v)) for code, years in levels.items() for y, v in years.items()]


def test_regional_affordability_worked_values(spark):
    regional = [
        (dt.datetime(2006, 3, 1), 1, "R1", D("20.00")),  # with the next row: mean 20.005
        (dt.datetime(2006, 9, 1), 1, "R1", D("20.01")),
        (dt.datetime(2006, 6, 1), 1, "R2", None),  # a region with NULL prices only
        (dt.datetime(2006, 6, 1), 3, "R1", D("10.00")),  # sugar is not a staple
        (dt.datetime(2005, 6, 1), 1, "R1", D("10.00")),  # 2005 has no national prices
        (dt.datetime(2007, 6, 1), 2, "R2", D("15.00")),
        (dt.datetime(2007, 6, 1), 4, "R1", D("0.00")),  # a zero price buys no defined quantity
    ]
    prices = _national({1: {2006: "16.00", 2007: "18.00"}, 2: {2006: "14.00", 2007: "15.00"}}) + regional
    src = golden.build(spark, prices=prices)
    got = [
        (r.year, r.region_code, r.category_code, r.price_per_unit, r.avg_monthly_wage_czk, r.quantity_affordable)
        for r in DT.regional_affordability(src).collect()
    ]
    # 2006: wages 10000.01 (mean 10000.005) and 20000.00 -> 15000.01; 2007: 11000.00 and 19999.50.
    # Category 2 starts with a capital "Mléko", which the case-sensitive patterns miss.
    assert got == [
        (2006, "R1", 1, D("20.01"), D("15000.01"), 750),
        (2007, "R1", 4, D("0.00"), D("15499.75"), None),
    ]
    any_case = DT.regional_affordability(src, patterns=("mléko", "chléb"), ignore_case=True)
    assert [(r.year, r.region_code, r.category_code, r.quantity_affordable) for r in any_case.collect()] == [
        (2006, "R1", 1, 750),
        (2007, "R1", 4, None),
        (2007, "R2", 2, 1033),
    ]


def _half_up(x: Decimal, places: str) -> Decimal:
    return x.quantize(D(places), rounding=ROUND_HALF_UP)


def _brute_force_correlations(wages, gdp, lags):
    """Per industry and lag: (pairs, rounded correlation) computed in plain Python."""
    gdp_years = sorted(gdp)
    gdp_growth = {}
    for prev, cur in zip(gdp_years, gdp_years[1:]):
        gdp_growth[cur] = float(_half_up(D(repr(((gdp[cur] - gdp[prev]) / gdp[prev]) * 100.0)), "0.01"))
    out = {}
    for code, levels in wages.items():
        years = sorted(levels)
        growth = {
            cur: _half_up(100 * (D(levels[cur]) - D(levels[prev])) / D(levels[prev]), "0.01")
            for prev, cur in zip(years, years[1:])
        }
        for lag in lags:
            pairs = [(gdp_growth[t], float(growth[t + lag])) for t in gdp_growth if t + lag in growth]
            try:
                corr = statistics.correlation(*zip(*pairs)) if len(pairs) >= 2 else None
            except statistics.StatisticsError:
                corr = None
            out[(code, lag)] = (len(pairs), None if corr is None else float(_half_up(D(repr(corr)), "0.0001")))
    return out


def test_wage_growth_vs_gdp_by_industry_matches_brute_force(spark):
    wages = {
        "A": {2005: "100.00", 2006: "110.00", 2007: "121.00", 2008: "133.10", 2010: "150.00"},
        "B": {2005: "100.00", 2006: "105.00", 2007: "115.50", 2008: "127.05", 2009: "120.70", 2010: "118.00"},
        "C": {2007: "50.00"},  # a single year: no growth, no pairs
    }
    payroll = [(y, code, 1, 100, D(v)) for code, levels in wages.items() for y, v in levels.items()]
    branches = [("A", "Zemědělství"), ("B", "Těžba"), ("C", "Stavebnictví")]
    prices = _national({2: {y: "15.00" for y in range(2005, 2011)}})
    src = golden.build(spark, payroll=payroll, branches=branches, prices=prices)
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    gdp = {2005: 900.0, 2006: 1000.0, 2007: 1100.0, 2008: 1155.0, 2009: 1097.25, 2010: 1200.0}
    want = _brute_force_correlations(wages, gdp, (0, 1))

    rows = DT.wage_growth_vs_gdp_by_industry(series, macro).collect()
    assert [(r.industry_branch_code, r.lag_years) for r in rows] == sorted(want)
    for r in rows:
        pairs, corr = want[(r.industry_branch_code, r.lag_years)]
        assert r.pairs == pairs
        if corr is None:
            assert r.correlation is None
        else:
            assert abs(r.correlation - corr) <= 1e-4
    assert {r.industry_branch_name for r in rows} == {"Zemědělství", "Těžba", "Stavebnictví"}
    assert any(r.correlation is not None for r in rows)


def test_regional_price_growth_bridges_gaps_and_null_years(spark):
    regional = [
        (dt.datetime(2006, 6, 1), 1, "R1", D("10.00")),
        (dt.datetime(2007, 6, 1), 1, "R1", D("11.00")),  # +10.00 %
        (dt.datetime(2008, 6, 1), 1, "R1", None),  # no mean in 2008: bridged
        (dt.datetime(2009, 6, 1), 1, "R1", D("12.10")),  # +10.00 % on 2007
        (dt.datetime(2006, 6, 1), 1, "R2", D("9.00")),  # a single year: no change, no row
        (dt.datetime(2006, 6, 1), 3, "R1", D("20.00")),
        (dt.datetime(2007, 6, 1), 3, "R1", D("19.00")),  # -5.00 %
        (dt.datetime(2007, 6, 1), 99, "R1", D("5.00")),  # a code not in the list
        (dt.datetime(2008, 6, 1), 99, "R1", D("6.00")),
    ]
    src = golden.build(spark, prices=_national({1: {2006: "16.00"}}) + regional)
    got = [
        (r.region_code, r.category_code, r.changes, r.avg_annual_growth_pct)
        for r in DT.regional_price_growth(src).collect()
    ]
    assert got == [("R1", 3, 1, D("-5.00")), ("R1", 1, 2, D("10.00"))]


def test_regional_wage_price_gap_worked_values(spark):
    regional = [
        (dt.datetime(2005, 6, 1), 1, "R1", D("5.00")),  # 2005 is not a panel year
        (dt.datetime(2006, 6, 1), 1, "R1", D("10.00")),
        (dt.datetime(2006, 6, 1), 3, "R1", D("20.00")),  # level 15.00
        (dt.datetime(2006, 6, 1), 99, "R1", D("1000.00")),  # a code not in the list
        (dt.datetime(2007, 6, 1), 1, "R1", D("11.00")),
        (dt.datetime(2007, 6, 1), 3, "R1", D("22.00")),  # level 16.50
        (dt.datetime(2009, 6, 1), 1, "R1", D("20.00")),  # no 2008 row: compared with 2007
        (dt.datetime(2006, 6, 1), 1, "R2", D("10.00")),
        (dt.datetime(2007, 6, 1), 1, "R2", D("12.00")),
    ]
    prices = _national({2: {y: "15.00" for y in range(2006, 2010)}}) + regional
    src = golden.build(spark, prices=prices)
    got = [tuple(r) for r in DT.regional_wage_price_gap(src).collect()]
    # National wage: 2006 15000.01, 2007 15499.75, 2009 22000.00 (industry A has only NULLs).
    yes, no = "ANO – ceny rostly výrazně rychleji než mzdy", "NE"
    assert got == [
        ("R1", 2007, 2006, D("16.50"), D("3.33"), D("10.00"), D("6.67"), no),
        ("R1", 2009, 2007, D("20.00"), D("41.94"), D("21.21"), D("-20.73"), no),
        ("R2", 2007, 2006, D("12.00"), D("3.33"), D("20.00"), D("16.67"), yes),
    ]


def test_regional_staple_price_ranking_shares_ranks_on_ties(spark):
    regional = [
        (dt.datetime(2006, 6, 1), 1, "R1", D("12.00")),
        (dt.datetime(2006, 6, 1), 1, "R2", D("10.00")),
        (dt.datetime(2006, 6, 1), 1, "R3", D("12.00")),  # ties with R1
        (dt.datetime(2006, 6, 1), 1, "R4", D("13.00")),  # ranked 4th after the tie
        (dt.datetime(2006, 6, 1), 1, "R5", None),  # no mean: not ranked
        (dt.datetime(2006, 6, 1), 3, "R1", D("1.00")),  # sugar is not a staple
        (dt.datetime(2007, 6, 1), 4, "R2", D("30.00")),
    ]
    src = golden.build(spark, prices=regional)
    got = [(r.year, r.category_code, r.region_code, r.price_rank) for r in DT.regional_staple_price_ranking(src).collect()]
    assert got == [(2006, 1, "R2", 1), (2006, 1, "R1", 2), (2006, 1, "R3", 2), (2006, 1, "R4", 4), (2007, 4, "R2", 1)]


def test_regional_real_wage_index_is_based_on_each_regions_first_year(spark):
    regional = [
        (dt.datetime(2006, 6, 1), 1, "R1", D("10.00")),
        (dt.datetime(2006, 6, 1), 3, "R1", D("20.00")),  # level 15.00
        (dt.datetime(2007, 6, 1), 1, "R1", D("11.00")),
        (dt.datetime(2007, 6, 1), 3, "R1", D("22.00")),  # level 16.50
        (dt.datetime(2009, 6, 1), 1, "R1", D("20.00")),
        (dt.datetime(2007, 6, 1), 1, "R2", D("12.00")),  # R2 starts in 2007
        (dt.datetime(2008, 6, 1), 1, "R2", D("12.00")),
    ]
    prices = _national({2: {y: "15.00" for y in range(2006, 2010)}}) + regional
    src = golden.build(spark, prices=prices)
    got = [(r.region_code, r.year, r.wage_to_price, r["index"]) for r in DT.regional_real_wage_index(src).collect()]
    # National wage: 2006 15000.01, 2007 15499.75, 2008 10450.00, 2009 22000.00.
    assert got == [
        ("R1", 2006, D("1000.00"), D("100.00")),
        ("R1", 2007, D("939.38"), D("93.94")),
        ("R1", 2009, D("1100.00"), D("110.00")),
        ("R2", 2007, D("1291.65"), D("100.00")),
        ("R2", 2008, D("870.83"), D("67.42")),
    ]


def test_industry_quarter_seasonality_averages_deviations_over_years(spark):
    import dataclasses

    from affordability.sources.schemas import SCHEMAS

    # (year, quarter, industry, value); value type 1 and calculation 100 throughout.
    rows = [
        (2006, 1, "A", D("100.00")),
        (2006, 2, "A", D("110.00")),  # annual mean 105.00: -4.76 % and +4.76 %
        (2007, 1, "A", D("200.00")),
        (2007, 2, "A", D("200.00")),  # no deviation
        (2006, 1, "B", D("0.00")),  # a zero annual mean: the deviation is NULL
    ]
    payroll = spark.createDataFrame(
        [(i, v, 1, 301, 100, code, year, q) for i, (year, q, code, v) in enumerate(rows)], SCHEMAS["czechia_payroll"]
    )
    src = dataclasses.replace(golden.build(spark), payroll=payroll)
    got = [
        (r.industry_branch_code, r.payroll_quarter, r.years, r.avg_deviation_pct)
        for r in DT.industry_quarter_seasonality(src).collect()
    ]
    assert got == [("A", 1, 2, D("-2.38")), ("A", 2, 2, D("2.38")), ("B", 1, 0, None)]


def test_industry_real_wage_ranking_on_the_golden_tables(spark):
    series = AnnualSeries.from_sources(golden.build(spark))
    got = [tuple(r) for r in DT.industry_real_wage_ranking(series).collect()]
    # Panel years 2006-2009; national price 2006 17.33, 2008 21.00, 2009 21.25.
    # Industry A's last wage is 2008 (2009 has NULLs only); B has no 2008 row.
    assert got == [
        ("B", "Těžba", 2006, 2009, D("10.00"), D("22.62"), D("-10.29")),
        ("A", "Zemědělství", 2006, 2008, D("4.50"), D("21.18"), D("-13.76")),
    ]
