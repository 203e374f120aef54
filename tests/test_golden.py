"""The analyses on the hand-made tables, against values worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

from affordability.functions.labels import GAP_YES, STAPLE_WORDS
from affordability.plans import extras as X
from affordability.plans import followups as FU
from affordability.plans import panels as P
from affordability.plans import questions as Q
from affordability.plans.panels import AnnualSeries

from tests import golden

D = Decimal


@pytest.fixture(scope="module")
def src(spark):
    return golden.build(spark)


@pytest.fixture(scope="module")
def series(src):
    return AnnualSeries.from_sources(src)


@pytest.fixture(scope="module")
def macro(src, series):
    return P.macro_panel(src.economies, src.countries, series.panel_years())


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_annual_wages_round_half_up_and_drop_unknown_codes(series):
    got = {(r.year, r.industry_branch_code): r.avg_wages for r in series.wages.collect()}
    assert got == {
        (2005, "A"): D("9000.00"),
        (2006, "A"): D("10000.01"),
        (2007, "A"): D("11000.00"),
        (2008, "A"): D("10450.00"),
        (2009, "A"): None,
        (2006, "B"): D("20000.00"),
        (2007, "B"): D("19999.50"),
        (2009, "B"): D("22000.00"),
    }


def test_annual_prices_use_national_rows_by_calendar_year(series):
    got = {(r.year, r.category_code): r.avg_price for r in series.prices.collect()}
    assert got[(2006, 1)] == D("16.00")
    assert len(got) == 13


def test_panel_has_industries_times_categories_per_year(series):
    panel = P.wage_price_panel(series)
    counts = {r.year: r["count"] for r in panel.groupBy("year").count().collect()}
    assert counts == {2006: 6, 2007: 6, 2008: 2, 2009: 8}
    assert panel.columns == list(P.PANEL_COLUMNS)


def test_macro_panel_range_and_filters(macro):
    got = sorted((r.country, r.year) for r in macro.collect())
    assert got == [("Austria", 2006)] + [("Czech Republic", y) for y in (2006, 2007, 2008, 2009)]
    assert macro.columns == list(P.MACRO_COLUMNS)


def test_wage_trend(series):
    assert rows(Q.wage_trend(series)) == [
        (2007, "Těžba", D("19999.50"), D("20000.00"), D("0.00"), "Beze změny"),
        (2009, "Těžba", D("22000.00"), D("19999.50"), D("10.00"), "Nárůst"),
        (2007, "Zemědělství", D("11000.00"), D("10000.01"), D("10.00"), "Nárůst"),
        (2008, "Zemědělství", D("10450.00"), D("11000.00"), D("-5.00"), "Pokles"),
        (2009, "Zemědělství", None, D("10450.00"), None, "Nárůst"),
    ]


def test_wage_declines(series):
    assert [(r.year, r.industry_branch_name) for r in FU.wage_declines(series).collect()] == [
        (2008, "Zemědělství")
    ]


def test_staple_affordability_case_sensitive(series):
    assert rows(Q.staple_affordability(series)) == [
        (2006, D("15000.01"), "Chléb konzumní kmínový", D("16.00"), "kg", 938),
        (2009, D("22000.00"), "Chléb konzumní kmínový", D("20.00"), "kg", 1100),
        (2009, D("22000.00"), "Kozí mléko", D("30.00"), "l", 733),
    ]


def test_staple_affordability_any_case_adds_capitalised_milk(series):
    got = rows(Q.staple_affordability(series, STAPLE_WORDS, ignore_case=True))
    assert (2006, D("15000.01"), "Mléko polotučné pasterované", D("14.00"), "l", 1071) in got
    assert (2009, D("22000.00"), "Mléko polotučné pasterované", D("16.00"), "l", 1375) in got
    assert len(got) == 5


def test_pack_adjusted_counts_litres(series):
    got = {(r.year, r.food_category_code): r.units_affordable for r in X.staple_affordability_pack_adjusted(series).collect()}
    # 22000 / 30 per half litre = 733.33 packs = 366.67 litres.
    assert got[(2009, 4)] == pytest.approx(366.67)
    assert got[(2006, 1)] == pytest.approx(937.50)


def test_price_growth_ranking(series):
    assert rows(Q.price_growth_ranking(series)) == [
        ("Cukr krystalový", D("-7.04")),
        ("Mléko polotučné pasterované", D("5.34")),
        ("Chléb konzumní kmínový", D("9.72")),
    ]


def test_slowest_category(series):
    assert rows(FU.slowest_category(series)) == [(1, "Cukr krystalový", D("-7.04"))]
    assert len(rows(FU.slowest_category(series, k=10))) == 3


def test_price_wage_gap(series):
    assert rows(Q.price_wage_gap(series)) == [
        (2007, D("3.33"), D("3.87"), D("0.53"), "NE"),
        (2008, D("-32.58"), D("16.67"), D("49.25"), GAP_YES),
        (2009, D("110.53"), D("1.19"), D("-109.34"), "NE"),
    ]
    assert [r.year for r in FU.gap_years(series).collect()] == [2008]


def test_gdp_comparison_keeps_first_row_nulls(series, macro):
    assert rows(Q.gdp_comparison(series, macro)) == [
        (2007, 1100.0, 10.0, D("15499.75"), None, D("18.00"), None),
        (2008, 1155.0, 5.0, D("10450.00"), D("-32.58"), D("21.00"), D("16.67")),
        (2009, 1097.25, -5.0, D("22000.00"), D("110.53"), D("21.25"), D("1.19")),
    ]


def test_gdp_comparison_filled(series, macro):
    first = rows(Q.gdp_comparison(series, macro, fill_first_year=True))[0]
    assert first[4] == D("3.33") and first[6] == D("3.87")


def test_gdp_lagged_effect_uses_calendar_years(series, macro):
    got = rows(FU.gdp_lagged_effect(series, macro, lag_years=1))
    assert got == [
        (2007, 1, 10.0, D("-32.58"), D("16.67")),
        (2008, 1, 5.0, D("110.53"), D("1.19")),
        (2009, 1, -5.0, None, None),
    ]


def test_gdp_correlation(series, macro):
    got = {(r.lag_years, r.measure): (r.pairs, r.correlation) for r in FU.gdp_correlation(series, macro).collect()}
    assert got == {
        (0, "wage"): (3, -0.8381),
        (0, "price"): (3, 0.3455),
        (1, "wage"): (2, -1.0),
        (1, "price"): (2, 1.0),
    }


def test_gdp_wage_regression_two_points_is_exact_line(series, macro):
    got = {(r.lag_years, r.measure): r for r in FU.gdp_wage_regression(series, macro).collect()}
    line = got[(1, "wage")]
    # Through (10, -32.58) and (5, 110.53): slope = -28.622.
    assert line.pairs == 2
    assert line.slope == pytest.approx(-28.622)
    assert line.intercept == pytest.approx(-32.58 + 28.622 * 10)
    assert line.r_squared == pytest.approx(1.0)


def test_year_bounds_and_national_levels(series):
    assert rows(Q.year_bounds(series)) == [(2006, 2009)]
    wages = dict(rows(Q.national_wage(series)))
    assert wages == {2006: D("15000.01"), 2007: D("15499.75"), 2008: D("10450.00"), 2009: D("22000.00")}
    prices = dict(rows(Q.national_price(series)))
    assert prices[2006] == D("17.33")


def test_panel_mean_wage_equals_national_wage(series):
    panel = P.wage_price_panel(series)
    assert sorted(rows(Q.panel_mean_wage_from_panel(panel))) == sorted(rows(Q.national_wage(series)))


def test_narrow_path_equals_panel_path(series):
    from_panel = AnnualSeries.from_panel(P.wage_price_panel(series))
    for report in (Q.wage_trend, Q.price_growth_ranking, Q.price_wage_gap, Q.staple_affordability):
        assert rows(report(from_panel)) == rows(report(series))


def test_real_wage_index_base_year_is_100(series):
    got = rows(X.real_wage_index(series))
    assert got[0][0] == 2006 and got[0][4] == D("100.00")


def test_industry_wage_spread(series):
    got = {r.year: r for r in X.industry_wage_spread(series).collect()}
    assert got[2006].top_industry_code == "B" and got[2006].bottom_industry_code == "A"
    assert got[2006].spread_ratio == D("2.00")
    assert got[2009].top_industry_code == got[2009].bottom_industry_code == "B"


def test_years_all_industries_grew(series):
    got = {r.year: (r.industries, r.declines, r.unchanged, r.all_grew) for r in X.years_all_industries_grew(series).collect()}
    assert got == {2007: (2, 0, 1, False), 2008: (1, 1, 0, False), 2009: (2, 0, 0, True)}


def test_country_lookup(src):
    assert rows(FU.country_lookup(src.economies)) == [("Czech Republic",)]
