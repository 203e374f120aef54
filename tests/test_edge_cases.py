"""Edge cases on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from affordability.functions.labels import GAP_NO, GAP_YES, INCREASE
from affordability.plans import extras as X
from affordability.plans import followups as FU
from affordability.plans import panels as P
from affordability.plans import quality as QA
from affordability.plans import questions as Q
from affordability.plans.panels import AnnualSeries

from tests import golden

D = Decimal


def _prices(levels):
    """National price rows from {code: {year: value}} dated 1 June."""
    return [
        (dt.datetime(year, 6, 1), code, None, D(value)) for code, years in levels.items() for year, value in years.items()
    ]


def _payroll(levels):
    """Wage rows from {code: {year: value}}."""
    return [(year, code, 1, 100, None if v is None else D(v)) for code, years in levels.items() for year, v in years.items()]


def test_no_shared_year_gives_empty_results(spark):
    src = golden.build(spark, payroll=_payroll({"A": {2001: "100.00"}}), prices=_prices({1: {2002: "1.00"}}))
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    assert P.wage_price_panel(series).count() == 0
    assert macro.count() == 0
    for df in (Q.wage_trend(series), Q.staple_affordability(series), Q.price_growth_ranking(series),
               Q.price_wage_gap(series), Q.gdp_comparison(series, macro)):
        assert df.count() == 0
    assert [tuple(r) for r in Q.year_bounds(series).collect()] == [(None, None)]


def test_one_shared_year_lists_each_product_once(spark):
    src = golden.build(
        spark, payroll=_payroll({"A": {2006: "100.00"}}), prices=_prices({1: {2006: "2.00"}, 2: {2006: "3.00"}})
    )
    series = AnnualSeries.from_sources(src)
    got = Q.staple_affordability(series).collect()
    assert [(r.year, r.food_category_name, r.quantity_affordable) for r in got] == [
        (2006, "Chléb konzumní kmínový", 50)
    ]
    assert Q.wage_trend(series).count() == 0
    assert Q.price_wage_gap(series).count() == 0


def test_zero_previous_wage_is_null_increase_and_zero_price_null_quantity(spark):
    src = golden.build(
        spark,
        payroll=_payroll({"A": {2006: "0.00", 2007: "10.00"}}),
        prices=_prices({1: {2006: "0.00", 2007: "1.00"}}),
    )
    series = AnnualSeries.from_sources(src)
    trend = Q.wage_trend(series).collect()
    assert [(r.yoy_change_pct, r.trend) for r in trend] == [(None, INCREASE)]
    afford = {r.year: r.quantity_affordable for r in Q.staple_affordability(series).collect()}
    assert afford == {2006: None, 2007: 10}


def test_threshold_is_strict(spark):
    src = golden.build(
        spark,
        payroll=_payroll({"A": {2006: "100.00", 2007: "100.00", 2008: "100.00"}}),
        prices=_prices({1: {2006: "1000.00", 2007: "1100.04"}, 3: {2006: "1000.00", 2008: "1100.05"}}),
    )
    # 2007 levels: only bread; 2008: only sugar.  Compare each with 2006.
    series = AnnualSeries.from_sources(src)
    gap = {r.year: (r.difference_pct, r.significant_gap) for r in Q.price_wage_gap(series).collect()}
    assert gap[2007] == (D("10.00"), GAP_NO)
    src2 = golden.build(
        spark,
        payroll=_payroll({"A": {2006: "100.00", 2007: "100.00"}}),
        prices=_prices({1: {2006: "1000.00", 2007: "1100.05"}}),
    )
    gap2 = {r.year: (r.difference_pct, r.significant_gap) for r in Q.price_wage_gap(AnnualSeries.from_sources(src2)).collect()}
    assert gap2[2007] == (D("10.01"), GAP_YES)


def test_two_industries_with_equal_wages_both_count(spark):
    src = golden.build(
        spark,
        payroll=_payroll({"A": {2006: "100.00"}, "B": {2006: "100.00"}}),
        prices=_prices({1: {2006: "1.00"}}),
        branches=[("A", "Zemědělství"), ("B", "Těžba")],
    )
    series = AnnualSeries.from_sources(src)
    assert series.wage_series().count() == 2
    assert Q.national_wage(series).first().avg_national_wage == D("100.00")


def test_panel_gap_year_is_kept_by_macro_and_bridged_by_growth(spark):
    src = golden.build(
        spark,
        payroll=_payroll({"A": {2006: "100.00", 2007: "110.00", 2008: "121.00"}}),
        prices=_prices({1: {2006: "1.00", 2008: "1.21"}}),
    )
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    assert sorted(r.year for r in macro.filter("country = 'Czech Republic'").collect()) == [2006, 2007, 2008]
    comp = Q.gdp_comparison(series, macro).collect()
    # GDP growth spans 2007 -> 2008; wage growth spans 2006 -> 2008 (the panel skips 2007).
    assert [(r.year, r.gdp_growth_pct, r.wage_growth_pct) for r in comp] == [(2008, 5.0, None)]
    filled = Q.gdp_comparison(series, macro, fill_first_year=True).collect()
    assert [(r.year, r.wage_growth_pct) for r in filled] == [(2008, D("21.00"))]


def test_unknown_country_gives_no_rows(spark):
    src = golden.build(spark)
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    assert Q.gdp_comparison(series, macro, country="Czechia").count() == 0


def test_repeated_country_doubles_macro_rows_and_is_reported(spark):
    countries = golden.COUNTRIES + [golden.COUNTRIES[1]]
    src = golden.build(spark, countries=countries)
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    assert macro.filter("country = 'Austria'").count() == 2
    checks = {(r.table_name, r.check_name): r.violating_rows for r in QA.validate_inputs(src).collect()}
    assert checks[("countries", "duplicate_key")] == 2


def test_constant_gdp_growth_gives_null_correlation(spark):
    economies = [("Czech Republic", y, 1000.0 * 1.1 ** (y - 2005), 1000, 25.0, 15.0, None, None) for y in range(2005, 2011)]
    src = golden.build(spark, economies=economies)
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    got = FU.gdp_correlation(series, macro).collect()
    assert all(r.correlation is None for r in got)


def test_validate_inputs_counts(spark):
    payroll = golden.PAYROLL + [golden.PAYROLL[1]]
    src = golden.build(spark, payroll=payroll)
    got = {(r.table_name, r.check_name): r.violating_rows for r in QA.validate_inputs(src).collect()}
    assert len(got) == 10
    assert got[("czechia_payroll", "unknown_code")] == 1
    assert got[("czechia_payroll", "null_value")] == 2
    # The copy gets its own id in the made-up table, so it is not a repeated row.
    assert got[("czechia_payroll", "repeated_row")] == 0
    assert got[("czechia_price", "repeated_row")] == 0
    assert got[("czechia_payroll_industry_branch", "duplicate_key")] == 0


def test_repeated_rows_count_copies_beyond_the_first(spark):
    from affordability.plans.quality import counts_per_code

    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, None), (2, None)], "k int, v string")
    assert sum(r["copies"] for r in counts_per_code(df.withColumnRenamed("v", "value"), "k").collect()) == 3


def test_headcount_weighting(spark):
    payroll = [
        (2006, "A", 1, 100, D("100.00")),
        (2006, "B", 1, 100, D("200.00")),
        (2006, "A", 2, 100, D("3.00")),
        (2006, "B", 2, 100, D("1.00")),
    ]
    src = golden.build(spark, payroll=payroll)
    got = X.headcount_weighted_wage(src).first()
    assert (got.industries, got.unweighted_wage, got.weighted_wage) == (2, D("150.00"), D("125.00"))


def test_opt_in_key_check(spark):
    import pytest

    from affordability.plans.quality import DuplicateKeyError, require_unique_keys

    require_unique_keys(golden.build(spark, economies=[r for r in golden._economy_rows() if r[0] != "World"]))
    with pytest.raises(DuplicateKeyError, match="countries"):
        require_unique_keys(golden.build(spark, countries=golden.COUNTRIES + [golden.COUNTRIES[0]]))
