"""Physical plans: filters reach the scans, aggregation is partial, no Python."""

from __future__ import annotations

import os

import pytest

from affordability import jobs
from affordability.plans import detail as DT
from affordability.plans import extras as X
from affordability.plans import followups as FU
from affordability.plans import panels as P
from affordability.plans import quality as QA
from affordability.plans import questions as Q
from affordability.plans.panels import AnnualSeries
from affordability.sources.tables import load_sources

from tests.conftest import data_dir


def _lazy(spark, root, name):
    """The report built straight from the sources, without the series checkpoint."""
    src = load_sources(spark, root)
    series = AnnualSeries.from_sources(src)
    macro = P.macro_panel(src.economies, src.countries, series.panel_years())
    reports = {
        "annual_wages": lambda: series.wages,
        "annual_prices": lambda: series.prices,
        "wage_trend": lambda: Q.wage_trend(series),
        "staple_affordability": lambda: Q.staple_affordability(series),
        "price_growth_ranking": lambda: Q.price_growth_ranking(series),
        "price_wage_gap": lambda: Q.price_wage_gap(series),
        "gdp_comparison": lambda: Q.gdp_comparison(series, macro),
        "gdp_correlation": lambda: FU.gdp_correlation(series, macro),
        "validate_inputs": lambda: QA.validate_inputs(src),
        "approx_median_wage": lambda: X.approx_median_wage(src),
        "headcount_weighted_wage": lambda: X.headcount_weighted_wage(src),
        "regional_price_spread": lambda: DT.regional_price_spread(src, series),
        "regional_affordability": lambda: DT.regional_affordability(src, series),
        "regional_price_growth": lambda: DT.regional_price_growth(src),
        "regional_wage_price_gap": lambda: DT.regional_wage_price_gap(src, series),
        "regional_staple_price_ranking": lambda: DT.regional_staple_price_ranking(src),
        "regional_real_wage_index": lambda: DT.regional_real_wage_index(src, series),
        "quarterly_wages": lambda: DT.quarterly_wages(src, series),
        "industry_quarter_seasonality": lambda: DT.industry_quarter_seasonality(src, series),
        "industry_real_wage_ranking": lambda: DT.industry_real_wage_ranking(series),
        "wage_growth_vs_gdp_by_industry": lambda: DT.wage_growth_vs_gdp_by_industry(series, macro),
    }
    return reports[name]()


@pytest.fixture(scope="module")
def root(spark):
    # Show scan metadata (pushed filters, read schema) in full.
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return os.path.join(data_dir(), "sf0.001")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_payroll_scan(spark, root):
    plan = _plan(_lazy(spark, root, "annual_wages"))
    assert "EqualTo(value_type_code,1)" in plan
    assert "EqualTo(calculation_code,100)" in plan
    assert "IsNotNull(industry_branch_code)" in plan
    # Column pruning: the scan of the fact table reads no id or quarter.
    scan = [line for line in plan.splitlines() if "czechia_payroll.parquet" in line][0]
    assert "payroll_quarter" not in scan and "unit_code" not in scan


def test_region_filter_reaches_the_price_scan(spark, root):
    plan = _plan(_lazy(spark, root, "annual_prices"))
    assert "IsNull(region_code)" in plan


def test_aggregation_is_partial_before_the_shuffle(spark, root):
    plan = _plan(_lazy(spark, root, "annual_wages"))
    assert "partial_sum" in plan and "partial_count" in plan


DETAIL_REPORTS = [
    "regional_price_spread",
    "regional_affordability",
    "regional_price_growth",
    "regional_wage_price_gap",
    "regional_staple_price_ranking",
    "regional_real_wage_index",
    "quarterly_wages",
    "industry_quarter_seasonality",
    "industry_real_wage_ranking",
    "wage_growth_vs_gdp_by_industry",
]


@pytest.mark.parametrize(
    "name",
    ["wage_trend", "staple_affordability", "price_growth_ranking", "price_wage_gap", "gdp_comparison",
     "gdp_correlation", "validate_inputs", "approx_median_wage", "headcount_weighted_wage"] + DETAIL_REPORTS,
)
def test_no_python_and_no_cartesian_product(spark, root, name):
    plan = _plan(_lazy(spark, root, name))
    assert "Python" not in plan
    assert "CartesianProduct" not in plan


def _depth(line: str) -> int:
    return next((i for i, ch in enumerate(line) if ch.isalnum()), len(line))


def _first_operator_above(lines: list[str], i: int, names: tuple[str, ...]) -> str | None:
    """Walk from line ``i`` up to the root; return the first operator matching ``names``."""
    depth = _depth(lines[i])
    for j in range(i - 1, -1, -1):
        d = _depth(lines[j])
        if d < depth:
            depth = d
            for name in names:
                if lines[j][d:].startswith(name):
                    return name
    return None


def _fact_scans(lines: list[str]) -> list[int]:
    return [
        i
        for i, line in enumerate(lines)
        if "FileScan" in line and ("czechia_payroll.parquet" in line or "czechia_price.parquet" in line)
    ]


JOINS = ("BroadcastHashJoin", "SortMergeJoin", "ShuffledHashJoin", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize(
    "name", ["wage_trend", "price_wage_gap", "staple_affordability", "gdp_comparison"] + DETAIL_REPORTS
)
def test_fact_rows_are_aggregated_before_any_join(spark, root, name):
    """Above every fact-table scan, an aggregate comes before any join."""
    lines = _plan(_lazy(spark, root, name)).splitlines()
    for i in _fact_scans(lines):
        assert _first_operator_above(lines, i, ("HashAggregate",) + JOINS) == "HashAggregate", lines[i]


def test_validation_never_shuffles_fact_rows_into_a_join(spark, root):
    """The unknown-code check may become a broadcast filter, but never a shuffle join."""
    lines = _plan(_lazy(spark, root, "validate_inputs")).splitlines()
    for i in _fact_scans(lines):
        first = _first_operator_above(lines, i, ("HashAggregate", "SortMergeJoin", "ShuffledHashJoin"))
        assert first in ("HashAggregate", None), lines[i]


@pytest.mark.parametrize("name", ["wage_trend", "staple_affordability", "gdp_correlation", "real_wage_index"])
def test_jobs_read_the_checkpointed_series_not_the_fact_tables(spark, root, name):
    """After the series checkpoint, a report's own plan scans no fact table."""
    lines = _plan(getattr(jobs, name)(spark, root)).splitlines()
    assert not _fact_scans(lines)
