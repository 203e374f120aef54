"""Source loading, stored tables, reruns, quantiles and invariance."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from affordability.plans import extras as X
from affordability.plans import panels as P
from affordability.plans import questions as Q
from affordability.plans.panels import AnnualSeries
from affordability.plans.research import RESULT_NAMES, research_run_all
from affordability.sources.schemas import PAYROLL, SCHEMAS, MissingColumnError
from affordability.sources.tables import Sources, load_sources, read_table

from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_dir(), "sf0.001")


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_missing_required_column_fails(spark, scratch):
    path = os.path.join(scratch, "payroll.parquet")
    spark.createDataFrame([(1, 2000)], "id long, payroll_year int").write.parquet(path)
    with pytest.raises(MissingColumnError):
        read_table(spark, path, PAYROLL)
    frame = spark.createDataFrame([(1,)], "id long")
    with pytest.raises(MissingColumnError):
        Sources(frame, frame, frame, frame, frame, frame)


def test_sources_read_with_declared_schemas(spark, small):
    src = load_sources(spark, small)
    for name, df in src.by_name().items():
        assert df.schema == SCHEMAS[name]


def test_build_panel_replaces_an_earlier_table(spark, small, scratch):
    src = load_sources(spark, small)
    dest = os.path.join(scratch, "panel")
    first = P.build_wage_price_panel(spark, src, dest).count()
    second = P.build_wage_price_panel(spark, src, dest)
    assert second.count() == first == P.wage_price_panel(AnnualSeries.from_sources(src)).count()
    roundtrip = P.panel_roundtrip(spark, src, os.path.join(scratch, "roundtrip"))
    assert roundtrip.columns == list(P.PANEL_COLUMNS)
    assert _sorted(roundtrip) == _sorted(P.wage_price_panel(AnnualSeries.from_sources(src)))


def test_research_run_is_safe_to_rerun(spark, small, scratch):
    src = load_sources(spark, small)
    out = os.path.join(scratch, "research")
    first = {r.result_name: r.row_count for r in research_run_all(spark, src, out).collect()}
    # A stopped run leaves a half-written table behind; the rerun replaces it.
    spark.range(5).write.mode("overwrite").parquet(os.path.join(out, "wage_trend"))
    second = {r.result_name: r.row_count for r in research_run_all(spark, src, out).collect()}
    assert set(first) == set(RESULT_NAMES)
    assert first == second
    series = AnnualSeries.from_sources(src)
    assert first["wage_trend"] == Q.wage_trend(series).count()
    assert first["panel"] == P.wage_price_panel(series).count()


def _exact_rank_ok(values, got, q, tolerance=0.01):
    """``got`` occurs in ``values`` at a rank within ``tolerance * n`` of ceil(q * n)."""
    ordered = sorted(values)
    n = len(ordered)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance * n


def test_approximate_quantiles_are_within_one_percent_in_rank(spark, small):
    src = load_sources(spark, small)
    medians = X.approx_median_wage(src).toPandas()
    facts = (
        src.payroll.filter("value_type_code = 1 AND calculation_code = 100 AND value IS NOT NULL")
        .join(src.branches.select(F.col("code").alias("industry_branch_code")), "industry_branch_code", "left_semi")
        .select(F.col("payroll_year").alias("year"), "industry_branch_code", "value")
        .toPandas()
    )
    groups = {k: list(g["value"]) for k, g in facts.groupby(["year", "industry_branch_code"])}
    assert len(groups) == len(medians)
    for row in medians.itertuples():
        values = groups[(row.year, row.industry_branch_code)]
        assert row.observations == len(values)
        assert _exact_rank_ok(values, row.median_wage, 0.5)
    quartiles = X.approx_price_quartiles(src).toPandas()
    prices = src.prices.filter("region_code IS NULL AND value IS NOT NULL").select(
        F.year("date_from").alias("year"), "category_code", "value"
    ).toPandas()
    pgroups = {k: list(g["value"]) for k, g in prices.groupby(["year", "category_code"])}
    for row in quartiles.itertuples():
        values = pgroups[(row.year, row.category_code)]
        assert row.p25 <= row.p50 <= row.p75
        for q, got in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert _exact_rank_ok(values, got, q)


def test_results_do_not_depend_on_row_order_or_partitions(spark, small):
    src = load_sources(spark, small)
    shuffled = Sources(
        payroll=src.payroll.orderBy(F.rand(3)).repartition(13),
        branches=src.branches,
        prices=src.prices.orderBy(F.rand(5)).repartition(3),
        categories=src.categories,
        economies=src.economies,
        countries=src.countries,
    )
    a, b = AnnualSeries.from_sources(src), AnnualSeries.from_sources(shuffled)
    for report in (Q.wage_trend, Q.price_wage_gap, Q.price_growth_ranking, Q.staple_affordability):
        assert _sorted(report(a)) == _sorted(report(b))
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _sorted(Q.wage_changes(AnnualSeries.from_sources(src)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert one == _sorted(Q.wage_changes(a))


def test_panel_rows_per_year_are_industries_times_categories(spark, small):
    series = AnnualSeries.from_sources(load_sources(spark, small))
    panel = P.wage_price_panel(series).groupBy("year").count().toPandas().set_index("year")["count"]
    ind = series.wage_series().groupBy("year").count().toPandas().set_index("year")["count"]
    cat = series.price_series().groupBy("year").count().toPandas().set_index("year")["count"]
    assert (panel == (ind * cat).reindex(panel.index)).all()


def test_panel_mean_wage_over_fan_out_equals_national_wage(spark, small):
    series = AnnualSeries.from_sources(load_sources(spark, small))
    from_panel = Q.panel_mean_wage_from_panel(P.wage_price_panel(series))
    assert _sorted(from_panel) == _sorted(Q.panel_mean_wage(series))
