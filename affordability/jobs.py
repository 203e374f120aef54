"""Runnable jobs: each takes a Spark session and the folder of source tables.

Every job reads the tables it needs from ``<root>/<table>.parquet`` with their
declared schemas and returns a lazy DataFrame.  Jobs that store tables take a
destination ``dest``: a further run with the same one replaces its tables, and
a stream goes on from its saved progress.  Without it they write to a fresh
folder under the session's checkpoint directory (shared storage on a cluster).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from affordability.plans import composition as CO
from affordability.plans import detail as DT
from affordability.plans import extras as X
from affordability.plans import followups as FU
from affordability.plans import panels as P
from affordability.plans import quality as QA
from affordability.plans import questions as Q
from affordability.plans.cleaning import clean_fact_tables as _clean_fact_tables
from affordability.plans import estimates as E
from affordability.plans import price_index as PI
from affordability.plans.panels import AnnualSeries
from affordability.plans.price_cube import price_cube as _price_cube
from affordability.plans.price_summaries import stored_price_quantiles as _stored_price_quantiles
from affordability.plans.quarters import build_quarterly_panel
from affordability.plans.research import research_on_clean_data as _research_on_clean_data
from affordability.plans.research import research_run_all as _research_run_all
from affordability.sources.sinks import read_stored, replace_table, run_folder
from affordability.operators import series as S
from affordability.sources.schemas import BRANCHES, CATEGORIES, ECONOMIES, PAYROLL, PRICES
from affordability.sources.tables import load_sources, read_table, stream_source, table_path
from affordability.streaming import annual_means as ST
from affordability.streaming.price_alerts import start_price_alerts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One source table, for jobs that need no others."""
    return read_table(spark, table_path(root, name), name)


def _series(spark: SparkSession, root: str) -> AnnualSeries:
    """Annual series computed once (one scan per fact table) for the job."""
    return AnnualSeries.from_sources(load_sources(spark, root)).checkpointed()


def _series_and_macro(spark: SparkSession, root: str) -> tuple[AnnualSeries, DataFrame]:
    src = load_sources(spark, root)
    series = AnnualSeries.from_sources(src).checkpointed()
    return series, P.macro_panel(src.economies, src.countries, series.panel_years())


# -------------------------------------------------------------- annual series


def annual_wages(spark: SparkSession, root: str) -> DataFrame:
    return S.annual_wages(_table(spark, root, PAYROLL), _table(spark, root, BRANCHES))


def annual_prices(spark: SparkSession, root: str) -> DataFrame:
    return S.annual_prices(_table(spark, root, PRICES), _table(spark, root, CATEGORIES))


def wage_series(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).wage_series()


def price_series(spark: SparkSession, root: str) -> DataFrame:
    return _series(spark, root).price_series()


def wage_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.wage_changes(_series(spark, root))


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_changes(_series(spark, root))


def year_bounds(spark: SparkSession, root: str) -> DataFrame:
    return Q.year_bounds(_series(spark, root))


def panel_mean_wage(spark: SparkSession, root: str) -> DataFrame:
    return Q.panel_mean_wage(_series(spark, root))


def staple_prices(spark: SparkSession, root: str) -> DataFrame:
    return Q.staple_prices(_series(spark, root))


def national_wage(spark: SparkSession, root: str) -> DataFrame:
    return Q.national_wage(_series(spark, root))


def national_price(spark: SparkSession, root: str) -> DataFrame:
    return Q.national_price(_series(spark, root))


def aligned_levels(spark: SparkSession, root: str) -> DataFrame:
    return Q.aligned_levels(_series(spark, root))


def gdp_growth(spark: SparkSession, root: str) -> DataFrame:
    _, macro = _series_and_macro(spark, root)
    return Q.gdp_growth(macro)


# -------------------------------------------------------------- stored tables


def build_wage_price_panel(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return P.build_wage_price_panel(spark, load_sources(spark, root), dest or run_folder(spark, "panel"))


def build_macro_panel(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return P.build_macro_panel(spark, load_sources(spark, root), dest or run_folder(spark, "macro"))


def panel_roundtrip(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return P.panel_roundtrip(spark, load_sources(spark, root), dest or run_folder(spark, "panel_roundtrip"))


def research_run_all(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return _research_run_all(spark, load_sources(spark, root), dest or run_folder(spark, "research"))


def quarterly_price_wage_panel(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return build_quarterly_panel(spark, load_sources(spark, root), dest or run_folder(spark, "quarterly_panel"))


# -------------------------------------------------------------- the questions


def wage_trend(spark: SparkSession, root: str) -> DataFrame:
    return Q.wage_trend(_series(spark, root))


def staple_affordability(spark: SparkSession, root: str) -> DataFrame:
    return Q.staple_affordability(_series(spark, root))


def price_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_growth_ranking(_series(spark, root))


def price_wage_gap(spark: SparkSession, root: str) -> DataFrame:
    return Q.price_wage_gap(_series(spark, root))


def gdp_comparison(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return Q.gdp_comparison(series, macro)


# -------------------------------------------------------------- follow-ups


def wage_declines(spark: SparkSession, root: str) -> DataFrame:
    return FU.wage_declines(_series(spark, root))


def slowest_category(spark: SparkSession, root: str) -> DataFrame:
    return FU.slowest_category(_series(spark, root))


def gap_years(spark: SparkSession, root: str) -> DataFrame:
    return FU.gap_years(_series(spark, root))


def gdp_comparison_filled(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return Q.gdp_comparison(series, macro, fill_first_year=True)


def gdp_lagged_effect(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return FU.gdp_lagged_effect(series, macro)


def gdp_correlation(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return FU.gdp_correlation(series, macro)


def gdp_wage_regression(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return FU.gdp_wage_regression(series, macro)


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    return FU.country_lookup(_table(spark, root, ECONOMIES))


def staple_affordability_any_case(spark: SparkSession, root: str) -> DataFrame:
    from affordability.functions.labels import STAPLE_WORDS

    return Q.staple_affordability(_series(spark, root), STAPLE_WORDS, ignore_case=True)


def staple_affordability_pack_adjusted(spark: SparkSession, root: str) -> DataFrame:
    return X.staple_affordability_pack_adjusted(_series(spark, root))


# -------------------------------------------------------------- further reports


def affordability_by_year(spark: SparkSession, root: str) -> DataFrame:
    return X.affordability_by_year(_series(spark, root))


def industry_affordability(spark: SparkSession, root: str) -> DataFrame:
    return X.industry_affordability(_series(spark, root))


def category_price_growth_total(spark: SparkSession, root: str) -> DataFrame:
    return X.category_price_growth_total(_series(spark, root))


def industry_wage_growth_total(spark: SparkSession, root: str) -> DataFrame:
    return X.industry_wage_growth_total(_series(spark, root))


def price_volatility_ranking(spark: SparkSession, root: str) -> DataFrame:
    return X.price_volatility_ranking(_series(spark, root))


def wage_growth_ranking(spark: SparkSession, root: str) -> DataFrame:
    return X.wage_growth_ranking(_series(spark, root))


def category_wage_gap(spark: SparkSession, root: str) -> DataFrame:
    return X.category_wage_gap(_series(spark, root))


def real_wage_index(spark: SparkSession, root: str) -> DataFrame:
    return X.real_wage_index(_series(spark, root))


def industry_wage_spread(spark: SparkSession, root: str) -> DataFrame:
    return X.industry_wage_spread(_series(spark, root))


def years_all_industries_grew(spark: SparkSession, root: str) -> DataFrame:
    return X.years_all_industries_grew(_series(spark, root))


def wage_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return X.wage_trend_forecast(_series(spark, root))


def price_trend_forecast(spark: SparkSession, root: str) -> DataFrame:
    return X.price_trend_forecast(_series(spark, root))


def europe_gdp_growth(spark: SparkSession, root: str) -> DataFrame:
    _, macro = _series_and_macro(spark, root)
    return X.europe_gdp_growth(macro)


def gdp_per_capita_ranking(spark: SparkSession, root: str) -> DataFrame:
    _, macro = _series_and_macro(spark, root)
    return X.gdp_per_capita_ranking(macro)


def approx_median_wage(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_median_wage(load_sources(spark, root))


def approx_price_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return X.approx_price_quartiles(load_sources(spark, root))


def gini_vs_real_wage(spark: SparkSession, root: str) -> DataFrame:
    return X.gini_vs_real_wage(*_series_and_macro(spark, root))


def headcount_weighted_wage(spark: SparkSession, root: str) -> DataFrame:
    return X.headcount_weighted_wage(load_sources(spark, root))


def same_basket_inflation(spark: SparkSession, root: str) -> DataFrame:
    return CO.same_basket_inflation(annual_prices(spark, root))


def food_price_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return CO.food_price_seasonality(load_sources(spark, root))


def wage_growth_decomposition(spark: SparkSession, root: str) -> DataFrame:
    return CO.wage_growth_decomposition(load_sources(spark, root))


def published_wage_check(spark: SparkSession, root: str) -> DataFrame:
    return CO.published_wage_check(load_sources(spark, root))


def research_on_clean_data(spark: SparkSession, root: str) -> DataFrame:
    return _research_on_clean_data(load_sources(spark, root))


# -------------------------------------------------------------- indexes, totals and estimates


def multilateral_price_index(spark: SparkSession, root: str) -> DataFrame:
    return PI.multilateral_price_index(annual_prices(spark, root))


def price_break_years(spark: SparkSession, root: str) -> DataFrame:
    return PI.price_break_years(annual_prices(spark, root))


def price_cube(spark: SparkSession, root: str) -> DataFrame:
    return _price_cube(_table(spark, root, PRICES), _table(spark, root, CATEGORIES))


def stored_price_quantiles(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return _stored_price_quantiles(spark, load_sources(spark, root), dest or run_folder(spark, "price_summaries"))


def wage_mean_intervals(spark: SparkSession, root: str) -> DataFrame:
    return E.wage_mean_intervals(_table(spark, root, PAYROLL), _table(spark, root, BRANCHES))


def regional_prices_filled(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The complete table; the error measured on hidden cells is stored beside it, in ``hidden_cell_error``."""
    base = dest or run_folder(spark, "regional_prices_filled")
    filled, error = E.regional_prices_filled(_table(spark, root, PRICES), _table(spark, root, CATEGORIES))
    replace_table(error, f"{base}/hidden_cell_error")
    replace_table(filled, f"{base}/prices")
    return read_stored(spark, f"{base}/prices", like=filled)


def gini_filled(spark: SparkSession, root: str) -> DataFrame:
    return E.gini_filled(_table(spark, root, ECONOMIES))


# -------------------------------------------------------------- data checks


def clean_fact_tables(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    return _clean_fact_tables(spark, load_sources(spark, root), dest or run_folder(spark, "clean"))


def validate_inputs(spark: SparkSession, root: str) -> DataFrame:
    return QA.validate_inputs(load_sources(spark, root))


def year_coverage(spark: SparkSession, root: str) -> DataFrame:
    return QA.year_coverage(load_sources(spark, root))


# -------------------------------------------------------------- streams


def _stream_folders(spark: SparkSession, job: str, dest: str | None) -> tuple[str, str]:
    base = dest or run_folder(spark, job)
    return f"{base}/result", f"{base}/checkpoint"


def stream_annual_wages(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Annual wages kept by the stream after it has read the payroll table."""
    src = load_sources(spark, root)
    result, checkpoint = _stream_folders(spark, "stream_annual_wages", dest)
    ST.run_to_end(ST.start_annual_wages(spark, stream_source(root, PAYROLL), src.branches, result, checkpoint))
    return ST.read_result(spark, result, like=AnnualSeries.from_sources(src).wages)


def stream_annual_prices(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Annual prices kept by the stream after it has read the price table."""
    src = load_sources(spark, root)
    result, checkpoint = _stream_folders(spark, "stream_annual_prices", dest)
    ST.run_to_end(ST.start_annual_prices(spark, stream_source(root, PRICES), src.categories, result, checkpoint))
    return ST.read_result(spark, result, like=AnnualSeries.from_sources(src).prices)


def stream_price_wage_gap(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The price-versus-wage answer kept by the stream over both fact tables."""
    src = load_sources(spark, root)
    result, checkpoint = _stream_folders(spark, "stream_price_wage_gap", dest)
    query = ST.start_price_wage_gap(
        spark,
        stream_source(root, PAYROLL),
        stream_source(root, PRICES),
        src.branches,
        src.categories,
        result,
        checkpoint,
    )
    ST.run_to_end(query)
    return ST.read_result(spark, result, like=Q.price_wage_gap(AnnualSeries.from_sources(src))).orderBy("year")


def price_alert_stream(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """The price alerts kept by the stream after it has read the price table."""
    result, checkpoint = _stream_folders(spark, "price_alert_stream", dest)
    ST.run_to_end(start_price_alerts(spark, stream_source(root, PRICES), _table(spark, root, CATEGORIES), result, checkpoint))
    return ST.read_result(spark, result)


# -------------------------------------------------------------- finer detail


def regional_price_spread(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return DT.regional_price_spread(src, AnnualSeries.from_sources(src).checkpointed())


def quarterly_wages(spark: SparkSession, root: str) -> DataFrame:
    return DT.quarterly_wages(load_sources(spark, root))


def real_wage_growth(spark: SparkSession, root: str) -> DataFrame:
    return DT.real_wage_growth(_series(spark, root))


def regional_affordability(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return DT.regional_affordability(src, AnnualSeries.from_sources(src).checkpointed())


def wage_growth_vs_gdp_by_industry(spark: SparkSession, root: str) -> DataFrame:
    series, macro = _series_and_macro(spark, root)
    return DT.wage_growth_vs_gdp_by_industry(series, macro)


def regional_price_growth(spark: SparkSession, root: str) -> DataFrame:
    return DT.regional_price_growth(load_sources(spark, root))


def regional_wage_price_gap(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return DT.regional_wage_price_gap(src, AnnualSeries.from_sources(src).checkpointed())


def regional_staple_price_ranking(spark: SparkSession, root: str) -> DataFrame:
    return DT.regional_staple_price_ranking(load_sources(spark, root))


def regional_real_wage_index(spark: SparkSession, root: str) -> DataFrame:
    src = load_sources(spark, root)
    return DT.regional_real_wage_index(src, AnnualSeries.from_sources(src).checkpointed())


def industry_quarter_seasonality(spark: SparkSession, root: str) -> DataFrame:
    return DT.industry_quarter_seasonality(load_sources(spark, root))


def industry_real_wage_ranking(spark: SparkSession, root: str) -> DataFrame:
    return DT.industry_real_wage_ranking(_series(spark, root))
