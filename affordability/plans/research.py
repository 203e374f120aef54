"""One rerunnable run of the whole analysis.

The run stores the panel, then the macro table computed from the stored
panel, then the answers to the five questions, each under its own name in
``out_root``.  Every table is replaced as a whole, so a run started again
after a stop (or simply repeated) ends with the same tables: a half-written
table of the stopped run is overwritten, nothing is appended twice.  The
questions read the stored panel back, so the fact tables are scanned once.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.functions.numeric import MONEY, units_affordable
from affordability.operators import series as S
from affordability.plans import questions as Q
from affordability.plans.cleaning import usable_records
from affordability.plans.panels import (
    MACRO_PANEL_SQL,
    WAGE_PRICE_PANEL_SQL,
    AnnualSeries,
    build_macro_panel,
    build_wage_price_panel,
)
from affordability.sources.sinks import ensure_checkpoint_dir, read_stored, replace_table
from affordability.sources.tables import Sources

RESULT_NAMES = (
    "panel",
    "macro",
    "wage_trend",
    "staple_affordability",
    "price_growth_ranking",
    "price_wage_gap",
    "gdp_comparison",
)


def research_run_all(spark: SparkSession, src: Sources, out_root: str) -> DataFrame:
    """Rebuild both stored tables and store all five answers; return row counts."""
    paths = {name: os.path.join(out_root, name) for name in RESULT_NAMES}
    panel = build_wage_price_panel(spark, src, paths["panel"])
    macro = build_macro_panel(spark, src, paths["macro"], panel=panel)
    # Undo the fan-out once: every answer reads the series several times.
    series = AnnualSeries.from_panel(panel).checkpointed()
    answers = {
        "wage_trend": Q.wage_trend(series),
        "staple_affordability": Q.staple_affordability(series),
        "price_growth_ranking": Q.price_growth_ranking(series),
        "price_wage_gap": Q.price_wage_gap(series),
        "gdp_comparison": Q.gdp_comparison(series, macro),
    }
    for name, df in answers.items():
        replace_table(df, paths[name])
    counts = [
        read_stored(spark, paths[name]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("result_name"), F.col("row_count").cast("bigint")
        )
        for name in RESULT_NAMES
    ]
    return reduce(DataFrame.unionByName, counts)


def _answers(series: AnnualSeries) -> DataFrame:
    """The figures that answer questions 1 to 4: question, year, code (as text) and value."""
    none = lambda kind: F.lit(None).cast(kind)
    year = F.col("year").cast("int").alias("year")
    trend = Q.wage_changes(series).filter(F.col("prev_avg_wages").isNotNull())
    staples = Q.staple_price_rows(series).filter((F.col("year") == series.first_year()) | (F.col("year") == series.last_year()))
    staples = staples.join(Q.panel_mean_wage(series), "year")
    parts = [
        trend.select(F.lit(1).alias("question"), year, F.col("industry_branch_code").alias("code"), F.col("yoy_change_pct").alias("value")),
        staples.select(F.lit(2), year, F.col("category_code").cast("string"), units_affordable("national_avg_wage", "avg_price").cast(MONEY)),
        Q.category_growth(series).select(F.lit(3), none("int"), F.col("food_category_code").cast("string"), "avg_annual_growth_pct"),
        Q.price_wage_gap(series).select(F.lit(4), year, none("string"), "difference_pct"),
    ]
    return reduce(DataFrame.union, parts)


def research_on_clean_data(src: Sources) -> DataFrame:
    """The answers to questions 1 to 4 from the source tables beside those from their usable records, each counted once.

    The source tables and all stored results stay as they are.
    """
    ensure_checkpoint_dir(src.payroll.sparkSession)
    source = AnnualSeries.from_sources(src).checkpointed()
    payroll, prices = usable_records(src)
    clean = AnnualSeries(S.annual_wages(payroll, src.branches), S.annual_prices(prices, src.categories)).checkpointed()
    none = F.lit(None).cast(MONEY)
    both = _answers(source).select("question", "year", "code", F.col("value").alias("source_value"), none.alias("clean_value")).unionByName(
        _answers(clean).select("question", "year", "code", none.alias("source_value"), F.col("value").alias("clean_value"))
    )
    # An item has at most one value on each side, and both sides may lack it.
    return both.groupBy("question", "year", "code").agg(F.max("source_value").alias("source_value"), F.max("clean_value").alias("clean_value")).orderBy("question", "year", "code")


# ------------------------------------------------------------ reference SQL
# Row counts of the seven stored outputs, as DuckDB computes them.

def _counted(name: str, query: str) -> str:
    return f"SELECT '{name}' AS result_name, CAST(count(*) AS BIGINT) AS row_count FROM ({query})"


RESEARCH_RUN_ALL_SQL = "\nUNION ALL\n".join(
    _counted(name, query)
    for name, query in (
        ("panel", WAGE_PRICE_PANEL_SQL),
        ("macro", MACRO_PANEL_SQL),
        ("wage_trend", Q.WAGE_TREND_SQL),
        ("staple_affordability", Q.STAPLE_AFFORDABILITY_SQL),
        ("price_growth_ranking", Q.PRICE_GROWTH_RANKING_SQL),
        ("price_wage_gap", Q.PRICE_WAGE_GAP_SQL),
        ("gdp_comparison", Q.GDP_COMPARISON_SQL),
    )
)
