"""The two stored tables: the wage-price panel and the macro panel.

The panel pairs every industry's annual mean wage with every food category's
annual mean national price of the same year, so it holds
``years x industries x categories`` rows: a fan-out of two small aggregates,
never of the fact tables.  The analyses do not need the fan-out; they work
on :class:`AnnualSeries`, which can be built straight from the sources (the
narrow path) or by undoing the fan-out of a stored panel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.functions.labels import DEFAULT_CONTINENT, FULL_TIME_EQUIVALENT, GROSS_WAGE
from affordability.operators import series as S
from affordability.plans.series_sql import with_series
from affordability.sources.sinks import ensure_checkpoint_dir, read_stored, replace_table
from affordability.sources.tables import Sources

PANEL_COLUMNS = (
    "year",
    "industry_branch_code",
    "industry_branch_name",
    "avg_wages",
    "food_category_code",
    "food_category_name",
    "food_price_value",
    "food_price_unit",
    "avg_price",
)

MACRO_COLUMNS = (
    "country",
    "capital_city",
    "currency_name",
    "region_in_world",
    "year",
    "GDP",
    "gini",
    "population",
    "taxes",
)


@dataclass(frozen=True)
class AnnualSeries:
    """Annual wage rows (``annual_wages``) and price rows (``annual_prices``).

    ``years`` optionally holds the panel years already computed (see
    :meth:`checkpointed`); otherwise they are derived from the two series.
    """

    wages: DataFrame
    prices: DataFrame
    years: DataFrame | None = None

    @classmethod
    def from_sources(
        cls,
        src: Sources,
        value_type: int = GROSS_WAGE,
        calculation: int = FULL_TIME_EQUIVALENT,
    ) -> "AnnualSeries":
        return cls(
            wages=S.annual_wages(src.payroll, src.branches, value_type, calculation),
            prices=S.annual_prices(src.prices, src.categories),
        )

    @classmethod
    def from_panel(cls, panel: DataFrame) -> "AnnualSeries":
        """Undo the panel's fan-out: one row per year and industry or category."""
        wages = panel.select(
            "year", "industry_branch_code", "industry_branch_name", "avg_wages"
        ).distinct()
        prices = panel.select(
            "year",
            F.col("food_category_code").alias("category_code"),
            "food_category_name",
            "food_price_value",
            "food_price_unit",
            "avg_price",
        ).distinct()
        return cls(wages=wages, prices=prices)

    def checkpointed(self) -> "AnnualSeries":
        """Compute both series once and cut their lineage.

        The series are tiny (one row per year and code) but every report
        reads them several times, in joins, windows and scalar subqueries.
        A reliable checkpoint (written under the session's checkpoint
        directory, shared storage on a cluster) makes each fact table be
        scanned exactly once per job, and survives the loss of executors.
        The panel years (one row per year) are checkpointed with them:
        the reports restrict, bound and join on them many times, and each
        derivation from the series would cost two shuffles of its own.
        """
        ensure_checkpoint_dir(self.wages.sparkSession)
        wages = self.wages.checkpoint(eager=True)
        prices = self.prices.checkpoint(eager=True)
        years = S.panel_years(wages, prices).checkpoint(eager=True)
        return AnnualSeries(wages=wages, prices=prices, years=years)

    def panel_years(self) -> DataFrame:
        return self.years if self.years is not None else S.panel_years(self.wages, self.prices)

    def wage_series(self) -> DataFrame:
        # A wage year is a panel year exactly when it has prices.
        return S.wage_series(self.wages, self.prices, self.years)

    def price_series(self) -> DataFrame:
        return S.price_series(self.wages, self.prices, self.years)

    def first_year(self):
        """Smallest panel year as a lazy scalar subquery."""
        return self.panel_years().agg(F.min("year")).scalar()

    def last_year(self):
        """Largest panel year as a lazy scalar subquery."""
        return self.panel_years().agg(F.max("year")).scalar()


def wage_price_panel(series: AnnualSeries) -> DataFrame:
    """Every industry wage beside every category price of the same year."""
    prices = series.prices.select(
        "year",
        F.col("category_code").alias("food_category_code"),
        "food_category_name",
        "food_price_value",
        "food_price_unit",
        "avg_price",
    )
    return series.wages.join(prices, "year", "inner").select(*PANEL_COLUMNS)


def macro_panel(
    economies: DataFrame,
    countries: DataFrame,
    years: DataFrame,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Country indicators of one continent within the panel's year range.

    ``years`` is any frame with a ``year`` column (the panel years).  The
    range is inclusive, so a year missing inside it is still kept; an empty
    ``years`` gives NULL bounds and no rows.  The bounds are scalar
    subqueries, evaluated once, not a join.
    """
    lo = years.agg(F.min("year")).scalar()
    hi = years.agg(F.max("year")).scalar()
    lookup = countries.filter(F.col("continent") == F.lit(continent)).select(
        "country", "capital_city", "currency_name", "region_in_world"
    )
    facts = economies.filter(F.col("GDP").isNotNull() & F.col("year").between(lo, hi)).select(
        "country", "year", "GDP", "gini", "population", "taxes"
    )
    return facts.join(lookup, "country", "inner").select(*MACRO_COLUMNS)


def build_wage_price_panel(spark: SparkSession, src: Sources, dest: str) -> DataFrame:
    """Compute the panel, replace the table at ``dest`` and return it read back."""
    panel = wage_price_panel(AnnualSeries.from_sources(src))
    replace_table(panel, dest)
    return read_stored(spark, dest, like=panel)


def build_macro_panel(
    spark: SparkSession,
    src: Sources,
    dest: str,
    panel: DataFrame | None = None,
    continent: str = DEFAULT_CONTINENT,
) -> DataFrame:
    """Compute the macro table over the panel's years and replace ``dest``.

    ``panel`` is the stored panel when it exists; otherwise the panel years
    come straight from the annual series.
    """
    years = panel.select("year") if panel is not None else AnnualSeries.from_sources(src).panel_years()
    macro = macro_panel(src.economies, src.countries, years, continent)
    replace_table(macro, dest)
    return read_stored(spark, dest, like=macro)


def panel_roundtrip(spark: SparkSession, src: Sources, dest: str) -> DataFrame:
    """Write the panel twice to one destination and read it back.

    The second write must fully replace the first, leaving each row once.
    The table is partitioned by year, as a large panel would be stored for
    pruning; the read restores the column order.
    """
    panel = wage_price_panel(AnnualSeries.from_sources(src).checkpointed())
    replace_table(panel, dest, partition_by=("year",))
    replace_table(panel, dest, partition_by=("year",))
    return read_stored(spark, dest, like=panel)


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

WAGE_PRICE_PANEL_SQL = with_series(
    """SELECT w.year, w.industry_branch_code, w.industry_branch_name, w.avg_wages,
       p.category_code AS food_category_code, p.food_category_name, p.food_price_value, p.food_price_unit,
       p.avg_price
FROM annual_wages w JOIN annual_prices p ON w.year = p.year"""
)
MACRO_PANEL_SQL = with_series("SELECT * FROM macro")
