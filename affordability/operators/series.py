"""Annual series: the only stage that reads the large fact tables.

Each fact table is reduced in two steps.  ``*_partials`` filters the facts
(the filters reach the Parquet scan) and aggregates them to one row per year
and code holding the *sum in cents*, the non-NULL count and the row count.
Those three are plain sums, so Spark pre-aggregates them inside every scan
task and the shuffle carries at most one row per task, year and code, however
skewed the codes are.  ``finish_*`` then joins the tiny partial table to the
code list and turns sums into exactly rounded means.  Because partials add
up, the same finishing step serves batch runs, streams and incremental
refreshes alike.

Joining the code list after aggregating gives the inner join's semantics
(NULL and unknown codes drop out) on a table bounded by years x codes,
instead of joining billions of fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from affordability.functions.labels import FULL_TIME_EQUIVALENT, GROSS_WAGE
from affordability.functions.numeric import cents_sql, money_mean_of

#: Columns of a partial-aggregate table besides its keys.
PARTIAL_MEASURES = ("value_cents", "value_count", "row_count")


def partial_measures(value: str) -> list[Column]:
    return [
        F.expr(f"sum({cents_sql(value)})").alias("value_cents"),
        F.count(value).alias("value_count"),
        F.count(F.lit(1)).alias("row_count"),
    ]


def wage_facts(
    payroll: DataFrame, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT
) -> DataFrame:
    """Payroll rows of one value type and calculation with a known-shape code."""
    return payroll.filter(
        (F.col("value_type_code") == F.lit(value_type))
        & (F.col("calculation_code") == F.lit(calculation))
        & F.col("industry_branch_code").isNotNull()
    ).select(
        F.col("payroll_year").alias("year"),
        "industry_branch_code",
        "value",
    )


def wage_partials(
    payroll: DataFrame, value_type: int = GROSS_WAGE, calculation: int = FULL_TIME_EQUIVALENT
) -> DataFrame:
    """Per (year, industry code): sum in cents, non-NULL count, row count."""
    facts = wage_facts(payroll, value_type, calculation)
    return facts.groupBy("year", "industry_branch_code").agg(*partial_measures("value"))


def price_facts(prices: DataFrame) -> DataFrame:
    """National price rows (NULL region) with the calendar year of their week."""
    return prices.filter(F.col("region_code").isNull()).select(
        F.year("date_from").alias("year"),
        "category_code",
        "value",
    )


def price_partials(prices: DataFrame) -> DataFrame:
    """Per (year, category code): sum in cents, non-NULL count, row count."""
    facts = price_facts(prices)
    return facts.groupBy("year", "category_code").agg(*partial_measures("value"))


def merge_partials(partials: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add up partial aggregates that share a key (e.g. from several batches)."""
    return partials.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in PARTIAL_MEASURES])


def finish_annual_wages(partials: DataFrame, branches: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Join wage partials to the industry list and round the means."""
    names = branches.select(
        F.col("code").alias("industry_branch_code"), F.col("name").alias("industry_branch_name")
    )
    joined = partials.join(names, "industry_branch_code", "inner")
    cols = [
        F.col("year").cast("int").alias("year"),
        "industry_branch_code",
        "industry_branch_name",
        money_mean_of("value_cents", "value_count").alias("avg_wages"),
    ]
    if keep_counts:
        cols += [F.col("value_count"), F.col("row_count")]
    return joined.select(*cols)


def finish_annual_prices(partials: DataFrame, categories: DataFrame, keep_counts: bool = False) -> DataFrame:
    """Join price partials to the category list and round the means."""
    cats = categories.select(
        F.col("code").alias("category_code"),
        F.col("name").alias("food_category_name"),
        F.col("price_value").alias("food_price_value"),
        F.col("price_unit").alias("food_price_unit"),
    )
    joined = partials.join(cats, "category_code", "inner")
    cols = [
        F.col("year").cast("int").alias("year"),
        "category_code",
        "food_category_name",
        "food_price_value",
        "food_price_unit",
        money_mean_of("value_cents", "value_count").alias("avg_price"),
    ]
    if keep_counts:
        cols += [F.col("value_count"), F.col("row_count")]
    return joined.select(*cols)


def annual_wages(
    payroll: DataFrame,
    branches: DataFrame,
    value_type: int = GROSS_WAGE,
    calculation: int = FULL_TIME_EQUIVALENT,
) -> DataFrame:
    """Mean wage per year and industry, rounded to cents."""
    return finish_annual_wages(wage_partials(payroll, value_type, calculation), branches)


def annual_prices(prices: DataFrame, categories: DataFrame) -> DataFrame:
    """Mean national price per calendar year and food category, rounded to cents."""
    return finish_annual_prices(price_partials(prices), categories)


def panel_years(wages: DataFrame, prices: DataFrame) -> DataFrame:
    """Years with at least one annual wage row and one annual price row.

    Both sides are tagged and reduced in one aggregation (a single shuffle
    of at most one row per task and year) instead of two distincts and a join.
    """
    tagged = wages.select("year", F.lit(True).alias("has_wage"), F.lit(False).alias("has_price")).unionByName(
        prices.select("year", F.lit(False).alias("has_wage"), F.lit(True).alias("has_price"))
    )
    return (
        tagged.filter(F.col("year").isNotNull())
        .groupBy("year")
        .agg(F.bool_or("has_wage").alias("has_wage"), F.bool_or("has_price").alias("has_price"))
        .filter(F.col("has_wage") & F.col("has_price"))
        .select("year")
    )


def wage_series(wages: DataFrame, prices: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Annual wage rows restricted to panel years (no fan-out).

    ``panel`` may give the panel years when they are already known.
    """
    years = prices.select("year").distinct() if panel is None else panel
    return wages.join(years, "year", "left_semi").select(
        "year", "industry_branch_code", "industry_branch_name", "avg_wages"
    )


def price_series(wages: DataFrame, prices: DataFrame, panel: DataFrame | None = None) -> DataFrame:
    """Annual price rows restricted to panel years (no fan-out)."""
    years = wages.select("year").distinct() if panel is None else panel
    return prices.join(years, "year", "left_semi").select(
        "year",
        F.col("category_code").alias("food_category_code"),
        "food_category_name",
        "avg_price",
    )


def with_previous(
    df: DataFrame, value: str, prev_name: str, partition_by: tuple[str, ...] = (), order_by: str = "year"
) -> DataFrame:
    """Add the value of the previous row in ``order_by`` order within a partition.

    Gaps in the years are bridged: "previous" is the previous row, not the
    previous calendar year.  Without ``partition_by`` the window spans the
    whole frame, which is only used on series already reduced to one row
    per year.
    """
    w = Window.partitionBy(*partition_by).orderBy(order_by) if partition_by else Window.orderBy(order_by)
    return df.withColumn(prev_name, F.lag(value).over(w))
