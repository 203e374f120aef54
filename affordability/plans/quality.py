"""Input checks and year coverage: what the data holds before it is analysed.

Counts are taken with aggregations that combine map-side: fact rows are
first reduced per code (a handful of groups) before the comparison with the
code lists, so no fact row is joined.  The repeated-row check needs a full-row
grouping, which shuffles each row once; the other counts are taken from it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.functions.labels import DEFAULT_COUNTRY
from affordability.operators import series as S
from affordability.sources.schemas import (
    BRANCHES,
    CATEGORIES,
    COUNTRIES,
    ECONOMIES,
    PAYROLL,
    PRICES,
)
from affordability.sources.sinks import ensure_checkpoint_dir
from affordability.sources.tables import Sources


def _check(table: str, check: str, count_df: DataFrame) -> DataFrame:
    """One report row from a one-row frame holding the count in column ``n``."""
    return count_df.select(
        F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("violating_rows"),
    )


def duplicate_key_rows(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """Rows whose key occurs more than once (all of them, not just the extras)."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("c"))
    return counts.agg(F.sum(F.when(F.col("c") > 1, F.col("c"))).alias("n"))


def counts_per_code(facts: DataFrame, code: str) -> DataFrame:
    """Rows, NULL values and copies beyond the first of each row, per code.

    One scan serves all three: equal rows are counted first, and the counts are
    then added up to one small row per distinct code, which is stored.
    """
    ensure_checkpoint_dir(facts.sparkSession)
    counts = facts.groupBy(*facts.columns).agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy(code).agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("c"))).alias("nulls"),
        F.sum(F.col("c") - F.lit(1)).alias("copies"),
    ).checkpoint()


class DuplicateKeyError(ValueError):
    """A code list or the indicator table repeats a key."""


def require_unique_keys(src: Sources) -> None:
    """Opt-in check: fail when a code list or a country-year repeats.

    A repeated code would multiply fact rows in the joins and a repeated
    country-year would make the GDP lag ambiguous; the analysis never
    removes such rows silently.  Only the four small tables are read.
    """
    checks = [
        (BRANCHES, src.branches, ("code",)),
        (CATEGORIES, src.categories, ("code",)),
        (COUNTRIES, src.countries, ("country",)),
        (ECONOMIES, src.economies, ("country", "year")),
    ]
    counts = reduce(
        DataFrame.unionByName,
        [duplicate_key_rows(df, key).select(F.lit(name).alias("table_name"), "n") for name, df, key in checks],
    )
    broken = {r.table_name: r.n for r in counts.filter(F.col("n") > 0).collect()}
    if broken:
        detail = ", ".join(f"{t}: {n} rows" for t, n in sorted(broken.items()))
        raise DuplicateKeyError(f"repeated keys in {detail}")


def validate_inputs(src: Sources) -> DataFrame:
    """Ten counts of broken keys, unknown codes, repeated rows and NULL values.

    Nothing is changed or dropped; the report only counts.
    """
    pay_codes = counts_per_code(src.payroll, "industry_branch_code")
    price_codes = counts_per_code(src.prices, "category_code")
    branch_codes = src.branches.select(F.col("code").alias("industry_branch_code"))
    category_codes = src.categories.select(F.col("code").alias("category_code"))

    unknown_pay = (
        pay_codes.filter(F.col("industry_branch_code").isNotNull())
        .join(branch_codes.distinct(), "industry_branch_code", "left_anti")
        .agg(F.sum("rows").alias("n"))
    )
    unknown_price = (
        price_codes.filter(F.col("category_code").isNotNull())
        .join(category_codes.distinct(), "category_code", "left_anti")
        .agg(F.sum("rows").alias("n"))
    )
    rows = [
        _check(BRANCHES, "duplicate_key", duplicate_key_rows(src.branches, ("code",))),
        _check(CATEGORIES, "duplicate_key", duplicate_key_rows(src.categories, ("code",))),
        _check(COUNTRIES, "duplicate_key", duplicate_key_rows(src.countries, ("country",))),
        _check(ECONOMIES, "duplicate_key", duplicate_key_rows(src.economies, ("country", "year"))),
        _check(PAYROLL, "unknown_code", unknown_pay),
        _check(PRICES, "unknown_code", unknown_price),
        _check(PAYROLL, "repeated_row", pay_codes.agg(F.sum("copies").alias("n"))),
        _check(PRICES, "repeated_row", price_codes.agg(F.sum("copies").alias("n"))),
        _check(PAYROLL, "null_value", pay_codes.agg(F.sum("nulls").alias("n"))),
        _check(PRICES, "null_value", price_codes.agg(F.sum("nulls").alias("n"))),
    ]
    return reduce(DataFrame.unionByName, rows).orderBy("table_name", "check_name")


def year_coverage(src: Sources, country: str = DEFAULT_COUNTRY) -> DataFrame:
    """Per year: rows reaching each annual mean, series sizes, GDP, panel membership."""
    wages = (
        S.finish_annual_wages(S.wage_partials(src.payroll), src.branches, keep_counts=True)
        .groupBy("year")
        .agg(F.sum("row_count").alias("wage_rows"), F.count(F.lit(1)).alias("industries"))
    )
    prices = (
        S.finish_annual_prices(S.price_partials(src.prices), src.categories, keep_counts=True)
        .groupBy("year")
        .agg(F.sum("row_count").alias("price_rows"), F.count(F.lit(1)).alias("categories"))
    )
    gdp = (
        src.economies.filter((F.col("country") == F.lit(country)) & F.col("GDP").isNotNull())
        .select("year")
        .distinct()
        .withColumn("has_gdp", F.lit(True))
    )
    joined = wages.join(prices, "year", "full").join(gdp, "year", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("wage_rows").cast("bigint"), zero).alias("wage_rows"),
        F.coalesce(F.col("price_rows").cast("bigint"), zero).alias("price_rows"),
        F.coalesce(F.col("industries").cast("bigint"), zero).alias("industries"),
        F.coalesce(F.col("categories").cast("bigint"), zero).alias("categories"),
        F.coalesce(F.col("has_gdp"), F.lit(False)).alias("has_gdp"),
        ((F.coalesce(F.col("industries"), zero) > 0) & (F.coalesce(F.col("categories"), zero) > 0)).alias(
            "in_panel"
        ),
    ).orderBy("year")


# ------------------------------------------------------------ reference SQL
# DuckDB statements of what the functions above return, used by the tests.

def _count_row(table: str, check: str, count_sql: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{check}' AS check_name, "
        f"CAST(coalesce(({count_sql}), 0) AS BIGINT) AS violating_rows"
    )


def _dup_sql(table: str, key: str) -> str:
    return f"SELECT sum(c) FROM (SELECT count(*) AS c FROM {table} GROUP BY {key}) WHERE c > 1"


def _repeat_sql(table: str) -> str:
    return f"SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"


VALIDATE_INPUTS_SQL = "\nUNION ALL\n".join(
    [
        _count_row(BRANCHES, "duplicate_key", _dup_sql(BRANCHES, "code")),
        _count_row(CATEGORIES, "duplicate_key", _dup_sql(CATEGORIES, "code")),
        _count_row(COUNTRIES, "duplicate_key", _dup_sql(COUNTRIES, "country")),
        _count_row(ECONOMIES, "duplicate_key", _dup_sql(ECONOMIES, "country, year")),
        _count_row(
            PAYROLL,
            "unknown_code",
            f"SELECT count(*) FROM {PAYROLL} WHERE industry_branch_code IS NOT NULL"
            f" AND industry_branch_code NOT IN (SELECT code FROM {BRANCHES})",
        ),
        _count_row(
            PRICES,
            "unknown_code",
            f"SELECT count(*) FROM {PRICES} WHERE category_code NOT IN (SELECT code FROM {CATEGORIES})",
        ),
        _count_row(PAYROLL, "repeated_row", _repeat_sql(PAYROLL)),
        _count_row(PRICES, "repeated_row", _repeat_sql(PRICES)),
        _count_row(PAYROLL, "null_value", f"SELECT count(*) FROM {PAYROLL} WHERE value IS NULL"),
        _count_row(PRICES, "null_value", f"SELECT count(*) FROM {PRICES} WHERE value IS NULL"),
    ]
)

YEAR_COVERAGE_SQL = f"""
WITH w AS (
    SELECT p.payroll_year AS year, count(*) AS wage_rows,
           count(DISTINCT p.industry_branch_code) AS industries
    FROM {PAYROLL} p JOIN {BRANCHES} b ON p.industry_branch_code = b.code
    WHERE p.value_type_code = 1 AND p.calculation_code = 100
    GROUP BY p.payroll_year
),
pr AS (
    SELECT CAST(year(p.date_from) AS INTEGER) AS year, count(*) AS price_rows,
           count(DISTINCT p.category_code) AS categories
    FROM {PRICES} p JOIN {CATEGORIES} c ON p.category_code = c.code
    WHERE p.region_code IS NULL
    GROUP BY 1
),
g AS (
    SELECT DISTINCT year, TRUE AS has_gdp FROM {ECONOMIES}
    WHERE country = '{DEFAULT_COUNTRY}' AND GDP IS NOT NULL
),
y AS (SELECT year FROM w UNION SELECT year FROM pr UNION SELECT year FROM g)
SELECT CAST(y.year AS INTEGER) AS year,
       CAST(coalesce(w.wage_rows, 0) AS BIGINT) AS wage_rows,
       CAST(coalesce(pr.price_rows, 0) AS BIGINT) AS price_rows,
       CAST(coalesce(w.industries, 0) AS BIGINT) AS industries,
       CAST(coalesce(pr.categories, 0) AS BIGINT) AS categories,
       coalesce(g.has_gdp, FALSE) AS has_gdp,
       coalesce(w.industries, 0) > 0 AND coalesce(pr.categories, 0) > 0 AS in_panel
FROM y LEFT JOIN w USING (year) LEFT JOIN pr USING (year) LEFT JOIN g USING (year)
"""
