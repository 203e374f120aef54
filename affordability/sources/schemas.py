"""Declared schemas of the six source tables and the columns each job needs."""

from __future__ import annotations

from pyspark.sql import types as T

PAYROLL = "czechia_payroll"
BRANCHES = "czechia_payroll_industry_branch"
PRICES = "czechia_price"
CATEGORIES = "czechia_price_category"
ECONOMIES = "economies"
COUNTRIES = "countries"

SOURCE_TABLES = (PAYROLL, BRANCHES, PRICES, CATEGORIES, ECONOMIES, COUNTRIES)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MONEY_TYPE = T.DecimalType(18, 2)

SCHEMAS: dict[str, T.StructType] = {
    PAYROLL: _schema(
        ("id", T.LongType()),
        ("value", MONEY_TYPE),
        ("value_type_code", T.IntegerType()),
        ("unit_code", T.IntegerType()),
        ("calculation_code", T.IntegerType()),
        ("industry_branch_code", T.StringType()),
        ("payroll_year", T.IntegerType()),
        ("payroll_quarter", T.IntegerType()),
    ),
    BRANCHES: _schema(("code", T.StringType()), ("name", T.StringType())),
    PRICES: _schema(
        ("id", T.LongType()),
        ("value", MONEY_TYPE),
        ("category_code", T.IntegerType()),
        ("date_from", T.TimestampNTZType()),
        ("date_to", T.TimestampNTZType()),
        ("region_code", T.StringType()),
    ),
    CATEGORIES: _schema(
        ("code", T.IntegerType()),
        ("name", T.StringType()),
        ("price_value", T.DoubleType()),
        ("price_unit", T.StringType()),
    ),
    ECONOMIES: _schema(
        ("country", T.StringType()),
        ("year", T.IntegerType()),
        ("GDP", T.DoubleType()),
        ("population", T.LongType()),
        ("gini", T.DoubleType()),
        ("taxes", T.DoubleType()),
        ("fertility", T.DoubleType()),
        ("mortality_under5", T.DoubleType()),
    ),
    COUNTRIES: _schema(
        ("country", T.StringType()),
        ("abbreviation", T.StringType()),
        ("capital_city", T.StringType()),
        ("continent", T.StringType()),
        ("currency_name", T.StringType()),
        ("region_in_world", T.StringType()),
        ("population", T.LongType()),
        ("surface_area", T.DoubleType()),
    ),
}

#: Columns the analyses read; a source lacking one of them is rejected.
REQUIRED: dict[str, tuple[str, ...]] = {
    PAYROLL: (
        "id",
        "value",
        "value_type_code",
        "calculation_code",
        "industry_branch_code",
        "payroll_year",
        "payroll_quarter",
    ),
    BRANCHES: ("code", "name"),
    PRICES: ("id", "value", "category_code", "date_from", "region_code"),
    CATEGORIES: ("code", "name", "price_value", "price_unit"),
    ECONOMIES: ("country", "year", "GDP", "population", "gini", "taxes"),
    COUNTRIES: ("country", "capital_city", "currency_name", "region_in_world", "continent"),
}

#: Key that must be unique in each code list (used by the validation job).
DIMENSION_KEYS: dict[str, tuple[str, ...]] = {
    BRANCHES: ("code",),
    CATEGORIES: ("code",),
    COUNTRIES: ("country",),
    ECONOMIES: ("country", "year"),
}


class MissingColumnError(ValueError):
    """A source table lacks a column the analyses need."""
