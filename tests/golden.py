"""A small hand-made set of the six source tables with worked-out answers.

All rows are invented for the tests; the expected values in
``test_golden.py`` were computed by hand in exact arithmetic.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from affordability.sources.schemas import SCHEMAS
from affordability.sources.tables import Sources

D = Decimal

BRANCHES = [("A", "Zemědělství"), ("B", "Těžba")]

# (year, industry code, value type, calculation, value)
PAYROLL = [
    (2005, "A", 1, 100, D("9000.00")),  # a year with no prices
    (2006, "A", 1, 100, D("10000.00")),  # with the next row: mean 10000.005
    (2006, "A", 1, 100, D("10000.01")),
    (2006, "A", 2, 100, D("500.00")),  # wrong value type
    (2006, "A", 1, 200, D("99999.00")),  # wrong calculation
    (2006, None, 1, 100, D("15000.00")),  # all industries together
    (2006, "Z", 1, 100, D("77777.00")),  # code not in the list
    (2007, "A", 1, 100, D("11000.00")),
    (2007, "A", 1, 100, None),  # skipped by the mean
    (2008, "A", 1, 100, D("10450.00")),  # a decline
    (2009, "A", 1, 100, None),  # a group of NULLs only
    (2006, "B", 1, 100, D("20000.00")),
    (2007, "B", 1, 100, D("19999.50")),  # a fall that rounds to 0.00 %
    (2009, "B", 1, 100, D("22000.00")),  # after a missing year
]

CATEGORIES = [
    (1, "Chléb konzumní kmínový", 1.0, "kg"),
    (2, "Mléko polotučné pasterované", 1.0, "l"),
    (3, "Cukr krystalový", 1.0, "kg"),
    (4, "Kozí mléko", 0.5, "l"),
]

# National prices per category and year, dated 1 June unless noted.
_PRICE_LEVELS = {
    1: {2007: "18", 2008: "24", 2009: "20", 2010: "21"},
    2: {2006: "14", 2007: "15", 2008: "18", 2009: "16"},
    3: {2006: "22", 2007: "21", 2009: "19"},
    4: {2009: "30"},
}


def _price_rows():
    rows = []
    for code, levels in _PRICE_LEVELS.items():
        for year, value in levels.items():
            rows.append((dt.datetime(year, 6, 1), code, None, D(value)))
    # Bread has two national rows in 2006, on its first and last day.
    rows.append((dt.datetime(2006, 1, 1), 1, None, D("15.00")))
    rows.append((dt.datetime(2006, 12, 31), 1, None, D("17.00")))
    # A regional row that must be ignored.
    rows.append((dt.datetime(2006, 6, 1), 1, "R1", D("99.00")))
    return rows


COUNTRIES = [
    ("Czech Republic", "Praha", "Koruna", "Eastern Europe", "Europe"),
    ("Austria", "Wien", "Euro", "Western Europe", "Europe"),
    ("Japan", "Tokyo", "Yen", "Eastern Asia", "Asia"),
]

_GDP = {
    "Czech Republic": {2005: 900.0, 2006: 1000.0, 2007: 1100.0, 2008: 1155.0, 2009: 1097.25, 2010: 1200.0},
    "Austria": {2006: 2000.0, 2007: None},
    "Japan": {2006: 5000.0},
    "World": {2006: 9999.0},  # no row in the country list
}


def _economy_rows():
    rows = []
    for country, years in _GDP.items():
        for year, gdp in years.items():
            gini = None if country == "Austria" else 25.0
            rows.append((country, year, gdp, 1000, gini, 15.0, None, None))
    return rows


def build(
    spark: SparkSession,
    payroll=None,
    prices=None,
    branches=None,
    categories=None,
    economies=None,
    countries=None,
) -> Sources:
    """The golden tables, with any of them replaced by other rows."""
    pay = [
        (i, v, vt, 301, calc, code, year, 1)
        for i, (year, code, vt, calc, v) in enumerate(PAYROLL if payroll is None else payroll)
    ]
    price = [
        (i, v, code, when, None, region)
        for i, (when, code, region, v) in enumerate(_price_rows() if prices is None else prices)
    ]
    cntr = [
        (c, c[:3].upper(), cap, cont, cur, reg, 1000, 1.0)
        for c, cap, cur, reg, cont in (COUNTRIES if countries is None else countries)
    ]
    return Sources(
        payroll=spark.createDataFrame(pay, SCHEMAS["czechia_payroll"]),
        branches=spark.createDataFrame(BRANCHES if branches is None else branches, SCHEMAS["czechia_payroll_industry_branch"]),
        prices=spark.createDataFrame(price, SCHEMAS["czechia_price"]),
        categories=spark.createDataFrame(
            CATEGORIES if categories is None else categories, SCHEMAS["czechia_price_category"]
        ),
        economies=spark.createDataFrame(_economy_rows() if economies is None else economies, SCHEMAS["economies"]),
        countries=spark.createDataFrame(cntr, SCHEMAS["countries"]),
    )
