"""Report labels, product patterns and the pattern filter.

The reports keep the Czech wording of the original analysis so that their
output can be compared with it word for word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Trend labels of the wage question: decline, no change, increase.
DECLINE = "Pokles"
NO_CHANGE = "Beze změny"
INCREASE = "Nárůst"

# Flag labels of the price-versus-wage question: "yes - prices grew markedly
# faster than wages" (with an en dash) and "no".
GAP_YES = "ANO – ceny rostly výrazně rychleji než mzdy"
GAP_NO = "NE"

# Substrings that pick the staple foods, milk and bread, as written in the
# analysis (case-sensitive: milk lower case only, bread both ways).
STAPLE_PATTERNS = ("mléko", "Chléb", "chléb")

# The same staples for case-insensitive matching.
STAPLE_WORDS = ("mléko", "chléb")

# Default filter codes: value type 1 is the average gross monthly wage,
# calculation 100 counts full-time equivalents, value type 2 the headcount.
GROSS_WAGE = 1
HEADCOUNT = 2
FULL_TIME_EQUIVALENT = 100

DEFAULT_CONTINENT = "Europe"
DEFAULT_COUNTRY = "Czech Republic"
DEFAULT_THRESHOLD = 10


def trend_label(pct: Column) -> Column:
    """Three-way label of a rounded percentage; NULL reads as an increase."""
    return (
        F.when(pct < 0, F.lit(DECLINE))
        .when(pct == 0, F.lit(NO_CHANGE))
        .otherwise(F.lit(INCREASE))
    )


def gap_label(diff: Column, threshold: float | int) -> Column:
    """Flag a difference strictly above the threshold; NULL reads as no."""
    return F.when(diff > F.lit(threshold), F.lit(GAP_YES)).otherwise(F.lit(GAP_NO))


def contains_any(col: Column, patterns, ignore_case: bool = False) -> Column:
    """True when the string contains at least one of the plain substrings.

    Case-sensitive matching compares code points exactly; with
    ``ignore_case`` both sides are lower-cased, so accents still count.
    """
    pats = list(patterns)
    if not pats:
        return F.lit(False)
    subject = F.lower(col) if ignore_case else col
    terms = [subject.contains(p.lower() if ignore_case else p) for p in pats]
    return reduce(lambda a, b: a | b, terms)
