"""Exact decimal arithmetic as Spark column expressions.

Money and percentages are reported to two places, rounded half away from
zero.  Spark's ``avg`` and ``/`` on decimals round their intermediate result
to a fixed scale (six places for ``avg`` of ``decimal(18,2)``), so a mean
that is a hair below a tie can be rounded twice and land one cent too high.
Every rounded quotient here is therefore computed on whole numbers: the
operands are scaled to integral ``decimal(38,0)`` units and the rounded
quotient is taken with an exact floor division (``a - a % b`` is an exact
multiple of ``b``).

The helpers build SQL expression text and turn it into one Column with a
single ``F.expr`` call.  Arguments are SQL snippets, usually plain column
names.  The expressions are ordinary Catalyst expressions: code-generated and
evaluated on the executors, with no Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Integral type used for scaled operands.
WHOLE = "DECIMAL(38,0)"
#: Type of every reported money amount and percentage.
MONEY = "DECIMAL(18,2)"


def whole_sql(x: str) -> str:
    """Cast an integral-valued expression to ``decimal(38,0)``."""
    return f"CAST(({x}) AS {WHOLE})"


def cents_sql(x: str, places: int = 2) -> str:
    """Exact count of ``10**-places`` units in a decimal value."""
    return f"CAST(({x}) * {10**places} AS {WHOLE})"


def rounded_quotient_sql(num: str, den: str, places: int = 2) -> str:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    ``num`` and ``den`` must be integral.  The result is ``decimal(38,
    places)`` and is NULL when ``den`` is NULL or 0 or ``num`` is NULL.
    ``round(n / d) = sign * floor((2|n| * 10^p + |d|) / (2|d|))``.
    """
    n, d = f"({num})", f"({den})"
    a = f"(abs({n}) * {2 * 10**places} + abs({d}))"
    b = f"(abs({d}) * 2)"
    q = f"CAST(({a} - {a} % {b}) / {b} AS {WHOLE})"
    sign = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END)"
    scaled = f"CAST({sign} * {q} AS {WHOLE})"
    value = f"{scaled} * 0.{'0' * (places - 1)}1" if places > 0 else scaled
    return f"(CASE WHEN {d} <> 0 THEN {value} END)"


def rounded_mean_sql(total_cents: str, count: str, places: int = 2) -> str:
    """Rounded mean of a two-place decimal from its sum in cents and count."""
    return rounded_quotient_sql(total_cents, f"{whole_sql(count)} * 100", places)


def growth_sql(current: str, previous: str, places: int = 2) -> str:
    """``(current - previous) / previous * 100`` of two-place decimals, rounded."""
    cur, prev = cents_sql(current), cents_sql(previous)
    return rounded_quotient_sql(f"({cur} - {prev}) * 100", prev, places)


def ratio_sql(num: str, den: str, places: int = 2) -> str:
    """``num / den`` of two two-place decimals, rounded."""
    return rounded_quotient_sql(cents_sql(num), cents_sql(den), places)


def _money(sql: str) -> Column:
    return F.expr(f"CAST({sql} AS {MONEY})")


def rounded_quotient(num: str, den: str, places: int = 2) -> Column:
    """Column form of :func:`rounded_quotient_sql` (``decimal(38, places)``)."""
    return F.expr(rounded_quotient_sql(num, den, places))


def mean_money(x: str) -> Column:
    """Aggregate: exact mean of a two-place decimal column, as ``decimal(18,2)``.

    Built from ``sum`` and ``count``, which Spark combines map-side before
    the shuffle; NULL when every value of the group is NULL.
    """
    return _money(rounded_mean_sql(f"sum({cents_sql(x)})", f"count({x})"))


def money_mean_of(total_cents: str, count: str) -> Column:
    """Rounded mean from pre-aggregated cents and count columns."""
    return _money(rounded_mean_sql(total_cents, count))


def growth_pct(current: str, previous: str) -> Column:
    """Rounded percentage change as ``decimal(18,2)``; NULL for a zero base."""
    return _money(growth_sql(current, previous))


def ratio(num: str, den: str) -> Column:
    """Rounded quotient of two amounts as ``decimal(18,2)``."""
    return _money(ratio_sql(num, den))


def units_affordable(amount: str, price: str) -> Column:
    """How many whole units of ``price`` the ``amount`` buys, rounded to nearest."""
    return F.expr(f"CAST({ratio_sql(amount, price, 0)} AS BIGINT)")


def growth_gap_pct(price: str, prev_price: str, wage: str, prev_wage: str) -> Column:
    """Unrounded price growth minus unrounded wage growth, rounded once.

    ``100 * (p / pp - w / pw) = 100 * (p * pw - w * pp) / (pp * pw)`` on whole
    cents, so the only rounding happens at the end.
    """
    p, pp, w, pw = (cents_sql(x) for x in (price, prev_price, wage, prev_wage))
    return _money(rounded_quotient_sql(f"({p} * {pw} - {w} * {pp}) * 100", f"{pp} * {pw}"))


def index_pct(wage: str, price: str, base_wage: str, base_price: str) -> Column:
    """``100 * (wage / price) / (base_wage / base_price)``, rounded once; NULL if a divisor is 0."""
    w, p, w0, p0 = (cents_sql(x) for x in (wage, price, base_wage, base_price))
    return F.when(F.expr(f"{p0} <> 0"), _money(rounded_quotient_sql(f"{w} * {p0} * 100", f"{p} * {w0}")))


def real_growth_pct(wage: str, base_wage: str, price: str, base_price: str) -> Column:
    """Compound real growth ``100 * ((wage / base_wage) / (price / base_price) - 1)``.

    ``100 * (w * p0 - w0 * p) / (w0 * p)`` on whole cents, rounded once; NULL
    if a divisor is 0, the base price included.
    """
    w, w0, p, p0 = (cents_sql(x) for x in (wage, base_wage, price, base_price))
    return F.when(F.expr(f"{p0} <> 0"), _money(rounded_quotient_sql(f"({w} * {p0} - {w0} * {p}) * 100", f"{w0} * {p}")))


def pack_units(amount: str, price: str, pack_size: str) -> Column:
    """``amount * pack_size / price`` rounded to two places, as a double.

    Pack sizes are short decimals; scaled to millionths they are whole, so
    the quotient is exact before the final conversion.
    """
    size = f"CAST(CAST(({pack_size}) AS DECIMAL(24,6)) * 1000000 AS {WHOLE})"
    sql = rounded_quotient_sql(f"{cents_sql(amount)} * {size}", f"{cents_sql(price)} * 1000000")
    return F.expr(f"CAST({sql} AS DOUBLE)")


def money(col: Column) -> Column:
    """Narrow an amount to the reported ``decimal(18,2)``."""
    return col.cast(MONEY)
