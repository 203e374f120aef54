"""Incremental panel refresh: batch by batch equals a full rebuild; repeats change nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from affordability.plans import panels as P
from affordability.plans.panels import AnnualSeries
from affordability.plans.refresh import PanelStore
from affordability.sources.tables import load_sources

from tests import golden
from tests.conftest import data_dir


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def test_refresh_by_year_batches_equals_full_build(spark, scratch):
    src = golden.build(spark)
    store = PanelStore(spark, os.path.join(scratch, "store"), src.branches, src.categories)
    price_year = F.year("date_from")
    # Prices for 2006-2007 first, then wages, then the remaining prices.
    store.apply("b0", prices=src.prices.filter(price_year <= 2007))
    assert store.panel().count() == 0
    store.apply("b1", payroll=src.payroll)
    assert sorted({r.year for r in store.panel().collect()}) == [2006, 2007]
    store.apply("b2", prices=src.prices.filter(price_year > 2007))
    full = P.wage_price_panel(AnnualSeries.from_sources(src))
    assert _sorted(store.panel()) == _sorted(full)
    # A repeated batch is recognised and leaves the panel unchanged.
    assert store.apply("b1", payroll=src.payroll) is False
    assert _sorted(store.panel()) == _sorted(full)
    assert all(store.is_applied(b) for b in ("b0", "b1", "b2"))


def test_refresh_survives_a_stop_before_the_commit(spark, scratch):
    src = golden.build(spark)
    root = os.path.join(scratch, "store")
    store = PanelStore(spark, root, src.branches, src.categories)
    store.apply("b0", payroll=src.payroll)
    # A run stopped after the batch's partial sums and panel years were
    # written, but before its ledger row: the batch counts as not applied.
    store._write_partials("b1", None, src.prices)
    store._refresh_years("b1")
    assert not store.is_applied("b1")
    # Running it again replaces its partial sums instead of adding to them.
    again = PanelStore(spark, root, src.branches, src.categories)
    assert again.apply("b1", prices=src.prices) is True
    assert again.is_applied("b0") and again.is_applied("b1")
    full = P.wage_price_panel(AnnualSeries.from_sources(src))
    assert _sorted(again.panel()) == _sorted(full)


def test_a_stopped_batch_stays_out_of_the_next_one(spark, scratch):
    src = golden.build(spark)
    store = PanelStore(spark, os.path.join(scratch, "store"), src.branches, src.categories)
    store.apply("b0", payroll=src.payroll)
    # Stopped after its sums were stored; the next batch must not count them.
    store._write_partials("b1", None, src.prices)
    store.apply("b2", prices=src.prices)
    full = P.wage_price_panel(AnnualSeries.from_sources(src))
    assert _sorted(store.panel()) == _sorted(full)


def test_refresh_on_shared_tables(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    src = load_sources(spark, root)
    store = PanelStore(spark, os.path.join(scratch, "store"), src.branches, src.categories)
    years = [r.payroll_year for r in src.payroll.select("payroll_year").distinct().orderBy("payroll_year").collect()]
    half = years[len(years) // 2]
    store.apply("early", payroll=src.payroll.filter(F.col("payroll_year") < half), prices=src.prices)
    store.apply("late", payroll=src.payroll.filter(F.col("payroll_year") >= half))
    full = P.wage_price_panel(AnnualSeries.from_sources(src))
    assert _sorted(store.panel()) == _sorted(full)


@pytest.mark.parametrize("batches", [1, 3])
def test_batches_that_split_a_year_add_up(spark, scratch, batches):
    src = golden.build(spark)
    store = PanelStore(spark, os.path.join(scratch, f"store{batches}"), src.branches, src.categories)
    tagged = src.payroll.withColumn("_b", F.col("id") % batches)
    for b in range(batches):
        store.apply(f"pay{b}", payroll=tagged.filter(F.col("_b") == b).drop("_b"))
    store.apply("prices", prices=src.prices)
    full = P.wage_price_panel(AnnualSeries.from_sources(src))
    assert _sorted(store.panel()) == _sorted(full)
