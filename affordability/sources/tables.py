"""Reading the six source tables with their declared schemas."""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from affordability.sources.schemas import (
    BRANCHES,
    CATEGORIES,
    COUNTRIES,
    ECONOMIES,
    PAYROLL,
    PRICES,
    REQUIRED,
    SCHEMAS,
    MissingColumnError,
)


def table_path(root: str, name: str) -> str:
    """Location of a source table stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def stream_source(root: str, name: str) -> str:
    """File pattern a stream reads a source table from.

    A pattern (not a plain path) lets the stream read a table stored either
    as one Parquet file or as a folder of part files under the same name,
    and picks up files added there later.
    """
    return os.path.join(root, f"{name}.parque[t]")


def check_columns(name: str, columns) -> None:
    """Raise :class:`MissingColumnError` when a required column is absent."""
    present = set(columns)
    missing = [c for c in REQUIRED[name] if c not in present]
    if missing:
        raise MissingColumnError(f"{name} lacks required column(s): {', '.join(missing)}")


#: Paths whose stored schema has already passed :func:`check_columns`.
_CHECKED: set[tuple[str, str]] = set()


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one source table with its declared schema.

    The file's own schema is consulted first (a footer read, no data), so a
    table that lacks a required column fails here instead of silently
    yielding NULLs; a path that passed once is not inferred again in the
    same process.  Optional columns the file does not have read as NULL.
    """
    if (name, path) not in _CHECKED:
        check_columns(name, spark.read.parquet(path).columns)
        _CHECKED.add((name, path))
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The six inputs of the analysis as lazy DataFrames."""

    payroll: DataFrame
    branches: DataFrame
    prices: DataFrame
    categories: DataFrame
    economies: DataFrame
    countries: DataFrame

    def __post_init__(self):
        for name, df in self.by_name().items():
            check_columns(name, df.columns)

    def by_name(self) -> dict[str, DataFrame]:
        return {
            PAYROLL: self.payroll,
            BRANCHES: self.branches,
            PRICES: self.prices,
            CATEGORIES: self.categories,
            ECONOMIES: self.economies,
            COUNTRIES: self.countries,
        }


class StoredSources:
    """The six inputs under one folder; a table is opened when it is first used.

    A job so runs without the tables that it does not need.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root

    def _open(self, name: str) -> DataFrame:
        return read_table(self._spark, table_path(self._root, name), name)

    payroll = cached_property(lambda self: self._open(PAYROLL))
    branches = cached_property(lambda self: self._open(BRANCHES))
    prices = cached_property(lambda self: self._open(PRICES))
    categories = cached_property(lambda self: self._open(CATEGORIES))
    economies = cached_property(lambda self: self._open(ECONOMIES))
    countries = cached_property(lambda self: self._open(COUNTRIES))
    by_name = Sources.by_name


def load_sources(spark: SparkSession, root: str) -> StoredSources:
    """The tables ``<root>/<table>.parquet``."""
    return StoredSources(spark, root)
