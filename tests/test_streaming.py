"""Streams fed batch by batch, stopped and restarted, end equal to the batch jobs."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from affordability import jobs
from affordability.sources.schemas import  PAYROLL
from affordability.sources.tables import read_table

from tests.conftest import data_dir


def _split_in_file_order(source: str, folder: str, pieces: int) -> list[str]:
    """Write the table's rows, in file order, as ``pieces`` consecutive files."""
    table = pq.read_table(source)
    os.makedirs(folder, exist_ok=True)
    step = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def _landing(scratch: str, name: str) -> tuple[str, str]:
    """A staging folder with the split files and an empty landing folder."""
    staging = os.path.join(scratch, "staging", name)
    landing = os.path.join(scratch, "landing", name)
    os.makedirs(landing)
    return staging, landing


def _land(files: list[str], landing: str) -> None:
    for path in files:
        os.link(path, os.path.join(landing, os.path.basename(path)))


def _sorted(df):
    return sorted(map(repr, (tuple(r) for r in df.collect())))


def _weekly(path: str, first_week: int, values: list[str]) -> None:
    """Made-up national prices of category 1, one a week."""
    monday = dt.datetime(2010, 1, 4)
    rows = [{"id": first_week + n, "value": Decimal(v), "category_code": 1, "date_from": monday + dt.timedelta(weeks=first_week + n), "date_to": None, "region_code": None} for n, v in enumerate(values)]
    kinds = [("id", pa.int64()), ("value", pa.decimal128(18, 2)), ("category_code", pa.int32()), ("date_from", pa.timestamp("us")), ("date_to", pa.timestamp("us")), ("region_code", pa.string())]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(kinds)), path)


def test_a_stream_with_a_destination_resumes_there(spark, root, scratch):
    first = _sorted(jobs.stream_annual_wages(spark, root, scratch))
    batches = len(os.listdir(f"{scratch}/checkpoint/commits"))
    assert _sorted(jobs.stream_annual_wages(spark, root, scratch)) == first
    assert len(os.listdir(f"{scratch}/checkpoint/commits")) == batches
