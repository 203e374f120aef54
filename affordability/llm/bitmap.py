"""A set of hashes in a fixed number of bits, to leave out rows early that a later join drops anyway."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26
_CHUNK_BITS = 15


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = []
        for places in batch.column("places"):
            bits = np.zeros(1 << _CHUNK_BITS, np.uint8)
            bits[np.asarray(places.values)] = 1
            packed.append(np.packbits(bits).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("chunk"), pa.array(packed, pa.binary())], ["chunk", "bits"])


def bitmap(hashes: DataFrame) -> Broadcast:
    """The only column of ``hashes`` as a bitmap of 8 MB, however many there are.

    It never misses a hash of the set; the fuller it gets, the more others seem to be in it.
    """
    place = F.col(hashes.columns[0]).bitwiseAND((1 << BITS) - 1)
    chunks = hashes.select(F.shiftright(place, _CHUNK_BITS).alias("chunk"), place.bitwiseAND((1 << _CHUNK_BITS) - 1).cast("int").alias("place"))
    chunks = chunks.groupBy("chunk").agg(F.collect_set("place").alias("places")).mapInArrow(_pack, "chunk long, bits binary")
    packed = np.zeros((1 << (BITS - _CHUNK_BITS), 1 << (_CHUNK_BITS - 3)), np.uint8)
    for row in chunks.collect():
        packed[row["chunk"]] = np.frombuffer(row["bits"], np.uint8)
    return hashes.sparkSession.sparkContext.broadcast(packed.ravel())


def may_hold(packed: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes & np.uint64((1 << BITS) - 1)
    return (packed[place >> np.uint64(3)] >> (np.uint8(7) - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1
