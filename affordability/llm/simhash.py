"""Near-duplicate documents by 64-bit SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.components import connected_components
from affordability.llm.tables import stored, with_package

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit integer.

    Words are runs of characters other than ASCII white space, with A-Z in
    lower case.  A bit is set if more than half of the shingles' hashes have
    it.  A text with fewer words than a shingle is one shingle; a null text or
    one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        hashes = [xxhash.xxh64_intdigest(joined, SEED)]
    else:
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        view, digest = memoryview(joined), xxhash.xxh64_intdigest
        hashes = [digest(view[a : b - 1], SEED) for a, b in zip([0, *ends], ends[shingle_words - 1 :])]
    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(ones, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    return with_package(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


def _turned(bits: Column, by: int) -> Column:
    """The fingerprint rotated so that its bit ``by`` comes first."""
    return F.shiftrightunsigned(bits, by).bitwiseOR(F.shiftleft(bits, 64 - by)) if by else bits


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (``a``, ``b``) that join all fingerprints within ``max_bits``.

    ``distinct`` has one row per fingerprint: ``fingerprint`` and ``node``, the
    value that links name.  Nodes joined by a chain of such distances are
    joined by a chain of the returned links, and every link is within the
    distance; links that add nothing to a chain may be missing.

    The 64 bits are cut into a ring of segments.  If two fingerprints differ in
    at most ``max_bits`` bits, then from some segment on every run of ``n``
    segments differs in at most ``n * max_bits / segments`` bits.  So the first
    segment of that run is equal and the second differs in one bit at most,
    which leaves one of its halves equal: both make up the key on which
    candidates meet.  The later budgets of the run prune the candidates before
    all bits are compared.  Where one fingerprint is close to most of its key's
    rows, they are tied to it and needn't be compared with each other.
    """
    if not 0 <= max_bits < 16:
        raise ValueError("max_bits must be from 0 to 15")
    segments = next(n for n in (4, 8, 16) if n > max_bits)
    width = 64 // segments
    half = width // 2
    keys = []
    for start in range(segments):
        turned = _turned(F.col("fingerprint"), start * width)
        first = turned.bitwiseAND((1 << width) - 1)
        for part in range(2):
            second = F.shiftrightunsigned(turned, width + part * half).bitwiseAND((1 << half) - 1)
            slot = F.lit((2 * start + part) << (width + half))
            keys.append(F.struct((slot + F.shiftleft(first, half) + second).alias("key"), turned.alias("bits")))
    rows = distinct.select("node", F.explode(F.array(*keys)).alias("k")).select("node", "k.key", "k.bits")
    lead = F.min(F.struct("bits", "node")).over(Window.partitionBy("key"))
    rows = stored(
        rows.withColumn("lead", lead).withColumn("close", F.bit_count(F.col("bits").bitwiseXOR(F.col("lead.bits"))) <= max_bits)
        .select("key", "bits", "node", F.col("lead.node").alias("lead"), "close")
    )
    tied = rows.where("close and node != lead").select(F.col("lead").alias("a"), F.col("node").alias("b"))
    apart, other = rows.where("not close").alias("x"), rows.alias("y")
    differ = F.col("x.bits").bitwiseXOR(F.col("y.bits"))
    budgets = [
        F.bit_count(differ.bitwiseAND((1 << (n * width)) - 1)) <= n * max_bits // segments for n in range(2, segments)
    ]
    met = (F.col("x.key") == F.col("y.key")) & (F.col("x.node") != F.col("y.node"))
    for within in [*budgets, F.bit_count(differ) <= max_bits]:
        met = met & within
    found = apart.join(other, met).select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    return tied.unionByName(found)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every document.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest ``doc_id`` that links reach, the
    document's own included.  Equal fingerprints count as one node, so groups
    of copies cost no more than one document.  Documents without words have
    fingerprint 0 and are linked like any others.  ``doc_id`` must not be
    null; rows that repeat an id each get a row.  Other columns are ignored.
    """
    marked = stored(fingerprints(docs, shingle_words))
    distinct = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    joined = connected_components(link_fingerprints(distinct, max_bits), "a", "b")
    groups = stored(
        distinct.join(joined, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near-duplicates: of each group, the smallest ``doc_id`` stays."""
    found = near_duplicates(docs, shingle_words, max_bits)
    return docs.join(found.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi").select(docs.columns)
