"""License texts in documents, found by voting on diagonals.

All runs of a few words of the documents meet those of known texts in a join.
Where a document repeats a text, the word's place in the document less that in
the text is the same for run after run: they lie on one diagonal.  Words added
or left out shift it a little, so neighbouring diagonals count as one place,
which is then compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.license_texts import TEMPLATES
from affordability.llm.tables import stored, with_package
from affordability.llm.words import shingle_hashes, word_blocks

#: Words in a run that has to be equal; shorter texts are compared whole.
RUN_WORDS = 4
SIMILARITY = 0.8
#: Texts with fewer words must be repeated without a change.
LOOSE_FROM = 20
#: Phrases that are labelled wherever their words stand in a row.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))

_TABLE_BITS = 20
#: Words are letters and digits; A-Z count as a-z and other ASCII characters as blanks.
_FOLDED = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))

SCANNED = "doc_id long, n_words long, runs array<struct<at:int,run:long>>, near array<int>, words array<long>"


def word_hashes(text: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *(block.hash for block in word_blocks([_folded(text)], fold_case=False))])


def _folded(text: str | None) -> str:
    return (text or "").encode().translate(_FOLDED).decode()


def slack(words: int) -> int:
    """How far words added or left out may shift a text of so many words."""
    return 0 if words < LOOSE_FROM else int(words * (1 - SIMILARITY))


class Texts:
    """Known texts as word hashes, with the places of all their runs."""

    def __init__(self, texts: Sequence[tuple[str, str]]):
        self.labels = [label for label, _ in texts]
        self.words = [word_hashes(text) for _, text in texts]
        self.runs: list[tuple[int, int, int]] = []
        for number, words in enumerate(self.words):
            size = min(RUN_WORDS, len(words))
            if size:
                self.runs += [(run, number, at) for at, run in enumerate(shingle_hashes(words, size).view(np.int64).tolist())]
        self.sizes = sorted({min(RUN_WORDS, len(w)) for w in self.words} - {0})
        self.reach = max((len(w) + slack(len(w)) for w in self.words), default=0)
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[[run & (1 << _TABLE_BITS) - 1 for run, _, _ in self.runs]] = True
        self.hashes = np.array(sorted({run for run, _, _ in self.runs}), np.int64).view(np.uint64)


def scan(docs: DataFrame, texts: Texts) -> DataFrame:
    """Per document its number of words, the runs that a known text may have, and the words around them.

    Every run of the whole text is looked up; those that no known text has
    stay behind here rather than in the join.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for block in word_blocks([_folded(t) for t in batch.column(1).to_pylist()], fold_case=False):
                count = len(block.origin)
                ends = np.searchsorted(block.text, np.arange(count + 1))
                at, runs = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
                for size in texts.sizes:
                    hashes = shingle_hashes(block.hash, size)
                    found = np.flatnonzero(texts.known[hashes & np.uint64((1 << _TABLE_BITS) - 1)])
                    found = found[(block.text[found] == block.text[found + size - 1]) & np.isin(hashes[found], texts.hashes)]
                    at.append(found)
                    runs.append(hashes[found])
                at, runs = np.concatenate(at), np.concatenate(runs)
                order = np.argsort(at, kind="stable")
                at, runs = at[order], runs[order]
                text = block.text[at]
                edge = np.zeros(len(block.hash) + 1, np.int64)
                np.add.at(edge, np.maximum(at - texts.reach, ends[text]), 1)
                np.add.at(edge, np.minimum(at + texts.reach, ends[text + 1]), -1)
                near = np.flatnonzero(np.cumsum(edge[:-1]))
                lists = lambda where, values: pa.ListArray.from_arrays(pa.array(np.searchsorted(where, ends), pa.int32()), values)
                place = lambda where: pa.array(where - ends[block.text[where]], pa.int32())
                pairs = pa.StructArray.from_arrays([place(at), pa.array(runs.view(np.int64))], ["at", "run"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[block.first_text : block.first_text + count], pa.int64()), pa.array(np.diff(ends)), lists(at, pairs), lists(near, place(near)), lists(near, pa.array(block.hash[near].view(np.int64)))],
                    ["doc_id", "n_words", "runs", "near", "words"],
                )

    chosen = with_package(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, SCANNED).withColumn("row", F.monotonically_increasing_id())


def places(scanned: DataFrame, texts: Texts) -> DataFrame:
    """Where a text may stand: one row per ``row``, ``text`` and group of neighbouring diagonals.

    ``diagonal`` is the one with most votes, ``votes`` those of the group.
    """
    spark = scanned.sparkSession
    known = spark.createDataFrame(texts.runs, "run long, text int, place int")
    widths = spark.createDataFrame([(n, slack(len(w))) for n, w in enumerate(texts.words)], "text int, slack int")
    votes = scanned.select("row", F.inline("runs")).join(F.broadcast(known), "run")
    votes = votes.groupBy("row", "text", (F.col("at") - F.col("place")).alias("diagonal")).agg(F.count("*").alias("votes"))
    order = Window.partitionBy("row", "text").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(order) > F.col("slack")
    votes = votes.join(F.broadcast(widths), "text").withColumn("begins", F.coalesce(apart, F.lit(True)).cast("int"))
    votes = votes.withColumn("group", F.sum("begins").over(order))
    return votes.groupBy("row", "text", "group").agg(F.max_by("diagonal", F.struct("votes", -F.col("diagonal"))).alias("diagonal"), F.sum("votes").alias("votes"))


def verify(found: DataFrame, scanned: DataFrame, texts: Texts) -> DataFrame:
    """Labels of each row whose words repeat a text closely enough, and the largest share repeated."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row, near, words, spans in zip(*(batch.column(c) for c in ("row", "near", "words", "spans"))):
                near, words = (np.asarray(x.values) for x in (near, words))
                labels, best = set(), 0.0
                for span in spans.as_py():
                    wanted = texts.words[span["text"]]
                    extra = slack(len(wanted))
                    first, last = np.searchsorted(near, [span["diagonal"] - extra, span["diagonal"] + len(wanted) + extra])
                    share = repeated_share(wanted.view(np.int64).tolist(), words[first:last].tolist())
                    if share >= (SIMILARITY if len(wanted) >= LOOSE_FROM else 1):
                        labels.add(texts.labels[span["text"]])
                        best = max(best, share)
                rows.append((row.as_py(), sorted(labels), best))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.list_(pa.string()), pa.float64()))], ["row", "found", "share"])

    spans = found.groupBy("row").agg(F.collect_list(F.struct("text", "diagonal")).alias("spans"))
    return scanned.select("row", "near", "words").join(spans, "row").mapInArrow(run, "row long, found array<string>, share double")


def repeated_share(wanted: list[int], words: list[int]) -> float:
    """The share of the wanted words that ``words`` has in the same order."""
    same = SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks()
    return sum(block.size for block in same) / len(wanted)


def find_licenses(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, phrases: Sequence[tuple[str, str]] = PHRASES) -> DataFrame:
    """License labels of every document.

    ``n_base`` counts the places of ``phrases`` (of up to ``RUN_WORDS`` words);
    ``first_word`` and ``last_word`` are the first and last place.
    ``base_labels`` are those of the phrases, ``labels`` also those of
    ``templates`` that the document repeats (four fifths of a long text, all of
    a short one).  ``score`` is the largest share repeated.  Null and empty
    texts have no words; repeated rows are judged one by one; further columns
    are ignored.
    """
    exact, loose = Texts(phrases), Texts(templates)
    if any(len(w) > RUN_WORDS for w in exact.words):
        raise ValueError(f"phrases have up to {RUN_WORDS} words")
    both = Texts([*phrases, *templates])
    scanned = stored(scan(docs, both))
    found = stored(places(scanned, both))
    count = len(exact.words)
    names = F.array(*[F.lit(label) for label in exact.labels])
    base = found.where(F.col("text") < count).groupBy("row").agg(
        F.sum("votes").alias("n_base"), F.min("diagonal").cast("long").alias("first_word"), F.max("diagonal").cast("long").alias("last_word"),
        F.collect_set(F.element_at(names, F.col("text") + 1)).alias("base"),
    )
    checked = verify(found.where(F.col("text") >= count), scanned, both)
    none = F.array().cast("array<string>")
    base_found, more = F.coalesce("base", none), F.coalesce("found", none)
    text = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return scanned.select("row", "doc_id", "n_words").join(base, "row", "left").join(checked, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word", text(base_found).alias("base_labels"),
        text(F.concat(base_found, more)).alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )
