"""Passages that repeat across documents.

Lines with nearly the same words are found by MinHash banding over their
shingles.  Equal passages are found wherever they stand in a text: runs of a
few words are picked so that any twenty words contain one, whatever stands
around them.  Where such a run is shared with an earlier document, both texts
are compared word by word from there on, across changed words, to find how far
the passage reaches.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.bitmap import bitmap, may_hold
from affordability.llm.components import connected_components
from affordability.llm.running import hot_join, salted_join
from affordability.llm.tables import stored, with_package
from affordability.llm.words import WordBlock, mixed, shingle_hashes, word_blocks

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.95
#: MinHash values that must all be equal in a band; one alone lets most unlike lines meet.
BAND_VALUES = 2
#: Passages have at least this many words, and so do the lines that are compared.
MIN_WORDS = 20
#: Words of an anchor, and neighbouring ones of which the smallest hash is picked.
ANCHOR_WORDS, ANCHOR_WINDOW = 8, 12
#: Words compared on either side of a shared anchor.  A longer equal part has an anchor of its own.
REACH = 32


def band_count(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Bands that find a pair of this similarity with this probability."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**BAND_VALUES)))


def lines_of(block: WordBlock, bands: int) -> tuple[np.ndarray, ...]:
    """Lines of at least ``MIN_WORDS`` words: first word, end, hash, MinHash values per band; and all shingles."""
    size, text = len(block.hash), block.text
    shingles = np.append(shingle_hashes(block.hash, SHINGLE_WORDS), np.zeros(min(size, SHINGLE_WORDS - 1), np.uint64))
    breaks = np.cumsum((block.data == 10) | (block.data == 13))
    begins = np.ones(size, bool)
    begins[1:] = (text[1:] != text[:-1]) | (breaks[block.start[1:]] > breaks[block.end[:-1] - 1])
    first = np.flatnonzero(begins)
    until = np.append(first[1:], size)
    first, until = (x[until - first >= MIN_WORDS] for x in (first, until))
    values = np.zeros((len(first), bands), np.uint64)
    if not len(first):
        return first, until, np.zeros(0, np.uint64), values, shingles
    spans = np.stack([first, until - SHINGLE_WORDS + 1], axis=1).ravel()
    for n in range(bands * BAND_VALUES):
        band = n // BAND_VALUES
        values[:, band] = mixed(values[:, band] + np.minimum.reduceat(mixed(shingles, n + 1), spans)[::2], band + 1)
    return first, until, mixed(np.add.reduceat(mixed(shingles, 99), spans)[::2]), values, shingles


def anchors_of(block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
    """Picked runs of words: first word and hash.

    A run is picked if its hash is the smallest of ``ANCHOR_WINDOW`` runs in a
    row, so equal passages have equal picks.  In text that repeats itself at once no
    run is smallest, and none is picked.
    """
    hashes = shingle_hashes(block.hash, ANCHOR_WORDS)
    text = block.text
    whole = text[: len(hashes)] == text[ANCHOR_WORDS - 1 :] if len(hashes) else np.zeros(0, bool)
    reached = np.ones(len(hashes), np.int8)
    for back in (True, False):
        alive = np.ones(len(hashes), bool)
        for step in range(1, ANCHOR_WINDOW):
            own, other = (slice(step, None), slice(None, -step)) if back else (slice(None, -step), slice(step, None))
            alive[own] &= (hashes[other] > hashes[own]) | ~whole[other] | (text[: len(hashes)][other] != text[: len(hashes)][own])
            reached += alive
    found = np.flatnonzero(whole & (reached >= ANCHOR_WINDOW))
    return found, mixed(hashes[found], 7)


def _per_block(docs: DataFrame, schema: str, rows) -> DataFrame:
    """``rows(ids, block)`` gives lists of columns for each block of whole texts."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in word_blocks(batch.column(1).to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in rows(ids[block.first_text :], block)], names)

    return with_package(docs).select("doc_id", "text").mapInArrow(run, schema)


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values))


def shared_keys(docs: DataFrame, bands: int) -> DataFrame:
    """Band values of unequal lines, and anchors of several documents."""

    def rows(ids, block):
        _, _, mark, values, _ = lines_of(block, bands)
        at, anchors = anchors_of(block)
        keys = np.concatenate([values.ravel(), anchors]).view(np.int64)
        return keys, np.concatenate([np.repeat(mark, bands).view(np.int64), ids[block.text[at]]])

    found = _per_block(docs, "key long, item long", rows)
    return found.groupBy("key").agg(F.min("item").alias("low"), F.max("item").alias("high")).where("low != high").select("key")


def paragraphs(docs: DataFrame, bands: int, keys) -> DataFrame:
    """Lines that share a band value with an unequal one: place and number of words, hash, band values, shingles."""

    def rows(ids, block):
        first, until, mark, values, shingles = lines_of(block, bands)
        met = may_hold(keys.value, values).any(axis=1)
        first, until, mark, values = first[met], until[met], mark[met], values[met]
        sizes = until - first - SHINGLE_WORDS + 1
        own = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return (
            ids[block.text[first]], first - np.searchsorted(block.text, block.text[first]), until - first, mark.view(np.int64),
            _lists(values.view(np.int64).ravel(), np.full(len(first), bands)), _lists(shingles[own].astype(np.uint32).view(np.int32), sizes),
        )

    return _per_block(docs, "doc_id long, word long, words long, mark long, bands array<long>, shingles array<int>", rows)


def anchors(docs: DataFrame, keys) -> DataFrame:
    """Anchors that several documents have: hash and place in the text."""

    def rows(ids, block):
        at, hashes = anchors_of(block)
        met = may_hold(keys.value, hashes)
        at, hashes = at[met], hashes[met]
        return ids[block.text[at]], at - np.searchsorted(block.text, block.text[at]), hashes.view(np.int64)

    return _per_block(docs, "doc_id long, word long, hash long", rows)


def link_paragraphs(found: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (``a``, ``b``) between unequal paragraphs of at least this Jaccard similarity.

    Paragraphs that share the value of a band are candidates; those of different
    bands never meet, as each band has its own hash.  Every link
    returned is checked on the whole shingle sets, and paragraphs joined by a
    chain of such candidates are joined by a chain of links; links that add
    nothing to a chain may be missing.

    A common phrase can bring very many paragraphs together, most of them alike
    in the phrase only.  So shingles that no other candidate has are set aside:
    paragraphs with the same ``core`` of other shingles differ in their number
    of shingles only, and the smallest stands for them all.  Cores meet on one
    of their rarest shingles, which sets this similar must share.
    """
    least_shared = lambda n: F.ceil(similarity * n - 1e-9)
    alike = lambda shared, n, m: shared >= similarity * (n + m - shared) - 1e-9
    banded = found.select("mark", F.explode("bands").alias("value"))
    crowded = banded.groupBy("value").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low != high")
    met = stored(banded.join(crowded.select("value"), "value", "left_semi").distinct())

    sets = found.select("mark", "shingles").join(met.select("mark").distinct(), "mark", "left_semi").groupBy("mark")
    sets = stored(sets.agg(F.array_distinct(F.first("shingles")).alias("shingles")))
    tokens = sets.select("mark", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    seen = tokens.groupBy("token").agg(F.count("*").alias("seen")).where("seen > 1")
    cores = tokens.join(seen, "token").groupBy("mark", "n").agg(F.sort_array(F.collect_list(F.struct("seen", "token")))["token"].alias("core"))
    cores = stored(cores.where(F.size("core") >= least_shared(F.col("n"))).withColumn("kind", F.xxhash64("core")))
    kinds = stored(cores.groupBy("kind").agg(F.min(F.struct("n", "mark")).alias("least"), F.first("core").alias("core")))
    kinds = kinds.select("kind", "core", F.col("least.n").alias("least"), F.col("least.mark").alias("lead"))
    members = cores.select("kind", "mark", "n")

    same = members.join(kinds, "kind").where((F.col("mark") != F.col("lead")) & alike(F.size("core"), F.col("n"), F.col("least")))
    rarest = F.slice("core", 1, (F.size("core") - least_shared(F.col("least")) + 1).cast("int"))
    places = met.join(members, "mark").select("value", "kind").distinct()
    places = places.join(kinds.select("kind", F.explode(rarest).alias("token")), "kind")
    x, y = places.alias("x"), places.alias("y")
    on = [F.col(f"x.{c}") == F.col(f"y.{c}") for c in ("value", "token")]
    pairs = x.join(y, [*on, F.col("x.kind") < F.col("y.kind")]).select(F.col("x.kind").alias("kind"), F.col("y.kind").alias("other")).distinct()
    other = kinds.toDF("other", "other_core", "other_least", "other_lead")
    pairs = pairs.join(kinds, "kind").join(other, "other").withColumn("shared", F.size(F.array_intersect("core", "other_core")))
    pairs = stored(pairs.where(alike(F.col("shared"), F.col("least"), F.col("other_least"))).drop("core", "other_core"))
    ways = pairs.select("kind", "shared", F.col("other_lead").alias("to"), F.col("other_least").alias("size")).unionByName(
        pairs.select(F.col("other").alias("kind"), "shared", F.col("lead").alias("to"), F.col("least").alias("size"))
    )
    across = members.join(ways, "kind").where(alike(F.col("shared"), F.col("n"), F.col("size")))
    return same.select(F.col("mark").alias("a"), F.col("lead").alias("b")).unionByName(across.select(F.col("mark").alias("a"), F.col("to").alias("b")))


def lines_to_compare(found: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The lines but for those that ``runs`` cover already, whose words are known to repeat."""
    line, run = found.select("doc_id", "word", "words", "mark").alias("line"), runs.alias("run")
    shared = F.least(F.col("run.last"), F.col("line.word") + F.col("line.words")) - F.greatest(F.col("run.first"), F.col("line.word"))
    most = line.join(run, F.col("line.doc_id") == F.col("run.doc_id"), "left").groupBy("line.doc_id", "line.word", "line.words", "line.mark").agg(F.max(shared).alias("shared"))
    left = most.where(F.coalesce("shared", F.lit(0)) < similarity * F.col("words")).select("doc_id", "word", "mark")
    # A line that is compared for one document is compared for all that have it.
    return stored(found.join(left.select("mark").distinct(), "mark", "left_semi"))


def similar_lines(found: DataFrame, similarity: float) -> DataFrame:
    """Lines that an earlier document has too, in nearly the same words."""
    groups = connected_components(link_paragraphs(found, similarity), "a", "b").withColumnRenamed("node", "mark")
    lines = stored(found.select("doc_id", "word", "words", "mark").join(groups, "mark"))
    first = lines.groupBy("component").agg(F.min("doc_id").alias("kept_doc_id"), F.max("doc_id").alias("last")).where("kept_doc_id < last")
    hits = salted_join(lines, first, ["component"], "mark").where("doc_id != kept_doc_id")
    return hits.select("doc_id", F.col("word").alias("first"), (F.col("word") + F.col("words")).alias("last"), "kept_doc_id", F.col("component").alias("component_id"))


def shared_runs(found: DataFrame) -> DataFrame:
    """Runs of anchors in a row that the first document to have them has at the same distances."""
    first = found.groupBy("hash").agg(F.min(F.struct("doc_id", "word")).alias("kept"), F.max("doc_id").alias("last"), F.count("*").alias("rows"))
    first = stored(first.where("kept.doc_id != last").drop("last"))
    hits = hot_join(found, first, ["hash"], "rows").where("doc_id != kept.doc_id")
    hits = hits.select("doc_id", "word", F.col("kept.doc_id").alias("kept_doc_id"), (F.col("word") - F.col("kept.word")).alias("shift"), "hash")
    order = Window.partitionBy("doc_id", "kept_doc_id", "shift").orderBy("word")
    apart = F.col("word") - F.lag("word").over(order) > ANCHOR_WINDOW + ANCHOR_WORDS
    runs = hits.withColumn("run", F.sum(F.when(apart, 1).otherwise(0)).over(order))
    return runs.groupBy("doc_id", "kept_doc_id", "shift", "run").agg(
        F.min("word").alias("first"), (F.max("word") + ANCHOR_WORDS).alias("last"), F.min("hash").alias("component_id")
    ).drop("run")


def surroundings(docs: DataFrame, places: DataFrame) -> DataFrame:
    """Up to ``REACH`` word hashes before (``side`` -1, nearest first) or after (1) each place of a document."""
    wanted = places.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("word", "side")).alias("places"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = batch.column(0).to_pylist(), batch.column(2)
            for block in word_blocks(batch.column(1).to_pylist()):
                count = len(block.origin)
                ends = np.searchsorted(block.text, np.arange(count + 1))
                hashes = block.hash.astype(np.uint32).view(np.int32)
                rows = []
                for n in range(count):
                    words = hashes[ends[n] : ends[n + 1]]
                    own = places[block.first_text + n].values
                    for word, side in zip(own.field("word").to_pylist(), own.field("side").to_pylist()):
                        near = words[word : word + REACH] if side > 0 else words[max(word - REACH, 0) : word][::-1]
                        rows.append((ids[block.first_text + n], word, side, near))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [*[pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()))], _lists(np.concatenate(columns[3]), [len(x) for x in columns[3]])],
                    ["doc_id", "word", "side", "near"],
                )

    joined = docs.select("doc_id", "text").join(wanted, "doc_id")
    return with_package(joined).mapInArrow(run, "doc_id long, word long, side int, near array<int>")


def alike_words(own: list[np.ndarray], other: list[np.ndarray], similarity: float) -> np.ndarray:
    """How many words from the start on stay similar: up to the last three equal words in a row with enough equal ones before."""
    table = np.zeros((len(own), REACH + 2), bool)
    table[:, :2] = True
    for n, (a, b) in enumerate(zip(own, other)):
        size = min(len(a), len(b))
        table[n, 2 : size + 2] = a[:size] == b[:size]
    same = table[:, 2:]
    good = same & table[:, 1:-1] & table[:, :-2] & (np.cumsum(same, axis=1) >= similarity * np.arange(1, REACH + 1))
    return np.where(good.any(axis=1), REACH - np.argmax(good[:, ::-1], axis=1), 0)


def extended_runs(docs: DataFrame, runs: DataFrame, similarity: float) -> DataFrame:
    """The runs with both ends moved to where the two documents part."""
    ends = runs.select("*", F.inline(F.array(F.struct(F.col("first").alias("word"), F.lit(-1).alias("side")), F.struct(F.col("last").alias("word"), F.lit(1).alias("side")))))
    ends = stored(ends.withColumn("kept_word", F.col("word") - F.col("shift")))
    places = ends.select("doc_id", "word", "side").union(ends.select("kept_doc_id", "kept_word", "side"))
    near = stored(surroundings(docs, places))
    kept = ["kept_doc_id", "kept_word", "side"]
    other = near.toDF(*kept, "other").join(ends.groupBy(*kept).agg(F.count("*").alias("rows")), kept)
    both = hot_join(ends, stored(other), kept, "rows").join(near, ["doc_id", "word", "side"])


    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = ([np.asarray(x.values) for x in batch.column(c)] for c in ("near", "other"))
            more = alike_words(own, other, similarity)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(more, pa.int64())], [*batch.schema.names[:-2], "more"])

    run_of = ["doc_id", "kept_doc_id", "shift", "first", "last", "component_id"]
    moved = with_package(both.select(*run_of, "side", "near", "other"))
    moved = moved.mapInArrow(run, "doc_id long, kept_doc_id long, shift long, first long, last long, component_id long, side int, more long")
    # Rows that repeat an id give the same surroundings several times.
    more = lambda side: F.max(F.when(F.col("side") == side, F.col("more")).otherwise(0))
    found = moved.groupBy(*run_of).agg(more(-1).alias("before"), more(1).alias("after"))
    return found.select("doc_id", "kept_doc_id", "component_id", (F.col("first") - F.col("before")).alias("first"), (F.col("last") + F.col("after")).alias("last"))


def repeated_passages(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages of documents that an earlier document (by ``doc_id``) has too.

    Returns ``doc_id``, ``first_word`` (from 0), ``words``, ``kept_doc_id`` (the
    smallest id that has a part of it) and ``component_id`` (the group of that
    part).  Words are runs of characters other than ASCII white space.  Repeats
    within one document don't count, and neither do passages of fewer than
    ``min_words`` words.  Null and empty texts have none, and neither have rows
    without ``doc_id``; rows that repeat an id count as one document.  Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    bands = band_count(similarity, recall)
    keys = bitmap(shared_keys(docs, bands))
    runs = stored(extended_runs(docs, stored(shared_runs(stored(anchors(docs, keys)))), similarity))
    lines = similar_lines(lines_to_compare(stored(paragraphs(docs, bands, keys)), runs, similarity), similarity)
    spans = runs.select(lines.columns).unionByName(lines)
    order = Window.partitionBy("doc_id").orderBy("first", "last")
    reached = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("begins", F.when(F.col("first") <= reached, 0).otherwise(1)).withColumn("run", F.sum("begins").over(order))
    whole = spans.groupBy("doc_id", "run").agg(
        F.min("first").alias("first_word"), (F.max("last") - F.min("first")).alias("words"), F.min(F.struct("kept_doc_id", "first", "component_id")).alias("kept")
    )
    return whole.where(F.col("words") >= min_words).select("doc_id", "first_word", "words", "kept.kept_doc_id", "kept.component_id")


def cut_words(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the given spans of words (first, number), in order."""
    block = next(word_blocks([text]))
    data, at, rest = text.encode(), 0, []
    for first, words in spans:
        rest.append(data[at : block.start[first]])
        at = block.end[first + words - 1]
    return b"".join([*rest, data[at:]]).decode()


def remove_repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """The documents without the passages that :func:`repeated_passages` finds; same columns.

    A document that consists of such passages only goes; every other one stays,
    with ``n_chars`` (if there) to match.  Options are those of
    :func:`repeated_passages`.
    """
    spans = repeated_passages(docs, **options).groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("first_word", "words"))).alias("_spans"))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, texts, kept = batch.columns[:-1], batch.column("text").to_pylist(), np.ones(len(batch), bool)
            lengths = batch.column("n_chars").to_pylist() if "n_chars" in names else []
            for n in np.flatnonzero(batch.column("_spans").is_valid().to_numpy(zero_copy_only=False)):
                texts[n] = cut_words(texts[n], [(s["first_word"], s["words"]) for s in batch.column("_spans")[n].as_py()])
                kept[n] = bool(texts[n].strip(" \t\n\v\f\r"))
                if "n_chars" in names:
                    lengths[n] = len(texts[n])
            columns[names.index("text")] = pa.array(texts, batch.schema.field("text").type)
            if lengths:
                columns[names.index("n_chars")] = pa.array(lengths, batch.schema.field("n_chars").type)
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array(kept))

    marked = with_package(docs.join(spans, "doc_id", "left").select(*docs.columns, "_spans"))
    return marked.mapInArrow(run, docs.schema)
