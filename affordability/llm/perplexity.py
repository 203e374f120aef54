"""Quality rules: repetition and language-specific bands of character n-gram perplexity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affordability.llm.tables import stored, with_package
from affordability.llm.words import mixed, shingle_hashes, word_blocks

ORDER = 4
#: Bits of a character in an n-gram's code.
BITS = 16
#: Characters beyond 16 bits share the codes of the private-use area.
PRIVATE, PRIVATE_CODES = 0xE000, 6400
#: N-grams in one sorted hash array, 12 bytes each, and characters looked up at once.
SLICE = 4_000_000
PIECE = 1_000_000
SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
MIN_WORDS, WINDOW_WORDS, MAX_REPEATED = 10, 5, 20
#: Widths of the middle half of a language's usual log perplexities that the band adds on either side.
SPREAD = 7.0
#: The middle half counts as at least this share of the perplexity's logarithm, however alike the texts are.
LEAST_WIDTH = 0.02


def _folded() -> np.ndarray:
    """The code of each character: digits are alike, and so is white space."""
    table = np.arange(1 << BITS, dtype=np.uint64)
    table[48:58] = 48
    table[[ord(c) for c in BLANKS]] = 32
    return table


def _word_parts() -> np.ndarray:
    """1 for letters and digits, 2 for those of scripts without spaces, where each counts as a word."""
    table = np.array([chr(c).isalnum() for c in range(1 << BITS)], np.uint8)
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF)):
        table[first : last + 1] *= 2
    return table


FOLDED, WORD_PARTS = _folded(), _word_parts()


def gram_codes(text: str) -> Iterator[np.ndarray]:
    """The n-gram that ends at each character of the text, piece by piece; zeros stand before its start."""
    text = text.lower()
    for at in range(0, len(text), PIECE):
        before = text[max(0, at - ORDER + 1) : at]
        points = np.frombuffer((before + text[at : at + PIECE]).encode("utf-32-le", "replace"), "<u4")
        points = np.where(points >> BITS, PRIVATE + points % PRIVATE_CODES, points)
        kinds = np.concatenate([np.zeros(ORDER - 1 - len(before), np.uint64), FOLDED[points]])
        codes = kinds[ORDER - 1 :].copy()
        for back in range(1, ORDER):
            codes |= kinds[ORDER - 1 - back : len(kinds) - back] << np.uint64(BITS * back)
        yield codes.view(np.int64)


def language_key() -> Column:
    """A number for the column ``lang``; rows without a language have one too."""
    return F.xxhash64(F.col("lang").cast("string"))


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each language has each n-gram in all its documents: ``language``, ``code``, ``n``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted(language: int, held: list[np.ndarray]) -> pa.RecordBatch:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), language)), pa.array(codes), pa.array(n)], ["language", "code", "n"])

        for batch in batches:
            held: dict[int, list[np.ndarray]] = {}
            size = 0
            for language, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                for codes in gram_codes(text.as_py()):
                    held.setdefault(language, []).append(codes)
                    size += len(codes)
                    if size >= PIECE:
                        yield from map(counted, held, held.values())
                        held, size = {}, 0
            yield from map(counted, held, held.values())

    texts = with_package(docs).where("text is not null and text != ''").select(language_key().alias("language"), F.col("text").cast("string"))
    return texts.mapInArrow(run, "language long, code long, n long").groupBy("language", "code").agg(F.sum("n").alias("n"))


def _last(order: int) -> Column:
    """The last ``order`` characters of an n-gram."""
    return F.col("code").bitwiseAND(F.lit((1 << BITS * order) - 1)) if order < ORDER else F.col("code")


def gram_bits(counts: DataFrame) -> DataFrame:
    """``bits`` of each counted n-gram: -log2 of the modified Kneser-Ney probability of its last character.

    An order's n-grams seen twice, or three times and more, lose the usual
    discounts.  Those seen once lose all: their one sighting lies in the text
    that is to be judged, which must not vouch for itself.  What they lose goes
    to the next lower order, which counts the different characters before an
    n-gram, and at last to all characters alike.
    """
    levels = [counts]
    for order in range(ORDER - 1, 0, -1):
        levels.append(levels[-1].select("language", _last(order).alias("code")).groupBy("language", "code").agg(F.count("*").alias("n")))
    found = None
    for order, level in enumerate(reversed(levels), 1):
        seen = [F.count(F.when(F.col("n") == k, 1)) for k in (1, 2, 3, 4)]
        base = F.coalesce(F.try_divide(seen[0], seen[0] + 2 * seen[1]), F.lit(0.0))
        cuts = [F.coalesce(k - (k + 1) * base * F.try_divide(seen[k], seen[k - 1]), F.lit(0.0)) for k in (2, 3)]
        cuts = level.groupBy("language").agg(*(F.greatest(F.lit(0.05), F.least(c, F.lit(k - 0.1))).alias(f"cut{k}") for k, c in zip((2, 3), cuts)))
        cut = F.when(F.col("n") == 1, 1.0).when(F.col("n") == 2, F.col("cut2")).otherwise(F.col("cut3"))
        context = Window.partitionBy("language", "context")
        level = level.join(F.broadcast(cuts), "language").withColumn("cut", cut).withColumn("context", F.shiftrightunsigned(_last(order), BITS))
        total = F.sum("n").over(context)
        level = level.select("language", "code", ((F.col("n") - F.col("cut")) / total).alias("share"), (F.sum("cut").over(context) / total).alias("rest"))
        if found is None:
            lower = F.lit(1 / (1 << BITS))
        else:
            level = level.withColumn("ending", _last(order - 1)).join(found, ["language", "ending"])
            lower = F.col("lower")
        found = level.select("language", F.col("code").alias("ending"), (F.col("share") + F.col("rest") * lower).alias("lower"))
    return found.select("language", F.col("ending").alias("code"), (-F.log2("lower")).cast("float").alias("bits"))


@dataclass
class GramArray:
    """One slice of the model: hashes of n-grams in order, and the bits of each."""

    keys: np.ndarray
    bits: np.ndarray

    def word_bits(self, language: int, text: str) -> float | None:
        """Bits of the text's n-grams that lie in this slice, for each word of the text; null if it has none."""
        total, words = 0.0, 0
        for codes in gram_codes(text):
            codes, n = np.unique(codes, return_counts=True)
            wanted = gram_hashes(np.int64(language), codes)
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            total += float((self.bits[at] * n)[self.keys[at] == wanted].sum(dtype=np.float64))
            own, before = WORD_PARTS[codes & 0xFFFF], WORD_PARTS[codes >> BITS & 0xFFFF]
            words += int(n[(own == 2) | (own > before)].sum())
        return total / words if words else None


def gram_hashes(language: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return mixed(mixed(codes.view(np.uint64)) ^ np.asarray(language).view(np.uint64))


def slices_of(model: DataFrame, size: int = SLICE) -> list[tuple[list[int], int, int]]:
    """Cut the model into parts of about ``size`` n-grams: languages, part and number of parts.

    Small languages share a slice; a large one is split by hash range, so that a
    text is looked up in its own language's slices only.
    """
    found, together, held = [], [], 0
    for language, n in model.groupBy("language").count().orderBy("count", "language").collect():
        if n > size:
            parts = -(-n // size)
            found += [([language], part, parts) for part in range(parts)]
            continue
        if held + n > size:
            found.append((together, 0, 1))
            together, held = [], 0
        together.append(language)
        held += n
    return found + ([(together, 0, 1)] if together else [])


#: Tells different texts apart; none of it is ever null.
TEXT_KEY = ["language", "text_key", "doc_key"]


def text_bits(docs: DataFrame, size: int = SLICE) -> DataFrame:
    """``bits`` of each different text: log2 of its perplexity per word by its language's model.

    The model is counted from all documents and grows with them.  It is held in
    sorted hash arrays of bounded size, and the texts pass one array at a time.
    """
    model = stored(gram_bits(stored(count_grams(docs))))
    texts = with_package(docs).where("text is not null and text != ''").select(*_text_key(), F.col("text").cast("string"))
    sums = []
    for languages, part, parts in slices_of(model, size):
        spot = F.floor(F.pmod(F.xxhash64("code"), F.lit(1 << 30)) * parts / (1 << 30))
        rows = model.where(F.col("language").isin(languages) & (spot == part)).toArrow()
        keys = gram_hashes(rows["language"].to_numpy(), rows["code"].to_numpy())
        order = np.argsort(keys)
        shared = docs.sparkSession.sparkContext.broadcast(GramArray(keys[order], rows["bits"].to_numpy()[order]))
        own = texts.where(F.col("language").isin(languages)).mapInArrow(_summed(shared), "language long, text_key long, doc_key long, bits double")
        sums.append(stored(own.groupBy(*TEXT_KEY).agg(F.max("bits").alias("bits"))))
        shared.unpersist()
    if not sums:
        return texts.select(*TEXT_KEY, F.lit(None).cast("double").alias("bits"))
    return reduce(DataFrame.unionAll, sums).groupBy(*TEXT_KEY).agg(F.sum("bits").alias("bits"))


def _text_key() -> list[Column]:
    return [language_key().alias("language"), F.xxhash64(F.col("text").cast("string")).alias("text_key"), F.xxhash64("doc_id").alias("doc_key")]


def _summed(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [shared.value.word_bits(x, t.as_py()) for x, t in zip(batch.column(0).to_pylist(), batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(bits, pa.float64())], [*TEXT_KEY, "bits"])

    return run


def repeated_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, its words, and those in windows of five words that it has twice or more."""
    words, repeated = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for block in word_blocks(texts, fold_case=False):
        size = len(block.hash)
        if not size:
            continue
        number = block.first_text + block.text
        words += np.bincount(number, minlength=len(texts))
        if size < WINDOW_WORDS:
            continue
        last = size - WINDOW_WORDS + 1
        inside = np.flatnonzero(block.text[:last] == block.text[WINDOW_WORDS - 1 :])
        if not len(inside):
            continue
        keys = mixed(shingle_hashes(block.hash, WINDOW_WORDS)[inside] + block.text[inside].astype(np.uint64))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = np.zeros(len(keys), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = True
        steps = np.zeros(size + 1, np.int64)
        starts = inside[twice]
        steps[starts] += 1
        steps[starts + WINDOW_WORDS] -= 1
        repeated += np.bincount(number[np.cumsum(steps[:-1]) > 0], minlength=len(texts))
    return words, repeated


def repeated_lines(text: str) -> int:
    """Lines with a word that are equal to an earlier line."""
    lines = text.split("\n")
    if len(lines) == 1 or len(set(lines)) == len(lines):
        return 0
    lines = [x for x in lines if x.strip(BLANKS)]
    return len(lines) - len(set(lines))


MEASURES = "language long, text_key long, doc_key long, doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def measure(docs: DataFrame) -> DataFrame:
    """Counts of words, characters and repetitions in every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column(5).to_pylist()
                words, repeated = repeated_words(texts)
                texts = [t or "" for t in texts]
                chars = [len(t) - sum(map(t.count, BLANKS)) for t in texts]
                symbols = [sum(map(t.count, SYMBOLS)) for t in texts]
                columns = [words, chars, symbols, [repeated_lines(t) for t in texts], repeated]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:5], *(pa.array(c, pa.int64()) for c in columns)],
                    [x.split()[0] for x in MEASURES.split(", ")],
                )

    chosen = with_package(docs).select(*_text_key(), F.col("doc_id").cast("long"), F.col("lang").cast("string"), F.col("text").cast("string"))
    return chosen.mapInArrow(run, MEASURES)


def base_failed() -> Column:
    """Too short, or too many words in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def judge_quality(docs: DataFrame, spread: float = SPREAD) -> DataFrame:
    """The measures of every document with ``base_failed``, ``low``, ``high`` and ``kept``.

    A language's band runs from the lower to the upper quartile of its usual
    ``bits`` (log2 of the perplexity), widened on both sides by ``spread`` times
    the distance between them.  Usual are those in or near the shortest range
    that holds half of all documents that pass the base rules, so junk does not
    widen the band while it is clearly less than half.
    Documents outside are not kept, nor are those without a word.  Documents
    without a language form a group of their own.  A null or empty text fails
    the base rules.  Rows are judged one by one, so repeated rows get equal
    verdicts; ``doc_id``, ``text`` and ``lang`` are the only columns read.
    """
    counted = measure(docs).withColumn("base_failed", base_failed())
    found = stored(counted.join(text_bits(docs), TEXT_KEY, "left").drop("text_key", "doc_key"))
    passed = found.where("not base_failed")
    ranks = passed.groupBy("language").agg(F.percentile_approx("bits", [n / 100 for n in range(101)], 10_000).alias("q"))
    halves = F.transform(F.sequence(F.lit(0), F.lit(50)), lambda i: F.struct((F.get("q", i + 50) - F.get("q", i)).alias("width"), F.get("q", i).alias("low")))
    half = ranks.select("language", F.array_min(halves).alias("half")).select("language", F.col("half.low").alias("from"), _width(F.col("half.width"), F.col("half.low")).alias("width"))
    near = F.col("bits").between(F.col("from") - F.col("width"), F.col("from") + 2 * F.col("width"))
    usual = passed.join(F.broadcast(half), "language").where(near)
    quartiles = usual.groupBy("language").agg(F.percentile_approx("bits", [0.25, 0.75], 10_000).alias("q"))
    width = _width(F.col("q")[1] - F.col("q")[0], F.col("q")[0]) * spread
    bands = stored(quartiles.select("language", (F.col("q")[0] - width).alias("low"), (F.col("q")[1] + width).alias("high")))
    joined = found.join(F.broadcast(bands), "language", "left").drop("language")
    return joined.withColumn("kept", F.coalesce(~F.col("base_failed") & F.col("bits").between(F.col("low"), F.col("high")), F.lit(False)))


def _width(width: Column, level: Column) -> Column:
    return F.greatest(width, level * LEAST_WIDTH)
