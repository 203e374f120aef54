"""Planted passages inside longer lines are found whole.  All texts are made up."""

from __future__ import annotations

import random
import re

from affordability.llm import passages

DOCS = "doc_id long, text string, n_chars int, word string"
RNG = random.Random(21)
WORDS = ["".join(RNG.choices("abcdefghijklmnopé", k=RNG.randint(2, 9))) for _ in range(2000)]


def prose(count: int) -> list[str]:
    return RNG.choices(WORDS, k=count)


def found_shares(spark, length: int, change: int | None = None, gap: str = " ", count: int = 60) -> list[float]:
    """For copies of ``length`` words inside other text, the share of their words that is found."""
    rows, places = [], {}
    for n in range(count):
        copied = prose(length)
        rows.append((n, " ".join(prose(90) + copied + prose(90))))
        if change is not None:
            copied = copied[:change] + ["changed"] + copied[change + 1 :]
        before = prose(RNG.randint(40, 90))
        rows.append((1000 + n, gap.join(before + copied + prose(90))))
        places[1000 + n] = len(before)
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    shares = dict.fromkeys(places, 0.0)
    for r in passages.repeated_passages(table).collect():
        assert r["kept_doc_id"] == r["doc_id"] - 1000
        first = r["first_word"]
        begin, end = places[r["doc_id"]], places[r["doc_id"]] + length
        # Nothing but the copy is taken, save for a word or two that happen to be equal.
        assert first >= begin - 3 and first + r["words"] <= end + 3
        shares[r["doc_id"]] += (min(end, first + r["words"]) - max(begin, first)) / length
    return list(shares.values())


def test_words_are_cut_with_the_blanks_between_them():
    assert passages.cut_words(" a é  b\nc d ", [(1, 2), (4, 1)]) == " a \nc  "


def test_exact_copies_are_found_whole(spark):
    for length in (20, 25, 35, 80):
        assert min(found_shares(spark, length)) == 1
    assert min(found_shares(spark, 50, gap="  \n ")) == 1


def test_copies_with_a_changed_word_are_found_across_it(spark):
    shares = found_shares(spark, 60, change=30) + found_shares(spark, 60, change=12)
    assert sum(shares) >= 0.95 * len(shares)


def test_short_common_phrases_and_texts_that_repeat_themselves_stay(spark):
    phrase = prose(12)
    rows = [(n, " ".join(prose(60) + phrase + prose(60))) for n in range(40)] + [(100, "ha " * 5000), (101, "ho " * 5000), (102, None), (None, "x"), (103, " ".join(prose(50) * 2))]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)
    assert passages.repeated_passages(table).count() == 0
    kept = passages.remove_repeated_passages(table)
    assert kept.columns == table.columns and kept.count() == len(rows)


def test_whole_copies_go_and_the_first_document_stays(spark):
    text = "\n".join(" ".join(prose(30)) for _ in range(20))
    rows = [(n, text) for n in range(5, 60)] + [(100, "own words\n" + text + "\nmore own words")]
    kept = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(spark.createDataFrame([(*r, 1, "x") for r in rows], DOCS)).collect()}
    assert set(kept) == {5, 100} and kept[5] == text and re.sub(r"\s+", " ", kept[100]) == "own words more own words"
