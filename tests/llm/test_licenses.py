"""License labels against a plain search.  All documents are made up."""

from __future__ import annotations

import random
import re

from affordability.llm import license_texts, licenses

DOCS = "doc_id long, text string, row int, words string"


def found_in(spark, texts):
    docs = spark.createDataFrame([(n, t, 1, "x") for n, t in enumerate(texts)], DOCS)
    return [r for r in sorted(licenses.find_licenses(docs).collect(), key=lambda r: r["doc_id"])]


def test_phrases_equal_a_plain_search(spark):
    rng = random.Random(2)
    pool = ["MIT", "license", "License,", "apache", "general", "public", "the", "é", "-", "\n", "mit-license", "漢字"]
    texts = [None, "", " \n", "mit license " * 40_000, *(" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(300))]
    for text, row in zip(texts, found_in(spark, texts)):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").replace("MIT", "mit").replace("License", "license"))
        hits = [(n, label) for label, phrase in licenses.PHRASES for n in range(len(words)) if words[n : n + len(phrase.split())] == phrase.split()]
        assert (row["n_words"], row["n_base"]) == (len(words), len(hits))
        assert (row["first_word"], row["last_word"]) == ((min(hits)[0], max(hits)[0]) if hits else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in hits}))


def test_license_texts_are_found_with_words_changed_added_and_left_out(spark):
    rng = random.Random(5)
    filler = lambda: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(100))
    texts, wanted = [], []
    for label, text in license_texts.TEMPLATES:
        words = text.split()
        if len(words) >= licenses.LOOSE_FROM:
            for at in range(9, len(words), 15):
                words[at] = rng.choice(["", "changed", words[at] + " added"])
        texts.append(f"{filler()} {' '.join(words)} {filler()}")
        wanted.append(label)
    for label, row in zip(wanted, found_in(spark, texts)):
        assert label in row["labels"].split(",") and 0.8 <= row["score"] <= 1


def test_parts_of_license_texts_are_no_license(spark):
    texts = ["you may not use this file", "the rights to use, copy, modify, merge and read", "Licensed under CC BY 9.0", "the software is provided as is", "all rights are reserved"]
    assert [(r["labels"], r["score"]) for r in found_in(spark, texts)] == [("", 0.0)] * len(texts)
    assert found_in(spark, []) == []
