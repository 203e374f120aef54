"""Very long inputs take time in proportion to their length.  All inputs are made up."""

from __future__ import annotations

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from affordability.llm import bpe, chat, page_text, queries, vector_tree

PAGES = {
    "inline elements in one paragraph": ("<p>" + "<b>x</b> " * 110_000, 1),
    "unfinished tags": ("a <b " * 200_000, 1),
    "list items without end tags": ("<ul>" + "<li>item text" * 77_000, 77_000),
    "table cells without end tags": ("<table>" + "<tr><td>a<td>b" * 70_000, 140_000),
    "declarations without an end": ("<! " * 330_000, 1),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages_of_a_megabyte(name):
    page, blocks = PAGES[name]
    begun = time.monotonic()
    found = page_text.blocks_of(page)
    assert len(found) == blocks and max(len(path) for path, _ in found) <= 4
    assert time.monotonic() - begun < 10


def test_nested_lists_keep_their_items():
    found = page_text.blocks_of("<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul>f")
    assert found == [(("ul", "li"), "a"), (("ul", "li", "ul", "li"), "b"), (("ul", "li", "ul", "li"), "c"), (("ul", "li"), "d"), (("ul", "li"), "e"), ((), "f")]


def test_a_word_of_a_megabyte_is_encoded():
    tokenizer = bpe.Tokenizer(queries.vocabulary())
    begun = time.monotonic()
    for text in ("ab" * 500_000, "漢字" * 150_000):
        ids = tokenizer.encode(text)
        assert tokenizer.decode(ids).replace(" ", "").removesuffix("</w>")
    assert time.monotonic() - begun < 60


def test_long_roles_and_roles_with_line_breaks_are_read_back(spark):
    roles = ["r" * 100_000, "\\#" * 50_000, "a\nb\\n\\\nc\\\\n", "\n", "\\"]
    nodes = spark.createDataFrame([(n, 1, None, 0.0, r, f"text {n}\n\\n") for n, r in enumerate(roles)], "tree long, node long, parent long, score double, role string, text string")
    found = chat.format_paths(nodes).select("tree", F.explode(chat.read_turns(F.col("formatted"))).alias("t")).select("tree", "t.*").collect()
    assert {tuple(r) for r in found} == {(n, r, f"text {n}\n\\n") for n, r in enumerate(roles)}


def test_queries_in_small_remote_groups_get_all_their_neighbours(spark):
    rng = np.random.default_rng(12)
    many = rng.normal(size=(4000, 6))
    remote = np.concatenate([np.eye(6)[n % 6] * (200 + 50 * n) * (-1) ** n + rng.normal(size=(3, 6)) for n in range(12)])
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(np.concatenate([many, remote]))]
    found = vector_tree.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), (F.col("vec_id") % 40 == 0) | (F.col("vec_id") >= 4000))
    counts = [r["count"] for r in found.groupBy("query_id").count().collect()]
    assert len(counts) == 100 + 36 and set(counts) == {20}
