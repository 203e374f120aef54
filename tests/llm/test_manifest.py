"""Merkle manifests against a plain tree.  All records are made up."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from affordability.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, place int, root string"


def levels_of(nodes: list[str]) -> list[list[str]]:
    found = [nodes]
    while len(nodes) > 1:
        nodes = [manifest.digest("".join(nodes[n : n + 16])) for n in range(0, len(nodes), 16)]
        found.append(nodes)
    return found


def plain_path(levels: list[list[str]], leaf: int) -> str:
    siblings = ""
    for level in levels[:-1]:
        run = leaf // 16 * 16
        siblings += "".join(d for n, d in enumerate(level[run : run + 16], run) if n != leaf)
        leaf //= 16
    return siblings


@pytest.mark.parametrize("levels", [1, 2, 3, 4])
def test_every_node_has_its_own_address_near_its_relatives(levels):
    where = manifest.addresses(levels)
    assert sorted(x for level in where for x in level) == list(range(sum(16**n for n in range(levels))))
    # The lowest two levels of a tall tree are runs of a parent and its 16 children.
    if levels == 4:
        assert all(where[3][16 * n : 16 * n + 16].tolist() == list(range(where[2][n] + 1, where[2][n] + 17)) for n in range(256))


@pytest.mark.parametrize("leaves", [1, 2, 16, 17, 256, 300, 4096])
def test_a_block_has_the_nodes_of_a_plain_tree(leaves):
    digests = [sha256(bytes([n % 251, n // 251])).hexdigest() for n in range(leaves)]
    height = manifest.height_of(leaves)
    nodes = manifest.build_block([bytes.fromhex(d) for d in digests], height)
    plain = levels_of(digests)
    runs = manifest.sibling_runs(nodes, height, leaves)
    assert runs == ["".join(level) for level in plain[:-1]] and nodes[:32].hex() == plain[-1][0]
    for n in {0, leaves // 2, leaves - 1}:
        path = list(manifest.path_of(runs, n))
        assert "".join(s for _, s in path) == plain_path(plain, n) and manifest.fold(digests[n], path) == plain[-1][0]


def test_proofs_of_odd_records_and_of_sources_larger_than_a_block(spark):
    odd = [(1, "A", "xx", None, 1), (2, None, None, None, None), (3, "", None, "b", 0), (3, "", None, "b", 0), (None, "é\n" * 50_000, "xx", "", 3), (7, "b", "xx", "=", 1)]
    many = [(100 + n, f"text {n}", "xx", "many", n) for n in range(manifest.BLOCK + 20)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in odd + many], DOCS)
    found = manifest.prove_records(manifest.build_manifest(docs, held=["doc_id", "source", "lang", "n_chars", F.lower("text")])).collect()

    fields = lambda r: "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r[0], r[3], r[2], r[4], r[1]))
    groups = {}
    for r in odd + many:
        groups.setdefault(r[3], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, s or ""))
    trees = {s: levels_of([d for _, d in sorted((r[0] is not None, r[0] or 0, manifest.digest(fields(r))) [1:] for r in groups[s])]) for s in order}
    top = levels_of([trees[s][-1][0] for s in order])
    wanted = []
    for s in order:
        for n, leaf in enumerate(trees[s][0]):
            siblings = plain_path(trees[s], n) + plain_path(top, order.index(s))
            wanted.append((leaf, trees[s][-1][0], top[-1][0], manifest.digest(siblings)))
    assert sorted(wanted) == sorted((r["leaf"], r["subroot"], r["root"], r["proof_sha256"]) for r in found)
    # Only the first text has a capital letter to lose.
    assert [r["doc_id"] for r in found if not r["verified"]] == [1]
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_an_empty_table_has_no_root(spark):
    empty = manifest.build_manifest(spark.createDataFrame([], DOCS))
    assert empty.root is None and manifest.prove_records(empty).count() == 0
