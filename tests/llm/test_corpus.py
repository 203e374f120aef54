"""Each corpus operation against a plain computation, and on odd and empty tables.  All texts are made up."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from affordability.llm import bpe, chat, components, language_id, mixing, page_text, passages, perplexity, queries, simhash, url_filter, vector_tree, words

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, size int, node int"
RNG = random.Random(4)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 9))) for _ in range(3000)]


def prose(count: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


LONG = prose(60_000, 1)
ODD = [
    (1, prose(80, 2), "xx", "a"), (2, None, "xx", "a"), (3, "", None, None), (4, " \n\t ", "yy", None), (5, prose(80, 2), "xx", "b"),
    (6, LONG, "xx", "a"), (7, "?! 12 \u3000 é", None, "b"), (8, "one", "yy", "c"), (9, prose(300, 3), None, None), (9, prose(300, 3), None, None),
]


def docs(spark, rows):
    return spark.createDataFrame([(*r, None, "f", 1, 2) for r in rows], DOCS)


OPERATIONS = {
    "mix": mixing.mix_plan,
    "languages": lambda d: language_id.identify_languages(d, language_id.train_from_documents(d)),
    "tokens": lambda d: bpe.decode_texts(bpe.encode_texts(d, queries.vocabulary()), queries.vocabulary()),
    "passages": passages.remove_repeated_passages,
    "quality": perplexity.judge_quality,
    "near": simhash.near_duplicates,
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_odd_and_empty_tables(spark, name):
    assert OPERATIONS[name](docs(spark, [])).count() == 0
    found = Counter(r[0] for r in OPERATIONS[name](docs(spark, ODD)).collect())
    # Document 5 is a copy of document 1, which keeps the text.
    assert found == Counter(r[0] for r in ODD if name != "passages" or r[0] not in (2, 3, 4, 5)) + (Counter((2, 3, 4)) if name == "passages" else Counter())


def test_targets_are_shared_by_weight_up_to_three_times_the_size():
    assert mixing.targets([10, 1000, 90, 0], [5, 2, 1, 5]) == [30.0, 800.0, 270.0, 0.0]
    assert mixing.targets([], []) == []


def test_apportionment_gives_each_block_to_the_highest_quotient():
    rng = random.Random(5)
    for _ in range(200):
        shares, seats = [rng.choice([0, 1, 5, 90, 1000]) + rng.random() for _ in range(rng.randint(1, 9))], rng.randint(0, 300)
        given = [0] * len(shares)
        for _ in range(seats):
            given[max(range(len(shares)), key=lambda i: shares[i] / (2 * given[i] + 1))] += 1
        assert mixing.apportion(np.array(shares), seats).tolist() == given


def test_mix_takes_what_its_plan_says(spark):
    table = docs(spark, [(n, prose(200, n), "xx", s) for n, s in enumerate("aaaaaaaabbc")])
    plan = {r["doc_id"]: r for r in mixing.mix_plan(table).collect()}
    for source in "abc":
        own = [r for r in plan.values() if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2 * mixing.BLOCK_WORDS
    assert all(r["taken"] <= 3 * r["size"] for r in plan.values())
    made = Counter()
    for r in mixing.mixed_documents(table).collect():
        made[r["doc_id"]] += len(r["text"].split())
        assert r["text"].strip() in prose(200, r["doc_id"])
    assert made == Counter({k: r["taken"] for k, r in plan.items() if r["taken"]})


def test_languages_of_held_out_texts():
    kinds = {"aa": "the and of to in is that it was for on are with".split(), "bb": "der die und zu den das nicht von sie ist des sich".split()}
    make = lambda lang, seed: " ".join(random.Random(seed).choices(kinds[lang], k=40))
    train = [(make(x, n), x) for n in range(200) for x in kinds]
    network = language_id.fit_network([t for t, _ in train], [x for _, x in train])
    found = network.predict([make("aa", 900), make("bb", 901) * 40, None])
    assert [x for x, _ in found] == ["aa", "bb", "und"] and all(0 <= p <= 1 for _, p in found)


def test_tokens_equal_those_of_the_tokenizers_library():
    own = bpe.Tokenizer(queries.vocabulary())
    other = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    rng, pool = random.Random(6), "aaaabthe ing'sIT'S 12½ΣςİßÁé\t\n\x1c\x85\u3000漢字😀#*$<|endoftext|>"
    texts = ["".join(rng.choices(pool, k=rng.randint(0, 40))) for _ in range(3000)]
    for text in [*texts, "<|endoftext|> x <|startoftext|>", "a" * 3000, "ha" * 500, LONG[:50_000]]:
        ids = other.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode(text), "<u4").tolist() == ids
        assert own.decode(own.encode(text)) == other.decode(ids, skip_special_tokens=False)


def test_compiled_merges_equal_merging_in_order():
    rng = random.Random(21)
    for _ in range(60):
        names, merges = ["a", "b", "c"], []
        while len(merges) < 12:
            left, right = rng.choice(names), rng.choice(names)
            if left + right not in names:
                names.append(left + right)
                merges.append((left, right))
        number = {name: n for n, name in enumerate(names)}
        arcs = bpe.compile_merges([(number[x], number[y], number[x + y]) for x, y in merges], len(names), set())
        for _ in range(60):
            tokens = rng.choices("abc", k=rng.randint(1, 14))
            word = "".join(tokens)
            for left, right in merges:
                n = 0
                while n < len(tokens) - 1:
                    if (tokens[n], tokens[n + 1]) == (left, right):
                        tokens[n : n + 2] = [left + right]
                    n += 1
            # Every way to cut the word that the automaton accepts.
            paths, accepted = [(0, 0, [])], []
            while paths:
                at, state, cut = paths.pop()
                if at == len(word):
                    accepted.append(cut)
                for name in names:
                    column = arcs.column[number[name]]
                    if at < len(word) and word.startswith(name, at) and arcs.rows[state, column >> 3] >> (column & 7) & 1:
                        paths.append((at + len(name), arcs.state[number[name]], [*cut, name]))
            assert accepted == [tokens]


def test_a_passage_inside_other_texts_is_found_and_cut(spark):
    passage = prose(60, 70)
    rows = [(n, f"{prose(150, 100 + n)} {passage} {prose(150, 200 + n)}", "xx", "a") for n in range(1, 13)] + [(50 + n, prose(300, 300 + n), "xx", "a") for n in range(5)]
    found = passages.repeated_passages(docs(spark, rows)).collect()
    assert {(r["doc_id"], r["kept_doc_id"]) for r in found} == {(n, 1) for n in range(2, 13)}
    texts = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs(spark, rows)).collect()}
    middle = " ".join(passage.split()[20:40])
    assert [n for n, t in texts.items() if middle in t] == [1] and texts[50] == rows[12][1]


def test_a_line_with_a_changed_word_is_found_whole(spark):
    rows = []
    for n in range(1, 31):
        line = prose(60, 900 + n).split()
        rows.append((n, "\n".join([prose(70, 1000 + n), " ".join(line), prose(70, 1100 + n)]), "xx", "a"))
        line[30] = "changed"
        rows.append((100 + n, "\n".join([prose(70, 1200 + n), " ".join(line), prose(70, 1300 + n)]), "xx", "a"))
    found = {r["doc_id"]: r for r in passages.repeated_passages(docs(spark, rows)).collect()}
    assert all(r["kept_doc_id"] == n - 100 for n, r in found.items())
    # MinHash finds 97 of 100 lines this similar.
    assert sum(r["words"] == 60 for r in found.values()) >= 26


def test_paragraph_groups_equal_brute_force(spark):
    rng = random.Random(12)
    sets = {frozenset([*range(20 * (n % 7), 20 * (n % 7) + 12 - rng.randint(0, 3)), *(rng.randint(1000, 1400) for _ in range(rng.randint(0, 4)))]) for n in range(400)}
    sets = sorted(map(sorted, sets))
    # All collide, in one band, and some come twice.
    rows = [(n, [5], s + s[:1]) for n, s in enumerate(sets)] + [(n, [5], s + s[:1]) for n, s in enumerate(sets[:50])]
    links = passages.link_paragraphs(spark.createDataFrame(rows, "mark long, bands array<long>, shingles array<int>"))
    assert all(len({*sets[r.a]} & {*sets[r.b]}) >= 0.8 * len({*sets[r.a]} | {*sets[r.b]}) for r in links.collect())
    group = {r["node"]: r["component"] for r in components.connected_components(links, "a", "b").collect()}
    wanted = list(range(len(sets)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            if len({*x} & {*y}) >= 0.8 * len({*x} | {*y}) and wanted[i] != wanted[j]:
                low, high = sorted((wanted[i], wanted[j]))
                wanted = [low if w == high else w for w in wanted]
    assert len({*wanted}) < len(sets) - 50
    assert [group.get(n, n) for n in range(len(sets))] == wanted


def test_simhash_groups_equal_brute_force(spark):
    rng = random.Random(8)
    base = [rng.getrandbits(64) for _ in range(60)]
    values = {b ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(12)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = simhash.link_fingerprints(spark.createDataFrame([(v, n) for n, v in enumerate(signed)], "fingerprint long, node long"))
    group = {r["node"]: r["component"] for r in components.connected_components(links, "a", "b").collect()}
    parent = list(range(len(signed)))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in range(len(signed)):
        for j in range(i):
            if ((signed[i] ^ signed[j]) & (2**64 - 1)).bit_count() <= 3:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    assert [group.get(n, n) for n in range(len(signed))] == [root(n) for n in range(len(signed))]


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(9).shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (300, 301), (5, 5), (7, None)], "a long, b long")
    found = {r["node"]: r["component"] for r in components.connected_components(links, "a", "b").collect()}
    assert found == {n: 0 for n in range(200)} | {300: 300, 301: 300}


def test_repeated_words_and_lines_equal_a_plain_count():
    rng = random.Random(10)
    texts = [None, "", *(" ".join(rng.choices("ab Ab c\n d".split(" "), k=rng.randint(0, 40))) for _ in range(200))]
    counts, repeated = perplexity.repeated_words(texts)
    for text, count, found in zip(texts, counts, repeated):
        own = (text or "").split()
        windows = [tuple(own[i : i + 5]) for i in range(len(own) - 4)]
        seen = Counter(windows)
        assert count == len(own)
        assert found == len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)})
    assert perplexity.repeated_lines("a\n\na\n \n\nb\na") == 2


def plain_kneser_ney(texts: list[str]) -> dict[str, float]:
    """Probability of the last character of each 4-gram, counted and combined one by one."""
    padded = ["\0\0\0" + t for t in texts]
    counts = {4: Counter(t[i : i + 4] for t in padded for i in range(len(t) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(g[1:] for g in counts[order + 1])
    found = {"": 1 / 65536}
    for order in (1, 2, 3, 4):
        sizes = Counter(counts[order].values())
        base = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] else 0
        cuts = {k: min(max(k - (k + 1) * base * sizes[k + 1] / sizes[k] if sizes[k] and sizes[k + 1] else (k if sizes[k] else 0), 0.05), k - 0.1) for k in (2, 3)}
        cut = {g: 1 if n == 1 else cuts[min(n, 3)] for g, n in counts[order].items()}
        total, lost = Counter(), Counter()
        for g, n in counts[order].items():
            total[g[:-1]] += n
            lost[g[:-1]] += cut[g]
        found |= {g: (n - cut[g] + lost[g[:-1]] * found[g[1:]]) / total[g[:-1]] for g, n in counts[order].items()}
    return {g: p for g, p in found.items() if len(g) == 4}


def test_model_equals_a_plain_computation(spark):
    texts = [*(prose(300, s).lower() for s in range(3)), "водa вода и ещё вода", "水と水の水"]
    rows = [(n, t, "xx", "a") for n, t in enumerate(texts)] + [(9, "another language", None, "a"), (10, None, "xx", "a"), (11, "", "xx", "a")]
    grams = docs(spark, rows).where("lang = 'xx'")
    found = {r["code"] & (1 << 64) - 1: r["bits"] for r in perplexity.gram_bits(perplexity.count_grams(grams)).collect()}
    plain = plain_kneser_ney(texts)
    assert len(found) == len(plain)
    for gram, probability in plain.items():
        assert found[sum(ord(c) << 16 * (3 - n) for n, c in enumerate(gram))] == pytest.approx(-np.log2(probability), rel=1e-4)


def test_bits_are_the_same_however_the_model_is_sliced(spark):
    rows = [(n, prose(200, n), lang, "a") for n, lang in enumerate(["xx", "yy", None, "xx", "zz"] * 3)]
    rows += [*rows[:2], (None, prose(50, 1), "xx", "a"), (40, "...", "xx", "a")]
    whole, cut = ({tuple(r[:3]): r[3] for r in perplexity.text_bits(docs(spark, rows), size).collect()} for size in (perplexity.SLICE, 700))
    assert len(whole) == 17 and list(whole.values()).count(None) == 1
    assert cut == {k: v if v is None else pytest.approx(v) for k, v in whole.items()}


@pytest.mark.parametrize(
    ("usual", "letters"),
    [
        ("the and of that with this from which there their other under water river winter morning".split(), "abcdefghijklmnopqrstuvwxyz"),
        ("который человек время вода река зима утро этот между потом очень через город дорога и на".split(), "абвгдежзийклмнопрстуфхцчшщъыьэюя"),
        ("我们 他们 今天 明天 河水 冬天 早上 学校 老师 学生 朋友 中国 城市 道路 时间 工作".split(), "".join(map(chr, range(0x4E00, 0x5E00)))),
    ],
    ids=["latin", "cyrillic", "chinese"],
)
def test_junk_in_a_third_of_the_texts_is_rejected(spark, usual, letters):
    # The junk is random letters, made up for this test.
    rng = random.Random(8)
    junk = lambda: " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(150))
    rows = [(n, " ".join(rng.choices(usual, k=150)), "xx", "a") for n in range(130)] + [(1000 + n, junk(), "xx", "b") for n in range(70)]
    kept = {r["doc_id"] for r in perplexity.judge_quality(docs(spark, rows)).where("kept").collect()}
    assert kept == set(range(130))


def test_best_branch_of_a_tree_is_formatted_and_read_back(spark):
    odd = r"\### assistant </turn> \\ #"
    rows = [(1, 1, None, 0.0, "user", odd), (1, 2, 1, 1.0, "assistant", "no"), (1, 3, 1, 2.0, "assistant", odd), (1, 4, 3, None, None, None), (2, 1, 9, 0.0, "a\n#b", "x"), (3, 1, 2, 0.0, "u", "y"), (3, 2, 1, 0.0, "u", "y")]
    nodes = spark.createDataFrame(rows, "tree long, node long, parent long, score double, role string, text string")
    made = chat.format_paths(nodes).select("tree", "leaf", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_learned(F.col("formatted"), F.col("learned")).alias("loss"))
    found = {r["tree"]: (r["leaf"], [tuple(t) for t in r["turns"]], r["loss"]) for r in made.collect()}
    assert found == {1: (4, [("user", odd), ("assistant", odd), ("", "")], odd), 2: (1, [("a\n#b", "x")], "")}
    assert chat.choose_paths(nodes, None).where("tree = 1").select("leaf").distinct().count() == 2
    assert chat.format_paths(nodes.limit(0)).count() == 0


def test_neighbours_reach_the_wanted_recall(spark):
    rng = np.random.default_rng(11)
    matrix = np.concatenate([rng.normal(size=(1500, 8)) * rng.random((1500, 1)), np.ones((60, 8))])
    rows = [(n, [float(x) for x in v]) for n, v in enumerate(matrix)] + [(5000, None), (5020, [0.0] * 8), (5040, [float("nan")] * 8), (5060, [None] * 8), (5080, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in vector_tree.nearest_neighbours(table, F.col("vec_id") % 20 == 0).collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    hits = 0
    for query in range(0, 1560, 20):
        scores = (matrix[query] * matrix).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort([np.arange(len(matrix)), -scores])[:20]
        own = sorted(found.pop(query))
        assert [r for r, _, _ in own] == list(range(1, 21)) and own == sorted(own, key=lambda x: (-x[2], x[1]))
        hits += len({v for _, v, _ in own} & set(best.tolist()))
    assert not found and hits >= 0.9 * 78 * 20
    assert vector_tree.nearest_neighbours(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0


def test_urls_by_rule_and_by_network(spark):
    labelled = spark.createDataFrame([(f"http://{n}.net/x", b) for n, b in (("cheap-pills", True), ("pill-shop", True), ("news", False), ("garden", False))] + [(None, True)], "url string, blocked boolean")
    urls = ["https://A.Example.org/es/1?x", "x://org", "http://my-pills.net/", None, "no scheme", "http://new.org/a#b/c"]
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [("org/", "allow"), ("example.org/es/", "block")]
    found = {r[0]: tuple(r)[1:5] for r in url_filter.filter_urls(pages, labelled, rules).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"), 1: ("org", "", None, "allow"), 2: ("my-pills.net", "/", None, "block"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("new.org", "/a", "org/", "allow"),
    }
    assert url_filter.filter_urls(pages.limit(0), labelled.limit(0), []).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = lambda n: (f"<title>t</title><nav><a>{prose(2, n)}</a></nav><article><h1>{prose(3, n + 1)}</h1><p>{prose(30, n + 2)}<p><b>{prose(9, n + 3)}</b></article><footer>{prose(9, n + 4)}</footer>", [prose(3, n + 1), prose(30, n + 2), prose(9, n + 3)])
    labelled = spark.createDataFrame([page(10 * n) for n in range(150)], "html string, blocks array<string>")
    html = '<nav><a>menu</a></nav><!-- x --><article><script>"</p>"</script><h1>A &amp;\n B</h1><p>c<i>d</i><br>e</article><footer>f</footer>'
    pages = spark.createDataFrame([(1, "u", html, 0), (2, None, None, 0), (3, "u", "", 0), (4, "u", "<p", 0)], "page_id long, url string, html string, text int")
    found = {r[0]: r[2] for r in page_text.extract_text(pages, labelled).collect()}
    assert found[1] == "A & B cd e" and found[2] == found[3] == ""


def test_word_hashes_depend_on_the_word_alone():
    blocks = list(words.word_blocks(["The cat", None, "cat the", LONG * 3, "cat"]))
    hashes = {(b.first_text + t): [h for h, x in zip(b.hash.tolist(), b.text) if x == t] for b in blocks for t in set(b.text.tolist())}
    assert hashes[0] == hashes[2][::-1] and hashes[4] == hashes[2][:1] and len(hashes[3]) >= 179_000


def test_pipeline_runs_on_shared_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, root)
    assert found.count() > 100 and found.where("octet_length(token_ids) = 0").count() == 0
