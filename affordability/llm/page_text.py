"""Main text of web pages: a recurrent network labels every block of a page."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.llm.tables import with_package

#: Rows of the hashed tables, size of a block's vector, and of each direction's state.
PATH_ROWS, WORD_ROWS, VECTOR, STATE = 1024, 2048, 12, 12
MAX_LABELLED = 5_000
#: Added to a block's number of words, so that a few chance words don't decide.
EXTRA_WORDS = 8

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|svg)\b[^<>]*>.*?(?:</\1\s*>|\Z)|<[!?][^<>]*>"
    r"|<(/?)([a-zA-Z][^\s/<>]*)((?:\"[^\"]*\"|'[^']*'|[^'\"<>])*)>",
    re.S | re.I,
)
NAMES = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements that don't end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose end tag may be left out before one of the same kind, unless one of the containers is open in between.
IMPLIED_ENDS = {
    **dict.fromkeys(["li"], ({"li"}, {"ul", "ol", "menu"})), **dict.fromkeys(["dt", "dd"], ({"dt", "dd"}, {"dl"})),
    **dict.fromkeys(["td", "th"], ({"td", "th"}, {"table"})), "tr": ({"tr", "td", "th"}, {"table"}), "option": ({"option"}, {"select"}),
}
BLOCK_IN_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


def blocks_of(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's blocks of text in order, each with the names on its path.

    A block is the text between two tags that aren't inline ones, with
    character references decoded and white space turned into one space.  The
    path has the open elements' tags and the words of their classes, ids and
    roles, and the inline elements in which the block begins.
    """
    found: list[tuple[tuple[str, ...], str]] = []
    open_tags: list[tuple[str, tuple[str, ...]]] = []
    text: list[str] = []
    path: tuple[str, ...] = ()
    at, blank = 0, True

    def close_block() -> None:
        nonlocal blank
        blank = True
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                found.append((path, joined))
            text.clear()

    def add(part: str) -> None:
        nonlocal path, blank
        if part:
            if blank and not part.isspace():
                path = tuple(name for _, names in open_tags for name in names)
                blank = False
            text.append(part)

    for tag in MARKUP.finditer(page):
        add(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
            continue
        if name not in INLINE:
            close_block()
        if tag[2]:
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] == name:
                    del open_tags[depth:]
                    break
                if name in INLINE and open_tags[depth][0] not in INLINE:
                    break
            continue
        if name in BLOCK_IN_P and any(t == "p" for t, _ in open_tags):
            del open_tags[max(i for i, (t, _) in enumerate(open_tags) if t == "p") :]
        if name in IMPLIED_ENDS:
            ended, containers = IMPLIED_ENDS[name]
            for depth in range(len(open_tags) - 1, -1, -1):
                if open_tags[depth][0] in containers:
                    break
                if open_tags[depth][0] in ended:
                    del open_tags[depth:]
        if name not in VOID:
            words = [w.lower() for groups in NAMES.findall(tag[4]) for w in "".join(groups).split()] if tag[4] else []
            open_tags.append((name, (name, *(f".{w}" for w in words))))
    add(page[at:])
    close_block()
    return found


_rows: dict[str, int] = {}


def _row(name: str, size: int) -> int:
    if len(_rows) > 200_000:
        _rows.clear()
    found = _rows.get(name)
    if found is None:
        found = _rows[name] = zlib.crc32(name.encode("utf-8", "surrogatepass"))
    return found % size


def _means(sets: list[list[int]], table: np.ndarray, extra: int = 0) -> np.ndarray:
    """Mean of each set's rows of a table, with ``extra`` rows of zeros."""
    sizes = np.array([len(s) for s in sets])
    flat = np.fromiter((x for s in sets for x in s), np.int64, sizes.sum())
    return np.add.reduceat(table[flat], np.concatenate([[0], np.cumsum(sizes)[:-1]]), axis=0) / (sizes + extra)[:, None]


def rows_of(blocks: list[tuple[tuple[str, ...], str]]) -> tuple[list[list[int]], list[list[int]]]:
    """The table rows of each block's path names and words."""
    return [[_row(n, PATH_ROWS) for n in p] or [0] for p, _ in blocks], [[_row(w, WORD_ROWS) for w in t.split()] for _, t in blocks]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class BlockLabeller:
    """A bidirectional LSTM over a page's blocks, with one output: main text or not."""

    weights: dict[str, np.ndarray]

    def vectors(self, paths: list[list[int]], words: list[list[int]]) -> np.ndarray:
        return np.concatenate([_means(paths, self.weights["paths"]), _means(words, self.weights["words"], EXTRA_WORDS)], axis=1)

    def run(self, x: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, dict]:
        """Log odds of each block; ``x`` is pages by blocks by vector, ``there`` marks real blocks."""
        kept: dict = {}
        outs = []
        for way in ("on", "back"):
            order = range(x.shape[1]) if way == "on" else range(x.shape[1] - 1, -1, -1)
            state = memory = np.zeros((len(x), STATE))
            out = np.zeros((*x.shape[:2], STATE))
            steps = []
            for t in order:
                both = np.concatenate([x[:, t], state], axis=1)
                gates = both @ self.weights[way] + self.weights[way + "_bias"]
                i, f, o = (_sigmoid(gates[:, n * STATE : (n + 1) * STATE]) for n in range(3))
                g = np.tanh(gates[:, 3 * STATE :])
                real = there[:, t, None]
                new = (f * memory + i * g) * real
                high = np.tanh(new)
                steps.append((t, both, i, f, o, g, memory, high, real))
                memory, state = new, o * high * real
                out[:, t] = state
            kept[way] = steps
            outs.append(out)
        kept["out"] = np.concatenate([*outs, x], axis=2)
        return kept["out"] @ self.weights["top"] + self.weights["top_bias"], kept

    def label(self, pages: list[list[tuple[tuple[str, ...], str]]]) -> list[np.ndarray]:
        """Of each page, which blocks are main text."""
        found = [np.zeros(0, bool)] * len(pages)
        order = sorted((n for n, p in enumerate(pages) if p), key=lambda n: len(pages[n]))
        at = 0
        while at < len(order):
            # Pages of like length together; fewer of them if they are long.
            some = order[at : at + max(1, min(64, 20_000 // len(pages[order[min(len(order), at + 64) - 1]])))]
            at += len(some)
            x, there = self._padded([rows_of(pages[n]) for n in some])
            odds, _ = self.run(x, there)
            for row, n in enumerate(some):
                found[n] = odds[row, : len(pages[n])] > 0
        return found

    def _padded(self, rows: list[tuple[list, list]]) -> tuple[np.ndarray, np.ndarray]:
        longest = max(len(p) for p, _ in rows)
        x, there = np.zeros((len(rows), longest, 2 * VECTOR)), np.zeros((len(rows), longest))
        for n, (paths, words) in enumerate(rows):
            x[n, : len(paths)] = self.vectors(paths, words)
            there[n, : len(paths)] = 1
        return x, there


def fit_labeller(pages: list[tuple[str, set[str]]], epochs: int = 12, rate: float = 0.01, seed: int = 3) -> BlockLabeller:
    """Learn from pages and the blocks that make up their main text.  No pages give a network that finds none."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape)
    weights = {"paths": normal(PATH_ROWS, VECTOR, scale=0.5), "words": np.zeros((WORD_ROWS, VECTOR)), "top": normal(2 * STATE + 2 * VECTOR, scale=0.1), "top_bias": np.full(1, -0.5)}
    for way in ("on", "back"):
        weights[way] = normal(2 * VECTOR + STATE, 4 * STATE, scale=0.2)
        weights[way + "_bias"] = np.zeros(4 * STATE)
    model = BlockLabeller(weights)
    blocks = [(b, main) for b, main in ((blocks_of(page), main) for page, main in pages) if b]
    rows = [rows_of(b) for b, _ in blocks]
    truth = [np.array([text in main for _, text in b], float) for b, main in blocks]
    if not rows:
        weights["top"][:] = 0
        return model
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), 16):
            some = order[at : at + 16]
            step += 1
            weights["words"] *= 0.99
            for key, slope in _slopes(model, [rows[n] for n in some], [truth[n] for n in some]).items():
                first[key] += 0.1 * (slope - first[key])
                second[key] += 0.001 * (slope**2 - second[key])
                weights[key] -= rate * first[key] / (1 - 0.9**step) / (np.sqrt(second[key] / (1 - 0.999**step)) + 1e-8)
    return model


def _slopes(model: BlockLabeller, rows: list[tuple[list, list]], truth: list[np.ndarray]) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss, through both directions back in time."""
    weights = model.weights
    x, there = model._padded(rows)
    odds, kept = model.run(x, there)
    wanted = np.zeros_like(there)
    for n, own in enumerate(truth):
        wanted[n, : len(own)] = own
    error = (_sigmoid(odds) - wanted) * there / there.sum()
    slopes = {"top": np.einsum("pb,pbv->v", error, kept["out"]), "top_bias": np.array([error.sum()])}
    out = error[:, :, None] * weights["top"]
    back_x = out[:, :, 2 * STATE :].copy()
    for n, way in enumerate(("on", "back")):
        slope, bias = np.zeros_like(weights[way]), np.zeros(4 * STATE)
        to_state = to_memory = np.zeros((len(x), STATE))
        for t, both, i, f, o, g, memory, high, real in reversed(kept[way]):
            state = (out[:, t, n * STATE : (n + 1) * STATE] + to_state) * real
            cell = (to_memory + state * o * (1 - high**2)) * real
            gates = np.concatenate([cell * g * i * (1 - i), cell * memory * f * (1 - f), state * high * o * (1 - o), cell * i * (1 - g**2)], axis=1)
            slope += both.T @ gates
            bias += gates.sum(axis=0)
            before = gates @ weights[way].T
            back_x[:, t] += before[:, : 2 * VECTOR]
            to_state, to_memory = before[:, 2 * VECTOR :], cell * f
        slopes[way], slopes[way + "_bias"] = slope, bias
    slopes["paths"], slopes["words"] = np.zeros_like(weights["paths"]), np.zeros_like(weights["words"])
    for n, (paths, words) in enumerate(rows):
        for key, sets, low, extra in (("paths", paths, 0, 0), ("words", words, VECTOR, EXTRA_WORDS)):
            sizes = np.array([len(s) for s in sets])
            own = back_x[n, : len(sets), low : low + VECTOR] / (sizes + extra)[:, None]
            np.add.at(slopes[key], np.concatenate([np.asarray(s) for s in sets]), np.repeat(own, sizes, axis=0))
    return slopes


def extract_text(pages: DataFrame, labelled: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page: its main text.

    Every block that the network takes for main text is in ``text``, joined in
    page order by one space; it is empty if there is none or ``html`` is null.
    ``labelled`` has pages to learn from: ``html``, and in ``blocks`` the
    blocks of their main text.  Rows are judged one by one; other columns are
    ignored.
    """
    known = labelled.where("html is not null").select("html", F.coalesce("blocks", F.array().cast("array<string>"))).limit(MAX_LABELLED)
    model = fit_labeller([(page, set(blocks)) for page, blocks in sorted(map(tuple, known.collect()))])
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                blocks = [blocks_of(page or "") for page in part.column(2).to_pylist()]
                texts = [" ".join(text for (_, text), main in zip(own, labels) if main) for own, labels in zip(blocks, shared.value.label(blocks))]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    chosen = with_package(pages).select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    found = chosen.mapInArrow(run, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))
