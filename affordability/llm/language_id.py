"""Language identification by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affordability.llm.tables import sample_per_label, with_package

UNKNOWN = "und"
#: Bytes of a window, filter widths, filters of each width, and size of a byte's vector.
WINDOW, WIDTHS, FILTERS, VECTOR = 256, (2, 3, 4), 16, 8
#: Texts of each language that the network learns from, and the longest cut taken from one.
TEXTS_PER_LANGUAGE, SNIPPET = 1200, 300


def windows(text: str) -> np.ndarray:
    """The text's UTF-8 bytes in lower case, cut into windows; the last one is filled up with zeros."""
    data = np.frombuffer(text.lower().encode(), np.uint8)
    rows = max(1, -(-len(data) // WINDOW))
    out = np.zeros(rows * WINDOW, np.uint8)
    out[: len(data)] = data
    return out.reshape(rows, WINDOW)


@dataclass
class ByteNetwork:
    """Byte vectors, convolutions of several widths, maxima over the window, softmax."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    _tables: list = field(default_factory=list, repr=False)

    def tables(self) -> list[list[np.ndarray]]:
        """Per width, what each byte pair or byte at each place adds to the filters."""
        if not self._tables:
            for width in WIDTHS:
                singles = [self.weights["vectors"] @ self.weights[f"conv{width}"][at] for at in range(width)]
                pairs = [(singles[at][:, None] + singles[at + 1][None]).reshape(65536, FILTERS) for at in range(0, width - 1, 2)]
                self._tables.append([*pairs, *([singles[-1]] if width % 2 else [])])
        return self._tables

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "weights": self.weights, "_tables": []}

    def probabilities(self, cut: np.ndarray) -> np.ndarray:
        """Of each window, the probability of each language."""
        out = np.empty((len(cut), len(self.languages)), np.float32)
        for at in range(0, len(cut), 64):
            part = cut[at : at + 64].astype(np.int32)
            pairs = part[:, :-1] * 256 + part[:, 1:]
            tops = []
            for width, tables in zip(WIDTHS, self.tables()):
                size = WINDOW - width + 1
                total = None
                for place, table in enumerate(tables):
                    index = (pairs if len(table) > 256 else part)[:, 2 * place : 2 * place + size]
                    added = table.take(index, axis=0)
                    total = added if total is None else np.add(total, added, out=total)
                tops.append(total.max(axis=1) + self.weights[f"bias{width}"])
            hidden = np.maximum(np.concatenate(tops, axis=1), 0)
            out[at : at + 64] = _softmax(hidden @ self.weights["out"] + self.weights["out_bias"])
        return out

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each whole text, the mean over its windows; null is unknown."""
        cuts = [windows(t) if t else None for t in texts]
        found: list[tuple[str, float]] = []
        known = [c for c in cuts if c is not None]
        if not known or not self.languages:
            return [(UNKNOWN, 0.0)] * len(texts)
        scores = self.probabilities(np.concatenate(known))
        at = 0
        for cut in cuts:
            if cut is None:
                found.append((UNKNOWN, 0.0))
                continue
            mean = scores[at : at + len(cut)].mean(axis=0, dtype=np.float64)
            at += len(cut)
            best = int(mean.argmax())
            found.append((self.languages[best], min(1.0, float(mean[best]))))
        return found


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_network(texts: list[str], labels: list[str], epochs: int = 6, batch: int = 64, rate: float = 0.004, seed: int = 1) -> ByteNetwork:
    """Learn from labelled texts; the same texts always give the same network.  No texts give one without languages."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    normal = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    weights = {"vectors": normal(256, VECTOR, scale=0.5), "out": normal(len(WIDTHS) * FILTERS, len(languages), scale=0.1), "out_bias": np.zeros(len(languages), np.float32)}
    for width in WIDTHS:
        weights[f"conv{width}"] = normal(width, VECTOR, FILTERS, scale=(width * VECTOR) ** -0.5)
        weights[f"bias{width}"] = np.zeros(FILTERS, np.float32)
    if not texts:
        return ByteNetwork([], weights)
    cut = np.concatenate([windows(t)[:1] for t in texts])
    truth = np.array([languages.index(x) for x in labels])
    first = {k: np.zeros_like(v) for k, v in weights.items()}
    second = {k: np.zeros_like(v) for k, v in weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(cut))
        for at in range(0, len(order), batch):
            step += 1
            chosen = order[at : at + batch]
            for key, slope in _slopes(weights, cut[chosen], truth[chosen]).items():
                first[key] += 0.1 * (slope - first[key])
                second[key] += 0.001 * (slope**2 - second[key])
                scaled = first[key] / (1 - 0.9**step) / (np.sqrt(second[key] / (1 - 0.999**step)) + 1e-8)
                weights[key] = weights[key] - np.float32(rate) * scaled.astype(np.float32)
    return ByteNetwork(languages, weights)


def _slopes(weights: dict[str, np.ndarray], cut: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss; only a filter's strongest place in the window has any."""
    rows = np.arange(len(cut))
    vectors = weights["vectors"][cut]
    tops, places = [], []
    for width in WIDTHS:
        seen = sum(vectors[:, at : WINDOW - width + 1 + at] @ weights[f"conv{width}"][at] for at in range(width))
        place = seen.argmax(axis=1)
        places.append(place)
        tops.append(np.take_along_axis(seen, place[:, None], axis=1)[:, 0] + weights[f"bias{width}"])
    raw = np.concatenate(tops, axis=1)
    hidden = np.maximum(raw, 0)
    error = _softmax(hidden @ weights["out"] + weights["out_bias"])
    error[rows, truth] -= 1
    error /= len(cut)
    slopes = {"out": hidden.T @ error, "out_bias": error.sum(axis=0), "vectors": np.zeros_like(weights["vectors"])}
    back = (error @ weights["out"].T) * (raw > 0)
    for n, width in enumerate(WIDTHS):
        own = back[:, n * FILTERS : (n + 1) * FILTERS]
        slopes[f"bias{width}"] = own.sum(axis=0)
        conv = weights[f"conv{width}"]
        slope = np.zeros_like(conv)
        for at in range(width):
            there = places[n] + at
            slope[at] = np.einsum("bfv,bf->vf", vectors[rows[:, None], there], own)
            np.add.at(slopes["vectors"], cut[rows[:, None], there], own[:, :, None] * conv[at].T[None])
        slopes[f"conv{width}"] = slope
    return slopes


def train_from_documents(labelled: DataFrame, per_language: int = TEXTS_PER_LANGUAGE, seed: int = 7) -> ByteNetwork:
    """Fit the network on a bounded sample of documents with ``doc_id``, ``text`` and ``lang``.

    Takes about ``per_language`` texts of each language, and of each a cut of up
    to ``SNIPPET`` characters whose place and length depend on the id.  Rows
    with a null text or language, or without a letter, teach nothing.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    mark = F.xxhash64("doc_id", F.lit(seed + 1))
    length = F.pmod(mark, F.lit(SNIPPET - 20)) + 20
    start = F.pmod(F.shiftright(mark, 20), F.greatest(F.length("text") - length, F.lit(1)))
    snippet = F.substring(F.col("text"), (start + 1).cast("int"), length.cast("int"))
    rows = sample_per_label(usable, "lang", "doc_id", per_language, seed).select("doc_id", "lang", snippet.alias("text"))
    found = sorted(map(tuple, rows.collect()))
    return fit_network([t for _, _, t in found], [x for _, x, _ in found])


def identify_languages(docs: DataFrame, network: ByteNetwork, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``lang_pred`` and ``score`` of every document.

    The whole text counts, in windows of equal length.  A null text or one
    without a letter is ``und`` with score 0.  Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    chosen = docs.select(*keep, F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("_letters"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[: len(keep)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = shared.value.predict(part.column(len(keep)).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())],
                    [*part.schema.names[: len(keep)], "lang_pred", "score"],
                )

    return with_package(chosen).mapInArrow(run, f"{schema}, lang_pred string, score double")
