"""URL filtering by rules and, where none fits, by a logistic regression on character n-grams."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affordability.llm.tables import with_package

FEATURES = 1 << 16
GRAMS = (3, 4, 5)
#: Rows that the regression is fitted on at most; a labelled table is small.
MAX_LABELLED = 10_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z as a-z; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def features(host: str, path: str) -> np.ndarray:
    """The hashed n-grams of host and path, each once."""
    found = set()
    for kind, text in (("h", f"^{host}$"), ("p", f"{path}$")):
        if len(text) > 2:
            for n in GRAMS:
                found.update(zlib.crc32(f"{kind}{text[i : i + n]}".encode()) % FEATURES for i in range(len(text) - n + 1))
    return np.fromiter(found, np.int64, len(found))


def fit_urls(rows: Iterable[tuple[str, str, bool]], steps: int = 400, rate: float = 2.0, decay: float = 1e-4) -> np.ndarray:
    """Weights of the features for blocking, the constant last, from hosts, paths and labels.

    A feature counts one over the root of their number.  No rows give all zeros but a constant that allows.
    """
    rows = list(rows)
    weights = np.zeros(FEATURES + 1)
    weights[-1] = -1.0
    if not rows:
        return weights
    sets = [features(host, path) for host, path, _ in rows]
    used = np.unique(np.concatenate(sets))
    matrix = np.zeros((len(rows), len(used) + 1))
    for row, own in zip(matrix, sets):
        row[np.searchsorted(used, own)] = max(1, len(own)) ** -0.5
        row[-1] = 1.0
    truth = np.array([bool(r[2]) for r in rows], float)
    learned = np.append(np.zeros(len(used)), -1.0)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-matrix @ learned)) - truth
        learned -= rate * (matrix.T @ error / len(rows) + decay * learned)
    weights[used], weights[-1] = learned[:-1], learned[-1]
    return weights


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``size``, ``rule`` and ``verdict``; else null.

    A rule such as ``example.org/news/`` fits its host and all subdomains where
    the path starts with the rule's.  Ties go to the later in order of code
    points.  The list is looked through for each URL, so it should be short.
    """
    fits = []
    for rule, verdict in rules:
        name, slash, rest = rule.partition("/")
        own = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        fits.append(F.when(own, F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` of every page's ``url``.

    ``verdict`` is ``allow`` or ``block``: that of the longest rule that fits,
    or else ``block`` if the regression's probability ``score`` is over one
    half.  ``labelled`` has ``url`` and ``blocked`` (boolean); rows with a null
    there are ignored.  A null URL or one without ``://`` has an empty host and
    path and is allowed by the regression.  Rows are judged one by one.
    """
    known = labelled.where("url is not null and blocked is not null").select(host_of(F.col("url")), path_of(F.col("url")), "blocked")
    weights = fit_urls(sorted(map(tuple, known.limit(MAX_LABELLED).collect())))
    shared = pages.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = []
            for host, path in zip(batch.column("host").to_pylist(), batch.column("path").to_pylist()):
                own = features(host, path)
                total = shared.value[own].sum() * max(1, len(own)) ** -0.5 + shared.value[-1] if host or path else -np.inf
                scores.append(float(1 / (1 + np.exp(-total))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    url = F.col("url").cast("string")
    split = with_package(pages).select(F.col("page_id").cast("long"), host_of(url).alias("host"), path_of(url).alias("path"))
    scored = split.mapInArrow(run, "page_id long, host string, path string, score double")
    found = scored.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("score") > 0.5, "block").otherwise("allow")
    return found.select("page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", own).alias("verdict"), "score")
