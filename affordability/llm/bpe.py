"""Byte-pair encoding by an automaton compiled from the merges, and decoding by its arc labels."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affordability.llm.tables import with_package

#: Words kept per worker process, so that its memory stays bounded.
CACHED_WORDS = 400_000
#: Added to the last byte of a word, whose tokens carry the word-end mark.
WORD_END = 256
#: Where a row of the spelling table holds the token spelled so far.
SPELLED = -1
#: The column of tokens that no arc leads to.
NEVER = 1
#: Control characters that ``str.split`` takes for white space and the pattern doesn't.
SEPARATORS = "\x1c\x1d\x1e\x1f"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


@dataclass(frozen=True)
class Transitions:
    """Which token may follow which: a row of bits for each state, a column for each kind of token.

    State 0 is the start; ``state`` holds the state that each token leads to.
    """

    rows: np.ndarray
    state: np.ndarray
    column: np.ndarray


def compile_merges(merges: list[tuple[int, int, int]], tokens: int, last: set[int]) -> Transitions:
    """Build the automaton by adding one gadget for each merge (left, right, joined), in order.

    At first every token may follow every other.  A merge takes the arc from
    ``left`` to ``right`` away.  The joined token is entered wherever ``left``
    is and leads where ``right`` does at that time, so it shares their column
    and state until a later merge tells them apart.  If earlier merges leave no
    ``left`` before a ``right``, nothing leads to the joined token.  Tokens in
    ``last`` end a word and need no state.
    """
    rows = np.full((1024, 128), 255, np.uint8)
    rows[:, 0] ^= 1 << NEVER
    state, column = [0] * tokens, [0] * tokens
    # The first state and the first two columns are never given up, so they count as shared.
    in_state, in_column = [tokens + 1], [tokens + 1, tokens + 1]
    for left, right, joined in merges:
        if not rows[state[left], column[right] >> 3] >> (column[right] & 7) & 1:
            column[joined] = NEVER
            continue
        if joined not in last:
            state[joined] = state[right]
            in_state[state[right]] += 1
        if in_state[state[left]] > 1:
            shared, own = state[left], len(in_state)
            in_state[shared] -= 1
            in_state.append(1)
            if own == len(rows):
                rows = np.concatenate([rows, np.zeros_like(rows)])
            rows[own] = rows[shared]
            state[left] = own
        if in_column[column[right]] > 1:
            shared, own = column[right], len(in_column)
            in_column[shared] -= 1
            in_column.append(1)
            if own == rows.shape[1] * 8:
                rows = np.concatenate([rows, np.zeros_like(rows)], axis=1)
            bits = (rows[:, shared >> 3] >> (shared & 7) & 1) << (own & 7)
            rows[:, own >> 3] = rows[:, own >> 3] & (255 ^ 1 << (own & 7)) | bits
            column[right] = own
        rows[state[left], column[right] >> 3] &= 255 ^ 1 << (column[right] & 7)
        column[joined] = column[left]
        in_column[column[left]] += 1
    return Transitions(rows[: len(in_state), : len(in_column) // 8 + 1].copy(), np.array(state), np.array(column))


class TokenAutomaton:
    """Finds the only sequence of tokens that merging would leave of a word.

    A trie finds the labels that the word's next bytes spell; the compiled
    transitions tell which of them the current state has an arc for.
    """

    def __init__(self, vocab: dict[str, int], word_end: str, transitions: Transitions):
        self.labels = {i: token for token, i in vocab.items()}
        self.bits = memoryview(transitions.rows.reshape(-1))
        self.row = (transitions.state * transitions.rows.shape[1]).tolist()
        self.byte = (transitions.column >> 3).tolist()
        self.mask = (1 << (transitions.column & 7)).tolist()
        self._spell(vocab, {c: b for b, c in enumerate(byte_symbols())}, word_end)

    def _spell(self, vocab: dict[str, int], byte_of: dict[str, int], word_end: str) -> None:
        self.start: dict = {}
        self.longest = max(map(len, vocab), default=0)
        for token, number in vocab.items():
            ends = token.endswith(word_end) and token != word_end
            spelled = [byte_of[c] for c in (token[: -len(word_end)] if ends else token)]
            if ends:
                spelled[-1] += WORD_END
            row = self.start
            for symbol in spelled:
                row = row.setdefault(symbol, {})
            row[SPELLED] = number

    def _labels_from(self, symbols: list[int], start: int) -> list[tuple[int, int]]:
        """The tokens spelled from ``start`` on, shortest first, and where they end."""
        row, end, found = self.start, start, []
        for symbol in symbols[start : start + self.longest]:
            row = row.get(symbol)
            if row is None:
                break
            end += 1
            if SPELLED in row:
                found.append((row[SPELLED], end))
        return found

    def encode(self, piece: bytes) -> list[int]:
        """The tokens of one pre-split word: the labels of the arcs that lead through it.

        Takes the longest label that the state has an arc for, and steps back
        where none leads on.  As a prefix has one encoding only, no position is
        entered twice.
        """
        symbols = [*piece]
        symbols[-1] += WORD_END
        tokens: list[int] = []
        open_labels = [self._labels_from(symbols, 0)]
        bits, byte, mask = self.bits, self.byte, self.mask
        while True:
            labels = open_labels[-1]
            row = self.row[tokens[-1]] if tokens else 0
            while labels:
                token, end = labels.pop()
                if bits[row + byte[token]] & mask[token]:
                    break
            else:
                open_labels.pop()
                tokens.pop()
                continue
            tokens.append(token)
            if end == len(piece):
                return tokens
            open_labels.append(self._labels_from(symbols, end))


@cache
def transitions_of(definition: str) -> Transitions:
    """The compiled merges of a vocabulary file."""
    model = json.loads(definition)["model"]
    vocab, word_end = model["vocab"], model["end_of_word_suffix"]
    merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in model["merges"]]
    return compile_merges(merges, max(vocab.values(), default=0) + 1, {i for token, i in vocab.items() if token.endswith(word_end)})


class Tokenizer:
    """Encodes and decodes texts by a vocabulary file with word-end BPE.

    The file is the JSON text of a tokenizer whose texts are put in NFC and in
    lower case, split by a pattern whose matches are the words, and encoded
    byte by byte.  White space is dropped.  Special tokens in a text become
    their own ids.
    """

    def __init__(self, definition: str, transitions: Transitions | None = None):
        spec = json.loads(definition)
        model = spec["model"]
        self.automaton = TokenAutomaton(model["vocab"], model["end_of_word_suffix"], transitions or transitions_of(definition))
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = self.automaton.labels | {i: t for t, i in self.special.items()}
        self.marks = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.words = _Words(self.automaton, self.pattern)

    def encode(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        parts = self.marks.split(text) if self.marks and self.marks.search(text) else [text]
        return b"".join(self._mark(p) if p in self.special else self._plain(p) for p in parts)

    def _mark(self, part: str) -> bytes:
        return self.special[part].to_bytes(4, "little")

    def _plain(self, part: str) -> bytes:
        # A capital sigma is lowered by itself, not by its place in the word.
        lowered = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
        if not any(mark in lowered for mark in SEPARATORS):
            return b"".join(map(self.words.__getitem__, lowered.split()))
        return self.words.ids_of(lowered)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that the ids name, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class _Words(dict):
    """Ids of the words between white space met so far; forgets them all when it is full."""

    def __init__(self, automaton: TokenAutomaton, pattern: regex.Pattern):
        self.automaton, self.pattern = automaton, pattern

    def ids_of(self, text: str) -> bytes:
        encode = self.automaton.encode
        return b"".join(np.array(encode(piece.encode()), "<u4").tobytes() for piece in self.pattern.findall(text))

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.ids_of(word)
        if len(word) <= 64:
            self[word] = ids
        return ids


_LOADED: dict[int, Tokenizer] = {}


def _loaded(definition: str, transitions: Transitions) -> Tokenizer:
    """The tokenizer of a definition, set up once per worker process."""
    key = hash(definition)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = Tokenizer(definition, transitions)
    return _LOADED[key]


def read_definition(path: str) -> str:
    """The vocabulary file at ``path``, a local file of the driver."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_texts(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``token_ids`` of every document.

    ``token_ids`` is binary: little-endian unsigned 32-bit integers, empty for
    a null or empty text.  Texts are encoded whole; rows are independent, so
    repeated rows give repeated results.  Other columns are ignored.
    """
    return _mapped(docs, "text", "string", definition, keep, "token_ids binary", lambda t, x: (t.encode(x),))


def encode_and_decode(docs: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``encode_texts`` with the column ``decoded`` beside it, made by the same workers from the ids."""

    def both(tokenizer: Tokenizer, text: str | None) -> tuple[bytes, str]:
        ids = tokenizer.encode(text)
        return ids, tokenizer.decode(ids)

    return _mapped(docs, "text", "string", definition, keep, "token_ids binary, decoded string", both)


def decode_texts(encoded: DataFrame, definition: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``decoded`` (string) of rows with ``token_ids``; null ids give an empty text."""
    return _mapped(encoded, "token_ids", "binary", definition, keep, "decoded string", lambda t, x: (t.decode(x or b""),))


def _mapped(df: DataFrame, column: str, kind: str, definition: str, keep: tuple[str, ...], made: str, apply: Callable[[Tokenizer, object], tuple]) -> DataFrame:
    """``keep`` and the columns ``made``, whose values ``apply`` gives for each value of ``column``."""
    spark: SparkSession = df.sparkSession
    shared = spark.sparkContext.broadcast((definition, transitions_of(definition)))
    chosen = df.select(*keep, F.col(column).cast(kind).alias("value"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in chosen.schema[: len(keep)])
    names, types = zip(*(x.split() for x in made.split(", ")))
    types = [{"binary": pa.binary(), "string": pa.string()}[t] for t in types]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _loaded(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                values = zip(*(apply(tokenizer, x.as_py()) for x in part.column(len(keep))))
                columns = [pa.array(v, t) for v, t in zip(values, types)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(keep)], *columns], [*part.schema.names[: len(keep)], *names])

    return with_package(chosen).mapInArrow(run, f"{schema}, {made}")
