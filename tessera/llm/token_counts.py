"""Token counts of whole texts from a byte-level BPE vocabulary compiled to transducers.

Two deterministic transducers run one after the other:

* the *splitter* reads character classes and marks where a pre-token starts.
  It has eight states, so a chunk of text is a map from state to state; the
  maps of all chunks of a batch are composed by a parallel prefix scan, which
  gives every chunk its start state, and the chunks then emit their marks
  side by side;
* the *counter* reads the bytes of a pre-token.  Its transitions carry the
  change in the number of tokens.  A state keeps, for every place where a
  longer token may still begin, the token that ends there.  Transitions are
  compiled when a text first needs them; all pre-tokens of a batch advance
  together, one byte a step.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.merges import MergeRules

# Characters handled at a time inside a task; bounds the memory of a worker.
SLICE_CHARS = 1_000_000
CHUNK = 64
# States kept before the counter is compiled anew; about 0.6 KB each.
MAX_STATES = 250_000

# Character classes that the splitter reads.
LETTER, NUMBER, OTHER, SPACE, WHITE, RESET = range(6)
# Splitter symbols: a class, or a class with what follows it.
JOINING_SPACE, LONE_WHITE, SHORT_SUFFIX, LONG_SUFFIX = range(6, 10)
# Splitter states.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, AFTER_SPACE, IN_WHITE, ONE_LEFT, TWO_LEFT = range(8)
# Letters that an apostrophe takes along: 's 't 'm 'd, and 're 've 'll.
SHORT = "stmd"
LONG = ("re", "ve", "ll")
# Code points of the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@lru_cache(1)
def character_classes() -> np.ndarray:
    kind = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kind.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)),
                        np.uint8, sys.maxunicode + 1)
    table[WHITE_SPACE] = WHITE
    table[32] = SPACE
    return table


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and start mark by [symbol, state]."""
    step = np.zeros((10, 8), np.uint8)
    mark = np.zeros((10, 8), bool)
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    for state in range(8):
        for symbol, run in runs.items():
            step[symbol, state], mark[symbol, state] = run, state not in (run, AFTER_SPACE)
        step[WHITE, state], mark[WHITE, state] = IN_WHITE, state != IN_WHITE
        step[JOINING_SPACE, state], mark[JOINING_SPACE, state] = AFTER_SPACE, True
        step[LONE_WHITE, state], mark[LONE_WHITE, state] = FRESH, True
        for symbol, left in ((SHORT_SUFFIX, ONE_LEFT), (LONG_SUFFIX, TWO_LEFT)):
            quoted = state in (IN_OTHERS, AFTER_SPACE)
            step[symbol, state], mark[symbol, state] = (IN_OTHERS if quoted else left), not quoted
    step[:, TWO_LEFT], mark[:, TWO_LEFT] = ONE_LEFT, False
    step[:, ONE_LEFT], mark[:, ONE_LEFT] = FRESH, False
    step[RESET], mark[RESET] = FRESH, True
    return step, mark


STEP, MARK = _splitter()


def _symbols(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Splitter symbols of concatenated texts; ``ends`` are the places of their separators."""
    symbol = character_classes()[points]
    symbol[ends] = RESET
    after = np.append(symbol[1:], RESET)
    solid = after <= OTHER
    white = (symbol == SPACE) | (symbol == WHITE)
    joining, lone = (symbol == SPACE) & solid, (symbol == WHITE) & solid
    symbol[white] = WHITE
    symbol[joining] = JOINING_SPACE
    symbol[lone] = LONE_WHITE
    quotes = np.flatnonzero(points == ord("'"))
    quotes = quotes[quotes < len(points) - 2]  # a separator always follows the last text
    one, two = points[quotes + 1], points[quotes + 2]
    symbol[quotes[np.isin(one, [ord(c) for c in SHORT])]] = SHORT_SUFFIX
    for a, b in LONG:
        symbol[quotes[(one == ord(a)) & (two == ord(b))]] = LONG_SUFFIX
    return symbol


def token_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """True where a pre-token (or a separator) starts."""
    n = len(points)
    symbol = np.full(-(-n // CHUNK) * CHUNK, RESET, np.uint8)
    symbol[:n] = _symbols(points, ends)
    columns = np.ascontiguousarray(symbol.reshape(-1, CHUNK).T)
    flat = STEP.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = flat[column[:, None] * np.uint8(8) + maps]
    shift = 1
    while shift < len(maps):  # prefix scan: each map follows all maps before it
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift], 1)
        shift *= 2
    state = np.append(np.uint8(FRESH), maps[:-1, FRESH])
    marks = np.empty(columns.shape, bool)
    for k, column in enumerate(columns):
        at = column * np.uint8(8) + state
        marks[k] = MARK.ravel()[at]
        state = flat[at]
    return marks.T.ravel()[:n]


class Counter:
    """The counting transducer of one vocabulary, compiled as texts need it."""

    def __init__(self, rules: MergeRules):
        self.rules = rules
        self.tokens = {t for t in rules.ranks if rules.encode(t) == [t]} | {chr(b) for b in range(256)}
        self.open = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self._clear()

    def _clear(self) -> None:
        # A state holds (text since a place, token that ends there, tokens up to there less those up to now).
        start = (("", "", 0),)
        self.states, self.ids = [start], {start: 0}
        self._room(20)

    def _room(self, bits: int) -> None:
        """An empty hash table of transitions: key state * 256 + byte, next state, change in tokens."""
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.next = np.zeros(1 << bits, np.int32)
        self.change = np.zeros(1 << bits, np.int16)

    def _slot(self, key):
        return (key * 0x9E3779B1 & 0xFFFFFFFF) >> (32 - self.bits)

    def _insert(self, key: int, new: int, change: int) -> None:
        if 2 * self.used >= len(self.keys):
            old = self.keys, self.next, self.change
            self._room(self.bits + 1)
            for entry in zip(*(x[old[0] >= 0].tolist() for x in old)):
                self._insert(*entry)
        slot = self._slot(key)
        while self.keys[slot] >= 0:
            slot = (slot + 1) % len(self.keys)
        self.keys[slot], self.next[slot], self.change[slot] = key, new, change
        self.used += 1

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Slots of transitions; those not compiled yet are compiled."""
        slots = self._slot(keys)
        wrong = np.flatnonzero(self.keys[slots] != keys)
        while len(wrong):
            missing = wrong[self.keys[slots[wrong]] < 0]
            if len(missing):
                for key in np.unique(keys[missing]).tolist():
                    self._compile(key)
                return self._find(keys)
            slots[wrong] = (slots[wrong] + 1) % len(self.keys)
            wrong = wrong[self.keys[slots[wrong]] != keys[wrong]]
        return slots

    def _compile(self, transition: int) -> None:
        char, found, kept = chr(transition & 255), None, []
        for text, last, less in self.states[transition >> 8]:
            longer = text + char
            if found is None and longer in self.tokens and (not last or self.rules.apart(last, longer)):
                found = (longer, less + 1)
            if longer in self.open:
                kept.append((longer, last, less))
        token, change = found
        key = (*((text, last, less - change) for text, last, less in kept), ("", token, 0))
        new = self.ids.setdefault(key, len(self.states))
        if new == len(self.states):
            self.states.append(key)
        self._insert(transition, new, change)

    def count(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Number of tokens of each pre-token ``data[start:start + length]``."""
        if len(self.states) > MAX_STATES:
            self._clear()
        order = np.argsort(-lengths, kind="stable")
        starts, longest = starts[order], lengths[order]
        active = np.searchsorted(-longest, -np.arange(longest[0] if len(longest) else 0), "left")
        state, total = np.zeros(len(starts), np.int32), np.zeros(len(starts), np.int32)
        for k, n in enumerate(active):
            slots = self._find(state[:n] * np.int64(256) + data[starts[:n] + k])
            total[:n] += self.change[slots]
            state[:n] = self.next[slots]
        out = np.empty_like(total)
        out[order] = total
        return out


def byte_letters() -> dict[str, str]:
    """The printable letter that byte-level vocabularies write for each byte, back to the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(rest)}


@lru_cache(2)
def load_counter(path: str) -> tuple[Counter, tuple[str, ...]]:
    """Counter and special strings of a ``tokenizers`` JSON file with a byte-level BPE model."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    pre = spec["pre_tokenizer"] or {}
    if spec["model"]["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    letters = byte_letters()
    ranks: dict[str, int] = {}
    for i, pair in enumerate(spec["model"]["merges"]):
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        ranks.setdefault("".join(letters[c] for c in left + right), i)
    return Counter(MergeRules(ranks)), tuple(t["content"] for t in spec["added_tokens"])


def count_tokens(counter: Counter, specials: tuple[str, ...], texts: list[str]) -> np.ndarray:
    """Number of tokens of each text; a special string inside a text is one token."""
    counts = np.zeros(len(texts), np.int64)
    pieces, owner = [], []
    for i, text in enumerate(texts):
        parts = [text]
        for special in specials:
            if special in text:
                split = [p.split(special) for p in parts]
                counts[i] += sum(len(p) - 1 for p in split)
                parts = [x for p in split for x in p]
        pieces += parts
        owner += [i] * len(parts)
    joined = "\0".join(pieces) + "\0"
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    data = np.frombuffer(joined.encode(), np.uint8)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    width = 1 + (points > 0x7F).astype(np.uint8) + (points > 0x7FF) + (points > 0xFFFF)
    offset = np.cumsum(width, dtype=np.int64) - width
    first = np.flatnonzero(token_starts(points, ends))
    starts = offset[first]
    lengths = np.diff(np.append(starts, len(data)))
    word = points[first] != 0
    word |= ~np.isin(first, ends)  # a zero character of a text is no separator
    piece = np.searchsorted(ends, first[word])
    tokens = counter.count(data, starts[word], lengths[word])
    return counts + np.bincount(np.asarray(owner)[piece], tokens, len(texts)).astype(np.int64)


def slices(texts: pd.Series, size: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` characters each; a longer text has a range of its own."""
    return ranges(texts.str.len().cumsum().to_numpy(), size)


def ranges(total: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """As ``slices``, from the running total of the texts' lengths."""
    begin = 0
    while begin < len(total):
        done = total[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(total, done + size, "right")))
        yield begin, end
        begin = end


def with_token_counts(docs: DataFrame, tokenizer_file: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """``(id, n_bytes, n_tokens)`` of every row, repeated rows included.

    ``tokenizer_file`` is a JSON file of the ``tokenizers`` library with a
    byte-level BPE model; it is shipped to the executors.  Counts equal that
    library's, without begin, end or padding tokens.  A null text counts as
    empty: 0 bytes, 0 tokens.  Other columns are not read.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, specials = load_counter(SparkFiles.get(name))
        for frame in frames:
            for a, b in slices(frame.text):
                part = frame.iloc[a:b]
                yield pd.DataFrame({"id": part.id, "n_bytes": part.n_bytes,
                                    "n_tokens": count_tokens(counter, specials, part.text.tolist())})

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.withColumn("n_bytes", F.octet_length("text").cast("long"))
            .mapInPandas(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))
