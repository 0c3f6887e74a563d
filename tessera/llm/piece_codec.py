"""SentencePiece encoding and decoding by a batched Viterbi search in numpy.

The distinct words of a batch are searched together, those of equal length as
one matrix.  At every position the hashes of the substrings that end there are
looked up among the sorted hashes of all pieces, and each word keeps the best
step back.  The vocabulary is one of merges: a step counts only if merging
would leave its piece and the piece before it apart, so the path found is the
one that merging gives.  Characters without a piece become byte pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tessera.llm.merges import MergeRules
from tessera.llm.token_counts import ranges

GAP = "▁"  # stands for a space inside pieces
WORD = re.compile(f"{GAP}*[^{GAP}]+|{GAP}+")
BASE = np.array(0x9E3779B97F4A7C15, np.uint64)
# Characters of equal-length words searched at a time, and words remembered between batches.
MATRIX_CHARS = 100_000
MAX_WORDS = 100_000
# Characters of texts encoded at a time; bounds the memory of a worker.
SLICE_CHARS = 250_000
# Piece number, inside the search, of a character that has no piece.
UNKNOWN = 0


class PieceCodec:
    """Encoder and decoder of one SentencePiece model of merges with byte pieces."""

    def __init__(self, model: SentencePieceProcessor):
        size = model.get_piece_size()
        self.text = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        plain = [i for i in range(size) if not special[i]]
        if any(GAP in p.lstrip(GAP) for p in (self.text[i] for i in plain)):
            raise ValueError("the model has pieces that reach over a space")
        self.rules = MergeRules({self.text[i]: rank for rank, i in enumerate(
            sorted(plain, key=lambda i: -model.get_score(i))) if len(self.text[i]) > 1})
        self.first_byte = next(i for i in range(size) if model.is_byte(i))
        self.data = [b"" if special[i] else self.text[i].replace(GAP, " ").encode() for i in range(size)]
        self.data[self.first_byte:self.first_byte + 256] = [bytes([b]) for b in range(256)]
        self.widest = max(len(self.text[i]) for i in plain)
        whole = [i for i in plain if self.rules.encode(self.text[i]) == [self.text[i]]]
        hashes = np.array([int(self._prefix(np.array([[ord(c) for c in self.text[i]]]))[0, -1]) for i in whole],
                          np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.pieces = hashes[order], np.array(whole, np.int32)[order]
        if (self.hashes[1:] == self.hashes[:-1]).any():
            raise ValueError("two pieces have one hash")
        self.listed = np.zeros(1 << 20, bool)  # by the top bits of a hash: whether any piece has them
        self.listed[self.hashes >> np.uint64(44)] = True
        self.pair_keys, self.pair_apart = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, bool)
        self.forget()

    def forget(self) -> None:
        """Words searched so far: their number, and the pieces of each in one array."""
        self.words: dict[str, int] = {}
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    @staticmethod
    def _prefix(points: np.ndarray) -> np.ndarray:
        """Hash of every beginning of every row, the empty one first."""
        out = np.zeros((points.shape[0], points.shape[1] + 1), np.uint64)
        for i in range(points.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + points[:, i].astype(np.uint64) + np.uint64(1)
        return out

    def _lookup(self, points: np.ndarray) -> np.ndarray:
        """Piece that ends at [word, position] with [length - 1], or -1."""
        words, n = points.shape
        found = np.full((words, n + 1, min(n, self.widest)), -1, np.int32)
        prefix, power = self._prefix(points), BASE[None]
        for length in range(1, found.shape[2] + 1):
            part = prefix[:, length:] - prefix[:, :-length] * power
            word, place = np.nonzero(self.listed[part >> np.uint64(44)])
            part = part[word, place]
            at = np.minimum(np.searchsorted(self.hashes, part), len(self.hashes) - 1)
            found[word, place + length, length - 1] = np.where(self.hashes[at] == part, self.pieces[at], -1)
            power = power * BASE
        found[:, 1:, 0][found[:, 1:, 0] < 0] = UNKNOWN
        return found

    def _apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these neighbours apart; -1 on the left is a word's start."""
        keys = left.astype(np.int64) << 32 | right
        free = (left <= UNKNOWN) | (right == UNKNOWN)
        slots = keys.astype(np.uint64) * BASE >> np.uint64(44)
        apart = self.pair_apart[slots]
        new = np.flatnonzero((self.pair_keys[slots] != keys) & ~free)
        if len(new):
            distinct, which = np.unique(keys[new], return_inverse=True)
            apart[new] = np.array([self.rules.apart(self.text[k >> 32], self.text[k & 0xFFFFFFFF])
                                   for k in distinct.tolist()])[which]
            _, kept = np.unique(slots[new], return_index=True)  # one pair for each slot
            kept = new[kept]
            self.pair_keys[slots[kept]], self.pair_apart[slots[kept]] = keys[kept], apart[kept]
        return free | apart

    def _search(self, points: np.ndarray) -> np.ndarray:
        """Pieces of words of one length, a row for each word, with -1 before them."""
        words, n = points.shape
        found = self._lookup(points)
        last = np.full((words, n + 1), -1, np.int32)
        back = np.zeros((words, n + 1), np.int32)
        for end in range(1, n + 1):
            here = found[:, end, :end]
            before = last[:, end - 1::-1][:, :here.shape[1]]
            row, step = np.nonzero(here >= 0)
            fits = np.zeros(here.shape, np.int8)
            fits[row, step] = self._apart(before[row, step], here[row, step])
            best = fits.argmax(1)
            back[:, end] = best + 1
            last[:, end] = here[np.arange(words), best]
        at, paths = np.full(words, n), []
        while at.any():
            paths.append(np.where(at > 0, last[np.arange(words), at], -1))
            at = at - np.where(at > 0, back[np.arange(words), at], 0)
        return np.stack(paths[::-1], 1)

    def _spelled(self, word: str, pieces: np.ndarray) -> np.ndarray:
        """The pieces with every unknown character written as its bytes."""
        out, at = [], 0
        for piece in pieces.tolist():
            if piece == UNKNOWN:
                out += [self.first_byte + b for b in word[at].encode()]
            else:
                out.append(piece)
            at += 1 if piece == UNKNOWN else len(self.text[piece])
        return np.array(out, np.int32)

    def _learn(self, words: list[str]) -> None:
        lengths = np.array([len(w) for w in words])
        order = np.argsort(lengths, kind="stable")
        flat, sizes, done = [self.flat], [], []
        for same in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            n = int(lengths[same[0]])
            for k in range(0, len(same), size := max(1, MATRIX_CHARS // n)):
                part = [words[i] for i in same[k:k + size]]
                points = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), n)
                paths = self._search(points)
                for i in np.flatnonzero((paths == UNKNOWN).any(1)):
                    flat.append(self._spelled(part[i], paths[i][paths[i] >= 0]))
                    sizes.append(len(flat[-1]))
                    done.append(part[i])
                whole = ~(paths == UNKNOWN).any(1)
                used = paths[whole] >= 0
                flat.append(paths[whole][used])
                sizes += used.sum(1).tolist()
                done += compress(part, whole)
        self.words.update(zip(done, range(len(self.words), len(self.words) + len(words))))
        self.flat = np.concatenate(flat)
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece numbers of each text, as the library gives them without begin and end pieces."""
        if not texts:
            return []
        if len(self.words) > MAX_WORDS:
            self.forget()
        split = [WORD.findall(GAP + t.replace(" ", GAP)) if t else [] for t in texts]
        words = [w for part in split for w in part]
        if new := set(words).difference(self.words):
            self._learn(list(new))
        codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        starts, taken = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        ends = np.cumsum(taken)
        ids = self.flat[np.arange(taken.sum()) + np.repeat(starts - ends + taken, taken)]
        cuts = np.append(0, ends)[np.cumsum([len(part) for part in split])]
        return np.split(ids, cuts[:-1])

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece numbers; bytes that form no character become U+FFFD."""
        return b"".join(map(self.data.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


@lru_cache(2)
def load_codec(path: str) -> PieceCodec:
    return PieceCodec(SentencePieceProcessor(model_file=path))


def with_pieces(docs: DataFrame, model_file: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Encode every whole text and decode it again: ``(id, pieces, n_pieces, restored)``.

    ``model_file`` is a SentencePiece model of merges with byte pieces that
    leaves texts as they are; it is shipped to the executors.  ``restored``
    says that decoding gives the text back (U+2581 reads as a space).  A null
    text counts as empty and has no pieces.  Repeated rows stay; other columns
    are not read.
    """
    docs.sparkSession.sparkContext.addFile(model_file)
    name = model_file.rsplit("/", 1)[-1]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(SparkFiles.get(name))
        for batch in batches:
            # Only the texts of a range become Python strings, so a batch is not held twice.
            lengths = pc.utf8_length(batch["text"]).to_numpy()
            for a, b in ranges(np.cumsum(lengths, dtype=np.int64), SLICE_CHARS):
                texts = batch["text"][a:b].to_pylist()
                pieces = codec.encode(texts)
                n = np.array([len(p) for p in pieces])
                yield pa.RecordBatch.from_arrays([
                    batch["id"][a:b], pa.ListArray.from_arrays(np.append(0, np.cumsum(n)).astype(np.int32), np.concatenate(pieces)),
                    pa.array(n, pa.int64()), pa.array([codec.decode(p) == t.replace(GAP, " ") for p, t in zip(pieces, texts)])],
                    ["id", "pieces", "n_pieces", "restored"])
        codec.forget()  # the worker lives on and may do other work next

    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(convert, f"id {kind}, pieces array<int>, n_pieces long, restored boolean")
            .withColumnRenamed("id", id_column))
