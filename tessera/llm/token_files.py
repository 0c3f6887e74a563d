"""Files of token numbers for training, as compressed byte or bit planes with an index.

Token numbers of a corpus stand one after the other, documents in ascending
order of their id.  A file holds them in blocks of fixed size.  A block is
transposed, so that all lowest bytes (or bits) of its numbers come first, then
the next ones; each such plane is compressed on its own, and the rarely used
high ones take next to no room.  An index of blocks and one of documents at the
file's end let a reader fetch any stretch without reading the rest:

    magic, bits of a plane | blocks | index: block sizes, documents | index length, checksum, magic
"""

from __future__ import annotations

import io
import json
import re
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import BinaryIO

import numpy as np
import pandas as pd
import regex
import zstandard
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.token_counts import byte_letters, slices

MAGIC = b"TOKPLANE"
FOOTER = struct.Struct("<QI8s")
BLOCK_IDS = 1 << 16
# Letters of the distinct words that a worker remembers, about, and token numbers read at a time.
MAX_LETTERS = 8_000_000
READ_IDS = 1 << 20
# Parts of words whose tokens a worker remembers.
MAX_PARTS = 200_000
# How a tokenizer file says that texts are composed and in lower case, cut by a pattern, and read as bytes.
USUAL_FORM = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
USUAL_SPLIT = {"type": "Split", "behavior": "Removed", "invert": True}
USUAL_BYTES = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}
LATIN = re.compile("[!-~¡-ɏ]+")


def pack(numbers: np.ndarray, bits: int = 8) -> list[bytes]:
    """Compressed planes of ``bits`` (8 or 1) each, the lowest first."""
    data = np.ascontiguousarray(numbers).astype(numbers.dtype.newbyteorder("<")).view(np.uint8).reshape(-1, numbers.itemsize)
    planes = data.T if bits == 8 else np.packbits(np.unpackbits(data, axis=1, bitorder="little").T, axis=1)
    return [zstandard.compress(np.ascontiguousarray(p).tobytes()) for p in planes]


def unpack(planes: list[bytes], n: int, kind: str, bits: int = 8) -> np.ndarray:
    """The ``n`` numbers of type ``kind`` that ``pack`` made these planes of."""
    size = n if bits == 8 else -(-n // 8)
    data = np.stack([np.frombuffer(zstandard.decompress(p, max_output_size=size), np.uint8) for p in planes])
    if data.shape != (np.dtype(kind).itemsize * 8 // bits, size):
        raise ValueError("a plane has the wrong length")
    if bits == 1:
        data = np.packbits(np.unpackbits(data, axis=1, count=n), axis=0, bitorder="little")
    return np.ascontiguousarray(data.T).view(np.dtype(kind).newbyteorder("<")).ravel()


def _write_array(out: BinaryIO, numbers: np.ndarray) -> None:
    planes = pack(numbers)
    out.write(struct.pack(f"<QB{len(planes)}Q", len(numbers), len(planes), *map(len, planes)) + b"".join(planes))


def _read_array(source: BinaryIO, kind: str) -> np.ndarray:
    n, count = struct.unpack("<QB", source.read(9))
    sizes = struct.unpack(f"<{count}Q", source.read(8 * count))
    return unpack([source.read(size) for size in sizes], n, kind) if n else np.empty(0, kind)


class TokenWriter:
    """Writes documents' token numbers to one file; ``close`` writes the index."""

    def __init__(self, out: BinaryIO, bits: int = 8):
        self.out, self.bits = out, bits
        self.held: list[np.ndarray] = []
        self.waiting = 0
        self.blocks: list[list[int]] = []
        self.names: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        out.write(MAGIC + bytes([bits]))

    def add(self, names: list[int | None], counts: np.ndarray, ids: np.ndarray) -> None:
        """Add documents with their names (a null one stays null), sizes and token numbers, one after the other."""
        self.names.append(np.array([(n is not None, n or 0) for n in names], np.int64).reshape(-1, 2))
        self.counts.append(counts)
        self.held.append(ids.astype(np.uint32))
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._write_blocks(self.waiting // BLOCK_IDS * BLOCK_IDS)

    def _write_blocks(self, n: int) -> None:
        ids = np.concatenate([*self.held, np.empty(0, np.uint32)])
        for start in range(0, n, BLOCK_IDS):
            planes = pack(ids[start:min(n, start + BLOCK_IDS)], self.bits)
            self.blocks.append(list(map(len, planes)))
            self.out.write(b"".join(planes))
        self.held, self.waiting = [ids[n:]], len(ids) - n

    def close(self) -> tuple[int, int]:
        """Number of documents and of token numbers written."""
        self._write_blocks(self.waiting)
        names = np.concatenate([*self.names, np.empty((0, 2), np.int64)])
        counts = np.concatenate([*self.counts, np.empty(0, np.int64)]).astype(np.int64)
        index = io.BytesIO()
        for numbers in (np.array(self.blocks, np.int64).ravel(), names[:, 0].astype(np.uint8), names[:, 1], counts):
            _write_array(index, numbers)
        data = index.getvalue()
        self.out.write(data + FOOTER.pack(len(data), zlib.crc32(data), MAGIC))
        return len(counts), int(counts.sum())


class TokenFile:
    """Reader of one file: its documents' names and places, and any stretch of token numbers."""

    def __init__(self, source: BinaryIO):
        self.source = source
        end = source.seek(0, io.SEEK_END)
        source.seek(max(0, end - FOOTER.size))
        tail = source.read(FOOTER.size)
        length, checksum, magic = FOOTER.unpack(tail) if len(tail) == FOOTER.size else (0, 0, b"")
        source.seek(max(0, end - FOOTER.size - length))
        data = source.read(length)
        if magic != MAGIC or zlib.crc32(data) != checksum:
            raise ValueError("the file has no valid index")
        source.seek(0)
        self.bits = source.read(len(MAGIC) + 1)[-1]
        index = io.BytesIO(data)
        sizes, known, names, counts = (_read_array(index, kind) for kind in ("i8", "u1", "i8", "i8"))
        self.sizes = sizes.reshape(-1, 32 // self.bits)
        self.offsets = len(MAGIC) + 1 + np.append(0, np.cumsum(self.sizes.sum(1)))
        self.names = [n if k else None for n, k in zip(names.tolist(), known.tolist())]
        self.ends = np.cumsum(counts)
        self.starts = self.ends - counts

    def read(self, start: int, stop: int) -> np.ndarray:
        """Token numbers ``start`` to ``stop`` of the file; only the blocks that hold them are read."""
        total = int(self.ends[-1]) if len(self.ends) else 0
        if not 0 <= start <= stop <= total:
            raise ValueError(f"{start} to {stop} is not inside a file of {total}")
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        if start == stop:
            return np.empty(0, np.uint32)
        self.source.seek(int(self.offsets[first]))
        found = []
        for block in range(first, last):
            planes = [self.source.read(size) for size in self.sizes[block].tolist()]
            found.append(unpack(planes, min(BLOCK_IDS, total - block * BLOCK_IDS), "u4", self.bits))
        return np.concatenate(found)[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]


class _Numbers(dict):
    """Numbers new keys in the order of their coming, and lists them."""

    def __init__(self, *keys):
        super().__init__(zip(keys, range(len(keys))))
        self.new: list = []

    def __missing__(self, key) -> int:
        self.new.append(key)
        number = self[key] = len(self)
        return number


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once; ``end_id`` follows every text.

    The library takes long to normalise and split a word.  Where it does that
    in the usual way (composed, in lower case, by one pattern, as bytes), words
    of Latin letters are split here and only their parts go to its model.
    """

    def __init__(self, path: str, end_id: int):
        self.tokenizer, self.end_id = Tokenizer.from_file(path), end_id
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.specials = [t["content"] for t in spec["added_tokens"]]
        split = (spec["pre_tokenizer"] or {}).get("pretokenizers") or [{}]
        usual = (spec["normalizer"] == USUAL_FORM and len(split) == 2 and split[1] == USUAL_BYTES
                 and {k: v for k, v in split[0].items() if k != "pattern"} == USUAL_SPLIT and "Regex" in split[0]["pattern"])
        self.pattern = regex.compile(split[0]["pattern"]["Regex"]) if usual else None
        letters = {ord(byte): letter for letter, byte in byte_letters().items()}
        model = self.tokenizer.model

        @lru_cache(MAX_PARTS)
        def part(text: str) -> bytes:
            found = model.tokenize(text if text.isascii() else text.encode().decode("latin-1").translate(letters))
            return array("I", [t.id for t in found]).tobytes()

        self.part = part
        whole, *parts = self._library(["a b  c\nd", "a", "b", "c", "d"])
        if whole != sum(parts, []):
            raise ValueError("the tokenizer does not drop white space")
        self._forget()

    def _forget(self) -> None:
        """Words encoded so far: their numbers, and the tokens of all in one array; None stands for a text's end."""
        self.words = _Numbers(None)
        self.flat, self.ends, self.letters = np.array([self.end_id], np.uint32), np.array([0, 1]), 0

    def _library(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _tokens(self, words: list[str]) -> list[bytes]:
        """Tokens of each word, four bytes each; as bytes they cost the garbage collector nothing."""
        latin = [self.pattern is not None and LATIN.fullmatch(w) is not None and not any(s in w for s in self.specials) for w in words]
        others = iter(self._library([w for w, known in zip(words, latin) if not known]))
        return [b"".join(map(self.part, self.pattern.findall(w.lower()))) if known else array("I", next(others)).tobytes()
                for w, known in zip(words, latin)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of tokens of each text, its end included, and the tokens of all."""
        if self.letters > MAX_LETTERS:
            self._forget()
        words = [w for text in texts for w in (*text.replace("\n", " ").split(" "), None)]
        codes = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        if new := self.words.new:
            self.words.new = []
            found = self._tokens(new)
            self.letters += sum(map(len, new))
            self.flat = np.concatenate([self.flat, np.frombuffer(b"".join(found), np.uint32)])
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(list(map(len, found)), dtype=np.int64) // 4)
        starts, taken = self.ends[codes], self.ends[codes + 1] - self.ends[codes]
        ends = np.cumsum(taken)
        ids = self.flat[np.arange(taken.sum()) + np.repeat(starts - ends + taken, taken)]
        return np.diff(ends[codes == 0], prepend=0), ids


@lru_cache(1)
def load_encoder(path: str, end_id: int) -> WordEncoder:
    return WordEncoder(path, end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, text: str = "text",
                      id_column: str = "doc_id", bits: int = 8) -> DataFrame:
    """Encode every whole text and write all to files under ``folder``: ``(path, start, n_documents, n_tokens)``.

    Documents stand in ascending order of their id over all files, null first;
    rows that share an id are told apart by a hash of their text.  ``start``
    counts the token numbers of all files before.  A null text counts as empty
    and has its end only.  ``tokenizer_file`` is of the ``tokenizers`` library,
    whose numbers these are, without other added tokens; it is shipped to the
    executors.  ``folder`` is a URI on storage that all executors share; a task
    that runs again writes a new file, and only the files of the tasks that
    counted are listed, in a checkpoint.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    name, prefix = tokenizer_file.rsplit("/", 1)[-1], f"{folder.rstrip('/')}/tokens"

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = next(frames, None)
        if first is None:
            return
        encoder = load_encoder(SparkFiles.get(name), end_id)
        uri = f"{prefix}-{uuid.uuid4().hex}.planes"
        system, path = fs.FileSystem.from_uri(uri)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as out:
            writer = TokenWriter(out, bits)
            for frame in chain([first], frames):
                names = [None if missing else n for n, missing in zip(frame.id.tolist(), frame.missing)]
                for a, b in slices(frame.text):
                    writer.add(names[a:b], *encoder.encode(frame.text.iloc[a:b].tolist()))
            documents, tokens = writer.close()
        yield pd.DataFrame({"path": [uri], "missing": [first.missing.iloc[0]], "first": [first.id.iloc[0]],
                            "tie": [first.tie.iloc[0]], "n_documents": [documents], "n_tokens": [tokens]})

    number = F.col(id_column).cast("long")
    rows = docs.select(number.isNull().alias("missing"), F.coalesce(number, F.lit(0).cast("long")).alias("id"),
                       F.xxhash64(text).alias("tie"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    order = [F.desc("missing"), "id", "tie"]
    written = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
               .mapInPandas(write, "path string, missing boolean, first long, tie long, n_documents long, n_tokens long").checkpoint())
    # One row a file.
    before = Window.orderBy(F.desc("missing"), "first", "tie").rowsBetween(Window.unboundedPreceding, -1)
    return written.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"), "n_documents", "n_tokens")


def read_token_files(files: DataFrame) -> DataFrame:
    """Documents of the listed files: ``(doc_id, start, ids)``.

    ``start`` counts the token numbers of all documents before, and ``ids`` has
    the document's own, four bytes each, the lowest first.  A file that is cut
    off or damaged fails the read, as does one with fewer documents than listed.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for uri, start, documents in zip(frame.path, frame.start, frame.n_documents):
                system, path = fs.FileSystem.from_uri(uri)
                with system.open_input_file(path) as source:
                    file = TokenFile(source)
                    if len(file.names) != documents:
                        raise ValueError(f"{uri} has {len(file.names)} documents, not {documents}")
                    a = 0
                    while a < documents:
                        low = int(file.starts[a])
                        b = max(a + 1, int(np.searchsorted(file.ends, low + READ_IDS, "right")))
                        ids = file.read(low, int(file.ends[b - 1])).tobytes()
                        cuts = 4 * (file.starts[a:b] - low), 4 * (file.ends[a:b] - low)
                        yield pd.DataFrame({"doc_id": pd.array(file.names[a:b], "Int64"), "start": start + file.starts[a:b],
                                            "ids": [ids[i:j] for i, j in zip(*(c.tolist() for c in cuts))]})
                        a = b

    spread = files.repartition(max(1, files.count()))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")
