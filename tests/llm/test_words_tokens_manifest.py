"""Spelling variants and manifests against brute force; token files against the library and by round trip."""

import io
import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tessera.llm import merkle_manifest, spelling_variants, token_files
from tessera.session import scratch_path


def _edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _variants(texts, least_length, least_count, ratio):
    """Brute force: every pair of words."""
    counts = Counter(w for t in texts for w in _runs(t) if len(w) >= least_length)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    near = {w: [v for v in counts if _edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best and counts[best] >= ratio * counts[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def _runs(text):
    out = [""]
    for c in text or "":
        letter = "a" <= c <= "z" or "A" <= c <= "Z" or "À" <= c <= "ÿ"
        out = [*out[:-1], out[-1] + (c.lower() if c < "À" else c)] if letter else [*out, ""]
    return filter(None, out)


def test_variants_equal_brute_force(spark, monkeypatch):
    # Made-up words with made-up slips: letters left out, doubled and replaced.
    rng = random.Random(5)
    words = ["".join(rng.choices("abdegknrtuéÉ", k=rng.randrange(4, 9))) for _ in range(60)] + ["z" * 3000, "z" * 3001, "aaaa", "AAAB"]
    texts = [None, "", " 1,2 ", "same same same", "same same same", "chains " * 200 + "chainz " * 20 + "chainzz " * 2]
    for word in words:
        for _ in range(3):
            slip, at = list(word), rng.randrange(len(word))
            slip[at] = rng.choice(["", slip[at] * 2, rng.choice("abdé")])
            texts += [" ".join([word] * rng.choice([1, 5, 60]) + ["".join(slip)] * rng.choice([1, 2, 6]))]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(4)
    for letters in (spelling_variants.BLOCK_LETTERS, 60):  # blocks as they are, and cut into parts
        monkeypatch.setattr(spelling_variants, "BLOCK_LETTERS", letters)
        got = {r.word: tuple(r)[1:] for r in spelling_variants.spelling_variants(docs, least_length=4, ratio=5).collect()}
        want = _variants(texts, 4, 2, 5)
        assert got == want and any(v[0] != v[1] for v in want.values() if v[0])
    assert spelling_variants.spelling_variants(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_give_the_numbers_back(bits):
    rng = np.random.default_rng(1)
    for kind, n in (("u4", 0), ("u4", 1), ("u4", 1000), ("i8", 77)):
        numbers = rng.integers(0, 1 << 31, n).astype(kind)
        assert (token_files.unpack(token_files.pack(numbers, bits), n, kind, bits) == numbers).all()


@pytest.mark.parametrize("bits", [1, 8])
def test_any_stretch_can_be_read(monkeypatch, bits):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 10)
    out, ids = io.BytesIO(), np.arange(95) * 1000
    writer = token_files.TokenWriter(out, bits)
    writer.add([5, None, 7], np.array([3, 0, 40]), ids[:43])
    writer.add([8], np.array([52]), ids[43:])
    assert writer.close() == (4, 95)
    file = token_files.TokenFile(out)
    assert file.names == [5, None, 7, 8] and file.starts.tolist() == [0, 3, 3, 43]
    for start, stop in ((0, 95), (0, 0), (9, 11), (10, 20), (43, 95), (95, 95)):
        assert file.read(start, stop).tolist() == ids[start:stop].tolist()
    with pytest.raises(ValueError, match="not inside"):
        file.read(0, 96)
    for damaged in (out.getvalue()[:-1], out.getvalue()[:-30] + b"x" + out.getvalue()[-29:], b""):
        with pytest.raises(ValueError, match="no valid index"):
            token_files.TokenFile(io.BytesIO(damaged))


def test_token_files_hold_what_the_library_gives(spark, tokenizer_dir):
    from tokenizers import Tokenizer
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    rng = random.Random(2)
    # Made-up texts: white space of all kinds, special strings, marks that join letters, repeats, long ones.
    texts = ["".join(rng.choice(["a", "B", "'s", "don't", " ", "  ", "\n", "\t", " ", "\x1c", "́", "é", "Σ", "1", "²", "!?", "<|endoftext|>", "日本"])
                     for _ in range(rng.randrange(60))) for _ in range(200)]
    texts += [None, "", " ", "x" * 5000, "word " * 5000]
    rows = [(i * 3 - 50, t) for i, t in enumerate(texts)] + [(None, "no id"), (7, "twice"), (7, "twice")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int").repartition(6)
    library = Tokenizer.from_file(path)
    want = Counter((i, *library.encode(t or "", add_special_tokens=False).ids, 2) for i, t in rows)
    files = token_files.write_token_files(docs, scratch_path(spark, "test-tokens"), path, end_id=2)
    got = sorted(token_files.read_token_files(files).collect(), key=lambda r: r.start)
    assert Counter((r.doc_id, *np.frombuffer(r.ids, "<u4").tolist()) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: (i is not None, i))
    assert [r.start for r in got] == [sum(len(r.ids) // 4 for r in got[:k]) for k in range(len(got))]
    empty = token_files.write_token_files(docs.limit(0), scratch_path(spark, "test-tokens"), path, end_id=2)
    assert token_files.read_token_files(empty).count() == 0


def test_addresses_keep_subtrees_together():
    for levels in range(1, 8):
        places = [merkle_manifest.addresses(levels, d, np.arange(1 << d)).tolist() for d in range(levels)]
        assert sorted(p for depth in places for p in depth) == list(range((1 << levels) - 1))
    # Five levels: two on top, then four subtrees of three.
    assert merkle_manifest.addresses(5, 2, np.arange(4)).tolist() == [3, 10, 17, 24]


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes):
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


def test_manifest_shows_what_changed(spark):
    rows = [(i, f"text {i}" if i % 9 else None, "ab"[i % 3 > 0]) for i in range(41)] + [(50, "x" * 100_000, None), (51, "", "é"), (52, "same", "é")]
    kind = "doc_id long, text string, lang string, leaf int"
    docs = spark.createDataFrame([(*r, 1) for r in rows], kind).repartition(5)

    def leaf(row):
        return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:2]))

    subroots = {g: _root([leaf(r) for r in rows if r[2] == g]) for g in (None, "a", "b", "é")}
    changed = [(i, "", g) if i in (0, 7) else (i, t, g) for i, t, g in rows if i != 8] + [(99, "new", "a")]
    for height in (1, 3, 12):
        manifest = merkle_manifest.build_manifest(docs, ["doc_id", "text"], height=height)
        assert manifest.root == _root(list(subroots.values()))
        now = spark.createDataFrame([(*r, 1) for r in changed], kind)
        got = {r.doc_id: r for r in merkle_manifest.verify(now, manifest, ["doc_id", "text"]).collect()}
        assert {i: (r.leaf, r.subroot) for i, r in got.items()} == {r[0]: (leaf(r), subroots[r[2]]) for r in rows}
        assert {i for i, r in got.items() if not r.verified} == {0, 7, 8} and got[8].folded_root is None
    # The order of rows does not count, repeated rows do.
    again = merkle_manifest.build_manifest(docs.orderBy("text"), ["doc_id", "text"])
    assert again.root == manifest.root != merkle_manifest.build_manifest(docs.union(docs.limit(1)), ["doc_id", "text"]).root
    empty = merkle_manifest.build_manifest(docs.limit(0), ["doc_id", "text"])
    assert empty.root == _hash() and merkle_manifest.verify(docs, empty, ["doc_id", "text"]).count() == 0
