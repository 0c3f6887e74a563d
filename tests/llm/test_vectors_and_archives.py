"""Vector operators against brute force; archives by round trip."""

import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import vector_links, vector_search, web_archive
from tessera.session import scratch_path

ODD_VECTORS = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [float("inf")] * 8, [None] + [1.0] * 7, [1.0, 2.0]]


def _vectors(n=260, width=8):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, width))
    rows = [(centres[i % 12] + rng.normal(scale=0.25, size=width)).astype(np.float32).tolist() for i in range(n)]
    return rows + rows[:40] + ODD_VECTORS


@pytest.fixture
def table(spark):
    rows = [(i * 5, v, "clash") for i, v in enumerate(_vectors())]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, vector string").repartition(4)


def _matrix():
    rows = np.zeros((len(_vectors()), 8))
    good = np.ones(len(rows), bool)
    for i, v in enumerate(_vectors()):
        good[i] = v is not None and None not in v and bool(np.isfinite(v).all())
        if good[i]:
            rows[i, :len(v)] = v
    return rows, good


def test_links_equal_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 60)
    monkeypatch.setattr(vector_links, "FIRST_DIRECTIONS", 2)
    rows, good = _matrix()
    norm = np.linalg.norm(rows, axis=1)
    linked = np.outer(good & (norm > 0), good & (norm > 0))
    linked &= rows @ rows.T >= 0.9 * np.outer(norm, norm)
    np.fill_diagonal(linked, False)
    label = np.arange(len(rows))
    for _ in rows:
        label = np.minimum(label, np.where(linked, label, len(rows)).min(1))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_links.link_vectors(table, 0.9).collect()}
    assert got == {i * 5: (int(linked[i].sum()), int(label[i]) * 5, bool(label[i] == i)) for i in range(len(rows))}
    assert vector_links.link_vectors(table.limit(0), 0.9).count() == 0


def test_search_equals_brute_force(spark, table, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 90)
    monkeypatch.setattr(vector_search, "RANGE_ROWS", 16)
    rows, good = _matrix()
    whole = np.floor(256 * rows).astype(int)
    want = {}
    for q in range(0, len(rows), 10):
        if good[q]:
            order = sorted((-int(whole[q] @ whole[i]), i * 5) for i in range(len(rows)) if good[i] and i != q)[:5]
            want |= {(q * 5, rank): (name, -score) for rank, (score, name) in enumerate(order, 1)}
    found = vector_search.search(table, F.col("vec_id") % 50 == 0)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == want
    assert vector_search.search(table.limit(0), F.lit(True)).count() == 0


def test_large_products_are_exact():
    big = np.array([[2.0 ** 30 + 1, 3.0]])
    assert vector_search.products(big, big)[0, 0] == (2 ** 30 + 1) ** 2 + 9
    with pytest.raises(OverflowError):
        vector_search.products(big * 2.0 ** 40, big)


@pytest.fixture
def pages(spark):
    rng = random.Random(1)
    rows = [(i, f"http://example.com/{i}?q=é", "<p>" + " ".join(rng.choices(["made", "up", "page", "ü"], k=90)) + "</p>") for i in range(60)]
    rows += [(100, None, None), (101, "a b\r\nX: y", ""), (102, "", "<p>twice</p>"), (103, "u", "<p>twice</p>"), (104, "u", "\r\n\r\n")]
    return spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, refers_to int").repartition(3)


def test_archives_give_the_pages_back(spark, pages):
    dictionary = web_archive.train_dictionary(pages)
    assert dictionary
    for held in (dictionary, b""):
        archives = web_archive.write_archives(pages, scratch_path(spark, "test-archive"), held)
        got = {int(r.page_id): r for r in web_archive.read_archives(archives).collect()}
        want = {r.page_id: (r.html or "").encode() for r in pages.collect()}
        assert {k: (r.payload_bytes, r.payload_digest) for k, r in got.items()} == {
            k: (len(p), web_archive.payload_digest(p)) for k, p in want.items()}
        assert all(bytes(r.payload) == want[k] for k, r in got.items() if r.record_type == "response")
        assert {k: r.refers_to for k, r in got.items() if r.record_type == "revisit"} == {100: "101", 102: "103"}
    assert web_archive.read_archives(web_archive.write_archives(pages.limit(0), scratch_path(spark, "test-archive"))).count() == 0


def test_damaged_archives_are_refused():
    record = web_archive.Record("urn:page:1", "response", "u", web_archive.payload_digest(b"x"), 1, b"x")
    out = io.BytesIO()
    web_archive.write_archive(out, [record, record], b"", "2020-01-01T00:00:00Z")
    assert list(web_archive.read_archive(io.BytesIO(out.getvalue()))) == [record, record]
    with pytest.raises(ValueError, match="cut off"):
        list(web_archive.read_archive(io.BytesIO(out.getvalue()[:-5])))
    packed = web_archive.pack_record(record, "2020-01-01T00:00:00Z")
    for bad in (packed[:-1], packed.replace(b"\r\n\r\nx", b"\r\n\r\ny")):
        with pytest.raises(ValueError):
            web_archive.unpack_record(bad)
