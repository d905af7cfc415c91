"""Whitening, fingerprints and ranked search, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from meteoframe.llm.fingerprints import ENTRIES, KMER, PIECE, SELECTED, fingerprint_documents, with_next
from meteoframe.llm.lexical_search import search
from meteoframe.llm.whitening import principal_directions, whiten

from .rows import SCHEMA, documents, odd_texts, prose


def test_singular_values_and_directions():
    rng = np.random.default_rng(0)
    orthogonal = lambda n, k: np.linalg.qr(rng.normal(size=(n, k)))[0]
    for m in (rng.normal(size=(200, 64)), rng.normal(size=(90, 1)), np.zeros((5, 4)), orthogonal(90, 30) * 7,
              rng.normal(size=(200, 30)) * 10.0 ** -np.arange(30), rng.normal(size=(90, 5)) @ rng.normal(size=(5, 20)),
              orthogonal(90, 24) * np.repeat(np.arange(12, 0, -1), 2) @ orthogonal(24, 24)):
        values, found = principal_directions(np.linalg.qr(m, mode="r"), 8)
        exact, count = np.linalg.svd(m, compute_uv=False) ** 2, found.shape[1]
        assert count == min(8, (exact > 1e-20 * exact[0]).sum())
        assert np.allclose(values[:count], exact[:count], rtol=1e-13, atol=0)
        assert np.abs(found.T @ found - np.eye(count)).max(initial=0) < 1e-12
        assert np.abs(m.T @ (m @ found) - found * values[:count]).max(initial=0) <= 1e-12 * exact[0]


def test_whitened_vectors_equal_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(400, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    vectors[300:] = vectors[7]  # copies count once
    odd = [(900, None), (901, [None] * 20), (902, [float("nan")] * 20), (903, [float("inf")] * 20), (None, vectors[0].tolist()), (5, vectors[1].tolist())]
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + odd, "vec_id bigint, embedding array<float>")
    rows = whiten(table.withColumn("n", F.lit("x")).repartition(5)).collect()
    assert len(rows) == 402 * 16
    x = np.floor(64 * vectors.astype(np.float64)).astype(np.int64) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(0)
    variance = np.linalg.eigvalsh(np.cov(different.T - 1_000_000.0, bias=True))[::-1]
    directions = np.linalg.eigh(np.cov(different.T - 1_000_000.0, bias=True))[1][:, ::-1]
    expected = ((x - sums / n) @ directions / np.sqrt(variance))[:, :16]
    got = {(r.vec_id, r.component): r for r in rows}
    signs = {c: np.sign(expected[9, c - 1] * got[9, c].whitened) for c in range(1, 17)}
    for (k, c), r in got.items():
        if k is not None and k != 5:
            assert math.isclose(r.whitened * signs[c], expected[k, c - 1], rel_tol=1e-6, abs_tol=1e-6)
            assert r.n == n and r.deviation == int(((n * x[k] - sums) ** 2).sum()) and r.identity_error < 1e-9
            assert math.isclose(r.explained, variance[c - 1] / variance.sum(), rel_tol=1e-9)


def test_whitening_without_vectors_or_variance(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    for rows in ([], [(1, None)], [(1, [])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whiten(table(rows)).count() == 0
    ragged = whiten(table([(1, [1.0]), (2, [2.0, 5.0]), (3, [3.0e38, 1.0])])).collect()
    assert {r.vec_id for r in ragged} == {1, 2, 3}


def plain_selection(text: str) -> list[tuple]:
    """Numbered k-mers of a text: the units that fingerprints select from."""
    pieces = re.findall(PIECE.replace(r"\x{2E80}", "⺀").replace(r"\x{FFFF}", "￿"), text)
    seen, out = Counter(), []
    for k in range(len(pieces)):
        kmer = tuple(pieces[k:k + KMER])
        out.append((kmer, seen[kmer]))
        seen[kmer] += 1
    return out


def test_fingerprints_follow_order_and_edits(spark):
    words = prose(5, 400).split()
    moved = " ".join(words[200:] + words[:200])
    edited = " ".join(w if k % 100 else "edit" for k, w in enumerate(words))
    texts = odd_texts() + [" ".join(words), " ".join(words), edited, moved, "same words again " * 50, "same words again " * 51]
    rows = {r.doc_id: r for r in fingerprint_documents(documents(spark, texts, extra=True)).collect()}
    assert len(rows) == len(texts)
    entries = {k: re.findall(".{8}", r.fingerprint) for k, r in rows.items()}
    for k, text in enumerate(texts):
        after, half = texts[k - 1] or "", len(text or "") // 2
        changed = (text or "")[:len(text or "") - half] + after[:half]
        assert rows[k].edited_sha256 == hashlib.sha256(changed.encode()).hexdigest() and rows[k].n_chars == len(text or "")
        assert len(entries[k]) == (ENTRIES if plain_selection(text or "") else 0)
        assert 0 <= rows[k].near_edited <= 1 and 0 <= rows[k].near_next <= 1
    whole, n = len(odd_texts()), ENTRIES
    like = lambda a, b: sum(x == y for x, y in zip(entries[a], entries[b])) / n
    assert entries[whole] == entries[whole + 1] and rows[whole + 1].near_next == 1
    assert like(whole, whole + 2) > 0.6  # few edits
    # Half of all pairs of k-mers change their order when halves are swapped: a set of k-mers would hardly notice.
    assert 0.25 < like(whole, whole + 3) < 0.75 and SELECTED == 2
    assert like(whole, whole + 4) == 0 and 0.8 < like(whole + 4, whole + 5) < 1  # numbers tell repeats apart


def test_next_document_across_ranges(spark):
    rng = random.Random(2)
    ids = [None] * 30 + [7] * 40 + [rng.randrange(-50, 10**12) for _ in range(200)]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id bigint, text string").repartition(4)
    for parts in (1, 3, 50):
        rows = with_next(docs, {"own": F.col("doc_id")}, parts).collect()
        follow = {r.text: r.next.text for r in rows}
        at, ring = rows[0].text, []
        for _ in ids:
            ring.append(ids[int(at.split()[1])])
            at = follow[at]
        assert at == rows[0].text and len(set(follow.values())) == len(ids)  # one ring through all rows
        top = ring.index(max(i for i in ids if i is not None))
        ring = ring[top:] + ring[:top]
        assert ring == sorted([i for i in ids if i is not None], reverse=True) + [None] * 30
    assert [r.next.text for r in with_next(docs.limit(1), {}).collect()] == [r.text for r in docs.limit(1).collect()]
    assert fingerprint_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_search_equals_brute_force(spark):
    rng = random.Random(9)
    common = prose(1, 60).split()
    text = lambda k: " ".join(rng.choice(common) if rng.random() < 0.7 else prose(rng.randrange(300), 1) for _ in range(rng.choice([3, 40, 400])))
    texts = odd_texts() + [text(k) for k in range(600)] + ["Same-text, same_Text!"] * 15
    items = [(k, " ".join(rng.choice(texts[9:600]).split()[:25])) for k in range(25)] + [(90, None), (91, " .. "), (92, "same text"), (93, "neverseen")]
    docs = documents(spark, texts, extra=True)
    terms = [Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for t in texts]
    n_docs, total = sum(map(bool, terms)), sum(sum(t.values()) for t in terms)
    held = Counter(w for t in terms for w in t)
    expected = {}
    for item, asked in items:
        words = set(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (asked or "").lower()))
        weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) for w in words}
        scores = []
        for k, t in enumerate(terms):
            damping = 10 + 90 * sum(t.values()) * n_docs // total
            scores.append((-sum(weight[w] * (10**9 * t[w] // (1000 * t[w] + 8 * damping)) for w in words), k))
        expected |= {(item, r): (k, -s) for r, (s, k) in enumerate(sorted(scores)[:10], 1) if s < 0}
    got = {(r.item_id, r.rank): (r.doc_id, r.score) for r in search(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    assert got == expected
    assert search(docs.limit(0), spark.createDataFrame(items, "item_id bigint, text string")).count() == 0
    assert search(docs, spark.createDataFrame([], "item_id bigint, text string")).count() == 0
