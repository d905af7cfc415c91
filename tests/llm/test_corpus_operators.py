"""Operators that compare rows with each other, against brute force."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from meteoframe.llm.components import connected_components
from meteoframe.llm.mixing import MOST_COPIES, WEIGHTS, mix_sources
from meteoframe.llm.near_duplicates import near_duplicates
from meteoframe.llm.top_products import numbered, top_products

from .rows import SCHEMA, documents, odd_texts, prose


def groups_by_brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().encode().split()
        sets.append({tuple(words)} if 0 < len(words) < size else set(zip(*(words[k:] for k in range(size)))))
    root = list(range(len(texts)))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return [find(k) for k in range(len(texts))]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(5)
    def edited(text, edits):
        words = text.split()
        for _ in range(edits):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
        return " ".join(words)
    passage = prose(77, 40)
    texts = odd_texts()[:-1] + [prose(k, 60) for k in range(30)]
    texts += [edited(texts[10 + k], k % 4) for k in range(20)]  # pairs
    texts += [edited(prose(99, 80), k % 7) for k in range(150)]  # a crowd, some of it just too far apart
    texts += [f"{passage} {prose(1000 + k, 60)}" for k in range(60)] + [f"{passage} {k}" for k in range(50)]
    texts += [prose(3, 60)] * 40
    rng.shuffle(texts)
    for size, percent in ((3, 85), (5, 80)):
        rows = near_duplicates(documents(spark, texts, extra=True), size, percent).collect()
        got = {r.doc_id: r.component_id for r in rows}
        assert [got[k] for k in range(len(texts))] == groups_by_brute_force(texts, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_near_duplicates_that_share_a_common_passage(spark):
    passage, texts = prose(77, 300), []
    for k in range(300):  # the second text of a pair has more words, and all differences are in rare ones
        text = f"{passage} {prose(2000 + k, 115)}"
        texts += [text, f"{text} {prose(3000 + k, 95)}"]
    got = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), 5, 80).collect()}
    assert [k for k in got if got[k] != k - k % 2] == []


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(205, 201), (201, 205), (300, 300)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    got = {r.node: r.component for r in found.collect()}
    assert got == {**{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}, 201: 201, 205: 201}


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(500, 8)) * rng.uniform(0.1, 3, (500, 1))
    vectors[50:60] = vectors[50]
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (None, [9.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>").withColumn("score", F.lit("x"))
    got: dict[int, list] = {}
    for r in top_products(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(1024 * vectors.astype(np.float32).astype(np.float64)).astype(np.int64)
    for query in range(0, 500, 50):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(500), -scores)) if k != query][:10]
        assert got[query] == [(k, scores[k]) for k in order]
    assert len(got) == 10
    assert top_products(table.limit(0), F.lit(True)).count() == 0


def test_numbered_blocks_stay_spread_over_tasks(spark):
    blocks = numbered(spark.range(0, 800, 10, 4).select(F.col("id").alias("block"), F.lit("x").alias("vectors")))
    rows = blocks.withColumn("task", F.spark_partition_id()).collect()
    assert {r.block: r.number for r in rows} == {10 * k: k for k in range(80)}
    assert len({r.task for r in rows}) == 4


def test_mixture_meets_its_targets(spark):
    texts = [prose(k, 5 + k % 40) for k in range(1500)] + odd_texts()[:-1]
    sources = ["big"] * 12 + ["a", "b", None, "tiny"] * 1
    docs = documents(spark, texts, sources=sources, extra=True)
    rows = mix_sources(docs).collect()
    by: dict = {}
    for r, source in zip(sorted(rows, key=lambda r: r.doc_id), (sources[k % 16] for k in range(len(texts))), strict=True):
        assert 0 <= r.taken <= MOST_COPIES * r.size and r.size == len((texts[r.doc_id] or "").encode().split())
        entry = by.setdefault(source, [0, 0, r.target, r.source_size])
        entry[0] += r.size
        entry[1] += r.taken
    names = sorted(by, key=lambda s: (s is None, s or ""))
    weight = {s: WEIGHTS[k % 3] for k, s in enumerate(names)}
    total, target = sum(v[0] for v in by.values()), dict.fromkeys(names, 0.0)
    free, left = set(names), float(total)
    while True:  # what is over a source's limit goes to the others
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > MOST_COPIES * by[s][0]}
        target |= share | {s: MOST_COPIES * by[s][0] for s in over}
        if not over:
            break
        free, left = free - over, left - sum(target[s] for s in over)
    for s in names:
        assert by[s][3] == by[s][0] and abs(by[s][2] - target[s]) < 1e-6 and abs(by[s][1] - target[s]) <= 45
    assert sorted(rows) == sorted(mix_sources(docs.coalesce(1)).collect())
    assert mix_sources(docs.limit(0)).count() == 0


def test_pipeline_stages(spark):
    texts = odd_texts() + [prose(k, 60) for k in range(40)] + [prose(3, 60), prose(60, 30) + " mail me@example.com now"]
    docs = documents(spark, texts, langs=("xx", None), sources=("a", "b", None), extra=True)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == corpus_pipeline.COLUMNS, name
    ids = lambda df: {r.doc_id for r in df.select("doc_id").collect()}
    everything = set(range(len(texts)))
    assert everything - ids(corpus_pipeline.with_language(spark, docs, "")) == {0, 1, 2, 4}
    assert everything - ids(corpus_pipeline.without_near_copies(spark, docs, "")) == {48}
    clean = {r.doc_id: r.text for r in corpus_pipeline.without_personal_data(spark, docs, "").collect()}
    assert clean == {k: t and t.replace("me@example.com", "<email>") for k, t in enumerate(texts)}
    pieces = corpus_pipeline.as_pieces(spark, docs, "").collect()
    assert {r.doc_id: r.text for r in pieces} == {k: t or "" for k, t in enumerate(texts)}
    empty = spark.createDataFrame([], SCHEMA)
    assert all(stage(spark, empty, "").count() == 0 for _, stage in corpus_pipeline.STAGES)


def test_near_copies_are_judged_by_row(spark):
    # Texts made up for the test: a copy and a unique text share id 7, and one text comes twice under the same id.
    copy, unique, twice = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(3, copy), (7, copy), (7, unique), (8, twice), (8, twice), (None, twice), (None, prose(4, 60)), (9, None), (9, None)]
    docs = spark.createDataFrame([(k, t, "xx", "a", 0) for k, t in rows], SCHEMA)
    left = [r.text for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([copy, unique, twice, prose(4, 60), None, None], key=str)
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect() if r.doc_id}
    assert groups == {(3, 3), (7, 3), (8, 8), (9, 9)}


def test_whole_pipeline(spark, tmp_path):
    texts = [prose(k, 60) for k in range(60)] + [prose(3, 60), None, "12 34", prose(70, 40) + " mail me@example.com now"]
    documents(spark, texts, sources=("a", "b", None)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert len(kept) > 20 and not kept & {61, 62} and len(kept & {3, 60}) < 2
    for r in rows:
        assert r.text == texts[r.doc_id].replace("me@example.com", "<email>") and r.piece_ids


def test_documents_stay_when_no_row_names_a_language(spark):
    docs = documents(spark, odd_texts(), langs=(None,))
    rows = corpus_pipeline.with_language(spark, docs, "").collect()
    assert {r.doc_id: r.lang for r in rows} == {3: None, 5: None, 6: None, 7: None}


def test_each_row_is_masked_by_its_own_personal_data(spark):
    # Addresses made up for the test, in rows without an id and in rows that share one.
    texts = [(None, "write to one@example.com"), (None, "no address"), (7, "two@example.com wrote"), (7, "it was sent by three@example.org")]
    docs = spark.createDataFrame([(k, t, "xx", "a", len(t)) for k, t in texts], SCHEMA)
    rows = corpus_pipeline.without_personal_data(spark, docs, "").collect()
    assert sorted(r.text for r in rows) == ["<email> wrote", "it was sent by <email>", "no address", "write to <email>"]
    assert all(r.n_chars == len(r.text) for r in rows)
