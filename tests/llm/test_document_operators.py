"""Operators that judge or change single documents, against plain Python versions."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteoframe.llm.language_id import identify_language
from meteoframe.llm.language_model import score_texts
from meteoframe.llm.pieces import _SINGLE, Vocabulary, decode_pieces, portions, sample_pieces, sample_units
from meteoframe.llm.pii import KINDS, find_personal_data, fixed_spans, masked, passes_luhn
from meteoframe.llm.quality_model import grow_trees, score_quality
from meteoframe.llm.quality_rules import judge_documents
from meteoframe.llm.token_files import read_token_files, token_checksums, write_token_files
from meteoframe.session import new_run_dir

from .rows import SCHEMA, documents, odd_texts, prose

TOKENIZERS = os.environ["TOKENIZER_DIR"]


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rules_count_and_judge(spark):
    texts = odd_texts() + [prose(k, 80) for k in range(10, 60)]
    repeated = " ".join(["one two three four five six seven eight"] * 4)
    texts += [repeated, " ".join(w + "###" for w in prose(7, 80).split()), "same line here\n" * 3 + prose(8, 60)]
    got = {r.doc_id: r for r in judge_documents(documents(spark, texts, extra=True)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        words = words_of(text)
        places = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + j for i in range(len(words) - 7) if places[tuple(words[i:i + 8])] > 1 for j in range(8)}
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                    len(lines) - len(set(lines)), len(covered))
        row = got[k]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert all(got[k].kept for k in range(len(odd_texts()), len(odd_texts()) + 50))
    assert not got[len(texts) - 3].kept and not got[len(texts) - 2].kept


def test_small_source_of_symbols_is_judged_by_its_own_kind(spark):
    code = [" ".join(w + "#" * (k % 3) + "=" for k, w in enumerate(prose(s, 80).split())) for s in range(150)]
    rows = [(k, t, "xx", "code", len(t)) for k, t in enumerate(code)]
    rows += [(1000 + k, prose(k, 80), "xx", "prose", 0) for k in range(600)] + [(5000, code[0], "xx", "prose", 0)]
    kept = {r.doc_id: r.kept for r in judge_documents(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all(kept[k] for k in range(150)) and not kept[5000]


def test_fixed_spans_equal_plain_patterns():
    plain = {
        0: (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        1: (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        2: (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and passes_luhn(re.sub(r"\D", "", m))),
        3: (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    rng = np.random.default_rng(3)
    parts = ["a", "b.c", "@", "@", ".", "..", "1.2.3.4", "255", ".", "+1", " (555) ", "123-4567", "4539578763621486", " ", "-", "é", "_", "0", "%"]
    for _ in range(4000):
        text = "".join(rng.choice(parts, rng.integers(1, 14)))
        expected = sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in plain.items()
                          for m in re.finditer(pattern, text) if valid(m[0]))
        assert fixed_spans(text) == expected, text
    assert fixed_spans("x" * 300_000 + "1" * 300_000) == []  # linear in the length of a run


def test_context_reveals_unseen_identifiers(spark):
    # Invented numbers: most have the form of a phone number, some lack the country code.
    texts = [f"{prose(k, 20)} member phone: +1 555 010 {1000 + k} {prose(k + 99, 10)}" for k in range(12)]
    texts += [f"{prose(50, 20)} member phone: 5550107777 {prose(51, 10)}", f"{prose(52, 20)} 5550108888 items", None, ""]
    found = find_personal_data(documents(spark, texts, extra=True))
    spans = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if KINDS[s.kind] == "identifier"] for r in found.collect()}
    assert len(spans) == len(texts)
    assert {k: v for k, v in spans.items() if v} == {12: ["5550107777"]}
    hidden = spark.createDataFrame([("é a@b.co 5", [(2, 0, 8)])], "t string, s array<struct<start:int,kind:int,end:int>>")
    assert hidden.select(masked(F.col("t"), F.col("s"))).first()[0] == "é <email> 5"


def test_revealed_identifiers_reveal_further_ones(spark):
    # Invented numbers: "phone:" is learned from full ones, and "call" only from those that "phone:" reveals.
    texts = [f"{prose(k, 20)} phone: +1 555 010 {1000 + k}" for k in range(12)]
    texts += [f"{prose(k, 20)} {word} 555010777{k}" for word in ("phone:", "call") for k in range(5)] + [f"{prose(60, 20)} call 5550109999"]
    last = find_personal_data(documents(spark, texts)).filter(F.col("doc_id") == len(texts) - 1).first()
    assert [texts[-1][s.start:s.end] for s in last.spans] == ["5550109999"]


def test_search_for_identifiers_goes_on_until_it_settles(spark):
    # Invented numbers: each of six words precedes some numbers that the word before it reveals, and some of its own.
    names, texts = ["ring:", "dial", "cell", "desk", "home", "fax"], [f"{prose(k, 20)} phone: +1 555 010 {1000 + k}" for k in range(12)]
    for step, (known, new) in enumerate(zip(["phone:", *names], names)):
        texts += [f"{prose(k, 20)} {word} 5550{step}0777{k}" for word in (known, new) for k in range(5)]
    texts += [f"{prose(60, 20)} fax 5550109999", f"{prose(61, 20)} phone: 48213", f"{prose(62, 20)} page 48213"]
    rows = {r.doc_id: r.spans for r in find_personal_data(documents(spark, texts), least_confidence=0.3).collect()}
    found = [[texts[k][s.start:s.end] for s in rows[k]] for k in range(len(texts) - 3, len(texts))]
    assert found == [["5550109999"], ["48213"], []]


def test_language_of_held_out_texts(spark):
    texts = [prose(k, 40, ("xx", "yy")[k % 2]) for k in range(300)] + odd_texts()
    docs = documents(spark, texts, langs=("xx", "yy"), extra=True)
    got = {r.doc_id: r for r in identify_language(docs, F.col("doc_id") < 200).collect()}
    assert np.mean([got[k].lang_pred == ("xx", "yy")[k % 2] for k in range(200, 300)]) > 0.95
    assert [got[300 + k].lang_pred for k in (0, 1, 2, 4)] == ["und"] * 4
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in identify_language(docs, F.lit(False)).collect()} == {"und"}


def test_quality_model_on_held_out_texts(spark):
    texts = [prose(k, 50) if k % 3 else " ".join(w + "$$$" for w in prose(k, 50).split()) for k in range(400)] + odd_texts()
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(5, 0), (6, None)], "doc_id bigint, quality int")
    got = {r.doc_id: r for r in score_quality(documents(spark, texts, extra=True), labels, F.col("doc_id") < 300).collect()}
    assert len(got) == len(texts)
    assert np.mean([got[k].predicted == int(k % 3 > 0) for k in range(300, 400)]) > 0.95
    assert grow_trees(np.zeros((0, 3)), np.zeros(0)).score(np.zeros((2, 3))).tolist() == [0.5, 0.5]


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    texts = odd_texts() + [prose(k, 100) for k in range(20)]
    path, file = new_run_dir(spark, "tokens"), os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    write_token_files(documents(spark, texts, extra=True), path, file)
    tokenizer = Tokenizer.from_file(file)
    start, rows = 0, read_token_files(spark, path).orderBy("doc_id").collect()
    sums = {r.doc_id: r.ids_crc32 for r in token_checksums(read_token_files(spark, path)).collect()}
    for row, text in zip(rows, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids)
        assert sums[row.doc_id] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_are_drawn_by_their_probability():
    """Frequencies of 20,000 draws against all segmentations of a word, listed one by one."""
    words, text, draws = Vocabulary.load(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), sharpness=0.5), b" cats", 20_000
    weight = dict(zip(words.piece.tolist(), words.weight.tolist())) | {int(k): _SINGLE for k in words.single}

    def ways(rest: bytes) -> list[tuple[tuple[int, ...], float]]:
        if not rest:
            return [((), 0.0)]
        return [((k, *ids), weight[k] + more) for k, piece in enumerate(words.pieces) if piece and rest.startswith(piece)
                for ids, more in ways(rest[len(piece):])]

    chance = {ids: np.exp(w) for ids, w in ways(text)}
    ids, counts = sample_units([text[1:]] * draws, np.random.default_rng(5).integers(0, 2 ** 63, draws).astype(np.uint64), words)
    drawn = Counter(tuple(row.tolist()) for row in np.split(ids, np.cumsum(counts)[:-1]))
    assert set(drawn) <= set(chance) and len(drawn) > 5
    for way, p in chance.items():
        p /= sum(chance.values())
        assert abs(drawn[way] / draws - p) < 5 * np.sqrt(p / draws) + 5 / draws


def test_portions_hold_all_rows_and_little_text():
    batch = pa.record_batch([pa.array(range(7)), pa.array(["ab", None, "", "abcdefgh", "x", "yy", "zzzz"])], ["doc_id", "text"])
    for most in (1, 3, 5, 100):
        parts = list(portions(batch, 1, most))
        assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
        assert all(sum(len(t or "") for t in p["text"].to_pylist()[:-1]) <= most for p in parts)
    assert sum(map(len, portions(batch.slice(0, 0), 1))) == 0


def test_sampled_pieces_restore_texts_and_repeat(spark):
    model = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    docs = documents(spark, odd_texts() + ["the theatre over there " * 30] * 2, extra=True)
    runs = [{r.doc_id: r for r in decode_pieces(sample_pieces(d, model, F.col("doc_id"), keep=["doc_id", "text"]), model).collect()}
            for d in (docs, docs.coalesce(1))]
    assert all(r.decoded == (r.text or "") for r in runs[0].values())
    assert {k: r.piece_ids for k, r in runs[0].items()} == {k: r.piece_ids for k, r in runs[1].items()}
    last = max(runs[0])
    assert runs[0][last].piece_ids != runs[0][last - 1].piece_ids  # other keys, other draws


def test_text_scores(spark):
    texts = odd_texts()[:-1] + [prose(k, 60) for k in range(60)] + [prose(k, 60)[::-1] for k in range(5)]
    got = {r.doc_id: r for r in score_texts(documents(spark, texts, extra=True), F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 0).collect()}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = {k: words_of(lower(t)) + [None] for k, t in enumerate(texts)}
    counts = Counter(w for k, ws in tokens.items() if k % 5 != 1 for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for k, ws in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in ws)
        assert (got[k].n_tokens, got[k].n_known, got[k].train_tokens) == (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(got[k].base_score, base, rel_tol=1e-9) and got[k].score < 0
    # Held-out texts of the learned language are likelier than one with its letters in reverse.
    *held_out, reverse = [k for k in tokens if k % 5 == 1 and len(tokens[k]) > 50]
    per_char = {k: got[k].score / len(texts[k]) for k in [*held_out, reverse]}
    assert min(per_char[k] for k in held_out) > per_char[reverse]


def test_text_scores_know_word_order(spark):
    # Sentences made up for the test: each word has two or three followers.
    rng, after = np.random.default_rng(4), {k: [(3 * k + j) % 50 for j in (1, 2, 5)] for k in range(50)}
    words, texts = prose(5, 50).split(), []
    for _ in range(400):
        chain = [int(rng.integers(50))]
        while len(chain) < 40:
            chain.append(int(rng.choice(after[chain[-1]])))
        texts.append(" ".join(words[k] for k in chain))
    shuffled = [" ".join(rng.permutation(t.split())) for t in texts[1::5]]
    docs = documents(spark, texts).unionByName(documents(spark, shuffled).withColumn("doc_id", 5 * F.col("doc_id") + 10_001))
    got = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 5 != 1, F.col("doc_id") % 5 == 0).collect()}
    for k in range(1, 400, 5):
        assert got[k].score > 0.6 * got[k].base_score and got[k].score > got[10_000 + k].score


@pytest.mark.parametrize("operator", [
    judge_documents, find_personal_data, lambda d: identify_language(d, F.lit(True)), lambda d: score_texts(d, F.lit(True), F.lit(False)),
    lambda d: score_quality(d, d.selectExpr("doc_id", "1 as quality"), F.lit(True))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
