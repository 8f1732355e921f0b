"""Whole-table queries against plain Python over the small tables."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import struct
import zlib

import numpy as np
import pytest

from tests import brute
from velolake.llm import queries, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(small):
    return {r["doc_id"]: r for r in brute.records(small, "documents")}


def fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_id(df, docs):
    rows = df.collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(docs)
    return {r["doc_id"]: r for r in rows}


def test_token_files(spark, small, docs):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), 0
    got = by_id(queries.document_token_files(spark, small), docs)
    for i in sorted(docs):
        ids = [*tokenizer.encode(docs[i]["text"] or "", add_special_tokens=False).ids, 2]
        assert tuple(got[i])[1:4] == (start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_token_files_skip_rows_by_id(spark, tmp_path):
    table = spark.range(6000).selectExpr("id AS doc_id", "concat('text ', id) AS text").coalesce(1)
    token_files.write_tokens(table, f"{tmp_path}/t", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    chosen = token_files.read_tokens(spark, f"{tmp_path}/t").filter("doc_id = 4321")
    assert [r["doc_id"] for r in chosen.collect()] == [4321]
    scan = chosen._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000


def test_shards(spark, small, docs):
    got = by_id(queries.document_shards(spark, small), docs)
    slots = collections.defaultdict(list)
    for i, r in got.items():
        text = (docs[i]["text"] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 16, zlib.crc32(text), "rows", None)
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    counts = [len(slots[i]) for i in range(40)]
    assert len(slots) <= 40 and max(counts) - min(counts) <= 1


def test_languages(spark, small, docs):
    got = by_id(queries.document_languages(spark, small), docs)
    learned = {r["lang"] for i, r in docs.items() if fold(i) and r["lang"] is not None}
    for i, r in got.items():
        assert r["held_out"] == (fold(i) == 0) and 0 <= r["score"] <= 1
        assert r["lang_pred"] in (learned if any(c.isalpha() for c in docs[i]["text"] or "") else {"und"})
    judged = [r["lang_pred"] == docs[i]["lang"] for i, r in got.items() if r["held_out"] and docs[i]["lang"] and r["lang_pred"] != "und"]
    assert sum(judged) >= 0.9 * len(judged)


def test_quality(spark, small, docs):
    for i, r in by_id(queries.document_quality(spark, small), docs).items():
        assert r["held_out"] == (fold(i) == 0) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_likelihoods(spark, small, docs):
    tokens = {i: [*words(r["text"]), None] for i, r in docs.items()}
    counts = collections.Counter(t for i, own in tokens.items() if fold(i) != 1 for t in own)
    total = sum(counts.values())
    for i, r in by_id(queries.document_likelihoods(spark, small), docs).items():
        known = sum(t in counts for t in tokens[i])
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (fold(i) == 1, len(tokens[i]), known, total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens[i]))
        assert r["score"] < 0


def test_near_duplicates(spark, small, docs):
    sets, head = {}, {i: i for i in docs}
    for i, r in docs.items():
        own = words(r["text"])
        sets[i] = {tuple(own[j : j + 5]) for j in range(max(1, len(own) - 4))} if own else set()

    def find(i):
        while head[i] != i:
            i = head[i]
        return i

    for i in docs:
        for j in docs:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                head[b] = a
    got = by_id(queries.near_duplicate_documents(spark, small), docs)
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in got.items()} == {i: (len(sets[i]), find(i)) for i in docs}


def test_exact_duplicates(spark, small, docs):
    groups = collections.defaultdict(list)
    for i, r in docs.items():
        groups[re.sub(r"[\x20\x09-\x0D]", "", r["text"] or "")].append(i)
    want = {}
    for text, own in groups.items():
        keep = min(own, key=lambda i: (-len(docs[i]["text"] or ""), i))
        want.update({i: (i, keep, len(own), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in own})
    got = by_id(queries.exact_duplicate_documents(spark, small), docs)
    assert {i: tuple(r[c] for c in ("doc_id", "keep_id", "group_size", "kept", "text_sha256")) for i, r in got.items()} == want


def test_mixture_reads_every_document(spark, small, docs):
    rows = queries.training_mixture(spark, small).collect()
    assert {r["doc_id"] for r in rows} == set(docs)
    assert all(r["source"] == docs[r["doc_id"]]["source"] for r in rows)


def test_pieces_give_the_text_back(spark, small, docs):
    for i, r in by_id(queries.document_pieces(spark, small), docs).items():
        text = docs[i]["text"] or ""
        assert r["n_tokens"] == len(r["ids"]) and bool(r["ids"]) == bool(text)
        assert r["restored"] == ("\u2581" not in text)


def test_vector_searches(spark, small):
    rows = [(r["vec_id"], r["embedding"]) for r in brute.records(small, "embeddings") if r["embedding"] and all(x is not None and math.isfinite(x) for x in r["embedding"])]
    ids, data = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float64)
    near = queries.nearest_embeddings(spark, small).toPandas()
    alive = data.any(1)
    assert set(near.query_id) == set(ids[alive & (ids % 100 == 0)].tolist())
    hits = 0
    for query, own in near.groupby("query_id"):
        apart = np.where(alive & (ids != query), np.sqrt(((data - data[ids == query]) ** 2).sum(1)), np.inf)
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11))
        assert own.score.tolist() == pytest.approx([apart[ids == i][0] for i in own.vec_id], abs=1e-12)
        hits += len(set(own.vec_id) & set(ids[np.lexsort((ids, apart))[:10]].tolist()))
    assert hits >= 0.9 * len(near)
    whole = np.floor(64 * data).astype(np.int64)
    high = queries.highest_embedding_products(spark, small).toPandas()
    assert set(high.query_id) == set(ids[ids % 20 == 0].tolist())
    for query, own in high.groupby("query_id"):
        score, others = whole @ whole[ids == query][0], ids != query
        best = np.lexsort((ids[others], -score[others]))[:20]
        own = own.sort_values("rank")
        assert list(zip(own.vec_id, own.score)) == list(zip(ids[others][best], score[others][best]))
