"""Words, token files, pieces, languages, quality and the class model on small made-up documents."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from velolake.llm import class_model, language_id, quality, sentence_pieces, text, token_files

# Made-up texts: null, empty, blank, short, repeated, odd characters, long.
TEXTS = [
    None, "", " \n\t", "a", "Hello, world!", "Hello, world!", "don't stop\x0bnow\x0c ok", "ÉCOLE é é ß ñ 日本語 😀", "x\x01y \x01 z",
    "<|endoftext|> said 3 times", "-- 12,5 % --", "the cat  sat\n\non the   mat " * 40, "w" * 3000, " lead and trail ",
]


def words_of(value: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), value or ""))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", i) for i, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, "a", "clash", 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, node long")


def test_words_and_hashes(monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 50)
    draw = random.Random(5)
    texts = TEXTS + ["".join(draw.choice("ab \n") for _ in range(draw.randint(0, 30))) for _ in range(200)]
    names, found = {}, []
    for part in text.slices(pa.array(texts)):
        starts, ends, first = part.words()
        hashes = text.span_hashes(part.data, starts, ends).tolist()
        words = [bytes(part.data[a:b]).decode() for a, b in zip(starts, ends)]
        assert all(names.setdefault(w, h) == h for w, h in zip(words, hashes))
        found += [words[a:b] for a, b in zip(first, first[1:])]
    assert found == [words_of(t) for t in texts]
    assert len(set(names.values())) == len(names)


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, file)
    rows = token_files.with_starts(token_files.read_tokens(spark, path).withColumn("crc", token_files.ids_crc32(F.col("ids"))), spark, path)
    tokenizer, start = Tokenizer.from_file(file), 0
    given = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"]))
    for want, got in zip(given, rows.orderBy("start").collect(), strict=True):
        ids = [*tokenizer.encode(want["text"] or "", add_special_tokens=False).ids, token_files.END_ID]
        assert (got["doc_id"], got["start"], got["n_tokens"], got["ids"]) == (want["doc_id"], start, len(ids), ids)
        assert got["crc"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_pieces_match_the_library_and_decode(spark, docs):
    import sentencepiece
    from sentencepiece import sentencepiece_model_pb2

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = sentence_pieces.Pieces(file)
    # The library's own search over the same pieces and scores.
    scores, model = dict(zip(pieces.ids.tolist(), pieces.scores.tolist())), sentencepiece_model_pb2.ModelProto()
    with open(file, "rb") as f:
        model.ParseFromString(f.read())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for i, piece in enumerate(model.pieces):
        piece.score = scores.get(i, piece.score)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    total = lambda ids: sum(scores.get(i, pieces.unknown_score) for i in ids)
    encoded = sentence_pieces.encode_documents(docs, file)
    for row in encoded.withColumn("back", sentence_pieces.decode(F.col("ids"), file)).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row["restored"] and row["back"] == (row["text"] or "") and row["n_tokens"] == len(row["ids"])
        want = library.encode(row["text"] or "")
        assert row["ids"] == want or total(row["ids"]) == pytest.approx(total(want), abs=0.01)
    assert encoded.count() == docs.count()


def test_languages_held_out(spark, medium):
    docs = spark.read.parquet(f"{medium}/documents.parquet")
    held_out = text.fold(F.col("doc_id")) == 0
    filters = language_id.learn_filters(docs.filter(~held_out))
    found = language_id.predict_languages(docs.filter(held_out), filters)
    right = found.agg(F.avg((F.col("language.lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark, docs):
    filters = language_id.learn_filters(docs.withColumn("lang", F.when(F.col("doc_id") > 8, "en").when(F.col("doc_id") > 3, "xx")))
    found = language_id.predict_languages(docs, filters).collect()
    assert len(found) == docs.count()
    for row in found:
        assert (row["language"]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", row["text"] or ""))
        assert 0 <= row["language"]["score"] <= 1
    nothing = language_id.learn_filters(docs.limit(0).withColumn("lang", F.lit("en")))
    assert {r["language"]["lang_pred"] for r in language_id.predict_languages(docs, nothing).collect()} == {"und"}


def test_quality_held_out(spark, medium, docs):
    table, labels = spark.read.parquet(f"{medium}/documents.parquet"), spark.read.parquet(f"{medium}/labels.parquet")
    held_out = text.fold(F.col("doc_id")) == 0
    model = quality.learn_quality(table.filter(~held_out), labels)
    scored = table.filter(held_out).join(labels, "doc_id").withColumn("good", quality.quality_score(F.col("text"), model) >= 0.3)
    assert scored.agg(F.avg((F.col("good").cast("int") == F.col("quality")).cast("int"))).first()[0] > 0.93
    odd = docs.select(quality.quality_score(F.col("text"), model)).collect()
    assert len(odd) == docs.count() and all(0 <= r[0] <= 1 for r in odd)
    untaught = quality.learn_quality(docs, labels.limit(0))
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), untaught)).collect()} == {0.5}


def test_quality_learns_from_few_documents_of_many_labels(spark):
    # Made-up texts and labels: 20 documents, labels for 20,000.
    few = spark.createDataFrame([(i, "clear and useful words" if i % 2 else "spam spam $$$ buy") for i in range(20)], "doc_id long, text string")
    labels = spark.range(20000).select(F.col("id").alias("doc_id"), (F.col("id") % 2).cast("int").alias("quality"))
    model = quality.learn_quality(few, labels, sample_docs=20)
    scores = {r["doc_id"]: r["score"] for r in few.select("doc_id", quality.quality_score(F.col("text"), model).alias("score")).collect()}
    assert scores[1] > 0.5 > scores[0]


def test_class_model_counts_and_gain(spark, medium, docs, tmp_path):
    for n, table in enumerate((docs.filter("doc_id IS NOT NULL").dropDuplicates(["doc_id"]), spark.read.parquet(f"{medium}/documents.parquet"))):
        rows = {r["doc_id"]: r for r in class_model.score_texts(table, text.fold(F.col("doc_id")) != 1, str(tmp_path / str(n))).collect()}
        tokens = {r["doc_id"]: [*words_of(r["text"]), "\n"] for r in table.collect()}
        seen = collections.Counter(w for i, own in tokens.items() if rows[i]["training"] for w in own)
        total, kinds = sum(seen.values()), len(seen)
        assert rows.keys() == tokens.keys()
        for i, own in tokens.items():
            base = sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
            assert (rows[i]["n_tokens"], rows[i]["n_known"], rows[i]["train_tokens"]) == (len(own), sum(seen[w] > 0 for w in own), total)
            assert rows[i]["base_score"] == pytest.approx(base)
    held_out = [r for r in rows.values() if not r["training"]]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out)


def test_exchange_raises_the_likelihood():
    # Two made-up sets of units that only follow each other.
    draw = np.random.default_rng(3)
    pairs = np.zeros((21, 21))
    pairs[1:11, 11:], pairs[11:, 1:11] = draw.integers(5, 50, (10, 10)), draw.integers(5, 50, (10, 10))
    found = class_model.exchange(pairs, classes=3)
    assert found[0] == 0 and len(set(found[1:11])) == len(set(found[11:])) == 1 and found[1] != found[11]


def test_rare_words_get_classes_by_their_neighbours(spark, tmp_path, monkeypatch):
    # Made-up words: names and verbs take turns. All end alike, so only neighbours tell the rare ones apart.
    monkeypatch.setattr(class_model, "KNOWN_WORDS", 900)
    draw = random.Random(6)
    names, verbs = ([f"{kind}{i}xyz" for i in range(600)] for kind in "nv")
    weights = [1 / (i + 100) for i in range(600)]
    lines = [" ".join(w for pair in zip(draw.choices(names, weights, k=6), draw.choices(verbs, weights, k=6)) for w in pair) for _ in range(3000)]
    right = [f"{names[i]} {verbs[i]} {names[i + 1]} {verbs[i + 1]}" for i in range(500, 599)]
    wrong = [f"{names[i]} {names[i + 1]} {verbs[i]} {verbs[i + 1]}" for i in range(500, 599)]
    table = spark.createDataFrame(list(enumerate([*lines, *right, *wrong])), "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in class_model.score_texts(table, F.col("doc_id") < 3000, str(tmp_path / "scores")).collect()}
    assert sum(scores[3000 + i] > scores[3099 + i] + 0.5 for i in range(99)) >= 90


def test_empty_tables(spark, docs, tmp_path):
    none = docs.limit(0)
    assert class_model.score_texts(none, F.lit(True), str(tmp_path / "scores")).count() == 0
    token_files.write_tokens(none, str(tmp_path / "tokens"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert token_files.read_tokens(spark, str(tmp_path / "tokens")).count() == 0


def test_rarest_of_many_languages_is_learned(spark):
    """Made-up languages, each with words of its own; the last one has a single document."""
    draw = random.Random(12)
    words = [[f"{''.join(draw.choice('abcdefghijklmnopqrstuvwxyz') for _ in range(7))}" for _ in range(8)] for _ in range(1100)]
    rows = [(" ".join(own), f"l{i}") for i, own in enumerate(words) for _ in range(1 if i == 1099 else 2)]
    filters = language_id.learn_filters(spark.createDataFrame(rows, "text string, lang string"))
    assert len(filters.languages) == 1100
    asked = spark.createDataFrame([(" ".join(reversed(words[1099])),)], "text string")
    assert language_id.predict_languages(asked, filters).first()["language"]["lang_pred"] == "l1099"
