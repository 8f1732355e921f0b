"""Each operator applied to its whole table, with the columns that a report or a later job reads."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import class_model, exact_duplicates, language_id, mixing, nearest, quality, sentence_pieces, set_join, shards, token_files, top_products
from velolake.llm.text import fold
from velolake.session import checkpoint_root
from velolake.sources.tables import read_table


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for this run, in the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled documents outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id")) == 0
    filters = language_id.learn_filters(docs.filter(~held_out))
    return language_id.predict_languages(docs, filters).select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id")) == 0
    model = quality.learn_quality(docs.filter(~held_out), read_table(spark, source_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encodes all documents into token files and reads back where each stands and a checksum of its ids."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(read_table(spark, source_dir, "documents"), path, tokenizer("word_bpe_49k.json"))
    tokens = token_files.read_tokens(spark, path).select("doc_id", "part", "place", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))
    return token_files.with_starts(tokens, spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return set_join.near_duplicates(read_table(spark, source_dir, "documents"), new_folder(spark, "shingles"))


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives its text back."""
    return sentence_pieces.encode_documents(read_table(spark, source_dir, "documents"), tokenizer("piece_bpe_32k.model"))


def document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probability of every document under the class model of the documents outside the held-out fold."""
    docs = read_table(spark, source_dir, "documents")
    scores = class_model.score_texts(docs, fold(F.col("doc_id")) != 1, new_folder(spark, "likelihoods"))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forty even shards of documents, with equal texts together."""
    placed = shards.shard_documents(read_table(spark, source_dir, "documents"), 40)
    law, grown = F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", grown)


def training_mixture(spark: SparkSession, source_dir: str) -> DataFrame:
    """The order in which training reads the documents, with their sources at target weights."""
    return mixing.mix(read_table(spark, source_dir, "documents")).select("mix_block", "mix_place", "mix_pass", "doc_id", "source", "mix_tokens")


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.nearest(read_table(spark, source_dir, "embeddings"), "id % 100 = 0", 10)


def highest_embedding_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty highest integer inner products of every twentieth embedding."""
    return top_products.highest_products(read_table(spark, source_dir, "embeddings"), "id % 20 = 0", 20)


def exact_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of equal texts of every document, which of them stays, and the hash of every normalised text."""
    return exact_duplicates.exact_duplicates(read_table(spark, source_dir, "documents"), all_digests=True)
