"""From raw documents to token ids for training, in five stages.

Each stage takes all documents that the one before kept and is written out before the next
begins, so a lost executor costs at most the stage at work. A stage can run on its own
table: ``function(spark, docs, source_dir)``, where ``source_dir`` holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.llm import language_id, mixing, quality, sentence_pieces, set_join
from velolake.llm.queries import new_folder, tokenizer
from velolake.llm.text import free_name
from velolake.session import checkpoint_root
from velolake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents in no language: without a letter, or with no more in common with any labelled language than chance gives.

    Without any labelled document only those without a letter are dropped.
    """
    filters = language_id.learn_filters(docs)
    if not filters.languages:
        return docs.filter(language_id.has_letter(F.col("text")))
    found = free_name(docs, "language")
    return language_id.predict_languages(docs, filters, to=found).filter(F.col(found)["score"] > 0).select(*docs.columns)


def classify_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents whose chance of good quality is below 0.3. Without any label nothing is dropped."""
    model = quality.learn_quality(docs, read_table(spark, source_dir, "labels"))
    score = free_name(docs, "score")
    return docs.withColumn(score, quality.quality_score(F.col("text"), model)).filter(F.col(score) >= 0.3).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, and every document without words.

    Documents are told apart by id and text, so those that share an id, or have none, are judged each by itself.
    """
    key = free_name(docs, "key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    groups = set_join.near_duplicates(keyed, new_folder(spark, "shingles"), doc_id=key).withColumnRenamed("doc_id", key).checkpoint()
    kept = keyed.join(groups.filter(F.col(key) != F.col("component_id")).select(key), key, "left_anti")
    # Equal rows share a key, so those that stay for their group can be several.
    repeated = groups.filter((F.col(key) == F.col("component_id")) & (F.col("n_shingles") > 0)).groupBy(key).count().filter("count > 1").select(key)
    if repeated.head(1):
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates(["doc_id", "text"]))
    return kept.select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Puts documents in training order with sources at their target weights; those of small sources may come twice."""
    checkpoint_root(spark)
    ordered = mixing.mix(docs).repartitionByRange("mix_block", "mix_place").sortWithinPartitions("mix_block", "mix_place")
    return ordered.select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document in the order given."""
    return sentence_pieces.encode_documents(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("language_id", identify_language),
    ("quality_classifier", classify_quality),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the last one's table."""
    folder, docs = new_folder(spark, "corpus"), read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
