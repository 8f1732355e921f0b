"""Token ids of documents as ORC files, in ascending order of document id.

ORC packs the ids with its integer run-length encoding, splits a file into stripes that
tasks read in parallel, and keeps row indexes and Bloom filters on ``doc_id``, so a reader
that asks for some documents skips the other stripes and row groups.

Each row holds ``doc_id``, ``part`` (number of the file part, in order of ids), ``place``
(ids before the document in its part), ``n_tokens`` and ``ids``.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.llm.codes import PartCodes
from velolake.llm.text import slices

END_ID = 2
_MARK = "\x01"
_codes: dict[tuple[str, int], PartCodes] = {}


def _word_codes(tokenizer_file: str, end_id: int) -> PartCodes:
    """One store of word ids for each tokenizer in a Python worker; words are encoded in one text, parted by a mark."""
    if (tokenizer_file, end_id) not in _codes:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file)
        (mark,) = tokenizer.encode(_MARK, add_special_tokens=False).ids

        def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
            plain = np.array([_MARK not in w for w in words])
            found: list = [None] * len(words)
            for at in range(0, len(words), 1 << 14):
                chosen = np.flatnonzero(plain[at : at + (1 << 14)]) + at
                text = f" {_MARK} ".join(words[i] for i in chosen)
                ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int32)
                for i, own in zip(chosen, np.split(ids, np.flatnonzero(ids == mark))):
                    found[i] = own[1:] if i != chosen[0] else own
            for i in np.flatnonzero(~plain):
                found[i] = np.array(tokenizer.encode(words[i], add_special_tokens=False).ids, np.int32)
            return np.concatenate(found), np.fromiter(map(len, found), np.int64, len(found))

        _codes[tokenizer_file, end_id] = PartCodes(encode, end_id, most=2_000_000)
    return _codes[tokenizer_file, end_id]


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id", end_id: int = END_ID) -> None:
    """Encodes every whole text, ends each with ``end_id`` and writes the files; a null text is empty.

    ``tokenizer_file`` is a JSON file of the tokenizers library that exists on every
    executor, for a tokenizer that drops white space. Null ids come first; documents that
    share an id stand side by side.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("place", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, number, place = _word_codes(tokenizer_file, end_id), TaskContext.get().partitionId(), 0
        for batch in batches:
            at = 0
            for part in slices(batch.column("text"), lower=False):
                ids, bounds = codes.lay_out(part, *part.words())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(part)),
                        pa.array(np.full(len(part), number, np.int32)),
                        pa.array(place + bounds[:-1]),
                        pa.array(np.diff(bounds)),
                        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids)),
                    ],
                    schema=schema,
                )
                at += len(part)
                place += int(bounds[-1])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    (
        rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(encode, "doc_id long, part int, place long, n_tokens long, ids array<int>")
        .write.option("orc.bloom.filter.columns", "doc_id").option("orc.row.index.stride", "1000").option("orc.compress", "ZSTD").orc(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the files; a filter on ``doc_id`` skips stripes and row groups by their indexes."""
    return spark.read.schema("doc_id long, part int, place long, n_tokens long, ids array<int>").orc(path)


def with_starts(tokens: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    """Adds ``start``: ids of all documents before this one. Only part totals, one row for each part, meet in one task."""
    totals = read_tokens(spark, path).groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return tokens.join(bases, "part").withColumn("start", F.col("base") + F.col("place")).drop("base")


def ids_crc32(ids: Column) -> Column:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("long")
    def crc(column: pa.Array) -> pa.Array:
        offsets = column.offsets.to_numpy()
        values = np.ascontiguousarray(column.values.to_numpy(zero_copy_only=False), "<i4")
        return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.int64())

    return crc(ids)
