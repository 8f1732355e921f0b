"""Language identification with one Bloom filter whose slots hold a bit for each language.

Every language contributes its most frequent 4-grams (UTF-8 bytes, A-Z lower-cased,
digits and ASCII punctuation read as spaces). A slot is a bit mask of languages, so one
lookup of a 4-gram's two slots returns all languages that contain it. Each language has a bit of
its own, so more languages don't fill its filter. A text's hits are
counted per language and corrected for the share of hits that the filter's own filling
would give by chance; the highest corrected rate decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm import text as tx
from velolake.session import checkpoint_root

UNDETERMINED = "und"
SLOT_BITS = 18
MOST_BROADCAST = 1 << 16
_SEEDS = (0x9E3779B1, 0x85EBCA77)
_LETTERS = np.where(np.isin(np.arange(256), [*range(97, 123), *range(128, 256)]), np.arange(256), 32).astype(np.uint8)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[w][slot]`` has bit b set when language ``64 * w + b`` contains a 4-gram hashed there; the first language is the commonest."""

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray


def _grams(part: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """4-grams of all texts as integers, and the range of them that belongs to each text."""
    places = part.bounds + np.arange(len(part.bounds))
    spaced = np.full(len(part.data) + len(part.bounds), 32, np.uint8)
    inside = np.ones(len(spaced), bool)
    inside[places] = False
    spaced[inside] = _LETTERS[part.data]
    kept = spaced != 32
    kept[1:] |= spaced[:-1] != 32
    kept[0] = True
    at = np.cumsum(kept)[places] - 1
    x = spaced[kept].astype(np.uint32)
    if len(x) < 4:
        return np.zeros(0, np.uint32), np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
    grams = x[:-3] | x[1:-2] << np.uint32(8) | x[2:-1] << np.uint32(16) | x[3:] << np.uint32(24)
    return grams, np.minimum(at[:-1], len(grams)), np.minimum(np.maximum(at[:-1], at[1:] - 2), len(grams))


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint32(seed)) >> np.uint32(32 - SLOT_BITS) for seed in _SEEDS]


def learn_filters(
    docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 2000, grams_per_language: int = 3000
) -> LanguageFilters:
    """Filters from labelled documents.

    The model is fitted on a sample of about ``docs_per_language`` documents of each
    language (all of them where there are fewer). Rows without text or language teach
    nothing; without any labelled row there is no language to predict and the result has none.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).filter("text IS NOT NULL AND lang IS NOT NULL")
    checkpoint_root(docs.sparkSession)
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("docs")).checkpoint()
    # Sent to all tasks while they are few, so that texts stay where they are.
    near = F.broadcast(sizes) if sizes.count() <= MOST_BROADCAST else sizes
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(near, "lang").filter(draw * F.col("docs") < docs_per_language)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, at = np.asarray(batch.column("lang").to_pylist(), object), 0
            for part in tx.slices(batch.column("text")):
                grams, start, stop = _grams(part)
                own = langs[at : at + len(part)]
                at += len(part)
                for name in set(own):
                    chosen = [grams[a:b] for a, b in zip(start[own == name], stop[own == name])]
                    found, times = np.unique(np.concatenate(chosen), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(times.astype(np.int64))],
                        ["lang", "gram", "times"],
                    )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, gram long, times long")
    ranked = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
    frequent = (
        counted.groupBy("lang", "gram").agg(F.sum("times").alias("times"))
        .withColumn("place", F.row_number().over(ranked)).filter(F.col("place") <= grams_per_language)
        .groupBy("lang").agg(F.collect_list("gram").alias("grams"))
    )
    # At most grams_per_language integers for each language.
    rows = frequent.join(sizes, "lang").orderBy(F.desc("docs"), "lang").collect()
    masks = np.zeros((max(1, -(-len(rows) // 64)), 1 << SLOT_BITS), np.uint64)
    chance = np.zeros(len(rows))
    for i, row in enumerate(rows):
        bit = np.uint64(1 << (i % 64))
        for slots in _slots(np.asarray(row["grams"], np.uint32)):
            masks[i // 64][slots] |= bit
        chance[i] = np.mean((masks[i // 64] & bit) > 0) ** len(_SEEDS)
    return LanguageFilters(tuple(r["lang"] for r in rows), masks, chance)


def _decide(part: tx.Texts, filters: LanguageFilters) -> tuple[np.ndarray, np.ndarray]:
    """Index of each text's language and its share of the corrected rates (0 when no language has any)."""
    grams, start, stop = _grams(part)
    number = np.maximum(stop - start, 1)
    one, two = _slots(grams)
    rates = np.zeros((len(filters.languages), len(part)))
    for w, table in enumerate(filters.masks):
        found = table[one] & table[two]
        for b in range(min(64, len(filters.languages) - 64 * w)):
            hits = np.zeros(len(found) + 1, np.int64)
            np.cumsum((found >> np.uint64(b)) & np.uint64(1), out=hits[1:])
            chance = filters.chance[64 * w + b]
            rates[64 * w + b] = np.maximum(0, ((hits[stop] - hits[start]) / number - chance) / (1 - chance))
    best = rates.argmax(0)
    total = rates.sum(0)
    return best, np.where(total > 0, rates[best, np.arange(len(part))] / np.where(total > 0, total, 1), 0.0)


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for a null text."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def language(text: Column, filters: LanguageFilters) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) of a text.

    ``und`` with score 0 for a null text, a text without a letter, or filters without
    languages. A text with letters that no filter knows gets the commonest language, score 0.
    """

    @F.arrow_udf("lang_pred string, score double")
    def decide(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.asarray(filters.languages, object)
        for column in batches:
            found = [_decide(part, filters) for part in tx.slices(column)]
            best = np.concatenate([b for b, _ in found]) if found else np.zeros(0, np.int64)
            score = np.concatenate([s for _, s in found]) if found else np.zeros(0)
            yield pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score, pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not filters.languages:
        return unknown
    return F.when(has_letter(text), decide.asNondeterministic()(text)).otherwise(unknown)


def predict_languages(docs: DataFrame, filters: LanguageFilters, text: str = "text", to: str = "language") -> DataFrame:
    """All rows and columns, with the struct of ``language`` in column ``to`` (a column of that name is replaced)."""
    return docs.withColumn(to, language(F.col(text), filters))
