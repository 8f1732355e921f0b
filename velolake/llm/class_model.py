"""Scoring texts with a class-based bigram model (Brown clustering by exchange).

Classes start from units: the most frequent words, and for all other words their endings. The
exchange algorithm moves one unit at a time to the class that most raises the likelihood of
the corpus. Then every other training word makes such a move by itself, by its exact counts of
classes before and after it. A word's probability is that of its class after the class before it,
times its own share of its class, both smoothed. An end token closes each text and is the
context of its first word.

Word counts are exact for every word. The most frequent ones, a fixed number, are sent to
all tasks with their classes; the rare words of the texts are looked up with a join. In the counts of
class after class alone, a word beyond that number stands with the class of its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velolake.llm import text as tx

#: Units: the end token, then frequent words, then hashed endings.
WORD_UNITS, ENDING_UNITS = 767, 256
UNITS = 1 + WORD_UNITS + ENDING_UNITS
CLASSES = 32
KNOWN_WORDS = 1 << 18
MERGE_AT = 1 << 21
END = 0
#: An ending and a class on one of two sides.
PLACES = ENDING_UNITS * 2 * CLASSES


@dataclass(frozen=True)
class Units:
    """Hashes of the frequent words in ascending order, and the unit of each."""

    words: np.ndarray

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return 1 + WORD_UNITS + endings.astype(np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, 1 + at, 1 + WORD_UNITS + endings)


def _words(part: tx.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word (never that of the end token), slot of its last three bytes, and where each text begins."""
    starts, ends, first = part.words()
    hashes = tx.span_hashes(part.data, starts, ends).view(np.int64)
    endings = tx.span_hashes(part.data, np.maximum(starts, ends - 3), ends) % np.uint64(ENDING_UNITS)
    return np.where(hashes == END, 1, hashes), endings.astype(np.int64), first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's distinct words with their endings and counts; merged in memory up to a bound."""
    kept = [np.zeros((3, 0), np.int64)]

    def merged() -> np.ndarray:
        words, endings, times = np.concatenate(kept, axis=1)
        found, at, back = np.unique(words, return_index=True, return_inverse=True)
        return np.stack([found, endings[at], np.bincount(back, times, len(found)).astype(np.int64)])

    texts = 0
    for batch in batches:
        for part in tx.slices(batch.column("text")):
            hashes, endings, _ = _words(part)
            found, at, times = np.unique(hashes, return_index=True, return_counts=True)
            kept.append(np.stack([found, endings[at], times]))
            texts += len(part)
            if sum(k.shape[1] for k in kept) > MERGE_AT:
                kept = [merged()]
                if kept[0].shape[1] > MERGE_AT // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in kept[0]], ["word", "ending", "times"])
                    kept = [np.zeros((3, 0), np.int64)]
    kept.append(np.array([[END], [0], [texts]]) if texts else np.zeros((3, 0), np.int64))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in merged()], ["word", "ending", "times"])


def _sequence(part: tx.Texts, units: Units) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts, each closed by the end token; their units; the units before them; where each text begins."""
    hashes, endings, first = _words(part)
    own = np.insert(units.of(hashes, endings), first[1:], 0)
    return np.insert(hashes, first[1:], END), own, np.concatenate([[0], own[:-1]]), first + np.arange(len(first))


def exchange(pairs: np.ndarray, classes: int = CLASSES, most_rounds: int = 12) -> np.ndarray:
    """Class of each unit from the counts of neighbouring units. Unit 0 keeps class 0 for itself.

    Units start dealt out by frequency. In each round every unit moves to its best class;
    rounds end when no unit moves or after ``most_rounds``, as each can only better the classes.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    pairs = pairs.astype(np.float64)
    weight = pairs.sum(0) + pairs.sum(1)
    order = [u for u in np.argsort(-weight, kind="stable") if u and weight[u]]
    assigned = np.zeros(len(pairs), np.int64)
    assigned[1:] = 1
    assigned[order] = 1 + np.arange(len(order)) % (classes - 1)
    member = np.eye(classes)[assigned]
    after, before = pairs @ member, pairs.T @ member
    table = member.T @ after
    for _ in range(most_rounds):
        moves = 0
        for u in order:
            old, own = assigned[u], pairs[u, u]
            right, left = after[u].copy(), before[u].copy()
            right[old] -= own
            left[old] -= own
            table[old] -= right
            table[:, old] -= left
            table[old, old] -= own
            # What the likelihood gains when u joins each class.
            gain = (f(table + right) - f(table)).sum(1) + (f(table + left[:, None]) - f(table)).sum(0)
            same = np.diag(table)
            gain += f(same + right + left + own) - f(same + right) - f(same + left) + f(same)
            for total, more in ((table.sum(1) + left, right.sum() + own), (table.sum(0) + right, left.sum() + own)):
                gain -= f(total + more) - f(total)
            gain[0] = -np.inf
            new = int(gain.argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += right
            table[:, new] += left
            table[new, new] += own
            if new != old:
                moves += 1
                assigned[u] = new
                for sums, counts in ((after, pairs[:, u]), (before, pairs[u])):
                    sums[:, old] -= counts
                    sums[:, new] += counts
        if not moves:
            break
    return assigned


def _f(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _find(words: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each hash among the sorted words, and whether it is one of them."""
    if not len(words):
        return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return at, words[at] == hashes


def best_classes(old: np.ndarray, first: np.ndarray, slots: np.ndarray, times: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The class in which each word most raises the likelihood, all others staying where they are.

    Word i has the counts ``times`` of neighbours in ``slots`` (class before it, or ``CLASSES`` and the
    class after it) from ``first[i]`` to ``first[i + 1]``. ``table`` has counts of class after class.
    """
    word = np.repeat(np.arange(len(old)), np.diff(first))
    after, entry = slots >= CLASSES, np.arange(len(slots))
    cells = np.where(after[:, None], table[:, slots % CLASSES].T, table[slots % CLASSES])
    cells[entry, old[word]] -= times
    gains = np.zeros((len(old), CLASSES))
    sums = np.zeros((len(slots) + 1, CLASSES))
    np.cumsum(_f(cells + times[:, None]) - _f(cells), axis=0, out=sums[1:])
    gains += sums[first[1:]] - sums[first[:-1]]
    for side, totals in ((after, table.sum(1)), (~after, table.sum(0))):
        more = np.bincount(word, times * side, len(old))[:, None]
        held = np.repeat(totals[None], len(old), 0)
        held[np.arange(len(old)), old] -= more[:, 0]
        gains -= _f(held + more) - _f(held)
    gains[:, 0] = -np.inf
    best = gains.argmax(1)
    return np.where(gains[np.arange(len(old)), best] > gains[np.arange(len(old)), np.maximum(old, 1)] + 1e-6, best, old)


def cluster(trained: DataFrame, units: Units, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """``word``, ``ending``, ``times`` and ``class`` of every training word that is no unit by itself.

    ``classes`` has the class of each unit, ``table`` the counts of class after class. A word starts in the class of its
    ending and moves to the one that most raises the likelihood, by the classes before and after
    all its occurrences. These are counted in one pass over the texts, and only the counts are shuffled.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros((3, 0), np.int64)]

        def merged() -> np.ndarray:
            word, place, times = np.concatenate(kept, axis=1)
            _, at, back = np.unique(word.view(np.uint64) ^ tx.mixed(place.view(np.uint64) + np.uint64(1)), return_index=True, return_inverse=True)
            return np.stack([word[at], place[at], np.bincount(back, times, len(at)).astype(np.int64)])

        def counts(merged: np.ndarray) -> pa.RecordBatch:
            # Place and count in one number, since these rows are most of what is shuffled.
            word, place, times = merged
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(times * PLACES + place)], ["word", "count"])

        for batch in batches:
            for part in tx.slices(batch.column("text")):
                hashes, own, previous, first = _sequence(part, units)
                endings = own - 1 - WORD_UNITS
                following = np.concatenate([own[1:], [END]])
                free = endings >= 0
                for side, other in ((0, previous), (CLASSES, following)):
                    kept.append(np.stack([hashes[free], endings[free] * 2 * CLASSES + side + classes[other[free]], np.ones(free.sum(), np.int64)]))
            if sum(k.shape[1] for k in kept) > MERGE_AT:
                kept = [merged()]
                if kept[0].shape[1] > MERGE_AT // 2:
                    yield counts(kept[0])
                    kept = [np.zeros((3, 0), np.int64)]
        yield counts(merged())

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in chain(batches, [None]):
            # Rows come in order of words; the last word of a batch can go on in the next one.
            if batch is not None:
                held = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            ready = held.shape[1] if batch is None or not held.shape[1] else int(np.searchsorted(held[0], held[0, -1]))
            now, held = held[:, :ready], held[:, ready:]
            if ready:
                word, count = now
                order = np.lexsort((count % (2 * CLASSES), word))
                word, times, (ending, slot) = word[order], count[order] // PLACES, np.divmod(count[order] % PLACES, 2 * CLASSES)
                same = np.flatnonzero(np.concatenate([[True], (word[1:] != word[:-1]) | (slot[1:] != slot[:-1])]))
                word, ending, slot, times = word[same], ending[same], slot[same], np.add.reduceat(times, same)
                first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
                new = best_classes(classes[1 + WORD_UNITS + ending[first]], np.append(first, len(word)), slot, times, table)
                # Every occurrence has one word, or the end token, before it.
                count = np.add.reduceat(np.where(slot < CLASSES, times, 0), first)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (word[first], ending[first], count, new)], ["word", "ending", "times", "class"])

    counted = trained.mapInArrow(around, "word long, count long")
    return counted.repartition("word").sortWithinPartitions("word").mapInArrow(move, "word long, ending long, times long, class long")


def score_texts(docs: DataFrame, training: Column, folder: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Scores every row's whole text with a model of the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (with the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score``: log10 probabilities of the text by
    word frequency alone and by the class model. A null text is empty and has only its end.
    ``folder`` is a new folder on shared storage for intermediate tables.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    trained = rows.filter("training").select("text")
    (
        trained.mapInArrow(_count_words, "word long, ending long, times long")
        .groupBy("word").agg(F.first("ending").alias("ending"), F.sum("times").alias("times")).write.parquet(f"{folder}/words")
    )
    counts = spark.read.parquet(f"{folder}/words")
    total, distinct = counts.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()

    # A fixed number of words, their counts, and the pairs of a fixed number of units come to the driver.
    frequent = counts.filter(F.col("word") != END).orderBy(F.desc("times"), "word").limit(KNOWN_WORDS).select("word", "times").toArrow()
    words, times = frequent["word"].to_numpy(), frequent["times"].to_numpy()
    units = Units(np.sort(words[np.lexsort((words, -times))][:WORD_UNITS]))
    order = np.argsort(words)
    words, times = words[order], times[order]

    def pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(UNITS * UNITS, np.int64)
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                _, own, previous, _ = _sequence(part, units)
                found += np.bincount(previous * UNITS + own, minlength=len(found))
        pairs = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int32)), pa.array(found[pairs])], ["pair", "times"])

    summed = trained.mapInArrow(pair_counts, "pair int, times long").groupBy("pair").agg(F.sum("times").alias("times")).toArrow()
    pairs = np.zeros(UNITS * UNITS)
    pairs[summed["pair"].to_numpy()] = summed["times"].to_numpy()
    pairs = pairs.reshape(UNITS, UNITS)
    classes = exchange(pairs)

    member = np.eye(CLASSES)[classes]
    cluster(trained, units, classes, member.T @ pairs @ member).write.parquet(f"{folder}/classes")
    # The frequent words and the end token keep the classes of their units: WORD_UNITS + 1 rows.
    own = counts.filter(F.col("word").isin([END, *units.words.tolist()])).toArrow()
    names = own["word"].to_numpy()
    chosen = np.where(names == END, 0, classes[units.of(names, own["ending"].to_numpy())])
    spark.createDataFrame(own.append_column("class", pa.array(chosen))).write.mode("append").parquet(f"{folder}/classes")
    assigned = spark.read.parquet(f"{folder}/classes")

    room = np.full(CLASSES, 0.5)
    for name, tokens, kinds in assigned.groupBy("class").agg(F.sum("times"), F.count("*")).collect():
        room[name] = tokens + 0.5 * (kinds + 1)
    # A word never seen in training counts to the class of most words with its ending.
    by_ending = np.zeros((ENDING_UNITS, CLASSES))
    by_ending[np.arange(ENDING_UNITS), classes[1 + WORD_UNITS :]] = 0.5
    for ending, name, kinds in assigned.filter(F.col("word") != END).groupBy("ending", "class").count().collect():
        by_ending[ending, name] += kinds
    by_ending = by_ending.argmax(1)
    known_words = assigned.join(F.broadcast(spark.createDataFrame(pa.table({"word": pa.array(words, pa.int64())}))), "word").select("word", "class").toArrow()
    word_classes = known_words["class"].to_numpy()[np.argsort(known_words["word"].to_numpy())]

    def class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                hashes, endings, first = _words(part)
                place, known = _find(words, hashes)
                own = np.insert(np.where(known, word_classes[place] if len(words) else 0, by_ending[endings]), first[1:], 0)
                found += np.bincount(np.concatenate([[0], own[:-1]]) * CLASSES + own, minlength=len(found))
        pairs = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(found[pairs])], ["pair", "times"])

    moves = np.full(CLASSES * CLASSES, 0.5)
    for pair, n in trained.mapInArrow(class_pairs, "pair long, times long").groupBy("pair").agg(F.sum("times")).collect():
        moves[pair] += n
    moves = moves.reshape(CLASSES, CLASSES)
    # Everything in a token's probability but the count of its word.
    class_part = np.log10(moves / moves.sum(1, keepdims=True)) - np.log10(room)
    base_part = -np.log10(total + 0.5 * (distinct + 1))
    ends = counts.filter(F.col("word") == END).select("times").first()
    end_times = ends[0] if ends else 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "before", "before_class", "word", "word_class"]
        for batch in batches:
            at = 0
            for part in tx.slices(batch.column("text")):
                hashes, endings, first = _words(part)
                hashes, endings, first = np.insert(hashes, first[1:], END), np.insert(endings, first[1:], 0), first + np.arange(len(first))
                place, known = _find(words, hashes)
                count = np.where(known, times[place] if len(words) else 0, 0)
                count[hashes == END] = end_times
                own = np.where(known, word_classes[place] if len(words) else 0, by_ending[endings])
                own[hashes == END] = 0
                rare = ~known & (hashes != END)
                # The word before each one; the end token comes before the first.
                previous, rare_before, hash_before = (np.concatenate([[x[0] * 0], x[:-1]]).astype(x.dtype) if len(x) else x for x in (own, rare, hashes))
                open_pair = rare | rare_before
                logs = np.where(rare, 0.0, np.log10(count + 0.5))
                size = np.diff(first)
                score = tx.sums_by_text(logs + np.where(open_pair, 0.0, class_part[previous, own]), first)
                meta = batch.slice(at, len(part))
                at += len(part)
                none = [pa.nulls(len(part), pa.int64())] * 4
                yield pa.RecordBatch.from_arrays(
                    [meta.column("row"), meta.column("doc_id"), meta.column("training"), pa.array(size), pa.array(tx.sums_by_text(count > 0, first)),
                     pa.array(tx.sums_by_text(logs, first) + base_part * size), pa.array(score), *none], names)
                if open_pair.any():
                    text_of = np.repeat(np.arange(len(part)), size)[open_pair]
                    none = [pa.nulls(len(text_of), t) for t in (meta.schema.field("doc_id").type, pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64())]
                    yield pa.RecordBatch.from_arrays(
                        [meta.column("row").take(pa.array(text_of)), *none,
                         pa.array(hash_before[open_pair], mask=~rare_before[open_pair]), pa.array(previous[open_pair]),
                         pa.array(hashes[open_pair], mask=~rare[open_pair]), pa.array(own[open_pair])], names)

    kind = rows.schema["doc_id"].dataType.simpleString()
    (
        rows.withColumn("row", F.monotonically_increasing_id())
        .mapInArrow(score, f"row long, doc_id {kind}, training boolean, n_tokens long, n_known long, base_score double, score double, before long, before_class long, word long, word_class long")
        .write.parquet(f"{folder}/scores")
    )
    scores = spark.read.parquet(f"{folder}/scores")
    looked_up = scores.filter("word_class IS NOT NULL").select("row", "before", "before_class", "word", "word_class")
    for name in ("before", "word"):
        # Pairs whose word needs no lookup are spread by row, or they would meet in one task.
        found = assigned.select(F.col("word").alias("_key"), F.lit(True).alias("_rare"), F.col("class").alias(f"{name}_found"), F.col("times").alias(f"{name}_seen"))
        looked_up = looked_up.withColumn("_key", F.coalesce(name, "row")).withColumn("_rare", F.col(name).isNotNull()).join(found, ["_key", "_rare"], "left").drop("_key", "_rare")
    pair = F.coalesce("before_found", "before_class") * CLASSES + F.coalesce("word_found", "word_class")
    rare = looked_up.groupBy("row").agg(
        F.count("word_seen").alias("more_known"),
        F.sum(F.when(F.col("word").isNotNull(), F.log10(F.coalesce("word_seen", F.lit(0)) + 0.5)).otherwise(0.0)).alias("more"),
        F.sum(F.get(F.lit(class_part.ravel()), pair.cast("int"))).alias("more_class"),
    )
    more = F.coalesce("more", F.lit(0.0))
    return scores.filter("word_class IS NULL").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + more).alias("base_score"), (F.col("score") + more + F.coalesce("more_class", F.lit(0.0))).alias("score"),
    )
