"""Near-duplicate documents by the Jaccard similarity of their word shingles, exact at any size.

A size-aware join. Two sets of a and b shingles link when they share at least
``needed(a, b)`` of them. Small sets list all their subsets of that size: linked small sets
have one in common. Large sets post the rarest quarter of their shingles in inverted lists:
linked sets meet in one. Where small ends is chosen by the cost of both ways on the sizes found.

Most sets that meet only share a passage. Each set therefore has a bitmap with the parity of its
shingles in every bit: two bitmaps never differ in more bits than the sets differ in shingles,
which rules out nearly all of those. The sets left in touch form clusters. A cluster's
sets are dealt into blocks of bounded size; a task takes two blocks, scans their inverted lists,
counts overlaps exactly and returns only links that join sets into groups. All sets are compared
with those of one block first, which brings most near copies of a text together. Only sets outside
a cluster's largest group are then compared with the others, and only where bitmaps allow a link,
so a text with very many near copies isn't copied for each of them.
Equal sets are one node from the start, so copies cost nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm import text as tx
from velolake.llm.components import components, with_groups

SHINGLE_WORDS = 5
COUNTER_BITS = 21
BLOCK_SHINGLES = 1 << 14
MOST_SMALL = 16
#: Longer lists go to clusters without a look at the bitmaps.
LONG_LIST = 1 << 14
#: From this length, a list's bitmaps are compared as arrays.
WIDE_LIST = 64
#: Reading one posting with its share of a list, in units of one listed subset.
SCAN_COST = 8
_FACTORS = tx.mixed(np.arange(1, SHINGLE_WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def needed(a: int, b: int) -> int:
    """Fewest common shingles that make sets of a and b link: 100 * common >= 75 * union."""
    return -(-3 * (a + b) // 7)


def partners(n: int) -> range:
    """Sizes that can link with n."""
    return range(-(-3 * n // 4), 4 * n // 3 + 1)


def _shingles(part: tx.Texts, ranks: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Distinct shingles of each text in ascending order; with ranks, rare ones come first.

    The rank of a shingle's rarest word takes its top six bits.
    """
    starts, ends, first = part.words()
    words = tx.span_hashes(part.data, starts, ends)
    last = max(0, len(words) - SHINGLE_WORDS + 1)
    joined = np.zeros(last, np.uint64)
    for i in range(SHINGLE_WORDS if last else 0):
        joined += words[i : i + last] * _FACTORS[i]
    joined = tx.mixed(joined)
    if ranks is not None:
        rank = ranks[(words >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
        rarest = rank[:last].copy()
        for i in range(1, SHINGLE_WORDS if last else 1):
            np.minimum(rarest, rank[i : i + last], out=rarest)
        joined = joined >> np.uint64(6) | rarest.astype(np.uint64) << np.uint64(58)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            yield np.unique(joined[a : b - SHINGLE_WORDS + 1])
        elif b > a:
            whole = tx.mixed((words[a:b] * _FACTORS[: b - a]).sum(keepdims=True) + _FACTORS[-1:] * np.uint64(b - a))
            yield whole >> np.uint64(6) if ranks is not None else whole
        else:
            yield np.zeros(0, np.uint64)


def _nodes(sets: list[np.ndarray]) -> np.ndarray:
    """The name of each whole set, from its shingles without ranks."""
    return tx.mixed(np.array([s.sum() + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def _bitmap(found: np.ndarray) -> bytes:
    """Parity of the shingles in each bit; as many bits as shingles, rounded up to a power of two."""
    size = max(64, 1 << (len(found) - 1).bit_length())
    parity = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").tobytes()


def _may_link(sizes: np.ndarray, bits: list[bytes], wanted: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the ``wanted`` others that it may link with by size and bitmap. Sizes ascend.

    ``wanted`` is asked again before each comparison, so what was found so far can spare the rest.
    """
    lengths = np.array([len(b) for b in bits])
    for length in np.unique(lengths):
        # Larger sets can have bitmaps twice as long, which are folded to meet these; among themselves they meet unfolded.
        own, longer = np.flatnonzero(lengths == length), np.flatnonzero(lengths == 2 * length)
        halves = np.frombuffer(b"".join(bits[i] for i in longer), np.uint64).reshape(len(longer), 2, length // 8)
        maps = np.frombuffer(b"".join(bits[i] for i in own), np.uint64).reshape(len(own), length // 8)
        at, maps = np.concatenate([own, longer]), np.concatenate([maps, halves[:, 0] ^ halves[:, 1]])
        for k, i in enumerate(at):
            able = partners(int(sizes[i]))
            low, high = np.searchsorted(sizes[at], [able.start, able.stop])
            high = high if k < len(own) else min(high, len(own))
            others = low + np.flatnonzero(wanted(i, at[low:high]))
            if len(others):
                apart = np.bitwise_count(maps[others] ^ maps[k]).sum(1, dtype=np.int64)
                yield i, at[others[7 * apart <= sizes[at[others]] + sizes[i]]]


def _in_touch(members: pa.Table) -> pa.Table:
    """Links that keep together those sets of a list that may be near each other by size and bitmap."""
    if len(members) >= WIDE_LIST:
        members = members.sort_by("size").combine_chunks()
        nodes, group = members.column("node").to_numpy(), np.arange(len(members))
        for i, near in _may_link(members.column("size").to_numpy(), members.column("bits").to_pylist(), lambda i, others: group[others] != group[i]):
            joined = np.unique(group[near])
            if len(joined):
                group[np.isin(group, joined)] = group[i]
        tied = group != np.arange(len(group))
        return pa.table({"a": pa.array(nodes[tied]), "b": pa.array(nodes[group[tied]])})
    rows = sorted(zip(members.column("size").to_pylist(), members.column("node").to_pylist(), members.column("bits").to_pylist()))
    whole = [int.from_bytes(bits, "little") for *_, bits in rows]
    # The bitmap of a set at half its length, to compare it with a shorter one.
    half = [(x ^ x >> 4 * len(bits)) & (1 << 4 * len(bits)) - 1 for x, (*_, bits) in zip(whole, rows)]
    group, links = list(range(len(rows))), []
    for i, (n, node, bits) in enumerate(rows):
        for j in range(i + 1, len(rows)):
            m, other, more = rows[j]
            if 3 * m > 4 * n:
                break
            if group[i] != group[j] and 7 * (whole[i] ^ (whole[j] if len(more) == len(bits) else half[j])).bit_count() <= n + m:
                links.append((node, other))
                old, new = group[j], group[i]
                group = [new if g == old else g for g in group]
    return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def _summary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size, node (a hash of its whole set) and bitmap, then the task's word counters."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("bits", pa.binary()), ("slot", pa.int32()), ("times", pa.int64())])
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in batches:
        at = 0
        for part in tx.slices(batch.column("text")):
            starts, ends, _ = part.words()
            np.add.at(counts, (tx.span_hashes(part.data, starts, ends) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
            found = list(_shingles(part))
            sizes, bits = np.array([len(s) for s in found], np.int64), pa.array([_bitmap(s) for s in found], pa.binary())
            none = pa.nulls(len(part), pa.int32()), pa.nulls(len(part), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), pa.array(sizes), pa.array(_nodes(found)), bits, *none], schema=schema)
            at += len(part)
    slots = np.flatnonzero(counts)
    none = [*[pa.nulls(len(slots), pa.int64())] * 3, pa.nulls(len(slots), pa.binary())]
    yield pa.RecordBatch.from_arrays([*none, pa.array(slots.astype(np.int32)), pa.array(counts[slots])], schema=schema)


def _keys(n: int, boundary: int) -> int:
    """Subsets that a set of n lists for all partners up to the boundary."""
    return sum(comb(n, needed(n, b)) for b in partners(n) if b <= boundary and needed(n, b) <= n)


def _prefix(n: int) -> int:
    return n - -(-3 * n // 4) + 1


def choose_boundary(sizes: dict[int, int]) -> int:
    """Largest small size: the one with the least total cost, where sets post in lists if a partner may be large."""

    def cost(x: int) -> int:
        return sum(k * ((_keys(n, x) if n <= x else 0) + (SCAN_COST * _prefix(n) if partners(n)[-1] > x else 0)) for n, k in sizes.items())

    return min(range(MOST_SMALL + 1), key=lambda x: (cost(x), x))


def _meeting_keys(found: np.ndarray, boundary: int) -> np.ndarray:
    """Where a set can meet those that link with it: hashed subsets if it is small, rare shingles if a partner may be large."""
    n, keys = len(found), []
    if n <= boundary:
        spread = tx.mixed(found)
        for b in partners(n):
            c = needed(n, b)
            if b <= boundary and c <= n:
                chosen = np.array(list(combinations(range(n), c)), np.int64)
                keys.append(tx.mixed(spread[chosen].sum(1) + np.uint64(min(n, b) << 8 | max(n, b))))
    if partners(n)[-1] > boundary:
        keys.append(found[: _prefix(n)])
    return np.concatenate(keys)


def _near_bitmaps(block: pa.Table) -> pa.Table:
    """The sets that may link, by size and bitmap, with one of another group: those that ask and those that answer."""
    block = block.sort_by("size").combine_chunks()
    groups, asks = (block.column(c).to_numpy() for c in ("group", "asks"))
    found = np.zeros(len(asks), bool)
    wanted = lambda i, others: asks[i] & ~asks[others] & (groups[others] != groups[i])
    for i, near in _may_link(block.column("size").to_numpy(), block.column("bits").to_pylist(), wanted):
        found[near] = True
        found[i] |= len(near) > 0
    return block.select(["node", "asks"]).filter(pa.array(found))


def _overlaps(sets: list[np.ndarray], asks: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each set that asks, the number of shingles that it shares with every set, from inverted lists."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, term, length = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    lists, begins = owner[np.argsort(term, kind="stable")], np.cumsum(length) - length
    ends = np.cumsum(sizes)
    for i in np.flatnonzero(asks):
        own = term[ends[i] - sizes[i] : ends[i]]
        own = own[length[own] > 1]
        take = length[own]
        stop = np.cumsum(take)
        at = np.arange(stop[-1] if len(stop) else 0) + np.repeat(begins[own] - stop + take, take)
        yield i, np.bincount(lists[at], minlength=len(sets))


def _links(block: pa.Table) -> pa.Table:
    """Links between sets that ask and any others, as groups: each node with the first of its group."""
    block = block.combine_chunks()
    nodes = block.column("node").to_numpy()
    sets = [np.asarray(s.values, np.int64) for s in block.column("shingles")]
    sizes, group = np.array([len(s) for s in sets]), np.arange(len(sets))
    for i, common in _overlaps(sets, block.column("asks").to_numpy()):
        near = np.flatnonzero(100 * common >= 75 * (sizes + sizes[i] - common))
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    tied = group != np.arange(len(sets))
    return pa.table({"a": pa.array(nodes[tied]), "b": pa.array(nodes[group[tied]])})


def _meetings(sets: DataFrame, width: Column) -> DataFrame:
    """Brings each set that ``asks`` together with all of its cluster that answer, in tasks of two blocks: ``cluster``, ``one`` and ``two``.

    A set that does both has two rows. ``width`` is what a set takes in a block, in bytes.
    """
    blocks = lambda chosen: F.ceil(F.sum(F.when(chosen, width)) / (8 * BLOCK_SHINGLES)).cast("int")
    clusters = sets.groupBy("cluster").agg(blocks(~F.col("asks")).alias("answering"), blocks(F.col("asks")).alias("asking"), F.count("*").alias("rows"))
    dealt = with_groups(sets, clusters.filter("answering > 0 AND asking > 0"), ["cluster"])
    block = lambda count: F.pmod(F.xxhash64("node"), F.col(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    answers = dealt.filter("NOT asks").select(*sets.columns, block("answering").alias("one"), every("asking").alias("two"))
    return answers.unionByName(dealt.filter("asks").select(*sets.columns, every("answering").alias("one"), block("asking").alias("two")))


def near_duplicates(docs: DataFrame, folder: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``n_shingles`` (size of its set) and ``component_id`` (smallest id reachable by links) of every row.

    ``folder`` is a new folder on shared storage for intermediate tables. A null, empty or
    blank text has no shingles and links with nothing, not even its like. A row with a null
    id belongs to the rows with the same shingles, and links with no others. Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    rows.mapInArrow(_summary, "doc_id long, n_shingles long, node long, bits binary, slot int, times long").write.parquet(f"{folder}/summary")
    summary = spark.read.parquet(f"{folder}/summary")
    members = summary.filter("slot IS NULL").select("doc_id", "n_shingles", "node", "bits")

    # At most 2**COUNTER_BITS counters and MOST_SMALL * 2 sizes come to the driver.
    counters = summary.filter("slot IS NOT NULL").groupBy("slot").agg(F.sum("times").alias("times")).toArrow()
    ranks = np.zeros(1 << COUNTER_BITS, np.uint8)
    ranks[counters["slot"].to_numpy()] = np.minimum(63, np.round(2 * np.log2(1 + counters["times"].to_numpy())))
    sizes = members.filter(F.col("n_shingles").between(1, 2 * MOST_SMALL)).groupBy("n_shingles").count().collect()
    boundary = choose_boundary({r["n_shingles"]: r["count"] for r in sizes})

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        posted: set[int] = set()
        for batch in batches:
            for part in tx.slices(batch.column("text")):
                keys, nodes = [np.zeros(0, np.uint64)], []
                for own, node in zip(_shingles(part, ranks), _nodes(list(_shingles(part))).tolist()):
                    if len(own) and node not in posted:
                        posted.add(node)
                        keys.append(_meeting_keys(own, boundary))
                        nodes.append(node)
                if len(posted) > 1 << 18:
                    posted.clear()
                named = np.repeat(np.array(nodes, np.int64), [len(k) for k in keys[1:]])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(named)], ["key", "node"])

    meetings = rows.select("text").mapInArrow(post, "key long, node long")
    # Lists of the same nodes are one list, named by the sum of its nodes' hashes.
    same = Window.partitionBy("key")
    lists = (
        meetings.select(
            "node", F.min("node").over(same).alias("hub"), F.max("node").over(same).alias("last"), (F.count("*").over(same) > LONG_LIST).alias("long"),
            F.sum(F.shiftright(F.xxhash64("node"), 20)).over(same).alias("list"),
        )
        .filter("hub <> last").select("node", "hub", "long", "list").distinct().checkpoint()
    )
    first = members.filter("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bits").alias("bits"))
    short = lists.filter("NOT long").select("node", "list").join(first, "node").groupBy("list").applyInArrow(_in_touch, "a long, b long")
    clusters = components(lists.filter("long").select(F.col("node").alias("a"), F.col("hub").alias("b")).unionByName(short)).withColumnRenamed("component", "cluster")
    met = clusters.join(first, "node").checkpoint()
    blocks = met.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("blocks"), F.count("*").alias("rows"))
    chosen = with_groups(met, blocks, ["cluster"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in tx.slices(batch.column("text")):
                found = list(_shingles(part))
                own = batch.slice(at, len(part))
                at += len(part)
                lists = pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64()))
                # Rows that share an id can have different texts.
                same = pa.array(_nodes(found) == own.column("node").to_numpy())
                columns = [own.column("node"), own.column("cluster"), own.column("blocks"), lists]
                yield pa.RecordBatch.from_arrays([c.filter(same) for c in columns], ["node", "cluster", "blocks", "shingles"])

    shingled = (
        rows.join(chosen.select("doc_id", "node", "cluster", "blocks"), "doc_id").select("text", "node", "cluster", "blocks")
        .mapInArrow(sets, "node long, cluster long, blocks int, shingles array<long>").checkpoint()
    )
    # The first block of a cluster asks all sets.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    visits = F.when(block == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(block))
    opening = shingled.select("cluster", "node", "shingles", (block == 0).alias("asks"), F.explode(visits).alias("one"))
    groups = components(opening.groupBy("cluster", "one").applyInArrow(_links, "a long, b long")).withColumnRenamed("component", "group").checkpoint()

    # Then those outside the largest group of their cluster ask, where bitmaps allow a link with another group.
    split = chosen.filter("blocks > 1").join(groups, "node", "left").select("node", "cluster", "size", "bits", F.coalesce("group", "node").alias("group")).checkpoint()
    parts = split.groupBy("cluster", "group").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    largest = parts.groupBy("cluster").agg(F.max(F.struct("size", "group"))["group"].alias("largest"), F.sum("rows").alias("rows"), F.count("*").alias("groups"))
    apart = with_groups(split, largest.filter("groups > 1").drop("groups"), ["cluster"])
    roles = F.when(F.col("group") == F.col("largest"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    apart = apart.withColumn("asks", F.explode(roles)).drop("largest").checkpoint()
    near = _meetings(apart, F.length("bits")).groupBy("cluster", "one", "two").applyInArrow(_near_bitmaps, "node long, asks boolean").distinct()
    near = near.join(split.select("node", "cluster", "size"), "node").checkpoint()
    if near.head(1):
        closing = _meetings(near, 8 * F.col("size")).join(shingled.select("node", "shingles"), "node").select("cluster", "one", "two", "node", "shingles", "asks")
        links = closing.groupBy("cluster", "one", "two").applyInArrow(_links, "a long, b long")
        groups = components(groups.select(F.col("node").alias("a"), F.col("group").alias("b")).unionByName(links)).withColumnRenamed("component", "group")

    # Nodes are named first, then rows by their node; both lookups can meet one very large group.
    nodes = first.select("node", F.col("doc_id").alias("least")).join(groups, "node", "left").select("node", "least", F.coalesce("group", "node").alias("group")).checkpoint()
    named = with_groups(nodes, nodes.groupBy("group").agg(F.min("least").alias("component_id"), F.count("*").alias("rows")), ["group"])
    copies = members.filter("n_shingles > 0").groupBy("node").agg(F.count("*").alias("rows"))
    own = named.select("node", "component_id").join(copies, "node")
    grouped = with_groups(members.filter("n_shingles > 0").select("doc_id", "n_shingles", "node"), own, ["node"])
    alone = members.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.select("doc_id", "n_shingles", "component_id").unionByName(alone)
