"""Near duplicates, components, shards and mixing against plain Python."""

from __future__ import annotations

import collections
import random
import zlib

from tests.llm.test_texts import TEXTS, words_of
from velolake.llm import mixing, set_join, shards
from velolake.llm.components import components, with_groups


def groups_of(pairs, nodes):
    """Smallest member of each node's group."""
    group = {n: n for n in nodes}
    while True:
        before = dict(group)
        for a, b in pairs:
            group[a] = group[b] = min(group[a], group[b])
        if group == before:
            return group


def test_components_of_chains_and_stars(spark):
    draw = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(draw.randint(300, 400), draw.randint(300, 400)) for _ in range(60)]
    pairs = [p for p in pairs if p[0] != p[1]]
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == groups_of(pairs, {n for p in pairs for n in p})
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def near(texts):
    """The same report by comparing all pairs."""
    sets = {}
    for i, value in texts.items():
        words = words_of(value)
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    group = groups_of(pairs, sets)
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_near_duplicates_equal_all_pairs(spark, tmp_path, monkeypatch):
    """Made-up copies with changed words, of all lengths, in one chain of copies of copies and with a passage that many share."""
    monkeypatch.setattr(set_join, "BLOCK_SHINGLES", 300)
    monkeypatch.setattr(set_join, "LONG_LIST", 12)
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(4))
    passage, texts = " ".join(word() for _ in range(60)), list(TEXTS)
    for length in [*range(1, 24), 40, 60, 90, 150, 150]:
        base = [word() for _ in range(length)]
        for _ in range(6):
            changed = list(base)
            for _ in range(draw.randint(0, max(1, length // 25))):
                changed[draw.randrange(length)] = word()
            texts.append(" ".join(changed) + draw.choice(["", " ", " " + word()]))
            base = changed if draw.random() < 0.5 else base
    texts += [f"{passage} {' '.join(word() for _ in range(draw.choice([1, 5, 12, 40])))}" for _ in range(30)]
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, cluster string")
    rows = set_join.near_duplicates(table.repartition(3), str(tmp_path / "found")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == near(dict(enumerate(texts)))
    assert len(rows) == len(texts)


def test_a_common_passage_brings_no_sets_together(spark, tmp_path, monkeypatch):
    """Made-up texts that share a third of their words, none of them rare, and nothing else; two have a near copy."""
    draw = random.Random(6)
    words = lambda n: " ".join(draw.choice("abcdefghijklmnopqrst") for _ in range(n))
    passage, links = words(30), []
    texts = [f"{passage} {words(60)}" for _ in range(400)]
    texts += [texts[3] + " a", texts[8] + " b"]
    monkeypatch.setattr(set_join, "components", lambda found: links.append(found.count()) or components(found))
    rows = set_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), str(tmp_path / "found")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == {i: {400: 3, 401: 8}.get(i, i) for i in range(402)}
    assert 2 <= links[0] < 100


def test_long_lists_keep_near_sets_together():
    draw = random.Random(7)
    sets = []
    for size in [3, 10, 40, 60, 100, 130, 250] * 4:
        base = set_join.np.array([draw.getrandbits(58) for _ in range(size)], set_join.np.uint64)
        sets += [base[draw.randrange(0, size // 5 + 1) :] for _ in range(5)]
    nodes = list(range(len(sets)))
    table = set_join.pa.table({"node": nodes, "size": [len(s) for s in sets], "bits": [set_join._bitmap(s) for s in sets]})
    assert len(table) >= set_join.WIDE_LIST
    group = groups_of([(r["a"], r["b"]) for r in set_join._in_touch(table).to_pylist()], nodes)
    shared = lambda a, b: len(set(sets[a].tolist()) & set(sets[b].tolist()))
    near = [(a, b) for a in nodes for b in range(a) if 100 * shared(a, b) >= 75 * (len(sets[a]) + len(sets[b]) - shared(a, b))]
    assert near and all(group[a] == group[b] for a, b in near)
    assert len(set(group.values())) > 20


def test_near_duplicates_of_nothing_and_of_repeated_rows(spark, tmp_path):
    table = spark.createDataFrame([(4, "a b c"), (4, "a b c"), (None, "a b c"), (9, None)], "doc_id long, text string")
    rows = sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in set_join.near_duplicates(table, str(tmp_path / "some")).collect())
    assert rows == [(0, 1, 4), (4, 1, 4), (4, 1, 4), (9, 0, 9)]
    assert set_join.near_duplicates(table.limit(0), str(tmp_path / "none")).count() == 0
    # One id with two texts, each with a near copy of its own.
    one, two = (" ".join(f"{c}{i}" for i in range(60)) for c in "ab")
    table = spark.createDataFrame([(5, one), (5, two), (7, one + " x"), (8, two + " y")], "doc_id long, text string")
    rows = {(r["doc_id"], r["component_id"]) for r in set_join.near_duplicates(table, str(tmp_path / "more")).collect()}
    assert rows == {(5, 5), (7, 5), (8, 5)}


def test_boundary_follows_cost():
    assert set_join.choose_boundary({}) == 0
    assert 0 < set_join.choose_boundary({5: 1000, 200: 10}) <= set_join.MOST_SMALL


def test_shards_are_even_and_keep_groups(spark):
    # Made-up texts: one very large group, many small ones, single ones and nulls.
    texts = ["hot"] * 150 + [f"pair {i // 2}" for i in range(80)] + [f"trio {i // 3}" for i in range(60)] + [f"own {i}" for i in range(195)] + [None, "", None]
    random.Random(4).shuffle(texts)
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = shards.shard_documents(table, 8).collect()
    assert {r["doc_id"] for r in rows} == set(range(len(texts))) and len(rows) == len(texts)
    members = collections.defaultdict(list)
    where = collections.defaultdict(set)
    for r in rows:
        data = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        members[r["shard"]].append(r["slot"])
        where[data].add(r["shard"])
    assert set(members) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in members.values())
    assert max(map(len, members.values())) - min(map(len, members.values())) <= 1
    counts = collections.Counter((t or "").encode() for t in texts)
    small = [t for t, n in counts.items() if 1 < n < 10]
    assert sum(len(where[t]) == 1 for t in small) >= 0.95 * len(small)
    assert shards.shard_documents(table.limit(0), 8).count() == 0


def test_large_groups_are_split_only_for_want_of_room(spark):
    # Made-up texts for 8 shards of 100 rows: groups of 250, 90, 80, 70, 60 and 40 rows, and single ones.
    sizes = {"a": 250, "b": 90, "c": 80, "d": 70, "e": 60, "f": 40}
    texts = [t for t, n in sizes.items() for _ in range(n)] + [f"own {i}" for i in range(210)]
    random.Random(5).shuffle(texts)
    rows = shards.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    where = collections.defaultdict(set)
    for r in rows:
        where[texts[r["doc_id"]]].add(r["shard"])
    assert {t: len(where[t]) for t in sizes} == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 1, "f": 1}
    assert set(collections.Counter(r["shard"] for r in rows).values()) == {100}


def test_mixing_meets_weights(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BLOCK_TOKENS", 2000)
    monkeypatch.setattr(mixing, "CELL_TOKENS", 500)
    sizes = {"big": 900, "middle": 200, "small": 90, None: 60}
    rows = [(i, s, " ".join(["w"] * (i % 9))) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))] + [(None, "big", None)] * 3
    table = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("cell", mixing.F.lit(1)).withColumn("mix_pass", mixing.F.lit("x"))
    found = mixing.mix(table, evenness=0.9, most_repeats=3.0).toPandas()
    assert list(found.columns[:4]) == ["doc_id", "source", "text", "cell"]
    tokens = lambda frame: frame.assign(n=frame.text.fillna("").str.split().str.len() + 1).groupby(frame.source.fillna("-")).n.sum()
    own = tokens(table.select("doc_id", "source", "text").toPandas())
    repeats = tokens(found) / own
    # The largest source is read once, the smallest at most three times, others between, and nothing is lost.
    assert repeats["big"] == 1 and repeats["-"] <= 3.05 and repeats["-"] >= repeats["small"] >= repeats["middle"] > 1.05
    assert found.doc_id.nunique() == len(rows) - 3 and found.doc_id.isna().sum() == 3
    # Each block holds the sources at the same weights.
    share = found.assign(n=found.text.fillna("").str.split().str.len() + 1).pivot_table(index="mix_block", columns=found.source.fillna("-"), values="n", aggfunc="sum")
    share = share.div(share.sum(axis=1), axis=0)
    assert len(share) > 2 and (share.max() - share.min()).max() < 0.15
    assert mixing.mix(table.limit(0)).count() == 0


def test_repeated_rows_count_their_own_tokens(spark):
    table = spark.createDataFrame([(1, "a", "one two")] * 3 + [(2, "a", "one")], "doc_id long, source string, text string")
    assert sorted(r["mix_tokens"] for r in mixing.mix(table).collect()) == [2, 3, 3, 3]


def test_budget_and_temperature(spark):
    sizes = spark.createDataFrame([("a", 800), ("b", 200)], "source string, tokens long")
    assert mixing.temperature(sizes, 1.0, 1e9) < 1e-6
    assert abs(4 ** (1 - mixing.temperature(sizes, 1.0, 2.0)) - 2) < 1e-6
    assert mixing.temperature(sizes, 0.1, 1e9) > 1 - 1e-6
    table = spark.createDataFrame([(i, "a", "one two three") for i in range(1000)], "doc_id long, source string, text string")
    assert 245 <= mixing.mix(table, budget=1000).count() <= 255
    assert mixing.mix(table, budget=10_000).count() == 2500


def test_large_and_small_groups_move_to_their_documents(spark):
    """Each group goes to the shard that holds most of it; one that finds no room there goes to the next."""
    held = {1: {0: 5, 1: 60, 2: 5}, 2: {1: 50, 2: 10}, 3: {2: 2, 0: 1}, 4: {0: 2}}
    groups = spark.createDataFrame([(m, 0, 0, sum(h.values()), h) for m, h in held.items()], "mark long, text_crc32 long, size long, rows long, held map<int,long>")
    room = shards.np.array([100, 100, 100])
    found = {r["mark"]: (r["shards"], r["ends"]) for r in shards.propagate(groups, room).collect()}
    assert found == {1: ([1], [70]), 2: ([2], [60]), 3: ([2], [3]), 4: ([0], [2])}
    assert room.sum() == 300 - 135 and room.min() >= 0


def test_groups_without_other_documents_fill_all_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "HOT_PART", 1)
    # Made-up texts, each three times, for shards of 30 or 31 rows.
    rows = shards.shard_documents(spark.range(363).selectExpr("id doc_id", "concat('text ', id % 121) text"), 12).collect()
    sizes = collections.Counter(r["shard"] for r in rows)
    assert len(rows) == 363 and set(sizes.values()) == {30, 31}
    where = collections.defaultdict(set)
    for r in rows:
        where[r["doc_id"] % 121].add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 12


def test_rows_of_large_and_small_groups_find_their_group(spark, monkeypatch):
    monkeypatch.setattr("velolake.llm.components.HOT_PART", 3)
    keys = [1] * 50 + [2, 2, 3, 4, None]
    groups = spark.createDataFrame([(1, "a", 50), (2, "b", 2), (3, None, 1)], "key long, name string, rows long")
    found = with_groups(spark.createDataFrame(list(enumerate(keys)), "id long, key long"), groups, ["key"]).collect()
    names = {1: "a", 2: "b", 3: None}
    assert sorted((r["id"], r["key"], str(r["name"])) for r in found) == [(i, k, str(names[k])) for i, k in enumerate(keys) if k in names]
