"""Day-bucketed sequence operators equal the plain per-key window versions."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from velolake.operators import sequences


def made_up_rows(seed: int, keys: int = 4, n: int = 400):
    # Invented readings: several per day, some days empty, runs spanning days, a dominant key.
    rng = random.Random(seed)
    start = dt.datetime(2014, 1, 1)
    rows = []
    for i in range(n):
        k = 0 if rng.random() < 0.5 else rng.randrange(1, keys)
        t = start + dt.timedelta(hours=rng.randrange(0, 24 * 20), minutes=rng.choice([0, 0, 15, 30]))
        v = rng.choice([0, 0, 1, 2, None])
        rows.append((k, t, v, i))
    return rows


def test_bucketed_runs_equal_plain(spark):
    for seed in range(3):
        df = spark.createDataFrame(made_up_rows(seed), "k int, t timestamp, v int, i int")
        order = ["t", "i"]
        flag = F.coalesce(F.col("v") == 0, F.lit(False))
        cols = ["k", "i", "_in", "_pos", "_next_at", "run_id"]
        plain = sorted(tuple(r[c] for c in cols) for r in sequences.runs(df, "k", order, flag).collect())
        bucketed = sorted(tuple(r[c] for c in cols)
                          for r in sequences.runs(df, "k", order, flag, bucket=F.to_date("t")).collect())
        assert plain == bucketed


def test_bucketed_previous_equals_plain(spark):
    for seed in range(3):
        df = spark.createDataFrame(made_up_rows(seed), "k int, t timestamp, v int, i int")
        order = ["t", "i"]
        plain = sorted((tuple(r) for r in sequences.with_previous(df, "k", order, ["v", "t"]).collect()), key=repr)
        bucketed = sorted((tuple(r) for r in sequences.with_previous(df, "k", order, ["v", "t"],
                                                                     bucket=F.to_date("t")).collect()), key=repr)
        assert plain == bucketed
