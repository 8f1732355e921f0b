"""Mixing sources to target weights, with DataFrame operations only.

Temperature mixing raises each source's share of tokens to a common exponent between 0 (all
sources equal) and 1 (as they are). The exponent is found by bisection: as flat a mixture as
the target entropy asks for, unless a source would repeat more often than allowed.

The weights are then realised exactly. A source is read in passes, each a new permutation of
its documents, until its budget of tokens is spent; copies are spread evenly over the whole
training order, which is cut into blocks of equal budget and permuted inside each. So every
block holds the sources at their weights.

Running totals never gather a source in one task: documents are dealt into small cells by
hash, cells are summed first, and only the cells' totals are put in order.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.llm.text import free_name

BLOCK_TOKENS = 1 << 20
CELL_TOKENS = 1 << 18
STEPS_AT_ONCE = 5
SEED = 20240301


def _draw(*parts) -> Column:
    """A uniform number from 0 to 1 that depends on the parts alone."""
    return F.pmod(F.xxhash64(F.lit(SEED), *parts), F.lit(1 << 40)) / F.lit(float(1 << 40))


def temperature(sizes: DataFrame, evenness: float, most_repeats: float) -> float:
    """The smallest exponent from 0 to 1 at which the mixture's entropy is at most ``evenness`` of the largest possible and,
    with the largest source read once, no source repeats more than ``most_repeats`` times.

    ``sizes`` has ``tokens`` of each source. One job tries the exponents of five bisection steps at once.
    """
    total, count, least, most = sizes.agg(F.sum("tokens"), F.count("*"), F.min("tokens"), F.max("tokens")).first()
    if not total or count < 2:
        return 1.0
    share = F.ln(F.col("tokens") / F.lit(float(total)))
    low, high = 0.0, 1.0
    while high - low > 1e-9:
        tried = [low + (high - low) * i / (1 << STEPS_AT_ONCE) for i in range(1 << STEPS_AT_ONCE)]
        sums = sizes.agg(*(F.sum(x) for a in tried for x in (F.exp(share * a), F.exp(share * a) * share))).first()
        fits = [
            log(sums[2 * i]) - a * sums[2 * i + 1] / sums[2 * i] <= evenness * log(count) and (1 - a) * log(most / least) <= log(most_repeats)
            for i, a in enumerate(tried)
        ]
        first = fits.index(True) if True in fits else len(tried)
        if first == 0:
            return low
        low, high = tried[first - 1], tried[first] if first < len(tried) else high
    return high


def mix(
    docs: DataFrame, evenness: float = 0.95, most_repeats: float = 2.0, budget: int | None = None,
    text: str = "text", doc_id: str = "doc_id", source: str = "source",
) -> DataFrame:
    """All columns of the documents in their training order: a row for each time that a document is read.

    Adds ``mix_block`` (number of the training block), ``mix_place`` (order within it), ``mix_pass``
    (how often the document was read before) and ``mix_tokens``; columns of these names are
    replaced. ``budget`` is the number of tokens to read. By default it is the least that reads
    every source in full, so no document is lost. A document counts one token for
    each word and one for its end, so empty and null texts take part. Documents without a
    source form one. Rows equal in id, source and text share their places.
    """
    added = ["mix_block", "mix_place", "mix_pass", "mix_tokens"]
    docs = docs.drop(*added)
    same = [F.col(doc_id), F.col(source), F.col(text)]
    key = free_name(docs, "_mix_key")
    keyed = docs.withColumn(key, F.xxhash64(*same))
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)) + 1
    own = F.xxhash64(F.col(source).isNull(), F.coalesce(F.col(source).cast("string"), F.lit("")))
    units = (
        keyed.select(F.col(key).alias("_mix_key"), own.alias("source"), words.alias("tokens"))
        .groupBy("_mix_key", "source").agg(F.sum("tokens").alias("tokens"), F.max("tokens").alias("row_tokens")).checkpoint()
    )
    sizes = units.groupBy("source").agg(F.sum("tokens").alias("tokens")).checkpoint()
    exponent = temperature(sizes, evenness, most_repeats)

    total, most = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    power = F.pow(F.col("tokens") / F.lit(float(total or 1)), F.lit(exponent))
    whole = sizes.agg(F.sum(power)).first()[0] or 1.0
    if budget is None:
        budget = (most or 0) * whole / ((most or 1) / (total or 1)) ** exponent
    # How often each source is read; a hair is taken off so that whole passes stay whole.
    reads = F.lit(float(budget)) * power / F.lit(whole) / F.col("tokens")
    plan = sizes.select("source", F.col("tokens").alias("size"), F.when(F.abs(reads - F.round(reads)) < 1e-6, F.round(reads)).otherwise(reads).alias("reads"))

    passes = F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("reads").cast("int") - 1, F.lit(0))))
    copies = units.join(plan, "source").select("*", passes.alias("pass")).filter("pass < reads")
    # A cell is a stretch of the permutation; only that of the last, partial pass needs exact totals at its end.
    cells = F.ceil(F.col("size") / CELL_TOKENS)
    cell = ["source", "pass", "cell"]
    # Dealt out by cell, or a large source would stay in the one task that joined it with its plan.
    copies = copies.withColumn("draw", _draw("_mix_key", "pass")).withColumn("cell", F.floor(F.col("draw") * cells)).repartition(*cell)
    ahead = Window.partitionBy("source", "pass").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    bases = copies.groupBy(*cell).agg(F.sum("tokens").alias("filled")).select(*cell, F.coalesce(F.sum("filled").over(ahead), F.lit(0)).alias("base"))
    within = Window.partitionBy(*cell).orderBy("draw", "_mix_key").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        copies.withColumn("inside", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(bases, cell)
        .withColumn("read", F.col("pass") + (F.col("base") + F.col("inside")) / F.col("size"))
        .filter("read < reads")
    )
    blocks = max(1, round(float(budget) / BLOCK_TOKENS))
    block = F.least(F.floor(F.col("read") / F.col("reads") * blocks), F.lit(blocks - 1)).cast("long")
    order = Window.partitionBy("mix_block").orderBy(_draw("_mix_key", "mix_pass", F.lit("place")), "_mix_key")
    schedule = placed.select("_mix_key", block.alias("mix_block"), F.col("pass").alias("mix_pass"), F.col("row_tokens").alias("mix_tokens"))
    schedule = schedule.withColumn("mix_place", F.row_number().over(order) - 1)
    return keyed.join(schedule.withColumnRenamed("_mix_key", key), key).select(*docs.columns, *added)
