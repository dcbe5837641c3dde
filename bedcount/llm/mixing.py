"""Mixing sources to target weights by temperature.

A source's natural weight is its share of all words.  Raised to an exponent
below one and normalised, the weights move towards each other, so small sources
count for more.  The exponent is bisected to meet a target.  The weights then
become whole passes over each source's blocks plus part of a last pass, each in
an order of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder, put_back, read_table, set_aside

#: Blocks per source, a power of two; a source's budget is met to half a block.
BLOCKS = 512
MOST_REPEATS = 1.5
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: str) -> Column:
    """Words of a text; null counts none."""
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(WORD)), F.lit(0)).cast("long")


def block_of(columns: list[str]) -> Column:
    """The block of a document, from its own values."""
    return F.pmod(F.xxhash64(*columns), F.lit(BLOCKS)).cast("int")


def turn(source: Column, block: Column, copy: Column) -> Column:
    """A block's place in one pass over its source.

    Multiplying by an odd number and adding another permutes the blocks; both
    numbers differ by source and pass.
    """
    seed = F.xxhash64(source, copy)
    odd = F.pmod(seed, F.lit(BLOCKS // 2)) * 2 + 1
    return F.pmod(odd * block + F.pmod(F.shiftright(seed, 20), F.lit(BLOCKS)), F.lit(BLOCKS)).cast("int")


def exponent(totals: DataFrame, most_repeats: float | None = None, least_entropy: float | None = None) -> float:
    """The exponent, from 0 (equal weights) to 1 (natural shares), that meets a target.

    With ``most_repeats``, the smallest one at which no source is repeated more
    often than that when the largest is read once.  With ``least_entropy``
    (a part of the entropy of equal weights), the largest one that reaches it.
    Every pass tests 31 midpoints at once over the table of sources.
    """
    if (most_repeats is None) == (least_entropy is None):
        raise ValueError("name one target: most_repeats or least_entropy")
    shares = totals.where("words > 0").select((F.col("words") / F.sum("words").over(Window.partitionBy())).alias("p"))
    low, high = 0.0, 1.0
    for _ in range(5):
        middles = [low + (high - low) * i / 32 for i in range(1, 32)]
        tested = shares.select("p", F.explode(F.array(*map(F.lit, middles))).alias("t")).withColumn("w", F.pow("p", "t"))
        entropy = F.log(F.sum("w")) - F.sum(F.col("w") * F.log("w")) / F.sum("w")
        met = (F.max(F.col("w") / F.col("p")) / F.min(F.col("w") / F.col("p")) <= most_repeats) if most_repeats else (
            entropy < least_entropy * F.log(F.count("*")))
        first = tested.groupBy("t").agg(met.alias("met")).where("met").agg(F.min("t")).first()[0]
        high = first if first is not None else high
        low = max((m for m in middles if m < high), default=low)
    return high if most_repeats else low


def mix(spark: SparkSession, docs: DataFrame, most_repeats: float | None = MOST_REPEATS,
        least_entropy: float | None = None) -> DataFrame:
    """Repeat the documents of small sources until the sources have their target weights.

    The budget is the smallest one at which every document appears: the most
    favoured source is read once, the others more often.  Returns all columns
    of ``docs`` and a struct ``mixed``, which replaces a column of that name: ``words``, ``copy`` (0 for a document's
    first appearance), ``block``, and ``position`` (0 to 1: order by it to
    interleave the sources evenly).  Documents without a source form a source of
    their own.  Sources without words are read once.
    """
    columns, docs, run = docs.columns, set_aside(docs, "doc_id", "text", "source"), RunFolder(spark, "mixing")
    source = F.col("source").cast("string")
    own = F.struct(n_words("text").alias("words"), block_of(["doc_id", "text"]).alias("block"))
    measured = docs.select(source.alias("source"), own.alias("own")).groupBy("source", "own.block").agg(
        F.sum("own.words").alias("words"))
    measured = run.store(measured, "blocks")
    totals = run.store(measured.groupBy("source").agg(F.sum("words").alias("words")), "sources")
    t = exponent(totals, most_repeats, least_entropy)

    largest = F.max("words").over(Window.partitionBy())
    repeats = F.when(F.col("words") > 0, F.pow(largest / F.col("words"), F.lit(1 - t))).otherwise(1.0)
    plan = totals.withColumn("repeats", repeats).withColumn("passes", F.floor("repeats").cast("int"))
    # The last pass stops at the block that brings the source nearest to its budget.
    order = Window.partitionBy("source").orderBy("turn")
    last = measured.withColumnRenamed("words", "block_words").join(
        plan, measured["source"].eqNullSafe(plan["source"])).select(
        plan["source"], "repeats", "passes", "words", "block_words",
        turn(plan["source"], F.col("block"), F.col("passes")).alias("turn"))
    last = last.withColumn("middle", F.sum("block_words").over(order) - F.col("block_words") / 2)
    inside = F.col("middle") <= (F.col("repeats") - F.col("passes")) * F.col("words")
    plan = run.store(last.groupBy("source").agg(
        F.first("repeats").alias("repeats"), F.first("passes").alias("passes"),
        F.coalesce(F.max(F.when(inside, F.col("turn") + 1)), F.lit(0)).alias("stop")), "plan")

    plan = plan.select(F.struct("*").alias("_plan"))
    joined = docs.join(plan, source.eqNullSafe(F.col("_plan.source")))
    copies = F.filter(F.sequence(F.lit(0), F.col("_plan.passes")), lambda c: (c < F.col("_plan.passes")) | (
        turn(F.col("_plan.source"), block_of(["doc_id", "text"]), c) < F.col("_plan.stop")))
    copied = joined.select(*(docs[c] for c in docs.columns), "_plan", F.explode(copies).alias("_copy"))
    block = block_of(["doc_id", "text"])
    place = turn(F.col("_plan.source"), block, F.col("_copy")) + F.pmod(F.xxhash64("doc_id", "_copy"), F.lit(4096)) / 4096
    return put_back(copied.select(*docs.columns, F.struct(
        n_words("text").alias("words"), F.col("_copy").alias("copy"), block.alias("block"),
        F.least(F.lit(1.0), (F.col("_copy") + place / BLOCKS) / F.col("_plan.repeats")).alias("position")).alias("mixed")),
        columns, "mixed")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reading plan of all documents: which appears when, and how often."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return mix(spark, docs).select("doc_id", "source", "mixed.*")
