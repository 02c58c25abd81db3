"""Mixing sources to target weights by Poisson replication.

A document of source s is repeated k times, k drawn from a Poisson distribution whose mean is the source's
target rate: its weight's part of the target size, divided by its number of documents. The draw inverts the
distribution function at a hash of the document and a seed, so it needs no random state, gives the same mix
on every run and after a lost executor, and no counting pass over the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventstrata.llm.rows import read_documents
from eventstrata.session import checkpointed

#: A mean above this is drawn as a sum of several Poisson counts, each with at most this mean.
LARGEST_MEAN = 16.0
#: Up to so many sources, their rates (under 1 KB each) are sent to every task; beyond, they are joined by source.
BROADCAST_SOURCES = 10_000


def distribution(mean: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson distribution, up to where doubles no longer tell it from 1."""
    start = F.struct(F.exp(-mean).alias("term"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] * mean / k
        total = state["total"] + term
        return F.struct(term.alias("term"), total.alias("total"), F.concat(state["steps"], F.array(total)).alias("steps"))

    steps = F.aggregate(F.sequence(F.lit(1), F.lit(100)), start, add)["steps"]
    return F.filter(steps, lambda p: p < 1 - 2.0**-50)


def draws(seed: int, parts: Column, steps: Column, *key: Column) -> Column:
    """The sum of ``parts`` Poisson counts, each found by inverting the distribution at a hash of the key."""

    def count(part: Column) -> Column:
        chance = F.pmod(F.xxhash64(*key, F.lit(seed), part), F.lit(1 << 52)) / F.lit(float(1 << 52))
        return F.size(F.filter(steps, lambda p: p <= chance))

    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + count(part))


def target_rates(docs: DataFrame, weights: dict[str, float] | None, size: float) -> DataFrame:
    """(source, mean): mean repetitions of each source's documents.

    Sources without a weight have weight 1; by default all sources weigh the same. The null source is one
    source, with weight 1.
    """
    weight = F.lit(1.0)
    for source, value in (weights or {}).items():
        weight = F.when(F.col("source") == source, F.lit(float(value))).otherwise(weight)
    counts = docs.groupBy("source").agg(F.count("*").alias("n")).withColumn("weight", weight)
    totals = counts.agg(F.sum("n").alias("all_n"), F.sum("weight").alias("all_weight"))
    of = lambda name: totals.select(name).scalar()
    return counts.select("source", (F.col("weight") / of("all_weight") * of("all_n") * size / F.col("n")).alias("mean"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, size: float = 1.0, seed: int = 17) -> DataFrame:
    """Documents repeated to the target weights and shuffled over all partitions, columns unchanged.

    ``size`` is the size of the mix relative to the input. Each copy goes to a partition by a hash of its
    document and number, so copies of one document and documents of one source are spread out. Rows that
    repeat an id and text are repeated alike. A weight of 0 leaves a source out; an empty table stays empty.
    """
    names = [f"__{name}" for name in ("source", "parts", "steps", "copy", "place")]
    source, parts, steps, copy, place = names
    rates = target_rates(docs, weights, size).select(
        F.col("source").alias(source),
        F.greatest(F.ceil(F.col("mean") / LARGEST_MEAN).cast("int"), F.lit(1)).alias(parts),
        "mean",
    )
    rates = rates.select(source, parts, distribution(F.col("mean") / F.col(parts)).alias(steps))
    rates = checkpointed(rates)
    rates = F.broadcast(rates) if rates.count() <= BROADCAST_SOURCES else rates
    key = [F.col("doc_id"), F.xxhash64("text")]
    count = draws(seed, F.col(parts), F.col(steps), *key)
    numbered = docs.join(rates, docs["source"].eqNullSafe(rates[source])).withColumn(copy, count).filter(F.col(copy) > 0)
    copies = numbered.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copy))).alias(copy))
    spread = copies.withColumn(place, F.xxhash64(*key, copy, F.lit(seed + 1)))
    return spread.repartition(place).sortWithinPartitions(place).select(*docs.columns)


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents mixed so that every source has the same weight."""
    return mix_sources(read_documents(spark, tables_dir))
