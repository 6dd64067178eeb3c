"""Mixing sources to target weights.

Each source has a target number of words.  Blocks of equally many words are
dealt to the sources, and within a source to its shards, by Sainte-Laguë's
highest quotients: whole numbers as close to the targets as blocks allow.  A
shard lines its documents up in a seeded order, starts at a seeded block, and
gives its quota of consecutive blocks, going round again where the quota
exceeds what it holds.  So all but two documents of a shard are taken whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.text import count_words
from tidewater.sources.files import read_table

WEIGHTS = (5, 2, 1)


def apportion(parties: DataFrame, votes: str, seats: str, within: list[str], order: list[str]) -> DataFrame:
    """Deal ``seats`` among the parties of each group by the highest quotients votes / (2k + 1).

    ``within`` names the group's columns, ``order`` breaks ties.  The result adds
    ``quota``.  Only quotients near the last seat are written out, four for each
    party at most: all higher ones are known to win a seat.
    """
    group = Window.partitionBy(*within)
    half, all_votes = F.count("*").over(group) / 2, F.greatest(F.sum(votes).over(group), F.lit(1e-9))
    share = F.col(votes) / all_votes
    sure = F.greatest(F.floor(share * (F.col(seats) - half) - 0.5), F.lit(0))
    most = F.greatest(F.floor(share * (F.col(seats) + half) + 1.5), sure + 1)
    bounds = parties.withColumns({"_sure": sure, "_most": most})
    bounds = bounds.withColumn("_left", F.col(seats) - F.sum("_sure").over(group))
    tried = bounds.withColumn("_seat", F.explode(F.sequence("_sure", F.col("_most") - 1)))
    quotient = F.col(votes) / (2 * F.col("_seat") + 1)
    place = F.row_number().over(group.orderBy(quotient.desc(), *order, "_seat"))
    won = ((place <= F.col("_left")) & (F.col(votes) > 0)).cast("long")
    own = [c for c in parties.columns]
    return (tried.withColumn("_won", won).groupBy(*own, "_sure").agg(F.sum("_won").alias("_won"))
            .select(*own, (F.col("_sure") + F.col("_won")).alias("quota")))


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = 3) -> DataFrame:
    """Add ``target`` to sources (``source, source_size``): their share of all words by weight.

    The sources take the weights in turn, in code-point order with null last.  A
    target stops at ``most`` times the source's size, and the others share the
    excess by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn("weight", F.element_at(cycle, (place % len(weights) + 1).cast("int")))
    everything = Window.partitionBy()
    # Fill all sources to one level per weight; those that stop first are first in this order.
    # Their levels rise until the first source that does not stop, and fall after it.
    full = F.col("source_size") * most
    before = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    sources = sources.withColumn("_level", level)
    target = F.least(full.cast("double"), F.max("_level").over(everything) * F.col("weight"))
    return sources.withColumn("target", target).drop("_level", "weight")


def _overlap(start: Column, end: Column, low: Column, high: Column) -> Column:
    return F.greatest(F.least(end, high) - F.greatest(start, low), F.lit(0))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = 3, block_words: int = 32,
                shard_words: int = 1_000_000, seed: int = 0, id_column: str = "doc_id",
                text_column: str = "text", source_column: str = "source") -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Returns one row per row of ``docs``: ``doc_id, source, size, source_size,
    target, taken``, sizes in words.  ``taken`` counts repeats and is at most
    ``most`` times ``size``.  A null text has no words and rows without a source
    form one; a rerun takes the same words.
    """
    sizes = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"),
                        count_words(F.col(text_column)).alias("size"))
    sizes = stored(sizes, "sizes")
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    seats = F.round(F.sum("target").over(Window.partitionBy()) / block_words)
    sources = apportion(sources.withColumn("seats", seats), "target", "seats", [], ["source"])
    shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sources = stored(sources.select(F.col("source").alias("_source"), "source_size", "target",
                                    F.col("quota").alias("source_quota"), shards.alias("shards")), "sources")

    shuffled = F.xxhash64(F.lit(seed), F.col("doc_id"))
    rows = sizes.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rows = rows.withColumns({"order": shuffled, "shard": F.pmod(shuffled, F.col("shards"))})
    quotas = rows.groupBy("source", "shard", "source_quota").agg(F.sum("size").alias("shard_size"))
    quotas = apportion(quotas, "shard_size", "source_quota", ["source"], ["shard"])
    quotas = quotas.select(F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", "quota")

    line = Window.partitionBy("source", "shard").orderBy("order", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("end", F.sum("size").over(line))
    rows = rows.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
    size, words = F.col("shard_size"), F.least(F.col("quota") * block_words, F.col("shard_size") * most)
    rounds = F.when(size > 0, F.floor(words / size)).otherwise(0)
    blocks = F.greatest(F.ceil(size / block_words), F.lit(1))
    rows = rows.withColumns({"rounds": rounds, "rest": words - rounds * size, "start": F.col("end") - F.col("size"),
                             "low": F.pmod(F.xxhash64(F.lit(seed), "source", "shard"), blocks) * block_words})
    # The last round may pass the end of the line and go on from its start.
    high = F.col("low") + F.col("rest")
    part = (_overlap(F.col("start"), F.col("end"), F.col("low"), F.least(high, size))
            + _overlap(F.col("start"), F.col("end"), F.lit(0), high - size))
    taken = F.col("rounds") * F.col("size") + part
    return rows.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of a data folder's ``documents`` by source weights 5, 2, 1."""
    mix = mix_sources(read_table(spark, data_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source")
