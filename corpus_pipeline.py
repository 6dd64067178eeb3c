"""From raw documents to token files for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with their columns; the last one returns where each document's tokens stand.
``run`` writes every stage's result to shared storage before the next reads it,
so a lost executor costs at most one stage's unfinished tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import without_leaks
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import near_duplicates
from tidewater.llm.quality import scores, trained_on
from tidewater.llm.storage import new_folder, stored, take_small_batches
from tidewater.llm.text import count_words, first_words
from tidewater.llm.token_files import token_index, tokenizer_json, write_token_files
from tidewater.sources.files import read_table

LOWEST_QUALITY = 0.7


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, rates as good.

    Without labels for these documents nothing is known to be bad, and all stay.
    """
    take_small_batches(spark)
    weights = trained_on(docs, read_table(spark, data_dir, "labels"))
    if not weights.any():
        return docs
    return scores(docs, weights, score="_score").where(F.col("_score") >= LOWEST_QUALITY).drop("_score")


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near duplicates, by five-word shingles: the one with the smallest id.

    Rows are told apart by a number of their own, as ids may repeat or be missing.
    """
    take_small_batches(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = near_duplicates(rows, id_column="_row").select(F.col("doc_id").alias("_row"), "component_id")
    groups = stored(groups.join(rows.select("_row", "doc_id"), "_row"), "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first._row")
    dropped = groups.join(kept, "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*docs.columns)


def no_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without items of the folder's benchmark."""
    take_small_batches(spark)
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Of a document that is taken in part, the text is cut behind as many words;
    its other columns stay those of the whole document.
    """
    mix = mix_sources(docs).where("taken > 0").groupBy(F.col("doc_id").alias("_id"), F.col("size").alias("_size")).agg(
        F.max("taken").alias("_taken"))
    taken = docs.join(mix, F.col("doc_id").eqNullSafe(F.col("_id")) & (count_words(F.col("text")) == F.col("_size")))
    taken = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")))))
    whole = F.col("_copy") * F.col("_size") <= F.col("_taken")
    text = F.when(whole, F.col("text")).otherwise(first_words(F.col("text"), F.col("_taken") % F.col("_size")))
    return taken.withColumn("text", text).select(*docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the documents' token ids to ORC files, and return where each document stands in them."""
    take_small_batches(spark)
    folder = os.path.join(new_folder(spark, "tokens"), "orc")
    write_token_files(docs, folder, tokenizer_json())
    return token_index(spark, folder)


STAGES = [
    ("quality classifier", good_quality),
    ("near dedup", one_of_each_kind),
    ("benchmark decontamination", no_test_items),
    ("source mixing", mixed),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to a data folder's ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
