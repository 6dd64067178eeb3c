"""Text jobs: word counts in batch, per micro-batch, cumulative and windowed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import char_length, jvm_split_words, lines_of
from tidewater.operators.order import chunk_of, positions, running_per_key
from tidewater.sources.files import read_table

# Documents per micro-batch when the corpus is replayed as a stream.
BATCH_DOCS = 100
# Documents per chunk for order-dependent counts (bounds one task's rows).
DOC_CHUNK = 1024
# Space of a text's words as rows, in shuffled sizes of the text itself.
WORD_SPREAD = 4


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def words(docs: DataFrame) -> DataFrame:
    """One row per word occurrence: ``doc_id, line_no, pos, word``."""
    lines = docs.select("doc_id", F.posexplode(lines_of(F.col("text"))).alias("line_no", "line"))
    return lines.select("doc_id", F.col("line_no").cast("int"),
                        F.posexplode(jvm_split_words(F.col("line"))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each word over all documents: ``word, n``."""
    return words(documents(spark, data_dir)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts as ``(word,n)`` text lines, ready for ``write.text``."""
    counts = word_count(spark, data_dir)
    return counts.select(F.format_string("(%s,%d)", "word", "n").alias("value"))


def tag_words(df: DataFrame, word_col: str = "word", min_long: int = 3) -> DataFrame:
    """Tag each word: ``big`` and ``long`` from ``min_long`` code points, otherwise ``small``."""
    long_word = char_length(F.col(word_col)) >= min_long
    return df.withColumn("tags", F.when(long_word, F.array(F.lit("big"), F.lit("long")))
                         .otherwise(F.array(F.lit("small"))))


def select_tag(df: DataFrame, tag: str) -> DataFrame:
    """Rows carrying ``tag`` (a row may carry several)."""
    return df.filter(F.array_contains("tags", tag))


def long_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words tagged ``long`` with their occurrences: ``word, n``."""
    tagged = tag_words(words(documents(spark, data_dir)))
    return select_tag(tagged, "long").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def _word_parts(spark: SparkSession) -> int:
    return WORD_SPREAD * int(spark.conf.get("spark.sql.shuffle.partitions"))


def _by_chunk(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Documents shuffled by chunk, over so many partitions that the words of one fit a task."""
    return docs.repartition(_word_parts(spark), chunk_of(F.col("doc_id"), DOC_CHUNK))


def _batched(docs: DataFrame, batch_docs: int) -> DataFrame:
    docs = positions(docs, "doc_id", "position", DOC_CHUNK)
    return docs.withColumn("batch_id", F.floor(F.col("position") / batch_docs).cast("long"))


def word_count_per_batch(spark: SparkSession, data_dir: str, batch_docs: int = BATCH_DOCS,
                         by_word: bool = False) -> DataFrame:
    """Word counts restarting every batch of ``batch_docs`` documents: ``batch_id, word, n``.

    With ``by_word`` all counts of a word lie in one partition, so that counts over several
    batches need no further shuffle.  They are taken per chunk of documents first, which
    leaves a word hardly more than one row per batch to shuffle.
    """
    docs = documents(spark, data_dir)
    docs = _batched(_by_chunk(spark, docs) if by_word else docs, batch_docs)
    lines = docs.select(chunk_of(F.col("doc_id"), DOC_CHUNK).alias("chunk"), "batch_id",
                        F.explode(lines_of(F.col("text"))).alias("line"))
    toks = lines.select("chunk", "batch_id", F.explode(jvm_split_words(F.col("line"))).alias("word"))
    if not by_word:
        return toks.groupBy("batch_id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = toks.groupBy("chunk", "batch_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.repartition(_word_parts(spark), "word").groupBy("batch_id", "word").agg(F.sum("n").alias("n"))


def word_window_counts(spark: SparkSession, data_dir: str, batch_docs: int = BATCH_DOCS,
                       window_batches: int = 3, slide_batches: int = 2) -> DataFrame:
    """Word counts over the last ``window_batches`` batches, every ``slide_batches`` batches.

    Per-batch counts are spread to the windows that contain their batch;
    only windows whose closing batch exists are emitted.
    Output: ``window_batch, word, n``.
    """
    per_batch = word_count_per_batch(spark, data_dir, batch_docs, by_word=True)
    # The last batch follows from the number of documents.
    last = documents(spark, data_dir).select(
        F.floor((F.count(F.lit(1)) - 1) / batch_docs).cast("long")).scalar()
    b = F.col("batch_id")
    first_w = F.ceil((b + 1) / slide_batches).cast("long") * slide_batches - 1
    per_batch = per_batch.where(first_w <= b + (window_batches - 1))
    spread = per_batch.withColumn(
        "window_batch", F.explode(F.sequence(first_w, b + (window_batches - 1), F.lit(slide_batches).cast("long"))))
    return (spread.filter(F.col("window_batch") <= last)
            .groupBy("window_batch", "word").agg(F.sum("n").cast("long").alias("n")))


def word_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count of each word up to and including each occurrence, in document order:
    ``doc_id, line_no, pos, word, n``.

    Texts are shuffled before they are split, since a row per word takes several times
    their space.
    """
    occ = words(_by_chunk(spark, documents(spark, data_dir)))
    out = running_per_key(occ, "word", ["doc_id", "line_no", "pos"], chunk_of(F.col("doc_id"), DOC_CHUNK),
                          {"n": ("count", None)}, _word_parts(spark))
    return out.select("doc_id", "line_no", "pos", "word", F.col("n").cast("long"))
