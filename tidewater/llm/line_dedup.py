"""Line dedup: a line found in several documents stays in the first of them.

The hashes of all lines seen so far are kept as sorted runs on levels.  Each
batch of documents merge-anti-joins the runs to find the lines that are new,
and adds those as a run of its own; when a level holds ``fanout`` runs, they
are merged into one run of the next level.  So a corpus can grow batch by batch,
and a batch never rewrites more than a logarithmic share of what is stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import stored
from tidewater.llm.text import SPACES, digest, fold_ascii
from tidewater.sources.files import read_table

MIN_LENGTH = 10


def lines_of(text: Column) -> Column:
    """The text's lines; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: no outer white space, A-Z in lower case."""
    return fold_ascii(F.btrim(line, F.lit(SPACES)))


class LineRuns:
    """Sorted runs of line hashes with the document that holds each line first."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, lines: DataFrame) -> DataFrame:
        """Add a batch's lines (``doc_id, line``); returns those new to the runs, with their ``owner``.

        Every document of the batch must have a larger id than those before, or none.
        """
        new = lines.groupBy("line").agg(F.min("doc_id").alias("owner"))
        for run in self.runs():
            new = new.join(run.hint("merge"), "line", "left_anti")
        run = stored(new.sortWithinPartitions("line"), "lines")
        self._push(run, 0)
        return run

    def _push(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            merged = merged.repartition("line").sortWithinPartitions("line")
            self._push(stored(merged, "lines"), level + 1)


def batches_by_id(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Documents cut into ranges of ascending ids of about equal size; rows without an id come last."""
    shares = [i / batches for i in range(1, batches)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 1000)).first()[0] if shares else []
    cuts = sorted(set(cuts or []))
    doc_id = F.col("doc_id")
    out = []
    for low, high in zip([None, *cuts], [*cuts, None]):
        above = F.lit(True) if low is None else doc_id > low
        below = F.lit(True) if high is None else doc_id <= high
        out.append(docs.where((above & below) | (doc_id.isNull() if high is None else F.lit(False))))
    return out


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_length: int = MIN_LENGTH, batches: int = 4, fanout: int = 2) -> DataFrame:
    """Texts without the lines that a document of smaller id already holds.

    Returns one row per row of ``docs``: ``doc_id, n_lines, n_dropped, text``.
    Lines shorter than ``min_length`` code points (without outer white space)
    always stay, and so does a line repeated within its first document.  Rows
    that repeat an id are one document; rows without an id come last and are one
    document too.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    runs, repeated = LineRuns(fanout), []
    for batch in batches_by_id(docs, batches):
        keys = batch.select("doc_id", "text_hash", F.posexplode(lines_of(F.col("text"))).alias("at", "line"))
        keys = keys.withColumn("line", line_key(F.col("line"))).where(F.length("line") >= min_length)
        keys = stored(keys.withColumn("line", digest(F.col("line"))), "line-keys")
        new = runs.add(keys).withColumn("new", F.lit(True))
        elsewhere = F.col("new").isNull() | ~F.col("owner").eqNullSafe(F.col("doc_id"))
        repeated.append(keys.join(new, "line", "left").where(elsewhere).select("doc_id", "text_hash", "at"))
    dropped = reduce(DataFrame.unionByName, repeated).groupBy(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(F.collect_set("at").alias("dropped"))

    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    found = docs.join(dropped, same, "left").select("doc_id", "dropped", lines_of(F.col("text")).alias("lines"))
    # Places are told apart by a hash set, so the cost of a long text stays in proportion to its lines.
    places = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(
        F.transform(places, lambda at: F.get("lines", at)))
    found = found.select("doc_id", F.size("lines").cast("long").alias("n_lines"), kept.alias("kept"))
    return found.select("doc_id", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"),
                        F.array_join("kept", "\n").alias("text"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line dedup of a data folder's ``documents``, with a digest of each text that is left."""
    texts = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return texts.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
