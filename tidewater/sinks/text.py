"""Text and console sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_lines(df: DataFrame, line: Column, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row."""
    df.select(line.alias("value")).write.mode(mode).text(path)


def write_text(df: DataFrame, path: str, fields: list[str] | None = None,
               mode: str = "errorifexists") -> None:
    """Write rows as ``(a,b,...)`` lines, the tuple format of word-count output."""
    cols = fields or df.columns
    line = F.concat(F.lit("("), F.concat_ws(",", *[F.col(c).cast("string") for c in cols]), F.lit(")"))
    write_lines(df, line, path, mode)


def print_rows(df: DataFrame, label: str | None = None, n: int = 20) -> None:
    """Show rows on the console, optionally under a label (batch frames only)."""
    if label:
        print(label)
    df.show(n, truncate=False)


def archive_logs(stream: DataFrame, path: str, checkpoint: str, date_col: str = "dt",
                 value_col: str = "value"):
    """Continuously archive raw log lines as text partitioned by day.

    Returns the started streaming query.
    """
    return (stream.select(date_col, value_col).writeStream.format("text")
            .partitionBy(date_col).option("path", path)
            .option("checkpointLocation", checkpoint).outputMode("append").start())
