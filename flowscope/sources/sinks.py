"""Writers: one-file CSV reports, partitioned delimited tables, fixed-width
text reports, and typed Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowscope.sources.delimited import EXACT_TEXT

#: Rows of a delimited file. Values with line breaks keep a reader from
#: splitting files, so files stay small enough for one task.
ROWS_PER_FILE = 2_000_000


def write_csv_report(df: DataFrame, path: str, sep: str = ",") -> None:
    """Replace ``path`` with exactly one CSV file with a header.

    For small results only: ``coalesce(1)`` funnels the rows through one
    writer task, which keeps a prior sort. Blanks, separators and quotes in
    values are written so that they read back unchanged.
    """
    (
        df.coalesce(1)
        .write.mode("overwrite")
        .options(**EXACT_TEXT)
        .option("sep", sep)
        .option("header", "true")
        .csv(path)
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = True, mode: str = "overwrite") -> None:
    """Write row-level or summary tables as delimited text, left partitioned
    (one file per task) so large tables write in parallel."""
    df.write.mode(mode).options(**EXACT_TEXT).option("maxRecordsPerFile", ROWS_PER_FILE).option("sep", sep).option("header", str(header).lower()).csv(path)


def write_text_report(df: DataFrame, path: str, fmt: str, cols: Sequence[str], single_file: bool = True) -> None:
    """Write one formatted line per row, e.g. ``fmt='%7d %s'`` for a
    frequency table (count right-aligned to seven characters, a space, value)."""
    lines = df.select(F.format_string(fmt, *[F.col(c) for c in cols]).alias("value"))
    write_lines(lines, path, single_file)


def write_lines(lines: DataFrame, path: str, single_file: bool = False, col: str | None = None) -> None:
    """Write a one-column string DataFrame as text lines."""
    out = lines.select(F.col(col).alias("value")) if col else lines
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] | None = None, replace_touched: bool = False
) -> None:
    """Write a typed Parquet table. With ``replace_touched``, partitions that get
    no rows stay as they are."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if replace_touched:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
