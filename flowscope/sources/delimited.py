"""Delimited-text readers: CSV and TSV with headers, gzip by extension, and
raw lines with their file name and line number."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowscope.session import require_path, stored, work_dir

# Options that keep text exactly as stored: doubled quotes inside quotes are
# one quote, and leading or trailing blanks are data, not padding.
EXACT_TEXT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None, header: bool = True, multi_line: bool = False, clean_names: bool = False) -> DataFrame:
    """Read delimited text with a header from a path or object-store URI.

    With ``schema`` the columns are typed as given (use it for anything read in
    production); without it types are inferred, which costs an extra scan.
    Compressed files are decompressed by extension (``.gz``, ``.bz2``, ...).
    Set ``multi_line`` where quoted values can hold line breaks; each file is
    then read by one task. ``clean_names`` strips the column names (see
    ``clean_column_names``).
    """
    require_path(spark, path)
    # The writer leaves NULL as an empty field and quotes empty text as "".
    # A NUL null marker makes the reader map only the unquoted empty field to
    # NULL, so NULL and empty text stay distinct.
    reader = spark.read.options(**EXACT_TEXT).option("nullValue", "\u0000").option("sep", sep).option("header", header).option("multiLine", multi_line)
    df = reader.schema(schema).csv(path) if schema is not None else reader.option("inferSchema", "true").csv(path)
    return clean_column_names(df) if clean_names else df


def clean_column_names(df: DataFrame) -> DataFrame:
    """The same table without white space around its column names. A name that
    then repeats, whatever its letter case, gets '_2', '_3', ... in order."""
    names: dict[str, str] = {}  # by lower case
    for name in (column.strip() for column in df.columns):
        unique, number = name, 1
        while unique.lower() in names:
            number += 1
            unique = f"{name}_{number}"
        names[unique.lower()] = unique
    return df.toDF(*names.values())


def read_tsv(spark: SparkSession, path: str, header: bool = True, schema: T.StructType | None = None, multi_line: bool = False) -> DataFrame:
    """Read tab-separated text, with or without a header line."""
    return read_csv(spark, path, sep="\t", schema=schema, header=header, multi_line=multi_line)


def read_gzip_csv(
    spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None, partitions: int | None = None
) -> DataFrame:
    """Read gzip-compressed delimited files without unpacking them first.

    Gzip is not splittable, so each file is read by one task; ``partitions``
    spreads the rows afterwards (defaults to the session's shuffle partitions).
    """
    df = read_csv(spark, path, sep=sep, schema=schema)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return df.repartition(n)


def read_text_lines(spark: SparkSession, path: str, root: str | None = None, strip_suffix: str | None = None) -> DataFrame:
    """Read text files as (file_name, line_no, line), line numbers 1-based.

    A carriage return stays part of its line. Large files are split over many
    tasks, which read their lines in order: a line's number is its place in its
    split after the lines of all earlier splits, which are counted first.
    Compressed files are decoded by extension and never split. ``file_name`` is
    the path relative to ``root`` (when given) without ``strip_suffix``.
    """
    require_path(spark, path)
    files = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    # the path is percent-encoded, but a plus sign in it stands for itself
    name = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    files = files.select(name.alias("_path"), F.col("_metadata.file_block_start").alias("_split"), F.monotonically_increasing_id().alias("_at"), "value")
    if root is not None:
        base = root[len("file:"):] if root.startswith("file:") else root
        rel = F.regexp_extract(F.col("_path"), _regex_escape(base.rstrip("/")) + "/(.*)$", 1)
    else:
        rel = F.col("_path")
    if strip_suffix:
        rel = F.regexp_replace(rel, _regex_escape(strip_suffix) + "$", "")
    splits = files.groupBy("_path", "_split").agg(F.min("_at").alias("_first"), F.count("*").alias("_lines"))
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    # one row for each split, written so that its size is known before the join
    splits = stored(splits, work_dir(spark, "text-splits"))
    number = F.col("_before") + F.col("_at") - F.col("_first") + 1
    return files.join(splits, ["_path", "_split"]).select(rel.alias("file_name"), number.alias("line_no"), F.col("value").alias("line"))


def _regex_escape(text: str) -> str:
    import re

    return re.escape(text)
