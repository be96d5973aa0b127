"""String profiles of a code column: prefixes, suffixes, case duplicates and
length classes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefix_frequency(df: DataFrame, col: str, sep: str = "-", min_count: int = 6, out: str = "prefix") -> DataFrame:
    """Count the text before the first ``sep`` (the whole value when it has
    none), keeping values seen at least ``min_count`` times. NULLs are left out;
    case matters and nothing is trimmed."""
    vals = df.filter(F.col(col).isNotNull()).select(F.substring_index(F.col(col), sep, 1).alias(out))
    return vals.groupBy(out).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") >= min_count)


def suffix_frequency(df: DataFrame, col: str, sep: str = "-", min_count: int = 6, out: str = "suffix") -> DataFrame:
    """Count the text after the last ``sep`` (the whole value without one, empty
    when the value ends in ``sep``), keeping values seen ``min_count`` times."""
    vals = df.filter(F.col(col).isNotNull()).select(F.substring_index(F.col(col), sep, -1).alias(out))
    return vals.groupBy(out).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") >= min_count)


def duplicate_clusters(df: DataFrame, col: str, out: str = "code_lower") -> DataFrame:
    """Lower-cased values that occur in more than one row, with their counts.
    No trimming or other normalisation; NULLs are left out."""
    vals = df.filter(F.col(col).isNotNull()).select(F.lower(F.col(col)).alias(out))
    return vals.groupBy(out).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def length_class_expr(col: str):
    n = F.length(F.coalesce(F.col(col), F.lit("")))
    return (
        F.when(n == 0, F.lit("EMPTY"))
        .when(n <= 4, F.lit("SHORT"))
        .when(n <= 10, F.lit("MEDIUM"))
        .otherwise(F.lit("LONG"))
    )


def length_distribution(df: DataFrame, col: str, out: str = "length_class") -> DataFrame:
    """Rows per length class of ``col`` in characters: EMPTY (0, NULL included),
    SHORT (1-4), MEDIUM (5-10), LONG (11 or more)."""
    return df.select(length_class_expr(col).alias(out)).groupBy(out).agg(F.count(F.lit(1)).alias("count"))
